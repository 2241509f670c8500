"""Baseline rating model: global mean plus reviewer bias (leniency) and item bias (quality)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import ModelError
from starsift.functions.numbers import is_finite
from starsift.functions.ratings import RATINGS
from starsift.models.offset_solver import ITEM, REVIEWER, OffsetSolver
from starsift.operators.joins import Lookup, join_lookups
from starsift.runtime import map_concurrently
from starsift.sources.keyed_table import KeyedTable


def filter_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Return the reviews with a finite rating and non-null item and reviewer IDs."""
    return reviews.filter(is_finite(F.col("overall"))).dropna(
        subset=["asin", "reviewerid"]
    )


@dataclass(frozen=True)
class OffsetModel:
    """The global mean rating and a table of ``entity, entity_key, review_count, offset``."""

    mean: float
    offsets: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, solver: OffsetSolver | None = None
    ) -> "OffsetModel":
        """Fit the model to the output of :func:`filter_valid_ratings`."""
        return cls(*(solver or OffsetSolver()).solve(ratings))

    def adjusted_ratings(self) -> DataFrame:
        """Return each reviewer's mean rating adjusted for item bias, and vice versa."""
        adjusted = self.offsets.withColumn(
            "adjusted_rating", self.mean + F.col("offset")
        )
        return adjusted.drop("offset")

    def leniency(self) -> DataFrame:
        """Return ``reviewerid, leniency``: each reviewer's offset, controlling for item bias."""
        return self._side(REVIEWER).toDF("reviewerid", "leniency")

    def quality(self) -> DataFrame:
        """Return ``asin, quality``: each item's offset, controlling for reviewer bias."""
        return self._side(ITEM).toDF("asin", "quality")

    def stars(self) -> Column:
        """Predict a rating from the ``leniency`` and ``quality`` columns, treating nulls as 0."""
        offsets = F.coalesce("leniency", F.lit(0.0)) + F.coalesce("quality", F.lit(0.0))
        return F.least(
            F.greatest(self.mean + offsets, F.lit(RATINGS[0])), F.lit(RATINGS[-1])
        )

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add a ``prediction`` column from 1 to 5, including for unseen reviewers and items."""
        offset_dfs = [self.leniency(), self.quality()]
        lookups = map_concurrently(
            reviews.sparkSession, lambda df: Lookup.of(df, df.columns[0]), offset_dfs
        )
        joined = join_lookups(reviews, lookups, "review_id")
        return joined.select(*reviews.columns, self.stars().alias("prediction"))

    def save(self, path: str) -> None:
        """Save as the current model at ``path``, using a table because it grows with the data."""
        table = KeyedTable(self.offsets.sparkSession, path, ["entity", "entity_key"])
        table.replace(self.offsets.withColumn("mean", F.lit(self.mean)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OffsetModel":
        """Load the current model from ``path``."""
        table = KeyedTable(spark, path, ["entity", "entity_key"]).read()
        if (first_row := table.select("mean").first()) is None:
            raise ModelError(f"The model at {path} was fitted to no ratings")
        return cls(first_row["mean"], table.drop("mean"))

    def _side(self, entity: str) -> DataFrame:
        return self.offsets.filter(F.col("entity") == entity).select(
            "entity_key", "offset"
        )
