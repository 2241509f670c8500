"""Job that trains and evaluates the reviewer-item rating model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.filesystem import join
from starsift.functions.ratings import RATINGS
from starsift.models.offsets import OffsetModel, filter_valid_ratings
from starsift.operators.sampling import TEST, TRAIN, random_split
from starsift.runtime import collect_aggregates
from starsift.sources.tables import overwrite_table, write_report


def on_scale(reviews: DataFrame) -> DataFrame:
    """``review_id, reviewerid, asin, overall`` of the reviews with both keys and 1 to 5 stars."""
    ratings = filter_valid_ratings(reviews).filter(
        F.col("overall").between(RATINGS[0], RATINGS[-1])
    )
    return ratings.select("review_id", "reviewerid", "asin", "overall")


def run_recommender_training(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Train on about 80% of the reviewer-item pairs and return a prediction for every rating.

    All reviews of a pair go to the same split, so duplicates cannot leak into the test set.
    Writes the ``model``, the ``predictions`` and a test error report to ``output_dir``.
    """
    ratings = on_scale(reviews).withColumn(
        "split", random_split(["reviewerid", "asin"])
    )
    model = OffsetModel.fit(ratings.filter(F.col("split") == TRAIN))
    model.save(join(output_dir, "model"))
    predictions = overwrite_table(
        model.predict(ratings), join(output_dir, "predictions")
    )
    test_metrics = collect_aggregates(
        predictions.filter(F.col("split") == TEST),
        test_rows=F.count("*"),
        test_rmse=_root_mean_squared_error(F.col("prediction")),
        test_rmse_of_train_mean=_root_mean_squared_error(F.lit(model.mean)),
    )
    write_report(reviews.sparkSession, output_dir, test_metrics)
    return predictions


def _root_mean_squared_error(prediction: Column) -> Column:
    return F.sqrt(F.avg(F.pow(F.col("overall") - prediction, 2)))
