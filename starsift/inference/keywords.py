"""Per-item keyword extraction using TF-IDF."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.numbers import round_half_even
from starsift.models.tfidf import Tfidf

# Round scores to this many decimals when ranking, so ties do not depend on summation order.
_SCORE_DECIMALS = 9


def extract_item_keywords(
    reviews: DataFrame, tfidf: Tfidf, count: int = 10
) -> DataFrame:
    """Return ``asin, place, term, score`` for each item's top terms by mean TF-IDF weight.

    Weights are aggregated by item and term before ranking, so each window partition has at
    most one row per vocabulary term, regardless of the item's review count.
    """
    tfidf = tfidf.in_term_order()
    # Add a sentinel entry of weight 1 to each review so the same aggregation counts reviews.
    sentinel = F.struct(
        F.lit(-1).alias("index"), F.lit(1).alias("tf"), F.lit(1.0).alias("weight")
    )
    entries = F.array_append(tfidf.entries(F.col("reviewtext")), sentinel)
    is_term = F.col("index") >= 0
    item_window = Window.partitionBy("asin")
    review_count = F.max(F.when(~is_term, F.col("total"))).over(item_window)
    rank_window = item_window.orderBy(
        round_half_even(F.col("score"), _SCORE_DECIMALS).desc(), "index"
    )
    top_terms = (
        reviews.filter(F.col("asin").isNotNull())
        .select("asin", F.inline(entries))
        .groupBy("asin", "index")
        .agg(F.sum("weight").alias("total"))
        .withColumn("score", F.col("total") / review_count)
        .filter(is_term & (F.col("score") > 0))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
    )
    return tfidf.with_term(top_terms).select("asin", "place", "term", "score")
