"""Job that trains the sentiment model and writes the recommendation features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.filesystem import join
from starsift.functions.ratings import sentiment
from starsift.models.linear import TextModel
from starsift.operators.enrich import ENRICHED_COLUMNS
from starsift.operators.profiles import recommendation_features
from starsift.operators.quality import with_text
from starsift.operators.sampling import TEST, TRAIN
from starsift.operators.terms import SENTIMENT_VOCAB_SPEC
from starsift.plans.tracking import Run, RunLog
from starsift.plans.training import SENTIMENT_BUDGETED, Options, train_sentiment_model
from starsift.runtime import ensure_parallelism, collect_aggregates
from starsift.sources.tables import overwrite_table, write_report, read_parquet

FEATURES = "features"


def run_sentiment_features(
    spark: SparkSession,
    enriched_path: str,
    output_dir: str,
    stop_words: Sequence[str],
    options: Options = Options(),
) -> DataFrame:
    """Train and evaluate a sentiment model on the enriched table and return the feature table.

    Writes ``features``, ``tracking`` (the run and its model) and a report to ``output_dir``.
    """
    enriched = read_parquet(spark, enriched_path, ["review_id", *ENRICHED_COLUMNS])
    split = options.stratified(with_text(enriched), sentiment(F.col("overall")))
    reviews = ensure_parallelism(enriched, "review_id")
    spec = options.capped(SENTIMENT_VOCAB_SPEC)
    model = train_sentiment_model(
        reviews, stop_words, split == TRAIN, SENTIMENT_BUDGETED, spec
    )

    features = recommendation_features(reviews, history=enriched).withColumn(
        "split", F.when(F.col("reviewtext").isNotNull(), split)
    )
    feature_table = overwrite_table(
        _with_prediction(features, model), join(output_dir, FEATURES)
    )

    run = Run(
        experiment="sentiment",
        run_name="sentiment_baseline",
        model_name="sentiment",
        params=options.params(spec, SENTIMENT_BUDGETED),
        metrics=_compute_test_metrics(feature_table),
    )
    run_log = RunLog(spark, join(output_dir, "tracking"))
    run_log.add([run], [model])
    write_report(
        spark, output_dir, {"model": run_log.model_path(run.run_id), **run.metrics}
    )
    return feature_table


def _with_prediction(df: DataFrame, model: TextModel) -> DataFrame:
    confidence = F.col("answer.confidence")
    probability = F.when(F.col("answer.label") == 1, confidence).otherwise(
        1 - confidence
    )
    return (
        df.withColumn("answer", model.predict(F.col("reviewtext")))
        .withColumns(
            {"probability": probability, "prediction": (probability > 0.5).cast("int")}
        )
        .drop("answer")
    )


def _compute_test_metrics(features: DataFrame) -> dict[str, float]:
    is_test = F.col("split") == TEST
    is_correct = (F.col("prediction") == F.col("sentiment")).cast("int")
    return collect_aggregates(
        features,
        accuracy=F.avg(F.when(is_test, is_correct)),
        train_samples=F.count_if(F.col("split") == TRAIN),
        test_samples=F.count_if(is_test),
    )
