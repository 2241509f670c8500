"""Command-line interface. Each command is a function whose parameters become CLI arguments."""

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from importlib import import_module

from pyspark.sql import SparkSession

from starsift.errors import InputError, StarsiftError
from starsift.filesystem import exists
from starsift.inference.recommend import recommend_items
from starsift.inference.scoring import score_unique_requests, score_with_encoder
from starsift.models.catalog import ModelCatalog
from starsift.models.encoder import Encoder
from starsift.models.finetune import Schedule
from starsift.models.hashing import BUCKETS
from starsift.models.linear import TextModel
from starsift.models.offsets import OffsetModel
from starsift.models.store import load_model
from starsift.operators import similarity
from starsift.operators.sampling import sample_exact
from starsift.plans import ingest
from starsift.plans.compaction import TARGET_BYTES, compact_table
from starsift.plans.encoder_training import run_fine_tuning, run_head_training
from starsift.plans.end_to_end import run_end_to_end
from starsift.plans.enrichment import run_enrichment
from starsift.plans.experiments import run_rating_experiments
from starsift.plans.incremental import EnrichedTable, ProfileTable
from starsift.plans.promotion import promote_from_log
from starsift.plans.recommender import run_recommender_training
from starsift.plans.registry import Registry, register_rating_models
from starsift.plans.sentiment import run_sentiment_features
from starsift.plans.serving import run_batch_scoring
from starsift.plans.text_analysis import run_text_analysis
from starsift.plans.tracking import RunLog
from starsift.plans.training import Options
from starsift.runtime import ensure_parallelism
from starsift.schemas import TABLES
from starsift.session import build_session
from starsift.sources.archives import list_archives
from starsift.sources.csv_exports import export_reviews
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.landing import require_exports, watch_exports, with_empty_files
from starsift.sources.reviews import FORMATS
from starsift.sources.tables import (
    load_stop_words,
    overwrite_table,
    read_validated,
    read_parquet,
    table_path,
)
from starsift.streaming import jobs
from starsift.streaming.sinks import Sink
from starsift.streaming.sources import watch_table

COMMANDS: dict[str, Callable[..., None]] = {}

ARGUMENTS = {
    "source": {"help": "input table or folder"},
    "output": {"help": "folder that receives the results"},
    "table": {"help": "folder of the table to keep current"},
    "report": {"help": "folder that receives the report table"},
    "model": {
        "help": "a model that a job saved, or a data folder with the model tables"
    },
    "input_format": {"choices": FORMATS, "help": "format of the reviews"},
    "as_of": {
        "type": dt.date.fromisoformat,
        "help": "date up to which review ages count",
    },
    "stop_words": {
        "help": "Parquet table with a 'word' column (default: Spark's English list)"
    },
    "interval": {
        "help": "keep running, with a batch every e.g. '1 minute' (default: catch up)"
    },
    "epochs": {"type": int, "help": "passes over the training rows"},
    "learning_rate": {"type": float, "help": "step size of the optimiser"},
    "name": {"help": "module and function of the query, e.g. runs.leaderboard"},
    "data_dir": {"help": "folder that holds the tables as <name>.parquet"},
    "size": {"type": int, "help": "number of reviews to draw"},
    "count": {"type": int, "help": "items to list per reader or item"},
    "max_features": {
        "type": int,
        "help": "cap on the vocabulary, or number of hash buckets",
    },
    "test_size": {
        "type": float,
        "help": "share of the labelled reviews that is held out",
    },
    "max_train_rows": {
        "type": int,
        "help": "fit on a sample of this size (default: all rows)",
    },
    "shards": {
        "type": int,
        "help": "parts of the training rows that are tuned side by side",
    },
    "tracking": {
        "help": "folder of the run log (for a training job, by default in its output)"
    },
    "registry": {
        "help": "folder of the registry; an empty one starts from the model tables"
    },
    "key": {"help": "column that identifies the table's rows"},
    "target_bytes": {"type": int, "help": "size that a data file should have"},
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a ``(spark, ...)`` function as a command; keyword-only parameters become options."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def extract(spark, source, output, report):
    """Extract the review CSV from each ZIP archive into a landing directory."""
    ingest.extract_archives(list_archives(spark, source), output, report)


@command
def load(spark, source, output, report):
    """Load CSV exports into a typed table and quarantine malformed records."""
    files = with_empty_files(require_exports(spark, source))
    overwrite_table(ingest.load_exports(files, output), report)


@command
def validate(spark, source, output):
    """Validate reviews for use in rating models and quarantine the invalid ones."""
    ingest.validate_reviews(read_validated(spark, source, "reviews"), output)


@command
def sample(spark, source, output, size):
    """Write a reproducible random sample of an exact number of reviews, for trial runs."""
    overwrite_table(
        sample_exact(read_validated(spark, source, "reviews"), size), output
    )


@command
def export(spark, source, output):
    """Write a review table as CSV files in the export layout."""
    export_reviews(read_validated(spark, source, "reviews"), output)


@command
def enrich(spark, source, output, *, input_format="parquet", as_of=None):
    """Write the enriched review table."""
    run_enrichment(spark, source, output, as_of, input_format)


@command
def merge_enriched(spark, source, table, as_of):
    """Merge new reviews into an enriched table, creating it on the first run."""
    EnrichedTable(spark, table, as_of).merge(read_validated(spark, source, "reviews"))


@command
def merge_profiles(spark, source, table):
    """Upsert new reviews into the reviewer profiles, creating them on the first run."""
    ProfileTable(spark, table).apply(read_validated(spark, source, "reviews"))


@command
def compact(spark, table, *, key="review_id", target_bytes=TARGET_BYTES):
    """Compact a table maintained by a merge or streaming job into files near a target size."""
    compact_table(KeyedTable(spark, table, [key]), target_bytes)


@command
def analyze_text(
    spark,
    source,
    output,
    *,
    input_format="parquet",
    stop_words=None,
    options=Options(max_features=BUCKETS),
):
    """Profile the review texts and evaluate a rating model on hashed TF-IDF features."""
    stop_list = load_stop_words(spark, stop_words)
    run_text_analysis(spark, source, output, stop_list, input_format, options)


@command
def sentiment(spark, source, output, *, stop_words=None, options=Options()):
    """Train the sentiment model on the enriched table and write the feature table."""
    run_sentiment_features(
        spark, source, output, load_stop_words(spark, stop_words), options
    )


@command
def end_to_end(
    spark, source, output, *, as_of=None, stop_words=None, options=Options()
):
    """Build the enriched table, the sentiment model and the feature table from CSV exports."""
    run_end_to_end(
        spark, source, output, load_stop_words(spark, stop_words), as_of, options
    )


@command
def experiments(
    spark,
    source,
    output,
    *,
    input_format="parquet",
    stop_words=None,
    tracking=None,
    options=Options(),
):
    """Compare three rating classifiers and promote the best to production."""
    stop_list = load_stop_words(spark, stop_words)
    run_log = tracking and RunLog(spark, tracking)
    run_rating_experiments(
        spark, source, output, stop_list, input_format, options, run_log
    )


@command
def train_head(
    spark,
    source,
    model,
    output,
    *,
    input_format="parquet",
    tracking=None,
    options=Options(),
):
    """Train a rating head on a frozen encoder."""
    encoder = _load_encoder(spark, model)
    run_log = tracking and RunLog(spark, tracking)
    run_head_training(spark, source, output, encoder, input_format, options, run_log)


@command
def fine_tune(
    spark,
    source,
    model,
    output,
    *,
    input_format="parquet",
    epochs=Schedule.epochs,
    shards=Schedule.shards,
    learning_rate=Schedule.learning_rate,
    tracking=None,
    options=Options(),
):
    """Fine-tune the full encoder and its rating head."""
    config = Schedule(epochs=epochs, shards=shards, learning_rate=learning_rate)
    encoder = _load_encoder(spark, model)
    run_log = tracking and RunLog(spark, tracking)
    run_fine_tuning(
        spark, source, output, encoder, input_format, options, run_log, config
    )


@command
def promote(spark, tracking, output):
    """Promote the best linear run and the best encoder run in a run log to production."""
    promote_from_log(RunLog(spark, tracking), output)


@command
def register_models(spark, source, data_dir, registry, *, options=Options()):
    """Train three rating classifiers and add them to a model registry."""
    model_registry = Registry(spark, registry)
    if not model_registry.edition():
        model_registry.replace(ModelCatalog.open(spark, data_dir))
    register_rating_models(
        model_registry, read_validated(spark, source, "reviews"), options
    )


@command
def train_recommender(spark, source, output):
    """Train and evaluate a model that predicts a reviewer's rating of an item."""
    run_recommender_training(read_validated(spark, source, "reviews"), output)


@command
def recommend(spark, source, model, output, *, count=10):
    """Write each reviewer's top unreviewed items, ranked by a saved recommender model."""
    reviews = read_validated(spark, source, "reviews")
    overwrite_table(
        recommend_items(reviews, OffsetModel.load(spark, model), count), output
    )


@command
def similar_items(spark, source, output, *, count=10):
    """Write each item's most similar items, ranked by overlap in reviewers who liked them."""
    ratings = read_parquet(spark, source, ["reviewerid", "asin", "overall"])
    overwrite_table(similarity.similar_items(ratings, count), output)


@command
def score(spark, source, model, output):
    """Score a table of single-text requests with a linear model."""
    requests = ensure_parallelism(read_validated(spark, source, "predict_requests"))
    overwrite_table(
        score_unique_requests(requests, _load_text_model(spark, model)), output
    )


@command
def score_batches(spark, source, model, output):
    """Score a table of multi-text requests with a linear model."""
    run_batch_scoring(spark, source, output, _load_text_model(spark, model))


@command
def score_encoder(spark, source, model, output):
    """Score a table of single-text requests with an encoder."""
    requests = ensure_parallelism(read_validated(spark, source, "predict_requests"))
    overwrite_table(score_with_encoder(requests, _load_encoder(spark, model)), output)


@command
def stream_ingest(spark, source, output, *, interval=None):
    """Ingest each CSV export that arrives in a directory exactly once."""
    jobs.ingest_exports(watch_exports(spark, source), Sink(output, interval)).wait()


@command
def stream_text_features(spark, source, output, *, interval=None):
    """Append the text features of incoming reviews."""
    reviews = watch_table(spark, source, TABLES["reviews"])
    jobs.append_text_features(reviews, Sink(output, interval)).wait()


@command
def stream_item_profiles(spark, source, output, *, interval=None):
    """Update the item profiles as reviews arrive."""
    reviews = watch_table(spark, source, TABLES["reviews"])
    jobs.maintain_item_profiles(reviews, Sink(output, interval)).wait()


@command
def stream_answers(spark, source, model, output, *, interval=None):
    """Score a stream of single-text requests."""
    requests = watch_table(spark, source, TABLES["predict_requests"])
    jobs.answer_request_stream(
        requests, _load_text_model(spark, model), Sink(output, interval)
    ).wait()


@command
def stream_monitor(spark, source, model, output, *, interval=None):
    """Update hourly traffic, rejections and mean predictions as requests arrive."""
    requests = watch_table(spark, source, TABLES["predict_requests"])
    jobs.monitor_predictions(
        requests, _load_text_model(spark, model), Sink(output, interval)
    ).wait()


@command
def stream_run_accuracy(spark, source, output, *, interval=None):
    """Update each run's accuracy as its held-out predictions arrive."""
    predictions = watch_table(spark, source, TABLES["run_predictions"])
    jobs.maintain_run_accuracy(predictions, Sink(output, interval)).wait()


@command
def query(spark, name, data_dir, output):
    """Run a predefined query over a data directory and write the result."""
    module_name, _, function_name = name.partition(".")
    try:
        query_fn = getattr(
            import_module(f"starsift.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise InputError(f"There is no query named {name!r}") from error
    overwrite_table(query_fn(spark, data_dir), output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per registered command."""
    parser = argparse.ArgumentParser(
        prog="starsift", description="Review analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
                continue
            param_default = parameter.default
            is_option_group = isinstance(param_default, Options)
            defaults = (
                asdict(param_default)
                if is_option_group
                else {parameter.name: param_default}
            )
            for option, default in defaults.items():
                flag = "--" + option.replace("_", "-")
                subparser.add_argument(flag, default=default, **ARGUMENTS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    try:
        if training_args := {
            name: args.pop(name) for name in asdict(Options()) if name in args
        }:
            args["options"] = Options(**training_args)
        COMMANDS[args.pop("command")](build_session(), **args)
    except StarsiftError as error:
        print(f"starsift: {error}", file=sys.stderr)
        return 1
    return 0


def _load_text_model(spark: SparkSession, path: str) -> TextModel:
    if exists(spark, table_path(path, "saved_models")):
        return ModelCatalog.open(spark, path).load()
    return load_model(spark, TextModel, path)


def _load_encoder(spark: SparkSession, path: str) -> Encoder:
    if exists(spark, table_path(path, "encoder_weights")):
        return Encoder.open(spark, path)
    return load_model(spark, Encoder, path)
