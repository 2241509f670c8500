"""Rule-based URL filtering with a character n-gram classifier as fallback, in pure Spark SQL.

URLs that the rules allow or block serve as labelled examples. Each class gets a character-level
Markov model that interpolates all orders with Witten-Bell smoothing. The model tables grow with
the data, so they are joined and never collected. A URL's score is its mean per-character
log-likelihood ratio, calibrated on held-out examples.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.frames import hash_fraction, checkpoint_and_cleanup, text_or_empty
from starsift.operators.joins import KEY_ROWS, Lookup
from starsift.runtime import collect_aggregates

ALLOW, BLOCK = VERDICTS = ("allow", "block")
CALIBRATION_FRACTION = 0.2

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lower-case host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(
                f"A verdict must be one of {VERDICTS}, not {self.verdict!r}"
            )

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 5,
    min_probability: float = 0.5,
) -> DataFrame:
    """Classify each ``url`` as allowed or blocked.

    Returns ``page_id, url, host, path, rule, log_ratio, probability, verdict``.

    The longest matching rule applies, and block rules win ties. An unmatched URL is allowed if
    its calibrated ``probability`` of the allow class, assuming equal priors, is at least
    ``min_probability``. If either class has no training examples, every probability is 0.5.

    A null or empty URL, or one without ``://``, has an empty host and path and is blocked. Long
    URLs are not truncated. Every row is classified, including duplicates and rows with null ids.
    Other columns are ignored. Empty input produces empty output.
    """
    if order < 1:
        raise ValueError("order must be positive")
    url = text_or_empty("url")
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    # Page ids may be null or duplicated, so use a surrogate key and checkpoint to keep it stable.
    labelled = checkpoint_and_cleanup(
        parsed.withColumn("best", _longest_matching_rule(rules)).select(
            *parsed.columns,
            "best.rule",
            F.col("best.verdict").alias("example"),
            (hash_fraction("url") < CALIBRATION_FRACTION).alias("is_held_out"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    train_label = F.when(~F.col("is_held_out"), F.col("example"))
    ngrams = labelled.select(
        "row",
        train_label.alias("learned"),
        _explode_char_ngrams(url, order).alias("gram"),
    )
    class_counts = [
        F.count_if(F.col("learned") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    counts = checkpoint_and_cleanup(
        ngrams.groupBy("gram").agg(*class_counts, F.count("*").alias(KEY_ROWS))
    )

    model = Lookup.of(ngram_log_ratios(counts, order), "gram")
    ratios_by_row = model.attach_to(ngrams.drop("learned"), "row").groupBy("row")
    mean_log_ratio = F.avg("log_ratio").cast("double").alias("log_ratio")
    scored = checkpoint_and_cleanup(
        labelled.join(ratios_by_row.agg(mean_log_ratio), "row")
    )

    has_both_classes = all(
        collect_aggregates(
            counts, **{verdict: F.sum(verdict) for verdict in VERDICTS}
        ).values()
    )
    probability = (
        _fit_gaussian_calibration(scored.filter("is_held_out"))
        if has_both_classes
        else F.lit(0.5)
    )
    is_predicted_allow = (F.col("host") != "") & (probability >= min_probability)
    verdict = F.coalesce("example", F.when(is_predicted_allow, ALLOW).otherwise(BLOCK))
    prediction_cols = [probability.alias("probability"), verdict.alias("verdict")]
    return scored.select(*parsed.columns, "rule", "log_ratio", *prediction_cols)


def ngram_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the allow/block log-likelihood ratio of each n-gram's last character in context.

    ``counts`` holds every ``gram`` to be scored, with its count in each class. Probabilities are
    interpolated one order at a time. Each context and each join key has at most one row per
    character, so group sizes stay bounded. The ratio is a decimal so that sums are deterministic.
    """
    count_sums = [F.sum(name).alias(name) for name in (*VERDICTS, KEY_ROWS)]
    suffixes = (
        counts.withColumn("size", F.explode(F.sequence(F.lit(1), F.lit(order))))
        .groupBy("size", F.right("gram", "size").alias("gram"))
        .agg(*count_sums)
    )
    context = Window.partitionBy(F.left("gram", F.col("size") - 1))
    for verdict in VERDICTS:
        total, distinct = F.sum(verdict).over(context), F.count_if(
            F.col(verdict) > 0
        ).over(context)
        suffixes = suffixes.withColumns(
            {f"seen_{verdict}": total, f"kinds_{verdict}": distinct}
        )
    suffixes = checkpoint_and_cleanup(suffixes)

    def interpolate(verdict: str) -> Column:
        total, distinct, lower_order_prob = (
            F.col(f"{prefix}_{verdict}") for prefix in ("seen", "kinds", "p")
        )
        smoothed = F.try_divide(
            F.col(verdict) + distinct * lower_order_prob, total + distinct
        )
        return F.coalesce(smoothed, lower_order_prob).alias(f"p_{verdict}")

    uniform = {
        f"p_{verdict}": F.lit(_UNSEEN_CHARACTER_PROBABILITY) for verdict in VERDICTS
    }
    ngrams = suffixes.filter(F.col("size") == 1).withColumns(uniform)
    for size in range(2, order + 1):
        lower_order = ngrams.select(
            F.col("gram").alias("tail"), *map(interpolate, VERDICTS)
        )
        tail = F.substring("gram", 2, size)
        higher_order = suffixes.filter(F.col("size") == size).withColumn("tail", tail)
        ngrams = higher_order.join(lower_order, "tail")
    log_ratio = F.log(interpolate(ALLOW) / interpolate(BLOCK)).cast("decimal(12, 8)")
    return ngrams.select("gram", KEY_ROWS, log_ratio.alias("log_ratio"))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        rule_struct = F.struct(name.alias("rule"), verdict.alias("verdict"))
        return F.when(rule.fits(F.col("host"), F.col("path")), rule_struct)

    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(match_rule, ranked), no_match)


def _explode_char_ngrams(url: Column, order: int) -> Column:
    """Explode a URL into overlapping character n-grams, padded with start and end markers."""
    padded = F.concat(F.lit(_START * (order - 1)), url, F.lit(_END))
    return F.explode(F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}})).")))


def _fit_gaussian_calibration(held_out: DataFrame) -> Column:
    """Return a calibrated probability from equal-variance Gaussians fitted to each class's ratios.

    Falls back to using the log ratio as the log-odds unless the held-out set contains both
    classes and the allow class has the higher mean.
    """
    log_ratio, moments = F.col("log_ratio"), {}
    for verdict in VERDICTS:
        class_ratio = F.when(F.col("example") == verdict, log_ratio)
        moments |= {
            verdict: F.avg(class_ratio),
            f"variance_{verdict}": F.var_pop(class_ratio),
        }
    stats = collect_aggregates(
        held_out, **{name: F.round(value, 9) for name, value in moments.items()}
    )
    log_odds = log_ratio
    if None not in stats.values() and stats[ALLOW] > stats[BLOCK]:
        variance = max((stats["variance_allow"] + stats["variance_block"]) / 2, 1e-4)
        midpoint = (stats[ALLOW] + stats[BLOCK]) / 2
        mean_diff = stats[ALLOW] - stats[BLOCK]
        log_odds = (log_ratio - midpoint) * mean_diff / variance
    return 1 / (1 + F.exp(-log_odds))
