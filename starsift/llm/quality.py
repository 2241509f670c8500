"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.frames import WORD_PATTERN, text_or_empty, with_struct_fields

REPEAT_NGRAM_SIZE = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on that the this to was with
    als auch auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec ce dans de du en est et il la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()

# The ratios available to rules, as (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = sorted({count for ratio in RATIOS.values() for count in ratio})


@dataclass(frozen=True)
class QualityRule:
    """Bounds on a count or ratio, for texts of at least ``from_words`` words."""

    measure: str
    low: float = 0
    high: float = float("inf")
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(
                f"Unknown measure {self.measure!r}; choose from {[*COUNTS, *RATIOS]}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether a struct of :data:`COUNTS` violates the rule, treating 0/0 as 0."""
        if self.measure in RATIOS:
            numerator, denominator = RATIOS[self.measure]
            value = counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        else:
            value = counts[self.measure]
        return (counts["n_words"] >= self.from_words) & ~value.between(
            self.low, self.high
        )


DEFAULT_RULES = (
    QualityRule("n_words", low=10, high=100_000),
    QualityRule("mean_word_length", low=3, high=10, from_words=20),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("stop_word_ratio", low=0.04, from_words=50),
    QualityRule("repeat_word_ratio", high=0.2),
    QualityRule("capital_ratio", high=0.5),
    QualityRule("dup_line_ratio", high=0.3),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's :data:`COUNTS`, ``failed_rules`` and ``kept`` (true if no rule failed).

    There is no shuffle and no UDF, so this also works on streaming DataFrames. Only lines that
    contain a word are counted. ``n_repeat_words`` counts the words covered by 5-grams that occur
    more than once in the text. Pass custom ``stop_words`` for languages beyond the four built in.

    Bounds are inclusive. A null text is treated as empty, with all counts 0; long texts are not
    truncated. Each row is evaluated independently, regardless of duplicates or nulls in other
    columns. Other columns pass through unless an added column has the same name. Empty input
    returns an empty DataFrame.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = [F.when(rule.is_broken(counts), rule.measure) for rule in rules]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        count_cols = [counts[name].alias(name) for name in COUNTS]
        return F.struct(
            *count_cols,
            failed.alias("failed_rules"),
            (F.size(failed) == 0).alias("kept"),
        )

    return with_struct_fields(
        docs,
        _let(_compute_text_counts(text_or_empty(), sorted(stop_words)), evaluate_rules),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, which is evaluated once per row however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _compute_text_counts(text: Column, stop_words: list[str]) -> Column:
    def build_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count_marked_lines(lines, F.startswith, ["-", "*", "•"]),
            "n_ellipsis_lines": _count_marked_lines(lines, F.endswith, ["...", "…"]),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(F.struct(words.alias("words"), lines.alias("lines")), build_counts)


def _count_marked_lines(
    lines: Column, match_fn: Callable[[Column, Column], Column], markers: list[str]
) -> Column:
    def has_marker(line: Column) -> Column:
        return F.array_max(
            F.array(*(match_fn(line, F.lit(marker)) for marker in markers))
        )

    return F.size(
        F.filter(lines, lambda line: _let(F.btrim(line, F.lit(" \t\r")), has_marker))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting the n-grams.

    Most texts have no duplicates, so a much cheaper check for distinct hashes runs first.
    """
    num_ngrams = F.size(words) - (REPEAT_NGRAM_SIZE - 1)
    starts = F.sequence(F.lit(0), num_ngrams - 1)

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_NGRAM_SIZE)

    def build_ngram_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", ngram_at(start)).alias("run"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            neighbours = [
                F.get(sorted_ngrams, index + offset)["run"] for offset in (-1, 1)
            ]
            return entry["run"].isin(*neighbours)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def non_overlapping_length(start: Column, index: Column) -> Column:
            return F.least(
                F.get(duplicate_starts, index + 1) - start, F.lit(REPEAT_NGRAM_SIZE)
            )

        return F.aggregate(
            F.transform(duplicate_starts, non_overlapping_length),
            F.lit(0),
            lambda acc, n: acc + n,
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(ngram_at(start)))
    exact_count = _let(
        _let(
            F.sort_array(F.transform(starts, build_ngram_entry)), find_duplicate_starts
        ),
        count_covered_words,
    )
    return (
        F.when(num_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(exact_count)
    )
