"""Text cleaning and counting. Whitespace means U+0009 to U+000D and the space character."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java matches an enumerated regex character class with one table lookup. Using ranges
# compiles to a chain of checks instead, which makes cleaning about twice as slow.
_PLAIN_CHARACTERS = ascii_letters + digits + r" \t\n\x0B\f\r"
# The second alternative in each tag pattern consumes an unclosed "<" and the remaining text,
# which the replacement restores. This avoids rescanning the text from every unclosed "<".
_TAG_PATTERN = r"<[^>]*+>|(<[^>]*+)"
_NON_EMPTY_TAG_PATTERN = r"<[^>]++>|<([^>]++)"


def normalize_text(text: Column) -> Column:
    """Lowercase and keep only ASCII letters, digits and whitespace. Null becomes ``""``."""
    return F.coalesce(
        F.regexp_replace(F.lower(text), f"[^{_PLAIN_CHARACTERS}]", ""), F.lit("")
    )


def remove_tags(text: Column) -> Column:
    """Remove tags, from each ``<`` through the next ``>``, including multiline tags."""
    return F.when(
        text.contains("<"), F.regexp_replace(text, _TAG_PATTERN, "$1")
    ).otherwise(text)


def strip_markup(text: Column) -> Column:
    """Remove tags, replace remaining symbols with spaces and lowercase, without trimming."""
    return F.lower(F.regexp_replace(remove_tags(text), f"[^{_PLAIN_CHARACTERS}]", " "))


def strip_markup_spaced(text: Column) -> Column:
    """Lowercase and replace each tag and symbol with a space to preserve word boundaries."""
    tags_replaced = F.regexp_replace(text, _NON_EMPTY_TAG_PATTERN, " $1")
    without_tags = F.when(text.contains("<"), tags_replaced).otherwise(text)
    return F.regexp_replace(F.lower(without_tags), f"[^_{_PLAIN_CHARACTERS}]", " ")


def word_count(text: Column) -> Column:
    """Count the tokens between whitespace runs, including leading and trailing empty tokens."""
    return F.array_size(F.split(text, r"\s+"))


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of a single ASCII character."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))
