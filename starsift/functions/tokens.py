"""Tokenization and n-gram expressions that return array columns."""

from collections.abc import Sequence
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of two or more Unicode letters, numbers or underscores.
MIN_TOKEN_LENGTH = 2
_WORD_CHARACTERS = r"\p{L}\p{N}_"


def whitespace_words(text: Column) -> Column:
    """Split on each whitespace character and drop trailing empty tokens.

    Whitespace-only text yields no tokens, whereas an empty string yields one empty token.
    """
    words = F.split(F.rtrim(F.regexp_replace(text, r"[\t\n\x0B\f\r]", " ")), " ")
    return F.when(text.rlike(r"\A\s++\z"), F.array().cast("array<string>")).otherwise(
        words
    )


def word_tokens(text: Column) -> Column:
    """Lowercase the text and extract its tokens in order."""
    token_pattern = f"[{_WORD_CHARACTERS}]{{{MIN_TOKEN_LENGTH},}}"
    return F.regexp_extract_all(F.lower(text), F.lit(token_pattern), 0)


def normalize_for_tokenizing(text: Column) -> Column:
    """Lowercase the text and replace each non-token character with a space."""
    # Check the most common characters by table lookup before trying the Unicode classes.
    separator_pattern = f"[[^{ascii_lowercase} ]&&[^{_WORD_CHARACTERS}]]"
    return F.regexp_replace(F.lower(text), separator_pattern, " ")


def remove_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Filter out stop words, preserving token order and duplicates."""
    if not stop_words:
        return tokens
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))


def append_bigrams(tokens: Column) -> Column:
    """Return the tokens followed by their space-joined bigrams."""

    def add_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.array_size(words))
        bigrams = F.transform(
            next_words, lambda word, i: F.concat(words[i], F.lit(" "), word)
        )
        return F.concat(words, bigrams)

    # Bind the tokens to a lambda variable so they are evaluated once per row. With a direct
    # reference, the optimizer may inline the expression and re-evaluate it for every bigram.
    return F.transform(F.array(tokens), add_bigrams)[0]


def extract_terms(text: Column, stop_words: Sequence[str], ngram_max: int) -> Column:
    """Tokenize for the text models, remove stop words and append bigrams if ``ngram_max`` is 2."""
    tokens = remove_stop_words(word_tokens(text), stop_words)
    return append_bigrams(tokens) if ngram_max == 2 else tokens
