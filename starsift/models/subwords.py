"""Uncased WordPiece encoding of text columns."""

import string
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from starsift.errors import ModelError
from starsift.models.arrays import lengths_to_offsets, to_lists
from starsift.runtime import collect_bounded

MAX_LENGTH = 512
MAX_SUBWORDS = 1_000_000
PAD = "[PAD]"
UNKNOWN = "[UNK]"
START = "[CLS]"
END = "[SEP]"

# Control and format characters (except tab, LF and CR), plus the replacement character.
_INVISIBLE_PATTERN = r"(?![\t\n\r])[\p{Cc}\p{Cf}\x{FFFD}]"
# Unicode ranges that contain assigned code points other than private-use ones.
_CODE_POINT_RANGES = (range(0x40000), range(0xE0000, 0xE1000))


def _classify_character(character: str) -> str | None:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.name(character, "").startswith("CJK "):
        return "word"
    if category[0] == "P" or character in string.punctuation:
        return "word"
    return "mark" if category == "Mn" else None


def _character_classes() -> dict[str, str]:
    """Build regex classes for nonspacing marks (``mark``) and single-character words (``word``).

    The tokenizer library's built-in tables are based on a much older version of Unicode.
    """
    ranges = {"word": "", "mark": ""}
    for char_class, chars in groupby(
        map(chr, chain(*_CODE_POINT_RANGES)), _classify_character
    ):
        if char_class:
            code_points = list(map(ord, chars))
            ranges[char_class] += rf"\x{{{code_points[0]:X}}}-\x{{{code_points[-1]:X}}}"
    return {char_class: f"[{pattern}]" for char_class, pattern in ranges.items()}


_CHARACTER_CLASSES = _character_classes()


def _tokenize_by_distinct_words(
    texts: pa.Array, tokenize: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Tokenise texts, processing each distinct space-separated word once. No token spans words."""
    words = pc.split_pattern(texts, " ")
    dict_encoded = words.flatten().dictionary_encode()
    tokens = tokenize(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        tokens.offsets.take(words.offsets), tokens.flatten()
    )


@dataclass(frozen=True, eq=False)
class Subwords:
    """A subword vocabulary. A token's *index* is its position in ``tokens``, not its ID."""

    tokens: Sequence[str]
    token_ids: np.ndarray

    def __post_init__(self) -> None:
        if missing := [
            token for token in (PAD, UNKNOWN, START, END) if token not in self.tokens
        ]:
            raise ModelError(
                f"The subword vocabulary lacks the special token(s) {missing}"
            )
        if None in self.tokens or len(set(self.tokens)) != len(self.tokens):
            raise ModelError("Subword tokens must be filled and unique")

    @classmethod
    def from_table(cls, vocabulary: DataFrame) -> "Subwords":
        """Load the vocabulary from a table of ``token_id, token``."""
        tokens_df = vocabulary.select("token", "token_id")
        table = collect_bounded(tokens_df, MAX_SUBWORDS, "The subword vocabulary")
        return cls(table["token"].to_pylist(), table["token_id"].to_numpy())

    def indices(self, text: Column, max_length: int = MAX_LENGTH) -> Column:
        """Return up to ``max_length`` unpadded token indices, including ``[CLS]`` and ``[SEP]``."""

        def subword_indices(texts: pa.Array) -> pa.Array:
            return to_lists(*self.encode(texts, max_length))

        return F.arrow_udf(subword_indices, "array<int>")(text)

    def with_fixed_length(
        self, df: DataFrame, text: Column, max_length: int = MAX_LENGTH
    ) -> DataFrame:
        """Add ``input_ids`` and ``attention_mask``, both padded to ``max_length``."""

        def subword_ids(batch: pa.Array) -> pa.Array:
            indices, lengths = self.encode(batch, max_length)
            return to_lists(self.token_ids[indices], lengths)

        # Most of a row is padding, so it is added in the JVM rather than sent from Python.
        size = F.size("input_ids")
        pad_id = F.lit(int(self.token_ids[self.tokens.index(PAD)])).cast("bigint")
        mask = F.concat(
            F.array_repeat(F.lit(1), size), F.array_repeat(F.lit(0), max_length - size)
        )
        padded_ids = F.concat("input_ids", F.array_repeat(pad_id, max_length - size))
        unpadded_df = df.withColumn(
            "input_ids", F.arrow_udf(subword_ids, "array<bigint>")(text)
        )
        return unpadded_df.withColumns(
            {"input_ids": padded_ids, "attention_mask": mask}
        )

    def encode(self, texts: pa.Array, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch on an executor, returning flattened token indices and sequence lengths."""
        token_indices, counts = self._pieces(texts.fill_null(""))
        lengths = np.minimum(counts, max_length - 2) + 2
        offsets = lengths_to_offsets(lengths)
        encoded = np.full(offsets[-1], -1, np.int32)
        encoded[offsets[:-1]] = self.tokens.index(START)
        encoded[offsets[1:] - 1] = self.tokens.index(END)
        positions = np.arange(len(token_indices)) - np.repeat(
            lengths_to_offsets(counts)[:-1], counts
        )
        encoded[encoded < 0] = token_indices[positions < max_length - 2]
        return encoded, lengths

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise each distinct word once, regardless of ASCII case and adjacent punctuation."""

        def split_and_tokenize(raw_words: pa.Array) -> pa.ListArray:
            words = pc.replace_substring_regex(
                pc.ascii_lower(raw_words), "[[:punct:]]", r" \0 "
            )
            return _tokenize_by_distinct_words(words, self._word_pieces)

        tokens = _tokenize_by_distinct_words(texts, split_and_tokenize)
        return tokens.flatten().to_numpy(), tokens.value_lengths().to_numpy()

    def _word_pieces(self, words: pa.Array) -> pa.ListArray:
        """Tokenise words, with a fast path for printable ASCII.

        Those words are already normalised and split, which is most of the tokenisation cost.
        """
        is_ascii = pc.match_substring_regex(words, "^[!-~]*$").to_numpy(
            zero_copy_only=False
        )
        results = []
        for tokenizer, mask in (
            (self._tokenizer(), ~is_ascii),
            (self._word_cutter(), is_ascii),
        ):
            encoding = tokenizer.encode(
                words.filter(mask).to_pylist(), is_pretokenized=True
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=mask.sum()
            )
            results.append(to_lists(np.array(encoding.ids, np.int32), lengths))
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(is_ascii, kind="stable"))
        )

    def _word_cutter(self) -> Tokenizer:
        vocabulary = {token: index for index, token in enumerate(self.tokens)}
        return Tokenizer(models.WordPiece(vocabulary, unk_token=UNKNOWN))

    def _tokenizer(self) -> Tokenizer:
        tokenizer = self._word_cutter()
        tokenizer.normalizer = normalizers.Sequence(
            [
                normalizers.Replace(Regex(_INVISIBLE_PATTERN), ""),
                normalizers.NFD(),
                normalizers.Replace(Regex(_CHARACTER_CLASSES["mark"]), ""),
                normalizers.Lowercase(),
            ]
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.Split(Regex(_CHARACTER_CLASSES["word"]), "isolated"),
            ]
        )
        return tokenizer
