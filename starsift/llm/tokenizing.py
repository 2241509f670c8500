"""Batch tokenization with ``tokenizers``, encoding each distinct word only once where possible."""

import json
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starsift.llm.words import sanitize_utf8, get_bytes_and_offsets, split_bytes

ID_BYTES = 4

_WORDS_PER_CALL = 128
_MAX_CACHED_WORDS = 1_000_000
# The second-to-last byte of each multi-byte UTF-8 whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


@dataclass
class BatchTokenizer:
    """A tokenizer wrapper that caches token ids per word.

    ``token_bytes`` holds each token's length in bytes, or is ``None`` if words cannot be encoded
    independently. The cache keeps the first words seen, which include all the common ones.
    """

    tokenizer: Tokenizer
    token_bytes: np.ndarray | None
    known: pa.RecordBatch | None = None

    @classmethod
    def parse(cls, tokenizer_json: str) -> "BatchTokenizer":
        """Load a tokenizer from JSON, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not _is_plain_byte_level_bpe(json.loads(tokenizer_json)):
            return cls(tokenizer, None)
        vocabulary = tokenizer.get_vocab()
        token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        return cls(tokenizer, token_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets delimiting texts.

        No special tokens are added, and a null text produces no tokens.
        """
        data, offsets = get_bytes_and_offsets(sanitize_utf8(texts))
        if self.token_bytes is None:
            ids = [self._ids(text) for text in split_bytes(data, offsets).to_pylist()]
            return np.concatenate(ids), np.cumsum([0, *map(len, ids)])
        word_offsets = _find_word_boundaries(data, offsets)
        words = split_bytes(data, word_offsets).dictionary_encode()
        ids, bounds = get_bytes_and_offsets(
            self._recall_words(words.dictionary).take(words.indices)
        )
        return ids.view("<u4"), bounds[word_offsets.searchsorted(offsets)] // ID_BYTES

    def _ids(self, text: bytes) -> np.ndarray:
        (encoded,) = self.tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoded.ids, "<u4")

    def _recall_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        cache = self.known or pa.record_batch({"word": words[:0], "ids": words[:0]})
        indices = pc.index_in(words, cache["word"]).fill_null(-1).to_numpy().copy()
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(cache) + np.arange(len(misses))
        new_entries = pa.record_batch(
            {"word": misses, "ids": self._encode_words(misses)}
        )
        cache = pa.concat_batches([cache, new_entries])
        self.known = cache[:_MAX_CACHED_WORDS]
        return cache["ids"].take(indices)

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return each word's token ids as bytes, batching words where no token can span them."""
        data, offsets = get_bytes_and_offsets(words)
        inner = offsets[1:-1]
        is_split = np.ones(len(offsets), bool)
        is_split[1:-1] = ~np.isin(
            inner, _find_word_boundaries(data, offsets[[0, -1]]), kind="table"
        )
        is_split[::_WORDS_PER_CALL] = True
        batches = split_bytes(data, offsets[is_split]).to_pylist()
        ids = np.concatenate([np.zeros(0, "<u4"), *map(self._ids, batches)])
        token_offsets = np.concatenate([[0], np.cumsum(self.token_bytes[ids])])
        return split_bytes(
            ids.view(np.uint8), token_offsets.searchsorted(offsets) * ID_BYTES
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE, which starts a new token at the space before a word."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    safe_chars = set(string.ascii_letters + string.digits + string.punctuation) - set(
        ",."
    )
    return (
        config.get("normalizer") is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            set(token["content"]) <= safe_chars
            and not token["lstrip"]
            and not token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``offsets`` plus positions where byte-level BPE is guaranteed to start a new token.

    These are a space or line feed that starts a run of whitespace, and a comma or period
    after a lowercase ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    prev2 = data[:-2]
    prev = data[1:-1]
    curr = data[2:]
    starts_whitespace = ((curr == ord(" ")) | (curr == ord("\n"))) & (prev > ord(" "))
    for byte in _UNICODE_SPACE_BYTES:
        starts_whitespace &= prev2 != byte
    ends_word = ((curr == ord(",")) | (curr == ord("."))) & (
        prev - np.uint8(ord("a")) < 26
    )
    is_boundary[2:-1] = starts_whitespace | ends_word
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
