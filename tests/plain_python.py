"""Naive reference implementations of logic SQL cannot express, independent of starsift code."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np

from tests.support import read_rows


def is_finite(stars: float | None) -> bool:
    return stars is not None and math.isfinite(stars)


def read_usable_reviews(data_dir: str) -> list[dict]:
    return [
        review | {"rating": int(review["overall"])}
        for review in read_rows(data_dir, "reviews")
        if is_finite(review["overall"]) and len(review["reviewtext"] or "") > 10
    ]


def read_labelled_reviews(data_dir: str) -> list[dict]:
    return [
        review for review in read_usable_reviews(data_dir) if 1 <= review["rating"] <= 5
    ]


def read_reviews_with_text(data_dir: str) -> list[dict]:
    return [
        row for row in read_rows(data_dir, "reviews") if row["reviewtext"] is not None
    ]


def stop_words(data_dir: str) -> set[str]:
    return {row["word"] for row in read_rows(data_dir, "stop_words")}


def terms(text: str, stop_word_set: set[str], with_pairs: bool) -> list[str]:
    char_groups = groupby(
        text.lower(), lambda c: c == "_" or unicodedata.category(c)[0] in "LN"
    )
    words = ["".join(chars) for is_word, chars in char_groups if is_word]
    tokens = [word for word in words if len(word) > 1 and word not in stop_word_set]
    return tokens + [" ".join(bigram) for bigram in pairwise(tokens) if with_pairs]


class TfidfVectorizer:
    """Convert texts to dense, L2-normalised TF-IDF vectors."""

    def __init__(
        self, texts: Sequence[str], stop_word_set: set[str], cap: int, with_pairs: bool
    ) -> None:
        self.stop = stop_word_set
        self.with_pairs = with_pairs
        documents = [terms(text, stop_word_set, with_pairs) for text in texts]
        term_freq = Counter(term for document in documents for term in document)
        doc_freq = Counter(term for document in documents for term in set(document))
        candidates = [
            term for term in term_freq if doc_freq[term] >= (2 if with_pairs else 1)
        ]
        self.terms = sorted(candidates, key=lambda term: (-term_freq[term], term))[:cap]
        self.idf = np.array(
            [math.log((len(texts) + 1) / (doc_freq[t] + 1)) + 1 for t in self.terms]
        )

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        term_to_index = {term: index for index, term in enumerate(self.terms)}
        matrix = np.zeros((len(texts), len(term_to_index)))
        for row, text in zip(matrix, texts):
            for term in terms(text, self.stop, self.with_pairs):
                if term in term_to_index:
                    row[term_to_index[term]] += self.idf[term_to_index[term]]
            row /= np.linalg.norm(row) or 1
        return matrix


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class ReferenceLogisticRegression:
    """Regularised logistic regression, with intercepts in the first row of the coefficients.

    The ``softmax`` link is multinomial; ``sigmoid`` fits an independent binary model per column.
    """

    def __init__(
        self, features, labels, link="softmax", penalty="l2", row_weights=1.0
    ) -> None:
        design_matrix = np.column_stack([np.ones(len(features)), features])
        self.rows, self.columns = np.nonzero(design_matrix)
        self.values = design_matrix[self.rows, self.columns]
        self.shape = design_matrix.shape
        self.truth = labels.astype(float)
        self.link = link
        self.penalty = penalty
        self.row_weights = np.reshape(row_weights, (-1, 1))

    def objective(self, coefs: np.ndarray) -> float:
        penalties = np.abs(coefs[1:]) if self.penalty == "l1" else coefs[1:] ** 2 / 2
        return self._loss_and_gradient(coefs)[0] + penalties.sum()

    def solve(self) -> np.ndarray:
        """Fit by accelerated proximal gradient descent, with backtracking and restarts."""
        coefs = lookahead = np.zeros((self.shape[1], self.truth.shape[1]))
        # An intercept affects every row, so it needs a much smaller step size than a term weight.
        step_size = np.vstack([[0.02], np.ones((self.shape[1] - 1, 1))])
        momentum_steps = 0
        while True:
            loss, gradient = self._loss_and_gradient(lookahead)
            updated = self._shrink(lookahead - step_size * gradient, step_size[1:])
            delta = updated - lookahead
            if np.abs(delta / step_size).max() < 1e-3:
                return updated
            upper_bound = loss + (gradient * delta + delta**2 / (2 * step_size)).sum()
            if self._loss_and_gradient(updated)[0] > upper_bound + 1e-9:
                step_size = step_size / 2
                continue
            momentum_steps = (
                momentum_steps + 1
                if (delta / step_size * (updated - coefs)).sum() > 0
                else 0
            )
            coefs, lookahead = updated, updated + momentum_steps / (
                momentum_steps + 3
            ) * (updated - coefs)

    def _shrink(self, coefs: np.ndarray, step_size: np.ndarray) -> np.ndarray:
        weights = coefs[1:]
        if self.penalty == "l1":
            return np.vstack(
                [coefs[:1], weights - np.clip(weights, -step_size, step_size)]
            )
        return np.vstack([coefs[:1], weights / (1 + step_size)])

    def _loss_and_gradient(self, coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = self._product(self.rows, self.columns, coefs, self.shape[0])
        if self.link == "softmax":
            probabilities = softmax(logits)
            losses = -self.truth * np.log(probabilities + 1e-300)
        else:
            probabilities = np.exp(-np.logaddexp(0, -logits))
            losses = np.logaddexp(0, logits) - self.truth * logits
        residuals = self.row_weights * (probabilities - self.truth)
        gradient = self._product(self.columns, self.rows, residuals, self.shape[1])
        return (self.row_weights * losses).sum(), gradient

    def _product(
        self, target_idx, source_idx, matrix: np.ndarray, num_rows: int
    ) -> np.ndarray:
        sums = [
            np.bincount(target_idx, self.values * column[source_idx], num_rows)
            for column in matrix.T
        ]
        return np.column_stack(sums)


def tokenize_on_whitespace(text: str, stop_word_set: set[str]) -> list[str]:
    clean_text = re.sub(r"[^a-zA-Z0-9\t-\r ]", " ", re.sub("<[^>]*>", "", text)).lower()
    words = re.split(r"[\t-\r ]", clean_text)
    while clean_text and words and not words[-1]:
        words.pop()
    return [word for word in words if word not in stop_word_set]


def murmur3(data: bytes, seed: int = 42) -> int:
    """Return the signed 32-bit x86 MurmurHash3 of ``data``."""
    mask = 0xFFFFFFFF

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 32 - bits) & mask

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = rotate_left(state, 13) * 5 + 0xE6546B64 & mask
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    state ^= state >> 16
    return state - (state >> 31 << 32)


def tokenize_subwords(text: str, vocabulary: Mapping[str, object]) -> list[str]:
    """Return at most 510 WordPiece tokens, wrapped in ``[CLS]`` and ``[SEP]``."""
    category = unicodedata.category
    valid_chars = (c for c in text if c in "\t\n\r" or category(c) not in ("Cc", "Cf"))
    decomposed = unicodedata.normalize(
        "NFD", "".join(valid_chars).replace("\ufffd", "")
    )
    clean_text = "".join(c for c in decomposed if category(c) != "Mn").lower()

    def is_punctuation_or_cjk(c: str) -> bool:
        is_punctuation = category(c)[0] == "P" or (
            c.isascii() and category(c)[0] == "S"
        )
        return is_punctuation or unicodedata.name(c, "").startswith("CJK UNIFIED")

    def split_word(word: str) -> list[str]:
        subwords, remaining = [], word
        while remaining:
            prefix = "##" if subwords else ""
            match_ends = [
                end
                for end in range(1, len(remaining) + 1)
                if prefix + remaining[:end] in vocabulary
            ]
            if not match_ends or len(word) > 100:
                return ["[UNK]"]
            subwords.append(prefix + remaining[: match_ends[-1]])
            remaining = remaining[match_ends[-1] :]
        return subwords

    words = "".join(
        f" {c} " if is_punctuation_or_cjk(c) else c for c in clean_text
    ).split()
    return [
        "[CLS]",
        *[token for word in words for token in split_word(word)][:510],
        "[SEP]",
    ]


class ReferenceEncoder:
    """Run the stored encoder on one text at a time."""

    def __init__(self, data_dir: str) -> None:
        self.vocabulary = {
            row["token"]: row for row in read_rows(data_dir, "subword_vocab")
        }
        rows = sorted(
            read_rows(data_dir, "encoder_weights"), key=lambda row: row["row_no"]
        )
        self.tensors = {
            name: np.array([row["weights"] for row in rows if row["tensor"] == name])
            for name in {row["tensor"] for row in rows}
        }

    def column(self, text: str, name: str) -> list:
        return [
            self.vocabulary[token][name]
            for token in tokenize_subwords(text, self.vocabulary)
        ]

    def state(self, text: str) -> np.ndarray:
        x = np.array(self.column(text, "embedding"))
        x += self.tensors["position"][: len(x)]
        queries, keys, values = (
            x @ self.tensors[name].T for name in ("query", "key", "value")
        )
        return np.tanh(x[0] + softmax(keys @ queries[0] / 4) @ values)

    def logits(self, text: str) -> np.ndarray:
        return self.tensors["head"] @ self.state(text) + self.tensors["head_bias"][0]
