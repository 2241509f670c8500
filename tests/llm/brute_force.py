"""Brute-force reference implementations used to verify the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np

Texts = Mapping[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def remove_duplicate_spans(texts: Texts, n: int) -> dict[int, list[str]]:
    """Return each document's words, excluding n-grams also found in a document with a lower ID."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = get_ngrams(words, n)
        duplicate_indices = {
            i + j for i, ngram in enumerate(ngrams) if ngram in seen for j in range(n)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_indices
        ]
        seen.update(ngrams)
    return deduplicated


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(get_ngrams(words, min(shingle_size, len(words)))) if words else set()


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its degree and the smallest ID in its connected component."""
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return {node: (len(neighbours[node]), roots[node]) for node in roots}


def jaccard_groups(
    texts: Texts, shingle_size: int, threshold: str
) -> dict[int, tuple[int, int, int]]:
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (src, dst)
        for src, dst in combinations(shingles, 2)
        if (intersection := shingles[src] & shingles[dst])
        and len(intersection)
        >= Fraction(threshold) * len(shingles[src] | shingles[dst])
    ]
    return {
        node: (len(shingles[node]), *degree_and_root)
        for node, degree_and_root in find_connected_components(shingles, edges).items()
    }


def cosine_groups(vectors: Mapping[int, list | None], threshold: float) -> dict:
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector)
        for vec_id, vector in vectors.items()
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    }
    edges = [
        (src, dst)
        for src, dst in combinations(unit_vectors, 2)
        if len(unit_vectors[src]) == len(unit_vectors[dst])
        and unit_vectors[src] @ unit_vectors[dst] >= threshold
    ]
    return find_connected_components(vectors, edges)


def compute_quality_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = get_ngrams(words, 5)
    counts = Counter(ngrams)
    repeated_indices = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
    }


def compute_mix_targets(
    sizes: Mapping, weights: Mapping, budget_ratio: float = 1, max_epochs: int = 3
) -> dict:
    """Allocate the word budget by weight, redistributing excess until no source exceeds its cap."""
    capped = {}
    while True:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[name] for name in sizes if name not in capped) or 1
        targets = {
            name: remaining_budget * weights[name] / total_weight
            for name in sizes
            if name not in capped
        }
        limits = {name: max_epochs * sizes[name] for name in targets}
        newly_capped = {
            name: limit for name, limit in limits.items() if targets[name] > limit
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def detect_licenses(
    text: str | None, templates: Mapping[str, Sequence[str]]
) -> list[str]:
    """Return the licenses for which the text contains at least 80% of any template's shingles."""

    def extract_shingles(passage: str) -> set[tuple[str, ...]]:
        return set(get_ngrams(re.findall(r"[^\W_]+", passage.lower()), 3))

    text_shingles = extract_shingles(text or "")
    return sorted(
        name
        for name, variants in templates.items()
        if any(
            5 * len(expected & text_shingles) >= 4 * len(expected)
            for expected in map(extract_shingles, variants)
        )
    )


def fit_witten_bell(training_urls: Iterable[str], order: int):
    """Fit a character n-gram model with Witten-Bell smoothing.

    Return a function that computes the mean log-probability of a URL's characters and end token.
    """

    def get_char_ngrams(url: str) -> list[str]:
        return [
            "".join(chars)
            for chars in get_ngrams("\x02" * (order - 1) + url + "\x03", order)
        ]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in training_urls for ngram in get_char_ngrams(url)):
        for start in range(order):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def estimate_probability(ngram: str) -> float:
        if not ngram:
            return 1 / 256
        counts = counts_by_context[ngram[:-1]]
        backoff_prob = estimate_probability(ngram[1:])
        num_distinct = len(counts)
        return (
            (counts[ngram[-1]] + num_distinct * backoff_prob)
            / (counts.total() + num_distinct)
            if counts
            else backoff_prob
        )

    return lambda url: np.mean(
        [math.log(estimate_probability(ngram)) for ngram in get_char_ngrams(url)]
    )
