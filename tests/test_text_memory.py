"""Test that tasks process text in bounded chunks regardless of the session's Arrow batch size."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsift import runtime
from starsift.models import linear
from starsift.models.linear import SOFTMAX, Classifier, TextModel
from starsift.models.log_loss import to_blocks
from starsift.models.tfidf import Tfidf
from starsift.operators import terms

ROWS = 1_200
WORDS = ["good", "poor", "fair"]
REPEATS = 1_000
MAX_BYTES = 1.1 * 2**20


@pytest.fixture
def long_texts(spark):
    """Yield a DataFrame forming one 6 MB batch, where each text repeats the word for its label."""
    label = (F.col("id") % len(WORDS)).cast("int")
    text = F.repeat(F.lit([f"{word} " for word in WORDS])[label], REPEATS)
    with runtime.configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}
    ):
        yield spark.range(0, ROWS, 1, 1).select(
            label.alias("label"), text.alias("text")
        )


@pytest.fixture
def tfidf(monkeypatch):
    """Return a TF-IDF model over WORDS and patch term extraction to fail on oversized input."""
    original_find_terms = terms.find_terms

    def find_terms_with_size_check(texts, *args):
        assert texts.get_total_buffer_size() < MAX_BYTES
        return original_find_terms(texts, *args)

    class SizeCheckedTfidf(Tfidf):
        def features(self, texts):
            return self.weigh(
                find_terms_with_size_check(texts, self.stop_words, self.ngram_max)
            )

    for module in (terms, linear):
        monkeypatch.setattr(module, "find_terms", find_terms_with_size_check)
    return SizeCheckedTfidf(WORDS, np.ones(len(WORDS)), [], 1)


@pytest.mark.usefixtures("tfidf")
def test_terms_are_counted_in_chunks(long_texts):
    rows_per_word = ROWS // len(WORDS)
    expected = [("", ROWS * (2 * REPEATS - 1), ROWS)]
    expected += [(word, rows_per_word * REPEATS, rows_per_word) for word in WORDS]
    expected += [
        (f"{word} {word}", rows_per_word * (REPEATS - 1), rows_per_word)
        for word in WORDS
    ]
    assert sorted(
        terms.count_terms(long_texts, F.col("text"), [], 2).collect()
    ) == sorted(expected)


def test_training_blocks_are_built_in_chunks_and_keep_labels_aligned(long_texts, tfidf):
    blocks = to_blocks(
        long_texts, tfidf.sparse_features(F.col("text")), F.col("label")
    ).collect()
    labels = np.frombuffer(b"".join(block.labels for block in blocks), np.int32)
    indices = np.frombuffer(b"".join(block.indices for block in blocks), np.uint8)
    assert len(blocks) == 2
    assert Counter(zip(labels, indices[1::2], strict=True)) == {
        (label, label + 1): ROWS // len(WORDS) for label in range(len(WORDS))
    }


def test_scoring_runs_in_chunks_and_preserves_row_order(long_texts, tfidf):
    classifier = Classifier(SOFTMAX, [0, 1, 2], np.zeros(3), np.eye(3))
    model = TextModel(tfidf, classifier)
    text = F.col("text")
    predictions = long_texts.select(
        model.predict(text)["label"],
        linear.predict_per_model([model], text)[0]["label"],
        linear.predict_labels(tfidf, [classifier], text)[0],
        tfidf.entries(text)[0]["index"],
    )
    assert predictions.collect() == [(row % len(WORDS),) * 4 for row in range(ROWS)]


def test_chunking_does_not_drop_rows_or_split_texts():
    texts = ["a" * 30, None, "", "b" * 500, *["c" * 20] * 9, "d" * 500]
    chunks = list(runtime.iter_chunks([pa.array(texts)], 100))
    assert pa.concat_arrays(chunks).to_pylist() == texts
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks)
