"""Linear text classifiers and their prediction UDFs."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import ModelError
from starsift.models.arrays import lists_to_matrix, matrix_to_lists, to_lists
from starsift.models.tfidf import Tfidf
from starsift.operators.terms import find_terms, apply_text_udf

SOFTMAX, ONE_VS_REST = "softmax", "one_vs_rest"
# Fallback confidence for other model kinds, which do not produce probabilities.
DEFAULT_CONFIDENCE = 0.8
INTERCEPT_TERM = "(intercept)"


@dataclass(frozen=True, eq=False)
class Classifier:
    """A linear classifier with one intercept and one column of ``weights`` per class."""

    kind: str
    classes: Sequence[int]
    intercepts: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        count = len(self.classes)
        if not count or None in self.classes or len(set(self.classes)) != count:
            raise ModelError(f"Classes must be filled and unique, not {self.classes}")
        if self.intercepts.shape != (count,) or self.weights.shape[1:] != (count,):
            raise ModelError(
                f"Intercepts and weights must have one value for {count} classes"
            )
        if not (np.isfinite(self.intercepts).all() and np.isfinite(self.weights).all()):
            raise ModelError("Intercepts and weights must be finite")

    def scores(
        self, row: np.ndarray, index: np.ndarray, value: np.ndarray, rows: int
    ) -> np.ndarray:
        """Compute class scores for ``rows`` sparse vectors given in coordinate (COO) format."""
        sums = [
            np.bincount(row, value * column[index], rows) for column in self.weights.T
        ]
        return np.column_stack(sums) + self.intercepts

    def predict(self, features: Column) -> Column:
        """Predict a label for each sparse MLlib vector in ``features``."""

        def predict_vectors(vectors: pa.Array) -> pa.Array:
            indices = vectors.field("indices")
            values = vectors.field("values")
            entries = (
                pc.list_parent_indices(indices),
                indices.flatten(),
                values.flatten(),
            )
            scores = self.scores(*(array.to_numpy() for array in entries), len(indices))
            return pa.array(self.decide(scores)[0])

        return F.arrow_udf(predict_vectors, "int")(F.unwrap_udt(features))

    def decide(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-scoring class and its confidence. Ties go to the first class."""
        labels = np.asarray(self.classes, np.int32)[scores.argmax(axis=1)]
        if self.kind == ONE_VS_REST:
            scores = -np.logaddexp(0.0, -scores)
        elif self.kind != SOFTMAX:
            return labels, np.full(len(scores), DEFAULT_CONFIDENCE)
        return labels, 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
            axis=1
        )

    def weight_table(self, label: str, feature: str, names: pa.Array) -> pa.Table:
        """Return one row per class and feature. ``names`` lists the intercept, then features."""
        values = np.vstack([self.intercepts, self.weights])
        return pa.table(
            {
                label: np.tile(np.asarray(self.classes, np.int32), len(values)),
                feature: names.take(
                    np.repeat(np.arange(len(values)), len(self.classes))
                ),
                "weight": values.ravel(),
            }
        )


@dataclass(frozen=True, eq=False)
class TextModel:
    """A classifier together with the TF-IDF vocabulary that it was fitted on."""

    tfidf: Tfidf
    classifier: Classifier

    def __post_init__(self) -> None:
        if len(self.classifier.weights) != len(self.tfidf.terms):
            raise ModelError("A model needs one row of weights per vocabulary term")

    def predict(self, text: Column) -> Column:
        """Return a struct of ``label`` and ``confidence``, both null for null text. No shuffle."""

        def predict_text(texts: pa.Array) -> pa.Array:
            entries = self.tfidf.features(texts)
            scores = self.classifier.scores(
                entries.row, entries.term, entries.weight, len(texts)
            )
            null_mask = texts.is_null().to_numpy(zero_copy_only=False)
            fields = [
                pa.array(values, mask=null_mask)
                for values in self.classifier.decide(scores)
            ]
            return pa.StructArray.from_arrays(fields, ["label", "confidence"])

        return apply_text_udf(predict_text, "label int, confidence double", text)

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return ``rating, term, weight`` for each class and term, including ``(intercept)``."""
        names = pa.array([INTERCEPT_TERM, *self.tfidf.terms])
        return spark.createDataFrame(
            self.classifier.weight_table("rating", "term", names)
        )

    def to_record(self) -> dict:
        """Serialise the model to a record for :mod:`starsift.models.store`."""
        return self.tfidf.to_record() | {
            "kind": self.classifier.kind,
            "classes": pa.array(self.classifier.classes, pa.int32()),
            "intercepts": pa.array(self.classifier.intercepts),
            "weights": matrix_to_lists(self.classifier.weights),
        }

    @classmethod
    def from_record(cls, record: dict) -> "TextModel":
        """Deserialise a model from the output of :meth:`to_record`."""
        classes = record["classes"].to_pylist()
        classifier = Classifier(
            kind=record["kind"],
            classes=classes,
            intercepts=record["intercepts"].to_numpy(zero_copy_only=False),
            weights=lists_to_matrix(record["weights"], len(classes), "Term weights"),
        )
        return cls(Tfidf.from_record(record), classifier)


def predict_per_model(models: Sequence[TextModel], text: Column) -> Column:
    """Return an array with each model's :meth:`TextModel.predict` result.

    Models with the same stop words and n-gram size share one tokenisation pass. Those that also
    have the same vocabulary and IDF weights share their features.
    """
    by_config = defaultdict(dict)
    for i, tfidf in enumerate(model.tfidf for model in models):
        by_vocabulary = by_config[tuple(tfidf.stop_words), tfidf.ngram_max]
        by_vocabulary.setdefault((tuple(tfidf.terms), tfidf.idf.tobytes()), []).append(
            i
        )
    groups = {
        config: list(by_vocabulary.values())
        for config, by_vocabulary in by_config.items()
    }

    def predict_texts(texts: pa.Array) -> pa.Array:
        shape = len(texts), len(models)
        labels = np.empty(shape, np.int32)
        confidences = np.empty(shape)
        for config, vocabulary_groups in groups.items():
            terms = find_terms(texts, *config)
            for model_indices in vocabulary_groups:
                row, term, _, weight = models[model_indices[0]].tfidf.weigh(terms)
                for i in model_indices:
                    classifier = models[i].classifier
                    scores = classifier.scores(row, term, weight, len(texts))
                    labels[:, i], confidences[:, i] = classifier.decide(scores)
        null_mask = np.repeat(
            texts.is_null().to_numpy(zero_copy_only=False), len(models)
        )
        fields = [
            pa.array(values.ravel(), mask=null_mask) for values in (labels, confidences)
        ]
        predictions = pa.StructArray.from_arrays(fields, ["label", "confidence"])
        return to_lists(predictions, np.full(len(texts), len(models)))

    return_type = "array<struct<label int, confidence double>>"
    return apply_text_udf(predict_texts, return_type, text)


def predict_labels(
    tfidf: Tfidf, classifiers: Sequence[Classifier], text: Column
) -> Column:
    """Return an array with each classifier's predicted label, computing the features once."""

    def label_texts(texts: pa.Array) -> pa.Array:
        row, term, _, weight = tfidf.features(texts)
        labels = [
            clf.decide(clf.scores(row, term, weight, len(texts)))[0]
            for clf in classifiers
        ]
        return matrix_to_lists(np.column_stack(labels))

    return apply_text_udf(label_texts, "array<int>", text)
