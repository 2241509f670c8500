"""Linear model training: data splits, vocabularies and objectives."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.functions.ratings import sentiment
from starsift.models.linear import TextModel
from starsift.models.logistic import Objective, training_set
from starsift.models.tfidf import Tfidf
from starsift.operators.quality import labelled, usable, with_text
from starsift.operators.sampling import (
    SEED,
    TEST,
    TRAIN,
    in_exact_sample,
    stratified_split,
)
from starsift.operators.terms import (
    RATING_VOCAB_SPEC,
    SENTIMENT_VOCAB_SPEC,
    VocabularySpec,
)
from starsift.runtime import map_concurrently, ensure_parallelism

UNUSED = "unused"

SENTIMENT = Objective()
# Cap iterations without requiring convergence so training does not block the feature job.
SENTIMENT_BUDGETED = Objective(max_iter=100, must_converge=False)
RATING_L2 = Objective()
RATING_BALANCED = Objective(balanced=True)
RATING_L1 = Objective(penalty="l1")
# Use a tight tolerance: rare terms barely affect the loss but do affect per-prediction confidence.
RATING_SERVING = Objective(tolerance=1e-8)


@dataclass(frozen=True)
class Options:
    """Configuration for a training job.

    ``max_train_rows`` (disabled by default) limits training to a random sample of exactly that
    size. The remaining training rows are marked ``unused``; the test set is never downsampled.
    """

    max_features: int = RATING_VOCAB_SPEC.max_features
    test_size: float = 0.2
    max_train_rows: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.test_size < 1:
            raise InputError(
                f"The test size must lie between 0 and 1, not {self.test_size}"
            )
        if self.max_features < 1 or (
            self.max_train_rows is not None and self.max_train_rows < 1
        ):
            raise InputError(
                "The bounds on features and on train rows must be positive"
            )

    def capped(self, spec: VocabularySpec) -> VocabularySpec:
        """Return a copy of ``spec`` with the configured ``max_features``."""
        return replace(spec, max_features=self.max_features)

    def bounded(self, rows: DataFrame, split: Column) -> Column:
        """Return ``split`` with the training set downsampled to at most ``max_train_rows``."""
        if self.max_train_rows is None:
            return split
        is_sampled = in_exact_sample(rows.filter(split == TRAIN), self.max_train_rows)
        return F.when((split == TEST) | is_sampled, split).otherwise(UNUSED)

    def stratified(self, rows: DataFrame, label: Column) -> Column:
        """Return a train/test split column for ``rows``, stratified by ``label``."""
        return self.bounded(
            rows, stratified_split(rows, label, test_share=self.test_size)
        )

    def params(self, spec: VocabularySpec, objective: Objective) -> dict:
        """Return all hyperparameters to log and save with a linear model."""
        return asdict(spec) | asdict(objective) | asdict(self) | {"seed": SEED}


def fit_rating_tfidf(
    reviews: DataFrame,
    stop_words: Sequence[str],
    spec: VocabularySpec = RATING_VOCAB_SPEC,
) -> Tfidf:
    """Fit a TF-IDF vectorizer on the usable reviews."""
    return Tfidf.fit(usable(reviews), F.col("reviewtext"), spec, stop_words)


def split_by_rating(reviews: DataFrame, options: Options = Options()) -> DataFrame:
    """Return labelled reviews with a stratified ``split``, partitioned for text processing."""
    split = options.stratified(labelled(reviews), F.col("rating"))
    return labelled(ensure_parallelism(reviews, "review_id")).withColumn("split", split)


def train_sentiment_model(
    reviews: DataFrame,
    stop_words: Sequence[str],
    is_train: Column | None = None,
    objective: Objective = SENTIMENT,
    spec: VocabularySpec = SENTIMENT_VOCAB_SPEC,
) -> TextModel:
    """Train a binary sentiment model from ratings. TF-IDF is fitted on all text, without labels."""
    corpus = with_text(reviews)
    text = F.col("reviewtext")
    tfidf = Tfidf.fit(corpus, text, spec, stop_words)
    train = corpus if is_train is None else corpus.filter(is_train)
    with training_set(
        train, tfidf.sparse_features(text), sentiment(F.col("overall"))
    ) as examples:
        return TextModel(tfidf, examples.fit_binary(objective))


def train_rating_models(
    train: DataFrame, tfidf: Tfidf, objectives: Iterable[Objective]
) -> list[TextModel]:
    """Train one model per objective concurrently, sharing one copy of the training features."""
    features = tfidf.sparse_features(F.col("reviewtext"))
    with training_set(train, features, F.col("rating")) as examples:
        classifiers = map_concurrently(train.sparkSession, examples.fit, objectives)
    return [TextModel(tfidf, classifier) for classifier in classifiers]


def train_rating_model(
    reviews: DataFrame,
    stop_words: Sequence[str],
    objective: Objective = RATING_L2,
    spec: VocabularySpec = RATING_VOCAB_SPEC,
) -> TextModel:
    """Fit the vocabulary and train a rating model on all labelled reviews."""
    tfidf = fit_rating_tfidf(reviews, stop_words, spec)
    return train_rating_models(labelled(reviews), tfidf, [objective])[0]
