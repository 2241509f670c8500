"""Queries that clean, tokenise and vectorise review text."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import text as cleaning
from starsift.functions.tokens import remove_stop_words, append_bigrams, word_tokens
from starsift.inference import keywords
from starsift.models.hashing import HashedTfidf, with_words
from starsift.models.store import load_model, save_model
from starsift.models.tfidf import Tfidf
from starsift.operators import terms, text_features
from starsift.operators.quality import is_usable, usable, with_text
from starsift.plans.training import fit_rating_tfidf
from starsift.queries import inputs
from starsift.runtime import checkpoint, map_concurrently, new_scratch_path
from starsift.sources.tables import load_table


def review_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable reviews with rating, clean text, length, punctuation and month features."""
    return text_features.review_text_features(inputs.load_review_texts(spark, data_dir))


def strip_markup_spaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace markup tags and symbols in each review's text with spaces."""
    clean_text = cleaning.strip_markup_spaced(F.col("reviewtext")).alias(
        "reviewtext_clean"
    )
    return inputs.load_review_texts(spark, data_dir).select("review_id", clean_text)


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each usable review's clean text on whitespace, with and without stop words."""
    tokenized = with_words(
        review_text_features(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    return tokenized.select("review_id", "words", "filtered_words")


def word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw text's tokens, plus its unigrams and bigrams after stop word removal."""
    filtered_tokens = remove_stop_words(
        F.col("tokens"), inputs.stop_words(spark, data_dir)
    )
    return (
        with_text(inputs.load_review_texts(spark, data_dir))
        .select("review_id", word_tokens(F.col("reviewtext")).alias("tokens"))
        .withColumn("terms", append_bigrams(filtered_tokens))
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent unigrams and bigrams across all reviews, with approximate counts."""
    reviews = with_text(inputs.load_review_texts(spark, data_dir))
    stop_words = inputs.stop_words(spark, data_dir)
    return terms.approx_frequent_terms(reviews, F.col("reviewtext"), stop_words)


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentiment, rating and serving model vocabularies, with counts and IDF."""
    reviews = inputs.load_review_texts(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    # Tokenise each text once; the few unusable reviews contribute only to the sentiment vocabulary.
    text_col = F.col("reviewtext")
    unusable_reviews = with_text(reviews).filter(~is_usable().eqNullSafe(True))
    usable_counts = checkpoint(
        terms.count_terms(usable(reviews), text_col, stop_words, ngram_max=2)
    )
    unusable_counts = terms.count_terms(
        unusable_reviews, text_col, stop_words, ngram_max=1
    )
    presets = {
        "sentiment": (
            terms.merge_term_counts(usable_counts.union(unusable_counts)),
            terms.SENTIMENT_VOCAB_SPEC,
        ),
        "rating": (usable_counts, terms.RATING_VOCAB_SPEC),
        "serving": (usable_counts, terms.SERVING_VOCAB_SPEC),
    }

    def build_preset_vocabulary(preset: str) -> DataFrame:
        vocabulary = terms.select_vocabulary(*presets[preset])
        return spark.createDataFrame(vocabulary).select(
            F.lit(preset).alias("preset"), "*"
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, build_preset_vocabulary, presets)
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the inverse document frequency of each hashed word bucket."""
    features = review_text_features(spark, data_dir)
    model = HashedTfidf.fit(features, inputs.stop_words(spark, data_dir))
    save_model(spark, model, new_scratch_path(spark, "hashed-tfidf"))
    return model.table(spark)


def tfidf_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashed term counts and TF-IDF weights for each usable review."""
    features = review_text_features(spark, data_dir)
    model = HashedTfidf.fit(features, inputs.stop_words(spark, data_dir))
    return model.explode(features, ["review_id"])


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised unigram and bigram TF-IDF weights for each usable review."""
    reviews = inputs.load_review_texts(spark, data_dir)
    tfidf = fit_rating_tfidf(reviews, inputs.stop_words(spark, data_dir))
    return tfidf.explode(usable(reviews), F.col("reviewtext"), ["review_id"])


def tfidf_new_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit TF-IDF on the reviews, save it, and apply the reloaded model to each request."""
    model_path = new_scratch_path(spark, "tfidf")
    reviews = inputs.load_review_texts(spark, data_dir)
    save_model(
        spark, fit_rating_tfidf(reviews, inputs.stop_words(spark, data_dir)), model_path
    )
    requests = load_table(spark, data_dir, "predict_requests").select(
        "request_id", "text"
    )
    tfidf = load_model(spark, Tfidf, model_path)
    return tfidf.explode(requests.distinct(), F.col("text"), ["request_id"]).drop("tf")


def item_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 10 terms by mean TF-IDF weight across its reviews."""
    reviews = inputs.load_review_texts(spark, data_dir)
    tfidf = fit_rating_tfidf(reviews, inputs.stop_words(spark, data_dir))
    return keywords.extract_item_keywords(usable(reviews), tfidf)
