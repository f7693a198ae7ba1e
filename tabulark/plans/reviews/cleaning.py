"""Movie review ingestion, labelling, text cleaning and lemmatization."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from tabulark.functions.coding import first_matching_case
from tabulark.functions.text import NEGATION_REWRITES, STOP_WORDS, words
from tabulark.ml.text import TextCleaner
from tabulark.operators.lexicon import lemmatize, parse_lexicon
from tabulark.plans.deliveries import ingest_csv
from tabulark.runtime import ensure_min_partitions
from tabulark.sources.delimited import LATIN_1
from tabulark.sources.landing import landing_files, split_numbered_lines
from tabulark.sources.tables import read_table
from tabulark.sources.workspace import Workspace

KEY_COLUMN = "review_id"
MIN_POSITIVE_RATING = 7
MAX_NEGATIVE_RATING = 4
REVIEW_RECORD_SCHEMA = "review_text string, rating int, movie string"


def review_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest Latin-1 review CSV files, writing valid records and quarantining invalid ones."""
    workspace = Workspace(spark, out_dir)
    return ingest_csv(
        data_dir, workspace, "reviews", REVIEW_RECORD_SCHEMA, encoding=LATIN_1
    )


def review_clean_text(
    spark: SparkSession,
    data_dir: str,
    stop_words: Iterable[str] = STOP_WORDS,
    rewrites: Iterable[Sequence[str]] = NEGATION_REWRITES,
) -> DataFrame:
    """Return each review's rating-based label and text without stop words, keeping negations."""
    cleaned_reviews = TextCleaner(stop_words, rewrites).transform(
        read_reviews(spark, data_dir)
    )
    return cleaned_reviews.select(KEY_COLUMN, "clean_text", "label")


def review_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize the nouns in each cleaned review and count the words that changed."""
    tokenized_reviews = review_clean_text(spark, data_dir).select(
        KEY_COLUMN, words("clean_text").alias("words")
    )
    return lemmatize(
        tokenized_reviews, KEY_COLUMN, read_lexicon(spark, data_dir)
    ).select(
        KEY_COLUMN,
        array_join("lemmas", " ").alias("lemma_text"),
        size("lemmas").alias("n_words"),
        "n_changed",
    )


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews, validate their schema and return them with ``text`` and ``label``."""
    reviews = ensure_min_partitions(read_table(spark, data_dir, "movie_reviews"))
    return reviews.withColumnRenamed("review_text", "text").withColumn(
        "label", sentiment_label()
    )


def load_labelled_reviews(
    spark: SparkSession, data_dir: str, cleaner: Transformer | None = None
) -> DataFrame:
    """Load the reviews labelled positive or negative and add ``clean_text``."""
    labelled_reviews = read_reviews(spark, data_dir).dropna(subset="label")
    return (cleaner or TextCleaner()).transform(labelled_reviews)


def sentiment_label() -> Column:
    """Return 1 for positive ratings, 0 for negative ones and null for neutral or missing ones."""
    rating = col("rating")
    return first_matching_case(
        {1: rating >= MIN_POSITIVE_RATING, 0: rating <= MAX_NEGATIVE_RATING}
    )


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the noun-to-lemma lexicon from the landing zone; return no rows if it is missing."""
    return parse_lexicon(
        split_numbered_lines(landing_files(spark, data_dir, "lexicon", r"nouns\.txt"))
    )
