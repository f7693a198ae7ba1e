"""Reports comparing the length and vocabulary of positive and negative reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    length,
    posexplode,
    size,
    try_divide,
    when,
)

from tabulark.functions.binning import EqualWidthBins
from tabulark.functions.coding import first_matching_case
from tabulark.functions.text import contains_any, ngrams, words
from tabulark.ml.text import LongWordTokenizer
from tabulark.operators.distributions import histogram
from tabulark.operators.joins import with_group_aggregates
from tabulark.operators.ordering import top_k_per_group
from tabulark.operators.quantiles import group_quantiles
from tabulark.operators.reshape import union_with_source
from tabulark.plans.reviews.cleaning import (
    KEY_COLUMN,
    load_labelled_reviews,
    sentiment_label,
)
from tabulark.runtime import checkpoint
from tabulark.sources.tables import read_table

LENGTH_MEASURES = ("characters", "words", "word_length")
LENGTH_BINS = 10
MAX_NGRAM_LENGTH = 5
LISTED_PHRASES = 20
LISTED_COMPLAINTS = 50
SHORTEST_COMPLAINT = 3

# Phrases that appear to contradict the rating: negations in the raw text of positive reviews,
# and positive words in the cleaned text of negative reviews.
NEGATION_PHRASES = ("not like", " not want", " not big fan")
POSITIVE_WORDS = ("good", "great")


def review_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and distinct movies per rating to show the class balance."""
    return (
        read_table(spark, data_dir, "movie_reviews")
        .groupBy("rating", sentiment_label().alias("label"))
        .agg(count("*").alias("n_reviews"), count_distinct("movie").alias("n_movies"))
    )


def review_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min, exact median and max of each text length measure per label."""
    group_cols = ["label", "measure"]
    lengths = checkpoint(_compute_text_lengths(spark, data_dir))
    summary = lengths.groupBy(*group_cols).agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    medians = group_quantiles(lengths, "value", group_cols, median=0.5)
    return summary.join(medians, group_cols).select(
        *group_cols, "n", "mean", "min", "median", "max"
    )


def review_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative reviews in ten equal-width bins per text length measure."""
    lengths = checkpoint(_compute_text_lengths(spark, data_dir))
    bounds = lengths.groupBy("measure").agg(F.min("value"), F.max("value")).collect()
    bins = {
        measure: EqualWidthBins(low, high, LENGTH_BINS, tolerance=1e-9)
        for measure, low, high in bounds
    }
    count_conditions = {
        "n_positive": col("label") == 1,
        "n_negative": col("label") == 0,
    }
    histograms = {
        name: histogram(
            lengths.filter(col("measure") == name),
            "value",
            bins.get(name),
            count_conditions,
        )
        for name in LENGTH_MEASURES
    }
    return union_with_source("measure", histograms)


def review_top_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent n-grams per label for each n from 1 to 5.

    For negative reviews, the limit is 50 when n >= 3.
    """
    ngrams_by_length = array(
        *[ngrams("tokens", n) for n in range(1, MAX_NGRAM_LENGTH + 1)]
    )
    counts = (
        LongWordTokenizer()
        .transform(load_labelled_reviews(spark, data_dir))
        .select("label", posexplode(ngrams_by_length))
        .select("label", (col("pos") + 1).alias("n"), explode("col").alias("ngram"))
        .groupBy("label", "n", "ngram")
        .agg(count("*").alias("occurrences"))
    )
    order_by = [desc("occurrences"), "ngram"]
    is_long_negative_ngram = (col("label") == 0) & (col("n") >= SHORTEST_COMPLAINT)
    return (
        top_k_per_group(counts, ["label", "n"], order_by, LISTED_COMPLAINTS)
        .filter(is_long_negative_ngram | (col("rank") <= LISTED_PHRASES))
        .select("label", "n", "rank", "ngram", "occurrences")
    )


def review_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per label and add ``weight``, the count divided by the label's maximum count."""
    counts = (
        load_labelled_reviews(spark, data_dir)
        .select("label", explode(words("clean_text")).alias("word"))
        .groupBy("label", "word")
        .agg(count("*").alias("occurrences"))
    )
    counts_with_max = with_group_aggregates(
        counts, ["label"], {"most": F.max("occurrences")}
    )
    return counts_with_max.withColumn("weight", col("occurrences") / col("most")).drop(
        "most"
    )


def review_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positive reviews with negation phrases and negative reviews with positive words."""
    is_positive = col("label") == 1
    conditions = {
        "positive_with_negation": is_positive & contains_any("text", NEGATION_PHRASES),
        "negative_with_praise": ~is_positive
        & contains_any("clean_text", POSITIVE_WORDS),
    }
    matches = load_labelled_reviews(spark, data_dir).filter(
        first_matching_case(conditions).isNotNull()
    )
    finding = when(is_positive, "positive_with_negation").otherwise(
        "negative_with_praise"
    )
    return matches.select(KEY_COLUMN, finding.alias("finding"), "rating", "movie")


def _compute_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute character count, word count and mean word length per cleaned, labelled review.

    The result is in long format, with ``label``, ``measure`` and ``value`` columns.
    """
    counts = load_labelled_reviews(spark, data_dir).select(
        "label",
        length("clean_text").alias("characters"),
        size(words("clean_text")).alias("words"),
    )
    letter_count = col("characters") - col("words") + 1
    lengths = counts.withColumn("word_length", try_divide(letter_count, "words"))
    return lengths.unpivot("label", LENGTH_MEASURES, "measure", "value").dropna(
        subset="value"
    )
