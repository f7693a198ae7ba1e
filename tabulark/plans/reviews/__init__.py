"""Movie review sentiment: cleaning, n-grams, classifiers, explanations and streaming inference."""

from tabulark.plans.reviews.cleaning import (
    review_clean_text,
    review_csv_ingest,
    review_lemmas,
)
from tabulark.plans.reviews.reports import (
    review_length_histogram,
    review_phrase_search,
    review_rating_counts,
    review_text_stats,
    review_top_ngrams,
    review_word_weights,
)
from tabulark.plans.reviews.sentiment import sentiment_train, stream_sentiment_scoring

__all__ = [
    "review_clean_text",
    "review_csv_ingest",
    "review_lemmas",
    "review_length_histogram",
    "review_phrase_search",
    "review_rating_counts",
    "review_text_stats",
    "review_top_ngrams",
    "review_word_weights",
    "sentiment_train",
    "stream_sentiment_scoring",
]
