"""Batch training and streaming inference jobs for the sentiment model."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabulark.functions.splits import ONE_PERCENT_HEX_BOUND, holdout_split, is_train
from tabulark.ml import classifiers
from tabulark.ml.stages import chain_stages
from tabulark.ml.text import LemmaTokenizer, TextCleaner
from tabulark.operators.lexicon import entries_for
from tabulark.operators.metrics import binary_report, confusion_matrix
from tabulark.plans.reviews.cleaning import KEY_COLUMN, read_lexicon, read_reviews
from tabulark.plans.reviews.vectors import Corpus, lemmatized, split_reviews, tokenized
from tabulark.sources.workspace import Workspace
from tabulark.streaming.sinks import append_stream
from tabulark.streaming.sources import read_table_stream

SENTIMENT_MODEL = "sentiment_model"


def sentiment_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaner: Transformer | None = None,
    tokenizer: Transformer | None = None,
) -> DataFrame:
    """Train and save the sentiment model, then score each labelled review's raw text with it.

    Writes the scores, plus evaluation metrics and a confusion matrix for the 1% holdout set.
    """
    workspace = Workspace(spark, out_dir)
    train_sentiment_model(data_dir, workspace, cleaner, tokenizer)
    reviews = read_reviews(spark, data_dir).dropna(subset="label")
    predictions = workspace.load_model(SENTIMENT_MODEL).transform(reviews)
    split = holdout_split(KEY_COLUMN, test_below=ONE_PERCENT_HEX_BOUND).alias("split")
    scores = predictions.select(
        KEY_COLUMN, split, "label", col("score").alias("probability"), "predicted"
    )
    scores = workspace.write("sentiment_scores", scores)
    workspace.write_all(
        sentiment_quality=binary_report(
            scores.filter(~is_train()), "probability", by=["split"]
        ),
        sentiment_confusion=confusion_matrix(scores.filter(~is_train())),
    )
    return scores


def stream_sentiment_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify incoming reviews as Positive or Negative and return all predictions so far.

    Uses the model saved in ``out_dir``, training one only if none exists. Rerunning with the same
    ``out_dir`` resumes after the last committed batch.
    """
    workspace = Workspace(spark, out_dir)
    if not workspace.has(SENTIMENT_MODEL):
        train_sentiment_model(data_dir, workspace)
    return score_review_stream(
        read_table_stream(data_dir, "movie_reviews", workspace), workspace
    )


def train_sentiment_model(
    data_dir: str,
    workspace: Workspace,
    cleaner: Transformer | None = None,
    tokenizer: Transformer | None = None,
) -> str:
    """Fit and save a raw-text pipeline: cleaning, tokenization, TF-IDF and logistic regression.

    A custom ``cleaner`` must map ``text`` to ``clean_text``, and a custom ``tokenizer`` must map
    ``clean_text`` to ``tokens``. Either can be any persistable transformer. With the default
    tokenizer, the full lexicon is written as a table and the model stores only the entries
    relevant to its vocabulary.
    """
    cleaner = cleaner or TextCleaner()
    reviews = split_reviews(workspace.spark, data_dir, ONE_PERCENT_HEX_BOUND, cleaner)
    if tokenizer:
        corpus = Corpus.fit(tokenized(reviews, tokenizer))
    else:
        lexicon = workspace.write(
            "sentiment_lexicon", read_lexicon(workspace.spark, data_dir)
        )
        corpus = Corpus.fit(lemmatized(reviews, lexicon))
        vocabulary_words = (
            word for term in corpus.vocabulary.terms for word in term.split(" ")
        )
        tokenizer = LemmaTokenizer(entries_for(lexicon, vocabulary_words))
    vectorizer = corpus.vocabulary.tfidf()
    classifier = classifiers.logistic().fit(
        corpus.examples(vectorizer).filter(is_train())
    )
    return workspace.save_model(
        SENTIMENT_MODEL, chain_stages(cleaner, tokenizer, vectorizer, classifier)
    )


def score_review_stream(reviews: DataFrame, workspace: Workspace) -> DataFrame:
    """Load the saved model once, score the review stream and append the predictions to a table."""
    predictions = predict_sentiment(reviews, workspace.load_model(SENTIMENT_MODEL))
    return append_stream(predictions, workspace, "review_sentiments")


def predict_sentiment(reviews: DataFrame, model: Transformer) -> DataFrame:
    """Predict sentiment per ``review_id`` from raw ``review_text`` in batch or streaming input."""
    return model.transform(
        reviews.select(KEY_COLUMN, col("review_text").alias("text"))
    ).select(
        KEY_COLUMN,
        col("score").alias("probability"),
        col("predicted").alias("prediction"),
        when(col("predicted") == 1, "Positive")
        .otherwise("Negative")
        .alias("sentiment"),
    )
