"""Test the sentiment models and their explanations against dense reference calculations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import RegexTokenizer, SQLTransformer
from tabulark.plans import reviews
from tabulark.plans.reviews import sql
from tabulark.plans.reviews.sentiment import (
    SENTIMENT_MODEL,
    predict_sentiment,
    train_sentiment_model,
)
from tabulark.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    auc,
    fit_reference_logistic,
    to_pandas,
    run_sql_to_pandas,
    to_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def labelled(medium_dir) -> pd.DataFrame:
    query = f"""
        SELECT review_id, label, lemma_text, md5('42:' || review_id) AS draw
        FROM ({sql.REVIEW_CLEAN_TEXT}) JOIN ({sql.REVIEW_LEMMAS}) USING (review_id)
        WHERE label IS NOT NULL ORDER BY review_id"""
    return run_sql_to_pandas(query, medium_dir).set_index("review_id")


@pytest.fixture(scope="module")
def examined(medium_dir, labelled):
    """Return the train and test TF-IDF matrices and the reference model's weights and intercept."""
    x = densify(run_sql_to_pandas(sql.REVIEW_TFIDF, medium_dir), "tfidf", labelled)
    is_train = labelled.draw >= "4d"
    model_params = fit_reference_logistic(
        x[is_train].to_numpy(), labelled.label[is_train].to_numpy(), c=10
    )
    return x[is_train], x[~is_train], *model_params


def densify(
    entries: pd.DataFrame, value_column: str, labelled: pd.DataFrame
) -> pd.DataFrame:
    dense = entries.pivot(index="review_id", columns="term", values=value_column)
    return dense.reindex(labelled.index).fillna(0)


def tfidf(counts: pd.DataFrame, is_train: pd.Series) -> pd.DataFrame:
    weights = counts * (
        np.log((1 + is_train.sum()) / (1 + (counts[is_train] > 0).sum())) + 1
    )
    return weights.div(np.linalg.norm(weights, axis=1), axis=0).fillna(0)


def test_stop_words_and_replacements_are_configurable(spark, tmp_path):
    # Synthetic review.
    data_dir = write_tables(
        tmp_path, movie_reviews=[(1, "I luv the plot, don't I", 8, None)]
    )
    cleaned_df = reviews.review_clean_text(spark, data_dir, ["plot"], [("luv", "love")])
    assert to_tuples(cleaned_df) == [(1, "i love the don t i", 1)]


def test_saved_model_scores_raw_text_in_batch_and_streaming(
    spark, medium_dir, workspace, labelled
):
    ngrams = labelled.lemma_text.str.split().map(
        lambda tokens: [
            " ".join(tokens[i : i + n])
            for n in (1, 2, 3)
            for i in range(len(tokens) - n + 1)
        ]
    )
    term_counts = (
        ngrams.explode().rename("term").reset_index().value_counts().reset_index()
    )
    is_train = labelled.draw >= "028f"
    doc_freq = term_counts[term_counts.review_id.map(is_train)].term.value_counts()
    x = tfidf(
        densify(term_counts[term_counts.term.map(doc_freq) >= 10], "count", labelled),
        is_train,
    )
    weights, intercept = fit_reference_logistic(
        x[is_train].to_numpy(), labelled.label[is_train].to_numpy()
    )

    scores = to_pandas(
        reviews.sentiment_train(spark, medium_dir, workspace.folder)
    ).sort_values("review_id")
    np.testing.assert_allclose(
        scores.probability, 1 / (1 + np.exp(-x @ weights - intercept)), atol=2e-3
    )
    assert list(scores.split == "train") == list(is_train)
    assert (scores.predicted == scores.label).mean() >= 0.85
    assert to_pandas(workspace.read("sentiment_confusion")).n.sum() == (~is_train).sum()
    accuracy = (scores.predicted == scores.label)[scores.split == "test"].mean()
    assert workspace.read("sentiment_quality").first().accuracy == pytest.approx(
        accuracy
    )

    streamed_df = reviews.stream_sentiment_scoring(spark, medium_dir, workspace.folder)
    assert workspace.version(SENTIMENT_MODEL) == 1
    model = PipelineModel.load(workspace.path(SENTIMENT_MODEL))
    assert_rows_equal(
        streamed_df,
        to_tuples(
            predict_sentiment(read_table(spark, medium_dir, "movie_reviews"), model)
        ),
    )
    assert streamed_df.dropna().count() == streamed_df.count()


def test_cleaner_and_tokenizer_are_configurable(spark, tmp_path):
    # Synthetic reviews that differ only in symbols, which the default cleaner removes.
    rows = [
        (i, "film|:)" if i % 2 else "film|:(", 9 if i % 2 else 1, None)
        for i in range(60)
    ]
    scores_df = reviews.sentiment_train(
        spark,
        write_tables(tmp_path, movie_reviews=rows),
        cleaner=SQLTransformer(statement="SELECT *, text AS clean_text FROM __THIS__"),
        tokenizer=RegexTokenizer(
            pattern=r"\|", inputCol="clean_text", outputCol="tokens"
        ),
    )
    assert scores_df.where("label = predicted").count() == 60


def test_large_lexicon_is_joined_and_pruned_before_saving(spark, tmp_path, workspace):
    # Synthetic reviews and lexicon.
    rows = [
        (i, "gems" if i % 2 else "duds", 9 if i % 2 else 1, None) for i in range(60)
    ]
    entries = (
        "".join(f"x{i} y{i}\n" for i in range(500_001))
        + "gems gem\njewels gem\ngem stone"
    )
    files = [("lexicon/nouns.txt", entries.encode())]
    data_dir = write_tables(tmp_path, movie_reviews=rows, landing_files=files)
    train_sentiment_model(data_dir, workspace)
    saved_lexicon = (
        workspace.load_model(SENTIMENT_MODEL).stages[1].getOrDefault("lexicon")
    )
    assert saved_lexicon == {"gems": "gem", "jewels": "gem", "gem": "stone"}
