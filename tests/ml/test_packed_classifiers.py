"""Tests for ensemble classifiers on inputs above the row threshold for packing."""

from tabulark.ml import classifiers
from tabulark.operators.metrics import accuracy
from tests.ml.test_learners import INSIDE_RING, examples
from tests.support import assert_rows_equal, to_tuples


def test_packed_boosting_matches_spark_ml_probabilities(coarse_rows, monkeypatch):
    df = coarse_rows.withColumn("label", (coarse_rows.label > 0).cast("double"))
    expected_df = classifiers.boosted_trees(7, 2).fit(df).transform(df).drop("features")
    monkeypatch.setattr(classifiers, "_MOST_UNPACKED_ROWS", 100)
    monkeypatch.setattr(classifiers, "BoostedClassifier", None)
    actual_df = classifiers.boosted_trees(7, 2).fit(df).transform(df).drop("features")
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df, to_tuples(expected_df))


def test_packed_forest_learns_circular_boundary_and_reloads(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(classifiers, "_MOST_UNPACKED_ROWS", 100)
    monkeypatch.setattr(classifiers, "ForestClassifier", None)
    df = examples(spark, INSIDE_RING)
    workspace.save_model(
        "forest", classifiers.random_forest(20, 7).fit(df.filter("id < 350"))
    )
    scored_df = workspace.load_model("forest").transform(df.filter("id >= 350"))
    assert scored_df.agg(accuracy()).first()[0] >= 0.85
