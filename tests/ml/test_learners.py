"""Tests for classifiers and pipeline stages on synthetic data with a known signal."""

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, when
from tabulark.functions.vectors import sparse_vector
from tabulark.ml import classifiers
from tabulark.ml.preparation import (
    partition_for_training,
    as_features,
    fit_label_encoder,
    fit_min_max_scaler,
    fit_standard_scaler,
)
from tabulark.ml.stages import chain_stages
from tabulark.operators.metrics import accuracy
from tabulark.runtime import literal_table
from tests.support import assert_rows_equal, to_tuples

POINTS = np.random.default_rng(0).normal(size=(500, 3))
INSIDE_RING = (np.linalg.norm(POINTS[:, :2], axis=1) < 1.2).astype(int)


def examples(spark, labels: np.ndarray, num_partitions: int = 1):
    rows = zip(range(len(POINTS)), labels.astype(float), POINTS.tolist())
    df = literal_table(spark, rows, "id int, label double, x array<double>").select(
        "id",
        "label",
        as_features(col("x"), 3),
        when(col("id") < 350, "train").otherwise("test").alias("split"),
        (col("id") % 5).alias("fold"),
    )
    return partition_for_training(df.repartition(num_partitions), ["id"], 3)


@pytest.mark.parametrize(
    "make",
    [
        classifiers.rbf_svm,
        classifiers.decision_tree,
        lambda: classifiers.random_forest(20, 7),
        lambda: classifiers.boosted_trees(10),
        lambda: classifiers.adaboost(22, max_depth=2),
    ],
)
def test_classifiers_learn_circular_boundary_and_reload_unchanged(
    spark, workspace, make
):
    df = examples(spark, INSIDE_RING)
    model = make().fit(df.filter("split = 'train'"))
    scored_df = model.transform(df)
    assert scored_df.filter("split = 'test'").agg(accuracy()).first()[0] >= 0.85
    workspace.save_model("model", model)
    rescored_df = workspace.load_model("model").transform(df)
    assert_rows_equal(
        rescored_df.select("id", "score"), to_tuples(scored_df.select("id", "score"))
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_input_produces_constant_model(spark, label):
    df = examples(spark, np.full(len(POINTS), label))
    for estimator in (
        classifiers.logistic(),
        classifiers.linear_svm(),
        classifiers.random_forest(),
    ):
        model = estimator.fit(df)
        assert classifiers.linear_weights(model) is None
        assert model.transform(df).agg(accuracy()).first()[0] == 1


def test_high_cardinality_label_encoder_saves_and_loads(spark, workspace):
    df = spark.range(10_001).withColumn("kind", format_string("%05d", "id"))
    workspace.save_model("encoder", chain_stages(fit_label_encoder(df, ["kind"])))
    assert (
        workspace.load_model("encoder").transform(df).filter("kind = id").count()
        == 10_001
    )


def test_scalers_and_encoders_apply_fitted_parameters(spark):
    schema = "a int, b int, constant int, kind string"
    train_df = literal_table(spark, [(1, 1, 7, "b"), (3, 3, 7, "Z")], schema)
    pipeline_model = chain_stages(
        fit_standard_scaler(train_df, ["a", "constant"]),
        fit_min_max_scaler(train_df, ["b"]),
        fit_label_encoder(train_df, ["kind"]),
    )
    test_df = literal_table(spark, [(5, 5, 9, "b"), (None, 1, 7, "new")], schema)
    assert_rows_equal(
        pipeline_model.transform(test_df), [(3.0, 2.0, 0.0, 1), (None, 0.0, 0.0, None)]
    )
