"""Tests for tree models that process only the non-zero entries of wide sparse vectors."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tabulark.functions.vectors import sparse_vector
from tabulark.ml import classifiers
from tabulark.operators.blocks import store_batches, sum_stored_dense
from tabulark.operators.metrics import accuracy
from tests.ml.test_learners import examples
from tests.support import assert_rows_equal, to_tuples


def test_sparse_decision_tree_matches_spark_ml(coarse_rows, monkeypatch):
    df = coarse_rows.withColumn("label", (coarse_rows.label > 0).cast("double"))
    expected = to_tuples(
        classifiers.decision_tree(3).fit(df).transform(df).select("id", "score")
    )

    values = vector_to_array("features")
    indices = F.filter(lit([0, 7, 999]), lambda _, i: values[i] != 0)
    non_zero = F.filter(values, lambda value: value != 0)
    sparse_df = df.withColumn("features", sparse_vector(1_000, indices, non_zero))
    monkeypatch.setattr(classifiers, "_MOST_DENSE_CELLS", 1_000)
    monkeypatch.setattr(classifiers, "DecisionTreeClassifier", None)
    actual_df = classifiers.decision_tree(3).fit(sparse_df).transform(sparse_df)
    assert_rows_equal(actual_df.select("id", "score"), expected)


def test_sum_stored_dense_sums_duplicate_indices_across_partitions(spark):
    def index_by_remainder(batch):
        return batch["id"].to_numpy() % 3, np.ones(len(batch))

    stored_batches = store_batches(
        spark.range(100, numPartitions=20), lambda batch: batch
    )
    assert list(sum_stored_dense(stored_batches, index_by_remainder, 4)) == [
        34,
        33,
        33,
        0,
    ]
