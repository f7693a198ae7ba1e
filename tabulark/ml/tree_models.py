"""A pipeline stage for regression trees that can be inspected and pruned."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf

from tabulark.functions.columns import columns
from tabulark.functions.matrices import to_matrix
from tabulark.ml.preparation import FeatureAssembler
from tabulark.ml.stages import PersistableTransformer, chain_stages, declare_param
from tabulark.ml.trees import LeafRouter, Tree
from tabulark.sources.workspace import Workspace


class RegressionTrees(PersistableTransformer):
    """Adds a ``prediction`` column: the sum of the tree outputs if boosted, otherwise the mean."""

    nodes = declare_param("nodes", "the fields of each tree")
    boosted = declare_param("boosted", "whether the trees add up")
    names = declare_param(
        "names", "the feature columns, if they are not packed into a vector"
    )

    @classmethod
    def of(cls, trees: Iterable[Tree], boosted: bool = False) -> RegressionTrees:
        """Create a stage from fitted trees."""
        return cls(
            nodes=[[field.tolist() for field in tree] for tree in trees],
            boosted=boosted,
        )

    def trees(self) -> list[Tree]:
        """Return the trees in training order."""
        return [
            Tree(*map(np.array, fields)) for fields in self.getOrDefault(self.nodes)
        ]

    def importances(self, n_features: int) -> list[float]:
        """Return normalized feature importances, by split count if boosted and otherwise gain."""
        totals = np.zeros(n_features)
        for tree in self.trees():
            if self.getOrDefault(self.boosted):
                totals += np.bincount(tree.feature[tree.gain > 0], minlength=n_features)
            elif tree.gain.any():
                totals += (
                    np.bincount(tree.feature, tree.gain, n_features) / tree.gain.sum()
                )
        return (totals / (totals.sum() or 1)).tolist()

    def predictor(
        self, convert_tree: Callable[[Tree], Tree] = lambda tree: tree
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Apply ``convert_tree`` to each tree and return a predictor for feature-major matrices."""
        router = LeafRouter([convert_tree(tree) for tree in self.trees()])
        divisor = 1 if self.getOrDefault(self.boosted) else len(router.trees)
        return lambda matrix: router.total(matrix) / divisor

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predict = self.predictor()

        @arrow_udf("double")
        def predict_vectors(vectors: pa.Array) -> pa.Array:
            return pa.array(predict(np.ascontiguousarray(to_matrix(vectors).T)))

        # Spark serializes the input columns only once, even when several models score a row.
        @arrow_udf("double")
        def predict_columns(*features: pa.Array) -> pa.Array:
            matrix = np.array(
                [feature.to_numpy(zero_copy_only=False) for feature in features]
            )
            return pa.array(predict(matrix))

        if not self.isSet(self.names):
            return dataset.withColumn(
                "prediction", predict_vectors(vector_to_array("features"))
            )
        features = [
            feature.cast("double") for feature in columns(self.getOrDefault(self.names))
        ]
        return dataset.withColumn("prediction", predict_columns(*features))


def with_feature_columns(
    model: Transformer, feature_cols: Sequence[str]
) -> PipelineModel:
    """Adapt a model that expects a ``features`` vector to read ``feature_cols`` instead."""
    match chain_stages(model).stages:
        case [RegressionTrees() as trees]:
            return chain_stages(trees.copy({trees.names: list(feature_cols)}))
    return chain_stages(FeatureAssembler(names=feature_cols), model)


def read_trees(
    spark: SparkSession,
    model: DecisionTreeRegressionModel | RandomForestRegressionModel,
) -> list[Tree]:
    """Extract a Spark ML model's trees by saving the model and reading back its node table."""
    nodes_df = spark.read.parquet(f"{Workspace(spark).save_model('trees', model)}/data")
    exprs = (
        ("treeID", "nodeData.*")
        if "treeID" in nodes_df.columns
        else ("0 AS treeID", "*")
    )
    nodes_by_tree = defaultdict(dict)
    for node in nodes_df.selectExpr(*exprs).collect():
        nodes_by_tree[node.treeID][node.id] = node
    return [
        _to_level_order_tree(nodes_by_tree[tree_id])
        for tree_id in sorted(nodes_by_tree)
    ]


def _to_level_order_tree(nodes: Mapping[int, Row]) -> Tree:
    queue, node_records = [(nodes[0], 0)], []
    for position, (node, level) in enumerate(queue):
        size = node.impurityStats[0]
        split = (0, np.inf, position, 0.0)
        if node.leftChild >= 0:
            (threshold,) = node.split.leftCategoriesOrThreshold
            split = node.split.featureIndex, threshold, len(queue), node.gain * size
            queue += [
                (nodes[child], level + 1) for child in (node.leftChild, node.rightChild)
            ]
        node_records.append((*split, level, size, node.prediction))
    return Tree(*map(np.array, zip(*node_records)))
