"""Binary classifiers that predict a 0/1 ``label`` from a ``features`` vector.

Every fitted model adds the same two columns: ``score`` (the probability of label 1, or a signed
margin) and ``predicted``. Empty or single-class training data produces a constant model.
``c`` is the inverse regularization strength: the objective is ``c * sum(loss) + sum(w^2) / 2``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, exp

from tabulark.functions.splits import SEED
from tabulark.ml.binned_boosting import fit_logistic_boosting
from tabulark.ml.binned_trees import PackedRows, fit_binned_forest
from tabulark.ml.boosting import fit_adaboost
from tabulark.ml.deep_forest import fit_deep_forest
from tabulark.ml.ensembles import BoostedClassifier, ForestClassifier
from tabulark.ml.kernels import fit_fourier_features
from tabulark.ml.sparse_forest import fit_sparse_forest
from tabulark.ml.stages import (
    UNLIMITED_ITERATIONS,
    ConstantModel,
    FunctionEstimator,
    PersistableTransformer,
    chain_stages,
    declare_param,
)
from tabulark.ml.tree_models import RegressionTrees
from tabulark.ml.voting import NeighbourVote

DEEPEST_TREE = 30

_LEVELS_PER_CHECKPOINT = 5
# A Spark ML model must fit in one process. Trees that could exceed these leaf counts are stored
# in a table instead, unless the feature vectors are too wide for dense storage.
_MOST_LEAVES_IN_TREE = 50_000
_MOST_LEAVES_IN_FOREST = 2_000_000
_MOST_DENSE_FEATURES = 256
# Spark ML ensembles use hundreds of bytes per training row, so larger tables are packed.
_MOST_UNPACKED_ROWS = 100_000
_MOST_LEAVES_IN_PACKED_FOREST = 50_000
# Spark ML bins every feature of every row, including zeros. Wide tables above this stay sparse.
_MOST_DENSE_CELLS = 50_000_000
# The hinge solver stops once 20 iterations improve by less than this fraction of the initial loss.
_HINGE_TOLERANCE = 1e-3
# Declaring the number of classes in the label metadata saves the estimator a pass over the data.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class LinearFunction(NamedTuple):
    """A linear decision function."""

    weights: list[float]
    intercept: float


class PredictionExtractor(PersistableTransformer):
    """Converts a Spark classifier's output vectors to ``score`` and ``predicted`` columns."""

    source = declare_param(
        "source", "the vector column whose second entry is the score"
    )
    cut = declare_param("cut", "the score above which label 1 is predicted")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn(
            "score", vector_to_array(self.getOrDefault(self.source))[1]
        )
        predicted = (col("score") > self.getOrDefault(self.cut)).cast("int")
        result_df = scored_df.withColumn("predicted", predicted)
        return result_df.drop("rawPrediction", "probability", "prediction")


class TreePredictionExtractor(PersistableTransformer):
    """Converts the ``prediction`` of regression trees to ``score`` and ``predicted`` columns."""

    boosted = declare_param(
        "boosted", "whether the trees predict half the log-odds, not a probability"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score = col("prediction")
        if self.getOrDefault(self.boosted):
            score = 1 / (1 + exp(-2 * score))
        result_df = dataset.withColumns(
            {"score": score, "predicted": (score > 0.5).cast("int")}
        )
        return result_df.drop("prediction")


def logistic(c: float = 1.0, tolerance: float = 1e-7) -> Estimator:
    """Create a logistic regression with an L2 penalty on unscaled weights but not the intercept."""

    def fit(rows: DataFrame, n: int) -> Transformer:
        params = {
            "regParam": 1 / (c * n),
            "tol": tolerance,
            "maxIter": UNLIMITED_ITERATIONS,
        }
        return _with_probability_threshold(
            LogisticRegression(standardization=False, **params).fit(rows)
        )

    return _make_estimator(fit)


def linear_svm(c: float = 1.0) -> Estimator:
    """Create a linear SVM classifier whose score is the signed margin."""
    return _make_estimator(
        lambda rows, n: _fit_linear_svm(rows, c * n), constant_scores=(-1.0, 1.0)
    )


def rbf_svm(c: float = 1.0) -> Estimator:
    """Approximate an RBF-kernel SVM with a linear SVM on random Fourier features of all rows."""

    def fit(rows: DataFrame, n: int) -> Transformer:
        feature_map = fit_fourier_features(rows)
        return chain_stages(
            feature_map, _fit_linear_svm(feature_map.transform(rows), c * n)
        )

    return _make_estimator(fit, constant_scores=(-1.0, 1.0))


def decision_tree(max_depth: int = DEEPEST_TREE) -> Estimator:
    """Create a decision tree classifier that splits on Gini impurity."""

    def fit(rows: DataFrame, n: int) -> Transformer:
        if _must_stay_sparse(rows, n):
            return fit_sparse_forest(rows, 1, max_depth, 1, SEED, randomised=False)
        if _needs_distributed_fit(rows, 1, min(2**max_depth, n)):
            return fit_deep_forest(rows, n, 1, max_depth, 1, SEED, randomised=False)
        return _with_probability_threshold(
            DecisionTreeClassifier(maxDepth=max_depth, seed=SEED).fit(rows)
        )

    return _make_estimator(fit)


def random_forest(
    n_trees: int = 100,
    max_depth: int = DEEPEST_TREE,
    min_leaf_rows: int = 1,
    seed: int = SEED,
) -> Estimator:
    """Create a random forest with bootstrap sampling and sqrt(n_features) candidates per split."""

    def fit(rows: DataFrame, n: int) -> Transformer:
        if _must_stay_sparse(rows, n):
            return fit_sparse_forest(rows, n_trees, max_depth, min_leaf_rows, seed)
        max_leaves = min(2**max_depth, n // min_leaf_rows)
        should_pack = _should_pack(rows, n)
        if should_pack and n_trees * max_leaves <= _MOST_LEAVES_IN_PACKED_FOREST:
            packed = PackedRows.of(rows, n)
            n_features = math.ceil(math.sqrt(len(packed.thresholds)))
            trees = fit_binned_forest(
                packed, n_trees, max_depth, min_leaf_rows, n_features, seed
            )
            return chain_stages(
                RegressionTrees.of(trees), TreePredictionExtractor(boosted=False)
            )
        if should_pack or _needs_distributed_fit(rows, n_trees, max_leaves):
            return fit_deep_forest(rows, n, n_trees, max_depth, min_leaf_rows, seed)
        forest = ForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            minInstancesPerNode=min_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=max_depth > _LEVELS_PER_CHECKPOINT,
            checkpointInterval=_LEVELS_PER_CHECKPOINT,
            seed=seed,
        )
        return _with_probability_threshold(forest.fit(rows))

    return _make_estimator(fit)


def boosted_trees(
    n_trees: int = 100, max_depth: int = 3, learning_rate: float = 0.1
) -> Estimator:
    """Create a gradient-boosted tree classifier with logistic loss."""

    def fit(rows: DataFrame, n: int) -> Transformer:
        if _should_pack(rows, n):
            trees = fit_logistic_boosting(
                PackedRows.of(rows, n), n_trees, max_depth, learning_rate
            )
            return chain_stages(
                RegressionTrees.of(trees, boosted=True),
                TreePredictionExtractor(boosted=True),
            )
        trees = BoostedClassifier(
            maxIter=n_trees, maxDepth=max_depth, stepSize=learning_rate, seed=SEED
        )
        return _with_probability_threshold(trees.fit(rows))

    return _make_estimator(fit)


def adaboost(
    n_trees: int = 40, max_depth: int = 1, learning_rate: float = 1.0
) -> Estimator:
    """Create an AdaBoost ensemble of shallow trees that upweights misclassified rows each round."""
    return _make_estimator(
        lambda rows, n: fit_adaboost(rows, n_trees, max_depth, learning_rate)
    )


def knn_classifier(key: str, k: int = 3) -> Estimator:
    """Create a majority-vote k-nearest neighbours classifier; ``key`` is the row ID column."""
    return _make_estimator(lambda rows, n: NeighbourVote(rows, key, k))


def linear_weights(model: PipelineModel) -> LinearFunction | None:
    """Return a logistic or SVM model's weights and intercept, or None for a constant model."""
    for stage in model.stages:
        if isinstance(stage, LogisticRegressionModel | LinearSVCModel):
            return LinearFunction(
                stage.coefficients.toArray().tolist(), stage.intercept
            )
    return None


def is_low_dimensional(rows: DataFrame) -> bool:
    """Return whether the feature vectors are short enough to store densely. Requires a row."""
    return rows.first().features.size <= _MOST_DENSE_FEATURES


def _make_estimator(
    fit_fn: Callable[[DataFrame, int], Transformer],
    constant_scores: tuple[float, float] = (0.0, 1.0),
) -> Estimator:
    def fit_with_constant_fallback(rows: DataFrame) -> Transformer:
        n, n_positive = rows.agg(count("*"), count_if(col("label") == 1)).first()
        if n_positive in (0, n):
            label = int(n_positive > 0)
            return chain_stages(
                ConstantModel(
                    answers={"score": constant_scores[label], "predicted": label}
                )
            )
        return chain_stages(fit_fn(rows.withMetadata("label", _TWO_CLASSES), n))

    return FunctionEstimator(fit_with_constant_fallback)


def _needs_distributed_fit(rows: DataFrame, n_trees: int, max_leaves: int) -> bool:
    is_large = (
        max_leaves > _MOST_LEAVES_IN_TREE
        or n_trees * max_leaves > _MOST_LEAVES_IN_FOREST
    )
    return is_large and is_low_dimensional(rows)


def _should_pack(rows: DataFrame, n: int) -> bool:
    return n > _MOST_UNPACKED_ROWS and is_low_dimensional(rows)


def _must_stay_sparse(rows: DataFrame, n: int) -> bool:
    n_features = rows.first().features.size
    return n_features > _MOST_DENSE_FEATURES and n * n_features > _MOST_DENSE_CELLS


def _with_probability_threshold(model: Transformer) -> Transformer:
    return chain_stages(model, PredictionExtractor(source="probability", cut=0.5))


def _fit_linear_svm(rows: DataFrame, loss_weight: float) -> Transformer:
    params = {
        "regParam": 1 / loss_weight,
        "tol": _HINGE_TOLERANCE,
        "maxIter": UNLIMITED_ITERATIONS,
    }
    svm = LinearSVC(standardization=False, **params)
    return chain_stages(
        svm.fit(rows), PredictionExtractor(source="rawPrediction", cut=0.0)
    )
