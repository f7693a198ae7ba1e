"""Spark ML tree ensembles that create their per-tree Python wrappers lazily.

PySpark creates these wrappers eagerly after fitting, with sequential Py4J calls that take longer
than training hundreds of shallow trees. These models build ``trees`` only on access.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.ml import classification, regression


class ForestClassifier(classification.RandomForestClassifier):
    """A random forest classifier."""

    class Model(classification.RandomForestClassificationModel):
        """A fitted model that builds ``trees`` on access."""

        trees = property(classification.RandomForestClassificationModel.trees.func)

    def _create_model(self, java_model: JavaObject) -> Model:
        return self.Model(java_model)


class BoostedClassifier(classification.GBTClassifier):
    """A gradient-boosted classifier."""

    class Model(classification.GBTClassificationModel):
        """A fitted model that builds ``trees`` on access."""

        trees = property(classification.GBTClassificationModel.trees.func)

    def _create_model(self, java_model: JavaObject) -> Model:
        return self.Model(java_model)


class ForestRegressor(regression.RandomForestRegressor):
    """A random forest regressor."""

    class Model(regression.RandomForestRegressionModel):
        """A fitted model that builds ``trees`` on access."""

        trees = property(regression.RandomForestRegressionModel.trees.func)

    def _create_model(self, java_model: JavaObject) -> Model:
        return self.Model(java_model)
