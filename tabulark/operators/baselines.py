"""Baseline predictors: user and item biases relative to the global mean (Koren, 2010)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_distinct

from tabulark.operators.joins import lookup_join
from tabulark.operators.user_blocks import Block, user_blocks
from tabulark.runtime import checkpoint

NUM_ITERATIONS = 10

# Shrink each bias towards 0, as if it had this many extra observations with zero residual.
REGULARISATION = {"item": 10, "user": 15}

_CHECKPOINT_INTERVAL = 3


class Baselines(NamedTuple):
    """The global mean, plus the count ``n`` and ``bias`` of each ``user`` and ``item``."""

    global_mean: float | None
    users: DataFrame
    items: DataFrame

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Subtract the global mean and the item and user biases from each ``value``.

        Extra columns on the user and item tables are carried through to avoid another join.
        """
        centred = ratings.select(
            "user", "item", (col("value") - self.global_mean).alias("value")
        )
        return _subtract_biases(_subtract_biases(centred, self.items), self.users)


def fit_baselines(ratings: DataFrame, n_iterations: int = NUM_ITERATIONS) -> Baselines:
    """Fit item and then user biases by alternating least squares for ``n_iterations``.

    ``ratings`` must be materialised, with one ``value`` per ``user`` and ``item``. Both sets of
    biases stay in DataFrames regardless of their size.
    """
    counts = count("*"), count_distinct("item")
    mean, n_ratings, n_items = ratings.agg(avg("value"), *counts).first()
    centred = ratings.withColumn("value", col("value") - mean)
    n, total = col("vector")[0], col("vector")[1]
    bias_cols = n.cast("bigint").alias("n"), (
        total / (REGULARISATION["item"] + n)
    ).alias("bias")
    items = _compute_biases(centred, "item")
    with user_blocks(centred, n_ratings) as matrix:
        for remaining_iterations in reversed(range(n_iterations - 1)):
            biases = items.select("item", array("bias").alias("vector"))
            items = matrix.sum_by_item(biases, 2, _sum_item_residuals).select(
                "item", *bias_cols
            )
            if remaining_iterations % _CHECKPOINT_INTERVAL == 0:
                items = checkpoint(items)
    return Baselines(
        mean, _compute_biases(_subtract_biases(centred, items, n_items), "user"), items
    )


def _sum_item_residuals(block: Block, item_biases: np.ndarray) -> np.ndarray:
    """Return the count and sum of each item's values after subtracting user biases."""
    user_residual_sums = np.bincount(
        block.users, block.values - item_biases.take(block.items)
    )
    user_biases = user_residual_sums / (
        REGULARISATION["user"] + np.bincount(block.users)
    )
    residuals = block.values - user_biases.take(block.users)
    return np.column_stack(
        [np.bincount(block.items), np.bincount(block.items, residuals)]
    )


def _compute_biases(ratings: DataFrame, key: str) -> DataFrame:
    bias = F.sum("value") / (REGULARISATION[key] + count("*"))
    return ratings.groupBy(key).agg(count("*").alias("n"), bias.alias("bias"))


def _subtract_biases(
    ratings: DataFrame, biases: DataFrame, n_biases: int | None = None
) -> DataFrame:
    joined = lookup_join(ratings, biases, biases.columns[0], lookup_rows=n_biases)
    residuals = joined.withColumn("value", col("value") - col("bias"))
    return residuals.select(*ratings.columns, *biases.drop("n", "bias").columns[1:])
