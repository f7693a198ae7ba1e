"""Deterministic training and evaluation splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    md5,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tabulark.functions.coding import first_matching_case
from tabulark.functions.columns import ColumnOrName, column

SEED = 42

# Spark adds the partition index to the seed, so independent draws need widely spaced seeds.
SEED_SPACING = 10**9

# About 1%, 20% and 30% of hex digests sort below these thresholds.
ONE_PERCENT_HEX_BOUND = "028f"
TWENTY_PERCENT_HEX_BOUND = "33"
THIRTY_PERCENT_HEX_BOUND = "4d"


def holdout_split(
    *keys: ColumnOrName, test_below: str = TWENTY_PERCENT_HEX_BOUND, seed: int = SEED
) -> Column:
    """Return ``test`` if the MD5 of ``<seed>:<key>[:<key>...]`` is below ``test_below``, else ``train``.

    For a given seed the split depends only on the key, so it is stable across reruns, retries
    and appends.
    """
    hash_input = concat_ws(
        ":", lit(str(seed)), *[column(key).cast("string") for key in keys]
    )
    return when(md5(hash_input) < test_below, "test").otherwise("train")


def uniform_draw(*keys: ColumnOrName, seed: int = SEED) -> Column:
    """Return a deterministic pseudorandom number in ``[0, 1)`` by hashing the keys and seed."""
    return shiftrightunsigned(xxhash64(lit(seed), *map(column, keys)), 11) / 2.0**53


def temporal_split(
    period: ColumnOrName, train_start: int, validation_period: int
) -> Column:
    """Label periods ``train``, ``validation`` or ``score`` in time order; null before ``train_start``."""
    period = column(period)
    return first_matching_case(
        {
            "train": period.between(train_start, validation_period - 1),
            "validation": period == validation_period,
            "score": period > validation_period,
        }
    )


def is_train() -> Column:
    """Return true for rows in the training split."""
    return col("split") == "train"
