"""Synthetic documents for the text operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabulark.runtime import literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """fingerprint component_id rank cut positions version matches notices verdict score
    toxic start length ids offset item_id family""".split()
)
BLANK_TEXTS = [None, "", " \n\t "]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and columns that collide with operator columns."""
    df = literal_table(spark, rows, "doc_id long, text string").repartition(partitions)
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})
