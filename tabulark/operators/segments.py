"""Aggregate many overlapping segments of a DataFrame in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, inline, lit, struct, when

from tabulark.functions.coding import encode
from tabulark.functions.numeric import percent


class SegmentDefinition(NamedTuple):
    """A base population filter and expressions that label a row's segments (null for none)."""

    base: Column
    segments: Sequence[Column]


def segment_report(
    df: DataFrame, topics: Mapping[str, SegmentDefinition], *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` by ``topic`` and ``segment``.

    Includes each segment's row count ``n`` and its percentage of the base population, ``share_pct``.
    """
    base_counts = df.agg(*[count_if(topic.base) for topic in topics.values()]).first()
    memberships = [
        struct(lit(name).alias("topic"), when(topic.base, segment).alias("segment"))
        for name, topic in topics.items()
        for segment in topic.segments
    ]
    return (
        df.select("*", inline(array(*memberships)))
        .dropna(subset="segment")
        .groupBy("topic", "segment")
        .agg(count("*").alias("n"), *measures)
        .withColumn(
            "share_pct", percent("n", encode("topic", dict(zip(topics, base_counts))))
        )
    )
