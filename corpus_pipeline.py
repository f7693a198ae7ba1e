"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. Every
stage except the last returns the retained documents with all input columns, regardless of name.
Null text is treated as empty, long text is never truncated, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tabulark.llm.decontamination import drop_contaminated
from tabulark.llm.execution import materialize
from tabulark.llm.jobs import toxicity_model
from tabulark.llm.packing import chunk_documents, pack_chunks, with_checksums
from tabulark.llm.simhash import drop_near_duplicates
from tabulark.llm.substrings import drop_repeats
from tabulark.llm.tables import read_corpus_table
from tabulark.llm.toxicity import drop_toxic
from tabulark.runtime import ensure_min_partitions


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of at least 0.7, using a model trained on ``sf_dir`` labels."""
    return drop_toxic(ensure_min_partitions(docs), toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id and dropping null ids."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document and recompute ``n_chars``.

    Documents with no remaining text are dropped.
    """
    return drop_repeats(ensure_min_partitions(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least 80% of any benchmark item in ``sf_dir``."""
    return drop_contaminated(
        ensure_min_partitions(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk the documents and pack each chunk's token ``ids`` into 2,048-token sequences."""
    return with_checksums(pack_chunks(chunk_documents(ensure_min_partitions(docs))))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(name, stage(spark, docs, sf_dir))
    return docs
