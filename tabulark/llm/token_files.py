"""Flat token files: contiguous little-endian token ids, with a separator id after each document.

These files have no index. To count documents, each block is scanned for separators independently,
then a prefix scan over one summary row per block resolves documents that span block boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    try_element_at,
    when,
)

from tabulark.functions.columns import ColumnOrName
from tabulark.llm.execution import apply_to_text, materialize
from tabulark.llm.tokenization import broadcast_encoder
from tabulark.runtime import estimate_task_count

SEPARATOR_ID = 50256
ID_BYTES = 2
BLOCK_TOKENS = 1 << 20

_TOKENS_PER_TASK = 1 << 27


def encode_token_bytes(
    spark: SparkSession,
    text: ColumnOrName,
    tokenizer_path: str | None = None,
    id_bytes: int = ID_BYTES,
) -> Column:
    """Encode text as packed token ids, treating special tokens as plain text and null as empty."""
    get_encoder = broadcast_encoder(spark, tokenizer_path, special_as_text=True)

    def encode_batch(texts: pa.Array) -> list[bytes]:
        ids = get_encoder().encode(texts)
        if int(ids.values.max(initial=0)) >> 8 * id_bytes:
            raise ValueError(f"The tokenizer's ids do not fit in {id_bytes} bytes.")
        return [ids[row].astype(f"<u{id_bytes}").tobytes() for row in range(len(ids))]

    return apply_to_text(encode_batch, "binary", text)


def flat_file_writer(
    df: DataFrame, separator_id: int = SEPARATOR_ID, id_bytes: int = ID_BYTES
) -> DataFrameWriter:
    """Return a writer that saves ``ids`` (see :func:`encode_token_bytes`) as flat token files.

    Uses Spark's text sink with the separator bytes as the line separator, so files are committed
    like any other output. Any additional columns must be passed to ``partitionBy``.
    """
    separator = separator_id.to_bytes(id_bytes, "little").decode("latin-1")
    lines = df.withColumn("ids", col("ids").cast("string"))
    return lines.write.format("text").options(encoding="ISO-8859-1", lineSep=separator)


def document_lengths(
    spark: SparkSession,
    path: str,
    separator_id: int = SEPARATOR_ID,
    id_bytes: int = ID_BYTES,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files under ``path``, which must be readable by Arrow.

    Each row has the ``file``, the document's ``ordinal`` and ``start`` token offset in that file,
    and ``n_tokens`` excluding the separator. Consecutive separators produce an empty document.
    Tokens after a file's last separator form a document with ``terminated`` set to false. Empty
    files produce no rows, and trailing bytes that do not form a complete id are ignored.
    """
    blocks = _plan_blocks(spark, path, id_bytes, block_tokens)
    scanned = materialize(
        "separators", _find_separators(blocks, separator_id, id_bytes)
    )

    last_end = col("first") + try_element_at("separators", lit(-1)) + 1
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_scan = scanned.select(
        "file", "first", size("separators").alias("found"), last_end.alias("last_end")
    ).select(
        "file",
        "first",
        coalesce(F.sum("found").over(preceding_blocks), lit(0)).alias("earlier"),
        coalesce(F.max("last_end").over(preceding_blocks), lit(0)).alias("open_start"),
    )

    ends = transform("separators", lambda offset: col("first") + offset)
    is_last_block = col("first") + block_tokens >= col("file_tokens")
    ends = when(is_last_block, array_append(ends, col("file_tokens"))).otherwise(ends)
    starts = concat(array("open_start"), transform("end", lambda end: end + 1))
    is_terminated = col("span.end") < col("file_tokens")
    return (
        scanned.join(prefix_scan, ["file", "first"])
        .withColumn("end", ends)
        .withColumn("start", starts)
        .select("*", posexplode(arrays_zip("start", "end")).alias("number", "span"))
        .filter(is_terminated | (col("span.end") > col("span.start")))
        .select(
            "file",
            (col("earlier") + col("number")).alias("ordinal"),
            "span.start",
            (col("span.end") - col("span.start")).alias("n_tokens"),
            is_terminated.alias("terminated"),
        )
    )


def _plan_blocks(
    spark: SparkSession, path: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    """List each block's ``first`` token offset, repartitioned to spread large files over tasks."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        floor(col("length") / id_bytes).alias("file_tokens"),
    )
    total_tokens = files.agg(F.sum("file_tokens")).first()[0] or 0
    block_starts = sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
    return (
        files.filter(col("file_tokens") > 0)
        .withColumn("first", explode(block_starts))
        .withColumn(
            "tokens", least(col("file_tokens") - col("first"), lit(block_tokens))
        )
        .repartition(
            estimate_task_count(spark, total_tokens, _TOKENS_PER_TASK), "file", "first"
        )
    )


def _find_separators(blocks: DataFrame, separator_id: int, id_bytes: int) -> DataFrame:
    def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.to_pylist()):
                filesystem, path = FileSystem.from_uri(
                    re.sub("^s3[an]:", "s3:", block["file"])
                )
                with filesystem.open_input_file(path) as file:
                    content = file.read_at(
                        block["tokens"] * id_bytes, block["first"] * id_bytes
                    )
                offsets = np.flatnonzero(
                    np.frombuffer(content, f"<u{id_bytes}") == separator_id
                )
                separators = pa.array([offsets], pa.list_(pa.int64()))
                yield batch.slice(row, 1).append_column("separators", separators)

    return blocks.mapInArrow(
        scan_blocks,
        "file string, file_tokens long, first long, tokens long, separators array<long>",
    )
