"""Read landing files as rows of ``file_path`` and ``file_bytes``."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    lit,
    make_valid_utf8,
    posexplode,
    split,
    substr,
    when,
)

from tabulark.functions.parsing import matches
from tabulark.sources.storage import Storage
from tabulark.sources.tables import read_table

_BYTE_ORDER_MARK = "\ufeff"


def read_folder(spark: SparkSession, directory: str, name_glob: str = "*") -> DataFrame:
    """Recursively read raw files not yet ingested into the landing table, using its schema."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=name_glob)
    relative_path = substr(
        "path", lit(len(Storage(spark, directory).qualified(directory)) + 2)
    )
    files = reader.load(directory, "binaryFile")
    return files.select(
        relative_path.alias("file_path"), col("content").alias("file_bytes")
    )


def landing_files(
    spark: SparkSession, data_dir: str, directory: str, path_pattern: str
) -> DataFrame:
    """Return the landing files under ``directory`` whose relative path matches a regex."""
    path = col("file_path")
    path_filter = path.startswith(f"{directory}/") & matches(
        path, f"{re.escape(directory)}/{path_pattern}"
    )
    return read_table(spark, data_dir, "landing_files", where=path_filter)


def decode_file_text(encoding: str = "UTF-8") -> Column:
    """Decode ``file_bytes`` to text. For UTF-8, invalid bytes become replacement characters."""
    if encoding != "UTF-8":
        return decode("file_bytes", encoding)
    text = make_valid_utf8(col("file_bytes").cast("string"))
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_numbered_lines(files: DataFrame) -> DataFrame:
    """Split UTF-8 files into one row per line: ``file_path``, 1-based ``line_no`` and ``line``.

    The lines are repartitioned to prevent skew from large files.
    """
    lines = files.select("file_path", posexplode(split(decode_file_text(), r"\r?\n")))
    numbered = lines.withColumn("pos", col("pos") + 1).toDF(
        "file_path", "line_no", "line"
    )
    return numbered.repartition("file_path", "line_no")
