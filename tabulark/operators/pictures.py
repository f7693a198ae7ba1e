"""Operators for image DataFrames: ``height``, ``width`` and row-major 8-bit RGB ``pixels``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulark.functions.png import decode_png
from tabulark.runtime import estimate_task_count

IMAGE_SCHEMA = "height int, width int, pixels binary"

_IMAGES_PER_BATCH = 32
_IMAGES_PER_TASK = 1_000


def decode_images(files: DataFrame, max_side: int) -> DataFrame:
    """Replace ``file_bytes`` with the decoded image, recording any decode error in ``problem``.

    ``full_height`` and ``full_width`` hold the original size. Images larger than ``max_side`` are
    resized during decoding, so task memory and row size stay bounded.

    Processing an image costs far more than reading it, and the files may be concentrated in a few
    input partitions, so they are repartitioned evenly first.
    """

    def decode(row: dict) -> tuple:
        try:
            height, width, pixels = decode_png(row["file_bytes"], max_side)
        except ValueError as error:
            return *[None] * 5, str(error)
        return height, width, *serialise_image(pixels), None

    result_ddl = f"full_height int, full_width int, {IMAGE_SCHEMA}, problem string"
    n_tasks = estimate_task_count(files.sparkSession, files.count(), _IMAGES_PER_TASK)
    repartitioned = files.repartition(max(n_tasks, files.rdd.getNumPartitions()))
    return _replace_column(repartitioned, "file_bytes", decode, result_ddl)


def original_size_columns() -> list[Column]:
    """Return a decoded image's original dimensions, aliased as ``width`` and ``height``."""
    return [col(f"full_{name}").alias(name) for name in ("width", "height")]


def map_images(
    images: DataFrame, map_fn: Callable[[np.ndarray, dict], tuple], result_ddl: str
) -> DataFrame:
    """Replace ``pixels`` with the columns in ``result_ddl``, computed by ``map_fn(image, row)``."""

    def process_row(row: dict) -> tuple:
        image = np.frombuffer(row["pixels"], np.uint8).reshape(
            row["height"], row["width"], 3
        )
        return map_fn(image, row)

    return _replace_column(images, "pixels", process_row, result_ddl)


def serialise_image(image: np.ndarray) -> tuple[int, int, bytes]:
    """Convert an image array to its ``height``, ``width`` and ``pixels`` values."""
    return *image.shape[:2], image.tobytes()


def _replace_column(
    df: DataFrame, input_col: str, map_fn: Callable[[dict], tuple], result_ddl: str
) -> DataFrame:
    """Replace ``input_col`` with ``map_fn(row)``, yielding small batches to bound memory use."""
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType(
        [*df.drop(input_col, *result_schema.names).schema, *result_schema]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for chunk in batched(rows, _IMAGES_PER_BATCH):
            results = [
                row | dict(zip(result_schema.names, map_fn(row), strict=True))
                for row in chunk
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_batches, schema)
