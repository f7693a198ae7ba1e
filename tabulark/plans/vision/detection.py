"""Evaluate a safety gear detector against ground-truth bounding boxes for site images."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    regexp_extract,
    size,
    trim,
    when,
)

from tabulark.functions.coding import first_matching_case
from tabulark.functions.columns import any_null, literal_array
from tabulark.functions.numeric import null_as_zero
from tabulark.functions.parsing import parse_number, parse_integer
from tabulark.functions.text import words
from tabulark.operators.boxes import (
    average_precision,
    match_boxes,
    match_enclosing_boxes,
)
from tabulark.operators.cleaning import split_valid_invalid
from tabulark.runtime import checkpoint
from tabulark.sources.landing import landing_files, split_numbered_lines
from tabulark.sources.workspace import Workspace

WORKER_CLASS = 0
GEAR_CLASSES = (1, 2)

_BOX_FILE_PATTERN = r"(labels|detections)/([^/]*)\.txt"
_CORNER_COLUMNS = ("x1", "y1", "x2", "y2")


def detection_box_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each detection to its ground-truth box, if any, and quarantine malformed lines."""
    return match_boxes(*read_boxes(data_dir, Workspace(spark, out_dir)))


def detection_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute precision, recall and average precision at IoU 0.5, per class and macro-averaged.

    Writes the report and quarantines malformed lines.
    """
    workspace = Workspace(spark, out_dir)
    detections, ground_truth = read_boxes(data_dir, workspace)
    report = (
        average_precision(match_boxes(detections, ground_truth), ground_truth)
        .withColumn("scope", explode(array(col("class_id").cast("string"), lit("all"))))
        .groupBy("scope")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_true", "n_detected", "n_matched")
            ],
            *[
                avg(name).alias(name)
                for name in ("precision", "recall", "average_precision")
            ],
        )
    )
    return workspace.write("detection_report", report)


def site_gear_compliance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    worker_class: int = WORKER_CLASS,
    gear_classes: Collection[int] = GEAR_CLASSES,
) -> DataFrame:
    """Check each detected worker for the required safety gear and list any missing classes.

    Writes the findings and quarantines malformed lines.
    """
    workspace = Workspace(spark, out_dir)
    required_classes = literal_array(sorted(gear_classes), "int")
    detections, _ = read_boxes(data_dir, workspace)
    workers = detections.filter(col("class_id") == worker_class)
    gear = detections.filter(array_contains(required_classes, col("class_id")))
    gear_by_worker = (
        match_enclosing_boxes(gear, workers)
        .groupBy("image", col("holder_line").alias("line_no"))
        .agg(count("*").alias("n_gear"), collect_set("class_id").alias("worn"))
    )
    missing_classes = coalesce(array_except(required_classes, "worn"), required_classes)
    findings = workers.join(gear_by_worker, ["image", "line_no"], "left").select(
        "image",
        "line_no",
        "score",
        null_as_zero("n_gear").alias("n_gear"),
        array_join(missing_classes.cast("array<string>"), ",").alias("missing_classes"),
        (size(missing_classes) == 0).alias("compliant"),
    )
    return workspace.write("gear_findings", findings)


def read_boxes(data_dir: str, workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Read detections and ground truth from the ``site`` folder, quarantining malformed lines."""
    lines = split_numbered_lines(
        landing_files(workspace.spark, data_dir, "site", _BOX_FILE_PATTERN)
    )
    boxes, malformed = split_valid_invalid(checkpoint(_parse_boxes(lines)))
    workspace.write(
        "boxes_quarantine", malformed.select("file_path", "line_no", "line", "problem")
    )
    boxes = boxes.select("image", "line_no", "class_id", "box", "score")
    return boxes.dropna(subset="score"), boxes.filter(col("score").isNull()).drop(
        "score"
    )


def _parse_boxes(lines: DataFrame) -> DataFrame:
    is_detection = col("file_path").startswith("site/detections/")
    parsed_columns = {
        "image": regexp_extract("file_path", _BOX_FILE_PATTERN, 2),
        "class_id": parse_integer(get("fields", 0), "int"),
        **{
            name: parse_integer(get("fields", index))
            for index, name in enumerate(_CORNER_COLUMNS, start=1)
        },
        "score": parse_number(get("fields", 5)),
    }
    error_conditions = {
        "wrong number of fields": size("fields") != when(is_detection, 6).otherwise(5),
        "not a number": any_null(["class_id", *_CORNER_COLUMNS])
        | (is_detection & any_null(["score"])),
        "no area": (col("x1") >= col("x2")) | (col("y1") >= col("y2")),
    }
    return (
        lines.filter(trim("line") != "")
        .withColumn("fields", words("line"))
        .withColumns(parsed_columns)
        .withColumn("problem", first_matching_case(error_conditions))
        .withColumn("box", array(*_CORNER_COLUMNS).cast("array<double>"))
        .drop("fields", *_CORNER_COLUMNS)
    )
