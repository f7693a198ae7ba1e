"""Match detected bounding boxes to ground truth and compute average precision."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    log2,
    sequence,
    sort_array,
    struct,
    when,
)

from tabulark.functions.columns import literal_array
from tabulark.functions.numeric import null_as_zero, ratio_or_zero
from tabulark.operators.metrics import threshold_counts, with_precision_envelope

IOU_THRESHOLD = 0.5

_CLUSTER_KEYS = ("strip", "patch")
_MATCH_TYPE = pa.struct([("label_line", pa.int32()), ("iou", pa.float64())])


def match_boxes(
    detections: DataFrame, ground_truth: DataFrame, min_iou: float = IOU_THRESHOLD
) -> DataFrame:
    """Return each detection with the ``label_line`` and ``iou`` of its ground-truth match, if any.

    Both inputs have ``image``, ``class_id``, ``line_no`` and a ``box`` of x1, y1, x2, y2. Within an
    image and class, detections are matched greedily by descending ``score``, then line number.
    Each gets the unmatched ground-truth box with the highest IoU, with ties broken by lowest line
    number. Only nearby boxes affect each other's matches, so each cluster is matched independently.
    """
    is_detection = col("score").isNotNull()
    sortable_detection = struct(
        (-col("score")).alias("turn"), "line_no", "score", "box"
    )
    numbered_box = array_append("box", col("line_no"))
    clusters = (
        _cluster_boxes(
            detections.unionByName(ground_truth, allowMissingColumns=True), min_iou
        )
        .groupBy("image", "class_id", *_CLUSTER_KEYS)
        .agg(
            sort_array(collect_list(when(is_detection, sortable_detection))).alias(
                "found"
            ),
            collect_list(when(~is_detection, numbered_box)).alias("real"),
        )
    )

    @arrow_udf("array<struct<label_line: int, iou: double>>")
    def match_clusters(detected_boxes: pa.Array, gt_boxes: pa.Array) -> pa.Array:
        pairs = zip(detected_boxes.to_pylist(), gt_boxes.to_pylist())
        return pa.array(
            [_match_detections(*boxes, min_iou) for boxes in pairs],
            pa.list_(_MATCH_TYPE),
        )

    matched = clusters.withColumn("claim", match_clusters(col("found.box"), "real"))
    return matched.select(
        "image", "class_id", inline(arrays_zip("found", "claim"))
    ).select(
        "image",
        "found.line_no",
        "class_id",
        "found.score",
        "claim.label_line",
        "claim.iou",
    )


def match_enclosing_boxes(parts: DataFrame, enclosing_boxes: DataFrame) -> DataFrame:
    """Match each part to the box containing its centre (``holder_line``), dropping unmatched parts.

    Both inputs have ``image``, ``line_no`` and ``box``. If several boxes in the image qualify, the
    one with the nearest centre is chosen, then the lowest line number. Each enclosing box is
    indexed by the cells it overlaps (at most four) in a grid scaled to its size, so parts are
    joined only to nearby boxes.
    """
    x1, y1, x2, y2 = (col("holder")[i] for i in range(4))
    x = _box_centre("box", 0)
    y = _box_centre("box", 1)
    cell_size = col("side")
    index_df = enclosing_boxes.select("image", "line_no", "box").toDF(
        "image", "holder_line", "holder"
    )
    index_df = index_df.withColumn(
        "side", F.pow(2.0, ceil(log2(greatest(x2 - x1, y2 - y1))))
    )
    cell_sizes = literal_array(index_df.agg(collect_set("side")).first()[0], "double")
    for name, low, high in (("across", x1, x2), ("down", y1, y2)):
        cell_indices = sequence(floor(low / cell_size), floor(high / cell_size))
        index_df = index_df.withColumn(name, explode(cell_indices))
    probe_df = parts.withColumn("side", explode(cell_sizes))
    probe_df = probe_df.withColumns(
        {"across": floor(x / cell_size), "down": floor(y / cell_size)}
    )

    squared_distance = (x - _box_centre("holder", 0)) ** 2 + (
        y - _box_centre("holder", 1)
    ) ** 2
    return (
        probe_df.join(index_df, ["image", "side", "across", "down"])
        .filter(x.between(x1, x2) & y.between(y1, y2))
        .groupBy(*parts.drop("box").columns)
        .agg(
            F.min(struct(squared_distance, "holder_line"))["holder_line"].alias(
                "holder_line"
            )
        )
    )


def average_precision(matches: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and average precision for each ground-truth class.

    Precision is interpolated: each recall increment is weighted by the maximum precision at that
    score threshold or any lower one.
    """
    counts = threshold_counts(
        matches, "score", col("label_line").isNotNull(), ["class_id"]
    )
    detection_stats = (
        with_precision_envelope(counts, ["class_id"])
        .groupBy("class_id")
        .agg(
            F.sum(col("positives") + col("negatives")).alias("n_detected"),
            F.sum("positives").alias("n_matched"),
            F.sum(col("positives") * col("best_precision")).alias("credit"),
        )
    )
    gt_counts = ground_truth.groupBy("class_id").agg(count("*").alias("n_true"))
    return gt_counts.join(detection_stats, "class_id", "left").select(
        "class_id",
        "n_true",
        null_as_zero("n_detected").alias("n_detected"),
        null_as_zero("n_matched").alias("n_matched"),
        ratio_or_zero("n_matched", "n_detected").alias("precision"),
        ratio_or_zero("n_matched", "n_true").alias("recall"),
        ratio_or_zero("credit", "n_true").alias("average_precision"),
    )


def _box_centre(box_col: str, axis: int) -> Column:
    return (col(box_col)[axis] + col(box_col)[axis + 2]) / 2


def _cluster_boxes(boxes: DataFrame, min_iou: float) -> DataFrame:
    """Cluster the boxes of each image and class by splitting at gaps along x, then along y.

    Two boxes that meet the IoU threshold still touch when shrunk to ``1 - min_iou`` of their size.
    """
    keys = ["image", "class_id"]
    for axis, name in enumerate(_CLUSTER_KEYS):
        half_extent = (col("box")[axis + 2] - col("box")[axis]) * (
            (1 - min_iou) / 2 + 1e-9
        )
        start = _box_centre("box", axis) - half_extent
        end = _box_centre("box", axis) + half_extent
        window = Window.partitionBy(*keys).orderBy("start")
        prev_max_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        boxes = boxes.withColumn("start", start).withColumn(
            name, col("start") > prev_max_end
        )
        boxes = boxes.withColumn(name, count_if(name).over(window))
        keys.append(name)
    return boxes


def _match_detections(
    detected_boxes: Sequence[Sequence[float]],
    gt_boxes: Sequence[Sequence[float]],
    min_iou: float,
) -> list[tuple[int, float] | None]:
    """Greedily match detections, in order, to ground-truth boxes of (x1, y1, x2, y2, line_no)."""
    if not detected_boxes or not gt_boxes:
        return [None] * len(detected_boxes)
    left, top, right, bottom, line_no = np.array(sorted(gt_boxes)).T.copy()
    area = (right - left) * (bottom - top)
    is_unmatched = np.ones(len(gt_boxes), dtype=bool)
    matches = []
    for x1, y1, x2, y2 in detected_boxes:
        # An overlapping box that starts farther left is too wide to reach the IoU threshold.
        nearby = slice(*np.searchsorted(left, [x1 - (x2 - x1) / min_iou, x2]))
        inter_w = (np.minimum(right[nearby], x2) - np.maximum(left[nearby], x1)).clip(
            min=0
        )
        inter_h = (np.minimum(bottom[nearby], y2) - np.maximum(top[nearby], y1)).clip(
            min=0
        )
        iou = (
            is_unmatched[nearby]
            * inter_w
            * inter_h
            / (area[nearby] + (x2 - x1) * (y2 - y1) - inter_w * inter_h)
        )
        best_iou = iou.max(initial=0.0)
        if best_iou < min_iou:
            matches.append(None)
            continue
        match_idx = (
            nearby.start + np.where(iou == best_iou, line_no[nearby], np.inf).argmin()
        )
        is_unmatched[match_idx] = False
        matches.append((int(line_no[match_idx]), best_iou))
    return matches
