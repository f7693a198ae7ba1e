"""Tests for the leaf image and object detection jobs. Corrupt files and lines are synthetic."""

import hashlib
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tabulark.operators.pictures import IMAGE_SCHEMA, serialise_image, decode_images
from tabulark.plans import vision
from tabulark.plans.vision.classifier import LEAF_MODEL, _extract_pooled_features
from tabulark.plans.vision.pictures import make_variant
from tabulark.runtime import literal_table
from tests.files import png, build_png
from tests.support import (
    assert_rows_equal,
    read_landing_files,
    to_pandas,
    to_tuples,
    write_tables,
)

IMAGES = {
    f"leaves/{name}": np.random.default_rng(i).integers(
        0, 256, (3 + i, 300 - 25 * i, 3), np.uint8
    )
    for i, name in enumerate(
        ["rot/Z.PNG", *[f"rot/a {number}.png" for number in range(9)], "Well/é.png"]
    )
}


@pytest.fixture(scope="module")
def leaf_dir(spark, tmp_path_factory) -> str:
    files = {path: png(image, filters=range(5)) for path, image in IMAGES.items()}
    valid_png = files["leaves/rot/Z.PNG"]
    files |= {
        "leaves/Cut/a.png": valid_png[:-5],
        "leaves/rot/0.png": b"",
        "leaves/rot/notes.txt": valid_png,
    }
    return write_tables(tmp_path_factory.mktemp("leaves"), landing_files=files.items())


@pytest.fixture(scope="module")
def box_dir(spark, medium_dir, tmp_path_factory) -> str:
    edge_case_lines = (
        b"\n0 0 0 10 10 x\n0 5 5 5 9 0.9\n0 0 0 10\r\n0 0 0 10 20 0.5\r\n77 0 0 1 1 1\n"
    )
    files = read_landing_files(medium_dir, "site/") | {
        "site/labels/odd one.txt": b"0 0 0 10 10\n" * 3
        + b"0 0 0 10 10 0.5\n88 0 0 1 1",
        "site/detections/odd one.txt": b"0 0 0 10 10 0.5\n" * 2
        + edge_case_lines
        + b"0 0 0 10 10 0.4",
    }
    return write_tables(tmp_path_factory.mktemp("boxes"), landing_files=files.items())


def resized(picture: np.ndarray) -> np.ndarray:
    rows, columns = (
        [int((i + 0.5) * size / 256) for i in range(256)] for size in picture.shape[:2]
    )
    return picture[np.ix_(rows, columns)]


def load_boxes(
    data_dir: str, folder: str, suffix_pattern: str
) -> dict[tuple[str, int], list[tuple]]:
    boxes = defaultdict(list)
    for path, content in read_landing_files(data_dir, f"site/{folder}/").items():
        for line_no, line in enumerate(content.decode().splitlines(), start=1):
            if re.fullmatch(rf"\d+( \d+){{4}}{suffix_pattern}", line):
                class_id, x1, y1, x2, y2, *score = map(Fraction, line.split())
                if x1 < x2 and y1 < y2:
                    boxes[path.split("/")[2][:-4], int(class_id)].append(
                        (line_no, (x1, y1, x2, y2), *score)
                    )
    return boxes


def match_boxes_greedily(data_dir: str) -> list[tuple]:
    def compute_iou(a, b) -> Fraction:
        intersection = max(0, min(a[2], b[2]) - max(a[0], b[0])) * max(
            0, min(a[3], b[3]) - max(a[1], b[1])
        )
        return intersection / (
            sum((box[2] - box[0]) * (box[3] - box[1]) for box in (a, b)) - intersection
        )

    ground_truth = load_boxes(data_dir, "labels", "")
    matches = []
    for (image, class_id), detections in load_boxes(
        data_dir, "detections", r" [\d.]+"
    ).items():
        unmatched = dict(ground_truth[image, class_id])
        for line_no, box, score in sorted(
            detections, key=lambda detection: -detection[2]
        ):
            neg_iou, gt_line = min(
                (
                    (-compute_iou(box, gt_box), gt_line)
                    for gt_line, gt_box in unmatched.items()
                ),
                default=(0, 0),
            )
            best_match = (
                (gt_line, float(-neg_iou))
                if -neg_iou >= 0.5 and unmatched.pop(gt_line)
                else (None, None)
            )
            matches.append((image, line_no, class_id, float(score), *best_match))
    return matches


def test_folder_scan_labels_splits_and_quarantines_images(spark, leaf_dir, workspace):
    expected = [
        (path, path.split("/")[1], int("rot" in path), *image.shape[1::-1], split)
        for (path, image), split in zip(
            IMAGES.items(), ["validation"] * 2 + ["train"] * 9
        )
    ]
    assert_rows_equal(
        vision.image_folder_scan(spark, leaf_dir, workspace.folder), expected
    )
    quarantine_df = workspace.read("pictures_quarantine").select("file_path")
    assert_rows_equal(quarantine_df, [("leaves/Cut/a.png",), ("leaves/rot/0.png",)])


def test_decode_images_rebalances_skewed_partitions(spark):
    n_partitions = spark.sparkContext.defaultParallelism + 1
    content = png(np.zeros((2, 2, 3), np.uint8)).hex()
    files_df = spark.range(4 * n_partitions**2, numPartitions=n_partitions).where(
        f"id < {4 * n_partitions}"
    )
    images_df = decode_images(
        files_df.selectExpr("id", f"x'{content}' AS file_bytes"), 256
    )
    assert images_df.rdd.glom().map(len).collect() == [4] * n_partitions


def test_images_are_resized_by_nearest_neighbour(spark, leaf_dir, workspace):
    expected = [
        (
            path,
            hashlib.md5(pixels.tobytes()).hexdigest(),
            *(pixels / 255).mean(axis=(0, 1)),
        )
        for path, pixels in zip(IMAGES, map(resized, IMAGES.values()))
    ]
    assert_rows_equal(
        vision.image_preprocess(spark, leaf_dir, workspace.folder), expected
    )
    saved = workspace.read("prepared_pictures").first()
    assert (saved.height, saved.width, saved.scale) == (256, 256, 1 / 255)
    assert saved.pixels == resized(IMAGES[saved.file_path]).tobytes()


def test_augmented_images_match_reported_flip_and_angle(spark, leaf_dir):
    augmented_df = vision.image_augment(spark, leaf_dir)
    assert augmented_df.count() == 27
    assert_rows_equal(augmented_df, to_tuples(vision.image_augment(spark, leaf_dir)))
    for path, _, _, flipped, angle, corner_mean in to_tuples(augmented_df):
        grey = resized(IMAGES[path]).mean(axis=2)[:, :: -1 if flipped else 1] / 255
        rows, columns = np.mgrid[:128, :128] - 127.5
        source = (columns + 1j * rows) * np.exp(1j * np.radians(angle)) + 127.5 + 127.5j
        y, x = source.imag.clip(0, 254.999999), source.real.clip(0, 254.999999)
        interpolated = sum(
            grey[row, column] * (1 - abs(y - row)) * (1 - abs(x - column))
            for row in (y.astype(int), y.astype(int) + 1)
            for column in (x.astype(int), x.astype(int) + 1)
        )
        assert corner_mean == pytest.approx(interpolated.mean(), abs=1e-4)


def test_random_flips_and_angles_are_balanced(spark, medium_dir):
    augmented = to_pandas(vision.image_augment(spark, medium_dir))
    assert (
        0.4 <= augmented.flipped.mean() <= 0.6
        and 0.4 <= (augmented.angle > 0).mean() <= 0.6
    )
    assert 9 < augmented.angle.abs().max() <= 10


def test_classifier_trains_and_saved_model_scores_new_files(
    spark, medium_dir, workspace, tmp_path
):
    for name in ("7", "notes.h5"):
        workspace.storage.create_text(f"{workspace.location(LEAF_MODEL)}/{name}")
    scores = to_pandas(vision.image_classifier(spark, medium_dir, workspace.folder))
    validation = scores[scores.split == "validation"]
    assert (validation.predicted_class == validation.class_name).mean() >= 0.9
    assert scores.confidence.between(33.33, 100).all()
    assert workspace.version(LEAF_MODEL) == 8
    losses = to_pandas(workspace.read("leaf_losses")).sort_values("step").loss
    assert losses.iloc[-1] < losses.iloc[0] / 2

    leaf_files = read_landing_files(medium_dir, "leaves/")
    files = [(f"{i}.PNG", leaf_files[path]) for i, path in enumerate(scores.file_path)]
    batch_dir = write_tables(
        tmp_path, landing_files=[*files, ("a/cut.png", b""), ("a.txt", b"")]
    )
    predictions_df = vision.image_batch_scoring(
        spark, batch_dir, workspace.folder
    ).drop("width", "height")
    baseline = zip(files, scores.predicted_class, scores.confidence)
    expected = [
        (path, "scored", name, confidence) for (path, _), name, confidence in baseline
    ]
    assert_rows_equal(
        predictions_df, [*expected, ("a/cut.png", "unreadable", None, None)]
    )
    assert workspace.version(LEAF_MODEL) == 8
    assert workspace.read("picture_answers_quarantine").count() == 1


def test_pooling_uses_every_pixel(spark):
    dotted = np.zeros((256, 256, 3), np.uint8)
    dotted[::4, ::4] = 255
    rows = [(*serialise_image(image), False, 0.0) for image in (dotted, dotted | 255)]
    images_df = literal_table(
        spark, rows, f"{IMAGE_SCHEMA}, flipped boolean, angle double"
    )
    assert (
        _extract_pooled_features(images_df, make_variant)
        .select("features")
        .distinct()
        .count()
        == 2
    )


def test_folder_scan_reads_large_image_and_rejects_invalid_header(spark, tmp_path):
    files = {
        "leaves/a/huge.png": build_png(
            (10_008, 10_000, 1, 0, 0, 0, 0), bytes(1_252 * 10_000)
        ),
        "leaves/a/false.png": build_png(
            (2**31 - 1, 2**31 - 1, 8, 2, 0, 0, 0), bytes(99)
        ),
    }
    actual_df = vision.image_folder_scan(
        spark, write_tables(tmp_path, landing_files=files.items())
    )
    assert to_tuples(actual_df) == [
        ("leaves/a/huge.png", "a", 0, 10_008, 10_000, "train")
    ]


def test_box_matches_equal_greedy_reference(spark, box_dir, workspace):
    assert_rows_equal(
        vision.detection_box_matches(spark, box_dir, workspace.folder),
        match_boxes_greedily(box_dir),
    )
    quarantine_df = workspace.read("boxes_quarantine").where(
        "file_path LIKE '%detections/odd one.txt'"
    )
    expected = [(4, "not a number"), (5, "no area"), (6, "wrong number of fields")]
    assert_rows_equal(quarantine_df.select("line_no", "problem"), expected)


def test_average_precision_matches_reference(spark, as_at_scale, box_dir):
    gt_counts = defaultdict(int)
    matches = match_boxes_greedily(box_dir)
    for (_, class_id), boxes in load_boxes(box_dir, "labels", "").items():
        gt_counts[class_id] += len(boxes)
    expected = []
    for class_id, n in gt_counts.items():
        scores = np.array([match[3] for match in matches if match[2] == class_id])
        tp_mask = np.array(
            [match[4] is not None for match in matches if match[2] == class_id]
        )
        precision = {score: tp_mask[scores >= score].mean() for score in scores}
        precision_sum = sum(
            max(value for threshold, value in precision.items() if threshold <= score)
            for score, is_tp in zip(scores, tp_mask)
            if is_tp
        )
        n_tp = int(tp_mask.sum())
        expected.append(
            (
                str(class_id),
                n,
                len(tp_mask),
                n_tp,
                n_tp / max(len(tp_mask), 1),
                n_tp / n,
                precision_sum / n,
            )
        )
    _, *metrics = zip(*expected)
    expected.append(("all", *map(sum, metrics[:3]), *map(np.mean, metrics[3:])))
    assert_rows_equal(vision.detection_map(spark, box_dir), expected)


def test_gear_is_assigned_to_nearest_worker_box_containing_its_centre(spark, box_dir):
    boxes = load_boxes(box_dir, "detections", r" [\d.]+")
    expected = []
    for image in {image for image, _ in boxes}:
        gear_by_worker = defaultdict(list)
        for class_id in (1, 2):
            for _, box, _ in boxes[image, class_id]:
                x, y = (box[0] + box[2]) / 2, (box[1] + box[3]) / 2
                candidates = [
                    ((x1 + x2 - 2 * x) ** 2 + (y1 + y2 - 2 * y) ** 2, line_no)
                    for line_no, (x1, y1, x2, y2), _ in boxes[image, 0]
                    if x1 <= x <= x2 and y1 <= y <= y2
                ]
                gear_by_worker[min(candidates, default=(0, None))[1]].append(class_id)
        for line_no, _, score in boxes[image, 0]:
            missing = ",".join(
                str(class_id)
                for class_id in (1, 2)
                if class_id not in gear_by_worker[line_no]
            )
            expected.append(
                (
                    image,
                    line_no,
                    float(score),
                    len(gear_by_worker[line_no]),
                    missing,
                    not missing,
                )
            )
    assert len({row[4] for row in expected}) > 1
    assert_rows_equal(vision.site_gear_compliance(spark, box_dir), expected)


def test_gear_on_shared_boundary_is_assigned_to_first_worker(spark, tmp_path):
    lines = b"7 16 0 32 16 0.5\n7 0 0 16 16 0.9\n4 15 15 17 17 1\n4 15 15 17 17 1\n4 1 16 2 17 1"
    data_dir = write_tables(tmp_path, landing_files=[("site/detections/a.txt", lines)])
    actual_df = vision.site_gear_compliance(
        spark, data_dir, worker_class=7, gear_classes=[4]
    )
    assert_rows_equal(
        actual_df, [("a", 1, 0.5, 2, "", True), ("a", 2, 0.9, 0, "4", False)]
    )
