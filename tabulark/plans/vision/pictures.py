"""Index, split, resize and augment leaf images stored in one directory per class."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, when

from tabulark.functions.pixels import FULL_SCALE, channel_means, resize_nearest, rotate
from tabulark.functions.splits import SEED, is_train, uniform_draw
from tabulark.operators.cleaning import split_valid_invalid
from tabulark.operators.joins import lookup_join
from tabulark.operators.ordering import with_row_number, with_running_sums
from tabulark.operators.pictures import (
    IMAGE_SCHEMA,
    serialise_image,
    decode_images,
    map_images,
    original_size_columns,
)
from tabulark.runtime import run_concurrently, checkpoint
from tabulark.sources.landing import landing_files
from tabulark.sources.workspace import Workspace

IMAGE_SIZE = 256
EPOCHS = 3
MAX_ANGLE = 10.0
HOLDOUT_DIVISOR = 5

_IMAGE_PATH_PATTERN = r"[^/]+/[^/]*\.(?i:png)"
_CLASS_COLUMNS = ("class_name", "class_index")


class LeafDataset(NamedTuple):
    """Decoded images with their class and ``split``, plus the class lookup table."""

    pictures: DataFrame
    classes: DataFrame


def image_folder_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each leaf image's class, size and split. Unreadable files are quarantined."""
    dataset = load_leaf_dataset(data_dir, Workspace(spark, out_dir), keep_pixels=False)
    return dataset.pictures.select(
        "file_path", *_CLASS_COLUMNS, *original_size_columns(), "split"
    )


def image_preprocess(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resize each image to 256x256, save it, and return its checksum and channel means.

    ``pixels`` is stored as one byte per value; multiply by ``scale`` to normalise to [0, 1].
    """
    summary_schema = (
        "pixel_md5 string, mean_red double, mean_green double, mean_blue double"
    )

    def preprocess(picture: np.ndarray, row: dict) -> tuple:
        resized = resize_nearest(picture, IMAGE_SIZE)
        return (
            *serialise_image(resized),
            hashlib.md5(resized).hexdigest(),
            *channel_means(resized),
        )

    workspace = Workspace(spark, out_dir)
    images = load_leaf_dataset(data_dir, workspace).pictures
    preprocessed = map_images(images, preprocess, f"{IMAGE_SCHEMA}, {summary_schema}")
    saved = _save_images(workspace, "prepared_pictures", preprocessed)
    return saved.select("file_path", "pixel_md5", "mean_red", "mean_green", "mean_blue")


def image_augment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Save a randomly flipped and rotated variant of each training image for each epoch.

    Returns the augmentation parameters and, for verification, each variant's top-left quadrant mean.
    """

    def augment(picture: np.ndarray, row: dict) -> tuple:
        variant = make_variant(picture, row)
        return (
            *serialise_image(variant),
            sum(channel_means(variant[: IMAGE_SIZE // 2, : IMAGE_SIZE // 2])) / 3,
        )

    workspace = Workspace(spark, out_dir)
    images_with_params = sample_augmentations(
        load_leaf_dataset(data_dir, workspace).pictures, seed
    )
    augmented = map_images(
        images_with_params, augment, f"{IMAGE_SCHEMA}, corner_mean double"
    )
    saved = _save_images(workspace, "augmented_pictures", augmented)
    return saved.select(
        "file_path", "epoch", "class_index", "flipped", "angle", "corner_mean"
    )


def load_leaf_dataset(
    data_dir: str, workspace: Workspace, keep_pixels: bool = True
) -> LeafDataset:
    """Decode ``leaves/<class>/*.png`` once, and hold out the first 20% of each class by path.

    Only the paths are sorted. Each class's first training path is then joined back to the images
    as the split boundary.
    """
    spark = workspace.spark
    decoded = decode_images(
        landing_files(spark, data_dir, "leaves", _IMAGE_PATH_PATTERN), IMAGE_SIZE
    )
    images, unreadable = split_valid_invalid(
        checkpoint(decoded if keep_pixels else decoded.drop("pixels"))
    )
    images = images.withColumn("class_name", F.split("file_path", "/")[1])
    classes, _ = run_concurrently(
        spark,
        lambda: _build_class_table(images),
        lambda: workspace.write(
            "pictures_quarantine", unreadable.select("file_path", "problem")
        ),
    )

    split = when(col("file_path") < col("first_path"), "validation").otherwise("train")
    labelled = lookup_join(images, classes, "class_name", lookup_rows=classes.count())
    return LeafDataset(
        labelled.withColumn("split", split).drop("first_path"),
        classes.select(*_CLASS_COLUMNS),
    )


def sample_augmentations(
    images: DataFrame, seed: int = SEED, epochs: int = EPOCHS
) -> DataFrame:
    """Return a row per training image and ``epoch``, with ``flipped`` and ``angle`` seeded by path."""

    def sample_uniform(salt: str) -> Column:
        return uniform_draw(lit(salt), "file_path", "epoch", seed=seed)

    return (
        images.filter(is_train())
        .withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
        .withColumns(
            {
                "flipped": sample_uniform("flip") < 0.5,
                "angle": (2 * sample_uniform("turn") - 1) * MAX_ANGLE,
            }
        )
    )


def make_variant(picture: np.ndarray, draws: dict) -> np.ndarray:
    """Resize the image, then flip and rotate it using the parameters in ``draws``."""
    return rotate(
        resize_nearest(picture, IMAGE_SIZE, mirrored=draws["flipped"]), draws["angle"]
    )


def _build_class_table(images: DataFrame) -> DataFrame:
    """Build a materialised table of each class's index and first training path (``first_path``)."""
    paths = images.select("class_name", "file_path", lit(1).alias("n"))
    running_counts = with_running_sums(paths, ["file_path"], ["n"], by=["class_name"])
    is_first_train_path = (
        col("running_n") == floor(col("total_n") / HOLDOUT_DIVISOR) + 1
    )
    boundaries = running_counts.filter(is_first_train_path).select(
        "class_name", col("file_path").alias("first_path")
    )
    indexed = with_row_number(boundaries, ["class_name"], "class_index")
    return indexed.withColumn("class_index", col("class_index").cast("int"))


def _save_images(workspace: Workspace, name: str, images: DataFrame) -> DataFrame:
    return workspace.write_bulky(name, images.withColumn("scale", lit(1 / FULL_SCALE)))
