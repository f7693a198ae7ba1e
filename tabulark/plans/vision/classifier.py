"""Leaf disease classification with a small multilayer perceptron on pooled pixel features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, element_at, lit

from tabulark.functions.columns import literal_array
from tabulark.functions.pixels import POOLED_VALUES, colour_quantiles, resize_nearest
from tabulark.functions.splits import SEED
from tabulark.ml.preparation import partition_for_training, as_features
from tabulark.ml.stages import UNLIMITED_ITERATIONS, chain_stages
from tabulark.operators.cleaning import split_valid_invalid
from tabulark.operators.metrics import accuracy
from tabulark.operators.pictures import decode_images, map_images, original_size_columns
from tabulark.operators.reshape import union_with_source
from tabulark.plans.vision.pictures import (
    IMAGE_SIZE,
    LeafDataset,
    sample_augmentations,
    make_variant,
    load_leaf_dataset,
)
from tabulark.runtime import checkpoint, literal_table
from tabulark.sources.tables import read_table
from tabulark.sources.workspace import Workspace

LEAF_MODEL = "leaf_model"
HIDDEN_UNITS = 32
LOSS_TOLERANCE = 1e-3


def image_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on augmented training images, save a new model version and score every image.

    Writes the scores, loss history and per-split accuracy, and quarantines unreadable files.
    """
    workspace = Workspace(spark, out_dir)
    dataset = load_leaf_dataset(data_dir, workspace)
    train_leaf_model(dataset, workspace)
    predictions = classify_images(dataset.pictures, workspace)
    scores = predictions.select(
        "file_path", "split", "class_name", "predicted_class", "confidence"
    )
    scores = workspace.write("leaf_scores", scores)
    accuracy_expr = accuracy("class_name", "predicted_class").alias("accuracy")
    workspace.write("leaf_accuracy", scores.groupBy("split").agg(accuracy_expr))
    return scores


def image_batch_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify every PNG landing file, regardless of folder, with the latest saved model.

    Trains a model only if ``out_dir`` does not already contain one.
    """
    workspace = Workspace(spark, out_dir)
    if not workspace.has(LEAF_MODEL):
        train_leaf_model(load_leaf_dataset(data_dir, workspace), workspace)
    is_png = col("file_path").rlike(r"(?i)\.png\z")
    return score_image_files(
        read_table(spark, data_dir, "landing_files", is_png), workspace
    )


def score_image_files(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the saved model's predictions and quarantine unreadable files, without training."""
    images, unreadable = split_valid_invalid(
        checkpoint(decode_images(files, IMAGE_SIZE))
    )
    predictions = classify_images(images, workspace)
    results_by_status = {
        "scored": predictions.select(
            "file_path", *original_size_columns(), "predicted_class", "confidence"
        ),
        "unreadable": unreadable.select("file_path"),
    }
    output_columns = ["file_path", "status", *results_by_status["scored"].columns[1:]]
    return workspace.write_all(
        picture_answers=union_with_source("status", results_by_status).select(
            output_columns
        ),
        picture_answers_quarantine=unreadable.select("file_path", "problem"),
    )["picture_answers"]


def train_leaf_model(dataset: LeafDataset, workspace: Workspace) -> str:
    """Train an MLP on flipped and rotated training images until the loss converges, and save it.

    Also writes the loss history. An empty dataset produces a model that predicts no class.
    """
    classes = sorted(row.class_name for row in dataset.classes.collect())
    if not classes:
        return workspace.save_model(LEAF_MODEL, chain_stages(), classes=[])
    augmented = checkpoint(
        _extract_pooled_features(sample_augmentations(dataset.pictures), make_variant)
    )
    train_df = partition_for_training(
        augmented, ["file_path", "epoch"], POOLED_VALUES * HIDDEN_UNITS
    )
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled").fit(
        train_df
    )
    model = MultilayerPerceptronClassifier(
        featuresCol="scaled",
        labelCol="class_index",
        layers=[POOLED_VALUES, HIDDEN_UNITS, len(classes)],
        tol=LOSS_TOLERANCE,
        maxIter=UNLIMITED_ITERATIONS,
        seed=SEED,
    ).fit(scaler.transform(train_df))
    losses = model.summary().objectiveHistory
    loss_history = literal_table(
        workspace.spark, enumerate(losses), "step int, loss double"
    )
    workspace.write("leaf_losses", loss_history)
    metadata = {"classes": classes, "steps": len(losses) - 1, "loss": losses[-1]}
    return workspace.save_model(LEAF_MODEL, chain_stages(scaler, model), **metadata)


def classify_images(images: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``predicted_class`` and ``confidence`` (in percent) using the latest saved model."""
    if not workspace.notes(LEAF_MODEL)["classes"]:
        output_types = {"predicted_class": "string", "confidence": "double"}
        return images.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in output_types.items()}
        )
    features = _extract_pooled_features(
        images, lambda image, row: resize_nearest(image, IMAGE_SIZE)
    )
    classes = literal_array(workspace.notes(LEAF_MODEL)["classes"], "string")
    probabilities = col("chances")
    top_class_position = array_position(probabilities, array_max(probabilities)).cast(
        "int"
    )
    return (
        workspace.load_model(LEAF_MODEL)
        .transform(features)
        .withColumn("chances", vector_to_array("probability"))
        .withColumn("predicted_class", element_at(classes, top_class_position))
        .withColumn("confidence", F.round(100 * array_max(probabilities), 2))
    )


def _extract_pooled_features(
    images: DataFrame, preprocess: Callable[[np.ndarray, dict], np.ndarray]
) -> DataFrame:
    """Preprocess and pool in one step so that full-size images stay local to the task."""
    pooled = map_images(
        images,
        lambda *args: (colour_quantiles(preprocess(*args)),),
        "features array<double>",
    )
    return pooled.withColumn("features", as_features(col("features"), POOLED_VALUES))
