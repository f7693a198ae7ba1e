"""Train and evaluate classifiers that predict term deposit conversion."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tabulark.functions.numeric import null_as_zero
from tabulark.functions.splits import holdout_split, is_train
from tabulark.ml import classifiers
from tabulark.ml.preparation import partition_for_training
from tabulark.ml.tuning import holdout_scores, out_of_fold_scores
from tabulark.operators.metrics import accuracy, roc_auc
from tabulark.operators.sampling import FOLDS, stratified_folds
from tabulark.plans.campaign.cleaning import (
    KEY_COLUMN,
    get_valid_rows,
    encode_customers,
    validate_ranges,
    get_in_range_rows,
    read_with_status,
    get_rejected_rows,
)
from tabulark.runtime import checkpoint, literal_table
from tabulark.sources.workspace import Workspace

# Approximate number of features per row, used to size training partitions.
_NUM_FEATURES = 40


def campaign_deposit_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each in-range customer's deposit probability with three models on an 80/20 split.

    Writes the scores, each model's training and test accuracy, and the rows rejected by cleaning.
    """
    workspace = Workspace(spark, out_dir)
    customers_df = read_with_status(spark, data_dir)
    examples_df = _build_examples(customers_df)
    scores_df = holdout_scores(
        partition_for_training(examples_df, [KEY_COLUMN], _NUM_FEATURES),
        build_deposit_estimators(),
    )
    scores_df = workspace.write(
        "deposit_scores", scores_df.withColumnRenamed("score", "probability")
    )
    workspace.write_all(
        deposit_accuracy=scores_df.groupBy("model", "split").agg(
            accuracy().alias("accuracy")
        ),
        campaign_quarantine=get_rejected_rows(customers_df),
        campaign_outliers=validate_ranges(get_valid_rows(customers_df)).filter(
            col("outcome") != "kept"
        ),
    )
    return scores_df


def campaign_cross_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the deposit models' accuracy and ROC AUC with stratified 5-fold cross-validation.

    Writes each row's fold assignment.
    """
    examples_df = _build_examples(read_with_status(spark, data_dir))
    examples_df = partition_for_training(
        stratified_folds(examples_df.filter(is_train()), KEY_COLUMN),
        [KEY_COLUMN],
        _NUM_FEATURES,
    )
    folds_df = Workspace(spark, out_dir).write(
        "deposit_folds", examples_df.select(KEY_COLUMN, "label", "fold")
    )

    estimators = build_deposit_estimators()
    group_keys = ["model", "fold"]
    scores_df = checkpoint(out_of_fold_scores(examples_df, estimators))
    metrics_df = scores_df.groupBy(*group_keys).agg(
        count("*").alias("n_rows"),
        F.sum("label").alias("n_positive"),
        accuracy().alias("accuracy"),
    )
    model_folds = [(model, fold) for model in estimators for fold in range(FOLDS)]
    return (
        literal_table(spark, model_folds, "model string, fold int")
        .join(metrics_df, group_keys, "left")
        .join(roc_auc(scores_df, "score", by=group_keys), group_keys, "left")
        .select(
            *group_keys,
            lit(folds_df.count()).cast("bigint").alias("n_total"),
            null_as_zero("n_rows").alias("n_rows"),
            null_as_zero("n_positive").alias("n_positive"),
            "accuracy",
            "auc",
            avg("accuracy").over(Window.partitionBy("model")).alias("mean_accuracy"),
        )
    )


def build_deposit_estimators() -> dict[str, Estimator]:
    """Build the three estimators to compare, listing the slowest first so that it starts first."""
    return {
        "boosted": classifiers.boosted_trees(),
        "forest": classifiers.random_forest(max_depth=5),
        "logistic": classifiers.logistic(),
    }


def _build_examples(customers_df: DataFrame) -> DataFrame:
    """Return the key, ``split``, ``label`` and ``features`` of each in-range customer."""
    encoded_df = encode_customers(checkpoint(get_in_range_rows(customers_df)))
    return encoded_df.select(
        KEY_COLUMN, holdout_split(KEY_COLUMN).alias("split"), "label", "features"
    )
