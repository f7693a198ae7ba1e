"""Chi-square feature selection and credit risk classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from tabulark.functions.splits import holdout_split, is_train
from tabulark.ml import classifiers
from tabulark.ml.preparation import partition_for_training, feature_vector
from tabulark.ml.tuning import holdout_scores
from tabulark.operators.association import FEATURE_SCORE_SCHEMA, compute_feature_scores
from tabulark.operators.cleaning import encode_categories
from tabulark.operators.duplicates import require_unique
from tabulark.operators.metrics import accuracy
from tabulark.operators.profiling import row_counts
from tabulark.plans.credit.cleaning import (
    CLASS_COLUMN,
    KEY_COLUMN,
    NUMERIC_COLUMNS,
    impute,
    flag_outliers,
    get_valid_rows,
)
from tabulark.plans.credit.codes import CATEGORY_CODES
from tabulark.runtime import literal_table
from tabulark.sources.tables import read_table
from tabulark.sources.workspace import Workspace

FEATURES = (
    *[name for name in CATEGORY_CODES if name != CLASS_COLUMN],
    *NUMERIC_COLUMNS,
)


def credit_chi2_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of whether each feature's sum depends on the credit class."""
    stages = run_cleaning_stages(read_table(spark, data_dir, "credit_customers"))
    feature_scores = compute_feature_scores(
        stages["non_negative"], FEATURES, CLASS_COLUMN
    )
    return literal_table(spark, feature_scores, FEATURE_SCORE_SCHEMA)


def credit_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each cleaned customer's probability of being in the ``good`` class.

    Selects features and fits logistic regression and random forest models on an 80% training
    split. Writes the scores, per-stage row counts, chi-square results and model accuracy.
    """
    raw_df = read_table(spark, data_dir, "credit_customers")
    require_unique(raw_df, KEY_COLUMN)
    stages = run_cleaning_stages(raw_df)
    examples_df = stages["non_negative"].select(
        KEY_COLUMN,
        holdout_split(KEY_COLUMN).alias("split"),
        col(CLASS_COLUMN).alias("label"),
        *FEATURES,
    )
    examples_df = partition_for_training(examples_df, [KEY_COLUMN], len(FEATURES))

    feature_scores = compute_feature_scores(
        examples_df.filter(is_train()), FEATURES, "label"
    )
    selected_features = [
        score.feature for score in feature_scores if score.selected
    ] or FEATURES
    estimators = {
        "logistic": classifiers.logistic(),
        "forest": classifiers.random_forest(max_depth=5),
    }
    features_df = examples_df.select(
        KEY_COLUMN, "split", "label", feature_vector(selected_features)
    )
    scores_df = holdout_scores(features_df, estimators).select(
        "model",
        KEY_COLUMN,
        "split",
        lit(len(selected_features)).alias("n_features"),
        "label",
        col("score").alias("probability"),
        "predicted",
    )

    workspace = Workspace(spark, out_dir)
    scores_df = workspace.write("credit_scores", scores_df)
    workspace.write_all(
        credit_stage_counts=row_counts(**stages),
        credit_features=literal_table(spark, feature_scores, FEATURE_SCORE_SCHEMA),
        credit_accuracy=scores_df.groupBy("model", "split").agg(
            accuracy().alias("accuracy")
        ),
    )
    return scores_df


def run_cleaning_stages(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Return each cleaning stage's output by name; the last is valid input for chi-square tests."""
    imputed_df = impute(raw_df)
    trimmed_df = get_valid_rows(flag_outliers(imputed_df))
    encoded_df = encode_categories(trimmed_df, CATEGORY_CODES)
    return {
        "raw": raw_df,
        "imputed": imputed_df,
        "trimmed": trimmed_df,
        "encoded": encoded_df,
        "non_negative": encoded_df.filter(least(*NUMERIC_COLUMNS) >= 0),
    }
