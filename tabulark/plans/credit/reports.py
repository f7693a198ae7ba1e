"""Credit reports: feature statistics, association with the class and bureau score evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tabulark.functions.coding import encode
from tabulark.functions.numeric import percent
from tabulark.operators.association import class_counts, correlation_matrix
from tabulark.operators.distributions import column_box_stats
from tabulark.operators.metrics import (
    area_under_roc,
    classification_report,
    confusion_matrix,
    curve_points,
    threshold_counts,
)
from tabulark.operators.reshape import union_with_source, text_columns
from tabulark.plans.credit.cleaning import (
    CLASS_COLUMN,
    NUMERIC_COLUMNS,
    impute,
    flag_outliers,
    get_valid_rows,
)
from tabulark.plans.credit.codes import CATEGORY_CODES
from tabulark.runtime import checkpoint
from tabulark.sources.tables import read_table
from tabulark.sources.workspace import Workspace

CLASSES = ("good", "bad")
DISCRETE_NUMERIC_COLUMNS = (
    "installment_commitment",
    "residence_since",
    "num_dependents",
)
MIN_GOOD_SCORE = 650


def credit_class_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each discrete feature against the credit class."""
    labelled_df = _read_labelled_customers(spark, data_dir)
    features = [
        *DISCRETE_NUMERIC_COLUMNS,
        *text_columns(labelled_df.drop(CLASS_COLUMN)),
    ]
    counts_df = class_counts(
        labelled_df,
        features,
        {f"n_{name}": col(CLASS_COLUMN) == name for name in CLASSES},
    )
    return counts_df.withColumn(
        "bad_pct", percent("n_bad", col("n_good") + col("n_bad"))
    )


def credit_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric columns and the class (good = 1)."""
    customers_df = read_table(spark, data_dir, "credit_customers")
    encoded_df = customers_df.withColumn(
        CLASS_COLUMN, encode(CLASS_COLUMN, CATEGORY_CODES[CLASS_COLUMN])
    )
    return correlation_matrix(encoded_df, [*NUMERIC_COLUMNS, CLASS_COLUMN])


def credit_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric column before and after outlier removal."""
    raw_df = read_table(spark, data_dir, "credit_customers")
    stages = {"raw": raw_df, "trimmed": get_valid_rows(flag_outliers(impute(raw_df)))}
    combined_df = checkpoint(
        union_with_source("stage", stages).select("stage", *NUMERIC_COLUMNS)
    )
    return column_box_stats(combined_df, NUMERIC_COLUMNS, by=["stage"])


def credit_score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve, precision-recall curve and ROC AUC for the bureau score."""
    counts_df = threshold_counts(
        _read_labelled_customers(spark, data_dir),
        "bureau_score",
        col(CLASS_COLUMN) == "good",
    )
    auc = area_under_roc(counts_df).first()["auc"]
    return curve_points(counts_df).withColumn("auc", lit(auc).cast("double"))


def credit_classification_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report precision, recall and F1 when a bureau score of 650 or more predicts ``good``.

    Writes the confusion matrix.
    """
    scored_df = _read_labelled_customers(spark, data_dir).dropna(subset="bureau_score")
    predicted = when(col("bureau_score") >= MIN_GOOD_SCORE, "good").otherwise("bad")
    confusion_df = confusion_matrix(scored_df, CLASS_COLUMN, predicted, CLASSES)
    return classification_report(
        Workspace(spark, out_dir).write("credit_confusion", confusion_df)
    )


def _read_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "credit_customers", where=col(CLASS_COLUMN).isin(*CLASSES)
    )
