"""Exact evaluation metrics for any DataFrame of labels and predictions, optionally per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tabulark.functions.columns import ColumnOrName, column, columns
from tabulark.functions.numeric import null_as_zero, ratio_or_zero, squared_error
from tabulark.operators.ordering import with_running_maxima, with_running_sums

_COUNT_COLUMNS = ("support", "tp", "fp", "fn")


def accuracy(
    actual: ColumnOrName = "label", predicted: ColumnOrName = "predicted"
) -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return avg((column(actual) == column(predicted)).cast("double"))


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(squared_error(actual, predicted)))


def confusion_matrix(
    df: DataFrame,
    actual: ColumnOrName = "label",
    predicted: ColumnOrName = "predicted",
    classes: Sequence = (0, 1),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n`` for each ``actual`` and ``predicted`` class pair, including zeros."""
    cells = [
        struct(
            lit(true_label).alias("actual"),
            lit(pred_label).alias("predicted"),
            count_if(
                (column(actual) == true_label) & (column(predicted) == pred_label)
            ).alias("n"),
        )
        for true_label in classes
        for pred_label in classes
    ]
    counts = df.groupBy(*columns(by)).agg(array(*cells).alias("cells"))
    return counts.select(*columns(by), inline("cells"))


def classification_report(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 from a :func:`confusion_matrix`, treating 0/0 as 0.

    ``scope`` is a class or an average: ``micro`` pools the counts and equals the accuracy,
    ``macro`` weights the classes equally and ``weighted`` weights them by support.
    """
    group_cols = columns(by)
    class_label = explode(array_distinct(array("actual", "predicted")))
    is_actual = col("actual") == col("class")
    is_predicted = col("predicted") == col("class")

    def count_where(condition: Column) -> Column:
        return null_as_zero(F.sum(when(condition, col("n"))))

    per_class = (
        confusion.withColumn("class", class_label)
        .groupBy(*group_cols, col("class").cast("string").alias("scope"))
        .agg(
            count_where(is_actual).alias("support"),
            count_where(is_actual & is_predicted).alias("tp"),
            count_where(~is_actual & is_predicted).alias("fp"),
            count_where(is_actual & ~is_predicted).alias("fn"),
        )
        .withColumns(_precision_recall_f1(col("tp"), col("fp"), col("fn")))
    )

    micro_metrics = _precision_recall_f1(F.sum("tp"), F.sum("fp"), F.sum("fn"))
    average_exprs = [
        when(col("scope") == "micro", micro)
        .when(col("scope") == "macro", avg(name))
        .otherwise(ratio_or_zero(F.sum(col(name) * col("support")), F.sum("support")))
        .alias(name)
        for name, micro in micro_metrics.items()
    ]
    averages = (
        per_class.withColumn("scope", explode(lit(["micro", "macro", "weighted"])))
        .groupBy(*group_cols, "scope")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS], *average_exprs)
    )
    return per_class.unionByName(averages)


def threshold_counts(
    df: DataFrame, score: ColumnOrName, is_positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count labels at each distinct score (``threshold``), for ROC and precision-recall curves.

    ``positives`` and ``negatives`` count rows exactly at the threshold, ``tp`` and ``fp`` count
    rows at or above it, and ``total_positives`` and ``total_negatives`` count the whole group.
    """
    score_counts = (
        df.filter(column(score).isNotNull() & is_positive.isNotNull())
        .groupBy(*columns(by), column(score).alias("threshold"))
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
    )
    cumulative = with_running_sums(
        score_counts, [desc("threshold")], ["positives", "negatives"], by
    )
    return cumulative.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    )


def curve_points(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute recall, false positive rate and precision per row of :func:`threshold_counts`."""
    return counts.select(
        *columns(by),
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "total_positives").alias("recall"),
        try_divide("fp", "total_negatives").alias("false_positive_rate"),
        (col("tp") / (col("tp") + col("fp"))).alias("precision"),
    )


def area_under_roc(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``auc`` from :func:`threshold_counts`. It is null if either class is absent.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with
    ties counting as half.
    """
    u_statistic = F.sum(col("negatives") * (col("tp") - col("positives") / 2))
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return counts.groupBy(*columns(by)).agg(
        try_divide(u_statistic, n_pairs).alias("auc")
    )


def roc_auc(
    df: DataFrame, score_col: str, label_col: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC ``auc`` of a score column, with label 1 as the positive class."""
    return area_under_roc(
        threshold_counts(df, score_col, column(label_col) == 1, by), by
    )


def binary_report(df: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and binary metrics per group from ``label`` and ``predicted``."""
    tp, fp, fn, tn = columns(["tp", "fp", "fn", "tn"])
    is_positive = col("label") == 1
    predicted_positive = col("predicted") == 1
    pos_metrics = _precision_recall_f1(tp, fp, fn)
    neg_metrics = _precision_recall_f1(tn, fn, fp)
    weighted_f1_sum = pos_metrics["f1"] * (tp + fn) + neg_metrics["f1"] * (tn + fp)
    return (
        df.groupBy(*columns(by))
        .agg(
            count("*").alias("n"),
            count_if(is_positive & predicted_positive).alias("tp"),
            count_if(~is_positive & predicted_positive).alias("fp"),
            count_if(is_positive & ~predicted_positive).alias("fn"),
            count_if(~is_positive & ~predicted_positive).alias("tn"),
        )
        .withColumns(
            {
                "accuracy": (tp + tn) / col("n"),
                "precision": pos_metrics["precision"],
                "recall": pos_metrics["recall"],
                "weighted_f1": weighted_f1_sum / col("n"),
            }
        )
        .join(roc_auc(df, score_col, by=by), list(by))
    )


def with_precision_envelope(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``best_precision``, the highest precision at or below each threshold."""
    with_precision = counts.withColumn("precision", col("tp") / (col("tp") + col("fp")))
    envelope = with_running_maxima(
        with_precision, ["threshold"], ["precision"], by
    ).drop("total_precision")
    return envelope.withColumnRenamed("running_precision", "best_precision")


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
