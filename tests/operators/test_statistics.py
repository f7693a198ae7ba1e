"""Tests for statistical operators and evaluation metrics against NumPy and worked examples."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tabulark.operators import association, cleaning, metrics, profiling, quantiles
from tabulark.runtime import literal_table
from tests.support import assert_rows_equal, auc, to_tuples


@pytest.fixture
def five_values(spark):
    return literal_table(
        spark, [(x, 7) for x in (1, 2, 3, 4, 10, None)], "`a.b` int, constant int"
    )


def test_quantiles_are_exact_for_edge_case_distributions(spark):
    rng = np.random.default_rng(0)
    probabilities = [0, 0.001, 0.25, 0.5, 0.9, 1]
    groups = {
        "one hot value": np.append(np.zeros(3_000), rng.normal(size=3_000)),
        "tightly packed": 1e9 + rng.normal(size=2_000) * 1e-5,
        "many magnitudes": rng.choice([-1, 1], 2_000)
        * 10 ** rng.uniform(-200, 200, 2_000),
        None: np.array([5.0]),
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = literal_table(spark, [*rows, ("nothing", None)], "g string, x double")
    actual = quantiles.exact_quantiles(df, "x", probabilities, ["g"])
    assert len(actual) == len(groups)
    for group, values in groups.items():
        assert actual[(group,)].n == len(values)
        np.testing.assert_allclose(
            actual[(group,)].values, np.quantile(values, probabilities), rtol=1e-11
        )


def test_skewness_and_kurtosis_are_bias_corrected(five_values):
    summary_df = profiling.describe_numeric(five_values)
    moments_df = summary_df.select(
        "column_name", "n", F.round("skewness", 6), F.round("kurtosis", 6)
    )
    assert_rows_equal(
        moments_df, [("a.b", 5, 1.697056, 3.152), ("constant", 6, 0.0, 0.0)]
    )


def test_iqr_outlier_handling_preserves_nulls(five_values):
    bounds = cleaning.compute_iqr_bounds(five_values, ["a.b", "constant"])
    assert bounds == {"a.b": (-1, 7), "constant": (7, 7)}
    assert_rows_equal(
        cleaning.drop_outliers(five_values, bounds),
        [(x, 7) for x in (1, 2, 3, 4, None)],
    )
    nullified_df = cleaning.nullify_outliers(five_values, bounds)
    assert_rows_equal(nullified_df, [(x, 7) for x in (1, 2, 3, 4, None, None)])


def test_mode_breaks_ties_by_smallest_value(spark):
    rows = [("b", 10), ("b", 10), ("Z", 9), ("Z", 9), *[(None, None)] * 3]
    df = literal_table(spark, rows, "text string, number int")
    assert cleaning.column_modes(df, df.columns) == {"text": "Z", "number": 9}


def test_chi_square_applies_continuity_correction_to_2x2_tables(spark):
    rows = [("a", "x")] * 10 + [("a", "y")] * 20 + [("b", "x")] * 20 + [("b", "y")] * 10
    df = literal_table(spark, rows, "p string, q string").withColumn("r", lit("same"))
    results_df = association.run_chi_square_tests(df, df.columns).filter("var1 = 'p'")
    assert_rows_equal(
        results_df.select("var2", "statistic", "dof", F.round("p_value", 4), "related"),
        [("q", 5.4, 1, 0.0201, True), ("r", 0.0, 0, 1.0, False)],
    )


def test_correlation_is_undefined_for_constant_column(five_values):
    correlations_df = association.correlation_matrix(five_values, five_values.columns)
    assert to_tuples(correlations_df.dropna()) == [("a.b", "a.b", 5, 1.0)]


def test_roc_auc_gives_ties_half_credit(spark, as_at_scale):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 3_000)
    scores = (labels + rng.normal(size=3_000)).round(2)
    rows = [("large", *pair) for pair in zip(labels, scores)] + [("one class", 1, 0.5)]
    rows += [("small", *pair) for pair in zip((0, 0, 1, 1), (0.1, 0.5, 0.5, 0.9))]
    auc_df = metrics.roc_auc(
        literal_table(spark, rows, "g string, label int, s double"), "s", by=["g"]
    )
    assert_rows_equal(
        auc_df, [("large", auc(labels, scores)), ("small", 0.875), ("one class", None)]
    )


def test_classification_report_supports_multiclass(spark):
    predictions_df = literal_table(
        spark, ["aa", "aa", "ab", "bb"], "label string, predicted string"
    )
    report_df = metrics.classification_report(
        metrics.confusion_matrix(predictions_df, classes="abc")
    )
    assert_rows_equal(
        report_df.select("scope", "support", "precision", "recall"),
        [
            ("a", 3, 1.0, 2 / 3),
            ("b", 1, 0.5, 1.0),
            ("c", 0, 0.0, 0.0),
            ("micro", 4, 0.75, 0.75),
            ("macro", 4, 0.5, 5 / 9),
            ("weighted", 4, 0.875, 0.75),
        ],
    )
