"""Tests for the campaign and credit hypothesis testing, encoding and classification jobs."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, format_string, lit, sequence

from tabulark.ml import classifiers
from tabulark.operators.duplicates import DuplicateKeyError
from tabulark.plans import campaign, credit
from tabulark.plans.campaign import sql as campaign_sql
from tabulark.plans.campaign.cleaning import (
    CATEGORICAL_COLUMNS,
    encode_customers,
    get_in_range_rows,
    read_with_status,
)
from tabulark.plans.credit import sql as credit_sql
from tabulark.plans.credit.models import FEATURES
from tests.support import (
    assert_rows_equal,
    auc,
    fit_reference_logistic,
    to_pandas,
    run_sql_to_pandas,
    to_tuples,
    write_tables,
)

CLEANED_CUSTOMERS_SQL = f"""
SELECT c.* REPLACE (r.job AS job, r.education AS education) FROM campaign_customers c
JOIN ({campaign_sql.CAMPAIGN_RANGE_RULES}) r USING (customer_number) WHERE outcome = 'kept'"""

BORROWER_FEATURES_SQL = f"""
SELECT e.*, duration, credit_amount, installment_commitment, residence_since, age, i.num_dependents,
       spend_debit_card, bureau_score, md5('42:' || customer_id) >= '33' AS is_train
FROM ({credit_sql.CREDIT_ENCODE}) e JOIN credit_customers USING (customer_id)
JOIN ({credit_sql.CREDIT_IMPUTE}) i USING (customer_id) WHERE spend_debit_card >= 0"""


def compute_feature_significance(borrowers: pd.DataFrame) -> list[tuple]:
    observed = borrowers.groupby("credit_class")[list(FEATURES)].sum()
    expected = np.outer(
        borrowers.groupby("credit_class").size() / len(borrowers), observed.sum()
    )
    statistics = ((observed - expected) ** 2 / expected).sum()
    p_values = statistics.map(
        lambda statistic: round(math.erfc(math.sqrt(statistic / 2)), 3)
    )
    return list(zip(FEATURES, statistics, p_values, p_values < 0.05))


def test_clean_and_quarantined_customers_cover_all_input_rows(
    spark, odd_dir, workspace
):
    status_df = campaign.campaign_quarantine(spark, odd_dir, workspace.folder)
    clean_df = workspace.read("campaign_clean")
    quarantine_df = workspace.read("campaign_quarantine")
    assert (
        dict(clean_df.dtypes)["balance"] == "double"
        and dict(quarantine_df.dtypes)["balance"] == "string"
    )
    key_dfs = [
        df.select("customer_number") for df in (clean_df, quarantine_df, status_df)
    ]
    assert_rows_equal(key_dfs[0].union(key_dfs[1]), to_tuples(key_dfs[2]))


def test_column_profile_counts_nulls(spark, odd_dir):
    null_counts = run_sql_to_pandas("FROM campaign_customers", odd_dir).isna().sum()
    profile_df = campaign.campaign_column_profile(spark, odd_dir)
    assert_rows_equal(
        profile_df.select("column_name", "n_null"), null_counts.to_dict().items()
    )


def test_model_table_one_hot_encodes_all_but_first_category(spark, odd_dir, workspace):
    campaign.campaign_model_table(spark, odd_dir, workspace.folder)
    customers = run_sql_to_pandas(CLEANED_CUSTOMERS_SQL, odd_dir).sort_values(
        "customer_number"
    )
    expected = pd.get_dummies(customers[list(CATEGORICAL_COLUMNS)], drop_first=True)
    actual = (
        to_pandas(workspace.read("campaign_model_table"))
        .sort_values("customer_number")
        .iloc[:, 13:]
    )
    assert [name.rstrip("_") for name in actual.columns] == list(expected.columns)
    np.testing.assert_array_equal(actual, expected)


def test_chi2_pairs_match_dense_contingency_tables(spark, odd_dir, workspace):
    customers = run_sql_to_pandas(CLEANED_CUSTOMERS_SQL, odd_dir)
    results = to_pandas(campaign.campaign_chi2_pairs(spark, odd_dir, workspace.folder))
    assert len(results) == 90
    for row in results.itertuples():
        observed = pd.crosstab(customers[row.var1], customers[row.var2]).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        dof = (len(observed) - 1) * (len(observed.T) - 1)
        deviations = (np.abs(observed - expected) - 0.5 * (dof == 1)).clip(min=0)
        assert (row.statistic, row.dof) == pytest.approx(
            ((deviations**2 / expected).sum(), dof)
        )
        assert row.related == (row.p_value <= 0.05)
    assert to_pandas(workspace.read("campaign_p_values")).shape == (10, 11)


def test_campaign_correlations_match_pandas(spark, odd_dir):
    model_table = run_sql_to_pandas(campaign_sql.CAMPAIGN_MODEL_TABLE, odd_dir)
    expected = model_table.rename(columns={"label": "term_deposit"}).corr(
        numeric_only=True
    )
    for a, b, n, correlation in to_tuples(
        campaign.campaign_correlation_matrix(spark, odd_dir)
    ):
        assert (n, correlation) == pytest.approx((len(model_table), expected[a][b]))


@pytest.fixture(params=[8, pytest.param(100, marks=pytest.mark.slow)])
def ensemble_size(request, monkeypatch):
    """Parametrize the deposit ensembles with a reduced and a full tree count."""
    for name in ("boosted_trees", "random_forest"):
        monkeypatch.setattr(
            classifiers, name, partial(getattr(classifiers, name), request.param)
        )


def test_high_cardinality_categories_encode_as_sparse_vectors(spark, small_dir):
    template_df = get_in_range_rows(read_with_status(spark, small_dir)).limit(1)
    df = template_df.withColumn(
        "customer_number", explode(sequence(lit(0), lit(10_000)))
    )
    encoded_df = encode_customers(
        df.withColumn("job", format_string("%05d", "customer_number"))
    )
    for customer_number, _, vector in encoded_df.where(
        "customer_number IN (0, 10000)"
    ).collect():
        assert (vector.size, list(vector.indices[11:])) == (
            10_011,
            [10_010] if customer_number else [],
        )


def test_one_hot_columns_are_split_across_tables(
    spark, small_dir, workspace, monkeypatch
):
    monkeypatch.setattr("tabulark.plans.campaign.cleaning.FLAGS_PER_TABLE", 15)
    result = to_pandas(
        campaign.campaign_model_table(spark, small_dir, workspace.folder)
    )
    first_df = workspace.read("campaign_model_table")
    second_df = workspace.read("campaign_model_table_2")
    active_flags = set("|".join(result["flags"]).split("|")) - {""}
    assert {*first_df.columns[13:], *second_df.columns[1:]} == active_flags


def test_deposit_models_meet_holdout_auc_threshold(
    spark, medium_dir, workspace, ensemble_size
):
    scores = to_pandas(
        campaign.campaign_deposit_model(spark, medium_dir, workspace.folder)
    )
    n_valid = len(run_sql_to_pandas(CLEANED_CUSTOMERS_SQL, medium_dir))
    assert scores.model.value_counts().to_dict() == dict.fromkeys(
        ("logistic", "forest", "boosted"), n_valid
    )
    assert (scores.predicted == (scores.probability > 0.5)).all()
    for _, test_scores in scores[scores.split == "test"].groupby("model"):
        assert auc(test_scores.label, test_scores.probability) >= 0.72
    excluded_counts = [
        workspace.read(name).count()
        for name in ("campaign_quarantine", "campaign_outliers")
    ]
    assert n_valid + sum(excluded_counts) == len(
        run_sql_to_pandas("FROM campaign_customers", medium_dir)
    )
    assert workspace.read("deposit_accuracy").count() == 6


def test_cross_validation_uses_stratified_folds(
    spark, medium_dir, workspace, ensemble_size
):
    cv_results = to_pandas(
        campaign.campaign_cross_validation(spark, medium_dir, workspace.folder)
    )
    folds = to_pandas(workspace.read("deposit_folds"))
    sizes = pd.crosstab(folds.fold, folds.label)
    assert len(sizes) == 5 and (sizes.max() - sizes.min() <= 1).all()
    for _, metrics in cv_results.sort_values("fold").groupby("model"):
        assert list(metrics.n_rows) == list(sizes.sum(axis=1)) and list(
            metrics.n_positive
        ) == list(sizes[1])
        assert set(metrics.n_total) == {len(folds)}
        assert metrics.auc.mean() >= 0.75
        assert metrics.mean_accuracy.iloc[0] == pytest.approx(metrics.accuracy.mean())
        assert metrics.accuracy.mean() >= 1 - folds.label.mean() - 0.02


def test_unmapped_credit_values_are_quarantined_with_column_name(
    spark, small_dir, workspace
):
    encoded_df = credit.credit_encode(
        spark, small_dir, workspace.folder, {"housing": {"own": 7}}
    )
    assert to_tuples(encoded_df.select("housing").distinct()) == [(7,)]
    quarantine_df = (
        workspace.read("credit_quarantine").select("column_name", "value").distinct()
    )
    assert_rows_equal(quarantine_df, [("housing", "for free"), ("housing", "rent")])


def test_chi2_feature_selection_matches_reference(spark, odd_dir):
    expected = compute_feature_significance(
        run_sql_to_pandas(BORROWER_FEATURES_SQL, odd_dir)
    )
    assert_rows_equal(credit.credit_chi2_selection(spark, odd_dir), expected)


def test_risk_models_fit_on_train_split_only_and_meet_auc_threshold(
    spark, medium_dir, workspace
):
    scores = to_pandas(credit.credit_risk_model(spark, medium_dir, workspace.folder))
    for _, test_scores in scores[scores.split == "test"].groupby("model"):
        assert auc(test_scores.label, test_scores.probability) >= 0.75

    borrowers = run_sql_to_pandas(BORROWER_FEATURES_SQL, medium_dir).set_index(
        "customer_id"
    )
    train = borrowers[borrowers.is_train]
    selected = [
        name
        for name, *_, is_selected in compute_feature_significance(train)
        if is_selected
    ]
    assert set(scores.n_features) == {len(selected)}
    weights, intercept = fit_reference_logistic(
        train[selected].to_numpy(float), train.credit_class.to_numpy()
    )
    logistic = scores[scores.model == "logistic"]
    log_odds = (
        borrowers.loc[logistic.customer_id, selected].to_numpy(float) @ weights
        + intercept
    )
    np.testing.assert_allclose(
        logistic.probability, 1 / (1 + np.exp(-log_odds)), atol=1e-3
    )

    stage_counts = (
        to_pandas(workspace.read("credit_stage_counts")).sort_values("position").n_rows
    )
    assert stage_counts.is_monotonic_decreasing and stage_counts.iloc[-1] == len(
        borrowers
    )
    accuracy = (
        (scores.label == scores.predicted).groupby([scores.model, scores.split]).mean()
    )
    assert_rows_equal(
        workspace.read("credit_accuracy"),
        [(*key, value) for key, value in accuracy.items()],
    )


def test_risk_model_raises_on_duplicate_customer_id(spark, tmp_path):
    data_dir = write_tables(tmp_path, credit_customers=[{"customer_id": 1}] * 2)
    with pytest.raises(DuplicateKeyError):
        credit.credit_risk_model(spark, data_dir)
