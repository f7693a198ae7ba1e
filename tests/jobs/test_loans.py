"""Test the loan models against reference calculations and on held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, isnotnull
from tabulark.operators.user_functions import GroupMeasure, filter_groups
from tabulark.plans import loans
from tabulark.plans.loans import sql
from tabulark.plans.loans.approval import APPROVED, score_applications
from tabulark.plans.loans.preparation import FEATURES
from tabulark.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    auc,
    to_pandas,
    run_sql,
    run_sql_to_pandas,
    to_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def splits(medium_dir):
    pdf = run_sql_to_pandas(sql.LOAN_SPLIT_SCALE, medium_dir).sort_values("loan_id")
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


def matrix(pdf) -> np.ndarray:
    return pdf[list(FEATURES)].to_numpy(float)


def compute_pairwise_distances(splits) -> np.ndarray:
    train, test = splits
    return np.linalg.norm(matrix(test)[:, None] - matrix(train), axis=2)


def test_correlations_match_pandas(spark, odd_dir):
    expected = run_sql_to_pandas(sql.LOAN_PREPROCESS, odd_dir).corr(numeric_only=True)
    actual = to_pandas(loans.loan_correlation_matrix(spark, odd_dir))
    actual = actual.pivot(index="column_a", columns="column_b", values="correlation")
    np.testing.assert_allclose(
        actual.loc[expected.index, expected.columns], expected, atol=1e-9
    )


def test_screening_applies_user_defined_functions(spark, small_dir):
    screened_df = loans.apply_user_functions(
        spark,
        small_dir,
        per_value=len,
        per_row=lambda application: application.loan_amount,
        group_measures={"size": GroupMeasure(lambda pdf: pdf.loan_id.notna(), F.sum)},
        keep_group=lambda group: group.size < 20,
    )
    expected_sql = """
        SELECT loan_id, property_area, credit_history, length(dependents), loan_amount
        FROM loan_applications
        QUALIFY count(*) OVER (PARTITION BY property_area, credit_history) < 20"""
    assert_rows_equal(screened_df, to_tuples(run_sql(expected_sql, small_dir)))


def test_saved_approval_model_scores_batches_consistently(
    spark, medium_dir, workspace, tmp_path
):
    predictions_df = loans.loan_approval_model(spark, medium_dir, workspace.folder)
    scores = to_pandas(predictions_df)
    assert len(scores) == len(run_sql(sql.LOAN_PREPROCESS, medium_dir))
    assert ((scores.verdict == APPROVED) == (scores.probability > 0.5)).all()
    assert auc(scores.loan_status, scores.probability) >= 0.75

    urban_df = read_table(spark, medium_dir, "loan_applications").where(
        "property_area = 'Urban'"
    )
    assert_rows_equal(
        score_applications(urban_df, workspace),
        to_tuples(predictions_df.join(urban_df, "loan_id", "semi")),
    )
    scored_df, quarantine_df = (
        workspace.read(f"loan_verdicts{suffix}") for suffix in ("", "_quarantine")
    )
    assert scored_df.count() + quarantine_df.count() == urban_df.count()

    # Build synthetic applications by overriding fields of an existing one.
    baseline = (
        urban_df.dropna().join(predictions_df.drop("loan_status"), "loan_id").first()
    )
    cases = {
        "same": ({"loan_status": "?"}, "scored", None),
        "filled": ({"self_employed": "", "credit_history": "n/a"}, "scored", None),
        "rich": ({"applicant_income": "1e9"}, "scored", None),
        "gaps": (
            {"gender": "x", "dependents": "many", "loan_amount": ""},
            "missing",
            "dependents",
        ),
        "moon": ({"property_area": "Moon"}, "unknown_category", "property_area"),
        "long": ({"loan_status": "Y,Y"}, "malformed", None),
    }
    rows = [
        baseline.asDict() | overrides | {"loan_id": name}
        for name, (overrides, *_) in cases.items()
    ]
    lines = [",".join(str(row[name]) for name in urban_df.columns) for row in rows]
    content = "\n".join(["header", *lines, *lines]).encode()
    batch_dir = write_tables(tmp_path, landing_files=[("csv/loans/new.csv", content)])
    results_df = loans.loan_batch_scoring(spark, batch_dir, workspace.folder)
    expected = [
        (name, *outcome, outcome[0] == "scored")
        for name, (_, *outcome) in cases.items()
    ]
    actual_df = results_df.select(
        "loan_id", "status", "problem_column", isnotnull("verdict")
    )
    assert_rows_equal(actual_df, expected * 2)
    assert (
        results_df.where("loan_id = 'same'").first().probability == baseline.probability
    )
    assert workspace.read("delivered_verdicts_quarantine").count() == 6
    assert workspace.version("approval_model") == 1


@pytest.mark.parametrize("partitions", [1, 7])
def test_group_mean_and_max_do_not_depend_on_partitioning(spark, partitions):
    df = spark.range(30, numPartitions=partitions).selectExpr("id % 3 AS key", "id")
    aggregations = {"mean": avg, "top": F.max}
    measures = {
        name: GroupMeasure(lambda pdf: pdf.id * 2, agg)
        for name, agg in aggregations.items()
    }
    filtered_df = filter_groups(
        df, ["key"], measures, lambda group: (group.mean, group.top) == (29, 56)
    )
    assert_rows_equal(filtered_df, [(1, i) for i in range(1, 30, 3)])
