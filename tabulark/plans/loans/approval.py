"""Training and batch scoring jobs for the loan approval model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StringType

from tabulark.functions.coding import first_matching_case
from tabulark.functions.columns import any_of
from tabulark.functions.parsing import parse_number
from tabulark.ml import classifiers
from tabulark.ml.preparation import (
    FeatureAssembler,
    partition_for_training,
    fit_standard_scaler,
)
from tabulark.ml.stages import chain_stages
from tabulark.operators.reshape import with_columns_evaluated_once
from tabulark.plans.loans.preparation import (
    AMOUNT_COLUMNS,
    CATEGORICAL_COLUMNS,
    FEATURES,
    KEY_COLUMN,
    STATUS_COLUMN,
    fit_preprocessing_pipeline,
)
from tabulark.runtime import checkpoint
from tabulark.sources.delimited import (
    CSV_FILE_PATTERN,
    parse_csv_fields,
    split_csv_records,
    malformed_record_checks,
)
from tabulark.sources.landing import landing_files
from tabulark.sources.tables import get_declared_schema, read_table
from tabulark.sources.workspace import Workspace

APPROVAL_MODEL = "approval_model"
FOREST_PARAMS = {"n_trees": 270, "max_depth": 5, "min_leaf_rows": 5}
APPROVED = "loan will be approved"
REFUSED = "loan can not be approved"


def loan_approval_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the random forest, then score the applications with the saved model."""
    workspace = Workspace(spark, out_dir)
    applications_df = read_table(spark, data_dir, "loan_applications")
    train_approval_model(applications_df, workspace)
    return score_applications(applications_df, workspace)


def loan_batch_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a prediction or a validation error for each application in the landing files.

    Uses the model saved in ``out_dir``, training one only if none exists.
    """
    workspace = Workspace(spark, out_dir)
    if not workspace.has(APPROVAL_MODEL):
        train_approval_model(
            read_table(spark, data_dir, "loan_applications"), workspace
        )
    return score_application_files(
        landing_files(spark, data_dir, "csv/loans", CSV_FILE_PATTERN), workspace
    )


def train_approval_model(applications_df: DataFrame, workspace: Workspace) -> str:
    """Fit a random forest on labelled applications and save it with its preprocessing stages."""
    preprocessor = fit_preprocessing_pipeline(applications_df)
    labelled_df = preprocessor.transform(applications_df).dropna(subset=STATUS_COLUMN)
    row_width = len(FEATURES) + FOREST_PARAMS["n_trees"]
    labelled_df = partition_for_training(
        labelled_df.withColumnRenamed(STATUS_COLUMN, "label"), [KEY_COLUMN], row_width
    )
    feature_pipeline = chain_stages(
        fit_standard_scaler(labelled_df, AMOUNT_COLUMNS),
        FeatureAssembler(names=FEATURES),
    )
    forest_model = classifiers.random_forest(**FOREST_PARAMS).fit(
        feature_pipeline.transform(labelled_df)
    )
    return workspace.save_model(
        APPROVAL_MODEL, chain_stages(preprocessor, feature_pipeline, forest_model)
    )


def score_applications(applications_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Score raw applications with the saved model and write predictions for the valid rows.

    Invalid rows, including outliers, are quarantined with their ``status`` and ``problem_column``.
    """
    model = workspace.load_model(APPROVAL_MODEL)
    results_df = checkpoint(
        validate_and_predict(applications_df, model, score_outliers=False)
    )
    is_scored = col("status") == "scored"
    return workspace.write_all(
        loan_verdicts=results_df.filter(is_scored).select(
            KEY_COLUMN, STATUS_COLUMN, "probability", "verdict"
        ),
        loan_verdicts_quarantine=results_df.filter(~is_scored).select(
            KEY_COLUMN, "status", "problem_column"
        ),
    )["loan_verdicts"]


def score_application_files(files_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Write a prediction or a validation error for each CSV record. Requires a saved model.

    Unscored records are also quarantined with their raw text.
    """
    schema = get_declared_schema("loan_applications")
    fields = {field.name: col("fields")[field.name] for field in schema}
    numeric_fields = {
        f.name: parse_number(fields[f.name])
        for f in schema
        if f.dataType != StringType()
    }
    records_df = with_columns_evaluated_once(
        parse_csv_fields(split_csv_records(files_df), schema.names),
        fields | numeric_fields,
    )
    is_malformed = any_of(malformed_record_checks().values())
    results_df = validate_and_predict(
        records_df, workspace.load_model(APPROVAL_MODEL), is_malformed
    )
    result_columns = ["status", "problem_column", "probability", "verdict"]
    results_df = checkpoint(
        results_df.select("file_path", KEY_COLUMN, *result_columns, "record")
    )
    return workspace.write_all(
        delivered_verdicts=results_df.drop("record"),
        delivered_verdicts_quarantine=results_df.filter(col("status") != "scored").drop(
            *result_columns[2:]
        ),
    )["delivered_verdicts"]


def validate_and_predict(
    applications_df: DataFrame,
    model: PipelineModel,
    is_malformed: Column | bool = False,
    score_outliers: bool = True,
) -> DataFrame:
    """Validate each row and add ``probability`` and ``verdict``, which are null for invalid rows.

    ``status`` is the first match among ``malformed``, ``missing``, ``unknown_category``,
    ``outlier`` and ``scored``; ``problem_column`` is the first column that failed validation.
    The model's filter stages are replaced by these checks, so invalid rows are flagged rather
    than dropped. Feature columns are excluded from the output.
    """
    (
        imputer,
        dependents_status_encoder,
        _,
        outlier_filter,
        label_encoder,
        *scoring_stages,
    ) = model.stages

    def first_null_column(names: Sequence[str]) -> Column:
        return first_matching_case({name: col(name).isNull() for name in names})

    iqr_bounds = {} if score_outliers else outlier_filter.by_column()
    outlier_column = first_matching_case(
        {name: bounds.excludes(name) for name, bounds in iqr_bounds.items()}
    )
    parsed_df = chain_stages(imputer, dependents_status_encoder).transform(
        applications_df
    )
    parsed_df = parsed_df.withColumns(
        {"missing": first_null_column(FEATURES), "outlier": outlier_column}
    )
    encoded_df = label_encoder.transform(parsed_df).withColumn(
        "unknown_category", first_null_column(CATEGORICAL_COLUMNS)
    )
    scored_df = chain_stages(*scoring_stages).transform(
        encoded_df.fillna(0, list(FEATURES))
    )

    reasons = ("missing", "unknown_category", "outlier")
    is_malformed = lit(is_malformed)
    error_conditions = {"malformed": is_malformed} | {
        reason: col(reason).isNotNull() for reason in reasons
    }
    is_scored = ~any_of(error_conditions.values())
    result_columns = {
        "status": first_matching_case(error_conditions, "scored"),
        "problem_column": when(~is_malformed, coalesce(*reasons)),
        "probability": when(is_scored, col("score")),
        "verdict": when(
            is_scored, when(col("predicted") == 1, APPROVED).otherwise(REFUSED)
        ),
    }
    return scored_df.withColumns(result_columns).select(
        *applications_df.drop(*FEATURES).columns, *result_columns
    )
