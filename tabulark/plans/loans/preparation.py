"""Preprocessing of raw loan applications into the approval models' eleven numeric features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabulark.functions.coding import encode
from tabulark.functions.splits import holdout_split, is_train
from tabulark.ml.preparation import (
    NullFiller,
    OutlierFilter,
    partition_for_training,
    feature_vector,
    fit_label_encoder,
    fit_standard_scaler,
)
from tabulark.ml.stages import PersistableTransformer, chain_stages
from tabulark.operators.cleaning import column_modes, compute_iqr_bounds
from tabulark.operators.profiling import missing_report
from tabulark.runtime import run_concurrently
from tabulark.sources.tables import read_table
from tabulark.sources.workspace import Workspace

KEY_COLUMN = "loan_id"
STATUS_COLUMN = "loan_status"
REQUIRED_COLUMNS = (
    "gender",
    "married",
    "dependents",
    "loan_amount",
    "loan_amount_term",
)
IMPUTED_COLUMNS = ("self_employed", "credit_history")
AMOUNT_COLUMNS = (
    "applicant_income",
    "coapplicant_income",
    "loan_amount",
    "loan_amount_term",
)
CATEGORICAL_COLUMNS = (
    "gender",
    "married",
    "education",
    "self_employed",
    "property_area",
)
FEATURES = (
    "gender",
    "married",
    "dependents",
    "education",
    "self_employed",
    *AMOUNT_COLUMNS,
    "credit_history",
    "property_area",
)

DEPENDENTS_CODES = {**{str(count): count for count in range(10)}, "3+": 4}
STATUS_CODES = {"N": 0, "Y": 1}


class DependentsStatusEncoder(PersistableTransformer):
    """Encodes ``dependents`` and ``loan_status`` as integers; unknown values become null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_columns = {
            "dependents": encode("dependents", DEPENDENTS_CODES),
            STATUS_COLUMN: encode(STATUS_COLUMN, STATUS_CODES),
        }
        return dataset.withColumns(encoded_columns)


class MissingFeatureFilter(PersistableTransformer):
    """Drops rows with a missing value in any feature column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.dropna(subset=list(FEATURES))


def loan_preprocess(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Preprocess the applications, export them to CSV and return the exported rows.

    Also writes per-column null counts before and after preprocessing.
    """
    workspace = Workspace(spark, out_dir)
    raw_df = read_table(spark, data_dir, "loan_applications")
    preprocessed_df = workspace.export_csv(
        "prepared_loans", fit_preprocessing_pipeline(raw_df).transform(raw_df)
    )
    workspace.write_all(
        loan_nulls_before=missing_report(raw_df),
        loan_nulls_after=missing_report(preprocessed_df),
    )
    return preprocessed_df


def loan_split_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled applications 80/20 and standardise amounts using training set statistics."""
    return _standardise(_load_labelled_applications(spark, data_dir))


def fit_preprocessing_pipeline(raw_df: DataFrame) -> PipelineModel:
    """Fit a reusable pipeline for imputation, outlier removal and label encoding.

    IQR bounds are computed on the raw table, fill values on the rows with all required fields,
    and label encodings on the rows that remain after cleaning.
    """
    fill_values, iqr_bounds = run_concurrently(
        raw_df.sparkSession,
        lambda: column_modes(
            raw_df.dropna(subset=list(REQUIRED_COLUMNS)), IMPUTED_COLUMNS
        ),
        lambda: compute_iqr_bounds(raw_df, AMOUNT_COLUMNS),
    )
    parsing_pipeline = chain_stages(
        NullFiller(values=fill_values), DependentsStatusEncoder()
    )
    cleaning_pipeline = chain_stages(
        parsing_pipeline, MissingFeatureFilter(), OutlierFilter(fences=iqr_bounds)
    )
    return chain_stages(
        cleaning_pipeline,
        fit_label_encoder(cleaning_pipeline.transform(raw_df), CATEGORICAL_COLUMNS),
    )


def build_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the ``loan_split_scale`` rows with ``split``, ``label`` and ``features`` columns."""
    scaled_df = _standardise(
        partition_for_training(
            _load_labelled_applications(spark, data_dir), [KEY_COLUMN], len(FEATURES)
        )
    )
    return scaled_df.select(
        KEY_COLUMN, "split", col(STATUS_COLUMN).alias("label"), feature_vector(FEATURES)
    )


def _load_labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "loan_applications")
    labelled_df = (
        fit_preprocessing_pipeline(raw_df)
        .transform(raw_df)
        .dropna(subset=STATUS_COLUMN)
    )
    return labelled_df.select(
        KEY_COLUMN, holdout_split(KEY_COLUMN).alias("split"), *FEATURES, STATUS_COLUMN
    )


def _standardise(df: DataFrame) -> DataFrame:
    return fit_standard_scaler(df.filter(is_train()), AMOUNT_COLUMNS).transform(df)
