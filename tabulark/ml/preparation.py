"""Fitted cleaning, encoding and scaling stages, applied identically in training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReader, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabulark.functions.columns import columns, quote_identifier
from tabulark.ml.stages import PersistableTransformer, declare_param
from tabulark.operators.cleaning import OutlierBounds, drop_outliers, fill_nulls
from tabulark.operators.profiling import build_category_index, apply_category_index
from tabulark.runtime import checkpoint, estimate_task_count

_VALUES_PER_TRAINING_TASK = 8_000_000


class NullFiller(PersistableTransformer):
    """Fills nulls with a fixed value per column."""

    values = declare_param("values", "the fill value of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_nulls(dataset, self.getOrDefault(self.values))


class OutlierFilter(PersistableTransformer):
    """Drops rows with values outside fixed outlier bounds."""

    fences = declare_param(
        "fences", "the lowest and highest ordinary value of each column"
    )

    def by_column(self) -> dict[str, OutlierBounds]:
        """Return the outlier bounds keyed by column name."""
        return {
            name: OutlierBounds(*pair)
            for name, pair in self.getOrDefault(self.fences).items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return drop_outliers(dataset, self.by_column())


class LabelEncoder(PersistableTransformer):
    """Encodes categories using the ``levels`` lookup table. Unseen categories become null."""

    names = declare_param("names", "the categorical columns")
    n_levels = declare_param("n_levels", "the number of rows in the table of levels")
    levels: DataFrame

    def write(self) -> MLWriter:
        """Return a writer that saves ``levels`` as Parquet alongside the params."""
        return _EncoderWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader that loads an encoder saved by :meth:`write`."""
        return _EncoderReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.names)
        n_levels = self.getOrDefault(self.n_levels)
        return apply_category_index(dataset, cols, self.levels, n_levels)


class _EncoderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.levels.write.parquet(f"{path}/levels")


class _EncoderReader(DefaultParamsReader):
    def load(self, path: str) -> LabelEncoder:
        encoder = super().load(path)
        encoder.levels = self.sparkSession.read.parquet(f"{path}/levels")
        return encoder


class Rescaler(PersistableTransformer):
    """Scales each column to ``(x - origin) / unit``, or to 0 if ``unit`` is zero or null."""

    scales = declare_param("scales", "the origin and unit of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: expr(
                    f"({quote_identifier(name)} - {origin!r}D) / {unit!r}D"
                    if unit
                    else "0D"
                )
                for name, (origin, unit) in self.getOrDefault(self.scales).items()
            }
        )


class FeatureAssembler(PersistableTransformer):
    """Assembles feature columns into the ``features`` vector that estimators expect."""

    names = declare_param("names", "the feature columns, in order")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "features", feature_vector(self.getOrDefault(self.names))
        )


def fit_label_encoder(df: DataFrame, cols: Sequence[str]) -> LabelEncoder:
    """Fit an encoder that assigns zero-based codes to each column's values in code point order."""
    levels_df = build_category_index(df, cols)
    encoder = LabelEncoder(names=list(cols), n_levels=levels_df.count())
    encoder.levels = levels_df
    return encoder


def fit_standard_scaler(df: DataFrame, cols: Sequence[str]) -> Rescaler:
    """Fit a scaler that gives each column zero mean and unit population standard deviation."""
    return _fit_rescaler(df, cols, origin="avg({x})", unit="stddev_pop({x})")


def fit_min_max_scaler(df: DataFrame, cols: Sequence[str]) -> Rescaler:
    """Fit a scaler that maps each column to [0, 1]. Unseen data may fall outside that range."""
    return _fit_rescaler(df, cols, origin="min({x})", unit="max({x}) - min({x})")


def feature_array(cols: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles."""
    return expr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in cols)})"
    )


def feature_vector(cols: Sequence[str]) -> Column:
    """Combine the feature columns into the ``features`` vector that estimators expect."""
    return as_features(feature_array(cols), len(cols))


def as_features(values: Column, size: int) -> Column:
    """Convert an array to a ``features`` vector. Size metadata saves estimators reading a row."""
    return array_to_vector(values).alias(
        "features", metadata={"ml_attr": {"num_attrs": size}}
    )


def partition_for_training(
    df: DataFrame, keys: Sequence[str], row_width: int
) -> DataFrame:
    """Repartition and sort ``df`` by ``keys``, then checkpoint it.

    This makes estimators that sample by position independent of the input partitioning, and
    gives retried tasks the same rows. ``row_width`` is the approximate number of values per row.
    Reads ``df`` twice.
    """
    n_tasks = estimate_task_count(
        df.sparkSession, df.count() * row_width, _VALUES_PER_TRAINING_TASK
    )
    return checkpoint(
        df.repartition(n_tasks, *columns(keys)).sortWithinPartitions(*columns(keys))
    )


def _fit_rescaler(
    df: DataFrame, cols: Sequence[str], origin: str, unit: str
) -> Rescaler:
    exprs = [
        f"array({origin}, {unit})".format(x=f"double({quote_identifier(name)})")
        for name in cols
    ]
    return Rescaler(scales=dict(zip(cols, df.selectExpr(*exprs).first())))
