"""Shared fixtures for the tree learner tests."""

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabulark.ml.preparation import as_features
from tabulark.runtime import checkpoint, literal_table


@pytest.fixture(scope="module")
def coarse_rows(spark) -> DataFrame:
    """Return rows with low-cardinality features so all learners try the same split thresholds."""
    rng = np.random.default_rng(0)
    features = rng.integers(-4, 5, (500, 3)).astype(float)
    labels = features[:, 0] + features[:, 1] * features[:, 2] / 3 + rng.normal(size=500)
    rows = zip(range(500), labels.tolist(), features.tolist())
    df = literal_table(spark, rows, "id int, label double, x array<double>").coalesce(2)
    return checkpoint(df.select("id", "label", as_features(col("x"), 3)))
