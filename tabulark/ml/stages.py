"""Building blocks for Spark ML pipelines that can be saved, reloaded and run on streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Pass as an estimator's ``maxIter`` so that only the convergence tolerance stops training.
UNLIMITED_ITERATIONS = 2**31 - 1


def declare_param(name: str, doc: str) -> Param:
    """Declare a ``Param`` for a pipeline stage. Its value must be JSON-serializable."""
    return Param(Params._dummy(), name, doc)


class PersistableTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A transformer persisted via its params. Subclasses define the params and ``_transform``."""

    def __init__(self, **params: object):
        super().__init__()
        self._set(**params)


class ConstantModel(PersistableTransformer):
    """Predicts the same values for every row, as a fallback for degenerate training data."""

    answers = declare_param("answers", "the value of each column to add")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        constants = self.getOrDefault(self.answers)
        return dataset.withColumns(
            {name: lit(value) for name, value in constants.items()}
        )


class FunctionEstimator(Estimator):
    """An estimator that wraps a function from a training DataFrame to a fitted transformer."""

    def __init__(self, fit_fn: Callable[[DataFrame], Transformer]):
        super().__init__()
        self._fit_rows = fit_fn

    def _fit(self, dataset: DataFrame) -> Transformer:
        return self._fit_rows(dataset)


def chain_stages(*steps: Transformer) -> PipelineModel:
    """Chain fitted stages and pipelines, in order, into one flat ``PipelineModel``."""
    stage_lists = [
        step.stages if isinstance(step, PipelineModel) else [step] for step in steps
    ]
    return PipelineModel([stage for stages in stage_lists for stage in stages])
