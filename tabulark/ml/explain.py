"""Global and per-row feature attributions for linear models.

A feature's contribution is its weight times its deviation from the training mean, which for a
linear model is its Shapley value (Lundberg and Lee, 2017). A feature absent from a sparse row
still contributes, but by the same amount in every such row, so vectors are never densified.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    desc,
    get,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
)

from tabulark.functions.columns import literal_array
from tabulark.functions.numeric import null_as_zero
from tabulark.functions.vectors import array_sum, vector_entries
from tabulark.ml.classifiers import LinearFunction
from tabulark.operators.ordering import top_k
from tabulark.runtime import literal_table


@dataclass(frozen=True)
class Explanation:
    """Explains a linear model using its terms, weights and training-set feature means."""

    terms: Sequence[str] = ()
    weights: Sequence[float] = ()
    means: Sequence[float] = ()
    intercept: float = 0.0

    @classmethod
    def of(
        cls, model: LinearFunction | None, terms: Sequence[str], train_df: DataFrame
    ) -> Explanation:
        """Build an explanation from the mean of the training ``features``.

        The explanation is empty if there is no model or there are no terms.
        """
        if model is None or not terms:
            return cls()
        means = train_df.agg(Summarizer.mean(col("features"))).first()[0]
        return cls(terms, model.weights, means.toArray().tolist(), model.intercept)

    @property
    def base_value(self) -> float:
        """The model's output when every term is at its training mean."""
        return self.intercept + sum(
            weight * mean for weight, mean in zip(self.weights, self.means)
        )

    def overall(self, df: DataFrame) -> DataFrame:
        """Rank terms by ``importance``, their mean absolute contribution across ``df``."""
        n = df.count()
        mean = get(literal_array(self.means, "double"), "index")
        excess_deviation = F.sum(F.abs(col("value") - mean) - F.abs(mean)).alias(
            "beyond_absent"
        )
        entries_df = df.select(inline(vector_entries("features")))
        excess_deviation_df = entries_df.groupBy("index").agg(excess_deviation)

        term_rows = zip(
            range(len(self.terms) if n else 0), self.terms, self.weights, self.means
        )
        schema = "index int, term string, weight double, train_mean double"
        deviation = F.abs("train_mean") + null_as_zero("beyond_absent") / max(n, 1)
        importance_df = (
            literal_table(df.sparkSession, term_rows, schema)
            .join(excess_deviation_df, "index", "left")
            .select(
                "term", "weight", "train_mean", deviation.alias("mean_abs_deviation")
            )
            .withColumn("importance", F.abs("weight") * col("mean_abs_deviation"))
        )
        return top_k(importance_df, [desc("importance"), "term"], len(self.terms))

    def per_row(self, df: DataFrame, k: int) -> DataFrame:
        """Return each row's top ``k`` terms as ``rank``, ``term`` and ``contribution``.

        Terms are ranked by absolute contribution, with ties broken by feature index. These
        contributions, ``rest`` (the total of all other terms) and ``base_value`` sum to ``output``.
        """
        weights = literal_array(self.weights, "double")
        entries = col("_entries")
        products = transform(
            entries, lambda entry: get(weights, entry["index"]) * entry["value"]
        )
        top_k_sum = array_sum(col("_strongest.amount"))

        passthrough_cols = [name for name in df.columns if name != "features"]
        return (
            df.withColumn("_entries", vector_entries("features"))
            .withColumn("_strongest", self._strongest(entries, min(k, len(self.terms))))
            .withColumn("output", array_sum(products) + self.intercept)
            .withColumn("rest", col("output") - self.base_value - top_k_sum)
            .select(*passthrough_cols, "output", "rest", posexplode_outer("_strongest"))
            .dropna(subset="pos")
            .select(
                *passthrough_cols,
                (col("pos") + 1).alias("rank"),
                get(literal_array(self.terms, "string"), col("col.index")).alias(
                    "term"
                ),
                col("col.amount").alias("contribution"),
                "rest",
                lit(self.base_value).alias("base_value"),
                "output",
            )
        )

    def _strongest(self, entries: Column, k: int) -> Column:
        """Return a row's top ``k`` contributions by magnitude, including those of absent terms."""
        weights = literal_array(self.weights, "double")
        means = literal_array(self.means, "double")

        def build_contribution(index: Column, value: Column) -> Column:
            contribution = get(weights, index) * (value - get(means, index))
            sort_key = (-F.abs(contribution)).alias("order")
            return struct(sort_key, index.alias("index"), contribution.alias("amount"))

        def absent_sort_key(index: int) -> float:
            return -abs(self.weights[index] * self.means[index])

        ranked_indices = literal_array(
            sorted(range(len(self.terms)), key=absent_sort_key), "int"
        )
        absent = array_except(
            F.slice(ranked_indices, 1, size(entries) + k), entries["index"]
        )
        candidates = concat(
            transform(
                entries,
                lambda entry: build_contribution(entry["index"], entry["value"]),
            ),
            transform(
                F.slice(absent, 1, k), lambda index: build_contribution(index, lit(0.0))
            ),
        )
        return F.slice(sort_array(candidates), 1, k)
