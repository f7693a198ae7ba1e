"""Rating prediction using item-based k-nearest-neighbour (k-NN) collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
)

from tabulark.functions.numeric import clip, null_as_zero, ratio_or_zero
from tabulark.functions.splits import is_train
from tabulark.operators.baselines import fit_baselines
from tabulark.operators.cooccurrence import LONG_HISTORY, compute_cooccurrence_sums
from tabulark.operators.joins import lookup_join, many_to_many_join
from tabulark.operators.metrics import rmse
from tabulark.operators.ordering import top_k_per_group
from tabulark.plans.ratings.matrix import as_entries, rating_matrix, training_entries
from tabulark.plans.ratings.popularity import STARS
from tabulark.runtime import run_concurrently, checkpoint
from tabulark.sources.workspace import Workspace

NUM_NEIGHBOURS = 5
SHRINKAGE = 100
TIE_DECIMALS = 9

_REQUEST_KEYS = ("user_id", "product_id")


def product_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline-adjusted similarity for product pairs with at least two common users."""
    return compute_similarities(training_entries(spark, data_dir))


def rating_knn_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each held-out rating from up to five nearest neighbours.

    Writes the predictions and returns them with the overall ``rmse``.
    """
    matrix = checkpoint(rating_matrix(spark, data_dir))
    train_ratings = matrix.filter(is_train()).select(*_REQUEST_KEYS, "rating")
    requests = matrix.filter(~is_train()).select(
        *_REQUEST_KEYS, col("rating").alias("actual")
    )
    predictions = predict_ratings(requests, train_ratings)
    saved_predictions = Workspace(spark, out_dir).write(
        "rating_predictions", predictions
    )
    test_rmse = saved_predictions.agg(rmse("actual", "predicted")).first()[0]
    return saved_predictions.withColumn("rmse", lit(test_rmse).cast("double"))


def compute_similarities(
    entries: DataFrame,
    history_threshold: int = LONG_HISTORY,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Compute residual correlations between products, shrunk towards 0 when few users rated both.

    If ``requests`` is given, only pairs containing a requested ``product_id`` are aggregated.
    """
    degrees_of_freedom = col("n_common") - 1
    correlation = ratio_or_zero("ab", sqrt(col("aa") * col("bb")))
    baselines = fit_baselines(entries)
    is_requested = lit(True)
    if requests is not None:
        request_counts = requests.groupBy(col("product_id").alias("item")).count()
        items = baselines.items.join(request_counts, "item", "left")
        baselines = baselines._replace(items=items)
        is_requested = isnotnull("count")
    return compute_cooccurrence_sums(
        checkpoint(baselines.residuals(entries)), history_threshold, is_requested
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "n_common",
        (correlation * degrees_of_freedom / (degrees_of_freedom + SHRINKAGE)).alias(
            "similarity"
        ),
    )


def predict_ratings(
    requests: DataFrame,
    ratings: DataFrame,
    k: int = NUM_NEIGHBOURS,
    history_threshold: int = LONG_HISTORY,
) -> DataFrame:
    """Add ``predicted`` and ``n_neighbours`` columns to distinct (user, product) requests.

    The prediction is the product's mean plus the similarity-weighted average of the user's
    mean-centred ratings of its neighbours. Cold-start users and products get the global mean.
    """
    user_counts = ratings.groupBy("user_id").agg(count("*").alias("n_rated"))
    global_mean, edges, product_means, requests_with_counts = run_concurrently(
        ratings.sparkSession,
        lambda: ratings.agg(avg("rating")).first()[0],
        lambda: _positive_similarity_edges(
            compute_similarities(as_entries(ratings), history_threshold, requests)
        ),
        lambda: checkpoint(
            ratings.groupBy("product_id").agg(avg("rating").alias("mean"))
        ),
        lambda: checkpoint(lookup_join(requests, user_counts, "user_id", "left")),
    )
    history = lookup_join(ratings, product_means, "product_id").select(
        "user_id",
        col("product_id").alias("neighbour_id"),
        (col("rating") - col("mean")).alias("deviation"),
    )

    candidates = _find_rated_neighbours(
        requests_with_counts, history, edges, history_threshold
    )
    order_by = [desc(F.round("similarity", TIE_DECIMALS)), "neighbour_id"]
    weighted_deviation = F.sum(col("similarity") * col("deviation")) / F.sum(
        "similarity"
    )
    adjustments = (
        top_k_per_group(candidates, _REQUEST_KEYS, order_by, k)
        .groupBy(*_REQUEST_KEYS)
        .agg(
            weighted_deviation.alias("shift"),
            count("*").cast("int").alias("n_neighbours"),
        )
    )
    knn_estimate = when(col("n_rated").isNotNull(), col("mean") + null_as_zero("shift"))
    predicted = clip(coalesce(knn_estimate, lit(global_mean)), min(STARS), max(STARS))
    return (
        lookup_join(
            requests_with_counts.join(adjustments, list(_REQUEST_KEYS), "left"),
            product_means,
            "product_id",
            "left",
        )
        .withColumns(
            {"predicted": predicted, "n_neighbours": null_as_zero("n_neighbours")}
        )
        .select(*requests.columns, "predicted", "n_neighbours")
        .dropna(subset="predicted")
    )


def _positive_similarity_edges(pairs: DataFrame) -> DataFrame:
    """Return edges in both directions for each product pair with positive similarity."""
    edge_structs = [
        struct(col(src).alias("product_id"), col(dst).alias("neighbour_id"))
        for src, dst in (("product_a", "product_b"), ("product_b", "product_a"))
    ]
    positive_pairs = checkpoint(pairs.filter(col("similarity") > 0))
    return positive_pairs.select(inline(array(*edge_structs)), "similarity")


def _find_rated_neighbours(
    requests: DataFrame, history: DataFrame, edges: DataFrame, history_threshold: int
) -> DataFrame:
    """Return the neighbours of each requested product that the user has rated.

    Requests from users with short histories join to the history first, then to the edges. The
    join order is reversed for long histories to avoid a requests-by-history row explosion.
    """
    has_long_history = col("n_rated") > history_threshold
    history_candidates = requests.filter(~has_long_history).join(history, "user_id")
    short_history_matches = lookup_join(
        history_candidates, edges, ["product_id", "neighbour_id"]
    )
    if requests.filter(has_long_history).isEmpty():
        return short_history_matches
    edge_candidates = many_to_many_join(
        requests.filter(has_long_history), edges, ["product_id"]
    )
    return short_history_matches.unionByName(
        lookup_join(edge_candidates, history, ["user_id", "neighbour_id"])
    )
