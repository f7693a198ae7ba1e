"""Ratings ingestion: batch CSV loading and streaming per-product aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabulark.plans.deliveries import ingest_csv
from tabulark.plans.ratings.matrix import MIN_RATINGS
from tabulark.plans.ratings.popularity import rating_figures
from tabulark.sources.tables import SCHEMAS
from tabulark.sources.workspace import Workspace
from tabulark.streaming.sinks import KeyedTable
from tabulark.streaming.sources import read_table_stream


def ratings_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest headerless rating CSV files, writing valid records and quarantining invalid ones."""
    return ingest_csv(
        data_dir,
        Workspace(spark, out_dir),
        "ratings",
        SCHEMAS["product_ratings"],
        required=("user_id", "product_id"),
        header=False,
    )


def stream_product_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each product's rating count and mean from the ratings stream.

    No watermark is set because late ratings must always be included. Rerunning with the same
    ``out_dir`` resumes after the last committed batch.
    """
    workspace = Workspace(spark, out_dir)
    ratings = read_table_stream(data_dir, "product_ratings", workspace)
    return KeyedTable(workspace, "product_figures", ["product_id"]).follow(
        aggregate_product_ratings(ratings)
    )


def aggregate_product_ratings(ratings: DataFrame) -> DataFrame:
    """Compute per-product stats and recommender eligibility from batch or streaming ratings."""
    return (
        ratings.dropna(subset="rating")
        .groupBy("product_id")
        .agg(*rating_figures(), F.max("rated_at").alias("last_rated_at"))
        .withColumn("eligible", col("n_ratings") >= MIN_RATINGS)
    )
