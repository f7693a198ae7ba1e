"""Tests that streaming results match batch results after failures, restarts and late data."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabulark.plans import ratings, reviews, sales
from tabulark.plans.ratings import sql
from tabulark.runtime import literal_table
from tabulark.streaming.sinks import KeyedTable
from tabulark.streaming.sources import SourceChangedError
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    to_tuples,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a table directory as a new Parquet file."""

    def add_file(table_name: str, rows: list[tuple]) -> None:
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    return add_file


@pytest.mark.parametrize("after_writing", [False, True])
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, tmp_path, workspace, deliver, monkeypatch, after_writing
):
    for day in range(3):
        deliver(
            "product_ratings",
            [("u", "p", 1.0 + day, day), ("u", f"only {day}", 5.0, None)] * 20,
        )
    original_upsert = KeyedTable.upsert

    def fail_on_second_batch(table, updates_df, batch_id):
        if batch_id == 0 or after_writing:
            original_upsert(table, updates_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_on_second_batch)
        ratings.stream_product_ratings(spark, str(tmp_path), workspace.folder)

    deliver("product_ratings", [("late", "p", 2.0, -5), ("u", "p", None, 99)])
    for _ in range(2):
        stats_df = ratings.stream_product_ratings(
            spark, str(tmp_path), workspace.folder
        )
        assert (
            assert_matches_sql(stats_df, sql.STREAM_PRODUCT_RATINGS, str(tmp_path)) == 4
        )


def test_single_file_is_processed_once_across_micro_batches(
    spark, small_dir, workspace
):
    for _ in range(2):
        stats_df = ratings.stream_product_ratings(spark, small_dir, workspace.folder)
    assert_matches_sql(stats_df, sql.STREAM_PRODUCT_RATINGS, small_dir)
    assert workspace.storage.numbered_entries(
        workspace.location("product_figures")
    ) == [0, 1, 2]


def test_read_skips_batches_before_latest_snapshot(spark, workspace):
    table = KeyedTable(workspace, "counts", ["key"], snapshot_every=2)
    for batch_id in (0, 1, 2, 2, 3):
        rows = [("every", batch_id), (f"only {batch_id}", batch_id)]
        table.upsert(literal_table(spark, rows, "key string, n int"), batch_id)
    assert_rows_equal(
        table.read(),
        [("every", 3), *[(f"only {batch_id}", batch_id) for batch_id in range(4)]],
    )
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {"2", "3"}


def test_restarted_scoring_stream_appends_only_new_reviews(
    spark, tmp_path, workspace, deliver
):
    # These reviews are synthetic test data.
    write_tables(tmp_path, landing_files=[])
    deliver(
        "movie_reviews",
        [(i, ["dull", "superb"][i % 2], [1, 9][i % 2], None) for i in range(40)],
    )
    first_run_rows = to_tuples(
        reviews.stream_sentiment_scoring(spark, str(tmp_path), workspace.folder)
    )
    deliver("movie_reviews", [(40, "SUPERB!", None, None), (41, "So dull.", 10, None)])
    second_run_df = reviews.stream_sentiment_scoring(
        spark, str(tmp_path), workspace.folder
    )
    assert_rows_equal(second_run_df.filter("review_id < 40"), first_run_rows)
    assert_rows_equal(
        second_run_df.filter("review_id >= 40").select("review_id", "sentiment"),
        [(40, "Positive"), (41, "Negative")],
    )


def test_restarted_monthly_rollup_includes_late_sales(
    spark, tmp_path, workspace, deliver
):
    deliver("daily_sales", [(None, 0, 57, 1, 10.0, 2.0), (None, 5, 2, 1, 4.0, 1.0)])
    sales.stream_sales_monthly(spark, str(tmp_path), workspace.folder)
    deliver("daily_sales", [(None, 0, 0, 1, 20.0, 4.0), (None, 0, 57, 1, 10.0, -1.0)])
    assert_rows_equal(
        sales.stream_sales_monthly(spark, str(tmp_path), workspace.folder),
        [(0, 57, 1, 2, 6.0, 3.0, 15.0, 100.0), (5, 2, 1, 1, 1.0, 1.0, 4.0, 4.0)],
    )


def test_replaced_source_file_raises_on_restart(spark, tmp_path, workspace):
    data_dir = write_tables(tmp_path, product_ratings=[("u", "p", 1.0, 1)])
    ratings.stream_product_ratings(spark, data_dir, workspace.folder)
    write_tables(tmp_path, product_ratings=[("u", "p", 1.0, 1), ("v", "q", 2.0, 2)])
    with pytest.raises(SourceChangedError):
        ratings.stream_product_ratings(spark, data_dir, workspace.folder)
