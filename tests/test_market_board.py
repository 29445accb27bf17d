"""The live market board: out-of-order batches, restarts, a batch written twice, and cities that empty."""

from __future__ import annotations

import datetime as dt

from rentflow.plans.reference_sql import reference_sql
from rentflow.sources import stream_table
from rentflow.streaming import DRAIN_TRIGGER
from rentflow.streaming.market_board import read_market_board, start_market_board
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duckdb_rows, spark_rows
from tests.staging import stage


def run(spark, folder, tmp_path, checkpoint="ckpt"):
    events = stream_table(spark, folder, "listing_events", max_files_per_trigger=1)
    board, state = str(tmp_path / "board"), str(tmp_path / "state")
    query = start_market_board(events, board, state, str(tmp_path / checkpoint), DRAIN_TRIGGER, compact_every=3)
    query.awaitTermination()
    assert query.exception() is None
    return read_market_board(spark, board)


def test_batches_in_no_order_of_time_give_the_same_board(spark, tmp_path):
    src, staged = data_dir("odd"), str(tmp_path / "in")
    stage(src, "listing_events", staged, 5, 2, 5, order_by="price")
    run(spark, staged, tmp_path)
    stage(src, "listing_events", staged, 5, 0, 2, order_by="price")
    expected = duckdb_rows(src, reference_sql()["stream_city_market_board"])
    assert_same_rows(spark_rows(run(spark, staged, tmp_path)), expected)


def test_moves_removals_and_replayed_batches(spark, tmp_path):
    day = lambda d: dt.datetime(2024, 5, d, tzinfo=dt.timezone.utc)
    batches = [
        [(1, 1, "upsert", day(1), "Reno", 100.0), (2, 2, "upsert", day(1), "reno ", 1e300), (3, 3, "upsert", day(1), "Elko", 5.0)],
        [(1, 4, "upsert", day(3), "Ely", None), (2, 5, "upsert", day(3), "Reno", 50.0), (3, 6, "delete", day(4), None, None)],
        [(3, 7, "upsert", day(2), "Elko", 9.0), (1, 1, "upsert", day(1), "Reno", 100.0)],  # late, and delivered again
    ]
    folder = tmp_path / "in"
    for i, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, "listing_id BIGINT, seq BIGINT, op STRING, event_time TIMESTAMP, city STRING, price DOUBLE")
        frame.coalesce(1).write.mode("append").parquet(str(folder / "listing_events.parquet"))
        board = run(spark, str(folder), tmp_path)
        if i == 0:
            assert {r.city: r.n_active for r in board.collect()} == {"reno": 2, "elko": 1}
    expected = {("ely", 1, 0, None), ("reno", 1, 1, 50.0)}
    assert {tuple(r) for r in board.collect()} == expected
    # A lost checkpoint makes the stream begin again, over the folders it wrote before.
    assert {tuple(r) for r in run(spark, str(folder), tmp_path, "new-ckpt").collect()} == expected
