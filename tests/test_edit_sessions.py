"""Sessions of edits: cut into batches in several orders, restarted, and with very active listings split."""

from __future__ import annotations

import datetime as dt

import pytest

from rentflow.operators.edit_sessions import event_pieces, join_pieces, sessions
from rentflow.plans.reference_sql import reference_sql
from rentflow.sources import stream_table
from rentflow.streaming import DRAIN_TRIGGER
from rentflow.streaming.edit_sessions import read_edit_sessions, start_edit_sessions
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duckdb_rows, spark_rows
from tests.staging import stage

SQL = reference_sql()["stream_listing_edit_sessions"]


# The odd table is in no order of arrival, so there every event is remembered.
@pytest.mark.parametrize("scale, order, delay", [("sf0.01", None, "7 days"), ("odd", "price", None)])
def test_batches_and_a_restart_give_the_same_sessions(spark, tmp_path, scale, order, delay):
    src, staged = data_dir(scale), str(tmp_path / "in")
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    for first, last in ((0, 2), (2, 5)):
        stage(src, "listing_events", staged, 5, first, last, order_by=order)
        events = stream_table(spark, staged, "listing_events", max_files_per_trigger=1)
        query = start_edit_sessions(events, log, ckpt, delay=delay, trigger=DRAIN_TRIGGER, compact_every=2, hot_rows=6, range_rows=2)
        query.awaitTermination()
        assert query.exception() is None
    assert_same_rows(spark_rows(read_edit_sessions(spark, log)), duckdb_rows(src, SQL))


def test_a_late_event_joins_two_sessions(spark):
    noon = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    hours = lambda h: noon + dt.timedelta(hours=h)

    def pieces(*rows):
        events = spark.createDataFrame([(1, seq, op, at, price) for seq, op, at, price in rows], "listing_id BIGINT, seq BIGINT, op STRING, event_time TIMESTAMP, price DOUBLE")
        return join_pieces(event_pieces(events))

    early = pieces((1, "delete", hours(0), None), (2, "upsert", hours(24), None), (3, "upsert", hours(49), 7.0), (4, "delete", hours(74), None))
    found = sessions(early).orderBy("session_start").collect()
    assert [(r.n_events, r.first_price, r.last_price) for r in found] == [(2, None, None), (1, 7.0, 7.0), (1, None, None)]
    assert (found[0].session_end - found[0].session_start) == dt.timedelta(hours=24)
    late = early.unionByName(pieces((5, "upsert", hours(30), 9.0)))
    found = sessions(join_pieces(late)).orderBy("session_start").collect()
    assert [(r.n_events, r.first_price, r.last_price) for r in found] == [(4, None, 7.0), (1, None, None)]
