"""Streams cut into several micro-batches, and restarted midway, equal their batch twins."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from rentflow.operators import change_feed as cf
from rentflow.plans.reference_sql import reference_sql
from rentflow.sources import stream_table
from rentflow.streaming import DRAIN_TRIGGER
from rentflow.streaming import aggregates as agg
from rentflow.streaming import landing, listing_state, monitor
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duckdb_rows, spark_rows
from tests.staging import stage

SQL = reference_sql()
CHUNKS = 4


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def events_stream(spark, staged):
    return stream_table(spark, staged, "listing_events", max_files_per_trigger=1)


def test_change_monitor_over_batches_and_a_restart_equals_batch(spark, tmp_path):
    src = data_dir("sf0.01")
    staged = str(tmp_path / "in")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stage(src, "listing_events", staged, CHUNKS, 0, 2)
    drain(listing_state.start_change_monitor(events_stream(spark, staged), out, ckpt, DRAIN_TRIGGER))
    stage(src, "listing_events", staged, CHUNKS, 2, CHUNKS)
    drain(listing_state.start_change_monitor(events_stream(spark, staged), out, ckpt, DRAIN_TRIGGER))
    streamed = spark.read.parquet(out)
    assert streamed.count() == streamed.select("seq").distinct().count()
    batch = cf.monitor_changes(spark.read.parquet(os.path.join(src, "listing_events.parquet")))
    assert_same_rows(spark_rows(streamed.select(*batch.columns)), spark_rows(batch))


def test_price_drop_alerts_over_batches_and_a_restart_equal_batch(spark, tmp_path):
    src = data_dir("odd")
    staged = str(tmp_path / "in")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # the monitor's feed is defined in arrival (seq) order, so it is cut in that order
    stage(src, "listing_events", staged, CHUNKS, 0, 2, order_by="seq")
    drain(listing_state.start_price_drop_alerts(events_stream(spark, staged), out, ckpt, 0.05, DRAIN_TRIGGER))
    stage(src, "listing_events", staged, CHUNKS, 2, CHUNKS, order_by="seq")
    drain(listing_state.start_price_drop_alerts(events_stream(spark, staged), out, ckpt, 0.05, DRAIN_TRIGGER))
    streamed = spark.read.parquet(out)
    events = spark.read.parquet(os.path.join(src, "listing_events.parquet"))
    changes = cf.monitor_changes(events, with_prices=True).where(F.col("change") == "modified")
    batch = cf.price_drops(changes, 0.05).drop("change")
    assert batch.count() > 0
    assert_same_rows(spark_rows(streamed.select(*batch.columns)), spark_rows(batch))


def test_current_listings_merged_per_batch_equal_batch_even_with_a_replay(spark, tmp_path):
    src = data_dir("odd")
    staged = stage(src, "listing_events", str(tmp_path / "in"), CHUNKS)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    drain(listing_state.start_current_listings(events_stream(spark, staged), table, ckpt, DRAIN_TRIGGER))
    assert len([d for d in os.listdir(table) if d.startswith("batch-")]) == CHUNKS
    first_chunk = spark.read.parquet(os.path.join(staged, "listing_events.parquet", "part-00000.parquet"))
    from rentflow.sinks.batch_log import write_batch

    write_batch(listing_state._newest_in_batch(first_chunk), table, 0)  # replay of batch 0
    merged = listing_state.read_current_listings(spark, table)
    expected = cf.current_listings(spark.read.parquet(os.path.join(src, "listing_events.parquet")))
    assert_same_rows(spark_rows(merged), spark_rows(expected))


def test_landing_keeps_each_event_once_across_restarts(spark, tmp_path):
    src = data_dir("sf0.01")
    staged = str(tmp_path / "in")
    table, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    stage(src, "listing_events", staged, CHUNKS, 0, 2)
    drain(landing.start_landing(events_stream(spark, staged), table, ckpt, DRAIN_TRIGGER))
    stage(src, "listing_events", staged, CHUNKS, 2, CHUNKS)
    drain(landing.start_landing(events_stream(spark, staged), table, ckpt, DRAIN_TRIGGER))
    landed = spark.read.parquet(table)
    raw = spark.read.parquet(os.path.join(src, "listing_events.parquet"))
    assert landed.count() == raw.select("seq").distinct().count() == landed.select("seq").distinct().count()
    wrong = landed.where(F.col("event_date") != F.to_date(F.col("event_time"))).count()
    assert wrong == 0



def test_landing_spreads_a_one_date_batch_over_several_files(spark, tmp_path):
    # A live batch: every event moved to one day (made up for the test), as when a feed is current.
    src = data_dir("sf0.01")
    one_day = spark.read.parquet(os.path.join(src, "listing_events.parquet")).withColumn(
        "event_time", F.timestamp_seconds(F.lit(1_735_000_000) + F.col("seq") % 3600)
    )
    staged = str(tmp_path / "in" / "listing_events.parquet")
    one_day.write.parquet(staged)
    table, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    drain(landing.start_landing(events_stream(spark, str(tmp_path / "in")), table, ckpt, DRAIN_TRIGGER, slices=16))
    dates = [d for d in os.listdir(table) if d.startswith("event_date=")]
    assert dates == ["event_date=2024-12-24"]
    files = [f for f in os.listdir(os.path.join(table, dates[0])) if f.endswith(".parquet")]
    assert len(files) >= 4
    landed = spark.read.parquet(table)
    assert landed.count() == landed.select("seq").distinct().count() == one_day.select("seq").distinct().count()


def test_monitor_archive_survives_a_restart_without_loss_or_copies(spark, tmp_path, capsys):
    src = data_dir("sf0.01")
    staged = str(tmp_path / "in")
    archive, ckpt = str(tmp_path / "archive"), str(tmp_path / "ckpt")
    stage(src, "feed_messages", staged, CHUNKS, 0, 1)

    def msgs():
        return stream_table(spark, staged, "feed_messages", max_files_per_trigger=1)

    drain(monitor.monitor(msgs(), ["housing"], archive, ckpt, trigger=DRAIN_TRIGGER))
    stage(src, "feed_messages", staged, CHUNKS, 1, CHUNKS)
    drain(monitor.monitor(msgs(), ["housing"], archive, ckpt, trigger=DRAIN_TRIGGER))
    assert "batch 0" in capsys.readouterr().out
    got = monitor.read_archive_index(spark, archive)
    assert_same_rows(spark_rows(got), duckdb_rows(src, SQL["monitor_listing_stream"]))
    records = monitor.read_archive_records(spark, archive)
    assert records.count() == got.count()


def test_daily_windows_over_batches_equal_sql(spark, tmp_path):
    src = data_dir("sf0.01")
    staged = stage(src, "listing_events", str(tmp_path / "in"), CHUNKS)
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    drain(agg.start_windowed_city_prices(events_stream(spark, staged), log, ckpt, "1 day", trigger=DRAIN_TRIGGER))
    got = agg.read_windowed_city_prices(spark, log)
    assert_same_rows(spark_rows(got), duckdb_rows(src, SQL["windowed_city_price_stream"]))


def test_speed_layer_does_not_depend_on_batching(spark, tmp_path):
    src = data_dir("sf0.01")
    staged = stage(src, "feed_messages", str(tmp_path / "in"), CHUNKS)
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    msgs = stream_table(spark, staged, "feed_messages", max_files_per_trigger=1)
    drain(agg.start_city_means(msgs, "housing", log, ckpt, DRAIN_TRIGGER))
    assert_same_rows(spark_rows(agg.read_city_means(spark, log)), duckdb_rows(src, SQL["stream_city_means_update"]))


def test_stream_means_to_keyed_store_latest_seq_wins_across_batches(spark, tmp_path):
    from rentflow.sources.keyed_store import newest_cells, read_puts

    src = data_dir("odd")
    staged = stage(src, "mean_feed", str(tmp_path / "in"), CHUNKS)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    base = spark.read.parquet(os.path.join(src, "store_puts.parquet"))
    base_version = base.agg(F.max("version")).first()[0] + 1
    means = stream_table(spark, staged, "mean_feed", max_files_per_trigger=1)
    drain(agg.start_means_to_keyed_store(means, store, "housing", base_version, ckpt, DRAIN_TRIGGER))
    cells = newest_cells(base.unionByName(read_puts(spark, [store])).where("table_name = 'housing'"), ["avg_price"], keys=["row_key"])
    got = cells.select("row_key", F.col("avg_price").cast("double").alias("avg_price"), (F.col("avg_price_version") >= base_version).alias("from_stream"))
    assert_same_rows(spark_rows(got), duckdb_rows(src, SQL["stream_means_to_keyed_store"]))


def test_serving_view_restarted_midway_counts_nothing_twice(spark, tmp_path):
    from rentflow.operators import export_lines as ex

    src = data_dir("sf0.01")
    staged = str(tmp_path / "in")
    view, ckpt = str(tmp_path / "view"), str(tmp_path / "ckpt")
    history = ex.parse_listings(spark.read.parquet(os.path.join(src, "price_lines.parquet")).select("value"), ex.NARROW).select("city", "price")

    def messages():
        return stream_table(spark, staged, "feed_messages", max_files_per_trigger=1)

    stage(src, "feed_messages", staged, CHUNKS, 0, 2)
    drain(agg.start_serving_view(history, messages(), "housing", view, ckpt, DRAIN_TRIGGER))
    stage(src, "feed_messages", staged, CHUNKS, 2, CHUNKS)
    drain(agg.start_serving_view(history, messages(), "housing", view, ckpt, DRAIN_TRIGGER))
    assert_same_rows(spark_rows(agg.read_serving_view(spark, view)), duckdb_rows(src, SQL["serving_city_average"]))


def test_serving_view_follows_a_rebuilt_history_without_new_messages(spark, tmp_path):
    rows = [("housing", 0, 0, "1", "1,300,reno")]
    messages = str(tmp_path / "in" / "feed_messages.parquet")
    spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, key STRING, value STRING").write.parquet(messages)
    view, ckpt = str(tmp_path / "view"), str(tmp_path / "ckpt")
    for prices in ([100.0], [100.0, 500.0]):
        history = spark.createDataFrame([("reno", p) for p in prices], "city STRING, price DOUBLE")
        feed = stream_table(spark, str(tmp_path / "in"), "feed_messages")
        drain(agg.start_serving_view(history, feed, "housing", view, ckpt, DRAIN_TRIGGER))
    assert [tuple(r) for r in agg.read_serving_view(spark, view).collect()] == [("reno", 300.0, 3)]


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_drains_count_every_event_of_many_files_in_any_order(spark, tmp_path, scheme):
    from rentflow.plans import live_reports

    src = data_dir("odd")
    for name in ("listing_events", "feed_messages"):
        table = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        table.repartition(40).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("windowed_city_price_stream", "message_throughput_per_hour", "stream_listing_changes"):
        report = getattr(live_reports, name)
        assert_same_rows(spark_rows(report(spark, f"{scheme}{tmp_path}")), spark_rows(report(spark, src)))


def test_a_stream_over_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|no files"):
        stream_table(spark, str(tmp_path), "feed_messages")


def test_keyed_store_stream_restarted_and_replayed_batch_change_nothing(spark, tmp_path):
    from rentflow.sources.keyed_store import newest_cells, read_puts

    src = data_dir("sf0.01")
    staged = str(tmp_path / "in")
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    base = spark.read.parquet(os.path.join(src, "store_puts.parquet"))
    base_version = base.agg(F.max("version")).first()[0] + 1

    def means():
        return stream_table(spark, staged, "mean_feed", max_files_per_trigger=1)

    stage(src, "mean_feed", staged, CHUNKS, 0, 2)
    drain(agg.start_means_to_keyed_store(means(), store, "housing", base_version, ckpt, DRAIN_TRIGGER))
    # forget the last committed batch so the restart replays it
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    stage(src, "mean_feed", staged, CHUNKS, 2, CHUNKS)
    drain(agg.start_means_to_keyed_store(means(), store, "housing", base_version, ckpt, DRAIN_TRIGGER))
    cells = newest_cells(base.unionByName(read_puts(spark, [store])).where("table_name = 'housing'"), ["avg_price"], keys=["row_key"])
    got = cells.select("row_key", F.col("avg_price").cast("double").alias("avg_price"), (F.col("avg_price_version") >= base_version).alias("from_stream"))
    assert_same_rows(spark_rows(got), duckdb_rows(src, SQL["stream_means_to_keyed_store"]))


def test_landing_and_change_monitor_are_exact_when_the_feed_arrives_out_of_order(spark, tmp_path):
    src = data_dir("odd")
    staged = stage(src, "listing_events", str(tmp_path / "in"), CHUNKS)
    table, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    drain(landing.start_landing(events_stream(spark, staged), table, ckpt, DRAIN_TRIGGER))
    raw = spark.read.parquet(os.path.join(src, "listing_events.parquet"))
    landed = spark.read.parquet(table)
    assert landed.count() == landed.select("seq").distinct().count() == raw.select("seq").distinct().count()
    # the monitor's feed is defined in arrival (seq) order, so it is cut in that order
    ordered = stage(src, "listing_events", str(tmp_path / "ordered"), CHUNKS, order_by="seq")
    out, ckpt2 = str(tmp_path / "changes"), str(tmp_path / "ckpt2")
    drain(listing_state.start_change_monitor(events_stream(spark, ordered), out, ckpt2, DRAIN_TRIGGER))
    batch = cf.monitor_changes(raw)
    assert_same_rows(spark_rows(spark.read.parquet(out).select(*batch.columns)), spark_rows(batch))


def test_change_monitor_tells_a_missing_price_from_nan(spark, tmp_path):
    nan = float("nan")
    prices = [None, nan, nan, None, None, 5.0]
    rows = [(1, seq, seq, "upsert", price) for seq, price in enumerate(prices, 1)]
    events = spark.createDataFrame(rows, "listing_id BIGINT, seq BIGINT, t BIGINT, op STRING, price DOUBLE")
    events = events.withColumn("event_time", F.timestamp_seconds("t"))
    source, out, ckpt = (str(tmp_path / d) for d in ("in", "out", "ckpt"))
    events.write.parquet(source)
    stream = spark.readStream.schema(events.schema).parquet(source)
    drain(listing_state.start_change_monitor(stream, out, ckpt, DRAIN_TRIGGER))
    found = {(r.seq, r.change) for r in spark.read.parquet(out).collect()}
    assert found == {(1, "new"), (2, "modified"), (4, "modified"), (6, "modified")}
    assert found == {(r.seq, r.change) for r in cf.monitor_changes(events).collect()}


RESTARTABLE = {
    "windowed_city_price_stream": ("listing_events", lambda s, log, ck: agg.start_windowed_city_prices(s, log, ck, "1 day", trigger=DRAIN_TRIGGER), agg.read_windowed_city_prices),
    "sliding_price_average_stream": (
        "listing_events",
        lambda s, log, ck: agg.start_windowed_city_prices(s, log, ck, "7 days", "1 day", trigger=DRAIN_TRIGGER),
        lambda spark, log: agg.read_windowed_city_prices(spark, log).drop("window_end"),
    ),
    "message_throughput_per_hour": ("feed_messages", lambda s, log, ck: agg.start_message_throughput(s, log, ck, trigger=DRAIN_TRIGGER), agg.read_message_throughput),
    "stream_city_means_update": ("feed_messages", lambda s, log, ck: agg.start_city_means(s, "housing", log, ck, DRAIN_TRIGGER), agg.read_city_means),
}


@pytest.mark.parametrize("name", sorted(RESTARTABLE))
def test_update_streams_resume_from_checkpoint(spark, tmp_path, name):
    table, start, read = RESTARTABLE[name]
    src = data_dir("sf0.01")
    staged = str(tmp_path / "in")
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    stage(src, table, staged, CHUNKS, 0, 2)
    drain(start(stream_table(spark, staged, table, max_files_per_trigger=1), log, ckpt))
    stage(src, table, staged, CHUNKS, 2, CHUNKS)
    drain(start(stream_table(spark, staged, table, max_files_per_trigger=1), log, ckpt))
    assert_same_rows(spark_rows(read(spark, log)), duckdb_rows(src, SQL[name]))


def test_console_preview_runs_over_a_drained_stream(spark):
    query = monitor.start_preview(stream_table(spark, data_dir("sf0.001"), "feed_messages"), ["housing"], 5, DRAIN_TRIGGER)
    drain(query)
    assert query.lastProgress["numInputRows"] > 0
