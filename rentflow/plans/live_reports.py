"""Streaming jobs run over the tables: each stream is drained (``availableNow``) and its output read back.

Every run gets new output and checkpoint folders under the work root, so the returned rows are exactly
what one run of the job produced.  A backlog is one micro-batch, however many files it has: files
of a table written in batch are in no order of time, so a later
batch would hold events that count as late.  On a cluster the same ``start_*`` jobs run with the live trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.operators import export_lines as ex
from rentflow.operators.change_feed import price_drops
from rentflow.plans.model_reports import load_or_train
from rentflow.plans.workspace import fresh_dir
from rentflow.sinks.batch_log import read_latest, read_log
from rentflow.sources import LISTING_EVENTS_SCHEMA, read_table, stream_table
from rentflow.sources.keyed_store import newest_cells, read_puts
from rentflow.streaming import DRAIN_TRIGGER
from rentflow.streaming import aggregates as agg
from rentflow.streaming import edit_sessions, landing, latest_prices, listing_state, market_board, monitor, scoring

CHANGES_SCHEMA = "listing_id BIGINT, seq BIGINT, event_time TIMESTAMP, change STRING"


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "listing_events")


def monitor_listing_stream(spark: SparkSession, tables_dir: str, topics: Sequence[str] = ("housing",)) -> DataFrame:
    """Archives every message of the subscribed topics as a quoted CSV record; returns the archive index."""
    archive, checkpoint = fresh_dir(spark, "archive"), fresh_dir(spark, "archive-ckpt")
    messages = stream_table(spark, tables_dir, "feed_messages")
    _drain(monitor.monitor(messages, topics, archive, checkpoint, trigger=DRAIN_TRIGGER))
    return monitor.read_archive_index(spark, archive)


def topic_latest_prices(spark: SparkSession, tables_dir: str, topics: Sequence[str] = latest_prices.TOPICS) -> DataFrame:
    """The latest price message of every listing over the subscribed topics."""
    table, quarantine, checkpoint = (fresh_dir(spark, name) for name in ("latest-prices", "latest-prices-bad", "latest-prices-ckpt"))
    messages = stream_table(spark, tables_dir, "feed_messages")
    _drain(latest_prices.start_latest_prices(messages, topics, table, quarantine, checkpoint, DRAIN_TRIGGER))
    return latest_prices.read_latest_prices(spark, table)


def _monitored(spark: SparkSession, tables_dir: str, **options) -> str:
    """Folder with what the change monitor emits for the whole feed."""
    out, state, checkpoint = (fresh_dir(spark, name) for name in ("changes", "changes-state", "changes-ckpt"))
    _drain(listing_state.start_backlog_monitor(_events(spark, tables_dir), out, state, checkpoint, DRAIN_TRIGGER, **options))
    return out


def stream_listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, modified and deleted events emitted by the change monitor."""
    return read_log(spark, _monitored(spark, tables_dir)).select("listing_id", "seq", "event_time", "change")


def stream_price_drop_alerts(spark: SparkSession, tables_dir: str, min_drop: float = 0.10) -> DataFrame:
    """Real-time price-cut alerts raised by the change monitor's state as the feed streams in."""
    alerts = _monitored(spark, tables_dir, emit=lambda changes: price_drops(changes.where(F.col("change") == "modified"), min_drop))
    return read_log(spark, alerts).select("listing_id", "seq", "event_time", "old_price", "new_price", "drop_share")


def stream_change_counts_hourly(spark: SparkSession, tables_dir: str, delay: str = agg.EVENT_DELAY) -> DataFrame:
    """Changes per hourly event-time window: the change monitor feeds a windowed count stream."""
    changes = _monitored(spark, tables_dir)
    counts, c2 = fresh_dir(spark, "change-counts"), fresh_dir(spark, "change-counts-ckpt")
    change_stream = spark.readStream.schema(CHANGES_SCHEMA).option("recursiveFileLookup", "true").parquet(changes)
    _drain(agg.start_change_counts(change_stream, counts, c2, delay=delay, trigger=DRAIN_TRIGGER))
    return read_latest(spark, counts, agg.CHANGE_KEYS)


def stream_listing_edit_sessions(spark: SparkSession, tables_dir: str, delay: str | None = agg.EVENT_DELAY) -> DataFrame:
    """Bursts of edits to a listing, at most 24 hours apart, as one session each."""
    log, checkpoint = fresh_dir(spark, "edit-sessions"), fresh_dir(spark, "edit-sessions-ckpt")
    _drain(edit_sessions.start_edit_sessions(_events(spark, tables_dir), log, checkpoint, delay=delay, trigger=DRAIN_TRIGGER))
    return edit_sessions.read_edit_sessions(spark, log)


def stream_current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current listings table after merging every micro-batch of the change feed."""
    table, checkpoint = fresh_dir(spark, "current"), fresh_dir(spark, "current-ckpt")
    _drain(listing_state.start_current_listings(_events(spark, tables_dir), table, checkpoint, DRAIN_TRIGGER))
    return listing_state.read_current_listings(spark, table)


def stream_city_market_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live market board after the whole feed: homes on offer and their mean asking rent per city."""
    board, state, checkpoint = (fresh_dir(spark, name) for name in ("market-board", "market-board-state", "market-board-ckpt"))
    _drain(market_board.start_market_board(_events(spark, tables_dir), board, state, checkpoint, DRAIN_TRIGGER))
    return market_board.read_market_board(spark, board)


def land_listing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed change feed: each event once, partitioned by event date."""
    table, checkpoint = fresh_dir(spark, "landed"), fresh_dir(spark, "landed-ckpt")
    _drain(landing.start_landing(_events(spark, tables_dir), table, checkpoint, DRAIN_TRIGGER))
    return spark.read.schema(f"{LISTING_EVENTS_SCHEMA}, event_date DATE").parquet(table)


def windowed_city_price_stream(spark: SparkSession, tables_dir: str, delay: str = agg.EVENT_DELAY) -> DataFrame:
    """Mean upsert price per city and UTC day window."""
    log, checkpoint = fresh_dir(spark, "daily-prices"), fresh_dir(spark, "daily-prices-ckpt")
    _drain(agg.start_windowed_city_prices(_events(spark, tables_dir), log, checkpoint, "1 day", None, delay, DRAIN_TRIGGER))
    return agg.read_windowed_city_prices(spark, log)


def sliding_price_average_stream(spark: SparkSession, tables_dir: str, delay: str = agg.EVENT_DELAY) -> DataFrame:
    """Seven-day moving mean price per city, sliding by one day."""
    log, checkpoint = fresh_dir(spark, "weekly-prices"), fresh_dir(spark, "weekly-prices-ckpt")
    _drain(agg.start_windowed_city_prices(_events(spark, tables_dir), log, checkpoint, "7 days", "1 day", delay, DRAIN_TRIGGER))
    return agg.read_windowed_city_prices(spark, log).select("city", "window_start", "avg_price", "n_prices")


def message_throughput_per_hour(spark: SparkSession, tables_dir: str, delay: str = agg.EVENT_DELAY) -> DataFrame:
    """Messages and distinct keys per topic and hour of publication."""
    log, checkpoint = fresh_dir(spark, "throughput"), fresh_dir(spark, "throughput-ckpt")
    messages = stream_table(spark, tables_dir, "feed_messages")
    _drain(agg.start_message_throughput(messages, log, checkpoint, delay=delay, trigger=DRAIN_TRIGGER))
    return agg.read_message_throughput(spark, log)


def stream_city_means_update(spark: SparkSession, tables_dir: str, topic: str = "housing") -> DataFrame:
    """Running mean price per city over the topic's messages."""
    log, checkpoint = fresh_dir(spark, "speed"), fresh_dir(spark, "speed-ckpt")
    messages = stream_table(spark, tables_dir, "feed_messages")
    _drain(agg.start_city_means(messages, topic, log, checkpoint, DRAIN_TRIGGER))
    return agg.read_city_means(spark, log)


def serving_city_average(spark: SparkSession, tables_dir: str, topic: str = "housing") -> DataFrame:
    """Mean price per city over the narrow-line history plus the live topic."""
    history_lines = read_table(spark, tables_dir, "price_lines").select("value")
    history = ex.parse_listings(history_lines, ex.NARROW, "drop").select("city", "price")
    view, checkpoint = fresh_dir(spark, "serving"), fresh_dir(spark, "serving-ckpt")
    messages = stream_table(spark, tables_dir, "feed_messages")
    _drain(agg.start_serving_view(history, messages, topic, view, checkpoint, DRAIN_TRIGGER))
    return agg.read_serving_view(spark, view)


def stream_means_to_keyed_store(spark: SparkSession, tables_dir: str, table: str = "housing") -> DataFrame:
    """Upserts the stream of city means into ``table``; returns its stored means afterwards."""
    base = read_table(spark, tables_dir, "store_puts")
    base_version = int(base.agg(F.max("version")).first()[0] or 0) + 1
    store, checkpoint = fresh_dir(spark, "store-stream"), fresh_dir(spark, "store-stream-ckpt")
    means = stream_table(spark, tables_dir, "mean_feed")
    _drain(agg.start_means_to_keyed_store(means, store, table, base_version, checkpoint, DRAIN_TRIGGER))
    puts = base.unionByName(read_puts(spark, [store]))
    cells = newest_cells(puts.where(F.col("table_name") == table), ["avg_price"], keys=["row_key"])
    return cells.select(
        "row_key",
        F.col("avg_price").cast("double").alias("avg_price"),
        (F.col("avg_price_version") >= F.lit(base_version)).alias("from_stream"),
    )


def stream_score_listing_events(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Scores each distinct incoming upsert that has all features with the saved rent model."""
    model = load_or_train(spark, tables_dir, model_path)
    out, checkpoint = fresh_dir(spark, "scores"), fresh_dir(spark, "scores-ckpt")
    _drain(scoring.start_scoring(_events(spark, tables_dir), model, out, checkpoint, DRAIN_TRIGGER))
    return spark.read.schema(scoring.SCORE_SCHEMA).parquet(out)
