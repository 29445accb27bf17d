"""Stateful streaming aggregates: event-time windows, running city means and the serving view.

Results are emitted in update mode into a batch log (``rentflow.sinks.batch_log``): every micro-batch
stores the rows it changed, and readers take the latest row per key.  So a window that is still open
when a stream is drained is reported too, and late events within the watermark update their window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentflow.functions import city_key, jvm_double_text
from rentflow.operators import export_lines as ex
from rentflow.operators.message_log import message_values
from rentflow.sinks.batch_log import BATCH_COLUMN, batch_writer, read_latest, read_log, write_batch
from rentflow.sinks.keyed_store import put_rows, write_puts
from rentflow.streaming import with_trigger

# Batch number under which the serving view stores the batch layer's totals.
HISTORY_BATCH = -1
# Watermark delay on event time; events arrive up to four days late, so a week keeps every one.
EVENT_DELAY = "7 days"
# Columns that identify a row in the logs of city prices, change counts and message counts.
WINDOW_KEYS = ["city", "window_start"]
CHANGE_KEYS = ["window_start", "change"]
MESSAGE_KEYS = ["topic", "window_start", "key"]


def _start_update(
    agg: DataFrame, keys: Sequence[str], log_dir: str, checkpoint_dir: str, trigger: dict | None
) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(batch_writer(log_dir, keys))
    return with_trigger(writer.option("checkpointLocation", checkpoint_dir), trigger).start()


def priced_city_upserts(events: DataFrame, delay: str = EVENT_DELAY) -> DataFrame:
    """Distinct upserts with a price and a city key, watermarked on ``event_time``."""
    ev = events.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["seq"])
    ev = ev.where((F.col("op") == "upsert") & F.col("price").isNotNull())
    return ev.withColumn("city", city_key(F.col("city"))).where(F.col("city").isNotNull())


def windowed_city_prices(events: DataFrame, duration: str, slide: str | None = None, delay: str = EVENT_DELAY) -> DataFrame:
    """Streaming mean upsert price per city key and event-time window."""
    ups = priced_city_upserts(events, delay)
    window = F.window("event_time", duration, slide) if slide else F.window("event_time", duration)
    agg = ups.groupBy("city", window.alias("w")).agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("n_prices"))
    return agg.select("city", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_price", "n_prices")


def start_windowed_city_prices(
    events: DataFrame, log_dir: str, checkpoint_dir: str, duration: str = "1 day", slide: str | None = None,
    delay: str = EVENT_DELAY, trigger: dict | None = None,
) -> StreamingQuery:
    """Starts a windowed city-price aggregation writing its updates to ``log_dir``."""
    prices = windowed_city_prices(events, duration, slide, delay)
    return _start_update(prices, WINDOW_KEYS, log_dir, checkpoint_dir, trigger)


def read_windowed_city_prices(spark: SparkSession, log_dir: str) -> DataFrame:
    """Latest value of every (city, window)."""
    return read_latest(spark, log_dir, WINDOW_KEYS)


def change_counts(changes: DataFrame, duration: str = "1 hour", delay: str = EVENT_DELAY) -> DataFrame:
    """Streaming counts of change kinds per event-time window of a change stream."""
    w = F.window("event_time", duration)
    agg = changes.withWatermark("event_time", delay).groupBy(w.alias("w"), "change").agg(F.count(F.lit(1)).alias("n_changes"))
    return agg.select(F.col("w.start").alias("window_start"), "change", "n_changes")


def start_change_counts(
    changes: DataFrame, log_dir: str, checkpoint_dir: str, duration: str = "1 hour", delay: str = EVENT_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Starts counting changes per window into ``log_dir``."""
    return _start_update(change_counts(changes, duration, delay), CHANGE_KEYS, log_dir, checkpoint_dir, trigger)


def message_key_counts(messages: DataFrame, duration: str = "1 hour", delay: str = EVENT_DELAY) -> DataFrame:
    """Streaming messages per topic, publication-time window and key (null key included)."""
    w = F.window("published_at", duration)
    agg = messages.withWatermark("published_at", delay).groupBy("topic", w.alias("w"), "key").agg(
        F.count(F.lit(1)).alias("n")
    )
    return agg.select("topic", F.col("w.start").alias("window_start"), "key", "n")


def start_message_throughput(
    messages: DataFrame, log_dir: str, checkpoint_dir: str, duration: str = "1 hour", delay: str = EVENT_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Starts the per-topic throughput monitor; counts are kept per key so distinct keys stay exact."""
    return _start_update(message_key_counts(messages, duration, delay), MESSAGE_KEYS, log_dir, checkpoint_dir, trigger)


def read_message_throughput(spark: SparkSession, log_dir: str) -> DataFrame:
    """Messages and distinct non-null keys per topic and window."""
    per_key = read_latest(spark, log_dir, MESSAGE_KEYS)
    return per_key.groupBy("topic", "window_start").agg(
        F.sum("n").cast("long").alias("n_messages"), F.count("key").alias("n_keys")
    )


# ---- speed and serving layers over the message topic ---------------------------------------------------


def parsed_prices(messages: DataFrame) -> DataFrame:
    """``city, price`` of the good narrow lines among message values."""
    return ex.parse_listings(message_values(messages), ex.NARROW, "drop").select("city", "price")


def city_totals(prices: DataFrame) -> DataFrame:
    """Per exact city text: ``total`` price and ``n_prices`` (sums and counts, never means)."""
    return prices.groupBy("city").agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n_prices"))


def start_city_means(
    messages: DataFrame, topic: str, log_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Speed layer: running price totals per city over one topic, changed cities emitted each batch."""
    totals = city_totals(parsed_prices(messages.where(F.col("topic") == topic)))
    return _start_update(totals, ["city"], log_dir, checkpoint_dir, trigger)


def read_city_means(spark: SparkSession, log_dir: str) -> DataFrame:
    """Latest running mean per city from the speed layer's log."""
    latest = read_latest(spark, log_dir, ["city"])
    return latest.select("city", (F.col("total") / F.col("n_prices")).alias("avg_price"), "n_prices")


def start_serving_view(
    history: DataFrame, messages: DataFrame, topic: str, view_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Serving view: batch totals of ``history`` next to running stream totals per city.

    The batch totals are stored as batch -1, replacing those of an earlier start; every micro-batch stores the
    stream's own totals of the cities it changed.  They are added only on reading, so the view equals the
    mean over the union of both inputs, also after the history was built anew.
    """
    write_batch(city_totals(history), view_dir, HISTORY_BATCH)
    return start_city_means(messages, topic, view_dir, checkpoint_dir, trigger)


def read_serving_view(spark: SparkSession, view_dir: str) -> DataFrame:
    """Mean price per city over history and stream."""
    parts = read_log(spark, view_dir).groupBy("city", F.col(BATCH_COLUMN) == HISTORY_BATCH)
    latest = parts.agg(F.max(F.struct(BATCH_COLUMN, "total", "n_prices")).alias("r"))
    totals = latest.groupBy("city").agg(F.sum("r.total").alias("total"), F.sum("r.n_prices").alias("n_prices"))
    return totals.select("city", (F.col("total") / F.col("n_prices")).alias("avg_price"), "n_prices")


# ---- city means into the keyed store -------------------------------------------------------------------


def start_means_to_keyed_store(
    means: DataFrame, store: str, table: str, base_version: int, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upserts a stream of ``(seq, city, avg_price)`` into cell ``cf:avg_price`` of ``table``.

    Per city and micro-batch the row with the highest ``seq`` is written, at version
    ``base_version + seq``, so later arrivals win across batches and a replayed batch rewrites
    the same puts.  Rows without a mean write nothing; NaN is stored as ``NaN``.  A failing write
    fails the batch, which is retried from the checkpoint.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = batch.where(F.col("avg_price").isNotNull()).groupBy("city").agg(
            F.max(F.struct("seq", "avg_price")).alias("r")
        )
        puts = put_rows(
            newest, table, F.col("city"), {"avg_price": jvm_double_text(F.col("r.avg_price"))},
            F.lit(base_version) + F.col("r.seq"),
        )
        write_puts(puts, store, f"{table}-stream-{batch_id:012d}")

    writer = means.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()

