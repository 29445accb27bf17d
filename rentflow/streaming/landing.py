"""Landing the raw change feed: each event once, partitioned by UTC event date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentflow.functions import utc_date
from rentflow.streaming import with_trigger

# Files per date and micro-batch, at most.
DATE_SLICES = 4


def dedupe_replays(events: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drops replayed events (same ``seq``) from a stream.

    By default every ``seq`` seen is remembered in the state store (one small key per event, spread
    over the state partitions; use the RocksDB state store at scale), so replays are dropped however
    late they come and in whatever order the feed arrives.  When the feed guarantees that nothing
    arrives more than ``horizon`` behind the newest arrival, passing it bounds the state with a
    watermark on ``ingest_time``; anything older than the watermark is then dropped as late.
    """
    if horizon is None:
        return events.dropDuplicates(["seq"])
    return events.withWatermark("ingest_time", horizon).dropDuplicatesWithinWatermark(["seq"])


def landed(events: DataFrame, horizon: str | None = None) -> DataFrame:
    """Distinct events with ``event_date``, the UTC date of ``event_time``."""
    return dedupe_replays(events, horizon).withColumn("event_date", utc_date(F.col("event_time")))


def start_landing(
    events: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    horizon: str | None = None,
    slices: int = DATE_SLICES,
) -> StreamingQuery:
    """Appends distinct events to a parquet table partitioned by ``event_date`` (exactly once).

    Each micro-batch is dealt out by date and by ``seq`` modulo ``slices`` before writing: a backfill
    writes at most ``slices`` files per date, and a live batch whose events nearly all share today's date
    is still written by several tasks.  Dealing by hash needs no sample of the batch, so the state
    behind the replay removal runs once.
    """
    rows = landed(events, horizon).repartition("event_date", F.pmod(F.col("seq"), F.lit(slices)))
    writer = rows.writeStream.format("parquet").partitionBy("event_date")
    writer = writer.option("path", table_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    return with_trigger(writer, trigger).start()
