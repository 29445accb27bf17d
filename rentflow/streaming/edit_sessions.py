"""Sessions of edits over the change feed stream, right however late an event arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentflow.operators.edit_sessions import GAP_HOURS, event_pieces, join_pieces, sessions
from rentflow.operators.sequences import HOT_ROWS, RANGE_ROWS
from rentflow.sinks.batch_log import BATCH_COLUMN, COMPACT_EVERY, compact_log, read_log, write_batch
from rentflow.streaming import with_trigger
from rentflow.streaming.aggregates import EVENT_DELAY
from rentflow.streaming.landing import dedupe_replays


def start_edit_sessions(
    events: DataFrame, log_dir: str, checkpoint_dir: str, gap_hours: float = GAP_HOURS, delay: str | None = EVENT_DELAY,
    trigger: dict | None = None, compact_every: int = COMPACT_EVERY, hot_rows: int = HOT_ROWS, range_rows: int = RANGE_ROWS,
) -> StreamingQuery:
    """Groups the edits of each listing into sessions; read them with ``read_edit_sessions``.

    A batch stores what it knows of each session, and readers join these pieces; so a late event extends its session or joins
    two, no session is there twice, and a replayed batch replaces its own pieces.  The watermark lies ``delay`` behind the
    newest arrival, not the newest event time: an event that happened long ago still counts, while a row that arrived
    before the watermark is a replay.  For a feed that is not in order of arrival, ``delay=None`` remembers every event instead.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice, and the replay removal behind it should run once
        try:
            write_batch(join_pieces(event_pieces(batch), gap_hours, hot_rows, range_rows), log_dir, batch_id)
        finally:
            batch.unpersist()
        merged = lambda rows: join_pieces(rows, gap_hours, hot_rows, range_rows).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        compact_log(batch.sparkSession, log_dir, batch_id, merged, compact_every)

    edits = events.select("seq", "listing_id", "op", "event_time", "ingest_time", "price")
    writer = dedupe_replays(edits, delay).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()


def read_edit_sessions(spark: SparkSession, log_dir: str, gap_hours: float = GAP_HOURS) -> DataFrame:
    """One row per session: ``listing_id, session_start, session_end, n_events, first_price, last_price``."""
    return sessions(join_pieces(read_log(spark, log_dir), gap_hours))
