"""Bursts of edits to a listing as one session each.

A session is kept as a piece that can be joined with others: an event is a piece, and so is what one batch of a stream knows
of a session.  Joining pieces gives the same sessions whatever events each of them holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions.time import MICROS_PER_HOUR
from rentflow.operators.change_feed import UPSERT
from rentflow.operators.sequences import HOT_ROWS, RANGE_ROWS, scan_before, split_hot_keys

# Longest pause within a session.
GAP_HOURS = 24.0
PIECE_COLUMNS = ("listing_id", "piece", "session_start", "session_end", "n_events", "first_upsert", "last_upsert")


def event_pieces(events: DataFrame) -> DataFrame:
    """Every event as a piece; ``piece`` is its ``seq``, so events must come without replays."""
    upsert = F.when(F.col("op") == UPSERT, F.struct("event_time", "seq", "price"))
    time = F.col("event_time")
    return events.select(
        "listing_id", F.col("seq").alias("piece"), time.alias("session_start"), time.alias("session_end"),
        F.lit(1).cast("long").alias("n_events"), upsert.alias("first_upsert"), upsert.alias("last_upsert"),
    )


def join_pieces(pieces: DataFrame, gap_hours: float = GAP_HOURS, hot_rows: int = HOT_ROWS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Joins the pieces of a listing that are at most ``gap_hours`` apart.

    Pieces may overlap: each is compared with the latest end of all before it.  Very active listings are scanned in ranges.
    """
    key, order = ["listing_id"], ["session_start", "piece"]
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    rows, split = split_hot_keys(pieces.select(*PIECE_COLUMNS), key, start, hot_rows, range_rows)
    rows = scan_before(rows, key, order, end, "max", "reached", split=split)
    begins = F.col("reached").isNull() | (start - F.col("reached") > int(gap_hours * MICROS_PER_HOUR))
    rows = rows.withColumn("begins", begins.cast("long"))
    rows = scan_before(rows, key, order, F.col("begins"), "sum", "begun", split=split)
    joined = rows.groupBy("listing_id", (F.col("begun") + F.col("begins")).alias("session")).agg(
        F.min("piece").alias("piece"), F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_events").alias("n_events"), F.min("first_upsert").alias("first_upsert"), F.max("last_upsert").alias("last_upsert"),
    )
    return joined.select(*PIECE_COLUMNS)


def sessions(pieces: DataFrame) -> DataFrame:
    """Joined pieces as a report, with the prices of each session's first and last upsert."""
    return pieces.select(
        "listing_id", "session_start", "session_end", "n_events",
        F.col("first_upsert.price").alias("first_price"), F.col("last_upsert.price").alias("last_price"),
    )
