"""Operators over topic logs ``(topic, partition, offset, key, value)`` and files to be published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions import first_field, to_number
from rentflow.operators import export_lines as ex
from rentflow.operators.change_feed import UPSERT
from rentflow.operators.sequences import HOT_ROWS, RANGE, RANGE_ROWS, next_row, scan_before, split_hot_keys


def key_lines(lines: DataFrame) -> DataFrame:
    """Adds ``key``: the text before the first comma of ``value`` (the whole line when it has none)."""
    return lines.withColumn("key", first_field(F.col("value")))


def line_offsets(lines: DataFrame) -> DataFrame:
    """Adds ``offset``: the 0-based position of each line in (file_name, line_no) order.

    ``(file_name, line_no)`` must be unique.  Lines are counted per file (a small table, one row per
    file) and each file's lines start after all lines of earlier files.  Inside a file whose line
    numbers are consecutive the position follows from ``line_no`` directly; only files with holes in
    their numbering are counted in order (in line ranges when such a file is very large).  The file
    table comes out of a shuffle, so adaptive execution measures it and broadcasts it to the join; the
    check for very large files counts the raw lines, so neither computes the file table twice.
    """
    stats = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first"), F.max("line_no").alias("_last")
    )
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    stats = stats.withColumn("_dense", F.col("_last") - F.col("_first") + 1 == F.col("_n"))
    joined = lines.join(stats.select("file_name", "_base", "_first", "_dense"), "file_name")
    dense = joined.where(F.col("_dense")).withColumn("offset", F.col("_base") + F.col("line_no") - F.col("_first"))
    sparse, split = split_hot_keys(
        joined.where(~F.col("_dense")), ["file_name"], F.col("line_no"), stats_from=lines.select("file_name", "line_no")
    )
    sparse = scan_before(sparse, ["file_name"], ["line_no"], F.lit(1), "sum", "_before", split=split)
    sparse = sparse.withColumn("offset", F.col("_base") + F.col("_before")).drop(RANGE, "_before")
    return dense.unionByName(sparse).drop("_base", "_first", "_dense")


def offset_gaps(messages: DataFrame, hot_rows: int = HOT_ROWS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Maximal runs of missing offsets between the first and last offset of each topic partition.

    Each offset is paired with the next present offset of its partition; a partition with very many
    messages is scanned in offset ranges (``rentflow.operators.sequences``).  A redelivered copy pairs
    with itself and adds no gap.
    """
    part = ["topic", "partition"]
    offs, split = split_hot_keys(messages.select(*part, "offset"), part, F.col("offset"), hot_rows, range_rows)
    offs = next_row(offs, part, ["offset"], ["offset"], "_after", split)
    nxt = F.col("_after.offset")
    gaps = offs.where(nxt > F.col("offset") + 1)
    return gaps.select(
        *part,
        (F.col("offset") + 1).alias("gap_start"),
        (nxt - 1).alias("gap_end"),
        (nxt - F.col("offset") - 1).alias("n_missing"),
    )


def key_mismatches(messages: DataFrame) -> DataFrame:
    """Messages whose key is null or is not the first field of the value (exact comparison)."""
    expected = first_field(F.col("value"))
    bad = F.col("key").isNull() | (F.col("key") != expected)
    return messages.where(bad).select("topic", "partition", "offset", "key", expected.alias("expected_key"))


def message_values(messages: DataFrame) -> DataFrame:
    """The payload of each message as text, key dropped."""
    return messages.select(F.col("value").cast("string").alias("value"))


def audit_prices(messages: DataFrame, events: DataFrame, hot_rows: int = HOT_ROWS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Each price message against what its listing asked when it was published.

    Used are good narrow lines whose id is a listing number.  ``status`` is ``listed``, ``removed`` or ``unknown`` (no event
    so far) by the listing's last event at or before publication.  ``feed_price`` and ``gap`` are null unless it is listed with a price.
    Messages and events are scanned together in order of time, so no message meets all events of its listing.
    """
    position = ["topic", "partition", "offset", "published_at"]
    lines = ex.classify(messages.select(*position, "value"), ex.NARROW)
    listing = F.get("fields", 0)
    lines = lines.where((F.col("kind") == ex.GOOD) & listing.rlike(r"\A[0-9]{1,18}\z"))
    asked = lines.select(listing.cast("long").alias("listing_id"), F.col("published_at").alias("at"), F.struct(*position, to_number(F.get("fields", 1)).alias("message_price")).alias("message"))
    feed = events.select("listing_id", F.col("event_time").alias("at"), "seq", F.struct("op", "price").alias("event"))
    rows = asked.unionByName(feed, allowMissingColumns=True).withColumn("is_message", F.col("message").isNotNull())
    rows, split = split_hot_keys(rows, ["listing_id"], F.unix_micros("at"), hot_rows, range_rows)
    rows = scan_before(rows, ["listing_id"], ["at", "is_message", "seq"], F.col("event"), "last", "then", split=split).where("is_message")
    status = F.when(F.col("then").isNull(), "unknown").when(F.col("then.op") == UPSERT, "listed").otherwise("removed")
    rows = rows.select("listing_id", "message.*", status.alias("status"), F.when(status == "listed", F.col("then.price")).alias("feed_price"))
    return rows.select(
        "topic", "partition", "offset", "listing_id", "published_at", "message_price", "status", "feed_price",
        (F.col("message_price") - F.col("feed_price")).alias("gap"),
    )
