"""Per-listing state over the change feed stream: change events and the current listings table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rentflow.operators.change_feed import DELETE, STATE_COLUMNS, UPSERT, last_events, monitor_changes, price_drops
from rentflow.operators.sequences import HOT_ROWS, RANGE_ROWS
from rentflow.sinks.batch_log import BATCH_COLUMN, COMPACT_EVERY, compact_log, read_log, write_batch
from rentflow.streaming import with_trigger

_CHANGE_SCHEMA = "listing_id BIGINT, seq BIGINT, t_us BIGINT, change STRING, old_price DOUBLE, new_price DOUBLE"
_STATE_SCHEMA = "present BOOLEAN, price DOUBLE, price_null BOOLEAN, t_us BIGINT, seq BIGINT"


def _same_price(a: float | None, b: float | None) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return a == b or (a != a and b != b)  # NaN equals NaN, as in Spark


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Applies one listing's events of a micro-batch in arrival order and emits its changes.

    The state is one small record per listing (deleted listings included), so a late event can
    never revive a listing, and an event no newer than the last applied one -- a replay or a late
    arrival -- changes nothing.
    """
    (listing_id,) = key
    frames = list(batches)
    events = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    order = np.argsort(events["seq"].to_numpy(), kind="stable")
    seqs = events["seq"].to_numpy()[order]
    times = events["t_us"].to_numpy()[order]
    ops = events["op"].to_numpy()[order]
    prices = events["price"].to_numpy(dtype="float64", na_value=np.nan)[order]
    nulls = events["price_null"].to_numpy()[order]
    if state.exists:
        present, price, price_null, t_us, seq = state.get
        price = None if price_null else price
    else:
        present, price, t_us, seq = False, None, None, None
    out_seq, out_t, out_change, out_old, out_new = [], [], [], [], []
    for i in range(len(seqs)):
        stamp = (int(times[i]), int(seqs[i]))
        if t_us is not None and stamp <= (t_us, seq):
            continue
        t_us, seq = stamp
        before = price if present else None
        if ops[i] == UPSERT:
            new_price = None if nulls[i] else float(prices[i])
            if not present:
                change = "new"
            elif not _same_price(price, new_price):
                change = "modified"
            else:
                change = None
            present, price = True, new_price
        elif ops[i] == DELETE:
            change = "deleted" if present else None
            present = False
        else:
            change = None
        if change:
            out_seq.append(seq)
            out_t.append(t_us)
            out_change.append(change)
            out_old.append(before)
            out_new.append(price if present else None)
    state.update((present, price, price is None, t_us, seq))
    yield pd.DataFrame(
        {
            "listing_id": [listing_id] * len(out_seq),
            "seq": out_seq,
            "t_us": out_t,
            "change": out_change,
            "old_price": pd.array(out_old, dtype="Float64"),
            "new_price": pd.array(out_new, dtype="Float64"),
        }
    )


def change_stream(events: DataFrame, with_prices: bool = False) -> DataFrame:
    """Streaming ``listing_id, seq, event_time, change`` from a stream of change events.

    ``with_prices`` adds ``old_price`` (the listing's price before the change, null for ``new``) and
    ``new_price`` (its price after, null for ``deleted``).
    """
    time = F.unix_micros("event_time").alias("t_us")
    missing = F.isnull("price").alias("price_null")  # pandas shows a missing price as NaN
    ev = events.select("listing_id", "seq", time, "op", "price", missing)
    changes = ev.groupBy("listing_id").applyInPandasWithState(
        _advance, _CHANGE_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    prices = ["old_price", "new_price"] if with_prices else []
    return changes.select("listing_id", "seq", F.timestamp_micros("t_us").alias("event_time"), "change", *prices)


def start_change_monitor(
    events: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Starts the change monitor, appending changes to a parquet folder (exactly once per change)."""
    writer = change_stream(events).writeStream.format("parquet").option("path", output_dir)
    writer = writer.option("checkpointLocation", checkpoint_dir).outputMode("append")
    return with_trigger(writer, trigger).start()


def start_price_drop_alerts(
    events: DataFrame, output_dir: str, checkpoint_dir: str, min_drop: float = 0.10, trigger: dict | None = None
) -> StreamingQuery:
    """Starts real-time price-cut alerts: the change monitor's ``modified`` changes that cut a positive
    price by more than ``min_drop`` of it, as ``listing_id, seq, event_time, old_price, new_price,
    drop_share``, appended to a parquet folder (exactly once per alert)."""
    alerts = price_drops(change_stream(events, with_prices=True).where(F.col("change") == "modified"), min_drop)
    writer = alerts.drop("change").writeStream.format("parquet").option("path", output_dir)
    writer = writer.option("checkpointLocation", checkpoint_dir).outputMode("append")
    return with_trigger(writer, trigger).start()


# ---- the same monitor for backlogs --------------------------------------------------------------------


def start_backlog_monitor(
    events: DataFrame, output_dir: str, state_dir: str, checkpoint_dir: str, trigger: dict | None = None,
    emit: Callable[[DataFrame], DataFrame] = lambda changes: changes, hot_rows: int = HOT_ROWS, range_rows: int = RANGE_ROWS,
) -> StreamingQuery:
    """Starts the change monitor for large micro-batches, such as a whole backlog: ``read_log`` of ``output_dir`` has its changes.

    Each listing's newest event of all earlier batches is its state.  It is put before the new events, and both run
    through the batch monitor, which scans very active listings in ranges; so no listing's events meet in one Python call,
    as they do in ``start_change_monitor``.  ``emit`` turns the changes (with ``old_price`` and ``new_price``) into what is
    written.  A replayed batch starts from the same state and replaces its own output.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, columns = batch.sparkSession, ["listing_id", "event_time", "seq", "op", "price"]
        batch = batch.select(*columns)
        seen = batch
        if batch_id:
            # Compacted before this batch adds to the state, so that a replay finds the state without it.
            merged = lambda rows: last_events(rows, ["price"]).withColumn(BATCH_COLUMN, F.lit(batch_id - 1).cast("long"))
            compact_log(spark, state_dir, batch_id - 1, merged)
            earlier = read_log(spark, state_dir).where(F.col(BATCH_COLUMN) < batch_id).join(batch.select("listing_id").distinct(), "listing_id", "left_semi")
            earlier = last_events(earlier, ["price"]).select(*columns)
            seen = earlier.unionByName(batch)
        changes = monitor_changes(seen, hot_rows, range_rows, with_prices=True)
        if batch_id:
            changes = changes.join(earlier.select("listing_id", "seq"), ["listing_id", "seq"], "left_anti")
        write_batch(emit(changes), output_dir, batch_id)
        write_batch(last_events(batch, ["price"]), state_dir, batch_id)

    writer = events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()


# ---- current listings, merged batch by batch ---------------------------------------------------------


def _newest_in_batch(batch: DataFrame) -> DataFrame:
    last = F.max(F.struct("event_time", "seq", "op", *STATE_COLUMNS)).alias("r")
    newest = batch.groupBy("listing_id").agg(last)
    return newest.select("listing_id", *[F.col(f"r.{c}").alias(c) for c in ("event_time", "seq", "op", *STATE_COLUMNS)])


def start_current_listings(
    events: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Merges each micro-batch of change events into the current listings table at ``table_dir``.

    Each batch adds, per listing it touches, the listing's newest event of that batch (deletes
    included, as tombstones).  Readers keep per listing the newest row by ``(event_time, seq)``, so a
    late event loses to the stored state, a newer upsert replaces the row and a newer delete removes
    it.  A replayed batch rewrites its own folder and changes nothing.  After each ``compact_every``
    batches the newest rows of all batches are merged into a new base table.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(_newest_in_batch(batch), table_dir, batch_id)
        merged = lambda rows: _newest_in_batch(rows).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        compact_log(batch.sparkSession, table_dir, batch_id, merged, compact_every)

    writer = events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()


def read_current_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current listings table: listings whose newest stored event is an upsert."""
    rows = read_log(spark, table_dir)
    last = F.max(F.struct("event_time", "seq", "op", *STATE_COLUMNS)).alias("r")
    newest = rows.groupBy("listing_id").agg(last)
    cols = [F.col(f"r.{c}").alias(c) for c in STATE_COLUMNS]
    return newest.where(F.col("r.op") == UPSERT).select(
        "listing_id", *cols, F.col("r.event_time").alias("last_event_time"), F.col("r.seq").alias("last_seq")
    )
