"""A live board of the market: per city the homes on offer now and their mean asking rent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentflow.functions import city_key
from rentflow.operators.change_feed import UPSERT, last_events
from rentflow.sinks.batch_log import BATCH_COLUMN, COMPACT_EVERY, compact_log, read_log, write_batch
from rentflow.streaming import with_trigger

_STATE = ("event_time", "seq", "op", "city", "price")


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city", "price").agg(F.sum("n").alias("n")).where(F.col("n") != 0)


def start_market_board(
    events: DataFrame, board_dir: str, state_dir: str, checkpoint_dir: str, trigger: dict | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keeps the board at ``board_dir`` up to date with each micro-batch of change events; read it with ``read_market_board``.

    Each listing's newest event is its state, deletes included, so a late event cannot revive it.  A batch looks up the states of
    its listings only, and adds to the board what changed: one home less at the old city and price, one more at the new.
    Homes are counted per price, so the means do not gather rounding errors.  A replayed batch finds the same states and
    replaces its own changes.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = last_events(batch, ["city", "price"]).select("listing_id", *_STATE)
        seen = newest.withColumn("stored", F.lit(False))
        if batch_id:
            # Compacted before this batch adds to the states, so that a replay finds them without it.
            merged = lambda rows: last_events(rows, ["city", "price"]).withColumn(BATCH_COLUMN, F.lit(batch_id - 1).cast("long"))
            compact_log(spark, state_dir, batch_id - 1, merged, compact_every)
            states = read_log(spark, state_dir).where(F.col(BATCH_COLUMN) < batch_id)
            states = states.join(newest.select("listing_id"), "listing_id", "left_semi")
            seen = seen.unionByName(states.select("listing_id", *_STATE, F.lit(True).alias("stored")))
        state = F.struct(*_STATE)
        both = seen.groupBy("listing_id").agg(F.max(state).alias("now"), F.max(F.when(F.col("stored"), state)).alias("before"))
        steps = [F.struct(F.col(f"{side}.op").alias("op"), city_key(F.col(f"{side}.city")).alias("city"), F.col(f"{side}.price").alias("price"), F.lit(n).alias("n")) for side, n in (("now", 1), ("before", -1))]
        changes = both.select(F.inline(F.array(*steps))).where((F.col("op") == UPSERT) & F.col("city").isNotNull())
        write_batch(_summed(changes), board_dir, batch_id)
        write_batch(newest, state_dir, batch_id)
        compact_log(spark, board_dir, batch_id, lambda rows: _summed(rows).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")), compact_every)

    writer = events.select("listing_id", *_STATE).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()


def read_market_board(spark: SparkSession, board_dir: str) -> DataFrame:
    """Cities with a home on offer: ``city, n_active, n_priced, avg_price``, the mean over finite prices."""
    homes, price = _summed(read_log(spark, board_dir)), F.col("price")
    priced = F.when(~F.isnan(price) & (F.abs(price) != float("inf")), F.col("n"))
    n_priced = F.coalesce(F.sum(priced), F.lit(0))
    return homes.groupBy("city").agg(
        F.sum("n").alias("n_active"), n_priced.alias("n_priced"), F.when(n_priced > 0, F.sum(price * priced) / n_priced).alias("avg_price")
    )
