"""The newest price message of each listing over several topics, kept as a table that every micro-batch is merged into."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentflow.operators import export_lines as ex
from rentflow.functions import to_number
from rentflow.sinks.batch_log import BATCH_COLUMN, COMPACT_EVERY, compact_log, read_log, write_batch
from rentflow.streaming import with_trigger
from rentflow.streaming.monitor import subscribe

TOPICS = ("housing", "housing_rt")
# A message's place in time, and then in its topic: the greater one wins, whichever arrives first.
POSITION = ("published_at", "topic", "partition", "offset")
NO_ID = "no_id"


def classified_messages(messages: DataFrame) -> DataFrame:
    """Messages with their ``fields`` and ``kind``: that of a narrow line, or ``no_id`` for a good line with an empty id."""
    rows = ex.classify(messages.select(*POSITION, "value"), ex.NARROW)
    return rows.withColumn("kind", F.when((F.col("kind") == ex.GOOD) & (F.get("fields", 0) == ""), NO_ID).otherwise(F.col("kind")))


def newest_prices(rows: DataFrame) -> DataFrame:
    """Per ``id`` the row of the greatest position."""
    newest = rows.groupBy("id").agg(F.max(F.struct(*POSITION, "price", "city")).alias("m"))
    return newest.select("id", *[F.col(f"m.{c}").alias(c) for c in ("price", "city", *POSITION)])


def start_latest_prices(
    messages: DataFrame, topics: Sequence[str], table_dir: str, quarantine_dir: str, checkpoint_dir: str,
    trigger: dict | None = None, compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Merges the price messages of ``topics`` into the table at ``table_dir``; read it with ``read_latest_prices``.

    A batch adds its newest message of each listing, and readers take the newest of all batches, so neither the cut into
    batches nor the order of arrival matters.  Messages that are no price line go to ``quarantine_dir`` with their ``reason``;
    header lines are skipped.  A replayed batch replaces its own files in both places.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = classified_messages(batch)
        good = rows.where(F.col("kind") == ex.GOOD)
        prices = good.select(F.get("fields", 0).alias("id"), to_number(F.get("fields", 1)).alias("price"), F.get("fields", 2).alias("city"), *POSITION)
        write_batch(newest_prices(prices), table_dir, batch_id)
        bad = rows.where(~F.col("kind").isin(ex.GOOD, ex.HEADER))
        write_batch(bad.select(*POSITION, "value", F.col("kind").alias("reason")), quarantine_dir, batch_id)
        merged = lambda stored: newest_prices(stored).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        compact_log(batch.sparkSession, table_dir, batch_id, merged, compact_every)

    writer = subscribe(messages, topics).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()


def read_latest_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table: ``id, price, city, published_at, topic, partition, offset``, one row per listing."""
    return newest_prices(read_log(spark, table_dir))
