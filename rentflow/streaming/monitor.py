"""The ingest monitor: subscribe to listing topics, preview each micro-batch, archive every message.

Each message's value is split like the export jobs split lines and archived as a fully quoted CSV
record.  One query does both: every micro-batch is written once to the text archive (a folder per batch,
replaced if the batch is replayed after a restart, so nothing is lost or doubled), next to a parquet
index that keeps each record's topic, partition and offset, and its first records are printed.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentflow.functions import quote_record, split_fields
from rentflow.streaming import with_trigger

INDEX_SCHEMA = "topic STRING, partition INT, offset BIGINT, record STRING"


def subscribe(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Messages of the given topics, as one stream."""
    return messages.where(F.col("topic").isin(list(topics)))


def archive_records(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, record`` with ``record`` the quoted CSV form of ``value``."""
    record = quote_record(split_fields(F.col("value").cast("string")))
    return messages.select("topic", "partition", "offset", record.alias("record"))


def monitor(
    messages: DataFrame,
    topics: Sequence[str],
    archive_dir: str,
    checkpoint_dir: str,
    preview_rows: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Starts the monitor over a stream of messages; returns the running query.

    The archive holds ``records/batch-N/`` text files and ``index/batch-N/`` parquet files.
    """
    records = archive_records(subscribe(messages, topics))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.select("record").write.mode("overwrite").text(os.path.join(archive_dir, "records", f"batch-{batch_id:012d}"))
            batch.write.mode("overwrite").parquet(os.path.join(archive_dir, "index", f"batch-{batch_id:012d}"))
            print(f"batch {batch_id}")
            batch.select("record").show(preview_rows, truncate=False)
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()


def start_preview(
    messages: DataFrame, topics: Sequence[str], preview_rows: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Prints the first ``preview_rows`` message values of each micro-batch to the console (no checkpoint)."""
    values = subscribe(messages, topics).select(F.col("value").cast("string").alias("value"))
    writer = values.writeStream.format("console").option("numRows", preview_rows).option("truncate", False)
    return with_trigger(writer, trigger).start()


def read_archive_index(spark, archive_dir: str) -> DataFrame:
    """Every archived record with its topic, partition and offset."""
    return spark.read.schema(INDEX_SCHEMA).option("recursiveFileLookup", "true").parquet(os.path.join(archive_dir, "index"))


def read_archive_records(spark, archive_dir: str) -> DataFrame:
    """Every archived CSV record as a text line."""
    return spark.read.option("recursiveFileLookup", "true").text(os.path.join(archive_dir, "records"))
