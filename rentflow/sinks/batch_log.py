"""Result tables kept as a log of micro-batch outputs, resolved to the latest row per key on read.

Streaming aggregations in update mode emit only the keys that changed.  Each micro-batch's rows go to
their own folder (overwritten if the batch is replayed, so a replay changes nothing), and readers take,
per key, the row of the highest batch.  This is an upsert without a table format that supports
``MERGE``; where one is available, ``foreachBatch`` can merge instead.

Now and then the newest rows of all batches are written as a base.  Readers start from the newest
complete base and skip the batches in it, so a read costs about as much as the table is large, however
long the stream has run.  Those batches are left in place for readers that have already begun.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
# Micro-batches from one base to the next.
COMPACT_EVERY = 100


def _folder(path: str, kind: str, batch_id: int) -> str:
    return os.path.join(path, f"{kind}-{batch_id:012d}")


def batch_path(path: str, batch_id: int) -> str:
    """Folder of one batch's rows."""
    return _folder(path, "batch", batch_id)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Stores one micro-batch's rows under ``path``, replacing an earlier attempt of the same batch."""
    folder = batch_path(path, batch_id)
    df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(folder)


def _current(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """The last batch in the newest complete base (-1 without one), and the folders that hold the table."""
    files = spark.read.schema(f"{BATCH_COLUMN} BIGINT").option("recursiveFileLookup", "true").parquet(path).inputFiles()
    folders = {f.split("/")[-2] for f in files}

    def numbers(kind: str) -> list[int]:
        return sorted(int(f.removeprefix(f"{kind}-")) for f in folders if f.startswith(f"{kind}-"))

    base = max(numbers("complete"), default=-1)
    batches = [batch_path(path, n) for n in numbers("batch") if n < 0 or n > base]
    return base, batches + ([_folder(path, "base", base)] if base >= 0 else [])


def compact_log(
    spark: SparkSession, path: str, batch_id: int, newest: Callable[[DataFrame], DataFrame], every: int = COMPACT_EVERY
) -> None:
    """Writes a new base after each ``every`` batches, ``batch_id`` being the last one written.

    ``newest`` picks the rows to keep and returns all their columns.  Batches with negative numbers stay
    outside.  Readers use the base once its marker, a single file, is there.
    """
    if (batch_id + 1) % every or _current(spark, path)[0] >= batch_id:  # not due, or done before a replay
        return
    rows = newest(read_log(spark, path).where(F.col(BATCH_COLUMN) >= 0))
    rows.write.mode("overwrite").parquet(_folder(path, "base", batch_id))
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(_folder(path, "complete", batch_id))


def newest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest batch, with ``batch_id``."""
    values = [c for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *values)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in (*values, BATCH_COLUMN)])


def batch_writer(path: str, keys: Sequence[str], compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function that stores every micro-batch and compacts the log when due."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
        compact_log(df.sparkSession, path, batch_id, lambda rows: newest_per_key(rows, keys), compact_every)

    return write


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest base and of every later batch, with ``batch_id``."""
    return spark.read.parquet(*_current(spark, path)[1])


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch (without ``batch_id``)."""
    return newest_per_key(read_log(spark, path), keys).drop(BATCH_COLUMN)
