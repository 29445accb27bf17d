"""Parquet tables of a data folder, read in batch or as a file stream with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the tables that are also consumed as streams.
LISTING_EVENTS_SCHEMA = (
    "seq BIGINT, listing_id BIGINT, op STRING, event_time TIMESTAMP, ingest_time TIMESTAMP, "
    "city STRING, state STRING, price DOUBLE, sqfeet BIGINT, beds INT, baths DOUBLE, "
    "housing_type STRING, laundry STRING, parking STRING, amenities ARRAY<STRING>, "
    "lat DOUBLE, lon DOUBLE, description STRING"
)
FEED_MESSAGES_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, published_at TIMESTAMP"
)
MEAN_FEED_SCHEMA = "seq BIGINT, batch_time TIMESTAMP, city STRING, avg_price DOUBLE"

_STREAM_SCHEMAS = {
    "listing_events": LISTING_EVENTS_SCHEMA,
    "feed_messages": FEED_MESSAGES_SCHEMA,
    "mean_feed": MEAN_FEED_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name``: a ``name.parquet`` file or folder inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of a table; projections and filters applied later reach the parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """File stream over the parquet files of table ``name``, on any file system that Spark reads.

    A table may be one file (``name.parquet``) or a folder of files; the stream picks up files as they
    appear there.  The schema is declared, never inferred.  A table without files is an error, so
    that a mistyped path is not taken for an empty stream.  Without ``max_files_per_trigger``, a batch
    holds all files that are there.
    """
    schema = schema or _STREAM_SCHEMAS[name]
    path = table_path(tables_dir, name)
    if not spark.read.schema(schema).parquet(path).inputFiles():
        raise FileNotFoundError(f"table {name} has no files in {path}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that matches only this path: the stream source takes a plain path for a folder.
    return reader.parquet(f"{path.removesuffix('t')}[t]")
