"""Readers: parquet tables, raw text lines, topic logs (batch and stream) and the keyed store."""

from rentflow.sources.tables import (
    FEED_MESSAGES_SCHEMA,
    LISTING_EVENTS_SCHEMA,
    MEAN_FEED_SCHEMA,
    read_table,
    stream_table,
    table_path,
)
from rentflow.sources.text import read_csv_inferred, read_lines, read_numbered_lines

__all__ = [
    "FEED_MESSAGES_SCHEMA",
    "LISTING_EVENTS_SCHEMA",
    "MEAN_FEED_SCHEMA",
    "read_csv_inferred",
    "read_lines",
    "read_numbered_lines",
    "read_table",
    "stream_table",
    "table_path",
]
