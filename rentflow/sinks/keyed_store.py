"""Upserts into the keyed store: every write appends a folder of puts with one version.

A put replaces only the cells it writes; other cells and stale keys remain, because readers resolve each
cell to its newest value (see ``rentflow.sources.keyed_store``).  Rewriting the same version folder is
idempotent, so a retried or replayed write changes nothing.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.sources.keyed_store import CELLS


def put_rows(df: DataFrame, table: str, row_key: Column, cells: dict[str, Column], version: Column) -> DataFrame:
    """``df`` as puts ``(table_name, row_key, version, cf)``; cells not given are not written (null)."""
    cf = F.struct(*[(cells[c] if c in cells else F.lit(None)).cast("string").alias(c) for c in CELLS])
    return df.select(
        F.lit(table).alias("table_name"), row_key.cast("string").alias("row_key"), version.cast("long").alias("version"), cf.alias("cf")
    )


def write_puts(puts: DataFrame, store: str, name: str) -> str:
    """Writes ``puts`` as the folder ``name`` of ``store`` (replacing that folder only); returns its path."""
    path = os.path.join(store, name)
    puts.write.mode("overwrite").parquet(path)
    return path


def upsert_cells(
    df: DataFrame,
    store: str,
    table: str,
    key: str,
    cells: dict[str, Column],
    version: int | None = None,
) -> str:
    """Upserts one put per row of ``df`` into ``table`` with the given cells, all at ``version``.

    ``version`` defaults to the current epoch milliseconds.  Returns the folder written.
    """
    version = int(time.time() * 1000) if version is None else int(version)
    puts = put_rows(df, table, F.col(key), cells, F.lit(version))
    return write_puts(puts, store, f"{table}-v{version}")
