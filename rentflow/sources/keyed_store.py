"""Keyed store: a table of versioned cell writes (puts), read as one row per row key.

A put is ``(table_name, row_key, version, cf)`` where ``cf`` is a struct of cells and a null field means
the put did not write that cell.  Puts are only ever appended (a parquet folder per write), so readers
resolve every cell to its newest non-null value: the highest version wins, and on equal versions the
greatest text in byte order.  Resolution is one partial aggregation per row key, so a key with very
many puts is combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Cells of the column family ``cf``.
CELLS = ("name", "price", "avg_price")
PUT_SCHEMA = "table_name STRING, row_key STRING, version BIGINT, cf STRUCT<name: STRING, price: STRING, avg_price: STRING>"


def read_puts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All puts stored at ``paths`` (parquet files, or folders searched recursively for them)."""
    return spark.read.schema(PUT_SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)


def newest_cells(
    puts: DataFrame,
    cells: Sequence[str] = CELLS,
    keys: Sequence[str] = ("table_name", "row_key"),
    family: str = "cf",
) -> DataFrame:
    """One row per key with at least one written cell: each cell's newest value and its version.

    Columns: ``keys``, then for every cell ``<cell>`` and ``<cell>_version``.
    """
    newest = [
        F.max(
            F.when(
                F.col(f"{family}.{c}").isNotNull(),
                F.struct(F.col("version").alias("version"), F.col(f"{family}.{c}").alias("value")),
            )
        ).alias(c)
        for c in cells
    ]
    resolved = puts.groupBy(*keys).agg(*newest)
    cols = [F.col(k) for k in keys]
    for c in cells:
        cols += [F.col(f"{c}.value").alias(c), F.col(f"{c}.version").alias(f"{c}_version")]
    any_cell = F.lit(False)
    for c in cells:
        any_cell = any_cell | F.col(c).isNotNull()
    return resolved.select(*cols).where(any_cell)


def scan_table(puts: DataFrame, table: str, cells: Sequence[str] = CELLS) -> DataFrame:
    """Rows of one table: ``row_key`` and the newest value of every cell (null if never written)."""
    rows = newest_cells(puts.where(F.col("table_name") == table), cells)
    return rows.select("row_key", *cells)


def scan_column(puts: DataFrame, table: str, column: str) -> DataFrame:
    """``row_key, value`` of one ``family:qualifier`` column; keys without that cell are left out."""
    family, qualifier = column.split(":", 1)
    rows = newest_cells(puts.where(F.col("table_name") == table), [qualifier], keys=["row_key"], family=family)
    return rows.select("row_key", F.col(qualifier).alias("value"))
