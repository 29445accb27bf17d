"""Jobs and reports over the keyed store, whose cell writes are the ``store_puts`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions import is_number, to_number
from rentflow.operators import export_lines as ex
from rentflow.operators.sequences import HOT_ROWS, RANGE_ROWS, scan_before, split_hot_keys
from rentflow.plans.workspace import fresh_dir
from rentflow.sinks.keyed_store import write_puts
from rentflow.sources import read_table
from rentflow.sources.keyed_store import CELLS, newest_cells, read_puts, scan_column

# Series name of the average-price bar chart.
REPORT_SERIES = "Average Price by City"


def _puts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_puts")


def keyed_store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store as a table: one row per (table, row key) with the newest value of each cell."""
    return newest_cells(_puts(spark, tables_dir)).select("table_name", "row_key", *CELLS)


def keyed_store_column_scan(
    spark: SparkSession, tables_dir: str, table: str = "products", column: str = "cf:price"
) -> DataFrame:
    """The newest value of one column for every key of ``table`` that has it."""
    return scan_column(_puts(spark, tables_dir), table, column)


def keyed_store_compaction(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rewrites the store keeping only the newest version of every cell.

    The compacted store is written to a new folder as one put per surviving cell (with that cell's own
    version), so reading it resolves exactly as the original; the old puts stay readable until the new
    folder is complete.  Returns one row per key with its cells and newest version.
    """
    cells = newest_cells(_puts(spark, tables_dir))
    target = output_dir or fresh_dir(spark, "store-compacted")
    compacted = None
    for c in CELLS:
        one = cells.where(F.col(c).isNotNull()).select(
            "table_name",
            "row_key",
            F.col(f"{c}_version").alias("version"),
            F.struct(*[(F.col(c) if x == c else F.lit(None).cast("string")).alias(x) for x in CELLS]).alias("cf"),
        )
        compacted = one if compacted is None else compacted.unionByName(one)
    write_puts(compacted, target, "puts")
    reread = newest_cells(read_puts(spark, [target]))
    return reread.select(
        "table_name", "row_key", *CELLS, F.greatest(*[F.col(f"{c}_version") for c in CELLS]).alias("version")
    )


def products_row_count(spark: SparkSession, tables_dir: str, table: str = "products") -> DataFrame:
    """Number of distinct row keys of ``table`` with at least one written cell."""
    puts = _puts(spark, tables_dir).where(F.col("table_name") == table)
    written = F.lit(False)
    for c in CELLS:
        written = written | F.col(f"cf.{c}").isNotNull()
    return puts.where(written).agg(F.count_distinct("row_key").alias("n_rows"))


def products_total_sales(spark: SparkSession, tables_dir: str, table: str = "products") -> DataFrame:
    """Sum of the newest numeric price cells, shown with two decimals, and counts of good and bad cells."""
    prices = scan_column(_puts(spark, tables_dir), table, "cf:price")
    numeric = is_number(F.col("value"))
    totals = prices.agg(
        F.sum(to_number(F.col("value"))).alias("total"),
        F.count(F.when(numeric, 1)).alias("n_values"),
        F.count(F.when(~numeric, 1)).alias("n_bad"),
    )
    total = F.when(F.col("n_values") > 0, F.col("total"))
    text = F.format_string("%.2f", F.round(total, 2))
    return totals.select(total.alias("total"), F.when(total.isNotNull(), text).alias("total_text"), "n_values", "n_bad")


def products_price_parse_failures(spark: SparkSession, tables_dir: str, table: str = "products") -> DataFrame:
    """Keys whose newest price cell is not a number, with the cell unchanged."""
    prices = scan_column(_puts(spark, tables_dir), table, "cf:price")
    return prices.where(~is_number(F.col("value")))


def price_report_series(
    spark: SparkSession, tables_dir: str, table: str = "housing", hot_rows: int = HOT_ROWS, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """The bar-chart data: stored mean per city, parsed, with its position in row-key byte order.

    A store with very many keys is numbered in ranges of keys, each by its own task.
    """
    puts = _puts(spark, tables_dir)
    series = F.lit(REPORT_SERIES).alias("series")
    means = scan_column(puts, table, "cf:avg_price").select(series, "row_key", "value")
    leading_bytes = F.conv(F.rpad(F.substring(F.hex("row_key"), 1, 14), 14, "0"), 16, 10).cast("long")
    written = puts.where(F.col("table_name") == table).select(series, "row_key")
    means, split = split_hot_keys(means, ["series"], leading_bytes, hot_rows, range_rows, stats_from=written)
    means = scan_before(means, ["series"], ["row_key"], F.lit(1), "sum", "_before", split=split)
    return means.select(
        "series",
        F.col("row_key").alias("city"),
        F.col("value").cast("double").alias("avg_price"),
        (F.col("_before") + 1).cast("int").alias("position"),
    )


def stored_means_drift(spark: SparkSession, tables_dir: str, table: str = "housing") -> DataFrame:
    """Stored city means against means recomputed from the narrow lines; ``diff = recomputed - stored``.

    The store's cells and the parsed lines are aggregated together per key in one shuffle: the newest
    stored cell, and the sum and count of recomputed prices.
    """
    puts = _puts(spark, tables_dir).where((F.col("table_name") == table) & F.col("cf.avg_price").isNotNull())
    cells = puts.select(
        "row_key", F.struct("version", F.col("cf.avg_price").alias("v")).alias("_cell"), F.lit(None).cast("double").alias("price")
    )
    lines = read_table(spark, tables_dir, "price_lines").select("file_name", "line_no", "value")
    listings = ex.parse_listings(lines, ex.NARROW, "drop").select(
        F.col("city").alias("row_key"), F.lit(None).alias("_cell"), "price"
    )
    both = cells.unionByName(listings).groupBy("row_key").agg(
        F.max("_cell").alias("_cell"), F.avg("price").alias("recomputed")
    )
    stored = F.col("_cell.v").cast("double")
    return both.select("row_key", stored.alias("stored"), "recomputed", (F.col("recomputed") - stored).alias("diff"))
