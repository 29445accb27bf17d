"""Reports and batch jobs over raw CSV export lines (``listing_lines`` wide, ``price_lines`` narrow)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions import city_key, jvm_double_text
from rentflow.operators import city_matching
from rentflow.operators import export_lines as ex
from rentflow.operators.export_listings import export_listings, unfit_lines
from rentflow.operators.joins import broadcast_if_small
from rentflow.plans.workspace import fresh_dir
from rentflow.sinks.documents import append_documents, read_documents
from rentflow.sinks.keyed_store import upsert_cells
from rentflow.sinks.text_pairs import read_pairs_text, write_pairs_text
from rentflow.sources import read_lines, read_numbered_lines, read_table
from rentflow.sources.keyed_store import newest_cells, read_puts


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_lines").select("file_name", "line_no", "value")


def _narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_lines").select("file_name", "line_no", "value")


def split_listing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wide export line as its positional field list and field count."""
    return ex.with_fields(_wide(spark, tables_dir)).select("file_name", "line_no", "fields", "n_fields")


def drop_repeated_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide export lines without any header line, wherever headers repeat."""
    return ex.drop_headers(_wide(spark, tables_dir))


def parse_wide_listings(spark: SparkSession, tables_dir: str, on_bad: str = "drop") -> DataFrame:
    """``id, price, city`` of every good wide export line."""
    return ex.parse_listings(_wide(spark, tables_dir), ex.WIDE, on_bad)


def parse_narrow_listings(spark: SparkSession, tables_dir: str, on_bad: str = "drop") -> DataFrame:
    """``id, price, city`` of every good narrow line."""
    return ex.parse_listings(_narrow(spark, tables_dir), ex.NARROW, on_bad)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Writes the unparsable wide lines with their reason to a quarantine folder and returns them."""
    bad = ex.bad_lines(_wide(spark, tables_dir), ex.WIDE)
    target = quarantine_dir or fresh_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("file_name", "line_no", "reason", "value")


def line_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: all, header, short, badly priced, good and repeated lines."""
    return ex.line_quality(_wide(spark, tables_dir), ex.WIDE)


def preview_first_rows(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Price and city text of the first ``n`` data lines, as the batch job prints them."""
    return ex.preview_rows(_wide(spark, tables_dir), ex.WIDE, n)


def duplicate_listing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids on several good wide lines, with how much their prices disagree."""
    return ex.repeated_ids(ex.parse_listings(_wide(spark, tables_dir), ex.WIDE))


def normalized_city_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wide-line price per trimmed, lower-cased city."""
    return ex.normalized_city_means(ex.parse_listings(_wide(spark, tables_dir), ex.WIDE))


def unmatched_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City texts of good wide lines that match no city of the city dimension."""
    listings = ex.parse_listings(_wide(spark, tables_dir), ex.WIDE)
    per_city = listings.groupBy("city").agg(F.count(F.lit(1)).alias("n_lines"))
    known = read_table(spark, tables_dir, "cities").select(city_key(F.col("city")).alias("_key")).distinct()
    keyed = per_city.withColumn("_key", F.coalesce(city_key(F.col("city")), F.lit("")))
    return keyed.join(broadcast_if_small(known), "_key", "left_anti").select("city", "n_lines")


def city_means(listings: DataFrame) -> DataFrame:
    """Plain mean price per exact city text (the batch jobs' aggregation)."""
    return listings.groupBy("city").agg(F.avg("price").alias("avg_price"))


def resolve_export_cities(spark: SparkSession, tables_dir: str, max_km: float = 50.0) -> DataFrame:
    """The known city of every exported listing, by name, by a near spelling or by its coordinates."""
    listings = export_listings(_wide(spark, tables_dir))
    return city_matching.resolve_cities(listings, read_table(spark, tables_dir, "cities"), max_km)


# ---- batch jobs with an input path ------------------------------------------------------------------


def _write_city_means(lines: DataFrame, output_dir: str, on_bad: str, quarantine_dir: str) -> None:
    if on_bad == "drop":
        ex.bad_lines(lines, ex.WIDE).write.mode("errorifexists").parquet(quarantine_dir)
    write_pairs_text(city_means(ex.parse_listings(lines, ex.WIDE, on_bad)), output_dir)


def city_means_to_text(
    spark: SparkSession, input_path: str, output_dir: str, on_bad: str = "fail", quarantine_dir: str | None = None
) -> None:
    """Job: mean price per city of wide export files under ``input_path`` as ``(city,mean)`` text lines.

    Fails if ``output_dir`` exists.  With ``on_bad="drop"`` bad lines do not count; they are written with
    their file and the reason to ``quarantine_dir``, a new folder, by default ``output_dir`` with
    ``-quarantine`` after its name.
    """
    quarantine_dir = quarantine_dir or f"{output_dir.rstrip('/')}-quarantine"
    _write_city_means(read_lines(spark, input_path), output_dir, on_bad, quarantine_dir)


def _write_listings(lines: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    unfit_lines(lines).write.mode("errorifexists").parquet(quarantine_dir)
    export_listings(lines).write.mode("errorifexists").parquet(table_dir)


def load_listings(spark: SparkSession, input_path: str, table_dir: str, quarantine_dir: str | None = None) -> None:
    """Job: typed listings from the wide export files under ``input_path``, one row per listing, to a new table.

    Bad lines go with their reason to ``quarantine_dir``, a new folder, by default ``table_dir`` with ``-quarantine``
    after its name.  ``line_no`` rises with the lines of a file but leaves gaps.
    """
    _write_listings(read_numbered_lines(spark, input_path), table_dir, quarantine_dir or f"{table_dir.rstrip('/')}-quarantine")


def city_means_to_documents(spark: SparkSession, input_path: str, collection: str, on_bad: str = "drop") -> None:
    """Job: appends one ``{city, avg_price}`` document per city of wide export files to ``collection``."""
    listings = ex.parse_listings(read_lines(spark, input_path), ex.WIDE, on_bad)
    append_documents(city_means(listings), collection)


def city_means_to_keyed_store(
    spark: SparkSession, input_path: str, store: str, table: str = "housing", version: int | None = None
) -> str:
    """Job: upserts the mean price per city of narrow files into cell ``cf:avg_price`` of ``table``."""
    listings = ex.parse_listings(read_lines(spark, input_path), ex.NARROW, "drop")
    return upsert_cells(city_means(listings), store, table, "city", {"avg_price": jvm_double_text(F.col("avg_price"))}, version)


# ---- the same jobs run over the tables, returning what they wrote ----------------------------------


def batch_city_means_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per city of the wide lines, written as ``(city,mean)`` text and read back.

    Bad lines go to a quarantine folder next to the text.
    """
    target = fresh_dir(spark, "city-means-text")
    _write_city_means(_wide(spark, tables_dir), target, "drop", f"{target}-quarantine")
    return read_pairs_text(spark, target)


def load_export_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed listings table, written from the wide lines and read back; bad lines go to a quarantine next to it."""
    target = fresh_dir(spark, "listings")
    _write_listings(_wide(spark, tables_dir), target, f"{target}-quarantine")
    return spark.read.parquet(target)


def batch_city_means_to_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per city of the wide lines, appended as documents to a new collection and read back."""
    listings = ex.parse_listings(_wide(spark, tables_dir), ex.WIDE, "drop")
    collection = fresh_dir(spark, "city-means-docs")
    append_documents(city_means(listings), collection)
    return read_documents(spark, collection)


def batch_city_means_to_keyed_store(spark: SparkSession, tables_dir: str, table: str = "housing") -> DataFrame:
    """Mean price per city of the narrow lines upserted into ``table`` of the store held in ``store_puts``.

    The run's puts get a version above every stored one.  Returns every key of ``table`` with an
    ``avg_price`` cell afterwards, and whether this run wrote it.
    """
    base = read_table(spark, tables_dir, "store_puts")
    newest = base.agg(F.max("version")).first()[0]
    version = max(int(newest or 0) + 1, 1)
    listings = ex.parse_listings(_narrow(spark, tables_dir), ex.NARROW, "drop")
    store = fresh_dir(spark, "keyed-store")
    written = upsert_cells(city_means(listings), store, table, "city", {"avg_price": jvm_double_text(F.col("avg_price"))}, version)
    puts = base.unionByName(read_puts(spark, [written]))
    cells = newest_cells(puts.where(F.col("table_name") == table), ["avg_price"], keys=["row_key"])
    return cells.select(
        "row_key",
        F.col("avg_price").cast("double").alias("avg_price"),
        (F.col("avg_price_version") == F.lit(version)).alias("written"),
    )
