"""Batch reports over the change feed ``listing_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions import city_key, utc_date, utc_month
from rentflow.operators import change_feed as cf
from rentflow.operators.time_to_let import time_to_let
from rentflow.plans.workspace import fresh_dir
from rentflow.sources import read_table

FIRST_WEEK = "2024-01-08 00:00:00"
LAST_WEEK = "2025-06-30 00:00:00"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_events")


def current_listings_from_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes and returns the current listings table: the last state of every listing not deleted."""
    current = cf.current_listings(_events(spark, tables_dir))
    target = output_dir or fresh_dir(spark, "current-listings")
    current.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def listing_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change monitor's output computed in batch: new, modified and deleted events."""
    return cf.monitor_changes(_events(spark, tables_dir))


def daily_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, modified and deleted listings per UTC day of the change."""
    changes = cf.monitor_changes(_events(spark, tables_dir))
    return changes.groupBy(utc_date(F.col("event_time")).alias("day"), "change").agg(
        F.count(F.lit(1)).alias("n_changes")
    )


def listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price change of every listing with the previous and new price."""
    return cf.price_history(_events(spark, tables_dir))


def listing_history_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes and returns the history of listings: every version with the time span it was valid."""
    target = output_dir or fresh_dir(spark, "listing-history")
    cf.listing_versions(_events(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def days_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each listing's first publication to its first removal."""
    return cf.time_on_market(_events(spark, tables_dir))


def city_time_to_let(spark: SparkSession, tables_dir: str, as_of: str = "2025-07-01 00:00:00") -> DataFrame:
    """How long homes stay on offer in each city, counting also those still on offer at ``as_of`` (UTC)."""
    return time_to_let(_events(spark, tables_dir), as_of)


def stale_listings(
    spark: SparkSession, tables_dir: str, as_of: str = "2025-07-01 00:00:00", idle_days: float = 30.0
) -> DataFrame:
    """Current listings unchanged for more than ``idle_days`` as of ``as_of`` (UTC)."""
    return cf.stale_listings(_events(spark, tables_dir), as_of, idle_days)


def listing_relists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings published again after removal, with the days they were off the market."""
    return cf.relists(_events(spark, tables_dir))


def weekly_listing_inventory(
    spark: SparkSession, tables_dir: str, first_week: str = FIRST_WEEK, last_week: str = LAST_WEEK
) -> DataFrame:
    """Active listings per city at every Monday 00:00 UTC in the range."""
    return cf.weekly_inventory(_events(spark, tables_dir), first_week, last_week)


def snapshot_event_reconciliation(spark: SparkSession, tables_dir: str, date: str = "2025-06-30") -> DataFrame:
    """Listings present in only one of the snapshot and the feed, or priced differently."""
    return cf.reconcile_snapshot(read_table(spark, tables_dir, "listing_snapshots"), _events(spark, tables_dir), date)


def validate_listing_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flags every distinct event as valid or not with one reason, writing all of them in one pass.

    The checked events go to ``output_dir`` partitioned by ``valid``: ``valid=true`` is the clean
    table and ``valid=false`` the quarantine, whose rows keep their ``reason``.  One write means the
    feed is scanned and its replays removed once, not once per output.  Returns what was written.
    """
    checked = cf.validate_events(_events(spark, tables_dir).distinct())
    out = output_dir or fresh_dir(spark, "events-checked")
    checked.write.mode("errorifexists").partitionBy("valid").parquet(out)
    written = spark.read.parquet(out)
    return written.select("seq", "listing_id", F.col("valid").cast("boolean").alias("valid"), "reason")


def price_drop_alerts(spark: SparkSession, tables_dir: str, min_drop: float = 0.10) -> DataFrame:
    """Upserts that cut a listing's asking price by more than ``min_drop`` against its previous upsert."""
    return cf.price_drops(cf.price_history(_events(spark, tables_dir)), min_drop)


def city_change_counts_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, modified and deleted listings per city and UTC month, from the change monitor's output.

    A deletion is counted in the city of the upsert it removes; cities are trimmed and lower-cased.
    """
    changes = cf.monitor_changes(_events(spark, tables_dir), with_city=True)
    keyed = changes.select(city_key(F.col("city")).alias("city"), utc_month(F.col("event_time")).alias("month"), "change")
    return keyed.where(F.col("city").isNotNull()).groupBy("city", "month", "change").agg(F.count(F.lit(1)).alias("n_changes"))


def listing_lifecycle_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publications, relists, modifications and removals per city and UTC month, with the mean days a
    removed listing was on the market and a relisted one was off it; market turnover from the change
    monitor's output (a removal counts in the city of the upsert it removes)."""
    events = _events(spark, tables_dir)
    return cf.lifecycle_funnel(cf.monitor_changes(events, with_city=True), events=events)
