"""Market trend reports over the change feed ``listing_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentflow.operators import market_trends as mt
from rentflow.operators.level_shifts import city_levels
from rentflow.operators.market_report import monthly_market
from rentflow.plans.workspace import fresh_dir
from rentflow.sources import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_events")


def monthly_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean upsert price per city and month, with the change from the city's previous month."""
    return mt.monthly_city_means(_events(spark, tables_dir)).select("city", "month", "avg_price", "n_prices", "change")


def monthly_feature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean size, beds and baths per city and month, with month-over-month change."""
    return mt.monthly_feature_means(_events(spark, tables_dir)).select(
        "city", "month", "feature", "avg_value", "n_values", "change"
    )


def national_price_index_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price of all upserts per month and its percentage change."""
    return mt.national_index(_events(spark, tables_dir)).select("month", "avg_price", "n_prices", "pct_change")


def city_price_rank_by_month(spark: SparkSession, tables_dir: str, min_prices: int = 5) -> DataFrame:
    """Cities ranked by mean price within each month."""
    return mt.monthly_city_ranks(mt.monthly_city_means(_events(spark, tables_dir)), min_prices)


def price_change_leaders(
    spark: SparkSession, tables_dir: str, month: str = "2025-06-01", k: int = 10, min_prices: int = 20
) -> DataFrame:
    """Top ``k`` cities by rise of mean price in ``month``."""
    return mt.change_leaders(mt.monthly_city_means(_events(spark, tables_dir)), month, k, min_prices)


def late_event_share_by_day(spark: SparkSession, tables_dir: str, late_after_hours: float = 1.0) -> DataFrame:
    """Per arrival day, the share of events arriving more than an hour after they happened."""
    return mt.late_share(_events(spark, tables_dir), late_after_hours)


def approx_distinct_listings_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listings with an upsert per city and month."""
    return mt.approx_distinct_listings(_events(spark, tables_dir))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities typed in more than one way in the change feed, grouped by trimmed, lower-cased name."""
    return mt.city_variants(_events(spark, tables_dir))


def monthly_market_report(
    spark: SparkSession, tables_dir: str, first_month: str = "2024-01-01", last_month: str = "2025-06-01", output_dir: str | None = None
) -> DataFrame:
    """Writes and returns the monthly report: homes on the market and their median asking rent per city at each month's end,
    with the change against the month before and the same month of the year before."""
    target = output_dir or fresh_dir(spark, "market-report")
    monthly_market(_events(spark, tables_dir), first_month, last_month).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def city_rent_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lasting levels of each city's weekly median rent, with the change from one to the next."""
    return city_levels(_events(spark, tables_dir))
