"""How long homes stay on offer in each city, with homes still on offer counted as long as they have been there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions import city_key, days_between, utc_instant
from rentflow.operators.change_feed import time_on_market
from rentflow.operators.sequences import HOT_ROWS, RANGE_ROWS

# Room for rounding where a share of exactly one half counts.
_ROUNDING = 1e-9


def time_to_let(events: DataFrame, as_of: str, hot_rows: int = HOT_ROWS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Per city key, from the events before ``as_of``: listings, removals, the shares still on offer after 30 and 90 days,
    and the days until half are gone (null if more than half are still on offer).

    The shares are Kaplan-Meier estimates: a mean over removed homes would leave out those that stay longest.  A listing
    belongs to the city of its first upsert; those without one are left out.  Listings are counted per city and whole day
    first, so the scan over a city has one row per day however many homes it has.
    """
    end = utc_instant(as_of)
    listings = time_on_market(events.where(F.col("event_time") < end), hot_rows, range_rows, with_city=True)
    days = F.floor(days_between(F.col("first_listed"), F.coalesce("removed_at", end)))
    listings = listings.select(city_key(F.col("city")).alias("city"), days.alias("t"), "removed_at").where(F.col("city").isNotNull())
    per_day = listings.groupBy("city", "t").agg(F.count(F.lit(1)).alias("n"), F.count("removed_at").alias("removed"))
    longer = Window.partitionBy("city").orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)
    per_day = per_day.withColumn("left", 1 - F.col("removed") / F.sum("n").over(longer))
    so_far = Window.partitionBy("city").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    per_day = per_day.withColumn("share", F.product("left").over(so_far))

    def share_after(day: int) -> Column:
        return F.coalesce(F.min(F.when(F.col("t") <= day, F.col("share"))), F.lit(1.0)).alias(f"share_{day}")

    return per_day.groupBy("city").agg(
        F.sum("n").alias("n_listings"), F.sum("removed").alias("n_removed"), share_after(30), share_after(90),
        F.min(F.when(F.col("share") <= 0.5 + _ROUNDING, F.col("t"))).alias("median_days"),
    )
