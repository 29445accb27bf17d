"""Homes on the market and their median asking rent at the end of each month.

A listing is in a month-end stock from its upsert until its next event.  Only its last event of each month can matter, so
events are first reduced to one per listing and month, and each remaining upsert is one row that knows the months it spans.
Those rows are added up per city and price, with one count per month, and the medians of all months come from one scan of a
city's prices.  So no listing is copied once per month, and a busy listing or city is reduced before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions import city_key, utc_date
from rentflow.operators.change_feed import UPSERT
from rentflow.operators.sequences import HOT_ROWS, RANGE, RANGE_ROWS, split_hot_keys


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def month_end_stock(events: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Listings on the market at month ends: ``city, price, k, until``.

    A row is one asking price of one listing, in force at the ends of months ``k`` to ``until - 1``, counted from
    ``first_month``.  Upserts without a city are left out.  Replays change nothing.
    """
    first, last = (dt.date.fromisoformat(m) for m in (first_month, last_month))
    start, n = first.year * 12 + first.month - 1, (last.year - first.year) * 12 + last.month - first.month + 1
    # Earlier events count in the first month, where later ones of the same listing replace them.
    k = F.greatest(_month_number(utc_date(F.col("event_time"))) - start, F.lit(0)).alias("k")
    newest = F.max(F.struct("event_time", "seq", "op", "city", "price")).alias("e")
    monthly = events.select("listing_id", k, "event_time", "seq", "op", "city", "price").where(F.col("k") < n).groupBy("listing_id", "k").agg(newest)
    until = F.coalesce(F.lead("k").over(Window.partitionBy("listing_id").orderBy("k")), F.lit(n))
    spans = monthly.withColumn("until", until).where(F.col("e.op") == UPSERT)
    return spans.select(city_key(F.col("e.city")).alias("city"), F.col("e.price").alias("price"), "k", "until").where(F.col("city").isNotNull())


def monthly_market(events: DataFrame, first_month: str, last_month: str, hot_rows: int = HOT_ROWS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Per month and city with a listing on the market at the month's end: ``n_active`` listings, ``n_priced`` with a price,
    the exact ``median_price``, and its change as a share against one and twelve months before.

    A change is null where either median is missing, the earlier one is 0, or the earlier month lies before the report.
    """
    stock = month_end_stock(events, first_month, last_month)
    first, last = (dt.date.fromisoformat(m) for m in (first_month, last_month))
    months = range((last.year - first.year) * 12 + last.month - first.month + 1)
    held = [F.count(F.when((F.col("k") <= m) & (F.col("until") > m), 1)).alias(f"held_{m}") for m in months]
    prices = stock.groupBy("city", "price").agg(*held)
    asked = events.where(F.col("op") == UPSERT).select(city_key(F.col("city")).alias("city"), "price").distinct()
    prices, _ = split_hot_keys(prices, ["city"], F.col("price"), hot_rows, range_rows, stats_from=asked)

    priced = [F.when(F.col("price").isNotNull(), F.col(f"held_{m}")).otherwise(0) for m in months]
    ranges = prices.groupBy("city", RANGE).agg(*[F.sum(priced[m]).alias(f"priced_{m}") for m in months])
    city = Window.partitionBy("city").orderBy(RANGE)
    lower, all_ranges = city.rowsBetween(Window.unboundedPreceding, -1), city.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = ranges.select("city", RANGE, *[
        c for m in months for c in (
            F.coalesce(F.sum(f"priced_{m}").over(lower), F.lit(0)).alias(f"below_{m}"), F.sum(f"priced_{m}").over(all_ranges).alias(f"n_{m}"),
        )
    ])
    up_to = Window.partitionBy("city", RANGE).orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    ranked = prices.join(ranges, ["city", RANGE]).select("city", "price", *[
        c for m in months for c in (f"held_{m}", f"n_{m}", (F.col(f"below_{m}") + F.sum(priced[m]).over(up_to)).alias(f"up_to_{m}"))
    ])

    def middle(m: int, position: Column) -> Column:
        return F.min(F.when(F.col(f"up_to_{m}") > position, F.col("price")))

    per_city = ranked.groupBy("city").agg(*[
        F.struct(
            F.lit(m).alias("k"), F.sum(f"held_{m}").alias("n_active"), F.max(f"n_{m}").alias("n_priced"),
            middle(m, F.floor((F.col(f"n_{m}") - 1) / 2)).alias("low"), middle(m, F.floor(F.col(f"n_{m}") / 2)).alias("high"),
        ).alias(f"month_{m}")
        for m in months
    ])
    rows = per_city.select("city", F.inline(F.array(*[f"month_{m}" for m in months]))).where(F.col("n_active") > 0)
    low, high = F.col("low"), F.col("high")
    rows = rows.withColumn("median_price", F.when(low == high, low).otherwise(low + (high - low) / 2))

    def change(months_before: int) -> Column:
        then = F.max("median_price").over(Window.partitionBy("city").orderBy("k").rangeBetween(-months_before, -months_before))
        return F.when(then != 0, F.col("median_price") / then - 1)

    month = F.add_months(F.lit(first_month).cast("date"), F.col("k"))
    return rows.select(
        month.alias("month"), "city", "n_active", "n_priced", "median_price", change(1).alias("month_change"), change(12).alias("year_change")
    )
