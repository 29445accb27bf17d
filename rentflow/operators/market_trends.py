"""Market trends from the change feed: monthly means, their changes, ranks, indexes and feed health.

Counting reports first remove replays (rows with the same ``seq`` are identical) with a ``distinct``
over only the columns they use; the distinct is a partial aggregation, so copies collapse map-side.
The per-month results are small (cities x months), so windows over them are cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions import city_key, utc_date, utc_month

UPSERT = "upsert"
# Housing features followed by the feature trend, in report order.
FEATURES = ("sqfeet", "beds", "baths")
# Precision of the distinct-listing sketches: 2^14 buckets, about 0.8% relative standard error.
SKETCH_LG_K = 14


def priced_upserts(events: DataFrame) -> DataFrame:
    """Distinct upserts with a price: ``seq, event_time, city, price`` (raw city)."""
    ups = events.where((F.col("op") == UPSERT) & F.col("price").isNotNull())
    return ups.select("seq", "event_time", "city", "price").distinct()


def with_change(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str = "change") -> DataFrame:
    """Adds ``value`` minus its value at the previous ``order`` within ``keys`` (null for the first)."""
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    return df.withColumn(name, F.col(value) - F.lag(value).over(w))


def utc_period(ts: Column, grain: str = "month") -> Column:
    """First UTC day of the ``grain`` (``day``, ``week``, ``month``, ``quarter`` or ``year``) holding ``ts``."""
    if grain == "day":
        return utc_date(ts)
    if grain == "month":
        return utc_month(ts)
    return F.trunc(utc_date(ts), grain)


def monthly_city_means(events: DataFrame, grain: str = "month") -> DataFrame:
    """Mean upsert price per city key and UTC period (column ``month``), with the change from the
    city's previous period that has data."""
    period = utc_period(F.col("event_time"), grain)
    ups = priced_upserts(events).select(city_key(F.col("city")).alias("city"), period.alias("month"), "price")
    means = ups.where(F.col("city").isNotNull()).groupBy("city", "month").agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("n_prices")
    )
    return with_change(means, ["city"], "month", "avg_price")


def national_index(events: DataFrame) -> DataFrame:
    """Mean upsert price per UTC month and its percentage change from the previous month."""
    ups = priced_upserts(events)
    means = ups.groupBy(utc_month(F.col("event_time")).alias("month")).agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("n_prices")
    )
    prev = F.lag("avg_price").over(Window.orderBy("month"))
    return means.withColumn("pct_change", F.lit(100.0) * (F.try_divide(F.col("avg_price"), prev) - 1))


def monthly_feature_means(events: DataFrame, features: Sequence[str] = FEATURES, grain: str = "month") -> DataFrame:
    """Mean of each feature per city key and UTC period over non-null values, with the change from the
    previous period that has data."""
    ups = events.where(F.col("op") == UPSERT).select("seq", "event_time", "city", *features).distinct()
    ups = ups.select(city_key(F.col("city")).alias("city"), utc_period(F.col("event_time"), grain).alias("month"), *features)
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"avg_{f}"), F.count(f).alias(f"n_{f}")]
    wide = ups.where(F.col("city").isNotNull()).groupBy("city", "month").agg(*aggs)
    triples = ", ".join(f"'{f}', avg_{f}, n_{f}" for f in features)
    means = wide.selectExpr("city", "month", f"stack({len(features)}, {triples}) AS (feature, avg_value, n_values)")
    return with_change(means.where(F.col("n_values") > 0), ["city", "feature"], "month", "avg_value")


def monthly_city_ranks(monthly: DataFrame, min_prices: int = 5) -> DataFrame:
    """Rank of each city's mean price within its month (1 = highest; ties share a rank)."""
    eligible = monthly.where(F.col("n_prices") >= min_prices)
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.col("avg_price").desc())).cast("int")
    return eligible.select("month", "city", "avg_price", "n_prices", rank.alias("rank"))


def change_leaders(monthly: DataFrame, month: str, k: int = 10, min_prices: int = 20) -> DataFrame:
    """The ``k`` cities with the largest rise of mean price in ``month``."""
    cands = monthly.where(
        (F.col("month") == F.lit(month).cast("date")) & (F.col("n_prices") >= min_prices) & F.col("change").isNotNull()
    )
    order = [F.col("change").desc(), F.col("city").asc()]
    top = cands.orderBy(*order).limit(k)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(position.alias("position"), "city", "avg_price", "change")


def late_share(events: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per UTC arrival day: events, events arriving more than ``late_after_hours`` late, and their share."""
    ev = events.select("seq", "event_time", "ingest_time").distinct()
    lag_micros = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    late = lag_micros > F.lit(int(late_after_hours * 3_600_000_000))
    per_day = ev.groupBy(utc_date(F.col("ingest_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count(F.when(late, 1)).alias("n_late")
    )
    return per_day.withColumn("share", F.col("n_late") / F.col("n_events"))


def approx_distinct_listings(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct listings with an upsert per city key and month, from mergeable HLL sketches.

    Each group keeps a fixed-size sketch, and sketches merge across partitions, so memory does not grow
    with the data.  Small groups are counted exactly (the sketch keeps a list until it fills).
    """
    ups = events.where(F.col("op") == UPSERT).select(
        city_key(F.col("city")).alias("city"), utc_month(F.col("event_time")).alias("month"), "listing_id"
    )
    sketches = ups.where(F.col("city").isNotNull()).groupBy("city", "month").agg(
        F.hll_sketch_agg("listing_id", lg_k).alias("sketch")
    )
    return sketches.select("city", "month", F.hll_sketch_estimate("sketch").cast("double").alias("approx_listings"))


def city_variants(events: DataFrame) -> DataFrame:
    """City keys typed in more than one way: the raw spellings in byte order, their number, and events.

    Spellings are counted per (key, raw text) first, so only distinct spellings meet per key.
    """
    ev = events.select("seq", "city").distinct().where(F.col("city").isNotNull())
    keyed = ev.withColumn("city_key", city_key(F.col("city"))).where(F.col("city_key").isNotNull())
    per_text = keyed.groupBy("city_key", "city").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_text.groupBy("city_key").agg(
        F.sort_array(F.collect_list("city")).alias("variants"),
        F.count(F.lit(1)).cast("int").alias("n_variants"),
        F.sum("n").cast("long").alias("n_events"),
    )
    return per_key.where(F.col("n_variants") > 1)
