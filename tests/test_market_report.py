"""The month-end market report: its law, split cities and odd prices."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rentflow.operators.market_report import monthly_market
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows

MONTHS = ("2024-01-01", "2025-06-01")
SCHEMA = "listing_id BIGINT, seq BIGINT, event_time TIMESTAMP, op STRING, city STRING, price DOUBLE"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_city_split_into_price_ranges_gives_the_same_report(spark, scale):
    events = spark.read.parquet(os.path.join(data_dir(scale), "listing_events.parquet"))
    whole = spark_rows(monthly_market(events, *MONTHS))
    assert_same_rows(spark_rows(monthly_market(events, *MONTHS, hot_rows=10, range_rows=4)), whole)


def test_updates_that_change_nothing_do_not_change_the_report(spark):
    events = spark.read.parquet(os.path.join(data_dir("sf0.001"), "listing_events.parquet")).select("listing_id", "seq", "event_time", "op", "city", "price")
    # Each upsert is repeated a microsecond later under a new event number.
    again = events.where("op = 'upsert'").withColumn("seq", F.col("seq") + 10**12).withColumn("event_time", F.timestamp_micros(F.unix_micros("event_time") + 1))
    assert_same_rows(spark_rows(monthly_market(events.unionByName(again), *MONTHS)), spark_rows(monthly_market(events, *MONTHS)))


def test_odd_prices_and_events_at_the_turn_of_a_month(spark):
    def event(listing, seq, when, price, op="upsert", city=" Reno "):
        return listing, seq, dt.datetime.fromisoformat(when), op, city, price

    rows = [
        event(1, 1, "2023-11-05T00:00:00+00:00", 100.0),  # long before the report
        event(2, 2, "2024-01-31T23:59:59.999999+00:00", 0.0),
        event(1, 3, "2024-02-01T00:00:00+00:00", None, "delete", None),  # still there when January ended
        event(3, 4, "2024-02-10T00:00:00+00:00", None),
        event(4, 5, "2024-02-11T00:00:00+00:00", 50.0, city="  "),
        event(2, 6, "2024-03-01T00:00:00+00:00", 80.0),
        event(2, 6, "2024-03-01T00:00:00+00:00", 80.0),
        event(5, 7, "2024-04-01T00:00:00+00:00", 70.0),  # after the report
    ]
    got = monthly_market(spark.createDataFrame(rows, SCHEMA), "2024-01-01", "2024-03-01").orderBy("month")
    assert [tuple(r) for r in got.collect()] == [
        (dt.date(2024, 1, 1), "reno", 2, 2, 50.0, None, None),
        (dt.date(2024, 2, 1), "reno", 2, 1, 0.0, -1.0, None),
        (dt.date(2024, 3, 1), "reno", 2, 1, 80.0, None, None),
    ]
    assert monthly_market(spark.createDataFrame([], SCHEMA), *MONTHS).count() == 0
