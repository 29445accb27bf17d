"""Reports on the change feed against a few hand-written events, made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentflow.operators import change_feed as cf
from rentflow.sources import LISTING_EVENTS_SCHEMA


def feed(spark, rows):
    """Events (seq, listing_id, op, time, city, price); all other columns are null."""
    df = spark.createDataFrame(rows, "seq long, listing_id long, op string, event_time string, city string, price double")
    df = df.withColumn("event_time", F.col("event_time").cast("timestamp"))
    return spark.createDataFrame([], LISTING_EVENTS_SCHEMA).unionByName(df, allowMissingColumns=True)


def rows_of(df):
    """Rows as tuples, with times and dates as text."""
    text = [F.col(c).cast("string").alias(c) if t in ("timestamp", "date") else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(r) for r in df.select(*text).collect()), key=repr)


MARKET = [
    (1, 1, "upsert", "2024-01-01", "reno", 100.0),
    (2, 1, "delete", "2024-01-05", None, None),
    (3, 1, "delete", "2024-01-06", None, None),  # already gone
    (4, 1, "upsert", "2024-01-07 12:00:00", "reno", 100.0),
    (4, 1, "upsert", "2024-01-07 12:00:00", "reno", 100.0),  # delivered twice
    (5, 1, "upsert", "2024-01-08", "reno", 90.0),
    (6, 2, "delete", "2024-01-01", None, None),  # never listed before
    (7, 2, "upsert", "2024-01-02", "reno", 50.0),
    (10, 3, "upsert", "2024-02-01", "reno", 70.0),
    (12, 3, "upsert", "2024-02-03", "reno", 70.0),
    (13, 3, "delete", "2024-02-02", None, None),  # arrives late
    (14, 4, "delete", "2024-02-02", None, None),
    (19, 5, "delete", "2024-03-01", None, None),
    (20, 5, "upsert", "2024-03-01", "reno", 10.0),
]


def test_relists_follow_a_removal_of_a_present_listing(spark):
    assert rows_of(cf.relists(feed(spark, MARKET))) == [
        (1, 4, "2024-01-05 00:00:00", "2024-01-07 12:00:00", 2.5),
        (3, 12, "2024-02-02 00:00:00", "2024-02-03 00:00:00", 1.0),
    ]


def test_time_on_market_ends_with_the_first_removal_at_or_after_publication(spark):
    assert rows_of(cf.time_on_market(feed(spark, MARKET))) == [
        (1, "2024-01-01 00:00:00", "2024-01-05 00:00:00", 4.0),
        (2, "2024-01-02 00:00:00", None, None),
        (3, "2024-02-01 00:00:00", "2024-02-02 00:00:00", 1.0),
        (5, "2024-03-01 00:00:00", "2024-03-01 00:00:00", 0.0),
    ]


def test_weekly_inventory_counts_listings_active_before_each_monday(spark):
    events = feed(spark, [
        (1, 1, "upsert", "2024-01-02", " Reno ", 1.0),
        (2, 1, "upsert", "2024-01-10", "Austin", 1.0),
        (3, 2, "upsert", "2024-01-08", "RENO", 1.0),  # at the boundary: counts from the next week
        (4, 2, "delete", "2024-01-16", None, None),
        (5, 3, "upsert", "2024-01-03", None, 1.0),
    ])
    assert rows_of(cf.weekly_inventory(events, "2024-01-08 00:00:00", "2024-01-22 00:00:00")) == [
        ("2024-01-08 00:00:00", "reno", 1),
        ("2024-01-15 00:00:00", "austin", 1),
        ("2024-01-15 00:00:00", "reno", 1),
        ("2024-01-22 00:00:00", "austin", 1),
    ]


def test_reconciliation_compares_presence_and_price_at_the_end_of_the_day(spark):
    snapshot = [("2024-03-31", 1, 100.0), ("2024-03-31", 2, None), ("2024-03-31", 3, 300.0), ("2024-03-31", 3, 300.0),
                ("2024-03-31", 4, 50.0), ("2024-03-31", 6, None), ("2023-12-31", 8, 80.0)]
    snapshots = spark.createDataFrame(snapshot, "snapshot_date string, listing_id long, price double")
    snapshots = snapshots.withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    events = feed(spark, [
        (1, 1, "upsert", "2024-03-30", "reno", 100.0),
        (2, 2, "upsert", "2024-03-30", "reno", 10.0),
        (3, 4, "upsert", "2024-03-30", "reno", 50.0),
        (4, 4, "delete", "2024-03-31 23:00:00", None, None),
        (5, 5, "upsert", "2024-03-31 23:59:00", "reno", 70.0),
        (6, 6, "upsert", "2024-03-30", "reno", None),
        (7, 7, "upsert", "2024-04-01", "reno", 1.0),  # the next day
    ])
    assert rows_of(cf.reconcile_snapshot(snapshots, events, "2024-03-31")) == [
        (2, "price_differs", None, 10.0),
        (3, "only_snapshot", 300.0, None),
        (4, "only_snapshot", 50.0, None),
        (5, "only_events", None, 70.0),
    ]


def test_funnel_tells_first_publications_from_relists(spark):
    events = feed(spark, [
        (1, 1, "upsert", "2024-01-01", "Reno", 100.0),
        (2, 1, "upsert", "2024-01-03", "Reno", 90.0),
        (3, 2, "upsert", "2024-01-05", " reno", 50.0),
        (4, 1, "delete", "2024-01-11", None, None),
        (5, 1, "upsert", "2024-02-10", "Reno", 90.0),
    ])
    funnel = cf.lifecycle_funnel(cf.monitor_changes(events, with_city=True), events=events)
    assert rows_of(funnel) == [
        ("reno", "2024-01-01", 2, 0, 1, 1, 10.0, None),
        ("reno", "2024-02-01", 0, 1, 0, 0, None, 30.0),
    ]
