"""Reports that name instants or calendar buckets give the same rows whatever the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentflow.plans import change_reports, snapshot_reports, trend_reports
from tests.conftest import data_dir
from tests.frames import spark_rows

REPORTS = [
    change_reports.stale_listings,
    change_reports.weekly_listing_inventory,
    change_reports.snapshot_event_reconciliation,
    change_reports.daily_change_counts,
    change_reports.city_change_counts_monthly,
    change_reports.listing_lifecycle_funnel,
    trend_reports.monthly_price_trend,
    trend_reports.late_event_share_by_day,
    snapshot_reports.listing_age_by_city,
]


def rows_in_zone(spark, report, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = report(spark, data_dir("sf0.01"))
        cols = [F.unix_micros(df[c]).alias(c) if t == "timestamp" else df[c] for c, t in df.dtypes]
        return sorted(spark_rows(df.select(cols))[1], key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_same_rows_in_another_session_time_zone(spark, report):
    assert rows_in_zone(spark, report, "UTC") == rows_in_zone(spark, report, "America/Los_Angeles")
