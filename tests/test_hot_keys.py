"""Per-listing sequence reports give the same rows when every listing is treated as a hot key."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rentflow.functions import city_key, utc_month
from rentflow.operators.message_log import audit_prices
from rentflow.plans.reference_sql import reference_sql
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duckdb_rows, spark_rows

SQL = reference_sql()


def monthly_city_changes(changes):
    keyed = changes.select(city_key(F.col("city")).alias("city"), utc_month(F.col("event_time")).alias("month"), "change")
    return keyed.where("city IS NOT NULL").groupBy("city", "month", "change").agg(F.count(F.lit(1)).alias("n_changes"))
# Thresholds so low that every listing with a few events is split into ranges of one or two rows.
TINY = {"hot_rows": 2, "range_rows": 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_price_audit_matches_sql(spark, scale):
    tables = data_dir(scale)
    messages, events = (spark.read.parquet(os.path.join(tables, f"{name}.parquet")) for name in ("feed_messages", "listing_events"))
    audit = audit_prices(messages.where(F.col("topic").isin("housing", "housing_rt")), events, **TINY)
    assert_same_rows(spark_rows(audit), duckdb_rows(tables, SQL["topic_price_audit"]))
