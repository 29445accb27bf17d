"""The history of listings against a plain replay of their events."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rentflow.operators import change_feed as cf
from rentflow.operators.sequences import split_hot_keys
from rentflow.plans import change_reports
from tests.conftest import data_dir

TRACKED = ("price", "sqfeet", "beds", "baths", "housing_type")


def replay(events):
    listings = defaultdict(dict)
    for e in events:
        listings[e.listing_id][e.event_time, e.seq] = e
    out = {}
    for found in listings.values():
        last = current = None
        for _, e in sorted(found.items()):
            state = tuple(e[c] for c in TRACKED) if e.op == "upsert" else None
            if current and state != last:
                out[current][3] = e.event_time
                current = None
            if state and state != last:
                current = e.seq
                out[current] = [e.listing_id, e.seq, e.event_time, None, e.city, *state]
            last = state
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("limits", [{}, {"hot_rows": 2, "range_rows": 1}])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_versions_follow_the_events(spark, scale, limits):
    events = spark.read.parquet(os.path.join(data_dir(scale), "listing_events.parquet"))
    found = cf.listing_versions(events, **limits) if limits else change_reports.listing_history_table(spark, data_dir(scale))
    rows = [tuple(r) for r in found.collect()]
    assert {r[1]: r for r in rows} == replay(events.collect()) and len(rows) == len({r[1] for r in rows})
    on_market = {r.listing_id for r in cf.last_events(events, []).where("op = 'upsert'").collect()}
    assert sorted(r[0] for r in rows if r[3] is None) == sorted(on_market)


def test_splitting_hot_keys_keeps_columns_of_any_name(spark):
    names = ["_o", "_n", "_cuts", "_hot"]
    rows = spark.range(20).select(F.lit(1).alias("k"), "id", *[F.lit(c).alias(c) for c in names])
    split, hot = split_hot_keys(rows, ["k"], F.col("id"), hot_rows=5, range_rows=4)
    assert hot and [tuple(r)[2:6] for r in split.collect()] == [tuple(names)] * 20
