"""Rent levels against every possible cut of short series, and against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from rentflow.operators.level_shifts import city_levels, level_starts
from rentflow.plans import trend_reports
from tests.conftest import data_dir


def cost(values, starts):
    parts = [values[i:j] for i, j in zip(starts, [*starts[1:], len(values)])]
    noise = statistics.fmean((b - a) ** 2 for a, b in zip(values, values[1:])) / 2 if len(values) > 1 else 0
    return sum((x - statistics.fmean(p)) ** 2 for p in parts for x in p) + 6 * noise * math.log(len(values)) * (len(starts) - 1)


def best_of_all(values, least=4):
    cuts = [(0, *c) for k in range(len(values) // least) for c in combinations(range(least, len(values) - least + 1), k)]
    cuts = [c for c in cuts if all(b - a >= least for a, b in zip(c, [*c[1:], len(values)]))] or [(0,)]
    costs = [cost(values, c) for c in cuts]
    return list(min((len(c), c) for c, found in zip(cuts, costs) if found <= min(costs) * (1 + 1e-9)))[1]


def test_short_series_are_cut_at_the_least_cost():
    rng = np.random.default_rng(5)
    series = [[900.0], [900.0] * 3, [5.0] * 12, [0.0] * 9, [0.0] * 4 + [1.0] * 4, [1e200] * 6 + [3e200] * 6]
    series += [[0.0] * 6 + [8.0] + [16.0] * 6, [1.0, 2.0] * 8]  # the odd week fits either level equally well
    for n in range(1, 18):
        series += [list(np.repeat(rng.integers(5, 30, 5) * 100.0, 4)[:n] + rng.normal(0, s, n)) for s in (1, 60, 400)]
    found = [level_starts(np.array(s)) for s in series]
    assert found == [list(best_of_all(s if max(s) < 1e100 else [x / 1e200 for x in s])) for s in series]
    assert max(map(len, found)) > 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_levels_hold_the_weekly_medians(spark, scale):
    events = spark.read.parquet(os.path.join(data_dir(scale), "listing_events.parquet")).where("op = 'upsert'")
    weeks = defaultdict(dict)
    for e in events.select("seq", "city", "price", "event_time").collect():
        city = (e.city or "").strip().lower()
        if city and e.price is not None and math.isfinite(e.price):
            day = e.event_time.astimezone(dt.timezone.utc).date()
            weeks[city].setdefault(day - dt.timedelta(days=day.weekday()), {})[e.seq] = e.price
    expected = {}
    for city, found in weeks.items():
        mondays = sorted(found)
        medians = [statistics.median(found[m].values()) for m in mondays]
        starts, before = level_starts(np.array(medians)), None
        for i, j in zip(starts, [*starts[1:], len(medians)]):
            level = statistics.fmean(medians[i:j])
            expected[city, mondays[i]] = (mondays[j - 1], j - i, pytest.approx(level), None if before is None else pytest.approx(level - before))
            before = level
    assert {(r[0], r[1]): tuple(r)[2:] for r in trend_reports.city_rent_level_shifts(spark, data_dir(scale)).collect()} == expected


def test_a_planted_shift_is_found_and_flat_rents_have_none(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    prices = [("Reno", w, 1000.0 + w % 3 + (250 if w >= 20 else 0)) for w in range(40)] + [(" elko", w, 800.0 + w % 2) for w in range(40)]
    prices += [("Elko ", 0, math.nan), ("elko", 1, math.inf), (None, 1, 5.0), (" ", 2, 5.0)]
    rows = [(i, "upsert", start + dt.timedelta(weeks=w), city, price) for i, (city, w, price) in enumerate(prices)]
    schema = "seq BIGINT, op STRING, event_time TIMESTAMP, city STRING, price DOUBLE"
    got = city_levels(spark.createDataFrame(rows, schema)).orderBy("city", "first_week").collect()
    assert [(r.city, r.first_week, r.n_weeks) for r in got] == [("elko", start.date(), 40), ("reno", start.date(), 20), ("reno", dt.date(2024, 5, 20), 20)]
    assert got[0].change is None and got[1].change is None and got[2].change == pytest.approx(250, abs=1)
    assert city_levels(spark.createDataFrame([], schema)).count() == 0
