"""Comparable homes and rent indexes against plain Python over whole tables and small made-up ones."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentflow.operators.comparables import comparable_rents, nearest_comparables
from rentflow.operators.rent_index import feature_index, matched_index
from rentflow.plans import snapshot_reports
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows


def distances(lat, lon, lats, lons):
    lat, lon, lats, lons = map(np.radians, (lat, lon, lats, lons))
    h = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(h, 1)))


def compare_with_all(rows, radius=10.0, k=10):
    kinds = defaultdict(list)
    for r in rows:
        if None not in (r.beds, r.housing_type, r.lat, r.lon):
            kinds[r.beds, r.housing_type].append(r)
    out = {}
    for same in kinds.values():
        priced = [r for r in same if r.price is not None]
        ids = np.array([r.listing_id for r in priced])
        lats, lons = (np.array([getattr(r, c) for r in priced]) for c in ("lat", "lon"))
        for r in same:
            d = distances(r.lat, r.lon, lats, lons)
            order = np.lexsort((ids, np.round(d, 9)))
            near = [priced[i].price for i in order if d[i] <= radius and ids[i] != r.listing_id][:k]
            median = float(np.median(near)) if near else None
            out[r.listing_id] = (r.price, len(near), median, None if median is None or r.price is None else r.price - median)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_each_listing_meets_its_nearest_homes(spark, scale):
    rows = spark.read.parquet(os.path.join(data_dir(scale), "listing_snapshots.parquet")).where("snapshot_date = '2025-06-30'")
    rows = {r.listing_id: r for r in rows.select("listing_id", "price", "beds", "housing_type", "lat", "lon").collect()}
    got = {r.listing_id: tuple(r)[1:] for r in snapshot_reports.comparable_rents(spark, data_dir(scale)).collect()}
    expected = compare_with_all(rows.values())
    assert got.keys() == expected.keys() and len(got) > 50
    for i, row in expected.items():
        assert got[i][1] == row[1] and got[i] == pytest.approx(row, nan_ok=True)


def test_crowded_places_and_the_ends_of_the_map(spark):
    rng = np.random.default_rng(3)
    # Made up: one house with very many flats, a dense town, the date line and a pole.
    places = [(40.0, -80.0)] * 60 + [(40 + a, -80 + b) for a, b in rng.normal(0, 0.01, (300, 2))] + [(40 + a, -80 + b) for a, b in rng.normal(0, 0.3, (60, 2))]
    places += [(5.0, 179.999 - i / 100) for i in range(8)] + [(5.0, -179.999 + i / 100) for i in range(8)] + [(89.99, float(x)) for x in range(-180, 180, 40)]
    rows = [(i, float(rng.integers(500, 3000)), 2, "flat", float(a), float(b)) for i, (a, b) in enumerate(places)]
    rows += [(1000, None, 2, "flat", 40.0, -80.0), (1001, 5.0, None, "flat", 40.0, -80.0), (1002, 5.0, 2, "loft", 40.0, -80.0)]
    df = spark.createDataFrame(rows, "listing_id BIGINT, price DOUBLE, beds INT, housing_type STRING, lat DOUBLE, lon DOUBLE")
    got = {r.listing_id: tuple(r)[1:] for r in comparable_rents(df).collect()}
    expected = compare_with_all(df.collect())
    assert got.keys() == expected.keys()
    assert all(got[i] == pytest.approx(row) for i, row in expected.items())
    assert got[1002] == (5.0, 0, None, None) and got[1000][1] == 10
    assert nearest_comparables(df, k=3).groupBy("listing_id").count().agg(F.max("count")).first()[0] == 3


def expected_index(rows):
    dates = sorted({r.snapshot_date for r in rows})
    price = {(r.listing_id, r.snapshot_date): r for r in rows if r.price is not None and 0 < r.price < math.inf}
    groups = defaultdict(lambda: defaultdict(list))
    for (i, date), r in price.items():
        before = price.get((i, dates[dates.index(date) - 1])) if date != dates[0] else None
        if before:
            state = (r.state or "").strip().upper()
            for key in [("all", None)] + ([("state", state)] if state else []):
                groups[key][date].append(math.log(r.price / before.price))
    out = []
    for key, found in groups.items():
        total = 0.0
        for date in sorted(found):
            step = sum(found[date]) / len(found[date])
            total += step
            out.append((*key, date, len(found[date]), math.exp(step), 100 * math.exp(total)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matched_index_compares_homes_with_themselves(spark, scale):
    table = spark.read.parquet(os.path.join(data_dir(scale), "listing_snapshots.parquet"))
    got = snapshot_reports.matched_listing_price_index(spark, data_dir(scale))
    columns, rows = spark_rows(got)
    wanted = spark.createDataFrame(expected_index(table.collect()), got.schema)
    assert_same_rows((columns, rows), spark_rows(wanted))
    doubled = matched_index(table.withColumn("price", F.col("price") * 2))
    assert_same_rows(spark_rows(doubled), (columns, rows))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_feature_index_equals_a_regression_per_state(spark, scale):
    table = spark.read.parquet(os.path.join(data_dir(scale), "listing_snapshots.parquet"))
    used = table.where("price > 0 AND sqfeet IS NOT NULL AND beds IS NOT NULL AND baths IS NOT NULL AND trim(state) <> ''")
    data = used.dropDuplicates(["listing_id", "snapshot_date"]).toPandas()
    data = data[np.isfinite(data.price)]
    got = defaultdict(list)
    for r in snapshot_reports.rent_index_by_features(spark, data_dir(scale)).collect():
        got[r.state].append(tuple(r)[1:])
    fitted = 0
    for state, rows in data.groupby(data.state.str.strip().str.upper()):
        dates = sorted(rows.snapshot_date.unique())
        x = np.column_stack([np.ones(len(rows)), rows[["sqfeet", "beds", "baths"]].astype(float)] + [rows.snapshot_date == d for d in dates[1:]]).astype(float)
        unit = x / np.linalg.norm(x, axis=0)
        if len(rows) < x.shape[1] or np.linalg.svd(unit, compute_uv=False)[-1] < 1e-7:
            assert state not in got
            continue
        fit = np.linalg.lstsq(unit, np.log(rows.price), rcond=None)[0] / np.linalg.norm(x, axis=0)
        factors = np.exp([100 * fit[1], fit[2], fit[3]])
        wanted = [(d, int((rows.snapshot_date == d).sum()), 100 * math.exp(v), *factors) for d, v in zip(dates, [0.0, *fit[4:]], strict=True)]
        assert [r[:2] for r in sorted(got[state])] == [r[:2] for r in wanted]
        assert np.allclose([r[2:] for r in sorted(got[state])], [r[2:] for r in wanted], rtol=1e-6)
        fitted += 1
    assert fitted == len(got) > 0


def test_feature_index_leaves_out_states_without_a_single_answer(spark):
    # Made up: in AA beds follow from baths, BB has too few homes, CC is fine.
    rng = np.random.default_rng(1)
    rows = [(i, "AA", 900.0 + i, int(i), i % 3, float(i % 3)) for i in range(1, 40)] + [(100 + i, "BB", 900.0, 10 * i, i, 1.0) for i in range(1, 4)]
    rows += [(200 + i, "cc ", float(rng.integers(500, 900)), int(rng.integers(300, 900)), int(rng.integers(0, 4)), float(rng.integers(1, 3))) for i in range(40)]
    df = spark.createDataFrame(rows, "listing_id BIGINT, state STRING, price DOUBLE, sqfeet BIGINT, beds INT, baths DOUBLE")
    found = feature_index(df.withColumn("snapshot_date", F.lit("2025-01-01").cast("date"))).collect()
    assert [(r.state, r.n_listings, r.price_index) for r in found] == [("CC", 40, 100.0)]
    assert feature_index(df.withColumn("snapshot_date", F.lit("2025-01-01").cast("date")).limit(0)).count() == 0
