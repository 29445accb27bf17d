"""Great-circle distance and the rent-by-distance bands on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rentflow.functions import distance_km
from rentflow.operators.snapshots import rent_by_distance

CITIES = "city STRING, state STRING, lat DOUBLE, lon DOUBLE"
ROWS = "listing_id BIGINT, city STRING, state STRING, price DOUBLE, lat DOUBLE, lon DOUBLE"


def km_north(degrees: float) -> float:
    return 2 * 6371.0 * math.asin(math.sqrt(math.sin(math.radians(degrees) / 2) ** 2))


def test_distance_of_one_degree_of_latitude(spark):
    row = spark.range(1).select(
        distance_km(F.lit(40.0), F.lit(-90.0), F.lit(41.0), F.lit(-90.0)).alias("north"),
        distance_km(F.lit(40.0), F.lit(-90.0), F.lit(40.0), F.lit(-90.0)).alias("same"),
        distance_km(F.lit(None).cast("double"), F.lit(-90.0), F.lit(40.0), F.lit(-90.0)).alias("missing"),
    ).first()
    assert row.north == pytest.approx(111.195, abs=1e-3)
    assert row.same == 0.0
    assert row.missing is None


def test_bands_match_on_city_and_state_and_skip_unplaced_rows(spark):
    cities = spark.createDataFrame(
        [("Avon", "AA", 40.0, -90.0), ("Avon", "BB", 10.0, 10.0), ("Brill", "AA", 30.0, -80.0)], CITIES
    )
    rows = spark.createDataFrame(
        [
            (1, "Avon", "AA", 1000.0, 40.0, -90.0),  # at the centre: band 0
            (2, "  avon ", "aa", 2000.0, 40.0 + 6 / 111.195, -90.0),  # spacing and case variant, about 6 km
            (3, "AVON", "AA", 3000.0, 40.0 + 25 / 111.195, -90.0),  # about 25 km: last band
            (4, "Avon", "BB", 500.0, 10.0, 10.0),  # same name in another state: its own centre
            (5, "Avon", "CC", 700.0, 40.0, -90.0),  # state without a centre: left out
            (6, "Avon", "AA", None, 40.0, -90.0),  # no price: left out
            (7, "Avon", "AA", 900.0, None, -90.0),  # no coordinates: left out
            (8, None, "AA", 900.0, 40.0, -90.0),  # no city: left out
        ],
        ROWS,
    )
    out = {(r.state, r.city, r.band_km): r for r in rent_by_distance(rows, cities).collect()}
    assert set(out) == {("AA", "avon", 0.0), ("AA", "avon", 5.0), ("AA", "avon", 20.0), ("BB", "avon", 0.0)}
    assert out[("AA", "avon", 0.0)].n_listings == 1
    assert out[("AA", "avon", 5.0)].avg_price == 2000.0
    assert out[("AA", "avon", 5.0)].avg_km == pytest.approx(km_north(6 / 111.195), rel=1e-9)
    assert out[("AA", "avon", 20.0)].avg_km == pytest.approx(25.0, rel=1e-3)
    assert out[("BB", "avon", 0.0)].avg_price == 500.0


def haversine(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(
        math.radians(lat2)
    ) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def test_distance_matches_a_plain_python_haversine(spark):
    import random

    rng = random.Random(7)
    pairs = []
    for _ in range(500):
        pairs.append((rng.uniform(-90, 90), rng.uniform(-180, 180), rng.uniform(-90, 90), rng.uniform(-180, 180)))
    # poles, the antimeridian and antipodal points
    pairs += [(90.0, 0.0, -90.0, 0.0), (0.0, 179.9, 0.0, -179.9), (10.0, 20.0, -10.0, -160.0), (45.0, 45.0, 45.0, 45.0)]
    df = spark.createDataFrame(pairs, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    km = distance_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km")
    got = df.select("a", "b", "c", "d", km).collect()
    for r in got:
        assert r.km == pytest.approx(haversine(r.a, r.b, r.c, r.d), rel=1e-9, abs=1e-6)
        assert 0.0 <= r.km <= math.pi * 6371.0 + 1e-6
