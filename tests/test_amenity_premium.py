"""Amenity rent premium on small rows built here, including odd amenity lists."""

from __future__ import annotations

from rentflow.operators.snapshots import amenity_rent_premium

ROWS = "listing_id BIGINT, city STRING, price DOUBLE, amenities ARRAY<STRING>"


def test_premium_counts_each_listing_on_one_side(spark):
    rows = spark.createDataFrame(
        [
            (1, "Avon", 1200.0, ["cats", "dogs"]),
            (2, " avon", 1000.0, ["dogs"]),
            (3, "AVON", 800.0, []),  # empty list: without every amenity
            (4, "Avon", 900.0, [None, "dogs"]),  # null element: without cats, with dogs
            (5, "Avon", 5000.0, None),  # no list: left out
            (6, "Avon", None, ["cats"]),  # no price: left out
            (7, "Brill", 700.0, ["cats"]),  # every listing has cats: premium is null
            (8, None, 600.0, ["cats"]),  # no city: left out
        ],
        ROWS,
    )
    out = {(r.city, r.amenity): r for r in amenity_rent_premium(rows, ("cats", "dogs")).collect()}
    assert set(out) == {("avon", "cats"), ("avon", "dogs"), ("brill", "cats"), ("brill", "dogs")}
    cats = out[("avon", "cats")]
    assert (cats.n_with, cats.n_without, cats.avg_with, cats.avg_without) == (1, 3, 1200.0, 900.0)
    assert cats.premium == 300.0
    dogs = out[("avon", "dogs")]
    assert (dogs.n_with, dogs.n_without, dogs.avg_with, dogs.avg_without) == (3, 1, 1033.3333333333333, 800.0)
    assert out[("brill", "cats")].premium is None
    assert (out[("brill", "dogs")].n_with, out[("brill", "dogs")].avg_with) == (0, None)
