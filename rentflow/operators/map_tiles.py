"""Listings and median rent per tile of a web map, at every zoom level."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.operators.ranking import exact_quantiles

# The square web map ends near the poles.
MAX_LATITUDE = 85.0


def map_tiles(listings: DataFrame, min_zoom: int = 4, max_zoom: int = 12) -> DataFrame:
    """Per zoom level and tile that holds a listing: ``zoom, x, y, n_listings, median_price``.

    ``listings`` has one row per listing.  Those without a finite price or a place on the map are left out.  Tiles are
    numbered from the north-west corner; a tile of one level is four tiles of the next, so each level follows from the finest
    by halving.
    """
    price, lat, lon = F.col("price"), F.col("lat"), F.col("lon")
    on_map = lat.between(-MAX_LATITUDE, MAX_LATITUDE) & (lon >= -180) & (lon < 180)
    used = listings.where(on_map & ~F.isnan(price) & (F.abs(price) != float("inf")))
    north = F.radians(lat)
    tiles = 2.0**max_zoom
    x = F.floor(tiles * (lon + 180) / 360)
    y = F.floor(tiles * (1 - F.log(F.tan(north) + 1 / F.cos(north)) / math.pi) / 2)
    levels = F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))).alias("zoom")
    rows = used.select("price", x.alias("_x"), y.alias("_y"), levels)
    coarser = F.pow(F.lit(2.0), max_zoom - F.col("zoom"))
    rows = rows.select("zoom", *[F.floor(F.col(f"_{c}") / coarser).cast("int").alias(c) for c in ("x", "y")], "price")
    medians = exact_quantiles(rows, ["zoom", "x", "y"], "price", {"median_price": 0.5})
    return medians.select("zoom", "x", "y", F.col("n").alias("n_listings"), "median_price")
