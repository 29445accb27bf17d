"""Comparable homes: each listing's nearest listings of the same kind, whatever city they are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions import distance_km
from rentflow.functions.cells import cell, cells_within

# Grids from cells as large as the search radius down to cells 2**-(LEVELS - 1) as large.
LEVELS = 9
# A cell's farthest points are less than this many cell heights apart.
_DIAGONAL = 1.5

_KIND = ["beds", "housing_type"]


def nearest_comparables(rows: DataFrame, radius_km: float = 10.0, k: int = 10) -> DataFrame:
    """(listing_id, distance, other_id, other_price): the ``k`` nearest priced listings of the same beds and housing type.

    ``rows`` has one row per listing_id, with beds, housing_type, lat, lon and price.  Ties go to the smaller id.

    A listing searches the finest grid in which its own cell has more than ``k`` candidates: the ``k`` nearest are then no
    farther than that cell is wide, so in a crowded city it meets its neighbours and not the whole city.  Of candidates at
    one and the same place only the first ``k`` + 1 by id can be among the nearest of anyone.
    """
    place = Window.partitionBy(*_KIND, "lat", "lon").orderBy("listing_id")
    priced = rows.where(F.col("price").isNotNull()).withColumn("_n", F.row_number().over(place)).where(F.col("_n") <= k + 1)
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    size = F.lit(radius_km) / F.pow(F.lit(2.0), F.col("level"))
    others = priced.select(*_KIND, levels, F.col("listing_id").alias("other_id"), F.col("price").alias("other_price"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    others = others.withColumn("cell", cell(F.col("_lat"), F.col("_lon"), size))
    crowded = others.groupBy(*_KIND, "level", "cell").count().where(F.col("count") > k).drop("count")

    own = rows.select("listing_id", *_KIND, "lat", "lon")
    finest = own.select("*", levels).withColumn("cell", cell(F.col("lat"), F.col("lon"), size)).join(crowded, [*_KIND, "level", "cell"])
    finest = finest.groupBy("listing_id").agg(F.max("level").alias("level"))
    asking = own.join(finest, "listing_id", "left").withColumn("level", F.coalesce("level", F.lit(0)))
    reach = F.least(F.lit(radius_km), _DIAGONAL * size)
    asking = asking.withColumn("cell", F.explode(cells_within(F.col("lat"), F.col("lon"), reach, size)))
    pairs = asking.join(others, [*_KIND, "level", "cell"]).where(F.col("listing_id") != F.col("other_id"))
    pairs = pairs.withColumn("distance", distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))).where(F.col("distance") <= radius_km)
    rank = F.row_number().over(Window.partitionBy("listing_id").orderBy("distance", "other_id"))
    return pairs.withColumn("_rank", rank).where(F.col("_rank") <= k).select("listing_id", "distance", "other_id", "other_price")


def comparable_rents(rows: DataFrame, radius_km: float = 10.0, k: int = 10) -> DataFrame:
    """Each listing's price against the median of its comparables; listings without kind or coordinates are left out."""
    rows = rows.dropna(subset=[*_KIND, "lat", "lon"])
    found = nearest_comparables(rows, radius_km, k).groupBy("listing_id").agg(F.array_sort(F.collect_list("other_price")).alias("_p"))
    n = F.size("_p")
    middle = (F.get("_p", F.floor((n - 1) / 2)) + F.get("_p", F.floor(n / 2))) / 2
    out = rows.select("listing_id", "price").join(found, "listing_id", "left")
    return out.select(
        "listing_id", "price", F.coalesce(n, F.lit(0)).alias("n_comparables"), middle.alias("median_price"), (F.col("price") - middle).alias("gap")
    )
