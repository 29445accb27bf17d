"""Matching listings to known cities by name, by a near spelling, or by the nearest city centre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.functions import city_key, distance_km
from rentflow.functions.cells import cell, cells_within


def _shortened(text: Column) -> Column:
    """``text`` and every text that is left when one of its characters goes.

    Two texts that differ by one inserted, deleted or replaced character have one of these in common.
    """
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), without))


def match_names(names: DataFrame, cities: DataFrame) -> DataFrame:
    """(key, method, city_id) for the distinct ``names`` (key) that equal a city's name or differ in one character."""
    known = cities.select("city_id", city_key(F.col("city")).alias("known")).where(F.col("known").isNotNull())
    near = names.select("key", F.explode(_shortened(F.col("key"))).alias("part")).join(known.select("*", F.explode(_shortened(F.col("known"))).alias("part")), "part")
    near = near.withColumn("edits", F.levenshtein("key", "known")).where(F.col("edits") <= 1)
    best = near.groupBy("key").agg(F.min(F.struct("edits", "city_id")).alias("b"))
    return best.select("key", F.when(F.col("b.edits") == 0, "name").otherwise("spelling").alias("method"), "b.city_id")


def match_places(points: DataFrame, cities: DataFrame, max_km: float) -> DataFrame:
    """(listing_id, city_id) of the nearest city centre within ``max_km`` of each of ``points`` (listing_id, lat, lon)."""
    size = F.lit(float(max_km))
    centres = cities.select("city_id", F.col("lat").alias("_lat"), F.col("lon").alias("_lon")).withColumn("cell", cell(F.col("_lat"), F.col("_lon"), size))
    around = points.withColumn("cell", F.explode(cells_within(F.col("lat"), F.col("lon"), size, size))).join(centres, "cell")
    around = around.withColumn("distance", distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))).where(F.col("distance") <= max_km)
    return around.groupBy("listing_id").agg(F.min(F.struct("distance", "city_id")).alias("b")).select("listing_id", "b.city_id")


def resolve_cities(listings: DataFrame, cities: DataFrame, max_km: float = 50.0) -> DataFrame:
    """(listing_id, city_id, method) for each of ``listings`` (listing_id, city, lat, lon), by the first rule that finds a city.

    ``name``: the trimmed, lower-cased city is a known one; ``spelling``: it becomes one by one changed character;
    ``location``: the nearest centre is at most ``max_km`` away; else ``none``.  Equal fits go to the smallest city_id.
    Every distinct spelling is matched once, and only listings without a name match are placed.
    """
    keyed = listings.select("listing_id", "lat", "lon", city_key(F.col("city")).alias("key"))
    names = match_names(keyed.select("key").where(F.col("key").isNotNull()).distinct(), cities)
    named = keyed.join(names, "key", "left")
    places = match_places(named.where(F.col("city_id").isNull()).select("listing_id", "lat", "lon"), cities, max_km)
    out = named.join(places.withColumnRenamed("city_id", "near_id"), "listing_id", "left")
    method = F.coalesce("method", F.when(F.col("near_id").isNotNull(), "location"), F.lit("none"))
    return out.select("listing_id", F.coalesce("city_id", "near_id").alias("city_id"), method.alias("method"))
