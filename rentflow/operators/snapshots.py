"""Reports over quarterly listing snapshots.

A snapshot is the rows of one ``snapshot_date``, one per listing.  Exported copies of a row are
identical, so ``snapshot_rows`` keeps one per listing with a ``distinct`` over the few columns a report
needs; the date filter and the column list reach the parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions import city_key, distance_km, strip_ws
from rentflow.operators.joins import broadcast_if_small
from rentflow.operators.ranking import exact_quantiles, percent_ranks

# Amenities a listing can allow, as written in the ``amenities`` lists.
AMENITIES = ("cats", "dogs", "smoking", "wheelchair", "ev_charge", "furnished")
# Lower edges, in kilometres from the city centre, of the distance bands of ``rent_by_distance``.
DISTANCE_BANDS_KM = (0.0, 5.0, 10.0, 20.0)
# Attributes whose change makes a continuing listing "modified".
TRACKED_COLUMNS = ("price", "sqfeet", "beds", "baths", "housing_type")


def snapshot_rows(snapshots: DataFrame, snapshot_date: str, columns: Sequence[str]) -> DataFrame:
    """``listing_id`` and ``columns`` of the rows of one date, one row per listing."""
    day = F.lit(snapshot_date).cast("date")
    return snapshots.where(F.col("snapshot_date") == day).select("listing_id", *columns).distinct()


def with_city_key(rows: DataFrame, source: str = "city") -> DataFrame:
    """Replaces ``city`` by its trimmed, lower-cased key and drops rows without one."""
    return rows.withColumn("city", city_key(F.col(source))).where(F.col("city").isNotNull())


def state_key(state: Column) -> Column:
    """Trimmed, upper-cased state; null when empty."""
    key = F.upper(strip_ws(state))
    return F.when(key != "", key)


def average_price_by_city(rows: DataFrame, key: str = "city", value: str = "price", exact: bool = False) -> DataFrame:
    """Mean and count of non-null ``value`` per exact ``key`` text (a null key is its own group).

    ``exact=True`` sums the values as decimals rounded to cents, so the mean does not depend on the
    order in which partial sums meet; the default is the plain double mean.
    """
    if exact:
        total = F.sum(F.col(value).cast("decimal(38,2)")).cast("double")
        mean = F.when(F.count(value) > 0, total / F.count(value))
    else:
        mean = F.avg(value)
    return rows.groupBy(key).agg(mean.alias("avg_price"), F.count(value).alias("n_prices"))


def price_per_sqfoot(rows: DataFrame) -> DataFrame:
    """Mean over listings of ``price / sqfeet`` per city key, for priced listings with a positive size."""
    usable = with_city_key(rows).where(F.col("price").isNotNull() & (F.col("sqfeet") > 0))
    return usable.groupBy("city").agg(
        F.avg(F.col("price") / F.col("sqfeet")).alias("avg_price_per_sqft"),
        F.count(F.lit(1)).alias("n_listings"),
    )


def housing_type_mix(rows: DataFrame) -> DataFrame:
    """Count and share of each housing type (null included) per city key."""
    counts = with_city_key(rows).groupBy("city", "housing_type").agg(F.count(F.lit(1)).alias("n_listings"))
    city_total = F.sum("n_listings").over(Window.partitionBy("city"))
    return counts.withColumn("share", F.col("n_listings") / city_total)


def city_means(rows: DataFrame) -> DataFrame:
    """``n_prices`` and ``avg_price`` per city key over non-null prices."""
    return with_city_key(rows).groupBy("city").agg(
        F.count("price").alias("n_prices"), F.avg("price").alias("avg_price")
    )


def top_cities(rows: DataFrame, k: int = 10, min_prices: int = 20) -> DataFrame:
    """The ``k`` cities with the highest mean price among those with at least ``min_prices`` prices."""
    ranked = city_means(rows).where(F.col("n_prices") >= min_prices)
    order = [F.col("avg_price").desc(), F.col("city").asc()]
    top = ranked.orderBy(*order).limit(k)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(position.alias("position"), "city", "avg_price", "n_prices")


def price_outliers(rows: DataFrame, min_prices: int = 10, whisker: float = 1.5) -> DataFrame:
    """Listings priced outside ``[q1 - 1.5 IQR, q3 + 1.5 IQR]`` of their city (cities with enough prices).

    The fences are one row per city and come out of a shuffle, so adaptive execution measures them
    before the join and broadcasts them when small (as they are at any scale with a bounded number of
    cities); beyond its threshold the join stays a shuffle join whose skewed city partition adaptive
    execution splits.  Counting the fences up front instead would compute the quantiles twice.
    """
    priced = with_city_key(rows).where(F.col("price").isNotNull())
    quartiles = exact_quantiles(priced, ["city"], "price", {"q1": 0.25, "q3": 0.75}).where(F.col("n") >= min_prices)
    spread = F.col("q3") - F.col("q1")
    fences = quartiles.select(
        "city", (F.col("q1") - whisker * spread).alias("low"), (F.col("q3") + whisker * spread).alias("high")
    )
    flagged = priced.join(fences, "city").where((F.col("price") < F.col("low")) | (F.col("price") > F.col("high")))
    return flagged.select("listing_id", "city", "price", "low", "high")


def state_summary(rows: DataFrame) -> DataFrame:
    """Per normalised state (null for missing): listings, priced listings, mean, min and max price."""
    return rows.groupBy(state_key(F.col("state")).alias("state")).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count("price").alias("n_prices"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def region_rollup(rows: DataFrame) -> DataFrame:
    """Counts and mean price per (state, city), per state and overall, with a ``level`` column."""
    keyed = rows.select(
        state_key(F.col("state")).alias("state"), city_key(F.col("city")).alias("city"), "price"
    ).where(F.col("state").isNotNull() & F.col("city").isNotNull())
    rolled = keyed.rollup("state", "city").agg(
        F.count("price").alias("n_prices"), F.avg("price").alias("avg_price"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "state", "city", "n_prices", "avg_price")


def size_price_correlation(rows: DataFrame, min_listings: int = 30) -> DataFrame:
    """Pearson correlation of ``sqfeet`` and ``price`` per city key; null when either does not vary."""
    usable = with_city_key(rows).where(F.col("price").isNotNull() & (F.col("sqfeet") > 0))
    x, y = F.col("sqfeet").cast("double"), F.col("price")
    stats = usable.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
    )
    r = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
    return stats.where(F.col("n_listings") >= min_listings).select("city", "n_listings", r.alias("r"))


def price_histogram(rows: DataFrame, width: float = 250.0) -> DataFrame:
    """Listings per city key and fixed-width price bucket ``floor(price / width) * width``."""
    priced = with_city_key(rows).where(F.col("price").isNotNull())
    bucket = (F.floor(F.col("price") / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return priced.groupBy("city", bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("n_listings"))


def median_price_by_beds(rows: DataFrame) -> DataFrame:
    """Exact interpolated median price per city key and bedroom count."""
    usable = with_city_key(rows).where(F.col("price").isNotNull() & F.col("beds").isNotNull())
    medians = exact_quantiles(usable, ["city", "beds"], "price", {"median_price": 0.5})
    return medians.select("city", "beds", "median_price", F.col("n").alias("n_prices"))


def approximate_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per city key in one pass with bounded memory per group."""
    priced = with_city_key(rows).where(F.col("price").isNotNull())
    stats = priced.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"),
    )
    return stats.select("city", "n_prices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def price_percent_ranks(rows: DataFrame) -> DataFrame:
    """Each priced listing's percent rank within its city key."""
    priced = with_city_key(rows).select("listing_id", "city", "price")
    return percent_ranks(priced, ["city"], "price").select("listing_id", "city", "price", "percent_rank")


def hash_bucket(key: Column) -> Column:
    """First 8 hex digits of the md5 of the key's decimal text, as an integer, mod 100."""
    return F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("long") % 100


def hash_split(rows: DataFrame, key: str = "listing_id", train_below: int = 70) -> DataFrame:
    """Adds ``split``: ``train`` when the key's hash bucket is below ``train_below``, else ``test``."""
    label = F.when(hash_bucket(F.col(key)) < train_below, "train").otherwise("test")
    return rows.withColumn("split", label)


def amenity_share(snapshots: DataFrame, amenities: Sequence[str] = AMENITIES) -> DataFrame:
    """Per snapshot date and amenity: listings with an amenities list, those allowing it, and the share."""
    rows = snapshots.select("snapshot_date", "listing_id", "amenities").distinct()
    listed = F.col("amenities").isNotNull()
    aggs = [F.count(F.when(listed, 1)).alias("n_listed")]
    aggs += [F.count(F.when(F.array_contains("amenities", a), 1)).alias(f"n_{i}") for i, a in enumerate(amenities)]
    per_date = rows.groupBy("snapshot_date").agg(*aggs)
    pairs = ", ".join(f"'{a}', n_{i}" for i, a in enumerate(amenities))
    long = per_date.selectExpr("snapshot_date", "n_listed", f"stack({len(amenities)}, {pairs}) AS (amenity, n_with)")
    share = F.when(F.col("n_listed") > 0, F.col("n_with") / F.col("n_listed"))
    return long.select("snapshot_date", "amenity", "n_with", "n_listed", share.alias("share"))


def amenity_rent_premium(rows: DataFrame, amenities: Sequence[str] = AMENITIES) -> DataFrame:
    """Per city key and amenity: listings whose list has it and not, their mean rents and the premium.

    ``rows`` are snapshot rows with ``city, price, amenities``; priced listings with a non-null
    amenities list take part and amenities are matched exactly.  ``premium`` is the mean rent with the
    amenity minus the mean without, null when either side has no listing.  One row per city and
    amenity (all of ``amenities``).  Conditional aggregates in one partial aggregation per city, then
    a ``stack`` to long form: no row is ever multiplied by the number of amenities.
    """
    usable = with_city_key(rows).where(F.col("price").isNotNull() & F.col("amenities").isNotNull())
    aggs = []
    for i, a in enumerate(amenities):
        # A list holding a null element but not ``a`` does not have it (array_contains would say null).
        has = F.coalesce(F.array_contains("amenities", a), F.lit(False))
        aggs += [
            F.count(F.when(has, 1)).alias(f"nw_{i}"),
            F.count(F.when(~has, 1)).alias(f"nn_{i}"),
            F.avg(F.when(has, F.col("price"))).alias(f"aw_{i}"),
            F.avg(F.when(~has, F.col("price"))).alias(f"an_{i}"),
        ]
    per_city = usable.groupBy("city").agg(*aggs)
    quads = ", ".join(f"'{a}', nw_{i}, nn_{i}, aw_{i}, an_{i}" for i, a in enumerate(amenities))
    long = per_city.selectExpr(
        "city", f"stack({len(amenities)}, {quads}) AS (amenity, n_with, n_without, avg_with, avg_without)"
    )
    return long.withColumn("premium", F.col("avg_with") - F.col("avg_without"))


def listing_age(snapshots: DataFrame, old_after_days: float = 90.0) -> DataFrame:
    """Per snapshot date and city key: how long the exported listings had been on the market.

    A listing's age is the time from its ``posted_at`` to the end of the snapshot day (next midnight
    UTC), in days of 86,400 seconds; listings without ``posted_at`` or a city are left out.  Columns:
    ``snapshot_date, city, n_listings, avg_age_days, max_age_days, share_old`` (share older than
    ``old_after_days``).  Exported copies count once; the counts are partial aggregations.
    """
    rows = with_city_key(snapshots.select("snapshot_date", "listing_id", "city", "posted_at").distinct())
    day_end = (F.unix_date("snapshot_date").cast("long") + 1) * F.lit(86_400_000_000)
    age = (day_end - F.unix_micros("posted_at")) / F.lit(86_400_000_000.0)
    aged = rows.where(F.col("posted_at").isNotNull()).withColumn("_age", age)
    return aged.groupBy("snapshot_date", "city").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg("_age").alias("avg_age_days"),
        F.max("_age").alias("max_age_days"),
        F.avg(F.when(F.col("_age") > F.lit(old_after_days), 1.0).otherwise(0.0)).alias("share_old"),
    )


def compare_snapshots(
    snapshots: DataFrame, old_date: str, new_date: str, columns: Sequence[str], tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Both snapshots side by side per ``listing_id``, with ``change`` new, deleted, modified or null.

    One aggregation over the rows of the two dates replaces de-duplicating each side and joining them:
    per listing, the row of each date is taken as a struct (copies are identical, so any one will do).
    Columns come back as ``old_<c>`` and ``new_<c>``.
    """
    old_day, new_day = F.lit(old_date).cast("date"), F.lit(new_date).cast("date")
    rows = snapshots.where(F.col("snapshot_date").isin(old_day, new_day))
    row = F.struct(*[F.col(c) for c in columns])
    sides = rows.groupBy("listing_id").agg(
        F.max(F.when(F.col("snapshot_date") == old_day, row)).alias("_old"),
        F.max(F.when(F.col("snapshot_date") == new_day, row)).alias("_new"),
    )
    flat = sides.select(
        "listing_id",
        *[F.col(f"_old.{c}").alias(f"old_{c}") for c in columns],
        *[F.col(f"_new.{c}").alias(f"new_{c}") for c in columns],
        F.col("_old").isNotNull().alias("_in_old"),
        F.col("_new").isNotNull().alias("_in_new"),
    )
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(~F.col("_in_old"), "new").when(~F.col("_in_new"), "deleted").when(differs, "modified")
    return flat.withColumn("change", change).drop("_in_old", "_in_new")


def city_change_summary(compared: DataFrame) -> DataFrame:
    """Per city key (new snapshot's city, else old): new, deleted and modified counts and mean price change."""
    city = city_key(F.coalesce(F.col("new_city"), F.col("old_city")))
    delta = F.col("new_price") - F.col("old_price")
    keyed = compared.withColumn("city", city).where(F.col("city").isNotNull())
    return keyed.groupBy("city").agg(
        F.count(F.when(F.col("change") == "new", 1)).alias("n_new"),
        F.count(F.when(F.col("change") == "deleted", 1)).alias("n_deleted"),
        F.count(F.when(F.col("change") == "modified", 1)).alias("n_modified"),
        F.avg(delta).alias("avg_change"),
    )


def price_per_bed(rows: DataFrame) -> DataFrame:
    """Mean of ``price / beds`` per city key and housing type, for priced listings with bedrooms."""
    usable = with_city_key(rows).where(F.col("price").isNotNull() & (F.col("beds") > 0))
    return usable.groupBy("city", "housing_type").agg(
        F.avg(F.col("price") / F.col("beds")).alias("avg_price_per_bed"), F.count(F.lit(1)).alias("n_listings")
    )


def rent_by_distance(rows: DataFrame, cities: DataFrame, edges_km: Sequence[float] = DISTANCE_BANDS_KM) -> DataFrame:
    """Listings, mean rent and mean distance per city and band of distance from the city centre.

    ``rows`` are snapshot rows with ``city, state, price, lat, lon``; priced listings with coordinates
    are matched to the ``cities`` dimension on the trimmed, case-folded (city, state) pair, whose
    ``lat, lon`` is the centre.  A listing falls in the band of the largest edge not above its
    great-circle distance (``edges_km`` ascending, starting at 0).  The dimension is broadcast behind a
    row-count bound; the counts are partial aggregations, so a hot city is combined map-side.
    """
    centres = cities.select(
        city_key(F.col("city")).alias("city"),
        state_key(F.col("state")).alias("state"),
        F.col("lat").alias("_clat"),
        F.col("lon").alias("_clon"),
    ).where(F.col("city").isNotNull() & F.col("state").isNotNull())
    listings = rows.select(
        city_key(F.col("city")).alias("city"), state_key(F.col("state")).alias("state"), "price", "lat", "lon"
    ).where(F.col("price").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    placed = listings.join(broadcast_if_small(centres), ["city", "state"])
    km = distance_km(F.col("_clat"), F.col("_clon"), F.col("lat"), F.col("lon"))
    edges = sorted(float(e) for e in edges_km)
    band = F.lit(edges[0])
    for edge in edges[1:]:
        band = F.when(F.col("_km") >= F.lit(edge), F.lit(edge)).otherwise(band)
    banded = placed.withColumn("_km", km).withColumn("band_km", band)
    return banded.groupBy("state", "city", "band_km").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg("price").alias("avg_price"), F.avg("_km").alias("avg_km")
    )
