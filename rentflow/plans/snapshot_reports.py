"""Reports over the quarterly snapshots ``listing_snapshots`` (default: the 2025-06-30 export)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.operators import comparables, rent_index
from rentflow.operators import snapshots as snap
from rentflow.operators.map_tiles import map_tiles
from rentflow.plans.workspace import fresh_dir
from rentflow.sources import read_table

LATEST_SNAPSHOT = "2025-06-30"
PREVIOUS_SNAPSHOT = "2025-03-31"


def _rows(spark: SparkSession, tables_dir: str, date: str, *columns: str) -> DataFrame:
    return snap.snapshot_rows(read_table(spark, tables_dir, "listing_snapshots"), date, columns)


def average_price_by_city(spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT) -> DataFrame:
    """Flagship: mean price and priced-listing count per city, cities compared exactly as written."""
    return snap.average_price_by_city(_rows(spark, tables_dir, snapshot_date, "city", "price"))


def price_per_sqfoot_by_city(spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT) -> DataFrame:
    """Mean rent per square foot per city."""
    return snap.price_per_sqfoot(_rows(spark, tables_dir, snapshot_date, "city", "price", "sqfeet"))


def listing_type_mix_by_city(spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT) -> DataFrame:
    """Count and share of each housing type per city."""
    return snap.housing_type_mix(_rows(spark, tables_dir, snapshot_date, "city", "housing_type"))


def top_cities_by_average_price(
    spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT, k: int = 10, min_prices: int = 20
) -> DataFrame:
    """The ``k`` most expensive cities by mean price."""
    return snap.top_cities(_rows(spark, tables_dir, snapshot_date, "city", "price"), k, min_prices)


def price_outliers_by_city(spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT) -> DataFrame:
    """Listings outside their city's interquartile fences."""
    return snap.price_outliers(_rows(spark, tables_dir, snapshot_date, "city", "price"))


def state_price_summary(spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT) -> DataFrame:
    """Listings, priced listings and mean, minimum and maximum price per state."""
    return snap.state_summary(_rows(spark, tables_dir, snapshot_date, "state", "price"))


def region_rollup_prices(spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT) -> DataFrame:
    """Priced listings and mean price per state and city, per state, and overall."""
    return snap.region_rollup(_rows(spark, tables_dir, snapshot_date, "state", "city", "price"))


def feature_price_correlation_by_city(
    spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Correlation of size and rent per city."""
    return snap.size_price_correlation(_rows(spark, tables_dir, snapshot_date, "city", "price", "sqfeet"))


def price_histogram_by_city(
    spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT, width: float = 250.0
) -> DataFrame:
    """Listings per city and fixed-width rent bucket."""
    return snap.price_histogram(_rows(spark, tables_dir, snapshot_date, "city", "price"), width)


def median_rent_by_beds(spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT) -> DataFrame:
    """Exact median rent per city and bedroom count."""
    return snap.median_price_by_beds(_rows(spark, tables_dir, snapshot_date, "city", "price", "beds"))


def city_price_quantiles(spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT) -> DataFrame:
    """Approximate median and 90th percentile of rent per city."""
    return snap.approximate_quantiles(_rows(spark, tables_dir, snapshot_date, "city", "price"))


def price_percentile_rank(spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT) -> DataFrame:
    """Each listing's rent as a percentile rank within its city."""
    return snap.price_percent_ranks(_rows(spark, tables_dir, snapshot_date, "city", "price"))


def train_test_split_by_key(
    spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT, train_below: int = 70
) -> DataFrame:
    """Repeatable train/test assignment of the snapshot's listings by a hash of the id."""
    return snap.hash_split(_rows(spark, tables_dir, snapshot_date), "listing_id", train_below)


def snapshot_amenity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listed homes allowing each amenity, per snapshot."""
    return snap.amenity_share(read_table(spark, tables_dir, "listing_snapshots"))


def _compare(spark: SparkSession, tables_dir: str, old_date: str, new_date: str) -> DataFrame:
    snapshots = read_table(spark, tables_dir, "listing_snapshots")
    return snap.compare_snapshots(snapshots, old_date, new_date, ("city", *snap.TRACKED_COLUMNS))


def listing_changes_between_snapshots(
    spark: SparkSession, tables_dir: str, old_date: str = PREVIOUS_SNAPSHOT, new_date: str = LATEST_SNAPSHOT
) -> DataFrame:
    """New, deleted and modified listings between two snapshots, with both prices."""
    compared = _compare(spark, tables_dir, old_date, new_date).where(F.col("change").isNotNull())
    return compared.select("listing_id", "change", "old_price", "new_price")


def city_price_change_between_snapshots(
    spark: SparkSession, tables_dir: str, old_date: str = PREVIOUS_SNAPSHOT, new_date: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Per city: new, deleted and modified listings and the mean price change of continuing ones."""
    return snap.city_change_summary(_compare(spark, tables_dir, old_date, new_date))


def snapshot_price_per_bed(spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT) -> DataFrame:
    """Mean rent per bedroom per city and housing type."""
    return snap.price_per_bed(_rows(spark, tables_dir, snapshot_date, "city", "housing_type", "price", "beds"))


def rent_by_distance_band(
    spark: SparkSession,
    tables_dir: str,
    snapshot_date: str = LATEST_SNAPSHOT,
    edges_km: tuple[float, ...] = snap.DISTANCE_BANDS_KM,
) -> DataFrame:
    """Rent gradient: listings and mean rent per city and band of distance from the city centre."""
    rows = _rows(spark, tables_dir, snapshot_date, "city", "state", "price", "lat", "lon")
    return snap.rent_by_distance(rows, read_table(spark, tables_dir, "cities"), edges_km)


def comparable_rents(
    spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT, radius_km: float = 10.0, k: int = 10
) -> DataFrame:
    """Pricing help: each listing's rent against the median of its nearest homes of the same kind, across city borders."""
    rows = _rows(spark, tables_dir, snapshot_date, "price", "beds", "housing_type", "lat", "lon")
    return comparables.comparable_rents(rows, radius_km, k)


def matched_listing_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rent index per state and overall that compares each home only with itself."""
    return rent_index.matched_index(read_table(spark, tables_dir, "listing_snapshots"))


def rent_index_by_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rent index per state with size, beds and baths held fixed, and what each feature adds to the rent."""
    return rent_index.feature_index(read_table(spark, tables_dir, "listing_snapshots"))


def amenity_rent_premium_by_city(
    spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT
) -> DataFrame:
    """Mean rent with and without each amenity per city, and the difference (the amenity's premium)."""
    return snap.amenity_rent_premium(_rows(spark, tables_dir, snapshot_date, "city", "price", "amenities"))


def listing_age_by_city(spark: SparkSession, tables_dir: str, old_after_days: float = 90.0) -> DataFrame:
    """Age of the listed stock per quarterly snapshot and city: mean and maximum days since posting and
    the share of listings older than ``old_after_days``."""
    return snap.listing_age(read_table(spark, tables_dir, "listing_snapshots"), old_after_days)


def rent_map_tiles(
    spark: SparkSession, tables_dir: str, snapshot_date: str = LATEST_SNAPSHOT, min_zoom: int = 4, max_zoom: int = 12, output_dir: str | None = None
) -> DataFrame:
    """Writes and returns listings and median rent per map tile, in one folder per zoom level that can be read alone."""
    tiles = map_tiles(_rows(spark, tables_dir, snapshot_date, "price", "lat", "lon"), min_zoom, max_zoom)
    target = output_dir or fresh_dir(spark, "map-tiles")
    tiles.write.mode("errorifexists").partitionBy("zoom").parquet(target)
    return spark.read.schema(tiles.schema).parquet(target).select(*tiles.columns)
