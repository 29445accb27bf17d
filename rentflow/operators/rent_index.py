"""Rent indexes that a changing mix of homes cannot move: over matched homes, and with features held fixed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.operators.snapshots import state_key

FEATURES = ("sqfeet", "beds", "baths")
# Share of a column that must not follow from the others for its effect to be told apart.
_LEAST_OWN_SHARE = 1e-9


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def _priced(value: Column) -> Column:
    return _finite(value) & (value > 0)


def matched_index(snapshots: DataFrame) -> DataFrame:
    """Chained index of rents, overall and per state, from homes that are priced on two successive snapshot dates.

    A link is the geometric mean of later over earlier price, and the index 100 times the product of a group's links.
    The pairs come from one aggregation: each row counts at its own date and, as the earlier price, at the next.
    """
    dates = snapshots.select("snapshot_date").distinct()  # one row per snapshot
    dates = dates.select("snapshot_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("next_date"))
    rows = snapshots.where(_priced(F.col("price"))).select("listing_id", "snapshot_date", F.col("price").cast("double").alias("price"), state_key(F.col("state")).alias("state"))
    sides = rows.join(dates, "snapshot_date").select("listing_id", F.explode(F.array(
        F.struct(F.col("snapshot_date").alias("date"), F.struct("price", "state").alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct(F.col("next_date").alias("date"), F.lit(None).cast("struct<price: double, state: string>").alias("now"), F.col("price").alias("before")),
    )).alias("s")).select("listing_id", "s.*").where(F.col("date").isNotNull())
    pairs = sides.groupBy("listing_id", "date").agg(F.max("now").alias("now"), F.max("before").alias("before")).where(F.col("now").isNotNull() & F.col("before").isNotNull())
    pairs = pairs.select("date", F.col("now.state").alias("state"), (F.ln("now.price") - F.ln("before")).alias("step"))
    groups = F.array(F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("state")), F.struct(F.lit("state").alias("level"), F.col("state").alias("state")))
    links = pairs.select("date", "step", F.explode(groups).alias("g")).select("date", "step", "g.*").where((F.col("level") == "all") | F.col("state").isNotNull())
    links = links.groupBy("level", "state", "date").agg(F.count(F.lit(1)).alias("n_matched"), F.avg("step").alias("step"))
    so_far = F.sum("step").over(Window.partitionBy("level", "state").orderBy("date"))
    return links.select("level", "state", F.col("date").alias("snapshot_date"), "n_matched", F.exp("step").alias("link"), (100 * F.exp(so_far)).alias("price_index"))


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regressions from summed cross-products, one row per state."""
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            dates = sorted(row.dates, key=lambda d: d["snapshot_date"])
            n = np.array([d["n"] for d in dates], dtype=np.float64)
            within = np.sum([np.reshape(d["within"], (4, 4)) for d in dates], axis=0)
            means = np.array([d["means"] for d in dates])
            x, xy = within[:3, :3], within[:3, 3]
            scale = np.sqrt(np.where(np.diag(x) > 0, np.diag(x), 1))
            if (np.diag(x) <= 0).any() or np.linalg.eigvalsh(x / np.outer(scale, scale))[0] < _LEAST_OWN_SHARE:
                continue
            effects = np.linalg.solve(x / np.outer(scale, scale), xy / scale) / scale
            level = means[:, 3] - means[:, :3] @ effects
            for d, count, value in zip(dates, n, level - level[0], strict=True):
                out.append((row.state, d["snapshot_date"], int(count), 100 * np.exp(value), *np.exp(effects * [100, 1, 1])))
        yield pd.DataFrame(out, columns=["state", "snapshot_date", "n_listings", "price_index", "sqfeet_factor", "beds_factor", "baths_factor"])


def feature_index(snapshots: DataFrame) -> DataFrame:
    """Rent index per state with size, beds and baths held fixed, and what each of them adds to the rent.

    Least squares of the logarithm of price on the features and one free number per date.  Everything that a fit needs are
    sums of products around the means of each state and date, which partial aggregations deliver: no fit sees a listing.
    States whose rows do not determine all numbers are left out.
    """
    usable = _priced(F.col("price"))
    for c in FEATURES:
        usable = usable & _finite(F.col(c).cast("double"))
    rows = snapshots.where(usable).select("listing_id", "snapshot_date", state_key(F.col("state")).alias("state"), "price", *FEATURES).where(F.col("state").isNotNull()).distinct()
    values = [F.col(c).cast("double") for c in FEATURES] + [F.ln("price")]
    n = F.count(F.lit(1))
    within = [F.covar_pop(a, b) * n for a in values for b in values]
    sums = rows.groupBy("state", "snapshot_date").agg(n.alias("n"), F.array(*map(F.avg, values)).alias("means"), F.array(*within).alias("within"))
    per_state = sums.groupBy("state").agg(F.collect_list(F.struct("snapshot_date", "n", "means", "within")).alias("dates"))
    schema = "state STRING, snapshot_date DATE, n_listings BIGINT, price_index DOUBLE, sqfeet_factor DOUBLE, beds_factor DOUBLE, baths_factor DOUBLE"
    return per_state.mapInPandas(_solve, schema)
