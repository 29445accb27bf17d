"""Ordered scans per key that stay parallel when one key holds a large share of all rows.

A window partitioned by key sends every row of a key to one task.  Here, keys with more than
``hot_rows`` rows are split into consecutive ranges of about ``range_rows`` rows each (by a numeric
column that grows with the order), each range is scanned by its own task, and the state of all earlier
ranges is carried in from a small per-range summary.  Keys below the threshold are a single range, so
they take the plain window path with no extra join.

Supported scans over the rows strictly before each row: ``max``, ``sum`` and ``last`` (last non-null
value).  The previous or next row of a sequence is ``last`` of a struct in forward or reverse order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with more rows than this is split into ranges.
HOT_ROWS = 1_000_000
# Rows per range of a split key.
RANGE_ROWS = 250_000

# Most ranges of one key.
MAX_RANGES = 10_000

# Most cut points, over all hot keys, that are broadcast.
MAX_BROADCAST_CUTS = 1_000_000

RANGE = "_range"
# Range number of every row of an ordinary (not split) key.
WHOLE_KEY = -1


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_num: Column,
    hot_rows: int = HOT_ROWS,
    range_rows: int = RANGE_ROWS,
    stats_from: DataFrame | None = None,
) -> tuple[DataFrame, bool]:
    """Adds ``_range``: -1 for ordinary keys, and for hot keys the index (from 0) of the row's range.

    Returns the frame and whether any key is hot.  Finding out runs one job: a partial aggregation of
    row counts per key.  Without hot keys every row gets range -1 and no hot-key table is joined at
    all; their table is broadcast while it has at most ``MAX_BROADCAST_CUTS`` cut points, else joined by a shuffle.
    ``order_num`` is any number that never decreases along the scan order.  Ranges are cut at its measured
    quantiles, so they hold about ``range_rows`` rows each even where the rows come in bursts.

    ``stats_from`` counts rows per key in another frame instead: a cheap source whose rows per key
    bound those of ``df`` and whose ``order_num`` values span them (the raw events behind a derived
    frame), so the counting job does not have to compute ``df`` a second time.
    """
    source = df if stats_from is None else stats_from
    hot = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
    n_hot, most = hot.agg(F.count(F.lit(1)), F.max("_n")).first()
    if n_hot == 0:
        return df.withColumn(RANGE, F.lit(WHOLE_KEY).cast("long")), False
    n_ranges = min(MAX_RANGES, -(-most // range_rows))
    bounded = F.broadcast if n_hot * n_ranges <= MAX_BROADCAST_CUTS else lambda x: x
    shares = [i / n_ranges for i in range(1, n_ranges)] or [1.0]
    cuts = F.percentile_approx("_split_order", shares, 20 * n_ranges).alias("_split_cuts")
    ranges = source.withColumn("_split_order", order_num).join(bounded(hot.select(*keys)), list(keys), "left_semi").groupBy(*keys).agg(cuts)
    marked = df.withColumn("_split_order", order_num).join(bounded(ranges.withColumn("_split_hot", F.lit(True))), list(keys), "left")
    earlier = F.size(F.filter(F.coalesce("_split_cuts", F.array().cast(ranges.schema["_split_cuts"].dataType)), lambda c: c < F.col("_split_order")))
    return marked.withColumn(RANGE, F.when(F.col("_split_hot"), earlier).otherwise(WHOLE_KEY).cast("long")).drop("_split_order", "_split_cuts", "_split_hot"), True


def _combine(op: str, inner: Column, carry: Column) -> Column:
    if op == "max":
        return F.greatest(inner, carry)
    if op == "sum":
        return F.coalesce(inner, F.lit(0)) + F.coalesce(carry, F.lit(0))
    return F.coalesce(inner, carry)


def scan_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    op: str,
    out: str,
    reverse: bool = False,
    split: bool = True,
) -> DataFrame:
    """Adds ``out``: ``op`` over ``value`` of the key's rows strictly before each row in ``order``.

    With ``reverse`` the scan runs backwards, over the rows strictly after each row.  ``df`` must carry
    the ``_range`` column of ``split_hot_keys``; pass its flag as ``split`` (no hot keys: a plain window).  ``sum`` of no rows is 0; ``max`` and ``last`` of no
    rows are null.  Each range is one window partition; the rows of all earlier ranges of a split key
    arrive as one carried value per range, joined from a table with a row per range of the hot keys only.
    """
    if op not in ("max", "sum", "last"):
        raise ValueError("op must be max, sum or last")
    sort = [F.col(c).desc() if reverse else F.col(c) for c in order]
    earlier = Window.partitionBy(*keys, RANGE).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    inner = {"max": F.max("_v"), "sum": F.sum("_v"), "last": F.last("_v", ignorenulls=True)}[op].over(earlier)
    rows = df.withColumn("_v", value).withColumn("_in", inner)
    if not split:
        return rows.withColumn(out, _combine(op, F.col("_in"), F.lit(None))).drop("_v", "_in")

    if op == "last":
        stamped = F.when(F.col("_v").isNotNull(), F.struct(*[F.col(c) for c in order], F.col("_v").alias("_x")))
        total = (F.min(stamped) if reverse else F.max(stamped)).getField("_x")
    else:
        total = {"max": F.max("_v"), "sum": F.sum("_v")}[op]
    ranges = df.where(F.col(RANGE) > WHOLE_KEY).withColumn("_v", value)
    summary = ranges.groupBy(*keys, RANGE).agg(total.alias("_t"))
    range_order = F.col(RANGE).desc() if reverse else F.col(RANGE)
    prior = Window.partitionBy(*keys).orderBy(range_order).rowsBetween(Window.unboundedPreceding, -1)
    carry_op = {"max": F.max("_t"), "sum": F.sum("_t"), "last": F.last("_t", ignorenulls=True)}[op]
    carry = summary.select(*keys, RANGE, carry_op.over(prior).alias("_carry"))
    joined = rows.join(carry, [*keys, RANGE], "left")
    return joined.withColumn(out, _combine(op, F.col("_in"), F.col("_carry"))).drop("_v", "_in", "_carry")


def previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], out: str, split: bool = True
) -> DataFrame:
    """Adds struct ``out`` holding ``cols`` of the previous row in ``order`` (null for the first)."""
    return scan_before(df, keys, order, F.struct(*[F.col(c) for c in cols]), "last", out, split=split)


def next_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], out: str, split: bool = True
) -> DataFrame:
    """Adds struct ``out`` holding ``cols`` of the next row in ``order`` (null for the last)."""
    return scan_before(df, keys, order, F.struct(*[F.col(c) for c in cols]), "last", out, reverse=True, split=split)
