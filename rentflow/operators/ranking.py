"""Exact ranks and quantiles per group without sorting whole groups in one task.

Rows are first counted per group and distinct value (a partial aggregation, so a hot group shrinks
map-side), and only the distinct values are scanned in order within their group, in value ranges
when a group has very many of them.  Each value then knows how many
rows of its group lie strictly below it, which gives percentile ranks and exact interpolated quantiles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.operators.sequences import HOT_ROWS, RANGE, RANGE_ROWS, scan_before, split_hot_keys


def value_ranks(
    df: DataFrame, group_cols: Sequence[str], value: str, hot_rows: int = HOT_ROWS, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Per group and distinct non-null ``value``: ``n_v`` rows with it, ``n_below`` rows below, group size ``n``.

    The running count runs over distinct values only; a group with very many distinct values is split
    into value ranges (``rentflow.operators.sequences``).  The group size is the rows below plus the
    rows at and above each value (a backward scan), so no group is ever gathered to join its total back.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("n_v"))
    ranged, split = split_hot_keys(counts, group_cols, F.col(value), hot_rows, range_rows)
    below = scan_before(ranged, group_cols, [value], F.col("n_v"), "sum", "n_below", split=split)
    above = scan_before(below, group_cols, [value], F.col("n_v"), "sum", "_n_above", reverse=True, split=split)
    sized = above.withColumn("n", F.col("n_below") + F.col("n_v") + F.col("_n_above"))
    return sized.drop(RANGE, "_n_above")


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Per group: ``n`` and, for each name, the value at 0-based position ``p*(n-1)`` of the sorted values,
    interpolated linearly between the two neighbours."""
    ranked = value_ranks(df, group_cols, value)
    aggs = [F.max("n").alias("n")]
    for name, p in probabilities.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            holds = (F.col("n_below") <= idx) & (idx < F.col("n_below") + F.col("n_v"))
            aggs.append(F.max(F.when(holds, F.col(value))).alias(f"_{name}_{side}"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_{name}_frac"))
    out = ranked.groupBy(*group_cols).agg(*aggs)
    for name in probabilities:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out = out.withColumn(name, F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)))
        out = out.drop(f"_{name}_lo", f"_{name}_hi", f"_{name}_frac")
    return out


def percent_ranks(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Adds ``percent_rank`` = rows of the group strictly below / (group size - 1), 0 for a single row.

    Rows with a null ``value`` are dropped.  The join back runs on ``(group, value)``, which spreads a hot
    group over many tasks.
    """
    ranked = value_ranks(df, group_cols, value)
    pr = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("n_below") / (F.col("n") - 1))
    ranked = ranked.select(*group_cols, value, pr.alias("percent_rank"))
    return df.where(F.col(value).isNotNull()).join(ranked, [*group_cols, value], "inner")
