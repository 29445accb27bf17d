"""Range-split scans equal plain ordered scans, for hot and ordinary keys alike."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rentflow.operators.sequences import next_row, previous_row, scan_before, split_hot_keys


def brute(rows, op, reverse=False):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs = sorted(rs, key=lambda r: (r[1], r[2]), reverse=reverse)
        seen = []
        for r in rs:
            vals = [x[3] for x in seen if x[3] is not None]
            if op == "max":
                out[r[2]] = max(vals) if vals else None
            elif op == "sum":
                out[r[2]] = sum(vals)
            else:
                out[r[2]] = vals[-1] if vals else None
            seen.append(r)
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    # key "hot" holds most rows; values may be null; times repeat so seq breaks ties
    data, seq = [], 0
    for key, n in (("hot", 400), ("a", 5), ("b", 1), ("c", 30)):
        for _ in range(n):
            seq += 1
            value = None if rng.random() < 0.2 else rng.randint(-50, 50)
            data.append((key, rng.randint(0, 60), seq, value))
    rng.shuffle(data)
    return data


@pytest.mark.parametrize("op", ["max", "sum", "last"])
@pytest.mark.parametrize("reverse", [False, True])
def test_split_scan_matches_brute_force(spark, rows, op, reverse):
    df = spark.createDataFrame(rows, "k string, t long, seq long, v long")
    split, hot = split_hot_keys(df, ["k"], F.col("t"), hot_rows=20, range_rows=7)
    assert hot
    assert split.where("k = 'hot'").select("_range").distinct().count() > 5
    assert split.where("k = 'b'").first()["_range"] == -1
    got = scan_before(split, ["k"], ["t", "seq"], F.col("v"), op, "out", reverse=reverse)
    plain, hot = split_hot_keys(df, ["k"], F.col("t"), hot_rows=10_000, range_rows=7)
    assert not hot
    unsplit = scan_before(plain, ["k"], ["t", "seq"], F.col("v"), op, "out", reverse=reverse, split=False)
    assert {r["seq"]: r["out"] for r in unsplit.collect()} == brute(rows, op, reverse)
    result = {r["seq"]: r["out"] for r in got.collect()}
    assert len(result) == len(rows)
    assert result == brute(rows, op, reverse)


def test_previous_and_next_rows(spark, rows):
    df = spark.createDataFrame(rows, "k string, t long, seq long, v long")
    split, _ = split_hot_keys(df, ["k"], F.col("t"), hot_rows=20, range_rows=7)
    got = next_row(previous_row(split, ["k"], ["t", "seq"], ["seq"], "prev"), ["k"], ["t", "seq"], ["seq"], "next")
    order = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        order.setdefault(r[0], []).append(r[2])
    expect = {}
    for seqs in order.values():
        for i, s in enumerate(seqs):
            expect[s] = (seqs[i - 1] if i else None, seqs[i + 1] if i + 1 < len(seqs) else None)
    result = {r["seq"]: (r["prev"] and r["prev"]["seq"], r["next"] and r["next"]["seq"]) for r in got.collect()}
    assert result == expect


def test_value_ranks_split_into_value_ranges_match_window_ranks(spark):
    from pyspark.sql import Window

    from rentflow.operators.ranking import value_ranks

    rng = random.Random(3)
    rows = [("big" if i % 5 else "small", float(rng.randint(0, 300)) + rng.choice([0.0, 0.25])) for i in range(2000)]
    rows += [("big", None), ("none", None)]
    df = spark.createDataFrame(rows, "city string, price double")
    got = value_ranks(df, ["city"], "price", hot_rows=50, range_rows=20)
    plain = df.where("price IS NOT NULL").withColumn("r", F.rank().over(Window.partitionBy("city").orderBy("price")) - 1)
    plain = plain.groupBy("city", "price").agg(F.count(F.lit(1)).alias("n_v"), F.min("r").alias("n_below"))
    plain = plain.join(plain.groupBy("city").agg(F.sum("n_v").alias("n")), "city")
    cols = ["city", "price", "n_v", "n_below", "n"]
    assert sorted(tuple(r) for r in got.select(cols).collect()) == sorted(tuple(r) for r in plain.select(cols).collect())


def test_bursts_and_long_spans_are_split_evenly(spark):
    """A key with a year and a half of events in microseconds, half of them within one minute."""
    from rentflow.operators.sequences import RANGE_ROWS

    minute, span = 60_000_000, 547 * 86_400_000_000
    df = spark.range(4000).selectExpr("1L AS k", f"CASE WHEN id % 2 = 0 THEN id * {minute // 4000} ELSE id * {span // 4000} END AS t")
    split, hot = split_hot_keys(df, ["k"], F.col("t"), hot_rows=100, range_rows=400)
    sizes = [r["count"] for r in split.groupBy("_range").count().collect()]
    assert hot and len(sizes) >= 9 and max(sizes) <= 800
    whole, _ = split_hot_keys(df, ["k"], F.col("t"), hot_rows=2, range_rows=RANGE_ROWS)
    assert previous_row(whole, ["k"], ["t"], ["t"], "p").where("p IS NULL").count() == 1
