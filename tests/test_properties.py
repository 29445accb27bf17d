"""Property checks: the comma split against a direct model of a JVM String.split(","), and order laws."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentflow.functions import field_count, is_header_line, quote_record, split_fields
from rentflow.operators import export_lines as ex
from rentflow.operators.snapshots import average_price_by_city


def jvm_split(line: str) -> list[str]:
    """A plain String.split(",") on the JVM: cut at every comma, then drop trailing empty fields."""
    parts = line.split(",")
    if line == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINES = st.lists(st.text(alphabet=",a b\"é\t", max_size=12), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_split_and_counts_match_the_model(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = df.select(
        split_fields(F.col("value")).alias("f"),
        field_count(F.col("value")).alias("n"),
        is_header_line(F.col("value")).alias("h"),
        quote_record(split_fields(F.col("value"))).alias("r"),
    ).collect()
    for line, row in zip(lines, got):
        fields = jvm_split(line)
        assert row["f"] == fields, line
        assert row["n"] == len(fields), line
        assert row["h"] == (bool(fields) and fields[0] == "id"), line
        assert row["r"] == ",".join('"' + f.replace('"', '""') + '"' for f in fields), line


def test_city_means_ignore_row_order_and_partitioning(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice(["reno", "Reno", " reno", None, "austin"]), rng.choice([None, 0.0, 950.5, 1200.0, 99999.0]))
            for i in range(400)]
    base = {tuple(r) for r in average_price_by_city(spark.createDataFrame(rows, "listing_id long, city string, price double")).collect()}
    for parts in (1, 3, 17):
        shuffled = rows[:]
        rng.shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "listing_id long, city string, price double").repartition(parts)
        got = {tuple(r) for r in average_price_by_city(df).collect()}
        assert {(c, round(a, 9) if a is not None else None, n) for c, a, n in got} == {
            (c, round(a, 9) if a is not None else None, n) for c, a, n in base
        }


def test_parsing_does_not_depend_on_partitioning(spark):
    lines = ["id,price,city", "1,10,a", "2,x,b", "3,30", ",4,c", "id,1,2", "5,5e1,d"] * 7
    rows = [("f", i, v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    one = sorted(tuple(r) for r in ex.parse_listings(df.coalesce(1), ex.NARROW).collect())
    many = sorted(tuple(r) for r in ex.parse_listings(df.repartition(9), ex.NARROW).collect())
    assert one == many and len(one) == 21


def test_exact_mean_and_periods(spark):
    from rentflow.operators.market_trends import monthly_city_means

    rows = [(1, "a", 0.1), (2, "a", 0.2), (3, "a", 0.3), (4, "b", None)]
    got = {r["city"]: (r["avg_price"], r["n_prices"]) for r in average_price_by_city(spark.createDataFrame(rows, "listing_id long, city string, price double"), exact=True).collect()}
    assert got == {"a": (0.6 / 3, 3), "b": (None, 0)}
    events = spark.createDataFrame(
        [(1, 7, "upsert", "2024-03-31 23:00:00", " A ", 10.0), (2, 8, "upsert", "2024-04-01 01:00:00", "a", 30.0), (3, 9, "upsert", "2024-04-20 00:00:00", "a", 50.0)],
        "seq long, listing_id long, op string, t string, city string, price double",
    ).selectExpr("seq", "listing_id", "op", "CAST(t AS TIMESTAMP) AS event_time", "city", "price")
    weekly = {(str(r["month"]), r["avg_price"], r["change"]) for r in monthly_city_means(events, "week").collect()}
    assert weekly == {("2024-03-25", 10.0, None), ("2024-04-01", 30.0, 20.0), ("2024-04-15", 50.0, 20.0)}
