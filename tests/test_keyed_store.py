"""Keyed store: per-cell resolution, upserts, compaction and the store reports on literal puts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentflow.sinks.keyed_store import upsert_cells
from rentflow.sources.keyed_store import PUT_SCHEMA, newest_cells, read_puts, scan_column, scan_table

PUTS = [
    ("products", "p1", 1, ("lamp", "10.5", None)),
    ("products", "p2", 1, ("desk", "20.25", None)),
    ("products", "p1", 2, (None, "11.0", None)),
    ("products", "p3", 2, ("rug", None, None)),
    ("products", "p3", 2, ("rug", None, None)),
]


def puts_df(spark, rows=PUTS):
    return spark.createDataFrame(rows, PUT_SCHEMA)


def test_newest_cell_wins_per_cell(spark):
    rows = {r["row_key"]: (r["name"], r["price"]) for r in scan_table(puts_df(spark), "products").collect()}
    assert rows == {"p1": ("lamp", "11.0"), "p2": ("desk", "20.25"), "p3": ("rug", None)}


def test_column_scan_leaves_out_keys_without_the_cell(spark):
    got = sorted(tuple(r) for r in scan_column(puts_df(spark), "products", "cf:price").collect())
    assert got == [("p1", "11.0"), ("p2", "20.25")]
    total = scan_column(puts_df(spark), "products", "cf:price").agg(F.sum(F.col("value").cast("double"))).first()[0]
    assert total == 31.25


def test_equal_versions_resolve_to_greatest_text(spark):
    rows = [("t", "k", 5, (None, "9", None)), ("t", "k", 5, (None, "10", None))]
    assert scan_column(puts_df(spark, rows), "t", "cf:price").first()["value"] == "9"


def test_upsert_replaces_one_cell_and_is_idempotent(spark, scratch):
    base = puts_df(spark)
    means = spark.createDataFrame([("p1", 12.5), ("p9", 1.25e7)], "city string, avg_price double")
    cells = {"price": F.col("avg_price").cast("string")}
    first = upsert_cells(means, scratch, "products", "city", cells, version=10)
    again = upsert_cells(means, scratch, "products", "city", cells, version=10)
    assert first == again
    resolved = {r["row_key"]: (r["name"], r["price"]) for r in scan_table(base.unionByName(read_puts(spark, [scratch])), "products").collect()}
    assert resolved == {"p1": ("lamp", "12.5"), "p2": ("desk", "20.25"), "p3": ("rug", None), "p9": (None, "1.25E7")}


@pytest.mark.parametrize("limits", [{}, {"hot_rows": 2, "range_rows": 2}])
def test_report_order_is_byte_order(spark, tmp_path, limits):
    from rentflow.plans import store_reports

    # the four cities of the chart demo, stored as housing means
    rows = [("housing", c, 1, (None, None, v)) for c, v in
            [("Paris", "200000.0"), ("London", "250000.0"), ("New York", "300000.0"), ("Tokyo", "180000.0"), ("a", "1.0"), ("É", "2.0")]]
    puts_df(spark, rows).write.parquet(str(tmp_path / "store_puts.parquet"))
    got = store_reports.price_report_series(spark, str(tmp_path), **limits).orderBy("position").collect()
    assert [r["city"] for r in got] == ["London", "New York", "Paris", "Tokyo", "a", "É"]
    assert [r["position"] for r in got] == [1, 2, 3, 4, 5, 6]


def test_compaction_reads_back_the_same_cells(spark, tmp_path):
    from rentflow.plans import store_reports

    puts_df(spark).write.parquet(str(tmp_path / "store_puts.parquet"))
    out = str(tmp_path / "compacted")
    compacted = store_reports.keyed_store_compaction(spark, str(tmp_path), out)
    before = {tuple(r) for r in newest_cells(puts_df(spark)).select("table_name", "row_key", "name", "price", "avg_price").collect()}
    after = {tuple(r) for r in compacted.select("table_name", "row_key", "name", "price", "avg_price").collect()}
    assert before == after
    assert {r["row_key"]: r["version"] for r in compacted.collect()} == {"p1": 2, "p2": 1, "p3": 2}
