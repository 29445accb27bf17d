"""Approximate reports stay within their stated error against exact brute-force counts."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from rentflow.plans import snapshot_reports, trend_reports
from tests.conftest import data_dir
from tests.frames import duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_are_prices_within_one_percent_rank(spark, scale):
    tables = data_dir(scale)
    got = snapshot_reports.city_price_quantiles(spark, tables).toPandas().set_index("city")
    _, rows = duckdb_rows(tables, """
        WITH s AS (SELECT DISTINCT listing_id, city, price FROM listing_snapshots WHERE snapshot_date = DATE '2025-06-30')
        SELECT NULLIF(lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')), '') AS c, price FROM s WHERE price IS NOT NULL""")
    prices = pd.DataFrame(rows, columns=["city", "price"]).dropna(subset=["city"])
    assert sorted(got.index) == sorted(prices.city.unique())
    for city, grp in prices.groupby("city"):
        values = sorted(grp.price)
        n = len(values)
        assert got.loc[city, "n_prices"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got.loc[city, col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_listing_estimates(spark, scale):
    tables = data_dir(scale)
    got = {(r["city"], r["month"]): r["approx_listings"] for r in trend_reports.approx_distinct_listings_by_city_month(spark, tables).collect()}
    _, rows = duckdb_rows(tables, """
        SELECT NULLIF(lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')), '') AS c,
               CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS m, count(DISTINCT listing_id) AS n
        FROM listing_events WHERE op = 'upsert' GROUP BY 1, 2 HAVING c IS NOT NULL""")
    exact = {(c, m.date()): n for c, m, n in rows}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 20:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key
