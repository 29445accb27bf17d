"""Every report with reference SQL returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import pytest

from rentflow.plans import (
    change_reports,
    export_reports,
    live_reports,
    message_reports,
    snapshot_reports,
    store_reports,
    trend_reports,
)
from rentflow.plans.reference_sql import reference_sql
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duckdb_rows, spark_rows

MODULES = (snapshot_reports, change_reports, trend_reports, export_reports, store_reports, message_reports, live_reports)
SQL = reference_sql()


def report(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    assert_same_rows(spark_rows(report(name)(spark, tables)), duckdb_rows(tables, SQL[name]))
