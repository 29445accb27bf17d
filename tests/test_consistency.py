"""Reports built on the same change monitor agree with each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentflow.plans import change_reports
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_funnel_counts_add_up_to_monthly_change_counts(spark, scale):
    tables = data_dir(scale)
    funnel = change_reports.listing_lifecycle_funnel(spark, tables)
    counts = change_reports.city_change_counts_monthly(spark, tables)
    pivoted = counts.groupBy("city", "month").pivot("change", ["new", "modified", "deleted"]).sum("n_changes")
    expected = {
        (r.city, r.month): (r.new or 0, r.modified or 0, r.deleted or 0) for r in pivoted.collect()
    }
    got = {
        (r.city, r.month): (r.n_published + r.n_relisted, r.n_modified, r.n_removed)
        for r in funnel.select(
            "city", "month", "n_published", "n_relisted", "n_modified", "n_removed"
        ).collect()
    }
    assert got == expected
    relisted = funnel.agg(F.sum("n_relisted")).first()[0]
    assert relisted > 0
