"""Physical plans: partial aggregation before shuffles, pushed-down scans, no Python in batch reports."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from rentflow.plans import change_reports, export_reports, snapshot_reports, store_reports, trend_reports
from tests.conftest import data_dir


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_aggregates_partially_and_prunes_the_scan(spark):
    plan = plan_of(snapshot_reports.average_price_by_city(spark, data_dir("sf0.01")))
    assert "partial_avg" in plan
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date" in plan
    assert "ReadSchema: struct<snapshot_date:date,listing_id:bigint,city:string,price:double>" in plan


def test_batch_reports_run_without_python(spark):
    tables = data_dir("sf0.01")
    reports = [
        snapshot_reports.price_percentile_rank, snapshot_reports.median_rent_by_beds, change_reports.weekly_listing_inventory,
        change_reports.listing_relists, trend_reports.monthly_feature_trend, export_reports.line_quality_summary,
        store_reports.keyed_store_scan, export_reports.unmatched_city_names, change_reports.listing_lifecycle_funnel,
        snapshot_reports.rent_by_distance_band, snapshot_reports.amenity_rent_premium_by_city,
        snapshot_reports.listing_age_by_city,
    ]
    for report in reports:
        plan = plan_of(report(spark, tables))
        assert "Python" not in plan and "ArrowEval" not in plan, report.__name__


def test_last_state_is_a_partial_aggregation_not_a_sort(spark):
    plan = plan_of(change_reports.stale_listings(spark, data_dir("sf0.01")))
    assert "partial_max" in plan and "Window" not in plan


def test_per_city_sides_are_broadcast_not_shuffled_by_city(spark):
    tables = data_dir("sf0.01")
    plan = plan_of(snapshot_reports.rent_by_distance_band(spark, tables))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # the outlier fences come out of a shuffle: adaptive execution measures and broadcasts them
    outliers = snapshot_reports.price_outliers_by_city(spark, tables)
    outliers.collect()  # runs this DataFrame's own adaptive plan, which explain then shows as final
    final = plan_of(outliers)
    assert "isFinalPlan=true" in final and "BroadcastHashJoin" in final


def test_amenity_premium_never_explodes_rows(spark):
    plan = plan_of(snapshot_reports.amenity_rent_premium_by_city(spark, data_dir("sf0.01")))
    assert "partial_count" in plan and "partial_avg" in plan
    tree = plan.split("\n\n")[0].splitlines()
    generates = [i for i, line in enumerate(tree) if "Generate" in line]
    aggregates = [i for i, line in enumerate(tree) if "HashAggregate" in line]
    # One Generate (the stack to long form), above every aggregation: it expands per-city rows only.
    assert len(generates) == 1 and generates[0] < min(aggregates)
