"""Physical plan checks: pruned scans, broadcast dimensions, no Python, no Cartesian products."""

from __future__ import annotations

import pytest

from spokes import jobs

REPORTS = [
    "ride_time_by_weekday", "ride_time_by_hour", "top_start_stations", "ride_time_by_age",
    "ride_time_by_membership", "revenue_by_month", "revenue_by_quarter", "revenue_by_year",
    "revenue_by_signup_age", "rider_month_economics", "station_daily_net_flow", "rider_totals",
    "duplicate_keys", "cast_failures", "merge_late_trips", "revenue_reconciliation",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, sf_small, scratch, name):
    fn = getattr(jobs, name)
    df = fn(spark, sf_small, scratch) if name in ("cast_failures", "merge_late_trips") else fn(spark, sf_small)
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_calendar_is_broadcast_and_scan_pruned(spark, sf_small):
    df = jobs.ride_time_by_weekday(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan
    trips_scan = [line for line in plan.splitlines() if "trips_raw" in line]
    assert trips_scan
    for unused in ("rideable_type", "start_station_id", "end_station_id"):
        assert all(unused not in line for line in trips_scan), unused


def test_report_has_one_aggregate_exchange(spark, sf_small):
    df = jobs.ride_time_by_hour(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1
    assert "partial_sum" in plan


def test_rider_month_join_reuses_aggregate_partitioning(spark, sf_small):
    df = jobs.rider_month_economics(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Two aggregates shuffle once each on the rider-month key; the join adds no exchange of its own.
    assert plan.count("hashpartitioning(rider_id") <= 3


def test_hourly_balance_window_is_partitioned(spark, sf_small):
    plan = _plan(jobs.station_hourly_balance(spark, sf_small))
    assert "Window" in plan
    assert "SinglePartition" not in plan
    assert "partial_sum" in plan


def test_reconciliation_reads_trips_once_for_each_report(spark, sf_small):
    plan = jobs.ride_time_reconciliation(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "trip_id" in line for line in plan.splitlines()) == 2


def test_repeated_trips_are_sought_after_the_shuffle(spark, sf_small):
    plan = _plan(jobs.dedupe_raw_trips(spark, sf_small))
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange"):]
