"""A rider holding a third of all trips: the trip join is split, and results stay whole.

The rows are made up for the test: 300,000 identical rides spread over 20,000
riders, with every third ride on rider ``1``.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spokes.plans import reports
from spokes.plans.calendar import Calendar
from spokes.plans.enrich import enrich_trips
from spokes.plans.riders import rider_cohort_retention, rider_month_trips
from spokes.plans.typed import build_trips, type_riders

N_TRIPS = 300_000
N_RIDERS = 20_000

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
}


@pytest.fixture()
def hot_rider(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    trips = spark.range(N_TRIPS).select(
        F.format_string("T%08d", "id").alias("trip_id"),
        F.lit("classic_bike").alias("rideable_type"),
        F.lit("2021-06-01 08:00:00").alias("started_at"),
        F.lit("2021-06-01 08:10:00").alias("ended_at"),
        F.lit("A").alias("start_station_id"),
        F.lit("B").alias("end_station_id"),
        F.when(F.col("id") % 3 == 0, F.lit("1")).otherwise((F.col("id") % N_RIDERS).cast("string")).alias("rider_id"),
    )
    riders = spark.range(N_RIDERS).select(
        F.col("id").cast("string").alias("rider_id"),
        F.lit("a").alias("first_name"),
        F.lit("b").alias("last_name"),
        F.lit("c").alias("rider_address"),
        F.lit("1990-01-01").alias("birthday_date"),
        F.lit("2020-01-01").alias("account_start_date"),
        F.lit(None).cast("string").alias("account_end_date"),
        F.when(F.col("id") % 2 == 0, F.lit("True")).otherwise(F.lit("False")).alias("is_member"),
    )
    yield trips, type_riders(riders)
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_rider_join_is_split(hot_rider):
    trips, riders = hot_rider
    gold = build_trips(trips, riders)
    rows = gold.collect()
    assert len(rows) == N_TRIPS
    hot = trips.filter(F.col("rider_id") == "1").count()
    assert hot > N_TRIPS // 3
    assert sum(1 for r in rows if r["rider_id"] == "1") == hot
    final_plan = gold._jdf.queryExecution().executedPlan().treeString()
    assert "SortMergeJoin(skew=true)" in final_plan, final_plan


def test_membership_report_with_hot_rider(spark, hot_rider):
    trips, riders = hot_rider
    enriched = enrich_trips(build_trips(trips, riders), Calendar.generate(spark))
    got = {r["relation_type"]: r["total_minutes"] for r in reports.ride_time_by_membership(enriched, riders).collect()}
    members = trips.filter((F.col("rider_id").cast("long") % 2) == 0).count()
    assert got == {"Member": 10.0 * members, "Casual": 10.0 * (N_TRIPS - members)}


def test_reports_by_rider_can_split_a_hot_rider(spark, hot_rider):
    """Grouping by rider must not reuse the join's partitioning, or Spark may not split that join."""
    trips, riders = hot_rider
    gold = build_trips(trips, riders)
    for report in (
        rider_month_trips(gold),
        reports.ride_time_by_membership(enrich_trips(gold, Calendar.generate(spark)), riders),
    ):
        plan = report._jdf.queryExecution().executedPlan().treeString()
        above = plan[: plan.rindex("SortMergeJoin")].splitlines()
        exchange = max(k for k, line in enumerate(above) if "Exchange" in line)
        assert any("HashAggregate" in line for line in above[exchange + 1 :]), plan


def test_retention_is_unknown_where_no_trips_were_recorded(spark, hot_rider):
    """Accounts start in January 2020, and all trips are in June 2021: no month measured is covered."""
    trips, riders = hot_rider
    rows = rider_cohort_retention(riders, build_trips(trips, riders)).collect()
    assert {(r["offset_months"], r["retained_riders"], r["retention_pct"]) for r in rows} == {(k, None, None) for k in (1, 3, 6, 12)}
    covered = riders.withColumn("account_start_date", F.when(F.col("rider_id") == "1", F.lit("2021-05-31")).otherwise("2021-03-15").cast("date"))
    half = build_trips(trips.filter("rider_id = '1'"), riders)
    got = {(r["cohort_month"], r["offset_months"]): r["retained_riders"] for r in rider_cohort_retention(covered, half).collect()}
    assert (got[5, 1], got[3, 3], got[5, 3]) == (1, 0, None)
