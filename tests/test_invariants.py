"""Laws between reports, and results that must not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from spokes import jobs
from spokes.plans import reports
from spokes.plans.calendar import Calendar
from spokes.plans.enrich import enrich_trips
from spokes.plans.typed import build_trips, type_riders
from spokes.sources.exports import RawExports


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reconciliations_hold(spark, sf_small, odd):
    for d in (sf_small, odd):
        assert jobs.revenue_reconciliation(spark, d).first()["all_equal"]
        assert jobs.ride_time_reconciliation(spark, d).first()["all_equal"]


def test_weekday_hour_sums_to_weekday(spark, sf_small):
    cells = jobs.ride_time_by_weekday_hour(spark, sf_small).groupBy("day_of_week").agg(
        F.sum("total_minutes").alias("m"), F.sum("trip_count").alias("n"))
    week = jobs.ride_time_by_weekday(spark, sf_small).select("day_of_week", F.col("total_minutes").alias("m"),
                                                            F.col("trip_count").alias("n"))
    assert _rows(cells) == _rows(week)


def test_rider_month_rows_partition(spark, odd):
    paid = jobs.rider_month_payments(spark, odd)
    both = jobs.rider_month_economics(spark, odd).select("rider_id", "year", "month", "revenue")
    alone = jobs.paid_months_without_rides(spark, odd)
    assert _rows(both.unionByName(alone)) == _rows(paid)
    keys = jobs.rider_month_economics(spark, odd).groupBy("rider_id", "year", "month").count()
    assert keys.filter("count > 1").count() == 0


def test_year_month_revenue_sums_to_month(spark, sf_small):
    ym = jobs.revenue_by_year_month(spark, sf_small).groupBy("month").agg(F.sum("revenue").alias("r"))
    m = {r["month"]: r["revenue"] for r in jobs.revenue_by_month(spark, sf_small).collect()}
    assert all(abs(r["r"] - m[r["month"]]) < 0.01 * 12 for r in ym.collect())


def test_fiscal_calendars_add_up_to_the_same_total(spark, odd):
    totals = jobs.revenue_by_fiscal_year(spark, odd).groupBy("fiscal_calendar").agg(F.sum("revenue").alias("t"))
    t = [r["t"] for r in totals.collect()]
    assert len(t) == 2 and abs(t[0] - t[1]) < 0.01 * 20


def test_results_do_not_depend_on_partitioning(spark, odd):
    ex = RawExports(spark, odd)
    riders = type_riders(ex.riders())
    cal = Calendar.generate(spark)
    base = reports.ride_time_by_weekday(enrich_trips(build_trips(ex.trips(), riders), cal))
    shuffled = reports.ride_time_by_weekday(
        enrich_trips(build_trips(ex.trips().repartition(13), riders.repartition(5)), cal))
    assert _rows(base) == _rows(shuffled)


def test_calendar_misses_add_up(spark, odd):
    misses = {(r["fact"], r["position"]): r["row_count"] for r in jobs.calendar_misses(spark, odd).collect()}
    s = jobs.Sources(spark, odd)
    assert sum(v for (f, _), v in misses.items() if f == "trips") == s.trips().count()
    assert sum(v for (f, _), v in misses.items() if f == "payments") == s.payments().count()
    assert all(v >= 1 for v in misses.values())


def test_orphans_and_known_trips_cover_the_export(spark, odd):
    ex = RawExports(spark, odd)
    orphans = jobs.orphan_trips(spark, odd).count()
    known = ex.trips().join(ex.riders().select("rider_id").distinct(), "rider_id", "left_semi").count()
    assert orphans + known == ex.trips().count()
