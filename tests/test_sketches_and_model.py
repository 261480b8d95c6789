"""Approximate aggregates within their stated error, and the propensity model on held-out riders."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from spokes import jobs
from spokes.plans import propensity


def test_approx_distinct_riders_within_five_percent(spark, sf_small):
    s = jobs.Sources(spark, sf_small)
    approx = {(r["year"], r["month"]): r["active_riders"] for r in jobs.approx_active_riders_by_month(spark, sf_small).collect()}
    trips = s.trips().filter(F.col("started_at").isNotNull())
    exact = {(r["y"], r["m"]): r["n"] for r in trips.groupBy(
        F.year("started_at").alias("y"), F.month("started_at").alias("m")).agg(F.countDistinct("rider_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_station_riders_within_five_percent(spark, sf_small):
    got = {r["start_station_id"]: (r["distinct_riders"], r["trip_count"])
           for r in jobs.approx_distinct_riders_by_station(spark, sf_small).collect()}
    trips = jobs.Sources(spark, sf_small).trips().filter(F.col("start_station_id").isNotNull())
    exact = {r["start_station_id"]: (r["n"], r["c"]) for r in trips.groupBy("start_station_id").agg(
        F.countDistinct("rider_id").alias("n"), F.count(F.lit(1)).alias("c")).collect()}
    assert set(got) == set(exact)
    for k, (n, c) in exact.items():
        assert got[k][1] == c
        assert abs(got[k][0] - n) <= 0.05 * n


def test_approx_median_rank_within_one_percent(spark, sf_small):
    got = {r["day_of_week"]: r["median_minutes"] for r in jobs.approx_median_minutes_by_weekday(spark, sf_small).collect()}
    enriched = jobs.Sources(spark, sf_small).trips_enriched().filter(F.col("trip_duration_min").isNotNull())
    by_day = {}
    for r in enriched.select("day_of_week", "trip_duration_min").collect():
        by_day.setdefault(r[0], []).append(r[1])
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        lo = sum(v < got[day] for v in values)
        hi = sum(v <= got[day] for v in values)
        # Some rank held by the answer lies within 1% of n of the middle rank.
        assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def _planted_riders(spark, n=400, seed=3):
    """Made-up riders for the test: members commute on weekday mornings, casual riders ride at weekends."""
    rnd = random.Random(seed)
    riders, trips = [], []
    monday = dt.datetime(2021, 6, 7, 8, 0, 0)
    for i in range(n):
        member = i % 2 == 0
        riders.append((str(i), None, None, None, "1990-01-01", "2020-01-01", None, "True" if member else "False"))
        for j in range(12):
            if member == (rnd.random() < 0.85):
                start = monday + dt.timedelta(days=rnd.randrange(5) + 7 * j, minutes=rnd.randrange(60))
                minutes = rnd.randrange(8, 20)
            else:
                start = monday + dt.timedelta(days=5 + rnd.randrange(2) + 7 * j, hours=5, minutes=rnd.randrange(300))
                minutes = rnd.randrange(30, 90)
            end = start + dt.timedelta(minutes=minutes)
            trips.append((f"{i}-{j}", "classic_bike", start.strftime("%Y-%m-%d %H:%M:%S"),
                          end.strftime("%Y-%m-%d %H:%M:%S"), "A", "B", str(i)))
    from spokes import schemas
    from spokes.plans.typed import build_trips, type_payments, type_riders

    r = type_riders(spark.createDataFrame(riders, schemas.RAW_RIDERS))
    t = build_trips(spark.createDataFrame(trips, schemas.RAW_TRIPS), r)
    p = type_payments(spark.createDataFrame([], schemas.RAW_PAYMENTS))
    return t, p, r


def test_propensity_separates_planted_habits(spark):
    trips, payments, riders = _planted_riders(spark)
    assert propensity.holdout_auc(trips, payments, riders) > 0.9


def test_propensity_scores_every_casual_rider_with_trips(spark, sf_small):
    scored = jobs.membership_propensity(spark, sf_small)
    s = jobs.Sources(spark, sf_small)
    casual = {r["rider_id"] for r in s.riders().collect() if r["is_member"] is not True}
    riding = {r["rider_id"] for r in s.trips().select("rider_id").collect()}
    assert sorted(r["rider_id"] for r in scored.select("rider_id").collect()) == sorted(casual & riding)
    bounds = scored.agg(F.min("member_probability"), F.max("member_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
