"""Per-rider economics: monthly spend against riding, lifetime totals, signups.

Facts are aggregated to the rider-month grain before they are joined, so the
join compares two aggregates instead of multiplying raw payments by raw
trips. Both aggregates are hash-partitioned on the same three keys, so the
join reuses their partitioning rather than shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions.numeric import money_total, round_half_even, safe_ratio, total, unit_rate
from spokes.functions.temporal import utc_date
from spokes.operators.ordering import ranked_top_k

RIDER_MONTH = ["rider_id", "year", "month"]
TOP_RIDERS = 100
# Months after the month of account start at which retention is measured.
RETENTION_OFFSETS = (1, 3, 6, 12)


def rider_month_payments(payments: DataFrame) -> DataFrame:
    """Exact amount paid per rider and calendar month, as a double; no calendar or rider filter."""
    dated = payments.filter(F.col("rider_id").isNotNull() & F.col("payment_date").isNotNull())
    return dated.groupBy(
        "rider_id", F.year("payment_date").alias("year"), F.month("payment_date").alias("month")
    ).agg(money_total("payment_amount").alias("revenue"))


def rider_month_trips(trips: DataFrame) -> DataFrame:
    """Trip count and minutes per rider and UTC start month; no calendar filter."""
    dated = trips.filter(F.col("started_at").isNotNull()).withColumn("_d", utc_date("started_at"))
    return dated.groupBy("rider_id", F.year("_d").alias("year"), F.month("_d").alias("month")).agg(
        F.count("trip_id").alias("trip_count"),
        total("trip_duration_min").alias("total_minutes"),
    )


def rider_month_economics(paid: DataFrame, rides: DataFrame) -> DataFrame:
    """Rider-months with both payments and trips, with money per trip and per minute.

    The join key is the full ``(rider_id, year, month)`` grain of both inputs.
    Rates are rounded half to even and are null when the divisor is 0.
    """
    joined = paid.join(rides, on=RIDER_MONTH, how="inner")
    return joined.select(
        *RIDER_MONTH,
        "revenue",
        "trip_count",
        "total_minutes",
        unit_rate("revenue", "trip_count").alias("money_per_trip"),
        unit_rate("revenue", "total_minutes").alias("money_per_minute"),
    )


def paid_months_without_rides(paid: DataFrame, rides: DataFrame) -> DataFrame:
    """Rider-months with payments but no trips."""
    return paid.join(rides.select(*RIDER_MONTH), on=RIDER_MONTH, how="left_anti")


def ridden_months_without_payment(paid: DataFrame, rides: DataFrame) -> DataFrame:
    """Rider-months with trips but no payments."""
    return rides.join(paid.select(*RIDER_MONTH), on=RIDER_MONTH, how="left_anti")


def rider_totals(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Lifetime revenue, trips and minutes per rider appearing in either fact.

    Both facts are stacked into one frame and aggregated once, so there is a
    single shuffle on ``rider_id`` and no outer join.
    """
    money = payments.filter(F.col("rider_id").isNotNull()).select(
        "rider_id",
        F.col("payment_amount").alias("amount"),
        F.lit(0).alias("is_trip"),
        F.lit(None).cast("double").alias("minutes"),
    )
    rides = trips.select(
        "rider_id",
        F.lit(None).cast(payments.schema["payment_amount"].dataType).alias("amount"),
        F.lit(1).alias("is_trip"),
        F.col("trip_duration_min").alias("minutes"),
    )
    return money.unionByName(rides).groupBy("rider_id").agg(
        money_total("amount").alias("revenue"),
        F.sum("is_trip").cast("bigint").alias("trip_count"),
        total("minutes").alias("total_minutes"),
    )


def top_riders_by_revenue(payments: DataFrame, k: int = TOP_RIDERS) -> DataFrame:
    """The k riders who paid the most in total, ranked from 1, ties by rider id."""
    totals = (
        payments.filter(F.col("rider_id").isNotNull())
        .groupBy("rider_id")
        .agg(money_total("payment_amount").alias("revenue"))
    )
    return ranked_top_k(totals, "revenue", k, "rider_id")


def riders_by_signup_month(riders: DataFrame) -> DataFrame:
    """Distinct riders, and distinct members, per month of account start.

    Rows are first folded to one per (month, rider) so both counts are plain
    sums; a rider whose rows fall in two months counts in both.
    """
    per_rider = (
        riders.filter(F.col("account_start_date").isNotNull())
        .groupBy(
            F.year("account_start_date").alias("year"),
            F.month("account_start_date").alias("month"),
            "rider_id",
        )
        .agg(F.max(F.col("is_member").eqNullSafe(F.lit(True)).cast("int")).alias("_member"))
    )
    return per_rider.groupBy("year", "month").agg(
        F.count("rider_id").alias("rider_count"),
        F.sum("_member").cast("bigint").alias("member_count"),
    )


def rider_cohort_retention(riders: DataFrame, trips: DataFrame,
                           offsets: tuple[int, ...] = RETENTION_OFFSETS) -> DataFrame:
    """Share of each signup cohort still riding some months later.

    A cohort is the month of account start; a rider whose rows give two
    start months belongs to both. A rider is retained at offset k when they
    have a trip starting (UTC) in the k-th month after their cohort month.
    Months outside those that the trips cover are unknown: both results are
    null there. Riders and their active months are each reduced to distinct
    pairs before they are joined, so the join compares rider-month rows.
    """
    cohorts = (
        riders.filter(F.col("account_start_date").isNotNull())
        .select("rider_id", F.trunc("account_start_date", "month").alias("cohort"))
        .distinct()
    )
    active = (
        trips.filter(F.col("started_at").isNotNull())
        .select("rider_id", F.trunc(utc_date("started_at"), "month").alias("active"))
        .distinct()
    )
    gap = F.months_between("active", "cohort").cast("int")
    retained = (
        cohorts.join(active, on="rider_id", how="inner")
        .filter(gap.isin(*offsets))
        .groupBy("cohort", gap.alias("offset_months"))
        .agg(F.count(F.lit(1)).alias("retained_riders"))
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_riders"))
    grid = sizes.select("cohort", "cohort_riders", F.explode(F.array(*[F.lit(k) for k in offsets])).alias("offset_months"))
    covered = active.agg(F.min("active"), F.max("active")).first()
    target = F.add_months("cohort", F.col("offset_months"))
    known = target.between(*(F.lit(month).cast("date") for month in covered))
    out = grid.join(retained, on=["cohort", "offset_months"], how="left").select(
        F.year("cohort").alias("cohort_year"),
        F.month("cohort").alias("cohort_month"),
        "offset_months",
        "cohort_riders",
        F.when(known, F.coalesce(F.col("retained_riders"), F.lit(0))).cast("bigint").alias("retained_riders"),
    )
    pct = round_half_even(safe_ratio(F.col("retained_riders") * 100.0, F.col("cohort_riders")), 2)
    return out.withColumn("retention_pct", pct)
