"""Data-quality checks: what the typing rules null out, what the joins drop,
which keys repeat, and which facts fall outside the calendar.

Each check is a distributed aggregate over the whole input; none collects
rows to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes import schemas
from spokes.functions.numeric import round_half_even, safe_ratio
from spokes.functions.parsing import PARSERS, parse_utc_timestamp
from spokes.functions.temporal import utc_date
from spokes.operators.aggregates import count_rows
from spokes.operators.sets import stack
from spokes.plans.calendar import Calendar

# Raw table name, its key column and the typing rules checked on it.
TYPED_EXPORTS = (
    ("riders_raw", "rider_id", schemas.RIDER_TYPES),
    ("payments_raw", "payment_id", schemas.PAYMENT_TYPES),
    ("stations_raw", "station_id", schemas.STATION_TYPES),
    ("trips_raw", "trip_id", schemas.TRIP_TYPES),
)


def cast_failures_of(raw: DataFrame, table_name: str, id_column: str, types: Mapping[str, str]) -> DataFrame:
    """Filled raw values that their typing rule turns into null, counted per value.

    Rows with no failure are dropped first; only the few failing rows are
    unpivoted into (column, raw value) cells. The count is a partial
    aggregate, so a value repeated on many rows is folded before the shuffle.
    """
    fails = {c: F.col(c).isNotNull() & PARSERS[rule](F.col(c)).isNull() for c, rule in types.items()}
    any_failed = None
    for cond in fails.values():
        any_failed = cond if any_failed is None else any_failed | cond
    checks = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), cond.alias("failed"))
            for c, cond in fails.items()
        ]
    )
    cells = raw.filter(any_failed).select(F.col(id_column).alias("id_value"), F.explode(checks).alias("cell"))
    failed = cells.filter(F.col("cell.failed")).select(
        F.lit(table_name).alias("table_name"),
        "id_value",
        F.col("cell.column_name").alias("column_name"),
        F.col("cell.raw_value").alias("raw_value"),
    )
    return count_rows(failed, ["table_name", "id_value", "column_name", "raw_value"])


def cast_failures(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Typing failures of every raw export; ``exports`` maps a raw table name to its frame."""
    parts = [
        cast_failures_of(exports[name], name, key, types)
        for name, key, types in TYPED_EXPORTS
        if name in exports
    ]
    return stack(parts)


def orphan_trips(raw_trips: DataFrame, raw_riders: DataFrame) -> DataFrame:
    """Raw trips whose rider is null (``missing_rider``) or unknown (``unknown_rider``).

    An anti join against the distinct rider ids; a null id never matches, so
    it is kept and labelled missing.
    """
    known = raw_riders.select("rider_id").distinct()
    orphans = raw_trips.join(known, on="rider_id", how="left_anti")
    return orphans.select(
        "trip_id",
        "rider_id",
        "started_at",
        F.when(F.col("rider_id").isNull(), F.lit("missing_rider"))
        .otherwise(F.lit("unknown_rider"))
        .alias("reason"),
    )


def orphan_payments(payments: DataFrame, riders: DataFrame, calendar: Calendar) -> DataFrame:
    """Typed payments that do not reach the revenue reports, with the first reason.

    Reasons in order: ``missing_rider``, ``unknown_rider``, ``no_date``,
    ``outside_calendar``. Riders are reduced to distinct ids first, so the
    left join cannot multiply payments.
    """
    known = riders.select("rider_id").distinct().withColumn("_known", F.lit(True))
    flagged = payments.join(known, on="rider_id", how="left")
    d = F.col("payment_date")
    reason = (
        F.when(F.col("rider_id").isNull(), F.lit("missing_rider"))
        .when(F.col("_known").isNull(), F.lit("unknown_rider"))
        .when(d.isNull(), F.lit("no_date"))
        .when(~calendar.contains(d), F.lit("outside_calendar"))
    )
    return (
        flagged.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("payment_id", "rider_id", "payment_date", "reason")
    )


def duplicate_keys_of(raw: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys on two or more rows, with their row count and number of distinct versions.

    Two aggregates: whole rows are folded to versions with their counts
    (nulls compare equal), then versions are folded per key.
    """
    versions = raw.filter(F.col(key).isNotNull()).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
    )
    return per_key.filter(F.col("row_count") >= 2).select(
        F.lit(table_name).alias("table_name"), "key_value", "row_count", "version_count"
    )


def duplicate_keys(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated keys of every raw export; ``exports`` maps a raw table name to its frame."""
    parts = [duplicate_keys_of(exports[name], name, key) for name, key, _ in TYPED_EXPORTS if name in exports]
    return stack(parts)


def calendar_misses(trips: DataFrame, payments: DataFrame, calendar: Calendar) -> DataFrame:
    """Rows of each typed fact before, inside or after the calendar, or with no date."""
    t = trips.select(F.lit("trips").alias("fact"), calendar.position(utc_date("started_at")).alias("position"))
    p = payments.select(F.lit("payments").alias("fact"), calendar.position(F.col("payment_date")).alias("position"))
    return count_rows(t.unionByName(p), ["fact", "position"])


def unknown_station_trips(raw_trips: DataFrame, raw_stations: DataFrame) -> DataFrame:
    """Station ids used by trips but missing from the station list, with start and end counts.

    Trips are folded to one row per station id first (partial aggregation
    absorbs the busy dock), then anti-joined with the distinct listed ids.
    """
    ends = raw_trips.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("s"), F.lit(0).alias("e")),
                F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("s"), F.lit(1).alias("e")),
            )
        ).alias("x")
    ).select("x.station_id", "x.s", "x.e")
    used = (
        ends.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.sum("s").cast("bigint").alias("start_count"), F.sum("e").cast("bigint").alias("end_count"))
    )
    listed = raw_stations.select("station_id").distinct()
    return used.join(listed, on="station_id", how="left_anti")


def negative_duration_trips(trips: DataFrame) -> DataFrame:
    """Typed trips that end before they start (kept by the warehouse)."""
    return trips.filter(F.col("trip_duration_min") < 0).select(
        "trip_id", "rider_id", "started_at", "ended_at", "trip_duration_min"
    )


def dedupe_rows(raw: DataFrame) -> DataFrame:
    """Distinct whole rows; rows of one key that differ anywhere are all kept.

    Repeats are rare, so looking for them before the shuffle would only fill memory with a read task's rows.
    """
    return raw.repartition(*raw.columns).distinct()


def _one_row_totals(parts: Sequence[tuple[str, DataFrame, str]], value_type: str = "double") -> DataFrame:
    """Sum one column of each frame into a single row, one output column per frame.

    The frames are stacked as (name, value) rows and reduced by one global
    aggregate, so no join is needed to put the totals side by side. Values
    are summed as ``value_type`` and returned as doubles; a decimal type
    makes money totals exact whatever order the rows are added in.
    """
    tagged = stack(
        [f.select(F.lit(name).alias("_part"), F.col(col).cast(value_type).alias("_v")) for name, f, col in parts]
    )
    return tagged.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("_part") == name, F.col("_v"))).cast("double"), F.lit(0.0)).alias(name)
            for name, _, _ in parts
        ]
    )


def reconcile_revenue(by_month: DataFrame, by_quarter: DataFrame, by_year: DataFrame,
                      enriched: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """One row: the three report totals and the enriched total, and whether they agree.

    Every total is summed as decimal cents before it becomes a double, so
    it is exact; the totals agree when they lie within ``tolerance`` of
    each other.
    """
    row = _one_row_totals(
        [
            ("by_month", by_month, "revenue"),
            ("by_quarter", by_quarter, "revenue"),
            ("by_year", by_year, "revenue"),
            ("enriched_total", enriched, "payment_amount"),
        ],
        value_type="decimal(22,2)",
    )
    cols = [F.col(c) for c in ("by_month", "by_quarter", "by_year", "enriched_total")]
    spread = F.greatest(*cols) - F.least(*cols)
    return row.withColumn("all_equal", spread <= F.lit(tolerance))


def reconcile_ride_time(by_weekday: DataFrame, by_hour: DataFrame) -> DataFrame:
    """One row: minutes and trips of the weekday and hour reports, and whether they agree.

    Each report is computed once; its minutes and trips are summed together.
    """
    reports = {"weekday": by_weekday, "hour": by_hour}
    rows = stack(
        [report.select(F.lit(name).alias("_report"), "total_minutes", "trip_count") for name, report in reports.items()]
    )

    def summed(name: str, column: str, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_report") == name, F.col(column))), F.lit(0)).cast(kind)

    totals = rows.agg(
        *[summed(name, "total_minutes", "double").alias(f"{name}_minutes") for name in reports],
        *[summed(name, "trip_count", "bigint").alias(f"{name}_trips") for name in reports],
    )
    agree = (F.col("weekday_minutes") == F.col("hour_minutes")) & (F.col("weekday_trips") == F.col("hour_trips"))
    return totals.withColumn("all_equal", agree)


def late_delivery_lag(raw_trips: DataFrame, late_trips: DataFrame) -> DataFrame:
    """How late the late-trip feed is, per UTC month of delivery.

    Re-sent copies (same ``trip_id`` and ``delivered_at``) count once.
    ``new_trips`` are deliveries of rides absent from the trip export, the
    rest correct a known ride. Lags run from the ride's end (when it parses)
    to the delivery: ``avg_lag_hours`` and ``max_lag_hours`` in hours, and
    ``within_day_pct`` the share of timed deliveries made within 24 hours.
    """
    deliveries = late_trips.select("trip_id", "ended_at", "delivered_at").distinct()
    known = raw_trips.select("trip_id").distinct().withColumn("_known", F.lit(True))
    flagged = deliveries.join(known, on="trip_id", how="left")
    # Whole seconds, so the sums are exact and the mean does not depend on summation order.
    lag_seconds = F.unix_seconds("delivered_at") - F.unix_seconds(parse_utc_timestamp("ended_at"))
    d = utc_date("delivered_at")
    agg = flagged.groupBy(F.year(d).alias("delivery_year"), F.month(d).alias("delivery_month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("_known").isNull(), F.lit(1))).alias("new_trips"),
        F.count(lag_seconds).alias("timed"),
        F.sum(lag_seconds).alias("_sum"),
        F.max(lag_seconds).alias("_max"),
        F.count(F.when(lag_seconds <= 86400, F.lit(1))).alias("_within"),
    )
    return agg.select(
        "delivery_year",
        "delivery_month",
        "deliveries",
        "new_trips",
        "timed",
        round_half_even(safe_ratio("_sum", "timed") / 3600.0, 2).alias("avg_lag_hours"),
        round_half_even(F.col("_max") / 3600.0, 2).alias("max_lag_hours"),
        round_half_even(safe_ratio(F.col("_within") * 100.0, F.col("timed")), 2).alias("within_day_pct"),
    )
