"""Grouped measures used by the reports.

Every measure is one ``groupBy().agg()`` so Spark runs a partial aggregate
before the shuffle: a hot key (one dock with a tenth of all trips) is folded
map-side and never reaches one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.numeric import money_total, round_half_even, safe_ratio, total


def _not_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def ride_time(
    df: DataFrame,
    keys: Sequence[str],
    minutes: str = "trip_duration_min",
    trip_id: str = "trip_id",
    drop_null_keys: bool = True,
) -> DataFrame:
    """Total minutes, trip count and mean minutes per trip for each key.

    ``total_minutes`` skips null durations (0 when all are null);
    ``trip_count`` counts non-null trip ids, so a trip without a duration
    still lowers the mean; ``avg_minutes`` is rounded half to even.
    """
    src = _not_null(df, keys) if drop_null_keys else df
    agg = src.groupBy(*keys).agg(
        total(minutes).alias("total_minutes"),
        F.count(trip_id).alias("trip_count"),
    )
    return agg.withColumn(
        "avg_minutes", round_half_even(safe_ratio("total_minutes", "trip_count"), 2)
    )


def minutes_by(df: DataFrame, keys: Sequence[str], minutes: str = "trip_duration_min") -> DataFrame:
    """Total minutes per key, null keys dropped."""
    return _not_null(df, keys).groupBy(*keys).agg(total(minutes).alias("total_minutes"))


def revenue_by(
    df: DataFrame, keys: Sequence[str], amount: str = "payment_amount", places: int | None = 2
) -> DataFrame:
    """Exact money total per key as a double, rounded half to even unless ``places`` is None."""
    agg = _not_null(df, keys).groupBy(*keys).agg(money_total(amount).alias("revenue"))
    if places is None:
        return agg
    return agg.withColumn("revenue", round_half_even("revenue", places))


def share_of_total(agg: DataFrame, value: str, name: str = "share_pct", places: int = 2) -> DataFrame:
    """Each row's percentage of the column total; null when the total is 0.

    Meant for small aggregates: the total is computed over a window without
    partitioning, which gathers the rows into one task.
    """
    whole = F.sum(F.col(value)).over(Window.partitionBy())
    return agg.withColumn(name, round_half_even(safe_ratio(F.col(value) * 100.0, whole), places))


def count_rows(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Rows per key, repeats included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
