"""Rider accounts over time: every state an account has had, and each trip with the state of its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampType

from spokes import schemas
from spokes.functions.parsing import parse_date, parse_flag
from spokes.functions.temporal import age_at_event, duration_minutes, utc_date
from spokes.plans.typed import type_trip_times
from spokes.plans.warehouse import GOLD, Warehouse
from spokes.sources.changes import change_rows, read_changed

HISTORY = "rider_history"
VALID_FROM, VALID_TO = "valid_from", "valid_to"
RIDER_HISTORY = StructType(
    [
        *schemas.RAW_RIDERS.fields,
        StructField(VALID_FROM, TimestampType()),
        StructField(VALID_TO, TimestampType()),
        StructField("is_current", BooleanType()),
    ]
)


def with_validity(states: DataFrame) -> DataFrame:
    """Give each account state the time it ends: the next later ``valid_from`` of its rider.

    States without ``valid_from`` come from the original export. They are older
    than all others and stand side by side.
    """
    rider = Window.partitionBy("rider_id")
    following = F.lead(VALID_FROM).over(rider.orderBy(VALID_FROM))
    first = F.min(VALID_FROM).over(rider)
    ends = states.withColumn(VALID_TO, F.when(F.col(VALID_FROM).isNull(), first).otherwise(following))
    return ends.withColumn("is_current", F.col(VALID_TO).isNull()).select(*RIDER_HISTORY.fieldNames())


def _updated_states(updates: DataFrame) -> DataFrame:
    """One state for each account update, however often the update was sent."""
    once = updates.dropDuplicates(["rider_id", schemas.UPDATED_AT])
    return once.select(*schemas.RIDER_COLUMNS, F.col(schemas.UPDATED_AT).alias(VALID_FROM))


def _exported_states(riders: DataFrame) -> DataFrame:
    return riders.distinct().withColumn(VALID_FROM, F.lit(None).cast("timestamp"))


def rider_states(riders: DataFrame, updates: DataFrame) -> DataFrame:
    """The whole history from the rider export and all updates, without storing it."""
    return with_validity(_exported_states(riders).unionByName(_updated_states(updates)))


def start_history(warehouse: Warehouse, riders: DataFrame) -> None:
    """Publish the history table with the states of the rider export alone."""
    warehouse.publish(with_validity(_exported_states(riders)), GOLD, HISTORY)


def read_history(warehouse: Warehouse) -> DataFrame:
    return read_changed(warehouse.spark, warehouse.table_dir(GOLD, HISTORY), "rider_id", RIDER_HISTORY)


def extend_history(warehouse: Warehouse, updates: DataFrame) -> None:
    """Add account updates to the stored history.

    Only riders with an update that the history doesn't hold yet are written
    anew, with all their states. So updates may come in several runs, in any
    order and repeatedly; a run without a new one writes nothing.
    """
    history = read_history(warehouse)
    known = history.select("rider_id", VALID_FROM)
    fresh = _updated_states(updates).join(known, ["rider_id", VALID_FROM], "left_anti")
    if fresh.isEmpty():
        return
    held = history.join(fresh.select("rider_id").distinct(), "rider_id", "left_semi")
    states = held.select(*fresh.columns).unionByName(fresh)
    change_rows(with_validity(states), warehouse.table_dir(GOLD, HISTORY))


def trips_with_rider_state(raw_trips: DataFrame, states: DataFrame) -> DataFrame:
    """Each trip with the membership and age its rider had at its start.

    ``states`` is a rider history. A trip without a valid start, or whose rider
    has no state then, has no row. The join key is the rider alone and the times
    are a condition on it, so Spark may split a busy rider's trips among tasks.
    """
    key = F.concat(F.lit("r"), F.col("rider_id")).alias("_rider")
    held = states.select(
        key, parse_flag("is_member").alias("is_member"), parse_date("birthday_date").alias("_birthday"), VALID_FROM, VALID_TO
    )
    trips = type_trip_times(raw_trips).filter(F.col("started_at").isNotNull()).select("*", key)
    started = F.col("started_at")
    at_start = (F.col(VALID_FROM).isNull() | (F.col(VALID_FROM) <= started)) & (F.col(VALID_TO).isNull() | (started < F.col(VALID_TO)))
    return trips.join(held, "_rider").filter(at_start).select(
        "trip_id",
        "started_at",
        "rider_id",
        "is_member",
        age_at_event("_birthday", utc_date("started_at")).alias("age_at_start"),
        duration_minutes("started_at", "ended_at").alias("trip_duration_min"),
    )
