"""Bringing published tables up to date with late trips and account changes.

Each raw snapshot keeps its changes beside it: the newest late trips and account
updates, with their times. A refresh works out which stored trips the new ones
touch, rebuilds those alone and changes them in ``fact_trips``. The raw changes
are stored last. A run that stops before that is repeated as a whole by the next
one, and a run with nothing new changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spokes import schemas
from spokes.plans.typed import DEFAULT_AS_OF, build_trips, type_riders
from spokes.plans.warehouse import BRONZE, GOLD, Warehouse
from spokes.sources.changes import change_rows, compact, has_changes, read_changed, replacing_rows, rows_of_touched_keys
from spokes.sources.storage import register_table

STAGING = "staging"


def _pending(
    warehouse: Warehouse, kind: str, deliveries: DataFrame, key: str, version: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows that replace others of their key; the raw table now; and as it will be."""
    before, changed = replacing_rows(warehouse.spark, warehouse.table_dir(BRONZE, kind), deliveries, key, version)
    changed = warehouse.publish_and_read(changed, STAGING, f"{kind}_changes")
    after = before.join(changed.select(key).distinct(), key, "left_anti").select(*before.columns).unionByName(changed)
    return changed, before, after


def _riders_with_new_ages(before: DataFrame, changed: DataFrame) -> DataFrame:
    """Ids of changed riders that now give their trips other ages or another number of rows."""
    birthdays = ["rider_id", "birthday_date"]
    old = type_riders(before.join(changed.select("rider_id").distinct(), "rider_id", "left_semi")).select(*birthdays)
    new = type_riders(changed).select(*birthdays)
    return old.exceptAll(new).unionByName(new.exceptAll(old)).select("rider_id").distinct()


def refresh_warehouse(
    warehouse: Warehouse,
    late_trips: DataFrame,
    rider_updates: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fold: bool = True,
) -> DataFrame:
    """Apply late trips and account updates to ``dim_riders`` and ``fact_trips``; returns the trips.

    The warehouse must have been built. Afterwards both tables are as if built
    from the merged exports. With ``fold`` the changed tables are published
    whole again and their catalog names point to them. Without it only the
    changes are written, and readers use :func:`spokes.sources.changes.read_changed`.
    """
    spark = warehouse.spark
    riders, riders_before, riders_after = _pending(warehouse, "riders", rider_updates, "rider_id", schemas.UPDATED_AT)
    trips, trips_before, _ = _pending(warehouse, "trips", late_trips, "trip_id", schemas.DELIVERED_AT)
    aged = warehouse.publish_and_read(_riders_with_new_ages(riders_before, riders), STAGING, "riders_with_new_ages")
    rows = rows_of_touched_keys(trips_before, "trip_id", aged, warehouse.table_dir(STAGING, "trips"))
    rows = rows.join(trips.select("trip_id"), "trip_id", "left_anti").select(*trips.columns).unionByName(trips)
    rows = warehouse.publish_and_read(rows, STAGING, "touched_trips")

    tables: dict[str, tuple[str, StructType]] = {"dim_riders": ("rider_id", schemas.GOLD_RIDERS), "fact_trips": ("trip_id", schemas.GOLD_TRIPS)}
    folders = {name: warehouse.table_dir(GOLD, name) for name in tables}
    if not riders.isEmpty():
        change_rows(type_riders(riders), folders["dim_riders"])
    if not rows.isEmpty():
        change_rows(build_trips(rows, type_riders(riders_after), as_of), folders["fact_trips"], removed=rows.select("trip_id"))
    for kind, changed in (("riders", riders), ("trips", trips)):
        if not changed.isEmpty():
            change_rows(changed, warehouse.table_dir(BRONZE, kind))
    for name, (key, schema) in tables.items():
        if fold and has_changes(spark, folders[name]):
            register_table(spark, name, compact(spark, folders[name], key, schema))
    return read_changed(spark, folders["fact_trips"], "trip_id", schemas.GOLD_TRIPS)
