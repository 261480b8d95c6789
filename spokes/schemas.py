"""Column order, names and types of every table in the warehouse.

Raw exports are all text and are named by position. Typed tables use the
``StructType`` declared here as the single source of order, names and types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RIDER_COLUMNS = (
    "rider_id",
    "first_name",
    "last_name",
    "rider_address",
    "birthday_date",
    "account_start_date",
    "account_end_date",
    "is_member",
)
PAYMENT_COLUMNS = ("payment_id", "payment_date", "payment_amount", "rider_id")
STATION_COLUMNS = ("station_id", "station_name", "station_lat", "station_long")
TRIP_COLUMNS = (
    "trip_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_id",
    "end_station_id",
    "rider_id",
)

# Names of the raw exports, each one Parquet dataset (or CSV folder) of text columns.
RAW_EXPORTS = {
    "riders": ("riders_raw", RIDER_COLUMNS),
    "payments": ("payments_raw", PAYMENT_COLUMNS),
    "stations": ("stations_raw", STATION_COLUMNS),
    "trips": ("trips_raw", TRIP_COLUMNS),
}
LATE_TRIPS_EXPORT = "trips_late"
RIDER_UPDATES_EXPORT = "rider_updates"
DELIVERED_AT = "delivered_at"
UPDATED_AT = "updated_at"


def text_schema(columns: tuple[str, ...]) -> StructType:
    """All-text schema for a raw export."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def with_timestamp(schema: StructType, name: str) -> StructType:
    """``schema`` plus one trailing timestamp column."""
    return StructType(list(schema.fields) + [StructField(name, TimestampType(), True)])


RAW_RIDERS = text_schema(RIDER_COLUMNS)
RAW_PAYMENTS = text_schema(PAYMENT_COLUMNS)
RAW_STATIONS = text_schema(STATION_COLUMNS)
RAW_TRIPS = text_schema(TRIP_COLUMNS)
RAW_LATE_TRIPS = with_timestamp(RAW_TRIPS, DELIVERED_AT)
RAW_RIDER_UPDATES = with_timestamp(RAW_RIDERS, UPDATED_AT)

# Types of the typed columns; columns not listed stay text.
RIDER_TYPES = {
    "birthday_date": "date",
    "account_start_date": "date",
    "account_end_date": "date",
    "is_member": "boolean",
}
PAYMENT_TYPES = {"payment_date": "date", "payment_amount": "money"}
STATION_TYPES = {"station_lat": "double", "station_long": "double"}
TRIP_TYPES = {"started_at": "timestamp", "ended_at": "timestamp"}

_S = StringType()

GOLD_RIDERS = StructType(
    [
        StructField("rider_id", _S),
        StructField("first_name", _S),
        StructField("last_name", _S),
        StructField("rider_address", _S),
        StructField("birthday_date", DateType()),
        StructField("account_start_date", DateType()),
        StructField("account_end_date", DateType()),
        StructField("is_member", BooleanType()),
    ]
)
GOLD_TRIPS = StructType(
    [
        StructField("trip_id", _S),
        StructField("rideable_type", _S),
        StructField("started_at", TimestampType()),
        StructField("ended_at", TimestampType()),
        StructField("start_station_id", _S),
        StructField("end_station_id", _S),
        StructField("rider_id", _S),
        StructField("trip_duration_min", DoubleType()),
        StructField("rider_age", IntegerType()),
    ]
)
GOLD_TRIP_COLUMNS = tuple(f.name for f in GOLD_TRIPS.fields)
