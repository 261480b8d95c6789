"""Full warehouse refresh and the report suite over the published tables.

Layout under the warehouse root::

    bronze/<export>/run-...      unchanged raw snapshots
    gold/<table>/run-...         typed tables and the calendar
    quarantine/<check>/run-...   rows that failed a check
    reports/<report>/run-...     report results

Every publish adds a generation (see :mod:`spokes.sources.storage`), so a
rerun replaces every table for its readers, and a run stopped part-way is
simply finished by the next one. Riders are published and read back before
trips are built, so the trip join reads the stored rider table rather than
re-running the rider typing plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from spokes import schemas
from spokes.functions.temporal import utc_date
from spokes.operators.sets import stack
from spokes.plans import reports, riders as rider_plans
from spokes.plans.calendar import CALENDAR_END, CALENDAR_START, Calendar, build_calendar
from spokes.plans.enrich import enrich_payments, enrich_trips
from spokes.plans.typed import DEFAULT_AS_OF, build_trips, type_payments, type_riders, type_stations
from spokes.sources.exports import RawExports
from spokes.sources.storage import publish, read_current, register_table, warehouse_root

BRONZE = "bronze"
GOLD = "gold"
QUARANTINE = "quarantine"
REPORTS = "reports"

BRONZE_SCHEMAS = {
    "riders": schemas.RAW_RIDERS,
    "payments": schemas.RAW_PAYMENTS,
    "stations": schemas.RAW_STATIONS,
    "trips": schemas.RAW_TRIPS,
}
PUBLISHED_TABLES = ("dim_riders", "fact_payments", "dim_stations", "fact_trips", "dim_dates")


class Warehouse:
    """Named tables in layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.root = warehouse_root(spark, root)
        self.fmt = fmt

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def publish(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] | None = None) -> str:
        return publish(df, self.table_dir(layer, name), self.fmt, partition_by)

    def load(self, path: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    def read(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
        return read_current(self.spark, self.table_dir(layer, name), self.fmt, schema)

    def publish_and_read(self, df: DataFrame, layer: str, name: str,
                         partition_by: Sequence[str] | None = None) -> DataFrame:
        """Publish, then read the stored copy back with the frame's own schema."""
        return self.load(self.publish(df, layer, name, partition_by), df.schema)


def run_together(steps: Mapping[str, Callable[[], str]]) -> dict[str, str]:
    """Run independent publishing steps as concurrent Spark jobs; returns name -> path.

    Small tables do not fill a cluster on their own, so their jobs share the
    free task slots instead of queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def land_bronze(warehouse: Warehouse, exports: RawExports, kind: str) -> DataFrame:
    """Write one raw export unchanged as a new snapshot and read the snapshot back."""
    return warehouse.load(warehouse.publish(exports.raw(kind), BRONZE, kind), BRONZE_SCHEMAS[kind])


def row_counts(warehouse: Warehouse, paths: dict[str, str], name_column: str) -> DataFrame:
    """One ``(name, row_count)`` row per stored table, counted by Spark from the files."""
    parts = [
        warehouse.load(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_column), "row_count"
        )
        for name, path in paths.items()
    ]
    return stack(parts)


def build_warehouse(
    spark: SparkSession,
    exports: RawExports,
    root: str | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
    start: dt.date | str = CALENDAR_START,
    end: dt.date | str = CALENDAR_END,
    fmt: str = "parquet",
) -> DataFrame:
    """Land the four raw exports, type them, add the calendar and register five tables.

    Returns one ``(table_name, row_count)`` row per published table.
    """
    wh = Warehouse(spark, root, fmt)
    landed = run_together(
        {kind: (lambda k=kind: wh.publish(exports.raw(k), BRONZE, k)) for kind in BRONZE_SCHEMAS}
    )
    bronze = {kind: wh.load(path, BRONZE_SCHEMAS[kind]) for kind, path in landed.items()}
    paths = run_together(
        {
            "dim_riders": lambda: wh.publish(type_riders(bronze["riders"]), GOLD, "dim_riders"),
            "fact_payments": lambda: wh.publish(type_payments(bronze["payments"]), GOLD, "fact_payments"),
            "dim_stations": lambda: wh.publish(type_stations(bronze["stations"]), GOLD, "dim_stations"),
            # The calendar's size is fixed by its bounds; one ordered file suffices.
            "dim_dates": lambda: wh.publish(build_calendar(spark, start, end).coalesce(1), GOLD, "dim_dates"),
        }
    )
    # Trips are built from the stored rider table, after it is published.
    stored_riders = wh.load(paths["dim_riders"], schemas.GOLD_RIDERS)
    paths["fact_trips"] = wh.publish(build_trips(bronze["trips"], stored_riders, as_of), GOLD, "fact_trips")
    for name, path in paths.items():
        register_table(spark, name, path, fmt)
    return row_counts(wh, paths, "table_name")


def _suite(calendar: Calendar) -> dict[str, Callable[[SparkSession], DataFrame]]:
    def trips_enriched(spark: SparkSession) -> DataFrame:
        return enrich_trips(spark.table("fact_trips"), calendar)

    def payments_enriched(spark: SparkSession) -> DataFrame:
        return enrich_payments(spark.table("fact_payments"), calendar, spark.table("dim_riders"))

    def economics(spark: SparkSession) -> DataFrame:
        paid = rider_plans.rider_month_payments(spark.table("fact_payments"))
        rides = rider_plans.rider_month_trips(spark.table("fact_trips"))
        return rider_plans.rider_month_economics(paid, rides)

    return {
        "ride_time_by_weekday": lambda s: reports.ride_time_by_weekday(trips_enriched(s)),
        "ride_time_by_hour": lambda s: reports.ride_time_by_hour(trips_enriched(s)),
        "top_start_stations": lambda s: reports.top_start_stations(trips_enriched(s)),
        "ride_time_by_age": lambda s: reports.ride_time_by_age(trips_enriched(s)),
        "ride_time_by_membership": lambda s: reports.ride_time_by_membership(
            trips_enriched(s), s.table("dim_riders")
        ),
        "revenue_by_month": lambda s: reports.revenue_by_month(payments_enriched(s)),
        "revenue_by_quarter": lambda s: reports.revenue_by_quarter(payments_enriched(s)),
        "revenue_by_year": lambda s: reports.revenue_by_year(payments_enriched(s)),
        "revenue_by_signup_age": lambda s: reports.revenue_by_signup_age(payments_enriched(s)),
        "rider_month_economics": economics,
    }


def run_report_suite(
    spark: SparkSession,
    root: str | None = None,
    start: dt.date | str = CALENDAR_START,
    end: dt.date | str = CALENDAR_END,
    fmt: str = "parquet",
) -> DataFrame:
    """Compute the ten reports from the registered tables and publish each one.

    Reads only the catalog tables ``fact_trips``, ``fact_payments``,
    ``dim_riders`` and the calendar bounds. Returns ``(report_name, row_count)``.
    """
    wh = Warehouse(spark, root, fmt)
    calendar = Calendar(spark.table("dim_dates"), start, end)
    steps = {name: (lambda b=build, n=name: wh.publish(b(spark), REPORTS, n)) for name, build in _suite(calendar).items()}
    return row_counts(wh, run_together(steps), "report_name")


def build_warehouse_with_quarantine(
    spark: SparkSession, exports: RawExports, root: str | None = None, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Build from comma-separated exports and keep their lines of the wrong width in quarantine.

    Returns one ``(table_name, row_count, rejected_count)`` row per published
    table; the calendar has no export and so no rejected lines.
    """
    tables = {"dim_riders": "riders", "fact_payments": "payments", "dim_stations": "stations", "fact_trips": "trips"}
    counts = build_warehouse(spark, exports, root, as_of)
    wh = Warehouse(spark, root)
    paths = run_together(
        {table: (lambda k=kind: wh.publish(exports.rejected(k), QUARANTINE, f"{k}_lines")) for table, kind in tables.items()}
    )
    rejected = row_counts(wh, paths, "table_name").withColumnRenamed("row_count", "rejected_count")
    return counts.join(rejected, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("rejected_count", F.lit(0)).cast("bigint").alias("rejected_count")
    )


def with_start_month(trips: DataFrame) -> DataFrame:
    """Typed trips plus UTC ``start_year`` and ``start_month`` (null without a start)."""
    d = utc_date("started_at")
    return trips.withColumns({"start_year": F.year(d), "start_month": F.month(d)})


TRIPS_BY_MONTH = StructType(
    list(schemas.GOLD_TRIPS.fields)
    + [StructField("start_year", IntegerType()), StructField("start_month", IntegerType())]
)


def publish_trips_by_month(warehouse: Warehouse, trips: DataFrame, name: str = "fact_trips_by_month") -> DataFrame:
    """Publish typed trips partitioned by start year and month; returns the stored table.

    Readers that filter on ``start_year`` and ``start_month`` read only those
    folders. Rows are rebalanced by month before the write, so a month has
    files in proportion to its size, and a large month is split among tasks.
    """
    by_month = with_start_month(trips).hint("rebalance", F.col("start_year"), F.col("start_month"))
    path = warehouse.publish(by_month, GOLD, name, partition_by=["start_year", "start_month"])
    return warehouse.load(path, TRIPS_BY_MONTH).select(*TRIPS_BY_MONTH.fieldNames())
