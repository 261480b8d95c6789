"""Structured Streaming jobs over trip files and late-delivery files.

All three jobs keep their progress in a checkpoint folder, so a stopped job
resumes where it stopped when started again with the same folder:

* :func:`start_trip_ingest` types and enriches new trip files and appends
  them to a Parquet table through the file sink, whose commit log makes
  each batch land exactly once.
* :func:`start_daily_ride_time` keeps running day totals in the state
  store (no watermark, so late rows still count) and publishes the full,
  small day table as a new generation after every batch.
* :func:`start_late_trip_merge` merges each batch of deliveries into the
  stored trip table by ``trip_id``. The merge keeps the newest delivery
  whatever order batches arrive in and is idempotent, so a batch replayed
  after a crash changes nothing.
* :func:`start_late_trip_log` with :func:`read_merged_trips` is the same
  merge done on read: deliveries are only appended to a log, so a batch
  costs its own size however large the trip table is, and readers fold the
  log into the trip export with one distributed aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokes import schemas
from spokes.functions.numeric import total
from spokes.functions.temporal import duration_minutes, utc_date
from spokes.operators.versions import merge_deliveries
from spokes.plans.typed import DEFAULT_AS_OF, build_trips, type_trip_times
from spokes.sources.changes import apply_deliveries, read_changed
from spokes.sources.storage import current_generation, publish, scratch_root


def read_stream(spark: SparkSession, source: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``source`` with a fixed schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def _checkpoint(spark: SparkSession, checkpoint_dir: str | None, name: str) -> str:
    """The given checkpoint folder, else ``<spark.checkpoint.dir>/streams/<name>``."""
    return checkpoint_dir or f"{scratch_root(spark)}/streams/{name}"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_trip_ingest(
    spark: SparkSession,
    source: str,
    riders: DataFrame,
    output_dir: str,
    checkpoint_dir: str | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Type arriving trip files, join them to the static rider table and append.

    Each raw row lands once per rider row of its id, exactly as the batch
    trip table holds it. Read the result with ``spark.read.parquet(output_dir)``,
    which honours the sink's commit log.
    """
    stream = read_stream(spark, source, schemas.RAW_TRIPS, max_files_per_trigger=max_files_per_trigger)
    trips = build_trips(stream, riders, as_of)
    writer = (
        trips.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", _checkpoint(spark, checkpoint_dir, "trip_ingest"))
        .option("path", output_dir)
    )
    return _trigger(writer, available_now, interval).start()


def daily_ride_time(raw_trips: DataFrame) -> DataFrame:
    """Trips and whole ride minutes per UTC start day; no rider join."""
    typed = type_trip_times(raw_trips).filter(F.col("started_at").isNotNull())
    return typed.groupBy(utc_date("started_at").alias("start_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        total(duration_minutes("started_at", "ended_at")).alias("total_minutes"),
    )


def start_daily_ride_time(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep running day totals over the trip stream and publish them after each batch.

    Read the current totals with :func:`spokes.sources.storage.read_current`.
    """
    stream = read_stream(spark, source, schemas.RAW_TRIPS, max_files_per_trigger=max_files_per_trigger)

    def publish_totals(batch: DataFrame, batch_id: int) -> None:
        publish(batch, table_dir)

    writer = (
        daily_ride_time(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", _checkpoint(spark, checkpoint_dir, "daily_ride_time"))
        .foreachBatch(publish_totals)
    )
    return _trigger(writer, available_now, interval).start()


def start_late_trip_merge(
    spark: SparkSession,
    source: str,
    base: DataFrame,
    table_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge each batch of late-trip deliveries into the stored trip table.

    ``base`` is the trip table before any delivery (the raw export); it is
    published if nothing is stored yet. Each batch then writes only the trips
    that it changes. Read the table with :func:`read_merged_table`, and fold the
    changes into it now and then with :func:`spokes.sources.changes.compact`.
    """
    stream = read_stream(spark, source, schemas.RAW_LATE_TRIPS, max_files_per_trigger=max_files_per_trigger)
    if current_generation(spark, table_dir) is None:
        publish(base, table_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        apply_deliveries(batch.sparkSession, table_dir, batch, "trip_id", schemas.DELIVERED_AT)

    location = _checkpoint(spark, checkpoint_dir, "late_trip_merge")
    writer = stream.writeStream.option("checkpointLocation", location).foreachBatch(merge_batch)
    return _trigger(writer, available_now, interval).start()


def read_merged_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored trip table as the merged deliveries leave it."""
    return read_changed(spark, table_dir, "trip_id", schemas.RAW_LATE_TRIPS)


def start_late_trip_log(
    spark: SparkSession,
    source: str,
    log_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append arriving late-trip deliveries to a Parquet log, each batch exactly once."""
    stream = read_stream(spark, source, schemas.RAW_LATE_TRIPS, max_files_per_trigger=max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", _checkpoint(spark, checkpoint_dir, "late_trip_log"))
        .option("path", log_dir)
    )
    return _trigger(writer, available_now, interval).start()


def read_merged_trips(spark: SparkSession, base: DataFrame, log_dir: str) -> DataFrame:
    """The trip table with every logged delivery merged in, newest delivery per trip winning."""
    log = spark.read.schema(schemas.RAW_LATE_TRIPS).parquet(log_dir)
    return merge_deliveries(base, log, "trip_id", schemas.DELIVERED_AT)
