"""Changing stored tables by key without rewriting them.

A change part holds the new rows of some keys and lies beside the generation
it changes::

    <table>/run-...                              the whole table, as published
    <table>/changes/run-.../part=...             new rows of the changed keys

Readers take each changed key's rows from its newest part and all other rows
from the generation. So a batch of changes writes in proportion to its own
size. :func:`compact` folds the parts into a new generation, and publishing
the table anew leaves them behind. Parts without Spark's ``_SUCCESS`` marker
are ignored. One job at a time may change a table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from spokes.sources.storage import SUCCESS_MARKER, child_folders, current_generation, publish

CHANGES = "changes"
PART = "part"
REMOVED = "_removed"
SEVERAL = "several_rows"
HASH = "_hash"


def _changes_dir(spark: SparkSession, table_dir: str) -> tuple[str, str]:
    """The newest generation, and where its change parts lie."""
    base = current_generation(spark, table_dir)
    if base is None:
        raise FileNotFoundError(f"nothing published under {table_dir}")
    return base, f"{table_dir.rstrip('/')}/{CHANGES}/{base.rsplit('/', 1)[1]}"


def _parts(spark: SparkSession, folder: str) -> list[str]:
    return [path for path in child_folders(spark, folder, SUCCESS_MARKER) if f"/{PART}=" in path]


def has_changes(spark: SparkSession, table_dir: str) -> bool:
    """Whether the newest generation has change parts."""
    return bool(_parts(spark, _changes_dir(spark, table_dir)[1]))


def change_rows(rows: DataFrame, table_dir: str, removed: DataFrame | None = None) -> None:
    """Replace all stored rows of the keys in ``rows`` by these rows.

    ``removed`` has one column of keys that lose all their rows, unless
    ``rows`` has some for them in this same call.
    """
    _, folder = _changes_dir(rows.sparkSession, table_dir)
    part = rows.withColumn(REMOVED, F.lit(False))
    if removed is not None:
        gone = removed.distinct().withColumn(REMOVED, F.lit(True))
        part = part.unionByName(gone, allowMissingColumns=True)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    part.write.parquet(f"{folder}/{PART}={stamp}-{uuid.uuid4().hex[:12]}")


def read_changed(spark: SparkSession, table_dir: str, key: str, schema: StructType) -> DataFrame:
    """The newest generation with its change parts applied; columns it lacks are null."""
    base, folder = _changes_dir(spark, table_dir)
    stored = spark.read.schema(schema).parquet(base)
    parts = _parts(spark, folder)
    if not parts:
        return stored
    full = StructType([*schema.fields, StructField(REMOVED, BooleanType()), StructField(PART, StringType())])
    changes = spark.read.schema(full).option("basePath", folder).parquet(*parts)
    newest = changes.groupBy(key).agg(F.max(PART).alias(PART))
    # a removed key may have rows in the same part: those stay
    current = changes.join(newest, [key, PART]).filter(~F.col(REMOVED)).select(*schema.fieldNames())
    return stored.join(newest.select(key), key, "left_anti").select(*schema.fieldNames()).unionByName(current)


def compact(spark: SparkSession, table_dir: str, key: str, schema: StructType) -> str:
    """Publish the changed table as a new generation without change parts; returns its path."""
    return publish(read_changed(spark, table_dir, key, schema), table_dir)


def keys_with_several_rows(table: DataFrame, key: str, table_dir: str) -> DataFrame:
    """Hashes of the keys that stand on more than one row, stored beside the table.

    Only hashes are shuffled. Stored, they have a known size, so Spark can send a few of them to
    the table's rows instead of shuffling these.
    """
    found = table.groupBy(F.xxhash64(key).alias(HASH)).count().filter("count > 1").select(HASH)
    return table.sparkSession.read.schema(found.schema).parquet(publish(found, f"{table_dir.rstrip('/')}/{SEVERAL}"))


def with_several_rows(table: DataFrame, key: str, several: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose key :func:`keys_with_several_rows` found, or with ``left_anti`` the others."""
    return table.join(several, F.xxhash64(table[key]) == several[HASH], how)


def rows_of_touched_keys(table: DataFrame, key: str, touching: DataFrame, table_dir: str) -> DataFrame:
    """All rows of each key that has a row matching ``touching``, a table of one column of distinct values."""
    (column,) = touching.columns
    several = keys_with_several_rows(table, key, table_dir)
    single = with_several_rows(table, key, several, "left_anti").filter(F.col(key).isNotNull())
    rows = with_several_rows(table, key, several)
    keys = rows.join(touching, column, "left_semi").select(key).distinct()
    touched = single.join(touching, column, "left_semi").unionByName(rows.join(keys, key, "left_semi"))
    return touched.select(*table.columns)


def newer_deliveries(current: DataFrame, deliveries: DataFrame, key: str, version: str) -> DataFrame:
    """The newest delivery of each key, if it is newer than what ``current`` holds for the key.

    ``current`` has a version column, null in rows of the original export. Deliveries that are
    already applied, and those that come too late to matter, give no row.
    """
    others = [c for c in deliveries.columns if c not in (key, version)]
    newest = deliveries.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_v"))
    held = current.filter(F.col(version).isNotNull()).select(key, F.col(version).alias("_held"))
    fresh = newest.join(held, key, "left").filter(F.col("_held").isNull() | (F.col(f"_v.{version}") > F.col("_held")))
    return fresh.select(*[F.col(c) if c == key else F.col(f"_v.{c}").alias(c) for c in deliveries.columns])


def replacing_rows(
    spark: SparkSession, table_dir: str, deliveries: DataFrame, key: str, version: str
) -> tuple[DataFrame, DataFrame]:
    """The stored table, and the rows that deliveries put in place of others of their key.

    The newest delivery of a key replaces all its rows. Rows that the original
    export repeats exactly are also replaced, by one of them; only the first
    changes of a generation need to look for these.
    """
    before = read_changed(spark, table_dir, key, deliveries.schema)
    changed = newer_deliveries(before, deliveries, key, version)
    if has_changes(spark, table_dir):
        return before, changed
    rows = with_several_rows(before, key, keys_with_several_rows(before, key, table_dir))
    repeated = rows.groupBy(*rows.columns).count().filter("count > 1").select(key).distinct()
    once = rows.join(repeated, key, "left_semi").distinct().join(deliveries.select(key), key, "left_anti")
    return before, changed.unionByName(once)


def apply_deliveries(spark: SparkSession, table_dir: str, deliveries: DataFrame, key: str, version: str) -> DataFrame:
    """Merge full-row deliveries into a stored table, newest version winning, and return the table.

    Only the changed keys are written. Applying deliveries again, or in another
    order, gives the same table.
    """
    change_rows(replacing_rows(spark, table_dir, deliveries, key, version)[1], table_dir)
    return read_changed(spark, table_dir, key, deliveries.schema)
