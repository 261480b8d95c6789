"""Publishing tables as generations, and binding catalog names to them.

Parquet has no transaction log, so a table is published as a folder of
generations: every publish writes a complete new ``run-<time>-<id>`` folder
next to the earlier ones and never touches them. Spark's committer marks a
finished write with ``_SUCCESS``; readers take the newest generation that
has it. A write that stops part-way leaves a folder without the marker,
which readers ignore, so rerunning a job after a crash ends in the same
state as an uninterrupted run. A job also never overwrites the files its
own plan is reading. Older generations stay in place for rollback; pruning
them is left to the storage's retention rules.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

GENERATION_PREFIX = "run-"
SUCCESS_MARKER = "_SUCCESS"
WAREHOUSE_FOLDER = "spokes"


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """Where published tables live: ``root`` if given, else under ``spark.sql.warehouse.dir``."""
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{WAREHOUSE_FOLDER}"


def scratch_root(spark: SparkSession) -> str:
    """Shared scratch space for lineage cuts and stream state: ``spark.checkpoint.dir``.

    Raises when the session names no checkpoint folder, since a machine-local
    default would not survive the loss of an executor on a cluster.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return d.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_generation(table_dir: str) -> str:
    """A fresh, time-ordered generation folder under ``table_dir``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{table_dir.rstrip('/')}/{GENERATION_PREFIX}{stamp}-{uuid.uuid4().hex[:12]}"


def publish(
    df: DataFrame,
    table_dir: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write ``df`` as the newest generation of ``table_dir``; returns its path."""
    path = new_generation(table_dir)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def child_folders(spark: SparkSession, folder: str, marker: str) -> list[str]:
    """Paths of the folders in ``folder`` that hold a file named ``marker``, in order of name."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    return [f"{folder.rstrip('/')}/{name}" for name in names if fs.exists(path(path(p, name), marker))]


def current_generation(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete generation, or None when nothing is published."""
    done = child_folders(spark, table_dir, SUCCESS_MARKER)
    return next((path for path in reversed(done) if path.rsplit("/", 1)[1].startswith(GENERATION_PREFIX)), None)


def read_current(
    spark: SparkSession, table_dir: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """Read the newest complete generation of a published table."""
    path = current_generation(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"nothing published under {table_dir}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Bind a catalog name to stored files, taking their schema; repeatable.

    A table that has the same columns already is pointed to the new files in
    one step, so readers always find the name. An existing binding is
    replaced only if it is an external table or a view. A managed table of
    the same name is refused, so its data is never dropped.
    """
    quoted = f"`{name}`"
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        kind = (table.tableType or "").upper()
        if kind not in ("EXTERNAL", "VIEW", "TEMPORARY"):
            raise ValueError(f"{name} is a {table.tableType} table; not replacing it")
        if kind == "EXTERNAL" and _same_files(spark, name, path, fmt):
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        if table.isTemporary:
            spark.catalog.dropTempView(name)
        elif kind == "VIEW":
            spark.sql(f"DROP VIEW {quoted}")
        else:
            spark.sql(f"DROP TABLE {quoted}")
    spark.catalog.createTable(name, path=path, source=fmt)
    spark.catalog.refreshTable(name)


def _same_files(spark: SparkSession, name: str, path: str, fmt: str) -> bool:
    """Whether files have the format and columns of a registered table without partitions."""
    detail = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").collect()}
    unpartitioned = not any(column.isPartition for column in spark.catalog.listColumns(name))
    columns = [(field.name, field.dataType) for field in spark.read.format(fmt).load(path).schema]
    known = [(field.name, field.dataType) for field in spark.table(name).schema]
    return unpartitioned and detail.get("Provider", "").lower() == fmt.lower() and columns == known


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a registered table by name; rows stay distributed."""
    return spark.table(name)


def sql_over_views(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Expose frames as temporary views and run ``sql`` over them."""
    for view, frame in views.items():
        frame.createOrReplaceTempView(view)
    return spark.sql(sql)
