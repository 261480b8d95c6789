"""Latest-version-wins merges of full-row deliveries into a table.

A delivery carries a version column (a delivery or update time). Rows
without a version are the original export, older than every delivery.
For a key with any versioned row, the result holds exactly its newest
versioned row; every other key keeps its distinct unversioned rows.

The newest row per key is found with a ``max`` over a struct that leads with
the version, which Spark computes as a partial aggregate before the
shuffle. A key with a third of all rows is therefore folded map-side
instead of being gathered into one task, as a window would do. The merge
is idempotent: merging the same deliveries again changes nothing, and the
order in which deliveries arrive does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(rows: DataFrame, key: str, version: str) -> DataFrame:
    """Merge versioned and unversioned rows of one table by ``key``."""
    others = [c for c in rows.columns if c != version]
    newest = (
        rows.filter(F.col(version).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(F.col(version), *[F.col(c) for c in others if c != key])).alias("_v"))
        .select(F.col(key), *[F.col(f"_v.{c}").alias(c) for c in rows.columns if c != key])
        .select(*rows.columns)
    )
    kept = (
        rows.filter(F.col(version).isNull())
        .distinct()
        .join(newest.select(key), on=key, how="left_anti")
        .select(*rows.columns)
    )
    return kept.unionByName(newest)


def merge_deliveries(base: DataFrame, deliveries: DataFrame, key: str, version: str) -> DataFrame:
    """Apply ``deliveries`` to ``base``; base rows may themselves carry versions.

    ``base`` is either the original export (no version column) or a table
    produced by an earlier merge; its columns are aligned with the
    deliveries, with a null version when it has none.
    """
    if version not in base.columns:
        base = base.withColumn(version, F.lit(None).cast(deliveries.schema[version].dataType))
    return latest_by_key(base.select(*deliveries.columns).unionByName(deliveries), key, version)
