"""Storing intermediate tables where every executor can read them."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def stored(frame: DataFrame) -> DataFrame:
    """Checkpoint a table in the folder that `spark.checkpoint.dir` names.

    A lost executor then costs no earlier step. Only where neither that setting nor a checkpoint
    folder exists, as in a session on one machine, a new temporary folder is used.
    """
    spark = frame.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="spokes-"))
    return frame.checkpoint()
