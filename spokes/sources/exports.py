"""Readers for the raw exports the load jobs receive.

An export folder holds one dataset per export, named ``<export>.parquet``
(a Parquet file or folder). Every field is text and columns are taken by
position, as they are for the comma-separated files the warehouse was
first built from (see :func:`read_raw_csv`).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes import schemas
from spokes.operators.columns import name_columns


LINE = "_line"


def _as_text(df: DataFrame, names: Sequence[str]) -> DataFrame:
    named = name_columns(df, names)
    return named.select(*[F.col(c).cast("string").alias(c) for c in names])


def read_raw_csv(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",",
                 multi_line: bool = True) -> DataFrame:
    """Read headerless delimited text with every column as text, named by position.

    Fields that hold the separator, a quote or a line break are expected in
    double quotes with inner quotes doubled. An empty field is null. Outer
    spaces are kept. Missing last fields are null; a line with surplus fields
    raises an error when it is read (:func:`split_raw_csv` sets both aside).
    ``multi_line`` allows quoted line breaks; it makes each file one read
    task, so large exports should arrive as many files.
    """
    df = _scan_csv(spark, path, names, sep, multi_line)
    outside_quotes = F.regexp_replace(LINE, '"[^"]*"', "")
    surplus = F.regexp_count(outside_quotes, F.lit(re.escape(sep))) >= len(names)
    first = F.when(surplus, F.raise_error(F.concat(F.lit("surplus fields: "), F.col(LINE)))).otherwise(F.col(names[0]))
    return df.select(first.alias(names[0]), *names[1:])


def split_raw_csv(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",",
                  multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read headerless text as :func:`read_raw_csv` does, without lines of the wrong width.

    Returns the rows that have exactly one field for each name, and the other
    lines, complete, in a column ``line``. Empty text is null.
    """
    df = _scan_csv(spark, path, names, sep, multi_line)
    # Spark only counts a line's fields if all are read, so both conditions name every column.
    read = F.length(F.concat_ws(sep, *names)) >= 0
    rows = df.filter(F.col(LINE).isNull() & read).select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in names])
    return rows, df.filter(F.col(LINE).isNotNull() & read).select(F.col(LINE).alias("line"))


def _scan_csv(spark: SparkSession, path: str, names: Sequence[str], sep: str, multi_line: bool) -> DataFrame:
    """Text columns by position, and the whole line where its width is wrong."""
    return spark.read.csv(
        path,
        sep=sep,
        header=False,
        inferSchema=False,
        quote='"',
        escape='"',
        multiLine=multi_line,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=LINE,
        schema=schemas.text_schema((*names, LINE)),
    )


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored table by location."""
    return spark.read.format(fmt).load(path)


class RawExports:
    """The raw exports in one folder, read lazily as text tables.

    With ``fmt="csv"`` the four main exports are headerless comma-separated
    files, and lines of the wrong width are left to :meth:`rejected`. Quoted
    fields may hold line breaks, so each file is read by one task: large exports
    should arrive as many files.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, export: str) -> str:
        return f"{self.root}/{export}.{self.fmt}"

    def _read(self, export: str, names: Sequence[str]) -> DataFrame:
        if self.fmt == "csv":
            return self._split(export, names)[0]
        return _as_text(read_path(self.spark, self.path(export), self.fmt), names)

    def _split(self, export: str, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        return split_raw_csv(self.spark, self.path(export), names)

    def rejected(self, kind: str) -> DataFrame:
        """Lines of a comma-separated export that have too few or too many fields."""
        return self._split(*schemas.RAW_EXPORTS[kind])[1]

    def riders(self) -> DataFrame:
        return self._read("riders_raw", schemas.RIDER_COLUMNS)

    def payments(self) -> DataFrame:
        return self._read("payments_raw", schemas.PAYMENT_COLUMNS)

    def stations(self) -> DataFrame:
        return self._read("stations_raw", schemas.STATION_COLUMNS)

    def trips(self) -> DataFrame:
        return self._read("trips_raw", schemas.TRIP_COLUMNS)

    def late_trips(self) -> DataFrame:
        df = read_path(self.spark, self.path(schemas.LATE_TRIPS_EXPORT), self.fmt)
        names = schemas.TRIP_COLUMNS + (schemas.DELIVERED_AT,)
        named = name_columns(df, names)
        return named.select(
            *[F.col(c).cast("string").alias(c) for c in schemas.TRIP_COLUMNS],
            F.col(schemas.DELIVERED_AT).cast("timestamp").alias(schemas.DELIVERED_AT),
        )

    def rider_updates(self) -> DataFrame:
        df = read_path(self.spark, self.path(schemas.RIDER_UPDATES_EXPORT), self.fmt)
        names = schemas.RIDER_COLUMNS + (schemas.UPDATED_AT,)
        named = name_columns(df, names)
        return named.select(
            *[F.col(c).cast("string").alias(c) for c in schemas.RIDER_COLUMNS],
            F.col(schemas.UPDATED_AT).cast("timestamp").alias(schemas.UPDATED_AT),
        )

    def raw(self, kind: str) -> DataFrame:
        """One of ``riders``, ``payments``, ``stations`` or ``trips``."""
        return getattr(self, kind)()
