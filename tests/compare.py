"""Helpers that run a job and its reference SQL and compare the results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = ("riders_raw", "payments_raw", "stations_raw", "trips_raw", "trips_late", "rider_updates")


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw exports of ``source_dir`` as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row: tuple):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalized(rows, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def spark_rows(df: DataFrame, places: int = 6) -> tuple[list[str], list[tuple]]:
    return df.columns, normalized([tuple(r) for r in df.collect()], places)


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str, places: int = 6) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, normalized(res.fetchall(), places)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    """A short description of the rows only in ``a`` and only in ``b``."""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only in job ({sum((ca - cb).values())}): {only_a}\nonly in SQL ({sum((cb - ca).values())}): {only_b}"


# DuckDB type names of the Spark types the jobs return.
DUCKDB_TYPE_OF = {
    "StringType()": "VARCHAR",
    "IntegerType()": "INTEGER",
    "LongType()": "BIGINT",
    "DoubleType()": "DOUBLE",
    "DateType()": "DATE",
    "TimestampType()": "TIMESTAMP",
    "BooleanType()": "BOOLEAN",
    "DecimalType(12,2)": "DECIMAL(12,2)",
    "ArrayType(StringType(), True)": "VARCHAR[]",
    "ArrayType(StringType(), False)": "VARCHAR[]",
}


def spark_type_names(df: DataFrame) -> list[str]:
    return [DUCKDB_TYPE_OF.get(repr(f.dataType), repr(f.dataType)) for f in df.schema.fields]


def duckdb_type_names(con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    return [str(t) for t in con.sql(sql).types]
