"""Every job with reference SQL returns exactly the rows and columns the SQL states.

The reference SQL is written in DuckDB's dialect directly over the raw
exports, independently of the Spark plans, and run on two data sets: a
regular one and a small one full of nulls, repeats and repeated keys.
"""

from __future__ import annotations

import pytest

from spokes import jobs
from spokes.reference_sql import reference_sql
from tests.compare import diff, duckdb_over, duckdb_rows, duckdb_type_names, spark_rows, spark_type_names

SQL = reference_sql()
CHECKED = sorted(name for name in SQL if hasattr(jobs, name))


def test_every_reference_has_a_job_or_a_stand_in():
    stand_ins = {"read_raw_riders_csv", "stream_trip_ingest", "stream_daily_ride_time", "stream_late_trip_merge"}
    assert set(SQL) - set(CHECKED) <= stand_ins


@pytest.mark.parametrize("dataset", ["sf_small", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, request, dataset, name):
    source = request.getfixturevalue(dataset)
    con = duckdb_over(source)
    expected_cols, expected = duckdb_rows(con, SQL[name])
    df = getattr(jobs, name)(spark, source)
    cols, rows = spark_rows(df)
    assert cols == expected_cols
    assert spark_type_names(df) == duckdb_type_names(con, SQL[name])
    assert rows == expected, diff(rows, expected)
