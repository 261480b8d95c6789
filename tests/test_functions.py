"""Typing rules and report arithmetic against brute-force Python versions.

Many values, including odd ones, are evaluated in one Spark job per rule
and compared with a plain Python implementation of the same rule.
"""

from __future__ import annotations

import datetime as dt
import decimal
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokes.functions import numeric, parsing, temporal

ODD_TEXT = ["", " ", "N/A", "n/a", "unknown", "--", "TBD", "yesterday", "payment_amount", "0", "-0", "9", "9.", ".5",
            "9.5", "9.50", "9.505", "-9.00", "$9.00", "9,00", "12.5.0", "1e3", " 9", "9 ", "41,8812", "-87.6233",
            "0.0", "2021-02-29", "2020-02-29", "1990-02-30", "31/12/1985", "2021-1-5", " 2021-01-01", "+2021-01-01",
            "12021-01-01", "2021-01-01", "2021-01-01 10:00:00", "2021-01-01T10:00:00", "2021-01-01 10:00:00.5",
            "2021-01-01 10:00:00.123456", "2021-01-01 10:00", "2021-01-01  10:00:00", "0000-00-00 00:00:00",
            "2021-02-30 10:00:00", "2021-01-01 24:00:00", "2021-01-01 10:60:00", "True", "true", "TRUE", "tRuE",
            "false", "FALSE", "t", "1", "yes", "trueish", "ümlaut", "99999999999.99", "9999999999.99",
            "2021-01-01\n", "2021-01-01 10:00:00\n", "9.00\n", "41.8\n"]


def _values(seed: int = 11, n: int = 1500) -> list[str | None]:
    rnd = random.Random(seed)
    out: list[str | None] = list(ODD_TEXT) + [None]
    for _ in range(n):
        kind = rnd.randrange(5)
        if kind == 0:
            out.append(f"{rnd.randrange(1900, 2030):04d}-{rnd.randrange(0, 14):02d}-{rnd.randrange(0, 33):02d}")
        elif kind == 1:
            sep = rnd.choice([" ", "T"])
            frac = rnd.choice(["", ".1", ".123", ".999999"])
            out.append(f"2021-{rnd.randrange(1, 13):02d}-{rnd.randrange(1, 32):02d}{sep}"
                       f"{rnd.randrange(0, 25):02d}:{rnd.randrange(0, 61):02d}:{rnd.randrange(0, 61):02d}{frac}")
        elif kind == 2:
            out.append(rnd.choice(["-", ""]) + str(rnd.randrange(0, 10**rnd.randrange(1, 7)))
                       + rnd.choice(["", "." + str(rnd.randrange(0, 1000)).zfill(rnd.randrange(1, 4))]))
        elif kind == 3:
            out.append(rnd.choice(["true", "false", "True", "FALSE", "maybe", "T"]))
        else:
            out.append("".join(rnd.choice("0123456789.-,$ aT:") for _ in range(rnd.randrange(1, 12))))
    return out


def _evaluate(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return {r["s"]: r["v"] for r in df.select("s", fn(F.col("s")).alias("v")).collect()}


def _py_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _py_money(s):
    if s is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", s):
        return None
    d = decimal.Decimal(s)
    return d if abs(d) < decimal.Decimal(10) ** 10 else None


def _py_number(s):
    if s is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s):
        return None
    return float(s)


def _py_flag(s):
    return None if s is None else {"true": True, "false": False}.get(s.lower())


def _py_timestamp(s):
    m = s and re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?", s)
    if not m:
        return None
    try:
        day = dt.date.fromisoformat(m.group(1))
        hh, mm, ss = int(m.group(2)), int(m.group(3)), int(m.group(4))
        frac = int((m.group(5) or ".0")[1:7].ljust(6, "0"))
        return dt.datetime(day.year, day.month, day.day, hh, mm, ss, frac)
    except ValueError:
        return None


def test_parse_date(spark):
    vals = _values()
    got = _evaluate(spark, parsing.parse_date, vals)
    assert all(got[v] == _py_date(v) for v in vals if v is not None)


def test_parse_money(spark):
    vals = _values()
    got = _evaluate(spark, parsing.parse_money, vals)
    assert all(got[v] == _py_money(v) for v in vals if v is not None)


def test_parse_number(spark):
    vals = _values()
    got = _evaluate(spark, parsing.parse_number, vals)
    assert all(got[v] == _py_number(v) for v in vals if v is not None)


def test_parse_flag(spark):
    vals = _values()
    got = _evaluate(spark, parsing.parse_flag, vals)
    assert all(got[v] == _py_flag(v) for v in vals if v is not None)


def test_parse_timestamp_is_utc(spark):
    vals = _values()
    got = _evaluate(spark, parsing.parse_utc_timestamp, vals)
    # Collected timestamps are shown in the session zone, which the tests pin to UTC.
    assert all(got[v] == _py_timestamp(v) for v in vals if v is not None)


def test_timestamp_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2021-03-14 01:50:00", "2021-03-14 03:10:00")], "s string, e string")
    expr = temporal.duration_minutes(parsing.parse_utc_timestamp("s"), parsing.parse_utc_timestamp("e"))
    day = temporal.utc_date(parsing.parse_utc_timestamp("s"))
    hour = temporal.utc_hour(parsing.parse_utc_timestamp("e"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        row = df.select(expr.alias("m"), day.alias("d"), hour.alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["m"], row["d"], row["h"]) == (80.0, dt.date(2021, 3, 14), 3)


def test_strict_typing_raises(spark):
    df = spark.createDataFrame([("1990-02-30",)], "s string")
    with pytest.raises(Exception, match="malformed value"):
        df.select(parsing.parse_date("s", strict=True)).collect()


def test_round_half_even_matches_numpy(spark):
    rnd = random.Random(5)
    xs = [round(rnd.uniform(-1000, 1000), 3) for _ in range(3000)] + [0.125, 0.135, 2.5, -2.5, 0.005, 1.005]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = {r["x"]: (r["a"], r["b"]) for r in
           df.select("x", numeric.round_half_even("x", 2).alias("a"), numeric.round_half_even("x", 0).alias("b")).collect()}
    for x in xs:
        assert got[x][0] == np.round(x, 2)
        assert got[x][1] == np.round(x, 0)


def test_duration_rounds_halves_away_from_zero(spark):
    cases = [(0, 150, 3.0), (0, -30, -1.0), (0, 29, 0.0), (0, 30, 1.0), (0, -29, 0.0), (0, 90, 2.0), (0, -90, -2.0)]
    base = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(base + dt.timedelta(seconds=a), base + dt.timedelta(seconds=b), want) for a, b, want in cases]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp, want double")
    got = df.select(temporal.duration_minutes("s", "e").alias("m"), "want").collect()
    assert all(r["m"] == r["want"] for r in got)


def test_ages_use_their_year_lengths(spark):
    df = spark.createDataFrame([(dt.date(1991, 3, 1), dt.date(2021, 2, 26))], "b date, e date")
    row = df.select(temporal.age_as_of("b", dt.date(2021, 2, 26)).alias("trip"),
                    temporal.age_at_event("b", "e").alias("signup")).first()
    assert (row["trip"], row["signup"]) == (30, 29)


def test_thousands_label(spark):
    df = spark.createDataFrame([(1234567.8,), (0.125,), (-1234.5,), (0.0,)], "x double")
    got = [r["l"] for r in df.select(numeric.thousands_label("x").alias("l")).collect()]
    assert got == ["1,234,567.80", "0.12", "-1,234.50", "0.00"]


def test_unit_rate_null_on_zero(spark):
    df = spark.createDataFrame([(1.0, 8.0), (3.5, 0.0), (9.0, None), (-9.0, 10.0)], "a double, u double")
    got = [r["r"] for r in df.select(numeric.unit_rate("a", "u").alias("r")).collect()]
    assert got == [0.12, None, None, -0.9]


def test_format_measure_styles(spark):
    df = spark.createDataFrame([(1234.5,), (42.125,)], "x double")
    got = df.select(numeric.format_measure("x", "thousands").alias("t"), numeric.format_measure("x", "decimal").alias("d"),
                    numeric.format_measure("x", "percent").alias("p")).collect()
    assert [tuple(r) for r in got] == [("1,234.50", "1234.50", "1,234.50%"), ("42.12", "42.12", "42.12%")]


def test_composite_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("7", 2021, 2), ("7", None, 2)], "r string, y int, m int")
    got = [r["k"] for r in df.select(numeric.composite_key("r", "y", "m").alias("k")).collect()]
    assert got == ["7|2021|2", None]
