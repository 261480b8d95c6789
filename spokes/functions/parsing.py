"""Typing rules that turn raw export text into typed values.

Every rule is a native Spark expression: a strict shape check with ``rlike``
followed by ``try_cast``. Text that does not have the expected shape, or that
has the shape but names an impossible value (``1990-02-30``), becomes null.
Nothing here depends on the session's ANSI setting or time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Shapes accepted by the typing rules. \z ends the whole text; $ would allow a line break after it.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
MONEY_SHAPE = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
NUMBER_SHAPE = r"^-?[0-9]+(\.[0-9]+)?\z"

MONEY = DecimalType(12, 2)
NTZ_EPOCH = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(text: Column, typed: Column, strict: bool) -> Column:
    """Raise instead of returning null for filled text that fails its rule."""
    if not strict:
        return typed
    return F.when(
        text.isNotNull() & typed.isNull(),
        F.raise_error(F.concat(F.lit("malformed value: "), text)),
    ).otherwise(typed)


def parse_date(text: Column | str, strict: bool = False) -> Column:
    """``YYYY-MM-DD`` naming a real calendar day, else null."""
    t = _col(text)
    typed = F.when(t.rlike(DATE_SHAPE), t.try_cast("date"))
    return _strict(t, typed, strict)


def parse_utc_timestamp(text: Column | str, strict: bool = False) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` (or with ``T``, optional fraction) read as UTC.

    The text is read as a zone-less wall-clock time, and its distance from
    the zone-less epoch becomes the instant's epoch microseconds. That is
    plain arithmetic: it needs no time-zone rules per row and does not depend
    on the session time zone.
    """
    t = _col(text)
    wall_clock = F.when(t.rlike(DATETIME_SHAPE), t.try_cast("timestamp_ntz"))
    epoch = F.lit(NTZ_EPOCH).cast("timestamp_ntz")
    typed = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, wall_clock))
    return _strict(t, typed, strict)


def parse_money(text: Column | str, strict: bool = False) -> Column:
    """Plain decimal with an optional minus and at most two decimals, exact."""
    t = _col(text)
    typed = F.when(t.rlike(MONEY_SHAPE), t.try_cast(MONEY))
    return _strict(t, typed, strict)


def parse_number(text: Column | str, strict: bool = False) -> Column:
    """Plain decimal number (optional minus, digits, optional fraction) as double."""
    t = _col(text)
    typed = F.when(t.rlike(NUMBER_SHAPE), t.try_cast("double"))
    return _strict(t, typed, strict)


def parse_flag(text: Column | str, strict: bool = False) -> Column:
    """``true`` / ``false`` in any letter case, else null."""
    t = _col(text)
    low = F.lower(t)
    typed = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return _strict(t, typed, strict)


PARSERS = {
    "date": parse_date,
    "timestamp": parse_utc_timestamp,
    "money": parse_money,
    "double": parse_number,
    "boolean": parse_flag,
}
