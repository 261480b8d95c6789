"""Report arithmetic: rounding, rates, hours, labels and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x: Column | str, places: int = 2) -> Column:
    """Scale by ``10**places``, round to the nearest even integer, unscale.

    This is the report rounding rule (0.125 -> 0.12, 2.5 -> 2 at 0 places),
    which differs from Spark's ``round`` (halves away from zero).
    """
    c = _col(x).cast("double")
    if places == 0:
        return F.rint(c)
    scale = float(10**places)
    return F.rint(c * scale) / scale


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, null when the divisor is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def unit_rate(amount: Column | str, units: Column | str, places: int = 2) -> Column:
    """Money per trip or per minute, rounded half to even; null for a zero divisor."""
    return round_half_even(safe_ratio(amount, units), places)


def minutes_to_hours(minutes: Column | str, places: int = 2) -> Column:
    """Minutes as hours, rounded half to even."""
    return round_half_even(_col(minutes) / 60.0, places)


def money_total(amount: Column | str) -> Column:
    """Exact decimal sum of an amount as a double; 0 when every amount is null."""
    return F.coalesce(F.sum(_col(amount)).cast("double"), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum skipping nulls, 0.0 when every value is null."""
    return F.coalesce(F.sum(_col(value)), F.lit(0.0)).cast("double")


def membership_label(flag: Column | str) -> Column:
    """``Member`` when the flag is true; ``Casual`` when false or null."""
    return F.when(_col(flag), F.lit("Member")).otherwise(F.lit("Casual"))


def thousands_label(x: Column | str, places: int = 2) -> Column:
    """Text with a comma every three integer digits and exactly ``places`` decimals.

    The value is rounded half to even first, so the text agrees with the
    rounded number shown beside it.
    """
    return F.format_number(round_half_even(x, places), places)


def percent_label(x: Column | str, places: int = 2) -> Column:
    """A percentage as text, for example ``42.50%``."""
    return F.concat(thousands_label(x, places), F.lit("%"))


def format_measure(x: Column | str, style: str = "thousands", places: int = 2) -> Column:
    """Display text for a measure: ``thousands`` (1,234.50), ``decimal`` (1234.50) or ``percent`` (42.50%)."""
    if style == "thousands":
        return thousands_label(x, places)
    if style == "percent":
        return percent_label(x, places)
    if style == "decimal":
        return F.format_string(f"%.{places}f", round_half_even(x, places))
    raise ValueError(f"unknown style {style!r}")


def composite_key(*parts: Column | str, sep: str = "|") -> Column:
    """Parts cast to text and joined by ``sep``; null when any part is null."""
    cols = [_col(p).cast("string") for p in parts]
    joined: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            joined.append(F.lit(sep))
        joined.append(c)
    return F.concat(*joined)
