"""Column-level operators: naming by position and typing by a rule map."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions.parsing import PARSERS


def name_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name every column by position; the number of names must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Type the columns named in ``types`` with the matching rule, in one ``select``.

    ``types`` maps a column to ``date``, ``timestamp``, ``money``, ``double`` or
    ``boolean``. Malformed text becomes null, or raises when ``strict``.
    Columns not named keep their values; column order is unchanged.
    """
    unknown = set(types) - set(df.columns)
    if unknown:
        raise ValueError(f"no such columns: {sorted(unknown)}")
    return df.select(
        *[
            PARSERS[types[c]](F.col(c), strict).alias(c) if c in types else F.col(c)
            for c in df.columns
        ]
    )
