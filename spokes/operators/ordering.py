"""Orderings, top-k and repeatable previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def _desc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def sort_ascending(df: DataFrame, *keys: str) -> DataFrame:
    """Order by keys ascending, nulls last."""
    return df.orderBy(*[_asc(k) for k in keys])


def sort_by_measure(df: DataFrame, measure: str, *tiebreak: str) -> DataFrame:
    """Largest measure first, ties broken by the tiebreak keys ascending."""
    return df.orderBy(_desc(measure), *[_asc(k) for k in tiebreak])


def top_k(df: DataFrame, measure: str, k: int, *tiebreak: str) -> DataFrame:
    """The k rows with the largest measure; planned as a take-ordered projection."""
    return sort_by_measure(df, measure, *tiebreak).limit(k)


def ranked_top_k(df: DataFrame, measure: str, k: int, *tiebreak: str, rank: str = "rank") -> DataFrame:
    """``top_k`` with a 1-based rank column first; the window runs over the k rows only."""
    top = top_k(df, measure, k, *tiebreak)
    order = Window.orderBy(_desc(measure), *[_asc(t) for t in tiebreak])
    return top.select(F.row_number().over(order).cast("int").alias(rank), *df.columns)


def first_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """A bounded preview in a total order (ascending, nulls last), so it is repeatable."""
    return df.orderBy(*[_asc(c) for c in order]).limit(n)
