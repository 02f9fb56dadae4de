"""Ordering, top rows and stacking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_name(df: DataFrame, col: str) -> DataFrame:
    """Ascending binary string order (capitals before lower case)."""
    return df.orderBy(F.col(col).asc())


def sort_daily(df: DataFrame, date: str, measure: str, keys: list[str]) -> DataFrame:
    """Date ascending, then ``measure`` descending (NULL last), ties broken by ``keys``."""
    return df.orderBy(F.col(date).asc(), F.col(measure).desc_nulls_last(), *[F.col(k).asc() for k in keys])


def first_rows(df: DataFrame, order: list[Column], n: int = 20, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    Planned as a top-k (``TakeOrderedAndProject``-style limit) so only ``n`` rows per
    task reach the final single-partition step.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    # the window runs over at most n rows, already reduced by the limit
    return top.withColumn(position, F.row_number().over(w)).select(position, *df.columns)


def union_series(frames: list[DataFrame]) -> DataFrame:
    """Stack same-schema frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)
