"""Projections that add or replace computed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def derive_columns(df: DataFrame, exprs: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """Add or replace columns in one projection; optionally keep only ``keep`` plus them."""
    out = df.withColumns(exprs)
    return out.select(*keep, *exprs.keys()) if keep is not None else out
