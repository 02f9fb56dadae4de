"""Grouped and ungrouped sums.

Spark plans every aggregation here as a partial (map-side) and a final hash aggregate,
so a hot key is pre-combined in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, keys: list[str], value: str, alias: str | None = None) -> DataFrame:
    """Total of ``value`` per key; NULLs skipped, an all-NULL group gives NULL."""
    return df.groupBy(*keys).agg(F.sum(value).alias(alias or value))


def grand_total(df: DataFrame, cols: list[str] | None = None, count_alias: str | None = None) -> DataFrame:
    """One-row DataFrame of ungrouped sums, by default of every integral column."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() in ("long", "integer", "short")]
    aggs = [F.sum(c).alias(c) for c in cols]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.agg(*aggs)


def row_marks(columns: list[str]) -> dict[str, Column]:
    """Two 64-bit hashes of a row's values, by which copies of it are known."""
    values = [F.col(c) for c in columns]
    # the positions of NULLs are hashed too: a hash skips NULLs, which would make shifted values equal
    nulls = F.concat(*[c.isNull().cast("int").cast("string") for c in values])
    return {"_first_hash": F.xxhash64(nulls, *values), "_second_hash": F.xxhash64(*reversed(values), nulls)}


def distinct_rows(df: DataFrame, keep: list[str | Column], hashes: int = 2) -> DataFrame:
    """The columns ``keep`` of all rows, those identical in every column of ``df`` (NULL equal to NULL) once.

    Only ``keep`` and a 128-bit fingerprint of the whole row are compared and shuffled. The partial
    aggregate collapses copies inside each map task, and grouping on the fingerprint spreads a
    hot jurisdiction. One of its two ``hashes`` is enough where ``keep`` leaves few rows alike.
    """
    marks = dict(list(row_marks(df.columns).items())[:hashes])
    return df.select(*keep, *[mark.alias(name) for name, mark in marks.items()]).dropDuplicates().drop(*marks)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often, NULL equal to NULL.

    Columns are compared by position. One aggregate over both tables; a number comes back.
    """
    columns = [f"_{i}" for i in range(len(left.columns))]
    both = left.toDF(*columns).withColumn("_n", F.lit(1)).union(right.toDF(*columns).withColumn("_n", F.lit(-1)))
    return both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").isEmpty()


def daily_totals(
    df: DataFrame,
    keys: list[str],
    measures: list[str],
    rows_alias: str | None = "rows",
) -> DataFrame:
    """Sum several measures per key (which includes the date); count the rows added."""
    aggs = [F.sum(m).alias(m) for m in measures]
    if rows_alias:
        aggs.append(F.count(F.lit(1)).alias(rows_alias))
    return df.groupBy(*keys).agg(*aggs)
