"""All published snapshots folded into one table, from which each can be restored.

Every snapshot is a full copy, and most of its rows stand in the next one too. The history
keeps a row once for each unbroken series of snapshots that hold it, with the names at both
ends. Names sort by their run time, so the history alone tells which rows a snapshot had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countywise.functions.dates import stamp_from_name

BOUNDS = ["first_snapshot", "last_snapshot", "copies"]


def _place(name: str) -> Column:
    """Where a snapshot stands among all: by its run time, then by its whole name."""
    return F.struct(stamp_from_name(name).alias("at"), F.col(name).alias("name"))


def compact_snapshots(tables: DataFrame, present: DataFrame) -> DataFrame:
    """One row per trend row and longest series of snapshots that hold it equally often.

    ``tables`` has the rows of all snapshots with their ``dbtable``, ``present`` the names of all tables,
    empty ones included. Returns ``first_snapshot``, ``last_snapshot``, ``copies`` (how often each
    of them holds the row) and the row. Tables whose name ends in no valid time are left out.
    """
    columns = [c for c in tables.columns if c != "dbtable"]
    timed = present.select("dbtable").distinct().where(stamp_from_name("dbtable").isNotNull())
    # one row per snapshot
    order = timed.select("dbtable", F.row_number().over(Window.orderBy(_place("dbtable"))).alias("_nth"))
    held = tables.groupBy("dbtable", *columns).agg(F.count(F.lit(1)).alias("copies")).join(order, "dbtable")
    same = Window.partitionBy(*columns, "copies").orderBy("_nth")
    series = held.withColumn("_series", F.col("_nth") - F.row_number().over(same))
    return series.groupBy(*columns, "copies", "_series").agg(
        F.min_by("dbtable", "_nth").alias("first_snapshot"), F.max_by("dbtable", "_nth").alias("last_snapshot")
    ).select(*BOUNDS, *columns)


def restore_snapshot(history: DataFrame, name: str) -> DataFrame:
    """The rows that the snapshot of this name held, each as often as it did."""
    wanted = history.withColumn("_wanted", F.lit(name)).where(
        _place("_wanted").between(_place("first_snapshot"), _place("last_snapshot"))
    )
    rows = wanted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.select(*[c for c in history.columns if c not in BOUNDS])


def unfaithful_snapshots(history: DataFrame, tables: DataFrame) -> DataFrame:
    """Names (``dbtable``) of the snapshots whose restored rows differ from their table.

    All are compared in one pass; run it before dropping the tables.
    """
    columns = [c for c in tables.columns if c != "dbtable"]
    timed = tables.where(stamp_from_name("dbtable").isNotNull())
    # the names travel as one array, an entry per snapshot
    names = timed.select(_place("dbtable").alias("_p")).agg(F.collect_set("_p")).scalar()
    covers = F.filter("_names", lambda n: (n >= F.col("_first")) & (n <= F.col("_last")))
    placed = history.withColumns({"_names": names, "_first": _place("first_snapshot"), "_last": _place("last_snapshot")})
    restored = placed.select(F.explode(covers).alias("_p"), *columns, "copies").select(
        F.col("_p.name").alias("dbtable"), *columns, F.col("copies").alias("_n")
    )
    both = restored.unionByName(timed.select("dbtable", *columns, F.lit(-1).cast("long").alias("_n")))
    differing = both.groupBy("dbtable", *columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return differing.select("dbtable").distinct()
