"""Every snapshot comes back from the history as it was."""

from __future__ import annotations

from pyspark.sql import functions as F

from countywise.plans.snapshot_history import compact_snapshots, restore_snapshot, unfaithful_snapshots

SNAPSHOTS = {
    "t_20200401_0600": [("a", 1), ("b", 2)],
    "t_20200402_0600": [("a", 1), ("a", 1), ("b", None)],
    "T_20200403_0600": [("a", 1), ("b", None)],
    "t_20200403_0600": [("b", None), ("b", 2)],
    "t_20200404_0600": [],
    "t_20200405_0600": [("b", None)],
}


def test_series_copies_and_restoring(spark):
    rows = [(name, *row) for name, own in SNAPSHOTS.items() for row in own] + [("untimed", "z", 9)]
    tables = spark.createDataFrame(rows, "dbtable string, place string, n int")
    present = spark.createDataFrame([(n,) for n in [*SNAPSHOTS, "untimed"]], "dbtable string")
    history = compact_snapshots(tables, present).persist()
    first, second, upper, lower, _, last = SNAPSHOTS
    assert sorted(map(tuple, history.collect()), key=str) == sorted(
        [
            (first, first, 1, "a", 1), (second, second, 2, "a", 1), (upper, upper, 1, "a", 1),
            (first, first, 1, "b", 2), (lower, lower, 1, "b", 2),
            (second, lower, 1, "b", None), (last, last, 1, "b", None),
        ],
        key=str,
    )
    for name, own in SNAPSHOTS.items():
        assert sorted(map(tuple, restore_snapshot(history, name).collect()), key=str) == sorted(own, key=str)
    assert unfaithful_snapshots(history, tables).isEmpty()
    damaged = history.where((F.col("n") != 2) | (F.col("first_snapshot") != first) | F.col("n").isNull())
    assert [r.dbtable for r in unfaithful_snapshots(damaged, tables).collect()] == [first]
