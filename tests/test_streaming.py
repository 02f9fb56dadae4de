"""Streaming jobs end where the batch jobs are, including after a restart.

Each test lays the table out as a feed of Parquet chunks in load order, runs the stream
over the first chunks, drops in the rest, restarts from the checkpoint, and compares the
final table with the batch job over the whole table.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from countywise.plans.jurisdictions import all_county_daily_totals
from countywise.plans.revisions import applicable_revisions, merge_revisions, read_corrected_totals, upsert_revisions, winning_revisions
from countywise.settings import shared_root
from countywise.sources.tables import Tables
from countywise.streaming import revisions as rv

CHUNKS = 6


def _feed(df, order_col, feed_dir, start, stop):
    t = F.unix_micros(F.col(order_col).cast("timestamp"))
    ranked = df.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy(t)) - 1)
    for k in range(start, stop):
        ranked.where(F.col("_chunk") == k).drop("_chunk").coalesce(1).write.parquet(f"{feed_dir}/chunk={k:03d}")


def _work(spark, name):
    return f"{shared_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def test_stream_revision_upsert_equals_batch(spark, tables):
    revisions = tables.report_revisions
    base = all_county_daily_totals(tables.daily_reports)
    work = _work(spark, "revisions")
    feed = f"{work}/feed"
    # arrival order inside each chunk is arbitrary, and later chunks hold later revisions
    _feed(revisions, "revised_at", feed, 0, 3)
    rv.stream_revision_upsert(spark, feed, work, revisions.schema, base, compact_every=3)
    _feed(revisions, "revised_at", feed, 3, CHUNKS)
    got = rv.stream_revision_upsert(spark, feed, work, revisions.schema, base, compact_every=3)
    cols = ["admin2", "province_state", "report_date", "confirmed", "deaths", "recovered", "revised", "revision_id"]
    expected = _rows(upsert_revisions(base, winning_revisions(applicable_revisions(revisions))), cols)
    assert _rows(got, cols) == expected
    # merging the same revisions once more finds nothing to change
    merge_revisions(f"{work}/corrected", revisions, batch_id=1000)
    assert spark.read.parquet(f"{work}/corrected/batch_id=1000").count() == 0
    assert _rows(read_corrected_totals(spark, f"{work}/corrected"), cols) == expected
