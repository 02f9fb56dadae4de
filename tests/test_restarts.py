"""Jobs that keep state survive a stop: folders a stopped run leaves behind are ignored."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from countywise.plans.jurisdictions import all_county_trend_columns, all_county_trends
from countywise.plans.refresh import refresh_trends, store_past_versions, trend_store, version_changes
from countywise.settings import shared_root
from countywise.sources.bucket_store import BucketStore
from countywise.sources.loads import resume_report_load
from countywise.sources.report_lines import parse_report_lines
from countywise.sources.sinks import committed_subfolders
from countywise.sources.tables import Tables
from tests.fixtures import crosswalk_df, population_df, reports_df


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_refreshes_in_steps_equal_one_pass_also_after_a_stop(spark, small_dir, monkeypatch):
    t = Tables(spark, small_dir)
    inputs = t.daily_reports, t.county_population, t.county_crosswalk
    store = trend_store(spark, f"{shared_root(spark)}/tests/refresh-{uuid.uuid4().hex}", buckets=5)
    refresh_trends(store, *inputs, "2020-07-01 00:00:00")
    first = _rows(store.read())

    def stopped(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(BucketStore, "_commit", stopped)  # its rows are written, its version is not
    with pytest.raises(KeyboardInterrupt):
        refresh_trends(store, *inputs, "2020-10-01 00:00:00")
    monkeypatch.undo()
    assert store.versions() == [0] and _rows(store.read()) == first
    refresh_trends(store, *inputs, "2020-10-01 00:00:00")
    out = refresh_trends(store, *inputs)
    assert _rows(out) == _rows(all_county_trends(all_county_trend_columns(*inputs)))
    # earlier versions stay readable and can be brought back; nothing new makes no version
    refresh_trends(store, *inputs)
    assert store.versions() == [0, 1, 2] and _rows(store.read(0)) == first
    store.restore(0)
    assert _rows(store.read()) == first
    assert _rows(refresh_trends(store, *inputs)) == _rows(out)


def test_past_versions_made_at_once_equal_refreshes_at_those_times(spark, small_dir):
    t = Tables(spark, small_dir)
    inputs = t.daily_reports, t.county_population, t.county_crosswalk
    times = [dt.datetime(2019, 1, 1), *[dt.datetime(2020, m, 3, 4, 5) for m in (4, 7, 12)], dt.datetime(2030, 1, 1)]
    root = f"{shared_root(spark)}/tests/refresh-{uuid.uuid4().hex}"
    once, steps = trend_store(spark, f"{root}/once", buckets=4), trend_store(spark, f"{root}/steps", buckets=4)
    store_past_versions(once, *inputs, times)
    for time in times:
        refresh_trends(steps, *inputs, str(time))
    assert once.versions() == [1, 2, 3, 4] and steps.versions() == [0, 1, 2, 3]
    for version in steps.versions():
        assert _rows(once.read(version + 1)) == _rows(steps.read(version))
    changes = ["rows", "added", "changed", "jurisdictions", "loaded_through"]
    assert _rows(version_changes(once), changes) == _rows(version_changes(steps), changes)


def test_past_versions_write_only_the_days_they_affect(spark):
    days = [("Fairfax", "Virginia", "US", "2020", "04", f"{d:02d}", 10 * d, 0, 0) for d in range(1, 13)]
    loads = [*days[:1], *days[2:], days[1]]  # one day after another; the second comes last
    store = trend_store(spark, f"{shared_root(spark)}/tests/refresh-{uuid.uuid4().hex}", buckets=1)
    times = [dt.datetime(2020, 5, 1, 0, 0, second) for second in (3, 7, 10, 11)]
    store_past_versions(store, reports_df(spark, loads), population_df(spark), crosswalk_df(spark), times)
    written = spark.read.parquet(f"{store.table_dir}/data/*").groupBy("version").count()
    assert _rows(written) == [(0, 4), (1, 4), (2, 3), (3, 9)]
    assert [store.read(version).count() for version in store.versions()] == [4, 8, 11, 12]


def test_a_refresh_writes_only_the_buckets_it_touches(spark, small_dir):
    t = Tables(spark, small_dir)
    store = trend_store(spark, f"{shared_root(spark)}/tests/refresh-{uuid.uuid4().hex}")
    refresh_trends(store, t.daily_reports, t.county_population, t.county_crosswalk)
    late = t.daily_reports.where("admin2 = 'Loudoun' and confirmed > 0").limit(1)
    late = late.withColumns({"ingested_at": F.lit("2022-01-01").cast("timestamp_ntz"), "sub_area": F.lit("late")})
    before = store.read().persist()
    before.count()
    refresh_trends(store, late, t.county_population, t.county_crosswalk)
    folders = store.lists().groupBy("bucket").agg(F.count_distinct("folder").alias("n")).where("n > 1")
    assert folders.count() == 1
    changed = store.read().exceptAll(before).select("admin2").distinct().collect()
    assert [r.admin2 for r in changed] == ["loudoun"]
    found = [tuple(r)[2:] for r in version_changes(store).orderBy("version").collect()]
    days = before.count()
    assert found[0][:3] == (days, days, 0) and found[1] == (days, 0, store.read().exceptAll(before).count(), 1)


def test_resumed_load_after_a_stopped_commit(spark, small_dir):
    t = Tables(spark, small_dir)
    target = f"{shared_root(spark)}/tests/resume-{uuid.uuid4().hex}"
    some = t.report_lines.where(F.crc32(F.col("path").cast("binary")) % 3 == 0)
    assert 0 < resume_report_load(spark, some, t.state_registry, target).count()
    # a commit folder a stop left without its marker: its rows must not be counted
    parsed = parse_report_lines(t.report_lines, t.state_registry)
    partial = f"{target}/commit={uuid.uuid4().hex}"
    parsed.limit(50).write.parquet(partial)
    os.remove(os.path.join(partial.replace("file:", ""), "_SUCCESS"))
    final = resume_report_load(spark, t.report_lines, t.state_registry, target)
    assert _rows(final) == _rows(parsed)
    again = resume_report_load(spark, t.report_lines, t.state_registry, target)
    assert again.count() == parsed.count()


def test_files_without_a_loadable_row_are_read_once(spark, small_dir):
    header = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
    # file contents made up for the test
    files = {
        "drop-001/02-01-2020.csv": [header, "Barcor,Elsewhere,2020-02-01T10:00:00,n/a,0,0"],
        "drop-001/02-02-2020.csv": [header],
        "drop-001/02-03-2020.csv": [header, "Barcor,Elsewhere,2020-02-03T10:00:00,7,1,0"],
    }
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines, 1)]
    registry = Tables(spark, small_dir).state_registry
    target = f"{shared_root(spark)}/tests/resume-{uuid.uuid4().hex}"

    def load(paths):
        lines = spark.createDataFrame([r for r in rows if r[0] in paths], "path string, line_no int, line string")
        return [(r.path, r.confirmed) for r in resume_report_load(spark, lines, registry, target).collect()]

    assert load(list(files)[:1]) == []
    for _ in range(3):
        assert load(files) == [("drop-001/02-03-2020.csv", 7)]
        assert len(committed_subfolders(spark, target)) == 2
