"""Redelivered files replace their rows as a whole, and only theirs."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest

from countywise.settings import shared_root
from countywise.sources.bucket_store import BucketStore
from countywise.sources.redelivery import replace_redelivered_files, report_store
from countywise.sources.report_lines import parse_report_lines, quarantine_report_lines
from countywise.sources.tables import Tables
from tests.fixtures import reports_df

NOW = dt.datetime(2022, 3, 4, 5, 6, 7)


def _counts(rows):
    return Counter(tuple(v for k, v in r.asDict().items() if k != "ingested_at") for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_are_replaced_as_a_whole_also_after_a_stop(spark, data_root, monkeypatch, folder):
    t, work = Tables(spark, f"{data_root}/{folder}"), f"{shared_root(spark)}/tests/redelivery-{uuid.uuid4().hex}"
    store = report_store(spark, f"{work}/reports", buckets=6)
    store.replace(t.daily_reports, list(range(6)), NOW)
    loaded = t.daily_reports.collect()
    assert _counts(store.read().collect()) == _counts(loaded)

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(BucketStore, "_commit", stopped)
        with pytest.raises(KeyboardInterrupt):
            replace_redelivered_files(store, t.report_lines, t.state_registry, f"{work}/bad", NOW)
    assert _counts(store.read().collect()) == _counts(loaded)

    new = Counter()
    for r in {tuple((k, v) for k, v in r.asDict().items() if k != "line_no") for r in parse_report_lines(t.report_lines, t.state_registry).collect()}:
        row = dict(r)
        day = row.pop("report_date")
        row |= {"source_file": row.pop("path").rsplit("/", 1)[-1], "year": f"{day:%Y}", "month": f"{day:%m}", "day": f"{day:%d}"}
        new[tuple(row.get(c) for c in t.daily_reports.columns if c != "ingested_at")] += 1
    place = [c for c in t.daily_reports.columns if c != "ingested_at"].index("source_file")
    names = {row[place] for row in new}
    expected = new + Counter({row: n for row, n in _counts(loaded).items() if row[place] not in names})
    for _ in range(2):
        found = replace_redelivered_files(store, t.report_lines, t.state_registry, f"{work}/bad", NOW).collect()
        assert _counts(found) == expected
    assert names & {r.source_file for r in loaded}
    bad = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/bad").distinct()
    assert bad.count() == quarantine_report_lines(t.report_lines, t.state_registry).distinct().count() > 0


def test_a_redelivery_writes_only_the_rows_of_its_files(spark, small_dir):
    work = f"{shared_root(spark)}/tests/redelivery-{uuid.uuid4().hex}"
    store, reports = report_store(spark, f"{work}/reports"), reports_df(spark)
    store.replace(reports, [0], NOW)
    header = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
    # file contents made up for the test
    lines = [("again/04-01-2020.csv", i, line) for i, line in enumerate([header, "Barcor,Elsewhere,2020-04-01T10:00:00,7,1,0"], 1)]
    lines = spark.createDataFrame(lines, "path string, line_no int, line string")
    found = replace_redelivered_files(store, lines, Tables(spark, small_dir).state_registry, f"{work}/bad", NOW).collect()
    kept = [r for r in reports.collect() if r.source_file != "04-01-2020.csv"]
    assert len(found) == len(kept) + 1 and [r.confirmed for r in found if r.source_file == "04-01-2020.csv"] == [7]
    newest = f"{store.table_dir}/data/version=1-*"
    assert spark.read.parquet(newest).count() == 1
