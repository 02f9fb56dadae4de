"""The history of daily totals and the trend series over all sources, against plain recomputations."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from countywise.functions.dates import date_from_parts
from countywise.plans.full_history import full_history_trends, run_full_history_trends
from countywise.plans.history import daily_totals_history, totals_at
from countywise.plans.jurisdictions import all_county_daily_totals
from countywise.plans.revisions import applicable_revisions, upsert_revisions, winning_revisions
from countywise.sources.report_lines import parse_report_lines
from countywise.sources.tables import Tables

DAY = ["admin2", "province_state", "report_date"]
MEASURES = ["confirmed", "deaths", "recovered"]


def _rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.select(*columns).collect()), key=str)


@pytest.mark.parametrize("when", ["2020-04-15 12:00:00", "2020-07-01 06:00:00", "2020-12-31 00:00:00", "2030-01-01 00:00:00"])
def test_past_state_equals_a_recomputation_from_what_was_known(spark, data_root, when):
    t = Tables(spark, f"{data_root}/odd")
    moment = F.lit(when).cast("timestamp_ntz")
    history = daily_totals_history(t.daily_reports, t.report_revisions)
    known = upsert_revisions(
        all_county_daily_totals(t.daily_reports.where(F.col("ingested_at") <= moment)),
        winning_revisions(applicable_revisions(t.report_revisions.where(F.col("revised_at") <= moment))),
    )
    assert _rows(totals_at(history, moment), DAY + MEASURES) == _rows(known, DAY + MEASURES) != []


def test_periods_join_up_and_always_change_something(spark, small_dir):
    t = Tables(spark, small_dir)
    periods = defaultdict(list)
    for r in daily_totals_history(t.daily_reports, t.report_revisions).collect():
        periods[(r.admin2, r.province_state, r.report_date)].append((r.valid_from, r.valid_to, (r.confirmed, r.deaths, r.recovered)))
    assert any(len(p) > 1 for p in periods.values())
    for own in periods.values():
        own.sort()
        assert own[-1][1] is None
        for (_, end, totals), (start, _, following) in zip(own, own[1:]):
            assert end == start and totals != following


def _fold(name):
    return unicodedata.normalize("NFC", name.strip(" ").lower())


def _add(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_full_history_totals_match_a_plain_python_reading(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    loads = defaultdict(set)
    dated = t.daily_reports.withColumn("report_date", date_from_parts("year", "month", "day"))
    for r in dated.where("country_region = 'US' and report_date is not null").collect():
        if r.admin2 is not None and r.province_state is not None:
            loads[(_fold(r.admin2), _fold(r.province_state), r.report_date, r.sub_area)].add(r)
    reports = defaultdict(list)
    for (*day, _), rows in loads.items():
        latest = max(r.ingested_at for r in rows)
        reports[tuple(day)] += [r for r in rows if r.ingested_at == latest]
    files = defaultdict(set)
    for r in parse_report_lines(t.report_lines, t.state_registry).where("country_region = 'US'").collect():
        if r.admin2 is not None and r.province_state is not None:
            line = tuple(v for k, v in r.asDict().items() if k != "line_no")
            files[(_fold(r.admin2), _fold(r.province_state), r.report_date)].add((line, r.confirmed, r.deaths, r.recovered))
    winners = {}
    for r in t.report_revisions.where("country_region = 'US'").collect():
        if r.admin2 is not None and r.province_state is not None:
            day = (_fold(r.admin2), _fold(r.province_state), r.report_date)
            if day not in winners or (r.revised_at, r.revision_id) > (winners[day].revised_at, winners[day].revision_id):
                winners[day] = r
    expected = {}
    for day in {*reports, *files, *winners}:
        if day in reports:
            source, totals = "reports", [_add(r[m] for r in reports[day]) for m in MEASURES]
        elif day in files:
            source, totals = "files", [_add(x[i] for x in files[day]) for i in (1, 2, 3)]
        else:
            source, totals = "revisions", [None] * 3
        if day in winners:
            totals = [old if winners[day][m] is None else winners[day][m] for m, old in zip(MEASURES, totals)]
        expected[day] = (source, day in winners, *totals)
    got = run_full_history_trends(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r[c] for c in DAY): tuple(r[c] for c in ("source", "revised", *MEASURES)) for r in got} == expected
    assert len(got) == len(expected) and {v[0] for v in expected.values()} >= {"reports", "files"}


def test_the_first_report_continues_the_file_series(spark, small_dir):
    t = Tables(spark, small_dir)
    schema = t.daily_reports.schema
    report = {"admin2": "Fairfax", "province_state": "Virginia", "country_region": "US", "year": "2020", "month": "3"}
    rows = [report | {"day": "3", "confirmed": 50, "deaths": 2}]
    reports = spark.createDataFrame([{c: r.get(c) for c in schema.names} for r in rows], schema)
    header = "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key"
    text = {1: header, 2: ",Fairfax,Virginia,US,,,,20,1,0,,", 3: ",Fairfax,Virginia,US,,,,20,1,0,,"}
    lines = spark.createDataFrame(
        [(f"d/03-0{day}-2020.csv", no, line) for day in (2, 3) for no, line in text.items()], "path string, line_no int, line string"
    )
    got = full_history_trends(
        reports, lines, t.state_registry, t.report_revisions.limit(0), t.county_population, t.county_crosswalk
    ).orderBy("report_date").collect()
    # the file's repeated line counts once, its second day gives way to the report
    assert [(r.source, r.confirmed, r.change_confirmed, r.change_deaths) for r in got] == [("files", 20, 0, 0), ("reports", 50, 30, 1)]
