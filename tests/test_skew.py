"""One jurisdiction-day holding a third of all rows: results stay exact, work is combined
before the shuffle."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from countywise.plans.jurisdictions import all_county_daily_totals, country_daily_totals
from countywise.plans.quality import hot_jurisdiction_skew_totals, latest_report_lines, report_latency_by_state
from countywise.sources.tables import REPORT_COLUMNS
from tests.fixtures import REPORT_SCHEMA


@pytest.fixture(scope="module")
def skewed(spark):
    # invented rows: 40 quiet jurisdictions over 30 days, and one hot jurisdiction-day
    # with 1,200 sub-area lines, each delivered twice, plus a restatement of 100 of them
    rows = []
    base = dt.datetime(2020, 6, 1, 8, 0)
    for j in range(40):
        for d in range(1, 31):
            rows.append((None, f"Quiet {j}", "Lake Orrin", "US", None, None, None, 10 * d + j, d, 0, None,
                         "k", None, None, None, f"06-{d:02d}-2020.csv", base + dt.timedelta(days=d),
                         "2020", "06", f"{d:02d}"))
    for s in range(1200):
        line = (None, "Fairfax", "Virginia", "US", None, None, None, 3, 1, 0, None, "k", None, None,
                f"FX-{s:05d}", "06-15-2020.csv", base + dt.timedelta(days=15), "2020", "6", "15")
        rows += [line, line]
        if s < 100:
            rows.append(line[:7] + (4,) + line[8:16] + (base + dt.timedelta(days=16),) + line[17:])
    return spark.createDataFrame(rows, REPORT_SCHEMA).select(*REPORT_COLUMNS).repartition(6), rows


def _expected_totals(rows):
    distinct = set(rows)
    acc = defaultdict(lambda: [0, 0])
    for r in distinct:
        key = (r[1].strip().lower(), r[2].strip().lower(), dt.date(int(r[17]), int(r[18]), int(r[19])))
        acc[key][0] += r[7]
        acc[key][1] += 1
    return acc


def test_totals_exact_under_a_hot_day(spark, skewed):
    df, rows = skewed
    got = {(r.admin2, r.province_state, r.report_date): (r.confirmed, r.rows) for r in all_county_daily_totals(df).collect()}
    exp = {k: tuple(v) for k, v in _expected_totals(rows).items()}
    assert got == exp
    hot = got[("fairfax", "virginia", dt.date(2020, 6, 15))]
    assert hot == (1200 * 3 + 100 * 4, 1300)


def test_sub_area_spread_of_the_hot_day(spark, skewed):
    df, _ = skewed
    hot = [r for r in hot_jurisdiction_skew_totals(df).collect() if r.admin2 == "fairfax"]
    assert len(hot) == 1
    r = hot[0]
    assert (r.rows, r.sub_areas, r.max_sub_area_rows, r.confirmed) == (1300, 1200, 2, 4000)


def test_latest_lines_resolve_the_hot_day(spark, skewed):
    df, _ = skewed
    hot = [r for r in latest_report_lines(df).collect() if r.admin2 == "fairfax"]
    assert len(hot) == 1200
    restated = [r for r in hot if r.confirmed == 4]
    assert len(restated) == 100 and all(r.superseded == 1 for r in restated)
    assert all(r.superseded == 0 for r in hot if r.confirmed == 3)


def test_copies_are_combined_before_the_shuffle(spark, skewed):
    df, _ = skewed
    plan = all_county_daily_totals(df)._jdf.queryExecution().executedPlan().toString()
    # every shuffle on the way to the totals is fed by a partial (map-side) aggregate
    assert plan.count("Exchange hashpartitioning") >= 2
    assert plan.count("HashAggregate") >= 4


def test_rows_apart_in_one_column_or_in_their_nulls_all_count(spark):
    # invented rows: the second is a copy; the others differ in columns that no total needs
    base = dict.fromkeys(REPORT_COLUMNS) | {"admin2": "Barcor", "province_state": "Lake Orrin", "country_region": "US",
                                            "confirmed": 5, "combined_key": "k", "year": "2020", "month": "6", "day": "1"}
    rows = [base, base, base | {"fips": "1"}, base | {"sub_area": "1"}, base | {"lat": 1.0}, base | {"long_": 1.0}]
    df = spark.createDataFrame([tuple(r[c] for c in REPORT_COLUMNS) for r in rows], REPORT_SCHEMA)
    for totals in (all_county_daily_totals(df), country_daily_totals(df)):
        assert [(r.confirmed, r.rows) for r in totals.collect()] == [(25, 5)]


@pytest.mark.parametrize("job", [all_county_daily_totals, latest_report_lines, report_latency_by_state, country_daily_totals])
def test_columns_no_result_needs_are_not_shuffled(skewed, job):
    plan = job(skewed[0])._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("combined_key" in line for line in shuffles)
