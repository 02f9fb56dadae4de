"""Approximate counts and percentiles within their bounds; the forecast against numpy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from countywise.plans.analytics import approx_rate_percentiles, approx_reporting_counties
from countywise.plans.forecast import next_week_case_forecast
from countywise.plans.jurisdictions import all_county_daily_totals, all_county_trend_columns
from countywise.sources.tables import Tables


@pytest.fixture(scope="module")
def mid(spark, mid_dir):
    return Tables(spark, mid_dir)


def test_reporting_counties_within_five_percent(mid):
    totals = all_county_daily_totals(mid.daily_reports)
    exact = {r.report_date: (r.n, r.rows) for r in totals.groupBy("report_date").agg(
        {"*": "count", "rows": "sum"}).withColumnRenamed("count(1)", "n").withColumnRenamed("sum(rows)", "rows").collect()}
    got = approx_reporting_counties(totals).collect()
    assert len(got) == len(exact)
    for r in got:
        n, rows = exact[r.report_date]
        assert abs(r.approx_jurisdictions - n) <= 0.05 * n
        assert r.exact_rows == rows


def test_rate_percentiles_within_rank_bound(mid):
    trends = all_county_trend_columns(mid.daily_reports, mid.county_population, mid.county_crosswalk)
    values = {}
    for r in trends.where("population is not null and population > 0").select("report_date", "mean_confirmed_per_m").collect():
        values.setdefault(r.report_date, []).append(float(r.mean_confirmed_per_m))
    got = approx_rate_percentiles(trends).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[r.report_date])
        n = len(vals)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * n)
            lo = sum(1 for v in vals if v < est) + 1
            hi = sum(1 for v in vals if v <= est)
            slack = max(1, math.ceil(0.01 * n))
            assert lo - slack <= exact_rank <= hi + slack


def test_forecast_matches_median_by_hand(spark):
    # invented running totals: a steady rise with a spike, a gap and a downward revision,
    # and a two-day series
    start = dt.date(2020, 6, 1)
    totals_a = [100 + 12 * i + (40 if i == 25 else 0) - (30 if i == 27 else 0) for i in range(30)]
    rows = [("a", "s", start + dt.timedelta(days=i), t) for i, t in enumerate(totals_a) if i not in (20, 21)]
    rows += [("b", "s", start, 5), ("b", "s", start + dt.timedelta(days=1), 3)]
    df = spark.createDataFrame(rows, "admin2 string, province_state string, report_date date, confirmed bigint")
    got = {r.admin2: r for r in next_week_case_forecast(df).collect()}

    present = [(d, t) for d, t in enumerate(totals_a) if d not in (20, 21)]
    new = [(d, 0 if k == 0 else max(0, t - present[k - 1][1])) for k, (d, t) in enumerate(present)]
    last = present[-1][0]
    window = [c for d, c in new if last - d < 14]
    assert got["a"].points == len(window)
    assert got["a"].forecast_next_week == pytest.approx(7 * float(np.median(window)))
    assert got["a"].last_week_new == sum(c for d, c in new if last - d < 7)
    assert got["b"].forecast_next_week == 0.0 and got["b"].points == 2


def test_forecast_beats_repeating_last_week_on_held_out_weeks(mid):
    """Hold out each jurisdiction's last week: the forecast beats repeating the last week."""
    totals = all_county_daily_totals(mid.daily_reports)
    cut = totals.agg({"report_date": "max"}).first()[0] - dt.timedelta(days=7)
    history = totals.where(totals.report_date <= cut)
    fc = {(r.admin2, r.province_state): r for r in next_week_case_forecast(history).collect()}
    actual = {}
    rows = totals.where(totals.report_date > cut - dt.timedelta(days=1)).orderBy("report_date").collect()
    prev = {}
    for r in rows:
        key = (r.admin2, r.province_state)
        if key in prev and r.confirmed is not None and prev[key] is not None and r.report_date > cut:
            actual[key] = actual.get(key, 0) + max(0, r.confirmed - prev[key])
        prev[key] = r.confirmed
    err_trend = err_repeat = 0.0
    for key, a in actual.items():
        if key in fc:
            err_trend += abs(fc[key].forecast_next_week - a)
            err_repeat += abs(fc[key].last_week_new - a)
    assert actual and err_trend < err_repeat
