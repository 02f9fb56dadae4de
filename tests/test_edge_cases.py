"""Edge cases: crosswalk errors, odd names, populations, date parts, partitioning."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from countywise.functions.dates import date_from_parts, format_day
from countywise.functions.rates import per_capita
from countywise.plans import quality
from countywise.settings import shared_root
from countywise.sources.loads import load_daily_reports_partitioned
from tests.fixtures import GOLDEN_REPORTS, reports_df


def test_rates_guard_zero_null_and_overflow(spark):
    df = spark.createDataFrame(
        [(101, 2_000_000), (5, 0), (5, None), (10**9, 10), (-5, 2_000_000), (None, 100)],
        "v bigint, p bigint",
    )
    got = [r.rate for r in df.select(per_capita("v", "p").alias("rate")).collect()]
    assert got == [Decimal(51), None, None, None, Decimal(-3), None]


def test_date_parts(spark):
    df = spark.createDataFrame(
        [("2020", "4", "1"), ("2020", "04", "01"), ("2020", "x", "01"), ("2020", "04", "31"), (None, "04", "01")],
        "y string, m string, d string",
    )
    got = [(r.d1, r.t) for r in df.select(
        date_from_parts("y", "m", "d").alias("d1"), format_day(date_from_parts("y", "m", "d")).alias("t")
    ).collect()]
    import datetime as dt

    assert got[0] == got[1] == (dt.date(2020, 4, 1), "2020-04-01 00:00:00")
    assert got[2:] == [(None, None)] * 3


def test_spellings_differing_in_white_space_or_country_case_are_one_name(spark):
    # made-up spellings of one jurisdiction, and one elsewhere
    names = [("Lee", "Ohio", "US"), ("Lee", "Ohio", "US"), ("lee\t", "\u00a0Ohio", "us "), ("LEE", "Ohio", "Canada")]
    reports = spark.createDataFrame([(*n, f"{i}.0") for i, n in enumerate(names)], "admin2 string, province_state string, country_region string, fips string")
    got = {(r.admin2, r.country_region): (r.canonical_admin2, r.fips_values) for r in quality.normalize_report_names(reports).collect()}
    assert got == {("Lee", "US"): ("Lee", ["0", "1", "2"]), ("lee\t", "us "): ("Lee", ["0", "1", "2"]), ("LEE", "Canada"): ("LEE", ["3"])}


def test_a_stray_date_adds_one_day_of_coverage(spark):
    days = [("lee", "ohio", dt.date(2020, 5, 1)), ("lee", "ohio", dt.date(9999, 1, 1))]
    totals = spark.createDataFrame(days, "admin2 string, province_state string, report_date date")
    crosswalk = spark.createDataFrame([("Lee", "Ohio"), ("Ross", "Ohio")], "admin2 string, stname string")
    got = quality.coverage_by_state(totals, crosswalk).collect()
    assert {(r.report_date, r.expected, r.reporting, r.coverage) for r in got} == {(d[2], 2, 1, 0.5) for d in days}
    assert len(got) == 2


def test_a_partitioned_load_brings_the_rows_of_a_day_together(spark):
    work = f"{shared_root(spark)}/tests/load-{uuid.uuid4().hex}"
    reports = reports_df(spark).repartition(6)
    loaded = load_daily_reports_partitioned(reports, f"{work}/reports", f"{work}/bad")
    days = reports.select("year", "month", "day").distinct().count()
    assert loaded.count() == len(GOLDEN_REPORTS)
    assert len(loaded.inputFiles()) == days < len(GOLDEN_REPORTS)
