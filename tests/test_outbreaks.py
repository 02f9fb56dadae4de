"""Outbreak clusters against links drawn between all pairs of hot days."""

from __future__ import annotations

import datetime as dt
import random

from countywise.plans import outbreaks
from tests.test_nearby import _km

DAY = dt.date(2020, 7, 1)
HOT = "admin2 string, province_state string, report_date date, change long, lat double, long_ double"


def _by_all_pairs(rows, radius, gap):
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if abs((a[2] - b[2]).days) <= gap and _km(a[4:], b[4:]) <= radius:
                group[top(i)] = top(j)
    found = {}
    for i, row in enumerate(rows):
        found.setdefault(top(i), []).append(row)
    result = set()
    for members in found.values():
        first, state, name = min((r[2], r[1], r[0]) for r in members)
        places = {r[:2] for r in members}
        result.add((name, state, first, max(r[2] for r in members), len(places), len(members), sum(r[3] for r in members)))
    return result


def test_clusters_equal_all_pairs(spark):
    rng = random.Random(3)
    for gap, radius in [(0, 50), (2, 50), (5, 120)]:
        rows = []
        for i in range(40):
            # some places share a spot, some lie on both sides of the date line
            lat, long_ = rng.choice([(10.0, 20.0), (rng.uniform(9, 12), rng.uniform(19, 22)), (0.0, rng.choice([179.9, -179.9]))])
            days = rng.sample(range(60 + 90 * gap), 8)
            rows += [(f"p{i % 37}", f"s{i % 3}{i}", DAY + dt.timedelta(d), rng.randrange(-5, 90), lat, long_) for d in days]
        got = outbreaks.clusters_of(spark.createDataFrame(rows, HOT).repartition(5), radius, gap).collect()
        assert len(got) > 2
        assert {tuple(r) for r in got} == _by_all_pairs(rows, radius, gap)
        assert len(got) == len({tuple(r) for r in got})


def test_no_hot_days_no_clusters(spark):
    assert outbreaks.clusters_of(spark.createDataFrame([], HOT)).count() == 0


def test_a_day_is_hot_by_its_last_fourteen_days(spark):
    days = [(0, 100), (1, 1600), (13, None), (14, 1700), (15, 1700), (16, 1500)]
    totals = spark.createDataFrame(
        [("a", "s", DAY + dt.timedelta(d), n) for d, n in days], "admin2 string, province_state string, report_date date, confirmed long"
    )
    places = spark.createDataFrame(
        [("a", "s", 100_000, 1.0, 2.0)], "admin2 string, province_state string, population long, lat double, long_ double"
    )
    # the rise of 1500 on the second day counts until the fifteenth; a missing total makes no rise
    got = {((r.report_date - DAY).days, r.change) for r in outbreaks.hot_days(totals, places, 1500.0).collect()}
    assert got == {(1, 1500), (13, 0), (14, 0)}


def test_clusters_of_the_tables(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        t = outbreaks.Tables(spark, folder)
        lines = outbreaks.latest_report_lines(outbreaks.us_jurisdiction_rows(t.daily_reports))
        totals = lines.groupBy(*outbreaks.DAY_KEYS).agg({"confirmed": "sum"}).withColumnRenamed("sum(confirmed)", "confirmed")
        places = outbreaks.located_populations(t.daily_reports, t.county_population, t.county_crosswalk)
        rows = [tuple(r) for r in outbreaks.hot_days(totals, places, 1500.0).collect()]
        got = [tuple(r) for r in outbreaks.run_outbreak_clusters(spark, folder).collect()]
        assert set(got) == _by_all_pairs(rows, 50, 2) and len(got) == len(set(got))
