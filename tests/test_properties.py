"""Properties of the trend computation on random series, against a plain-Python version."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from countywise.operators.windows import add_trends
from countywise.plans.population import merge_member_populations

KEYS = ["admin2", "province_state"]
START = dt.date(2020, 4, 1)


def _round_half_away(x: Decimal, places: int) -> Decimal:
    q = Decimal(1).scaleb(-places)
    return x.quantize(q, rounding=ROUND_HALF_UP)


def brute_trends(rows, population, preceding=7):
    """rows: list of (day_offset, total or None) sorted by day, one per day."""
    out = []
    rates = []
    for _, total in rows:
        if total is None or not population:
            rates.append(None)
        else:
            r = _round_half_away(Decimal(total) * 1_000_000 / Decimal(population), 0)
            rates.append(r if abs(r) < 10**10 else None)
    changes, rate_changes = [], []
    for i, (_, total) in enumerate(rows):
        prev = rows[i - 1][1] if i else None
        changes.append(total - prev if total is not None and prev is not None else 0)
        pr = rates[i - 1] if i else None
        rate_changes.append(rates[i] - pr if rates[i] is not None and pr is not None else Decimal(0))
    for i in range(len(rows)):
        window = rate_changes[max(0, i - preceding): i + 1]
        mean = _round_half_away(sum(window, Decimal(0)) / len(window), 4)
        out.append((rows[i][0], rates[i], changes[i], rate_changes[i], mean))
    return out


series = st.lists(
    st.tuples(st.integers(0, 40), st.one_of(st.none(), st.integers(-50, 5_000_000))),
    min_size=1,
    max_size=25,
    unique_by=lambda t: t[0],
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=series, b=series, pop_a=st.one_of(st.none(), st.integers(0, 3_000_000)), pop_b=st.integers(1, 50))
def test_trends_match_brute_force_and_entities_are_independent(spark, a, b, pop_a, pop_b):
    data = []
    for name, pts, pop in (("a", a, pop_a), ("b", b, pop_b)):
        for off, total in pts:
            data.append((name, "S", START + dt.timedelta(days=off), total, pop))
    df = spark.createDataFrame(data, "admin2 string, province_state string, report_date date, confirmed bigint, population bigint")
    got = add_trends(df, KEYS, "report_date", ["confirmed"], "population")
    rows = {(r.admin2, r.report_date): r for r in got.collect()}
    for name, pts, pop in (("a", a, pop_a), ("b", b, pop_b)):
        ordered = sorted(pts)
        for off, rate, change, rate_change, mean in brute_trends(ordered, pop):
            r = rows[(name, START + dt.timedelta(days=off))]
            assert r.confirmed_per_m == rate
            assert r.change_confirmed == change
            assert r.change_confirmed_per_m == rate_change
            assert r.mean_confirmed_per_m == mean
        if all(t is not None for _, t in ordered):
            total_change = sum(rows[(name, START + dt.timedelta(days=o))].change_confirmed for o, _ in ordered)
            assert total_change == ordered[-1][1] - ordered[0][1]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(units=st.lists(st.tuples(st.sampled_from(["X", "Y", "Z"]), st.integers(0, 10_000)), min_size=1, max_size=12))
def test_member_merge_conserves_population(spark, units):
    pop = spark.createDataFrame(
        [(i, "050", "01", f"{i:03d}", "S", f"unit {i}", p, p, p) for i, (_, p) in enumerate(units)],
        "geo_id bigint, sumlev string, state string, county string, stname string, ctyname string, "
        "census2010pop bigint, popestimate2018 bigint, popestimate2019 bigint",
    )
    cw = spark.createDataFrame(
        [(i, f"unit {i}", "S", name, f"{i:05d}") for i, (name, _) in enumerate(units)],
        "geo_id bigint, ctyname string, stname string, admin2 string, fips string",
    )
    merged = merge_member_populations(pop, cw).collect()
    assert sum(r.population for r in merged) == sum(p for _, p in units)
    assert sum(r.members for r in merged) == len(units)
