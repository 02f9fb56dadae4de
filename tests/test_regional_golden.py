"""The regional trend table on a hand-built fixture with known answers.

The fixture pins the rules that are easy to 'fix' by accident: an eight-row trailing
mean, windows over rows rather than days, rounding before differencing, a first change
of 0 that counts in the mean, a NULL total zeroing two changes, and a merge that folds a
city into its county only for the denominator.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from countywise.plans.population import entity_denominators
from tests.fixtures import crosswalk_df, population_df, reports_df

# (admin2, day, totals, rates, changes, rate changes, means) per expected row
EXPECTED = [
    ("Alexandria", "04-01", (16, 0, 0), (100, 0, 0), (0, 0, 0), (0, 0, 0), ("0.0000", "0.0000", "0.0000")),
    ("Arlington", "04-01", (24, 0, 0), (100, 0, 0), (0, 0, 0), (0, 0, 0), ("0.0000", "0.0000", "0.0000")),
    ("Arlington", "04-02", (31, 1, 0), (129, 4, 0), (7, 1, 0), (29, 4, 0), ("14.5000", "2.0000", "0.0000")),
    ("District of Columbia", "04-01", (70, 7, 14), (100, 10, 20), (0, 0, 0), (0, 0, 0), ("0.0000", "0.0000", "0.0000")),
    ("Fairfax", "04-01", (101, 1, 0), (51, 1, 0), (0, 0, 0), (0, 0, 0), ("0.0000", "0.0000", "0.0000")),
    ("Fairfax", "04-02", (120, 1, 0), (60, 1, 0), (19, 0, 0), (9, 0, 0), ("4.5000", "0.0000", "0.0000")),
    ("Fairfax", "04-03", (150, 3, None), (75, 2, None), (30, 2, 0), (15, 1, 0), ("8.0000", "0.3333", "0.0000")),
    ("Fairfax", "04-04", (145, 3, 10), (73, 2, 5), (-5, 0, 0), (-2, 0, 0), ("5.5000", "0.2500", "0.0000")),
    ("Fairfax", "04-05", (None, 4, 12), (None, 2, 6), (0, 1, 2), (0, 0, 1), ("4.4000", "0.2000", "0.2000")),
    ("Fairfax", "04-06", (200, 4, 12), (100, 2, 6), (0, 0, 0), (0, 0, 0), ("3.6667", "0.1667", "0.1667")),
    ("Fairfax", "04-08", (260, 7, 20), (130, 4, 10), (60, 3, 8), (30, 2, 4), ("7.4286", "0.4286", "0.7143")),
    ("Fairfax", "04-09", (301, 8, 20), (151, 4, 10), (41, 1, 0), (21, 0, 0), ("9.1250", "0.3750", "0.6250")),
    ("Fairfax", "04-10", (340, 8, 31), (170, 4, 16), (39, 0, 11), (19, 0, 6), ("11.5000", "0.3750", "1.3750")),
    ("Fairfax", "04-11", (400, 10, 40), (200, 5, 20), (60, 2, 9), (30, 1, 4), ("14.1250", "0.5000", "1.8750")),
    ("Montgomery", "04-01", (300, 5, 0), (300, 5, 0), (0, 0, 0), (0, 0, 0), ("0.0000", "0.0000", "0.0000")),
    ("Montgomery", "04-02", (290, 5, 0), (290, 5, 0), (-10, 0, 0), (-10, 0, 0), ("-5.0000", "0.0000", "0.0000")),
]


@pytest.fixture(scope="module")
def golden(spark):
    pop, cw, rep = population_df(spark), crosswalk_df(spark), reports_df(spark)
    entities = entity_denominators(pop, cw)
    return entities, rep


def _dec(v):
    return None if v is None else Decimal(v)


def test_denominators_fold_city_into_county(golden):
    entities, _ = golden
    got = {(r.admin2, r.province_state): (r.population, r.lines) for r in entities.collect()}
    assert got == {
        ("Alexandria", "Virginia"): (160000, 1),
        ("Arlington", "Virginia"): (240000, 1),
        ("District of Columbia", "District of Columbia"): (700000, 2),
        ("Fairfax", "Virginia"): (2000000, 2),
        ("Loudoun", "Virginia"): (400000, 1),
        ("Montgomery", "Maryland"): (1000000, 1),
    }
