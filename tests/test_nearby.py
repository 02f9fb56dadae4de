"""The search for neighbouring places against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from countywise.plans.nearby import area_sums


def _km(a, b):
    (lat_a, long_a), (lat_b, long_b) = [[math.radians(x) for x in p[:2]] for p in (a, b)]
    h = math.sin((lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((long_a - long_b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("radius", [0, 50, 700, 9000, 30000])
def test_areas_equal_all_pairs_also_at_poles_and_the_date_line(spark, radius):
    rng = random.Random(7)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180), rng.randrange(100)) for _ in range(60)]
    places += [(rng.uniform(89.5, 90), rng.uniform(-180, 180), 1) for _ in range(10)]
    places += [(rng.uniform(-1, 1), side * rng.uniform(179.8, 180), 2) for side in (1, -1) for _ in range(10)]
    places += [(90.0, 0.0, 5), (-90.0, 10.0, 6), (0.0, 180.0, 7), (0.0, -180.0, 8)] + [(38.9, -77.0, 3)] * 40
    df = spark.createDataFrame(places, "lat double, long_ double, n long").repartition(3)
    got = {(r.lat, r.long_): (r.members, r.area_n) for r in area_sums(df, ["n"], radius).collect()}
    for p in places:
        near = [q[2] for q in places if _km(p, q) <= radius]
        assert got[p[:2]] == (len(near), sum(near)), p
    assert len(got) == len({p[:2] for p in places})


def test_no_places_no_areas(spark):
    assert area_sums(spark.createDataFrame([], "lat double, long_ double, n long"), ["n"], 50).count() == 0
