"""Suggested crosswalk rows against a comparison of all names."""

from __future__ import annotations

import random
from itertools import product

from countywise.plans.suggestions import bare_name, similar_names, suggest_crosswalk_rows


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(5)
    words = ["", "a", "é", "ab", "ü😀", *{"".join(rng.choices("abé", k=rng.randrange(1, 9))) for _ in range(120)}]
    rows = spark.createDataFrame([(s, w) for s in ("x", "y") for w in words], "state string, name string")
    asked = rows.where("state = 'x'")
    for most in (0, 1, 2, 3):
        got = [tuple(r) for r in similar_names(asked, rows, "state", most).collect()]
        expected = {("x", a, b, _edits(a, b)) for a, b in product(words, words) if _edits(a, b) <= most}
        assert set(got) == expected and len(got) == len(expected)


def test_bare_names(spark):
    names = {
        " Fairfax County": "fairfax",
        "Orleans Parish (see note": "orleans parish (see note",
        "Lee County (old) (b)": "lee",
        "Lee (old) County": "lee ",  # only the ends are trimmed, and before the final word goes
        "County County": "county",
        "County": "county",
        "Café PARISH ": "café",
    }
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert {r[0]: r[1] for r in df.select("n", bare_name("n")).collect()} == names


def test_nearest_units_of_the_state_are_suggested(spark):
    missing = spark.createDataFrame(
        [("fairfx", "virginia", 9), ("nowhere", "virginia", 2), ("fairfax", "ohio", 1)],
        "admin2 string, province_state string, report_days long",
    )
    units = [
        (1, "050", "Virginia ", "Fairfax County"), (1, "050", "Virginia ", "Fairfax County"), (2, "050", "VIRGINIA", "FAIRFAX"),
        (3, "050", "Virginia", "Fairfxes"), (4, "040", "Virginia", "Fairfx"), (5, "050", "Maryland", "Fairfx"),
    ]
    population = spark.createDataFrame(units, "geo_id long, sumlev string, stname string, ctyname string")
    crosswalk = spark.createDataFrame([(1, "b"), (1, "B"), (1, "b"), (1, None), (2, None)], "geo_id long, admin2 string")
    got = {tuple(map(str, r)) for r in suggest_crosswalk_rows(missing, population, crosswalk).collect()}
    assert got == {
        ("fairfx", "virginia", "9", "1", "Fairfax County", "1", "['B', 'b']"),
        ("fairfx", "virginia", "9", "2", "FAIRFAX", "1", "[]"),
        ("nowhere", "virginia", "2", "None", "None", "None", "[]"),
        ("fairfax", "ohio", "1", "None", "None", "None", "[]"),
    }
