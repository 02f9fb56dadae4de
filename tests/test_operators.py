"""Small operators on rows built here, including NULLs and repeated keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from countywise.functions import round_rate, stamp_from_name
from countywise.operators import (
    derive_columns,
    exclude_members,
    filter_contains,
    filter_equals,
    filter_name_like,
    first_rows,
    grand_total,
    override_values,
    sort_by_name,
    sort_daily,
    sum_by_key,
    union_series,
)


def test_name_filters(spark):
    df = spark.createDataFrame(
        [("Fairfax County", "Virginia"), ("fairfax city", "Virginia"), ("Loud_oun", "Virginia"), (None, "X")],
        "ctyname string, stname string",
    )
    assert sorted(r.ctyname for r in filter_name_like(df, "ctyname", ["FAIRFAX"]).collect()) == [
        "Fairfax County", "fairfax city"
    ]
    assert [r.ctyname for r in filter_contains(df, "ctyname", "Fairfax").collect()] == ["Fairfax County"]
    assert filter_name_like(df, "ctyname", ["d_o"]).count() == 1
    assert filter_equals(df, {"stname": "Virginia", "ctyname": "Loud_oun"}).count() == 1
    assert exclude_members(df, "ctyname", ["fairfax city"]).count() == 3


def test_sums_and_grand_total(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None), ("c", 5)], "k string, v bigint")
    got = {r.k: r.v for r in sum_by_key(df, ["k"], "v").collect()}
    assert got == {"a": 1, "b": None, "c": 5}
    row = grand_total(df, count_alias="n").first()
    assert (row.v, row.n) == (6, 4)


def test_override_keeps_null_override_and_ignores_unknown_keys(spark):
    base = spark.createDataFrame([("A", "S", 10), ("B", "S", 20)], "admin2 string, province_state string, population bigint")
    over = spark.createDataFrame([("A", "S", None), ("Z", "S", 5)], "admin2 string, province_state string, population bigint")
    got = {r.admin2: (r.population, r.overridden) for r in override_values(base, over, ["admin2", "province_state"], "population").collect()}
    assert got == {"A": (None, True), "B": (20, False)}


def test_ordering_and_top_rows(spark):
    df = spark.createDataFrame(
        [("2020-04-02", 5, "b"), ("2020-04-01", None, "a"), ("2020-04-01", 7, "b"), ("2020-04-01", 7, "a")],
        "date string, n bigint, k string",
    )
    assert [tuple(r) for r in sort_daily(df, "date", "n", ["k"]).collect()] == [
        ("2020-04-01", 7, "a"), ("2020-04-01", 7, "b"), ("2020-04-01", None, "a"), ("2020-04-02", 5, "b")
    ]
    top = first_rows(df, [F.col("date"), F.col("n").desc_nulls_last(), F.col("k")], 2).collect()
    assert [(r.position, r.k) for r in top] == [(1, "a"), (2, "b")]
    names = spark.createDataFrame([("b",), ("B",), ("a",)], "s string")
    assert [r.s for r in sort_by_name(names, "s").collect()] == ["B", "a", "b"]


def test_union_keeps_duplicates_and_derive_columns(spark):
    a = spark.createDataFrame([(1, "x")], "i int, s string")
    assert union_series([a, a, a.select("s", "i")]).count() == 3
    out = derive_columns(a, {"j": F.col("i") + 1}, keep=["s"])
    assert out.columns == ["s", "j"] and out.first().j == 2


def test_stamps_and_rate_rounding(spark):
    df = spark.createDataFrame(
        [("dmv_trends_20200412_0605",), ("DMV_TRENDS_20201301_0605",), ("other",)], "dbtable string"
    )
    got = [r.t for r in df.select(stamp_from_name("dbtable").alias("t")).collect()]
    assert str(got[0]) == "2020-04-12 06:05:00" and got[1:] == [None, None]
    rates = spark.createDataFrame([(50.5,), (-2.5,), (1e11,)], "x double").select(round_rate("x").alias("r"))
    assert [r.r for r in rates.collect()] == [Decimal(51), Decimal(-3), None]
