"""Suggested crosswalk rows for jurisdictions that report but have no population.

Names within a few edits of each other are found without comparing all names of a state: cut
a name into one piece more than edits are allowed, and at least one piece survives
unchanged in any such spelling, shifted by no more places than there are edits. Pieces are
joined by equality, and only names that share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.names import canonical_name
from countywise.plans.jurisdictions import KEYS, all_county_daily_totals
from countywise.plans.quality import population_coverage
from countywise.sources.tables import Tables


def bare_name(name: Column | str) -> Column:
    """A canonical name without remarks in parentheses and without a final 'county' or 'parish'."""
    plain = F.trim(F.regexp_replace(canonical_name(name), r"\([^)]*\)", ""))
    return F.regexp_replace(plain, r" (?:county|parish)\z", "")


def similar_names(names: DataFrame, known: DataFrame, within: str, max_distance: int) -> DataFrame:
    """Pairs of names at most ``max_distance`` edits apart, among those equal in ``within``.

    Both tables have distinct rows of ``within`` and ``name``. Returns ``within``, ``name``, ``like``
    (the known name) and ``distance``. An edit inserts, deletes or replaces one character.
    """
    pieces = max_distance + 1
    numbers = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    shifts = F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance)))
    length, nth = F.col("_length"), F.col("_nth")
    start = F.floor(nth * length / pieces).cast("int")
    size = F.floor((nth + 1) * length / pieces).cast("int") - start

    cut = known.select(within, F.col("name").alias("like"), F.char_length("name").alias("_length"))
    cut = cut.withColumn("_nth", numbers).withColumn("_piece", F.col("like").substr(start + 1, size))
    asked = names.select(within, "name").withColumn("_by", shifts).withColumn("_length", F.char_length("name") + F.col("_by"))
    asked = asked.where("_length >= 0").withColumn("_nth", numbers).withColumn("_shift", shifts)
    first = start + F.col("_shift")
    asked = asked.where((first >= 0) & (first + size <= F.char_length("name")))
    asked = asked.select(within, "name", "_length", "_nth", F.col("name").substr(first + 1, size).alias("_piece"))

    pairs = asked.distinct().join(cut, [within, "_length", "_nth", "_piece"]).select(within, "name", "like").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "like")).where(F.col("distance") <= max_distance)


def suggest_crosswalk_rows(
    missing: DataFrame, population: DataFrame, crosswalk: DataFrame, max_distance: int = 2
) -> DataFrame:
    """The population units each jurisdiction of ``missing`` most likely means.

    ``missing`` has ``admin2``, ``province_state`` and ``report_days``. Every unit of its state whose
    name is nearest, at most ``max_distance`` edits away, is one row, with the report names the
    unit already counts toward; a jurisdiction without such a unit has one row without a unit.
    """
    units = population.where(F.col("sumlev") == "050").select(
        "geo_id", "ctyname", canonical_name("stname").alias("province_state"), bare_name("ctyname").alias("like")
    ).distinct()
    asked = missing.select(*KEYS, "report_days", bare_name("admin2").alias("name"))
    known = units.select("province_state", F.col("like").alias("name")).distinct()
    pairs = similar_names(asked.select("province_state", "name").distinct(), known, "province_state", max_distance)
    nearest = pairs.groupBy("province_state", "name").agg(F.min("distance").alias("distance"))
    best = pairs.join(nearest, ["province_state", "name", "distance"]).join(units, ["province_state", "like"])
    mapped = crosswalk.groupBy("geo_id").agg(F.array_sort(F.collect_set("admin2")).alias("mapped_to"))
    found = asked.join(best, ["province_state", "name"], "left").join(mapped, "geo_id", "left")
    none = F.array().cast("array<string>")
    return found.select(*KEYS, "report_days", "geo_id", "ctyname", "distance", F.coalesce("mapped_to", none).alias("mapped_to"))


def run_suggest_crosswalk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    coverage = population_coverage(all_county_daily_totals(t.daily_reports), t.county_population, t.county_crosswalk)
    return suggest_crosswalk_rows(coverage.where("side = 'no_population'").select(*KEYS, "report_days"), t.county_population, t.county_crosswalk)
