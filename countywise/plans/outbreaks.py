"""Outbreaks: hot days of neighbouring jurisdictions joined into clusters in space and time.

Comparing hot days pair by pair would cost their square. Instead, all hot days at one location
that follow each other closely become one spell first. Two spells hold a linked pair of
days exactly when their periods, widened by the allowed gap, meet, so only spells of
neighbouring locations are compared. Clusters are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.functions.rates import difference_or_zero
from countywise.operators.components import component_labels
from countywise.operators.filters import us_jurisdiction_rows
from countywise.operators.windows import series_window
from countywise.plans.jurisdictions import DAY_KEYS, KEYS, dated_rows, with_jurisdiction_keys
from countywise.plans.nearby import last_place, places_within
from countywise.plans.population import jurisdiction_populations
from countywise.plans.quality import latest_report_lines
from countywise.sources.checkpoints import stored
from countywise.sources.tables import Tables

SPOT = ["lat", "long_"]


def located_populations(reports: DataFrame, population: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Jurisdictions with a location and a population above 0: ``population``, ``lat`` and ``long_``."""
    rows = with_jurisdiction_keys(dated_rows(us_jurisdiction_rows(reports)), ["ingested_at", "lat", "long_"])
    places = rows.groupBy(*KEYS).agg(last_place().alias("_place")).where(F.col("_place").isNotNull())
    peopled = jurisdiction_populations(population, crosswalk).where("population > 0")
    return places.join(peopled, KEYS).select(
        *KEYS, "population", (-F.col("_place.south")).alias("lat"), (-F.col("_place.west")).alias("long_")
    )


def hot_days(totals: DataFrame, places: DataFrame, threshold: float, days: int = 14, per: int = 100_000) -> DataFrame:
    """Report days on which the incidence of the ``days`` up to them reaches ``threshold``.

    ``totals`` has ``confirmed`` per jurisdiction and ``report_date``; ``change`` is its rise since
    the previous report day, 0 when either is NULL or missing.
    """
    recent = Window.partitionBy(*KEYS).orderBy(F.unix_date("report_date")).rangeBetween(1 - days, 0)
    before = F.lag("confirmed").over(series_window(KEYS, "report_date"))
    changes = totals.withColumn("change", difference_or_zero("confirmed", before))
    summed = changes.withColumn("_recent", F.sum("change").over(recent)).join(places, KEYS)
    return summed.where(F.col("_recent") * per / F.col("population") >= threshold).select(*DAY_KEYS, "change", *SPOT)


def clusters_of(hot: DataFrame, radius_km: float = 50.0, gap_days: int = 2) -> DataFrame:
    """Join hot days at most ``gap_days`` and ``radius_km`` apart, through chains of any length.

    ``hot`` has one row per jurisdiction and hot day, with ``change``, ``lat`` and ``long_``.
    A cluster is named after the jurisdiction hot on its first day whose state, then name, is smallest.
    """
    hot = stored(hot, "hot-days")
    in_order = Window.partitionBy(*SPOT).orderBy("report_date")
    apart = F.date_diff("report_date", F.lag("report_date").over(in_order))
    starts = F.when(apart <= gap_days, 0).otherwise(1)
    numbered = hot.select(*SPOT, "report_date").distinct().withColumn("_starts", starts)
    numbered = numbered.withColumn("_nth", F.sum("_starts").over(in_order))
    spells = numbered.groupBy(*SPOT, "_nth").agg(F.min("report_date").alias("since"), F.max("report_date").alias("until"))
    # written with their ids, so that a task that runs again can't renumber them
    spells = stored(spells.drop("_nth").withColumn("spell", F.monotonically_increasing_id()), "hot-spells")

    near = places_within(spells.select(*SPOT).distinct(), radius_km)
    near = near.where(F.struct("_lat", "_long") < F.struct(*SPOT))
    others = spells.select(
        F.col("lat").alias("_lat"), F.col("long_").alias("_long"),
        F.col("since").alias("_since"), F.col("until").alias("_until"), F.col("spell").alias("_spell"),
    )
    meet = (F.date_diff("since", "_until") <= gap_days) & (F.date_diff("_since", "until") <= gap_days)
    links = near.join(others, ["_lat", "_long"]).join(spells, SPOT).where(meet)
    labels = component_labels(links.select(F.least("spell", "_spell").alias("low"), F.greatest("spell", "_spell").alias("high")))

    cluster = F.coalesce("component", "spell").alias("cluster")
    named = spells.join(labels, spells["spell"] == labels["node"], "left").select(*SPOT, "since", "until", cluster)
    members = hot.join(named, SPOT).where(F.col("report_date").between(F.col("since"), F.col("until")))
    # per jurisdiction first, so that a cluster that spans a country is combined in parts
    parts = members.groupBy("cluster", *KEYS).agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.count(F.lit(1)).alias("hot_days"),
        F.sum("change").alias("new_cases"),
    )
    return parts.groupBy("cluster").agg(
        F.min(F.struct("first_date", "province_state", "admin2")).alias("start"),
        F.max("last_date").alias("last_date"),
        F.count(F.lit(1)).alias("jurisdictions"),
        F.sum("hot_days").alias("hot_days"),
        F.sum("new_cases").alias("new_cases"),
    ).select(
        "start.admin2", "start.province_state", "start.first_date", "last_date", "jurisdictions", "hot_days", "new_cases"
    )


def outbreak_clusters(
    reports: DataFrame,
    population: DataFrame,
    crosswalk: DataFrame,
    threshold: float = 1500.0,
    radius_km: float = 50.0,
    gap_days: int = 2,
) -> DataFrame:
    """Where and when each outbreak began, how far it spread and when it ended.

    A jurisdiction's day is hot when its new cases of 14 days per 100,000 residents reach
    ``threshold``; restated reports count in their latest form only. Jurisdictions without a
    location or population take no part.
    """
    lines = latest_report_lines(us_jurisdiction_rows(reports))
    totals = lines.groupBy(*DAY_KEYS).agg(F.sum("confirmed").alias("confirmed"))
    hot = hot_days(totals, located_populations(reports, population, crosswalk), threshold)
    return clusters_of(hot, radius_km, gap_days)


def run_outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return outbreak_clusters(t.daily_reports, t.county_population, t.county_crosswalk)
