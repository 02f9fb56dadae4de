"""Incidence of a jurisdiction against that of everything around it.

Any place can be the centre of its own region. Neighbours are found with a grid over the
unit sphere in three dimensions, whose cells are as wide as the search radius: all places
within the radius of a point lie in its cell or the 26 around it. Poles and the date line
need no special case there, and the search is an equi-join on cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.rates import difference_or_zero
from countywise.operators.filters import us_jurisdiction_rows, with_report_date
from countywise.operators.windows import series_window
from countywise.plans.jurisdictions import (
    DAY_KEYS,
    KEYS,
    distinct_jurisdiction_rows,
)
from countywise.plans.population import jurisdiction_populations
from countywise.sources.tables import Tables

EARTH_RADIUS_KM = 6371.0


def last_place() -> Column:
    """Aggregate: where a jurisdiction lies, as ``south`` and ``west`` (negated degrees), or NULL.

    The row loaded last among those with valid coordinates decides (ties: smallest latitude,
    then longitude).
    """
    on_earth = F.col("lat").between(-90, 90) & F.col("long_").between(-180, 180)
    return F.max(F.when(on_earth, F.struct("ingested_at", (-F.col("lat")).alias("south"), (-F.col("long_")).alias("west"))))


def located_new_cases(reports: DataFrame, as_of: Column, days: int = 14) -> DataFrame:
    """Per jurisdiction: new cases over the ``days`` ending at ``as_of``, and its location.

    The location is that of ``last_place``.
    """
    rows = distinct_jurisdiction_rows(reports, ["confirmed", "ingested_at", "lat", "long_"])
    daily = rows.groupBy(*DAY_KEYS).agg(F.sum("confirmed").alias("confirmed"), last_place().alias("_place"))
    before = F.lag("confirmed").over(series_window(KEYS, "report_date"))
    recent = F.col("report_date").between(F.date_sub(as_of, days - 1), as_of)
    return (
        daily.withColumn("_change", difference_or_zero("confirmed", before))
        .groupBy(*KEYS)
        .agg(
            F.coalesce(F.sum(F.when(recent, F.col("_change"))), F.lit(0)).cast("long").alias("new_cases"),
            F.max("_place").alias("_place"),
        )
        .select(*KEYS, "new_cases", (-F.col("_place.south")).alias("lat"), (-F.col("_place.west")).alias("long_"))
    )


def places_within(spots: DataFrame, radius_km: float) -> DataFrame:
    """Every row of ``spots`` beside each location (``_lat``, ``_long``) it is within the radius of.

    ``spots`` has one row per ``lat`` and ``long_`` in degrees, neither NULL. A location is within
    its own radius, and of two locations either both or none is within the other's.
    """
    # the straight line through the sphere that spans the radius, a little longer against rounding
    width = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-6) + 1e-9
    lat, long_ = F.radians("lat"), F.radians("long_")
    axes = {"_x": F.cos(lat) * F.cos(long_), "_y": F.cos(lat) * F.sin(long_), "_z": F.sin(lat)}
    celled = spots.withColumns({axis: F.floor(at / F.lit(width)) for axis, at in axes.items()})
    centres = celled.select(F.col("lat").alias("_lat"), F.col("long_").alias("_long"), *axes)
    for axis in axes:
        around = F.explode(F.array(*[F.col(axis) + F.lit(step) for step in (-1, 0, 1)]))
        centres = centres.withColumn(axis, around)
    half_lat, half_long = F.radians(F.col("lat") - F.col("_lat")) / 2, F.radians(F.col("long_") - F.col("_long")) / 2
    haversine = F.pow(F.sin(half_lat), 2) + F.cos(F.radians("lat")) * F.cos(F.radians("_lat")) * F.pow(F.sin(half_long), 2)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return centres.join(celled, list(axes)).where(distance <= radius_km).drop(*axes)


def area_sums(places: DataFrame, values: list[str], radius_km: float) -> DataFrame:
    """For every distinct location of ``places``: how many lie within the radius, and their sums.

    ``places`` has ``lat`` and ``long_`` in degrees, neither NULL. Places that share a location are
    added up first, so a location with very many of them is one point of the search.
    Returns ``lat``, ``long_``, ``members`` and ``area_<value>``.
    """
    spots = places.groupBy("lat", "long_").agg(
        F.count(F.lit(1)).alias("members"), *[F.sum(v).alias(v) for v in values]
    )
    return places_within(spots, radius_km).groupBy(F.col("_lat").alias("lat"), F.col("_long").alias("long_")).agg(
        F.sum("members").alias("members"), *[F.sum(v).alias(f"area_{v}") for v in values]
    )


def nearby_incidence(
    reports: DataFrame,
    population: DataFrame,
    crosswalk: DataFrame,
    radius_km: float = 50.0,
    as_of: str | None = None,
    days: int = 14,
    per: int = 100_000,
) -> DataFrame:
    """Each jurisdiction's incidence beside that of all within ``radius_km``, itself included.

    Incidence is new confirmed cases over the ``days`` ending at ``as_of`` (default: the
    latest report day) per ``per`` residents. Jurisdictions without a location or with no
    population take no part. Distances are great circles on a sphere.
    """
    if as_of is None:
        latest = with_report_date(us_jurisdiction_rows(reports)).agg(F.max("report_date")).scalar()
    else:
        latest = F.to_date(F.lit(as_of))
    cases = located_new_cases(reports, latest, days).where(F.col("lat").isNotNull())
    places = cases.join(jurisdiction_populations(population, crosswalk), KEYS).where("population > 0")
    area = area_sums(places, ["new_cases", "population"], radius_km)
    return places.join(area, ["lat", "long_"]).select(
        *KEYS,
        F.col("new_cases").alias(f"new_{days}d"),
        (F.col("new_cases") * per / F.col("population")).alias("incidence"),
        "members",
        F.col("area_new_cases").alias(f"area_new_{days}d"),
        "area_population",
        (F.col("area_new_cases") * per / F.col("area_population")).alias("area_incidence"),
    )


def run_nearby_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return nearby_incidence(t.daily_reports, t.county_population, t.county_crosswalk)
