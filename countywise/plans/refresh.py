"""The stored all-jurisdiction trend table, refreshed by load time and kept in versions.

A refresh reads only the report rows loaded since the last one. Their totals are added to the
stored ones (a row loaded later can't be a copy of an earlier one, since its load time is part
of it), and the series of the jurisdictions they touch are derived anew. Only the buckets of
those jurisdictions are read and written. Rows and the load time covered are committed
together, so a refresh that was stopped is simply run again.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.operators.windows import COUNTY_NAMES, add_trends
from countywise.plans.jurisdictions import (
    DAY_KEYS,
    KEYS,
    MEASURES,
    all_county_trends,
    distinct_jurisdiction_rows,
    jurisdiction_day_totals,
)
from countywise.plans.population import jurisdiction_populations
from countywise.sources.bucket_store import BucketStore, written_in
from countywise.sources.tables import Tables

TREND_SCHEMA = ", ".join(
    [
        "admin2 string, province_state string, county string, report_date date",
        *[f"{m} bigint" for m in MEASURES],
        "population bigint",
        *[f"{m}_per_m decimal(10,0)" for m in MEASURES],
        *[f"change_{m} bigint" for m in MEASURES],
        *[f"change_{m}_per_m decimal(11,0)" for m in MEASURES],
        *[f"mean_{m}_per_m decimal(15,4)" for m in MEASURES],
    ]
)


#: The trends of a report day depend on its own totals and on those of so many report days before it.
REACH = 8


def trend_store(spark: SparkSession, table_dir: str, buckets: int = 32) -> BucketStore:
    """The stored trend table in a folder; it need not exist yet."""
    return BucketStore(spark, table_dir.rstrip("/"), TREND_SCHEMA, tuple(KEYS), buckets, replaces=tuple(DAY_KEYS))


def refresh_trends(
    store: BucketStore,
    reports: DataFrame,
    population: DataFrame,
    crosswalk: DataFrame,
    through: str | None = None,
) -> DataFrame:
    """Bring the stored table up to rows loaded at ``through`` (default: all) and return it.

    Makes a version unless no row was loaded since the last one. Jurisdictions that no new row
    touches keep the population they were stored with.
    """
    loaded = F.col("ingested_at").cast("timestamp_ntz")
    fresh, mark = reports, store.loaded_through()
    if mark is not None:
        fresh = fresh.where(loaded > F.lit(str(mark)).cast("timestamp_ntz"))
    if through is not None:
        fresh = fresh.where(loaded <= F.lit(through).cast("timestamp_ntz"))
    newest = fresh.agg(F.max(loaded)).first()[0]
    if newest is None:
        return store.read()
    new = jurisdiction_day_totals(fresh).select(*DAY_KEYS, *MEASURES).persist()
    # kept, so that its true size is known and a small one is sent to the stored rows instead of shuffling them
    touched = new.select(*KEYS).distinct().persist()
    buckets = [r[0] for r in touched.select(store.bucket()).distinct().collect()]
    old = store.read(buckets=buckets)
    earlier = old.join(touched, KEYS, "left_semi").select(*DAY_KEYS, *MEASURES)
    trends = trends_of_loads(earlier.unionByName(new), old.count() + new.count(), population, crosswalk)
    store.replace(old.join(touched, KEYS, "left_anti").unionByName(trends), buckets, newest)
    for table in (touched, new):
        table.unpersist()
    return store.read()


def by_jurisdiction(loads: DataFrame, rows: int) -> DataFrame:
    """Bring all totals of a jurisdiction into one task; a task gets few enough to sort them in memory.

    ``rows`` is about how many there are.
    """
    return loads.repartition(max(8, rows // 100_000), *KEYS)


def trends_of_loads(loads: DataFrame, rows: int, population: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The trend table over about ``rows`` daily totals that came in several loads, which are added up.

    One shuffle brings a jurisdiction together; sums, populations and trends all follow from it.
    """
    totals = by_jurisdiction(loads, rows).groupBy(*DAY_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])
    series = totals.join(jurisdiction_populations(population, crosswalk), KEYS, "left")
    return all_county_trends(add_trends(series, KEYS, "report_date", MEASURES, "population", COUNTY_NAMES))


def store_past_versions(
    store: BucketStore, reports: DataFrame, population: DataFrame, crosswalk: DataFrame, times: list[dt.datetime]
) -> None:
    """Give an empty store the versions that refreshes at past ``times`` (ascending) would have made.

    All versions are computed together from one scan: a day's totals are kept as the states they
    went through, and each version takes the states of its time. It writes only the days whose
    trends depend on totals that changed since the time before, and lays them over the version
    before. A time without any newly loaded row gets no version.
    """
    if store.versions():
        raise ValueError(f"{store.table_dir} has versions already")
    loaded = F.col("ingested_at").cast("timestamp_ntz")
    ends = F.from_json(F.lit(json.dumps([str(t) for t in times])), "array<string>").cast("array<timestamp_ntz>")
    found = (
        reports.select(loaded.alias("_at"), ends.alias("_ends"))
        .groupBy(F.size(F.filter("_ends", lambda end: end < F.col("_at"))).alias("_v"))
        .agg(F.max("_at").alias("_mark"), F.count(F.lit(1)).alias("_rows"))
        .collect()
    )
    marks = {r["_v"]: r["_mark"] for r in found if r["_v"] < len(times)}
    rows = distinct_jurisdiction_rows(reports, [*MEASURES, "ingested_at"]).withColumns({"_at": loaded, "_ends": ends})
    rows = rows.withColumn("_v", F.size(F.filter("_ends", lambda end: end < F.col("_at")))).where(F.col("_v") < len(times))
    loads = rows.groupBy(*DAY_KEYS, "_v").agg(*[F.sum(m).alias(m) for m in MEASURES])
    loads = by_jurisdiction(loads, sum(r["_rows"] for r in found))
    day = Window.partitionBy(*DAY_KEYS).orderBy("_v")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("_v").over(day) - 1, F.lit(len(times) - 1))
    states = loads.withColumns({"_until": until, **{m: F.sum(m).over(so_far) for m in MEASURES}})
    near = _days_near_changes(states).withColumn("bucket", store.bucket())
    series = near.join(jurisdiction_populations(population, crosswalk), KEYS, "left")
    trends = add_trends(series, [*KEYS, "_v"], "report_date", MEASURES, "population", COUNTY_NAMES)
    before = Window.partitionBy(*KEYS, "_v").orderBy("report_date").rowsBetween(-REACH, 0)
    affected = trends.withColumn("_affected", F.max("_new").over(before)).where("_affected")
    store.lay_over_all(all_county_trends(affected, carry=["_v", "bucket"]), "_v", marks)


def _days_near_changes(states: DataFrame) -> DataFrame:
    """For every version, a jurisdiction's days within ``REACH`` rows of one whose totals are ``_new`` in it.

    ``states`` has a day's totals from version ``_v`` to ``_until``. A jurisdiction's states are
    gathered in one array, whose length the calendar bounds; only the days needed leave it.
    """
    own = F.sort_array(F.collect_list(F.struct("report_date", "_v", "_until", *MEASURES)))
    each = states.groupBy(*KEYS).agg(own.alias("_states"))
    each = each.select(*KEYS, "_states", F.explode(F.array_distinct("_states._v")).alias("_at"))
    held = F.filter("_states", lambda s: F.col("_at").between(s["_v"], s["_until"]))
    each = each.select(*KEYS, "_at", held.alias("_held"))
    # one letter per day, in which the next new one is found quickly
    letters = F.transform("_held", lambda s: F.when(s["_v"] == F.col("_at"), "n").otherwise("-"))
    each = each.withColumn("_letters", F.array_join(letters, ""))

    def is_near(_: Column, i: Column) -> Column:
        next_new = F.call_function("locate", F.lit("n"), F.col("_letters"), F.greatest(i + 1 - REACH, F.lit(1)))
        return next_new.between(1, i + 1 + REACH)

    days = each.select(*KEYS, F.col("_at").alias("_v"), F.explode(F.filter("_held", is_near)).alias("_day"))
    new = F.col("_day._v") == F.col("_v")
    return days.select(*KEYS, "_v", *[f"_day.{c}" for c in ("report_date", *MEASURES)], new.alias("_new"))


def version_changes(store: BucketStore) -> DataFrame:
    """What each version changed: its ``rows``, and how many were ``added`` or ``changed``.

    Also returns ``version``, ``loaded_through`` and ``jurisdictions``, those with an added or changed
    row. Every bucket ever written is read once, however many versions share it. Meant for a
    table that was only refreshed: after ``restore``, rows written before it are not compared again.
    """
    versions = store.lists().groupBy("version").agg(F.max("loaded_through").alias("loaded_through"))
    path = F.concat("folder", F.lit("/bucket="), "bucket")
    written = [r[0] for r in store.lists().where("folder is not null").select(path).distinct().collect()]
    if not written:
        none = [F.lit(0).cast("long").alias(c) for c in ("rows", "added", "changed", "jurisdictions")]
        return versions.select("version", "loaded_through", *none)
    found = store.spark.read.schema(store.schema).parquet(*written)
    values = [c for c in found.columns if c not in (*DAY_KEYS, "county")]  # the county's label follows from its names
    rows = found.select(*DAY_KEYS, written_in().alias("version"), F.struct(*values).alias("_row"))
    before = F.lag("_row").over(Window.partitionBy(*DAY_KEYS).orderBy("version"))
    news = rows.withColumn("_before", before).where(~F.col("_row").eqNullSafe(F.col("_before")))
    counts = news.groupBy("version").agg(
        F.count_if(F.col("_before").isNull()).alias("added"),
        F.count_if(F.col("_before").isNotNull()).alias("changed"),
        F.count_distinct(*KEYS).alias("jurisdictions"),
    )
    known = versions.join(counts, "version", "left").fillna(0, ["added", "changed", "jurisdictions"])
    # one row per version
    total = F.sum("added").over(Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return known.select("version", "loaded_through", total.alias("rows"), "added", "changed", "jurisdictions")


def refresh_folder(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    """Refresh the stored trend table of a folder from the reports of a data folder."""
    t = Tables(spark, data_dir)
    refresh_trends(trend_store(spark, table_dir), t.daily_reports, t.county_population, t.county_crosswalk)
