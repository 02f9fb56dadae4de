"""Data-quality jobs over the raw report rows: copies, restatements, spellings, dates.

Counting jobs are written as chains of partial aggregates (whole row, then key, then
file), so a hot jurisdiction or a large group of copies is combined inside each map task
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.functions.dates import date_from_parts, format_day
from countywise.functions.names import canonical_name, fold_unicode, stripped
from countywise.operators.aggregates import distinct_rows
from countywise.operators.filters import scan_period
from countywise.operators.joins import restrict_to_entities
from countywise.plans.jurisdictions import (
    KEYS,
    all_county_daily_totals,
    dated_rows,
    jurisdiction_keys,
    us_jurisdiction_rows,
)
from countywise.plans.population import merged_populations
from countywise.sources.tables import REPORT_COLUMNS, Tables

FILTERED_REPORT_COLUMNS = [
    "fips", "admin2", "province_state", "country_region", "confirmed", "deaths", "recovered",
    "sub_area", "ingested_at", "year", "month", "day",
]


def dedupe_report_rows(reports: DataFrame) -> DataFrame:
    """Each distinct report row once, with how many times it was loaded."""
    return reports.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def latest_report_lines(reports: DataFrame) -> DataFrame:
    """Keep, per jurisdiction, sub-area and day, only the most recently loaded rows.

    The group statistics are two partial aggregates (per load time, then per group), so a
    group holding a large share of the rows is combined inside each task; the rows then
    meet their group's latest load time in an equi-join that adaptive execution can split
    when one group is much larger than the rest.
    """
    rows = distinct_rows(
        dated_rows(reports), ["country_region", *jurisdiction_keys(), "sub_area", "confirmed", "deaths", "recovered", "ingested_at"]
    )
    group = ["country_region", "province_state", "admin2", "sub_area", "report_date"]
    per_load = rows.groupBy(*group, "ingested_at").agg(F.count(F.lit(1)).alias("_c"))
    stats = per_load.groupBy(*group).agg(
        F.max("ingested_at").alias("_latest"),
        F.max_by("_c", "ingested_at").alias("_kept"),
        F.sum("_c").alias("_n"),
    )
    s = stats.select(*[F.col(c).alias(f"_g_{c}") for c in group], "_latest", "_kept", "_n")
    cond = F.col("ingested_at").eqNullSafe(F.col("_latest"))
    for c in group:
        cond = cond & rows[c].eqNullSafe(s[f"_g_{c}"])
    kept = rows.join(s, cond, "inner")
    return kept.select(*group[:4], "report_date", "confirmed", "deaths", "recovered", "ingested_at",
                       (F.col("_n") - F.col("_kept")).alias("superseded"))


def normalize_report_names(reports: DataFrame) -> DataFrame:
    """One canonical spelling and clean code list per stored jurisdiction spelling.

    Spellings are one name when jurisdiction, state and country agree but for white space
    around them, case and Unicode composition.
    """
    clean_fips = F.regexp_replace(F.col("fips"), r"\.0$", "")
    spellings = reports.groupBy("admin2", "province_state", "country_region").agg(
        F.count(F.lit(1)).alias("rows"), F.collect_set(clean_fips).alias("_fips")
    )
    keyed = spellings.withColumns(
        {
            "_g_admin2": canonical_name(stripped("admin2")),
            "_g_state": canonical_name(stripped("province_state")),
            "_g_country": canonical_name(stripped("country_region")),
            "_nfc": fold_unicode(stripped("admin2")),
        }
    )
    group = Window.partitionBy("_g_admin2", "_g_state", "_g_country")
    best = F.min_by(F.col("_nfc"), F.struct((-F.col("rows")).alias("r"), F.col("_nfc").alias("n"))).over(group)
    return keyed.select(
        "admin2",
        "province_state",
        "country_region",
        best.alias("canonical_admin2"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_fips").over(group)))).alias("fips_values"),
        "rows",
    )


def report_date_parsing(reports: DataFrame) -> DataFrame:
    """Each stored (year, month, day) triple with its date and midnight text."""
    triples = reports.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
    d = date_from_parts("year", "month", "day")
    return triples.select("year", "month", "day", d.alias("report_date"), format_day(d).alias("rendered"), "rows")


def period_reports(reports: DataFrame, country: str = "US", year: int = 2020, after_month: int = 3) -> DataFrame:
    """Report rows of one country, one year and the months after a bound."""
    return scan_period(reports, country, year, after_month).select(*FILTERED_REPORT_COLUMNS)


def reports_for_entities(reports: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Report rows whose exact (province_state, admin2) pair appears in the crosswalk."""
    pairs = crosswalk.select("stname", F.col("admin2").alias("_x_admin2")).distinct()
    kept = restrict_to_entities(reports, pairs, [("province_state", "stname"), ("admin2", "_x_admin2")])
    return kept.select(*FILTERED_REPORT_COLUMNS)


def active_reconciliation(reports: DataFrame) -> DataFrame:
    """Per state: distinct US rows, rows with all four figures, and rows where they disagree."""
    figures = ["active", "confirmed", "deaths", "recovered"]
    rows = distinct_rows(reports.where(F.col("country_region") == "US"), ["province_state", *figures])
    checkable = (
        F.col("active").isNotNull() & F.col("confirmed").isNotNull()
        & F.col("deaths").isNotNull() & F.col("recovered").isNotNull()
    )
    mismatch = checkable & (F.col("active") != F.col("confirmed") - F.col("deaths") - F.col("recovered"))
    return rows.groupBy("province_state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(checkable, True)).alias("checkable"),
        F.count(F.when(mismatch, True)).alias("mismatched"),
    )


def report_latency_by_state(reports: DataFrame, late_hours: int = 48) -> DataFrame:
    """How many hours after its report day's midnight each row was loaded, per state-month."""
    rows = dated_rows(reports.where((F.col("country_region") == "US") & F.col("province_state").isNotNull()))
    d = date_from_parts("year", "month", "day")
    midnight = F.to_timestamp_ntz(F.concat(d.cast("string"), F.lit(" 00:00:00")))
    seconds = F.timestamp_diff("SECOND", midnight, F.col("ingested_at").cast("timestamp_ntz"))
    hours = F.floor(seconds / F.lit(3600)).cast("bigint")
    r = distinct_rows(rows, ["province_state", F.trunc(d, "month").alias("report_month"), hours.alias("_h")])
    return r.groupBy("province_state", "report_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_h") > late_hours, True)).alias("late_rows"),
        F.max("_h").alias("max_latency_hours"),
    )


def duplicate_report_summary(reports: DataFrame) -> DataFrame:
    """Per daily file: rows, distinct rows, exact repeats, and restated jurisdiction days."""
    key = ["country_region", "province_state", "admin2", "sub_area", "year", "month", "day"]
    per_row = reports.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy("source_file", *key).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    per_file = per_key.groupBy("source_file").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_distinct").alias("distinct_rows"),
        F.count(F.when(F.col("_distinct") >= 2, True)).alias("restated_keys"),
    )
    return per_file.select(
        "source_file", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated"), "restated_keys"
    )


def population_coverage(totals: DataFrame, population: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Jurisdictions with reports but no population, and populations with no reports."""
    reported = totals.groupBy(*KEYS).agg(F.countDistinct("report_date").alias("report_days"))
    merged = merged_populations(population, crosswalk).select(
        canonical_name("admin2").alias("admin2"),
        canonical_name("province_state").alias("province_state"),
        "population",
    )
    pops = merged.groupBy(*KEYS).agg(F.sum("population").alias("population"), F.lit(True).alias("_has_pop"))
    j = reported.join(pops, KEYS, "full")
    side = F.when(F.col("_has_pop").isNull(), F.lit("no_population")).when(
        F.col("report_days").isNull(), F.lit("no_reports")
    )
    return j.select(
        *KEYS, side.alias("side"), F.coalesce("report_days", F.lit(0)).cast("bigint").alias("report_days"), "population"
    ).where(F.col("side").isNotNull())


def coverage_by_state(totals: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per state and report day: the fraction of the state's mapped jurisdictions reporting.

    Every state gets each day that occurs in the data. These days are one scalar subquery, a
    list no longer than the calendar, so a stray date far off adds one row per state.
    """
    expected = (
        crosswalk.where(F.col("admin2").isNotNull())
        .select(canonical_name("stname").alias("province_state"), canonical_name("admin2").alias("admin2"))
        .distinct()
    )
    per_state = expected.groupBy("province_state").agg(F.count(F.lit(1)).alias("expected"))
    days = totals.select("report_date").distinct().agg(F.collect_set("report_date")).scalar()
    frame = per_state.select("province_state", "expected", F.explode(days).alias("report_date"))
    reporting = (
        totals.select(*KEYS, "report_date")
        .join(expected, KEYS, "left_semi")
        .groupBy("province_state", "report_date")
        .agg(F.count(F.lit(1)).alias("reporting"))
    )
    j = frame.join(reporting, ["province_state", "report_date"], "left")
    r = F.coalesce(F.col("reporting"), F.lit(0)).cast("bigint")
    return j.select(
        "province_state", "report_date", "expected", r.alias("reporting"),
        (r.cast("double") / F.col("expected").cast("double")).alias("coverage"),
    )


def sub_area_day_groups(reports: DataFrame) -> DataFrame:
    """Distinct validly dated rows summed per (jurisdiction, sub_area, day).

    Grouping by sub-area first splits a jurisdiction that files many partial lines per
    day across many keys before the jurisdiction-level step.
    """
    rows = distinct_rows(dated_rows(reports), [*jurisdiction_keys(), "sub_area", "confirmed", "deaths", "recovered"])
    return rows.groupBy(*KEYS, "sub_area", "report_date").agg(
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.sum("recovered").alias("recovered"),
        F.count(F.lit(1)).alias("rows"),
    )


def sub_area_daily_changes(reports: DataFrame) -> DataFrame:
    """Daily totals and confirmed change per sub-area, whatever the country or name."""
    groups = sub_area_day_groups(reports.where(F.col("sub_area").isNotNull()))
    w = Window.partitionBy(*KEYS, "sub_area").orderBy("report_date")
    change = F.coalesce(F.col("confirmed") - F.lag("confirmed").over(w), F.lit(0))
    return groups.select(*KEYS, "sub_area", "report_date", "confirmed", "deaths", change.alias("change_confirmed"))


def hot_jurisdiction_skew_totals(reports: DataFrame) -> DataFrame:
    """Daily totals with the spread of each jurisdiction's rows over its sub-areas."""
    groups = sub_area_day_groups(us_jurisdiction_rows(reports))
    return groups.groupBy(*KEYS, "report_date").agg(
        F.sum("confirmed").alias("confirmed"),
        F.sum("rows").alias("rows"),
        F.count("sub_area").alias("sub_areas"),
        F.max("rows").alias("max_sub_area_rows"),
    )


# Runners: read the input tables of one data folder and return the job's result.


def run_dedupe_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_report_rows(Tables(spark, data_dir).daily_reports)


def run_latest_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_report_lines(Tables(spark, data_dir).daily_reports)


def run_normalize_report_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_report_names(Tables(spark, data_dir).daily_reports)


def run_report_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_date_parsing(Tables(spark, data_dir).daily_reports)


def run_period_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_reports(Tables(spark, data_dir).daily_reports)


def run_reports_for_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports_for_entities(t.daily_reports, t.county_crosswalk)


def run_active_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_reconciliation(Tables(spark, data_dir).daily_reports)


def run_report_latency_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_latency_by_state(Tables(spark, data_dir).daily_reports)


def run_duplicate_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_report_summary(Tables(spark, data_dir).daily_reports)


def run_population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return population_coverage(all_county_daily_totals(t.daily_reports), t.county_population, t.county_crosswalk)


def run_coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return coverage_by_state(all_county_daily_totals(t.daily_reports), t.county_crosswalk)


def run_sub_area_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sub_area_daily_changes(Tables(spark, data_dir).daily_reports)


def run_hot_jurisdiction_skew_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_jurisdiction_skew_totals(Tables(spark, data_dir).daily_reports)
