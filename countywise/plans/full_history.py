"""One clean trend series per US jurisdiction over every source of reports.

Loaded reports and raw daily files overlap and both hold restated lines. Each jurisdiction
day takes its totals from the first source that has it, so a day in both counts once;
corrections are applied to those totals, and the trend windows run over the whole series,
across the seam between the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.names import canonical_name
from countywise.operators.filters import us_jurisdiction_rows
from countywise.operators.windows import COUNTY_NAMES, add_trends
from countywise.plans.jurisdictions import (
    DAY_KEYS,
    KEYS,
    MEASURES,
    distinct_jurisdiction_rows,
)
from countywise.plans.population import jurisdiction_populations
from countywise.plans.revisions import applicable_revisions, upsert_revisions, winning_revisions
from countywise.sources.report_lines import parse_report_lines
from countywise.sources.tables import Tables


def unrestated_day_totals(reports: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Daily totals counting, of each sub-area's lines for a day, only those loaded last.

    Identical rows count once; different rows loaded at the same time are parts and add up.
    Lines are summed per load time before the latest is picked, so a restated day needs no
    join back to its rows. Both steps need a sub-area's day together, so it is shuffled once for both.
    """
    rows = distinct_jurisdiction_rows(reports, ["sub_area", "ingested_at", *measures])
    dealt = rows.repartition(*DAY_KEYS, "sub_area")
    per_load = dealt.groupBy(*DAY_KEYS, "sub_area", "ingested_at").agg(*[F.sum(m).alias(m) for m in measures])
    latest = per_load.groupBy(*DAY_KEYS, "sub_area").agg(F.max(F.struct("ingested_at", *measures)).alias("_last"))
    return latest.groupBy(*DAY_KEYS).agg(*[F.sum(f"_last.{m}").alias(m) for m in measures])


def file_day_totals(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Daily totals of the loadable lines of raw files; lines repeated within a file count once."""
    parsed = us_jurisdiction_rows(parse_report_lines(lines, registry)).where(F.col("report_date").isNotNull())
    once = parsed.drop("line_no").dropDuplicates()
    named = once.select(
        canonical_name("admin2").alias("admin2"),
        canonical_name("province_state").alias("province_state"),
        "report_date",
        *MEASURES,
    )
    return named.groupBy(*DAY_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def first_source_totals(sources: dict[str, DataFrame]) -> DataFrame:
    """Stack daily totals, keeping each jurisdiction day from the first source that has it.

    Adds ``source``, the name of the source taken. The choice is a partial aggregate over
    the stacked sources, whose rows are unique per day already.
    """
    stacked = None
    for order, (name, totals) in enumerate(sources.items()):
        part = totals.select(*DAY_KEYS, F.struct(F.lit(order).alias("_order"), F.lit(name).alias("source"), *MEASURES).alias("_t"))
        stacked = part if stacked is None else stacked.unionByName(part)
    taken = stacked.groupBy(*DAY_KEYS).agg(F.min("_t").alias("_t"))
    return taken.select(*DAY_KEYS, "_t.source", *[f"_t.{m}" for m in MEASURES])


def full_history_trends(
    reports: DataFrame,
    lines: DataFrame,
    registry: DataFrame,
    revisions: DataFrame,
    population: DataFrame,
    crosswalk: DataFrame,
    preceding: int = 7,
) -> DataFrame:
    """Corrected totals, rates, changes and trailing means from the first file to the last report.

    ``source`` tells where a day's totals come from: 'reports', else 'files', else (a day that
    only a correction has) 'revisions'. ``revised`` tells whether a correction applied.
    """
    base = first_source_totals({"reports": unrestated_day_totals(reports), "files": file_day_totals(lines, registry)})
    corrected = upsert_revisions(base, winning_revisions(applicable_revisions(revisions)), carry=["source"])
    series = corrected.select(
        *DAY_KEYS, F.coalesce("source", F.lit("revisions")).alias("source"), "revised", *MEASURES
    ).join(jurisdiction_populations(population, crosswalk), KEYS, "left")
    measures = ["confirmed", "deaths"]
    trends = add_trends(series, KEYS, "report_date", measures, "population", COUNTY_NAMES, preceding=preceding)
    return trends.select(
        *DAY_KEYS,
        "source",
        "revised",
        *MEASURES,
        "population",
        *[f"{m}_per_m" for m in measures],
        *[f"change_{m}" for m in measures],
        *[f"change_{m}_per_m" for m in measures],
        *[f"mean_{m}_per_m" for m in measures],
    )


def run_full_history_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return full_history_trends(
        t.daily_reports, t.report_lines, t.state_registry, t.report_revisions, t.county_population, t.county_crosswalk
    )
