"""Daily totals and trends for every US jurisdiction, and their state and national roll-ups.

A jurisdiction is (admin2, province_state) trimmed, NFC-folded and lower-cased, so case,
outer spaces and Unicode composition do not split one place into several.

Plan shape of the daily totals: one pruned scan; a partial aggregate on the columns needed and
a fingerprint of the whole row (copies collapse inside each map task, so a jurisdiction holding
a large share of the rows is spread by the row hash); a final de-duplicating aggregate; a partial
and final aggregate per jurisdiction-day on the folded name keys. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.functions.dates import date_from_parts
from countywise.functions.names import canonical_name, entity_label
from countywise.functions.rates import difference_or_zero, per_capita
from countywise.operators.aggregates import distinct_rows
from countywise.operators.filters import us_jurisdiction_rows
from countywise.operators.windows import COUNTY_NAMES, add_trends, series_window
from countywise.plans.population import jurisdiction_populations, state_populations
from countywise.sources.tables import Tables

KEYS = ["admin2", "province_state"]
DAY_KEYS = ["admin2", "province_state", "report_date"]
MEASURES = ["confirmed", "deaths", "recovered"]


def dated_rows(reports: DataFrame) -> DataFrame:
    """Report rows whose year, month and day name a real calendar date."""
    return reports.where(date_from_parts("year", "month", "day").isNotNull())


def distinct_jurisdiction_rows(reports: DataFrame, carry: list[str], country: str = "US") -> DataFrame:
    """Distinct, validly dated rows of one country that name a jurisdiction and state.

    Returns the folded names, the report date and the columns in ``carry``. Rows are compared by these
    and one 64-bit hash of the whole row: a jurisdiction's day has too few rows for two to share it.
    """
    rows = dated_rows(us_jurisdiction_rows(reports, country))
    return distinct_rows(rows, [*jurisdiction_keys(), *carry], hashes=1)


def jurisdiction_day_totals(reports: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Sum measures per folded jurisdiction and report date; ``rows`` counts the distinct rows added."""
    rows = distinct_jurisdiction_rows(reports, measures)
    return rows.groupBy(*DAY_KEYS).agg(*[F.sum(m).alias(m) for m in measures], F.count(F.lit(1)).alias("rows"))


def jurisdiction_keys() -> list[Column]:
    """Folded jurisdiction names and report date of a report row.

    They belong in a projection (rather than in grouping expressions), which keeps the
    folding's ASCII fast path lazy, so the Unicode composer only sees non-ASCII names.
    """
    return [
        canonical_name("admin2").alias("admin2"),
        canonical_name("province_state").alias("province_state"),
        date_from_parts("year", "month", "day").alias("report_date"),
    ]


def with_jurisdiction_keys(rows: DataFrame, carry: list[str]) -> DataFrame:
    """Folded jurisdiction names and report date beside the columns in ``carry``."""
    return rows.select(*jurisdiction_keys(), *carry)


def all_county_daily_totals(reports: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Daily summed running totals for every US jurisdiction; copies of a row count once.

    Rows are told apart by all their columns, whatever the measures; naming only those a result
    needs keeps the others out of every shuffle.
    """
    return jurisdiction_day_totals(reports, measures).select(*DAY_KEYS, *measures, "rows")


def county_series(
    reports: DataFrame, population: DataFrame, crosswalk: DataFrame, measures: list[str] = MEASURES
) -> DataFrame:
    """Daily totals with the jurisdiction's crosswalk-folded population (NULL if none)."""
    totals = all_county_daily_totals(reports, measures)
    pops = jurisdiction_populations(population, crosswalk)
    return totals.join(pops, KEYS, "left")


def all_county_trend_columns(
    reports: DataFrame,
    population: DataFrame,
    crosswalk: DataFrame,
    preceding: int = 7,
    measures: list[str] = MEASURES,
) -> DataFrame:
    """Every generated trend column for every US jurisdiction and report day."""
    series = county_series(reports, population, crosswalk, measures)
    return add_trends(series, KEYS, "report_date", measures, "population", COUNTY_NAMES, preceding=preceding)


def all_county_rates(trends: DataFrame) -> DataFrame:
    return trends.select(*DAY_KEYS, "population", "confirmed_per_m", "deaths_per_m", "recovered_per_m")


def all_county_changes(trends: DataFrame) -> DataFrame:
    cols = []
    for m in MEASURES:
        cols += [f"prev_{m}", f"change_{m}"]
    for m in MEASURES:
        cols += [f"prev_{m}_per_m", f"change_{m}_per_m"]
    return trends.select(*DAY_KEYS, *cols)


def all_county_trailing_means(trends: DataFrame) -> DataFrame:
    return trends.select(*DAY_KEYS, *[f"mean_{m}_per_m" for m in MEASURES])


def all_county_trends(trends: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The full per-jurisdiction trend table in its published column order, after columns in ``carry``."""
    return trends.select(
        *(carry or []),
        "admin2",
        "province_state",
        entity_label("admin2", "province_state").alias("county"),
        "report_date",
        *MEASURES,
        "population",
        *[f"{m}_per_m" for m in MEASURES],
        *[f"change_{m}" for m in MEASURES],
        *[f"change_{m}_per_m" for m in MEASURES],
        *[f"mean_{m}_per_m" for m in MEASURES],
    )


def state_daily_totals(county_totals: DataFrame) -> DataFrame:
    """Per state and date: sums over the jurisdictions that reported that day."""
    return county_totals.groupBy("province_state", "report_date").agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("jurisdictions")
    )


def national_daily_totals(county_totals: DataFrame) -> DataFrame:
    """Daily US totals with the change from the preceding date present.

    The lag runs over one row per date after aggregation, a series whose length is the
    number of report days, so the single ordered window is bounded by the calendar.
    """
    daily = county_totals.groupBy("report_date").agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("jurisdictions")
    )
    w = Window.orderBy("report_date")
    return daily.select(
        "report_date",
        *MEASURES,
        difference_or_zero("confirmed", F.lag("confirmed").over(w)).alias("change_confirmed"),
        "jurisdictions",
    )


def state_trends(county_totals: DataFrame, population: DataFrame, preceding: int = 7) -> DataFrame:
    """Rates, changes and eight-row trailing means at state level."""
    states = state_daily_totals(county_totals).join(state_populations(population), "province_state", "left")
    measures = ["confirmed", "deaths"]
    t = add_trends(states, ["province_state"], "report_date", measures, "population", COUNTY_NAMES, preceding=preceding)
    return t.select(
        "province_state", "report_date", "population", "confirmed", "confirmed_per_m", "deaths_per_m",
        "change_confirmed_per_m", "change_deaths_per_m", "mean_confirmed_per_m", "mean_deaths_per_m",
    )


def country_daily_totals(reports: DataFrame) -> DataFrame:
    """Per country (exact) and date over all distinct validly dated rows."""
    day = date_from_parts("year", "month", "day").alias("report_date")
    rows = distinct_rows(dated_rows(reports), ["country_region", day, *MEASURES])
    return rows.groupBy("country_region", "report_date").agg(*[F.sum(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("rows"))


def weekly_new_cases(trends: DataFrame) -> DataFrame:
    """New cases and deaths per jurisdiction and Monday-started calendar week."""
    return trends.groupBy(*KEYS, F.date_trunc("week", "report_date").cast("date").alias("week_start")).agg(
        F.sum("change_confirmed").alias("new_confirmed"),
        F.sum("change_deaths").alias("new_deaths"),
        F.count(F.lit(1)).cast("int").alias("report_days"),
    )


def changes_only(totals: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Previous values and changes of totals, without rates (no population needed)."""
    w = series_window(KEYS, "report_date")
    df = totals.withColumns({f"prev_{m}": F.lag(m).over(w) for m in measures})
    return df.withColumns({f"change_{m}": difference_or_zero(m, f"prev_{m}") for m in measures})


# Runners: read the input tables of one data folder and return the job's result.


def _trends(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return all_county_trend_columns(t.daily_reports, t.county_population, t.county_crosswalk)


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_county_daily_totals(Tables(spark, data_dir).daily_reports)


def run_all_county_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _totals(spark, data_dir)


def run_all_county_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    series = county_series(t.daily_reports, t.county_population, t.county_crosswalk)
    return series.select(
        *DAY_KEYS, "population", *[per_capita(m, "population").alias(f"{m}_per_m") for m in MEASURES]
    )


def run_all_county_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_county_changes(_trends(spark, data_dir))


def run_all_county_trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_county_trailing_means(_trends(spark, data_dir))


def run_all_county_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_county_trends(_trends(spark, data_dir))


def run_state_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_daily_totals(_totals(spark, data_dir))


def run_national_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return national_daily_totals(_totals(spark, data_dir))


def run_state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return state_trends(all_county_daily_totals(t.daily_reports), t.county_population)


def run_country_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_daily_totals(Tables(spark, data_dir).daily_reports)


def run_weekly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_new_cases(changes_only(_totals(spark, data_dir)))
