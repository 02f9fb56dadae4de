"""Reports over the per-jurisdiction trend table: rankings, incidence, growth, anomalies.

Every window here is partitioned by a jurisdiction, a state-day or a report day, so no
window runs as one global partition, and every ranking is computed where the data lies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.plans.jurisdictions import (
    KEYS,
    MEASURES,
    all_county_daily_totals,
    all_county_trend_columns,
    changes_only,
    weekly_new_cases,
)
from countywise.sources.tables import Tables

def _day_number(col: str = "report_date"):
    """Days since 1970-01-01, so a calendar range can be a window range."""
    return F.unix_date(F.col(col))


def top_counties_by_trailing_rate(trends: DataFrame, k: int = 10) -> DataFrame:
    """Per report day, the ``k`` jurisdictions with the highest trailing mean rate change.

    Spark plans the rank filter as a window group limit, so each task keeps only its
    top ``k`` per day before the shuffle.
    """
    rows = trends.where(F.col("population").isNotNull() & (F.col("population") != 0))
    w = Window.partitionBy("report_date").orderBy(
        F.col("mean_confirmed_per_m").desc(), F.col("admin2").asc(), F.col("province_state").asc()
    )
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("report_date", "rank", "admin2", "province_state", "mean_confirmed_per_m")


def county_rank_in_state(trends: DataFrame) -> DataFrame:
    """Rank (ties share, next skips) of each jurisdiction's rate within its state and day."""
    rows = trends.where(F.col("confirmed_per_m").isNotNull())
    part = Window.partitionBy("province_state", "report_date")
    w = part.orderBy(F.col("confirmed_per_m").desc())
    return rows.select(
        *KEYS,
        "report_date",
        "confirmed_per_m",
        F.rank().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(part).cast("int").alias("of"),
    )


def peak_week_per_county(weekly: DataFrame) -> DataFrame:
    """Each jurisdiction's week with the most new cases (earliest on ties)."""
    # struct order: most new cases first, then the earliest week (largest distance to a far date)
    best = F.max(
        F.struct(
            F.col("new_confirmed"),
            F.datediff(F.lit("9999-12-31").cast("date"), F.col("week_start")).alias("_earliness"),
            F.col("week_start"),
        )
    )
    return weekly.groupBy(*KEYS).agg(
        best.alias("_best"),
        F.sum("new_confirmed").alias("total_confirmed"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
    ).select(
        *KEYS,
        F.col("_best.week_start").alias("peak_week_start"),
        F.col("_best.new_confirmed").alias("peak_new_confirmed"),
        "total_confirmed",
        "weeks",
    )


def rolling_14day_incidence(trends: DataFrame, days: int = 14, per: int = 100_000) -> DataFrame:
    """New cases over the calendar days ending on each report day, per ``per`` residents."""
    w = Window.partitionBy(*KEYS).orderBy(_day_number()).rangeBetween(-(days - 1), 0)
    new = F.sum("change_confirmed").over(w)
    pop = F.col("population")
    return trends.select(
        *KEYS,
        "report_date",
        new.alias("new_14d"),
        F.when(pop.isNotNull() & (pop != 0), new.cast("double") * per / pop.cast("double")).alias("incidence"),
    )


def week_over_week_growth(weekly: DataFrame) -> DataFrame:
    """Each week's new cases against the calendar week seven days earlier."""
    w = Window.partitionBy(*KEYS).orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_new = F.lag("new_confirmed").over(w)
    with_prev = weekly.select(
        *KEYS,
        "week_start",
        "new_confirmed",
        F.when(prev_week == F.date_sub("week_start", 7), prev_new).alias("prev_new_confirmed"),
    )
    growth = F.when(
        F.col("prev_new_confirmed") > 0,
        F.col("new_confirmed").cast("double") / F.col("prev_new_confirmed").cast("double") - 1.0,
    )
    return with_prev.withColumn("growth", growth)


def first_case_dates(totals: DataFrame) -> DataFrame:
    """First report, first confirmed case and first death per jurisdiction."""
    return totals.groupBy(*KEYS).agg(
        F.min("report_date").alias("first_report"),
        F.min(F.when(F.col("confirmed") > 0, F.col("report_date"))).alias("first_case"),
        F.min(F.when(F.col("deaths") > 0, F.col("report_date"))).alias("first_death"),
    )


def case_fatality_latest(totals: DataFrame) -> DataFrame:
    """Deaths per confirmed case on each jurisdiction's latest report day."""
    latest = F.max_by(F.struct("report_date", "confirmed", "deaths"), "report_date")
    r = totals.groupBy(*KEYS).agg(latest.alias("_l")).select(*KEYS, "_l.*")
    fatality = F.when(
        F.col("confirmed").isNotNull() & (F.col("confirmed") != 0) & F.col("deaths").isNotNull(),
        F.col("deaths").cast("double") / F.col("confirmed").cast("double"),
    )
    return r.withColumn("fatality", fatality)


def doubling_time_fit(totals: DataFrame, days: int = 14, min_points: int = 7) -> DataFrame:
    """Least-squares growth rate of ln(confirmed) over each report day's trailing window.

    The slope comes from running sums over a calendar-range window and does not depend on
    where days are counted from; they count from the jurisdiction's first, since squares of
    large day numbers would cost digits.
    """
    since_first = _day_number() - F.min(_day_number()).over(Window.partitionBy(*KEYS))
    rows = totals.where(F.col("confirmed") > 0).select(
        *KEYS, "report_date", since_first.cast("double").alias("x"), F.ln(F.col("confirmed")).alias("y")
    )
    w = Window.partitionBy(*KEYS).orderBy(_day_number()).rangeBetween(-(days - 1), 0)
    sums = rows.select(
        *KEYS,
        "report_date",
        F.count(F.lit(1)).over(w).alias("n"),
        F.sum("x").over(w).alias("sx"),
        F.sum("y").over(w).alias("sy"),
        F.sum(F.col("x") * F.col("y")).over(w).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).over(w).alias("sxx"),
        (F.max("y").over(w) == F.min("y").over(w)).alias("_flat"),
    )
    n = F.col("n").cast("double")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / den
    # a window of identical totals has slope exactly 0; the running-sum formula would
    # leave rounding noise there and turn "no growth" into a huge doubling time
    fitted = F.when(F.col("_flat"), F.lit(0.0)).when(den != 0, slope)
    out = sums.where(F.col("n") >= min_points).select(
        *KEYS, "report_date", fitted.alias("slope"), F.col("n").cast("int").alias("points")
    )
    return out.select(
        *KEYS,
        "report_date",
        "slope",
        F.when(F.col("slope") > 0, F.lit(math.log(2)) / F.col("slope")).alias("doubling_days"),
        "points",
    )


def anomaly_days(changes: DataFrame, lookback: int = 28, min_rows: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Report days whose confirmed change lies beyond mean +/- 3 SD of the previous 28."""
    w = Window.partitionBy(*KEYS).orderBy("report_date").rowsBetween(-lookback, -1)
    c = F.col("change_confirmed").cast("double")
    base = changes.select(
        *KEYS,
        "report_date",
        "change_confirmed",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg(c).over(w).alias("baseline_mean"),
        F.stddev_pop(c).over(w).alias("baseline_sd"),
    ).where(F.col("_n") >= min_rows)
    hi = F.col("baseline_mean") + sigmas * F.col("baseline_sd")
    lo = F.col("baseline_mean") - sigmas * F.col("baseline_sd")
    direction = F.when(F.col("change_confirmed") > hi, F.lit("high")).when(F.col("change_confirmed") < lo, F.lit("low"))
    return base.withColumn("direction", direction).where(F.col("direction").isNotNull()).drop("_n")


def hotspot_days(incidence: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Per state and day: jurisdictions at or above an incidence threshold, of all rated."""
    rated = incidence.where(F.col("incidence").isNotNull())
    return rated.groupBy("province_state", "report_date").agg(
        F.count(F.when(F.col("incidence") >= threshold, True)).alias("hot"),
        F.count(F.lit(1)).alias("of"),
        F.max("incidence").alias("max_incidence"),
    )


def approx_reporting_counties(totals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of reporting jurisdictions per day, with exact row counts."""
    return totals.groupBy("report_date").agg(
        F.approx_count_distinct(F.xxhash64(*KEYS), rsd).alias("approx_jurisdictions"),
        F.sum("rows").alias("exact_rows"),
    )


def approx_rate_percentiles(trends: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the trailing mean rate change per day."""
    rows = trends.where(F.col("population").isNotNull() & (F.col("population") > 0))
    q = F.percentile_approx(F.col("mean_confirmed_per_m").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("report_date").agg(q.alias("_q"), F.count(F.lit(1)).alias("n")).select(
        "report_date", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "n"
    )


def stale_reporters(totals: DataFrame, days: int = 7) -> DataFrame:
    """Jurisdictions silent for more than ``days`` before the latest report day overall."""
    last = totals.groupBy(*KEYS).agg(F.max("report_date").alias("last_report"))
    # the latest day overall is a scalar subquery, computed once and read by every task
    as_of = totals.agg(F.max("report_date")).scalar()
    r = last.withColumn("as_of", as_of)
    silent = F.datediff("as_of", "last_report")
    return r.where(silent > days).select(*KEYS, "last_report", "as_of", silent.cast("int").alias("days_silent"))


def reporting_gaps(totals: DataFrame) -> DataFrame:
    """Runs of missing calendar days between a jurisdiction's first and last report."""
    w = Window.partitionBy(*KEYS).orderBy("report_date")
    prev = F.lag("report_date").over(w)
    r = totals.select(*KEYS, "report_date", prev.alias("_prev"))
    gap = F.datediff("report_date", "_prev") - 1
    return r.where(gap >= 1).select(
        *KEYS,
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("report_date", 1).alias("gap_end"),
        gap.cast("int").alias("days"),
    )


def negative_revision_days(changes: DataFrame, measures=("confirmed", "deaths", "recovered")) -> DataFrame:
    """Jurisdiction days where a running total fell, one row per measure, with the drop."""
    stacked = changes.select(
        *KEYS,
        "report_date",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(f"prev_{m}").alias("previous"),
                        F.col(m).alias("current"),
                        F.col(f"change_{m}").alias("change"),
                    )
                    for m in measures
                ]
            )
        ).alias("_m"),
    ).select(*KEYS, "report_date", "_m.*")
    return stacked.where(F.col("change") < 0).select(
        *KEYS, "report_date", "measure", "previous", "current", (F.col("previous") - F.col("current")).alias("drop")
    )


def unassigned_share(totals: DataFrame) -> DataFrame:
    """Share of each state's daily confirmed total filed under unassigned entries."""
    a2 = F.col("admin2")
    unassigned = (a2 == "unassigned") | a2.startswith("out of ")
    r = totals.groupBy("province_state", "report_date").agg(
        F.coalesce(F.sum("confirmed"), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(unassigned, F.col("confirmed"))), F.lit(0)).alias("unassigned"),
    )
    return r.withColumn(
        "share", F.when(F.col("total") != 0, F.col("unassigned").cast("double") / F.col("total").cast("double"))
    )


# Runners: read the input tables of one data folder and return the job's result.


def _trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trends of the confirmed cases, the only measure that the reports over trends use."""
    t = Tables(spark, data_dir)
    return all_county_trend_columns(t.daily_reports, t.county_population, t.county_crosswalk, measures=["confirmed"])


def _totals(spark: SparkSession, data_dir: str, measures: list[str] = MEASURES) -> DataFrame:
    return all_county_daily_totals(Tables(spark, data_dir).daily_reports, measures)


def _weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_new_cases(changes_only(_totals(spark, data_dir)))


def run_top_counties_by_trailing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_counties_by_trailing_rate(_trends(spark, data_dir))


def run_county_rank_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_rank_in_state(_trends(spark, data_dir))


def run_peak_week_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_week_per_county(_weekly(spark, data_dir))


def run_rolling_14day_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_14day_incidence(_trends(spark, data_dir))


def run_week_over_week_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return week_over_week_growth(_weekly(spark, data_dir))


def run_first_case_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_case_dates(_totals(spark, data_dir))


def run_case_fatality_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_fatality_latest(_totals(spark, data_dir))


def run_doubling_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return doubling_time_fit(_totals(spark, data_dir, ["confirmed"]))


def run_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_days(changes_only(_totals(spark, data_dir, ["confirmed"]), ["confirmed"]))


def run_hotspot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspot_days(rolling_14day_incidence(_trends(spark, data_dir)))


def run_approx_reporting_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_reporting_counties(_totals(spark, data_dir))


def run_approx_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_rate_percentiles(_trends(spark, data_dir))


def run_stale_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_reporters(_totals(spark, data_dir))


def run_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_gaps(_totals(spark, data_dir))


def run_negative_revision_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_revision_days(changes_only(_totals(spark, data_dir)))


def run_unassigned_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return unassigned_share(_totals(spark, data_dir, ["confirmed"]))
