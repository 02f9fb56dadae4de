"""The history of corrected daily totals: what each jurisdiction day said, and when.

Two streams of events change a day: rows being loaded, which add to its totals, and
corrections being issued, which replace measures. Merged in time order they give every
value the day ever had, with the period in which it held, so the state of the totals at
any past moment is a filter and no recomputation.

Plan shape: loads are summed per day and load time and corrections reduced to the winner
of each instant before the two meet, so the windows see one row per change of a day,
however many lines a jurisdiction files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.plans.jurisdictions import DAY_KEYS, MEASURES, distinct_jurisdiction_rows
from countywise.plans.revisions import applicable_revisions
from countywise.sources.tables import Tables


def daily_totals_history(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per jurisdiction, day and unbroken period with the same three totals.

    ``valid_from`` is the load or correction time that began the period and ``valid_to`` the
    start of the day's next period (NULL: it still holds). Periods leave no gaps. A load or
    correction that changes no total begins none. Rows without a load time belong to no
    moment and are left out.
    """
    loaded = distinct_jurisdiction_rows(reports, [*MEASURES, "ingested_at"])
    loads = (
        loaded.where(F.col("ingested_at").isNotNull())
        .groupBy(*DAY_KEYS, F.col("ingested_at").cast("timestamp_ntz").alias("valid_from"))
        .agg(*[F.sum(m).alias(f"_loaded_{m}") for m in MEASURES])
    )
    corrections = (
        applicable_revisions(revisions)
        .where(F.col("revised_at").isNotNull())
        .groupBy(*DAY_KEYS, F.col("revised_at").cast("timestamp_ntz").alias("valid_from"))
        .agg(F.max(F.struct("revision_id", *MEASURES)).alias("_correction"))
    )
    day = Window.partitionBy(*DAY_KEYS).orderBy("valid_from")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = loads.join(corrections, [*DAY_KEYS, "valid_from"], "full").withColumns(
        {
            "_correction": F.last("_correction", ignorenulls=True).over(so_far),
            **{f"_loaded_{m}": F.sum(f"_loaded_{m}").over(so_far) for m in MEASURES},
        }
    )
    states = known.select(
        *DAY_KEYS, "valid_from", *[F.coalesce(f"_correction.{m}", f"_loaded_{m}").alias(m) for m in MEASURES]
    )
    totals = F.struct(*MEASURES)
    begins = states.withColumn("_begins", ~totals.eqNullSafe(F.lag(totals).over(day))).where("_begins")
    return begins.select(*DAY_KEYS, "valid_from", F.lead("valid_from").over(day).alias("valid_to"), *MEASURES)


def totals_at(history: DataFrame, when: Column) -> DataFrame:
    """The corrected totals as they stood at one moment (a time without zone)."""
    holds = (F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when))
    return history.where(holds).select(*DAY_KEYS, *MEASURES)


def run_daily_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return daily_totals_history(t.daily_reports, t.report_revisions)
