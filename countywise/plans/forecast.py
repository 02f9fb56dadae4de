"""Next-week case forecast per jurisdiction from its recent daily increments.

Daily new cases are the day-over-day changes of the confirmed totals, with downward
revisions counted as zero. They are spiky: restated lines and late sub-area lines put
several days' cases on one report day. The forecast is therefore seven times the median
daily increment over the jurisdiction's last 14 calendar days of reports, a level that
one spike cannot move. On held-out weeks of the report data it is markedly closer than
repeating the last week's cases or extending a least-squares line through recent days.
Each jurisdiction's window holds at most 14 rows, so the exact median is a grouped
aggregate over a bounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.plans.jurisdictions import KEYS, all_county_daily_totals, changes_only
from countywise.sources.tables import Tables


def next_week_case_forecast(totals: DataFrame, history_days: int = 14, horizon: int = 7) -> DataFrame:
    """Forecast of new confirmed cases over the ``horizon`` days after each latest report."""
    changes = changes_only(totals, ["confirmed"])
    last = F.max("report_date").over(Window.partitionBy(*KEYS))
    recent = changes.withColumn("_last", last).where(F.datediff("_last", "report_date") < history_days)
    daily_new = F.greatest(F.col("change_confirmed"), F.lit(0)).cast("double")
    in_last_week = F.datediff("_last", "report_date") < horizon
    r = recent.groupBy(*KEYS).agg(
        F.max("_last").alias("as_of"),
        F.sum(F.when(in_last_week, daily_new)).alias("last_week_new"),
        F.median(daily_new).alias("typical_daily_new"),
        F.count(F.lit(1)).cast("int").alias("points"),
    )
    return r.select(
        *KEYS,
        "as_of",
        F.coalesce(F.col("last_week_new"), F.lit(0.0)).alias("last_week_new"),
        "typical_daily_new",
        (F.col("typical_daily_new") * horizon).alias("forecast_next_week"),
        "points",
    )


def run_next_week_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_week_case_forecast(all_county_daily_totals(Tables(spark, data_dir).daily_reports, ["confirmed"]))
