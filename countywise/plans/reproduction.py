"""Reproduction number: how many people one case infects, per jurisdiction and day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.plans.full_history import unrestated_day_totals
from countywise.plans.jurisdictions import DAY_KEYS, KEYS
from countywise.sources.tables import Tables


def infection_delays(longest: int = 20) -> list[float]:
    """The chance that an infection follows 1, 2, ... days after the case that caused it.

    A gamma-shaped curve with its peak near the third day, scaled to add up to one.
    """
    weights = [s**1.6 * math.exp(-0.56 * s) for s in range(1, longest + 1)]
    return [w / sum(weights) for w in weights]


def reproduction_number(reports: DataFrame, days: int = 7, delays: list[float] | None = None) -> DataFrame:
    """New infections over ``days`` against those that earlier cases made likely.

    New cases are the rise of a jurisdiction's total since its previous one, never below 0 and 0 on
    days without a report; restated lines count once. ``pressure`` adds up, for each day of the
    period, the earlier new cases by the chance that their infections fall on that day. ``r`` is
    ``infections`` / ``pressure``; NULL without pressure.

    An earlier case counts for all days of the period at once, so each row needs only the new
    cases of the days before it, at most as many as the longest delay and the period together.
    """
    delays = delays or infection_delays()
    reach = len(delays) + days - 1
    share = [sum(delays[k - j - 1] for j in range(days) if 1 <= k - j <= len(delays)) for k in range(1, reach + 1)]
    totals = unrestated_day_totals(reports, ["confirmed"]).where("confirmed is not null").select(*DAY_KEYS, "confirmed")
    day = F.datediff("report_date", F.lit("2020-01-01").cast("date"))
    series = Window.partitionBy(*KEYS).orderBy("_day")
    rise = F.greatest(F.col("confirmed") - F.lag("confirmed").over(series), F.lit(0))
    new = totals.withColumn("_day", day).withColumn("_new", F.coalesce(rise, F.lit(0)))
    earlier = F.collect_list(F.struct("_day", "_new")).over(series.rangeBetween(-reach, -1))
    weighed = new.withColumns(
        {"infections": F.sum("_new").over(series.rangeBetween(1 - days, 0)), "_earlier": earlier, "_share": F.lit(share)}
    )
    pressure = F.aggregate(
        "_earlier",
        F.lit(0.0),
        lambda total, case: total + case["_new"] * F.element_at("_share", F.col("_day") - case["_day"]),
    )
    found = weighed.withColumn("pressure", pressure)
    return found.select(*DAY_KEYS, "infections", "pressure", F.try_divide("infections", "pressure").alias("r"))


def run_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return reproduction_number(Tables(spark, data_dir).daily_reports)
