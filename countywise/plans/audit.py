"""Audit of published snapshots: do their tables still hold what was published?

A snapshot shows the trends as of its run time. All run times are recomputed together: the
reports are scanned once, a day's totals are kept as the states they went through, and
every run time picks the state that held. The tables are then compared with that as
multisets of whole rows, so a row that is doubled, missing or changed shows up, whatever
the row counts say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.functions.dates import date_from_parts, stamp_from_name
from countywise.operators.windows import COUNTY_NAMES, add_trends
from countywise.plans.population import entity_denominators
from countywise.plans.regional import KEYS, period_entity_rows, published_trends, regional_trends
from countywise.sources.sinks import read_snapshots
from countywise.spec import TrendSpec

#: Later than any load: the trends as of then are those over all reports.
END_OF_TIME = "9999-12-31 00:00:00"


def trends_at_times(
    reports: DataFrame, entities: DataFrame, times: DataFrame, spec: TrendSpec = TrendSpec()
) -> DataFrame:
    """The regional trends as of each time in ``times`` (column ``as_of``), in one scan.

    Returns ``as_of`` and the published trend columns. Equal to filtering the reports by
    load time for every time and computing the trends of each. The distinct times travel with
    the plan as one array, eight bytes per published run.
    """
    loads = period_entity_rows(reports, entities, spec).groupBy(
        F.col("_e_admin2").alias("admin2"),
        F.col("_e_state").alias("province_state"),
        date_from_parts("year", "month", "day").alias("report_date"),
        "population",
        F.col("ingested_at").cast("timestamp_ntz").alias("_from"),
    ).agg(*[F.sum(m).alias(m) for m in spec.measures])
    day = Window.partitionBy(*KEYS, "report_date").orderBy("_from")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = loads.withColumns(
        {"_until": F.lead("_from").over(day), **{m: F.sum(m).over(so_far) for m in spec.measures}}
    )
    run_times = times.agg(F.collect_set(F.col("as_of").cast("timestamp_ntz"))).scalar()
    held = F.filter("_times", lambda t: (t >= F.col("_from")) & (F.col("_until").isNull() | (t < F.col("_until"))))
    shown = states.withColumn("_times", run_times).withColumn("as_of", F.explode(held)).drop("_from", "_until", "_times")
    trends = add_trends(
        shown, ["as_of", *KEYS], "report_date", list(spec.measures), "population", COUNTY_NAMES, spec.scale, spec.preceding
    )
    return published_trends(trends, carry=["as_of"])


def audit_snapshots(
    runs: DataFrame,
    tables: DataFrame,
    reports: DataFrame,
    entities: DataFrame,
    present: DataFrame,
    spec: TrendSpec = TrendSpec(),
) -> DataFrame:
    """Compare every published snapshot with a recomputation as of its run time.

    ``runs`` has the ``dbtable`` names published, ``tables`` the rows of all snapshot tables with
    their ``dbtable``, and ``present`` the ``dbtable`` of every table that exists, empty ones
    included. Returns per distinct name: ``rows``, ``first_date``, ``last_date``,
    ``expected_rows``, ``differs`` (the table isn't exactly the expected rows, each once) and
    ``outdated_rows`` (rows that today's trends no longer hold). A name without a valid run
    time or without a table has NULL in all of them.
    """
    names = runs.select("dbtable").distinct().withColumn("as_of", stamp_from_name("dbtable"))
    timed = names.where("as_of is not null")
    end = F.lit(END_OF_TIME).cast("timestamp_ntz").alias("as_of")
    times = timed.select("as_of").unionByName(timed.sparkSession.range(1).select(end))
    trends = trends_at_times(reports, entities, times, spec)
    columns = [c for c in trends.columns if c != "as_of"]
    # today's trends belong to no table: they stay with a NULL name
    due = trends.join(timed, "as_of", "left").select("dbtable", *columns, F.lit(0).alias("_held"), F.lit(1).alias("_due"))
    held = tables.select("dbtable", *columns, F.lit(1).alias("_held"), F.lit(0).alias("_due"))
    rows = due.unionByName(held).groupBy("dbtable", *columns).agg(F.sum("_held").alias("_held"), F.sum("_due").alias("_due"))
    current = F.max(F.col("dbtable").isNull()).over(Window.partitionBy(*columns))
    day = F.when(F.col("_held") > 0, F.to_date(F.substring("date", 1, 10)))
    found = (
        rows.withColumn("_current", current)
        .where("dbtable is not null")
        .groupBy("dbtable")
        .agg(
            F.sum("_held").alias("rows"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.sum("_due").alias("expected_rows"),
            F.max(F.col("_held") != F.col("_due")).alias("differs"),
            F.sum(F.when(~F.col("_current"), F.col("_held")).otherwise(0)).alias("outdated_rows"),
        )
    )
    exists = timed.join(present.select("dbtable").distinct(), "dbtable", "left_semi").select(
        "dbtable", F.lit(True).alias("_exists")
    )
    audited = names.join(exists, "dbtable", "left").join(found, "dbtable", "left")

    def known(name: str, default: object):
        return F.when(F.col("_exists"), F.coalesce(name, F.lit(default))).alias(name)

    return audited.select(
        "dbtable",
        known("rows", 0),
        F.when(F.col("_exists"), F.col("first_date")).alias("first_date"),
        F.when(F.col("_exists"), F.col("last_date")).alias("last_date"),
        known("expected_rows", 0),
        known("differs", False),
        known("outdated_rows", 0),
    )


def audit_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    manifest: DataFrame,
    reports: DataFrame,
    population: DataFrame,
    crosswalk: DataFrame,
    spec: TrendSpec = TrendSpec(),
) -> DataFrame:
    """Audit the snapshot folders of a warehouse that the manifest names."""
    entities = entity_denominators(population, crosswalk, spec.rules)
    tables, present = read_snapshots(spark, warehouse_dir, regional_trends(reports, entities, spec).schema)
    return audit_snapshots(manifest, tables, reports, entities, present, spec)
