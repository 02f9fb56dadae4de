"""Checks and retention over the manifest of published snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.functions.dates import stamp_from_name
from countywise.sources.tables import Tables


def manifest_stamp_check(manifest: DataFrame) -> DataFrame:
    """Whether each manifest row's date, time and snapshot name agree with one run stamp."""
    rows = manifest.groupBy("run_date", "run_time", "dbtable").agg(F.count(F.lit(1)).alias("copies"))
    r = rows.withColumn("stamp", stamp_from_name("dbtable"))
    # the name's own digits are compared as text, so no time zone plays a part
    day = F.regexp_replace("run_date", "-", "")
    consistent = (
        F.col("stamp").isNotNull()
        & F.col("run_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & (F.right("dbtable", F.lit(13)) == F.concat(day, F.lit("_"), F.col("run_time")))
    )
    return r.select(
        "run_date", "run_time", "dbtable", "stamp", F.coalesce(consistent, F.lit(False)).alias("consistent"), "copies"
    )


def snapshot_retention(manifest: DataFrame) -> DataFrame:
    """Keep the latest snapshot of each run day; the others may be removed."""
    names = manifest.select("dbtable").distinct().withColumn("stamp", stamp_from_name("dbtable"))
    w = Window.partitionBy(F.to_date("stamp")).orderBy(F.col("stamp").desc(), F.col("dbtable").asc())
    action = (
        F.when(F.col("stamp").isNull(), F.lit("unknown"))
        .when(F.row_number().over(w) == 1, F.lit("keep"))
        .otherwise(F.lit("drop"))
    )
    return names.select("dbtable", "stamp", action.alias("action"))


def run_manifest_stamp_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_stamp_check(Tables(spark, data_dir).run_manifest)


def run_snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_retention(Tables(spark, data_dir).run_manifest)
