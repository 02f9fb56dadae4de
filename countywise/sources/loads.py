"""Loads of report data into partitioned and resumable tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from countywise.functions.dates import date_from_parts, to_int
from countywise.sources.report_lines import PARSED_COLUMNS, parse_report_lines
from countywise.sources.sinks import committed_subfolders
from countywise.sources.tables import REPORT_COLUMNS


def load_daily_reports_partitioned(
    reports: DataFrame, target_dir: str, quarantine_dir: str, mode: str = "overwrite"
) -> DataFrame:
    """Write reports partitioned by year, month and day, with two-digit month and day.

    Rows whose parts name no calendar date go to ``quarantine_dir`` unchanged. Rows are dealt
    by day before the write: a task sorts and writes a bounded amount, however large
    the files it came from, and a day gets few files. Returns the loaded table read back,
    partition columns kept as strings.
    """
    valid = date_from_parts("year", "month", "day").isNotNull()
    padded = reports.where(valid).withColumns(
        {
            "month": F.lpad(to_int("month").cast("string"), 2, "0"),
            "day": F.lpad(to_int("day").cast("string"), 2, "0"),
        }
    )
    parts = ["year", "month", "day"]
    # a day larger than a task should write is split by adaptive execution
    padded.hint("rebalance", *[F.col(p) for p in parts]).write.mode(mode).partitionBy(*parts).parquet(target_dir)
    reports.where(~valid).write.mode(mode).parquet(quarantine_dir)
    return read_partitioned_reports(reports.sparkSession, target_dir, reports.schema)


def read_partitioned_reports(spark: SparkSession, target_dir: str, schema: StructType) -> DataFrame:
    """Read a year/month/day partitioned report table, keeping the parts as text."""
    fields = [f for f in schema.fields if f.name not in ("year", "month", "day")]
    parts = [StructField(n, StringType(), True) for n in ("year", "month", "day")]
    return spark.read.schema(StructType(fields + parts)).parquet(target_dir).select(*REPORT_COLUMNS)


def _committed_load(spark: SparkSession, target_dir: str, schema: StructType) -> DataFrame:
    """Everything in committed load folders: report rows (``part`` is "rows") and paths ("files")."""
    schema = StructType([*schema.fields, StructField("part", StringType())])
    folders = [f for f in committed_subfolders(spark, target_dir) if f.rsplit("/", 1)[-1].startswith("commit=")]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", target_dir).parquet(*folders).select(*schema.names)


def resume_report_load(spark: SparkSession, lines: DataFrame, registry: DataFrame, target_dir: str) -> DataFrame:
    """Load the rows of files not loaded yet into ``target_dir``; return all loaded rows.

    A call is one write into a folder of its own: the parsed rows in one part, the paths of
    all files it read in another, also of files without a row that loads. Spark marks the
    folder complete after all tasks have committed, so rows and paths count together or not
    at all. A stopped call leaves a folder without that mark; it is ignored and its files
    load again. To keep progress during a very large load, call this with some files' lines
    at a time.
    """
    schema = parse_report_lines(lines, registry).schema
    done = _committed_load(spark, target_dir, schema).where("part = 'files'").select("path")
    pending = lines.select("path").distinct().join(done, "path", "left_anti")
    if not pending.isEmpty():
        rows = parse_report_lines(lines.join(done, "path", "left_anti"), registry).withColumn("part", F.lit("rows"))
        files = pending.withColumn("part", F.lit("files"))
        load = rows.unionByName(files, allowMissingColumns=True)
        load.write.partitionBy("part").parquet(f"{target_dir.rstrip('/')}/commit={uuid.uuid4().hex}")
    return _committed_load(spark, target_dir, schema).where("part = 'rows'").select(*PARSED_COLUMNS)
