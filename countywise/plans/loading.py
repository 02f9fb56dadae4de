"""Jobs that read raw daily files and load report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countywise.settings import fresh_dir
from countywise.sources import report_lines
from countywise.sources.loads import load_daily_reports_partitioned, resume_report_load
from countywise.sources.tables import Tables


def run_parse_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return report_lines.parse_report_lines(t.report_lines, t.state_registry)


def run_quarantine_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return report_lines.quarantine_report_lines(t.report_lines, t.state_registry)


def run_report_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return report_lines.report_file_summary(t.report_lines, t.state_registry)


def run_province_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return report_lines.province_name_resolution(t.report_lines, t.state_registry)


def run_load_daily_reports_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load into a fresh folder below the shared root and return the table read back."""
    out = fresh_dir(spark, "load_daily_reports_partitioned")
    reports = Tables(spark, data_dir).daily_reports
    return load_daily_reports_partitioned(reports, f"{out}/reports", f"{out}/quarantine")


def run_resume_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into a fresh folder below the shared root."""
    t = Tables(spark, data_dir)
    return resume_report_load(spark, t.report_lines, t.state_registry, fresh_dir(spark, "resume_report_load"))
