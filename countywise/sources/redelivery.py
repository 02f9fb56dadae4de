"""Daily files that a source delivers again: their rows are replaced, never added up.

A redelivery writes only the new rows of its files and lays them over the stored table, and all
its replacements count at once: readers see either the old or the new rows of a file, and after
a stop the same call is made again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.sources.bucket_store import BucketStore
from countywise.sources.report_lines import parse_report_lines, quarantine_report_lines
from countywise.sources.tables import REPORT_COLUMNS, SCHEMAS


def report_store(spark: SparkSession, table_dir: str, buckets: int = 1) -> BucketStore:
    """The stored table of loaded reports in a folder; it need not exist yet.

    With one bucket its rows are written as they come, without a shuffle.
    """
    file = ("source_file",)
    return BucketStore(spark, table_dir.rstrip("/"), SCHEMAS["daily_reports"], file, buckets, replaces=file, few=True)


def redelivered_rows(lines: DataFrame, registry: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The loadable lines of raw files as report rows; lines repeated within one path count once.

    ``source_file`` is the part of the path after its last slash. Columns that raw files lack are NULL.
    """
    rows = parse_report_lines(lines, registry).drop("line_no").dropDuplicates()
    given = rows.withColumns(
        {
            "source_file": F.substring_index("path", "/", -1),
            "ingested_at": F.lit(str(loaded_at)).cast("timestamp_ntz"),
            **{part: F.date_format("report_date", p) for part, p in (("year", "yyyy"), ("month", "MM"), ("day", "dd"))},
        }
    )
    empty = rows.sparkSession.createDataFrame([], SCHEMAS["daily_reports"])
    return empty.unionByName(given.drop("path", "report_date"), allowMissingColumns=True).select(*REPORT_COLUMNS)


def replace_redelivered_files(
    store: BucketStore, lines: DataFrame, registry: DataFrame, quarantine_dir: str, loaded_at: dt.datetime
) -> DataFrame:
    """Replace the stored rows of exactly the files in ``lines``; return the whole table.

    A file is known by its name, whatever its path. One without any loadable line replaces nothing;
    one that the table lacks is added. Lines that can't be loaded go to a new folder below
    ``quarantine_dir`` with the reason. Calling again with the same lines gives the same rows.
    """
    quarantine_report_lines(lines, registry).write.parquet(f"{quarantine_dir.rstrip('/')}/{uuid.uuid4().hex}")
    new = redelivered_rows(lines, registry, loaded_at).persist()
    if not new.isEmpty():
        store.lay_over(new, loaded_at)
    new.unpersist()
    return store.read()
