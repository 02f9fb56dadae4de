"""Files of a report stream may arrive in any order and more than once."""

from __future__ import annotations

from pyspark.sql import functions as F

from countywise.plans.jurisdictions import all_county_daily_totals
from countywise.plans.manifest import manifest_stamp_check
from countywise.plans.quality import sub_area_daily_changes
from countywise.sources.tables import Tables


def _loads(reports, feed, bounds):
    """Write the rows loaded between neighbouring bounds as one file each, in the order given."""
    for i, (low, high) in enumerate(bounds):
        part = reports.where((F.col("ingested_at") >= low) & (F.col("ingested_at") < high))
        part.coalesce(1).write.parquet(f"{feed}/{i}-{low}")


QUARTERS = [("2020-01-01", "2020-05-01"), ("2020-05-01", "2020-08-01"), ("2020-08-01", "2020-11-01"), ("2020-11-01", "2030-01-01")]


def test_sub_areas_of_unnamed_and_foreign_rows_count(spark, small_dir):
    reports = Tables(spark, small_dir).daily_reports
    base = {"year": "2020", "month": "4", "source_file": "f", "sub_area": "x", "deaths": 0}
    rows = [
        base | {"day": "1", "admin2": None, "province_state": "P", "country_region": "US", "confirmed": 3},
        base | {"day": "2", "admin2": None, "province_state": "P", "country_region": "US", "confirmed": 5},
        base | {"day": "1", "admin2": "A", "province_state": "Q", "country_region": "Elsewhere", "confirmed": 7},
    ]
    made = spark.createDataFrame([{c: r.get(c) for c in reports.columns} for r in rows], reports.schema)
    got = {(r.admin2, str(r.report_date), r.confirmed, r.change_confirmed) for r in sub_area_daily_changes(made).collect()}
    assert got == {(None, "2020-04-01", 3, 0), (None, "2020-04-02", 5, 2), ("a", "2020-04-01", 7, 0)}


def test_stamps_agree_in_any_session_zone(spark):
    rows = [("2021-03-14", "0230", "t_20210314_0230"), ("2021-03-14", "230", "t_20210314_0230"), ("2021-03-15", "0230", "t_20210314_0230")]
    manifest = spark.createDataFrame(rows, "run_date string, run_time string, dbtable string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = {(r.run_date, r.run_time): r.consistent for r in manifest_stamp_check(manifest).collect()}
            assert got == {rows[0][:2]: True, rows[1][:2]: False, rows[2][:2]: False}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
