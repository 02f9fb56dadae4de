"""Readers for the input tables.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet`` (a file or a folder of
files). Readers select only the columns a job names, so Spark prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_COLUMNS = [
    "fips", "admin2", "province_state", "country_region", "last_update", "lat", "long_",
    "confirmed", "deaths", "recovered", "active", "combined_key", "incident_rate",
    "case_fatality_ratio", "sub_area", "source_file", "ingested_at", "year", "month", "day",
]

POPULATION_COLUMNS = [
    "geo_id", "sumlev", "state", "county", "stname", "ctyname",
    "census2010pop", "popestimate2018", "popestimate2019",
]

CROSSWALK_COLUMNS = ["geo_id", "ctyname", "stname", "admin2", "fips"]

REVISION_COLUMNS = [
    "revision_id", "fips", "admin2", "province_state", "country_region", "report_date",
    "confirmed", "deaths", "recovered", "revised_at", "note",
]

MANIFEST_COLUMNS = ["run_date", "run_time", "dbtable", "registered_at"]

# Declared input schemas. Reading with them skips footer inference and keeps the date
# parts of a year/month/day-partitioned report table as text, as they are stored.
SCHEMAS = {
    "daily_reports": (
        "fips string, admin2 string, province_state string, country_region string, "
        "last_update timestamp_ntz, lat double, long_ double, confirmed bigint, deaths bigint, "
        "recovered bigint, active bigint, combined_key string, incident_rate double, "
        "case_fatality_ratio double, sub_area string, source_file string, "
        "ingested_at timestamp_ntz, year string, month string, day string"
    ),
    "county_population": (
        "geo_id bigint, sumlev string, state string, county string, stname string, ctyname string, "
        "census2010pop bigint, popestimate2018 bigint, popestimate2019 bigint"
    ),
    "county_crosswalk": (
        "geo_id bigint, ctyname string, stname string, admin2 string, fips string"
    ),
    "report_revisions": (
        "revision_id bigint, fips string, admin2 string, province_state string, country_region string, "
        "report_date date, confirmed bigint, deaths bigint, recovered bigint, "
        "revised_at timestamp_ntz, note string"
    ),
    "report_lines": (
        "path string, line_no int, line string"),
    "state_registry": (
        "state_name string, state_code string, state_fips string, country_region string, "
        "aliases array<string>, is_territory boolean"
    ),
    "run_manifest": (
        "run_date string, run_time string, dbtable string, registered_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    """Scan one input table, keeping only ``columns`` when given."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(table_path(data_dir, name))
    missing = [c for c in (columns or []) if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select(*columns) if columns else df


def require_tables(spark: SparkSession, columns: dict[str, list[str]]) -> None:
    """Check that catalog tables exist and have their columns; an error names all that is missing."""
    missing = []
    for name, needed in columns.items():
        if not spark.catalog.tableExists(name):
            missing.append(f"table {name}")
            continue
        found = {c.lower() for c in spark.table(name).columns}
        missing += [f"column {c} of table {name}" for c in needed if c.lower() not in found]
    if missing:
        raise ValueError("the catalog lacks " + ", ".join(missing))


def scan_table(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a table registered in the session catalog, keeping only ``columns``."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


class Tables:
    """The input tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str, columns: list[str]) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns)

    @property
    def daily_reports(self) -> DataFrame:
        return self._read("daily_reports", REPORT_COLUMNS)

    @property
    def county_population(self) -> DataFrame:
        return self._read("county_population", POPULATION_COLUMNS)

    @property
    def county_crosswalk(self) -> DataFrame:
        return self._read("county_crosswalk", CROSSWALK_COLUMNS)

    @property
    def report_revisions(self) -> DataFrame:
        return self._read("report_revisions", REVISION_COLUMNS)

    @property
    def report_lines(self) -> DataFrame:
        return self._read("report_lines", ["path", "line_no", "line"])

    @property
    def state_registry(self) -> DataFrame:
        return self._read(
            "state_registry",
            ["state_name", "state_code", "state_fips", "country_region", "aliases", "is_territory"],
        )

    @property
    def run_manifest(self) -> DataFrame:
        return self._read("run_manifest", MANIFEST_COLUMNS)
