"""Small hand-built inputs: every number here is invented for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countywise.sources.tables import CROSSWALK_COLUMNS, POPULATION_COLUMNS, REPORT_COLUMNS

POPULATION_SCHEMA = (
    "geo_id bigint, sumlev string, state string, county string, stname string, ctyname string, "
    "census2010pop bigint, popestimate2018 bigint, popestimate2019 bigint"
)
CROSSWALK_SCHEMA = "geo_id bigint, ctyname string, stname string, admin2 string, fips string"
REPORT_SCHEMA = (
    "fips string, admin2 string, province_state string, country_region string, "
    "last_update timestamp, lat double, long_ double, confirmed bigint, deaths bigint, "
    "recovered bigint, active bigint, combined_key string, incident_rate double, "
    "case_fatality_ratio double, sub_area string, source_file string, ingested_at timestamp, "
    "year string, month string, day string"
)

# (ctyname, stname, popestimate2019, admin2 or None when the unit has no report name)
GOLDEN_UNITS = [
    ("Alexandria city", "Virginia", 160000, "Alexandria"),
    ("Arlington County", "Virginia", 240000, "Arlington"),
    ("District of Columbia", "District of Columbia", 300000, "District of Columbia"),
    ("District of Columbia", "District of Columbia", 400000, "District of Columbia"),
    ("Fairfax County", "Virginia", 1975000, "Fairfax"),
    ("Fairfax city", "Virginia", 25000, "Fairfax"),
    ("Loudoun County", "Virginia", 400000, "Loudoun"),
    ("Montgomery County", "Maryland", 1000000, "Montgomery"),
    ("Montgomery County", "Virginia", 100000, None),
    ("Prince William County", "Virginia", 470000, None),
]

# (admin2, province_state, country_region, year, month, day, confirmed, deaths, recovered)
GOLDEN_REPORTS = [
    ("Fairfax", "Virginia", "US", "2020", "03", "31", 90, 0, 0),
    ("Fairfax", "Virginia", "US", "2020", "04", "01", 60, 1, 0),
    ("Fairfax", "Virginia", "US", "2020", "04", "01", 41, 0, 0),
    ("Fairfax", "Virginia", "US", "2020", "04", "02", 120, 1, 0),
    ("Fairfax", "Virginia", "US", "2020", "04", "03", 150, 3, None),
    ("Fairfax", "Virginia", "US", "2020", "04", "04", 145, 3, 10),
    ("Fairfax", "Virginia", "US", "2020", "04", "05", None, 4, 12),
    ("Fairfax", "Virginia", "US", "2020", "04", "06", 200, 4, 12),
    ("Fairfax", "Virginia", "US", "2020", "04", "08", 260, 7, 20),
    ("Fairfax", "Virginia", "US", "2020", "04", "09", 301, 8, 20),
    ("Fairfax", "Virginia", "US", "2020", "04", "10", 340, 8, 31),
    ("Fairfax", "Virginia", "US", "2020", "04", "11", 400, 10, 40),
    ("Alexandria", "Virginia", "US", "2020", "04", "01", 16, 0, 0),
    ("Arlington", "Virginia", "US", "2020", "04", "01", 24, 0, 0),
    ("Arlington", "Virginia", "US", "2020", "04", "02", 31, 1, 0),
    ("District of Columbia", "District of Columbia", "US", "2020", "04", "01", 70, 7, 14),
    ("Montgomery", "Maryland", "US", "2020", "04", "01", 300, 5, 0),
    ("Montgomery", "Maryland", "US", "2020", "04", "02", 290, 5, 0),
    ("Fairfax city", "Virginia", "US", "2020", "04", "01", 999, 9, 9),
    ("Montgomery", "Virginia", "US", "2020", "04", "01", 999, 9, 9),
    ("Arlington", "Virginia", "Canada", "2020", "04", "01", 999, 9, 9),
    ("Arlington", "Virginia", "US", "2021", "04", "01", 999, 9, 9),
]


def population_df(spark: SparkSession, units=GOLDEN_UNITS) -> DataFrame:
    rows = [
        (i, "050", "51", f"{i:03d}", st, cty, pop, pop, pop)
        for i, (cty, st, pop, _) in enumerate(units)
    ]
    return spark.createDataFrame(rows, POPULATION_SCHEMA).select(*POPULATION_COLUMNS)


def crosswalk_df(spark: SparkSession, units=GOLDEN_UNITS) -> DataFrame:
    rows = {(cty, st, a2) for cty, st, _, a2 in units if a2 is not None}
    data = [(i, cty, st, a2, f"51{i:07d}") for i, (cty, st, a2) in enumerate(sorted(rows))]
    return spark.createDataFrame(data, CROSSWALK_SCHEMA).select(*CROSSWALK_COLUMNS)


def reports_df(spark: SparkSession, reports=GOLDEN_REPORTS) -> DataFrame:
    import datetime as dt

    rows = []
    for i, (a2, ps, cr, y, m, d, c, de, r) in enumerate(reports):
        rows.append(
            (None, a2, ps, cr, None, None, None, c, de, r, None, f"{a2}, {ps}, {cr}", None, None,
             None, f"{m}-{d}-{y}.csv", dt.datetime(2020, 5, 1, 0, 0, i), y, m, d)
        )
    return spark.createDataFrame(rows, REPORT_SCHEMA).select(*REPORT_COLUMNS)
