"""Raw daily CSV files, one row per physical line, parsed into typed report rows.

Three header layouts occur over time: a six-field old layout, the same with latitude
and longitude, and the later FIPS layout whose fields map by name. Parsing stays in the
JVM: a quote-aware split on commas, unquoting, numeric checks and a join to the state
registry. Every non-blank, non-header line ends up either parsed or quarantined with a
reason, never both.

Each line meets its file's header through a join on ``path`` against one header row per
file; that side is one row per file, so adaptive execution broadcasts it, and a file much
larger than the rest is split by its skew-join handling rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywise.functions.dates import parse_wall_clock

# The three header lines, as they appear after removing a byte-order mark and a trailing
# carriage return: layout A (old), B (old with coordinates), C (FIPS layout).
HEADER_A = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
HEADER_B = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude"
HEADER_C = (
    "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,"
    "Confirmed,Deaths,Recovered,Active,Combined_Key"
)

# Accepted Last Update formats, all without a time zone.
LAST_UPDATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "M/d/yy H:mm"]

# Split on commas that are followed by an even number of double quotes, i.e. outside quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_WHOLE_NUMBER = r"^-?[0-9]+$"

PARSED_COLUMNS = [
    "path", "line_no", "report_date", "fips", "admin2", "province_state", "country_region",
    "last_update", "lat", "long_", "confirmed", "deaths", "recovered", "active", "combined_key",
]


def _strip_line(col: Column) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(col, "^﻿", ""), "\r$", "")


def _unquote(field: Column) -> Column:
    """CSV unquoting of one field; an empty field becomes NULL."""
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    value = F.when(field.rlike(r'^".*"$'), inner).otherwise(field)
    return F.when(value != "", value)


def _field(fields: str, i: int) -> Column:
    return F.get(F.col(fields), i)


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per file: its header layout ('A', 'B', 'C' or 'unknown') and field count."""
    header = _strip_line(F.col("line"))
    layout = (
        F.when(header == HEADER_A, F.lit("A"))
        .when(header == HEADER_B, F.lit("B"))
        .when(header == HEADER_C, F.lit("C"))
        .otherwise(F.lit("unknown"))
    )
    return lines.where(F.col("line_no") == 1).select(
        "path", layout.alias("layout"), F.size(F.split(header, ",")).alias("header_fields")
    )


def state_codes(registry: DataFrame) -> DataFrame:
    """Every state code and alias with the state name it stands for."""
    return registry.select(
        F.explode(F.array_distinct(F.array_union(F.array("state_code"), F.col("aliases")))).alias("code"),
        "state_name",
    ).distinct()


def classify_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Every line with its file layout, a kind ('header', 'blank', 'data') and parse result.

    Data lines carry their split fields and, when they cannot be loaded, a ``reason``:
    'field_count', 'bad_number' or 'unknown_state', the first that applies.
    """
    layouts = file_layouts(lines)
    text = _strip_line(F.col("line"))
    kind = F.when(F.col("line_no") == 1, F.lit("header")).when(text == "", F.lit("blank")).otherwise(F.lit("data"))
    tagged = lines.join(layouts, "path", "left").withColumns(
        {"_text": text, "kind": kind}
    )
    raw = F.split(F.col("_text"), _FIELD_SPLIT, -1)
    tagged = tagged.withColumn("_fields", F.transform(raw, _unquote)).withColumn("_n", F.size(raw))

    old = F.col("layout").isin("A", "B")
    is_c = F.col("layout") == "C"
    province = F.when(old, _field("_fields", 0))
    name_part = F.regexp_extract(province, r"^(.*),([^,]*)$", 1)
    code_part = F.trim(F.regexp_extract(province, r"^(.*),([^,]*)$", 2))
    has_code = old & province.rlike(r"^.*,[^,]*$")
    tagged = tagged.withColumns(
        {
            "_code": F.when(has_code, code_part),
            "_old_admin2": F.when(has_code, F.regexp_replace(F.trim(name_part), r" (County|Parish)$", "")),
        }
    )
    codes = state_codes(registry)
    tagged = tagged.join(codes, tagged["_code"] == codes["code"], "left").drop("code")

    counts_at = {"A": [3, 4, 5], "B": [3, 4, 5], "C": [7, 8, 9, 10]}

    def bad(idx: list[int]) -> Column:
        checks = [
            _field("_fields", i).isNotNull() & ~_field("_fields", i).rlike(_WHOLE_NUMBER) for i in idx
        ]
        out = checks[0]
        for c in checks[1:]:
            out = out | c
        return out

    bad_number = (
        F.when(F.col("layout") == "A", bad(counts_at["A"]))
        .when(F.col("layout") == "B", bad(counts_at["B"]))
        .when(is_c, bad(counts_at["C"]))
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(F.col("kind") != "data", F.lit(None).cast("string"))
        .when(F.col("layout") == "unknown", F.lit("unknown_layout"))
        .when(F.col("_n") != F.col("header_fields"), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(has_code & F.col("state_name").isNull(), F.lit("unknown_state"))
    )
    return tagged.withColumn("reason", reason)


def parsed_rows(classified: DataFrame) -> DataFrame:
    """Typed report rows of the data lines that load."""
    ok = classified.where((F.col("kind") == "data") & F.col("reason").isNull())
    is_c = F.col("layout") == "C"
    b = F.col("layout") == "B"

    def f(i: int) -> Column:
        return _field("_fields", i)

    def pick(c_idx: int | None, old_idx: int | None, old_when: Column | None = None) -> Column:
        old_val = f(old_idx) if old_idx is not None else F.lit(None).cast("string")
        if old_when is not None:
            old_val = F.when(old_when, old_val)
        c_val = f(c_idx) if c_idx is not None else F.lit(None).cast("string")
        return F.when(is_c, c_val).otherwise(old_val)

    date_text = F.regexp_extract(F.col("path"), r"(\d{2}-\d{2}-\d{4})\.csv$", 1)
    last_update_text = pick(4, 2)
    last_update = F.coalesce(*[parse_wall_clock(last_update_text, p) for p in LAST_UPDATE_FORMATS])
    old_province = f(0)
    province = F.when(is_c, f(2)).otherwise(
        F.when(F.col("_code").isNotNull(), F.col("state_name")).otherwise(old_province)
    )
    admin2 = F.when(is_c, f(1)).otherwise(F.col("_old_admin2"))
    return ok.select(
        "path",
        F.col("line_no").cast("int").alias("line_no"),
        F.try_to_date(F.when(date_text != "", date_text), "MM-dd-yyyy").alias("report_date"),
        F.when(is_c, f(0)).alias("fips"),
        admin2.alias("admin2"),
        province.alias("province_state"),
        pick(3, 1).alias("country_region"),
        last_update.alias("last_update"),
        pick(5, 6, b).try_cast("double").alias("lat"),
        pick(6, 7, b).try_cast("double").alias("long_"),
        pick(7, 3).try_cast("bigint").alias("confirmed"),
        pick(8, 4).try_cast("bigint").alias("deaths"),
        pick(9, 5).try_cast("bigint").alias("recovered"),
        F.when(is_c, f(10)).try_cast("bigint").alias("active"),
        F.when(is_c, f(11)).alias("combined_key"),
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Non-blank data lines that cannot be loaded, with the stored text and the reason."""
    bad = classified.where((F.col("kind") == "data") & F.col("reason").isNotNull())
    return bad.select("path", F.col("line_no").cast("int").alias("line_no"), "line", "reason")


def parse_report_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    return parsed_rows(classify_lines(lines, registry))


def quarantine_report_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    return quarantined_lines(classify_lines(lines, registry))


def report_file_summary(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per file: layout and how many lines there are, loaded, rejected and blank."""
    c = classify_lines(lines, registry)
    data = F.col("kind") == "data"
    return c.groupBy("path").agg(
        F.coalesce(F.max("layout"), F.lit("unknown")).alias("layout"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(data & F.col("reason").isNull(), True)).alias("parsed"),
        F.count(F.when(data & F.col("reason").isNotNull(), True)).alias("rejected"),
        F.count(F.when(F.col("kind") == "blank", True)).alias("blank"),
    )


def province_name_resolution(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Old-layout 'Name County, ST' values resolved to a jurisdiction name and state."""
    c = classify_lines(lines, registry)
    old = c.where((F.col("kind") == "data") & F.col("layout").isin("A", "B"))
    return old.groupBy(_field("_fields", 0).alias("raw_value")).agg(
        F.first("_old_admin2").alias("admin2"),
        F.first("state_name").alias("province_state"),
        F.count(F.lit(1)).alias("lines"),
    ).select(
        "raw_value",
        "admin2",
        "province_state",
        F.col("province_state").isNotNull().alias("resolved"),
        "lines",
    )
