"""Raw daily-file parsing checked against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest

from countywise.sources import report_lines as rl
from countywise.sources.tables import Tables

HEADERS = {rl.HEADER_A: "A", rl.HEADER_B: "B", rl.HEADER_C: "C"}
COUNTS = {"A": [3, 4, 5], "B": [3, 4, 5], "C": [7, 8, 9, 10]}
WHOLE = re.compile(r"^-?[0-9]+$")


def _clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    return line[:-1] if line.endswith("\r") else line


def _ts(text):
    if text is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%m/%d/%y %H:%M"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def brute_force(lines, registry):
    """Parse every file with the csv module: (parsed rows, quarantined reasons)."""
    codes = {}
    for r in registry:
        for c in [r.state_code, *r.aliases]:
            codes[c] = r.state_name
    files = {}
    for r in lines:
        files.setdefault(r.path, {})[r.line_no] = r.line
    parsed, rejected = {}, {}
    for path, numbered in files.items():
        layout = HEADERS.get(_clean(numbered.get(1, "")), "unknown")
        n_header = len(_clean(numbered.get(1, "")).split(","))
        day = dt.datetime.strptime(re.search(r"(\d{2}-\d{2}-\d{4})\.csv$", path).group(1), "%m-%d-%Y").date()
        for no, line in numbered.items():
            text = _clean(line)
            if no == 1 or text == "":
                continue
            fields = next(csv.reader([text]))
            fields = [f if f != "" else None for f in fields]
            if layout == "unknown":
                rejected[(path, no)] = "unknown_layout"
                continue
            if len(fields) != n_header:
                rejected[(path, no)] = "field_count"
                continue
            if any(fields[i] is not None and not WHOLE.match(fields[i]) for i in COUNTS[layout]):
                rejected[(path, no)] = "bad_number"
                continue
            if layout == "C":
                f = fields
                parsed[(path, no)] = (day, f[0], f[1], f[2], f[3], _ts(f[4]), f[5], f[6], f[7], f[8], f[9], f[10], f[11])
                continue
            prov = fields[0]
            m = re.match(r"^(.*),([^,]*)$", prov or "")
            if m:
                state = codes.get(m.group(2).strip())
                if state is None:
                    rejected[(path, no)] = "unknown_state"
                    continue
                admin2 = re.sub(r" (County|Parish)$", "", m.group(1).strip())
            else:
                admin2, state = None, prov
            lat = fields[6] if layout == "B" else None
            lon = fields[7] if layout == "B" else None
            parsed[(path, no)] = (
                day, None, admin2, state, fields[1], _ts(fields[2]), lat, lon, fields[3], fields[4], fields[5],
                None, None,
            )
    return parsed, rejected


def _num(v, kind):
    if v is None:
        return None
    try:
        return kind(v)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_and_quarantine_match_brute_force(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    lines, registry = t.report_lines, t.state_registry
    expected_parsed, expected_rejected = brute_force(lines.collect(), registry.collect())

    got = {(r.path, r.line_no): r for r in rl.parse_report_lines(lines, registry).collect()}
    assert set(got) == set(expected_parsed)
    for key, exp in expected_parsed.items():
        r = got[key]
        (day, fips, admin2, state, country, ts, lat, lon, c, d, rec, act, ck) = exp
        assert (r.report_date, r.fips, r.admin2, r.province_state, r.country_region) == (day, fips, admin2, state, country)
        assert r.last_update == ts
        assert (r.lat, r.long_) == (_num(lat, float), _num(lon, float))
        assert (r.confirmed, r.deaths, r.recovered, r.active) == tuple(_num(v, int) for v in (c, d, rec, act))
        assert r.combined_key == ck

    rejected = {(r.path, r.line_no): r.reason for r in rl.quarantine_report_lines(lines, registry).collect()}
    assert rejected == expected_rejected


def test_file_summary_accounts_for_every_line(spark, small_dir):
    t = Tables(spark, small_dir)
    rows = rl.report_file_summary(t.report_lines, t.state_registry).collect()
    assert rows
    for r in rows:
        assert r.parsed + r.rejected + r.blank + 1 == r.lines
        assert r.layout in ("A", "B", "C", "unknown")


def test_province_resolution_on_made_up_lines(spark):
    # invented lines for the test: one resolvable, one with an unknown code
    lines = spark.createDataFrame(
        [
            ("drop-000/01-25-2020.csv", 1, "﻿" + rl.HEADER_A + "\r"),
            ("drop-000/01-25-2020.csv", 2, '"Kent County, VA",US,2020-01-25T10:00:00,3,0,'),
            ("drop-000/01-25-2020.csv", 3, '"Dune Parish, ZZ",US,1/25/20 9:05,2,0,'),
            ("drop-000/01-25-2020.csv", 4, '"Dune Parish, ZZ",US,1/25/20 9:05,n/a,0,'),
            ("drop-000/01-25-2020.csv", 5, ""),
        ],
        "path string, line_no int, line string",
    )
    registry = spark.createDataFrame(
        [("Virginia", "VA", "51", "US", ["VA", "va"], False)],
        "state_name string, state_code string, state_fips string, country_region string, "
        "aliases array<string>, is_territory boolean",
    )
    res = {r.raw_value: r for r in rl.province_name_resolution(lines, registry).collect()}
    assert res["Kent County, VA"].admin2 == "Kent" and res["Kent County, VA"].province_state == "Virginia"
    assert res["Kent County, VA"].resolved
    assert res["Dune Parish, ZZ"].admin2 == "Dune" and not res["Dune Parish, ZZ"].resolved
    assert res["Dune Parish, ZZ"].lines == 2
    reasons = {r.line_no: r.reason for r in rl.quarantine_report_lines(lines, registry).collect()}
    assert reasons == {3: "unknown_state", 4: "bad_number"}
    parsed = rl.parse_report_lines(lines, registry).collect()
    assert [(r.admin2, r.province_state, r.last_update) for r in parsed] == [
        ("Kent", "Virginia", dt.datetime(2020, 1, 25, 10, 0))
    ]
