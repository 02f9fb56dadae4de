"""Snapshots, the run manifest and the SQL sink: exactly-once registration and appends."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from countywise.settings import shared_root
from countywise.sources.sinks import (
    register_snapshot,
    run_stamp,
    snapshot_name,
    write_jdbc,
)

RUN_AT = dt.datetime(2020, 4, 12, 6, 5)


@pytest.fixture()
def work(spark):
    return f"{shared_root(spark)}/tests/publish-{uuid.uuid4().hex}"


def test_run_stamp_is_zero_padded_utc():
    assert run_stamp(RUN_AT) == ("2020-04-12", "0605", "20200412_0605")
    aware = dt.datetime(2020, 4, 12, 8, 5, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert run_stamp(aware) == run_stamp(RUN_AT)
    assert snapshot_name("trends", RUN_AT) == "trends_20200412_0605"


def test_registering_twice_adds_one_row(spark, work):
    manifest_dir = f"{work}/manifest"
    register_snapshot(spark, manifest_dir, "trends_20200412_0605", RUN_AT)
    m = register_snapshot(spark, manifest_dir, "trends_20200412_0605", RUN_AT)
    assert m.count() == 1
    m = register_snapshot(spark, manifest_dir, "TRENDS_20200412_0605", RUN_AT)
    assert m.count() == 2
