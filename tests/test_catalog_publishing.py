"""Publishing from catalog tables to a SQL database: checks first, every row once, repeatable."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from countywise.sources import sinks
from countywise.sources.sinks import SqlTarget, read_jdbc
from countywise.sources.tables import Tables

RUN_AT = dt.datetime(2021, 2, 1, 6, 5)
TABLE = "dmv_trends_20210201_0605"
DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture()
def target():
    """A database in the memory of this process."""
    return SqlTarget(f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true", DRIVER, connections=3, batch_size=100)


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.select(*a.columns).collect()), key=str)


def test_split_reading_returns_every_row_once(spark, target):
    rows = spark.createDataFrame([(i, None if i % 5 == 0 else i * i - 50) for i in range(200)], "i long, n long")
    sinks.write_jdbc(rows, target.url, "NUMBERS", DRIVER)
    for bounds in (None, (0, 100)):
        back = read_jdbc(spark, target.url, "NUMBERS", DRIVER, split_by="n", bounds=bounds, connections=6)
        assert back.rdd.getNumPartitions() == 6 and _same(rows, back)
    empty = rows.where("n is null")
    sinks.write_jdbc(empty, target.url, "NOTHING", DRIVER)
    assert _same(empty, read_jdbc(spark, target.url, "NOTHING", DRIVER, split_by="n"))
