"""A stored table whose versions replace single buckets of rows.

Rows are dealt over a fixed number of buckets by a hash of their keys. A version is a short
list saying in which folders each bucket lies; a new version writes the buckets it changes
and names the old folders for the rest. Earlier versions stay readable, and bringing one
back writes only such a list.

A version can also lay a few rows over a bucket instead of writing it anew. The bucket then lies
in several folders, and a row counts unless a later folder has one with the same ``replaces``.

A version counts once its list is complete. What a stopped write leaves behind is never
read. Two writers making the same version at once can't both succeed: the second one's
list is refused.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.sources.sinks import committed_subfolders, path_exists

LIST = "bucket int, folder string, loaded_through timestamp_ntz"


def written_in(path: str = "_metadata.file_path") -> Column:
    """The version that wrote a file of a store."""
    return F.regexp_extract(path, r".*/version=(\d+)[-/]", 1).cast("int")


@dataclass(frozen=True)
class BucketStore:
    """The table in ``table_dir``: its rows' ``schema``, their ``keys`` and the number of ``buckets``.

    Neither keys nor buckets may change once the table has a version. ``replaces`` are the columns by
    which rows laid over others replace them; with ``few`` their values are sent to all tasks on reading.
    """

    spark: SparkSession
    table_dir: str
    schema: str
    keys: tuple[str, ...]
    buckets: int = 32
    replaces: tuple[str, ...] = ()
    few: bool = False

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def versions(self) -> list[int]:
        """The complete versions, oldest first."""
        found = (re.search(r"/version=(\d+)$", f) for f in committed_subfolders(self.spark, f"{self.table_dir}/versions"))
        return sorted(int(m.group(1)) for m in found if m)

    def lists(self) -> DataFrame:
        """Every version's list of buckets: ``version``, ``bucket``, ``folder``, ``loaded_through``."""
        paths = [f"{self.table_dir}/versions/version={v}" for v in self.versions()]
        if not paths:
            return self.spark.createDataFrame([], f"{LIST}, version int")
        number = F.regexp_extract("_metadata.file_path", r"/version=(\d+)/", 1).cast("int")
        return self.spark.read.schema(LIST).parquet(*paths).select("*", number.alias("version"))

    def _folders(self, version: int) -> tuple[dict[int, list[str]], dt.datetime | None]:
        rows = self.spark.read.schema(LIST).parquet(f"{self.table_dir}/versions/version={version}").collect()
        folders: dict[int, list[str]] = {r["bucket"]: [] for r in rows}
        for r in rows:
            folders[r["bucket"]] += [r["folder"]] if r["folder"] else []
        return folders, rows[0]["loaded_through"]

    def _newest(self) -> tuple[int, dict[int, list[str]]]:
        """The number of the next version and the folders of the newest one."""
        versions = self.versions()
        if not versions:
            return 0, {b: [] for b in range(self.buckets)}
        return versions[-1] + 1, self._folders(versions[-1])[0]

    def loaded_through(self) -> dt.datetime | None:
        """The latest load time that the newest version covers."""
        versions = self.versions()
        return self._folders(versions[-1])[1] if versions else None

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The rows of a version (default: the newest), or only those in some of its buckets."""
        folders = self._newest()[1] if version is None else self._folders(version)[0]
        found = {b: own for b, own in folders.items() if own and (buckets is None or b in buckets)}
        if not found:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*[f"{f}/bucket={b}" for b, own in found.items() for f in own])
        if all(len(own) == 1 for own in found.values()):
            return rows
        first = min(int(re.findall(r"/version=(\d+)", f)[-1]) for own in found.values() for f in own)
        later = rows.select(*[F.col(c).alias(f"_{c}") for c in self.replaces], written_in().alias("_later"))
        later = later.where(F.col("_later") > first).groupBy(*[f"_{c}" for c in self.replaces]).agg(F.max("_later").alias("_later"))
        same = [F.col(c) == F.col(f"_{c}") for c in self.replaces]
        replaced = reduce(and_, same, written_in("_path") < F.col("_later"))
        own = rows.withColumn("_path", F.col("_metadata.file_path"))
        return own.join(F.broadcast(later) if self.few else later, replaced, "left_anti").drop("_path")

    def _write(self, rows: DataFrame, version: int) -> tuple[str, list[int]]:
        """Write rows into a new folder; return it and the buckets it has."""
        folder = f"{self.table_dir}/data/version={version}-{uuid.uuid4().hex}"
        if self.buckets == 1:
            rows.write.parquet(f"{folder}/bucket=0")
        else:
            dealt = rows.withColumn("bucket", self.bucket())
            # a bucket larger than a task should write is split by adaptive execution
            dealt.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(folder)
        return folder, [b for b in range(self.buckets) if path_exists(self.spark, f"{folder}/bucket={b}")]

    def replace(self, rows: DataFrame, buckets: list[int], loaded_through: dt.datetime) -> int:
        """Make a version in which ``rows`` are all there is in ``buckets``; the others stay as they are."""
        version, folders = self._newest()
        if buckets:
            folder, written = self._write(rows, version)
            folders |= {b: [folder] if b in written else [] for b in buckets}
        self._commit(version, folders, loaded_through)
        return version

    def lay_over(self, rows: DataFrame, loaded_through: dt.datetime) -> int:
        """Make a version in which ``rows`` stand for all earlier rows with the same ``replaces``.

        Only ``rows`` are written.
        """
        version, folders = self._newest()
        folder, written = self._write(rows, version)
        self._commit(version, folders | {b: [*folders[b], folder] for b in written}, loaded_through)
        return version

    def lay_over_all(self, rows: DataFrame, number: str, marks: dict[int, dt.datetime]) -> None:
        """Give an empty store several versions from one write, each laid over the one before.

        ``rows`` have their version's number in the column ``number`` and their ``bucket``. ``marks`` has
        the load time covered by each version made.
        """
        folder = f"{self.table_dir}/data/{uuid.uuid4().hex}"
        named = rows.withColumnRenamed(number, "version")
        named.hint("rebalance", F.col("version"), F.col("bucket")).write.partitionBy("version", "bucket").parquet(folder)
        folders: dict[int, list[str]] = {b: [] for b in range(self.buckets)}
        for version in sorted(marks):
            own = f"{folder}/version={version}"
            folders = {b: [*f, own] if path_exists(self.spark, f"{own}/bucket={b}") else f for b, f in folders.items()}
            self._commit(version, folders, marks[version])

    def restore(self, version: int) -> int:
        """Make the rows of an earlier version the newest version again; no row is copied."""
        latest = self.versions()[-1] + 1
        self._commit(latest, *self._folders(version))
        return latest

    def _commit(self, version: int, folders: dict[int, list[str]], loaded_through: dt.datetime | None) -> None:
        rows = [(b, f, loaded_through) for b, own in sorted(folders.items()) for f in own or [None]]
        self.spark.createDataFrame(rows, LIST).coalesce(1).write.parquet(f"{self.table_dir}/versions/version={version}")
