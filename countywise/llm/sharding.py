"""Shards of near-equal size through a fixed number of virtual slots.

A record's key decides its slot for good; which shard a slot belongs to is written in a
small map. Rebalancing and adding shards edit that map, so whole slots move and every
other record stays where it is. Each edit is a new version of the map, and a reader of an
older version still finds its records.

Only the bytes and rows per slot, a table as long as the fixed number of slots, come to the
driver. Everything about records is SQL.
"""

from __future__ import annotations

import heapq
import json
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.llm.common import stored, unused_name
from countywise.sources.sinks import committed_subfolders

SLOTS = 4096
#: Rows of a slot that one task puts in order; slots with more are numbered in parts.
ROWS_AT_ONCE = 1_000_000


def slot_of(key: Column | str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from a hash of its key; records without a key share one."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def edit_map(sizes: list[int], shards: int, old: list[int] | None = None, tolerance: float = 0.01) -> list[int]:
    """The shard of every slot, given the slots' ``sizes`` and their ``old`` shards.

    Slots leave a shard only while it is more than ``tolerance`` above an equal share, or when
    the shard no longer exists; the largest that fit into the excess go first. Slots without
    a shard are placed by falling size, each on the least loaded one.
    """
    share, found = sum(sizes) / shards, list(old or [-1] * len(sizes))
    loads, members = [0] * shards, [[] for _ in range(shards)]
    for slot, shard in enumerate(found):
        if 0 <= shard < shards:
            loads[shard] += sizes[slot]
            members[shard].append(slot)
        else:
            found[slot] = -1
    for shard, own in enumerate(members):
        if loads[shard] <= share * (1 + tolerance):
            continue
        for slot in sorted(own, key=lambda s: (-sizes[s], s)):
            if 0 < sizes[slot] <= loads[shard] - share:
                loads[shard] -= sizes[slot]
                found[slot] = -1
    counts = [0] * shards
    for shard in found:
        if shard >= 0:
            counts[shard] += 1
    # empty slots go by their number, so that they too are spread evenly
    least = [(loads[s], counts[s], s) for s in range(shards)]
    heapq.heapify(least)
    for slot in sorted((s for s in range(len(sizes)) if found[s] < 0), key=lambda s: (-sizes[s], s)):
        load, count, shard = heapq.heappop(least)
        found[slot] = shard
        heapq.heappush(least, (load + sizes[slot], count + 1, shard))
    return found


def _table(spark: SparkSession, rows: list[dict], fields: str) -> DataFrame:
    """A table of a few thousand rows that the driver holds."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")))


def map_versions(spark: SparkSession, map_dir: str) -> dict[int, str]:
    """The complete versions of a slot map and their folders."""
    found = [re.search(r"/version=(\d+)$", f) for f in committed_subfolders(spark, map_dir)]
    return {int(m.group(1)): m.string for m in found if m}


def read_slot_map(spark: SparkSession, map_dir: str, version: int | None = None) -> DataFrame:
    """``virtual_slot`` and ``shard`` of one version of the map, by default the latest."""
    versions = map_versions(spark, map_dir)
    return spark.read.schema("virtual_slot int, shard int").parquet(versions[max(versions) if version is None else version])


def rebalance(sizes: DataFrame, map_dir: str, shards: int, slots: int = SLOTS, tolerance: float = 0.01) -> tuple[int, list[int]]:
    """Edit the slot map for the current sizes and store it as a new version if it changes.

    ``sizes`` has ``virtual_slot`` and ``bytes``. Returns the version and each slot's shard.
    A version that another writer has stored meanwhile isn't overwritten but raises.
    """
    spark, total = sizes.sparkSession, [0] * slots
    for row in sizes.select("virtual_slot", "bytes").collect():
        total[row["virtual_slot"]] = row["bytes"]
    versions, old = map_versions(spark, map_dir), None
    if versions:
        old = [r["shard"] for r in read_slot_map(spark, map_dir).orderBy("virtual_slot").collect()]
        if len(old) != slots:
            raise ValueError(f"the map in {map_dir} has {len(old)} slots, not {slots}; their number is fixed")
    new = edit_map(total, shards, old, tolerance)
    if new == old:
        return max(versions), new
    version = max(versions, default=0) + 1
    rows = [{"virtual_slot": slot, "shard": shard} for slot, shard in enumerate(new)]
    _table(spark, rows, "virtual_slot:int,shard:int").write.parquet(f"{map_dir}/version={version}")
    return version, new


def text_size(text: Column | str) -> Column:
    """Bytes that a text takes in UTF-8 and one for its end; NULL takes that one."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def assign_shards(docs: DataFrame, map_dir: str, shards: int = 16, slots: int = SLOTS, tolerance: float = 0.01) -> DataFrame:
    """The shard of every document and its place there, after rebalancing the map in ``map_dir``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``slot`` (its number among the
    shard's documents, without gaps from 0) and ``map_version``. Rows repeating a ``doc_id`` lie
    in one shard, and so do all rows without one: an id with more bytes than an equal share
    makes its shard larger. NULL texts have the size 1 and the checksum of an empty text.
    """
    spark = docs.sparkSession
    # a row number that is stored keeps repeated rows apart, also when a task is run again
    rows = stored(
        docs.select(
            "doc_id",
            text_size("text").alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            slot_of("doc_id", slots).alias("virtual_slot"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "sharded-documents",
    )
    sizes = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).persist()
    version, shard_of = rebalance(sizes, map_dir, shards, slots, tolerance)
    starts, next_place = [], [0] * shards
    for row in sorted(sizes.collect(), key=lambda r: r["virtual_slot"]):
        slot, shard = row["virtual_slot"], shard_of[row["virtual_slot"]]
        starts.append({"virtual_slot": slot, "shard": shard, "_start": next_place[shard], "_parts": -(-row["rows"] // ROWS_AT_ONCE)})
        next_place[shard] += row["rows"]
    sizes.unpersist()
    places = _table(spark, starts, "virtual_slot:int,shard:int,_start:long,_parts:int")
    part = F.pmod(F.xxhash64("_row"), F.col("_parts")).alias("_part")
    placed = rows.join(F.broadcast(places), "virtual_slot").select("*", part)
    here = ["virtual_slot", "_part"]
    before = F.sum("_n").over(Window.partitionBy("virtual_slot").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = placed.groupBy(*here).agg(F.count(F.lit(1)).alias("_n")).select(*here, F.coalesce(before, F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy(*here).orderBy("doc_id", "_row")) - 1
    return placed.withColumn("_nth", nth).join(parts, here).select(
        "doc_id",
        "size",
        "text_crc32",
        "virtual_slot",
        "shard",
        (F.col("_start") + F.col("_before") + F.col("_nth")).alias("slot"),
        F.lit(version).alias("map_version"),
    )


def write_shards(docs: DataFrame, out_dir: str, map_dir: str, version: int | None = None, slots: int = SLOTS) -> str:
    """Write the documents with all their columns, one folder per shard of a map version.

    The folders are named by a column ``shard`` (with underscores before it if ``docs`` has one of
    that name, whose values stay as they are). Returns that column's name.
    """
    name, slot = unused_name(docs, "shard"), unused_name(docs, "slot")
    shard_of = read_slot_map(docs.sparkSession, map_dir, version).select(F.col("virtual_slot").alias(slot), F.col("shard").alias(name))
    # the map has one row per virtual slot, a fixed number
    located = docs.withColumn(slot, slot_of(docs["doc_id"], slots)).join(F.broadcast(shard_of), slot).drop(slot)
    located.write.partitionBy(name).parquet(out_dir)
    return name
