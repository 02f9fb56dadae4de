"""Shards stay balanced, records stay put, and every row is written once."""

from __future__ import annotations

import random
import uuid
import zlib

from countywise.llm import sharding
from countywise.llm.sharding import assign_shards, edit_map, map_versions, read_slot_map, write_shards
from countywise.settings import shared_root


def loads(sizes, shard_of, shards):
    out = [0] * shards
    for size, shard in zip(sizes, shard_of):
        out[shard] += size
    return out


def test_maps_are_balanced_and_edits_move_little():
    rng = random.Random(1)
    sizes = [int(rng.paretovariate(1.5) * 1000) for _ in range(4096)]
    first = edit_map(sizes, 16)
    share = sum(sizes) / 16
    assert max(loads(sizes, first, 16)) <= share * 1.01
    assert edit_map(sizes, 16, first) == first
    grown = edit_map(sizes, 17, first)
    moved = sum(s for s, a, b in zip(sizes, first, grown) if a != b)
    assert max(loads(sizes, grown, 17)) <= sum(sizes) / 17 * 1.02 and moved <= sum(sizes) / 17 * 1.1
    fewer = edit_map(sizes, 15, first)
    assert max(fewer) == 14 and max(loads(sizes, fewer, 15)) <= sum(sizes) / 15 * 1.01
    assert all(a == b for a, b in zip(first, fewer) if a < 15)
    assert sorted(edit_map([0] * 64, 16)) == [s for s in range(16) for _ in range(4)]


def _map_dir(spark):
    return f"{shared_root(spark)}/tests/slots-{uuid.uuid4().hex}"


def test_every_row_has_its_own_place(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_AT_ONCE", 7)
    texts = [None, "", "é" * 30, "long " * 50_000]
    rows = [(i, texts[i % 4] if i % 50 == 0 else f"text {i}", "s") for i in range(400)] + [(7, "again", "s")] * 90 + [(None, "x", "s")] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(6)
    got = assign_shards(df, _map_dir(spark), shards=5, slots=64).collect()
    sizes = sorted((i if i is not None else -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.size, r.text_crc32) for r in got) == sizes
    for shard in range(5):
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(len(own)))
    assert len({r.shard for r in got if r.doc_id == 7}) == 1


def test_versions_are_kept_and_unchanged_maps_are_not_written_again(spark):
    map_dir = _map_dir(spark)
    docs = spark.range(2000).selectExpr("id as doc_id", "repeat('x', cast(id % 97 as int)) as text")
    before = {r.doc_id: r.shard for r in assign_shards(docs, map_dir, shards=4).collect()}
    again = {r.doc_id: (r.shard, r.map_version) for r in assign_shards(docs, map_dir, shards=4).collect()}
    assert again == {i: (s, 1) for i, s in before.items()}
    after = {r.doc_id: r.shard for r in assign_shards(docs, map_dir, shards=5).collect()}
    moved = sum(i % 97 + 1 for i in before if before[i] != after[i])
    assert 0.18 < moved / sum(i % 97 + 1 for i in before) < 0.22 and sorted(map_versions(spark, map_dir)) == [1, 2]
    assert {r.shard for r in read_slot_map(spark, map_dir, 1).collect()} == {0, 1, 2, 3}


def test_written_shards_hold_all_rows_and_columns(spark):
    map_dir = _map_dir(spark)
    df = spark.createDataFrame([(i, f"t{i}", f"own {i}", i) for i in range(100)], "doc_id long, text string, shard string, slot int")
    place = {r.doc_id: r.shard for r in assign_shards(df, map_dir, shards=3).collect()}
    column = write_shards(df, f"{map_dir}-out", map_dir)
    back = spark.read.parquet(f"{map_dir}-out")
    assert column == "_shard" and {r.doc_id: r["_shard"] for r in back.collect()} == place
    assert sorted(back.select(*df.columns).collect()) == sorted(df.collect())


def test_an_empty_table_gives_a_map_and_no_rows(spark):
    map_dir = _map_dir(spark)
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert assign_shards(nothing, map_dir).count() == 0
    assert read_slot_map(spark, map_dir).count() == sharding.SLOTS
