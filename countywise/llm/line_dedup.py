"""Removal of lines that repeat across documents, such as menus, notices and templates.

Two Bloom filters tell repeated lines from unique ones: a key goes into the first filter
when it is met and into the second when the first already holds it. The filters are built
in slices, each by the task that receives the slice's key hashes, and only the
second one, of fixed size, is sent back to the tasks. Only lines that it
holds are shuffled as text, and exact counts decide about them, so a false positive costs
some traffic and never a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywise.llm.common import LOWER_BYTES, join_salted

BLANK = b" \t\n\x0b\x0c\r"
PROBES = 4


def line_keys(text: bytes | None, min_chars: int) -> list[bytes | None]:
    """The key of each line of ``text``; None for lines too short to compare."""
    keys = [line.strip(BLANK) for line in (text or b"").translate(LOWER_BYTES).split(b"\n")]
    return [
        k if len(k) >= min_chars and (k.isascii() or len(k.decode(errors="replace")) >= min_chars) else None
        for k in keys
    ]


def _hashes(keys) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """PROBES places of each hash within a slice of ``bits`` bits (a power of two)."""
    low, high = hashes & np.uint64(0xFFFFFFFF), (hashes >> np.uint64(20)) | np.uint64(1)
    steps = np.arange(PROBES, dtype=np.uint64)[:, None]
    return ((low + steps * high) & np.uint64(bits - 1)).astype(np.int64)


def _slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % slices


def _twice_seen(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Fill both filters of a slice in one pass over ``hashes``; returns the second, packed.

    The first stays in this task, so it is as large as its keys need.
    """
    first_bits = 1 << (16 * len(hashes)).bit_length()
    once, twice = np.zeros(first_bits, bool), np.zeros(bits, bool)
    for at in range(0, len(hashes), 1 << 16):
        part, copies = np.unique(hashes[at : at + (1 << 16)], return_counts=True)
        places = _positions(part, first_bits)
        again = once[places].all(axis=0) | (copies > 1)
        once[places] = True
        twice[_positions(part[again], bits)] = True
    return np.packbits(twice)


def repeated_line_filter(docs: DataFrame, min_chars: int, filter_bits: int) -> np.ndarray:
    """The twice-seen filter over the lines of all documents, one row of bits per slice.

    There are four slices or more for each of the session's shuffle partitions.
    ``filter_bits`` is a power of two.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = 1 << (4 * partitions - 1).bit_length()

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                found.append(_hashes({k for k in line_keys(text, min_chars) if k is not None}))
            all_hashes = np.concatenate(found) if found else np.empty(0, np.uint64)
            # two copies of a key say all that the filters ask, however many a batch holds
            one, counts = np.unique(all_hashes, return_counts=True)
            sent = np.concatenate([one, one[counts > 1]])
            part = _slice_of(sent, slices)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(slices + 1))
            sent = sent[order]
            rows = [(s, sent[a:b].tobytes()) for s, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
            yield pa.RecordBatch.from_pydict(
                {"slice": pa.array([r[0] for r in rows], pa.int32()), "hashes": pa.array([r[1] for r in rows], pa.binary())}
            )

    def fill(table: pa.Table) -> pa.Table:
        got = np.concatenate([np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()])
        return pa.table({"slice": table["slice"][:1], "twice": pa.array([_twice_seen(got, bits).tobytes()], pa.binary())})

    bits = filter_bits // slices
    sent = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(hashes, "slice int, hashes binary")
    filled = sent.groupBy("slice").applyInArrow(fill, "slice int, twice binary")
    out = np.zeros((slices, bits // 8), np.uint8)
    for row in filled.toLocalIterator():
        out[row["slice"]] = np.frombuffer(row["twice"], np.uint8)
    return out


def _held(twice: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slices, width = twice.shape
    places, part = _positions(hashes, width * 8), _slice_of(hashes, slices)
    return ((twice[part, places >> 3] >> (7 - (places & 7))) & 1).astype(bool).all(axis=0)


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    filter_bits: int = 1 << 27,
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents, but for one document each.

    A line's key is the line without white space (space, tab to carriage return) at its
    ends and with A-Z lower-cased; keys under ``min_chars`` characters are left alone. The
    document with the largest ``doc_id`` keeps all its lines of a key. Returns per input
    row ``doc_id``, ``text`` (the other lines joined by line feeds), ``n_lines`` and
    ``n_dropped``. NULL and empty texts are one empty line; rows repeating a ``doc_id``
    count as one document.

    ``filter_bits`` fixes the size of the filter sent to every task (16 MB by default).
    When more keys repeat than it can tell apart, more unique lines are shuffled for the
    exact count; the result is the same.
    """
    spark = docs.sparkSession
    twice = spark.sparkContext.broadcast(repeated_line_filter(docs, min_chars, filter_bits))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, keys = [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                own = list({k for k in line_keys(text, min_chars) if k is not None})
                if own:
                    keys += (held := [k for k, hit in zip(own, _held(twice.value, _hashes(own))) if hit])
                    at += [i] * len(held)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"].take(pa.array(at, pa.int64())), "key": pa.array(keys, pa.binary())}
            )

    seen = rows.mapInArrow(suspects, f"doc_id {id_type}, key binary").dropDuplicates()
    repeated = (
        seen.groupBy("key")
        .agg(F.count(F.lit(1)).alias("_docs"), F.max("doc_id").alias("_keeper"))
        .where(F.col("_docs") >= min_docs)
        .select("key", "_keeper")
    )
    drops = (
        join_salted(seen, repeated.withColumn("_repeated", F.lit(True)), "key", "doc_id")
        .where(F.col("_repeated") & ~F.col("doc_id").eqNullSafe(F.col("_keeper")))
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_list("key").alias("drop"))
    )

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, drop in zip(batch["text"].to_pylist(), batch["drop"].to_pylist()):
                own = (text or b"").split(b"\n")
                if drop:
                    gone = set(drop)
                    kept = [x for x, k in zip(own, line_keys(text, min_chars)) if k not in gone]
                else:
                    kept = own
                texts.append(b"\n".join(kept))
                lines.append(len(own))
                dropped.append(len(own) - len(kept))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(texts, pa.binary()).cast(pa.string()),
                    "n_lines": pa.array(lines, pa.int64()),
                    "n_dropped": pa.array(dropped, pa.int64()),
                }
            )

    joined = rows.join(drops, rows["doc_id"].eqNullSafe(drops["_id"]), "left").select("doc_id", "text", "drop")
    return joined.mapInArrow(rebuild, f"doc_id {id_type}, text string, n_lines long, n_dropped long")
