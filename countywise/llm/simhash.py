"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints within ``2 * r`` bits of each other share a variant within ``r`` bits of
both. Every fingerprint therefore emits all its variants within ``r`` bits, and those
meeting at a variant are linked. Variants outnumber fingerprints two thousand to one at
``r`` = 2, so they are not shuffled one by one: a fingerprint travels to each range of the
variant space that its variants reach, and emits them there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywise.llm.common import LOWER_BYTES, join_salted, stored
from countywise.operators.components import component_labels

BITS = 64
SEED = 42
#: Variants that a task holds at once; larger ranges are halved until they fit.
VARIANTS_AT_ONCE = 1 << 22


def fingerprint(text: bytes | None, words: int) -> int:
    """The SimHash of a text's shingles of so many ``words``, as a signed 64-bit number."""
    found = (text or b"").translate(LOWER_BYTES).split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
    n, total = len(hashes) // 8, np.zeros(BITS, np.int64)
    each = np.frombuffer(hashes, np.uint8).reshape(n, 8)
    for at in range(0, n, 1 << 15):
        total += np.unpackbits(each[at : at + (1 << 15)], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(total * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and the ``simhash`` of each document's whole text (0 without words)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py(), words) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "simhash": pa.array(marks, pa.int64())})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, simhash long")


def _masks(bits: int, flips: int) -> np.ndarray:
    """All numbers with at most ``flips`` of the lowest ``bits`` bits set."""
    return np.array(
        [sum(1 << b for b in chosen) for k in range(flips + 1) for chosen in combinations(range(bits), k)], np.uint64
    )


def links_in_range(marks: np.ndarray, nodes: np.ndarray, left: np.ndarray, free: int) -> np.ndarray:
    """Links among fingerprints that share a variant in one range of the variant space.

    A range fixes the highest bits and leaves ``free`` of them; ``left`` says how many bits
    each fingerprint may still flip there. Returns distinct pairs of nodes, smaller first.
    """
    sizes = np.array([len(_masks(free, k)) for k in range(left.max(initial=0) + 1)])
    if free and len(marks) > 1 and sizes[left].sum() > VARIANTS_AT_ONCE:
        top = (marks >> np.uint64(free - 1)) & np.uint64(1)
        parts = []
        for half in (0, 1):
            remaining = left - (top != half)
            inside = remaining >= 0
            parts.append(links_in_range(marks[inside], nodes[inside], remaining[inside], free - 1))
        return np.unique(np.concatenate(parts), axis=0)
    low = marks & np.uint64((1 << free) - 1)
    variants, owners = [], []
    for k in range(len(sizes)):
        own = np.flatnonzero(left == k)
        masks = _masks(free, k)
        variants.append((low[own][:, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant, kind="stable")
    variant, owner = variant[order], owner[order]
    starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]][: len(variant)])
    counts = np.diff(np.r_[starts, len(variant)])
    shared = counts > 1
    # all that meet at a variant are linked through the smallest node among them
    smallest = np.minimum.reduceat(nodes[owner], starts)[shared] if len(starts) else nodes[:0]
    met = np.repeat(shared, counts)
    a, b = np.repeat(smallest, counts[shared]), nodes[owner[met]]
    return np.unique(np.stack([a, b], axis=1)[a != b], axis=0)


def near_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``low`` < ``high`` that join all fingerprints at most ``max_bits`` apart.

    ``nodes`` has one row per distinct ``simhash`` with its ``node`` number. Fingerprints
    meeting at a variant are linked to the smallest node there instead of pairwise, so a
    large group yields as many links as members, not their square.
    """
    radius = -(-max_bits // 2)
    variants = nodes.count() * len(_masks(BITS, radius))
    prefix = max(1, (variants // VARIANTS_AT_ONCE).bit_length())
    turns = [int(m) for m in _masks(prefix, radius)]

    def link(table: pa.Table) -> pa.Table:
        marks = table["simhash"].to_numpy().view(np.uint64)
        node = table["node"].to_numpy()
        turned = np.bitwise_count(table["turn"].to_numpy())
        pairs = links_in_range(marks, node, radius - turned.astype(np.int64), BITS - prefix)
        order = np.argsort(node)
        low, high = (marks[order[np.searchsorted(node, side, sorter=order)]] for side in pairs.T)
        near = np.bitwise_count(low ^ high) <= max_bits
        return pa.table({"low": pairs[near, 0], "high": pairs[near, 1]})

    sent = nodes.select("simhash", "node", F.explode(F.array(*[F.lit(t) for t in turns])).alias("turn"))
    ranges = F.shiftrightunsigned("simhash", BITS - prefix).bitwiseXOR(F.col("turn")).alias("range")
    return sent.select("simhash", "node", F.col("turn").cast("long").alias("turn"), ranges).groupBy("range").applyInArrow(
        link, "low long, high long"
    ).distinct()


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``max_bits``.

    Returns one row per input row: ``doc_id``, ``simhash`` (signed), ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` reachable. NULL, empty
    and blank texts have fingerprint zero and are linked like any other. ``max_bits`` is even:
    an odd limit would let through the next even one within a shared variant. Rows without
    a ``doc_id`` join groups through their fingerprints but name none.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    marks = stored(fingerprints(docs, words), "fingerprints")
    nodes = marks.groupBy("simhash").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("_n"))
    labels = component_labels(near_links(nodes.where("node is not null"), max_bits))
    # a fingerprint that is neither repeated nor linked names its own document
    groups = nodes.join(labels, "node", "left").where("_n > 1 or component is not null")
    named = groups.select("simhash", F.coalesce("component", "node").alias("_component"))
    return join_salted(marks, named, "simhash", "doc_id").select(
        "doc_id",
        "simhash",
        F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
        F.coalesce("_component", "doc_id").alias("component_id"),
    )
