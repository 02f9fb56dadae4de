"""Prefix trie of conversations: which openings are shared, by how many, and what that saves.

Sorted by their turns, conversations that share an opening are neighbours, and the number of
turns two neighbours share is all that is needed to build the trie. Every range of the sorted
conversations is worked on alone: its neighbour links are joined by union-find, deepest first,
and each merge of groups is a node where the trie branches. Nodes that reach over a range's
border, a path along each border, are what remains of the range once the rest is done;
they are added up across ranges by their openings.

Turns travel as 16-byte digests, so texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countywise.llm.common import join_salted, stored

MARK = 16
#: Turns that a range of sorted conversations holds, about.
RANGE_TURNS = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"
NOTHING = hashlib.sha256(b"").hexdigest()
NODES = (
    "key binary, parent_key binary, part int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, repeated long, above long, ends_sha256 string, ids string"
)


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``marks`` (its turns' digests joined) and ``words`` per turn.

    Turns are ordered by ``turn``, NULL first; ties by role, then digest. NULL roles and texts are
    empty. ``conversations`` may name further ``conv_id``, which have no turns. Rows without a
    ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # the role's length keeps its end apart from the text's start
    mark = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    order = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), mark.alias("mark"))
    words = F.regexp_count(text, F.lit(WORD)).alias("words")
    rows = turns.select("conv_id", F.struct(order.alias("order"), words).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    own = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("_turns"))
    return own.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform("_turns", lambda t: t["order"]["mark"]), "")).alias("marks"),
        F.transform("_turns", lambda t: t["words"]).alias("words"),
    )


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two sequences of digests have in common from the start."""
    n = min(len(a), len(b)) // MARK
    if a[: n * MARK] == b[: n * MARK]:
        return n
    first, second = (np.frombuffer(s, np.uint64, 2 * n) for s in (a, b))
    return int(np.argmax(first != second)) // 2


def merge_neighbours(lengths: np.ndarray, shared: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Join sorted sequences into the nodes of their trie, by union-find over neighbour links.

    ``shared[i]`` tells how many turns sequence i has in common with the one before it. Links are
    followed in descending depth. When groups meet at a depth, each closes the run of nodes
    it had below: all of them have the same members. Returns a row per run: first member and
    end, shallowest and deepest depth, children and sequences ending at the deepest node,
    smallest id, and the members' start, end and smallest id of the node above.
    """
    n = len(lengths)
    up, end, low = list(range(n)), list(range(1, n + 1)), ids.tolist()
    depth_of, children, ends, runs = lengths.tolist(), [0] * n, [1] * n, []

    def find(x: int) -> int:
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return x

    links = (np.argsort(-shared[1:], kind="stable") + 1).tolist()
    at = 0
    while at < len(links):
        depth, closed = int(shared[links[at]]), []
        while at < len(links) and shared[links[at]] == depth:
            left, right = find(links[at] - 1), find(links[at])
            for group in (left, right):
                if depth_of[group] > depth:
                    closed.append((group, end[group], depth + 1, depth_of[group], children[group], ends[group], low[group]))
                    depth_of[group], children[group], ends[group] = depth, 1, 0
            up[right], end[left], low[left] = left, end[right], min(low[left], low[right])
            children[left] += children[right]
            ends[left] += ends[right]
            at += 1
        for run in closed:
            parent = find(run[0])
            runs.append((*run, parent, end[parent], low[parent]))
    runs.append((0, n, 0, depth_of[0], children[0], ends[0], low[0], 0, n, 0))
    return np.array(runs, np.int64)


def _prefix_keys(marks: bytes, turns: int) -> list[bytes]:
    """Names for the openings of 0 to ``turns`` turns of a sequence, the same wherever they occur."""
    running = hashlib.blake2b(digest_size=16)
    keys = [running.digest()]
    for at in range(0, min(turns * MARK, len(marks)), MARK):
        running.update(marks[at : at + MARK])
        keys.append(running.copy().digest())
    return keys


def range_nodes(table: pa.Table) -> pa.Table:
    """The trie nodes of one range of conversations, complete or, at its borders, in part.

    ``side`` is 0 for the range's own rows; -1 marks the last sequence before the range and 1
    the first after it. Partial nodes have a ``key``, their sums over this range, and the
    ``ids`` of conversations ending there.
    """
    side, marks = table["side"].to_numpy(), table["marks"].to_pylist()
    ids = table["conv_id"].fill_null(0).to_numpy()
    own = sorted(np.flatnonzero(side == 0).tolist(), key=lambda i: (marks[i], ids[i]))
    words, ids, n = table["words"].combine_chunks().take(pa.array(own)), ids[own], len(own)
    sequences = [marks[i] for i in own]
    border = {int(s): marks[i] for i, s in enumerate(side) if s}
    left = shared_turns(border[-1], sequences[0]) if -1 in border else -1
    right = shared_turns(sequences[-1], border[1]) if 1 in border else -1
    lengths = np.array([len(s) // MARK for s in sequences])
    shared = np.array([left, *map(shared_turns, sequences, sequences[1:]), right])

    starts = np.r_[0, np.cumsum(lengths)]
    total = np.r_[0, np.cumsum(words.flatten().to_numpy())]
    begin = starts[:-1]
    # words in the turns shared with the sequence before; sequences that no later one continues
    repeated = np.r_[0, np.cumsum(total[begin + np.maximum(shared[:-1], 0)] - total[begin])]
    leaves = np.r_[0, np.cumsum(shared[1:] < lengths)]

    runs = merge_neighbours(lengths, shared[:-1], ids)
    sizes = runs[:, 3] - runs[:, 2] + 1
    first, end, top, bottom, children, ending, low, up_first, up_end, up_low = runs.repeat(sizes, axis=0).T
    depth = np.arange(sizes.sum()) - (np.cumsum(sizes) - sizes).repeat(sizes) + top
    deepest, shallowest = depth == bottom, depth == top
    from_left, to_right = (first == 0) & (depth <= left), (end == n) & (depth <= right)
    partial = from_left | to_right
    # inside a run the node above has the same members
    up_first, up_end, up_low = (np.where(shallowest, a, b) for a, b in ((up_first, first), (up_end, end), (up_low, low)))
    up_partial = (depth > 0) & (((up_first == 0) & (depth - 1 <= left)) | ((up_end == n) & (depth - 1 <= right)))
    n_children = np.where(deepest, children, 1) - ((first == 0) & (depth < left))
    again = repeated[end] - repeated[first + 1] + np.where(from_left, repeated[1], 0)
    above = total[begin[first] + np.maximum(depth - 1, 0)] - total[begin[first]]

    by_side = [_prefix_keys(s, max(left, right)) for s in (sequences[0], sequences[-1])]

    def keys(which: np.ndarray, starts: np.ndarray, depths: np.ndarray) -> pa.Array:
        found = [None] * len(which)
        for i in np.flatnonzero(which).tolist():
            found[i] = by_side[int(starts[i] != 0)][depths[i]]
        return pa.array(found, pa.binary())

    sums, lists, names = [None] * len(depth), [None] * len(depth), list(map(str, ids.tolist()))
    for i in np.flatnonzero(deepest & (ending > 0)).tolist():
        joined = ",".join(names[first[i] : first[i] + ending[i]])
        if partial[i]:
            lists[i] = joined
        else:
            sums[i] = hashlib.sha256(joined.encode()).hexdigest()
    count = end - first
    return pa.table(
        {
            "key": keys(partial, first, depth),
            "parent_key": keys(up_partial, up_first, depth - 1),
            "part": pa.array(np.full(len(depth), table["part"][0].as_py()), pa.int32()),
            "conv_id": low,
            "depth": depth,
            "parent_conv_id": pa.array(up_low, pa.int64(), mask=up_partial | (depth == 0)),
            "n_convs": count,
            "n_children": n_children,
            "n_leaves": leaves[end] - leaves[first],
            "repeated": again,
            "above": above,
            "ends_sha256": pa.array(sums, pa.string()),
            "ids": pa.array(lists, pa.string()),
        }
    )


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per key over its lists of ids, which arrive in order; one list is held at a time."""
    key = running = None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [running.hexdigest()]})

    for batch in batches:
        for next_key, ids in zip(batch["key"], batch["ids"]):
            if next_key.as_py() == key:
                running.update(b"," + ids.as_py().encode())
                continue
            if key is not None:
                yield done()
            key, running = next_key.as_py(), hashlib.sha256(ids.as_py().encode())
    if key is not None:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every opening that occurs in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), as a node of a trie.

    A node of depth d is a distinct sequence of d first turns; its members are the conversations
    that begin with it, and the root (d = 0) has them all. Returns per node: ``conv_id`` (smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes
    without children at or below it), ``saved_tokens`` (words that needn't be processed again if
    every opening at or below it is processed once) and ``ends_sha256`` (of the ids of the
    members that end here, ascending, joined by commas).

    See ``turn_sequences`` for the order of turns, NULLs and conversations without turns. Equal
    conversations share all their nodes. Without any conversation there is no node. The
    digests of one conversation, 16 bytes a turn, are held by one task.
    """
    sequences = stored(turn_sequences(turns, conversations), "turn-sequences")
    ranges = (sequences.agg(F.sum(F.size("words") + 1)).first()[0] or 0) // RANGE_TURNS + 1
    spread = max(ranges, int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = sequences.repartitionByRange(spread, "marks", "conv_id").withColumn("part", F.spark_partition_id())
    ordered = stored(ordered, "ordered-conversations")
    # one row per range from here to the windows' end
    edges = ordered.groupBy("part").agg(F.min("marks").alias("_first"), F.max("marks").alias("_last"))
    row = Window.orderBy("part")
    beside = edges.select("part", F.lag("_last").over(row).alias("_before"), F.lead("_first").over(row).alias("_after"))
    parts = ordered.withColumn("side", F.lit(0))
    for name, side in (("_before", -1), ("_after", 1)):
        border = beside.where(F.col(name).isNotNull()).select("part", F.col(name).alias("marks"), F.lit(side).alias("side"))
        parts = parts.unionByName(border, allowMissingColumns=True)
    nodes = stored(parts.groupBy("part").applyInArrow(range_nodes, NODES), "trie-nodes")

    partial = nodes.where("key is not null")
    lists = partial.where("ids is not null").select("key", "part", "ids").repartition("key").sortWithinPartitions("key", "part")
    sums = partial.groupBy("key").agg(
        *[F.max(c).alias(c) for c in ("parent_key", "depth", "above")],
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "repeated")],
    )
    hashes = lists.mapInArrow(_hash_lists, "key binary, ends_sha256 string")
    merged = stored(sums.join(hashes, "key", "left"), "border-nodes")
    every = nodes.where("key is null").drop("key", "part", "ids").unionByName(merged.drop("key"), allowMissingColumns=True)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    below = join_salted(every.where("parent_key is not null"), parents, "parent_key", "conv_id")
    named = below.withColumn("parent_conv_id", F.col("_parent")).drop("_parent")
    return every.where("parent_key is null").unionByName(named).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("repeated") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"),
    )
