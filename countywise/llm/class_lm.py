"""Log-probability of texts under a class-based bigram model.

Exchange clustering puts words into classes so that a word's class says as much as possible
about the class of the next. A text's probability is then the product of class transitions
and of words within their classes.

The corpus is tokenized once into blocks. A block has its own small vocabulary and the text
as numbers into it, so whatever the model knows about words reaches a block by one join on
its distinct words, and later passes work on arrays. Words are in the order of a hash in every
block and every part of the whole vocabulary: a part's words lie next to each other in a block,
and passes send a byte per word and no word itself.
"""

from __future__ import annotations

import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywise.llm.common import LOWER_BYTES, stored

#: The token after the last word of a text; no word contains a line feed.
END = b"\n"
BLOCK_TOKENS = 1_000_000
#: Words of blocks that one row of the vocabulary holds, about; small inputs have MIN_PARTS rows.
PART_WORDS = 1_000_000
MIN_PARTS = 64
#: Counts of neighbours that a task holds before it sends them.
ENTRIES_AT_ONCE = 1 << 23


def pack_numbers(numbers: np.ndarray) -> bytes:
    """32-bit numbers as compressed bytes, all lowest bytes first, then the next ones."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """The numbers that ``pack_numbers`` was given."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


def pack_rising(numbers: np.ndarray) -> bytes:
    """Ascending numbers, packed as their differences."""
    return pack_numbers(np.diff(numbers, prepend=0).astype(np.int32))


def unpack_rising(packed: bytes) -> np.ndarray:
    """The 64-bit numbers that ``pack_rising`` was given."""
    return np.cumsum(unpack_numbers(packed), dtype=np.int64)


def hash_order(words: list[bytes]) -> list[int]:
    """Where words lie when sorted by a hash, ties by the words themselves."""
    hashes = list(map(zlib.crc32, words))
    return sorted(range(len(words)), key=lambda i: (hashes[i], words[i]))


def token_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents as numbers into the block's own list of words.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``. A block has its ``words``, how often
    each occurs outside held-out texts (``counts``), all texts' word numbers in a row
    (``tokens``, packed) and per text its id, held-out mark and end in that row. Words are in hash
    order.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tokens, rows, ends = {END: 0}, array("i"), [], []

        def close() -> pa.RecordBatch:
            row = np.frombuffer(tokens, np.int32)
            held = np.repeat([h for _, h in rows], np.diff([0, *ends]))
            order = hash_order(own := list(words))
            counts = np.bincount(row[~held.astype(bool)], minlength=len(own))[order]
            number = np.empty(len(own), np.int32)
            number[order] = np.arange(len(own), dtype=np.int32)
            return pa.RecordBatch.from_pydict(
                {
                    "block": [uuid.uuid4().int >> 65],
                    "words": pa.array([[own[i] for i in order]], pa.list_(pa.binary())),
                    "counts": pa.array([counts], pa.list_(pa.int64())),
                    "tokens": pa.array([pack_numbers(number[row])], pa.binary()),
                    "doc_ids": pa.array([[i for i, _ in rows]]),
                    "held_out": pa.array([[h for _, h in rows]], pa.list_(pa.bool_())),
                    "ends": pa.array([ends], pa.list_(pa.int64())),
                }
            )

        for batch in batches:
            for doc_id, text, held in zip(batch["doc_id"].to_pylist(), batch["text"], batch["held_out"].to_pylist()):
                found = (text.as_py() or b"").translate(LOWER_BYTES).split()
                tokens.extend([words.setdefault(w, len(words)) for w in found])
                tokens.append(0)
                rows.append((doc_id, bool(held)))
                ends.append(len(tokens))
                if len(tokens) >= BLOCK_TOKENS:
                    yield close()
                    words, tokens, rows, ends = {END: 0}, array("i"), [], []
        if rows:
            yield close()

    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), "held_out").mapInArrow(
        encode,
        f"block long, words array<binary>, counts array<long>, tokens binary, doc_ids array<{kind}>, "
        "held_out array<boolean>, ends array<long>",
    )


def previous_tokens(ends: np.ndarray, n: int) -> np.ndarray:
    """Where each token's predecessor lies in its block; -1 at the start of a text."""
    before = np.arange(-1, n - 1, dtype=np.int32)
    before[np.r_[0, ends[:-1]]] = -1
    return before


def exchange_classes(pairs: np.ndarray, classes: int, passes: int = 12) -> np.ndarray:
    """Assign words to classes by exchange: move each to the class that gains most.

    ``pairs[a, b]`` counts word b after word a, words being sorted by falling frequency. The
    gain is that of the class bigram likelihood, so every pass raises it; passes stop when
    no word moves.
    """
    n = len(pairs)
    of = np.arange(n) % classes
    one_hot = np.eye(classes)[of]
    table = one_hot.T @ pairs @ one_hot

    def xlogx(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(passes):
        moved = 0
        for w in range(n):
            after = np.bincount(of, pairs[w], classes)
            before = np.bincount(of, pairs[:, w], classes)
            own, old = pairs[w, w], of[w]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain = (xlogx(table + after) - xlogx(table)).sum(axis=1) + (xlogx(table + before[:, None]) - xlogx(table)).sum(axis=0)
            corner = np.diag(table)
            gain += xlogx(corner + after + before + own) - xlogx(corner + after) - xlogx(corner + before) + xlogx(corner)
            gain -= xlogx(rows + after.sum() + own) - xlogx(rows) + xlogx(columns + before.sum() + own) - xlogx(columns)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-9 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            moved += new != old
            of[w] = new
        if not moved:
            break
    return of


def most_frequent_words(blocks: DataFrame, n: int) -> list[bytes]:
    """The ``n`` most frequent words outside held-out texts; ties go by the words' bytes."""
    counted = blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select("w.*").where("counts > 0")
    best = counted.groupBy("words").agg(F.sum("counts").alias("n")).orderBy(F.desc("n"), "words").limit(n)
    return [bytes(r["words"]) for r in best.collect()]


def _core_pairs(blocks: DataFrame, core: list[bytes]) -> np.ndarray:
    """How often each core word follows each other one outside held-out texts."""
    size, sent = len(core), blocks.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(core)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                number = np.array([sent.value.get(w, -1) for w in row["words"]], np.int32)
                tokens, ends = unpack_numbers(row["tokens"]), np.array(row["ends"])
                before, held = previous_tokens(ends, len(tokens)), np.repeat(row["held_out"], np.diff(np.r_[0, ends]))
                a, b = number[tokens[before]], number[tokens]
                total += np.bincount((a * size + b)[(before >= 0) & (a >= 0) & (b >= 0) & ~held], minlength=size * size)
        pair = np.flatnonzero(total)
        for at in range(0, len(pair), 1 << 16):
            part = pair[at : at + (1 << 16)]
            yield pa.RecordBatch.from_pydict({"pair": part, "n": total[part]})

    found = blocks.select("words", "tokens", "ends", "held_out").mapInArrow(count, "pair long, n long")
    got = found.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size)
    out[got["pair"].to_numpy()] = got["n"].to_numpy()
    return out.reshape(size, size)


def _part_starts(words: pa.Array, parts: int) -> np.ndarray:
    """Where each part begins among words in hash order: a part is a range of hashes."""
    hashes = np.fromiter(map(zlib.crc32, words.to_pylist()), np.int64, len(words))
    return np.searchsorted(hashes * parts >> 32, np.arange(parts + 1))


def word_parts(blocks: DataFrame, parts: int) -> DataFrame:
    """The words of all blocks, each once, dealt over ``parts`` rows by ranges of a hash.

    A row has its ``words`` in hash order with their ``counts`` outside held-out texts. ``blocks`` lists
    the blocks that have words of this part, ``sizes`` how many, and ``ids`` (packed) which.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                starts = _part_starts(batch["words"][i].values, parts)
                used = np.flatnonzero(np.diff(starts))
                bounds = pa.array(np.r_[0, starts[used + 1]], pa.int32())
                own = [pa.ListArray.from_arrays(bounds, batch[c][i].values) for c in ("words", "counts")]
                block = pa.array(np.full(len(used), batch["block"][i].as_py()))
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), block, *own], ["part", "block", "words", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        lists = table["words"].combine_chunks()
        coded = lists.flatten().dictionary_encode()
        order = hash_order(coded.dictionary.to_pylist())
        number = np.empty(len(order), np.int32)
        number[order] = np.arange(len(order), dtype=np.int32)
        ids, counts = number[coded.indices.to_numpy()], np.zeros(len(order), np.int64)
        np.add.at(counts, ids, table["counts"].combine_chunks().flatten().to_numpy())
        row = {"words": coded.dictionary.take(pa.array(order, pa.int64())), "counts": pa.array(counts), "blocks": table["block"].combine_chunks(), "sizes": lists.value_lengths()}
        lists_of_one = {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for k, v in row.items()}
        return pa.table({"part": table["part"][:1], **lists_of_one, "ids": pa.array([pack_numbers(ids)], pa.binary())})

    pieces = blocks.select("block", "words", "counts").mapInArrow(split, "part int, block long, words array<binary>, counts array<long>")
    return pieces.groupBy("part").applyInArrow(
        merge, "part int, words array<binary>, counts array<long>, blocks array<long>, sizes array<int>, ids binary"
    )


def _send_classes(words: DataFrame, with_counts: bool = False) -> DataFrame:
    """What each block is told about its words: per part their ids there, classes and, if asked for, counts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, own = unpack_numbers(batch["ids"][i].as_py()), np.frombuffer(batch["classes"][i].as_py(), np.uint8)
                counts = batch["counts"][i].values.to_numpy() if with_counts else None
                pieces = np.split(ids, np.cumsum(batch["sizes"][i].values.to_numpy())[:-1])
                for at in range(0, len(pieces), 256):
                    some = pieces[at : at + 256]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "block": batch["blocks"][i].values[at : at + 256],
                            "part": pa.array(np.full(len(some), batch["part"][i].as_py()), pa.int32()),
                            "ids": pa.array([b"" if with_counts else pack_rising(x) for x in some], pa.binary()),
                            "classes": pa.array([own[x].tobytes() for x in some], pa.binary()),
                            "counts": pa.array([counts[x].tobytes() if with_counts else b"" for x in some], pa.binary()),
                        }
                    )

    columns = ["part", "blocks", "sizes", "ids", "classes", *(["counts"] if with_counts else [])]
    told = words.select(*columns).mapInArrow(send, "block long, part int, ids binary, classes binary, counts binary")
    return told.groupBy("block").agg(F.collect_list(F.struct("part", "ids", "classes", "counts")).alias("told"))


def _told_words(told: list[dict], *columns: str) -> list[list]:
    """What a block was told about its words, part by part, which is the order of its words."""
    told = sorted(told, key=lambda m: m["part"])
    return [[m[c] for m in told] for c in columns]


def _add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sums of their counts."""
    keys, at = np.unique(np.concatenate(keys), return_inverse=True)
    return keys, np.bincount(at, np.concatenate(counts), len(keys)).astype(np.int64)


def neighbour_counts(blocks: DataFrame, words: DataFrame, classes: int) -> DataFrame:
    """How often each word has each class after and before it, summed over all blocks.

    ``words`` are the rows of ``word_parts`` with ``classes``, a byte per word; the number
    ``classes`` stands for none yet. Returns per part ``keys``, the word's id times 2 ``classes`` plus the
    class after it, or plus ``classes`` and the class before it, and their counts ``n``, both packed.
    Tasks add up the blocks they hold before anything is sent.
    """
    width = 2 * classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        entries = 0

        def sent() -> pa.RecordBatch:
            sums = {part: _add_up(*zip(*found)) for part, found in held.items()}
            return pa.RecordBatch.from_pydict(
                {
                    "part": pa.array(list(sums), pa.int32()),
                    "keys": pa.array([pack_rising(keys) for keys, _ in sums.values()], pa.binary()),
                    "n": pa.array([zstandard.compress(n.tobytes(), 1) for _, n in sums.values()], pa.binary()),
                }
            )

        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch[k][i].as_py() for k in ("tokens", "ends", "held_out", "told")}
                parts, ids, own = _told_words(row["told"], "part", "ids", "classes")
                starts = np.cumsum([0, *map(len, own)])
                ids = np.concatenate([unpack_rising(x) for x in ids])
                own = np.frombuffer(b"".join(own), np.uint8).astype(np.int64)
                tokens, ends = unpack_numbers(row["tokens"]), np.array(row["ends"])
                before = previous_tokens(ends, len(tokens))
                use = (before >= 0) & ~np.repeat(row["held_out"], np.diff(np.r_[0, ends]))
                first, second = tokens[before[use]].astype(np.int64), tokens[use].astype(np.int64)
                after = (first * width + own[second])[own[second] < classes]
                keys = np.r_[after, (second * width + classes + own[first])[own[first] < classes]]
                keys.sort()
                new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
                n, keys = np.diff(np.r_[new, len(keys)]), keys[new]
                bounds = np.searchsorted(keys, starts * width)
                keys = ids[keys // width] * width + keys % width
                for part, a, b in zip(parts, bounds, bounds[1:]):
                    if b > a:
                        held.setdefault(part, []).append((keys[a:b], n[a:b]))
                entries += len(keys)
                if entries > ENTRIES_AT_ONCE:
                    yield sent()
                    held, entries = {}, 0
        yield sent()

    def add(table: pa.Table) -> pa.Table:
        keys, n = _add_up(*zip(*[_unpack_counts(table, i) for i in range(table.num_rows)]))
        return pa.table({"part": table["part"][:1], "keys": pa.array([pack_rising(keys)], pa.binary()), "n": pa.array([zstandard.compress(n.tobytes(), 1)], pa.binary())})

    found = blocks.select("block", "tokens", "ends", "held_out").join(_send_classes(words), "block").drop("block")
    return found.mapInArrow(count, "part int, keys binary, n binary").groupBy("part").applyInArrow(add, "part int, keys binary, n binary")


def _unpack_counts(batch: pa.RecordBatch | pa.Table, i: int) -> tuple[np.ndarray, np.ndarray]:
    keys, n = batch["keys"][i].as_py(), batch["n"][i].as_py()
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return unpack_rising(keys), np.frombuffer(zstandard.decompress(n), np.int64)


def _class_table(counted: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other one, from the counts of words that have a class."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((classes + 1) * classes, np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                (keys, n), own = _unpack_counts(batch, i), np.frombuffer(batch["classes"][i].as_py(), np.uint8).astype(np.int64)
                after = keys % (2 * classes) < classes
                np.add.at(table, own[keys[after] // (2 * classes)] * classes + keys[after] % (2 * classes), n[after])
        pair = np.flatnonzero(table[: classes * classes])
        yield pa.RecordBatch.from_pydict({"pair": pair, "n": table[pair]})

    out = np.zeros(classes * classes)
    for r in counted.select("keys", "n", "classes").mapInArrow(add, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        out[r["pair"]] = r["n"]
    return out.reshape(classes, classes)


def class_likelihood(table: np.ndarray) -> float:
    """The log-likelihood of class bigrams, without the part that no choice of classes changes."""
    return float(sum(sign * (x * np.log(np.maximum(x, 1))).sum() for sign, x in ((1, table), (-1, table.sum(axis=0)), (-1, table.sum(axis=1)))))


def _best_classes(counted: DataFrame, table: np.ndarray, classes: int) -> DataFrame:
    """Each word's most likely class given all classes counted after and before it."""
    table = table + 0.1
    gain = np.log(table / table.sum(axis=1, keepdims=True) / table.sum(axis=0))
    sent = counted.sparkSession.sparkContext.broadcast(np.vstack([gain.T, gain]))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (keys, n), old = _unpack_counts(batch, i), np.frombuffer(batch["classes"][i].as_py(), np.uint8)
                # without neighbours that have a class, a new word starts anywhere and moves in the next pass
                best = np.where(old < classes, old, np.arange(len(old)) % classes).astype(np.uint8)
                for a in range(0, len(old), 1 << 14):
                    b = min(len(old), a + (1 << 14))
                    i0, i1 = np.searchsorted(keys, [a * 2 * classes, b * 2 * classes])
                    seen = np.bincount(keys[i0:i1] - a * 2 * classes, n[i0:i1], (b - a) * 2 * classes).reshape(b - a, -1)
                    best[a:b] = np.where(seen.any(axis=1), np.argmax(seen @ sent.value, axis=1), best[a:b])
                yield pa.RecordBatch.from_pydict({"part": batch["part"][i : i + 1], "classes": pa.array([best.tobytes()], pa.binary())})

    return counted.select("part", "keys", "n", "classes").mapInArrow(choose, "part int, classes binary")


def cluster_words(blocks: DataFrame, words: DataFrame, core: dict[bytes, int], classes: int, least_rise: float = 0.05) -> DataFrame:
    """``words`` (rows of ``word_parts``) with the class of every word, a byte each, as ``classes``.

    The words in ``core`` start in the classes given. Then all words, these included, move
    to the class that best explains the classes after and before them in the whole corpus,
    again and again until the log-likelihood rises by less than ``least_rise`` per token.
    Smaller rises no longer show in the scores of texts the model hasn't seen.
    """
    sent = blocks.sparkSession.sparkContext.broadcast(core)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [bytes(sent.value.get(w, classes) for w in row) for row in batch["words"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"part": batch["part"], "classes": pa.array(own, pa.binary())})

    placed = stored(words.select("part", "words").mapInArrow(start, "part int, classes binary"), "word-classes")
    best, kept = None, placed
    while True:
        counts = stored(neighbour_counts(blocks, words.join(placed, "part"), classes), "neighbour-counts")
        counted = placed.join(counts, "part", "left")
        table = _class_table(counted, classes)
        if placed is not kept or best is not None:
            reached = class_likelihood(table)
            if best is not None and reached <= best:
                break
            kept, rise, best = placed, np.inf if best is None else reached - best, reached
            if rise < least_rise * table.sum():
                break
        placed = stored(_best_classes(counted, table, classes), "word-classes")
    return words.join(kept, "part")


def score_texts(docs: DataFrame, core_words: int = 2048, classes: int = 64, prior: float = 10.0) -> DataFrame:
    """Score every text by a model learned from those not ``held_out``.

    ``docs`` has ``doc_id``, ``text`` (NULL: empty) and ``held_out``. Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram log10 probability) and ``score``, the
    class model's log10 probability of the text.

    The model gives a known word P(its class | class of the last known word) times P(word |
    class), and the event of an unknown word the share of words seen once in training.
    Transitions lean on the classes' own frequencies with the weight of ``prior``
    observations. Classes come from all words' neighbours in the whole corpus; the exchange
    of the ``core_words`` most frequent ones only gives them a start. With nothing to learn from, every word is unknown.
    """
    spark = docs.sparkSession
    blocks = stored(token_blocks(docs), "token-blocks")
    parts = max(MIN_PARTS, (blocks.agg(F.sum(F.size("words"))).first()[0] or 0) // PART_WORDS)
    words = stored(word_parts(blocks, parts), "word-parts")
    core = most_frequent_words(words, core_words)
    classes = max(1, min(classes, len(core)))
    of = exchange_classes(_core_pairs(blocks, core), classes) if core else []
    words = cluster_words(blocks, words, {w: int(c) for w, c in zip(core, of)}, classes)

    def class_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, counts in zip(batch["classes"], batch["counts"]):
                n = counts.values.to_numpy()
                own = np.frombuffer(own.as_py(), np.uint8)[n > 0]
                n = n[n > 0]
                size = np.zeros(classes, np.int64)
                np.add.at(size, own, n)
                yield pa.RecordBatch.from_pydict(
                    {"class": np.arange(classes), "n": size, "words": np.bincount(own, minlength=classes), "once": np.bincount(own[n == 1], minlength=classes)}
                )

    by_class = words.select("classes", "counts").mapInArrow(class_sizes, "class long, n long, words long, once long")
    sizes = {r["class"]: r for r in by_class.groupBy("class").agg(*[F.sum(c).alias(c) for c in ("n", "words", "once")]).collect()}
    total, vocabulary, once = (sum(r[k] for r in sizes.values()) for k in ("n", "words", "once"))
    unknown = (once + 1) / (total + 2) if total else 1.0
    class_n = np.array([sizes[c]["n"] if c in sizes else 0 for c in range(classes)], float)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text: its known tokens' classes in a row, and the parts of its score without transitions."""
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch[k][i].as_py() for k in ("tokens", "ends", "told")}
                tokens, ends = unpack_numbers(row["tokens"]), np.array(row["ends"])
                n, own = map(b"".join, _told_words(row["told"], "counts", "classes"))
                n, own = np.frombuffer(n, np.int64), np.frombuffer(own, np.uint8).astype(np.int16)
                own[n == 0] = 0
                seen = n > 0
                base = np.log10((n + 1) / (total + vocabulary + 1))
                within = np.where(seen, np.log10(np.maximum(n, 1) / np.maximum(class_n[own], 1)) + np.log10(max(1 - unknown, 1e-300)), np.log10(unknown))
                starts = np.r_[0, ends[:-1]]
                hits = seen[tokens]
                row_classes = own[tokens].astype(np.uint8)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_ids"][i].values,
                        "held_out": batch["held_out"][i].values,
                        "n_tokens": ends - starts,
                        "n_known": np.add.reduceat(hits.astype(np.int64), starts),
                        "base_score": np.add.reduceat(base[tokens], starts),
                        "within": np.add.reduceat(within[tokens], starts),
                        "classes": pa.array([row_classes[a:b][hits[a:b]].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    }
                )

    texts = stored(
        blocks.select("block", "tokens", "ends", "held_out", "doc_ids")
        .join(_send_classes(words, with_counts=True), "block")
        .mapInArrow(
            sequences,
            f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, within double, classes binary",
        ),
        "class-sequences",
    )

    def transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((classes + 1) * classes, np.int64)
        for batch in batches:
            for row in batch["classes"].to_pylist():
                own = np.frombuffer(row, np.uint8).astype(np.int64)
                seen += np.bincount(np.r_[classes, own[:-1]][: len(own)] * classes + own, minlength=len(seen))
        yield pa.RecordBatch.from_pydict({"pair": np.flatnonzero(seen), "n": seen[seen > 0]})

    counts = texts.where("not held_out").select("classes").mapInArrow(transitions, "pair long, n long")
    table = np.zeros((classes + 1) * classes)
    for r in counts.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[r["pair"]] = r["n"]
    table = table.reshape(classes + 1, classes)
    share = (class_n / total) if total else np.full(classes, 1 / classes)
    log_next = np.log10(np.maximum((table + prior * share) / (table.sum(axis=1, keepdims=True) + prior), 1e-300)).ravel()
    sent = spark.sparkContext.broadcast(log_next)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moves = []
            for row in batch["classes"].to_pylist():
                own = np.frombuffer(row, np.uint8).astype(np.int64)
                moves.append(float(sent.value[np.r_[classes, own[:-1]][: len(own)] * classes + own].sum()))
            score = batch["within"].to_numpy() + np.array(moves)
            yield pa.RecordBatch.from_arrays(
                [batch[k] for k in ("doc_id", "held_out", "n_tokens", "n_known")]
                + [pa.array(np.full(len(moves), total)), batch["base_score"], pa.array(score)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return texts.mapInArrow(
        finish,
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
