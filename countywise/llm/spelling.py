"""Groups of spelling variants: each word's near words, and the common form it stands for.

Two words are near when one edit turns one into the other. Every word generates its edits
and asks a Bloom filter of the vocabulary about each; only those that the filter holds are
shuffled, to a join with the vocabulary that removes its errors. The filter is split by word
length, since an edit's length is known, and into blocks of 64 bits, so that a question reads
one number.

A word's hash is the sum of a number for each of its letters at their places. All edits of
thousands of words are thus hashed with a few array operations and spelled out only when the
filter holds them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywise.llm.common import stored

#: Letters of words once A-Z are lower-cased: a to z and U+00C0 to U+00FF.
LETTERS = np.r_[ord("a") : ord("z") + 1, 0xC0:0x100].astype(np.uint64)
RUN = "[a-zÀ-ÿ]"
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 1 << 20
BITS_PER_WORD = 32
#: Words whose edits are generated at once.
WORDS_AT_ONCE = 2048


def word_counts(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and how often it occurs (``n``) in the whole texts, for frequent enough words.

    Words are maximal runs of letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z lower-cased, of at least
    ``min_letters``. NULL texts have none.
    """
    pattern = re.compile(f"{RUN}{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                # bytes.lower() changes A-Z alone
                seen.update(pattern.findall((text.as_py() or b"").lower().decode()))
                if len(seen) > COUNTED_AT_ONCE:
                    yield sent()
                    seen.clear()
        yield sent()

    found = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Each 64-bit number scattered over all 64-bit numbers."""
    with np.errstate(over="ignore"):
        x = numbers * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def letter_hashes(letters: np.ndarray, place: np.ndarray | int) -> np.ndarray:
    """The number that a letter at a place adds to its word's hash."""
    return _mixed(letters.astype(np.uint64) + (np.asarray(place, np.uint64) + np.uint64(1) << np.uint64(24)))


def spelled(words: list[str], length: int) -> np.ndarray:
    """Words of one length as a table of code points."""
    return np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's block and the four or fewer bits it has there."""
    mixed = _mixed(hashes)
    block = ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    bits = np.zeros_like(mixed)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
    return block, bits


def vocabulary_filter(words: DataFrame, max_blocks: int) -> dict[int, np.ndarray]:
    """A Bloom filter per word length, of one 64-bit block for every two words.

    Tasks set the bits of their words and an aggregate joins them, so only blocks come back:
    at most ``max_blocks`` in all, 8 bytes each. Past that the filters let more through.
    """
    lengths = {r["length"]: r["n"] for r in words.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = {length: -(-n * BITS_PER_WORD // 64) for length, n in lengths.items()}
    shrink = min(1.0, max_blocks / max(1, sum(wanted.values())))
    blocks = {length: max(1, int(n * shrink)) for length, n in wanted.items()}

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[str]] = {}
            for word in batch["word"].to_pylist():
                by_length.setdefault(len(word), []).append(word)
            for length, own in by_length.items():
                hashes = letter_hashes(spelled(own, length), np.arange(length)).sum(axis=1, dtype=np.uint64)
                block, mask = _places(hashes, blocks[length])
                yield pa.RecordBatch.from_pydict(
                    {"length": pa.array(np.full(len(own), length), pa.int32()), "block": block, "bits": mask.view(np.int64)}
                )

    set_bits = words.select("word").mapInArrow(bits, "length int, block long, bits long")
    found = set_bits.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = {length: np.zeros(n, np.uint64) for length, n in blocks.items()}
    length, block, mask = (found[c].to_numpy() for c in ("length", "block", "bits"))
    for one, table in out.items():
        table[block[length == one]] = mask[length == one].view(np.uint64)
    return out


def held_edits(words: list[str], filters: dict[int, np.ndarray]) -> tuple[list[str], list[int], list[bool]]:
    """The edits of words (all of one length) that the filters hold.

    Letters are replaced and deleted; insertions are the deletions of the longer word. Returns
    the edits, which word each comes from, and whether a letter was deleted.
    """
    length, edits, sources, shorter = len(words[0]), [], [], []
    letters = spelled(words, length)
    places = np.arange(length)
    own = letter_hashes(letters, places)
    total = own.sum(axis=1, dtype=np.uint64)

    def held(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
        block, bits = _places(hashes, len(table))
        return table[block] & bits == bits

    with np.errstate(over="ignore"):
        for at in places:
            hashes = (total - own[:, at])[:, None] + letter_hashes(LETTERS, at)[None, :]
            hits = held(hashes, filters[length]) & (letters[:, at][:, None] != LETTERS[None, :])
            for i, letter in np.argwhere(hits).tolist():
                edits.append(f"{words[i][:at]}{chr(LETTERS[letter])}{words[i][at + 1 :]}")
                sources.append(i)
                shorter.append(False)
        if length - 1 in filters:
            # letters behind a deleted one move up a place
            moved = letter_hashes(letters[:, 1:], places[:-1])
            behind = np.zeros_like(own)
            behind[:, :-1] = moved[:, ::-1].cumsum(axis=1, dtype=np.uint64)[:, ::-1]
            before = own.cumsum(axis=1, dtype=np.uint64) - own
            hits = held(before + behind, filters[length - 1])
            # of a run of equal letters any one may go: the result is the same
            hits[:, 1:] &= letters[:, 1:] != letters[:, :-1]
            for i, at in np.argwhere(hits).tolist():
                edits.append(words[i][:at] + words[i][at + 1 :])
                sources.append(i)
                shorter.append(True)
    return edits, sources, shorter


def near_words(words: DataFrame, max_blocks: int = 1 << 21) -> DataFrame:
    """All ordered pairs of near words: ``word``, ``other`` and how often the other occurs (``other_n``).

    ``words`` has each ``word`` once, made of ``LETTERS``, with its count ``n``. ``max_blocks`` bounds the
    filter sent to every task (16 MB by default). With more words than it can tell apart, more
    edits are shuffled; the result is the same.
    """
    sent = words.sparkSession.sparkContext.broadcast(vocabulary_filter(words, max_blocks))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[tuple[str, int]]] = {}
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                by_length.setdefault(len(word), []).append((word, n))
            for rows in by_length.values():
                for at in range(0, len(rows), WORDS_AT_ONCE):
                    some = rows[at : at + WORDS_AT_ONCE]
                    edits, sources, shorter = held_edits([w for w, _ in some], sent.value)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "edit": pa.array(edits, pa.string()),
                            "source": pa.array([some[i][0] for i in sources], pa.string()),
                            "source_n": pa.array([some[i][1] for i in sources], pa.int64()),
                            "shorter": pa.array(shorter, pa.bool_()),
                        }
                    )

    asked = words.select("word", "n").mapInArrow(probe, "edit string, source string, source_n long, shorter boolean")
    met = asked.join(words.select(F.col("word").alias("edit"), "n"), "edit")
    there = F.struct(F.col("source").alias("word"), F.col("edit").alias("other"), F.col("n").alias("other_n"))
    back = F.struct(F.col("edit").alias("word"), F.col("source").alias("other"), F.col("source_n").alias("other_n"))
    # a replacement is found from both of its words, a deletion only from the longer one
    return met.select(F.inline(F.when(F.col("shorter"), F.array(there, back)).otherwise(F.array(there))))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one, its ``root``.

    ``forms`` has a row per word that has a form. Each pass doubles the steps taken, and a form is
    several times as frequent as its word, so few passes are needed.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        moved = reached.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
        reached = stored(moved, "word-roots")


def spelling_variants(words: DataFrame, times: int = 5, max_blocks: int = 1 << 21) -> DataFrame:
    """Say for every word of a vocabulary which more common word it is a variant of.

    ``words`` has each ``word`` once with its count ``n``, as ``word_counts`` returns them. A word's
    ``form`` is the most frequent word near it (ties: the first in code-point order), if that
    occurs at least ``times`` as often, else NULL. ``root`` follows forms to the last one and is
    the word itself if it has none. Also returns ``n_near``, how many words are near, and
    ``form_n``. An empty vocabulary gives no rows.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    near = near_words(words, max_blocks)
    nobody = [F.lit(None).cast("string").alias("other"), F.lit(None).cast("long").alias("other_n")]
    every = near.withColumn("n", F.lit(None).cast("long")).unionByName(words.select("word", "n", *nobody))
    best = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("other_n")).alias("less"), "other"))).alias("_best")
    counted = every.groupBy("word").agg(F.max("n").alias("n"), F.count("other").alias("n_near"), best)
    common = -F.col("_best.less") >= times * F.col("n")
    found = stored(
        counted.select(
            "word",
            F.when(common, F.col("_best.other")).alias("form"),
            "n",
            "n_near",
            F.when(common, -F.col("_best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
