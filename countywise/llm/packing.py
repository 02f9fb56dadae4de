"""Packing of tokenized documents into fixed-length training sequences.

Documents are cut into pieces no longer than a sequence; the pieces are then placed under
three limits at once (tokens, segments and loss-bearing tokens) by the dot-product rule for
vector bin packing: the next piece of a sequence is the one whose demand points most along
the room that is left.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from countywise.llm.common import LOWER_BYTES, stored

#: Words a worker remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 1_000_000
PIECES_PER_GROUP = 50_000


def _byte_letters() -> dict[int, int]:
    """The printable character that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


def word_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """A function from UTF-8 text to its token ids as little-endian unsigned 32-bit numbers.

    Gives what the tokenizer gives for the whole text without special tokens added. It is
    for tokenizers that drop white space, so a text's ids are its words' ids, and each
    different word is encoded once. Plain words go straight to the vocabulary model; words
    that the normalizer changes in other ways than case take the whole tokenizer.
    """
    whole = Tokenizer.from_str(tokenizer_json)
    model, letters = whole.model, _byte_letters()
    parts = regex.compile(json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    known: dict[bytes, bytes] = {}

    def packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def part_ids(part: str) -> bytes:
        key = part.encode()
        if (ids := known.get(key)) is None:
            ids = known[key] = packed([x.id for x in model.tokenize(key.decode("latin-1").translate(letters))])
        return ids

    def word_ids(word: bytes) -> bytes:
        if (ids := known.get(word)) is None:
            text = word.decode()
            if "<|" in text or "Σ" in text or not unicodedata.is_normalized("NFC", text):
                ids = packed(whole.encode(text, add_special_tokens=False).ids)
            else:
                ids = b"".join(map(part_ids, parts.findall(text.lower())))
            known[word] = ids
        return ids

    def encode(text: bytes) -> bytes:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return b"".join(map(word_ids, text.translate(LOWER_BYTES).split()))

    return encode


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 1,
    max_tokens: int = 2048,
    max_loss_tokens: int | None = None,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize whole documents and cut them into pieces within both limits.

    Every document ends with ``end_id``, so a NULL or empty text is one token. Returns
    ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens`` and ``loss_tokens``: all tokens of a piece but its first,
    which nothing predicts, and those of the column ``prompt``, if named. A prompt's tokens
    come before its text's; models read but don't learn them.
    """
    max_loss_tokens = max_loss_tokens or max_tokens
    with open(tokenizer_file, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(sent.value)
        for batch in batches:
            rows, pieces = [], []
            for i, (asked, text) in enumerate(zip(batch["prompt"], batch["text"])):
                unlearned = encode(asked.as_py() or b"")
                ids = unlearned + encode(text.as_py() or b"") + end
                n, start = len(ids) // 4, 0
                while start < n:
                    learned_from = max(start + 1, len(unlearned) // 4)
                    stop = min(n, start + max_tokens, learned_from + max_loss_tokens)
                    crc = zlib.crc32(ids[start * 4 : stop * 4])
                    rows.append(i)
                    pieces.append((start, stop - start, crc, n, max(0, stop - learned_from)))
                    start = stop
            columns = np.array(pieces, np.int64).reshape(-1, 5).T
            names = ("start", "length", "ids_crc32", "doc_tokens", "loss_tokens")
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"].take(pa.array(rows, pa.int64()))} | {k: pa.array(v) for k, v in zip(names, columns)}
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    before = F.col(f"`{prompt}`") if prompt else F.lit(None).cast("string")
    texts = docs.select("doc_id", before.cast("binary").alias("prompt"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long"
    )


def fill_bins(demands: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place rows of ``demands`` into bins under ``limits``; returns each row's bin and order.

    One bin is filled at a time. Of the pieces that fit, the next is the one with the
    largest dot product of its demand and the bin's remaining room, each dimension weighed
    by how much of it all pieces ask for. Pieces with equal demands are interchangeable.
    """
    kinds, kind_of = np.unique(demands, axis=0, return_inverse=True)
    kind_of = kind_of.ravel()
    left = np.bincount(kind_of, minlength=len(kinds))
    waiting = np.split(np.argsort(kind_of, kind="stable"), np.cumsum(left)[:-1])
    sizes = kinds / limits
    weights = demands.mean(axis=0) / limits
    bins, places = np.zeros(len(demands), np.int64), np.zeros(len(demands), np.int64)
    room, current, placed = limits.copy(), 0, 0
    for _ in range(len(demands)):
        fits = np.flatnonzero((left > 0) & (kinds <= room).all(axis=1))
        if not len(fits):
            room, current, placed = limits.copy(), current + 1, 0
            fits = np.flatnonzero(left > 0)
        chosen = fits[np.argmax(sizes[fits] @ (weights * room / limits))]
        left[chosen] -= 1
        row = waiting[chosen][left[chosen]]
        bins[row], places[row] = current, placed
        room = room - kinds[chosen]
        placed += 1
    return bins, places


def pack_pieces(
    pieces: DataFrame, max_tokens: int = 2048, max_segments: int = 128, max_loss_tokens: int = 2048
) -> DataFrame:
    """Add ``copy``, ``sequence_id`` and ``offset`` to pieces with ``length`` and ``loss_tokens``.

    Equal rows are copies of one piece, numbered by ``copy`` from 0. They go to different groups in turn,
    and within a group the first copies of all pieces are placed before the second ones, so that a
    sequence seldom repeats itself and a piece with very many copies is spread over all tasks.

    No sequence exceeds any of the three limits; its pieces lie one after the other from
    offset 0. Pieces are dealt by a hash into groups of about ``PIECES_PER_GROUP``, each
    packed by one task on its own, so a group's last sequence may stay partly empty. A
    piece that alone exceeds a limit raises an error.
    """
    groups = max(1, pieces.count() // PIECES_PER_GROUP)
    limits = np.array([max_tokens, max_segments, max_loss_tokens], np.int64)

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("copy", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        length = table["length"].to_numpy()
        demands = np.stack([length, np.ones_like(length), table["loss_tokens"].to_numpy()], axis=1)
        if (demands > limits).any():
            raise ValueError("a piece exceeds the limits of a sequence")
        bins, places = fill_bins(demands, limits)
        order = np.lexsort((places, bins))
        ends = np.cumsum(length[order])
        first = np.r_[True, np.diff(bins[order]) > 0]
        offsets = np.empty_like(length)
        offsets[order] = ends - length[order] - np.repeat((ends - length[order])[first], np.bincount(bins))
        ids = (table["_group"].to_numpy().astype(np.int64) << 32) + bins
        return table.drop_columns("_group").append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    counted = pieces.groupBy(*pieces.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.select(*pieces.columns, F.explode(F.sequence(F.lit(0), F.col("_copies").cast("int") - 1)).alias("copy"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in copies.schema)
    first_group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    dealt = copies.withColumn("_group", ((first_group + F.col("copy")) % groups).cast("long"))
    return dealt.groupBy("_group").applyInArrow(pack, f"{columns}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = 1,
    max_tokens: int = 2048,
    max_segments: int = 128,
    max_loss_tokens: int | None = None,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece with its place.

    For instruction data, name the column with each text's ``prompt`` and limit the tokens that
    a sequence learns from with ``max_loss_tokens`` (default: no limit of their own).

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names. See ``token_pieces`` and ``pack_pieces`` for the columns.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = token_pieces(docs, tokenizer_file, end_id, max_tokens, max_loss_tokens, prompt)
    return pack_pieces(stored(cut, "token-pieces"), max_tokens, max_segments, max_loss_tokens or max_tokens)
