"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic if any of its sentences is, so sentence probabilities are combined by
noisy-or. A sentence counts there by what it has above a neutral one, and one neutral sentence
stands for all of them, so that length alone makes no text toxic. Fitting that to document labels teaches the sentence scores, which then point out
the offending sentences.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEM_BYTES = range(4, 10)
#: Words a worker remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 1_000_000

_SPACES = set(range(128)) - {ord(c) for c in string.ascii_letters + ".!?\n"}
_FROM = bytes([*(ord(c) for c in string.ascii_uppercase), *map(ord, ".!?"), *sorted(_SPACES)])
_TO = string.ascii_lowercase.encode() + b"\n\n\n" + b" " * len(_SPACES)
#: Lower-cases A-Z, ends sentences with line feeds and blanks everything else but letters.
WORDS_ONLY = bytes.maketrans(_FROM, _TO)


def sentences(text: bytes | None) -> list[bytes]:
    """Sentences of a text as plain words; their byte positions are those in the text."""
    return (text or b"").translate(WORDS_ONLY).split(b"\n")


def parts_of(word: bytes) -> list[bytes]:
    """A word and its beginnings, which inflected and compound forms of it share."""
    return [word, *(word[:n] + b"-" for n in STEM_BYTES if len(word) > n)]


def fit_sentence_model(
    texts: Iterable[bytes | None],
    labels: Iterable[int],
    min_docs: int = 5,
    steps: int = 300,
    rate: float = 0.05,
    penalty: float = 2e-4,
) -> tuple[dict[bytes, float], float]:
    """Weights of word parts and the bias of sentence scores, by gradient steps on noisy-or.

    Only parts found in at least ``min_docs`` texts get a weight. Without both labels
    present all weights are zero and the bias gives their common rate.
    """
    toxic = np.fromiter(labels, float)
    words: dict[bytes, int] = {}
    word, owner, doc_of = array("i"), array("i"), array("i")
    for d, text in enumerate(texts):
        for sentence in sentences(text):
            own = {words.setdefault(w, len(words)) for w in sentence.split()}
            if not own:
                continue
            word.extend(own)
            owner.extend([len(doc_of)] * len(own))
            doc_of.append(d)
    word, owner, doc_of = (np.frombuffer(x, np.int32) if len(x) else np.empty(0, np.int32) for x in (word, owner, doc_of))

    # which parts each word has, of those that enough texts share
    parts: dict[bytes, int] = {}
    of_word = array("q")
    for w, i in words.items():
        for part_name in parts_of(w):
            of_word.extend((i, parts.setdefault(part_name, len(parts))))
    pairs = np.array(of_word, np.int64).reshape(-1, 2)
    order = np.argsort(word, kind="stable")
    bounds = np.searchsorted(word[order], np.arange(len(words) + 1))
    docs = np.zeros(len(parts), np.int64)
    by_part = pairs[np.argsort(pairs[:, 1], kind="stable")]
    for part, own in zip(range(len(parts)), np.split(by_part[:, 0], np.flatnonzero(np.diff(by_part[:, 1])) + 1)):
        found = np.concatenate([order[bounds[w] : bounds[w + 1]] for w in own])
        docs[part] = len(np.unique(doc_of[owner[found]])) if len(found) >= min_docs else 0
    kept = docs >= min_docs
    if not kept.any() or toxic.min() == toxic.max():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return {}, float(np.log(share / (1 - share)))
    place = np.cumsum(kept) - 1
    pairs = pairs[kept[pairs[:, 1]]]
    part_word, part = pairs[:, 0], place[pairs[:, 1]]

    weights, bias = np.zeros(kept.sum()), -5.0
    moments = np.zeros((2, len(weights) + 1))
    for step in range(1, steps + 1):
        word_weight = np.bincount(part_word, weights[part], len(words))
        z = bias + np.bincount(owner, word_weight[word], len(doc_of))
        neutral, active = np.logaddexp(0, bias), z >= bias
        clean = -neutral - np.bincount(doc_of, np.maximum(np.logaddexp(0, z) - neutral, 0), len(toxic))  # log-probability of no toxic sentence
        clean = np.minimum(clean, -1e-9)
        pull = np.where(toxic == 1, np.exp(clean) / -np.expm1(clean), -1.0)
        slope = active * pull[doc_of] / (1 + np.exp(-z)) / len(toxic)
        bias_slope = slope.sum() + (pull.sum() - (active * pull[doc_of]).sum()) / (1 + np.exp(-bias)) / len(toxic)
        word_slope = np.bincount(word, slope[owner], len(words))
        up = np.append(np.bincount(part, word_slope[part_word], len(weights)) - penalty * np.sign(weights), bias_slope)
        moments[0] = 0.9 * moments[0] + 0.1 * up
        moments[1] = 0.999 * moments[1] + 0.001 * up**2
        move = rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights + move[:-1], bias + move[-1]
    names = [p for p, k in zip(parts, kept) if k]
    return {p: float(w) for p, w in zip(names, weights) if abs(w) > 0.02}, float(bias)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 5000,
    threshold: float = 0.3,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Toxicity of every document and the sentences that cause it.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for some of the documents; NULL labels
    are skipped. At most ``max_labelled`` documents are fitted, those whose ids have the
    smallest hashes, so the sample that reaches the driver is bounded.
    Returns per row of ``docs`` its columns named in ``keep``, ``score`` (0 to 1), ``predicted`` (1 from
    ``threshold`` on) and ``offending``: start and end in bytes of the UTF-8 text, and
    score, of each sentence that alone reaches the threshold. NULL and empty texts are
    scored as one empty sentence.
    """
    chosen = (
        labels.where("toxic is not null")
        .select(F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("_labelled"), "_labelled", "_toxic")
        .limit(max_labelled)
    )
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sample = texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["_labelled"]).orderBy("doc_id", "_toxic", "text").toArrow()
    model = fit_sentence_model(sample["text"].to_pylist(), sample["_toxic"].to_pylist())
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = sent.value
        known: dict[bytes, float] = {}
        neutral = float(np.logaddexp(0, bias))

        def weight_of(word: bytes) -> float:
            if (weight := known.get(word)) is None:
                weight = known[word] = sum(weights.get(p, 0.0) for p in parts_of(word))
            return weight

        for batch in batches:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            scores, offending = [], []
            for text in batch["_text"]:
                clean, found, at = -neutral, [], 0
                for sentence in sentences(text.as_py()):
                    if weight := sum(map(weight_of, sorted(set(sentence.split())))):
                        z = bias + weight
                        clean -= max(0.0, float(np.logaddexp(0, z)) - neutral)
                        if (p := 1 / (1 + np.exp(-z))) >= threshold:
                            found.append({"start": at, "end": at + len(sentence), "score": float(p)})
                    at += len(sentence) + 1
                scores.append(float(-np.expm1(clean)))
                offending.append(found)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c] for c in keep),
                    pa.array(scores, pa.float64()),
                    pa.array([int(s >= threshold) for s in scores], pa.int32()),
                    pa.array(offending, kind),
                ],
                [*keep, "score", "predicted", "offending"],
            )

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*keep, F.col("text").cast("binary").alias("_text")).mapInArrow(
        score, f"{kinds}score double, predicted int, offending array<struct<start:int,end:int,score:double>>"
    )
