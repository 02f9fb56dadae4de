"""Mixing documents to target weights when their domains are known only by probability.

A classifier learned from a labelled table gives each document a probability per domain.
Rates (how often a document is to be seen) are then fitted so that the expected tokens of
each domain match their targets. Everything is built-in Spark functions.
"""

from __future__ import annotations

import math
import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywise.llm.common import stored

#: Values that each text feature is cut into for counting.
LEVELS = 24


def text_features(text: Column) -> dict[str, Column]:
    """``tokens`` and features of a text's form, each a whole number from 0 to LEVELS - 1."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(F.translate(text, "\n\t\r", "   "), " "), lambda w: w != "")
    chars = F.char_length(text)

    def level(part: Column, whole: Column, scale: float = 1.0) -> Column:
        return F.least(F.floor(scale * LEVELS * part / F.greatest(whole, F.lit(1))), F.lit(LEVELS - 1)).cast("int")

    marks = chars - F.char_length(F.translate(text, "!?%&$*#|<>{}=~^_+/\\@", ""))
    stops = chars - F.char_length(F.translate(text, ".,;:\"'()-", ""))
    return {
        "tokens": F.size(words).cast("long"),
        "variety": level(F.size(F.array_distinct(words)), F.size(words)),
        "marks": level(marks, chars, 4.0),
        "stops": level(stops, chars, 8.0),
        "word_length": level(chars, F.size(words), 1 / 24),
        "length": F.least(F.floor(2 * F.log1p(chars.cast("double"))), F.lit(LEVELS - 1)).cast("int"),
    }


FEATURES = ("variety", "marks", "stops", "word_length", "length")


def domain_posteriors(forms: DataFrame, labelled: DataFrame, domains: list[str]) -> Column:
    """The probability of each domain given a document's features, as an array.

    A naive Bayes classifier: ``labelled`` (``doc_id``, ``domain``) says how often each
    feature value occurs in each domain. Domains without labelled documents keep the
    smoothed prior.
    """
    known = forms.join(labelled.where(F.col("domain").isin(domains)), "doc_id")
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("level")) for f in FEATURES])).alias("at")
    counts = known.select("domain", pairs).groupBy("domain", "at.feature", "at.level").agg(F.count(F.lit(1)).alias("n"))
    seen = {(r["domain"], r["feature"], r["level"]): r["n"] for r in counts.collect()}
    sizes = {d: sum(n for (domain, f, _), n in seen.items() if domain == d and f == FEATURES[0]) for d in domains}

    def log_score(domain: str) -> Column:
        score = F.lit(math.log((sizes[domain] + 1) / (sum(sizes.values()) + len(domains))))
        for f in FEATURES:
            logs = [math.log((seen.get((domain, f, v), 0) + 0.5) / (sizes[domain] + 0.5 * LEVELS)) for v in range(LEVELS)]
            score = score + F.element_at(F.lit(np.array(logs)), F.col(f) + 1)
        return score

    scores = F.array(*[log_score(d) for d in domains])
    return F.transform(scores, lambda s: 1 / F.aggregate(scores, F.lit(0.0), lambda total, o: total + F.exp(F.least(o - s, F.lit(700.0)))))


def _rate(above: list[Column], moves: list[np.ndarray]) -> Column:
    """A document's rate after ``moves``: each shifts it by what ``above`` says, then back to one at least."""
    taken = F.array(*[F.array(*[F.lit(float(x)) for x in move]) for move in moves]).cast("array<array<double>>")

    def moved(rate: Column, move: Column) -> Column:
        return F.greatest(F.lit(1.0), rate - sum((move[i] * x for i, x in enumerate(above)), F.lit(0.0)))

    return F.aggregate(taken, F.lit(1.0), moved)


def fit_rates(members: DataFrame, share: np.ndarray, tolerance: float = 1e-6, steps: int = 300) -> Column:
    """A rate of at least one per document so that domains have their ``share`` of expected tokens.

    ``members`` has ``tokens`` and ``posterior``. Projected gradient descent on the squared miss,
    the expected tokens of each domain beyond its share: all rates start at one, and every
    step moves them against the gradient and lifts those below one back to it. A step's length
    comes from how far the last one moved the rates and the miss. Documents with one posterior
    share their rate, so they are added up first, and a step is one aggregate over those sums.
    Two domains take a few steps, five often more than a hundred.
    Warns when the shares stay out of reach, as when no document is likely to be of a domain.
    """
    alike = stored(members.groupBy("posterior").agg(F.sum("tokens").alias("tokens")), "posteriors")
    above = [F.col("posterior")[i] - float(x) for i, x in enumerate(share)]
    moves, last = [], None
    while True:
        now = alike.select("tokens", *[x.alias(f"above{i}") for i, x in enumerate(above)],
                           _rate(above, moves).alias("rate"), _rate(above, moves[:-1]).alias("before"))
        parts = [F.col(f"above{i}") for i in range(len(share))]
        sums = now.agg(
            F.sum(F.col("tokens") * F.col("rate")),
            F.sum(F.col("tokens") * (F.col("rate") - F.col("before")) ** 2),
            F.sum(F.col("tokens") * sum(x * x for x in parts)),
            *[F.sum(F.col("tokens") * F.col("rate") * x) for x in parts],
        ).first()
        total, moved, spread, *miss = [x or 0.0 for x in sums]
        miss = np.array(miss)
        if np.abs(miss).max() <= tolerance * total:
            break
        turned = spread if last is None else ((miss - last) ** 2).sum()
        length = (1.0 if last is None else moved) / turned if turned else 0.0
        if not length or len(moves) == steps:
            reached = np.round(share + miss / total, 6).tolist()
            warnings.warn(f"domains get the shares {reached} of expected tokens, not {share.tolist()}", stacklevel=2)
            break
        moves.append(length * miss)
        last = miss
    return _rate(above, moves)


def mix_to_targets(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """How often to see each document so that domains reach their ``weights`` in tokens.

    ``labelled`` has ``doc_id`` and ``domain`` for some documents. Targets are met by
    repeating documents only: none has to go. Returns ``doc_id``, ``tokens``, ``posterior`` (domain to
    probability), ``rate`` and ``copies``, the rate rounded up or down by a hash of
    ``doc_id`` with the right expectation. Empty texts have no tokens and
    count for no target.
    """
    domains = sorted(weights)
    share = np.array([weights[d] for d in domains], float) / sum(weights.values())
    forms = stored(docs.select("doc_id", *[c.alias(n) for n, c in text_features(F.col("text")).items()]), "text-features")
    members = forms.withColumn("posterior", domain_posteriors(forms, labelled, domains)).select("doc_id", "tokens", "posterior")
    members = stored(members, "domain-members")
    rate = F.round(fit_rates(members, share), 9)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1e6
    named = F.map_from_arrays(F.array(*[F.lit(d) for d in domains]), F.col("posterior"))
    rated = members.withColumn("rate", rate).withColumn("posterior", named)
    return rated.withColumn("copies", (F.floor("rate") + (chance < F.col("rate") % 1).cast("int")).cast("int"))
