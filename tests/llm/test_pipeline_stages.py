"""Each stage of the corpus pipeline on its own; all texts are made up for the tests."""

from __future__ import annotations

import random
import uuid

import pytest

import corpus_pipeline
from countywise.settings import shared_root

SCHEMA = (
    "doc_id long, text string, _sha256 string, _id int, _text string, score double, copies int, _time string, "
    "predicted int, tokens array<int>, component_id long, _0 string"
)
STAGES = dict(corpus_pipeline.STAGES)


def row(doc_id, text):
    return (doc_id, text, f"own {doc_id}", 1, None, 0.5, 7, "noon", 3, [1, 2], -1, "zero")


@pytest.fixture(scope="module")
def folder(spark):
    """Labels: texts with the word 'grobble' are toxic, short ones of poor quality."""
    path, rng = f"{shared_root(spark)}/tests/pipeline-{uuid.uuid4().hex}", random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = {i: " ".join(rng.choices(words, k=8 if i % 4 == 0 else 60)) for i in range(400)}
    texts |= {i: t + ". You grobble and grobble. " + t for i, t in texts.items() if i % 5 == 0}
    labels = [(i, int(i % 4 != 0), int(i % 5 == 0)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, texts


def run(spark, name, rows, path):
    df = spark.createDataFrame(rows, SCHEMA)
    out = STAGES[name](spark, df, path)
    assert out.schema.names == df.schema.names
    found = out.collect()
    assert set(map(str, found)) <= set(map(str, df.collect()))
    return found


ODD = [row(900, None), row(901, ""), row(902, " \n ")]


def test_toxic_documents_go_and_others_stay(spark, folder):
    path, texts = folder
    docs = [row(i, t) for i, t in texts.items()]
    kept = {r.doc_id for r in run(spark, "toxicity", docs + docs[1:2] + ODD, path)}
    assert kept == {i for i in texts if i % 5} | {900, 901, 902}


def test_one_exact_copy_stays(spark, folder):
    rows = [row(1, "Same Text"), row(2, "same text"), row(2, "same text"), row(3, "other"), *ODD]
    found = run(spark, "exact dedup", rows, folder[0])
    assert sorted(r.doc_id for r in found) == [2, 3, 901, 902]


def test_one_near_copy_stays(spark, folder):
    texts = folder[1]
    long = " ".join(texts[i] for i in range(1, 40))
    rows = [row(1, long), row(2, long + " more"), row(3, texts[7]), *ODD]
    found = run(spark, "near dedup", rows, folder[0])
    assert sorted(r.doc_id for r in found) == [1, 3, 900]


def test_mixing_repeats_documents_and_drops_none(spark, folder):
    path, texts = folder
    found = run(spark, "mixing", [row(i, t) for i, t in texts.items()] + ODD, path)
    assert {r.doc_id for r in found} == {*texts, 900, 901, 902}


def test_packing_places_every_document(spark, folder):
    df = spark.createDataFrame([row(1, "some words here"), *ODD], SCHEMA)
    found = STAGES["packing"](spark, df, folder[0]).collect()
    assert sorted(r.doc_id for r in found) == [1, 900, 901, 902]


@pytest.mark.parametrize("name", list(STAGES))
def test_an_empty_table_stays_empty(spark, folder, name):
    assert STAGES[name](spark, spark.createDataFrame([], SCHEMA), folder[0]).count() == 0
