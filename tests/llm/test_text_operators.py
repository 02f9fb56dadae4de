"""The text operators against plain-Python answers on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import io
import math
import os
import random
import re
import struct
import warnings
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from countywise.llm import class_lm, exact_dedup, line_dedup, mixing, packing, pii, simhash, topk, toxicity, warc
from countywise.llm.common import stored

BLANK = " \t\n\x0b\x0c\r"
FOOTER = "All rights reserved by the makers"
PLAIN = ["the quick brown fox jumps over the lazy dog today", "Ein schöner Tag für ÄPFEL und Birnen\nzweite Zeile"]
# invented texts: copies in other case, blanks, repeated footers, a very long one
TEXTS = [
    *PLAIN, PLAIN[0].upper(), PLAIN[0] + " ", None, "", " \n\t", "ÄPFEL", "äpfel", "one", "x" * 5000,
    f"first\n{FOOTER}", f"second\n  {FOOTER.upper()}\t", f"third\n{FOOTER}\n{FOOTER}", "long " * 20000,
]


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"extra {i}", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, `key` string, digest int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_exact_duplicates(docs, empty):
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(lower(t), []).append(i)
    expected = {
        (i, max(m), len(m), i == max(m), hashlib.sha256(t.encode()).hexdigest()) for t, m in groups.items() for i in m
    }
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == expected
    assert exact_dedup.exact_duplicates(empty).count() == 0
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(m) for m in groups.values())


def test_repeated_lines(docs, empty):
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    keys = {i: {k for x in (t or "").split("\n") if len(k := lower(x.strip(BLANK))) >= 20} for i, t in enumerate(TEXTS)}
    for i, t in enumerate(TEXTS):
        lines = (t or "").split("\n")
        holders = [[j for j in keys if lower(x.strip(BLANK)) in keys[j]] for x in lines]
        kept = [x for x, h in zip(lines, holders) if len(h) < 3 or max(h) == i]
        assert got[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(n for _, _, n in got.values()) >= 4
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_near_duplicates_against_all_pairs(spark, empty):
    pick = random.Random(3)
    base = [" ".join(f"w{pick.randrange(900)}" for _ in range(400)) for _ in range(12)]
    texts = [None, "", "one two"] + [" ".join([*b.split()[: 400 - k], *["new"] * (k % 3)]) for b in base for k in range(8)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def mark(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    marks, root = [mark(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(marks):
            root[a] = min(root[b] for b, y in enumerate(marks) if (x ^ y).bit_count() <= 4)
            root[a] = root[root[a]]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(rows).collect()}
    assert got == {i: (m, root[i]) for i, m in enumerate(marks)}
    assert len(set(root)) < len(texts) - 5
    assert simhash.near_duplicates(empty).count() == 0


def test_large_variant_ranges_are_halved(monkeypatch):
    marks = np.random.default_rng(1).integers(0, 1 << 20, 60, dtype=np.uint64)
    nodes, left = np.arange(60), np.full(60, 2)
    whole = {tuple(p) for p in simhash.links_in_range(marks, nodes, left, 20).tolist()}
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", 500)
    parts = {tuple(p) for p in simhash.links_in_range(marks, nodes, left, 20).tolist()}
    assert parts == whole and all((int(marks[a]) ^ int(marks[b])).bit_count() <= 4 for a, b in whole)


def test_top_k_against_all_scores(spark):
    values = np.random.default_rng(5).normal(size=(300, 8)).round(2)
    values[10:40] = values[10]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(1000, None), (1001, [1.0, None]), (1002, [math.nan] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in topk.top_k(table, F.col("vec_id") % 50 == 0, k=5).collect()}
    whole, expected = np.floor(256 * values).astype(int), set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert got == expected
    assert topk.top_k(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("largest", [40, 3000, 2**28])
def test_top_k_across_shards_and_blocks(spark, monkeypatch, largest):
    monkeypatch.setattr(topk, "SHARD_VECTORS", 700)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 20)
    values = np.random.default_rng(6).integers(-largest, largest, (2500, 6))
    values[100:900] = values[100]  # many copies: all tie
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values.astype(float))], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(table, F.col("vec_id") % 50 == 0, k=5, scale=1).collect()}
    for q in range(0, 2500, 50):
        scores = values @ values[q]
        best = [i for i in np.lexsort((np.arange(2500), -scores)) if i != q][:5]
        assert [got[q, rank + 1] for rank in range(5)] == [(i, scores[i]) for i in best]


def test_a_shard_is_sent_in_two_bytes_a_component(spark):
    table = spark.createDataFrame([(1, [0.5] * 64)], "vec_id long, embedding array<double>")
    assert len(topk.whole_vectors(table, 256).first().vector) == 128


def test_packing_cuts_and_limits(docs, empty):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, max_segments=4).collect()
    for i, t in enumerate(TEXTS):
        own = sorted((r.start, r.length, r.doc_tokens) for r in pieces if r.doc_id == i)
        n = len(whole.encode(t or "", add_special_tokens=False).ids) + 1
        assert [s for s, _, _ in own] == list(range(0, n, 2048)) and sum(x for _, x, _ in own) == n == own[0][2]
    for s in {r.sequence_id for r in pieces}:
        own = sorted((r.offset, r.length) for r in pieces if r.sequence_id == s)
        assert len(own) <= 4 and own[-1][0] + own[-1][1] <= 2048
        assert [o for o, _ in own] == [sum(x for _, x in own[:k]) for k in range(len(own))]
    assert packing.pack_documents(empty).count() == 0


def test_toxicity_learns_sentences_from_document_labels(spark):
    pick = random.Random(1)  # invented documents; "grumbly" stands for an insult
    def text(bad):
        parts = [" ".join(pick.choices(["sun", "tree", "house", "river", "stone"], k=6)) for _ in range(5)]
        return ". ".join([*parts[:2], "you grumbly thing", *parts[2:]] if bad else parts)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300] + [(5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(got[i].predicted == y for i, _, y in rows) and got[900].predicted == 0
    spot = got[0].offending
    assert len(spot) == 1 and "grumbly" in rows[0][1].encode()[spot[0].start : spot[0].end].decode()
    assert toxicity.score_toxicity(docs, labels.limit(0)).count() == 401


def test_class_model_beats_single_words_on_held_out_texts(spark, empty):
    pick = random.Random(2)  # invented language: an adjective is always followed by a noun
    def text():
        return " ".join(w for _ in range(30) for w in (f"adj{pick.randrange(40)}", f"noun{pick.randrange(40)}"))
    rows = [(i, text(), i % 5 == 0) for i in range(200)] + [(900, None, True), (901, "unseen", True)]
    found = class_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), classes=4).collect()
    assert len(found) == 202
    assert all(r.score > r.base_score + 10 for r in found if r.held_out and r.doc_id < 900)
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in found if r.doc_id >= 900} == {900: (1, 1), 901: (2, 1)}
    assert all(math.isfinite(r.score) for r in found)
    assert class_lm.score_texts(empty.select("doc_id", "text", F.lit(False).alias("held_out"))).count() == 0


def test_archives_round_trip_and_reject_damage(spark):
    same = "<p>" + "é" * 80  # invented pages
    html = [same, None, "", "tiny", "tiny", same, "<html>\r\n\r\nbody\r\n\r\n" * 30, same]
    pages = spark.createDataFrame([(i, f"http://a/{i} x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_pages(warc.write_pages(pages)).collect()}
    for i, h in enumerate(html):
        first = 0 if h == same and i else None
        assert (got[i].record_type, got[i].refers_to) == ("response" if first is None else "revisit", first)
        assert got[i].payload_bytes == len((h or "").encode())
        assert got[i].payload_digest == hashlib.sha256((h or "").encode()).hexdigest()
        assert first is not None or bytes(got[i].payload) == (h or "").encode()
    page = {"page_id": 1, "url": "u", "payload": b"abc", "digest": hashlib.sha256(b"abc").hexdigest(), "refers_to": None}
    record, out = warc.record_bytes(page, "2020-01-01T00:00:00Z"), io.BytesIO()
    warc.write_archive(out, [record] * 3)
    assert list(warc.read_archive(io.BytesIO(out.getvalue()))) == [record] * 3
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_archive(io.BytesIO(out.getvalue()[:-5])))
    with pytest.raises(warc.DamagedArchive):
        warc.parse_record(record.replace(b"abc", b"abcd"))
    assert warc.read_pages(warc.write_pages(pages.limit(0))).count() == 0


def test_rates_meet_targets(spark, empty):
    rows = [(i, " ".join(f"word{i}{k}" for k in range(40)) if i % 5 else "%%% !!! " * 20) for i in range(200)] + [(900, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, "good" if i % 5 else "poor") for i in range(150)], "doc_id long, domain string")
    found = mixing.mix_to_targets(docs, labels, {"good": 0.5, "poor": 0.5}).collect()
    tokens = {d: sum(r.tokens * r.rate * r.posterior[d] for r in found) for d in ("good", "poor")}
    assert len(found) == 201 and tokens["good"] == pytest.approx(tokens["poor"], rel=1e-3)
    assert all(r.rate >= 0 and r.copies >= 1 for r in found)
    assert mixing.mix_to_targets(empty, labels, {"good": 0.5, "poor": 0.5}).count() == 0


def test_personal_data_spans(spark):
    # invented addresses and numbers; the account number is a published example
    text = "é mail a@b.co_x@y.zz 1.2.3.4 999.1.1.1 card 4012-8888-8888-1881, +1 (017) 555-7713 IBAN GB82 WEST 1234 5698 7654 32"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1" * 9000 + " 4012888888881882")], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.text) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert got[1] == [
        ("email", "a@b.co"), ("email", "_x@y.zz"), ("ip", "1.2.3.4"), ("card", "4012-8888-8888-1881"),
        ("phone", "+1 (017) 555-7713"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert got[2] == [] and got[3] == []
    spans = pii.find_personal_data(docs).where("doc_id = 1").first().spans
    assert all(text[s.start : s.end] == s.text and 0 < s.score <= 1 for s in spans)


def test_personal_data_in_texts_with_many_numbers(spark):
    numbers = "x".join(str(i) for i in range(30_000))  # a made-up table with a card number at its end
    text = f"é {numbers}; 4012888888881881"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (span,) = pii.find_personal_data(docs).first().spans
    assert (span.kind, text[span.start : span.end], span.end) == ("card", "4012888888881881", len(text))
    rows = spark.createDataFrame([(list(range(n)),) for n in (0, 1, 255, 256, 257, 600)], "n array<int>")
    assert all(r.t == [sum(r.n[:i]) for i in r.n] for r in rows.select("n", pii.totals_before(F.col("n")).alias("t")).collect())


def test_core_words_are_the_most_frequent_of_all_blocks(spark, monkeypatch):
    pick = random.Random(4)  # made-up texts, each with favourites of its own
    texts = [" ".join(f"w{int(pick.paretovariate(0.7)) * (1 + i % 3) % 500}" for _ in range(300)) for i in range(40)]
    monkeypatch.setattr(class_lm, "BLOCK_TOKENS", 600)
    docs = spark.createDataFrame([(i, t, i % 4 == 0) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    counts = Counter(w.encode() for i, t in enumerate(texts) if i % 4 for w in [*t.split(), "\n"])
    blocks = stored(class_lm.token_blocks(docs), "test-blocks")
    for n in (5, 60, 10_000):
        assert class_lm.most_frequent_words(blocks, n) == sorted(counts, key=lambda w: (-counts[w], w))[:n]


def test_rare_words_get_classes_from_neighbours_in_all_blocks(spark, monkeypatch):
    pick = random.Random(5)  # made-up language: a verb follows "the" or "a" equally, so only the next word tells its kind
    kinds = {f"{i}{kind}": ends for kind, ends in (("x", ("up", "down")), ("y", ("red", "blue"))) for i in range(30)}
    texts = [f"{pick.choice(['the', 'a'])} {w} {pick.choice(ends)}" for _ in range(20) for w, ends in kinds.items()]
    docs = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    found = {}
    for tokens in (40, 1_000_000):
        monkeypatch.setattr(class_lm, "BLOCK_TOKENS", tokens)
        found[tokens] = {r.doc_id: r.score for r in class_lm.score_texts(docs, core_words=9, classes=9).collect()}
    assert found[40] == pytest.approx(found[1_000_000])  # however texts fall into blocks
    # a text: one of 2 articles, 60 words and, the word's kind being known, 2 endings
    assert np.mean(list(found[40].values())) > -math.log10(2 * 60 * 2) - 0.1


def test_copies_meet_targets_when_good_documents_are_partly_poor(spark, monkeypatch):
    def posteriors(forms, labelled, domains):  # good, poor
        return F.when(F.col("tokens") == 9, F.array(F.lit(0.95), F.lit(0.05))).otherwise(F.array(F.lit(0.2), F.lit(0.8)))

    monkeypatch.setattr(mixing, "domain_posteriors", posteriors)
    docs = spark.createDataFrame([(i, "word " * (9 + i % 2)) for i in range(2000)], "doc_id long, text string")
    found = mixing.mix_to_targets(docs, docs, {"good": 0.9, "poor": 0.1}).collect()
    good, poor = (sum(r.tokens * r.copies * r.posterior[d] for r in found) for d in ("good", "poor"))
    assert min(r.copies for r in found) == 1 and poor / (good + poor) == pytest.approx(0.1, abs=0.001)


def test_long_clean_texts_are_not_toxic(spark):
    pick = random.Random(6)  # made-up documents; "grumbly" stands for an insult
    plain = ["sun", "tree", "house", "river", "stone", "cloud"]
    def text(n, bad=False):
        return ". ".join([" ".join(pick.choices(plain, k=5)) for _ in range(n)] + ["you grumbly thing"] * bad)
    rows = [(i, text(5, i % 4 == 0)) for i in range(400)]
    long = [(900, text(100_000)), (901, "new words here. " * 100_000), (902, "." * 500_000), (903, text(100_000, True))]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(spark.createDataFrame(rows + long, "doc_id long, text string"), labels).where("doc_id >= 900")
    assert {r.doc_id: r.predicted for r in got.collect()} == {900: 0, 901: 0, 902: 0, 903: 1}


def test_account_numbers_end_before_upper_case_words(spark):
    # published examples of account numbers
    numbers = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "NO93 8601 1117 947", "GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"]
    docs = spark.createDataFrame([(i, f"pay {n} {w}") for i, (n, w) in enumerate((n, w) for n in numbers for w in ("EUR", "BANK", "BIC 12", "now"))], "doc_id long, text string")
    got = {r.doc_id: [s.text for s in r.spans if s.kind == "iban"] for r in pii.find_personal_data(docs).collect()}
    assert got == {i: [numbers[i // 4]] for i in range(20)}


def test_repeated_query_rows_are_searched_once(spark):
    rows = [(0, [1.0, 0.0])] * 2 + [(i, [float(i), 1.0]) for i in range(1, 9)]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=5)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [8, 7, 6, 5, 4]


def test_archives_with_a_compressed_dictionary():
    def page(i):
        body = f"<p>made-up page {i} {'with much in common ' * 3}</p>".encode() * 3
        return {"page_id": i, "url": f"u{i}", "payload": body, "digest": hashlib.sha256(body).hexdigest(), "refers_to": None}

    records, out = [warc.record_bytes(page(i), "2020-01-01T00:00:00Z") for i in range(500)], io.BytesIO()
    warc.write_archive(out, records)
    frame, size = struct.unpack("<II", out.getvalue()[:8])
    assert frame == warc.DICTIONARY_FRAME
    plain, rest = out.getvalue()[8 : 8 + size], out.getvalue()[8 + size :]

    def archive(dictionary):
        return io.BytesIO(struct.pack("<II", frame, len(dictionary)) + dictionary + rest)

    packed = zstandard.ZstdCompressor().compress(plain)
    assert list(warc.read_archive(archive(packed))) == records
    for damaged in (packed[:-9], packed + b"x", packed[:9] + b"\xff" * 40):
        with pytest.raises(warc.DamagedArchive):
            list(warc.read_archive(archive(damaged)))


def test_rates_for_many_domains(spark):
    pick = np.random.default_rng(8)
    rows = [(int(pick.integers(1, 900)), p.tolist()) for p in pick.dirichlet([0.3] * 4, 400)] + [(0, [0.25] * 4)]
    members = spark.createDataFrame(rows, "tokens long, posterior array<double>")
    share = np.array([0.35, 0.3, 0.2, 0.15])
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        got = members.select("tokens", "posterior", mixing.fit_rates(members, share).alias("rate")).collect()
    weight = np.array([r.tokens * r.rate for r in got])
    assert min(r.rate for r in got) == 1
    assert weight @ np.array([r.posterior for r in got]) / weight.sum() == pytest.approx(share, abs=1e-5)


def test_shares_out_of_reach_are_reported(spark):
    members = spark.createDataFrame([(10, [0.2, 0.8]), (5, [0.3, 0.7])], "tokens long, posterior array<double>")
    with pytest.warns(UserWarning, match="expected tokens"):
        rate = mixing.fit_rates(members, np.array([0.9, 0.1]))
    assert all(r[0] >= 1 for r in members.select(rate).collect())


def test_secrets_are_told_by_the_words_beside_them(spark):
    # made-up keys; the same strings without such words are checksums or names
    keys = ["9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "Zx81-qwerty_09ABCdef", "c2VjcmV0LXZhbHVlLTEyMw=="]
    before = ['token = "', "API_KEY=", "my password is ", "Authorization: Bearer ", "client-secret: '", 'the key: "']
    plain = ["commit ", "the monkey file ", "keyboard layout ", "sha1 of the archive: "]
    texts = [f"é {b}{k}\" and more" for b in before + plain for k in keys] + ["token " + "a" * 40, "token " + "1" * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "secret"] for r in pii.find_personal_data(docs).collect()}
    wanted = len(before) * len(keys)
    assert got == {i: [keys[i % len(keys)]] if i < wanted else [] for i in range(len(texts))}


def test_packing_within_a_limit_on_learned_tokens(spark):
    pick = random.Random(9)  # made-up prompts and answers
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    def words(n):
        return " ".join(pick.choices(["sun", "tree", "house", "river"], k=n))
    rows = [(i, words(pick.randrange(90)), words(pick.randrange(1, 60))) for i in range(150)] + [(900, None, None), (901, words(700), words(500))]
    docs = spark.createDataFrame(rows, "doc_id long, question string, text string")
    pieces = packing.pack_documents(docs, max_tokens=256, max_loss_tokens=80, prompt="question").collect()
    for i, question, text in rows:
        before, after = (whole.encode(t or "", add_special_tokens=False).ids for t in (question, text))
        ids, at = [*before, *after, 1], 0
        for r in sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.start):
            part = ids[at : at + r.length]
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(np.array(part, "<u4").tobytes()))
            assert r.loss_tokens == sum(k >= len(before) and k > at for k in range(at, at + r.length))
            at += r.length
        assert at == len(ids)
    sums = {s: [sum(x) for x in zip(*((r.length, r.loss_tokens) for r in pieces if r.sequence_id == s))] for s in {r.sequence_id for r in pieces}}
    assert all(n <= 256 and loss <= 80 for n, loss in sums.values())
    assert sum(loss > 70 and n < 200 for n, loss in sums.values()) > 5  # full by what they teach, not by length


@pytest.mark.parametrize("group_size", [50_000, 300])
def test_copies_of_a_document_go_to_different_sequences(spark, monkeypatch, group_size):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", group_size)
    pick = random.Random(10)
    lengths = [pick.choice([90, 120, 200, 350, 500]) for _ in range(400)]
    rows = [(i, 0, n, n - 1) for i, n in enumerate(lengths) for _ in range(1 + i % 4)]
    pieces = spark.createDataFrame(rows, "doc_id long, start long, length long, loss_tokens long")
    got = packing.pack_pieces(pieces).collect()
    assert Counter((r.doc_id, r.copy) for r in got) == Counter((i, c) for i in range(400) for c in range(1 + i % 4))
    together = len(got) - len({(r.doc_id, r.sequence_id) for r in got})
    assert together <= len(got) // 100
