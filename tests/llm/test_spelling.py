"""Spelling variants against a comparison of all pairs of words; the words are made up."""

from __future__ import annotations

import random

import pytest

from countywise.llm.spelling import spelling_variants, word_counts


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def all_pairs(words, times=5):
    near = {w: [v for v in words if is_near(w, v)] for w in words}
    forms = {}
    for w, own in near.items():
        best = min(own, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= times * words[w]:
            forms[w] = best
    out = []
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        out.append((w, forms.get(w), root, n, len(near[w]), words.get(forms.get(w))))
    return sorted(out, key=str)


def found(spark, words, **options):
    df = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    return sorted(map(tuple, spelling_variants(df, **options).collect()), key=str)


@pytest.mark.parametrize("max_blocks", [1 << 21, 1])
def test_random_words_equal_all_pairs_also_with_a_full_filter(spark, max_blocks):
    rng = random.Random(3)
    words = {"".join(rng.choices("aabñÿ", k=rng.randrange(1, 7))): rng.choice([5, 25, 26, 125, 700]) for _ in range(150)}
    assert found(spark, words, max_blocks=max_blocks) == all_pairs(words)


def test_forms_are_followed_to_the_last_and_ties_go_by_code_points(spark):
    chain = {"abcdef"[:i] + "zzzzzz"[i:]: 5 * 6**i for i in range(7)}
    words = chain | {"lettre": 10, "letter": 500, "lettra": 500, "lettrz": 500, "lonely": 9}
    got = {r[0]: r for r in found(spark, words)}
    assert sorted(got.values(), key=str) == all_pairs(words)
    assert got["zzzzzz"][2] == "abcdef" and got["lettre"][1] == "lettra" and got["lonely"][1:3] == (None, "lonely")


def test_one_word_with_very_many_variants(spark):
    letters = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêë"
    words = {"common" + "word": 10**6} | {f"common{c}word": 5 for c in letters} | {f"c{c}mmonword": 7 for c in letters if c != "o"}
    assert found(spark, words) == all_pairs(words)


def test_words_are_whole_runs_of_letters_in_whole_texts(spark):
    texts = ["Élan élan-vital; naïveté NAÏVETÉ", None, "", "don't stop1stop " * 30_000, "a×b longlonglong日本longlonglong"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    got = {r.word: r.n for r in word_counts(df, min_letters=4, min_count=1).collect()}
    assert got == {
        "Élan": 1, "élan": 1, "vital": 1, "naïveté": 1, "naÏvetÉ": 1, "stop": 60_000, "longlonglong": 2,
    }


def test_no_words_no_rows(spark):
    nothing = spark.createDataFrame([], "text string")
    assert spelling_variants(word_counts(nothing)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(word_counts(nothing), times=1)
