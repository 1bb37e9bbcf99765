"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from runlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def counted():
    rng = random.Random(2)
    names = {"".join(rng.choices("abcéz", k=rng.randint(1, 6))) for _ in range(700)}
    names |= {"q" * 400, "q" * 401, "x" + "q" * 400, "q" * 399 + "z", "字字字字", "字字字", "😀a"}
    return {name: rng.choice([3, 3, 4, 6, 8, 12, 30, 100]) for name in sorted(names)}


def test_forms_and_roots(spark, counted):
    near = {a: [b for b in counted if one_edit(a, b)] for a in counted}
    form = {}
    for a, found in near.items():
        best = min(found, key=lambda b: (-counted[b], b), default=None)
        form[a] = best if best is not None and counted[best] >= 2 * counted[a] else None
    table = spark.createDataFrame(list(counted.items()), "word string, n long").repartition(5)
    got = {r["word"]: r for r in spelling.group_variants(table).collect()}
    assert got.keys() == counted.keys()
    for a, r in got.items():
        root = a
        while form[root]:
            root = form[root]
        assert (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) == (
            form[a], root, counted[a], len(near[a]), counted.get(form[a])), a


def test_the_search_finds_the_same_pairs_at_every_leaf_size(counted, monkeypatch):
    names = sorted(counted)
    want = {(a, b) for a in names for b in names if one_edit(a, b)}
    for leaf, visitors in ((1, 100), (7, 1), (5000, 5000)):
        monkeypatch.setattr(spelling, "LEAF", leaf)
        monkeypatch.setattr(spelling, "VISITORS", visitors)
        i, j = spelling.near_pairs(names, np.arange(len(names)))
        assert sorted(zip([names[x] for x in i], [names[x] for x in j])) == sorted(want)


def test_a_word_visits_every_bucket_that_may_hold_a_near_one(counted):
    names = sorted(counted)
    for levels in (1, 3, 40):
        word, bucket, own = spelling._visits(spelling._counts(*spelling._letters(names)), levels, 50)
        home = dict(zip(word[own].tolist(), bucket[own].tolist()))
        visits = set(zip(word.tolist(), bucket.tolist()))
        assert len(home) == own.sum() == len(names)
        assert all((i, home[j]) in visits for i, a in enumerate(names) for j, b in enumerate(names) if one_edit(a, b))


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Écho echo ECHO\nit's x2y", 0), (1, "Écho echo ECHO\nit's x2y", 0), (None, "echo", 0),
                                  (3, None, 0), (4, "", 0)], "doc_id long, text string, word int")
    found = spelling.words(docs)
    assert sorted(r["word"] for r in found.where("doc_id is null or doc_id > 1").collect()) == ["echo"]
    assert {r["word"]: r["n"] for r in spelling.vocabulary(found, 4, 2).collect()} == {"echo": 5, "Écho": 2}
    nothing = spelling.group_variants(spelling.vocabulary(found, 9))
    assert nothing.count() == 0 and nothing.columns == ["word", "form", "root", "n", "n_near", "form_n"]
