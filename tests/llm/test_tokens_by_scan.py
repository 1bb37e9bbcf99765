"""Array-based pre-tokenisation and merging against the tokenizer library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from runlens.llm import scanned_bpe

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return scanned_bpe.load(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks.rank, special_tokens={})


def texts(seed: int, n: int) -> list[str]:
    """Made-up texts of what decides cuts: quotes, white space of all kinds, letters, digits and signs."""
    parts = ["'", "s", "t", "re", "ve", "ll", "r", "l", "e", " ", "  ", "\n", "\t", "　", "1", "9", "é", "!", "字", "'S",
             "\x1c", "\r\n", "̈", "<|endoftext|>", "😀"]
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(n)]


@pytest.mark.parametrize("step", [5, 64, 1 << 20])
def test_ids_equal_the_library(ranks, library, monkeypatch, step):
    monkeypatch.setattr(scanned_bpe, "STEP", step)  # cuts must not depend on where an array ends
    found = texts(step, 2000)
    for text, packed in zip(found, ranks.encode(found), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text), text


def test_every_code_point_has_the_class_of_the_library(ranks, library):
    text = "".join(chr(c) + " " * (c % 7 == 0) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    assert np.frombuffer(next(ranks.encode([text])), "<u4").tolist() == library.encode_ordinary(text)


def test_a_very_long_word(ranks, library):
    assert len(ranks.merge(b"abcdefghij" * 20_000)) < 200_000
    for word in ("a" * 5000, "abcdefg" * 900):
        assert ranks.merge(word.encode()) == library.encode_ordinary(word)


def test_tables(spark, library):
    rows = [(i, t, i) for i, t in enumerate([None, "", *texts(3, 60), "word " * 5000])]
    docs = spark.createDataFrame([*rows, rows[5], (None, "no id", 0)], "doc_id long, text string, ids int").repartition(3)
    tokens = scanned_bpe.encode(docs)
    ids = {r["doc_id"]: r["ids"] for r in tokens.collect()}
    back = {r["doc_id"]: bytes(r["bytes"]) for r in scanned_bpe.decode(tokens).collect()}
    digests = {r["doc_id"]: r for r in scanned_bpe.round_trip(docs).collect()}
    assert tokens.count() == len(rows) + 2
    for i, text, _ in [*rows, (None, "no id", 0)]:
        assert ids[i] == library.encode_ordinary(text or "") and back[i] == (text or "").encode()
        assert digests[i]["ids_sha256"] == hashlib.sha256(np.array(ids[i], "<u4").tobytes()).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256(back[i]).hexdigest()
    assert scanned_bpe.encode(docs.limit(0)).count() == 0


def test_offsets_place_any_stretch_of_tokens(spark):
    docs = spark.createDataFrame([(1, "Größe: 12 m, it's wide")], "doc_id long, text string")
    part = scanned_bpe.encode(docs).selectExpr("doc_id", "slice(ids, 3, 4) ids", "slice(ends, 3, 4) ends").first()
    text = "Größe: 12 m, it's wide".encode()
    cut = spark.createDataFrame([part], "doc_id long, ids array<int>, ends array<long>")
    found = bytes(scanned_bpe.decode(cut).first()["bytes"])
    assert text[part["ends"][-1] - len(found):part["ends"][-1]] == found and len(found) > 3
