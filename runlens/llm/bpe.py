"""Byte-level BPE: texts to token ids and back, and token counts.

A vocabulary file (JSON with ``vocab``, ``merges`` and ``added_tokens``) is
read once on the driver and broadcast: its size is fixed, a few MB.  Texts are
cut into pre-tokens; every distinct pre-token of a task is encoded once.

Merges are chosen with a segment tree over the ranks of adjacent pairs: the
root holds the leftmost pair of lowest rank, and a merge changes three leaves
and the nodes above them.  The trees of many pre-tokens of similar length are
kept as rows of one array and advance together.

Defined results for odd input: a NULL text counts as empty and has no tokens;
repeated rows and NULL ids are returned as they came; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import mul

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# The split into pre-tokens that byte-level vocabularies of this family are made for.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
NONE = np.int64(2**62)
ROWS = 1 << 15
KEPT_PIECES = 400_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Bpe:
    """A byte-level vocabulary with its merges."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = _byte_letters()
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of |= {i: token.encode() for token, i in self.added.items()}
        self.id_of_byte = np.zeros(256, np.int64)
        for c, b in letters.items():
            self.id_of_byte[b] = vocab[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.pieces: dict[str, bytes] = {token: np.array([i], "<u4").tobytes() for token, i in self.added.items()}

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text; added tokens stand alone."""
        if self.cut is None or not any(token in text for token in self.added):
            return PRE_TOKEN.findall(text)
        parts = self.cut.split(text)
        return [x for i, part in enumerate(parts) for x in ([part] if i % 2 else PRE_TOKEN.findall(part))]

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode the pre-tokens that are not known yet."""
        new = [p for p in pieces if p not in self.pieces]
        raw = [p.encode() for p in new]
        classes: dict[int, list[int]] = {}
        for i, r in enumerate(raw):
            classes.setdefault(max(2, 1 << (len(r) - 1).bit_length()), []).append(i)
        for width, members in classes.items():
            step = max(1, 8 * ROWS // width)
            for at in range(0, len(members), step):
                some = members[at:at + step]
                for i, ids in zip(some, self._merge([raw[i] for i in some], width)):
                    self.pieces[new[i]] = ids

    def forget(self) -> None:
        """Bound the memory of a long task."""
        if len(self.pieces) > KEPT_PIECES:
            self.pieces = {token: self.pieces[token] for token in self.added}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.order[at], NONE >> 32)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids, as little-endian 32-bit integers, of pieces of at most ``width`` bytes."""
        n, size = len(pieces), np.array([len(p) for p in pieces])
        rows = np.arange(n)
        ids = np.zeros((n, width + 1), np.int64)
        inside = np.arange(width + 1) < size[:, None]
        ids[inside] = self.id_of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NONE)
        pairs = np.arange(1, width + 1) < size[:, None]
        # A leaf is rank * 2^32 + position, so the least leaf is the leftmost pair of lowest rank.
        tree[:, width:][pairs] = (self._ranks(ids[:, :-1][pairs], ids[:, 1:][pairs]) << 32) + np.nonzero(pairs)[1]
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        def put(row: np.ndarray, leaf: np.ndarray, value: np.ndarray) -> None:
            node = leaf + width
            tree[row, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        while len(rows := rows[tree[rows, 1] < (NONE >> 32 << 32)]):
            root = tree[rows, 1]
            at = root & 0xFFFFFFFF
            gone = after[rows, at]
            right = after[rows, gone]
            ids[rows, at] = self.merged[root >> 32]
            after[rows, at] = right
            inside[rows, gone] = False
            put(rows, gone % width, NONE)  # a last symbol has no pair, and its leaf is free already
            more = right < size[rows]
            before[rows[more], right[more]] = at[more]
            rank = np.full(len(rows), NONE)
            rank[more] = (self._ranks(ids[rows[more], at[more]], ids[rows[more], right[more]]) << 32) + at[more]
            put(rows, at, rank)
            left = before[rows, at]
            some = left >= 0
            r, l, a = rows[some], left[some], at[some]
            put(r, l, (self._ranks(ids[r, l], ids[r, a]) << 32) + l)
        flat, ends = ids[inside].astype("<u4").tobytes(), 4 * np.cumsum(inside.sum(1))
        return [flat[s:e] for s, e in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers."""
        found = self.split(text)
        self.learn(set(found))
        return b"".join(map(self.pieces.__getitem__, found))

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(file: bytes) -> Bpe:
    return Bpe(file)


def _vocabulary(docs: DataFrame, path: str | None):
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _known(bpe: Bpe, texts: list[str]) -> Iterator[list[str]]:
    """The pre-tokens of each text, all of them encoded; some texts at a time, to encode new ones together."""
    at = 0
    while at < len(texts):
        some, size = [], 0
        while at < len(texts) and size < 1_000_000:
            some.append(bpe.split(texts[at]))
            size, at = size + len(texts[at]), at + 1
        bpe.forget()
        bpe.learn(set().union(*some))
        yield from some


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids) of each text; ``ids`` is an array of ints."""
    file, kind = _vocabulary(docs, vocabulary), docs.schema["doc_id"].dataType.simpleString()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(file.value)
        for batch in found:
            ids = [b"".join(map(bpe.pieces.__getitem__, p)) for p in _known(bpe, _texts(batch))]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, values)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, ids array<int>")


def decode(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, text) of tables made by :func:`encode`; NULL ids give an empty text."""
    file, kind = _vocabulary(tokens, vocabulary), tokens.schema["doc_id"].dataType.simpleString()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(file.value)
        for batch in found:
            texts = [bpe.decode(np.array(x.as_py() or [], "<u4").tobytes()) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(batches, f"doc_id {kind}, text string")


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode each text and return digests of both: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers.
    """
    file, kind = _vocabulary(docs, vocabulary), docs.schema["doc_id"].dataType.simpleString()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(file.value)
        for batch in found:
            sizes, of_ids, of_texts = [], [], []
            for pieces in _known(bpe, _texts(batch)):
                ids = b"".join(map(bpe.pieces.__getitem__, pieces))
                sizes.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_texts.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()),
                                   pa.array(of_texts, pa.string())],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Per document (doc_id, n_bytes, n_tokens, over_limit).

    Each distinct pre-token of a task is counted once; a document's count is
    the sum of those counts over its own pre-token frequencies, so no list of
    ids is ever built for a document.
    """
    file, kind = _vocabulary(docs, vocabulary), docs.schema["doc_id"].dataType.simpleString()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, counts = load(file.value), {}
        for batch in found:
            texts = _texts(batch)
            totals, at = [], 0
            while at < len(texts):
                some, size = [], 0
                while at < len(texts) and size < 1_000_000:
                    some.append(Counter(bpe.split(texts[at])))
                    size, at = size + len(texts[at]), at + 1
                new = set().union(*some) - counts.keys()
                bpe.learn(new)
                counts |= {p: len(bpe.pieces[p]) // 4 for p in new}
                totals += [sum(map(mul, f.values(), map(counts.__getitem__, f))) for f in some]
                bpe.forget()
                if len(counts) > KEPT_PIECES:
                    counts = {}
            yield pa.record_batch([batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                                   pa.array(totals, pa.int64()), pa.array([n > limit for n in totals], pa.bool_())],
                                  ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [x or "" for x in batch.column(1).to_pylist()]
