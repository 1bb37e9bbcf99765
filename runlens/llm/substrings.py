"""Substring deduplication: remove word sequences that occurred earlier in the corpus.

Every document is a reference: its text is cut into non-overlapping blocks of
half a window, and the blocks are indexed by hash.  Every rolling window of
block length probes the index.  A repeated window of full length holds a whole
block of the earlier text, so each repeat has a hit; hits are then extended by
comparing the full windows around them, and overlapping windows add up to the
maximal exact repeats.

The text crosses the network once: the three passes over it read one exchange.

Defined results for odd input: a NULL or empty text has no words; documents
with a NULL id come after all others; of repeated rows the first stays whole;
other columns of the input are handed on; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm.shards import among, dealt, mixed, pack, shard_count, sharded, unpack

BASE = np.uint64(0xD6E8FEB86659FD93)
LAST = np.iinfo(np.int64).max
SHORT = np.uint64(2**24 - 1)


class Words:
    """The words of a shard's documents, in order of their ids."""

    def __init__(self, table: pa.Table):
        ids = table.column("id").fill_null(LAST).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        texts = table.column("text").to_pylist()
        self.docs = [(texts[i] or "").encode().split() for i in self.order]
        self.ids = ids[self.order]
        self.sizes = np.array([len(d) for d in self.docs], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w) for d in self.docs for w in d), np.uint64, self.sizes.sum())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and place of each run of ``size`` words that lies in one document."""
        n = max(0, len(self.hashes) - size + 1)
        total = np.zeros(n, np.uint64)
        for i in range(size if n else 0):
            total = total * BASE + self.hashes[i:i + n]
        left = np.repeat(self.ends, self.sizes)[:n] - np.arange(n)
        at = np.flatnonzero(left >= size)
        return mixed(total[at]), at

    def blocks(self, at: np.ndarray, size: int) -> np.ndarray:
        """Whether each place starts one of its document's non-overlapping blocks."""
        return (at - np.repeat(self.ends - self.sizes, self.sizes)[at]) % size == 0


def _short(keys: np.ndarray) -> np.ndarray:
    """24 of a key's bits; with the bucket they suffice to propose a match, which full windows then decide."""
    return (keys >> np.uint64(16) & SHORT).astype(np.uint32)


def remove_repeats(docs: DataFrame, window: int = 20, keep_layout: bool = False) -> DataFrame:
    """Remove each word covered by a run of ``window`` words that also starts earlier.

    Earlier means in a document of smaller id, or before in the same one.
    Returns (doc_id, n_words, n_removed, starts, ends, text, rest): the removed
    runs as word positions, the words left, joined by a space, and the other
    columns as one struct.  With ``keep_layout`` a text that loses nothing is
    returned as it was.
    """
    block, buckets = window // 2, shard_count(docs)
    texts = sharded(docs)

    def probes(table: pa.Table) -> pa.Table:
        """Each different rolling block of a shard, marked if it starts a block or comes again."""
        words, rows = Words(table), []
        keys, at = words.windows(block)
        starts = words.blocks(at, block)
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        if len(first):
            indexed = np.logical_or.reduceat(starts, first)
            again = np.diff(np.r_[first, len(keys)]) > 1
            keys = keys[first]
            for b, part in dealt(keys, buckets):
                rank = np.argsort(_short(keys[part]), kind="stable")
                marks = (indexed[part] + 2 * again[part]).astype(np.uint8)[rank]
                rows.append((b, pack(_short(keys[part])[rank]), np.packbits(np.stack([marks & 1, marks >> 1])).tobytes()))
        shard = table.column("shard")[0].as_py()
        return pa.table([pa.array([r[0] for r in rows], pa.int32()), pa.array([shard] * len(rows), pa.int32()),
                         pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary())],
                        ["bucket", "shard", "keys", "marks"])

    def hits(table: pa.Table) -> pa.Table:
        """Answer each shard with those of its keys that are indexed and occur twice."""
        shards = table.column("shard").to_pylist()
        keys = [unpack(k, np.uint32) for k in table.column("keys").to_pylist()]
        marks = [np.unpackbits(np.frombuffer(m, np.uint8), count=2 * len(k)).reshape(2, -1)
                 for k, m in zip(keys, table.column("marks").to_pylist())]
        every = np.concatenate(keys)
        known, place = np.unique(every, return_inverse=True)
        seen = np.bincount(place, 1 + np.concatenate([m[1] for m in marks]), len(known)) > 1
        indexed = np.bincount(place, np.concatenate([m[0] for m in marks]), len(known)) > 0
        active = np.split((seen & indexed)[place], np.cumsum([len(k) for k in keys])[:-1])
        found = [pack(k[a]) for k, a in zip(keys, active)]
        return pa.table([table.column("bucket").combine_chunks(), pa.array(shards, pa.int32()),
                         pa.array(found, pa.binary())], ["bucket", "shard", "keys"])

    def extended(table: pa.Table, answer: pa.Table) -> pa.Table:
        """The full windows around a shard's hits: each different one with its first document."""
        if not table.num_rows or not answer.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int32(), pa.int32(), *[pa.binary()] * 3)],
                            ["bucket", "shard", "keys", "ids", "again"])
        words = Words(table)
        keys, at = words.windows(block)
        wanted = {b: unpack(k, np.uint32) for b, k in zip(answer.column("bucket").to_pylist(),
                                                          answer.column("keys").to_pylist())}
        order = np.argsort(keys)
        near = np.zeros(len(words.hashes) + 1, np.int64)
        for b, part in dealt(keys[order], buckets):
            hit = at[order[part]][among(_short(keys[order[part]]), wanted.get(b, np.empty(0, np.uint32)))[0]]
            np.add.at(near, np.maximum(hit - (window - block), 0), 1)
            np.add.at(near, hit + 1, -1)
        keys, at = words.windows(window)
        some = _covered(near)[at]
        keys, at = keys[some], at[some]
        first, where, count = np.unique(keys, return_index=True, return_counts=True)
        ids = np.repeat(words.ids, words.sizes)[at[where]] if len(at) else np.empty(0, np.int64)
        rows = [(b, pack(first[p]), pack(ids[p]), np.packbits(count[p] > 1).tobytes()) for b, p in dealt(first, buckets)]
        shard = table.column("shard")[0].as_py()
        return pa.table([pa.array([r[0] for r in rows], pa.int32()), pa.array([shard] * len(rows), pa.int32()),
                         *(pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2, 3))],
                        ["bucket", "shard", "keys", "ids", "again"])

    def decided(table: pa.Table) -> pa.Table:
        """Tell each shard its repeated windows, and which of them occurs there first of all."""
        keys = [unpack(k, np.uint64) for k in table.column("keys").to_pylist()]
        ids = np.concatenate([unpack(i, np.int64) for i in table.column("ids").to_pylist()])
        again = np.concatenate([np.unpackbits(np.frombuffer(a, np.uint8), count=len(k)) for k, a in zip(
            keys, table.column("again").to_pylist())]).astype(bool)
        known, place = np.unique(np.concatenate(keys), return_inverse=True)
        # Windows of the smallest id; of several rows with a NULL id, the first shard's counts as first.
        order = np.lexsort((ids, place))
        first = np.zeros(len(ids), bool)
        first[order[np.r_[True, np.diff(place[order]) > 0]]] = True
        told = ~first | again
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        rows = [(pack(k[t]), np.packbits(f[t]).tobytes())
                for k, t, f in zip(keys, np.split(told, cuts), np.split(first, cuts))]
        return pa.table([table.column("shard").combine_chunks(), *(pa.array([r[i] for r in rows], pa.binary())
                                                                   for i in (0, 1))], ["shard", "keys", "first"])

    def cut(table: pa.Table, answer: pa.Table) -> pa.Table:
        words = Words(table)
        told = [unpack(k, np.uint64) for k in answer.column("keys").to_pylist()]
        first = [np.unpackbits(np.frombuffer(f, np.uint8), count=len(k)) for k, f in zip(
            told, answer.column("first").to_pylist())]
        told, first = np.concatenate([np.empty(0, np.uint64), *told]), np.concatenate([np.empty(0, np.uint8), *first])
        order = np.argsort(told)
        told, first = told[order], first[order].astype(bool)
        keys, at = words.windows(window)
        gone, place = among(keys, told)
        at, place = at[gone], place[gone]
        spared = np.unique(place, return_index=True)[1]  # the first occurrence in this shard
        repeated = np.ones(len(at), bool)
        repeated[spared] = ~first[place[spared]]
        at = at[repeated]
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + window, -1)
        removed = _covered(change)[:-1]
        original = table.column("text").to_pylist() if keep_layout else None
        out = []
        for i, (doc, end, size) in enumerate(zip(words.docs, words.ends.tolist(), words.sizes.tolist())):
            mask = removed[end - size:end]
            n = int(np.count_nonzero(mask))
            edges = np.flatnonzero(np.diff(np.r_[False, mask, False])) if n else np.empty(0, np.int64)
            starts, ends = edges[::2].tolist(), edges[1::2].tolist()
            left = [w for s, e in zip([0, *ends], [*starts, size]) for w in doc[s:e]] if n else doc
            text = original[words.order[i]] if keep_layout and not n else b" ".join(left).decode()
            out.append((size, n, starts, ends, text))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.string())
        return pa.table([table.column("id").take(pa.array(words.order)),
                         *(pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)),
                         table.column("rest").take(pa.array(words.order))],
                        ["doc_id", "n_words", "n_removed", "starts", "ends", "text", "rest"])

    found = texts.groupBy("shard").applyInArrow(probes, "bucket int, shard int, keys binary, marks binary")
    hit = found.groupBy("bucket").applyInArrow(hits, "bucket int, shard int, keys binary")
    full = texts.groupBy("shard").cogroup(hit.groupBy("shard")).applyInArrow(
        extended, "bucket int, shard int, keys binary, ids binary, again binary")
    told = full.groupBy("bucket").applyInArrow(decided, "shard int, keys binary, first binary")
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("starts", T.ArrayType(T.IntegerType())),
                           T.StructField("ends", T.ArrayType(T.IntegerType())), T.StructField("text", T.StringType()),
                           T.StructField("rest", texts.schema["rest"].dataType)])
    return texts.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(cut, schema)


def _covered(change: np.ndarray) -> np.ndarray:
    return np.cumsum(change) > 0


def clean(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` without repeated runs of words; texts left empty go, untouched ones keep their layout."""
    cut = remove_repeats(docs, window, keep_layout=True).where("n_removed = 0 or text != ''")
    columns = [F.col(c) if c in ("doc_id", "text") else F.col(f"rest.`{c}`") for c in docs.columns]
    out = cut.select(*columns)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
