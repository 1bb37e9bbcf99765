"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two texts link when their fingerprints differ in few bits.  With at most
three differing bits and two halves of 32 bits, one half differs in at most
one bit.  Each half is therefore stored 32 times, each time with another bit
deleted; two fingerprints meet under equal variants exactly when such a half
exists, and are then compared in full.

Defined results for odd input: a NULL or empty text has fingerprint zero and
links like any other; repeated rows are returned as often as they came; a
NULL id keeps its row but never names a component; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.rows import pack, unpack
from runlens.operators.components import connected_components
from runlens.session import shared_dir

HALF = 32


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Majority vote, bit by bit, over the XXH64 hashes of the text's word shingles."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of each document."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            prints = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, fingerprint long")


def _tree(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``max_bits`` of each other, one fewer than members of each part."""
    left, a, b = prints, [], []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            at, reached = reached[0], reached[1:]
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= max_bits
            if near.any():
                fresh, left = left[near], left[~near]
                a.append(np.full(len(fresh), at))
                b.append(fresh)
                reached = np.concatenate([reached, fresh])
    none = np.empty(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between different fingerprints that connect exactly those within ``max_bits``.

    Members of one variant group are linked by a spanning tree, not by all
    their pairs, so a large group of near copies gives as many links as it
    has members.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find up to three differing bits")

    def groups(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in _and_last(found):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                values = np.concatenate([values, batch.column(1).to_numpy()])
            if not len(keys):
                continue
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            whole = starts[-1] if batch is not None else len(keys)  # the last group may go on
            ends = np.r_[starts[1:], len(keys)]
            size = ends - starts
            done = (size > 1) & (ends <= whole)
            two = starts[done & (size == 2)]
            near = np.bitwise_count((values[two] ^ values[two + 1]).view(np.uint64)) <= max_bits
            links = [(values[two][near], values[two + 1][near])]
            links += [_tree(values[s:e], max_bits) for s, e in zip(starts[done & (size > 2)], ends[done & (size > 2)])]
            keys, values = keys[whole:], values[whole:]
            yield pa.record_batch([np.concatenate([x[i] for x in links]) for i in (0, 1)], ["a", "b"])

    variants = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.sequence(
        F.lit(0), F.lit(2 * HALF - 1))).alias("bit"))
    half = F.when(F.col("bit") < HALF, F.col("fingerprint")).otherwise(F.shiftrightunsigned("fingerprint", HALF))
    deleted = half.bitwiseAND(F.lit(2**HALF - 1)).bitwiseAND(
        F.bitwise_not(F.expr(f"shiftleft(1L, bit % {HALF})")))
    keyed = variants.select(F.expr(f"shiftleft(cast(bit as long), {HALF})").bitwiseOR(deleted).alias("key"),
                            F.col("fingerprint").alias("value"))
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(groups, "a long, b long").distinct())


def _and_last(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from found
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Per document its fingerprint and the smallest id that links of near fingerprints reach.

    Returns (doc_id, fingerprint as 16 hexadecimal digits, component_id).
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    roots = connected_components(fingerprint_links(prints, max_bits))
    placed = (prints.join(roots, prints["fingerprint"] == roots["node"], "left")
              .select("doc_id", "fingerprint", F.coalesce("component", "fingerprint").alias("part")))
    first = placed.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return placed.join(first, "part").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with only the document of smallest id of each near-duplicate group.

    A document without an id comes after all others and is told from its like
    by a hash of its text.
    """
    kind = docs.schema["doc_id"].dataType
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit("0").cast(kind)).alias("id"),
                   F.xxhash64("text").alias("content"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return unpack(docs.select(key.alias("key"), pack(docs).alias("row")).join(first, "key", "left_semi"), docs)
