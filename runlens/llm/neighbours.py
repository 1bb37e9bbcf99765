"""Nearest vectors by inner product, found with randomly rotated one-bit codes.

A vector is rotated at random and reduced to the signs of its components.  Its
inner product with a query is estimated from those bits and two numbers, the
vector's length and how well the signs represent it; the same numbers bound
the error.  Only vectors whose upper bound reaches the best lower bounds are
compared in full precision.

Defined results for odd input: vectors that are NULL, zero, or hold NULL or
non-finite components take no part, nor do NULL ids; vectors of different
length are not compared; repeated rows are separate candidates; extra columns
are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4096
QUERIES = 1024


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix; the same on every machine."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their lengths, and how far the signs point the same way."""
    turned = vectors @ rotation(vectors.shape[1])
    length = np.linalg.norm(turned, axis=1)
    fit = np.abs(turned).sum(1) / (np.sqrt(vectors.shape[1]) * length)
    return np.packbits(turned > 0, axis=1), length, fit


def search(ids: np.ndarray, vectors: np.ndarray, codes: tuple, query_ids: np.ndarray, queries: np.ndarray, k: int,
           deviations: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query with the ids and exact scores of its best ``k`` in one block."""
    size = vectors.shape[1]
    bits, length, fit = codes
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    guess = ((queries @ rotation(size)).astype(np.float32) @ signs.T) / np.sqrt(size) * (length / fit)
    spread = deviations * np.sqrt(np.maximum(1 - fit**2, 0) / max(size - 1, 1)) / fit * length
    slack = np.linalg.norm(queries, axis=1)
    for i, query in enumerate(query_ids):
        other = ids != query
        low = np.where(other, guess[i] - slack[i] * spread, -np.inf)
        least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
        some = np.flatnonzero(other & (guess[i] + slack[i] * spread >= least))
        scores = np.einsum("ij,j->i", vectors[some], queries[i])
        best = np.lexsort((ids[some], -scores))[:k]
        yield query, ids[some][best], scores[best]


def _valid(vectors: DataFrame) -> DataFrame:
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)))


def _blocks(rows: DataFrame, most: int) -> DataFrame:
    """Vectors of equal length packed together: (size, ids, vectors)."""

    def packed(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, list] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, vectors = zip(*kept.pop(size))
            return pa.record_batch([pa.array([size], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()]),
                                    pa.array([np.array(vectors, np.float64).tobytes()])], ["size", "ids", "vectors"])

        for batch in found:
            ends = batch.column(1).offsets.to_numpy()
            flat, ids = batch.column(1).values.to_numpy(), batch.column(0).to_numpy()
            for i, s, e in zip(ids, ends, ends[1:]):
                kept.setdefault(int(e - s), []).append((i, flat[s:e]))
                if len(kept[e - s]) == most:
                    yield block(int(e - s))
        for size in list(kept):
            yield block(size)

    return rows.mapInArrow(packed, "size int, ids binary, vectors binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, deviations: float = 4.0) -> DataFrame:
    """The ``k`` largest inner products of each query with all vectors but those of its own id.

    Both tables have (vec_id, embedding).  Queries are dealt into groups of
    about a thousand; every block of vectors meets every group once.
    ``deviations`` sets how many standard errors the bounds allow.
    Of query rows with one id, that with the smallest vector is asked.
    Returns (query_id, rank, vec_id, score), nearest first, ties to smaller ids.
    """
    asked = _valid(queries).groupBy("id").agg(F.min("v").alias("v"))
    groups = max(1, -(-asked.count() // QUERIES))
    asked = _blocks(asked.repartition(groups, F.xxhash64("id")), QUERIES).select(
        "size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.pmod(F.xxhash64("query_ids"), F.lit(groups)).alias("part"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    pairs = (_blocks(_valid(vectors), BLOCK).withColumn("part", parts).join(asked, ["part", "size"])
             .select("size", "ids", "vectors", "query_ids", "queries"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                own = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["size"])
                best = list(search(ids, own, encode(own), np.frombuffer(row["query_ids"], np.int64),
                                   np.frombuffer(row["queries"], np.float64).reshape(-1, row["size"]), k, deviations))
                yield pa.record_batch([np.repeat([b[0] for b in best], [len(b[1]) for b in best]),
                                       np.concatenate([b[1] for b in best]), np.concatenate([b[2] for b in best])],
                                      ["query_id", "vec_id", "score"])

    scored = pairs.mapInArrow(found, "query_id long, vec_id long, score double")
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
