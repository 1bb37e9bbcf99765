"""Find values that occur in several parts of a corpus without moving all of them.

Documents are dealt into shards by id.  A shard sends each different value
once, whatever the number of its occurrences, as packed integers to the bucket
that the value's hash names; the bucket answers every shard with the values
that concern it.  A value held by a third of all documents so costs one entry
a shard.  Shards and buckets number twice the session's shuffle partitions, so
that ``spark.sql.shuffle.partitions`` sizes them as it does any other shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)


def shard_count(docs: DataFrame) -> int:
    return 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sharded(docs: DataFrame) -> DataFrame:
    """(shard, id, text, rest): ``rest`` holds the other columns, whatever their names."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(shard_count(docs))).cast("int")
    return docs.select(spread.alias("shard"), F.col("doc_id").cast("long").alias("id"), "text",
                       (F.struct(*others) if others else F.lit(None).cast("boolean")).alias("rest"))


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed differences; sorted or slowly changing ones become small."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(len(steps), steps.itemsize).T)  # like bytes side by side
    return len(steps).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, dtype) -> np.ndarray:
    n, width = int.from_bytes(packed[:8], "little"), np.dtype(dtype).itemsize
    if not n:
        return np.empty(0, dtype)
    raw = pa.decompress(packed[8:], n * width, "zstd", asbytes=True)
    steps = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, n).T).view(dtype).ravel()
    return np.cumsum(steps, dtype=dtype)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of polynomial hashes over all their bits."""
    out = hashes * MIX
    out ^= out >> np.uint64(32)
    out *= MIX
    return out ^ (out >> np.uint64(29))


def dealt(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places of its keys; ``keys`` are sorted, buckets are ranges of their values."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    for b, (start, end) in enumerate(zip(cuts, cuts[1:])):
        if end > start:
            yield b, slice(start, end)


def among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in the sorted array ``known``, and where."""
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[place] == values, place
