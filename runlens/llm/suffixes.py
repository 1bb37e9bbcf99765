"""Substring deduplication by sorted suffixes: remove byte strings that an earlier document holds.

A string of ``window`` bytes has one anchor: of its 20-byte pieces the one with
the smallest hash, the leftmost if several tie.  Equal strings have equal
anchors in equal places, so only strings around anchors that occur twice in
the corpus are gathered, each different one once a shard.  Their suffixes are
sorted by the bytes of a window, eight at a time, so that equal windows become
neighbours.

Defined results for odd input: a NULL text counts as empty; documents with a
NULL id come after all others; rows of equal id don't count against each
other; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runlens.llm.shards import among, dealt, mixed, pack, shard_count, sharded, unpack

BASE = 0xD6E8FEB86659FD93
PIECE = 20
LAST = np.iinfo(np.int64).max
CHUNK = 200_000  # bytes hashed at a time, few enough to stay in a processor's cache
PART = 20_000  # strings compared at a time
FINER = 8  # strings take far more room than keys, so each bucket of keys has so many groups of strings
LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))  # a random-looking number for each byte


def _power(n: int) -> np.uint64:
    return np.uint64(pow(BASE, n, 2**64))


def piece_hashes(text: np.ndarray) -> np.ndarray:
    """Polynomial hash of each run of PIECE = 16 + 4 bytes, put together from halves."""
    sums, at = {1: LETTERS[text]}, 1
    while at < 16:
        h = sums[at]
        sums[2 * at] = h[:-at] * _power(at) + h[at:]
        at *= 2
    n = len(text) - PIECE + 1
    return mixed(sums[16][:n] * _power(4) + sums[4][16:16 + n])


class Anchored:
    """The documents of a shard in order of id, with the strings around their anchors.

    Windows that share an anchor follow each other; their union is one string.
    ``keys`` hold the anchors' hashes, ``starts`` where the strings begin,
    ``counts`` how many windows they have and ``leads`` how far into the first
    window the anchor lies.
    """

    def __init__(self, table: pa.Table, window: int):
        ids = table.column("id").fill_null(LAST).to_numpy()
        order = np.argsort(ids, kind="stable")
        texts = table.column("text").to_pylist()
        self.window, self.order, self.ids = window, order, ids[order]
        self.docs = [(texts[i] or "").encode() for i in order]
        self.sizes = np.array([len(d) for d in self.docs], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.text = np.frombuffer(b"".join([*self.docs, bytes(2 * window)]), np.uint8)  # room behind the last string
        found, at = [], 0
        while at < len(self.docs):  # some documents at a time bound the memory of the hashes
            to = max(at + 1, int(np.searchsorted(self.ends, self.ends[at] - self.sizes[at] + CHUNK)))
            found.append(self._anchors(at, to))
            at = to
        self.keys, self.starts, self.counts, self.leads = (
            np.concatenate([f[i] for f in found]) if found else np.empty(0, np.uint64 if not i else np.int64)
            for i in range(4))

    def _anchors(self, first: int, last: int) -> tuple[np.ndarray, ...]:
        low, high = self.ends[first] - self.sizes[first], self.ends[last - 1]
        if high - low < self.window:
            return (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
        hashes = piece_hashes(self.text[low:high])
        least = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(hashes), dtype=np.uint64)
        span, at = self.window - PIECE + 1, 1
        while 2 * at <= span:
            least = np.minimum(least[:-at], least[at:])
            at *= 2
        if span > at:
            least = np.minimum(least[:len(least) - (span - at)], least[span - at:])
        sizes = self.sizes[first:last]
        left = np.repeat(np.cumsum(sizes), sizes)[:len(least)] - np.arange(len(least))
        starts = np.flatnonzero(left >= self.window)
        anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)][:len(anchor)])
        counts = np.diff(np.r_[new, len(anchor)])
        return hashes[anchor[new]], starts[new] + low, counts, anchor[new] - starts[new]

    def owners(self, places: np.ndarray) -> np.ndarray:
        """The id of the document at each place."""
        return self.ids[np.searchsorted(self.ends, places, side="right")]

    def strings(self, some: np.ndarray) -> np.ndarray:
        """Strings of equal width: the bytes, zeros, the place of the anchor, and the number of windows."""
        width = 2 * self.window - PIECE
        inside = np.arange(width, dtype=np.uint8) < (self.counts[some, None] + self.window - 1).astype(np.uint8)
        out = np.zeros((len(some), width + 2), np.uint8)
        np.multiply(np.lib.stride_tricks.sliding_window_view(self.text, width)[self.starts[some]], inside, out=out[:, :width])
        out[:, width], out[:, width + 1] = self.leads[some], self.counts[some]
        return out


def digests(strings: np.ndarray) -> np.ndarray:
    """A 64-bit number for each row of bytes."""
    words = np.zeros((len(strings), -(-strings.shape[1] // 8)), np.uint64)
    words.view(np.uint8)[:, :strings.shape[1]] = strings
    total = np.zeros(len(strings), np.uint64)
    for word in words.T:
        total = total * np.uint64(BASE) + mixed(word)
    return mixed(total)


def anchors(strings: np.ndarray) -> np.ndarray:
    """A 64-bit number for the anchor of each string."""
    return digests(strings[np.arange(len(strings))[:, None], strings[:, -2, None].astype(np.int64) + np.arange(PIECE)])


class Suffixes:
    """Suffixes of one text, compared by their first ``length`` bytes."""

    def __init__(self, text: np.ndarray, length: int):
        self.length = length
        self.eights = np.lib.stride_tricks.sliding_window_view(np.r_[text, np.zeros(8, np.uint8)], 8)

    def words(self, places: np.ndarray, at: int) -> np.ndarray:
        """Up to eight bytes of each suffix from byte ``at`` on, as numbers that sort like the bytes."""
        found = self.eights[places + at].view(">u8").ravel().astype(np.uint64)
        return found >> np.uint64(8 * max(0, at + 8 - self.length))

    def sort(self, places: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes within groups; returns their order, and where one differs from the one before it.

        Eight bytes are sorted at a time, and only suffixes that are equal so
        far go on, so the time hardly depends on the size of a group.
        """
        order = np.argsort(groups, kind="stable")
        new = np.r_[True, np.diff(groups[order]) != 0]
        for at in range(0, self.length, 8):
            tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
            if not len(tied):
                break
            run, some = np.cumsum(new)[tied], order[tied]
            words = self.words(places[some], at)
            sort = np.lexsort((words, run))
            order[tied], words = some[sort], words[sort]
            new[tied[1:]] |= words[1:] != words[:-1]
        return order, new


def first_owners(strings: np.ndarray, ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string its smallest id, and a bit for each window that a smaller id holds elsewhere."""
    width = strings.shape[1]
    rows, place = np.unique(np.ascontiguousarray(strings).view(f"S{width}").ravel(), return_inverse=True)
    owner = np.full(len(rows), LAST)
    np.minimum.at(owner, place, ids)
    table = np.frombuffer(rows.tobytes(), np.uint8).reshape(-1, width)
    lead, count = table[:, -2].astype(np.int64), table[:, -1].astype(np.int64)
    _, group, size = np.unique(anchors(table), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(size[group] > 1)
    # Equal windows have their anchor in the same place, so a group is an anchor and its place.
    row = np.repeat(shared, count[shared])
    offset = np.arange(len(row)) - np.repeat(np.cumsum(count[shared]) - count[shared], count[shared])
    held = np.zeros(len(rows), np.uint64)
    if len(row):
        suffixes = Suffixes(table.ravel(), window)
        places, groups = row * width + offset, group[row] * window + lead[row] - offset
        order, new = suffixes.sort(places, groups)
        least = np.minimum.reduceat(owner[row[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
        earlier = order[least < owner[row[order]]]
        np.bitwise_or.at(held, row[earlier], np.uint64(1) << offset[earlier].astype(np.uint64))
    return owner[place], held[place]


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each byte covered by a ``window``-byte string that a document of smaller id also holds.

    Returns (doc_id, n_bytes, n_removed, starts, ends, kept): the removed runs
    as byte positions, and the bytes left.
    """
    if not 2 * PIECE <= window <= PIECE + 63:
        raise ValueError(f"window must lie between {2 * PIECE} and {PIECE + 63}")
    buckets, width = shard_count(docs), 2 * window - PIECE + 2
    texts = sharded(docs.select("doc_id", "text"))

    def short(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(16) & np.uint64(2**24 - 1)).astype(np.uint32)

    def probes(table: pa.Table) -> pa.Table:
        """Each different anchor of a shard, marked if it comes again."""
        keys, counts = np.unique(Anchored(table, window).keys, return_counts=True)
        rows = []
        for b, part in dealt(keys, buckets):
            order = np.argsort(short(keys[part]), kind="stable")
            rows.append((b, pack(short(keys[part])[order]), np.packbits(counts[part][order] > 1).tobytes()))
        return pa.table([pa.array([r[0] for r in rows], pa.int32()),
                         pa.array([table.column("shard")[0].as_py()] * len(rows), pa.int32()),
                         *(pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2))],
                        ["bucket", "shard", "keys", "again"])

    def repeated(table: pa.Table) -> pa.Table:
        """Answer each shard with those of its anchors that occur twice."""
        keys = [unpack(k, np.uint32) for k in table.column("keys").to_pylist()]
        again = np.concatenate([np.unpackbits(np.frombuffer(a, np.uint8), count=len(k)) for k, a in zip(
            keys, table.column("again").to_pylist())])
        known, place = np.unique(np.concatenate(keys), return_inverse=True)
        active = (np.bincount(place, 1 + again, len(known)) > 1)[place]
        found = [pack(k[a]) for k, a in zip(keys, np.split(active, np.cumsum([len(k) for k in keys])[:-1]))]
        return pa.table([table.column("bucket"), table.column("shard"), pa.array(found, pa.binary())],
                        ["bucket", "shard", "keys"])

    def gathered(table: pa.Table, answer: pa.Table) -> pa.Table:
        """The different strings around a shard's repeated anchors, each with its smallest id."""
        rows = []
        if table.num_rows and answer.num_rows:
            shard = Anchored(table, window)
            wanted = {b: unpack(k, np.uint32) for b, k in zip(answer.column("bucket").to_pylist(),
                                                              answer.column("keys").to_pylist())}
            order = np.argsort(shard.keys, kind="stable")
            for b, part in dealt(shard.keys[order], FINER * buckets):
                some = order[part]
                some = np.sort(some[among(short(shard.keys[some]), wanted[b // FINER])[0]])
                if len(some):
                    strings = shard.strings(some)
                    first = np.unique(digests(strings), return_index=True)[1]
                    rows.append((b, table.column("shard")[0].as_py(), pack(shard.owners(shard.starts[some[first]])),
                                 pa.compress(strings[first].tobytes(), "zstd", asbytes=True)))
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(
            (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["bucket", "shard", "ids", "strings"])

    def compared(table: pa.Table) -> pa.Table:
        """Tell each shard who held its strings first, and which windows others held before."""
        ids = [unpack(i, np.int64) for i in table.column("ids").to_pylist()]
        strings = np.concatenate([np.frombuffer(pa.decompress(s, len(i) * width, "zstd"), np.uint8).reshape(-1, width)
                                  for s, i in zip(table.column("strings").to_pylist(), ids)])
        every = np.concatenate(ids)
        owner, held = np.empty(len(every), np.int64), np.empty(len(every), np.uint64)
        names = anchors(strings)
        order = np.argsort(names, kind="stable")
        at = 0
        while at < len(order):  # whole groups of one anchor, some at a time, bound the memory of the sort
            to = int(np.searchsorted(names, names[order[min(at + PART, len(order)) - 1]], side="right", sorter=order))
            some = order[at:to]
            owner[some], held[some] = first_owners(strings[some], every[some], window)
            at = to
        cuts = np.cumsum([len(i) for i in ids])[:-1]
        rows = []
        for s, o, h in zip(np.split(digests(strings), cuts), np.split(owner, cuts), np.split(held, cuts)):
            rows.append([pack(x) for x in (s, o, h)])
        return pa.table([table.column("shard"), *(pa.array([r[i] for r in rows], pa.binary()) for i in range(3))],
                        ["shard", "strings", "owners", "held"])

    def cut(table: pa.Table, answer: pa.Table) -> pa.Table:
        shard = Anchored(table, window)
        change = np.zeros(len(shard.text) + 1, np.int32)
        if answer.num_rows:
            told, owner, held = (np.concatenate([unpack(x, t) for x in answer.column(c).to_pylist()]) for c, t in (
                ("strings", np.uint64), ("owners", np.int64), ("held", np.uint64)))
            order = np.argsort(told)
            told, owner, held = told[order], owner[order], held[order]
            for at in range(0, len(shard.keys), PART):
                some = np.arange(at, min(at + PART, len(shard.keys)))
                names = digests(shard.strings(some))
                place = np.minimum(np.searchsorted(told, names), len(told) - 1)
                some, place = some[told[place] == names], place[told[place] == names]
                later = shard.owners(shard.starts[some]) > owner[place]
                for i in range(window - PIECE + 1):
                    gone = (i < shard.counts[some]) & (later | (held[place] >> np.uint64(i) & np.uint64(1) > 0))
                    starts = shard.starts[some[gone]] + i
                    change[starts] += 1  # a window has one anchor, so no place comes twice
                    change[starts + window] -= 1
        removed = np.cumsum(change[:-1]) > 0
        out = []
        for doc, end, size in zip(shard.docs, shard.ends.tolist(), shard.sizes.tolist()):
            edges = np.flatnonzero(np.diff(np.r_[False, removed[end - size:end], False]))
            starts, ends = edges[::2].tolist(), edges[1::2].tolist()
            out.append((size, sum(ends) - sum(starts), starts, ends,
                        b"".join(doc[s:e] for s, e in zip([0, *ends], [*starts, size]))))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary())
        return pa.table([table.column("id").take(pa.array(shard.order)),
                         *(pa.array([r[i] for r in out], k) for i, k in enumerate(kinds))],
                        ["doc_id", "n_bytes", "n_removed", "starts", "ends", "kept"])

    found = texts.groupBy("shard").applyInArrow(probes, "bucket int, shard int, keys binary, again binary")
    twice = found.groupBy("bucket").applyInArrow(repeated, "bucket int, shard int, keys binary")
    around = texts.groupBy("shard").cogroup(twice.groupBy("shard")).applyInArrow(
        gathered, "bucket int, shard int, ids binary, strings binary")
    told = around.groupBy("bucket").applyInArrow(compared, "shard int, strings binary, owners binary, held binary")
    return texts.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, starts array<int>, ends array<int>, kept binary")
