"""Byte-level BPE with array-based pre-tokenisation: texts to token ids with offsets, and back.

Texts become arrays of code points, and a table gives each code point its class.
A small automaton cuts them into pre-tokens; its transition functions are
composed pairwise, level by level, so that a whole array is scanned with a
few array operations and no regular expression.  The slices between the cuts
are merged once each by the vocabulary's ranks and kept.  Every token keeps
the byte offset at which it ends, so that any stretch of ids can be laid back
into its place in the text.

The vocabulary is a file of ranks (one ``base64-token rank`` a line).  It is read
on the driver and broadcast: its size is fixed, about a MB.

Defined results for odd input: a NULL text counts as empty and has no tokens;
repeated rows and NULL ids are returned as they came; extra columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Letters and digits of Unicode 16, which older tables of Python lack.
NEW_LETTERS = """1c89-1c8a a7cb-a7cd a7da-a7dc 105c0-105f3 10d4a-10d65 10d6f-10d85 10ec2-10ec4 11380-11389 1138b 1138e
    11390-113b5 113b7 113d1 113d3 11bc0-11be0 13460-143fa 16100-1611d 16d40-16d6c 18cff 1e5d0-1e5ed 1e5f0"""
NEW_DIGITS = "10d40-10d49 116d0-116e3 11bf0-11bf9 16130-16139 16d70-16d79 1ccf0-1ccf9 1e5f1-1e5fa"

# Classes of code points, and of what follows them where that decides a cut.
OTHER, LETTER, DIGIT, SPACE, BLANK = range(5)  # BLANK: white space other than U+0020
SHORT, LONG, LAST_SPACE, LAST_BLANK, END = range(5, 10)  # 's and 're; white space before a visible character; end of text
CLASSES = 10

# Where the automaton can be after a character: no token is open, or one that may go on in the way named.
CLOSED, IN_LETTERS, IN_DIGITS, IN_OTHERS, AFTER_SPACE, IN_BLANKS, ONE_MORE, TWO_MORE = range(8)
STATES = 8

STEP = 1 << 20  # code points scanned at a time
KEPT_PIECES = 400_000


def _move(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of a class, and whether the character starts a pre-token."""
    if state in (ONE_MORE, TWO_MORE):
        return (CLOSED if state == ONE_MORE else ONE_MORE), False
    if kind in (LETTER, DIGIT):
        inside = IN_LETTERS if kind == LETTER else IN_DIGITS
        return inside, state not in (inside, AFTER_SPACE)
    if kind in (OTHER, SHORT, LONG):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return {OTHER: IN_OTHERS, SHORT: ONE_MORE, LONG: TWO_MORE}[kind], True
    if kind in (SPACE, BLANK):
        return IN_BLANKS, state != IN_BLANKS
    return (AFTER_SPACE if kind == LAST_SPACE else CLOSED), True


def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All transition functions that strings of classes can have, as numbers.

    The first CLASSES numbers are the classes themselves.  Returns the table of
    compositions (first, second), the state after (state, function), and
    whether a character of (state, class) starts a pre-token.
    """
    classes = [tuple(_move(s, c)[0] for s in range(STATES)) for c in range(CLASSES)]
    found, number = list(classes), {f: i for i, f in reversed(list(enumerate(classes)))}
    for f in found:  # grows until no further character gives a new function
        for g in classes:
            both = tuple(g[s] for s in f)
            if both not in number:
                number[both] = len(found)
                found.append(both)
    compose = np.array([[number[tuple(g[s] for s in f)] for g in found] for f in found], np.uint16)
    after = np.array([[f[s] for f in found] for s in range(STATES)], np.uint8)
    starts = np.array([[_move(s, c)[1] for c in range(CLASSES)] for s in range(STATES)])
    return compose, after, starts


COMPOSE, AFTER, STARTS = _functions()


def _states(functions: np.ndarray, first: int) -> np.ndarray:
    """The state before each function of a sequence, and after the last one, if the first finds state ``first``."""
    n = len(functions)
    out = np.empty(n + 1, np.uint8)
    if n == 0:
        out[0] = first
        return out
    pairs = functions[:n // 2 * 2].reshape(-1, 2)
    out[0::2] = _states(COMPOSE[pairs[:, 0], pairs[:, 1]], first)
    out[1::2] = AFTER[out[0:n:2], functions[0::2]]
    return out


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for c in range(0x110000):
        group = unicodedata.category(chr(c))[0]
        if group == "L":
            kinds[c] = LETTER
        elif group == "N":
            kinds[c] = DIGIT
        elif chr(c).isspace() and not 0x1C <= c <= 0x1F:  # Python alone takes these separators for white space
            kinds[c] = BLANK
    for text, kind in ((NEW_LETTERS, LETTER), (NEW_DIGITS, DIGIT)):
        for part in text.split():
            low, _, high = part.partition("-")
            kinds[int(low, 16):int(high or low, 16) + 1] = kind
    kinds[0x20] = SPACE
    return kinds


def _classes(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Classes of code points, with regard to the two that follow; ``ends`` are the places between texts."""
    kinds = code_point_classes()[points]
    kinds[ends] = END
    blank = (kinds == SPACE) | (kinds == BLANK)
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & (kinds[1:] != END))
    quotes = np.flatnonzero(points[:-1] == ord("'"))
    kinds[last] += LAST_SPACE - SPACE
    one, two = points[quotes + 1], points[np.minimum(quotes + 2, len(points) - 1)]
    kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    kinds[quotes[(np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))) | ((one == ord("l")) & (two == one))]] = LONG
    return kinds


def cut(texts: list[str]) -> tuple[str, np.ndarray]:
    """The texts joined by line ends, and the places in that string where pre-tokens or such line ends start."""
    joined = "\n".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1
    places, state = [], CLOSED
    for at in range(0, len(points), STEP):
        part = slice(at, min(at + STEP + 2, len(points)))
        own = min(STEP, len(points) - at)
        here = ends[np.searchsorted(ends, part.start):np.searchsorted(ends, part.stop)] - at
        kinds = _classes(points[part], here)[:own]
        before = _states(kinds, state)
        places.append(np.flatnonzero(STARTS[before[:-1], kinds]) + at)
        state = int(before[-1])
    return joined, np.concatenate(places) if places else np.empty(0, np.int64)


class Ranks:
    """A vocabulary of byte strings; a pair of tokens merges into the token they spell, lowest rank first."""

    def __init__(self, file: bytes):
        lines = [line.split() for line in file.splitlines() if line]
        self.rank = {base64.b64decode(token): int(rank) for token, rank in lines}
        size = max(self.rank.values(), default=-1) + 1
        tokens = [b""] * size
        for token, i in self.rank.items():
            tokens[i] = token
        self.width = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.width) - self.width
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.pieces: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token: of all adjacent pairs, the leftmost of lowest rank merges first."""
        rank = self.rank
        if piece in rank:
            return [rank[piece]]
        n = len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank.get(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            if after[i] is None or after[i] >= n or after[after[i]] != end:
                continue  # one of the two has merged with another neighbour since
            gone = after[i]
            after[i], after[gone] = end, None
            if end < n:
                before[end] = i
                if (r := rank.get(piece[i:after[end]])) is not None:
                    heappush(heap, (r, i, after[end]))
            if (left := before[i]) >= 0 and (r := rank.get(piece[left:end])) is not None:
                heappush(heap, (r, left, end))
        out, i = [], 0
        while i < n:
            out.append(rank[piece[i:after[i]]])
            i = after[i]
        return out

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        joined, places = cut(texts)
        stops = places.tolist()
        found = [joined[a:b] for a, b in zip(stops, [*stops[1:], len(joined)])]
        if len(self.pieces) > KEPT_PIECES:  # bounds the memory of a long task
            self.pieces = {}
        known = self.pieces
        for piece in {*found} - known.keys():
            known[piece] = np.array(self.merge(piece.encode()), "<u4").tobytes()
        ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1
        first = 0
        for last in np.searchsorted(places, ends).tolist():
            yield b"".join(map(known.__getitem__, found[first:last]))
            first = last + 1  # the line end between two texts is no token

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """The byte offset at which each token ends."""
        return np.cumsum(self.width[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of consecutive tokens, each laid where its offset says."""
        if not len(ids):
            return b""
        width = self.width[ids]
        first = ends[0] - width[0]
        shift = np.repeat(self.start[ids] - (ends - width - first), width)
        return self.letters[shift + np.arange(ends[-1] - first)].tobytes()


@lru_cache(maxsize=2)
def load(file: bytes) -> Ranks:
    return Ranks(file)


def _vocabulary(rows: DataFrame, path: str | None):
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return rows.sparkSession.sparkContext.broadcast(file.read())


def _some(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in groups of about a million characters; a longer one stands alone."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > STEP:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids, ends) of each text: token ids, and the byte offset in the text at which each token ends."""
    file, kind = _vocabulary(docs, vocabulary), docs.schema["doc_id"].dataType.simpleString()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = load(file.value)
        for batch in found:
            at = 0
            for texts in _some(batch.column(1).to_pylist()):
                ids = [np.frombuffer(x, "<u4").astype(np.int32) for x in ranks.encode(texts)]
                sizes = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                ends = [ranks.ends(x) for x in ids]
                yield pa.record_batch([
                    batch.column(0).slice(at, len(texts)),
                    pa.ListArray.from_arrays(sizes, pa.array(np.concatenate(ids))),
                    pa.ListArray.from_arrays(sizes, pa.array(np.concatenate(ends)))], ["doc_id", "ids", "ends"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, ids array<int>, ends array<long>")


def decode(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, bytes) of rows made by :func:`encode`, or of any stretch of their tokens; NULL ids give no bytes."""
    file, kind = _vocabulary(tokens, vocabulary), tokens.schema["doc_id"].dataType.simpleString()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = load(file.value)
        for batch in found:
            out = [ranks.decode(np.array(ids or [], np.int64), np.array(ends or [], np.int64))
                   for ids, ends in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.record_batch([batch.column(0), pa.array(out, pa.binary())], ["doc_id", "bytes"])

    return tokens.select("doc_id", "ids", "ends").mapInArrow(batches, f"doc_id {kind}, bytes binary")


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode each text and return digests of both: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers.
    """
    file, kind = _vocabulary(docs, vocabulary), docs.schema["doc_id"].dataType.simpleString()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = load(file.value)
        for batch in found:
            sizes, of_ids, of_texts = [], [], []
            for texts in _some(batch.column(1).to_pylist()):
                for packed in ranks.encode(texts):
                    ids = np.frombuffer(packed, "<u4")
                    sizes.append(len(ids))
                    of_ids.append(hashlib.sha256(packed).hexdigest())
                    of_texts.append(hashlib.sha256(ranks.decode(ids, ranks.ends(ids))).hexdigest())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()),
                                   pa.array(of_texts, pa.string())],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
