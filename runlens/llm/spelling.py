"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Letters are dealt into groups, and a word is described by how many letters of
each group it has.  Words stand in a trie of these counts, one group a level.
One edit adds at most one letter to the counts and takes at most one away, so
a search goes down the trie depth first with a budget of one surplus and one
deficit.  Words at the leaves it reaches are compared letter by letter.

The upper levels of the trie spread over the cluster: every word is stored in
the one bucket that its first counts name, and visits the buckets that one edit
could lead to.  Each bucket then builds its own trie and searches it for all
its visitors together.  The number of levels spread out grows with the
logarithm of the vocabulary, which keeps buckets at a bounded size.

Defined results for odd input: NULL texts have no words; repeated rows count
again; other columns are ignored; empty tables give empty results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import shared_dir

GROUPS = 26  # letters whose code points differ by a multiple of this share a group
LEAF = 64  # words that a node of the trie may hold without being split further
WEIGHT = np.random.default_rng(7).integers(1, 2**63, GROUPS + 1, np.uint64)  # for sums that stand for counts
SPREAD = np.uint64(0x9E3779B97F4A7C15)
BUCKET = 20_000  # words stored in a bucket, on average
VISITORS = 1 << 15  # words that search a trie at a time
PAIRS = 1 << 20  # letters compared at a time
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(docs: DataFrame, pattern: str = "[a-zÀ-ÿ]+") -> DataFrame:
    """(doc_id, word) for every match of ``pattern`` in the texts, A-Z lower-cased before."""
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(pattern), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word"))


def vocabulary(found: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): how often each word of ``found`` occurs, without short and rare ones."""
    return (found.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def group_variants(counted: DataFrame, dominance: float = 2.0) -> DataFrame:
    """Per word of ``counted`` (word, n) its likely intended form.

    ``form`` is the most frequent word one edit away (ties: the first in code
    point order), if it occurs at least ``dominance`` times as often; ``root``
    is reached by following forms to the last.  Returns (word, form, root, n,
    n_near, form_n), where ``n_near`` counts the words one edit away.
    """
    shared_dir(counted.sparkSession)
    counted = counted.select("word", "n").checkpoint()
    near = _nearest(counted)
    takes = F.coalesce(F.col("best_n") >= dominance * F.col("n"), F.lit(False))
    linked = (counted.join(near, "word", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                      F.when(takes, F.col("best")).alias("form"), F.when(takes, F.col("best_n")).alias("form_n"))
              .checkpoint())
    roots = _follow(linked.where("form is not null").select("word", F.col("form").alias("root")))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(links: DataFrame) -> DataFrame:
    """(word, root): where each word's links end.  They lead to ever more frequent words, so they never circle.

    Each turn doubles the length of the links, and drops those that have reached their end.
    """
    done, open_links = None, links
    while True:
        onward = open_links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if done is not None:
            onward = onward.unionByName(done.select(F.col("word").alias("root"), F.col("root").alias("next")))
        stepped = open_links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNull().alias("over")).checkpoint()
        ended = stepped.where("over").drop("over")
        done = ended if done is None else done.unionByName(ended)
        open_links = stepped.where("not over").drop("over")
        if open_links.isEmpty():
            return done


def _nearest(counted: DataFrame) -> DataFrame:
    """(word, n_near, best, best_n) for the words that have others one edit away."""
    size = counted.count()
    levels = 3 + max(0, math.ceil(math.log(max(size, 1) / 1e6, 3)))  # a level cuts the largest branch to about a third
    buckets = max(int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET + 1)

    def visits(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            word, place, own = _visits(_counts(*_letters(batch.column(0).to_pylist())), levels, buckets)
            rows = batch.take(pa.array(word))
            yield pa.record_batch([pa.array(place, pa.int32()), pa.array(own), *rows.columns],
                                  ["bucket", "own", "word", "n"])

    def search(table: pa.Table) -> pa.Table:
        names, n, own = table["word"].to_pylist(), table["n"].to_numpy(), np.flatnonzero(table["own"].to_numpy())
        # The most frequent comes first, then the first in code point order.
        preferred = np.array(sorted(own.tolist(), key=lambda i: (-n[i], names[i])), np.int64)
        visitor, stored = near_pairs(names, preferred)
        order = np.lexsort((stored, visitor))
        visitor, stored = visitor[order], preferred[stored[order]]
        first, count = np.unique(visitor, return_index=True, return_counts=True)[1:]
        return pa.table({"word": table["word"].take(pa.array(visitor[first])), "n_near": pa.array(count, pa.int64()),
                         "best": table["word"].take(pa.array(stored[first])),
                         "best_n": table["n"].take(pa.array(stored[first]))})

    found = (counted.mapInArrow(visits, "bucket int, own boolean, word string, n long").groupBy("bucket")
             .applyInArrow(search, "word string, n_near long, best string, best_n long"))
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.col("b.word").alias("best"), (-F.col("b.less")).alias("best_n"))


def _letters(names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and the place at which each word starts (with one more for the end)."""
    points = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32)
    return points, np.cumsum([0, *map(len, names)])


def _counts(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per word the number of its letters in each group."""
    word = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    flat = np.bincount(word * GROUPS + points % GROUPS, minlength=(len(starts) - 1) * GROUPS)
    return flat.reshape(-1, GROUPS).astype(np.uint32)


def _changes(places: int) -> np.ndarray:
    """What one edit can add to a weighted sum of so many counts; nothing comes first."""
    steps = np.concatenate([np.zeros(1, np.uint64), WEIGHT[:places]])
    return np.unique((steps[:, None] - steps[None]).ravel())


def _slot(sums: np.ndarray) -> np.ndarray:
    return (sums * SPREAD) >> np.uint64(64 - 18)


NEAR = np.zeros(1 << 18, bool)  # slots of all differences within the budget; few others share them
NEAR[_slot(_changes(GROUPS))] = True


def _visits(counts: np.ndarray, levels: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, bucket, whether the word is stored there): each bucket once that a word has to search."""
    levels = min(levels, GROUPS - 1)
    # The first counts, and the number of all other letters.  An edit adds one to a place, takes one away, or both.
    branch = np.column_stack([counts[:, :levels], counts[:, levels:].sum(1)]).astype(np.uint64)
    keys = (branch * WEIGHT[:levels + 1]).sum(1, dtype=np.uint64)[:, None] + _changes(levels + 1)
    keys ^= keys >> np.uint64(31)
    keys *= SPREAD
    place = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    home = place[:, :1].copy()
    place.sort(axis=1)
    first = np.ones(place.shape, bool)
    first[:, 1:] = place[:, 1:] != place[:, :-1]
    word, column = np.nonzero(first)
    return word, place[word, column], place[word, column] == home[word, 0]


def near_pairs(names: list[str], stored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) with word ``stored[j]`` one edit from word ``i``, found by a search of the stored words' trie."""
    points, starts = _letters(names)
    tree = _counts(*_letters([names[i] for i in stored]))
    order = np.lexsort(tree.T[::-1])
    tree = tree[order]
    sums = (tree * WEIGHT[:GROUPS]).sum(1, dtype=np.uint64)
    pairs = [np.empty((2, 0), np.int64)]
    for at in range(0, len(names), VISITORS):
        own = starts[at:at + VISITORS + 1]
        visitor, word = _search(tree, sums, _counts(points[own[0]:own[-1]], own - own[0]))
        visitor, word = visitor + at, order[word]
        real = one_edit(points, starts, visitor, stored[word])
        pairs.append(np.stack([visitor[real], word[real]]))
    return tuple(np.concatenate(pairs, axis=1))


def _search(tree: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(visitor, word) for the leaves that visitors with these counts reach, and the words there that may fit."""
    own_sums = (counts * WEIGHT[:GROUPS]).sum(1, dtype=np.uint64)
    visitors, finds = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    # A node: its level, its words in the sorted table, who comes, and how much surplus and deficit they have spent.
    spent = np.zeros(len(counts), np.int8)
    nodes = [(0, 0, len(tree), np.arange(len(counts)), spent, spent)]
    while nodes:
        level, low, high, who, more, less = nodes.pop()
        if high - low <= LEAF or level == GROUPS:
            for word in range(low, high, LEAF):  # more than so many only where their counts are all equal
                visitor, place = np.nonzero(NEAR[_slot(sums[word:min(word + LEAF, high)] - own_sums[who, None])])
                visitors.append(who[visitor])
                finds.append(word + place)
            continue
        column = tree[low:high, level]
        cuts = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), high - low]
        own = counts[who, level]
        for start, end in zip(cuts, cuts[1:]):
            gap = column[start].astype(np.int64) - own.astype(np.int64)
            goes = np.flatnonzero((np.abs(gap) <= 1) & (more + (gap == 1) <= 1) & (less + (gap == -1) <= 1))
            if len(goes):
                nodes.append((level + 1, low + start, low + end, who[goes], more[goes] + (gap[goes] == 1),
                              less[goes] + (gap[goes] == -1)))
    return np.concatenate(visitors), np.concatenate(finds)


def one_edit(points: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b`` differ by exactly one inserted, deleted or replaced letter."""
    size = np.diff(starts)
    longer, shorter = np.where(size[a] >= size[b], a, b), np.where(size[a] >= size[b], b, a)
    gap = size[longer] - size[shorter]
    out = np.zeros(len(a), bool)
    # One edit leaves either the first two letters or the last two as they are, in words of four letters or more.
    def alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (points.take(x, mode="clip") == points.take(y, mode="clip")) & (
            points.take(x + 1, mode="clip") == points.take(y + 1, mode="clip"))

    order = np.flatnonzero((gap <= 1) & ((size[shorter] < 4) | alike(starts[a], starts[b])
                                         | alike(starts[a + 1] - 2, starts[b + 1] - 2)))
    order = order[np.argsort(size[longer[order]], kind="stable")]
    at = 0
    while at < len(order):
        # Pairs of similar length together, so that one long word does not widen all rows.
        width = int(size[longer[order[at]]])
        some = order[at:at + max(1, PAIRS // (width + 8))]
        some = some[:max(1, int(np.searchsorted(size[longer[some]], width + 8)))]
        at += len(some)
        place = np.arange(int(size[longer[some[-1]]]) + 1)
        rows = []
        for word in (longer[some], shorter[some]):
            letters = points[np.minimum(starts[word][:, None] + place, max(len(points) - 1, 0))].astype(np.int64)
            rows.append(np.where(place < size[word][:, None], letters, -1))
        x, y = rows
        differ = x != y
        first = np.where(differ.any(1), differ.argmax(1), -1)
        moved = x[:, 1:] != y[:, :-1]  # the longer word without a letter: all that follows is one place further on
        last = np.where(moved.any(1), moved.shape[1] - 1 - moved[:, ::-1].argmax(1), -1)
        out[some] = np.where(gap[some] == 0, differ.sum(1) == 1, last < first)
    return out
