"""Quality rules: statistics of each text, and lines that a host repeats over many documents.

Everything here is built from Spark's own column functions.  A word is a run
of characters other than ASCII white space.

Defined results for odd input: a NULL text counts as empty; a NULL ``source``
is a host of its own; repeated rows are judged alike and returned as often as
they came; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.rows import pack, unpack

SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))


def _line_key(host: Column, line: Column) -> Column:
    """64-bit key of a line within its host: case and blanks don't matter."""
    return F.xxhash64(host, F.replace(F.lower(line), F.lit(" ")))


def _content() -> Column:
    """Tells documents apart that share an id or have none."""
    return F.xxhash64("source", "text")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per document the counts that the base rules use.

    ``n_repeat_words`` counts the words covered by three-word windows that
    occur at least twice in the text.  Each window becomes one integer: the
    high bits hold its hash, the low bits its position, so that sorting the
    integers brings equal windows together without leaving the row.
    """
    return _statistics(docs).drop("content")


def _statistics(docs: DataFrame) -> DataFrame:
    base = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _content().alias("content"))
    words = F.filter(F.split("text", SPACES), lambda w: w != "")
    split = base.select("doc_id", "content", "text", words.alias("w"), _lines(F.col("text")).alias("lines"))
    windows = """if(size(w) < 3, array(),
        transform(sequence(0, size(w) - 3), i -> (xxhash64(w[i], w[i + 1], w[i + 2]) & ~mask) | i))"""
    sorted_windows = (
        split.withColumn("mask", F.expr("shiftleft(1L, length(bin(size(w)))) - 1"))
        .select("doc_id", "content",
                F.length("text").alias("n_chars"),
                F.size("w").cast("long").alias("n_words"),
                F.aggregate("w", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
                F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                "mask", F.sort_array(F.expr(windows)).alias("h")))
    # Neighbours that differ in the position bits only are the same window.
    twins = F.expr("""flatten(filter(zip_with(h, slice(h, 2, greatest(size(h), 1)),
        (a, b) -> if((a ^ b) between 0 and mask, array(a & mask, b & mask), null)), pair -> pair is not null))""")
    starts = sorted_windows.withColumn("h", F.sort_array(F.array_distinct(twins)))
    covered = F.expr("""aggregate(zip_with(h, slice(h, 2, greatest(size(h), 1)),
        (a, b) -> least(3L, coalesce(b - a, 3L))), 0L, (total, step) -> total + step)""")
    return starts.withColumn("n_repeat_words", covered).drop("h", "mask")


def frequent_lines(docs: DataFrame, max_docs: int = 4, max_pct: int = 5) -> DataFrame:
    """Lines that stand in a large share of one host's documents: (line, first_doc).

    A line is frequent when more than ``max_docs`` documents and more than
    ``max_pct`` percent of all documents of its host hold it, so the verdict
    doesn't depend on how many documents a host has.  Every row counts, exact
    copies too: a page that fills such a share of its host is boilerplate
    itself.  The counts combine before the shuffle, so a line held by a third
    of all documents costs a few rows per task.
    """
    host = F.xxhash64("source")
    # Case and blanks go from the whole text at once, so that each document counts once for a line.
    lines = F.array_distinct(_lines(F.replace(F.lower("text"), F.lit(" "))))
    counted = (docs.select("doc_id", "source", F.explode(lines).alias("text"))
               .select("doc_id", host.alias("host"), _line_key(F.col("source"), F.col("text")).alias("line"))
               .groupBy("host", "line")
               .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc")).where(F.col("n_docs") > max_docs))
    hosts = docs.groupBy(host.alias("host")).agg(F.count("*").alias("n_host"))
    return (counted.join(hosts, "host").where(100 * F.col("n_docs") > max_pct * F.col("n_host"))
            .select("line", "first_doc"))


def repeated_lines(docs: DataFrame, max_docs: int = 4, max_pct: int = 5) -> DataFrame:
    """Per document the frequent lines to remove: (doc_id, content, n_removed_chars, removed).

    The first document that holds a frequent line keeps it, so that a group
    of copies or near copies leaves one whole text behind.  Documents without
    an id never count as the first, and ``content`` tells them apart.
    """
    lines = docs.select("doc_id", "source", _content().alias("content"), F.posexplode(_lines(F.col("text"))).alias("at", "text"))
    held = lines.select("doc_id", "content", "at", _line_key(F.col("source"), F.col("text")).alias("line"),
                        F.length("text").alias("n_chars"))
    # Repeated rows hold the same lines at the same places, which count once.
    found = (held.join(frequent_lines(docs, max_docs, max_pct), "line").where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
             .select("doc_id", "content", "at", "line", "n_chars").distinct())
    return found.groupBy("doc_id", "content").agg(F.sum("n_chars").alias("n_removed_chars"), F.collect_set("line").alias("removed"))


def judge(docs: DataFrame, max_docs: int = 4, min_words: int = 50, max_repeat_pct: int = 50,
          max_lost_pct: int = 80, max_pct: int = 5) -> DataFrame:
    """Statistics and verdict of each document.

    ``base_failed``: too few words, or too many of them in repeated windows.
    A document is depleted when its host's frequent lines hold more than
    ``max_lost_pct`` percent of its characters; ``kept`` is true for documents
    that pass the base rules and are not depleted.
    """
    return _verdicts(docs, repeated_lines(docs, max_docs, max_pct), min_words, max_repeat_pct, max_lost_pct).drop("content", "removed")


def _same() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("content_of_lines"))


def _verdicts(docs: DataFrame, lines: DataFrame, min_words: int, max_repeat_pct: int, max_lost_pct: int) -> DataFrame:
    lost = lines.select(F.col("doc_id").alias("id"), F.col("content").alias("content_of_lines"), "n_removed_chars", "removed")
    joined = _statistics(docs).join(lost, _same(), "left")
    removed = F.coalesce("n_removed_chars", F.lit(0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    # One expression over both sides of the join: a filter on it can't repeat the text functions below the join.
    kept = F.when(failed, False).otherwise(100 * removed <= max_lost_pct * F.col("n_chars"))
    return joined.select("doc_id", "content", "removed", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), kept.alias("kept"), removed.alias("n_removed_chars"))


def clean(docs: DataFrame, max_docs: int = 4, min_words: int = 50, max_repeat_pct: int = 50,
          max_lost_pct: int = 80, max_pct: int = 5) -> DataFrame:
    """The kept documents, without their host's frequent lines; columns as in ``docs``."""
    lines = repeated_lines(docs, max_docs, max_pct)
    kept = (_verdicts(docs, lines, min_words, max_repeat_pct, max_lost_pct).where("kept")
            .select(F.col("doc_id").alias("id"), F.col("content").alias("content_of_lines"), "removed")
            .dropDuplicates(["id", "content_of_lines"]))
    rows = docs.select("doc_id", "source", "text", _content().alias("content"), pack(docs).alias("row"))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~(
        line.rlike("[^\\x20\\x09-\\x0D]") & F.array_contains("removed", _line_key(F.col("source"), line)))), "\n")
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(rest)
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return unpack(rows.join(kept, _same()), docs, **changed)
