"""Reusable table operators: top-1 per key, newest-first windows, joins, pivot, union.

Top-1 filters are written as ``row_number() == 1`` (or ``rank() == 1``) over a
window so that Spark plans a partial ``WindowGroupLimit`` before the shuffle:
each map task forwards at most one row per key, which keeps a hot key cheap.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import shared_dir


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def newest_first(start="Event.StartDateTime", end="Event.EndDateTime", tiebreak=()) -> list[Column]:
    """"Newest report" order: start descending, then end descending, NULLs last.

    A finished report beats an open one with the same start.  ``tiebreak``
    columns (descending, NULLs last) make the choice among reports with equal
    times deterministic.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    extra = [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in tiebreak]
    return [s.desc_nulls_last(), e.desc_nulls_last(), *extra]


def _top_per_key(df: DataFrame, keys: Sequence, order: Sequence[Column], fn) -> DataFrame:
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    marker = "__top_rank"
    return df.withColumn(marker, fn().over(w)).where(F.col(marker) == 1).drop(marker)


def earliest_per_key(df: DataFrame, keys: Sequence, order: Sequence) -> DataFrame:
    """Keep the first row per key in ascending ``order`` (ties: any one row)."""
    return _top_per_key(df, keys, [F.col(c).asc() if isinstance(c, str) else c for c in order],
                        F.row_number)


def latest_per_key(df: DataFrame, keys: Sequence, order: Sequence[Column] | None = None) -> DataFrame:
    """Keep the newest row per key (default order: :func:`newest_first`)."""
    return _top_per_key(df, keys, order or newest_first(), F.row_number)


STRETCH_ROWS = 1000  # rows whose arrays of newer rows are cut from one shared array


def collect_newer(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, alias: str,
                  span: Column) -> DataFrame:
    """Array of ``value`` over all rows of a key that come before this one in ``order``.

    With ``order`` newest first this is the history of newer rows, newest
    first, excluding the current row; the first row gets ``[]``.  ``span``
    cuts a key into stretches that ``order`` visits from the greatest to the
    least, NULL last, such as the week of a time.

    The arrays of a busy key grow with the square of its rows, so they are
    made last and never shuffled or sorted: up to ``STRETCH_ROWS`` neighbouring
    rows share one array that reaches to the last of them, and each row takes
    its beginning.  The rows leave in ``order`` within such a stretch, so that
    a columnar file can store each array as a copy of the one before it.
    """
    shared_dir(df.sparkSession)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Structs with NULLs in equal places are equal, so a plain join finds NULL keys too.
    rows = df.withColumn("__key", F.struct(*keys)).withColumn("__span", span).withColumn("__value", value)
    within = Window.partitionBy("__key", "__span").orderBy(*order)
    rows = (rows.withColumn("__pos", F.row_number().over(within))
            .withColumn("__part", F.struct("__key", "__span", F.floor((F.col("__pos") - 1) / STRETCH_ROWS).alias("__piece")))
            .checkpoint())  # read twice below
    whole = (rows.groupBy("__key", "__span")
             .agg(F.sort_array(F.collect_list(F.struct("__pos", "__value")))["__value"].alias("__values")))
    spans = whole.groupBy("__key").agg(F.collect_list(F.struct("__span")).alias("__spans"))
    own = F.col("__span")
    reached = F.filter("__spans", lambda s: s["__span"].isNull() | (s["__span"] <= own))
    shared = (whole.join(spans, "__key").select("__key", F.explode(reached).alias("__to"), "__span", "__values")
              .groupBy("__key", "__to")
              .agg(F.flatten(F.sort_array(F.collect_list(F.struct("__span", "__values")), asc=False)["__values"]).alias("__all"),
                   F.sum(F.when(own.eqNullSafe(F.col("__to.__span")), F.size("__values")).otherwise(0)).alias("__own")))
    pieces = F.sequence(F.lit(0).cast("long"), F.floor((F.col("__own") - 1) / STRETCH_ROWS))
    before = (F.size("__all") - F.col("__own")).cast("int")
    shared = (shared.select("__key", "__to", before.alias("__before"), "__all", F.explode(pieces).alias("__piece"))
              .select(F.struct("__key", F.col("__to.__span").alias("__span"), "__piece").alias("__part"), "__before",
                      F.slice("__all", 1, (F.col("__before") + (F.col("__piece") + 1) * STRETCH_ROWS).cast("int")).alias("__all")))
    return (rows.repartition(tasks, "__part").sortWithinPartitions("__part", "__pos").join(shared, "__part")
            .select(*df.columns, F.slice("__all", 1, F.col("__before") + F.col("__pos") - 1).alias(alias)))


def digest_newer(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, alias: str) -> DataFrame:
    """Length and 128-bit digest of the array that :func:`collect_newer` would give each row.

    Arrays are equal if their digests are (but for a chance of 2**-128), so two
    versions of a history can be compared at a cost in line with the rows.
    Each value is hashed with its place, and a running "xor" joins the hashes.
    """
    within = Window.partitionBy(*keys).orderBy(*order)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = df.withColumn("__pos", F.row_number().over(within)).withColumn("__value", value)
    hashed = (placed.withColumn("__a", F.xxhash64("__pos", "__value"))
              .withColumn("__b", F.xxhash64(F.lit("second"), "__value", "__pos")))
    return hashed.select(*df.columns, F.struct(F.col("__pos").alias("rows"), F.bit_xor("__a").over(before).alias("a"),
                                               F.bit_xor("__b").over(before).alias("b")).alias(alias))


def attach_header(events: DataFrame, headers: DataFrame, key: str = "Id") -> DataFrame:
    """Inner many-to-one equi-join; rows without a header are dropped."""
    return events.join(headers, on=key, how="inner")


def attach_latest(runs: DataFrame, latest: DataFrame, key: str = "Id") -> DataFrame:
    """Left one-to-at-most-one equi-join; runs without a match are kept."""
    return runs.join(latest, on=key, how="left")


def union_logs(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name (duplicates kept)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def pivot_steps(df: DataFrame, keys: Sequence, step: str, value: str,
                steps: Iterable[str]) -> DataFrame:
    """One column per listed step holding that step's value; an absent step gives NULL.

    Groups whose rows carry only unlisted steps are kept, with all step
    columns NULL.  The values are listed, so no discovery scan is needed;
    each cell has at most one row, so ``max`` equals "any value".
    """
    aggs = [F.max(F.when(F.col(step) == F.lit(s), F.col(value))).alias(s) for s in steps]
    return df.groupBy(*_cols(keys)).agg(*aggs)


def project_nested(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Select nested fields by path under new names: ``{"Id": "StructField.Id"}``."""
    return df.select(*[F.col(path).alias(alias) for alias, path in fields.items()])


def collect_next(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, alias: str,
                 k: int, partitions: int | None = None) -> DataFrame:
    """Array of ``value`` over the (at most) k rows that follow each row in ``order`` within its key.

    Nearest first.  Unlike a window partitioned by ``keys``, this never puts
    a whole key into one task: rows are range-partitioned on (keys, order),
    so a hot key is spread over many partitions in order, and each partition
    borrows the first k rows of the partitions after it (a "halo", at most k
    rows per partition) to finish the arrays of its last rows.  The halo is
    found with small tables only (k rows per partition).

    ``order`` must be a total order within a key (add a unique column) and
    is given ascending (use ``asc_nulls_first`` / ``asc_nulls_last``).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    key_cols = [F.col(c) for c in keys]
    sort_cols = [c.asc_nulls_first() for c in key_cols] + list(order)
    pos_bits = 33
    ranged = (df.withColumn("__value", value)
              .repartitionByRange(n, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("__mid", F.monotonically_increasing_id())
              .withColumn("__pid", F.shiftright(F.col("__mid"), pos_bits))
              .withColumn("__pos", F.col("__mid").bitwiseAND(F.lit((1 << pos_bits) - 1))))
    # Range bounds come from a sample; pin one partitioning (and cut the lineage) so that
    # every branch below sees the same partition numbers, also after a lost executor.
    ranged = ranged.checkpoint(eager=True)
    # The first k rows of every partition, numbered in order within each key.
    heads = ranged.where(F.col("__pos") < k).select(*keys, "__pid", "__pos", "__value")
    head_order = Window.partitionBy(*key_cols).orderBy("__pid", "__pos")
    heads = heads.withColumn("__seq", F.row_number().over(head_order))
    # Each partition's last key: only that key can continue into later partitions.
    lasts = (ranged.groupBy("__pid")
             .agg(F.max_by(F.struct(*key_cols), F.col("__pos")).alias("__last"))
             .select("__pid", *[F.col(f"__last.{c}").alias(c) for c in keys]))
    # Number of head rows of the key in partitions up to p, for every partition p.
    upto = heads.groupBy(*keys, "__pid").agg(F.max("__seq").alias("__upto"))
    marks = (lasts.withColumn("__upto", F.lit(None).cast("int")).withColumn("__is_last", F.lit(1))
             .unionByName(upto.withColumn("__is_last", F.lit(0))))
    running = Window.partitionBy(*key_cols).orderBy("__pid", "__is_last").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    starts = (marks.withColumn("__before", F.coalesce(F.max("__upto").over(running), F.lit(0)))
              .where(F.col("__is_last") == 1)
              .select(*keys, F.col("__pid").alias("__target"),
                      F.explode(F.sequence(F.col("__before") + 1, F.col("__before") + k)).alias("__want")))
    halo_src = heads.select(*[F.col(c).alias(f"__h_{c}") for c in keys], "__seq", "__value")
    cond = [F.col(c).eqNullSafe(F.col(f"__h_{c}")) for c in keys] + [F.col("__want") == F.col("__seq")]
    halo = (starts.join(halo_src, cond, "inner")
            .select(*keys, F.col("__target").alias("__pid"),
                    (F.lit(1 << pos_bits) + F.col("__seq")).alias("__pos"), "__value",
                    F.lit(False).alias("__own")))
    own = ranged.withColumn("__own", F.lit(True))
    rows = own.unionByName(halo, allowMissingColumns=True)
    following = (Window.partitionBy("__pid", *key_cols).orderBy("__pos").rowsBetween(1, int(k)))
    return (rows.withColumn(alias, F.collect_list("__value").over(following))
            .where(F.col("__own"))
            .drop("__value", "__mid", "__pid", "__pos", "__own"))
