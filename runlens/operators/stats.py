"""Statistics operators: exact rank quantiles, sketches and heavy hitters.

Exact quantiles rank the values of a group across range partitions (a hot
group is cut into consecutive chunks), never by collecting a group's values
into one array or sorting a whole group in one task.
Approximate ones use mergeable sketches that aggregate partially on the map
side, so their memory per group is bounded whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.session import shared_dir


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def rank_at(q, n: Column) -> Column:
    """``ceil(q * n)`` computed in exact integer arithmetic (no float rounding)."""
    frac = Fraction(str(q))
    num, den = frac.numerator, frac.denominator
    return F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long")


def _ranged(df: DataFrame, keys: Sequence[str], order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Rows range-partitioned on (keys, order), sorted, with partition number and position.

    The result is checkpointed: range bounds come from a sample, and pinning
    one partitioning lets several branches agree on partition numbers (and
    cuts the lineage for recovery).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    sort_cols = [F.col(c).asc_nulls_first() for c in keys] + list(order)
    bits = 33
    return (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
            .withColumn("__mid", F.monotonically_increasing_id())
            .withColumn("__pid", F.shiftright(F.col("__mid"), bits))
            .withColumn("__pos", F.col("__mid").bitwiseAND(F.lit((1 << bits) - 1)))
            .drop("__mid")
            .checkpoint(eager=True))


def _chunk_offsets(chunks: DataFrame, keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """Per (partition, key) chunk: the sums of ``measures`` over the key's earlier chunks and in total."""
    key_cols = [F.col(c) for c in keys]
    earlier = Window.partitionBy(*key_cols).orderBy("__pid")
    out = chunks
    for name, col in measures.items():
        out = (out.withColumn(f"__before_{name}", F.coalesce(F.sum(col).over(
            earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn(f"__total_{name}", F.sum(col).over(
                earlier.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    return out.select(F.col("__pid").alias("__cpid"), *[F.col(c).alias(f"__c_{c}") for c in keys],
                      *[c for c in out.columns if c.startswith("__before_") or c.startswith("__total_")
                        or c == "__first"])


def _join_chunks(ranged: DataFrame, offsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = [F.col("__pid") == F.col("__cpid")] + [F.col(c).eqNullSafe(F.col(f"__c_{c}")) for c in keys]
    return ranged.join(offsets, cond, "inner").drop("__cpid", *[f"__c_{c}" for c in keys])


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                partitions: int | None = None) -> DataFrame:
    """Add ``__rank`` (1-based position in ``order`` within the key) and ``__n`` (rows of the key).

    No key is sorted in a single task: rows are range-partitioned on (keys, order), so a hot key is
    cut into consecutive chunks; each chunk's size is counted (a small table
    of one row per partition and key), the sizes are turned into offsets, and
    a row's rank is its chunk offset plus its position in the chunk.
    """
    ranged = _ranged(df, keys, order, partitions)
    chunks = ranged.groupBy("__pid", *keys).agg(F.count(F.lit(1)).alias("__size"),
                                                F.min("__pos").alias("__first"))
    joined = _join_chunks(ranged, _chunk_offsets(chunks, keys, {"size": "__size"}), keys)
    return (joined.withColumn("__rank", F.col("__before_size") + F.col("__pos") - F.col("__first") + 1)
            .withColumn("__n", F.col("__total_size"))
            .drop("__before_size", "__total_size", "__first", "__pid", "__pos"))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, alias: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over the key's rows up to and including this one, in ``order``."""
    return running_totals(df, keys, order, {alias: value}, partitions).drop(f"{alias}_total")


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: dict[str, Column],
                   partitions: int | None = None) -> DataFrame:
    """Per named value its sum over the key's rows up to and including this one, and over all (``<name>_total``).

    A hot key is cut into range partitions: each chunk sums locally (a window
    over one chunk) and adds the totals of the key's earlier chunks.
    ``order`` must be a total order within the key.
    """
    for name, value in values.items():
        df = df.withColumn(f"__v_{name}", value)
    ranged = _ranged(df, keys, order, partitions)
    chunk = Window.partitionBy("__pid", *[F.col(c) for c in keys]).orderBy("__pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(f"__v_{name}").over(chunk).alias(f"__local_{name}") for name in values])
    chunks = ranged.groupBy("__pid", *keys).agg(*[F.sum(f"__v_{name}").alias(f"__chunk_{name}") for name in values])
    joined = _join_chunks(local, _chunk_offsets(chunks, keys, {name: f"__chunk_{name}" for name in values}), keys)
    return joined.select(
        *[c for c in df.columns if not c.startswith("__v_")],
        *[(F.col(f"__before_{name}") + F.col(f"__local_{name}")).alias(name) for name in values],
        *[F.col(f"__total_{name}").alias(f"{name}_total") for name in values])


def _counted(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each different value of a group once, with ``weight`` (its rows), ``upto`` (rows up to it) and ``upto_total``.

    Equal values are counted before they are sorted, so one that a third of
    all rows hold costs a row a task.
    """
    once = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("weight"))
    return running_totals(once, keys, [F.col(value).asc()], {"upto": F.col("weight")})


def _at_rank(value: str, rank: Column) -> Column:
    here = (F.col("upto") >= rank) & (F.col("upto") - F.col("weight") < rank)
    return F.max(F.when(here, F.col(value)))


def exact_quantiles(df: DataFrame, keys: Sequence, value: str, quantiles: dict[str, float],
                    count_alias: str = "n", extras: Sequence[Column] = ()) -> DataFrame:
    """Per group, the value at ascending rank ``ceil(q * n)`` for each named quantile.

    NULL values are ignored.  ``extras`` are more aggregates over the group's
    different values, each with its ``weight`` (for example min, max and a
    weighted mean).
    """
    picks = [_at_rank(value, rank_at(q, F.col("upto_total"))).alias(name) for name, q in quantiles.items()]
    return _counted(df, list(keys), value).groupBy(*keys).agg(F.sum("weight").alias(count_alias), *extras, *picks)


def exact_median(df: DataFrame, keys: Sequence, value: str, alias: str = "median") -> DataFrame:
    """Per group, the median as the mean of the two middle values for even counts."""
    n = F.col("upto_total")
    middle = [_at_rank(value, F.floor((n + k) / 2)) for k in (1, 2)]
    return _counted(df, list(keys), value).groupBy(*keys).agg(
        ((middle[0] + middle[1]) / 2).alias(alias), F.sum("weight").alias(f"{alias}_n"))


def approx_quantiles(value: Column, quantiles: Sequence[float], accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna quantiles with rank error at most ``n / accuracy`` (mergeable)."""
    return F.percentile_approx(value, list(quantiles), accuracy)


def _misra_gries_reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count from all and drop non-positive."""
    counts = counts[counts > 0]
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def heavy_hitters(df: DataFrame, item: str, k: int) -> DataFrame:
    """Misra-Gries summary of ``item`` with at most k counters, merged across partitions.

    Each task streams its Arrow batches through a k-counter summary; the
    summaries (at most k rows per task) are summed per item and reduced to k
    counters again.  Every estimate lies in ``[true - N/(k+1), true]`` for N
    input rows, and the memory per task is O(k + batch size).  The result
    has columns ``item``, ``est`` and ``total`` (N, the same on every row).
    """
    schema = T.StructType([T.StructField(item, T.StringType()), T.StructField("est", T.LongType()),
                           T.StructField("is_total", T.BooleanType())])
    null_key = "\u0000null"

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            counts = pdf[item].fillna(null_key).value_counts()
            summary = _misra_gries_reduce(summary.add(counts, fill_value=0).astype("int64"), k)
        keys = [None if key == null_key else key for key in summary.index]
        out = pd.DataFrame({item: pd.Series(keys, dtype=object),
                            "est": summary.values.astype("int64"), "is_total": False})
        yield pd.concat([out, pd.DataFrame({item: [None], "est": [seen], "is_total": [True]})],
                        ignore_index=True)

    partial = df.select(F.col(item).cast("string").alias(item)).mapInPandas(summarize, schema)
    merged = partial.groupBy(item, "is_total").agg(F.sum("est").alias("est"))
    # The merged table holds at most k rows per task, so one ordered pass over it is cheap.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counters = Window.partitionBy("is_total").orderBy(F.col("est").desc())
    ranked = (merged
              .withColumn("total", F.max(F.when(F.col("is_total"), F.col("est"))).over(everything))
              .withColumn("__pos", F.row_number().over(counters)))
    # A second reduction keeps the merged summary at k counters (mergeable summaries).
    cut = F.coalesce(F.max(F.when(~F.col("is_total") & (F.col("__pos") == k + 1),
                                  F.col("est"))).over(everything), F.lit(0))
    return (ranked.withColumn("est", F.col("est") - cut)
            .where(~F.col("is_total") & (F.col("est") > 0))
            .select(item, "est", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")))
