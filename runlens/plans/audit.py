"""Compare two versions of a table column by column before one replaces the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOMES = ["equal", "both_null", "became_null", "was_null", "different", "added", "removed"]


def compare_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """How many values of each column stay, change, appear or vanish when ``new`` replaces ``old``.

    Rows are matched by ``key``, which is unique in both versions; a NULL key
    matches a NULL key.  Each side is reduced to the key and one struct, joined
    once, and all columns are counted in the same pass.  Structs and arrays are
    equal if all their parts are.
    """
    columns = [c for c in old.columns if c != key]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(key).alias(f"{name}_key"), F.struct(*columns).alias(name))

    both = side(old, "old").join(side(new, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    counts = []
    for c in columns:
        a, b = F.col(f"old.{c}"), F.col(f"new.{c}")
        outcome = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
                   .when(a.isNull() & b.isNull(), "both_null").when(b.isNull(), "became_null").when(a.isNull(), "was_null")
                   .when(a.eqNullSafe(b), "equal").otherwise("different"))
        counts.append(F.struct(F.lit(c).alias("column_name"), *[F.count_if(outcome == o).alias(o) for o in OUTCOMES]).alias(c))
    return both.agg(*counts).select(F.explode(F.array(*[F.col(f"`{c}`") for c in columns])).alias("c")).select("c.*")
