"""Whole rows as one column, so that no column name of a caller can clash with one that an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns))


def unpack(found: DataFrame, docs: DataFrame, row: str = "row", **changed: Column) -> DataFrame:
    """The columns of ``docs`` from the struct ``row`` of ``found``, some of them replaced."""
    return found.select(*(changed.get(c, F.col(row).getField(c)).alias(c) for c in docs.columns))
