"""Turn raw documents into token ids, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table; all but the last
return the columns of ``documents``.  ``run`` writes every stage to the shared
folder before the next one reads it, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.llm import bpe, mixing, quality, simhash, substrings
from runlens.llm.queries import DOMAIN_SHARES, labelled_domains
from runlens.session import new_work_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop failing documents, and lines that a host repeats over many documents."""
    return quality.clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that stood in an earlier document."""
    return substrings.clean(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the domains have their target shares."""
    return mixing.resample(docs, labelled_domains(spark, data_dir), DOMAIN_SHARES)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("domain mix", mix_domains),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
