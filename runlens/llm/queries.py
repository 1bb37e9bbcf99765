"""Ready-made runs of the corpus operators over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import bpe, mixing, neighbours, pages, quality, scanned_bpe, simhash, substrings, suffixes, urls

# Target shares of all tokens.  About 3 % of the documents without a sign of it are labelled toxic, so a smaller share
# could only be reached by leaving out most of the good ones.
DOMAIN_SHARES = {"good": 0.92, "poor": 0.04, "toxic": 0.04}

# (verdict, host and path) of the sites to leave out, and of the parts of them to keep.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, domain) from the table of labels: toxic, else good or poor by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return _table(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))


def domain_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that the domains reach their target shares."""
    docs, labels = _table(spark, data_dir, "documents"), labelled_domains(spark, data_dir)
    return mixing.mix(docs, labels, DOMAIN_SHARES)[0]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many words stood in an earlier passage, and a digest of the others."""
    cut = substrings.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.round_trip(_table(spark, data_dir, "documents"))


def scanned_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same digests from the tokenizer that cuts texts by array scans and merges by a file of ranks."""
    return scanned_bpe.round_trip(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 1024 tokens."""
    return bpe.count_tokens(_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return quality.judge(_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many bytes a document of smaller id holds too, and a digest of the others."""
    cut = suffixes.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("starts").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return pages.extract(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    return urls.judge(_table(spark, data_dir, "pages"), URL_RULES)
