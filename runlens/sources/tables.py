"""Sinks: published views and tables, and append-only log stores.

Tables are written to a fresh version folder and then swapped in by
pointing the catalog entry at it (``ALTER TABLE ... SET LOCATION``), a single
metadata change.  Readers see either the old or the new version, never a
half-written one, and the previous version's files are left untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.schemas import LANDING
from runlens.session import path_exists

# Columns of a log store's own folders; every one ends with the label of the run that wrote the row.
PART_KEY = T.StructType().add("batch_id", "long").add("label", "string")
LANDED = T.StructType([*LANDING.fields]).add("ingested_at", "timestamp").add("label", "string")
DECISIONS = (T.StructType().add("batch_id", "long").add("target_log", "string").add("appended", "boolean")
             .add("arrivals", "long").add("label", "string"))


# Write options for tables whose neighbouring rows hold nearly the same long array: compression finds
# the copies if the values stand as they are, many rows to a page.
LONG_ARRAYS = {"compression": "zstd", "parquet.enable.dictionary": "false", "parquet.page.size": str(8 * 1024 * 1024)}


def _quote(name: str) -> str:
    """A table name, with or without its database, for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result that is recomputed every time it is read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def new_version_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"


def publish_table(df: DataFrame, root: str, name: str, comment: str | None = None,
                  column_comments: dict[str, str] | None = None, version_path: str | None = None,
                  bucket_by: tuple[int, str] | None = None, files: dict[str, str] | None = None) -> str:
    """Replace a catalog table in full with ``df`` and store its descriptions.

    ``name`` may carry its database.  The data goes to a new version folder below ``root`` (or to an already
    written ``version_path``); then the catalog entry is moved to it, or made
    anew where columns or buckets changed.  ``bucket_by=(n, column)`` writes the version hash-bucketed on that
    column, so that later joins, windows and groupings on it read the table
    without a shuffle.  ``files`` are write options.  Returns the version folder.
    """
    spark = df.sparkSession
    path = version_path or new_version_path(root, name)
    staging = f"{name}__v_{uuid.uuid4().hex[:12]}"
    if bucket_by is not None:
        n, column = bucket_by
        (df.write.mode("errorifexists").format("parquet").options(**(files or {})).bucketBy(int(n), column)
         .option("path", path).saveAsTable(staging))
    else:
        if version_path is None:
            df.write.mode("errorifexists").options(**(files or {})).parquet(path)
        spark.sql(f"CREATE TABLE {_quote(staging)} USING parquet LOCATION {_text(path)}")
    swap_in(spark, staging, name, path)
    describe(spark, name, comment, column_comments)
    return path


def swap_in(spark: SparkSession, staging: str, name: str, path: str) -> None:
    """Let ``name`` show what the catalog entry ``staging`` shows, and drop that entry.

    With equal columns and buckets this is one change, and readers always find
    the table.  Otherwise it is missing for a moment between two changes.
    Both entries only point at files, so dropping one keeps the data.
    """
    ident = _quote(name)
    if spark.catalog.tableExists(name) and _layout(spark, name) == _layout(spark, staging):
        spark.sql(f"ALTER TABLE {ident} SET LOCATION {_text(path)}")
        spark.sql(f"DROP TABLE {_quote(staging)}")
        spark.sql(f"REFRESH TABLE {ident}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {ident}")
        spark.sql(f"ALTER TABLE {_quote(staging)} RENAME TO {ident}")


def _layout(spark: SparkSession, name: str) -> tuple:
    """Columns and buckets of a table: what its catalog entry says about the files."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    buckets = [r["data_type"] for r in rows if r["col_name"] in ("Num Buckets", "Bucket Columns")]
    return [(f.name, f.dataType) for f in spark.table(name).schema.fields], buckets


def describe(spark: SparkSession, name: str, comment: str | None, column_comments: dict[str, str] | None = None) -> None:
    """Store the descriptions of a table and of its columns."""
    ident = _quote(name)
    if comment:
        spark.sql(f"COMMENT ON TABLE {ident} IS {_text(comment)}")
    for column, text in (column_comments or {}).items():
        spark.sql(f"ALTER TABLE {ident} ALTER COLUMN {_quote(column)} COMMENT {_text(text)}")


def table_location(spark: SparkSession, name: str) -> str | None:
    """Current data folder of a published table, or None when it is not published."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def ensure_log_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty log with the declared schema unless one exists; True when created.

    An existing log and its rows are never touched, so running it twice is
    the same as running it once.
    """
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True


class LogStore:
    """A log that landing batches are appended to: an optional read-only base table plus appended parts.

    Each run writes folders named after it, with overwrite semantics, so
    repeating a run, or replaying a streaming micro-batch, rewrites its own
    parts instead of appending twice:

    * ``_landing``: the landing records as they came;
    * ``_batches``: what the run decided on each landing batch it touched;
    * one folder per log: the rows of the accepted batches.

    A landing batch may reach the store over several runs.  Each of them
    decides it anew over all its records so far, and only the rows of the
    decision that saw most records count.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType],
                 base: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.base = base or {}

    def _write(self, rows: DataFrame, folder: str, label: str) -> None:
        rows.withColumn("label", F.lit(label)).write.mode("overwrite").parquet(f"{self.root}/{folder}/part-{label}")

    def _read(self, folder: str, schema: T.StructType) -> DataFrame:
        path = f"{self.root}/{folder}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def read(self, log: str) -> DataFrame:
        """All rows of a log: the base table and the appended rows that no later decision replaced."""
        schema = self.schemas[log]
        parts = self._read(log, T.StructType([*schema.fields, *PART_KEY.fields]))
        current = parts.join(self._replaced(), PART_KEY.fieldNames(), "left_anti").select(*schema.fieldNames())
        if log not in self.base:
            return current
        return self.spark.read.schema(schema).parquet(self.base[log]).unionByName(current)

    def append(self, rows: DataFrame, log: str, label: str) -> None:
        """Write ``rows``, which carry their ``batch_id``, as the part of run ``label``."""
        self._write(rows.select("batch_id", *self.schemas[log].fieldNames()), log, label)

    def keep_landing(self, records: DataFrame, label: str) -> None:
        """Store the landing records of run ``label``; ``ingested_at`` tells when they came."""
        self._write(records.select(*LANDED.fieldNames()[:-1]), "_landing", label)

    def landing(self) -> DataFrame:
        """All landing records so far, with their ``ingested_at`` and ``label``."""
        return self._read("_landing", LANDED)

    def record_batches(self, batches: DataFrame, label: str) -> None:
        """Store the decisions of run ``label``: (batch_id, target_log, appended, arrivals)."""
        self._write(batches.select(*DECISIONS.fieldNames()[:-1]), "_batches", label)

    def _decisions(self) -> DataFrame:
        """Per landing batch its valid decision and the labels of all runs that decided it."""
        row = F.struct("target_log", "appended", "label")
        return self._read("_batches", DECISIONS).groupBy("batch_id").agg(
            F.max_by(row, F.struct("arrivals", "label")).alias("valid"), F.collect_set("label").alias("labels"))

    def _replaced(self) -> DataFrame:
        return self._decisions().select("batch_id", F.explode(
            F.array_remove("labels", F.col("valid.label"))).alias("label"))

    def ledger(self) -> DataFrame:
        """Landing batches whose rows are in a log: (batch_id, target_log, label)."""
        return self._decisions().where("valid.appended").select("batch_id", "valid.target_log", "valid.label")


def validate_log_rows(rows: DataFrame, required: list[str], max_lengths: dict[str, int] | None = None) -> DataFrame:
    """Rows that break the log's declared constraints, with the first broken one as ``violation``.

    ``required`` are paths below ``StructField`` that must not be NULL;
    ``max_lengths`` maps text paths to their longest allowed length.
    """
    checks = [(f"not_null:{p}", F.col(f"StructField.{p}").isNull()) for p in required]
    checks += [(f"max_length:{p}", F.length(F.col(f"StructField.{p}")) > n) for p, n in (max_lengths or {}).items()]
    violation = None
    for name, bad in reversed(checks):
        violation = F.when(F.coalesce(bad, F.lit(False)), F.lit(name)).otherwise(
            violation if violation is not None else F.lit(None).cast("string"))
    return rows.withColumn("violation", violation).where(F.col("violation").isNotNull())


def append_log(rows: DataFrame, path: str, schema: T.StructType, required: list[str],
               max_lengths: dict[str, int] | None = None, as_of=None) -> int:
    """Append typed report rows to a log, all or nothing.

    Every row is checked against the declared constraints first; if any row
    breaks one, nothing is written and ``ValueError`` names the first
    violation.  Accepted rows get the storage time ``as_of`` (or the session
    clock).  Returns the number of rows appended.
    """
    bad = validate_log_rows(rows, required, max_lengths).select("violation").limit(1).collect()
    if bad:
        raise ValueError(f"batch rejected: {bad[0]['violation']}")
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    out = rows.select(F.col("StructField").cast(schema["StructField"].dataType), stamp.alias("timestamp"))
    out.cache()
    try:
        appended = out.count()
        out.write.mode("append").parquet(path)
    finally:
        out.unpersist()
    return appended
