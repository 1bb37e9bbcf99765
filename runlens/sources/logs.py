"""Scans of the run logs, the landing table and the seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens import schemas
from runlens.sources.store import ReportStore


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a nested log with its declared schema (no inference, no footer merge).

    Declaring the schema keeps nested column pruning and filter pushdown:
    a query that touches ``StructField.Id`` reads only that leaf column.
    """
    return spark.read.schema(schema).parquet(path)


def read_init_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The init log of a data folder or of a lasting log store."""
    if ReportStore.exists(spark, data_dir):
        return ReportStore(spark, data_dir).read("init")
    return read_log(spark, table_path(data_dir, "init_log"), schemas.INIT_LOG)


def read_exec_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exec log of a data folder or of a lasting log store."""
    if ReportStore.exists(spark, data_dir):
        return ReportStore(spark, data_dir).read("exec")
    return read_log(spark, table_path(data_dir, "exec_log"), schemas.EXEC_LOG)


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.LANDING).parquet(table_path(data_dir, "log_landing"))


def read_seed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a seed that is stored as a Parquet table."""
    schema = {"day_intervals": schemas.DAY_INTERVALS, "job_salary": schemas.JOB_SALARY}[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


# CSV as most tools write it: quotes are doubled, and text keeps its line ends and outer blanks.
SEED_FORMAT = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_EMPTY = "\ue000empty\ue000"  # stands for quoted empty text while a seed is read, as the reader takes both kinds for NULL


def write_seed(seed: DataFrame, path: str) -> None:
    """Write a seed as CSV with a header; NULL is an empty field, and empty text a quoted one."""
    seed.write.options(**SEED_FORMAT, emptyValue='""', nullValue="").csv(path)


def load_seed(spark: SparkSession, path: str, column_types: dict[str, str]) -> DataFrame:
    """Load a CSV seed with a header row, reading every column as text first.

    ``column_types`` overrides the type of named columns; the rest stay text.
    Types are applied with ``try_cast`` so that a bad cell becomes NULL and is
    then caught by the seed's checks, instead of failing the load.
    """
    raw = (spark.read.options(**SEED_FORMAT, multiLine="true", inferSchema="false", emptyValue=_EMPTY, nullValue="").csv(path))
    cols = []
    for name in raw.columns:
        text = F.when(F.col(name) == _EMPTY, "").otherwise(F.col(name))
        cols.append((text.try_cast(column_types[name]) if name in column_types else text).alias(name))
    return raw.select(*cols)
