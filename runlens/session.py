"""Session settings, the evaluation clock and the shared scratch location."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Default evaluation time of the reports: the cut-off of the stored logs.
DEFAULT_AS_OF = dt.datetime(2026, 8, 30, 0, 0, 0)


def as_timestamp(value) -> dt.datetime:
    """Accept a datetime or an ISO string and return a naive (UTC wall-clock) datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else (
            value.astimezone(dt.timezone.utc).replace(tzinfo=None))
    text = str(value).strip().replace("Z", "")
    return dt.datetime.fromisoformat(text)


def use_utc(spark: SparkSession) -> SparkSession:
    """All business times are UTC wall-clock times; pin the session zone to UTC.

    Date truncation, casts between zoned and zone-less timestamps and date
    parsing all depend on the session zone, so every job calls this first.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    try:
        return spark.conf.get("spark.checkpoint.dir", None) or None
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage a table write below it.  When the
    setting is absent and Spark runs in local mode (tests, a laptop), a
    private folder is created and registered as the checkpoint directory; on
    a cluster an absent setting is an error, because a machine-local folder
    would not be visible to the executors.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    path = tempfile.mkdtemp(prefix="runlens-")
    spark.sparkContext.setCheckpointDir(path)
    found = _configured_checkpoint_dir(spark) or path
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared directory for one run of a job."""
    root = shared_dir(spark)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def build_session(app_name: str = "runlens", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Scan splits and post-shuffle partitions of about 256 MB keep tasks few but spill-free.
               .config("spark.sql.files.maxPartitionBytes", str(256 * 1024 * 1024))
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(256 * 1024 * 1024))
               .config("spark.ui.enabled", "false"))
    return builder.getOrCreate()
