"""A lasting store of both run logs, shared by all jobs.

Rows lie in Parquet folders that never change once written.  A small version
file names the folders that make up the logs; a job writes its new folders
first and then adds one version file, so readers see all of its rows or none,
whenever it is stopped.  Every change carries a label, such as the day whose
batches it appended, and is made once however often the job runs.  Folders of
interrupted jobs are in no version and are never read.

A store's folder can stand wherever a data folder with the two logs can.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from runlens.schemas import LOG_SCHEMAS
from runlens.session import path_exists

# Month of the run's last report, kept with the rows of the archive.
ARCHIVE_MONTH = T.StructField("archived_month", T.DateType())


class ReportStore:
    """The init and exec logs in one folder; each consists of a live part and an archive."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = f"{self.root}/_versions"

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return path_exists(spark, f"{root.rstrip('/')}/_versions")

    @classmethod
    def over(cls, spark: SparkSession, root: str, init_path: str, exec_path: str) -> ReportStore:
        """The store at ``root``; a new one begins with the rows of two existing logs, which stay where they are."""
        store = cls(spark, root)
        if not cls.exists(spark, root):
            store._commit("start", {"init": [init_path], "exec": [exec_path], "init_archive": [], "exec_archive": []})
        return store

    def _file(self, path: str):
        jvm_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jvm_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm_path

    def history(self) -> list[dict]:
        """All versions, oldest first: {"number", "labels", "parts"}."""
        fs, folder = self._file(self._versions)
        if not fs.exists(folder):
            return []
        found = []
        for status in fs.listStatus(folder):
            stream = fs.open(status.getPath())
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            try:
                found.append(json.loads(text) | {"number": int(status.getPath().getName())})
            except ValueError:  # its job was stopped while writing it
                continue
        return sorted(found, key=lambda v: v["number"])

    def _commit(self, label: str, parts: dict[str, list[str]]) -> None:
        versions = self.history()
        labels = [*(versions[-1]["labels"] if versions else []), label]
        fs, folder = self._file(self._versions)
        taken = [int(s.getPath().getName()) for s in fs.listStatus(folder)] if fs.exists(folder) else []
        _, path = self._file(f"{self._versions}/{max(taken, default=0) + 1:08d}")
        out = fs.create(path, False)  # fails if another job has written this version meanwhile
        try:
            out.write(bytearray(json.dumps({"labels": labels, "parts": parts}).encode()))
        finally:
            out.close()

    def version(self, label: str | None = None) -> dict:
        """The newest version, or the one that the change ``label`` made."""
        versions = self.history()
        return versions[-1] if label is None else next(v for v in versions if label in v["labels"])

    def has(self, label: str) -> bool:
        return label in self.version()["labels"]

    def _read(self, paths: list[str], schema: T.StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, log: str, label: str | None = None) -> DataFrame:
        """All rows of a log, live and archived, now or right after the change ``label``."""
        parts = self.version(label)["parts"]
        return self._read(parts[log] + parts[f"{log}_archive"], LOG_SCHEMAS[log])

    def live(self, log: str) -> DataFrame:
        return self._read(self.version()["parts"][log], LOG_SCHEMAS[log])

    def archive(self, log: str) -> DataFrame:
        """Archived rows with their ``archived_month``."""
        schema = T.StructType([*LOG_SCHEMAS[log].fields, ARCHIVE_MONTH])
        return self._read(self.version()["parts"][f"{log}_archive"], schema)

    def new_folder(self, log: str) -> str:
        return f"{self.root}/{log}/{uuid.uuid4().hex}"

    def append(self, label: str, rows: dict[str, DataFrame]) -> bool:
        """Append rows to the logs in one change; False when the store has it already."""
        if self.has(label):
            return False
        added = {log: self.new_folder(log) for log in rows}
        for log, path in added.items():
            rows[log].select(*LOG_SCHEMAS[log].fieldNames()).write.parquet(path)
        parts = self.version()["parts"]
        self._commit(label, parts | {log: [*parts[log], path] for log, path in added.items()})
        return True

    def replace(self, label: str, parts: dict[str, list[str]]) -> None:
        """Put other folders in the place of those of the named logs, all in one change."""
        self._commit(label, self.version()["parts"] | parts)
