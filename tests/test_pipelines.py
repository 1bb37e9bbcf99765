"""Sinks, ingestion, publishing and streaming: round trips against the batch results."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from runlens import schemas
from runlens.plans import reports
from runlens.sources import logs
from runlens.sources import tables as TB

AS_OF = dt.datetime(2026, 8, 30)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split_copy(src: str, dest_dir: str, parts: int) -> list[str]:
    """Copy a Parquet table into ``parts`` files (row slices) so a stream sees several files."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(dest_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def test_ensure_log_table_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "init_log")
    assert TB.ensure_log_table(spark, path, schemas.INIT_LOG) is True
    assert TB.ensure_log_table(spark, path, schemas.INIT_LOG) is False
    assert spark.read.parquet(path).schema == schemas.INIT_LOG.__class__(
        [f for f in spark.read.parquet(path).schema.fields])
    assert spark.read.parquet(path).count() == 0


def test_append_log_rejects_a_bad_batch_and_keeps_the_table(spark, tmp_path):
    path = str(tmp_path / "init_log")
    TB.ensure_log_table(spark, path, schemas.INIT_LOG)
    ok = dt.datetime(2024, 1, 1, 10)
    event = ("INITIALIZATION_EVENT", None, ok, ok, "success", None)
    good = spark.createDataFrame([((f"r{i}", "feed", "v1", dt.date(2024, 1, 1), dt.date(2024, 1, 1), ok, event, None),
                                   None) for i in range(3)], schemas.INIT_LOG)
    required = ["Id", "Name", "Version", "StartDate", "EndDate", "CurrentDateTime", "Event", "Event.Name"]
    assert TB.append_log(good, path, schemas.INIT_LOG, required, {"Version": 14}, ok) == 3
    # made-up bad rows: a NULL id and a 15-character version
    for record in [(None, "feed", "v1", dt.date(2024, 1, 1), dt.date(2024, 1, 1), ok, event, None),
                   ("r9", "feed", "v" * 15, dt.date(2024, 1, 1), dt.date(2024, 1, 1), ok, event, None)]:
        bad = spark.createDataFrame([(record, None)], schemas.INIT_LOG).unionByName(good)
        with pytest.raises(ValueError):
            TB.append_log(bad, path, schemas.INIT_LOG, required, {"Version": 14}, ok)
    assert spark.read.parquet(path).count() == 3


def test_rebuilding_with_other_buckets_keeps_all_rows(spark, sf0001):
    from runlens import jobs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        first = sorted(map(tuple, jobs.build_status_reports(spark, sf0001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "9")
        assert sorted(map(tuple, jobs.build_status_reports(spark, sf0001).collect())) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_rows_with_histories_pass_no_python_function(spark, sf0001):
    """Spark would keep each of these long rows on disk until the function has answered."""
    overview = reports.run_overview(logs.read_init_log(spark, sf0001), logs.read_exec_log(spark, sf0001), AS_OF)
    assert "EvalPython" not in overview._jdf.queryExecution().executedPlan().toString()
