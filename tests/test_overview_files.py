"""Stored overviews keep the long histories of neighbouring runs in a form that compresses."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from runlens import jobs
from runlens.sources import tables as TB


def _compact(folder: str) -> bool:
    """Whether the dates of the histories are stored as plain values under zstd."""
    files = [f for f in Path(folder.removeprefix("file:")).rglob("*.parquet") if pq.ParquetFile(f).metadata.num_rows]
    groups = [pq.ParquetFile(f).metadata.row_group(0) for f in files]
    dates = [g.column(i) for g in groups for i in range(g.num_columns)
             if g.column(i).path_in_schema.startswith("MoreRecentSuccessfulFetchDates")]
    return bool(dates) and all(c.compression == "ZSTD" and not c.has_dictionary_page for c in dates)


def test_scheduled_build(spark, sf0001):
    jobs.build_status_reports(spark, sf0001)
    assert _compact(TB.table_location(spark, "run_overview"))


def test_gated_publish(spark, sf0001):
    jobs.gated_publish_run_overview(spark, sf0001)
    assert _compact(TB.table_location(spark, "run_overview"))


def test_streamed_overview(spark, sf0001):
    files = jobs.stream_run_overview(spark, sf0001).inputFiles()
    assert _compact(str(Path(files[0].removeprefix("file:")).parent))


def test_daily_intake(spark, sf0001):
    jobs.daily_log_intake(spark, sf0001)
    assert _compact(TB.table_location(spark, "run_overview"))


def test_released_overview(spark, sf0001):
    jobs.promote_reports(spark, sf0001, dev="files_dev", prod="files_prod")
    assert _compact(TB.table_location(spark, "files_prod.run_overview"))
