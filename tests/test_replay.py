"""The replayed dashboard equals the overview built anew at each refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runlens.plans import replay, reports
from runlens.sources import logs


def shown_at(init, execs, time):
    """Counts of the overview at ``time`` over the rows stored by then."""
    def stored(log):
        when = F.coalesce(F.col("timestamp").cast("timestamp_ntz"), F.col("StructField.CurrentDateTime"))
        return log.where(when <= F.lit(time).cast("timestamp_ntz"))

    found = reports.latest_runs(stored(init), stored(execs), time).groupBy("Status").count().collect()
    counts = {r["Status"] or "unknown": r["count"] for r in found}
    return (sum(counts.values()), *[counts.get(s, 0) for s in replay.STATUSES])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_refresh_equals_a_rebuild(spark, data_root, folder):
    data = str(data_root / folder)
    init, execs = logs.read_init_log(spark, data).cache(), logs.read_exec_log(spark, data).cache()
    first, last = dt.datetime(2026, 6, 1), dt.datetime(2026, 8, 30)
    got = {r["refreshed_at"]: tuple(r)[1:] for r in replay.status_replay(init, execs, first, last).collect()}
    assert len(got) == 25_921 and min(got) == first and max(got) == last
    runs = [got[t][0] for t in sorted(got)]
    assert runs == sorted(runs)
    busy = [t for t in sorted(got) if got[t][3]]  # with runs in progress
    for time in [first, last, dt.datetime(2026, 7, 4, 12, 5), *busy[1::len(busy) // 4]]:
        assert got[time] == shown_at(init, execs, time), time


def test_a_hand_made_run(spark):
    # Made up for the test: one run starts, reports a step, falls silent, and ends late.
    def row(at, step, status, start, end, stored=None):
        t = lambda s: None if s is None else dt.datetime(2026, 1, 1) + dt.timedelta(seconds=s)
        event = (step, None, t(start), t(end), status, None)
        return t(at), event, None if stored is None else t(stored)

    init = [row(0, "INITIALIZATION_EVENT", "start", 0, None, 30)]
    execs = [row(310, "FIRST_EVENT", "success", 200, 310), row(2400, "LAST_EVENT", "success", 2300, 2400, 2400)]
    from runlens import schemas
    ilog = spark.createDataFrame([(("7", "a", "1", None, None, at, e, None), s) for at, e, s in init * 2], schemas.INIT_LOG)
    elog = spark.createDataFrame([(("7", "a", at, None, e, None), s) for at, e, s in execs], schemas.EXEC_LOG)
    got = [tuple(r)[1:] for r in replay.status_replay(ilog, elog, "2026-01-01T00:00:00", "2026-01-01T00:45:00").collect()]
    progress, lost, success = (1, 0, 0, 1, 0, 0), (1, 0, 0, 0, 1, 0), (1, 1, 0, 0, 0, 0)
    assert got == [(0,) * 6, lost, progress, *[lost] * 5, success, success]
    assert replay.status_replay(ilog.limit(0), elog, "2026-01-01", "2026-01-01").collect()[0]["runs"] == 0
