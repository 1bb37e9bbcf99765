"""The approximate queries keep their stated error bounds (checked against exact answers)."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from runlens import jobs
from runlens.plans import monitoring
from runlens.sources import logs


def _rank_ok(sorted_values, returned, q, tolerance=0.01):
    """Some occurrence of ``returned`` has an ascending rank within tolerance*n of q*n.

    Ranks are whole numbers, so one rank of rounding is allowed on top (a
    group of one row can only return its value, at rank 1 for q*n = 0.5).
    """
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, returned) + 1
    hi = bisect.bisect_right(sorted_values, returned)
    if lo > hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= tolerance * n + 1


def test_step_duration_quantiles_rank_error(spark, data_root):
    data = str(data_root / "sf0.1")
    execs = monitoring.flat_reports(logs.read_exec_log(spark, data), "exec", True)
    exact = defaultdict(list)
    for r in monitoring.step_attempts(execs).select("Name", "step", "duration_s").collect():
        exact[(r[0], r[1])].append(r[2])
    for v in exact.values():
        v.sort()
    for r in jobs.approx_step_duration_quantiles(spark, data).collect():
        values = exact[(r["Name"], r["step"])]
        assert r["attempts"] == len(values)
        for col, q in (("p50_s", 0.5), ("p90_s", 0.9), ("p99_s", 0.99)):
            assert _rank_ok(values, r[col], q), (r["Name"], r["step"], col)


def test_ingestion_lag_quantiles_rank_error(spark, data_root):
    data = str(data_root / "sf0.1")
    init, execs = logs.read_init_log(spark, data), logs.read_exec_log(spark, data)
    rows = (monitoring.both_logs(init, execs).where(F.col("timestamp").isNotNull())
            .select("log", F.date_trunc("hour", "CurrentDateTime").cast("timestamp_ntz").alias("hour"),
                    monitoring.storage_lag_seconds().alias("lag")).collect())
    exact = defaultdict(list)
    for r in rows:
        exact[(r[0], r[1])].append(r[2])
    for v in exact.values():
        v.sort()
    for r in jobs.approx_ingestion_lag_quantiles(spark, data).collect():
        values = exact[(r["log"], r["hour"])]
        assert r["rows"] == len(values)
        assert _rank_ok(values, r["p50_s"], 0.5) and _rank_ok(values, r["p99_s"], 0.99)


def test_distinct_runs_estimate(spark, data_root):
    data = str(data_root / "sf0.1")
    execs = logs.read_exec_log(spark, data)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in execs.groupBy(
        F.col("StructField.Name"), F.to_date("StructField.CurrentDateTime")).agg(
        F.count(F.lit(1)), F.countDistinct("StructField.Id")).collect()}
    got = jobs.approx_distinct_runs_per_feed_day(spark, data).collect()
    assert len(got) == len(exact)
    good = 0
    for r in got:
        rows, runs = exact[(r["Name"], r["day"])]
        assert r["rows"] == rows and r["runs_est"] <= rows
        if runs <= 100:
            assert r["runs_est"] == runs
        good += abs(r["runs_est"] - runs) <= 0.05 * runs
    assert good >= 0.95 * len(got)


def test_failure_heavy_hitters_guarantee(spark, data_root):
    data = str(data_root / "sf0.1")
    init, execs = logs.read_init_log(spark, data), logs.read_exec_log(spark, data)
    fails = [r[0] for r in monitoring.both_logs(init, execs).where(F.col("Event.Status") == "fail")
             .select("Name").collect()]
    truth, n = Counter(fails), len(fails)
    got = {r["Name"]: r["est_failures"] for r in jobs.approx_failure_heavy_hitters(spark, data).collect()}
    for name, count in truth.items():
        if count > 0.01 * n:
            assert name in got
    for name, est in got.items():
        assert truth[name] > 0.005 * n
        assert truth[name] - 0.005 * n <= est <= truth[name]
