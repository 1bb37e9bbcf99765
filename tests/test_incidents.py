"""Incidents against a search over all pairs of failures."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from runlens import jobs


@pytest.mark.parametrize("folder, minutes", [("sf0.001", 5), ("sf0.001", 600), ("odd", 5), ("odd", 0)])
def test_incidents(spark, data_root, folder, minutes):
    data, gap = str(data_root / folder), dt.timedelta(minutes=minutes)
    failures = set()
    for log in ("init_log", "exec_log"):
        for (r,) in spark.read.parquet(f"{data}/{log}.parquet").select("StructField").collect():
            if r["Event"] and r["Event"]["Status"] == "fail" and r["Id"] is not None and r["CurrentDateTime"] is not None:
                lines = [x.strip() for x in (r["Event"]["Traceback"] or "").split("\n") if x.strip()]
                error = re.sub("[0-9]", "", lines[-1]) if lines else None
                failures.add((r["CurrentDateTime"], r["Id"], r["Name"], error, r["Event"]["Name"], r["Event"]["StartDateTime"]))
    left, want = sorted(failures, key=lambda f: f[:2]), Counter()
    while left:
        incident, todo = [], [left.pop(0)]
        while todo:
            f = todo.pop()
            incident.append(f)
            near = [g for g in left if abs(g[0] - f[0]) <= gap and any(f[i] is not None and f[i] == g[i] for i in (1, 2, 3))]
            todo += near
            left = [g for g in left if g not in near]
        want[(*min(f[:2] for f in incident), max(f[0] for f in incident), len({(f[1], *f[4:]) for f in incident}),
              *(len({f[i] for f in incident} - {None}) for i in (1, 2, 3)))] += 1
    got = Counter(tuple(r) for r in jobs.failure_incidents(spark, data, gap).collect())
    assert want and got == want
