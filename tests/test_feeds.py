"""Analyses of feeds against plain Python over the same runs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from runlens import jobs
from runlens.session import DEFAULT_AS_OF


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def by_feed(spark, data):
    """Per feed its runs with a start, in order: (time, Id, status, whether the last step succeeded, its end)."""
    found = defaultdict(list)
    for r in jobs._runs(spark, data).collect():
        last = r["LatestEvent"]
        good = last["Status"] == "success" and last["Name"] in ("LAST_EVENT", "FINAL_EVENT")
        if r["CurrentDateTime"] is not None:
            found[r["Name"]].append((r["CurrentDateTime"], r["Id"] or "", r["Status"], good, last["EndDateTime"]))
    return {name: sorted(runs) for name, runs in found.items()}


def test_outages(spark, data, by_feed):
    want = []
    for name, runs in by_feed.items():
        series = []
        for time, i, status, good, end in [*runs, (None, None, None, True, None)]:
            if good and series:
                want.append((name, series[0][1], series[0][0], series[-1][0], len(series), i, end))
                series = []
            elif status == "fail":
                series.append((time, i))
    got = [tuple(r) for r in jobs.feed_outages(spark, data).collect()]
    assert want and Counter(got) == Counter(want)


def test_shifts(spark, data, by_feed):
    got = {r["Name"]: r for r in jobs.duration_shifts(spark, data).collect()}
    checked = 0
    for name, runs in by_feed.items():
        series = [(time, i, math.log((end - time).total_seconds())) for time, i, _, good, end in runs if good and end and end > time]
        if len(series) < 2:
            assert name not in got
            continue

        def deviation(values):
            mean = math.fsum(values) / len(values)
            return math.fsum((v - mean) ** 2 for v in values)

        values, r = [v for *_, v in series], got[name]
        costs = [deviation(values[:k]) + deviation(values[k:]) for k in range(1, len(values))]
        cut = next(k for k, s in enumerate(series) if s[:2] == (r["changed_at"], r["changed_by"]))
        assert r["runs"] == len(series) and math.isclose(costs[cut - 1], min(costs), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["before_s"], math.exp(math.fsum(values[:cut]) / cut), rel_tol=1e-9)
        assert math.isclose(r["after_s"], math.exp(math.fsum(values[cut:]) / (len(values) - cut)), rel_tol=1e-9)
        if len(set(values)) > 1:
            assert math.isclose(r["explained"], 1 - min(costs) / deviation(values), rel_tol=1e-7, abs_tol=1e-9)
        checked += 1
    assert checked > 10


def test_pairs_that_fail_together(spark, data, monkeypatch):
    from runlens.plans import feeds
    hours, all_hours = defaultdict(set), set()
    for log in ("init_log", "exec_log"):
        for r in spark.read.parquet(f"{data}/{log}.parquet").selectExpr(
                "StructField.Name n", "StructField.CurrentDateTime t", "StructField.Event.Status s").collect():
            if r["n"] is not None and r["t"] is not None:
                hour = r["t"].replace(minute=0, second=0, microsecond=0)
                all_hours.add(hour)
                if r["s"] == "fail":
                    hours[r["n"]].add(hour)
    want = {}
    for a, b in combinations(sorted(hours), 2):
        if both := len(hours[a] & hours[b]):
            want[a, b] = (len(hours[a]), len(hours[b]), both, both * len(all_hours) / (len(hours[a]) * len(hours[b])))
    monkeypatch.setattr(feeds, "FEEDS_A_TASK", 2)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.co_failing_feeds(spark, data).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_gaps(spark, data):
    feeds = defaultdict(list)
    for r in jobs.run_headers(spark, data).collect():
        if r["CurrentDatetime"] is not None:
            feeds[r["ExecutionName"]].append(r["CurrentDatetime"])
    want = Counter()
    for name, starts in feeds.items():
        starts.sort()
        gaps = [(a, b, (b - a).total_seconds()) for a, b in zip(starts, starts[1:])]
        if gaps:
            typical = sorted(g for *_, g in gaps)[(len(gaps) + 1) // 2 - 1]
            gaps.append((starts[-1], None, (DEFAULT_AS_OF - starts[-1]).total_seconds()))
            want.update((name, a, b, round(g, 6), round(typical, 6)) for a, b, g in gaps if g > 5 * typical)
    got = Counter((*tuple(r)[:3], round(r["gap_s"], 6), round(r["typical_s"], 6)) for r in jobs.schedule_gaps(spark, data).collect())
    assert want and got == want


def test_timeouts(spark, data):
    reports = {"init_log": defaultdict(list), "exec_log": defaultdict(list)}
    for log, found in reports.items():
        for r in spark.read.parquet(f"{data}/{log}.parquet").selectExpr(
                "StructField.Id i", "StructField.CurrentDateTime t", "StructField.Event.Status s", "StructField.Event.Name n").collect():
            if r["t"] is not None:
                found[r["i"]].append((r["t"], r["s"] not in ("start", "success") or (r["s"], r["n"]) == ("success", "LAST_EVENT")))
    longest = defaultdict(list)
    for h in jobs.run_headers(spark, data).collect():
        steps = reports["exec_log"][h["Id"]]
        known = steps + [x for x in reports["init_log"][h["Id"]] if all(x[0] < s[0] for s in steps)]
        times = sorted({t for t, _ in known})
        ended = {t for t, over in known if over}
        counted = [(b - a).total_seconds() for a, b in zip(times, times[1:]) if a not in ended]
        if h["Id"] is not None and counted:
            longest[h["ExecutionName"]].append(max(counted))
    want = {}
    for name, found in longest.items():
        timeout = next(t for t in sorted({0, *(math.floor(x) + 1 for x in found)}) if 100 * sum(x >= t for x in found) <= len(found))
        want[name] = (len(found), sum(x >= 300 for x in found), timeout)
    got = {r["Name"]: tuple(r)[1:] for r in jobs.lost_timeouts(spark, data).collect()}
    assert want and got == want
