"""The lasting log store: daily intake, archive, and what is left when a job is stopped."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from runlens import jobs, schemas
from runlens.sources import logs
from runlens.sources.store import ReportStore


def rows_of(df):
    return Counter(df.collect())


def test_reports_see_what_earlier_days_appended(spark, sf001, tmp_path):
    store_dir = str(tmp_path / "store")
    days = jobs.daily_log_intake(spark, sf001, store_dir).collect()
    assert [r["day"] for r in days] == sorted({r["day"] for r in days}) and len(days) > 1
    verdicts = jobs.append_log_batches(spark, sf001).collect()
    assert sum(r["appended"] for r in days) == sum(r["appended"] for r in verdicts)
    assert sum(r["rejected"] for r in days) == sum(not r["appended"] for r in verdicts)
    added = {log: sum(r["records"] for r in verdicts if r["appended"] and r["target_log"] == log) for log in ("init", "exec")}
    before = logs.read_init_log(spark, sf001).count(), logs.read_exec_log(spark, sf001).count()
    assert (days[-1]["init_rows"], days[-1]["exec_rows"]) == (before[0] + added["init"], before[1] + added["exec"])
    # Any job reads the store as its data folder.
    last = dt.datetime.combine(days[-1]["day"], dt.time()) + dt.timedelta(days=1)
    statuses = Counter(r["Status"] for r in jobs.run_overview(spark, store_dir, as_of=last).select("Status").collect())
    assert (sum(statuses.values()), statuses["fail"], statuses["lost"]) == (days[-1]["runs"], days[-1]["fail"], days[-1]["lost"])
    # A second job on the same store finds every day done.
    again = jobs.daily_log_intake(spark, sf001, store_dir).collect()
    assert again == days


def test_a_stopped_intake_leaves_the_store_as_it_was(spark, sf0001, tmp_path, monkeypatch):
    store = ReportStore.over(spark, str(tmp_path / "store"), f"{sf0001}/init_log.parquet", f"{sf0001}/exec_log.parquet")
    rows = {"init": store.read("init"), "exec": store.read("exec")}
    n = rows["init"].count()
    with monkeypatch.context() as m:
        m.setattr(ReportStore, "_commit", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            store.append("day", rows)
    assert store.read("init").count() == n and not store.has("day")
    (tmp_path / "store/_versions/00000002").write_text('{"labels": ["start", "d')  # a version cut short
    assert store.append("day", rows) and not store.append("day", rows)
    assert store.read("init").count() == 2 * n and store.read("init", "start").count() == n


def test_archive(spark, data_root, tmp_path, monkeypatch):
    data = str(data_root / "odd")
    store_dir = str(tmp_path / "store")
    before = {log: rows_of(read(spark, data)) for log, read in (("init", logs.read_init_log), ("exec", logs.read_exec_log))}
    with monkeypatch.context() as m:  # stopped just before the change
        m.setattr(ReportStore, "replace", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            jobs.archive_finished_runs(spark, data, store_dir)
    store = ReportStore(spark, store_dir)
    assert rows_of(store.live("init")) == before["init"] and store.archive("exec").isEmpty()

    counts = jobs.archive_finished_runs(spark, data, store_dir).collect()
    last = {}
    for rows in before.values():
        for r in rows:
            i, t = r["StructField"]["Id"], r["StructField"]["CurrentDateTime"]
            if i is not None and t is not None:
                last[i] = max(last.get(i, t), t)
    limit = dt.datetime(2026, 7, 31)
    month = {i: t.date().replace(day=1) for i, t in last.items() if t < limit}
    want, runs = Counter(), {}
    for log, rows in before.items():
        for r, n in rows.items():
            key = (f"{log}_log", month.get(r["StructField"]["Id"]))
            want[key] += n
            runs.setdefault(key, set()).add(r["StructField"]["Id"])
        assert rows_of(store.read(log)) == rows
    assert {(r["log"], r["month"]): (r["rows"], r["runs"]) for r in counts} == {
        k: (n, len(runs[k] - {None})) for k, n in want.items()}
    versions = len(store.history())
    assert sorted(map(str, jobs.archive_finished_runs(spark, data, store_dir).collect())) == sorted(map(str, counts))
    assert len(store.history()) == versions
