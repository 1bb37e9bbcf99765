"""The data dictionary and the comparison of two overviews."""

from __future__ import annotations

from collections import Counter

from runlens import jobs
from runlens.plans import audit, reports


def test_dictionary(spark, data_root):
    data = str(data_root / "odd")
    got = {(r["log"], r["field"]): r for r in jobs.log_data_dictionary(spark, data).collect()}
    assert Counter(log for log, _ in got) == {"init_log": 14, "exec_log": 12}
    for (log, field), r in got.items():
        rows = spark.read.parquet(f"{data}/{log}.parquet")
        assert r["rows"] == rows.count() and r["nulls"] == rows.where(f"StructField.{field} is null").count()
    assert got["exec_log", "CurrentDateTime"]["description"] == "The time when execution happen."
    assert got["init_log", "Event"]["description"] is None and got["init_log", "Event"]["required"]
    assert not got["exec_log", "Event.Traceback"]["required"]


def test_comparison_counts_every_outcome(spark):
    kind = "id string, a string, b struct<x:int,y:array<int>>"
    old = spark.createDataFrame([("1", "u", (1, [1, None])), ("2", None, None), ("3", "v", (1, [])), ("4", "w", None), (None, "n", None)], kind)
    new = spark.createDataFrame([("1", "u", (1, [1, None])), ("2", None, (2, None)), ("3", "V", (1, None)), ("5", "w", None), (None, None, None)], kind)
    got = {r["column_name"]: tuple(r)[1:] for r in audit.compare_versions(old, new, "id").collect()}
    #                 equal, both_null, became_null, was_null, different, added, removed
    assert got == {"a": (1, 1, 1, 0, 1, 1, 1), "b": (1, 1, 0, 1, 1, 1, 1)}


def test_overview_before_and_after_landing(spark, sf0001):
    got = {r["column_name"]: r.asDict() for r in jobs.audit_run_overview(spark, sf0001).collect()}
    changes = {r["Id"]: r["change"] for r in jobs.upsert_run_overview(spark, sf0001).collect()}
    assert got.keys() == {*reports.RUN_OVERVIEW_COLUMNS} - {"Id"} and len(got) == 15
    for r in got.values():
        assert sum(r[o] for o in audit.OUTCOMES) == len(changes)
        assert r["added"] == sum(c == "inserted" for c in changes.values()) and r["removed"] == 0
        assert r["different"] + r["became_null"] + r["was_null"] <= sum(c == "updated" for c in changes.values())
