"""A small hand-built pair of logs with every status rule exercised at its boundary.

All runs are made up for the test.  Times are on 2024-03-01 and the
evaluation time is 12:00:30, with the default timeouts.
"""

from __future__ import annotations

import datetime as dt

import pytest

from runlens import schemas
from runlens.plans import reports

AS_OF = dt.datetime(2024, 3, 1, 12, 0, 30)
D1, D2 = dt.date(2024, 2, 1), dt.date(2024, 2, 2)


def t(hms: str) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2024, 3, 1, h, m, s)


INIT = [  # Id, Name, step, start, end, status, details
    ("A", "p (ID_NUMBER:-7)", "INITIALIZATION_EVENT", "10:00:00", "10:00:05", "success", '{"JsonKey":"x"}'),
    ("B", "p (ID_NUMBER:-7)", "INITIALIZATION_EVENT", "11:00:00", "11:00:05", "success", '{"JsonKey":{"a":1}}'),
    ("C", "q", "INITIALIZATION_EVENT", "11:59:00", "11:59:05", "success", None),
    ("D", "r", "INITIALIZATION_EVENT", "11:55:30", None, "start", None),
    ("E", "s", "FINAL_EVENT", "09:00:00", "09:00:10", "success", None),
    ("F", "t", "INITIALIZATION_EVENT", "11:58:00", "11:58:01", "skipped", None),
    ("G", "t", "INITIALIZATION_EVENT", "11:58:00", "11:58:02", "fail", None),
    ("H", "u", "INITIALIZATION_EVENT", "08:00:00", "08:00:05", "success", None),
]
EXEC = [
    ("A", "p (ID_NUMBER:-7)", "FIRST_EVENT", "10:01:00", "10:02:00", "fail", None),
    ("B", "p (ID_NUMBER:-7)", "FIRST_EVENT", "11:01:00", "11:02:00", "fail", None),
    ("B", "p (ID_NUMBER:-7)", "FIRST_EVENT", "11:03:00", None, "start", None),
    ("B", "p (ID_NUMBER:-7)", "FIRST_EVENT", "11:03:00", "11:04:00", "success", None),
    ("B", "p (ID_NUMBER:-7)", "LAST_EVENT", "11:05:00", "11:06:00", "success", '{"rows":3}'),
    ("C", "q", "FIRST_EVENT", "11:59:50", None, "start", None),
    ("H", "u2", "FIRST_EVENT", "08:01:00", "08:02:00", "success", None),
    ("Z", "z", "FIRST_EVENT", "07:00:00", "07:01:00", "success", None),
]


def _event(step, start, end, status):
    return (step, None, t(start), t(end) if end else None, status, step if status == "fail" else None)


@pytest.fixture(scope="module")
def golden_logs(spark):
    init_rows = [((i, n, "v1", D1, D2, t(s), _event(step, s, e, st), d), t(s).replace(tzinfo=dt.timezone.utc))
                 for i, n, step, s, e, st, d in INIT]
    exec_rows = [((i, n, t(s), D2, _event(step, s, e, st), d), t(s).replace(tzinfo=dt.timezone.utc))
                 for i, n, step, s, e, st, d in EXEC]
    return (spark.createDataFrame(init_rows, schemas.INIT_LOG),
            spark.createDataFrame(exec_rows, schemas.EXEC_LOG))


def _seconds(iv):
    return None if iv is None else int(iv.total_seconds())


def test_headers_events_and_first_executions(golden_logs):
    init, execs = golden_logs
    assert reports.run_headers(init).count() == 8
    first = {r["Id"]: r for r in reports.first_executions(execs).collect()}
    assert set(first) == {"A", "B", "C", "H", "Z"}
    assert first["B"]["Event"]["Status"] == "fail"
    assert reports.event_log(init, execs).count() == 15


def test_step_matrix(golden_logs):
    init, execs = golden_logs
    rows = reports.step_matrix(reports.event_log(init, execs), AS_OF).collect()
    got = {(r["Id"], r["Name"]): (r["ErrorMessage"], _seconds(r["PipelineExecutionDuration"]),
                                  r["INITIALIZATION_EVENT"], r["FIRST_EVENT"], r["MIDDLE_EVENT"], r["LAST_EVENT"])
           for r in rows}
    assert got == {
        ("A", "p (ID_NUMBER:-7)"): ("FIRST_EVENT", 120, "success", "fail", None, None),
        ("B", "p (ID_NUMBER:-7)"): ("LAST_EVENT", 360, "success", "success", None, "success"),
        ("C", "q"): ("INITIALIZATION_EVENT", 90, "success", "progress", None, None),
        ("D", "r"): ("INITIALIZATION_EVENT", 300, "progress", None, None, None),
        ("E", "s"): ("FINAL_EVENT", 10, None, None, None, None),
        ("F", "t"): ("INITIALIZATION_EVENT", 1, "progress", None, None, None),
        ("G", "t"): ("INITIALIZATION_EVENT", 2, "fail", None, None, None),
        ("H", "u"): ("FIRST_EVENT", 120, "success", None, None, None),
        ("H", "u2"): ("FIRST_EVENT", 120, None, "success", None, None),
    }


def test_instance_status(golden_logs, spark):
    init, execs = golden_logs
    rows = reports.instance_status(reports.event_log(init, execs), AS_OF, nested=False).collect()
    got = {(r["Name"], r["Id"]): (r["LatestEventName"], _seconds(r["PipelineExecutionDuration"]), r["FinalStatus"])
           for r in rows}
    assert got == {
        ("p (ID_NUMBER:-7)", "B"): ("LAST_EVENT", 360, "lost"),
        ("q", "C"): ("FIRST_EVENT", 90, "lost"),
        ("r", "D"): ("INITIALIZATION_EVENT", 300, "lost"),
        ("s", "E"): ("FINAL_EVENT", 10, "success"),
        ("t", "F"): ("INITIALIZATION_EVENT", 1, None),
        ("t", "G"): ("INITIALIZATION_EVENT", 2, "fail"),
        ("u2", "H"): ("FIRST_EVENT", 120, "lost"),
    }
    earlier = reports.instance_status(reports.event_log(init, execs), dt.datetime(2024, 3, 1, 11, 59, 59),
                                      nested=False)
    assert earlier.where("Id = 'C'").first()["FinalStatus"] == "in progress"


def test_older_run_with_a_renamed_newest_run_gives_no_row(golden_logs, spark):
    init, execs = golden_logs
    older = spark.createDataFrame(
        [(("Y", "u", "v1", D1, D2, t("07:00:00"), _event("INITIALIZATION_EVENT", "07:00:00", "07:00:01", "success"),
           None), None)], schemas.INIT_LOG)
    rows = reports.instance_status(reports.event_log(init.unionByName(older), execs), AS_OF).collect()
    assert not [r for r in rows if r["Name"] == "u"]


def test_run_overview(golden_logs):
    init, execs = golden_logs
    rows = {r["Id"]: r for r in reports.run_overview(init, execs, AS_OF).collect()}
    assert len(rows) == 8
    got = {k: (r["Status"], _seconds(r["PipelineDuration"]), r["JsonValue"], r["parse_id"],
               [list(x["SuccessfulFetchDates"]) for x in r["MoreRecentSuccessfulFetchDates"]])
           for k, r in rows.items()}
    assert got == {
        "A": ("fail", 120, "x", 7, [[D1, D2]]),
        "B": ("success", 360, None, 7, []),
        "C": ("progress", 90, None, None, []),
        "D": ("lost", None, None, None, []),
        "E": ("lost", None, None, None, []),
        "F": (None, 1, None, None, [[]]),
        "G": ("fail", 2, None, None, []),
        "H": ("lost", None, None, None, []),
    }
    assert rows["B"]["RowCounts"] == '{\n  "rows": 3\n}'
    assert rows["A"]["RowCounts"] == "null"
    assert rows["A"]["Title"] == "Running Pipeline with Id: Aat 2024-02-01"
    import hashlib
    assert rows["A"]["SurrogateKey"] == hashlib.md5(b"A-v1").hexdigest()
    assert rows["A"]["CloudRunId"] == 0
