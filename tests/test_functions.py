"""Edge cases of the column functions and the three status rules."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from runlens.functions import columns as C
from runlens.functions import status as S


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_event_age_counts_clock_boundaries(spark):
    as_of = dt.datetime(2024, 1, 1, 10, 1, 0, 100000)
    t = dt.datetime(2024, 1, 1, 10, 0, 59, 900000)
    assert one(spark, C.event_age(F.col("x"), as_of, "SECOND"), "x timestamp_ntz", t) == 1
    assert one(spark, C.event_age(F.col("x"), as_of, "MINUTE"), "x timestamp_ntz", t) == 1
    assert one(spark, C.event_age(F.col("x"), t, "SECOND"), "x timestamp_ntz", as_of) == -1


def test_status_rules_at_their_timeouts(spark):
    as_of = dt.datetime(2024, 1, 1, 12, 0, 0)
    schema = "e struct<Name:string,StartDateTime:timestamp_ntz,EndDateTime:timestamp_ntz,Status:string>"

    def ev(name, start_ago, end_ago, status):
        start = as_of - dt.timedelta(seconds=start_ago)
        end = None if end_ago is None else as_of - dt.timedelta(seconds=end_ago)
        return (name, start, end, status)

    def label(rule, e):
        return one(spark, rule(F.col("e")), schema, e)

    assert label(lambda e: S.classify_step(e, as_of), ev("X", 599, None, "start")) == "progress"
    assert label(lambda e: S.classify_step(e, as_of), ev("X", 600, None, "start")) == "lost"
    assert label(lambda e: S.classify_instance(e, as_of), ev("X", 99, 1, "success")) == "in progress"
    assert label(lambda e: S.classify_instance(e, as_of), ev("X", 100, 1, "success")) == "lost"
    assert label(lambda e: S.classify_instance(e, as_of), ev("X", 1, 1, "SUCCESS")) is None
    assert label(lambda e: S.classify_run(e, as_of), ev("X", 1, None, "success")) == "lost"
    assert label(lambda e: S.classify_run(e, as_of), ev("LAST_EVENT", 9999, 9999, "success")) == "success"
    assert label(lambda e: S.classify_run(e, as_of), ev("X", 10, 299, "success")) == "progress"
    assert label(lambda e: S.classify_run(e, as_of), ev("X", 1, 1, "success ")) is None


def test_parse_log_datetime_keeps_wall_clock(spark):
    assert one(spark, C.parse_log_datetime(F.col("x")), value="2024-01-02T03:04:05.120Z") == \
        dt.datetime(2024, 1, 2, 3, 4, 5, 120000)
    assert one(spark, C.parse_log_datetime(F.col("x")), value="2024-01-02T03:04:05Z") == \
        dt.datetime(2024, 1, 2, 3, 4, 5)
    assert one(spark, C.parse_log_datetime(F.col("x")), value="2024-01-02T03:04:05+02:00") is None
    assert one(spark, C.parse_log_date(F.col("x")), value="2026-02-30") is None
    assert one(spark, C.parse_log_date(F.col("x")), value="08/14/2026") is None


def test_malformed_times_and_dates_are_null(spark):
    for text in ("2026-08-30T01:02:03999Z", "2026-08-30T01:02:03Z\n", "2026-08-30T01:02:03.Z", "2026-08-30T01:02:03.12 Z"):
        assert one(spark, C.parse_log_datetime(F.col("x")), value=text) is None, text
    assert one(spark, C.parse_log_datetime(F.col("x")), value="2026-08-30T01:02:03.1234567Z").microsecond == 123456
    assert one(spark, C.parse_log_date(F.col("x")), value="2026-08-30\n") is None
    assert one(spark, C.seconds_since_midnight(F.col("x")), value="06:00:00\n") is None


def test_date_range(spark):
    d = dt.date(2024, 1, 5)
    schema = "s date, e date"
    df = spark.createDataFrame([(d, d), (d, dt.date(2024, 1, 4))], schema)
    got = [r[0] for r in df.select(C.date_range("s", "e")).collect()]
    assert got == [[d], []]


def test_extract_id(spark):
    for text, want in [("a (ID_NUMBER:-007)", 7), ("(ID_NUMBER:-1)(ID_NUMBER:-2)", 2), ("(ID_NUMBER:5)", None),
                       ("x (ID_NUMBER:-3)\nmore", None), ("no marker", None)]:
        assert one(spark, C.extract_id(F.col("x")), value=text) == want, text


def test_surrogate_key_treats_null_as_empty(spark):
    df = spark.createDataFrame([("a", None)], "a string, b string")
    assert df.select(C.surrogate_key("a", "b")).first()[0] == hashlib.md5(b"a-").hexdigest()


def test_seconds_since_midnight(spark):
    assert one(spark, C.seconds_since_midnight(F.col("x")), value="06:00:00") == 21600
    assert one(spark, C.seconds_since_midnight(F.col("x")), value="00:00:00") == 0
    assert one(spark, C.seconds_since_midnight(F.col("x")), value="25:00:00") is None
