"""Declared schemas of the two run logs, the landing table and the seeds.

Each log row is one report packed into a struct literally named
``StructField`` plus the storage time ``timestamp``.  The init log and the
exec log declare different fields, in a different order.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("StartDateTime", T.TimestampNTZType()),
    T.StructField("EndDateTime", T.TimestampNTZType()),
    T.StructField("Status", T.StringType()),
    T.StructField("Traceback", T.StringType()),
])

INIT_RECORD = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Version", T.StringType()),
    T.StructField("StartDate", T.DateType()),
    T.StructField("EndDate", T.DateType()),
    T.StructField("CurrentDateTime", T.TimestampNTZType()),
    T.StructField("Event", EVENT),
    T.StructField("Details", T.StringType()),
])

EXEC_RECORD = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("CurrentDateTime", T.TimestampNTZType()),
    T.StructField("EndDate", T.DateType()),
    T.StructField("Event", EVENT),
    T.StructField("Details", T.StringType()),
])

INIT_LOG = T.StructType([
    T.StructField("StructField", INIT_RECORD),
    T.StructField("timestamp", T.TimestampType()),
])

EXEC_LOG = T.StructType([
    T.StructField("StructField", EXEC_RECORD),
    T.StructField("timestamp", T.TimestampType()),
])

LOG_SCHEMAS = {"init": INIT_LOG, "exec": EXEC_LOG}

# Fields whose NOT NULL test each log runs, as paths relative to StructField.
INIT_REQUIRED = ["Id", "Name", "Version", "StartDate", "EndDate", "CurrentDateTime", "Event",
                 "Event.Name", "Event.StartDateTime", "Event.EndDateTime", "Event.Status"]
EXEC_REQUIRED = ["Id", "EndDate", "CurrentDateTime", "Event", "Event.Name",
                 "Event.StartDateTime", "Event.EndDateTime", "Event.Status"]

# Fields each log's schema declares NOT NULL (an outcome's end time is legitimately NULL on a start report).
INIT_DECLARED_NOT_NULL = ["Id", "Name", "Version", "StartDate", "EndDate", "CurrentDateTime", "Event",
                          "Event.Name", "Event.StartDateTime", "Event.Status"]
EXEC_DECLARED_NOT_NULL = ["Id", "Name", "CurrentDateTime", "EndDate", "Event", "Event.Name",
                          "Event.StartDateTime", "Event.Status"]

# Longest version text the init log accepts (declared STRING(14)).
VERSION_MAX_LENGTH = 14

LANDING = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("target_log", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("current_datetime", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_description", T.StringType()),
    T.StructField("event_start", T.StringType()),
    T.StructField("event_end", T.StringType()),
    T.StructField("event_status", T.StringType()),
    T.StructField("event_traceback", T.StringType()),
    T.StructField("details", T.StringType()),
])

DAY_INTERVALS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
])

JOB_SALARY = T.StructType([
    T.StructField("job_title", T.StringType()),
    T.StructField("salary", T.LongType()),
])

# Types of the seeds' CSV columns that are not text.
SEED_TYPES = {"day_intervals": {}, "job_salary": {"salary": "bigint"}}

# Steps that get a column of their own in the step matrix, in column order.
MATRIX_STEPS = ["INITIALIZATION_EVENT", "FIRST_EVENT", "MIDDLE_EVENT", "LAST_EVENT"]
