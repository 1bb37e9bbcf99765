"""The status reports: run headers, first executions, the event log, the step
matrix, the instance status and the run overview.

Each function takes raw log DataFrames (as read by
:mod:`runlens.sources.logs`) or the event log, plus the evaluation time
``as_of`` that replaces the wall clock, and returns a lazy DataFrame.

Partitioning: every per-run computation is keyed by ``Id``.  The header side
and the event side are both hash-partitioned on ``Id`` by their windows, so
the header join and all later per-run windows reuse one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions import columns as C
from runlens.functions import jsontext as J
from runlens.functions import status as S
from runlens.operators import relational as R
from runlens.schemas import MATRIX_STEPS

HEADER_COLUMNS = ["Id", "CurrentDatetime", "ExecutionName", "Version", "StartDate", "EndDate"]

# Reports with equal start and end times are ordered by these fields (descending), so that the choice
# of "newest report" does not depend on partitioning. The wide texts decide last: summaries, which
# show none of them, order by the narrow fields alone and need not read them.
STATUS_TIEBREAK = ["Event.Status", "Event.Name", "Name"]
EVENT_TIEBREAK = [*STATUS_TIEBREAK, "Event.Traceback", "Event.Description", "Details"]

# Init reports written at the same time are ordered by these fields (ascending) when picking a header.
HEADER_TIEBREAK = ["Name", "Version", "StartDate", "EndDate"]


def run_headers(init_log: DataFrame) -> DataFrame:
    """One header per run: the run's earliest init report, flattened.

    Ties on the earliest time resolve to any one row.
    """
    flat = R.project_nested(init_log, {
        "Id": "StructField.Id",
        "CurrentDatetime": "StructField.CurrentDateTime",
        "ExecutionName": "StructField.Name",
        "Version": "StructField.Version",
        "StartDate": "StructField.StartDate",
        "EndDate": "StructField.EndDate",
    })
    order = [F.col(c).asc_nulls_last() for c in ["CurrentDatetime", "ExecutionName", "Version", "StartDate",
                                                   "EndDate"]]
    return R.earliest_per_key(flat, ["Id"], order)


def first_executions(exec_log: DataFrame) -> DataFrame:
    """One row per run of the exec log: its earliest report and that report's event."""
    flat = R.project_nested(exec_log, {
        "Id": "StructField.Id",
        "ExecutionName": "StructField.Name",
        "EndDate": "StructField.EndDate",
        "CurrentDatetime": "StructField.CurrentDateTime",
        "Event": "StructField.Event",
    })
    order = [F.col(c).asc_nulls_last() for c in ["CurrentDatetime", "ExecutionName", "EndDate", "Event.Status",
                                                   "Event.EndDateTime", "Event.Traceback", "Event.Description"]]
    return R.earliest_per_key(flat, ["Id"], order)


def _reports(log: DataFrame) -> DataFrame:
    return R.project_nested(log, {
        "Id": "StructField.Id",
        "Name": "StructField.Name",
        "Event": "StructField.Event",
        "Details": "StructField.Details",
    })


def event_log(init_log: DataFrame, exec_log: DataFrame) -> DataFrame:
    """Every report of both logs whose run has a header, with the header attached.

    The union is written first and joined once; duplicates are kept (a bag).
    ``Name`` is the report's own name, which may differ from the header's
    ``ExecutionName``.
    """
    reports = R.union_logs(_reports(init_log), _reports(exec_log))
    joined = R.attach_header(reports, run_headers(init_log), "Id")
    return joined.select(*HEADER_COLUMNS, "Name", "Event", "Details")


def newest_key(ties=EVENT_TIEBREAK, prefix: str = ""):
    """Ordering struct whose maximum is the newest report (same order as ``newest_first``)."""
    return F.struct(*[F.col(f"{prefix}{f}").alias(f"k{i}")
                      for i, f in enumerate(["Event.StartDateTime", "Event.EndDateTime", *ties])])


def step_matrix(events: DataFrame, as_of, steps=MATRIX_STEPS, timeout_s: int = 600) -> DataFrame:
    """One row per (run, reported name) with one status column per listed step.

    ``ErrorMessage`` is the step name of the run's latest-ending report and
    ``PipelineExecutionDuration`` runs from the header time to the newest
    report's end (or ``as_of`` while open).  Both are computed over all of a
    run's reports before the newest report per step is kept.

    The logs are reduced once, by a partial (map-side) aggregation per (run,
    step): the step's newest report, whose fields are their own ordering key,
    and its latest end.  The per-run values then come from a window over that
    small table (a few rows per run), so a run with very many reports is never
    sorted in one task and the logs are read once.  Long texts are neither
    read nor moved.
    """
    # Within a step, the order of STATUS_TIEBREAK; the other fields follow.
    newest = F.struct("Event.StartDateTime", "Event.EndDateTime", "Event.Status", "Name", "Version", "StartDate",
                      "EndDate", "CurrentDatetime")
    per_step = (events.groupBy("Id", F.col("Event.Name").alias("__step"))
                .agg(F.max(newest).alias("__r"), F.max("Event.EndDateTime").alias("__end")))
    run = Window.partitionBy("Id")
    staged = (per_step
              .withColumn("ErrorMessage", F.max(F.struct("__end", "__step")).over(run)["__step"])
              .withColumn("__newest_end", F.max(F.struct("__r.StartDateTime", "__r.EndDateTime")).over(run)["EndDateTime"])
              .select("Id", "__step", "__r.Name", "__r.Version", "__r.StartDate", "__r.EndDate", "__r.CurrentDatetime",
                      F.struct("__r.Status", "__r.StartDateTime").alias("Event"), "ErrorMessage", "__newest_end")
              .withColumn("PipelineExecutionDuration", C.elapsed("CurrentDatetime", "__newest_end", as_of))
              .withColumn("__label", S.classify_step("Event", as_of, timeout_s)))
    keys = ["Id", "Name", "Version", "StartDate", "EndDate", "CurrentDatetime", "ErrorMessage",
            "PipelineExecutionDuration"]
    pivoted = R.pivot_steps(staged, keys, "__step", "__label", steps)
    return pivoted.select("Id", "Name", "Version", "StartDate", "EndDate",
                          F.col("CurrentDatetime").alias("CurrentDateTime"), "ErrorMessage",
                          "PipelineExecutionDuration", *steps)


INSTANCE_STATUS_FIELDS = ["Id", "CurrentDateTime", "PipelineExecutionDuration", "LatestPipeline",
                          "LatestEventName", "LatestEventEndDateTime", "LatestTraceback", "FinalStatus"]


def instance_status(events: DataFrame, as_of, terminal: str = "FINAL_EVENT", start_min: int = 1,
                    idle_s: int = 100, nested: bool = True) -> DataFrame:
    """Latest report of the newest run of each feed instance (Name, Version, EndDate).

    A report is kept when its run's header time is the greatest in its
    instance (ties all kept) and it is its run's newest report.  Both tests
    see all reports.  The instance maximum is a grouped aggregate (partial,
    map-side) joined back null-safely, instead of a window over the
    instance, so that one busy instance is never sorted in a single task.
    """
    # The run's newest report as a partial aggregation (reduced map-side, never one sorted task per run).
    row = F.struct(*[F.col(c) for c in events.columns])
    newest = events.groupBy(F.col("Id").alias("__id")).agg(F.max_by(row, newest_key()).alias("__r")).select("__r.*")
    inst_max = (events.groupBy("Name", "Version", "EndDate")
                .agg(F.max("CurrentDatetime").alias("__inst_max"))
                .select(F.col("Name").alias("__n"), F.col("Version").alias("__v"),
                        F.col("EndDate").alias("__e"), "__inst_max"))
    cond = [F.col("Name").eqNullSafe(F.col("__n")), F.col("Version").eqNullSafe(F.col("__v")),
            F.col("EndDate").eqNullSafe(F.col("__e"))]
    kept = newest.join(inst_max, cond, "inner").where(F.col("CurrentDatetime") == F.col("__inst_max"))
    fields = [
        F.col("Id"),
        F.col("CurrentDatetime").alias("CurrentDateTime"),
        C.elapsed("CurrentDatetime", "Event.EndDateTime", as_of).alias("PipelineExecutionDuration"),
        F.col("Name").alias("LatestPipeline"),
        F.col("Event.Name").alias("LatestEventName"),
        F.col("Event.EndDateTime").alias("LatestEventEndDateTime"),
        F.col("Event.Traceback").alias("LatestTraceback"),
        S.classify_instance("Event", as_of, terminal, start_min, idle_s).alias("FinalStatus"),
    ]
    if nested:
        return kept.select("Name", "Version", "EndDate", F.struct(*fields).alias("Status"))
    return kept.select("Name", "Version", "EndDate", *fields)


RUN_OVERVIEW_COLUMNS = ["Status", "Id", "CurrentDateTime", "Name", "Version", "StartDate", "EndDate",
                        "Title", "JsonValue", "LatestEvent", "RowCounts",
                        "MoreRecentSuccessfulFetchDates", "PipelineDuration", "parse_id", "CloudRunId",
                        "SurrogateKey"]


def latest_runs(init_log: DataFrame, exec_log: DataFrame, as_of, terminal: str = "LAST_EVENT",
                timeout_s: int = 300, whole: bool = True) -> DataFrame:
    """Per init run: the newest init report's header and details, the newest exec
    report's event and details, the run status and duration.

    This is the core of the run overview without the newer-runs history and
    keys; status summaries build on it directly, with ``whole`` off to leave
    the reports' long texts unread.
    """
    ties = EVENT_TIEBREAK if whole else STATUS_TIEBREAK
    init_latest = R.latest_per_key(init_log.select("StructField.*"), ["Id"],
                                   R.newest_first(tiebreak=ties))
    exec_latest = R.latest_per_key(
        exec_log.select(F.col("StructField.Id").alias("Id"),
                        F.col("StructField.Name").alias("ExecName"),
                        F.col("StructField.Event").alias("ExecEvent"),
                        F.col("StructField.Details").alias("ExecDetails")),
        ["Id"], R.newest_first("ExecEvent.StartDateTime", "ExecEvent.EndDateTime",
                               [f"Exec{c}" for c in ties])).drop("ExecName")
    runs = R.attach_latest(init_latest, exec_latest, "Id")
    latest = F.coalesce(F.col("ExecEvent"), F.col("Event"))
    status = S.classify_run("LatestEvent", as_of, terminal, timeout_s)
    return (runs
            .withColumn("LatestEvent", latest)
            .withColumn("Status", status)
            .withColumn("PipelineDuration",
                        F.when(F.col("Status") == "lost", F.lit(None))
                        .otherwise(C.elapsed("CurrentDateTime", "LatestEvent.EndDateTime", as_of))))


def history_order() -> list:
    """Newest run first within a feed version; equal times ordered by Id descending."""
    return [F.col("CurrentDateTime").desc_nulls_last(), F.col("Id").desc_nulls_last()]


def overview_columns(runs: DataFrame, batch_id: int = 0) -> DataFrame:
    """The run overview's derived columns (title, JSON value, row counts, keys) of latest runs."""
    return (runs
            .withColumn("Title", C.run_title("Id", "StartDate"))
            .withColumn("JsonValue", J.json_scalar("Details", "$.JsonKey"))
            .withColumn("RowCounts", J.json_text("ExecDetails"))
            .withColumn("parse_id", C.extract_id("Name"))
            .withColumn("CloudRunId", C.batch_id_column(batch_id))
            .withColumn("SurrogateKey", C.surrogate_key("Id", "Version")))


def _fetched() -> Column:
    return F.struct(C.date_range("StartDate", "EndDate", F.col("Status") == "success").alias("SuccessfulFetchDates"))


def with_history(overview: DataFrame) -> DataFrame:
    """Add ``MoreRecentSuccessfulFetchDates`` to overview rows (newest first per feed version)."""
    return R.collect_newer(overview, ["Name", "Version"], history_order(), _fetched(),
                           "MoreRecentSuccessfulFetchDates", F.date_trunc("week", "CurrentDateTime"))


def with_history_digest(overview: DataFrame) -> DataFrame:
    """Add ``MoreRecentSuccessfulFetchDates`` as a digest, enough to tell whether the history has changed."""
    return R.digest_newer(overview, ["Name", "Version"], history_order(), _fetched(), "MoreRecentSuccessfulFetchDates")


def with_bounded_history(overview: DataFrame, k: int, partitions: int | None = None) -> DataFrame:
    """Add the fetched dates of the k nearest newer runs of the same feed version, nearest first.

    Built with :func:`runlens.operators.relational.collect_next`, so a busy
    feed version is spread over many tasks instead of being sorted in one.
    """
    order = [F.col("CurrentDateTime").asc_nulls_first(), F.col("Id").asc_nulls_first()]
    return R.collect_next(overview, ["Name", "Version"], order, _fetched(), "MoreRecentSuccessfulFetchDates", k,
                          partitions)


def run_overview_bounded(init_log: DataFrame, exec_log: DataFrame, as_of, k: int = 50, batch_id: int = 0,
                         terminal: str = "LAST_EVENT", timeout_s: int = 300,
                         partitions: int | None = None) -> DataFrame:
    """The run overview whose history holds only the k nearest newer runs, nearest first."""
    runs = latest_runs(init_log, exec_log, as_of, terminal, timeout_s)
    out = with_bounded_history(overview_columns(runs, batch_id), k, partitions)
    return out.select(*RUN_OVERVIEW_COLUMNS)


def run_overview(init_log: DataFrame, exec_log: DataFrame, as_of, batch_id: int = 0,
                 terminal: str = "LAST_EVENT", timeout_s: int = 300, history=with_history) -> DataFrame:
    """The dashboard table: one row per init run.

    ``MoreRecentSuccessfulFetchDates`` lists, newest first, one entry per newer
    run of the same (Name, Version): its fetched dates when it succeeded,
    else ``[]``.  The full history is quadratic in the number of runs of a
    feed version; :func:`run_overview_bounded` keeps the nearest newer runs only.
    To compare overviews, :func:`with_history_digest` as ``history`` is enough.

    The history comes last: Spark keeps whole rows on disk while a Python
    function computes a column of theirs, here the row counts.
    """
    runs = overview_columns(latest_runs(init_log, exec_log, as_of, terminal, timeout_s), batch_id)
    own = [c for c in RUN_OVERVIEW_COLUMNS if c != "MoreRecentSuccessfulFetchDates"]
    return history(runs.select(*own)).select(*RUN_OVERVIEW_COLUMNS)
