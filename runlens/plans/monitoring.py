"""Operational monitoring over the logs and the run overview.

Three families:

* run summaries built on the run overview's statuses (lost runs, counts per
  feed, outcomes per day, percentiles, outliers, instance history, changes
  between two evaluation times);
* audits of the raw logs (duplicates, orphans, renames, conflicts, late or
  future rows, unknown statuses, required fields);
* step-level statistics (durations, retries, stuck steps, transitions,
  failure signatures, loaded row totals, details keys).

All of them aggregate with ``groupBy`` (partial aggregation before the
shuffle) or rank within a run (``Id`` key), so no single task receives an
unbounded share of the data unless a result is defined over one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions import columns as C
from runlens.functions import jsontext as J
from runlens.functions import status as S
from runlens.operators import relational as R
from runlens.operators import stats as ST

KNOWN_STATUSES = ["start", "success", "fail"]


# --------------------------------------------------------------------------
# shared shapes
# --------------------------------------------------------------------------

def flat_reports(log: DataFrame, name: str, distinct: bool = False) -> DataFrame:
    """The fields every log has, flattened, with the log's short name.

    ``distinct`` removes exact duplicate deliveries (equal report and storage time).
    """
    if distinct:
        log = log.dropDuplicates()
    return log.select(
        F.lit(name).alias("log"),
        F.col("StructField.Id").alias("Id"),
        F.col("StructField.Name").alias("Name"),
        F.col("StructField.CurrentDateTime").alias("CurrentDateTime"),
        F.col("StructField.EndDate").alias("EndDate"),
        F.col("StructField.Event").alias("Event"),
        F.col("StructField.Details").alias("Details"),
        F.col("timestamp"),
    )


def both_logs(init_log: DataFrame, exec_log: DataFrame, distinct: bool = False) -> DataFrame:
    return flat_reports(init_log, "init", distinct).unionByName(flat_reports(exec_log, "exec", distinct))


def storage_lag_seconds(stored: str = "timestamp", written: str = "CurrentDateTime"):
    """Storage time (read as UTC wall time) minus the written time, in seconds."""
    return C.diff_seconds(F.col(stored).cast("timestamp_ntz"), F.col(written))


def _count_if(cond) -> "F.Column":
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def _status_counts(status_col: str = "Status") -> list:
    s = F.col(status_col)
    return [F.count(F.lit(1)).alias("runs"),
            _count_if(s == "success").alias("success"),
            _count_if(s == "fail").alias("fail"),
            _count_if(s == "progress").alias("progress"),
            _count_if(s == "lost").alias("lost"),
            _count_if(s.isNull()).alias("unknown")]


# --------------------------------------------------------------------------
# summaries of the run overview
# --------------------------------------------------------------------------

def lost_runs(runs: DataFrame, as_of) -> DataFrame:
    """Runs whose status is lost, with what they last reported and how long they are silent."""
    last = F.coalesce(F.col("LatestEvent.EndDateTime"), F.col("LatestEvent.StartDateTime"))
    return (runs.where(F.col("Status") == "lost")
            .select("Id", "Name", "Version",
                    F.col("LatestEvent.Name").alias("last_step"),
                    F.col("LatestEvent.Status").alias("last_status"),
                    F.col("LatestEvent.StartDateTime").alias("last_start"),
                    F.timestamp_diff("SECOND", last, C.as_of_literal(as_of)).cast("long")
                    .alias("silent_seconds")))


def feed_status_counts(runs: DataFrame) -> DataFrame:
    """Runs per status for each (Name, Version); NULL names or versions form their own groups."""
    return runs.groupBy("Name", "Version").agg(*_status_counts())


def daily_run_outcomes(runs: DataFrame) -> DataFrame:
    """Runs per status for each feed and day of the run's header time."""
    return (runs.withColumn("day", F.to_date("CurrentDateTime"))
            .groupBy("Name", "day").agg(*_status_counts()))


def run_duration_percentiles(runs: DataFrame) -> DataFrame:
    """Exact duration percentiles per (Name, Version) over runs that succeeded or failed."""
    done = (runs.where(F.col("Status").isin("success", "fail"))
            .withColumn("__d", C.interval_seconds("PipelineDuration")))
    out = ST.exact_quantiles(done, ["Name", "Version"], "__d",
                             {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}, count_alias="runs")
    return out.select("Name", "Version", "runs", "p50_s", "p90_s", "p99_s")


def version_outcomes(runs: DataFrame) -> DataFrame:
    """First and last run, run count and failure rate of each feed version."""
    return (runs.groupBy("Name", "Version")
            .agg(F.min("CurrentDateTime").alias("first_run"),
                 F.max("CurrentDateTime").alias("last_run"),
                 F.count(F.lit(1)).alias("runs"),
                 _count_if(F.col("Status") == "fail").alias("failed"))
            .withColumn("fail_rate", F.col("failed").cast("double") / F.col("runs")))


def top_failing_feeds(runs: DataFrame, k: int = 20) -> DataFrame:
    """The k feeds with most failed runs; ties by name in code-point order."""
    per_feed = (runs.where(F.col("Name").isNotNull())
                .groupBy("Name")
                .agg(_count_if(F.col("Status") == "fail").alias("failed"),
                     F.count(F.lit(1)).alias("runs")))
    order = [F.col("failed").desc(), F.col("__name_bytes").asc()]
    top = (per_feed.withColumn("__name_bytes", F.encode("Name", "UTF-8").cast("binary"))
           .orderBy(*order).limit(k))
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "Name", "failed", "runs"))


def duration_outliers(runs: DataFrame, min_runs: int = 20, threshold: float = 3.5) -> DataFrame:
    """Runs whose duration has a robust z-score (median and MAD) above the threshold."""
    keys = ["Name", "Version"]
    timed = (runs.where(F.col("PipelineDuration").isNotNull())
             .select("Id", "Name", "Version",
                     C.interval_seconds("PipelineDuration").alias("duration_s")))
    med = (ST.exact_median(timed, keys, "duration_s", "median_s")
           .where(F.col("median_s_n") >= min_runs)
           .select(F.col("Name").alias("__n"), F.col("Version").alias("__v"), "median_s"))
    dev = (timed.join(med, [F.col("Name").eqNullSafe(F.col("__n")),
                            F.col("Version").eqNullSafe(F.col("__v"))], "inner")
           .select("Id", "Name", "Version", "duration_s", "median_s",
                   F.abs(F.col("duration_s") - F.col("median_s")).alias("abs_dev")))
    mad = ST.exact_median(dev, keys, "abs_dev", "mad").select(
        F.col("Name").alias("__n"), F.col("Version").alias("__v"), "mad")
    scored = (dev.join(mad, [dev["Name"].eqNullSafe(F.col("__n")),
                             dev["Version"].eqNullSafe(F.col("__v"))], "inner")
              .withColumn("score", F.when(F.col("mad") != 0,
                                          F.lit(0.6745) * (F.col("duration_s") - F.col("median_s"))
                                          / F.col("mad"))))
    return (scored.where(F.abs(F.col("score")) > threshold)
            .select("Id", "Name", "Version", "duration_s", "median_s", "score"))


def instance_history(runs: DataFrame) -> DataFrame:
    """Per feed instance: runs, successes, first and last run and the newest run's status."""
    newest = F.struct(F.col("CurrentDateTime"), F.col("Id"))
    return (runs.groupBy("Name", "Version", "EndDate")
            .agg(F.count(F.lit(1)).alias("runs"),
                 _count_if(F.col("Status") == "success").alias("successes"),
                 F.min("CurrentDateTime").alias("first_run"),
                 F.max("CurrentDateTime").alias("last_run"),
                 F.max_by(F.col("Status"), newest).alias("last_status")))


def status_changes_between(runs: DataFrame, as_of_1, as_of_2, terminal: str = "LAST_EVENT",
                           timeout_s: int = 300) -> DataFrame:
    """Runs whose status differs between two evaluation times (NULL is a value of its own)."""
    before = S.classify_run("LatestEvent", as_of_1, terminal, timeout_s)
    after = S.classify_run("LatestEvent", as_of_2, terminal, timeout_s)
    return (runs.select("Id", "Name", "Version", before.alias("status_before"),
                        after.alias("status_after"))
            .where(~F.col("status_before").eqNullSafe(F.col("status_after"))))


# --------------------------------------------------------------------------
# audits of the raw logs
# --------------------------------------------------------------------------

def failed_runs_report(events: DataFrame) -> DataFrame:
    """Every failed step report of runs with a header, once per (run, step, start)."""
    failed = events.where(F.col("Event.Status") == "fail").select(
        "Id", F.col("ExecutionName").alias("feed"), "Version",
        F.col("Event.Name").alias("step"), F.col("Event.StartDateTime").alias("started"),
        F.col("Event.EndDateTime").alias("ended"), F.col("Event.Traceback").alias("traceback"))
    # Among differing reports of one attempt keep the latest-ending one (then the greatest traceback).
    pick = F.struct(F.coalesce(F.col("ended"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")),
                    F.coalesce(F.col("traceback"), F.lit("")))
    return (failed.groupBy("Id", "step", "started")
            .agg(F.max_by(F.struct("feed", "Version", "ended", "traceback"), pick).alias("__r"))
            .select("Id", "__r.feed", "__r.Version", "step", "started", "__r.ended", "__r.traceback"))


def reversed_date_ranges(init_log: DataFrame) -> DataFrame:
    """Distinct init headers whose fetch range is reversed, with the reversal in days."""
    s = "StructField"
    return (init_log.where(F.col(f"{s}.StartDate") > F.col(f"{s}.EndDate"))
            .select(F.col(f"{s}.Id").alias("Id"), F.col(f"{s}.Name").alias("Name"),
                    F.col(f"{s}.Version").alias("Version"), F.col(f"{s}.StartDate").alias("StartDate"),
                    F.col(f"{s}.EndDate").alias("EndDate"))
            .distinct()
            .withColumn("days", F.datediff("StartDate", "EndDate").cast("int")))


def _distinct_with_null(c: str):
    return (F.countDistinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).cast("long")


def header_conflicts(init_log: DataFrame) -> DataFrame:
    """Runs whose init rows disagree on name, version or dates (NULL counts as a value)."""
    flat = init_log.select("StructField.Id", "StructField.Name", "StructField.Version",
                           "StructField.StartDate", "StructField.EndDate")
    counts = flat.groupBy("Id").agg(_distinct_with_null("Name").alias("names"),
                                    _distinct_with_null("Version").alias("versions"),
                                    _distinct_with_null("StartDate").alias("start_dates"),
                                    _distinct_with_null("EndDate").alias("end_dates"))
    return counts.where((F.col("names") > 1) | (F.col("versions") > 1) | (F.col("start_dates") > 1)
                        | (F.col("end_dates") > 1))


def orphan_exec_runs(init_log: DataFrame, exec_log: DataFrame) -> DataFrame:
    """Exec-log runs that have no init report, so no report shows them."""
    init_ids = init_log.select(F.col("StructField.Id").alias("Id"))
    execs = exec_log.select(F.col("StructField.Id").alias("Id"), F.col("StructField.Name").alias("Name"),
                            F.col("StructField.CurrentDateTime").alias("CurrentDateTime"))
    orphans = execs.join(init_ids, "Id", "left_anti")
    return orphans.groupBy("Id").agg(
        F.min_by("Name", F.struct(F.col("CurrentDateTime"), F.coalesce(F.col("Name"), F.lit("")))).alias("Name"),
        F.count(F.lit(1)).alias("exec_rows"),
        F.min("CurrentDateTime").alias("first_seen"),
        F.max("CurrentDateTime").alias("last_seen"))


def renamed_runs(exec_log: DataFrame, headers: DataFrame) -> DataFrame:
    """(run, exec name) pairs whose exec name differs from the header name."""
    execs = exec_log.select(F.col("StructField.Id").alias("Id"), F.col("StructField.Name").alias("exec_name"))
    named = execs.join(headers.select("Id", F.col("ExecutionName").alias("header_name")), "Id", "inner")
    return (named.where(~F.col("exec_name").eqNullSafe(F.col("header_name")))
            .groupBy("Id", "header_name", "exec_name").agg(F.count(F.lit(1)).alias("rows"))
            .select("Id", "header_name", "exec_name", "rows"))


def duplicate_log_rows(log: DataFrame, name: str) -> DataFrame:
    """Deliveries of the same report: exact copies and re-sends with another storage time."""
    pairs = log.groupBy("StructField", "timestamp").agg(F.count(F.lit(1)).alias("__rows"))
    reports = pairs.groupBy("StructField").agg(F.count(F.lit(1)).alias("__pairs"),
                                               F.sum("__rows").alias("__rows"))
    totals = reports.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("rows"),
                         F.count(F.lit(1)).cast("long").alias("distinct_reports"),
                         F.coalesce(F.sum("__pairs"), F.lit(0)).cast("long").alias("__pairs"))
    return totals.select(F.lit(name).alias("log"), "rows", "distinct_reports",
                         (F.col("rows") - F.col("__pairs")).alias("exact_extra"),
                         (F.col("__pairs") - F.col("distinct_reports")).alias("resent_extra"))


def future_dated_events(reports: DataFrame, as_of) -> DataFrame:
    """Reports stamped later than the evaluation time (a fast clock)."""
    t = C.as_of_literal(as_of)
    latest = F.greatest(F.col("CurrentDateTime"), F.col("Event.StartDateTime"), F.col("Event.EndDateTime"))
    return (reports.where(latest > t)
            .select("log", "Id", "Name", "CurrentDateTime",
                    F.timestamp_diff("SECOND", t, latest).cast("long").alias("ahead_seconds")))


def late_rows_report(reports: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Per log and day written: rows, rows stored later than the threshold, rows without a storage time."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("CurrentDateTime"), F.col("timestamp").cast("timestamp_ntz"))
    return (reports.withColumn("__lag_us", lag_us)
            .groupBy("log", F.to_date("CurrentDateTime").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 _count_if(F.col("__lag_us") > F.lit(threshold_s * 1_000_000)).alias("late_rows"),
                 _count_if(F.col("timestamp").isNull()).alias("no_time"),
                 F.max("__lag_us").alias("__max_lag_us"))
            .withColumn("max_lag_seconds", (F.col("__max_lag_us") / F.lit(1_000_000)).cast("long"))
            .drop("__max_lag_us"))


def ingestion_lag_stats(reports: DataFrame) -> DataFrame:
    """Exact storage-lag percentiles per log and day written."""
    lagged = (reports.where(F.col("timestamp").isNotNull())
              .withColumn("day", F.to_date("CurrentDateTime"))
              .withColumn("__lag", storage_lag_seconds()))
    out = ST.exact_quantiles(lagged, ["log", "day"], "__lag", {"p50_s": 0.5, "p99_s": 0.99},
                             count_alias="rows", extras=[F.max("__lag").alias("max_s")])
    return out.select("log", "day", "rows", "p50_s", "p99_s", "max_s")


def hourly_log_volume(reports: DataFrame, late_s: int = 3600) -> DataFrame:
    """Rows, runs and late rows per log and storage hour (one NULL hour for unstamped rows)."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("CurrentDateTime"), F.col("timestamp").cast("timestamp_ntz"))
    return (reports.groupBy("log", F.date_trunc("hour", F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("Id").alias("runs"),
                 _count_if(lag_us > F.lit(late_s * 1_000_000)).alias("late")))


def unknown_statuses(reports: DataFrame) -> DataFrame:
    """Rows and runs per raw status value outside start/success/fail (NULL included)."""
    status = F.col("Event.Status")
    return (reports.where(status.isNull() | ~status.isin(*KNOWN_STATUSES))
            .groupBy("log", status.alias("status"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("Id").alias("runs")))


def null_required_fields(log: DataFrame, name: str, required: list[str]) -> DataFrame:
    """Rows with a NULL in a declared-required field, naming the fields (sorted)."""
    flags = [F.when(F.col(f"StructField.{p}").isNull(), F.lit(p)) for p in required]
    fields = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return (log.select(F.lit(name).alias("log"), F.col("StructField.Id").alias("Id"),
                       F.col("StructField.CurrentDateTime").alias("CurrentDateTime"),
                       fields.alias("fields"))
            .where(F.size("fields") > 0))


def duplicate_run_ids(reports: DataFrame) -> DataFrame:
    """Run ids carried by more than one row of a log."""
    return (reports.where(F.col("Id").isNotNull())
            .groupBy("log", "Id").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def forbidden_name_rows(init_log: DataFrame, forbidden: str = "Wrong Name") -> DataFrame:
    """Init rows carrying the forbidden feed name (exact text)."""
    return (init_log.where(F.col("StructField.Name") == F.lit(forbidden))
            .select(F.col("StructField.Id").alias("Id"), F.col("StructField.Name").alias("Name"),
                    F.col("StructField.CurrentDateTime").alias("CurrentDateTime"), "timestamp"))


def overlapping_step_ranges(exec_log: DataFrame) -> DataFrame:
    """Finished step reports of a run that are empty or overlap or touch the next one."""
    done = (exec_log.dropDuplicates()
            .where(F.col("StructField.Event.EndDateTime").isNotNull())
            .select(F.col("StructField.Id").alias("Id"), F.col("StructField.Event.Name").alias("step"),
                    F.col("StructField.Event.StartDateTime").alias("start"),
                    F.col("StructField.Event.EndDateTime").alias("end")))
    following = R.collect_next(done, ["Id"], [F.col("start").asc(), F.col("end").asc()], F.col("start"),
                               "__following", 1)
    nxt = following.withColumn("next_start", F.try_element_at(F.col("__following"), F.lit(1)))
    bad = (F.col("start") >= F.col("end")) | (F.col("next_start").isNotNull()
                                              & (F.col("end") >= F.col("next_start")))
    return nxt.where(bad).select("Id", "step", "start", "end", "next_start")


# --------------------------------------------------------------------------
# step statistics
# --------------------------------------------------------------------------

def step_attempts(reports: DataFrame) -> DataFrame:
    """Finished step attempts (run, step, start) with their latest end, duration and feed name.

    Exact duplicate rows count once; when an attempt has several outcome
    reports the latest end is used and the feed name is that report's (the
    greatest name among reports with that end).
    """
    done = reports.where(F.col("Event.EndDateTime").isNotNull())
    attempts = done.groupBy("Id", F.col("Event.Name").alias("step"),
                            F.col("Event.StartDateTime").alias("started")).agg(
        F.max("Event.EndDateTime").alias("ended"),
        F.max_by("Name", F.struct(F.col("Event.EndDateTime"), F.coalesce(F.col("Name"), F.lit("")))).alias("Name"))
    return attempts.withColumn("duration_s", C.diff_seconds("ended", "started"))


def step_duration_stats(attempts: DataFrame) -> DataFrame:
    """Exact duration statistics per feed and step over finished attempts."""
    out = ST.exact_quantiles(attempts, ["Name", "step"], "duration_s",
                             {"median_s": 0.5, "p95_s": 0.95}, count_alias="attempts",
                             extras=[F.min("duration_s").alias("min_s"), F.max("duration_s").alias("max_s"),
                                     (F.sum(F.col("duration_s") * F.col("weight")) / F.sum("weight")).alias("mean_s")])
    return out.select("Name", "step", "attempts", "min_s", "max_s", "mean_s", "median_s", "p95_s")


def approx_step_duration_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate duration quantiles per feed and step (rank error at most 1/accuracy)."""
    q = ST.approx_quantiles(F.col("duration_s"), [0.5, 0.9, 0.99], accuracy)
    return (attempts.groupBy("Name", "step")
            .agg(F.count(F.lit(1)).alias("attempts"), q.alias("__q"))
            .select("Name", "step", "attempts", F.col("__q")[0].alias("p50_s"),
                    F.col("__q")[1].alias("p90_s"), F.col("__q")[2].alias("p99_s")))


def step_retries(exec_reports: DataFrame) -> DataFrame:
    """Steps started more than once within a run, with the newest report's status."""
    newest = F.struct(F.col("Event.StartDateTime"), F.col("Event.EndDateTime"),
                      F.coalesce(F.col("Event.Status"), F.lit("")))
    return (exec_reports.groupBy("Id", F.col("Event.Name").alias("step"))
            .agg(F.countDistinct("Event.StartDateTime").alias("attempts"),
                 F.max_by(F.col("Event.Status"), newest).alias("final_status"))
            .where(F.col("attempts") >= 2))


def stuck_steps(exec_reports: DataFrame, as_of, timeout_s: int = 3600) -> DataFrame:
    """Step attempts with a start report, no outcome report and a start older than the timeout."""
    t = C.as_of_literal(as_of)
    per_attempt = exec_reports.groupBy("Id", F.col("Event.Name").alias("step"),
                                       F.col("Event.StartDateTime").alias("started")).agg(
        _count_if(F.col("Event.Status") == "start").alias("__starts"),
        _count_if(F.col("Event.EndDateTime").isNotNull()).alias("__ends"),
        F.min(F.when(F.col("Event.Status") == "start", F.col("Name"))).alias("Name"))
    waited_us = F.timestamp_diff("MICROSECOND", F.col("started"), t)
    return (per_attempt.where((F.col("__starts") > 0) & (F.col("__ends") == 0)
                              & (waited_us > F.lit(timeout_s * 1_000_000)))
            .select("Id", "Name", "step", "started",
                    F.timestamp_diff("SECOND", F.col("started"), t).cast("long").alias("waited_seconds")))


def step_transition_counts(exec_log: DataFrame) -> DataFrame:
    """How often each (step, outcome) is followed by each next (step, outcome) within a run."""
    done = (exec_log.dropDuplicates()
            .where(F.col("StructField.Event.EndDateTime").isNotNull())
            .select(F.col("StructField.Id").alias("Id"), F.col("StructField.Event.Name").alias("step"),
                    F.col("StructField.Event.Status").alias("status"),
                    F.col("StructField.Event.StartDateTime").alias("start"),
                    F.col("StructField.Event.EndDateTime").alias("end")))
    order = [F.col("end").asc(), F.col("start").asc(), F.col("step").asc(), F.col("status").asc()]
    nxt = F.struct(F.col("step").alias("step"), F.col("status").alias("status"))
    following = R.collect_next(done, ["Id"], order, nxt, "__following", 1)
    pairs = (following.where(F.size("__following") == 1)
             .withColumn("to_step", F.col("__following")[0]["step"])
             .withColumn("to_status", F.col("__following")[0]["status"]))
    return (pairs.groupBy(F.col("step").alias("from_step"), F.col("status").alias("from_status"),
                          "to_step", "to_status")
            .agg(F.count(F.lit(1)).alias("count")))


def last_nonblank_line(text):
    strip = r"^[\s\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{1C}-\x{1F}\x{85}\p{Z}]+$"
    lines = F.transform(F.split(text, "\n"), lambda ln: F.regexp_replace(ln, strip, ""))
    kept = F.filter(lines, lambda ln: ln != "")
    return F.try_element_at(kept, F.lit(-1))


def traceback_signatures(reports: DataFrame) -> DataFrame:
    """Failures grouped by the last non-blank traceback line, across feeds."""
    failures = (reports.where((F.col("Event.Status") == "fail") & (F.col("Event.Traceback") != ""))
                .withColumn("signature", last_nonblank_line(F.col("Event.Traceback")))
                .where(F.col("signature").isNotNull()))
    return failures.groupBy("signature").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("Id").alias("runs"),
        F.countDistinct("Name").alias("feeds"), F.min("CurrentDateTime").alias("first_seen"),
        F.max("CurrentDateTime").alias("last_seen"))


def details_key_profile(reports: DataFrame) -> DataFrame:
    """Top-level keys of the details documents with their JSON value types, per log."""
    v = J.parse_details(F.col("Details"))
    kind = J.json_type(v)
    parsed = reports.select("log", v.alias("__v"), kind.alias("__kind"))
    objects = (reports.where(kind == "object")
               .select("log", F.explode(F.from_json("Details", "map<string,variant>")).alias("key", "__value"))
               .select("log", "key", J.json_type(F.col("__value")).alias("type")))
    others = (parsed.where(F.col("__kind").isNull() | (F.col("__kind") != "object"))
              .select("log", F.lit("<none>").alias("key"),
                      F.coalesce(F.col("__kind"), F.lit("missing")).alias("type")))
    return (objects.unionByName(others)
            .groupBy("log", "key", "type").agg(F.count(F.lit(1)).alias("rows")))


def loaded_row_totals(exec_log: DataFrame) -> DataFrame:
    """Rows loaded per feed and fetch end date, from the successful final steps' details."""
    final = (exec_log.dropDuplicates()
             .where((F.col("StructField.Event.Status") == "success")
                    & F.col("StructField.Event.Name").isin("LAST_EVENT", "FINAL_EVENT"))
             .select(F.col("StructField.Name").alias("Name"), F.col("StructField.EndDate").alias("EndDate"),
                     F.coalesce(J.json_number("StructField.Details", "$.rows"),
                                J.json_number("StructField.Details", "$.rows.inserted")).alias("__loaded")))
    return final.groupBy("Name", "EndDate").agg(
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum("__loaded"), F.lit(0)).cast("long").alias("loaded_rows"),
        _count_if(F.col("__loaded").isNull()).alias("unknown"))


def failure_heavy_hitters(reports: DataFrame, k: int = 199, min_share: float = 0.005) -> DataFrame:
    """Feeds with the most failure reports from a Misra-Gries summary.

    With k counters every estimate is at most N/(k+1) below the true count
    (N failure reports), so k=199 keeps the error within 0.5% of N; every name
    above 1% of N is reported, plus possibly some above 0.5%.
    """
    fails = reports.where(F.col("Event.Status") == "fail").select("Name")
    summary = ST.heavy_hitters(fails, "Name", k)
    return (summary.where(F.col("est") > F.col("total") * F.lit(min_share))
            .select("Name", F.col("est").alias("est_failures")))


def approx_distinct_runs_per_feed_day(exec_reports: DataFrame, lg_nom_entries: int = 12) -> DataFrame:
    """Exact rows and estimated distinct runs per feed and day of the report time."""
    return (exec_reports.groupBy("Name", F.to_date("CurrentDateTime").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.theta_sketch_agg(F.col("Id"), lg_nom_entries).alias("__sketch"))
            .select("Name", "day", "rows",
                    F.least(F.round(F.theta_sketch_estimate("__sketch")).cast("long"), F.col("rows"))
                    .alias("runs_est")))


def approx_ingestion_lag_quantiles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate storage-lag quantiles per log and hour written (rank error at most 1/accuracy)."""
    lagged = (reports.where(F.col("timestamp").isNotNull())
              .withColumn("__lag", storage_lag_seconds()))
    q = ST.approx_quantiles(F.col("__lag"), [0.5, 0.99], accuracy)
    return (lagged.groupBy("log", F.date_trunc("hour", F.col("CurrentDateTime")).cast("timestamp_ntz")
                           .alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
            .select("log", "hour", "rows", F.col("__q")[0].alias("p50_s"), F.col("__q")[1].alias("p99_s")))


def feed_freshness(runs: DataFrame, as_of) -> DataFrame:
    """Per feed: its newest successful run, the last date it fetched, how far that lags, and runs since.

    ``days_behind`` is the evaluation date minus the latest end date fetched
    by a successful run; ``runs_since_success`` counts the feed's runs
    written after its newest success (all runs when it never succeeded).
    """
    success = F.coalesce(F.col("Status") == "success", F.lit(False))
    fetched_end = F.when(success & (F.col("StartDate") <= F.col("EndDate")), F.col("EndDate"))
    per_feed = runs.groupBy("Name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max_by(F.when(success, F.col("Id")), F.when(success, F.struct("CurrentDateTime", "Id")))
        .alias("last_success_id"),
        F.max(F.when(success, F.col("CurrentDateTime"))).alias("last_success_at"),
        F.max(fetched_end).alias("last_fetched_date"))
    marks = per_feed.select(F.col("Name").alias("__n"), F.col("last_success_at").alias("__t"))
    since = (runs.join(marks, F.col("Name").eqNullSafe(F.col("__n")), "inner")
             .groupBy(F.col("__n").alias("__sn"))
             .agg(F.count_if(F.col("__t").isNull() | (F.col("CurrentDateTime") > F.col("__t")))
                  .cast("long").alias("runs_since_success")))
    today = F.to_date(C.as_of_literal(as_of))
    return (per_feed.join(since, F.col("Name").eqNullSafe(F.col("__sn")), "left")
            .select("Name", "runs", "last_success_id", "last_success_at", "last_fetched_date",
                    F.datediff(today, F.col("last_fetched_date")).alias("days_behind"),
                    F.coalesce(F.col("runs_since_success"), F.lit(0)).cast("long").alias("runs_since_success")))


def run_timeline(reports: DataFrame) -> DataFrame:
    """Per run, its step attempts in start order, with outcome, duration and the gap to the previous one.

    One row per attempt (run, step, start), numbered within the run by start
    time (then step name).  The outcome is the status of the attempt's
    latest-ending report.  The numbering uses a distributed rank, and the
    previous attempt is found by an equi-join on (run, number - 1), so a run
    with very many attempts is never gathered into one task or one array.
    """
    attempts = (reports.groupBy("Id", F.col("Event.Name").alias("step"),
                                F.col("Event.StartDateTime").alias("started"))
                .agg(F.max("Event.EndDateTime").alias("ended"),
                     F.max_by(F.col("Event.Status"),
                              F.struct(F.col("Event.EndDateTime"),
                                       F.coalesce(F.col("Event.Status"), F.lit("")))).alias("outcome")))
    numbered = (ST.rank_within(attempts, ["Id"], [F.col("started").asc_nulls_last(),
                                                  F.col("step").asc_nulls_last()])
                .withColumnRenamed("__rank", "attempt_no").drop("__n"))
    previous = numbered.select(F.col("Id").alias("__pid"), (F.col("attempt_no") + 1).alias("__next"),
                               F.col("ended").alias("__prev_end"))
    joined = numbered.join(previous, (F.col("Id") == F.col("__pid")) & (F.col("attempt_no") == F.col("__next")),
                           "left")
    return joined.select("Id", F.col("attempt_no").cast("long"), "step", "started", "ended", "outcome",
                         C.diff_seconds("ended", "started").alias("duration_s"),
                         C.diff_seconds("started", "__prev_end").alias("gap_s"))
