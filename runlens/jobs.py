"""Runnable jobs: each reads the tables of a data folder and returns one result.

Every job takes ``(spark, data_dir, **parameters)``.  ``data_dir`` holds the
Parquet tables ``init_log``, ``exec_log``, ``log_landing``, ``day_intervals``
and ``job_salary`` (``<data_dir>/<name>.parquet``).  Jobs that write (sinks,
ingestion, streaming) work below the shared folder named by
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import schemas
from runlens.functions import columns as C
from runlens.plans import audit, checks, dictionary, feeds, fetches, incidents, intake, models, monitoring, publish, release, replay, reports
from runlens.session import DEFAULT_AS_OF, new_work_dir, path_exists, use_utc
from runlens.sources import landing, logs
from runlens.sources import tables as TB
from runlens.sources.store import ReportStore
from runlens.streaming import ingest as stream_ingest
from runlens.streaming import reports as stream_reports


def _logs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return logs.read_init_log(spark, data_dir), logs.read_exec_log(spark, data_dir)


# --- the staging views, the event table and the three reports -------------

def run_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header per run from its earliest init report."""
    use_utc(spark)
    return reports.run_headers(logs.read_init_log(spark, data_dir))


def first_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per exec-log run: its earliest report and event."""
    use_utc(spark)
    return reports.first_executions(logs.read_exec_log(spark, data_dir))


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report of a run with a header, with the header attached."""
    init, execs = _logs(spark, data_dir)
    return reports.event_log(init, execs)


def step_matrix(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per run and reported name, one status column per standard step."""
    init, execs = _logs(spark, data_dir)
    return reports.step_matrix(reports.event_log(init, execs), as_of)


def instance_status(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest report of the newest run of each feed instance, flat columns."""
    init, execs = _logs(spark, data_dir)
    return reports.instance_status(reports.event_log(init, execs), as_of, nested=False)


def run_overview(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, batch_id: int = 0) -> DataFrame:
    """The dashboard table: status, latest event, duration, history and keys per run."""
    init, execs = _logs(spark, data_dir)
    return reports.run_overview(init, execs, as_of, batch_id)


def run_overview_bounded_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                 batch_id: int = 0, k: int = 50) -> DataFrame:
    """The run overview with the history capped at the k nearest newer runs, nearest first."""
    init, execs = _logs(spark, data_dir)
    return reports.run_overview_bounded(init, execs, as_of, k, batch_id).select(
        "Id", "Status", "MoreRecentSuccessfulFetchDates", "PipelineDuration", "SurrogateKey")


# --- summaries of the run overview -----------------------------------------

def _runs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    init, execs = _logs(spark, data_dir)
    return reports.latest_runs(init, execs, as_of, whole=False)


def lost_runs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs whose overview status is lost, with their last report."""
    return monitoring.lost_runs(_runs(spark, data_dir, as_of), as_of)


def feed_status_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs per overview status for each feed version."""
    return monitoring.feed_status_counts(_runs(spark, data_dir, as_of))


def daily_run_outcomes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs per overview status for each feed and day."""
    return monitoring.daily_run_outcomes(_runs(spark, data_dir, as_of))


def run_duration_percentiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact run-duration percentiles per feed version (succeeded or failed runs)."""
    return monitoring.run_duration_percentiles(_runs(spark, data_dir, as_of))


def version_outcomes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First and last run and failure rate of each feed version."""
    return monitoring.version_outcomes(_runs(spark, data_dir, as_of))


def top_failing_feeds(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The k feeds with most failed runs."""
    return monitoring.top_failing_feeds(_runs(spark, data_dir, as_of), k)


def duration_outliers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs with a robust z-score of their duration above 3.5 within their feed version."""
    return monitoring.duration_outliers(_runs(spark, data_dir, as_of))


def instance_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs, successes and the newest run's status per feed instance."""
    return monitoring.instance_history(_runs(spark, data_dir, as_of))


def status_changes_between(spark: SparkSession, data_dir: str, as_of_1="2026-08-29T23:50:00",
                           as_of_2=DEFAULT_AS_OF) -> DataFrame:
    """Runs whose overview status differs between two evaluation times."""
    return monitoring.status_changes_between(_runs(spark, data_dir, as_of_2), as_of_1, as_of_2)


def status_replay(spark: SparkSession, data_dir: str, first="2026-06-01T00:00:00", last=DEFAULT_AS_OF) -> DataFrame:
    """Runs per status as the dashboard showed them at every five-minute refresh."""
    init, execs = _logs(spark, data_dir)
    return replay.status_replay(init, execs, first, last)


def feed_freshness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per feed, its newest success, the last date fetched, the lag in days and runs since."""
    return monitoring.feed_freshness(_runs(spark, data_dir, as_of), as_of)


def date_refetch_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Successful fetches of each date of each feed version."""
    return fetches.date_refetch_counts(_runs(spark, data_dir, as_of))


def fetch_date_coverage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Maximal runs of consecutive dates fetched successfully, per feed."""
    return fetches.fetch_date_coverage(_runs(spark, data_dir, as_of))


def missing_fetch_dates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dates in a feed's range that no successful run fetched."""
    return fetches.missing_fetch_dates(_runs(spark, data_dir, as_of))


def superseded_runs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs whose every date was fetched again by a newer successful run."""
    return fetches.superseded_runs(_runs(spark, data_dir, as_of))


def concurrent_run_peaks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Largest number of simultaneously active runs per feed."""
    return fetches.concurrent_run_peaks(_runs(spark, data_dir, as_of))


def runs_per_day_interval(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs, failures and lost runs per time-of-day band."""
    runs = _runs(spark, data_dir, as_of)
    return fetches.runs_per_day_interval(runs, logs.read_seed_table(spark, data_dir, "day_intervals"))


def duration_shifts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per feed, the run from which on its runs were most clearly slower or faster."""
    return feeds.duration_shifts(_runs(spark, data_dir, as_of))


def feed_outages(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each unbroken series of a feed's failed runs, and the run that ended it."""
    return feeds.feed_outages(_runs(spark, data_dir, as_of))


def co_failing_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of feeds that fail in the same hours, and how much more often than by chance."""
    init, execs = _logs(spark, data_dir)
    return feeds.co_failing_feeds(monitoring.both_logs(init, execs))


def failure_incidents(spark: SparkSession, data_dir: str, gap=dt.timedelta(minutes=5)) -> DataFrame:
    """Failures that belong together, so that each incident gets one ticket."""
    init, execs = _logs(spark, data_dir)
    return incidents.failure_incidents(monitoring.both_logs(init, execs), gap)


def schedule_gaps(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, factor: float = 5.0) -> DataFrame:
    """Times in which a feed was not started for far longer than usual."""
    use_utc(spark)
    return feeds.schedule_gaps(reports.run_headers(logs.read_init_log(spark, data_dir)), as_of, factor)


def lost_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, runs wrongly shown as lost, and the shortest timeout that would make that rare."""
    init, execs = _logs(spark, data_dir)
    return feeds.lost_timeouts(init, execs, reports.run_headers(init))


# --- audits of the raw logs --------------------------------------------------

def failed_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed step report of runs with a header, for triage."""
    init, execs = _logs(spark, data_dir)
    return monitoring.failed_runs_report(reports.event_log(init, execs))


def reversed_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Init headers with a reversed fetch range."""
    use_utc(spark)
    return monitoring.reversed_date_ranges(logs.read_init_log(spark, data_dir))


def header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose init rows disagree on name, version or dates."""
    use_utc(spark)
    return monitoring.header_conflicts(logs.read_init_log(spark, data_dir))


def orphan_exec_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exec-log runs without any init report."""
    init, execs = _logs(spark, data_dir)
    return monitoring.orphan_exec_runs(init, execs)


def renamed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exec reports whose name differs from their run's header name."""
    init, execs = _logs(spark, data_dir)
    return monitoring.renamed_runs(execs, reports.run_headers(init))


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and re-sent duplicate deliveries per log."""
    init, execs = _logs(spark, data_dir)
    return monitoring.duplicate_log_rows(init, "init").unionByName(monitoring.duplicate_log_rows(execs, "exec"))


def future_dated_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Reports stamped after the evaluation time."""
    init, execs = _logs(spark, data_dir)
    return monitoring.future_dated_events(monitoring.both_logs(init, execs), as_of)


def late_rows_report(spark: SparkSession, data_dir: str, threshold_s: int = 3600) -> DataFrame:
    """Rows stored long after they were written, per log and day."""
    init, execs = _logs(spark, data_dir)
    return monitoring.late_rows_report(monitoring.both_logs(init, execs), threshold_s)


def ingestion_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact storage-lag percentiles per log and day."""
    init, execs = _logs(spark, data_dir)
    return monitoring.ingestion_lag_stats(monitoring.both_logs(init, execs))


def hourly_log_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, runs and late rows per log and storage hour."""
    init, execs = _logs(spark, data_dir)
    return monitoring.hourly_log_volume(monitoring.both_logs(init, execs))


def unknown_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and runs per status value outside start/success/fail."""
    init, execs = _logs(spark, data_dir)
    return monitoring.unknown_statuses(monitoring.both_logs(init, execs))


def null_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with NULL required fields, naming the fields."""
    init, execs = _logs(spark, data_dir)
    return (monitoring.null_required_fields(init, "init", schemas.INIT_DECLARED_NOT_NULL)
            .unionByName(monitoring.null_required_fields(execs, "exec", schemas.EXEC_DECLARED_NOT_NULL)))


def duplicate_run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ids carried by more than one row of a log."""
    init, execs = _logs(spark, data_dir)
    return monitoring.duplicate_run_ids(monitoring.both_logs(init, execs))


def forbidden_name_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Init rows with the forbidden feed name."""
    use_utc(spark)
    return monitoring.forbidden_name_rows(logs.read_init_log(spark, data_dir))


def overlapping_step_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished step reports of a run that overlap or touch the next one."""
    use_utc(spark)
    return monitoring.overlapping_step_ranges(logs.read_exec_log(spark, data_dir))


# --- step statistics ---------------------------------------------------------

def step_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duration statistics per feed and step."""
    init, execs = _logs(spark, data_dir)
    return monitoring.step_duration_stats(monitoring.step_attempts(monitoring.both_logs(init, execs, False)))


def approx_step_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration quantiles per feed and step of the exec log."""
    use_utc(spark)
    execs = monitoring.flat_reports(logs.read_exec_log(spark, data_dir), "exec", False)
    return monitoring.approx_step_duration_quantiles(monitoring.step_attempts(execs))


def run_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, its step attempts in order with outcome, duration and gap to the previous attempt."""
    init, execs = _logs(spark, data_dir)
    return monitoring.run_timeline(monitoring.both_logs(init, execs))


def step_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps attempted more than once within a run."""
    use_utc(spark)
    return monitoring.step_retries(monitoring.flat_reports(logs.read_exec_log(spark, data_dir), "exec"))


def stuck_steps(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, timeout_s: int = 3600) -> DataFrame:
    """Started steps without an outcome after the timeout."""
    use_utc(spark)
    execs = monitoring.flat_reports(logs.read_exec_log(spark, data_dir), "exec")
    return monitoring.stuck_steps(execs, as_of, timeout_s)


def step_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive (step, outcome) pairs within runs."""
    use_utc(spark)
    return monitoring.step_transition_counts(logs.read_exec_log(spark, data_dir))


def traceback_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures grouped by their last traceback line."""
    init, execs = _logs(spark, data_dir)
    return monitoring.traceback_signatures(monitoring.both_logs(init, execs, True))


def details_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys and value types of the details documents."""
    init, execs = _logs(spark, data_dir)
    return monitoring.details_key_profile(monitoring.both_logs(init, execs))


def loaded_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per feed and end date from the final steps' details."""
    use_utc(spark)
    return monitoring.loaded_row_totals(logs.read_exec_log(spark, data_dir))


def approx_distinct_runs_per_feed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct runs per feed and day of the exec log."""
    use_utc(spark)
    execs = monitoring.flat_reports(logs.read_exec_log(spark, data_dir), "exec")
    return monitoring.approx_distinct_runs_per_feed_day(execs)


def approx_failure_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeds with the most failure reports, from a bounded-memory summary."""
    init, execs = _logs(spark, data_dir)
    return monitoring.failure_heavy_hitters(monitoring.both_logs(init, execs))


def approx_ingestion_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate storage-lag quantiles per log and hour."""
    init, execs = _logs(spark, data_dir)
    return monitoring.approx_ingestion_lag_quantiles(monitoring.both_logs(init, execs))


# --- checks and seeds --------------------------------------------------------

def check_init_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure count of every declared init-log test, in one scan."""
    use_utc(spark)
    return checks.check_init_log(logs.read_init_log(spark, data_dir))


def check_exec_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure count of every declared exec-log test, in one scan."""
    use_utc(spark)
    return checks.check_exec_log(logs.read_exec_log(spark, data_dir))


def check_day_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed tests of the time-of-day bands."""
    return checks.check_day_intervals(logs.read_seed_table(spark, data_dir, "day_intervals"))


def check_job_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed tests of the salary table."""
    return checks.check_job_salary(logs.read_seed_table(spark, data_dir, "job_salary"))


def log_freshness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Freshness grade of each log."""
    init, execs = _logs(spark, data_dir)
    return checks.log_freshness(init, execs, as_of)


def log_data_dictionary(spark: SparkSession, data_dir: str, database: str = "log_dictionary") -> DataFrame:
    """Every field of both logs with its description, kept in catalog tables over them, and its NULLs."""
    use_utc(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    out = None
    for name, schema, texts in (("init_log", schemas.INIT_LOG, dictionary.INIT_DESCRIPTIONS),
                                ("exec_log", schemas.EXEC_LOG, dictionary.EXEC_DESCRIPTIONS)):
        dictionary.document_log(spark, f"{database}.{name}", logs.table_path(data_dir, name), schema, texts)
        part = dictionary.data_dictionary(spark.table(f"{database}.{name}"), name)
        out = part if out is None else out.unionByName(part)
    return out


def load_day_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-day bands with seconds since midnight."""
    return fetches.load_day_intervals(logs.read_seed_table(spark, data_dir, "day_intervals"))


def load_job_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salary seed with typed columns."""
    return checks.load_job_salary(logs.read_seed_table(spark, data_dir, "job_salary"))


def default_date_bounds(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The declared default dates and text relative to the evaluation time.

    The row depends only on ``as_of``; the init log is read with a count so
    that the row is produced even for an empty log.
    """
    use_utc(spark)
    one_row = logs.read_init_log(spark, data_dir).agg(F.count(F.lit(1)).alias("__n"))
    return one_row.select(*C.default_bounds(as_of))


# --- landing, sinks and the scheduled build ----------------------------------

def _exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single-file table can feed a file stream."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _store(spark: SparkSession, data_dir: str, label: str) -> TB.LogStore:
    """A log store over the folder's logs, appending below a fresh shared work folder."""
    return TB.LogStore(spark, new_work_dir(spark, label), schemas.LOG_SCHEMAS,
                       base={"init": logs.table_path(data_dir, "init_log"),
                             "exec": logs.table_path(data_dir, "exec_log")})


def typed_landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing text records converted to typed values without a zone shift."""
    use_utc(spark)
    return landing.typed_records(logs.read_landing(spark, data_dir))


def quarantine_landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid landing records with the first rule they break, stored as a quarantine table."""
    use_utc(spark)
    bad = landing.quarantine(logs.read_landing(spark, data_dir))
    root = new_work_dir(spark, "quarantine")
    TB.publish_table(bad, root, "quarantine_landing_records",
                     "Landing records rejected by validation, with the first broken rule.")
    return spark.table("quarantine_landing_records")


def append_log_batches(spark: SparkSession, data_dir: str, ingested_at=None) -> DataFrame:
    """Append the valid landing batches to their logs, all or nothing per batch."""
    use_utc(spark)
    store = _store(spark, data_dir, "append")
    verdicts = publish.append_batches(store, logs.read_landing(spark, data_dir), "batch-run", ingested_at)
    return verdicts


def _lasting_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> ReportStore:
    """The store at ``store_dir`` (default: a new one), begun with the folder's logs; a store as data folder is used itself."""
    use_utc(spark)
    if ReportStore.exists(spark, data_dir):
        return ReportStore(spark, data_dir)
    return ReportStore.over(spark, store_dir or new_work_dir(spark, "store"), logs.table_path(data_dir, "init_log"),
                         logs.table_path(data_dir, "exec_log"))


def daily_log_intake(spark: SparkSession, data_dir: str, store_dir: str | None = None, ingested_at=None) -> DataFrame:
    """Append each day's landed batches to one lasting store and report on the store after each day."""
    store = _lasting_store(spark, data_dir, store_dir)
    return intake.daily_intake(store, logs.read_landing(spark, data_dir), new_work_dir(spark, "intake"), ingested_at)


def archive_finished_runs(spark: SparkSession, data_dir: str, store_dir: str | None = None, as_of=DEFAULT_AS_OF,
                          keep_days: int = 30) -> DataFrame:
    """Move the reports of runs that have long been silent from a lasting store's live logs to its archive."""
    return intake.archive_finished_runs(_lasting_store(spark, data_dir, store_dir), as_of, keep_days)


def ensure_log_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the two logs with their declared schema where absent; report their row counts."""
    use_utc(spark)
    out = None
    for name, schema in (("init_log", schemas.INIT_LOG), ("exec_log", schemas.EXEC_LOG)):
        path = logs.table_path(data_dir, name)
        created = TB.ensure_log_table(spark, path, schema)
        part = (logs.read_log(spark, path, schema).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("log"), F.lit(created).alias("created"), "row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def _compact(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    use_utc(spark)
    compacted = publish.compact_log(logs.read_log(spark, logs.table_path(data_dir, name), schema))
    root = new_work_dir(spark, f"compact-{name}")
    TB.publish_table(compacted.select("StructField", "timestamp"), root, name,
                     "Log without duplicate deliveries; earliest storage time kept.")
    return publish.flatten_log(spark.table(name))


def compact_exec_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the exec log without duplicate deliveries and return its rows, flattened."""
    return _compact(spark, data_dir, "exec_log", schemas.EXEC_LOG)


def compact_init_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the init log without duplicate deliveries and return its rows, flattened."""
    return _compact(spark, data_dir, "init_log", schemas.INIT_LOG)


def build_status_reports(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         batch_id: int = 0) -> DataFrame:
    """The scheduled build: checks, staging views, event table and the three reports."""
    init, execs = _logs(spark, data_dir)
    return publish.build_status_reports(
        spark, init, execs, logs.read_seed_table(spark, data_dir, "day_intervals"),
        logs.read_seed_table(spark, data_dir, "job_salary"), new_work_dir(spark, "build"), as_of, batch_id)


def promote_reports(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, seeds_dir: str | None = None,
                    dev: str = "dev", prod: str = "prod") -> DataFrame:
    """Build all reports in the dev database and release them to prod if their checks pass.

    The seeds are CSV files, ``<seeds_dir>/<name>.csv``; missing ones are first written from the seed tables.
    """
    init, execs = _logs(spark, data_dir)
    root = new_work_dir(spark, "release")
    seeds = {}
    for name in ("day_intervals", "job_salary"):
        path = f"{seeds_dir or f'{root}/seeds'}/{name}.csv"
        if not path_exists(spark, path):
            logs.write_seed(logs.read_seed_table(spark, data_dir, name), path)
        seeds[name] = logs.load_seed(spark, path, schemas.SEED_TYPES[name])
    publish.build_status_reports(spark, init, execs, seeds["day_intervals"], seeds["job_salary"], root, as_of, database=dev)
    release.promote(spark, dev, prod)
    return release.contents(spark, [dev, prod])


def gated_publish_run_overview(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the run overview only when its gate checks pass."""
    init, execs = _logs(spark, data_dir)
    return publish.gated_publish(reports.run_overview(init, execs, as_of), new_work_dir(spark, "gate"),
                                 "run_overview", publish.overview_gate, publish.OVERVIEW_COLUMN_COMMENTS)


def upsert_run_overview(spark: SparkSession, data_dir: str, as_of="2026-09-01T00:00:00",
                        ingested_at=None) -> DataFrame:
    """Merge the accepted landing reports into a stored overview, touching only affected runs."""
    init, execs = _logs(spark, data_dir)
    root = new_work_dir(spark, "upsert")
    publish.store_overview(reports.run_overview(init, execs, as_of), f"{root}/overview")
    store = TB.LogStore(spark, f"{root}/new", schemas.LOG_SCHEMAS)
    publish.append_batches(store, logs.read_landing(spark, data_dir), "landing", ingested_at)
    merged = publish.merge_stored_overview(spark, f"{root}/overview", f"{root}/merged", init, execs,
                                           store.read("init"), store.read("exec"), as_of)
    return merged.select("Id", "Status", "PipelineDuration", "change")


def audit_run_overview(spark: SparkSession, data_dir: str, as_of="2026-09-01T00:00:00") -> DataFrame:
    """What the accepted landing reports would change in each column of the run overview."""
    init, execs = _logs(spark, data_dir)
    store = TB.LogStore(spark, new_work_dir(spark, "audit"), schemas.LOG_SCHEMAS)
    publish.append_batches(store, logs.read_landing(spark, data_dir), "landing")
    # A digest tells whether a history has changed; the histories themselves grow with the square of a feed's runs.
    digest = reports.with_history_digest
    old = reports.run_overview(init, execs, as_of, history=digest)
    new = reports.run_overview(init.unionByName(store.read("init")), execs.unionByName(store.read("exec")), as_of,
                               history=digest)
    return audit.compare_versions(old, new, "Id")


# --- streaming ---------------------------------------------------------------

def _streamed_logs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    store = new_work_dir(spark, "stream")
    stream_reports.run_until_caught_up(spark, _exact_glob(logs.table_path(data_dir, "init_log")),
                                       _exact_glob(logs.table_path(data_dir, "exec_log")), store)
    return stream_reports.summary_logs(spark, store)


def stream_run_overview(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The run overview built at ``as_of`` from what the log streams keep; its statuses and durations."""
    init, execs = _streamed_logs(spark, data_dir)
    path = new_work_dir(spark, "overview")
    reports.run_overview(init, execs, as_of).write.options(**TB.LONG_ARRAYS).parquet(path)
    return spark.read.parquet(path).select("Id", "Status", "PipelineDuration")


def stream_instance_status(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The instance status kept by the log streams, read at ``as_of``."""
    init, execs = _streamed_logs(spark, data_dir)
    return reports.instance_status(reports.event_log(init, execs), as_of, nested=False)


def stream_step_matrix(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The step matrix kept by the log streams, read at ``as_of``."""
    init, execs = _streamed_logs(spark, data_dir)
    return reports.step_matrix(reports.event_log(init, execs), as_of).select(
        "Id", "Name", "ErrorMessage", *schemas.MATRIX_STEPS)


def stream_ingest_landing(spark: SparkSession, data_dir: str, ingested_at=None) -> DataFrame:
    """Stream the landing table into the logs; rows and appended batches per log afterwards."""
    use_utc(spark)
    store = _store(spark, data_dir, "ingest")
    query = stream_ingest.start_ingest(spark, _exact_glob(logs.table_path(data_dir, "log_landing")), store,
                                       f"{store.root}/_checkpoint", {"availableNow": True},
                                       ingested_at=ingested_at)
    query.awaitTermination()
    batches = store.ledger().groupBy(F.col("target_log").alias("log")).agg(
        F.count(F.lit(1)).alias("batches_appended"))
    out = None
    for kind in ("init", "exec"):
        part = (store.read(kind).agg(F.count(F.lit(1)).alias("rows_after"))
                .select(F.lit(kind).alias("log"), "rows_after"))
        out = part if out is None else out.unionByName(part)
    return (out.join(batches, "log", "left")
            .select("log", "rows_after", F.coalesce(F.col("batches_appended"), F.lit(0)).cast("long")
                    .alias("batches_appended")))


# --- predictive monitoring ---------------------------------------------------

def failure_risk_model(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Failure probability of every unfinished run, from a model fitted on finished runs."""
    scores, _, _ = models.failure_risk(_runs(spark, data_dir, as_of))
    return scores


def duration_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expected remaining time of unfinished runs, from the step they reached and their feed's past runs."""
    init, execs = _logs(spark, data_dir)
    return models.duration_forecast(_runs(spark, data_dir, as_of), models.reported_steps(init, execs), as_of)
