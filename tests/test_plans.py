"""Physical plans: no cross products, Python only where intended, pushdown and pruning at the scan."""

from __future__ import annotations

import inspect

import pytest

from runlens import jobs

# Jobs that write tables or run streams as part of building their result.
SIDE_EFFECT_JOBS = {"quarantine_landing_records", "append_log_batches", "ensure_log_tables", "compact_exec_log",
                    "compact_init_log", "build_status_reports", "gated_publish_run_overview",
                    "upsert_run_overview", "stream_run_overview", "stream_instance_status", "stream_step_matrix",
                    "stream_ingest_landing", "failure_risk_model"}
# The only queries allowed to run Python code in tasks.
PYTHON_ALLOWED = {"run_overview", "audit_run_overview", "approx_failure_heavy_hitters"}  # the audit builds two overviews


def _job_names():
    return [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
            if not n.startswith("_") and f.__module__ == jobs.__name__
            and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nested_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.forbidden_name_rows(spark, sf0001))
    assert "PushedFilters: [IsNotNull(StructField.Name), EqualTo(StructField.Name,Wrong Name)]" in plan


def test_only_needed_nested_fields_are_read(spark, sf0001):
    plan = _plan(jobs.reversed_date_ranges(spark, sf0001))
    schema = plan[plan.index("ReadSchema: ") + len("ReadSchema: "):].split("\n")[0]
    assert "Event" not in schema and "Details" not in schema and "timestamp" not in schema


def test_history_window_is_pruned_when_not_selected(spark, sf0001):
    plan = _plan(jobs.lost_runs(spark, sf0001))
    assert "collect_list" not in plan and "ArrowEvalPython" not in plan
