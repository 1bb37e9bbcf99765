"""Predictive monitoring: accuracy on later runs, and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from runlens import jobs
from runlens.plans import models

EVENT = "struct<Name: string, Status: string, StartDateTime: timestamp_ntz, EndDateTime: timestamp_ntz>"
RUNS = ("Id string, Name string, Version string, Status string, StartDate date, EndDate date, "
        f"CurrentDateTime timestamp_ntz, LatestEvent {EVENT}")
DAY = dt.date(2024, 1, 1)


def _at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 0, minute)


def _run(name: str, start: int, step: str, status: str, end: int) -> tuple:
    return (name, "feed", "v", None, DAY, DAY, _at(start), (step, status, _at(start), _at(end)))


def test_failure_risk_beats_chance_on_later_runs(spark, data_root):
    runs = jobs._runs(spark, str(data_root / "sf0.1"))
    scores, model, held_out = models.failure_risk(runs, train_fraction=0.7)
    auc = BinaryClassificationEvaluator(rawPredictionCol="__raw_pred", labelCol="__label").evaluate(
        model.transform(held_out))
    assert auc > 0.6
    bounds = scores.agg(F.min("failure_risk"), F.max("failure_risk")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    finished = models.with_outcome(runs).where("Outcome IS NOT NULL")
    assert scores.join(finished, "Id", "left_semi").count() == 0


def test_features_use_only_outcomes_known_at_the_start(spark):
    runs = spark.createDataFrame([
        _run("a", 0, "LAST_EVENT", "success", 30), _run("b", 10, "FINAL_EVENT", "fail", 15),
        _run("c", 20, "FINAL_EVENT", "success", 25), _run("d", 40, "FIRST_EVENT", "success", 41)], RUNS)
    got = {r["Id"]: (r["prior_runs"], round(r["prior_fail_rate"], 6))
           for r in models.run_features(models.with_outcome(runs)).collect()}
    assert got == {"a": (0, 0.1), "b": (0, 0.1), "c": (1, 0.55), "d": (3, 0.275)}


def test_forecast_counts_from_the_step_reached(spark):
    runs = spark.createDataFrame([
        _run("a", 0, "LAST_EVENT", "success", 10), _run("b", 10, "FINAL_EVENT", "success", 30),
        _run("c", 40, "FIRST_EVENT", "success", 42), _run("d", 40, "OTHER", "start", 40)], RUNS)
    steps = spark.createDataFrame([("a", "FIRST_EVENT", "success", _at(4)), ("b", "FIRST_EVENT", "success", _at(18)),
                                   ("c", "FIRST_EVENT", "success", _at(42))],
                                  "Id string, step string, step_status string, at timestamp_ntz")
    got = {r["Id"]: (r["usual_left_s"], r["remaining_s"], r["basis_runs"])
           for r in models.duration_forecast(runs, steps, "2024-01-01T00:45:00").collect()}
    # From there the two past runs took 6 and 12 minutes; three minutes have passed since.
    assert got == {"c": (540.0, 360.0, 2), "d": (None, None, 0)}


def test_forecast_beats_the_usual_duration_on_later_runs(spark, data_root):
    """Later runs, cut off after each of their steps, against the feed's median duration minus the time elapsed."""
    data = str(data_root / "sf0.1")
    runs, steps = jobs._runs(spark, data), models.reported_steps(*jobs._logs(spark, data))
    cut = F.lit(dt.datetime(2026, 8, 1))
    usual = models.time_to_end(runs.where(F.col("LatestEvent.EndDateTime") < cut), steps)
    done = models.with_outcome(runs).where("Outcome = 'success'").withColumn("EndedAt", F.col("LatestEvent.EndDateTime"))
    later = done.where(F.col("CurrentDateTime") >= cut)
    seconds = "unix_micros(cast({} as timestamp)) / 1e6"
    cases = (steps.join(later.select("Id", "Name", "CurrentDateTime", "EndedAt"), "Id").where("at < EndedAt")
             .join(usual, ["Name", "step", "step_status"])
             .selectExpr("Name", "usual_left_s", f"{seconds.format('EndedAt')} - {seconds.format('at')} as truth",
                         f"{seconds.format('at')} - {seconds.format('CurrentDateTime')} as elapsed").toPandas())
    past = (done.where(F.col("EndedAt") < cut)
            .selectExpr("Name", f"{seconds.format('EndedAt')} - {seconds.format('CurrentDateTime')} as total").toPandas())
    cases = cases.merge(past.groupby("Name")["total"].median().reset_index(), on="Name")
    plain = (cases["total"] - cases["elapsed"]).clip(lower=0)
    assert len(cases) > 100
    assert (cases["usual_left_s"] - cases["truth"]).abs().mean() < (plain - cases["truth"]).abs().mean()
