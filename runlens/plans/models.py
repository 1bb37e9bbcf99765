"""Predictive monitoring: failure risk of unfinished runs and their remaining time.

A run is finished once it failed or its last or final step succeeded; a run
that merely went silent is not.  The risk model learns only from what is known
when a run starts: its fetch range, its start time, and the outcomes that
earlier runs of its feed had reached by then.  The forecast learns how long
successful runs of the feed took from each reported step to their end.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions import columns as C
from runlens.operators import stats as ST
from runlens.session import shared_dir

CLOSING_STEPS = ["LAST_EVENT", "FINAL_EVENT"]
RISK_FEATURES = ["prior_runs", "prior_fail_rate", "version_prior_runs", "version_prior_fail_rate",
                 "range_days", "start_hour", "reversed_range"]


def with_outcome(runs: DataFrame) -> DataFrame:
    """Add ``Outcome`` (success, fail, or NULL while unfinished) and ``EndedAt``, never before the start."""
    status = F.col("LatestEvent.Status")
    closed = (status == "success") & F.col("LatestEvent.Name").isin(*CLOSING_STEPS)
    return (runs.withColumn("Outcome", F.when(status == "fail", "fail").when(closed, "success"))
            .withColumn("EndedAt", F.when(F.col("Outcome").isNotNull(),
                                          F.greatest("CurrentDateTime", "LatestEvent.EndDateTime"))))


def run_features(runs: DataFrame) -> DataFrame:
    """Per run with its outcome, the features known at its start.

    The history of a feed is a running count over two kinds of rows in order
    of time: the ends of finished runs, which count, and the starts of all
    runs, which read the count.  A run so sees the runs that ended before it
    began, and never its own outcome.
    """
    def history(df, keys, prefix):
        starts = df.select("*", F.col("CurrentDateTime").alias("__at"), F.lit(0).alias("__done"),
                           F.lit(0).alias("__failed"))
        ends = df.where(F.col("Outcome").isNotNull()).select(
            "Id", *keys, F.col("EndedAt").alias("__at"), F.lit(1).alias("__done"),
            (F.col("Outcome") == "fail").cast("int").alias("__failed"))
        both = starts.unionByName(ends, allowMissingColumns=True)
        order = [F.col("__at").asc_nulls_first(), F.col("__done").asc(), F.col("Id").asc_nulls_first()]
        both = ST.running_total(both, keys, order, F.col("__done"), "__n")
        both = ST.running_total(both, keys, order, F.col("__failed"), "__k")
        # Smoothed towards 10% so that a new feed does not get an extreme rate.
        return (both.where("__done = 0")
                .withColumn(f"{prefix}prior_runs", F.col("__n").cast("double"))
                .withColumn(f"{prefix}prior_fail_rate", (F.col("__k") + F.lit(0.1)) / (F.col("__n") + F.lit(1.0)))
                .drop("__at", "__done", "__failed", "__n", "__k"))

    with_feed = history(runs, ["Name"], "")
    with_version = history(with_feed, ["Name", "Version"], "version_")
    return with_version.select(
        "*",
        F.coalesce(F.datediff("EndDate", "StartDate") + 1, F.lit(0)).cast("double").alias("range_days"),
        F.hour("CurrentDateTime").cast("double").alias("start_hour"),
        F.coalesce(F.col("StartDate") > F.col("EndDate"), F.lit(False)).cast("double").alias("reversed_range"))


def _risk_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="__raw", handleInvalid="keep"),
        StandardScaler(inputCol="__raw", outputCol="__features"),
        LogisticRegression(featuresCol="__features", labelCol="__label", probabilityCol="__prob",
                           rawPredictionCol="__raw_pred", predictionCol="__pred", maxIter=50, regParam=0.01),
    ])


def failure_risk(runs: DataFrame, train_fraction: float = 1.0):
    """Fit a logistic model on finished runs and score every unfinished run.

    Returns ``(scores, model, held_out)``: the scored unfinished runs (Id,
    Name, Version, Status, failure_risk), the fitted pipeline model, and the
    finished runs left out of training, so that callers can measure held-out
    accuracy.  With a ``train_fraction`` below 1, the model learns from runs
    that ended before the moment by which that share had started, and the
    runs that started later are held out.
    """
    shared_dir(runs.sparkSession)
    feats = run_features(with_outcome(runs).select(
        "Id", "Name", "Version", "Status", "StartDate", "EndDate", "CurrentDateTime", "Outcome", "EndedAt"))
    feats = feats.withColumn("__label", (F.col("Outcome") == "fail").cast("double")).checkpoint()
    finished = feats.where(F.col("Outcome").isNotNull())
    train, held_out = finished, finished.limit(0)
    if train_fraction < 1.0:
        cut = F.lit(finished.agg(F.percentile_approx("CurrentDateTime", train_fraction)).first()[0])
        train, held_out = finished.where(F.col("EndedAt") <= cut), finished.where(F.col("CurrentDateTime") > cut)
    model = _risk_pipeline().fit(train)
    scored = model.transform(feats.where(F.col("Outcome").isNull())).select(
        "Id", "Name", "Version", "Status", vector_to_array("__prob").getItem(1).alias("failure_risk"))
    return scored, model, held_out


def reported_steps(init_log: DataFrame, exec_log: DataFrame) -> DataFrame:
    """Per run, step and status, when the run last reported it: (Id, step, step_status, at)."""
    def reports(log: DataFrame) -> DataFrame:
        event = F.col("StructField.Event")
        return log.select("StructField.Id", event["Name"].alias("step"), event["Status"].alias("step_status"),
                          F.coalesce(event["EndDateTime"], event["StartDateTime"]).alias("at"))

    return reports(init_log).unionByName(reports(exec_log)).groupBy("Id", "step", "step_status").agg(
        F.max("at").alias("at"))


def time_to_end(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Per feed, step and status, the median time that successful runs took from that report to their end.

    Both times come from the reports: a run's header may be written long after its first steps.
    Returns (Name, step, step_status, usual_left_s, usual_left_s_n), the last being the number of runs.
    """
    past = with_outcome(runs).where("Outcome = 'success'").select(
        "Id", "Name", F.col("LatestEvent.EndDateTime").alias("__end"))
    left = steps.join(past, "Id").select("Name", "step", "step_status",
                                         C.diff_seconds(F.col("__end"), F.col("at")).alias("__left"))
    return ST.exact_median(left, ["Name", "step", "step_status"], "__left", "usual_left_s")


def duration_forecast(runs: DataFrame, steps: DataFrame, as_of) -> DataFrame:
    """Remaining time of unfinished runs, from the step that each one reached.

    ``usual_left_s`` is the median time that successful runs of the feed took
    from the run's newest report to their end, over ``basis_runs`` runs;
    ``remaining_s`` is that minus the time since the report, never negative.
    Both are NULL when no successful run of the feed reported that step.
    """
    event = F.col("LatestEvent")
    now = C.as_of_literal(as_of)
    running = with_outcome(runs).where(F.col("Outcome").isNull()).select(
        "Id", "Name", "Version", "Status", event["Name"].alias("last_step"), event["Status"].alias("last_status"),
        C.diff_seconds(now, F.col("CurrentDateTime")).alias("elapsed_s"),
        C.diff_seconds(now, F.coalesce(event["EndDateTime"], event["StartDateTime"])).alias("silent_s"))
    usual = time_to_end(runs, steps).withColumnRenamed("Name", "feed")
    joined = running.join(usual, F.col("Name").eqNullSafe(F.col("feed")) & (F.col("last_step") == F.col("step"))
                          & (F.col("last_status") == F.col("step_status")), "left")
    left = F.col("usual_left_s")
    return joined.select(
        "Id", "Name", "Version", "Status", "last_step", "last_status", "elapsed_s", "usual_left_s",
        F.when(left.isNotNull(), F.greatest(left - F.col("silent_s"), F.lit(0.0))).alias("remaining_s"),
        F.coalesce("usual_left_s_n", F.lit(0)).cast("long").alias("basis_runs"))
