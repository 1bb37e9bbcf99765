"""What the dashboard showed at every refresh of the past, from one pass over the logs.

A refresh counts runs by status over the log rows stored by then.  Instead of
building the overview once a refresh, each run's reports become intervals in
which its status did not change.  An interval adds one to a status where it
begins and takes one away where it ends; the running sums of these changes are
the counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions import columns as C
from runlens.session import as_timestamp

STATUSES = ["success", "fail", "progress", "lost", "unknown"]
_EPOCH = dt.datetime(1970, 1, 1)


def _reports(log: DataFrame, from_exec: bool) -> DataFrame:
    """(Id, from_exec, stored_us, report): when a row was stored, and what decides a run's status, newest greatest."""
    event = "StructField.Event"
    written = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("StructField.CurrentDateTime"))
    report = F.struct(F.col(f"{event}.StartDateTime").alias("start"), F.col(f"{event}.EndDateTime").alias("end"),
                      F.col(f"{event}.Status").alias("status"), F.col(f"{event}.Name").alias("step"),
                      F.col("StructField.Name").alias("name"))
    return log.select(F.col("StructField.Id").alias("Id"), F.lit(from_exec).alias("from_exec"),
                      F.coalesce(F.unix_micros("timestamp"), written).alias("stored_us"), report.alias("report"),
                      F.col(event).isNotNull().alias("has_event"))


def status_replay(init_log: DataFrame, exec_log: DataFrame, first, last, every_s: int = 300,
                  terminal: str = "LAST_EVENT", timeout_s: int = 300) -> DataFrame:
    """Runs per overview status at every refresh from ``first`` to ``last``, both included.

    A row without a storage time counts from the time it was written; one
    without either never counts.  A run with very many reports is first reduced
    to its newest one a refresh, so no task sorts all its reports, and the last
    step runs over one row a refresh, whatever the size of the logs.
    """
    begin = int((as_timestamp(first) - _EPOCH).total_seconds())
    refreshes = int((as_timestamp(last) - _EPOCH).total_seconds() - begin) // every_s + 1

    def refresh_at(seconds: Column) -> Column:
        """Number of the first refresh at or after a time."""
        return F.greatest(F.ceil((seconds - begin) / every_s), F.lit(0)).cast("long")

    # A run of the init log without an id is one run, but has no reports of the exec log.
    rows = _reports(init_log, False).unionByName(_reports(exec_log, True).where("Id is not null and has_event"))
    newest = (rows.withColumn("at", refresh_at(F.col("stored_us") / 1_000_000)).where(F.col("at") < refreshes)
              .groupBy("Id", "at").agg(F.max(F.when(F.col("from_exec"), F.col("report"))).alias("of_exec"),
                                       F.max(F.when(~F.col("from_exec"), F.col("report"))).alias("of_init")))
    run = Window.partitionBy("Id").orderBy("at")
    shown = (newest.withColumn("init_report", F.max("of_init").over(run))
             .withColumn("report", F.coalesce(F.max("of_exec").over(run), "init_report"))
             .withColumn("until", F.coalesce(F.lead("at").over(run), F.lit(refreshes)))
             .where("init_report is not null"))

    status = F.col("report.status")
    ends = (status == "success") & (F.coalesce(F.col("report.step"), F.lit("")) != terminal)
    open_since = F.when(ends, F.col("report.end")).when(status == "start", F.col("report.start"))
    waits = F.coalesce(ends | (status == "start"), F.lit(False))
    # A waiting run is in progress up to this refresh and lost from then on.
    turn = F.when(waits, F.least("until", F.greatest("at", F.coalesce(
        refresh_at(C.epoch_seconds(open_since) + timeout_s), F.lit(0)))))
    lasting = F.when(status.isin("success", "fail"), status).otherwise("unknown")

    def change(at: Column, what: Column | str, by: int) -> Column:
        return F.struct(at.alias("at"), (F.lit(what) if isinstance(what, str) else what).alias("status"), F.lit(by).alias("by"))

    changes = F.when(waits, F.array(change(F.col("at"), "progress", 1), change(F.col("turn"), "progress", -1),
                                    change(F.col("turn"), "lost", 1), change(F.col("until"), "lost", -1))).otherwise(
        F.array(change(F.col("at"), F.col("lasting"), 1), change(F.col("until"), F.col("lasting"), -1)))
    summed = (shown.withColumn("turn", turn).withColumn("lasting", lasting).select(F.explode(changes).alias("c"))
              .groupBy(F.col("c.at").alias("at"))
              .agg(*[F.sum(F.when(F.col("c.status") == s, F.col("c.by"))).alias(s) for s in STATUSES]))
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (init_log.sparkSession.range(refreshes).withColumnRenamed("id", "at").join(summed, "at", "left")
              .select("at", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).cast("long").alias(s) for s in STATUSES]))
    time = F.timestamp_add("SECOND", (F.col("at") * every_s).cast("int"), C.as_of_literal(first))
    return counts.select(time.alias("refreshed_at"), sum((F.col(s) for s in STATUSES[1:]), F.col(STATUSES[0])).alias("runs"),
                         *STATUSES)
