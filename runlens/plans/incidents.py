"""Failures that belong together, across runs and feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators.components import connected_components
from runlens.plans.monitoring import last_nonblank_line
from runlens.session import shared_dir


def failure_incidents(reports: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """One row per incident: failures linked by a shared run, feed or error within ``gap``, directly or through others.

    Time is cut into slots as long as the gap.  All failures of one slot that
    share a run, feed or error are linked, those of neighbouring slots are if
    the last of the one and the first of the other are close enough, and no
    others can be.  So a run, feed or error counts once a slot, however often
    it fails, and no task has to sort its failures.
    """
    micros = gap // dt.timedelta(microseconds=1)
    shared_dir(reports.sparkSession)
    failures = (reports.where((F.col("Event.Status") == "fail") & F.col("Id").isNotNull() & F.col("CurrentDateTime").isNotNull())
                .select("Id", "Name", F.col("CurrentDateTime").alias("time"), F.col("Event.Name").alias("step"),
                        F.col("Event.StartDateTime").alias("step_start"),
                        F.regexp_replace(last_nonblank_line(F.col("Event.Traceback")), "[0-9]", "").alias("signature"))
                .distinct().withColumn("at", F.unix_micros(F.col("time").cast("timestamp")))
                .withColumn("slot", F.floor(F.col("at") / max(micros, 1))).checkpoint())

    def node(kind: str):
        return F.when(F.col(kind).isNotNull(), F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value"), F.col("slot")))

    within = (failures.select("Id", "Name", "signature", "slot").distinct()
              .select(node("Id").alias("a"), F.explode(F.array(node("Name"), node("signature"))).alias("b")))
    slots = (failures.select("at", F.explode(F.array(node("Id"), node("Name"), node("signature"))).alias("node"))
             .where("node is not null").groupBy("node").agg(F.min("at").alias("first"), F.max("at").alias("last")))
    later = slots.select(F.col("node").alias("b"), F.col("first").alias("next"),
                         F.struct("node.kind", "node.value", (F.col("node.slot") - 1).alias("slot")).alias("before"))
    across = slots.join(later, F.col("node") == F.col("before")).where(F.col("next") - F.col("last") <= micros)
    found = connected_components(within.unionByName(across.select(F.col("node").alias("a"), "b")))
    placed = failures.withColumn("own", node("Id")).join(found, F.col("own") == F.col("node"), "left")
    return (placed.groupBy(F.coalesce("component", "own").alias("incident"))
            .agg(F.min(F.struct("time", "Id")).alias("first"), F.max("time").alias("ended"),
                 F.countDistinct(F.struct("Id", "step", "step_start")).alias("failed_steps"),
                 F.countDistinct("Id").alias("runs"), F.countDistinct("Name").alias("feeds"),
                 F.countDistinct("signature").alias("signatures"))
            .select(F.col("first.time").alias("started"), F.col("first.Id").alias("first_id"), "ended", "failed_steps",
                    "runs", "feeds", "signatures"))
