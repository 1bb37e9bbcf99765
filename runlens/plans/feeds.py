"""Analyses of a feed's runs in the order of time, and of feeds that fail together.

A busy feed's runs are spread over many tasks: running sums are carried from
one range of time to the next, and everything else is a grouped aggregate or an
equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions import columns as C
from runlens.operators import relational as R
from runlens.operators import stats as ST

FINAL_STEPS = ["LAST_EVENT", "FINAL_EVENT"]
FEEDS_A_TASK = 256


def _in_time() -> list:
    return [F.col("time").asc_nulls_first(), F.col("Id").asc_nulls_first()]


def _succeeded():
    """A run whose last step reported success, whatever the overview makes of that step."""
    return F.coalesce((F.col("LatestEvent.Status") == "success") & F.col("LatestEvent.Name").isin(FINAL_STEPS), F.lit(False))


def duration_shifts(runs: DataFrame) -> DataFrame:
    """Per feed, the run from which on its durations differ most from those before.

    The series of log durations is cut where the squared deviations from the
    mean of either part add up to least.  What a cut saves follows from the
    number and the sum of the values before it, so two running sums try every
    cut of every feed at once.
    """
    seconds = C.diff_seconds("LatestEvent.EndDateTime", "CurrentDateTime")
    series = (runs.where(_succeeded()).select("Name", "Id", F.col("CurrentDateTime").alias("time"), seconds.alias("seconds"))
              .where("seconds > 0").withColumn("value", F.log("seconds")))
    sums = ST.running_totals(series, ["Name"], _in_time(), {"n": F.lit(1), "s": F.col("value")})
    n, total = F.col("n_total"), F.col("s_total")
    n_before, before = F.col("n") - 1, F.col("s") - F.col("value")
    n_after, after = n - n_before, total - before
    saved = n_before * n_after / n * F.pow(before / n_before - after / n_after, 2)
    cut = F.struct("Id", "time", F.exp(before / n_before).alias("before_s"), F.exp(after / n_after).alias("after_s"),
                   F.col("saved"))
    best = (sums.withColumn("saved", F.when(n_before > 0, saved))
            .groupBy("Name").agg(F.count("*").alias("runs"), F.max_by(cut, "saved").alias("cut"),
                                 (F.var_pop("value") * F.count("*")).alias("spread"),
                                 (F.min("seconds") < F.max("seconds")).alias("differ"))
            .where("runs > 1"))
    return best.select("Name", "runs", F.col("cut.Id").alias("changed_by"), F.col("cut.time").alias("changed_at"),
                       "cut.before_s", "cut.after_s", F.when(F.col("differ"), F.col("cut.saved") / F.col("spread")).alias("explained"))


def feed_outages(runs: DataFrame) -> DataFrame:
    """Each unbroken series of a feed's failed runs, and the successful run that ended it.

    Failed runs with the same number of successful ones before them belong
    together, and the next successful run is the one with the next number.
    """
    told = (runs.select("Name", "Id", F.col("CurrentDateTime").alias("time"), "LatestEvent", _succeeded().alias("good"),
                        F.coalesce(F.col("Status") == "fail", F.lit(False)).alias("bad"))
            .where(F.col("time").isNotNull() & (F.col("good") | F.col("bad")))
            .select("Name", "Id", "time", "good", F.col("LatestEvent.EndDateTime").alias("ended")))
    numbered = ST.running_total(told, ["Name"], _in_time(), F.col("good").cast("long"), "successes")
    first = F.struct("time", "Id")
    series = numbered.where(~F.col("good")).groupBy("Name", "successes").agg(
        F.min(first).alias("first"), F.max("time").alias("last_failed"), F.count("*").alias("failed_runs"))
    ends = numbered.where("good").select(F.col("Name").alias("feed"), (F.col("successes") - 1).alias("before"),
                                         F.col("Id").alias("recovered_by"), F.col("ended").alias("recovered_at"))
    same = F.col("Name").eqNullSafe(F.col("feed")) & (F.col("successes") == F.col("before"))
    return series.join(ends, same, "left").select("Name", F.col("first.Id").alias("first_id"), F.col("first.time").alias("started"),
                                                  "last_failed", "failed_runs", "recovered_by", "recovered_at")


def co_failing_feeds(reports: DataFrame) -> DataFrame:
    """Pairs of feeds with failures in the same hours, and how much more often than by chance.

    Feeds are paired hour by hour.  An hour in which very many fail is cut into
    blocks of feeds, each of which meets all feeds of the hour in its own task.
    """
    hourly = (reports.where("Name is not null and CurrentDateTime is not null")
              .select("Name", F.date_trunc("hour", "CurrentDateTime").alias("hour"),
                      F.coalesce(F.col("Event.Status") == "fail", F.lit(False)).alias("failed"))
              .groupBy("Name", "hour").agg(F.max("failed").alias("failed")))
    hours = hourly.select("hour").distinct().count()
    failing = hourly.where("failed").select("Name", "hour")
    blocks = failing.groupBy("hour").agg(F.ceil(F.count("*") / FEEDS_A_TASK).alias("blocks"))
    dealt = failing.join(blocks, "hour")
    left = dealt.select("hour", F.col("Name").alias("feed_a"), F.pmod(F.xxhash64("Name"), "blocks").alias("block"))
    right = dealt.select("hour", F.col("Name").alias("feed_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    both = (left.join(right, ["hour", "block"]).where("feed_a < feed_b").groupBy("feed_a", "feed_b")
            .agg(F.count("*").alias("hours_both")))
    each = failing.groupBy("Name").agg(F.count("*").alias("n"))
    return (both.join(each.select(F.col("Name").alias("feed_a"), F.col("n").alias("hours_a")), "feed_a")
            .join(each.select(F.col("Name").alias("feed_b"), F.col("n").alias("hours_b")), "feed_b")
            .select("feed_a", "feed_b", "hours_a", "hours_b", "hours_both",
                    (F.col("hours_both") * F.lit(float(hours)) / (F.col("hours_a") * F.col("hours_b"))).alias("lift")))


def schedule_gaps(headers: DataFrame, as_of, factor: float = 5.0) -> DataFrame:
    """Times in which a feed was not started for over ``factor`` times its median interval.

    ``headers`` are the runs' earliest init reports.  The time since a feed's
    last start is tested too, but is no part of the median.  A start finds the
    next one by its number in the feed, in a join instead of one sorted task.
    """
    starts = headers.select(F.col("ExecutionName").alias("Name"), "Id", F.col("CurrentDatetime").alias("time")).where("time is not null")
    numbered = ST.running_total(starts, ["Name"], _in_time(), F.lit(1).cast("long"), "at")
    following = numbered.select(F.col("Name").alias("feed"), (F.col("at") - 1).alias("before"), F.col("time").alias("gap_end"))
    same = F.col("Name").eqNullSafe(F.col("feed")) & (F.col("at") == F.col("before"))
    gaps = numbered.join(following, same, "left").select("Name", F.col("time").alias("gap_start"), "gap_end").withColumn(
        "gap_s", C.diff_seconds(F.coalesce("gap_end", C.as_of_literal(as_of)), "gap_start"))
    typical = ST.exact_quantiles(gaps.where("gap_end is not null"), ["Name"], "gap_s", {"typical_s": 0.5}).select(
        F.col("Name").alias("feed"), "typical_s")
    return (gaps.join(typical, F.col("Name").eqNullSafe(F.col("feed")))
            .where(F.col("gap_s") > factor * F.col("typical_s")).select("Name", "gap_start", "gap_end", "gap_s", "typical_s"))


def lost_timeouts(init_log: DataFrame, exec_log: DataFrame, headers: DataFrame, timeout_s: int = 300,
                  tolerated: float = 0.01) -> DataFrame:
    """Per feed, how many running runs the timeout showed as lost, and the timeout that would have kept that rare.

    A run that later reports again was not lost, so each time between two of
    its reports in which it could have shown as lost tells how long a silence
    is normal.  Per run only the longest counts, and ``timeout_s`` is the first
    whole number of seconds above all but a share ``tolerated`` of them.
    Init reports count as long as no step has reported.
    """
    event = F.col("StructField.Event")
    status = F.coalesce(event["Status"], F.lit(""))
    over = ~status.isin("start", "success") | ((status == "success") & F.coalesce(event["Name"] == "LAST_EVENT", F.lit(False)))
    fields = [F.col("StructField.Id").alias("Id"), F.col("StructField.CurrentDateTime").alias("time"), over.alias("over")]
    steps = exec_log.select(*fields).where("Id is not null and time is not null")
    first = steps.groupBy("Id").agg(F.min("time").alias("first_step"))
    begun = (init_log.select(*fields).where("Id is not null and time is not null").join(first, "Id", "left")
             .where("first_step is null or time < first_step").drop("first_step"))
    times = steps.unionByName(begun).groupBy("Id", "time").agg(F.max("over").alias("over"))
    silences = (R.collect_next(times, ["Id"], [F.col("time").asc()], F.col("time"), "next", 1)
                .where(~F.col("over") & (F.size("next") > 0))
                .groupBy("Id").agg(F.max(C.diff_seconds(F.col("next")[0], "time")).alias("longest")))
    named = silences.join(headers.select("Id", F.col("ExecutionName").alias("Name")), "Id")
    alarms = named.groupBy(F.col("Name").alias("feed")).agg(F.count_if(F.col("longest") >= timeout_s).alias("false_alarms"))
    usual = ST.exact_quantiles(named, ["Name"], "longest", {"most": round(1 - tolerated, 9)}, "runs")
    return usual.join(alarms, F.col("Name").eqNullSafe(F.col("feed"))).select(
        "Name", "runs", "false_alarms", (F.floor("most") + 1).alias("timeout_s"))
