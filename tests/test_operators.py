"""Operators checked against brute force on small made-up tables."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F
from runlens.operators import relational as R
from runlens.operators import stats as ST


def test_union_keeps_duplicates(spark):
    df = spark.createDataFrame([("a", '{"k": 1}')], "Id string, Details string")
    assert R.union_logs(df, df).count() == 2


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(g, float(rng.randint(-50, 50))) for g in "abc" for _ in range(rng.randint(1, 60))] + [("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in ST.exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for g in "abc":
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        assert got[g]["n"] == n
        assert got[g]["p50"] == vals[math.ceil(0.5 * n) - 1]
        assert got[g]["p95"] == vals[math.ceil(0.95 * n) - 1]
    assert "d" not in got


def test_exact_median_averages_middle_pair(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 10.0), ("a", 11.0)], "g string, v double")
    assert ST.exact_median(df, ["g"], "v", "m").first()["m"] == 6.0


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(3)
    items = [f"feed{int(rng.paretovariate(1.2)) % 400}" for _ in range(20000)] + [None] * 50
    df = spark.createDataFrame([(x,) for x in items], "Name string").repartition(6)
    truth = Counter(items)
    k = 49
    got = {r["Name"]: (r["est"], r["total"]) for r in ST.heavy_hitters(df, "Name", k).collect()}
    n = len(items)
    for name, (est, total) in got.items():
        assert total == n
        assert truth[name] - n / (k + 1) <= est <= truth[name]
    for name, c in truth.items():
        if c > n / (k + 1):
            assert name in got


def test_approx_quantiles_rank_error(spark):
    vals = [float(i) for i in range(10000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(5)
    q = df.agg(ST.approx_quantiles(F.col("v"), [0.5, 0.99], 10000).alias("q")).first()["q"]
    assert abs(q[0] - 5000) <= 100 and abs(q[1] - 9900) <= 100


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from runlens.plans import reports
    from runlens.sources import logs
    init = logs.read_init_log(spark, sf001)
    execs = logs.read_exec_log(spark, sf001)
    a = reports.step_matrix(reports.event_log(init, execs), "2026-08-30T00:00:00")
    b = reports.step_matrix(reports.event_log(init.repartition(3), execs.repartition(11)), "2026-08-30T00:00:00")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_collect_next_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(11)
    # made-up rows: key "hot" holds most rows; NULL keys form their own group
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), i, rng.randint(0, 40)) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, id int, t int")
    order = [F.col("t").asc_nulls_first(), F.col("id").asc_nulls_first()]
    for k, parts in [(1, 3), (5, 64), (20, 7)]:
        got = {r["id"]: list(r["next"]) for r in
               R.collect_next(df, ["k"], order, F.col("id"), "next", k, parts).collect()}
        for key in {r[0] for r in rows}:
            members = sorted((t, i) for kk, i, t in rows if kk == key)
            for pos, (_, i) in enumerate(members):
                assert got[i] == [j for _, j in members[pos + 1:pos + 1 + k]], (key, i, k, parts)


def test_collect_newer_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(4)
    # made-up rows: key "hot" holds most rows; NULL keys and NULL times occur
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), i, rng.choice([None, *range(40)])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, id int, t int")
    order = [F.col("t").desc_nulls_last(), F.col("id").desc_nulls_last()]
    found = R.collect_newer(df, ["k"], order, F.col("id"), "newer", F.floor(F.col("t") / 7)).collect()
    got = {r["id"]: r["newer"] for r in found}
    assert len(found) == len(rows)
    for key in {r[0] for r in rows}:
        members = sorted(((-1 if t is None else t, i) for k, i, t in rows if k == key), reverse=True)
        for pos, (_, i) in enumerate(members):
            assert got[i] == [j for _, j in members[:pos]]


def test_running_total_matches_brute_force(spark):
    rng = random.Random(5)
    # made-up rows: one hot key and NULL keys
    rows = [(rng.choice(["hot"] * 6 + ["x", None]), i, rng.randint(-3, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    for parts in (2, 50):
        got = {r["i"]: r["total"] for r in
               ST.running_total(df, ["k"], [F.col("i").asc()], F.col("v"), "total", parts).collect()}
        for key in {r[0] for r in rows}:
            acc = 0
            for kk, i, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
                acc += v
                assert got[i] == acc


def test_rank_within_matches_brute_force(spark):
    rows = [("hot" if i % 5 else "cold", i, (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    got = {r["i"]: (r["__rank"], r["__n"]) for r in
           ST.rank_within(df, ["k"], [F.col("v").asc(), F.col("i").asc()], 30).collect()}
    for key in ("hot", "cold"):
        members = sorted((v, i) for k, i, v in rows if k == key)
        for pos, (_, i) in enumerate(members, start=1):
            assert got[i] == (pos, len(members))


def test_window_and_distributed_paths_agree(spark):
    rows = [("hot" if i % 4 else None, i, (i * 13) % 29) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    order = [F.col("v").asc(), F.col("i").asc()]
    key = Window.partitionBy("k")
    small = df.select("i", F.row_number().over(key.orderBy(*order)), F.count("*").over(key))
    big = ST.rank_within(df, ["k"], order, 16).select("i", "__rank", "__n")
    assert small.exceptAll(big).count() == 0 and big.exceptAll(small).count() == 0
    a = df.select("i", F.sum("v").over(key.orderBy(*order)))
    b = ST.running_total(df, ["k"], order, F.col("v"), "t", 16).select("i", "t")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = df.select("i", F.collect_list("i").over(key.orderBy(*order).rowsBetween(1, 4)))
    d = R.collect_next(df, ["k"], order, F.col("i"), "n", 4, 16).select("i", "n")
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0


def test_pivot_keeps_groups_with_only_unlisted_steps(spark):
    df = spark.createDataFrame([("r1", "FIRST", "ok"), ("r1", "LAST", "fail"), ("r2", "OTHER", "ok")],
                               "run string, step string, label string")
    got = {r["run"]: (r["FIRST"], r["LAST"]) for r in
           R.pivot_steps(df, ["run"], "step", "label", ["FIRST", "LAST"]).collect()}
    assert got == {"r1": ("ok", "fail"), "r2": (None, None)}


def test_arrays_of_newer_rows_are_not_shuffled(spark, monkeypatch):
    """A key of n rows has n * n / 2 array entries; what moves between tasks stays in line with n."""
    monkeypatch.setattr(R, "STRETCH_ROWS", 300, raising=False)
    df = spark.range(3000).select(F.lit("hot").alias("k"), "id", F.xxhash64("id").alias("v"))

    def moved():
        return spark.sparkContext._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()

    before = moved()
    newer = R.collect_newer(df, ["k"], [F.col("id").desc()], F.col("v"), "newer", F.floor(F.col("id") / 1500))
    entries = newer.agg(F.sum(F.size("newer")), F.max(F.xxhash64("newer"))).first()[0]
    assert entries == 3000 * 2999 // 2
    assert moved() - before < 8 * entries / 10


def test_digests_of_newer_rows_differ_where_the_arrays_do(spark):
    order = [F.col("t").desc()]
    rows = [("a", 4, []), ("a", 3, [1]), ("a", 2, []), ("b", 4, [1]), ("b", 3, []), ("b", 2, []), ("c", 4, []), ("c", 3, [1]), ("c", 2, [])]
    df = spark.createDataFrame(rows, "k string, t int, v array<int>")
    arrays = {(r["k"], r["t"]): tuple(map(tuple, r["n"])) for r in R.collect_newer(df, ["k"], order, F.col("v"), "n", F.col("t")).collect()}
    digests = {(r["k"], r["t"]): r["n"] for r in R.digest_newer(df, ["k"], order, F.col("v"), "n").collect()}
    assert all((arrays[x] == arrays[y]) == (digests[x] == digests[y]) for x in arrays for y in arrays)
