"""Seeds as CSV, and releases from one database to another."""

from __future__ import annotations

import pytest
from runlens.sources import logs

# Made-up texts that are hard to keep in a CSV file.
TEXTS = ["", " ", "a", " a ", "\t", '"', '""', 'a"b', "a,b", "\\", 'a\\"b', "\\n", "one\ntwo", "#x", "null", "NULL", "-", "é字",
         "'", "\n", "a\rb", "\r\n", "a\\", '",', "0600-1200", "nan"]


def test_any_text_survives_a_seed_file(spark, tmp_path):
    rows = [(t, n, t[::-1]) for n, t in enumerate(TEXTS)] + [(None, None, "x"), ("y", None, None)]
    logs.write_seed(spark.createDataFrame(rows, "name string, salary long, other string"), f"{tmp_path}/s.csv")
    found = logs.load_seed(spark, f"{tmp_path}/s.csv", {"salary": "bigint"})
    assert found.dtypes == [("name", "string"), ("salary", "bigint"), ("other", "string")]
    assert sorted(map(str, found.collect())) == sorted(str(r) for r in spark.createDataFrame(rows, found.schema).collect())


def test_a_plain_seed_file(spark, tmp_path):
    (tmp_path / "s.csv").write_text('job_title,salary\n"Chief, acting",10\nPilot,\nCook,many\n')
    assert [tuple(r) for r in logs.load_seed(spark, f"{tmp_path}/s.csv", {"salary": "bigint"}).collect()] == [
        ("Chief, acting", 10), ("Pilot", None), ("Cook", None)]
