"""Every query with reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import pytest

from runlens import jobs
from runlens.plans import sql as reference_sql
from tests import compare


@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_reference_sql(spark, sf001, name):
    missing, extra, columns, counts = compare.diff(getattr(jobs, name)(spark, sf001), sf001,
                                                   reference_sql.load(name))
    assert columns is None, columns
    assert not missing and not extra, (counts, missing[:2], extra[:2])


@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = str(data_root / "odd")
    missing, extra, columns, counts = compare.diff(getattr(jobs, name)(spark, odd), odd,
                                                   reference_sql.load(name))
    assert columns is None, columns
    assert not missing and not extra, (counts, missing[:2], extra[:2])
