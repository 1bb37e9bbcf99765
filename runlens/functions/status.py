"""The three status rules of the reports.

They differ on purpose and must not be merged: the step rule (step matrix),
the instance rule (instance status) and the run rule (run overview) use
different terminal steps, timeouts and clock units.  Status values are
compared exactly, so ``SUCCESS`` or ``success `` count as unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions.columns import event_age


def _ev(event, field: str) -> Column:
    base = F.col(event) if isinstance(event, str) else event
    return base.getField(field)


def classify_step(event, as_of, timeout_s: int = 600) -> Column:
    """Step rule: fail, success, else progress while the start is younger than the timeout, else lost."""
    status = _ev(event, "Status")
    young = event_age(_ev(event, "StartDateTime"), as_of, "SECOND") < F.lit(timeout_s)
    return (F.when(status == "fail", "fail")
            .when(status == "success", "success")
            .when(young, "progress")
            .otherwise("lost"))


def classify_instance(event, as_of, terminal: str = "FINAL_EVENT", start_min: int = 1,
                      idle_s: int = 100) -> Column:
    """Instance rule.

    ``start`` is in progress under ``start_min`` minute boundaries since the
    start; a non-terminal ``success`` is in progress while its start is under
    ``idle_s`` seconds old; ``fail`` is fail; any other status gives NULL.
    """
    status = _ev(event, "Status")
    start = _ev(event, "StartDateTime")
    return (F.when(status == "start",
                   F.when(event_age(start, as_of, "MINUTE") < F.lit(start_min), "in progress")
                   .otherwise("lost"))
            .when(status == "success",
                  F.when(_ev(event, "Name") == terminal, "success")
                  .when(event_age(start, as_of, "SECOND") < F.lit(idle_s), "in progress")
                  .otherwise("lost"))
            .when(status == "fail", "fail"))


def classify_run(event, as_of, terminal: str = "LAST_EVENT", timeout_s: int = 300) -> Column:
    """Run rule.

    A non-terminal ``success`` is timed from its end (a NULL end is lost), a
    ``start`` from its start; ``fail`` is fail; any other status gives NULL.
    """
    status = _ev(event, "Status")
    end_age = event_age(_ev(event, "EndDateTime"), as_of, "SECOND")
    start_age = event_age(_ev(event, "StartDateTime"), as_of, "SECOND")
    return (F.when(status == "fail", "fail")
            .when(status == "success",
                  F.when(_ev(event, "Name") == terminal, "success")
                  .when(end_age < F.lit(timeout_s), "progress")
                  .otherwise("lost"))
            .when(status == "start",
                  F.when(start_age < F.lit(timeout_s), "progress").otherwise("lost")))
