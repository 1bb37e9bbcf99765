"""Column expressions used by the reports.

Every function returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation.  The only Python code is the
JSON pretty-printer in :mod:`runlens.functions.jsontext`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.session import as_timestamp

# Pattern of the numeric feed id embedded in a feed name, e.g. "orders (ID_NUMBER:-123)".
# The greedy prefix makes the last marker win; "(?d)" limits "." and the anchors to
# "\n" line ends so that a name spanning several lines has no id.
ID_PATTERN = r"(?d)^.*\(ID_NUMBER:-(\d+)\).*\z"

# Open-range bounds and the default text declared for the init-log jobs.
INFINITY_PAST = dt.date(1970, 1, 1)
INFINITY_FUTURE = dt.date(9999, 12, 31)
DEFAULT_STRING = "DEFAULT"

_EPOCH = dt.datetime(1970, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_literal(as_of) -> Column:
    """The evaluation time as a zone-less timestamp literal."""
    return F.lit(as_timestamp(as_of)).cast("timestamp_ntz")


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less time (UTC wall clock).

    ``timestampdiff`` on zone-less values does not depend on the session zone.
    """
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(c))


def event_age(c, as_of, unit: str = "SECOND") -> Column:
    """Number of ``unit`` boundaries between a time and the evaluation time.

    The age is counted on clock boundaries, not elapsed time: from 10:00:59.9
    to 10:01:00.1 is one second and one minute.  Both sides are truncated to
    the unit first; a future time has a negative age.
    """
    t = as_timestamp(as_of)
    as_of_s = int((t - _EPOCH).total_seconds() // 1)
    secs = epoch_seconds(c)
    if unit.upper() == "SECOND":
        return F.lit(as_of_s) - secs
    if unit.upper() == "MINUTE":
        return F.lit(as_of_s // 60) - F.floor(secs / F.lit(60)).cast("long")
    raise ValueError(f"unsupported unit {unit}")


def elapsed(start, end, as_of) -> Column:
    """Interval from ``start`` to ``end``, or to the evaluation time while ``end`` is NULL."""
    return F.coalesce(_col(end), as_of_literal(as_of)) - _col(start)


def interval_seconds(c) -> Column:
    """A day-to-second interval as fractional seconds (double)."""
    return _interval_micros(c).cast("double") / F.lit(1e6)


def _interval_micros(c) -> Column:
    # extract() gives the parts of a day-to-second interval; seconds carry the fraction.
    iv = _col(c)
    return (F.extract(F.lit("DAY"), iv).cast("long") * F.lit(86_400_000_000)
            + F.extract(F.lit("HOUR"), iv).cast("long") * F.lit(3_600_000_000)
            + F.extract(F.lit("MINUTE"), iv).cast("long") * F.lit(60_000_000)
            + (F.extract(F.lit("SECOND"), iv) * F.lit(1_000_000)).cast("long"))


def diff_seconds(later, earlier) -> Column:
    """``later - earlier`` of two zone-less times, in fractional seconds (double)."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)).cast("double") / F.lit(1e6)


def run_title(run_id, start_date) -> Column:
    """Dashboard title of a run; NULL when either part is NULL (no space before "at" by design)."""
    return F.concat(F.lit("Running Pipeline with Id: "), _col(run_id), F.lit("at "),
                    _col(start_date).cast("string"))


def parse_log_date(c) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date; impossible or non-ISO text gives NULL."""
    text = _col(c)
    return F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_log_datetime(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.fraction]Z`` text to a zone-less time, without a zone shift.

    The trailing ``Z`` is a literal: the wall-clock time is kept as written,
    to the microsecond.
    Offsets such as ``+02:00``, missing ``Z`` or impossible values give NULL.
    """
    text = _col(c)
    shape = r"\A(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d+)?Z\z"
    return F.when(text.rlike(shape), F.regexp_extract(text, shape, 1).try_cast("timestamp_ntz"))


def date_range(start, end, when: Column | None = None) -> Column:
    """Inclusive array of dates from ``start`` to ``end``; ``[]`` when reversed, NULL or not ``when``."""
    s, e = _col(start), _col(end)
    cond = s.isNotNull() & e.isNotNull() & (s <= e)
    if when is not None:
        cond = F.coalesce(when, F.lit(False)) & cond
    return F.when(cond, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>"))


def extract_id(c, pattern: str = ID_PATTERN) -> Column:
    """The integer captured by ``pattern`` (the feed id of a name), NULL without a match."""
    return F.nullif(F.regexp_extract(_col(c), pattern, 1), F.lit("")).cast("long")


def surrogate_key(*cols) -> Column:
    """Hex MD5 of the values joined by ``-``, a NULL counting as the empty string."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def batch_id_column(batch_id: int = 0) -> Column:
    """Id of the job that produced a table, as ``CloudRunId``."""
    return F.lit(int(batch_id)).cast("long")


def default_bounds(as_of) -> list[Column]:
    """Yesterday, tomorrow, the open-range dates and the default text for an evaluation time."""
    today = F.to_date(as_of_literal(as_of))
    return [
        F.date_add(today, -1).alias("yesterday"),
        F.date_add(today, 1).alias("tomorrow"),
        F.lit(INFINITY_PAST).alias("infinity_past"),
        F.lit(INFINITY_FUTURE).alias("infinity_future"),
        F.lit(DEFAULT_STRING).alias("default_string"),
    ]


def seconds_since_midnight(c) -> Column:
    """``HH:mm:ss`` text to seconds since midnight (int); unparseable text gives NULL."""
    text = _col(c)
    parts = F.split(text, ":")
    h = parts.getItem(0).try_cast("int")
    m = parts.getItem(1).try_cast("int")
    s = parts.getItem(2).try_cast("int")
    ok = (text.rlike(r"\A\d{2}:\d{2}:\d{2}\z") & (h < 24) & (m < 60) & (s < 60))
    return F.when(ok, h * 3600 + m * 60 + s).cast("int")
