"""Scalar Column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_body_no(c: ColumnOrName) -> tuple[Column, Column]:
    """Split a body number into its first three characters and the rest."""
    c = _col(c)
    return F.substring(c, 1, 3), F.substr(c, F.lit(4))


def keep_digits(c: ColumnOrName) -> Column:
    """Remove every character that is not an ASCII digit 0-9."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def pad_digits(c: ColumnOrName) -> Column:
    """Left-pad with zeros to three characters; longer text is cut to three."""
    return F.lpad(_col(c), 3, "0")


def concat_body_no(prefix: Column, digits: Column) -> Column:
    """Join prefix and digits with a hyphen; a NULL part gives NULL."""
    return F.concat(prefix, F.lit("-"), digits)


def normalize_body_no(c: ColumnOrName) -> Column:
    """Normalise a raw body number to ``AAA-999``.

    The first three characters are kept as they are, then a hyphen, then the
    digits found from the fourth character on, zero-padded or cut to three:
    ``BRT53_A`` -> ``BRT-053``, ``KLG5022-`` -> ``KLG-502``.  Nothing is trimmed
    or case-folded, so ``' ABC12'`` -> ``' AB-012'``.
    """
    prefix, rest = split_body_no(c)
    return concat_body_no(prefix, pad_digits(keep_digits(rest)))


def to_service_date(c: ColumnOrName) -> Column:
    """The calendar date of a local time, with no time-zone shift."""
    return _col(c).cast("date")


def parse_assignment_date(c: ColumnOrName) -> Column:
    """Parse month/day/year text such as ``3/9/2026`` or ``03/09/2026``.

    NULL stays NULL.  Text that names no valid date fails the job, whatever
    the session's ANSI setting, rather than turning into NULL.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit("M/d/yyyy")).cast("date")
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(
            parsed.isNull(),
            F.raise_error(F.concat(F.lit("unparseable assignment date: "), c)).cast("date"),
        )
        .otherwise(parsed)
    )


def corridor_code_to_text(c: ColumnOrName) -> Column:
    """Write an integer corridor code as decimal text (``5`` -> ``'5'``)."""
    return _col(c).cast("bigint").cast("string")


def previous_day(run_date: ColumnOrName) -> Column:
    """The service day a run date processes: the day before it."""
    return F.date_sub(F.to_date(_col(run_date)), 1)


def date_stamp(day: ColumnOrName) -> Column:
    """A day as ``YYYYMMDD`` text, for export file names."""
    return F.date_format(_col(day), "yyyyMMdd")


def day_range_predicate(ts: ColumnOrName, days: Iterable[dt.date]) -> Column:
    """True where a ``timestamp_ntz`` falls on one of ``days``.

    Written as half-open time ranges rather than a date cast, so that Parquet
    receives the bounds as pushed filters and skips row groups.  Consecutive
    days are merged into one range.
    """
    ts = _col(ts)
    ordered = sorted(set(days))
    if not ordered:
        return F.lit(False)
    ranges: list[list[dt.date]] = []
    for day in ordered:
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + dt.timedelta(days=1)
        else:
            ranges.append([day, day + dt.timedelta(days=1)])
    predicate = None
    for start, end in ranges:
        lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{end.isoformat()} 00:00:00").cast("timestamp_ntz")
        term = (ts >= lo) & (ts < hi)
        predicate = term if predicate is None else predicate | term
    return predicate
