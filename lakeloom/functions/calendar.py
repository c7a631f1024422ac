"""Calendar columns.

Commit times are instants; their calendar fields are taken in UTC whatever the
session time zone is, by shifting the instant so the session shows UTC wall time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.money import col_of


def year_month(date_col: str | Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(col_of(date_col), "yyyy-MM")


def year_month_of(year: str | Column, month: str | Column) -> Column:
    """'yyyy-MM' from integer year and month (cheaper than grouping on the text)."""
    return F.format_string("%04d-%02d", col_of(year), col_of(month))


def utc_wall_time(ts: str | Column, session_tz: str) -> Column:
    """The instant moved so that, shown in the session zone, it reads as its UTC wall time."""
    if session_tz in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return col_of(ts)
    return F.to_utc_timestamp(col_of(ts), session_tz)


def utc_month(ts: str | Column, session_tz: str) -> Column:
    """'yyyy-MM' of an instant, taken in UTC."""
    return F.date_format(utc_wall_time(ts, session_tz), "yyyy-MM")


def utc_date(ts: str | Column, session_tz: str) -> Column:
    """Calendar date of an instant, taken in UTC."""
    return F.to_date(utc_wall_time(ts, session_tz))


def utc_instant(text: str) -> Column:
    """A timestamp literal given as UTC wall time, e.g. '2023-01-01 00:00:00'."""
    return F.to_timestamp(F.lit(text.replace(" ", "T") + "Z"))
