"""Snapshot calendar: run dates, snapshot dates and month arithmetic.

A job runs on `run_date`; it sees the snapshot of the day before, stored as
the integer yyyymmdd in `fecha_proceso`. Months are yyyymm integers
(`fecha_proceso div 100`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_int(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def snapshot_day(run_date: str | dt.date) -> int:
    """yyyymmdd of the snapshot a run on `run_date` reads (the day before)."""
    return day_int(as_date(run_date) - dt.timedelta(days=1))


def previous_months(run_date, months: int) -> list[int]:
    """yyyymm of the calendar months before the snapshot's month, newest first."""
    snap = snapshot_day(run_date)
    last = snap // 10000 * 12 + snap // 100 % 100 - 1
    return [(last - back) // 12 * 100 + (last - back) % 12 + 1 for back in range(1, months + 1)]


def month_start(yyyymmdd: int) -> int:
    return (yyyymmdd // 100) * 100 + 1


def period(date_col: str | Column = "fecha_proceso") -> Column:
    """yyyymm of a yyyymmdd integer column."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.call_function("div", c, F.lit(100)).cast("int")


def yyyymm(date_col: Column) -> Column:
    """yyyymm of a DATE column."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


def history_range(run_date_col: Column, months: int = 3) -> tuple[Column, Column]:
    """First and last yyyymm of the `months` calendar months before the
    snapshot's month (the snapshot is the day before the run)."""
    snap_month = F.trunc(F.date_sub(run_date_col, 1), "MM")
    return yyyymm(F.add_months(snap_month, -months)), yyyymm(F.add_months(snap_month, -1))


def minus_months_overflowing(run_date_col: Column, n: int) -> Column:
    """run_date minus n months the way the first version of the job did it:
    keep the day of month and run on into the next month when the target
    month is too short (31 March minus one month is 3 March)."""
    return F.date_add(
        F.add_months(F.trunc(run_date_col, "MM"), -n), F.dayofmonth(run_date_col) - 1
    )


def history_range_compat(run_date_col: Column, months: int = 3) -> tuple[Column, Column]:
    """The first job version's history range, anchored on the run date with
    overflowing month subtraction."""
    return (
        yyyymm(minus_months_overflowing(run_date_col, months)),
        yyyymm(minus_months_overflowing(run_date_col, 1)),
    )
