"""Period labels and period symbols for reports and dashboard parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fincairn.functions.columns import as_col

GRAINS = ("monthly", "quarterly", "yearly")


def period_label(date_col: str | Column, grain: str = "monthly") -> Column:
    """Label a date by period: ``YYYY-MM``, ``YYYY-Qn`` or ``YYYY``."""
    d = as_col(date_col)
    if grain == "monthly":
        return F.date_format(d, "yyyy-MM")
    if grain == "quarterly":
        return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))
    if grain == "yearly":
        return F.year(d).cast("string")
    raise ValueError(f"unknown period grain {grain!r}; use one of {GRAINS}")


def _quarter_start(day: dt.date) -> dt.date:
    return dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)


def _month_end(year: int, month: int) -> dt.date:
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def period_symbols(as_of: dt.date) -> dict[str, str]:
    """Resolve the named period symbols a dashboard parameter may hold.

    Symbols resolve against an explicit ``as_of`` day so results repeat.
    """
    q_start = _quarter_start(as_of)
    q_end_month = q_start.month + 2
    return {
        "today": as_of.isoformat(),
        "current_month_start": as_of.replace(day=1).isoformat(),
        "current_month_end": _month_end(as_of.year, as_of.month).isoformat(),
        "current_quarter_start": q_start.isoformat(),
        "current_quarter_end": _month_end(as_of.year, q_end_month).isoformat(),
        "current_year_start": dt.date(as_of.year, 1, 1).isoformat(),
        "current_year_end": dt.date(as_of.year, 12, 31).isoformat(),
    }
