"""Small column helpers shared by the other function modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def ts_literal(value) -> Column:
    """A naive datetime as a timestamp without time zone, independent of any zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def sum_where(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds (null rows add nothing)."""
    return F.sum(F.when(cond, as_col(value)))
