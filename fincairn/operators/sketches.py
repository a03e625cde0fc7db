"""Summaries of column values from which columns are compared without reading their tables again."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sketch keeps up to 2**15 hashes (256 KB).  Sets of fewer values are compared exactly;
# a shared part of a tenth of two larger sets is off by 1.7 percent (standard error).
SKETCH_SIZE = 15


def column_sketches(table: DataFrame, columns: Mapping[str, Column], size: int = SKETCH_SIZE) -> DataFrame:
    """``column_name`` and ``sketch`` for each named expression: a theta sketch of its distinct text values.

    Nulls and empty texts don't count.  All columns are summarised in one pass
    that combines sketches before anything is shuffled.
    """
    sketches = table.agg(*(F.theta_sketch_agg(F.nullif(x.cast("string"), F.lit("")), size).alias(f"s{i}") for i, x in enumerate(columns.values())))
    rows = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(f"s{i}").alias("sketch")) for i, name in enumerate(columns)))
    return sketches.select(F.inline(rows))


def shared(a: str | Column, b: str | Column) -> Column:
    """Estimated number of values in both sketches."""
    return F.theta_sketch_estimate(F.theta_intersection(a, b))

