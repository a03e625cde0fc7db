"""Order-free comparison of Spark rows with DuckDB rows; decimals must be equal exactly."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, duck_rows):
    """``duck_rows``: rows, or an executed DuckDB statement, whose column names must then be the same too."""
    if hasattr(duck_rows, "fetchall"):
        assert spark_df.columns == [x[0] for x in duck_rows.description]
        duck_rows = duck_rows.fetchall()
    got_rows = spark_df.collect()
    got = as_bag(tuple(r) for r in got_rows)
    want = as_bag(duck_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(got_rows)} Spark rows vs {sum(want.values())} oracle rows; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
