"""Key transforms used when a fact column links to a reference key.

Source systems spell the same key differently: a location ``132`` in the
ledger is ``L132`` in the site hub.  A link names one of these transforms and
both sides are then compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fincairn.functions.columns import as_col

# Transform names in the order link discovery tries them (earlier wins ties).
TRANSFORMS = ("raw", "strip_L", "strip_D", "strip_E", "add_L", "add_D", "add_E")


def key_text(col: str | Column) -> Column:
    """Key as exact text (numbers as their decimal digits)."""
    return as_col(col).cast("string")


def apply_transform(col: str | Column, transform: str) -> Column:
    """Apply a named key transform; null when the value does not fit it.

    ``strip_X`` keeps the digits of values of the form ``X`` + ASCII digits;
    ``add_X`` puts ``X`` in front of all-digit values; ``add_prefix:P`` puts
    any text ``P`` in front of every value.
    """
    c = key_text(col)
    if transform == "raw":
        return c
    if transform.startswith("strip_") and len(transform) == 7:
        letter = transform[-1]
        return F.when(c.rlike(f"^{letter}[0-9]+$"), F.substring(c, 2, 1 << 30))
    if transform.startswith("add_") and len(transform) == 5:
        letter = transform[-1]
        return F.when(c.rlike("^[0-9]+$"), F.concat(F.lit(letter), c))
    if transform.startswith("add_prefix:"):
        return F.concat(F.lit(transform.split(":", 1)[1]), c)
    raise ValueError(f"unknown key transform {transform!r}")
