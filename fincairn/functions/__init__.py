"""Column expressions shared by every job."""

from fincairn.functions.columns import as_col, sum_where, ts_literal
from fincairn.functions.keys import TRANSFORMS, apply_transform, key_text
from fincairn.functions.names import clean_column_name, managed_name, unprefixed_name
from fincairn.functions.parsing import (
    MONEY_TYPE,
    TOTAL_TYPE,
    iso_date,
    money,
    money_state,
    percent,
    text_date,
    total,
    total_or_zero,
)
from fincairn.functions.periods import period_label, period_symbols

__all__ = [
    "MONEY_TYPE",
    "TOTAL_TYPE",
    "TRANSFORMS",
    "apply_transform",
    "as_col",
    "clean_column_name",
    "iso_date",
    "key_text",
    "managed_name",
    "money",
    "money_state",
    "percent",
    "period_label",
    "period_symbols",
    "sum_where",
    "text_date",
    "total",
    "total_or_zero",
    "ts_literal",
    "unprefixed_name",
]
