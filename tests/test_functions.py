"""Parsing, key transforms, names and period helpers on hand-made odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from fincairn.functions import apply_transform, clean_column_name, money, period_label, period_symbols, text_date
from fincairn.functions.names import managed_name, unprefixed_name


def test_money_text(spark):
    values = ["12.50", " -1,234.5 ", "N/A", "", None, "1.234", "12.", "--1", "7", "1,000,000.00", "abc"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(money("v")).collect()]
    assert got == [Decimal("12.50"), Decimal("-1234.50"), None, None, None, None, None, None, Decimal("7.00"),
                   Decimal("1000000.00"), None]


def test_text_dates(spark):
    values = ["2024-03-05", "3/5/2024", "12/31/2025", "2024-02-30", "2024-3-5", "", None, "13/1/2024"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text_date("v")).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2025, 12, 31), None, None, None, None, None]


def test_key_transforms(spark):
    df = spark.createDataFrame([("L132",), ("132",), ("l12",), (" L12",), ("D7",), (None,)], "v string")
    rows = df.select(
        apply_transform("v", "strip_L"), apply_transform("v", "add_L"), apply_transform("v", "add_prefix:L")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("132", None, "LL132"), (None, "L132", "L132"), (None, None, "Ll12"),
        (None, None, "L L12"), (None, None, "LD7"), (None, None, None),
    ]


def test_clean_column_names():
    assert clean_column_name("\ufeffAccount ID") == "account_id"
    assert clean_column_name("  Amount ($) ") == "amount"
    assert clean_column_name("a--b//c") == "a_b_c"
    assert clean_column_name("!!!") == "unnamed"
    assert clean_column_name("Tranid") == "tranid"


def test_managed_names():
    assert managed_name("ss", "dbo.Sites") == "ss__dbo__Sites"
    assert unprefixed_name("ss__dbo__IFSLocations") == "dbo.IFSLocations"
    assert unprefixed_name("Transaction") is None


def test_period_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (None,)], "d date")
    got = [tuple(r) for r in df.select(*[period_label("d", g) for g in ("monthly", "quarterly", "yearly")]).collect()]
    assert got == [("2024-02", "2024-Q1", "2024"), (None, None, None)]


def test_period_symbols():
    s = period_symbols(dt.date(2024, 8, 15))
    assert s["current_quarter_start"] == "2024-07-01"
    assert s["current_quarter_end"] == "2024-09-30"
    assert s["current_month_end"] == "2024-08-31"
    assert period_symbols(dt.date(2024, 12, 3))["current_quarter_end"] == "2024-12-31"
