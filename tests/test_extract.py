"""Scoped scans and extract slice plans cover exactly the rows they promise."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from fincairn.functions import text_date
from fincairn.sources.extract import Scope, SlicedExtract, jdbc_slice_predicates, scan, slice_plan_from


def test_slices_cover_the_table(spark, sf_small, tmp_path):
    rows = spark.read.parquet(f"{sf_small}/gl_transaction.parquet")
    date = text_date("trandate")
    stored = SlicedExtract.write(rows, date, f"{tmp_path}/slices")
    for cap in (100_000, 1000, 300):
        plan = slice_plan_from(rows, date, cap).collect()
        assert sum(r.row_count for r in plan) == rows.count()
        slices = [r.slice for r in plan]
        if cap == 100_000:
            assert slices == ["all"]
        else:
            assert "null" in slices or rows.where(date.isNull()).count() == 0
        assert Counter(map(tuple, stored.plan(cap).collect())) == Counter(map(tuple, plan))
        parts = {r.slice: stored.read(r.slice).collect() for r in plan}
        assert {k: len(x) for k, x in parts.items()} == {r.slice: r.row_count for r in plan}
        assert Counter(tuple(x) for part in parts.values() for x in part) == Counter(map(tuple, rows.collect()))


def test_a_slice_opens_only_its_own_files(spark, tmp_path):
    rows = spark.sql("SELECT id, make_date(2020 + id % 4, 1 + id % 12, 1) AS day FROM range(200)")
    stored = SlicedExtract.write(rows, F.col("day"), f"{tmp_path}/slices")
    assert "PartitionFilters: [isnotnull(_year" in stored.read("2021")._jdf.queryExecution().executedPlan().toString()
    assert {x.day.year for x in stored.read("2021").collect()} == {2021}


def test_heavy_years_split_into_quarters(spark):
    days = [dt.date(2024, m, 1).isoformat() for m in range(1, 13)] * 5 + ["2023-05-05", "", None]
    df = spark.createDataFrame([(d,) for d in days], "trandate string")
    plan = {r.slice: r.row_count for r in slice_plan_from(df, text_date("trandate"), cap=10).collect()}
    assert plan == {"2024-Q1": 15, "2024-Q2": 15, "2024-Q3": 15, "2024-Q4": 15, "2023": 1, "null": 2}


def test_jdbc_predicates():
    preds = jdbc_slice_predicates("d", ["2024-Q4", "2023", "null"])
    assert preds == ["d >= DATE '2024-10-01' AND d < DATE '2025-01-01'",
                     "d >= DATE '2023-01-01' AND d < DATE '2024-01-01'", "d IS NULL"]


def test_scope_filters(spark):
    df = spark.createDataFrame(
        [(1, "A", None, dt.datetime(2025, 1, 1)), (2, "B", "x", dt.datetime(2024, 12, 31)), (3, "a", None, dt.datetime(2025, 2, 1))],
        "id long, t string, s string, lastmodifieddate timestamp_ntz",
    )
    got = scan(df, Scope(columns=("id",), filters={"t": ["A", "a"], "s": None}, since=dt.datetime(2025, 1, 1)))
    assert sorted(r.id for r in got.collect()) == [1, 3]
    assert scan(df, Scope(limit=2)).count() == 2
    assert scan(df, Scope(filters={"t": "a"})).select(F.col("id")).collect()[0].id == 3
