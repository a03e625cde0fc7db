"""Upsert, schema evolution, managed tables, syncs and file import/export."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from fincairn.operators.current import latest_by_key
from fincairn.operators.upsert import evolve_append, upsert_by_key
from fincairn.plans import sync
from fincairn.sources.files import export_csv, read_delimited


def test_upsert_replaces_keys_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n"), (3, "c")], "id long, v string")
    batch = spark.createDataFrame([(2, "B1"), (2, "B2"), (None, "m"), (4, "d")], "id long, v string")
    got = Counter(tuple(r) for r in upsert_by_key(target, batch).collect())
    assert got == Counter([(1, "a"), (None, "n"), (3, "c"), (2, "B1"), (2, "B2"), (None, "m"), (4, "d")])
    empty = batch.where(F.lit(False))
    assert Counter(map(tuple, upsert_by_key(target, empty).collect())) == Counter(map(tuple, target.collect()))


def test_upsert_compares_keys_as_text(spark):
    target = spark.createDataFrame([("007", "x"), ("7", "y")], "id string, v string")
    batch = spark.createDataFrame([("7", "z")], "id string, v string")
    assert sorted(map(tuple, upsert_by_key(target, batch).collect())) == [("007", "x"), ("7", "z")]


def test_evolve_adds_columns_at_the_end(spark):
    stored = spark.createDataFrame([(1, "a")], "id long, x string")
    batch = spark.createDataFrame([(2, "new", "b")], "id long, extra string, x string")
    out, added = evolve_append(stored, batch)
    assert out.columns == ["id", "x", "extra"] and added == ["extra"]
    assert Counter(map(tuple, out.collect())) == Counter([(1, "a", None), (2, "b", "new")])


def test_incremental_sync_is_rerunnable(spark, sf_tiny):
    first = sync.gl_incremental_sync(spark, sf_tiny)
    want = latest_by_key(spark.read.parquet(f"{sf_tiny}/gl_posting.parquet"), ["transaction", "transactionline", "accountingbook"])
    assert Counter(map(tuple, first.collect())) == Counter(map(tuple, want.collect()))
    again = sync.gl_incremental_sync(spark, sf_tiny)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, want.collect()))


def test_incremental_sync_in_two_windows_equals_one_run(spark, sf_tiny):
    folder = sf_tiny
    cut = dt.datetime(2025, 1, 1)
    src = spark.read.parquet(f"{folder}/gl_posting.parquet")
    # two runs whose watermarks leave no gap, against a fresh state area
    statuses = sync.sync_incremental(spark, folder + "/", ["gl_posting"], {"gl_posting": None})
    assert statuses[0].ok
    statuses = sync.sync_incremental(spark, folder + "/", ["gl_posting"], {"gl_posting": cut})
    state = sync.current_state(spark, folder + "/", "gl_posting")
    want = latest_by_key(src, ["transaction", "transactionline", "accountingbook"])
    assert Counter(map(tuple, state.collect())) == Counter(map(tuple, want.collect()))


def test_failed_table_does_not_stop_others(spark, sf_tiny):
    statuses = sync.sync_full(spark, sf_tiny, ["no_such_table", "gl_txn_line"])
    assert [s.ok for s in statuses] == [False, True]


def test_csv_import_with_bom_short_and_long_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "in.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\ufeffAccount ID,Name (Full),Amount $\n1,Cash,10.5\n2,Short\n3,Long,1,extra\n4,\"Quoted, name\",\n")
    df = read_delimited(spark, path)
    assert df.columns == ["account_id", "name_full", "amount"]
    assert [tuple(r) for r in df.orderBy("account_id").collect()] == [
        ("1", "Cash", "10.5"), ("2", "Short", None), ("3", "Long", "1"), ("4", "Quoted, name", None)
    ]
    headless = read_delimited(spark, path, has_header=False)
    assert headless.columns == ["col_0", "col_1", "col_2"]


def test_csv_export_round_trip(spark):
    src = spark.createDataFrame(
        [(1, "a,b", 'say "hi"', None), (2, "plain", "x", dt.datetime(2024, 1, 2, 3, 4, 5))],
        "id long, t string, q string, ts timestamp_ntz",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    export_csv(src, path)
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert Counter(map(tuple, back.collect())) == Counter([("1", "a,b", 'say "hi"', None), ("2", "plain", "x", "2024-01-02 03:04:05")])


def test_freshness_states(spark):
    log = spark.createDataFrame(
        [("netsuite", "p", "Transaction", dt.datetime(2025, 1, 1, 10, 0), 5, "incremental", True, None, 1.0),
         ("sqlserver", "q", "dbo.Sites", dt.datetime(2025, 1, 1, 9, 30), 5, "full", True, None, 1.0)],
        sync.WATERMARK_SCHEMA,
    )
    as_of = dt.datetime(2025, 1, 1, 10, 15)
    fresh = sync.freshness_from(spark, log, ["ns__Transaction", "ss__dbo__Sites"], as_of).collect()[0]
    assert (fresh.status, fresh.missing_tables) == ("fresh", 0)
    stale = sync.freshness_from(spark, log, ["Transaction", "dbo.Sites"], as_of + dt.timedelta(hours=1)).collect()[0]
    assert stale.status == "stale"
    missing = sync.freshness_from(spark, log, ["Transaction", "nosuch"], as_of).collect()[0]
    assert (missing.status, missing.missing_tables) == ("missing", 1)


def test_incremental_sync_logs_run_time_rows_and_next_watermark(spark, sf_tiny):
    folder = sf_tiny + "//"
    run = dt.datetime(2026, 3, 1, 12, 0)
    sync.gl_incremental_sync(spark, folder, watermarks={t: None for t in sync.LEDGER_TABLES}, run_time=run)
    log = sync.WatermarkLog(spark, folder).read().where(F.col("synced_at") == F.lit("2026-03-01 12:00:00").cast("timestamp_ntz"))
    got = {r.table_name: (r.row_count, r.next_watermark, r.mode, r.ok) for r in log.collect()}
    for table in sync.LEDGER_TABLES:
        src = spark.read.parquet(f"{sf_tiny}/{table}.parquet")
        stats = src.agg(F.count(F.lit(1)), F.max("lastmodifieddate")).collect()[0]
        assert got[table] == (stats[0], stats[1], "incremental", True)
    # an empty pull from beyond the newest row still records a watermark
    later = dt.datetime(2030, 1, 1)
    statuses = sync.sync_incremental(spark, folder, ["gl_posting"], {"gl_posting": later}, run_time=later)
    assert statuses[0].ok and statuses[0].rows_read == 0
    assert sync.WatermarkLog(spark, folder).latest("gl_posting") == later


def test_typing_quarantines_each_rejected_value(spark):
    # made-up landed rows with dirty money and dates
    df = spark.createDataFrame(
        [("1", "12.50", "2024-01-02"), ("2", "N/A", "13/45/2024"), ("3", " ", None), ("4", "1,000.00", "2/3/2024")],
        "id string, amount string, trandate string",
    )
    spec = (("t", "amount", "decimal(18,2)", "money"), ("t", "trandate", "date", "text_date"))
    counts, typed, quarantine = sync.typed_landing_from({"t": df}, spec)
    got = {r.column_name: (r.rows, r.converted, r.empty, r.rejected) for r in counts.collect()}
    assert got == {"amount": (4, 2, 1, 1), "trandate": (4, 2, 1, 1)}
    assert sorted(map(tuple, quarantine.collect())) == [("t", "amount", "N/A"), ("t", "trandate", "13/45/2024")]
    assert typed["t"].schema["amount"].dataType.simpleString() == "decimal(18,2)"


def test_full_and_incremental_syncs_mix(spark, sf_tiny):
    folder = sf_tiny + "///"
    src = spark.read.parquet(f"{sf_tiny}/gl_posting.parquet")
    want = latest_by_key(src, ["transaction", "transactionline", "accountingbook"])
    full = sync.gl_full_sync(spark, folder)
    assert Counter(map(tuple, full.collect())) == Counter(map(tuple, src.collect()))  # the raw extract, repeats kept
    state = sync.gl_incremental_sync(spark, folder)
    assert Counter(map(tuple, state.collect())) == Counter(map(tuple, want.collect()))
    again = sync.gl_full_sync(spark, folder)
    assert again.count() == src.count()


def test_source_choice_rules(spark, sf_tiny):
    specs = (
        sync.QuerySource("several", ("Transaction",), sources=2),
        sync.QuerySource("local", ("nosuch",), preference="prefer_local"),
        sync.QuerySource("remote", ("Transaction",), preference="prefer_remote"),
        sync.QuerySource("missing", ("nosuch",)),
        sync.QuerySource("offline", ("nosuch",), live_available=False),
    )
    got = {r.query: (r.choice, r.freshness) for r in sync.source_choice(spark, sf_tiny, specs).collect()}
    assert got["several"][0] == "stored"
    assert got["local"] == ("stored", "missing")
    assert got["remote"][0] == "live"
    assert got["missing"] == ("live", "missing")
    assert got["offline"] == ("stored", "missing")


def test_schema_evolution_refuses_a_type_change(spark):
    import pytest

    stored = spark.createDataFrame([(1, "a")], "id long, x string")
    batch = spark.createDataFrame([(2, 5)], "id long, x int")
    with pytest.raises(TypeError):
        evolve_append(stored, batch)


def test_semicolon_delimited_import(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "in.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Id;Name\n1;a,b\n2;\n")
    df = read_delimited(spark, path, delimiter=";")
    assert [tuple(r) for r in df.orderBy("id").collect()] == [("1", "a,b"), ("2", None)]


def test_first_pull_of_large_tables_counts_and_keeps_every_row(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fincairn.sources.tables.Tables.size", lambda *_: 64 << 20)
    for name, ids in (("edited", "id % 900"), ("unedited", "id")):
        folder = f"{tmp_path}/{name}"
        rows = spark.range(1000).selectExpr(f"{ids} AS id", "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, 0, 0, id) AS lastmodifieddate")
        rows.write.parquet(f"{folder}/gl_transaction.parquet")
        [status] = sync.sync_incremental(spark, folder, ["gl_transaction"])
        assert (status.ok, status.rows_read) == (True, 1000)
        assert sync.WatermarkLog(spark, folder).latest("gl_transaction") == dt.datetime(2024, 1, 1, 0, 16, 39)
        stored = sync.current_state(spark, folder, "gl_transaction")
        assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, latest_by_key(rows, ["id"]).collect()))
