"""Streaming jobs give the batch answer regardless of file split, order and restarts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from fincairn.operators.current import latest_by_key
from fincairn.streaming.ledger import gl_stream_upsert, posted_totals_from, run_posted_totals, run_posting_upsert

KEYS = ["transaction", "transactionline", "accountingbook"]


def _split_into_files(df, folder, prefix, parts, order_col):
    """Write ``df`` as ``parts`` files, newest rows first, so late versions arrive early."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order_col).desc())))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"tmp{i}"))
        src = os.path.join(folder, f"tmp{i}")
        part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, part), os.path.join(folder, f"{prefix}_{i:03d}.parquet"))


def test_posting_upsert_with_restart(spark, sf_tiny):
    src = spark.read.parquet(f"{sf_tiny}/gl_posting.parquet")
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_into_files(src, staging, "gl_posting", 6, "lastmodifieddate")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = sorted(f for f in os.listdir(staging) if f.startswith("gl_posting_"))
    for f in files[:3]:
        os.link(os.path.join(staging, f), os.path.join(landing, f))
    run_posting_upsert(spark, landing, "gl_posting_*.parquet", tag="restart-test", max_files=1)
    for f in files[3:]:
        os.link(os.path.join(staging, f), os.path.join(landing, f))
    store = run_posting_upsert(spark, landing, "gl_posting_*.parquet", tag="restart-test", max_files=2)
    # a rerun with no new files changes nothing
    store = run_posting_upsert(spark, landing, "gl_posting_*.parquet", tag="restart-test")
    want = latest_by_key(src, KEYS)
    got = store.read_current(KEYS, "lastmodifieddate")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_posted_totals_follow_moves_and_unposts(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = [(1, 1, 1, 100, "10.00", None, None, "T", "2024-01-01 00:00:00"), (1, 2, 1, 200, "-10.00", None, None, "T", "2024-01-01 00:00:00")]
    later = [(1, 1, 1, 300, "10.00", None, None, "T", "2024-02-01 00:00:00"), (1, 2, 1, 200, "-10.00", None, None, "F", "2024-02-01 00:00:00")]
    for name, rows in (("gl_posting_b.parquet", first), ("gl_posting_a.parquet", later)):
        df = spark.createDataFrame(rows, "transaction long, transactionline long, accountingbook long, account long, amount string, debit string, credit string, posting string, ts string")
        df.withColumn("lastmodifieddate", F.col("ts").cast("timestamp_ntz")).drop("ts").coalesce(1).write.parquet(os.path.join(folder, "w_" + name))
        part = [f for f in os.listdir(os.path.join(folder, "w_" + name)) if f.endswith(".parquet")][0]
        os.link(os.path.join(folder, "w_" + name, part), os.path.join(folder, name))
    totals = run_posted_totals(spark, folder, "gl_posting_*.parquet", tag="moves", max_files=1).read()
    assert {(r.account, str(r.posted_amount), r.posted_lines) for r in totals.collect()} == {(300, "10.00", 1)}


def test_posted_totals_stream_equals_batch_totals(spark, sf_tiny):
    src = spark.read.parquet(f"{sf_tiny}/gl_posting.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_into_files(src, folder, "gl_posting", 5, "lastmodifieddate")
    got = run_posted_totals(spark, folder, "gl_posting_*.parquet", tag="split-totals", max_files=1).read()
    want = posted_totals_from(latest_by_key(src, KEYS))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
