"""Current state of a change log equals a brute-force pick of the newest row per key."""

from __future__ import annotations

import datetime as dt
import random

from fincairn.operators.current import by_versions, in_key_slices, latest_by_key, latest_of_parts


def test_latest_by_key_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(400):
        k = rnd.randint(1, 40)
        ts = base + dt.timedelta(days=rnd.randint(0, 30))
        row = (k, rnd.randint(1, 3), ts, f"v{k}-{ts.day}", None if rnd.random() < 0.2 else str(rnd.randint(1, 9)))
        rows.append(row)
        if rnd.random() < 0.3:
            rows.append(row)  # exact repeat of a re-sent batch
    # rows equal in key and time must be copies: keep the first value per (key, time)
    seen = {}
    clean = []
    for r in rows:
        kt = (r[0], r[1], r[2])
        if kt in seen and seen[kt] != r:
            continue
        seen[kt] = r
        clean.append(r)
    df = spark.createDataFrame(clean, "k long, b long, ts timestamp_ntz, v string, w string")
    got = {(r.k, r.b): tuple(r) for r in latest_by_key(df, ["k", "b"], "ts").collect()}
    want = {}
    for r in clean:
        key = (r[0], r[1])
        if key not in want or r[2] > want[key][2]:
            want[key] = r
    assert got == want


def test_latest_by_key_keeps_column_order(spark):
    df = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 1), 5)], "k long, x string, ts timestamp_ntz, y int")
    assert latest_by_key(df, ["k"], "ts").columns == ["k", "x", "ts", "y"]


def test_key_slices_hold_every_row_once_and_each_key_in_one_task(spark, tmp_path):
    spark.range(0, 3000, 1, 1).selectExpr("nullif(id % 500, 7) AS k", "id AS v").write.parquet(f"{tmp_path}/rows")
    sliced = in_key_slices(spark.read.parquet(f"{tmp_path}/rows"), ["k"], 64 << 20)
    tasks = [set(map(tuple, x)) for x in sliced.rdd.glom().collect()]
    assert len(tasks) == 4 and max(map(len, tasks)) < 1200
    assert sorted(v for x in tasks for _, v in x) == list(range(3000))
    assert sum(len({k for k, _ in x}) for x in tasks) == 500


def test_rows_are_read_once_unless_a_key_has_many(spark, tmp_path):
    rows = ["nullif(id % 9000, 7) AS k", "id DIV 9000 AS ts", "if(id % 5 = 0, NULL, concat('v', id)) AS v"]
    few = spark.range(0, 9600, 1, 4).selectExpr(*rows)
    hot = few.unionByName(spark.range(0, 3000, 1, 4).selectExpr("8L AS k", "id % 2 AS ts", "'copy' AS v"))
    for name, stored, scans in (("few", few, 1), ("hot", hot, 4), ("empty", few.where("k < 0"), 1)):
        stored.write.parquet(f"{tmp_path}/{name}")
        stored = spark.read.parquet(f"{tmp_path}/{name}")
        got = latest_by_key(in_key_slices(stored, ["k"], 64 << 20), ["k"], "ts")
        assert got._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == scans
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, latest_by_key(stored, ["k"], "ts").collect()), key=str)


def test_only_rows_of_keys_with_several_rows_are_grouped(spark, tmp_path):
    rows = ["nullif(id % 2900, 7) AS k", "id % 3 AS b", "id DIV 2900 AS ts", "id AS v"]
    spark.range(0, 3000, 1, 4).selectExpr(*rows).write.parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    several, alone = by_versions(stored, ["k"], 64 << 20)
    assert several.count() + alone.count() == 3000
    assert 200 <= several.count() < 220
    got = sorted(map(tuple, latest_of_parts([several, alone], ["k"], "ts").collect()), key=str)
    assert got == sorted(map(tuple, latest_by_key(stored, ["k"], "ts").collect()), key=str)
    assert len(got) == 2900


def test_full_bitmaps_leave_every_key_one_row(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fincairn.operators.current.MOST_BITMAPS", 1)
    spark.range(0, 90_000, 1, 4).selectExpr("id % 60000 AS k", "id AS ts").write.parquet(f"{tmp_path}/rows")
    parts = by_versions(spark.read.parquet(f"{tmp_path}/rows"), ["k"], 64 << 20)
    assert parts[0].count() > 70_000
    got = latest_of_parts(parts, ["k"], "ts").selectExpr("count(*)", "count(distinct k)", "sum(ts)").first()
    assert tuple(got) == (60_000, 60_000, sum(range(30_000, 90_000)))
