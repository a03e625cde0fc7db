"""Sources that gain columns, tables of several part files, and writers that overlap."""

from __future__ import annotations

import uuid

from fincairn.operators.hierarchy import hierarchy_closure_from
from fincairn.sources.files import export_csv, read_delimited
from fincairn.sources.tables import read_table
from fincairn.streaming.ledger import file_stream


def test_added_columns_are_read(spark, tmp_path):
    path = f"{tmp_path}/org_location.parquet"
    spark.sql("SELECT 1L AS id, 'a' AS name").write.parquet(path)
    spark.sql("SELECT 2L AS id, 'b' AS name, 'x' AS custrecord_new").write.mode("append").parquet(path)
    rows = read_table(spark, str(tmp_path), "org_location").orderBy("id").select("id", "custrecord_new").collect()
    assert [tuple(x) for x in rows] == [(1, None), (2, "x")]


def test_stream_reads_a_folder_of_parts(spark, tmp_path):
    spark.range(50).repartition(4).write.parquet(f"{tmp_path}/gl_posting.parquet")
    stream = file_stream(spark, str(tmp_path), "gl_posting*.parquet", "id long")
    name = f"parts_{uuid.uuid4().hex}"
    query = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(name).count() == 50


def test_export_keeps_small_numbers_and_line_breaks(spark, tmp_path):
    rows = spark.createDataFrame([(1.5e-12, "a\nb"), (1e30, 'c"d'), (2.5, "e,f")], "x double, y string")
    export_csv(rows, f"{tmp_path}/out")
    back = read_delimited(spark, f"{tmp_path}/out", multi_line=True).collect()
    assert {(float(a), b) for a, b in back} == {(1.5e-12, "a\nb"), (1e30, 'c"d'), (2.5, "e,f")}


def test_hierarchy_roots_need_no_nested_loop(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 99), (4, 5), (5, 4)], "id long, parent long")
    closure = hierarchy_closure_from(nodes)
    assert {x.id: x.root for x in closure.collect()} == {1: 1, 2: 1, 3: 3, 4: None, 5: None}
    assert "NestedLoop" not in closure._jdf.queryExecution().executedPlan().toString()
