"""Pulls with changing columns, managed names, and semantic models in files."""

from __future__ import annotations

import json
import uuid

import pytest

from fincairn.plans import custom_fields, semantic
from fincairn.plans.discovery import catalogue
from fincairn.plans.sync import WatermarkLog
from fincairn.sources.shared_files import SharedFiles


def pull(spark, *rows: dict):
    columns = rows[0].keys()
    values = ", ".join("(" + ", ".join("NULL" if x[c] is None else repr(x[c]) for c in columns) + ")" for x in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({', '.join(columns)})").selectExpr("* EXCEPT (day)", "CAST(day AS TIMESTAMP_NTZ) AS day")


def test_columns_come_and_go_between_pulls(spark):
    folder, keys = f"made-up-{uuid.uuid4().hex}", ["id"]

    def merge(*rows: dict) -> list[str]:
        return custom_fields.merge_pull(spark, folder, "orders", pull(spark, *rows), keys, "day")

    def stored() -> list[tuple]:
        rows = custom_fields.merged_rows(spark, folder, "orders", keys, "day")
        return rows.columns, sorted(tuple(x) for x in rows.drop("day").collect())

    assert merge({"id": 1, "rate": "a", "day": "2024-01-01"}, {"id": 2, "rate": "b", "day": "2024-01-02"}) == ["id", "rate", "day"]
    second = {"id": 2, "custbody_x": "new", "day": "2024-02-01"}, {"id": 3, "custbody_x": None, "day": "2024-02-02"}
    assert merge(*second) == ["custbody_x"]
    expected = ["id", "rate", "day", "custbody_x"], [(1, "a", None), (2, None, "new"), (3, None, None)]
    assert stored() == expected
    assert merge(*second) == [] and stored() == expected
    assert merge({"id": 1, "custbody_y": 5, "day": "2023-01-01"}) == ["custbody_y"]  # older than the stored row
    assert stored()[1][0] == (1, "a", None, None)
    with pytest.raises(TypeError):
        merge({"id": 4, "custbody_y": "text", "day": "2024-03-01"})
    entries = {(x.column_name, x.ordinal, x.data_type) for x in catalogue(spark, folder, custom_fields.AREA).read().collect()}
    assert {("custbody_x", 4, "string"), ("custbody_y", 5, "int")} <= entries and len(entries) == 5
    assert WatermarkLog(spark, folder, consumer=custom_fields.AREA).read().count() == 4


def test_many_small_pulls_are_folded(spark):
    folder = f"made-up-{uuid.uuid4().hex}"
    for i in range(12):
        custom_fields.merge_pull(spark, folder, "t", pull(spark, {"id": i % 3, "n": i, "day": f"2024-01-{i + 1:02}"}), ["id"], "day")
    assert custom_fields.pulled_table(spark, folder, "t").delta_count() < 8
    assert sorted((x.id, x.n) for x in custom_fields.merged_rows(spark, folder, "t", ["id"], "day").collect()) == [(0, 9), (1, 10), (2, 11)]


def test_a_saved_model_gives_the_same_answer(spark, tmp_path):
    tables = {
        "line": spark.sql("SELECT * FROM VALUES (1, 10), (1, 11), (2, NULL), (3, 99) AS t(txn, site)"),
        "site": spark.sql("SELECT * FROM VALUES (10, 'a', 'x'), (11, 'b', NULL) AS t(id, name, zone)"),
    }
    content = {
        "entities": [{"name": "line", "table": "line", "measures": {"n": "count(*)", "txns": "count(distinct txn)"}},
                     {"name": "site", "table": "site", "calculated": {"label": "concat(name, '-', zone)"}}],
        "relationships": [{"from": "line", "to": "site", "columns": [["site", "id"]]}],
    }

    def answer(path: str) -> set:
        model = semantic.load_model(spark, path, tables.get)
        return {tuple(x) for x in semantic.semantic_query(model, ["line.n", "line.txns"], ["site.label"]).collect()}

    SharedFiles(spark, str(tmp_path)).create(f"{tmp_path}/a.json", json.dumps(content))
    assert answer(f"{tmp_path}/a.json") == {("a-x", 1, 1), (None, 3, 3)}
    semantic.save_model(spark, semantic.load_model(spark, f"{tmp_path}/a.json", tables.get), f"{tmp_path}/b.json")
    assert answer(f"{tmp_path}/b.json") == answer(f"{tmp_path}/a.json")
    content["entities"][1]["calculated"]["label"] = "upper(name)"
    SharedFiles(spark, str(tmp_path)).create(f"{tmp_path}/c.json", json.dumps(content))
    assert answer(f"{tmp_path}/c.json") == {("A", 1, 1), ("B", 1, 1), (None, 2, 2)}
    with pytest.raises(FileExistsError):
        semantic.save_model(spark, semantic.load_model(spark, f"{tmp_path}/a.json", tables.get), f"{tmp_path}/b.json")
