"""Mapping files, link folding and the source registry."""

from __future__ import annotations

import json
import os
import tempfile

from fincairn.operators.links import Link, apply_links
from fincairn.plans.coa import coa_mapping_from_file
from fincairn.sources.registry import read_source


def test_mapping_from_csv_and_json(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    csv_path = os.path.join(folder, "coa.csv")
    with open(csv_path, "w") as fh:
        fh.write("account_id,account_name,level2,level1,category\n4000,Sales,Revenue,Sales,Revenue\n6000,Rent,Opex,Rent,expense\n4000,Sales 2,Other,Sales,revenue\n")
    m = {r.account_id: r for r in coa_mapping_from_file(spark, csv_path).collect()}
    assert m["4000"].account_name == "Sales 2" and m["4000"].sign == -1 and m["4000"].first_pos == 1
    assert m["6000"].sign == 1
    json_path = os.path.join(folder, "coa.json")
    with open(json_path, "w") as fh:
        for row in ({"account_id": "1", "level1": "A", "level3": "C", "level2": "B", "category": "revenue"},):
            fh.write(json.dumps(row) + "\n")
    j = coa_mapping_from_file(spark, json_path, "json")
    assert [c for c in j.columns if c.startswith("level")] == ["level1", "level2", "level3"]


def test_apply_links_folds_every_link(spark):
    lines = spark.createDataFrame([(1, 10, 5), (2, 11, None), (3, 99, 5)], "id long, location long, subsidiary long")
    locs = spark.createDataFrame([(10, "Ten"), (11, "Eleven"), (11, "Eleven again")], "id long, name string")
    subs = spark.createDataFrame([(5, "Five")], "id long, name string")
    links = [
        Link("loc", "lines", "location", "locs", "id"),
        Link("sub", "lines", "subsidiary", "subs", "id"),
    ]
    out = apply_links({"lines": lines, "locs": locs, "subs": subs}, "lines", links, {"loc": ["name"], "sub": ["name"]})
    got = {r.id: (r.loc_name, r.sub_name) for r in out.collect()}
    assert got == {1: ("Ten", "Five"), 2: ("Eleven", None), 3: (None, "Five")}


def test_apply_links_from_the_reference_side_keeps_fact_rows_and_transform(spark):
    lines = spark.createDataFrame([(1, 10), (2, 10), (3, 11)], "id long, location long")
    hub = spark.createDataFrame([("L10", "Ten"), ("L11", "Eleven"), ("L12", "Twelve")], "code string, name string")
    link = Link("site", "lines", "location", "hub", "code", "add_L", "inner")
    out = apply_links({"lines": lines, "hub": hub}, "hub", [link], {"site": ["id"]})
    assert sorted((r.name, r.site_id) for r in out.collect()) == [("Eleven", 3), ("Ten", 1), ("Ten", 2)]


def test_registry_reads_parquet(spark, sf_tiny):
    assert read_source(spark, "parquet", path=f"{sf_tiny}/org_subsidiary.parquet").count() > 0


def test_namespaced_registration_moves_old_names(spark):
    from fincairn.sources.registry import register_namespaced

    old = spark.createDataFrame([(1,)], "id long")
    old.createOrReplaceTempView("Sites")
    spark.createDataFrame([(9,)], "id long").createOrReplaceTempView("ss__Kept")
    moved = register_namespaced(
        spark, "ss", {"Sites": old, "dbo.Locations": spark.createDataFrame([(2,)], "id long"), "Kept": old}
    )
    assert moved == [("Sites", "ss__Sites")]
    assert spark.catalog.tableExists("ss__dbo__Locations") and not spark.catalog.tableExists("Sites")
    assert spark.table("ss__Kept").collect()[0].id == 9
