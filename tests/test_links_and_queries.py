"""Link discovery, name proposals, semantic joins and dashboard query sets."""

from __future__ import annotations

from collections import Counter

import pytest

from fincairn.plans.discovery import suggest_links_from, value_overlap_from
from fincairn.plans.queryset import Dashboard, NamedQuery, Parameter, bind_args, first_row_value, run_dashboard
from fincairn.plans.semantic import Entity, Relationship, SemanticModel, semantic_query


def test_name_proposals_match_brute_force(spark):
    src = ["transaction", "id", "location", "subsidiary", "memo", "lastmodifieddate"]
    tgt = ["id", "name", "subsidiary", "parent", "isinactive", "Location"]
    got = {(r.source_column, r.target_column, r.confidence) for r in suggest_links_from(spark, src, tgt).collect()}
    want = set()
    for s in src:
        for t in tgt:
            if s.lower() == t.lower():
                want.add((s, t, "high"))
            elif len(s) > 2 and (s.lower() in t.lower() or t.lower() in s.lower()):
                want.add((s, t, "medium"))
    assert got == want


def test_value_overlap_matches_brute_force(spark):
    src = spark.createDataFrame([("12",), ("13",), ("14",), ("",), (None,), ("99",)], "value string")
    targets = {
        "sites": spark.createDataFrame([("L12", "x"), ("L13", "y"), ("L14", "z"), ("l15", "w")], "code string, name string"),
        "lines": spark.createDataFrame([(12, 1), (13, 2), (77, 3)], "loc long, qty long"),
    }
    got = {(r.target_table, r.target_column): (r.transform, r.match_rate) for r in value_overlap_from(src, targets).collect()}
    # '12', '13', '14', '99' → three of four found as L-codes; two of four as raw line locations
    assert got == {("sites", "code"): ("add_L", 75.0), ("lines", "loc"): ("raw", 50.0)}


def test_semantic_join_reaches_through_an_entity_not_named(spark):
    post = spark.createDataFrame([(1, 1, 10.0), (1, 2, 5.0), (2, 1, 1.0)], "t long, l long, amount double")
    line = spark.createDataFrame([(1, 1, 100), (1, 2, 200), (2, 1, 999)], "t long, l long, sub long")
    subs = spark.createDataFrame([(100, "A"), (200, "B")], "id long, name string")
    model = SemanticModel(
        {
            "posting": Entity("posting", lambda: post, {"total": "SUM(amount)", "n": "COUNT(*)"}),
            "line": Entity("line", lambda: line),
            "subsidiary": Entity("subsidiary", lambda: subs),
        },
        [
            Relationship("posting", "line", ("t", "l"), ("t", "l")),
            Relationship("line", "subsidiary", ("sub",), ("id",)),
        ],
    )
    out = semantic_query(model, ["posting.total", "posting.n"], ["subsidiary.name"])
    assert Counter(map(tuple, out.collect())) == Counter([("A", 10.0, 1), ("B", 5.0, 1), (None, 1.0, 1)])


def test_semantic_query_without_measures_has_all_columns(spark):
    sites = spark.createDataFrame([(1, "A"), (2, "B")], "id long, name string")
    visits = spark.createDataFrame([(7, 1), (8, 2)], "id long, site long")
    model = SemanticModel(
        {"site": Entity("site", lambda: sites), "visit": Entity("visit", lambda: visits)},
        [Relationship("visit", "site", ("site",), ("id",))],
    )
    one = semantic_query(model, [], filters={"site.name": "B"})
    assert one.columns == ["id", "name"] and [tuple(r) for r in one.collect()] == [(2, "B")]
    both = semantic_query(model, [], entities=["visit", "site"], order_by=["visit.id"])
    assert both.columns == ["visit__id", "site", "site__id", "name"]
    assert [tuple(r) for r in both.collect()] == [(7, 1, 1, "A"), (8, 2, 2, "B")]


def test_measures_keep_text_literals(spark):
    data = spark.createDataFrame([("status", 1), ("x", 2)], "status string, n long")
    model = SemanticModel({"t": Entity("t", lambda: data, {"hits": "SUM(CASE WHEN status = 'status' THEN n END)"})}, [])
    assert semantic_query(model, ["t.hits"]).collect()[0].hits == 1


def test_unreachable_entity_is_an_error():
    model = SemanticModel({"a": Entity("a", lambda: None), "b": Entity("b", lambda: None)}, [])
    with pytest.raises(ValueError):
        model.join_path(["a", "b"])


def test_bind_args_ignores_literals_and_longer_names():
    sql = "SELECT ':start' AS s FROM t WHERE d >= :start AND e <= :start_date AND x = :missing"
    assert bind_args(sql, {"start": "2024-01-01"}) == {"start": "2024-01-01", "start_date": None, "missing": None}


def test_dashboard_isolates_failures(spark):
    data = spark.createDataFrame([(1, "A"), (2, "B")], "id long, grp string")
    dash = Dashboard(
        "t",
        (
            NamedQuery("all", "SELECT count(*) AS n FROM facts WHERE (:grp IS NULL OR grp = :grp)", ("facts",)),
            NamedQuery("label", "WITH f AS (SELECT * FROM facts) SELECT 'facts' AS label, id FROM f ORDER BY id DESC -- facts", ("facts",)),
            NamedQuery("bad_column", "SELECT nosuch FROM facts", ("facts",)),
            NamedQuery("missing", "SELECT * FROM other", ("other",)),
        ),
        (Parameter("grp"),),
    )
    status, results = run_dashboard(spark, dash, {"facts": data})
    got = {r.query: r.status for r in status.collect()}
    assert got == {"all": "ok", "label": "ok", "bad_column": "error", "missing": "missing_tables"}
    assert [tuple(r) for r in results["label"].collect()] == [("facts", 2), ("facts", 1)]
    assert results["all"].collect()[0].n == 2
    _, filtered = run_dashboard(spark, dash, {"facts": data}, {"grp": "A"})
    assert filtered["all"].collect()[0].n == 1


def test_first_row_value(spark):
    from decimal import Decimal

    df = spark.createDataFrame([(Decimal("-1234.5"),)], "revenue decimal(38,2)")
    assert first_row_value(df, "revenue").collect()[0].value == "-1234.50"
    assert first_row_value(df.where("false"), "revenue").collect()[0].value == "N/A"
    assert first_row_value(df, "nosuch").collect()[0].value == "N/A"


def test_column_profile_against_python(spark):
    from fincairn.operators.profile import column_profile_from

    rows = [("a", 1, None), ("a", 2, 1.5), ("b ", None, 1.5), (None, 2, 2.0), ("B", 3, None), ("c", 4, 3.0), ("d", 5, 4.0), ("e", 6, 5.0)]
    df = spark.createDataFrame(rows, "s string, n long, x double")
    got = {r.column_name: r for r in column_profile_from(df).collect()}
    for i, name in enumerate(["s", "n", "x"]):
        values = [r[i] for r in rows]
        distinct = {v for v in values if v is not None}
        assert got[name].distinct_count == len(distinct)
        assert got[name].null_count == sum(v is None for v in values)
        assert len(got[name].samples) == min(5, len(distinct))
        assert set(got[name].samples) <= {str(v) for v in distinct}
    assert got["n"].data_type == "bigint" and got["x"].data_type == "double"


def test_sketched_overlap_of_small_columns_is_exact(spark, sf_small):
    from fincairn.plans.discovery import SKETCHED_TABLES, value_overlap_sketched_from
    from fincairn.sources.tables import Tables

    t = Tables(spark, sf_small)
    src = t.rcm_waterfall.selectExpr("CAST(division AS STRING) AS value")
    targets = {n: t.get(n) for n in SKETCHED_TABLES if n != "rcm_waterfall"}
    assert Counter(map(tuple, value_overlap_from(src, targets).collect())) == Counter(map(tuple, value_overlap_sketched_from(src, targets).collect()))


def test_sketched_overlap_of_large_columns_is_close(spark):
    from fincairn.plans.discovery import value_overlap_sketched_from

    src = spark.range(0, 300_000).selectExpr("CAST(id AS STRING) AS value")
    found = value_overlap_sketched_from(src, {"t": spark.range(200_000, 900_000)}).collect()
    assert [(x.target_column, x.transform) for x in found] == [("id", "raw")] and abs(found[0].match_rate - 33.3) < 1


def test_hub_setup_proposes_the_location_link(spark, sf_small):
    from fincairn.plans.discovery import hub_setup

    rows = hub_setup(spark, sf_small).collect()
    steps = {r.step for r in rows}
    assert steps == {"table_class", "rollup", "flag", "link"}
    links = [(r.table_name, r.column_name, r.detail.split()[0]) for r in rows if r.step == "link"]
    assert ("gl_txn_line", "location", "strip_L") in links


def test_approximate_profile_within_tolerance(spark, sf_small):
    from pyspark.sql import functions as F

    from fincairn.operators.profile import column_profile_approx_from

    df = spark.read.parquet(f"{sf_small}/gl_posting.parquet")
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).collect()[0].asDict()
    for r in column_profile_approx_from(df).collect():
        want = exact[r.column_name]
        assert abs(r.distinct_estimate - want) <= 0.15 * want, r.column_name
        assert r.row_count == df.count()


def test_type_inference_rules(spark):
    from fincairn.operators.profile import infer_types_from

    # made-up all-text landed columns, one per rule
    rows = [("1", "2024-01-01", "T", "1.5", "3", "10", "7", "x", "2.5", None),
            ("2", "2024-01-02", "F", "2.0", "4", "11", "8", "y", "3", None)]
    cols = ["vendorid", "duedate", "flag", "unit_price", "item_count", "subsidiary", "code", "label", "ratio_x", "empty"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {r.column_name: r.logical_type for r in infer_types_from({"t": df}).collect()}
    assert got == {
        "vendorid": "integer", "duedate": "date", "flag": "boolean", "unit_price": "decimal",
        "item_count": "integer", "subsidiary": "reference", "code": "integer", "label": "string",
        "ratio_x": "decimal", "empty": "string",
    }


def test_link_seen_from_the_reference_side_flips_the_join():
    from fincairn.operators.links import Link

    link = Link("loc", "lines", "location", "locs", "id", "add_L", "left")
    assert link.seen_from("lines") == link
    back = link.seen_from("locs")
    assert (back.fact_table, back.fact_column, back.ref_table, back.ref_column, back.join_type) == (
        "locs", "id", "lines", "location", "right"
    )
    with pytest.raises(ValueError):
        link.seen_from("other")


def test_metric_sign_is_applied(spark, sf_small):
    from fincairn.plans.metrics import metric_ratio, metric_simple

    pos = {r.status: r.value for r in metric_simple(spark, sf_small).collect()}
    neg = {r.status: r.value for r in metric_simple(spark, sf_small, sign="negative").collect()}
    assert neg == {k: -v for k, v in pos.items()}
    ungrouped = metric_simple(spark, sf_small, group_by=None).collect()
    assert len(ungrouped) == 1 and ungrouped[0].status is None and ungrouped[0].value == sum(pos.values())
    q = metric_ratio(spark, sf_small, grain="quarterly", sign="negative").collect()
    assert all(r.period[4:6] == "-Q" for r in q)
    assert all(r.value is None or r.value <= 0 for r in q if r.numerator >= 0)
