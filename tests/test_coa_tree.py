"""Chart-of-accounts statements on small hand-built mappings and ledgers."""

from __future__ import annotations

from decimal import Decimal

from fincairn.plans.coa import coa_mapping_from, coa_pl_tree_from

MAP_SCHEMA = (
    "account_id string, account_name string, level1 string, level2 string, level3 string, level4 string, "
    "category string, is_below_the_line boolean, btl_sign string, pos int"
)


def tree(spark, mapping_rows, gl_rows):
    mapping = coa_mapping_from(spark.createDataFrame(mapping_rows, MAP_SCHEMA))
    gl = spark.createDataFrame([(a, Decimal(v)) for a, v in gl_rows], "account_id string, gl decimal(38,2)")
    return [(r.label, r.depth, r.amount, r.is_subtotal, r.account_id) for r in coa_pl_tree_from(mapping, gl).orderBy("row_order").collect()]


def test_three_levels_give_ebitda(spark):
    rows = [
        ("1", "Product", "Product", "Sales", "Net Revenue", "Total Revenue", "revenue", False, None, 1),
        ("2", "Service", "Service", "Sales", "Net Revenue", "Total Revenue", "revenue", False, None, 2),
        ("3", "Labor", "Labor", "Direct", "Direct", "Total Expense", "expense", False, None, 3),
    ]
    out = tree(spark, rows, [("1", "-1000000"), ("2", "-200000"), ("3", "500000")])
    assert out[0] == ("Total Revenue", 0, Decimal("1200000.00"), True, None)
    assert ("Net Revenue", 1, Decimal("1200000.00"), True, None) in out
    assert ("Sales", 2, Decimal("1200000.00"), True, None) in out
    # the sub-group named like its group is omitted
    assert [r for r in out if r[0] == "Direct"] == [("Direct", 1, Decimal("500000.00"), True, None)]
    assert out[-1] == ("EBITDA", 0, Decimal("700000.00"), True, None)


def test_below_the_line_nets_into_net_income(spark):
    rows = [
        ("1", "Sales", "Sales", "Sales", "Revenue", "Total Revenue", "revenue", False, None, 1),
        ("2", "Interest", "Interest", "Interest", "Interest", None, "below-the-line", True, "subtract", 2),
    ]
    out = tree(spark, rows, [("1", "-1000000"), ("2", "50000")])
    labels = [r[0] for r in out]
    assert labels[-3:] == ["EBITDA", "Interest", "Net Income"]
    assert out[-1][2] == Decimal("950000.00")
    assert out[-2] == ("Interest", 1, Decimal("50000.00"), False, "2")


def test_empty_ledger_gives_one_ebitda_row(spark):
    rows = [("1", "Sales", "Sales", "Sales", "Revenue", "Total Revenue", "revenue", False, None, 1)]
    assert tree(spark, rows, []) == [("EBITDA", 0, Decimal("0.00"), True, None)]


def test_mapping_last_row_wins_and_first_position_kept(spark):
    rows = [
        (" 7", "Old", "Old", "A", "G", None, "expense", False, None, 3),
        ("7", "New", "New", "B", "G", None, "revenue", False, None, 9),
    ]
    m = coa_mapping_from(spark.createDataFrame(rows, MAP_SCHEMA)).collect()
    assert len(m) == 1
    assert (m[0].account_id, m[0].account_name, m[0].level2, m[0].sign, m[0].first_pos) == ("7", "New", "B", -1, 3)


def test_tree_over_more_levels(spark):
    schema = (
        "account_id string, account_name string, level1 string, level2 string, level3 string, level4 string, "
        "level5 string, category string, is_below_the_line boolean, btl_sign string, pos int"
    )
    rows = [
        ("1", "Clinic A", "Clinic A", "East", "Clinics", "Patient Revenue", "Total Revenue", "revenue", False, None, 1),
        ("2", "Clinic B", "Clinic B", "West", "Clinics", "Patient Revenue", "Total Revenue", "revenue", False, None, 2),
        ("3", "Rent", "Rent", "Rent", "Rent", "Facilities", "Total Expense", "expense", False, None, 3),
    ]
    mapping = coa_mapping_from(spark.createDataFrame(rows, schema))
    gl = spark.createDataFrame(
        [("1", Decimal("-100")), ("2", Decimal("-50")), ("3", Decimal("30"))], "account_id string, gl decimal(38,2)"
    )
    out = [(r.label, r.depth, r.amount) for r in coa_pl_tree_from(mapping, gl, depth_limit=3).orderBy("row_order").collect()]
    assert out == [
        ("Total Revenue", 0, Decimal("150.00")),
        ("Patient Revenue", 1, Decimal("150.00")),
        ("Clinics", 2, Decimal("150.00")),
        ("East", 3, Decimal("100.00")),
        ("Clinic A", 4, Decimal("100.00")),
        ("West", 3, Decimal("50.00")),
        ("Clinic B", 4, Decimal("50.00")),
        ("Total Expense", 0, Decimal("30.00")),
        ("Facilities", 1, Decimal("30.00")),
        ("Rent", 2, Decimal("30.00")),
        ("Rent", 4, Decimal("30.00")),
        ("EBITDA", 0, Decimal("120.00")),
    ]
