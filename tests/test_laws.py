"""Laws the reports promise: empty inputs, totals that add up, filters that compose."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from fincairn.plans import hierarchies, reports, sites, statements
from fincairn.plans.reports import kpi_totals_from
from fincairn.plans.statements import MONTHS


def test_kpi_totals_on_empty_input_is_one_zero_row(spark, sf_small):
    from fincairn.plans.ledger import star

    empty = star(spark, sf_small).where(F.lit(False))
    rows = kpi_totals_from(empty).collect()
    assert [tuple(r) for r in rows] == [(Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), None)]


def test_monthly_pl_on_empty_year_has_five_zero_lines(spark, sf_small):
    rows = statements.monthly_pl(spark, sf_small, year=1990).orderBy("line_order").collect()
    assert [r.line for r in rows] == ["Revenue", "Gross Profit", "Operating Expenses", "EBITDA", "Net Income"]
    assert [r.line_order for r in rows] == [1, 2, 3, 4, 5]
    assert all(r[m] == 0 for r in rows for m in MONTHS)


def test_ytd_through_december_equals_sum_of_months(spark, sf_small):
    monthly = {r.line: sum((r[m] for m in MONTHS), Decimal(0)) for r in statements.monthly_pl(spark, sf_small).collect()}
    ytd = {r.line: r.ytd for r in statements.ytd_pl(spark, sf_small).collect()}
    assert monthly == ytd


def test_rollup_levels_add_up(spark, sf_small):
    rows = sites.rollup_levels(spark, sf_small).collect()
    by_level = defaultdict(Decimal)
    for r in rows:
        by_level[r.level] += r.revenue
    assert by_level["site"] == by_level["group"] == by_level["state"] == by_level["total"]


def test_waterfall_ends_at_ebitda(spark, sf_small):
    rows = sorted(statements.ebitda_waterfall(spark, sf_small).collect(), key=lambda r: r.ord)
    assert rows[-1].category == "EBITDA"
    assert rows[-2].bar_end == rows[-1].amount == rows[-1].bar_end


def test_optional_filters_all_null_equal_kpi_totals(spark, sf_small):
    assert sites.optional_filters(spark, sf_small).collect() == reports.kpi_totals(spark, sf_small).collect()


def test_optional_filters_narrow(spark, sf_small):
    full = sites.optional_filters(spark, sf_small).collect()[0]
    part = sites.optional_filters(spark, sf_small, year=2024, status="Active").collect()[0]
    assert abs(part.revenue) <= abs(full.revenue) or part.revenue == 0


def test_multi_select_is_union_of_single_picks(spark, sf_small):
    groups = [r.group_name for r in sites.multi_select(spark, sf_small).collect() if r.group_name != "(Unmapped)"][:2]
    both = {r.group_name: r.revenue for r in sites.multi_select(spark, sf_small, groups).collect()}
    single = {}
    for g in groups:
        single.update({r.group_name: r.revenue for r in sites.multi_select(spark, sf_small, [g]).collect()})
    assert both == single
    assert sites.multi_select(spark, sf_small, []).count() == 0


def test_hierarchy_rollup_roots_sum_to_included_revenue(spark, sf_small):
    rows = hierarchies.hierarchy_rollup(spark, sf_small).collect()
    roots = sum(r.rollup_revenue for r in rows if r.depth == 0)
    assert roots == sum(r.own_revenue for r in rows)


def test_account_rollup_roots_sum_to_ledger_total(spark, sf_small):
    from fincairn.plans.ledger import current_ledger

    rows = hierarchies.account_rollup(spark, sf_small).collect()
    total = current_ledger(spark, sf_small).agg(F.sum("amount")).collect()[0][0] or Decimal(0)
    cyclic = {r.id for r in rows if r.depth is None}
    assert not cyclic
    assert sum(r.rollup_amount for r in rows if r.depth == 0) == total


def test_section_overrides_win_over_rules(spark, sf_small):
    from fincairn.plans.sections import section_match_from, section_pl
    from fincairn.sources.tables import Tables

    accounts = Tables(spark, sf_small).ledger_account
    one = accounts.where("trim(accttype) = 'Income'").select("id").limit(1).collect()[0].id
    routed = {r.account: r.section for r in section_match_from(accounts, overrides={one: "labor"}).collect()}
    assert routed[one] == "labor"
    base = {r.label: r.amount for r in section_pl(spark, sf_small).collect()}
    moved = {r.label: r.amount for r in section_pl(spark, sf_small, overrides={one: "labor"}).collect()}
    assert base["Net Income"] - moved["Net Income"] == base["Revenue"] - moved["Revenue"] + moved["Labor"] - base["Labor"]


def test_simple_metric_by_period(spark, sf_small):
    from fincairn.functions import text_date
    from fincairn.plans.metrics import INVOICE_COUNT, simple_metric_from
    from fincairn.sources.tables import Tables

    headers = Tables(spark, sf_small).gl_transaction.withColumn("d", text_date("trandate"))
    by_q = simple_metric_from(headers, INVOICE_COUNT, period_of="d", grain="quarterly").collect()
    total = simple_metric_from(headers.where("d IS NOT NULL"), INVOICE_COUNT).collect()[0].value
    assert sum(r.value for r in by_q) == total
    assert all(r.period[4:6] == "-Q" for r in by_q)


def test_site_pl_symbols_equal_explicit_dates(spark, sf_small):
    import datetime as dt

    by_symbol = sites.site_pl(spark, sf_small, as_of=dt.date(2024, 5, 17)).collect()
    by_dates = sites.site_pl(spark, sf_small, start="2024-04-01", end="2024-06-30").collect()
    assert sorted(map(tuple, by_symbol), key=str) == sorted(map(tuple, by_dates), key=str)


def test_expense_by_type_per_subsidiary_adds_up(spark, sf_small):
    from fincairn.plans.ledger import star
    from fincairn.sources.tables import Tables

    subs = Tables(spark, sf_small).org_subsidiary
    names = [r.name for r in subs.select("name").distinct().collect()]
    summed = defaultdict(Decimal)
    for name in names:
        for r in reports.expense_by_type(spark, sf_small, subsidiary_name=name).collect():
            summed[r.expense_type] += r.expense
    # the whole over lines whose subsidiary is a known one, computed directly
    known = star(spark, sf_small).join(subs.select(F.col("id").alias("subsidiary")), "subsidiary", "left_semi")
    want = {
        r.expense_type: r.expense
        for r in reports.expense_by_type(spark, sf_small, star_df=known).collect()
    }
    assert dict(summed) == want
