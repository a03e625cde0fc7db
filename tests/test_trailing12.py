"""Trailing-twelve-month lines against a brute-force month walk in Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from fincairn.plans.ledger import star
from fincairn.plans.statements import pl_trailing12


def test_trailing12_matches_brute_force(spark, sf_small):
    rows = star(spark, sf_small).where("trandate IS NOT NULL").select("trandate", "accttype", "amount").collect()
    sums = defaultdict(lambda: {"r": Decimal(0), "c": Decimal(0), "o": Decimal(0)})
    for d, t, a in rows:
        if a is None:
            continue
        key = (d.year, d.month)
        if t in ("Income", "OthIncome"):
            sums[key]["r"] -= a
        elif t == "COGS":
            sums[key]["c"] += a
        elif t in ("Expense", "OthExpense", "DeferExpense"):
            sums[key]["o"] += a
    lo, hi = min(sums), max(sums)
    months = []
    y, m = lo
    while (y, m) <= hi:
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    series = {
        "Revenue": [sums[k]["r"] if k in sums else Decimal(0) for k in months],
        "COGS": [sums[k]["c"] if k in sums else Decimal(0) for k in months],
        "Operating Expenses": [sums[k]["o"] if k in sums else Decimal(0) for k in months],
    }
    series["EBITDA"] = [r - c - o for r, c, o in zip(series["Revenue"], series["COGS"], series["Operating Expenses"])]
    want = {}
    for line, vals in series.items():
        for i, (y, m) in enumerate(months):
            ttm = sum(vals[i - 11 : i + 1]) if i >= 11 else None
            prior = vals[i - 12] if i >= 12 else None
            want[(line, f"{y:04d}-{m:02d}")] = (vals[i], ttm, prior, None if prior is None else vals[i] - prior)
    got = {(r.line, r.month): (r.amount, r.ttm, r.prior_year, r.yoy_change) for r in pl_trailing12(spark, sf_small).collect()}
    assert got == want


def test_per_subsidiary_statements_add_up_to_the_whole(spark, sf_small):
    from fincairn.plans.statements import MONTHS, monthly_pl, monthly_pl_by_subsidiary

    whole = {r.line: [r[m] for m in MONTHS] for r in monthly_pl(spark, sf_small).collect()}
    parts = monthly_pl_by_subsidiary(spark, sf_small).collect()
    for line in ("Revenue", "Gross Profit", "Operating Expenses", "EBITDA", "Net Income"):
        summed = [sum((r[m] for r in parts if r.line == line), Decimal(0)) for m in MONTHS]
        assert summed == whole[line], line
    one = parts[0].subsidiary
    alone = {r.line: [r[m] for m in MONTHS] for r in monthly_pl(spark, sf_small, subsidiary=one).collect()}
    mine = {r.line: [r[m] for m in MONTHS] for r in parts if r.subsidiary == one}
    assert alone == mine
