"""Custom P&L structures: accounts routed to sections by rule.

A section rule matches an account by its trimmed type, a prefix of its
account number, or a part of its full name (ignoring case).  The rules are a
small ordered specification; routing compiles them into one CASE expression
evaluated on the account table, so the first matching rule wins without any
join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE
from fincairn.plans.ledger import LEDGER_CTES_SQL, current_ledger
from fincairn.sources.tables import Tables


@dataclass(frozen=True)
class SectionRule:
    section: str
    types: tuple[str, ...] = ()
    prefixes: tuple[str, ...] = ()
    name_parts: tuple[str, ...] = field(default=())

    def matches(self, accttype: Column, acctnumber: Column, fullname: Column) -> Column:
        cond = F.lit(False)
        if self.types:
            cond = cond | F.coalesce(accttype.isin(*self.types), F.lit(False))
        for prefix in self.prefixes:
            cond = cond | F.coalesce(acctnumber.startswith(prefix), F.lit(False))
        for part in self.name_parts:
            cond = cond | F.coalesce(F.lower(fullname).contains(part.lower()), F.lit(False))
        return cond


# Default structure: rules in routing order.
DEFAULT_RULES = (
    SectionRule("revenue", types=("Income", "OthIncome")),
    SectionRule("cogs", types=("COGS",)),
    SectionRule("operating_expense", types=("Expense", "OthExpense")),
    SectionRule("depreciation", types=("DeferExpense",)),
    SectionRule("other", types=("OthCurrLiab", "LongTermLiab")),
    SectionRule("labor", prefixes=("8100",), name_parts=("payroll",)),
)


def route_expr(rules=DEFAULT_RULES, overrides: dict[int, str] | None = None) -> Column:
    """Section of the first rule matching the account row, null if none.

    ``overrides`` (account id → section) win over every rule.
    """
    t, n, name = F.trim("accttype"), F.col("acctnumber"), F.col("fullname")
    expr = None
    for account, section in (overrides or {}).items():
        expr = (F.when if expr is None else expr.when)(F.col("id") == F.lit(account), F.lit(section))
    for rule in rules:
        cond = rule.matches(t, n, name)
        expr = (F.when if expr is None else expr.when)(cond, F.lit(rule.section))
    return expr


def any_rule_expr(rules=DEFAULT_RULES) -> Column:
    t, n, name = F.trim("accttype"), F.col("acctnumber"), F.col("fullname")
    cond = F.lit(False)
    for rule in rules:
        cond = cond | rule.matches(t, n, name)
    return cond


def section_match_from(ledger_account: DataFrame, rules=DEFAULT_RULES, overrides: dict[int, str] | None = None) -> DataFrame:
    return ledger_account.select(F.col("id").alias("account"), route_expr(rules, overrides).alias("section"))


def section_match(spark: SparkSession, folder: str) -> DataFrame:
    """Route every account to the first matching P&L section."""
    return section_match_from(Tables(spark, folder).ledger_account)


# Statement rows: (label, routed section or None for a subtotal).
SECTION_STATEMENT = (
    ("Revenue", "revenue"),
    ("Cost of Goods Sold", "cogs"),
    ("Gross Profit", None),
    ("Operating Expenses", "operating_expense"),
    ("EBITDA", None),
    ("Depreciation and Amortization", "depreciation"),
    ("Other Income / Expense", "other"),
    ("Labor", "labor"),
    ("Net Income", None),
)
REVENUE_SECTION = "revenue"


def section_pl(
    spark: SparkSession,
    folder: str,
    rules=DEFAULT_RULES,
    statement=SECTION_STATEMENT,
    overrides: dict[int, str] | None = None,
    revenue_section: str = REVENUE_SECTION,
) -> DataFrame:
    """P&L by a section structure with running subtotals (the default one unless given).

    ``statement`` lists (label, section) rows in order, with section None for
    a subtotal; a subtotal is the revenue row minus every non-subtotal row
    between it and the subtotal.  All rows are computed from one global
    aggregation, so every row exists on an empty ledger too.  Accounts are
    routed by ``rules`` (first match) unless ``overrides`` names them.
    """
    routes = section_match_from(Tables(spark, folder).ledger_account, rules, overrides)
    cl = current_ledger(spark, folder).join(routes, "account", "inner")
    sections = [s for _, s in statement if s]
    sums = cl.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("section") == s, F.col("amount"))), F.lit(0)).alias(s)
            for s in sections
        ]
    )
    value = {s: (-F.col(s) if s == revenue_section else F.col(s)) for s in sections}
    rows = []
    running = F.lit(0)
    for pos, (label, sec) in enumerate(statement, start=1):
        if sec == revenue_section:
            amount = value[sec]
            running = amount
        elif sec is not None:
            amount = value[sec]
            running = running - amount
        else:
            amount = running
        rows.append(
            F.struct(
                F.lit(pos).alias("row_order"),
                F.lit(label).alias("label"),
                amount.cast(TOTAL_TYPE).alias("amount"),
                F.lit(sec is None).alias("is_subtotal"),
            )
        )
    return sums.select(F.inline(F.array(*rows)))


def unmapped_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that no section rule covers and the imported mapping file does not list."""
    t = Tables(spark, folder)
    acc = t.ledger_account.where(~any_rule_expr())
    mapped = t.coa_map.select(F.trim("account_id").alias("key")).where(F.col("key").isNotNull())
    keyed = acc.withColumn("key", F.col("id").cast("string"))
    return keyed.join(mapped, "key", "left_anti").select("id", "acctnumber", "accttype", "fullname")


# Reference SQL (DuckDB) for the default section rules.
SECTION_MATCH_SQL = """
SELECT id AS account,
  CASE WHEN trim(accttype) IN ('Income','OthIncome') THEN 'revenue'
       WHEN trim(accttype) = 'COGS' THEN 'cogs'
       WHEN trim(accttype) IN ('Expense','OthExpense') THEN 'operating_expense'
       WHEN trim(accttype) = 'DeferExpense' THEN 'depreciation'
       WHEN trim(accttype) IN ('OthCurrLiab','LongTermLiab') THEN 'other'
       WHEN coalesce(starts_with(acctnumber, '8100'), false) OR coalesce(contains(lower(fullname), 'payroll'), false) THEN 'labor'
  END AS section
FROM ledger_account
"""

UNMAPPED_ACCOUNTS_SQL = """
SELECT id, acctnumber, accttype, fullname FROM ledger_account
WHERE NOT (coalesce(trim(accttype) IN ('Income','OthIncome','COGS','Expense','OthExpense','DeferExpense','OthCurrLiab','LongTermLiab'), false)
           OR coalesce(starts_with(acctnumber, '8100'), false) OR coalesce(contains(lower(fullname), 'payroll'), false))
  AND CAST(id AS VARCHAR) NOT IN (SELECT trim(account_id) FROM coa_map WHERE account_id IS NOT NULL)
"""


SECTION_PL_SQL = LEDGER_CTES_SQL + """
, r AS (""" + SECTION_MATCH_SQL + """),
s AS (SELECT
  coalesce(-sum(amount) FILTER (WHERE section = 'revenue'), 0) AS rev,
  coalesce(sum(amount) FILTER (WHERE section = 'cogs'), 0) AS cogs,
  coalesce(sum(amount) FILTER (WHERE section = 'operating_expense'), 0) AS opex,
  coalesce(sum(amount) FILTER (WHERE section = 'depreciation'), 0) AS dep,
  coalesce(sum(amount) FILTER (WHERE section = 'other'), 0) AS oth,
  coalesce(sum(amount) FILTER (WHERE section = 'labor'), 0) AS lab
  FROM cl JOIN r ON cl.account = r.account)
SELECT v.row_order, v.label, x.amount, v.is_subtotal FROM (VALUES (1, 'Revenue', false), (2, 'Cost of Goods Sold', false), (3, 'Gross Profit', true),
                      (4, 'Operating Expenses', false), (5, 'EBITDA', true), (6, 'Depreciation and Amortization', false),
                      (7, 'Other Income / Expense', false), (8, 'Labor', false), (9, 'Net Income', true)) v(row_order, label, is_subtotal)
JOIN LATERAL (SELECT CAST(CASE v.row_order WHEN 1 THEN rev WHEN 2 THEN cogs WHEN 3 THEN rev - cogs WHEN 4 THEN opex
                    WHEN 5 THEN rev - cogs - opex WHEN 6 THEN dep WHEN 7 THEN oth WHEN 8 THEN lab
                    ELSE rev - cogs - opex - dep - oth - lab END AS DECIMAL(38,2)) AS amount FROM s) x ON true
"""
