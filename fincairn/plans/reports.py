"""Ledger reports of the dashboards: headline totals, breakdowns and rankings.

Each report is one aggregation over the GL star (or the current ledger when
the header and line are not needed), so Spark plans it as a partial hash
aggregation before the shuffle: a hot account or department is combined on
the map side and never skews a reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE, percent, sum_where, total, total_or_zero
from fincairn.plans.ledger import (
    EXPENSE_TYPES,
    LEDGER_CTES_SQL,
    PL_TYPES,
    REVENUE_TYPES,
    current_ledger,
    ledger_star,
)
from fincairn.sources.tables import Tables


def is_revenue(col: str = "accttype") -> Column:
    return F.col(col).isin(*REVENUE_TYPES)


def is_expense(col: str = "accttype") -> Column:
    return F.col(col).isin(*EXPENSE_TYPES)


def kpi_totals_from(star_df: DataFrame) -> DataFrame:
    """One row: revenue, expense, ebitda and expense ratio (global aggregate, one row also when empty)."""
    sums = star_df.agg(
        F.coalesce(-sum_where(is_revenue(), "amount"), F.lit(0)).cast(TOTAL_TYPE).alias("revenue"),
        F.coalesce(sum_where(is_expense(), "amount"), F.lit(0)).cast(TOTAL_TYPE).alias("expense"),
    )
    return sums.select(
        "revenue",
        "expense",
        (F.col("revenue") - F.col("expense")).cast(TOTAL_TYPE).alias("ebitda"),
        percent("expense", "revenue").alias("expense_ratio"),
    )


def kpi_totals(spark: SparkSession, folder: str, star_df: DataFrame | None = None) -> DataFrame:
    """Headline revenue, expense, EBITDA and expense ratio over all posted lines."""
    return kpi_totals_from(ledger_star(spark, folder, star_df))


def revenue_vs_expense(spark: SparkSession, folder: str) -> DataFrame:
    """Net amount per P&L account type, revenue shown positive."""
    cl = current_ledger(spark, folder).where(
        F.col("accttype").isin("Income", "OthIncome", "Expense", "OthExpense", "COGS")
    )
    out = cl.groupBy(F.col("accttype").alias("account_type")).agg(total("amount").alias("amount"))
    signed = F.when(is_revenue("account_type"), -F.col("amount")).otherwise(F.col("amount"))
    return out.select("account_type", F.coalesce(signed, F.lit(0)).cast(TOTAL_TYPE).alias("amount"))


def account_detail(spark: SparkSession, folder: str, min_abs: int = 1000) -> DataFrame:
    """Net amount per (account type, full name), only where |net| exceeds ``min_abs``."""
    cl = current_ledger(spark, folder)
    out = cl.groupBy("accttype", F.col("fullname").alias("account")).agg(
        total_or_zero("amount").alias("net_amount")
    )
    return out.where(F.abs("net_amount") > min_abs).orderBy(
        F.col("accttype").asc_nulls_last(), F.abs("net_amount").desc()
    )


def expense_top15(spark: SparkSession, folder: str, k: int = 15, floor: int = 10000, star_df: DataFrame | None = None) -> DataFrame:
    """The ``k`` departments with the largest operating expense above ``floor``.

    Aggregation first (one row per department), so the ranking sorts a small
    frame; ``orderBy().limit()`` plans as a top-k.
    """
    s = ledger_star(spark, folder, star_df).where(F.col("accttype").isin("Expense", "OthExpense"))
    per_dept = s.groupBy("department").agg(total_or_zero("amount").alias("expense"))
    kept = per_dept.where(F.col("expense") > floor)
    top = kept.orderBy(F.col("expense").desc(), F.col("department").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("expense").desc(), F.col("department").asc_nulls_last())
    return top.select(F.row_number().over(w).alias("rank"), "department", "expense")


def monthly_trend(spark: SparkSession, folder: str, star_df: DataFrame | None = None) -> DataFrame:
    """Revenue and expense per calendar month of transaction date."""
    s = ledger_star(spark, folder, star_df).where(F.col("trandate").isNotNull())
    return s.groupBy(F.date_format("trandate", "yyyy-MM").alias("month")).agg(
        F.coalesce(-sum_where(is_revenue(), "amount"), F.lit(0)).cast(TOTAL_TYPE).alias("revenue"),
        F.coalesce(sum_where(is_expense(), "amount"), F.lit(0)).cast(TOTAL_TYPE).alias("expense"),
    )


def pivot_from(df: DataFrame, rows: list[str], values: list[str], columns: str | None = None) -> DataFrame:
    """Pivot widget data: group by ``rows`` and sum each of ``values``.

    With ``columns`` set, the distinct values of that column become output
    columns (Spark's ``pivot``), one per value and measure.
    """
    grouped = df.groupBy(*rows)
    if columns:
        grouped = grouped.pivot(columns)
    return grouped.agg(*[total_or_zero(v).alias(v) for v in values])


def pivot_table(spark: SparkSession, folder: str, star_df: DataFrame | None = None) -> DataFrame:
    """Sum of amount by subsidiary and account type."""
    return pivot_from(ledger_star(spark, folder, star_df), ["subsidiary", "accttype"], ["amount"])


def gl_by_account(
    spark: SparkSession, folder: str, year: int | None = 2024, subsidiary_name: str | None = None, star_df: DataFrame | None = None
) -> DataFrame:
    """GL totals per account, optionally for one year and one subsidiary name."""
    s = ledger_star(spark, folder, star_df)
    if year is not None:
        s = s.where(F.year("trandate") == year)
    if subsidiary_name is not None:
        subs = Tables(spark, folder).org_subsidiary.where(F.col("name") == subsidiary_name)
        s = s.join(subs.select(F.col("id").alias("subsidiary")), "subsidiary", "left_semi")
    return s.groupBy("account").agg(total_or_zero("amount").alias("amount"))


CATEGORY_OF_TYPE = {
    "Income": "Revenue",
    "OthIncome": "Revenue",
    "COGS": "Cost of Goods Sold",
    "Expense": "Operating Expenses",
    "OthExpense": "Operating Expenses",
    "DeferExpense": "Depreciation & Amortization",
}


def category_of(col: str = "accttype", mapping: dict[str, str] = CATEGORY_OF_TYPE) -> Column:
    expr = None
    for key, value in mapping.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == key, F.lit(value))
    return expr


def pl_category_summary(spark: SparkSession, folder: str, year: int | None = None, star_df: DataFrame | None = None) -> DataFrame:
    """P&L amount per report category, revenue positive and costs as stored."""
    s = ledger_star(spark, folder, star_df).where(F.col("accttype").isin(*PL_TYPES))
    if year is not None:
        s = s.where(F.year("trandate") == year)
    signed = F.when(is_revenue(), -F.col("amount")).otherwise(F.col("amount"))
    return s.groupBy(category_of().alias("category")).agg(total_or_zero(signed).alias("amount"))


def revenue_by_subsidiary(spark: SparkSession, folder: str, star_df: DataFrame | None = None) -> DataFrame:
    """Revenue per subsidiary name, only subsidiaries with positive revenue.

    Revenue is summed per subsidiary id first, so the join to names sees one
    row per id instead of one per line.
    """
    s = ledger_star(spark, folder, star_df).where(is_revenue())
    per_id = s.groupBy("subsidiary").agg(F.sum("amount").alias("amount"))
    subs = Tables(spark, folder).org_subsidiary.select(F.col("id").alias("subsidiary"), "name")
    named = per_id.join(subs, "subsidiary", "inner")
    out = named.groupBy(F.col("name").alias("subsidiary")).agg(
        (-F.coalesce(F.sum("amount"), F.lit(0))).cast(TOTAL_TYPE).alias("revenue")
    )
    return out.where(F.col("revenue") > 0)


def expense_by_type(
    spark: SparkSession, folder: str, year: int | None = None, subsidiary_name: str | None = None, star_df: DataFrame | None = None
) -> DataFrame:
    """Expense per account type (COGS, operating, other, D&A), optionally for one year and subsidiary name."""
    s = ledger_star(spark, folder, star_df).where(is_expense())
    if year is not None:
        s = s.where(F.year("trandate") == year)
    if subsidiary_name is not None:
        subs = Tables(spark, folder).org_subsidiary.where(F.col("name") == subsidiary_name)
        s = s.join(subs.select(F.col("id").alias("subsidiary")), "subsidiary", "left_semi")
    return s.groupBy(F.col("accttype").alias("expense_type")).agg(total_or_zero("amount").alias("expense"))


def set_ops(spark: SparkSession, folder: str, year_a: int = 2024, year_b: int = 2025, star_df: DataFrame | None = None) -> DataFrame:
    """Union, intersection and difference of the account sets of two years."""
    s = ledger_star(spark, folder, star_df).where(F.year("trandate").isin(year_a, year_b))
    per_account = s.groupBy("account").agg(
        F.max(F.year("trandate") == year_a).alias("in_a"),
        F.max(F.year("trandate") == year_b).alias("in_b"),
    )
    a = per_account.select(F.lit("union").alias("op"), "account")
    b = per_account.where("in_a AND in_b").select(F.lit("intersect").alias("op"), "account")
    c = per_account.where("in_a AND NOT in_b").select(F.lit("except").alias("op"), "account")
    return a.unionByName(b).unionByName(c)


# Reference SQL (DuckDB; tables as views under their names) for the reports above.

KPI_TOTALS_SQL = LEDGER_CTES_SQL + """
, t AS (
  SELECT CAST(coalesce(-sum(CASE WHEN accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS revenue,
         CAST(coalesce(sum(CASE WHEN accttype IN ('Expense','OthExpense','COGS','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS expense
  FROM gl_star)
SELECT revenue, expense, revenue - expense AS ebitda,
       CASE WHEN revenue <> 0 THEN round(CAST(expense AS DECIMAL(38,6)) * 100 / CAST(revenue AS DECIMAL(38,6)), 1)::DOUBLE END AS expense_ratio
FROM t
"""

REVENUE_VS_EXPENSE_SQL = LEDGER_CTES_SQL + """
SELECT accttype AS account_type,
       CAST(CASE WHEN accttype IN ('Income','OthIncome') THEN -coalesce(sum(amount), 0) ELSE coalesce(sum(amount), 0) END AS DECIMAL(38,2)) AS amount
FROM cl WHERE accttype IN ('Income','OthIncome','Expense','OthExpense','COGS')
GROUP BY accttype
"""

ACCOUNT_DETAIL_SQL = LEDGER_CTES_SQL + """
SELECT * FROM (
  SELECT accttype, fullname AS account, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS net_amount
  FROM cl GROUP BY accttype, fullname) WHERE abs(net_amount) > 1000
"""

EXPENSE_TOP15_SQL = LEDGER_CTES_SQL + """
, d AS (SELECT department, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS expense
        FROM gl_star WHERE accttype IN ('Expense','OthExpense') GROUP BY department)
SELECT CAST(row_number() OVER (ORDER BY expense DESC, department ASC NULLS LAST) AS INTEGER) AS rank, department, expense
FROM d WHERE expense > 10000
ORDER BY expense DESC, department ASC NULLS LAST LIMIT 15
"""

MONTHLY_TREND_SQL = LEDGER_CTES_SQL + """
SELECT strftime(trandate, '%Y-%m') AS month,
       CAST(coalesce(-sum(CASE WHEN accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(CASE WHEN accttype IN ('Expense','OthExpense','COGS','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS expense
FROM gl_star WHERE trandate IS NOT NULL GROUP BY 1
"""

PIVOT_TABLE_SQL = LEDGER_CTES_SQL + """
SELECT subsidiary, accttype, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
FROM gl_star GROUP BY subsidiary, accttype
"""

GL_BY_ACCOUNT_SQL = LEDGER_CTES_SQL + """
SELECT account, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
FROM gl_star WHERE year(trandate) = 2024 GROUP BY account
"""

PL_CATEGORY_SUMMARY_SQL = LEDGER_CTES_SQL + """
SELECT CASE WHEN accttype IN ('Income','OthIncome') THEN 'Revenue' WHEN accttype = 'COGS' THEN 'Cost of Goods Sold'
            WHEN accttype IN ('Expense','OthExpense') THEN 'Operating Expenses' ELSE 'Depreciation & Amortization' END AS category,
       CAST(coalesce(sum(CASE WHEN accttype IN ('Income','OthIncome') THEN -amount ELSE amount END), 0) AS DECIMAL(38,2)) AS amount
FROM gl_star WHERE accttype IN ('Income','OthIncome','COGS','Expense','OthExpense','DeferExpense') GROUP BY 1
"""

REVENUE_BY_SUBSIDIARY_SQL = LEDGER_CTES_SQL + """
SELECT * FROM (
  SELECT o.name AS subsidiary, CAST(-coalesce(sum(s.amount), 0) AS DECIMAL(38,2)) AS revenue
  FROM gl_star s JOIN org_subsidiary o ON s.subsidiary = o.id
  WHERE s.accttype IN ('Income','OthIncome') GROUP BY o.name) WHERE revenue > 0
"""

SET_OPS_SQL = LEDGER_CTES_SQL + """
, a AS (SELECT DISTINCT account FROM gl_star WHERE year(trandate) = 2024),
  b AS (SELECT DISTINCT account FROM gl_star WHERE year(trandate) = 2025)
SELECT 'union' AS op, account FROM (SELECT account FROM a UNION SELECT account FROM b)
UNION ALL SELECT 'intersect', account FROM (SELECT account FROM a INTERSECT SELECT account FROM b)
UNION ALL SELECT 'except', account FROM (SELECT account FROM a EXCEPT SELECT account FROM b)
"""

EXPENSE_BY_TYPE_SQL = LEDGER_CTES_SQL + """
SELECT accttype AS expense_type, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS expense
FROM gl_star WHERE accttype IN ('Expense','OthExpense','COGS','DeferExpense') GROUP BY 1
"""


AGING_BUCKETS = ((0, 30, "0-30"), (31, 60, "31-60"), (61, 90, "61-90"))


def ar_aging(
    spark: SparkSession, folder: str, as_of: str = "2025-12-31", star_df: DataFrame | None = None
) -> DataFrame:
    """Open customer invoices by age bucket per customer, as of a day.

    Invoices: current headers of type CustInvc with status Open, dated on or
    before ``as_of``.  Amount: their current posted lines on receivable
    (AcctRec) accounts.  Age: days from the transaction date to ``as_of``,
    bucketed 0-30, 31-60, 61-90 and over 90.  Headers are reduced to their
    current state first, so the join to the lines is one row per invoice.
    """
    from fincairn.operators.current import current_rows

    t = Tables(spark, folder)
    invoices = (
        current_rows(t.gl_transaction.select("id", "lastmodifieddate", "type", "status", "entity"), "gl_transaction")
        .where((F.col("type") == "CustInvc") & (F.col("status") == "Open"))
        .select(F.col("id").alias("transaction"), F.col("entity").alias("customer"))
    )
    receivables = ledger_star(spark, folder, star_df).where(
        (F.col("accttype") == "AcctRec") & (F.col("trandate") <= F.to_date(F.lit(as_of)))
    )
    lines = receivables.join(invoices, "transaction", "inner")
    age = F.datediff(F.to_date(F.lit(as_of)), F.col("trandate"))
    bucket = None
    for lo, hi, label in AGING_BUCKETS:
        bucket = (F.when if bucket is None else bucket.when)(age.between(lo, hi), F.lit(label))
    bucket = bucket.otherwise(F.lit("over 90"))
    return lines.groupBy("customer", bucket.alias("bucket")).agg(
        total_or_zero("amount").alias("open_amount"),
        F.count_distinct("transaction").alias("invoices"),
    )


AR_AGING_SQL = LEDGER_CTES_SQL + """
, inv AS (SELECT id, entity AS customer FROM header_cur WHERE type = 'CustInvc' AND status = 'Open'),
r AS (SELECT s."transaction", s.amount, inv.customer, DATE '2025-12-31' - s.trandate AS age
      FROM gl_star s JOIN inv ON s."transaction" = inv.id
      WHERE s.accttype = 'AcctRec' AND s.trandate <= DATE '2025-12-31')
SELECT customer,
       CASE WHEN age BETWEEN 0 AND 30 THEN '0-30' WHEN age BETWEEN 31 AND 60 THEN '31-60'
            WHEN age BETWEEN 61 AND 90 THEN '61-90' ELSE 'over 90' END AS bucket,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS open_amount, count(DISTINCT "transaction") AS invoices
FROM r GROUP BY 1, 2
"""
