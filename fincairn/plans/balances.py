"""Trial balance and cash flow statement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE, sum_where
from fincairn.plans.ledger import LEDGER_CTES_SQL, PL_TYPES, ledger_star

CASH_FLOW_LINES = (
    ("Net Income", PL_TYPES),
    ("Working Capital", ("AcctRec", "UnbilledRec", "OthCurrAsset", "AcctPay", "CredCard", "OthCurrLiab")),
    ("Investing", ("FixedAsset", "OthAsset")),
    ("Financing", ("LongTermLiab", "Equity")),
)


def trial_balance(
    spark: SparkSession, folder: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2024, 12, 31), star_df: DataFrame | None = None
) -> DataFrame:
    """Opening balance, debits, credits and closing balance per legal entity and account, from ``first`` to ``last``.

    One conditional aggregation; every account that was ever used by then has a row.
    """
    star = ledger_star(spark, folder, star_df).where(F.col("trandate") <= F.lit(last))
    within, amount = F.col("trandate") >= F.lit(first), F.col("amount")

    def total(condition: Column) -> Column:
        return F.coalesce(sum_where(condition, "amount"), F.lit(0)).cast(TOTAL_TYPE)

    sums = star.groupBy("subsidiary", "account").agg(
        total(~within).alias("opening"), total(within & (amount > 0)).alias("debit"), (-total(within & (amount < 0))).cast(TOTAL_TYPE).alias("credit")
    )
    return sums.withColumn("closing", (F.col("opening") + F.col("debit") - F.col("credit")).cast(TOTAL_TYPE))


def cash_flow_statement(spark: SparkSession, folder: str, star_df: DataFrame | None = None) -> DataFrame:
    """Seven lines for every month with ledger lines, reconciled to the change of the bank accounts."""
    star = ledger_star(spark, folder, star_df).where("trandate IS NOT NULL")

    def total(types: tuple[str, ...]) -> Column:
        return F.coalesce(sum_where(F.col("accttype").isin(*types), "amount"), F.lit(0)).cast("decimal(36,2)")

    sums = star.groupBy(F.date_format("trandate", "yyyy-MM").alias("month")).agg(
        *((-total(types)).alias(name) for name, types in CASH_FLOW_LINES), total(("Bank",)).alias("Change in Cash")
    )
    names = [name for name, _ in CASH_FLOW_LINES]
    sums = sums.withColumn("Net Cash Flow", sum(F.col(x) for x in names)).withColumn("Unexplained", F.col("Change in Cash") - F.col("Net Cash Flow"))
    lines = F.array(*(
        F.struct(F.lit(i).alias("line_order"), F.lit(x).alias("line"), F.col(x).cast(TOTAL_TYPE).alias("amount"))
        for i, x in enumerate([*names, "Net Cash Flow", "Change in Cash", "Unexplained"], start=1)
    ))
    return sums.select("month", F.inline(lines))


# Reference SQL (DuckDB).
TRIAL_BALANCE_SQL = LEDGER_CTES_SQL + """
SELECT subsidiary, account, CAST(coalesce(sum(amount) FILTER (WHERE trandate < DATE '2024-01-01'), 0) AS DECIMAL(38,2)) AS opening,
       CAST(coalesce(sum(greatest(amount, 0)) FILTER (WHERE trandate >= DATE '2024-01-01'), 0) AS DECIMAL(38,2)) AS debit,
       CAST(coalesce(sum(-least(amount, 0)) FILTER (WHERE trandate >= DATE '2024-01-01'), 0) AS DECIMAL(38,2)) AS credit,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS closing
FROM gl_star WHERE trandate <= DATE '2024-12-31' GROUP BY subsidiary, account
"""

CASH_FLOW_STATEMENT_SQL = LEDGER_CTES_SQL + """, placed AS (
  SELECT strftime(trandate, '%Y-%m') AS month, amount,
         CASE WHEN accttype IN ('Income', 'OthIncome', 'COGS', 'Expense', 'OthExpense', 'DeferExpense') THEN 1
              WHEN accttype IN ('AcctRec', 'UnbilledRec', 'OthCurrAsset', 'AcctPay', 'CredCard', 'OthCurrLiab') THEN 2
              WHEN accttype IN ('FixedAsset', 'OthAsset') THEN 3 WHEN accttype IN ('LongTermLiab', 'Equity') THEN 4 WHEN accttype = 'Bank' THEN 6 END AS line
  FROM gl_star WHERE trandate IS NOT NULL),
line(line_order, line, parts, sign) AS (VALUES
  (1, 'Net Income', [1], -1), (2, 'Working Capital', [2], -1), (3, 'Investing', [3], -1), (4, 'Financing', [4], -1),
  (5, 'Net Cash Flow', [1, 2, 3, 4], -1), (6, 'Change in Cash', [6], 1), (7, 'Unexplained', [1, 2, 3, 4, 6], 1))
SELECT month, line_order, line.line, CAST(coalesce(sum(amount * sign) FILTER (WHERE list_contains(parts, placed.line)), 0) AS DECIMAL(38,2)) AS amount
FROM placed CROSS JOIN line GROUP BY ALL
"""
