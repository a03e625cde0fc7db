"""Budget and forecast cells, and actual-versus-budget variance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE, money
from fincairn.operators.current import latest_by_key
from fincairn.plans.ledger import LEDGER_CTES_SQL, PL_TYPES, ledger_star
from fincairn.plans.sync import state_area
from fincairn.sources.managed import ManagedTable
from fincairn.sources.tables import Tables

CELL_KEY = ("version", "subsidiary", "department", "account", "period")


def current_plan_from(plan_budget: DataFrame) -> DataFrame:
    """One row per budget cell: the latest load, amount typed (null when unreadable)."""
    latest = latest_by_key(plan_budget, CELL_KEY, "loaded_at")
    return latest.select(
        "version", "subsidiary", "department", "account", "period", money("amount").alias("amount"), "loaded_at"
    )


def budget_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load budget cells and publish the current plan table.

    Re-loading the same file or applying loads in any order gives the same
    plan, because each cell keeps its latest load.  The published version's
    commit note records how many cells carry an amount that could not be read.
    """
    raw = Tables(spark, folder).plan_budget
    plan = current_plan_from(raw)
    unreadable = plan.where(F.col("amount").isNull()).count()
    store = ManagedTable.named(spark, f"{state_area(spark, folder, 'plan')}/plan_current")
    store.publish(plan, note=f"unreadable_amounts={unreadable}")
    return store.read()


def variance_table(
    spark: SparkSession,
    folder: str,
    version: str = "FY2025 Budget",
    year: int = 2025,
    star_df: DataFrame | None = None,
) -> DataFrame:
    """Actual versus budget per account and month with variance, percentage and favourable flag.

    Both sides are aggregated to one row per (account, month) before the full
    outer join, so the join sees cells, not ledger lines.
    """
    s = ledger_star(spark, folder, star_df).where(F.col("accttype").isin(*PL_TYPES) & (F.year("trandate") == year))
    actual = s.groupBy("account", F.date_format("trandate", "yyyy-MM").alias("period")).agg(
        F.sum("amount").alias("actual")
    )
    plan = current_plan_from(Tables(spark, folder).plan_budget).where(
        (F.col("version") == version) & F.col("period").startswith(f"{year}-")
    )
    budget = plan.groupBy("account", "period").agg(F.sum("amount").alias("budget"))
    joined = actual.join(budget, ["account", "period"], "full")
    a = F.coalesce("actual", F.lit(0)).cast(TOTAL_TYPE)
    b = F.coalesce("budget", F.lit(0)).cast(TOTAL_TYPE)
    out = joined.select("account", "period", a.alias("actual"), b.alias("budget"))
    variance = (F.col("actual") - F.col("budget")).cast(TOTAL_TYPE)
    pct = F.when(
        F.col("budget") != 0,
        (F.col("variance").cast("double") / F.abs(F.col("budget")).cast("double") * 100),
    )
    return out.withColumn("variance", variance).select(
        "account", "period", "actual", "budget", "variance", pct.alias("variance_pct"), (F.col("variance") < 0).alias("favorable")
    )


def variance_by_department(
    spark: SparkSession, folder: str, version: str = "FY2025 Budget", year: int = 2025, star_df: DataFrame | None = None
) -> DataFrame:
    """Actual versus budget per department and month, same rules as ``variance_table``.

    Budget cells without a department (company-wide cells) form their own
    group with the ledger lines that carry no department.
    """
    s = ledger_star(spark, folder, star_df).where(F.col("accttype").isin(*PL_TYPES) & (F.year("trandate") == year))
    actual = s.groupBy("department", F.date_format("trandate", "yyyy-MM").alias("period")).agg(
        F.sum("amount").alias("actual")
    )
    plan = current_plan_from(Tables(spark, folder).plan_budget).where(
        (F.col("version") == version) & F.col("period").startswith(f"{year}-")
    )
    budget = plan.groupBy("department", "period").agg(F.sum("amount").alias("budget"))
    joined = actual.join(budget, actual["department"].eqNullSafe(budget["department"]) & (actual["period"] == budget["period"]), "full")
    a = F.coalesce("actual", F.lit(0)).cast(TOTAL_TYPE)
    b = F.coalesce("budget", F.lit(0)).cast(TOTAL_TYPE)
    out = joined.select(
        F.coalesce(actual["department"], budget["department"]).alias("department"),
        F.coalesce(actual["period"], budget["period"]).alias("period"),
        a.alias("actual"),
        b.alias("budget"),
    )
    variance = (F.col("actual") - F.col("budget")).cast(TOTAL_TYPE)
    pct = F.when(F.col("budget") != 0, F.col("variance").cast("double") / F.abs(F.col("budget")).cast("double") * 100)
    return out.withColumn("variance", variance).select(
        "department", "period", "actual", "budget", "variance", pct.alias("variance_pct"), (F.col("variance") < 0).alias("favorable")
    )


# Reference SQL (DuckDB) for the current plan and the variance table.
CURRENT_PLAN_SQL = r"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY version, subsidiary, department, account, period ORDER BY loaded_at DESC) AS rn
    FROM plan_budget) WHERE rn = 1)
SELECT version, subsidiary, department, account, period,
       CASE WHEN regexp_full_match(replace(trim(amount), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?')
            THEN TRY_CAST(replace(trim(amount), ',', '') AS DECIMAL(18,2)) END AS amount,
       loaded_at
FROM cur
"""

VARIANCE_TABLE_SQL = LEDGER_CTES_SQL + r"""
, act AS (SELECT account, strftime(trandate, '%Y-%m') AS period, sum(amount) AS actual FROM gl_star
          WHERE accttype IN ('Income','OthIncome','COGS','Expense','OthExpense','DeferExpense') AND year(trandate) = 2025
          GROUP BY 1, 2),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY version, subsidiary, department, account, period ORDER BY loaded_at DESC) AS rn
    FROM plan_budget) WHERE rn = 1),
bud AS (SELECT account, period,
               sum(CASE WHEN regexp_full_match(replace(trim(amount), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?')
                        THEN TRY_CAST(replace(trim(amount), ',', '') AS DECIMAL(18,2)) END) AS budget
        FROM cur
        WHERE version = 'FY2025 Budget' AND period LIKE '2025-%' GROUP BY 1, 2),
j AS (SELECT coalesce(a.account, b.account) AS account, coalesce(a.period, b.period) AS period,
             CAST(coalesce(actual, 0) AS DECIMAL(38,2)) AS actual, CAST(coalesce(budget, 0) AS DECIMAL(38,2)) AS budget
      FROM act a FULL JOIN bud b ON a.account = b.account AND a.period = b.period)
SELECT account, period, actual, budget, CAST(actual - budget AS DECIMAL(38,2)) AS variance,
       CASE WHEN budget <> 0 THEN CAST(actual - budget AS DOUBLE) / abs(CAST(budget AS DOUBLE)) * 100 END AS variance_pct,
       actual - budget < 0 AS favorable
FROM j
"""

VARIANCE_BY_DEPARTMENT_SQL = VARIANCE_TABLE_SQL.replace(
    "SELECT account, strftime(trandate, '%Y-%m') AS period, sum(amount) AS actual",
    "SELECT department, strftime(trandate, '%Y-%m') AS period, sum(amount) AS actual",
).replace(
    "bud AS (SELECT account, period,", "bud AS (SELECT department, period,"
).replace(
    "j AS (SELECT coalesce(a.account, b.account) AS account,", "j AS (SELECT coalesce(a.department, b.department) AS department,"
).replace(
    "FROM act a FULL JOIN bud b ON a.account = b.account AND a.period = b.period)",
    "FROM act a FULL JOIN bud b ON a.department IS NOT DISTINCT FROM b.department AND a.period = b.period)",
).replace("SELECT account, period, actual, budget,", "SELECT department, period, actual, budget,")
