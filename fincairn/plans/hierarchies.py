"""Hierarchy reports: closure of a parent-child table and roll-ups over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE
from fincairn.operators.hierarchy import hierarchy_closure_from, rollup_over_tree
from fincairn.plans.ledger import LEDGER_CTES_SQL, current_ledger, ledger_star
from fincairn.plans.reports import is_revenue
from fincairn.sources.tables import Tables


def hierarchy_closure(
    spark: SparkSession, folder: str, table: str = "org_subsidiary", id_col: str = "id", parent_col: str = "parent"
) -> DataFrame:
    """Root, depth and path of every node of a parent-child table."""
    return hierarchy_closure_from(Tables(spark, folder).get(table), id_col, parent_col)


def hierarchy_rollup(spark: SparkSession, folder: str, star_df: DataFrame | None = None) -> DataFrame:
    """Revenue of each subsidiary including all its descendants."""
    closure = hierarchy_closure(spark, folder, "org_subsidiary")
    rev = ledger_star(spark, folder, star_df).where(is_revenue())
    own = rev.groupBy(F.col("subsidiary").alias("id")).agg((-F.sum("amount")).alias("own"))
    rolled = rollup_over_tree(closure, own, "own")
    with_own = rolled.join(own, "id", "left")
    return with_own.select(
        "id",
        "depth",
        F.coalesce("own", F.lit(0)).cast(TOTAL_TYPE).alias("own_revenue"),
        F.coalesce("rolled", F.lit(0)).cast(TOTAL_TYPE).alias("rollup_revenue"),
    )


def account_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Net amount of every account including all accounts beneath it."""
    t = Tables(spark, folder)
    closure = hierarchy_closure_from(t.ledger_account, "id", "parent")
    own = current_ledger(spark, folder).groupBy(F.col("account").alias("id")).agg(F.sum("amount").alias("own"))
    rolled = rollup_over_tree(closure, own, "own").join(own, "id", "left")
    types = t.ledger_account.select("id", F.trim("accttype").alias("accttype"))
    return rolled.join(types, "id", "left").select(
        "id",
        "accttype",
        "depth",
        F.coalesce("own", F.lit(0)).cast(TOTAL_TYPE).alias("own_amount"),
        F.coalesce("rolled", F.lit(0)).cast(TOTAL_TYPE).alias("rollup_amount"),
    )


def closure_sql(table: str) -> str:
    """Reference SQL (DuckDB) for the closure of ``table`` (id, parent)."""
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT id, parent FROM {table} WHERE id IS NOT NULL),
walk(id, root, depth, path) AS (
  SELECT id, id, 0, [id] FROM e WHERE parent IS NULL OR parent NOT IN (SELECT id FROM e)
  UNION ALL
  SELECT e.id, w.root, w.depth + 1, list_append(w.path, e.id)
  FROM walk w JOIN e ON e.parent = w.id
  WHERE w.depth < 99 AND NOT list_contains(w.path, e.id))
SELECT i.id, w.root, CAST(w.depth AS INTEGER) AS depth, w.path, w.root IS NULL AS cycle
FROM (SELECT DISTINCT id FROM e) i LEFT JOIN walk w ON i.id = w.id
"""


HIERARCHY_CLOSURE_SQL = closure_sql("org_subsidiary")

HIERARCHY_ROLLUP_SQL = LEDGER_CTES_SQL.replace("WITH\n", "WITH RECURSIVE\n", 1) + """
, e AS (SELECT DISTINCT id, parent FROM org_subsidiary WHERE id IS NOT NULL),
walk(id, root, depth, path) AS (
  SELECT id, id, 0, [id] FROM e WHERE parent IS NULL OR parent NOT IN (SELECT id FROM e)
  UNION ALL
  SELECT e.id, w.root, w.depth + 1, list_append(w.path, e.id)
  FROM walk w JOIN e ON e.parent = w.id WHERE w.depth < 99 AND NOT list_contains(w.path, e.id)),
own AS (SELECT subsidiary AS id, -sum(amount) AS own FROM gl_star WHERE accttype IN ('Income','OthIncome') GROUP BY 1),
credit AS (SELECT unnest(w.path) AS ancestor, coalesce(o.own, 0) AS v FROM walk w LEFT JOIN own o ON w.id = o.id)
SELECT w.id, CAST(w.depth AS INTEGER) AS depth, CAST(coalesce(o.own, 0) AS DECIMAL(38,2)) AS own_revenue,
       CAST(coalesce((SELECT sum(v) FROM credit c WHERE c.ancestor = w.id), 0) AS DECIMAL(38,2)) AS rollup_revenue
FROM walk w LEFT JOIN own o ON w.id = o.id
"""

ACCOUNT_ROLLUP_SQL = LEDGER_CTES_SQL.replace("WITH\n", "WITH RECURSIVE\n", 1) + """
, e AS (SELECT DISTINCT id, parent FROM ledger_account WHERE id IS NOT NULL),
walk(id, root, depth, path) AS (
  SELECT id, id, 0, [id] FROM e WHERE parent IS NULL OR parent NOT IN (SELECT id FROM e)
  UNION ALL
  SELECT e.id, w.root, w.depth + 1, list_append(w.path, e.id)
  FROM walk w JOIN e ON e.parent = w.id WHERE w.depth < 99 AND NOT list_contains(w.path, e.id)),
own AS (SELECT account AS id, sum(amount) AS own FROM cl GROUP BY 1),
credit AS (SELECT unnest(w.path) AS ancestor, coalesce(o.own, 0) AS v FROM walk w LEFT JOIN own o ON w.id = o.id)
SELECT w.id, trim(a.accttype) AS accttype, CAST(w.depth AS INTEGER) AS depth,
       CAST(coalesce(o.own, 0) AS DECIMAL(38,2)) AS own_amount,
       CAST(coalesce((SELECT sum(v) FROM credit c WHERE c.ancestor = w.id), 0) AS DECIMAL(38,2)) AS rollup_amount
FROM walk w LEFT JOIN own o ON w.id = o.id LEFT JOIN ledger_account a ON a.id = w.id
"""
