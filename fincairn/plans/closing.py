"""What changed in months after they were closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE, money
from fincairn.operators.current import NATURAL_KEYS
from fincairn.plans.ledger import headers
from fincairn.sources.tables import Tables


def closed_period_changes_from(gl_posting: DataFrame, gl_transaction: DataFrame, close_days: int = 15) -> DataFrame:
    """Posted amounts per account and month as known at the close and now, where they differ.

    A month closes ``close_days`` days into the next one.  The log of posting
    versions is grouped once: the newest version of each line and its newest
    one before the close come from the same pass, so the log is never joined
    to itself, and repeated rows are combined before they are shuffled.
    """
    months = headers(gl_transaction).where("trandate is not null").select(
        "transaction", F.date_format("trandate", "yyyy-MM").alias("month"),
        F.date_add(F.add_months(F.trunc("trandate", "month"), 1), close_days).cast("timestamp_ntz").alias("closes_at"),
    )
    counted = F.when(F.col("posting") == "T", F.coalesce(money("amount"), F.lit(0))).otherwise(F.lit(0)).cast("decimal(18,2)")
    version = F.struct("lastmodifieddate", "account", counted.alias("amount"))
    versions = gl_posting.select(*NATURAL_KEYS["gl_posting"], "lastmodifieddate", version.alias("version")).join(months, "transaction")
    states = versions.groupBy(*NATURAL_KEYS["gl_posting"], "month").agg(
        F.max("version").alias("now"),
        F.max(F.when(F.col("lastmodifieddate") < F.col("closes_at"), F.col("version"))).alias("then"),
    )
    both = F.expr("""CASE
        WHEN then IS NULL THEN array(named_struct('account', now.account, 'at_close', 0, 'now', now.amount))
        WHEN then.account = now.account THEN array(named_struct('account', now.account, 'at_close', then.amount, 'now', now.amount))
        ELSE array(named_struct('account', then.account, 'at_close', then.amount, 'now', 0), named_struct('account', now.account, 'at_close', 0, 'now', now.amount))
    END""")
    totals = states.select("month", F.explode(both).alias("part")).groupBy("part.account", "month").agg(
        F.sum("part.at_close").cast(TOTAL_TYPE).alias("amount_at_close"),
        F.sum("part.now").cast(TOTAL_TYPE).alias("amount_now"),
        F.count_if(F.col("part.at_close") != F.col("part.now")).alias("changed_lines"),
    )
    change = (F.col("amount_now") - F.col("amount_at_close")).cast(TOTAL_TYPE)
    return totals.where("changed_lines > 0").select("account", "month", "amount_at_close", "amount_now", change.alias("change"), "changed_lines")


def closed_period_changes(spark: SparkSession, folder: str, close_days: int = 15) -> DataFrame:
    """Months whose posted amounts changed after their close, per account."""
    t = Tables(spark, folder)
    return closed_period_changes_from(t.gl_posting, t.gl_transaction, close_days)


# Reference SQL (DuckDB), with a join of the two states.
CLOSED_PERIOD_CHANGES_SQL = r"""
WITH header AS (
  SELECT id, CASE WHEN regexp_full_match(trandate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trandate, '%Y-%m-%d') AS DATE)
                  WHEN regexp_full_match(trandate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trandate, '%m/%d/%Y') AS DATE) END AS day
  FROM gl_transaction QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC) = 1),
version AS (
  SELECT p."transaction" AS t, transactionline AS l, accountingbook AS b, account, lastmodifieddate AS modified, strftime(day, '%Y-%m') AS month,
         CAST(date_trunc('month', day) + INTERVAL 1 MONTH + INTERVAL 15 DAY AS TIMESTAMP) AS closes_at,
         CASE WHEN posting = 'T' AND regexp_full_match(replace(trim(amount), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?')
              THEN coalesce(TRY_CAST(replace(trim(amount), ',', '') AS DECIMAL(18,2)), 0) ELSE 0 END AS amount
  FROM gl_posting p JOIN header h ON p."transaction" = h.id WHERE day IS NOT NULL),
latest AS (SELECT * FROM version QUALIFY row_number() OVER (PARTITION BY t, l, b ORDER BY modified DESC) = 1),
closed AS (SELECT * FROM version WHERE modified < closes_at QUALIFY row_number() OVER (PARTITION BY t, l, b ORDER BY modified DESC) = 1),
part AS (
  SELECT t, l, b, account, month, sum(at_close) AS at_close, sum(now) AS now FROM (
    SELECT t, l, b, account, month, amount AS at_close, 0 AS now FROM closed
    UNION ALL SELECT t, l, b, account, month, 0, amount FROM latest) GROUP BY ALL)
SELECT account, month, CAST(sum(at_close) AS DECIMAL(38,2)) AS amount_at_close, CAST(sum(now) AS DECIMAL(38,2)) AS amount_now,
       CAST(sum(now) - sum(at_close) AS DECIMAL(38,2)) AS change, count(*) FILTER (WHERE at_close <> now) AS changed_lines
FROM part GROUP BY account, month HAVING changed_lines > 0
"""
