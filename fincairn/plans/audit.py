"""Cross-checks of the synced ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE, money
from fincairn.operators.current import FEW_ROWS, NATURAL_KEYS, current_rows, most_rows_per_key
from fincairn.plans.ledger import headers
from fincairn.sources.tables import Tables

# Problems of single postings, and the condition on their rows that names them.
POSTING_PROBLEMS = {
    "unreadable_amount": "amount IS NULL",
    "unknown_account": "NOT known_account",
    "missing_line": "has_line IS NULL",
}

# Neighbouring line numbers of a transaction that are looked at together.
LINES_PER_BLOCK = 100
SAME_LINE = ("transaction", "block", "transactionline")


def ledger_audit_from(
    gl_posting: DataFrame, gl_transaction: DataFrame, gl_txn_line: DataFrame, ledger_account: DataFrame, many_copies: bool = True
) -> DataFrame:
    """Transactions that are unbalanced, incomplete or unreadable: problem, transaction, postings, amount.

    ``postings`` and ``amount`` cover the postings that the problem concerns.
    Postings meet their transaction lines in blocks of line numbers: most
    transactions lie in one block, so one row of sums leaves it for the step per
    transaction, while a journal of many lines is spread over tasks.  Old versions
    and copies are dropped inside the blocks; with ``many_copies`` also before
    the blocks are put together, so that those of one line never meet in one task.
    """
    postings = gl_posting.select("transaction", "transactionline", "accountingbook", "lastmodifieddate", "account", "amount", "posting")
    lines = gl_txn_line.select("transaction", F.col("id").alias("transactionline"))
    if many_copies:
        postings, lines = current_rows(postings, "gl_posting"), lines.distinct()
    known = ledger_account.select(F.col("id").alias("account"), F.lit(True).alias("known_account")).distinct()
    postings = postings.join(known, "account", "left").withColumn("known_account", F.expr("known_account IS NOT NULL"))
    both = postings.unionByName(lines.withColumn("is_line", F.lit(True)), allowMissingColumns=True).withColumn("block", F.expr(f"transactionline DIV {LINES_PER_BLOCK}"))
    both = current_rows(both.repartition("transaction", "block"), "gl_posting", (*SAME_LINE, "accountingbook", "is_line")).withColumn("amount", money("amount"))
    both = both.withColumn("has_line", F.max("is_line").over(Window.partitionBy(*SAME_LINE)))
    is_posting = F.col("known_account").isNotNull()

    def figures(condition: str, name: str) -> list:
        concerned = is_posting & F.expr(condition)
        return [F.count_if(concerned).alias(f"{name}_n"), F.coalesce(F.sum(F.when(concerned, F.col("amount"))), F.lit(0)).alias(f"{name}_sum")]

    tags = {"all_postings": "true", "posted": "posting = 'T'", **POSTING_PROBLEMS}
    header = headers(gl_transaction).select("transaction", F.lit(True).alias("has_header"), F.expr("trandate IS NOT NULL").alias("dated"))
    whole = both.where(is_posting).unionByName(header, allowMissingColumns=True).groupBy("transaction").agg(
        *(x for name, condition in tags.items() for x in figures(condition, name)), F.max("has_header").alias("has_header"), F.max("dated").alias("dated")
    )
    problems = {
        "unbalanced": ("posted_sum <> 0", "posted"),
        "unreadable_amount": ("unreadable_amount_n > 0", "unreadable_amount"),
        "unknown_account": ("unknown_account_n > 0", "unknown_account"),
        "missing_line": ("missing_line_n > 0", "missing_line"),
        "missing_header": ("has_header IS NULL", "all_postings"),
        "undated": ("has_header AND NOT dated", "all_postings"),
        "missing_postings": ("has_header AND all_postings_n = 0", "all_postings"),
    }
    found = F.array(*(
        F.when(F.expr(condition), F.struct(F.lit(name).alias("problem"), F.col(f"{of}_n").cast("long").alias("postings"), F.col(f"{of}_sum").cast(TOTAL_TYPE).alias("amount")))
        for name, (condition, of) in problems.items()
    ))
    return whole.select("transaction", F.explode(F.array_compact(found)).alias("found")).select("found.problem", "transaction", "found.postings", "found.amount")


def ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem of every transaction in the synced ledger tables."""
    t = Tables(spark, folder)
    many_copies = any(most_rows_per_key(t.get(x), NATURAL_KEYS[x]) > FEW_ROWS for x in ("gl_posting", "gl_txn_line"))
    return ledger_audit_from(t.gl_posting, t.gl_transaction, t.gl_txn_line, t.ledger_account, many_copies)


# Reference SQL (DuckDB): one query for each problem.
LEDGER_AUDIT_SQL = r"""
WITH p AS (
  SELECT "transaction" AS t, transactionline AS l, account, posting,
         CASE WHEN regexp_full_match(replace(trim(amount), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(replace(trim(amount), ',', '') AS DECIMAL(18,2)) END AS amount
  FROM gl_posting QUALIFY row_number() OVER (PARTITION BY "transaction", transactionline, accountingbook ORDER BY lastmodifieddate DESC) = 1),
h AS (
  SELECT id AS t, CASE WHEN regexp_full_match(trandate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trandate, '%Y-%m-%d') AS DATE)
                       WHEN regexp_full_match(trandate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trandate, '%m/%d/%Y') AS DATE) END AS day
  FROM gl_transaction QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC) = 1),
found AS (
  SELECT 'unbalanced' AS problem, t, count(*) AS postings, sum(amount) AS amount FROM p WHERE posting = 'T' GROUP BY t HAVING sum(amount) <> 0
  UNION ALL SELECT 'unreadable_amount', t, count(*), 0 FROM p WHERE amount IS NULL GROUP BY t
  UNION ALL SELECT 'unknown_account', t, count(*), sum(amount) FROM p WHERE account NOT IN (SELECT id FROM ledger_account) GROUP BY t
  UNION ALL SELECT 'missing_line', t, count(*), sum(amount) FROM p ANTI JOIN gl_txn_line n ON p.t = n."transaction" AND p.l = n.id GROUP BY t
  UNION ALL SELECT 'missing_header', t, count(*), sum(amount) FROM p WHERE t NOT IN (SELECT t FROM h) GROUP BY t
  UNION ALL SELECT 'undated', h.t, count(p.t), sum(amount) FROM h LEFT JOIN p ON p.t = h.t WHERE day IS NULL GROUP BY h.t
  UNION ALL SELECT 'missing_postings', t, 0, 0 FROM h WHERE t NOT IN (SELECT t FROM p))
SELECT problem, t AS "transaction", postings, CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount FROM found
"""
