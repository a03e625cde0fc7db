"""The typed general ledger every report starts from.

``current_ledger`` (CL) is the current posting lines that post to the ledger
(``posting = 'T'``), joined to their account with the amount typed and the
account type trimmed.  ``gl_star`` adds the current transaction header (for
the date) and the current transaction line (subsidiary, department,
location).

Plan shape at scale: each change log is first cut to the columns the
ledger needs (rows equal in key and modification time are copies, so the
winner is the same), then reduced to its current state by one partially
aggregated aggregation (see ``operators.current``).  The aggregation runs
its partial step before the shuffle on purpose: a burst of re-sent copies of
one line collapses where it is read instead of landing whole on one task.
Partitioning the raw rows by (transaction, line) first would save the
re-shuffle of the posting side for the line join, but would send every copy
of a hot line to a single task.

Join order: posting lines meet transaction lines first, on the nearly unique
(transaction, line) key, so no partition of that join is hot.  The account
table is a reference table; Spark broadcasts it when its measured size is
under the broadcast threshold (adaptive execution re-checks the real size at
run time) and falls back to a shuffle join otherwise.  Headers join last on
the transaction key, whose lines per transaction are heavy-tailed; a
transaction with a very large share of the lines is split by adaptive
skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions import money, text_date
from fincairn.operators.current import current_rows
from fincairn.sources.tables import Tables

# Account types of the P&L, grouped the way the statements use them.
REVENUE_TYPES = ("Income", "OthIncome")
COGS_TYPES = ("COGS",)
OPEX_TYPES = ("Expense", "OthExpense", "DeferExpense")
EXPENSE_TYPES = ("Expense", "OthExpense", "COGS", "DeferExpense")
PL_TYPES = ("Income", "OthIncome", "COGS", "Expense", "OthExpense", "DeferExpense")

STAR_COLUMNS = (
    "transaction",
    "transactionline",
    "accountingbook",
    "account",
    "accttype",
    "amount",
    "trandate",
    "subsidiary",
    "department",
    "location",
)


def accounts(ledger_account: DataFrame) -> DataFrame:
    """Account id with its trimmed type and full name."""
    return ledger_account.select(
        F.col("id").alias("account"),
        F.trim(F.col("accttype")).alias("accttype"),
        F.col("fullname"),
    )


def posted_lines(gl_posting: DataFrame, current: bool = False) -> DataFrame:
    """Current posting lines with ``posting = 'T'`` and the amount typed.

    ``current=True`` says the input already holds one current row per key
    (a stored current-state table), so no aggregation is needed.
    """
    needed = gl_posting.select(
        "transaction", "transactionline", "accountingbook", "lastmodifieddate", "account", "amount", "posting"
    )
    current = needed if current else current_rows(needed, "gl_posting")
    return current.where(F.col("posting") == "T").select(
        "transaction",
        "transactionline",
        "accountingbook",
        "account",
        money("amount").alias("amount"),
    )


def current_ledger_from(gl_posting: DataFrame, ledger_account: DataFrame) -> DataFrame:
    """CL: current posted lines inner-joined to their account."""
    return posted_lines(gl_posting).join(accounts(ledger_account), "account", "inner").select(
        "transaction", "transactionline", "accountingbook", "account", "accttype", "fullname", "amount"
    )


def headers(gl_transaction: DataFrame, current: bool = False) -> DataFrame:
    """Current transaction headers with the date typed."""
    needed = gl_transaction.select("id", "lastmodifieddate", "trandate")
    current = needed if current else current_rows(needed, "gl_transaction")
    return current.select(F.col("id").alias("transaction"), text_date("trandate").alias("trandate"))


def lines(gl_txn_line: DataFrame, current: bool = False) -> DataFrame:
    """Current transaction lines keyed like posting lines."""
    needed = gl_txn_line.select("transaction", "id", "lastmodifieddate", "subsidiary", "department", "location")
    current = needed if current else current_rows(needed, "gl_txn_line")
    return current.select(
        "transaction",
        F.col("id").alias("transactionline"),
        "subsidiary",
        "department",
        "location",
    )


def gl_star_from(
    gl_posting: DataFrame,
    gl_transaction: DataFrame,
    gl_txn_line: DataFrame,
    ledger_account: DataFrame,
    keep_fullname: bool = False,
    current: bool = False,
) -> DataFrame:
    """CL joined to its current header and line: one row per joined line.

    With ``current=True`` the three ledger inputs are already current-state
    tables (for example those the syncs maintain) and are joined as they are.
    """
    posted = posted_lines(gl_posting, current).join(
        lines(gl_txn_line, current), ["transaction", "transactionline"], "inner"
    )
    with_account = posted.join(accounts(ledger_account), "account", "inner")
    star = with_account.join(headers(gl_transaction, current), "transaction", "inner")
    cols = list(STAR_COLUMNS) + (["fullname"] if keep_fullname else [])
    return star.select(*cols)


def current_ledger(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return current_ledger_from(t.gl_posting, t.ledger_account)


def star(spark: SparkSession, folder: str, keep_fullname: bool = False) -> DataFrame:
    """The typed GL star over the tables of ``folder``."""
    t = Tables(spark, folder)
    return gl_star_from(t.gl_posting, t.gl_transaction, t.gl_txn_line, t.ledger_account, keep_fullname)


def ledger_star(spark: SparkSession, folder: str, star_df: DataFrame | None = None) -> DataFrame:
    """The GL star of ``folder``, or ``star_df`` when a prepared star is given."""
    return star_df if star_df is not None else star(spark, folder)


def gl_star(spark: SparkSession, folder: str) -> DataFrame:
    """Current posted GL lines with header date, line dimensions and account type."""
    return star(spark, folder)


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating the current ledger and the GL star independently of the Spark plan;
# the tests prefix report queries with it and compare results.
LEDGER_CTES_SQL = r"""
WITH
posting_cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "transaction", transactionline, accountingbook
                                 ORDER BY lastmodifieddate DESC) AS rn
    FROM gl_posting) WHERE rn = 1),
header_cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC) AS rn
    FROM gl_transaction) WHERE rn = 1),
line_cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "transaction", id ORDER BY lastmodifieddate DESC) AS rn
    FROM gl_txn_line) WHERE rn = 1),
cl AS (
  SELECT p."transaction", p.transactionline, p.accountingbook, p.account,
         trim(a.accttype) AS accttype, a.fullname,
         CASE WHEN regexp_full_match(replace(trim(p.amount), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(replace(trim(p.amount), ',', '') AS DECIMAL(18,2)) END AS amount
  FROM posting_cur p JOIN ledger_account a ON p.account = a.id
  WHERE p.posting = 'T'),
hdr AS (
  SELECT id,
         CASE WHEN regexp_full_match(trandate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trandate, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(trandate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trandate, '%m/%d/%Y') AS DATE) END AS trandate
  FROM header_cur),
gl_star AS (
  SELECT cl."transaction", cl.transactionline, cl.accountingbook, cl.account, cl.accttype,
         cl.amount, h.trandate, l.subsidiary, l.department, l.location, cl.fullname
  FROM cl JOIN hdr h ON cl."transaction" = h.id
          JOIN line_cur l ON cl."transaction" = l."transaction" AND cl.transactionline = l.id)
"""

GL_STAR_SQL = LEDGER_CTES_SQL + """
SELECT "transaction", transactionline, accountingbook, account, accttype, amount, trandate,
       subsidiary, department, location
FROM gl_star
"""
