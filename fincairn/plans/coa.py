"""Chart-of-accounts mapping and the statements built on it.

The mapping is a DataFrame (one row per account id) rather than a Spark-driver-side
dictionary, so every statement is a join of the GL totals with the mapping and
runs on the executors.  Mappings are reference-sized; the GL side is reduced
to one row per account before it meets them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE
from fincairn.plans.ledger import LEDGER_CTES_SQL, current_ledger
from fincairn.sources.tables import Tables

_LEVEL_RE = re.compile(r"^level(\d+)$")


def level_columns(columns: list[str]) -> list[str]:
    """Columns named ``level`` + number, ordered by the number (level1 finest)."""
    found = [(int(m.group(1)), c) for c in columns if (m := _LEVEL_RE.match(c))]
    return [c for _, c in sorted(found)]


def coa_mapping_from(coa_map: DataFrame) -> DataFrame:
    """One row per trimmed account id: the values of its last row in the file.

    ``first_pos`` keeps the id's first place in the file, which orders the
    statement rows; ``sign`` is -1 for revenue accounts.
    """
    levels = level_columns(coa_map.columns)
    fixed = {"account_id", "pos"}
    carried = [c for c in coa_map.columns if c not in fixed]
    keyed = coa_map.withColumn("account_id", F.trim("account_id"))
    grouped = keyed.groupBy("account_id").agg(
        F.max(F.struct("pos", *carried)).alias("_last"),
        F.min("pos").alias("first_pos"),
    )
    row = {c: F.col(f"_last.{c}") for c in carried}
    ordered_extra = [c for c in carried if c not in levels and c not in ("account_name", "category", "is_below_the_line", "btl_sign")]
    return grouped.select(
        "account_id",
        row["account_name"].alias("account_name"),
        *[row[c].alias(c) for c in levels],
        row["category"].alias("category"),
        F.when(row["category"] == "revenue", -1).otherwise(1).cast("int").alias("sign"),
        row["is_below_the_line"].alias("is_below_the_line"),
        row["btl_sign"].alias("btl_sign"),
        F.col("first_pos").cast("int").alias("first_pos"),
        *[row[c].alias(c) for c in ordered_extra],
    )


def coa_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the imported chart-of-accounts mapping file."""
    return coa_mapping_from(Tables(spark, folder).coa_map)


# Default mapping by trimmed account type: (category, level2, level3, level4).
AUTO_LEVELS = {
    "Income": ("revenue", "Net Revenue", "Net Revenue", "Total Revenue"),
    "OthIncome": ("revenue", "Other Income", "Other Income", "Total Revenue"),
    "COGS": ("expense", "Cost of Goods Sold", "Cost of Goods Sold", "Total Expense"),
    "Expense": ("expense", "Operating Expenses", "Operating Expenses", "Total Expense"),
    "OthExpense": ("expense", "Other Expenses", "Other Expenses", "Total Expense"),
    "DeferExpense": ("expense", "Depreciation & Amortization", "Depreciation & Amortization", "Total Expense"),
}


def coa_auto_from(ledger_account: DataFrame) -> DataFrame:
    """Default mapping generated from the account table by account type.

    The type table is a fixed lookup expressed as a CASE chain, so the job is a
    single projection of the account table.
    """
    t = F.trim("accttype")

    def pick(i: int):
        expr = None
        for typ, vals in AUTO_LEVELS.items():
            expr = (F.when if expr is None else expr.when)(t == typ, F.lit(vals[i]))
        return expr

    category = pick(0).when(t == "Stat", F.lit("statistical")).otherwise(F.lit("undetermined"))
    fullname = F.col("fullname")
    return ledger_account.select(
        F.col("id").cast("string").alias("account_id"),
        F.when(fullname.isNull() | (fullname == ""), t).otherwise(fullname).alias("level1"),
        F.coalesce(pick(1), F.lit("")).alias("level2"),
        F.coalesce(pick(2), F.lit("")).alias("level3"),
        F.coalesce(pick(3), F.lit("")).alias("level4"),
        category.alias("category"),
        F.when(category == "revenue", -1).otherwise(1).cast("int").alias("sign"),
    )


def coa_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Default chart-of-accounts mapping from the account table."""
    return coa_auto_from(Tables(spark, folder).ledger_account)


def gl_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of current-ledger amounts per account, keyed by the account id as text."""
    cl = current_ledger(spark, folder)
    return cl.groupBy(F.col("account").cast("string").alias("account_id")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_TYPE).alias("gl")
    )


def coa_pl_tree(spark: SparkSession, folder: str, depth_limit: int = 2) -> DataFrame:
    """Chart-of-accounts P&L tree.

    Rows: 'Total Revenue' and 'Total Expense' sections (depth 0) with one row
    per grouping level below them (by default two: group = level3, depth 1,
    and sub-group = level2, depth 2, omitted when named like its group) and
    the accounts; then EBITDA; then below-the-line accounts and, when there
    are any, Net Income.  Every node follows the first file position of its
    first account.  ``depth_limit`` sets how many mapping levels under the
    section become grouping rows (at most the levels between the section and
    the account).

    Below-the-line accounts are kept out of the sections so that no amount is
    counted twice.  Only accounts with ledger lines appear.  The final
    numbering is a window over the statement rows, whose number is bounded by
    the size of the chart of accounts, not by the ledger.
    """
    return coa_pl_tree_from(coa_load(spark, folder), gl_per_account(spark, folder), depth_limit)


def coa_pl_tree_from(mapping: DataFrame, gl: DataFrame, depth_limit: int = 2) -> DataFrame:
    """The P&L tree from a loaded mapping and GL totals (account_id text, gl decimal)."""
    levels = level_columns(mapping.columns)
    # Grouping levels from the one under the section down, never the account's own level1.
    grouping = [levels[i] for i in range(len(levels) - 2, 0, -1)][:depth_limit]
    joined = gl.join(mapping, "account_id", "inner")
    btl_flag = F.coalesce(F.col("is_below_the_line"), F.lit(False))
    sec_ord = F.when(F.col("category") == "revenue", 1).when(F.col("category") == "expense", 2)
    labels = [
        F.coalesce(level, F.lit("Other")) if i == 0 else F.coalesce(level, "account_name")
        for i, level in enumerate(grouping)
    ]
    acc = joined.where(~btl_flag).select(
        sec_ord.alias("sec"),
        "account_id",
        F.col("account_name").alias("label"),
        *[lab.alias(f"g{i}") for i, lab in enumerate(labels)],
        F.col("first_pos").alias("apos"),
        (F.col("gl") * F.col("sign")).cast(TOTAL_TYPE).alias("amt"),
    ).where(F.col("sec").isNotNull())
    for i in range(len(grouping)):
        path = ["sec", *[f"g{j}" for j in range(i + 1)]]
        acc = acc.withColumn(f"p{i}", F.min("apos").over(Window.partitionBy(*path)))
    positions = [f"p{i}" for i in range(len(grouping))]

    def row(df, label, depth, sec, keys, apos, amount, is_sub, account_id):
        return df.select(
            F.col(sec).alias("sec") if isinstance(sec, str) else F.lit(sec).alias("sec"),
            *[(F.col(p) if p in keys else F.lit(None)).cast("int").alias(p) for p in positions],
            (F.col(apos) if apos else F.lit(None)).cast("int").alias("apos"),
            label.alias("label"),
            F.lit(depth).alias("depth"),
            amount.cast(TOTAL_TYPE).alias("amount"),
            F.lit(is_sub).alias("is_subtotal"),
            (F.col(account_id) if account_id else F.lit(None).cast("string")).alias("account_id"),
        )

    sections = acc.groupBy("sec").agg(F.sum("amt").alias("amt"))
    parts = [
        row(
            sections,
            F.when(F.col("sec") == 1, F.lit("Total Revenue")).otherwise(F.lit("Total Expense")),
            0, "sec", [], None, F.col("amt"), True, None,
        )
    ]
    for i in range(len(grouping)):
        nodes = acc if i == 0 else acc.where(F.col(f"g{i}") != F.col(f"g{i - 1}"))
        keys = ["sec", *[f"g{j}" for j in range(i + 1)], *positions[: i + 1]]
        agg = nodes.groupBy(*keys).agg(F.sum("amt").alias("amt"))
        parts.append(row(agg, F.col(f"g{i}"), i + 1, "sec", positions[: i + 1], None, F.col("amt"), True, None))
    parts.append(row(acc, F.col("label"), len(grouping) + 1, "sec", positions, "apos", F.col("amt"), False, "account_id"))

    signed = F.col("gl") * F.col("sign")
    totals = joined.agg(
        F.coalesce(F.sum(F.when(~btl_flag & (F.col("category") == "revenue"), signed)), F.lit(0)).alias("rev"),
        F.coalesce(F.sum(F.when(~btl_flag & (F.col("category") == "expense"), signed)), F.lit(0)).alias("exp"),
        F.count(F.when(btl_flag, F.lit(1))).alias("n_btl"),
        F.coalesce(
            F.sum(F.when(btl_flag, F.when(F.col("btl_sign") == "subtract", -F.abs("gl")).otherwise(F.col("gl")))),
            F.lit(0),
        ).alias("adj"),
    ).withColumn("ebitda", F.col("rev") - F.col("exp"))
    parts.append(row(totals, F.lit("EBITDA"), 0, 3, [], None, F.col("ebitda"), True, None))
    btl = joined.where(btl_flag).withColumn("label", F.col("account_name"))
    parts.append(row(btl, F.col("label"), 1, 4, [], "first_pos", F.col("gl"), False, "account_id"))
    net = totals.where(F.col("n_btl") > 0)
    parts.append(row(net, F.lit("Net Income"), 0, 5, [], None, F.col("ebitda") + F.col("adj"), True, None))

    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    order = Window.orderBy(
        "sec", *[F.col(p).asc_nulls_first() for p in positions], F.col("apos").asc_nulls_first(), "depth"
    )
    return rows.select(
        F.row_number().over(order).cast("int").alias("row_order"),
        "label",
        F.col("depth").cast("int").alias("depth"),
        "amount",
        "is_subtotal",
        "account_id",
    )


def coa_pl_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Three-line P&L from a one-level chart of accounts: revenue, expense, EBITDA.

    One global aggregation, so the three rows exist also on an empty ledger.
    """
    mapping = coa_load(spark, folder).select("account_id", "category", "sign")
    gl = gl_per_account(spark, folder)
    joined = mapping.join(gl, "account_id", "left").select(
        "category", (F.coalesce("gl", F.lit(0)) * F.col("sign")).alias("amt")
    )
    sums = joined.agg(
        F.coalesce(F.sum(F.when(F.col("category") == "revenue", F.col("amt"))), F.lit(0)).alias("rev"),
        F.coalesce(F.sum(F.when(F.col("category") == "expense", F.col("amt"))), F.lit(0)).alias("exp"),
    )
    return sums.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit(1).alias("row_order"),
                    F.lit("Total Revenue").alias("label"),
                    F.col("rev").cast(TOTAL_TYPE).alias("amount"),
                ),
                F.struct(
                    F.lit(2).alias("row_order"),
                    F.lit("Total Expense").alias("label"),
                    F.col("exp").cast(TOTAL_TYPE).alias("amount"),
                ),
                F.struct(
                    F.lit(3).alias("row_order"),
                    F.lit("EBITDA").alias("label"),
                    (F.col("rev") - F.col("exp")).cast(TOTAL_TYPE).alias("amount"),
                ),
            )
        )
    )


def coa_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped accounts per category and the sorted list of undetermined ids.

    The id list is collected only for the 'undetermined' category of a
    reference-sized mapping.
    """
    mapping = coa_load(spark, folder)
    und = F.col("category") == "undetermined"
    return mapping.groupBy("category").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sort_array(F.collect_list(F.when(und, F.col("account_id")))).alias("undetermined_ids"),
    )


BALANCE_SHEET_TYPES = (
    "Bank",
    "AcctRec",
    "AcctPay",
    "OthCurrAsset",
    "OthCurrLiab",
    "FixedAsset",
    "OthAsset",
    "LongTermLiab",
    "Equity",
    "CredCard",
    "UnbilledRec",
)


def account_class_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Report section of every account from its file class, else its default class."""
    t = Tables(spark, folder)
    loaded = coa_mapping_from(t.coa_map).select(
        "account_id", F.col("category").alias("f_category"), F.col("sign").alias("f_sign")
    )
    auto = coa_auto_from(t.ledger_account).select(
        "account_id", F.col("category").alias("a_category"), F.col("sign").alias("a_sign")
    )
    acc = t.ledger_account.select(
        F.col("id").alias("account"),
        F.col("id").cast("string").alias("account_id"),
        F.trim("accttype").alias("accttype"),
    )
    joined = acc.join(loaded, "account_id", "left").join(auto, "account_id", "left")
    from_file = F.col("f_category").isNotNull()
    category = F.when(from_file, F.col("f_category")).otherwise(F.col("a_category"))
    sign = F.when(from_file, F.col("f_sign")).otherwise(F.col("a_sign"))
    section = (
        F.when(sign == -1, F.lit("revenue"))
        .when(category.isin("expense", "below-the-line"), F.lit("expense"))
        .when(category == "statistical", F.lit("statistical"))
        .when(F.col("accttype").isin(*BALANCE_SHEET_TYPES), F.lit("balance_sheet"))
        .otherwise(F.lit("unclassified"))
    )
    return joined.select(
        "account",
        section.alias("section"),
        F.when(from_file, F.lit("file")).otherwise(F.lit("auto")).alias("source"),
    )


# Reference SQL (DuckDB) for the mapping loads.
COA_LOAD_SQL = """
WITH k AS (SELECT trim(account_id) AS aid, * EXCLUDE (account_id) FROM coa_map),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY aid ORDER BY pos DESC) AS rn FROM k) WHERE rn = 1),
firsts AS (SELECT aid, min(pos) AS first_pos FROM k GROUP BY aid)
SELECT l.aid AS account_id, account_name, level1, level2, level3, level4, category,
       CAST(CASE WHEN category = 'revenue' THEN -1 ELSE 1 END AS INTEGER) AS sign, is_below_the_line, btl_sign,
       CAST(f.first_pos AS INTEGER) AS first_pos
FROM last l JOIN firsts f ON l.aid = f.aid
"""

COA_AUTO_SQL = """
WITH a AS (SELECT id, fullname, trim(accttype) AS t FROM ledger_account),
m(t, category, level2, level3, level4) AS (VALUES
  ('Income', 'revenue', 'Net Revenue', 'Net Revenue', 'Total Revenue'),
  ('OthIncome', 'revenue', 'Other Income', 'Other Income', 'Total Revenue'),
  ('COGS', 'expense', 'Cost of Goods Sold', 'Cost of Goods Sold', 'Total Expense'),
  ('Expense', 'expense', 'Operating Expenses', 'Operating Expenses', 'Total Expense'),
  ('OthExpense', 'expense', 'Other Expenses', 'Other Expenses', 'Total Expense'),
  ('DeferExpense', 'expense', 'Depreciation & Amortization', 'Depreciation & Amortization', 'Total Expense'))
SELECT CAST(a.id AS VARCHAR) AS account_id, CASE WHEN a.fullname IS NULL OR a.fullname = '' THEN a.t ELSE a.fullname END AS level1,
       coalesce(m.level2, '') AS level2, coalesce(m.level3, '') AS level3, coalesce(m.level4, '') AS level4,
       coalesce(m.category, CASE WHEN a.t = 'Stat' THEN 'statistical' ELSE 'undetermined' END) AS category,
       CAST(CASE WHEN m.category = 'revenue' THEN -1 ELSE 1 END AS INTEGER) AS sign
FROM a LEFT JOIN m ON a.t = m.t
"""


def coa_mapping_from_file(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Load a chart-of-accounts mapping from a CSV (with header) or JSON-lines file.

    Level columns are found by their ``level<n>`` names and ordered by number;
    the file position becomes ``pos`` (order-preserving id of the rows as
    read), so the last row of a repeated id wins as for the stored mapping.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    elif fmt == "json":
        raw = spark.read.json(path)
    else:
        raise ValueError(f"unknown mapping file format {fmt!r}")
    cols = {c.lower(): c for c in raw.columns}
    levels = level_columns(list(cols))
    if "is_below_the_line" in cols:
        below = F.lower(F.coalesce(F.col(cols["is_below_the_line"]).cast("string"), F.lit("false")))
    else:
        below = F.lit("false")
    shaped = raw.select(
        F.col(cols["account_id"]).cast("string").alias("account_id"),
        F.col(cols.get("account_name", cols["account_id"])).cast("string").alias("account_name"),
        *[F.col(cols[lv]).cast("string").alias(lv) for lv in levels],
        F.lower(F.col(cols["category"])).alias("category") if "category" in cols else F.lit("undetermined").alias("category"),
        below.isin("true", "1", "yes", "y", "t").alias("is_below_the_line"),
        (F.col(cols["btl_sign"]).cast("string") if "btl_sign" in cols else F.lit(None).cast("string")).alias("btl_sign"),
        (F.monotonically_increasing_id() + 1).alias("pos"),
    )
    return coa_mapping_from(shaped)


COA_CATEGORY_COUNTS_SQL = """
WITH k AS (SELECT trim(account_id) AS aid, * EXCLUDE (account_id) FROM coa_map),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY aid ORDER BY pos DESC) AS rn FROM k) WHERE rn = 1)
SELECT category, count(*) AS accounts,
       coalesce(list_sort(list(aid) FILTER (WHERE category = 'undetermined')), []) AS undetermined_ids
FROM last GROUP BY category
"""

COA_PL_SIMPLE_SQL = LEDGER_CTES_SQL + """
, k AS (SELECT trim(account_id) AS aid, * EXCLUDE (account_id) FROM coa_map),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY aid ORDER BY pos DESC) AS rn FROM k) WHERE rn = 1),
g AS (SELECT CAST(account AS VARCHAR) AS aid, sum(amount) AS gl FROM cl GROUP BY 1),
s AS (SELECT coalesce(sum(CASE WHEN m.category = 'revenue' THEN -coalesce(g.gl, 0) END), 0) AS rev,
             coalesce(sum(CASE WHEN m.category = 'expense' THEN coalesce(g.gl, 0) END), 0) AS exp
      FROM m LEFT JOIN g ON m.aid = g.aid)
SELECT 1 AS row_order, 'Total Revenue' AS label, CAST(rev AS DECIMAL(38,2)) AS amount FROM s
UNION ALL SELECT 2, 'Total Expense', CAST(exp AS DECIMAL(38,2)) FROM s
UNION ALL SELECT 3, 'EBITDA', CAST(rev - exp AS DECIMAL(38,2)) FROM s
"""


ACCOUNT_CLASS_SECTIONS_SQL = """
WITH k AS (SELECT trim(account_id) AS aid, * EXCLUDE (account_id) FROM coa_map),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY aid ORDER BY pos DESC) AS rn FROM k) WHERE rn = 1),
a AS (SELECT id, CAST(id AS VARCHAR) AS aid, trim(accttype) AS t FROM ledger_account),
c AS (
  SELECT a.id, a.t, f.category IS NOT NULL AS from_file,
         coalesce(f.category, CASE WHEN a.t IN ('Income','OthIncome') THEN 'revenue'
                                   WHEN a.t IN ('COGS','Expense','OthExpense','DeferExpense') THEN 'expense'
                                   WHEN a.t = 'Stat' THEN 'statistical' ELSE 'undetermined' END) AS category
  FROM a LEFT JOIN f ON a.aid = f.aid)
SELECT id AS account,
  CASE WHEN category = 'revenue' THEN 'revenue'
       WHEN category IN ('expense', 'below-the-line') THEN 'expense'
       WHEN category = 'statistical' THEN 'statistical'
       WHEN t IN ('Bank','AcctRec','AcctPay','OthCurrAsset','OthCurrLiab','FixedAsset','OthAsset','LongTermLiab','Equity','CredCard','UnbilledRec')
         THEN 'balance_sheet'
       ELSE 'unclassified' END AS section,
  CASE WHEN from_file THEN 'file' ELSE 'auto' END AS source
FROM c
"""

COA_PL_TREE_SQL = LEDGER_CTES_SQL + """
, k AS (SELECT trim(account_id) AS aid, * EXCLUDE (account_id) FROM coa_map),
lastrow AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY aid ORDER BY pos DESC) AS rn FROM k) WHERE rn = 1),
m AS (SELECT l.*, f.first_pos FROM lastrow l JOIN (SELECT aid, min(pos) AS first_pos FROM k GROUP BY aid) f ON l.aid = f.aid),
g AS (SELECT CAST(account AS VARCHAR) AS aid, coalesce(sum(amount), 0) AS gl FROM cl GROUP BY 1),
j AS (SELECT m.*, g.gl, CASE WHEN m.category = 'revenue' THEN -1 ELSE 1 END AS sign FROM g JOIN m ON g.aid = m.aid),
acc AS (
  SELECT CASE category WHEN 'revenue' THEN 1 WHEN 'expense' THEN 2 END AS sec, aid, account_name AS label,
         coalesce(level3, 'Other') AS grp, coalesce(level2, account_name) AS sub, first_pos AS apos, gl * sign AS amt
  FROM j WHERE NOT coalesce(is_below_the_line, false) AND category IN ('revenue', 'expense')),
acc2 AS (SELECT *, min(apos) OVER (PARTITION BY sec, grp) AS gpos, min(apos) OVER (PARTITION BY sec, grp, sub) AS spos FROM acc),
tot AS (
  SELECT coalesce(sum(CASE WHEN NOT coalesce(is_below_the_line, false) AND category = 'revenue' THEN gl * sign END), 0)
         - coalesce(sum(CASE WHEN NOT coalesce(is_below_the_line, false) AND category = 'expense' THEN gl * sign END), 0) AS ebitda,
         count(*) FILTER (WHERE coalesce(is_below_the_line, false)) AS n_btl,
         coalesce(sum(CASE WHEN coalesce(is_below_the_line, false)
                           THEN CASE WHEN btl_sign = 'subtract' THEN -abs(gl) ELSE gl END END), 0) AS adj
  FROM j),
r AS (
  SELECT sec, NULL AS gpos, NULL AS spos, NULL AS apos,
         CASE sec WHEN 1 THEN 'Total Revenue' ELSE 'Total Expense' END AS label, 0 AS depth, sum(amt) AS amount,
         true AS is_subtotal, NULL AS account_id FROM acc2 GROUP BY sec
  UNION ALL SELECT sec, gpos, NULL, NULL, grp, 1, sum(amt), true, NULL FROM acc2 GROUP BY sec, grp, gpos
  UNION ALL SELECT sec, gpos, spos, NULL, sub, 2, sum(amt), true, NULL FROM acc2 WHERE sub <> grp GROUP BY sec, grp, gpos, sub, spos
  UNION ALL SELECT sec, gpos, spos, apos, label, 3, amt, false, aid FROM acc2
  UNION ALL SELECT 3, NULL, NULL, NULL, 'EBITDA', 0, ebitda, true, NULL FROM tot
  UNION ALL SELECT 4, NULL, NULL, first_pos, account_name, 1, gl, false, aid FROM j WHERE coalesce(is_below_the_line, false)
  UNION ALL SELECT 5, NULL, NULL, NULL, 'Net Income', 0, ebitda + adj, true, NULL FROM tot WHERE n_btl > 0)
SELECT CAST(row_number() OVER (ORDER BY sec, gpos NULLS FIRST, spos NULLS FIRST, apos NULLS FIRST, depth) AS INTEGER) AS row_order,
       label, CAST(depth AS INTEGER) AS depth, CAST(amount AS DECIMAL(38,2)) AS amount, is_subtotal, account_id
FROM r
"""
