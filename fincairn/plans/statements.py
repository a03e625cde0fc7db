"""Profit-and-loss statements: monthly, year-to-date, trailing twelve months,
and the EBITDA bridge with its waterfall positions.

The monthly and year-to-date statements are one global aggregation over the
GL star: every (line, month) cell is a conditional sum, so Spark combines
partial sums on each partition and the final step sees one small row per
partition.  The statement lines are then unfolded from that single row, which
also yields the statement on an empty ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE
from fincairn.plans.ledger import COGS_TYPES, LEDGER_CTES_SQL, OPEX_TYPES, REVENUE_TYPES, headers, ledger_star
from fincairn.plans.ledger import current_ledger as current_ledger_of
from fincairn.sources.tables import Tables

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Statement lines in order: (label, formula over R = revenue, C = COGS, O = operating expenses).
STATEMENT_LINES = (
    "Revenue",
    "Cost of Goods Sold",
    "Gross Profit",
    "Operating Expenses",
    "EBITDA",
    "Net Income",
)


def _filtered_star(
    spark: SparkSession,
    folder: str,
    year: int,
    subsidiary: int | None,
    department: int | None,
    star_df: DataFrame | None = None,
) -> DataFrame:
    s = ledger_star(spark, folder, star_df).where(F.year("trandate") == year)
    if subsidiary is not None:
        s = s.where(F.col("subsidiary") == subsidiary)
    if department is not None:
        s = s.where(F.col("department") == department)
    return s


def _bucket_sums(bucket: Column | None) -> tuple[Column, Column, Column]:
    """Conditional sums R, C, O for one bucket (zero when empty)."""
    t = F.col("accttype")
    cond = F.lit(True) if bucket is None else bucket
    r = -F.coalesce(F.sum(F.when(cond & t.isin(*REVENUE_TYPES), F.col("amount"))), F.lit(0))
    c = F.coalesce(F.sum(F.when(cond & t.isin(*COGS_TYPES), F.col("amount"))), F.lit(0))
    o = F.coalesce(F.sum(F.when(cond & t.isin(*OPEX_TYPES), F.col("amount"))), F.lit(0))
    return r.cast(TOTAL_TYPE), c.cast(TOTAL_TYPE), o.cast(TOTAL_TYPE)


def _statement(wide: DataFrame, buckets: list[str], keep_cols: tuple[str, ...] = ()) -> DataFrame:
    """Unfold one row of R_b, C_b, O_b columns into the statement lines.

    The COGS line is dropped when it is zero in every bucket; ``line_order``
    numbers the lines that remain.
    """
    r = {b: F.col(f"r_{b}") for b in buckets}
    c = {b: F.col(f"c_{b}") for b in buckets}
    o = {b: F.col(f"o_{b}") for b in buckets}
    values = {
        "Revenue": r,
        "Cost of Goods Sold": c,
        "Gross Profit": {b: r[b] - c[b] for b in buckets},
        "Operating Expenses": o,
        "EBITDA": {b: r[b] - c[b] - o[b] for b in buckets},
        "Net Income": {b: r[b] - c[b] - o[b] for b in buckets},
    }
    has_cogs = F.greatest(*[c[b] != 0 for b in buckets]) if len(buckets) > 1 else (c[buckets[0]] != 0)
    rows = []
    for pos, label in enumerate(STATEMENT_LINES, start=1):
        order = F.lit(pos) if pos <= 2 else F.lit(pos) - F.when(has_cogs, 0).otherwise(1)
        keep = F.lit(True) if label != "Cost of Goods Sold" else has_cogs
        rows.append(
            F.struct(
                keep.alias("keep"),
                order.cast("int").alias("line_order"),
                F.lit(label).alias("line"),
                *[values[label][b].cast(TOTAL_TYPE).alias(b) for b in buckets],
            )
        )
    out = wide.select(*keep_cols, F.inline(F.array(*rows)))
    return out.where("keep").drop("keep")


def monthly_pl(
    spark: SparkSession,
    folder: str,
    year: int = 2024,
    subsidiary: int | None = None,
    department: int | None = None,
    star_df: DataFrame | None = None,
) -> DataFrame:
    """Monthly P&L for one year, optionally for one subsidiary or department."""
    s = _filtered_star(spark, folder, year, subsidiary, department, star_df=star_df)
    month = F.month("trandate")
    aggs = []
    for i, name in enumerate(MONTHS, start=1):
        r, c, o = _bucket_sums(month == i)
        aggs += [r.alias(f"r_{name}"), c.alias(f"c_{name}"), o.alias(f"o_{name}")]
    return _statement(s.agg(*aggs), list(MONTHS))


def monthly_pl_by_subsidiary(spark: SparkSession, folder: str, year: int = 2024, star_df: DataFrame | None = None) -> DataFrame:
    """The monthly statement of every subsidiary, from one grouped aggregation.

    Same lines and rules as ``monthly_pl`` (COGS omitted per subsidiary when
    zero in all months); the group column is added to the conditional
    aggregation, so all subsidiaries come out of one pass over the ledger.
    """
    s = ledger_star(spark, folder, star_df).where(F.year("trandate") == year)
    month = F.month("trandate")
    aggs = []
    for i, name in enumerate(MONTHS, start=1):
        r, c, o = _bucket_sums(month == i)
        aggs += [r.alias(f"r_{name}"), c.alias(f"c_{name}"), o.alias(f"o_{name}")]
    return _statement(s.groupBy("subsidiary").agg(*aggs), list(MONTHS), ("subsidiary",))


def ytd_pl(
    spark: SparkSession,
    folder: str,
    year: int = 2024,
    through_month: int = 12,
    subsidiary: int | None = None,
    department: int | None = None,
    star_df: DataFrame | None = None,
) -> DataFrame:
    """Year-to-date P&L through ``through_month`` with the monthly statement's lines."""
    s = _filtered_star(spark, folder, year, subsidiary, department, star_df=star_df).where(
        F.month("trandate") <= through_month
    )
    r, c, o = _bucket_sums(None)
    return _statement(s.agg(r.alias("r_ytd"), c.alias("c_ytd"), o.alias("o_ytd")), ["ytd"])


TRAILING_LINES = ("Revenue", "COGS", "Operating Expenses", "EBITDA")


def _with_empty_months(per_month: DataFrame, amounts: tuple[str, ...]) -> DataFrame:
    """One row per ``month_start`` from the first to the last, zeros in months that had no row.

    Each month also yields the empty months before the next one, so the
    ledger behind ``per_month`` is read once.  The window holds one row per month.
    """
    following = F.lead("month_start").over(Window.orderBy("month_start"))
    until = F.coalesce(F.add_months(following, -1), F.col("month_start"))
    months = per_month.withColumn("months", F.sequence("month_start", until, F.expr("INTERVAL 1 MONTH")))
    return months.select("*", F.explode("months").alias("month")).select(
        F.col("month").alias("month_start"),
        *[F.when(F.col("month") == F.col("month_start"), F.col(a)).otherwise(0).alias(a) for a in amounts],
    )


def pl_trailing12(spark: SparkSession, folder: str, star_df: DataFrame | None = None) -> DataFrame:
    """Monthly P&L lines with trailing-twelve-month totals and prior-year change.

    The month spine runs from the first to the last month with a dated line,
    gaps included, so the 12-row frame and the 12-row lag count calendar
    months.  Windows are partitioned by statement line; each partition holds
    one row per month of the spine, not per ledger line.
    """
    s = ledger_star(spark, folder, star_df).where(F.col("trandate").isNotNull())
    month_start = F.trunc("trandate", "month")
    per_month = s.groupBy(month_start.alias("month_start")).agg(
        *[x.alias(n) for x, n in zip(_bucket_sums(None), ("r", "c", "o"))]
    )
    filled = _with_empty_months(per_month, ("r", "c", "o"))
    lines = filled.select(
        "month_start",
        F.inline(
            F.array(
                F.struct(F.lit("Revenue").alias("line"), F.col("r").alias("amount")),
                F.struct(F.lit("COGS").alias("line"), F.col("c").alias("amount")),
                F.struct(F.lit("Operating Expenses").alias("line"), F.col("o").alias("amount")),
                F.struct(F.lit("EBITDA").alias("line"), (F.col("r") - F.col("c") - F.col("o")).alias("amount")),
            )
        ),
    )
    w = Window.partitionBy("line").orderBy("month_start")
    trailing = w.rowsBetween(-11, Window.currentRow)
    prior = F.lag("amount", 12).over(w)
    out = lines.select(
        "line",
        F.date_format("month_start", "yyyy-MM").alias("month"),
        F.col("amount").cast(TOTAL_TYPE).alias("amount"),
        F.when(F.count("amount").over(trailing) >= 12, F.sum("amount").over(trailing))
        .cast(TOTAL_TYPE)
        .alias("ttm"),
        prior.cast(TOTAL_TYPE).alias("prior_year"),
        (F.col("amount") - prior).cast(TOTAL_TYPE).alias("yoy_change"),
    )
    return out


# Bridge categories in bar order: (ord, label, account types).
BRIDGE_CATEGORIES = (
    (1, "Revenue", ("Income", "OthIncome")),
    (2, "COGS", ("COGS",)),
    (3, "Operating Expense", ("Expense", "OthExpense")),
    (4, "D&A", ("DeferExpense",)),
)


def _bridge_key(col: str = "accttype") -> tuple[Column, Column]:
    ord_expr = None
    label_expr = None
    for ordinal, label, types in BRIDGE_CATEGORIES:
        cond = F.col(col).isin(*types)
        ord_expr = (F.when if ord_expr is None else ord_expr.when)(cond, F.lit(ordinal))
        label_expr = (F.when if label_expr is None else label_expr.when)(cond, F.lit(label))
    return ord_expr, label_expr


def ebitda_bridge(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Bars of the EBITDA bridge: revenue positive, each cost category negative."""
    t = Tables(spark, folder)
    cl = current_ledger_of(spark, folder).join(headers(t.gl_transaction), "transaction", "inner")
    if year is not None:
        cl = cl.where(F.year("trandate") == year)
    ord_expr, label_expr = _bridge_key()
    keyed = cl.select(ord_expr.alias("ord"), label_expr.alias("category"), "amount").where(
        F.col("ord").isNotNull()
    )
    return keyed.groupBy("ord", "category").agg(
        (-F.coalesce(F.sum("amount"), F.lit(0))).cast(TOTAL_TYPE).alias("amount")
    ).select(F.col("ord").cast("int").alias("ord"), "category", "amount")


def ebitda_waterfall(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Start and end of each bridge bar as a running total, plus the EBITDA bar.

    The running total is a window over the (at most four) bridge bars.
    """
    bars = ebitda_bridge(spark, folder, year)
    w = Window.orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("amount").over(w), F.lit(0)).cast(TOTAL_TYPE)
    placed = bars.select("ord", "category", "amount", start.alias("bar_start")).withColumn(
        "bar_end", (F.col("bar_start") + F.col("amount")).cast(TOTAL_TYPE)
    )
    total_bar = bars.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_TYPE).alias("amount")).select(
        F.lit(5).alias("ord"),
        F.lit("EBITDA").alias("category"),
        "amount",
        F.lit(0).cast(TOTAL_TYPE).alias("bar_start"),
        F.col("amount").alias("bar_end"),
    )
    return placed.unionByName(total_bar)


# Reference SQL (DuckDB) for the statements above.
MONTHLY_PL_SQL = LEDGER_CTES_SQL + """
, w AS (SELECT
  CAST(coalesce(-sum(CASE WHEN m = 1 AND accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS r_jan,
  CAST(coalesce(-sum(CASE WHEN m = 2 AND accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS r_feb,
  CAST(coalesce(-sum(CASE WHEN m = 3 AND accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS r_mar,
  CAST(coalesce(-sum(CASE WHEN m = 4 AND accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS r_apr,
  CAST(coalesce(-sum(CASE WHEN m = 5 AND accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS r_may,
  CAST(coalesce(-sum(CASE WHEN m = 6 AND accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS r_jun,
  CAST(coalesce(-sum(CASE WHEN m = 7 AND accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS r_jul,
  CAST(coalesce(-sum(CASE WHEN m = 8 AND accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS r_aug,
  CAST(coalesce(-sum(CASE WHEN m = 9 AND accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS r_sep,
  CAST(coalesce(-sum(CASE WHEN m = 10 AND accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS r_oct,
  CAST(coalesce(-sum(CASE WHEN m = 11 AND accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS r_nov,
  CAST(coalesce(-sum(CASE WHEN m = 12 AND accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS r_dec,
  CAST(coalesce(sum(CASE WHEN m = 1 AND accttype = 'COGS' THEN amount END), 0) AS DECIMAL(38,2)) AS c_jan,
  CAST(coalesce(sum(CASE WHEN m = 2 AND accttype = 'COGS' THEN amount END), 0) AS DECIMAL(38,2)) AS c_feb,
  CAST(coalesce(sum(CASE WHEN m = 3 AND accttype = 'COGS' THEN amount END), 0) AS DECIMAL(38,2)) AS c_mar,
  CAST(coalesce(sum(CASE WHEN m = 4 AND accttype = 'COGS' THEN amount END), 0) AS DECIMAL(38,2)) AS c_apr,
  CAST(coalesce(sum(CASE WHEN m = 5 AND accttype = 'COGS' THEN amount END), 0) AS DECIMAL(38,2)) AS c_may,
  CAST(coalesce(sum(CASE WHEN m = 6 AND accttype = 'COGS' THEN amount END), 0) AS DECIMAL(38,2)) AS c_jun,
  CAST(coalesce(sum(CASE WHEN m = 7 AND accttype = 'COGS' THEN amount END), 0) AS DECIMAL(38,2)) AS c_jul,
  CAST(coalesce(sum(CASE WHEN m = 8 AND accttype = 'COGS' THEN amount END), 0) AS DECIMAL(38,2)) AS c_aug,
  CAST(coalesce(sum(CASE WHEN m = 9 AND accttype = 'COGS' THEN amount END), 0) AS DECIMAL(38,2)) AS c_sep,
  CAST(coalesce(sum(CASE WHEN m = 10 AND accttype = 'COGS' THEN amount END), 0) AS DECIMAL(38,2)) AS c_oct,
  CAST(coalesce(sum(CASE WHEN m = 11 AND accttype = 'COGS' THEN amount END), 0) AS DECIMAL(38,2)) AS c_nov,
  CAST(coalesce(sum(CASE WHEN m = 12 AND accttype = 'COGS' THEN amount END), 0) AS DECIMAL(38,2)) AS c_dec,
  CAST(coalesce(sum(CASE WHEN m = 1 AND accttype IN ('Expense','OthExpense','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS o_jan,
  CAST(coalesce(sum(CASE WHEN m = 2 AND accttype IN ('Expense','OthExpense','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS o_feb,
  CAST(coalesce(sum(CASE WHEN m = 3 AND accttype IN ('Expense','OthExpense','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS o_mar,
  CAST(coalesce(sum(CASE WHEN m = 4 AND accttype IN ('Expense','OthExpense','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS o_apr,
  CAST(coalesce(sum(CASE WHEN m = 5 AND accttype IN ('Expense','OthExpense','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS o_may,
  CAST(coalesce(sum(CASE WHEN m = 6 AND accttype IN ('Expense','OthExpense','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS o_jun,
  CAST(coalesce(sum(CASE WHEN m = 7 AND accttype IN ('Expense','OthExpense','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS o_jul,
  CAST(coalesce(sum(CASE WHEN m = 8 AND accttype IN ('Expense','OthExpense','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS o_aug,
  CAST(coalesce(sum(CASE WHEN m = 9 AND accttype IN ('Expense','OthExpense','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS o_sep,
  CAST(coalesce(sum(CASE WHEN m = 10 AND accttype IN ('Expense','OthExpense','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS o_oct,
  CAST(coalesce(sum(CASE WHEN m = 11 AND accttype IN ('Expense','OthExpense','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS o_nov,
  CAST(coalesce(sum(CASE WHEN m = 12 AND accttype IN ('Expense','OthExpense','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS o_dec
  FROM (SELECT *, month(trandate) AS m FROM gl_star WHERE year(trandate) = 2024)),
lines AS (
  SELECT 1 AS base, * FROM (SELECT 'Revenue' AS line, r_jan AS jan, r_feb AS feb, r_mar AS mar, r_apr AS apr, r_may AS may, r_jun AS jun, r_jul AS jul, r_aug AS aug, r_sep AS sep, r_oct AS oct, r_nov AS nov, r_dec AS dec FROM w)
  UNION ALL SELECT 2 AS base, * FROM (SELECT 'Cost of Goods Sold' AS line, c_jan AS jan, c_feb AS feb, c_mar AS mar, c_apr AS apr, c_may AS may, c_jun AS jun, c_jul AS jul, c_aug AS aug, c_sep AS sep, c_oct AS oct, c_nov AS nov, c_dec AS dec FROM w)
  UNION ALL SELECT 3 AS base, * FROM (SELECT 'Gross Profit' AS line, r_jan - c_jan AS jan, r_feb - c_feb AS feb, r_mar - c_mar AS mar, r_apr - c_apr AS apr, r_may - c_may AS may, r_jun - c_jun AS jun, r_jul - c_jul AS jul, r_aug - c_aug AS aug, r_sep - c_sep AS sep, r_oct - c_oct AS oct, r_nov - c_nov AS nov, r_dec - c_dec AS dec FROM w)
  UNION ALL SELECT 4 AS base, * FROM (SELECT 'Operating Expenses' AS line, o_jan AS jan, o_feb AS feb, o_mar AS mar, o_apr AS apr, o_may AS may, o_jun AS jun, o_jul AS jul, o_aug AS aug, o_sep AS sep, o_oct AS oct, o_nov AS nov, o_dec AS dec FROM w)
  UNION ALL SELECT 5 AS base, * FROM (SELECT 'EBITDA' AS line, r_jan - c_jan - o_jan AS jan, r_feb - c_feb - o_feb AS feb, r_mar - c_mar - o_mar AS mar, r_apr - c_apr - o_apr AS apr, r_may - c_may - o_may AS may, r_jun - c_jun - o_jun AS jun, r_jul - c_jul - o_jul AS jul, r_aug - c_aug - o_aug AS aug, r_sep - c_sep - o_sep AS sep, r_oct - c_oct - o_oct AS oct, r_nov - c_nov - o_nov AS nov, r_dec - c_dec - o_dec AS dec FROM w)
  UNION ALL SELECT 6 AS base, * FROM (SELECT 'Net Income' AS line, r_jan - c_jan - o_jan AS jan, r_feb - c_feb - o_feb AS feb, r_mar - c_mar - o_mar AS mar, r_apr - c_apr - o_apr AS apr, r_may - c_may - o_may AS may, r_jun - c_jun - o_jun AS jun, r_jul - c_jul - o_jul AS jul, r_aug - c_aug - o_aug AS aug, r_sep - c_sep - o_sep AS sep, r_oct - c_oct - o_oct AS oct, r_nov - c_nov - o_nov AS nov, r_dec - c_dec - o_dec AS dec FROM w)),
flag AS (SELECT (c_jan <> 0 OR c_feb <> 0 OR c_mar <> 0 OR c_apr <> 0 OR c_may <> 0 OR c_jun <> 0 OR c_jul <> 0 OR c_aug <> 0 OR c_sep <> 0 OR c_oct <> 0 OR c_nov <> 0 OR c_dec <> 0) AS has_cogs FROM w)
SELECT CAST(CASE WHEN base > 2 AND NOT has_cogs THEN base - 1 ELSE base END AS INTEGER) AS line_order,
       line, CAST(jan AS DECIMAL(38,2)) AS jan, CAST(feb AS DECIMAL(38,2)) AS feb, CAST(mar AS DECIMAL(38,2)) AS mar, CAST(apr AS DECIMAL(38,2)) AS apr, CAST(may AS DECIMAL(38,2)) AS may, CAST(jun AS DECIMAL(38,2)) AS jun, CAST(jul AS DECIMAL(38,2)) AS jul, CAST(aug AS DECIMAL(38,2)) AS aug, CAST(sep AS DECIMAL(38,2)) AS sep, CAST(oct AS DECIMAL(38,2)) AS oct, CAST(nov AS DECIMAL(38,2)) AS nov, CAST(dec AS DECIMAL(38,2)) AS dec
FROM lines, flag WHERE line <> 'Cost of Goods Sold' OR has_cogs
"""

YTD_PL_SQL = LEDGER_CTES_SQL + """
, w AS (SELECT
  coalesce(-sum(CASE WHEN accttype IN ('Income','OthIncome') THEN amount END), 0) AS r,
  coalesce(sum(CASE WHEN accttype = 'COGS' THEN amount END), 0) AS c,
  coalesce(sum(CASE WHEN accttype IN ('Expense','OthExpense','DeferExpense') THEN amount END), 0) AS o
  FROM gl_star WHERE year(trandate) = 2024 AND month(trandate) <= 12),
lines AS (
  SELECT 1 AS base, 'Revenue' AS line, r AS ytd FROM w UNION ALL
  SELECT 2, 'Cost of Goods Sold', c FROM w WHERE c <> 0 UNION ALL
  SELECT 3, 'Gross Profit', r - c FROM w UNION ALL
  SELECT 4, 'Operating Expenses', o FROM w UNION ALL
  SELECT 5, 'EBITDA', r - c - o FROM w UNION ALL
  SELECT 6, 'Net Income', r - c - o FROM w)
SELECT CAST(CASE WHEN base > 2 AND (SELECT c FROM w) = 0 THEN base - 1 ELSE base END AS INTEGER) AS line_order,
       line, CAST(ytd AS DECIMAL(38,2)) AS ytd FROM lines
"""

EBITDA_BRIDGE_SQL = LEDGER_CTES_SQL + """
, b AS (
  SELECT CASE WHEN accttype IN ('Income','OthIncome') THEN 1 WHEN accttype = 'COGS' THEN 2
              WHEN accttype IN ('Expense','OthExpense') THEN 3 WHEN accttype = 'DeferExpense' THEN 4 END AS ord,
         amount
  FROM cl JOIN hdr h ON cl."transaction" = h.id)
SELECT CAST(ord AS INTEGER) AS ord,
       CASE ord WHEN 1 THEN 'Revenue' WHEN 2 THEN 'COGS' WHEN 3 THEN 'Operating Expense' ELSE 'D&A' END AS category,
       CAST(-coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
FROM b WHERE ord IS NOT NULL GROUP BY ord
"""

EBITDA_WATERFALL_SQL = EBITDA_BRIDGE_SQL.replace(
    "SELECT CAST(ord AS INTEGER) AS ord,", ", bars AS (SELECT CAST(ord AS INTEGER) AS ord,", 1
) + """)
SELECT ord, category, amount,
       CAST(coalesce(sum(amount) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(38,2)) AS bar_start,
       CAST(coalesce(sum(amount) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + amount AS DECIMAL(38,2)) AS bar_end
FROM bars
UNION ALL
SELECT 5, 'EBITDA', CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)), CAST(0 AS DECIMAL(38,2)),
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM bars
"""

PL_TRAILING12_SQL = LEDGER_CTES_SQL + """
, m AS (
  SELECT date_trunc('month', trandate) AS ms,
         coalesce(-sum(CASE WHEN accttype IN ('Income','OthIncome') THEN amount END), 0) AS r,
         coalesce(sum(CASE WHEN accttype = 'COGS' THEN amount END), 0) AS c,
         coalesce(sum(CASE WHEN accttype IN ('Expense','OthExpense','DeferExpense') THEN amount END), 0) AS o
  FROM gl_star WHERE trandate IS NOT NULL GROUP BY 1),
spine AS (SELECT unnest(generate_series((SELECT min(ms) FROM m), (SELECT max(ms) FROM m), INTERVAL 1 MONTH)) AS ms),
f AS (SELECT s.ms, coalesce(m.r, 0) AS r, coalesce(m.c, 0) AS c, coalesce(m.o, 0) AS o FROM spine s LEFT JOIN m ON s.ms = m.ms),
l AS (
  SELECT ms, 'Revenue' AS line, r AS amount FROM f UNION ALL
  SELECT ms, 'COGS', c FROM f UNION ALL
  SELECT ms, 'Operating Expenses', o FROM f UNION ALL
  SELECT ms, 'EBITDA', r - c - o FROM f)
SELECT line, strftime(ms, '%Y-%m') AS month, CAST(amount AS DECIMAL(38,2)) AS amount,
       CAST(CASE WHEN count(*) OVER w12 >= 12 THEN sum(amount) OVER w12 END AS DECIMAL(38,2)) AS ttm,
       CAST(lag(amount, 12) OVER w AS DECIMAL(38,2)) AS prior_year,
       CAST(amount - lag(amount, 12) OVER w AS DECIMAL(38,2)) AS yoy_change
FROM l
WINDOW w AS (PARTITION BY line ORDER BY ms),
       w12 AS (PARTITION BY line ORDER BY ms ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""


# Balance-sheet sections by account type.
BALANCE_SHEET_SECTIONS = {
    "assets": ("Bank", "AcctRec", "OthCurrAsset", "FixedAsset", "OthAsset", "UnbilledRec"),
    "liabilities": ("AcctPay", "OthCurrLiab", "LongTermLiab", "CredCard"),
    # Accumulated earnings belong to equity, so that the sections of a balanced ledger add up to zero.
    "equity": ("Equity", *REVENUE_TYPES, *COGS_TYPES, *OPEX_TYPES),
}


def balance_sheet(spark: SparkSession, folder: str, star_df: DataFrame | None = None) -> DataFrame:
    """Balance per balance-sheet section at each month end, amounts as stored (debits positive).

    Dated posted lines are summed per section and month, income and expenses
    as accumulated earnings within equity.  A running total over all months
    from the first to the last with a dated line gives the balance at each
    month end.  Windows hold one row per month.
    """
    s = ledger_star(spark, folder, star_df).where(F.col("trandate").isNotNull())
    per_month = s.groupBy(F.trunc("trandate", "month").alias("month_start")).agg(*[
        F.coalesce(F.sum(F.when(F.col("accttype").isin(*types), F.col("amount"))), F.lit(0)).alias(name)
        for name, types in BALANCE_SHEET_SECTIONS.items()
    ])
    moves = _with_empty_months(per_month, tuple(BALANCE_SHEET_SECTIONS)).select(
        "month_start",
        F.inline(F.array(*[F.struct(F.lit(n).alias("section"), F.col(n).alias("change")) for n in BALANCE_SHEET_SECTIONS])),
    )
    w = Window.partitionBy("section").orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moves.select(
        "section",
        F.date_format("month_start", "yyyy-MM").alias("month"),
        F.col("change").cast(TOTAL_TYPE).alias("change"),
        F.sum("change").over(w).cast(TOTAL_TYPE).alias("balance"),
    )


BALANCE_SHEET_SQL = LEDGER_CTES_SQL + """
, d AS (SELECT * FROM gl_star WHERE trandate IS NOT NULL),
b AS (SELECT min(date_trunc('month', trandate)) AS lo, max(date_trunc('month', trandate)) AS hi FROM d),
spine AS (
  SELECT s.section, m.ms FROM (VALUES ('assets'), ('liabilities'), ('equity')) s(section),
       (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS ms FROM b) m),
moves AS (
  SELECT CASE WHEN accttype IN ('Bank','AcctRec','OthCurrAsset','FixedAsset','OthAsset','UnbilledRec') THEN 'assets'
              WHEN accttype IN ('AcctPay','OthCurrLiab','LongTermLiab','CredCard') THEN 'liabilities'
              WHEN accttype IN ('Equity','Income','OthIncome','COGS','Expense','OthExpense','DeferExpense') THEN 'equity' END AS section,
         date_trunc('month', trandate) AS ms, sum(amount) AS change
  FROM d GROUP BY 1, 2)
SELECT sp.section, strftime(sp.ms, '%Y-%m') AS month, CAST(coalesce(m.change, 0) AS DECIMAL(38,2)) AS change,
       CAST(sum(coalesce(m.change, 0)) OVER (PARTITION BY sp.section ORDER BY sp.ms
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS balance
FROM spine sp LEFT JOIN moves m ON sp.section = m.section AND sp.ms = m.ms
"""
