"""Reports through the site hub: GL lines matched to sites by location code.

A GL line's site is the hub row whose ``locationid`` equals ``'L'`` followed
by the line's location id, compared as exact text.  The hub is reduced to one
row per code first (smallest group rollup, nulls last, then smallest name), so
a code listed twice never counts a line twice.  The reduced hub is
reference-sized and joins by broadcast under Spark's size check; the GL side
is never shuffled for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE, period_symbols, sum_where
from fincairn.operators.links import Link, join_link, one_row_per_key
from fincairn.plans.ledger import LEDGER_CTES_SQL, ledger_star
from fincairn.plans.reports import is_expense, is_revenue, kpi_totals_from
from fincairn.sources.tables import Tables

SITE_LINK = Link("site", "gl_txn_line", "location", "ref_site", "locationid", "add_L", "left")
FLAG_COLUMNS = (
    "activebusiness",
    "terminatedbusiness",
    "unused",
    "corefy19",
    "corefy20",
    "corefy21",
    "corefy22",
    "corefy23",
    "corefy24",
    "corefy25",
    "corefy26",
)
STATUS_CHOICES = (("Active", "activebusiness"), ("Terminated", "terminatedbusiness"), ("Unused", "unused"))
CORE_YEAR_CHOICES = {f"Core FY{y}": f"corefy{y}" for y in (23, 24, 25, 26)}
UNMAPPED = "(Unmapped)"


def site_hub(ref_site: DataFrame) -> DataFrame:
    """The hub with one row per location code."""
    return one_row_per_key(ref_site, "locationid", prefer=["grouprollup", "locationname"])


def with_site(lines: DataFrame, ref_site: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Attach site attributes to lines carrying a ``location`` id (left join)."""
    hub = site_hub(ref_site)
    keep = list(columns) if columns is not None else [c for c in hub.columns]
    return join_link(lines, hub, SITE_LINK, keep)


def _revenue_lines(spark: SparkSession, folder: str, columns: Sequence[str], star_df: DataFrame | None = None) -> DataFrame:
    s = ledger_star(spark, folder, star_df).where(is_revenue())
    return with_site(s, Tables(spark, folder).ref_site, columns)


def revenue_by_group(spark: SparkSession, folder: str, star_df: DataFrame | None = None) -> DataFrame:
    """Revenue per site group; lines without a site group under '(Unmapped)'."""
    lines = _revenue_lines(spark, folder, ["grouprollup"], star_df=star_df)
    grp = F.coalesce("grouprollup", F.lit(UNMAPPED)).alias("group_name")
    out = lines.groupBy(grp).agg((-F.coalesce(F.sum("amount"), F.lit(0))).cast(TOTAL_TYPE).alias("revenue"))
    return out.where(F.col("revenue") > 0)


def rollup_levels(spark: SparkSession, folder: str, star_df: DataFrame | None = None) -> DataFrame:
    """Revenue per site, group, state and in total, in one rollup aggregation."""
    lines = _revenue_lines(spark, folder, ["locationid", "grouprollup", "state"], star_df=star_df)
    agg = lines.rollup("state", "grouprollup", "locationid").agg(
        (-F.coalesce(F.sum("amount"), F.lit(0))).cast(TOTAL_TYPE).alias("revenue"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("site"))
        .when(F.col("gid") == 1, F.lit("group"))
        .when(F.col("gid") == 3, F.lit("state"))
        .otherwise(F.lit("total"))
    )
    return agg.select(level.alias("level"), "state", "grouprollup", "locationid", "revenue")


DEFAULT_DIM_FILTERS = {"state": "TX", "activebusiness": 1}


def dim_rollup_filter(
    spark: SparkSession, folder: str, filters: dict[str, Any] | None = None, star_df: DataFrame | None = None
) -> DataFrame:
    """GL lines whose site satisfies every attribute filter (rollup, flag or plain column).

    ``filters=None`` applies the default filters; ``{}`` applies none.
    """
    filters = DEFAULT_DIM_FILTERS if filters is None else filters
    t = Tables(spark, folder)
    s = ledger_star(spark, folder, star_df)
    hub_cols = [c for c in t.ref_site.columns if c != "locationid"]
    unknown = [k for k in filters if k not in t.ref_site.columns]
    if unknown:
        raise ValueError(f"filter attributes not in the site hub: {unknown}")
    lines = with_site(s, t.ref_site, ["locationid", *hub_cols]) if filters else s
    for key, value in filters.items():
        lines = lines.where(F.col(key).isNull() if value is None else (F.col(key) == F.lit(value)))
    return lines.select("transaction", "transactionline", "accountingbook", "location", "amount")


def flag_filter(spark: SparkSession, folder: str, star_df: DataFrame | None = None) -> DataFrame:
    """Revenue of sites carrying each business flag, one row per flag column.

    One pass: every flag is a conditional count and sum of the same aggregation,
    then unfolded into rows.
    """
    lines = _revenue_lines(spark, folder, list(FLAG_COLUMNS), star_df=star_df)
    aggs = []
    for flag in FLAG_COLUMNS:
        on = F.col(flag) == 1
        aggs += [
            F.count(F.when(on, F.lit(1))).alias(f"n_{flag}"),
            (-F.coalesce(sum_where(on, "amount"), F.lit(0))).cast(TOTAL_TYPE).alias(f"r_{flag}"),
        ]
    wide = lines.agg(*aggs)
    rows = [
        F.struct(F.lit(f).alias("flag"), F.col(f"n_{f}").alias("lines"), F.col(f"r_{f}").alias("revenue"))
        for f in FLAG_COLUMNS
    ]
    return wide.select(F.inline(F.array(*rows)))


def optional_filter_lines(
    spark: SparkSession,
    folder: str,
    year: int | None = None,
    group: str | None = None,
    location: str | None = None,
    subsidiary: int | None = None,
    status: str | None = None,
    core_year: str | None = None,
    star_df: DataFrame | None = None,
) -> DataFrame:
    """GL star lines with site attributes, kept by the dashboard's optional filters.

    A null parameter means "all" and adds no predicate; a set filter drops
    lines that lack the attribute.
    """
    s = ledger_star(spark, folder, star_df)
    need_site = any(v is not None for v in (group, location, status, core_year))
    if need_site:
        s = with_site(s, Tables(spark, folder).ref_site, ["grouprollup", "locationname", *FLAG_COLUMNS])
    if year is not None:
        s = s.where(F.year("trandate") == year)
    if group is not None:
        s = s.where(F.col("grouprollup") == group)
    if location is not None:
        s = s.where(F.col("locationname") == location)
    if subsidiary is not None:
        s = s.where(F.col("subsidiary") == subsidiary)
    if status is not None:
        flag = dict(STATUS_CHOICES).get(status)
        if flag is None:
            raise ValueError(f"unknown status choice {status!r}")
        s = s.where(F.col(flag) == 1)
    if core_year is not None:
        flag = CORE_YEAR_CHOICES.get(core_year)
        if flag is None:
            raise ValueError(f"unknown core year choice {core_year!r}")
        s = s.where(F.col(flag) == 1)
    return s


def optional_filters(
    spark: SparkSession,
    folder: str,
    year: int | None = None,
    group: str | None = None,
    location: str | None = None,
    subsidiary: int | None = None,
    status: str | None = None,
    core_year: str | None = None,
    star_df: DataFrame | None = None,
) -> DataFrame:
    """Headline KPIs under optional dashboard filters (null = all)."""
    lines = optional_filter_lines(spark, folder, year, group, location, subsidiary, status, core_year, star_df=star_df)
    return kpi_totals_from(lines)


def status_predicate(choice: str) -> Column:
    return F.col(dict(STATUS_CHOICES)[choice]) == 1


def status_choice_filter(spark: SparkSession, folder: str, star_df: DataFrame | None = None) -> DataFrame:
    """Revenue and expense for each site status choice, all choices present."""
    lines = with_site(ledger_star(spark, folder, star_df), Tables(spark, folder).ref_site, [f for _, f in STATUS_CHOICES])
    aggs = []
    for choice, flag in STATUS_CHOICES:
        on = F.col(flag) == 1
        aggs += [
            (-F.coalesce(sum_where(on & is_revenue(), "amount"), F.lit(0))).cast(TOTAL_TYPE).alias(f"r_{flag}"),
            F.coalesce(sum_where(on & is_expense(), "amount"), F.lit(0)).cast(TOTAL_TYPE).alias(f"e_{flag}"),
        ]
    wide = lines.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("status"), F.col(f"r_{f}").alias("revenue"), F.col(f"e_{f}").alias("expense"))
        for c, f in STATUS_CHOICES
    ]
    return wide.select(F.inline(F.array(*rows)))


def period_range(
    spark: SparkSession, folder: str, start: str = "2025-10-01", end: str = "2025-12-31", star_df: DataFrame | None = None
) -> DataFrame:
    """Revenue and expense by location for transactions dated in [start, end]."""
    s = ledger_star(spark, folder, star_df).where(
        F.col("trandate").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    )
    return s.groupBy("location").agg(
        (-F.coalesce(sum_where(F.col("accttype") == "Income", "amount"), F.lit(0))).cast(TOTAL_TYPE).alias("revenue"),
        F.coalesce(sum_where(F.col("accttype") == "Expense", "amount"), F.lit(0)).cast(TOTAL_TYPE).alias("expense"),
    )


def site_pl(
    spark: SparkSession,
    folder: str,
    start: str = "current_quarter_start",
    end: str = "current_quarter_end",
    as_of: dt.date = dt.date(2025, 12, 31),
    star_df: DataFrame | None = None,
) -> DataFrame:
    """Revenue and expense per site over a period given as dates or period symbols.

    ``start`` and ``end`` accept ISO dates or symbols such as
    ``current_quarter_start``, resolved against ``as_of`` so results repeat.
    Lines without a site are grouped under a null site.
    """
    symbols = period_symbols(as_of)
    lo, hi = symbols.get(start, start), symbols.get(end, end)
    s = ledger_star(spark, folder, star_df).where(F.col("trandate").between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi))))
    lines = with_site(s, Tables(spark, folder).ref_site, ["locationid"])
    return lines.groupBy(F.col("locationid").alias("site")).agg(
        (-F.coalesce(sum_where(F.col("accttype") == "Income", "amount"), F.lit(0))).cast(TOTAL_TYPE).alias("revenue"),
        F.coalesce(sum_where(F.col("accttype") == "Expense", "amount"), F.lit(0)).cast(TOTAL_TYPE).alias("expense"),
    )


def multi_select(spark: SparkSession, folder: str, groups: Sequence[str] | None = None, star_df: DataFrame | None = None) -> DataFrame:
    """Revenue by site group for several picked groups (None = all groups)."""
    lines = _revenue_lines(spark, folder, ["grouprollup"], star_df=star_df)
    if groups is None:
        key = F.coalesce("grouprollup", F.lit(UNMAPPED))
    else:
        lines = lines.where(F.col("grouprollup").isin(*groups)) if groups else lines.where(F.lit(False))
        key = F.col("grouprollup")
    return lines.groupBy(key.alias("group_name")).agg(
        (-F.coalesce(F.sum("amount"), F.lit(0))).cast(TOTAL_TYPE).alias("revenue")
    )


def filter_options(spark: SparkSession, folder: str, min_year: int = 2022) -> DataFrame:
    """Sorted distinct option lists for the year, group, location and state filters.

    Each list is a distinct aggregation; the 1-based position comes from a
    window partitioned by filter, whose partitions hold distinct option
    values only.
    """
    from fincairn.functions import text_date
    from pyspark.sql import Window

    t = Tables(spark, folder)
    years = (
        t.gl_transaction.select(F.year(text_date("trandate")).alias("y"))
        .where(F.col("y") >= min_year)
        .distinct()
        .select(F.lit("year").alias("filter"), F.col("y").cast("string").alias("value"), (-F.col("y")).alias("k"))
    )
    hub = t.ref_site
    parts = [years]
    for name, col in (("group", "grouprollup"), ("location", "locationname"), ("state", "state")):
        parts.append(
            hub.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct().select(
                F.lit(name).alias("filter"), "value", F.lit(0).alias("k")
            )
        )
    allopts = parts[0]
    for p in parts[1:]:
        allopts = allopts.unionByName(p)
    w = Window.partitionBy("filter").orderBy("k", F.col("value").cast("binary"))
    return allopts.select(
        "filter", "value", F.col("value").alias("label"), F.row_number().over(w).cast("int").alias("ord")
    )


# Reference SQL (DuckDB) for the site-hub reports.
SITE_LINES_SQL = LEDGER_CTES_SQL + """
, hub AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY locationid
      ORDER BY grouprollup ASC NULLS LAST, locationname ASC NULLS LAST, state, activebusiness, terminatedbusiness, unused,
               corefy19, corefy20, corefy21, corefy22, corefy23, corefy24, corefy25, corefy26, closedflag, tier) AS hn
    FROM ref_site) WHERE hn = 1),
sited AS (SELECT s.*, h.locationid, h.locationname, h.grouprollup, h.state, h.activebusiness, h.terminatedbusiness, h.unused
          FROM gl_star s LEFT JOIN hub h ON h.locationid = 'L' || CAST(s.location AS VARCHAR))
"""

REVENUE_BY_GROUP_SQL = SITE_LINES_SQL + """
SELECT * FROM (
  SELECT coalesce(grouprollup, '(Unmapped)') AS group_name, CAST(-coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS revenue
  FROM sited WHERE accttype IN ('Income','OthIncome') GROUP BY 1) WHERE revenue > 0
"""

MULTI_SELECT_SQL = SITE_LINES_SQL + """
SELECT coalesce(grouprollup, '(Unmapped)') AS group_name, CAST(-coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS revenue
FROM sited WHERE accttype IN ('Income','OthIncome') GROUP BY 1
"""

STATUS_CHOICE_FILTER_SQL = SITE_LINES_SQL + """
SELECT c.status,
  CAST(coalesce(-sum(CASE WHEN s.accttype IN ('Income','OthIncome') THEN s.amount END), 0) AS DECIMAL(38,2)) AS revenue,
  CAST(coalesce(sum(CASE WHEN s.accttype IN ('Expense','OthExpense','COGS','DeferExpense') THEN s.amount END), 0) AS DECIMAL(38,2)) AS expense
FROM (VALUES ('Active'), ('Terminated'), ('Unused')) c(status)
LEFT JOIN sited s ON (c.status = 'Active' AND s.activebusiness = 1) OR (c.status = 'Terminated' AND s.terminatedbusiness = 1)
                  OR (c.status = 'Unused' AND s.unused = 1)
GROUP BY c.status
"""

PERIOD_RANGE_SQL = LEDGER_CTES_SQL + """
SELECT location,
  CAST(coalesce(-sum(CASE WHEN accttype = 'Income' THEN amount END), 0) AS DECIMAL(38,2)) AS revenue,
  CAST(coalesce(sum(CASE WHEN accttype = 'Expense' THEN amount END), 0) AS DECIMAL(38,2)) AS expense
FROM gl_star WHERE trandate BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY location
"""

ROLLUP_LEVELS_SQL = SITE_LINES_SQL + """
, r AS (SELECT state, grouprollup, locationid, amount FROM sited WHERE accttype IN ('Income','OthIncome'))
SELECT 'site' AS level, state, grouprollup, locationid, CAST(-coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS revenue
FROM r GROUP BY state, grouprollup, locationid
UNION ALL SELECT 'group', state, grouprollup, NULL, CAST(-coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM r GROUP BY state, grouprollup
UNION ALL SELECT 'state', state, NULL, NULL, CAST(-coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM r GROUP BY state
UNION ALL SELECT 'total', NULL, NULL, NULL, CAST(-coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM r
"""

FLAG_FILTER_SQL = SITE_LINES_SQL.replace(
    "h.activebusiness, h.terminatedbusiness, h.unused",
    "h.activebusiness, h.terminatedbusiness, h.unused, h.corefy19, h.corefy20, h.corefy21, h.corefy22, "
    "h.corefy23, h.corefy24, h.corefy25, h.corefy26",
) + """
, r AS (SELECT * FROM sited WHERE accttype IN ('Income','OthIncome'))
""" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS flag, count(*) FILTER (WHERE {f} = 1) AS lines, "
    f"CAST(-coalesce(sum(amount) FILTER (WHERE {f} = 1), 0) AS DECIMAL(38,2)) AS revenue FROM r"
    for f in FLAG_COLUMNS
)

OPTIONAL_FILTERS_SQL = LEDGER_CTES_SQL + """
, t AS (
  SELECT CAST(coalesce(-sum(CASE WHEN accttype IN ('Income','OthIncome') THEN amount END), 0) AS DECIMAL(38,2)) AS revenue,
         CAST(coalesce(sum(CASE WHEN accttype IN ('Expense','OthExpense','COGS','DeferExpense') THEN amount END), 0) AS DECIMAL(38,2)) AS expense
  FROM gl_star)
SELECT revenue, expense, revenue - expense AS ebitda,
       CASE WHEN revenue <> 0 THEN round(CAST(expense AS DECIMAL(38,6)) * 100 / CAST(revenue AS DECIMAL(38,6)), 1)::DOUBLE END AS expense_ratio
FROM t
"""

DIM_ROLLUP_FILTER_SQL = SITE_LINES_SQL + """
SELECT "transaction", transactionline, accountingbook, location, amount
FROM sited WHERE state = 'TX' AND activebusiness = 1
"""

FILTER_OPTIONS_SQL = """
WITH y AS (
  SELECT DISTINCT year(CASE WHEN regexp_full_match(trandate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trandate, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(trandate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trandate, '%m/%d/%Y') AS DATE) END) AS y
  FROM gl_transaction),
opts AS (
  SELECT 'year' AS filter, CAST(y AS VARCHAR) AS value, CAST(row_number() OVER (ORDER BY y DESC) AS INTEGER) AS ord
  FROM y WHERE y >= 2022
  UNION ALL SELECT 'group', v, CAST(row_number() OVER (ORDER BY CAST(v AS BLOB)) AS INTEGER)
  FROM (SELECT DISTINCT grouprollup AS v FROM ref_site WHERE grouprollup IS NOT NULL)
  UNION ALL SELECT 'location', v, CAST(row_number() OVER (ORDER BY CAST(v AS BLOB)) AS INTEGER)
  FROM (SELECT DISTINCT locationname AS v FROM ref_site WHERE locationname IS NOT NULL)
  UNION ALL SELECT 'state', v, CAST(row_number() OVER (ORDER BY CAST(v AS BLOB)) AS INTEGER)
  FROM (SELECT DISTINCT state AS v FROM ref_site WHERE state IS NOT NULL))
SELECT filter, value, value AS label, ord FROM opts
"""

SITE_PL_SQL = SITE_LINES_SQL + """
SELECT locationid AS site,
  CAST(coalesce(-sum(CASE WHEN accttype = 'Income' THEN amount END), 0) AS DECIMAL(38,2)) AS revenue,
  CAST(coalesce(sum(CASE WHEN accttype = 'Expense' THEN amount END), 0) AS DECIMAL(38,2)) AS expense
FROM sited WHERE trandate BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY 1
"""
