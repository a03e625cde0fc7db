"""Dashboard query sets: named, parameterised queries run with isolated failures.

A dashboard is a list of named SQL queries with ``:name`` parameter markers
and the tables each needs.  Running it registers the installation's tables
as views, resolves parameters (override > filter default > parameter
default; an unresolved name binds NULL, which optional filters read as
"all"), checks the needed tables before anything runs, and runs each query on
its own: a missing table, a missing column or any other failure becomes that
query's status while the others still run.  Spark binds the markers, so a
marker inside a text literal or a longer name sharing a prefix is never
touched.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions import period_symbols
from fincairn.plans.ledger import star
from fincairn.plans.reports import KPI_TOTALS_SQL
from fincairn.plans.sync import freshness_from
from fincairn.sources.tables import Tables

_MARKER = re.compile(r"(?<![:\w]):([A-Za-z_]\w*)")


@dataclass(frozen=True)
class Parameter:
    name: str
    default: Any = None


@dataclass(frozen=True)
class NamedQuery:
    name: str
    sql: str
    tables: tuple[str, ...]


@dataclass(frozen=True)
class Dashboard:
    name: str
    queries: tuple[NamedQuery, ...]
    parameters: tuple[Parameter, ...] = ()
    filter_defaults: Mapping[str, Any] = field(default_factory=dict)


def resolve_parameters(dash: Dashboard, overrides: Mapping[str, Any] | None = None, as_of: dt.date | None = None) -> dict[str, Any]:
    """Override > filter default > parameter default; period symbols become ISO dates."""
    values = {p.name: p.default for p in dash.parameters}
    values.update(dash.filter_defaults)
    values.update(overrides or {})
    symbols = period_symbols(as_of) if as_of else {}
    return {k: symbols.get(v, v) if isinstance(v, str) else v for k, v in values.items()}


def bind_args(sql: str, values: Mapping[str, Any]) -> dict[str, Any]:
    """Arguments for every marker in ``sql``; names without a value bind NULL."""
    names = set(_MARKER.findall(_strip_literals(sql)))
    return {n: values.get(n) for n in names}


def _strip_literals(sql: str) -> str:
    return re.sub(r"'(?:[^']|'')*'", "''", sql)


QUERY_STATUS_SCHEMA = "query string, status string, row_count bigint, error_class string, message string"


def run_dashboard(
    spark: SparkSession,
    dash: Dashboard,
    views: Mapping[str, DataFrame],
    overrides: Mapping[str, Any] | None = None,
    as_of: dt.date | None = None,
    persist_shared: bool = True,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run every query of ``dash``; returns per-query status rows and the result frames.

    With ``persist_shared``, an input that two or more queries read is
    persisted (memory, spilling to disk) for the run and released at the end,
    so it is computed once; a lost executor's blocks are recomputed from the
    plan.  The returned result frames are plans over the inputs and stay valid
    after the run, recomputing what they need.
    """
    values = resolve_parameters(dash, overrides, as_of)
    suffix = uuid.uuid4().hex[:8]
    registered = {}
    uses = {name: sum(name in q.tables for q in dash.queries) for name in views}
    persisted = []
    for name, df in views.items():
        if persist_shared and uses[name] > 1:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            persisted.append(df)
        view = f"{name}_{suffix}"
        df.createOrReplaceTempView(view)
        registered[name] = view
    statuses = []
    results = {}
    try:
        for q in dash.queries:
            missing = [t for t in q.tables if t not in registered]
            if missing:
                statuses.append((q.name, "missing_tables", None, "TABLE_OR_VIEW_NOT_FOUND", ", ".join(missing)))
                continue
            # The query sees the tables under their own names; its text stays as written.
            names = ", ".join(f"`{name}` AS (SELECT * FROM `{view}`)" for name, view in registered.items())
            sql = f"WITH {names} (\n{q.sql}\n)" if names else q.sql
            try:
                df = spark.sql(sql, args=bind_args(sql, values))
                count = df.count()
                results[q.name] = df
                statuses.append((q.name, "ok", count, None, None))
            except AnalysisException as exc:
                statuses.append((q.name, "error", None, exc.getCondition() or "ANALYSIS", str(exc)))
            except Exception as exc:  # one failing query must not stop the dashboard
                statuses.append((q.name, "error", None, type(exc).__name__, str(exc)))
    finally:
        for view in registered.values():
            spark.catalog.dropTempView(view)
        for df in persisted:
            df.unpersist()
    return spark.createDataFrame(statuses, QUERY_STATUS_SCHEMA), results


# The ledger dashboard: headline, trend, site groups and a query whose table this installation lacks.
LEDGER_DASHBOARD = Dashboard(
    name="ledger_overview",
    parameters=(Parameter("year"), Parameter("group"), Parameter("status"), Parameter("start", "current_year_start")),
    queries=(
        NamedQuery(
            "kpis",
            """
            SELECT CAST(-SUM(CASE WHEN s.accttype IN ('Income','OthIncome') THEN s.amount END) AS DECIMAL(38,2)) AS revenue,
                   CAST(SUM(CASE WHEN s.accttype IN ('Expense','OthExpense','COGS','DeferExpense') THEN s.amount END) AS DECIMAL(38,2)) AS expense
            FROM gl_star s LEFT JOIN site_hub h ON h.locationid = 'L' || CAST(s.location AS STRING)
            WHERE (:year IS NULL OR year(s.trandate) = :year)
              AND (:group IS NULL OR h.grouprollup = :group)
              AND (:status IS NULL OR (:status = 'Active' AND h.activebusiness = 1)
                   OR (:status = 'Terminated' AND h.terminatedbusiness = 1) OR (:status = 'Unused' AND h.unused = 1))
            """,
            ("gl_star", "site_hub"),
        ),
        NamedQuery(
            "monthly_trend",
            """
            SELECT date_format(s.trandate, 'yyyy-MM') AS month,
                   CAST(-SUM(CASE WHEN s.accttype IN ('Income','OthIncome') THEN s.amount ELSE 0 END) AS DECIMAL(38,2)) AS revenue
            FROM gl_star s LEFT JOIN site_hub h ON h.locationid = 'L' || CAST(s.location AS STRING)
            WHERE s.trandate IS NOT NULL AND (:year IS NULL OR year(s.trandate) = :year)
              AND (:group IS NULL OR h.grouprollup = :group)
            GROUP BY date_format(s.trandate, 'yyyy-MM')
            """,
            ("gl_star", "site_hub"),
        ),
        NamedQuery(
            "revenue_by_group",
            """
            SELECT coalesce(h.grouprollup, '(Unmapped)') AS group_name,
                   CAST(-SUM(s.amount) AS DECIMAL(38,2)) AS revenue
            FROM gl_star s LEFT JOIN site_hub h ON h.locationid = 'L' || CAST(s.location AS STRING)
            WHERE s.accttype IN ('Income','OthIncome') AND (:group IS NULL OR h.grouprollup = :group)
            GROUP BY coalesce(h.grouprollup, '(Unmapped)')
            """,
            ("gl_star", "site_hub"),
        ),
        NamedQuery(
            "budget_by_version",
            "SELECT version, COUNT(*) AS cells FROM plan_versions GROUP BY version",
            ("plan_versions",),
        ),
    ),
)


def ledger_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    from fincairn.plans.sites import site_hub

    t = Tables(spark, folder)
    return {"gl_star": star(spark, folder), "site_hub": site_hub(t.ref_site)}


def dashboard_queryset(
    spark: SparkSession, folder: str, overrides: Mapping[str, Any] | None = None, as_of: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Run the ledger dashboard; one status row per query plus the freshness of its sources."""
    status, _ = run_dashboard(spark, LEDGER_DASHBOARD, ledger_views(spark, folder), overrides, as_of)
    fresh = freshness_from(
        spark, Tables(spark, folder).sync_watermark_log, ["Transaction", "TransactionLine", "dbo.IFSLocations"],
        dt.datetime.combine(as_of, dt.time()),
    ).collect()[0]["status"]
    return status.withColumn("sources_freshness", F.lit(fresh))


def cross_filter(spark: SparkSession, folder: str, clicked: tuple[str, Any] | None = None) -> DataFrame:
    """Re-run the dashboard with a clicked chart value as a parameter for every query.

    Without an explicit click, the click is the site group with the largest
    revenue (as a user would pick from the revenue-by-group chart).  Returns
    the per-query status with the applied parameter.
    """
    views = ledger_views(spark, folder)
    if clicked is None:
        from fincairn.plans.sites import revenue_by_group

        top = revenue_by_group(spark, folder).where(F.col("group_name") != "(Unmapped)").orderBy(
            F.col("revenue").desc(), "group_name"
        ).limit(1).collect()
        clicked = ("group", top[0]["group_name"] if top else None)
    status, _ = run_dashboard(spark, LEDGER_DASHBOARD, views, {clicked[0]: clicked[1]})
    return status.select(
        "query", F.lit(clicked[0]).alias("parameter"), F.lit(clicked[1]).cast("string").alias("value"),
        "status", "row_count",
    )


def first_row_value(df: DataFrame, column: str, fallback: str = "N/A") -> DataFrame:
    """One row: the column's value in the first row as text, or ``fallback``.

    Numbers are plain decimal text with two decimals and no grouping.  The
    global aggregate yields exactly one row, also on an empty result.
    """
    if column not in df.columns:
        return df.sparkSession.range(1).select(F.lit(fallback).alias("value"))
    dtype = df.schema[column].dataType.typeName()
    c = F.col(column)
    if dtype in ("decimal", "double", "float", "integer", "long", "short", "byte"):
        text = c.cast("decimal(38,2)").cast("string")
    else:
        text = c.cast("string")
    first = df.limit(1).select(text.alias("v"))
    return first.agg(F.max("v").alias("v")).select(F.coalesce("v", F.lit(fallback)).alias("value"))


def kpi_first_row(spark: SparkSession, folder: str, column: str = "revenue", fallback: str = "N/A") -> DataFrame:
    """Headline tile: a column of the KPI query's first row as text, or N/A."""
    from fincairn.plans.reports import kpi_totals

    return first_row_value(kpi_totals(spark, folder), column, fallback)


KPI_FIRST_ROW_SQL = """
WITH k AS (""" + KPI_TOTALS_SQL + """)
SELECT coalesce((SELECT CAST(CAST(revenue AS DECIMAL(38,2)) AS VARCHAR) FROM k LIMIT 1), 'N/A') AS value
"""
