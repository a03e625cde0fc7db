"""Report pack: refresh the stored ledger state, build the GL star once, publish many reports.

Each report registered as a query derives the current state from the raw
change logs on its own, which repeats the three largest shuffles per report.
A data team refreshing a set of reports does it once: the incremental sync
brings the stored current-state tables up to date (cost of the change), the
GL star is built from them without any further de-duplication and written as
a managed table (which also cuts the lineage, so a lost executor recomputes
from that table, not from the change logs), and every report reads that
star.  Each report is published as a version of its own managed table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from fincairn.plans import budget, hierarchies, metrics, reports, sites, statements
from fincairn.plans.ledger import gl_star_from
from fincairn.plans.sync import current_state, sync_incremental
from fincairn.sources.managed import ManagedTable
from fincairn.sources.tables import LEDGER_TABLES, Tables

# Reports that read the GL star, by name.
STAR_REPORTS = {
    "kpi_totals": reports.kpi_totals,
    "expense_top15": reports.expense_top15,
    "monthly_trend": reports.monthly_trend,
    "pivot_table": reports.pivot_table,
    "gl_by_account": reports.gl_by_account,
    "pl_category_summary": reports.pl_category_summary,
    "revenue_by_subsidiary": reports.revenue_by_subsidiary,
    "expense_by_type": reports.expense_by_type,
    "ar_aging": reports.ar_aging,
    "set_ops": reports.set_ops,
    "monthly_pl": statements.monthly_pl,
    "monthly_pl_by_subsidiary": statements.monthly_pl_by_subsidiary,
    "ytd_pl": statements.ytd_pl,
    "pl_trailing12": statements.pl_trailing12,
    "balance_sheet": statements.balance_sheet,
    "revenue_by_group": sites.revenue_by_group,
    "rollup_levels": sites.rollup_levels,
    "flag_filter": sites.flag_filter,
    "optional_filters": sites.optional_filters,
    "status_choice_filter": sites.status_choice_filter,
    "period_range": sites.period_range,
    "site_pl": sites.site_pl,
    "multi_select": sites.multi_select,
    "hierarchy_rollup": hierarchies.hierarchy_rollup,
    "metric_ratio": metrics.metric_ratio,
    "variance_table": budget.variance_table,
    "variance_by_department": budget.variance_by_department,
}


def prepared_star(spark: SparkSession, folder: str, refresh: bool = True) -> DataFrame:
    """The GL star built from the stored current-state tables, written once and read back."""
    if refresh:
        sync_incremental(spark, folder, LEDGER_TABLES)
    cur = {t: current_state(spark, folder, t) for t in LEDGER_TABLES}
    star = gl_star_from(
        cur["gl_posting"], cur["gl_transaction"], cur["gl_txn_line"], Tables(spark, folder).ledger_account, current=True
    )
    store = ManagedTable.named(spark, f"packs/{_tag(folder)}/gl_star")
    store.publish(star, note="report pack star")
    return store.read()


def _tag(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def report_pack(
    spark: SparkSession, folder: str, names: Sequence[str] = tuple(STAR_REPORTS), refresh: bool = True, at_once: int = 4
) -> DataFrame:
    """Refresh the ledger state, then publish each named report from one shared GL star.

    ``at_once`` reports are submitted side by side, so that the last tasks of
    one leave no executor idle.  Returns one row per report: its name, the
    version published and its rows.  A report that fails raises once the
    others have ended.
    """
    star_df = prepared_star(spark, folder, refresh)

    def publish(name: str) -> tuple[str, int, int]:
        store = ManagedTable.named(spark, f"packs/{_tag(folder)}/{name}")
        version = store.publish(STAR_REPORTS[name](spark, folder, star_df=star_df), note="report pack")
        return name, version, store.commit(version)["rows"]

    with ThreadPoolExecutor(at_once) as pool:
        rows = list(pool.map(publish, names))
    return spark.createDataFrame(rows, "report string, version bigint, rows bigint")
