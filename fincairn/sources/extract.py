"""Scoped reads and parallel extract plans for large source tables.

A scope names columns, equality and list filters, a modified-since bound and
a row limit; it becomes ``select``/``where``/``limit`` calls that Catalyst
pushes into the Parquet or JDBC scan.  An extract plan splits a large table
into date slices (years, heavy years into quarters, plus the undated rows).
One pass stores the rows by slice, so that each slice is read alone; for a
database each slice is one partition predicate.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fincairn.functions import text_date, ts_literal
from fincairn.session import storage_root
from fincairn.sources.tables import Tables


@dataclass(frozen=True)
class Scope:
    """What to read from one table."""

    columns: Sequence[str] | None = None
    filters: Mapping[str, Any] = field(default_factory=dict)
    since: dt.datetime | None = None
    since_column: str = "lastmodifieddate"
    limit: int | None = None


def filter_predicate(column: str, value: Any) -> Column:
    """Scalar → equality, list → membership, None → is null (exact, case-sensitive)."""
    col = F.col(column)
    if value is None:
        return col.isNull()
    if isinstance(value, (list, tuple, set, frozenset)):
        return col.isin(*list(value))
    return col == F.lit(value)


def scan(df: DataFrame, scope: Scope) -> DataFrame:
    """Apply a scope to a table: filters, modified-since bound, projection, limit."""
    for column, value in scope.filters.items():
        df = df.where(filter_predicate(column, value))
    if scope.since is not None:
        df = df.where(F.col(scope.since_column) >= ts_literal(scope.since))
    if scope.columns is not None:
        df = df.select(*scope.columns)
    if scope.limit is not None:
        df = df.limit(scope.limit)
    return df


EXAMPLE_SCOPE = Scope(
    columns=("id", "type", "status", "lastmodifieddate"),
    filters={"type": ["CustInvc", "VendBill"], "status": "Open"},
    since=dt.datetime(2025, 1, 1),
)


def scan_scoped(spark: SparkSession, folder: str, table: str = "gl_transaction", scope: Scope = EXAMPLE_SCOPE) -> DataFrame:
    """Read ``table`` under ``scope`` (default: open invoices and bills modified since 2025)."""
    return scan(Tables(spark, folder).get(table), scope)


def slice_plan_from(df: DataFrame, date_col: Column, cap: int = 100_000) -> DataFrame:
    """Plan date slices: one when the table is small, else years, heavy years as quarters.

    One aggregation gives rows per (year, quarter); the plan is computed from
    that small frame.  Undated rows get their own 'null' slice, so the slices
    always cover the whole table.
    """
    quarters = df.select(F.year(date_col).alias("year"), F.quarter(date_col).alias("quarter")).groupBy("year", "quarter")
    return slice_plan_of(quarters.agg(F.count(F.lit(1)).alias("n")), cap)


def slice_plan_of(counts: DataFrame, cap: int) -> DataFrame:
    """The plan from row counts ``n`` per year and quarter."""
    everything = Window.partitionBy()
    by_year = Window.partitionBy("year")
    c = counts.withColumn("total", F.sum("n").over(everything)).withColumn("year_rows", F.sum("n").over(by_year))
    small = F.col("total") < cap
    whole = c.where(small).groupBy().agg(F.sum("n").alias("row_count")).select(
        F.lit("all").alias("slice"), F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("quarter"), "row_count"
    )
    big = c.where(~small)
    undated = big.where(F.col("year").isNull()).select(
        F.lit("null").alias("slice"), F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("quarter"), F.col("n").alias("row_count")
    )
    dated = big.where(F.col("year").isNotNull())
    years = dated.where(F.col("year_rows") < cap).groupBy("year").agg(F.sum("n").alias("row_count")).select(
        F.col("year").cast("string").alias("slice"), F.col("year").cast("int").alias("year"),
        F.lit(None).cast("int").alias("quarter"), "row_count",
    )
    quarters = dated.where(F.col("year_rows") >= cap).select(
        F.format_string("%d-Q%d", "year", "quarter").alias("slice"), F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"), F.col("n").alias("row_count"),
    )
    return whole.where(F.col("row_count").isNotNull()).unionByName(years).unionByName(quarters).unionByName(undated)


class SlicedExtract:
    """An extract stored in one pass, with its rows in folders by year and quarter.

    Each slice of the plan is then read alone: only its own folders are opened.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def write(cls, df: DataFrame, date_col: Column, path: str) -> "SlicedExtract":
        """Store the rows of ``df`` under a new ``path``.

        Rows of one quarter are dealt to tasks by size, so a heavy quarter gets
        several and no task writes many small files.
        """
        placed = df.select("*", F.year(date_col).alias("_year"), F.quarter(date_col).alias("_quarter"))
        placed.hint("rebalance", "_year", "_quarter").write.partitionBy("_year", "_quarter").parquet(path)
        return cls(df.sparkSession, path)

    def _rows(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def plan(self, cap: int = 100_000) -> DataFrame:
        """The slices with their row counts, as ``slice_plan_from`` states them."""
        return slice_plan_of(self._rows().groupBy(F.col("_year").alias("year"), F.col("_quarter").alias("quarter")).agg(F.count(F.lit(1)).alias("n")), cap)

    def read(self, slice_name: str = "all") -> DataFrame:
        """The rows of one slice."""
        year, _, quarter = slice_name.partition("-Q")
        if slice_name == "all":
            chosen = F.lit(True)
        elif slice_name == "null":
            chosen = F.col("_year").isNull()
        else:
            chosen = (F.col("_year") == int(year)) & (F.col("_quarter") == int(quarter) if quarter else F.lit(True))
        return self._rows().where(chosen).drop("_year", "_quarter")


def extract_slices(spark: SparkSession, folder: str, cap: int = 100_000) -> DataFrame:
    """Store the transaction headers in slices by transaction date and return the slice plan."""
    path = f"{storage_root(spark)}/extracts/gl_transaction-{uuid.uuid4().hex}"
    return SlicedExtract.write(Tables(spark, folder).gl_transaction, text_date("trandate"), path).plan(cap)


def jdbc_slice_predicates(date_sql: str, slices: Sequence[str]) -> list[str]:
    """SQL predicates for ``spark.read.jdbc(..., predicates=...)``: one partition per slice.

    ``date_sql`` is the source-side SQL expression of the row date.
    """
    out = []
    for s in slices:
        if s == "all":
            out.append("1 = 1")
        elif s == "null":
            out.append(f"{date_sql} IS NULL")
        elif "-Q" in s:
            year, quarter = (int(x) for x in s.split("-Q"))
            start = dt.date(year, 3 * (quarter - 1) + 1, 1)
            end = dt.date(year + (quarter == 4), (3 * quarter) % 12 + 1, 1)
            out.append(f"{date_sql} >= DATE '{start.isoformat()}' AND {date_sql} < DATE '{end.isoformat()}'")
        else:
            year = int(s)
            out.append(f"{date_sql} >= DATE '{year}-01-01' AND {date_sql} < DATE '{year + 1}-01-01'")
    return out


def jdbc_options(url: str, table: str, partition_column: str | None = None, lower: Any = None, upper: Any = None,
                 num_partitions: int | None = None, fetch_size: int = 10_000, **extra: str) -> dict[str, str]:
    """Reader options for a partitioned JDBC table scan with predicate pushdown on."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), "pushDownPredicate": "true", "pushDownLimit": "true"}
    if partition_column:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("partitioned reads need lower, upper and num_partitions")
        opts.update(partitionColumn=partition_column, lowerBound=str(lower), upperBound=str(upper), numPartitions=str(num_partitions))
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def child_rows_by_parent_from(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, parent_pred: Column) -> DataFrame:
    """Child rows whose parent has at least one row satisfying ``parent_pred`` (semi join)."""
    ids = parent.where(parent_pred).select(F.col(parent_key).alias("_pid"))
    return child.join(ids, child[child_key] == ids["_pid"], "left_semi")


def extract_child_by_parent(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Transaction lines of transactions dated in ``year`` (lines carry no date of their own)."""
    t = Tables(spark, folder)
    return child_rows_by_parent_from(
        t.gl_txn_line, t.gl_transaction, "transaction", "id", F.year(text_date("trandate")) == year
    )


# Reference SQL (DuckDB) for the default scope and the child extract.
SCAN_SCOPED_SQL = """
SELECT id, type, status, lastmodifieddate FROM gl_transaction
WHERE type IN ('CustInvc', 'VendBill') AND status = 'Open' AND lastmodifieddate >= TIMESTAMP '2025-01-01 00:00:00'
"""

EXTRACT_CHILD_BY_PARENT_SQL = r"""
SELECT * FROM gl_txn_line WHERE "transaction" IN (
  SELECT id FROM gl_transaction WHERE year(CASE WHEN regexp_full_match(trandate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trandate, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(trandate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trandate, '%m/%d/%Y') AS DATE) END) = 2024)
"""

EXTRACT_SLICES_SQL = """
SELECT 'all' AS slice, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS quarter, count(*) AS row_count
FROM gl_transaction HAVING count(*) < 100000
"""
