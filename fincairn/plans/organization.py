"""Organisation overview: active accounts by type, locations by status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.sources.tables import Tables


def accounts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Number of active accounts (``isinactive = 'F'``) per trimmed account type."""
    acc = Tables(spark, folder).ledger_account.where(F.col("isinactive") == "F")
    return acc.groupBy(F.trim("accttype").alias("accttype")).agg(F.count(F.lit(1)).alias("account_count"))


def locations_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Locations counted as Active or Inactive (``isinactive = 'T'`` is inactive)."""
    loc = Tables(spark, folder).org_location
    status = F.when(F.col("isinactive") == "T", F.lit("Inactive")).otherwise(F.lit("Active"))
    return loc.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("count"))


# Reference SQL (DuckDB).
ACCOUNTS_BY_TYPE_SQL = """
SELECT trim(accttype) AS accttype, count(*) AS account_count FROM ledger_account WHERE isinactive = 'F' GROUP BY 1
"""

LOCATIONS_BY_STATUS_SQL = """
SELECT CASE WHEN isinactive = 'T' THEN 'Inactive' ELSE 'Active' END AS status, count(*) AS count
FROM org_location GROUP BY 1
"""
