"""Named metrics: simple aggregates and cross-source ratios aligned by period."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE, iso_date, period_label
from fincairn.operators.current import current_rows
from fincairn.plans.ledger import LEDGER_CTES_SQL, ledger_star
from fincairn.plans.reports import is_revenue
from fincairn.sources.tables import Tables

SIGNS = {"positive": 1, "negative": -1}


@dataclass(frozen=True)
class SimpleMetric:
    """``measure`` (aggregate SQL) over a table, kept by ``where`` (SQL predicate)."""

    name: str
    measure: str
    where: str | None = None
    sign: str = "positive"


def simple_metric_from(
    df: DataFrame,
    metric: SimpleMetric,
    group_by: str | None = None,
    sign: str | None = None,
    period_of: str | None = None,
    grain: str = "monthly",
) -> DataFrame:
    """Evaluate a simple metric, optionally per value of ``group_by`` and per period.

    ``period_of`` names a date column; rows are then labelled by ``grain``
    (``YYYY-MM``, ``YYYY-Qn`` or ``YYYY``) and rows without a date are dropped.
    """
    factor = SIGNS[sign or metric.sign]
    if metric.where:
        df = df.where(F.expr(metric.where))
    keys = []
    if period_of:
        df = df.withColumn("period", period_label(period_of, grain)).where(F.col("period").isNotNull())
        keys.append("period")
    if group_by:
        keys.append(group_by)
    value = (F.expr(metric.measure) * F.lit(factor)).alias("value")
    return df.groupBy(*keys).agg(value) if keys else df.agg(value)


INVOICE_COUNT = SimpleMetric("invoice_count", "COUNT(*)", "type = 'CustInvc'")


def metric_simple(
    spark: SparkSession, folder: str, group_by: str | None = "status", sign: str = "positive"
) -> DataFrame:
    """The ``invoice_count`` metric over current transaction headers, grouped by status."""
    headers = current_rows(Tables(spark, folder).gl_transaction, "gl_transaction")
    out = simple_metric_from(headers, INVOICE_COUNT, group_by, sign)
    if group_by is None:
        out = out.select(F.lit(None).cast("string").alias("status"), "value")
    else:
        out = out.withColumnRenamed(group_by, "status")
    return out.select("status", F.col("value").cast("bigint").alias("value"))


def ratio_metric_from(numerator: DataFrame, denominator: DataFrame, sign: str = "positive") -> DataFrame:
    """Ratio of two per-period frames (period, numerator) / (period, denominator).

    Left join from the numerator; the value is null when the denominator is
    missing or zero.  Both sides are already one row per period.
    """
    joined = numerator.join(denominator, "period", "left")
    value = F.when(
        F.col("denominator").isNotNull() & (F.col("denominator") != 0),
        F.col("numerator").cast("double") / F.col("denominator").cast("double") * F.lit(float(SIGNS[sign])),
    )
    return joined.select("period", "numerator", "denominator", value.alias("value"))


def metric_ratio(spark: SparkSession, folder: str, grain: str = "monthly", sign: str = "positive", star_df: DataFrame | None = None) -> DataFrame:
    """GL revenue per revenue-cycle remittance row, aligned by period."""
    s = ledger_star(spark, folder, star_df).where(is_revenue())
    num = (
        s.select(period_label("trandate", grain).alias("period"), "amount")
        .where(F.col("period").isNotNull())
        .groupBy("period")
        .agg((-F.coalesce(F.sum("amount"), F.lit(0))).cast(TOTAL_TYPE).alias("numerator"))
    )
    rcm = Tables(spark, folder).rcm_waterfall
    den = (
        rcm.select(period_label(iso_date("paymentmonth"), grain).alias("period"))
        .where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("denominator"))
    )
    return ratio_metric_from(num, den, sign)


# Reference SQL (DuckDB) for the two metrics at their default parameters.
METRIC_SIMPLE_SQL = """
WITH h AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC) AS rn FROM gl_transaction) WHERE rn = 1)
SELECT status, count(*) AS value FROM h WHERE type = 'CustInvc' GROUP BY status
"""

METRIC_RATIO_SQL = LEDGER_CTES_SQL + """
, num AS (SELECT strftime(trandate, '%Y-%m') AS period, CAST(-coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS numerator
          FROM gl_star WHERE accttype IN ('Income','OthIncome') AND trandate IS NOT NULL GROUP BY 1),
den AS (SELECT strftime(CAST(try_strptime(paymentmonth, '%Y-%m-%d') AS DATE), '%Y-%m') AS period, count(*) AS denominator
        FROM rcm_waterfall WHERE regexp_full_match(paymentmonth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND try_strptime(paymentmonth, '%Y-%m-%d') IS NOT NULL GROUP BY 1)
SELECT num.period, numerator, denominator,
       CASE WHEN denominator IS NOT NULL AND denominator <> 0 THEN CAST(numerator AS DOUBLE) / denominator END AS value
FROM num LEFT JOIN den ON num.period = den.period
"""
