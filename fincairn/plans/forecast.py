"""A first draft of next year's plan from the ledger's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE
from fincairn.plans.ledger import PL_TYPES, star


def pl_forecast_from(star_df: DataFrame, last_month: str = "2024-12", years: int = 3) -> DataFrame:
    """Expected amount of every revenue and expense account for the twelve months after ``last_month``.

    The model of an account has a level, the median of its months over the last
    ``years`` years, and for each calendar month the mean distance from it.
    How much of that distance counts is fitted for each account: all of it where
    the years agree, none where months differ no more between the calendar
    months than between the years.  One pass over the ledger gives monthly
    sums; everything after works on a few rows for each account.
    """
    end = F.to_date(F.lit(f"{last_month}-01"))
    known = star_df.where(F.col("accttype").isin(*PL_TYPES) & (F.col("trandate") < F.add_months(end, 1)))
    ago = ((F.year(end) - F.year("trandate")) * 12 + F.month(end) - F.month("trandate")).alias("ago")
    actual = known.groupBy("account", ago).agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("actual"))
    span = F.explode(F.sequence(F.lit(0), F.lit(12 * years - 1))).alias("ago")
    # Months without lines count as zero.
    months = actual.select("account").distinct().select("account", span).join(actual, ["account", "ago"], "left").fillna(0.0, ["actual"])
    level = months.groupBy("account").agg(F.median("actual").alias("level"))
    away = months.join(level, "account").select("account", "level", (F.col("ago") % 12).alias("season"), (F.col("actual") - F.col("level")).alias("away"))
    seasons = away.groupBy("account", "season").agg(
        F.max("level").alias("level"), F.avg("away").alias("mean"), F.coalesce(F.var_samp("away"), F.lit(0.0)).alias("noise")
    )
    fit = seasons.groupBy("account").agg(F.avg("noise").alias("noise"), F.avg(F.col("mean") ** 2).alias("signal"))
    share = F.when(F.col("signal") > 0, F.greatest(F.lit(0.0), 1 - 2 * F.col("f.noise") / years / F.col("signal"))).otherwise(F.lit(0.0))
    forecast = (F.col("level") + share * F.col("mean")).cast(TOTAL_TYPE)
    return seasons.alias("s").join(fit.alias("f"), "account").select(
        "account", F.date_format(F.add_months(end, 12 - F.col("season")), "yyyy-MM").alias("period"), forecast.alias("forecast")
    )


def pl_forecast(spark: SparkSession, folder: str, last_month: str = "2024-12") -> DataFrame:
    """Forecast of the twelve months after ``last_month`` for every revenue and expense account."""
    return pl_forecast_from(star(spark, folder), last_month)
