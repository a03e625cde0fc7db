"""Monthly remittance totals maintained from a stream of remittance files.

This job runs entirely on Structured Streaming operators: remittance rows are
de-duplicated by ``waterfall_id`` in the state store (so a row replayed
after a restart or re-sent in another file never counts twice), then summed
per payment month in a streaming aggregation.  The checkpoint holds both
states; each batch publishes the monthly table (one row per month) as a new
version of a managed table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE, money
from fincairn.session import storage_root
from fincairn.sources.managed import ManagedTable
from fincairn.streaming.ledger import file_stream


def monthly_stream(rows: DataFrame, since: str = "2024-01-01") -> DataFrame:
    """Streaming plan: de-duplicate by id, keep payment months from ``since``, sum per month."""
    unique = rows.dropDuplicates(["waterfall_id"])
    kept = unique.where(F.col("paymentmonth") >= since)
    return kept.groupBy(F.substring("paymentmonth", 1, 7).alias("month")).agg(
        (-F.coalesce(F.sum(money("payments")), F.lit(0))).cast(TOTAL_TYPE).alias("cash_collected"),
        F.coalesce(F.sum(money("charges")), F.lit(0)).cast(TOTAL_TYPE).alias("charges"),
    )


def run_monthly(spark: SparkSession, source_folder: str, pattern: str = "rcm_waterfall*.parquet",
                tag: str = "default", max_files: int = 100) -> ManagedTable:
    schema = spark.read.option("mergeSchema", "true").parquet(f"{source_folder.rstrip('/')}/{pattern}").schema
    root = storage_root(spark)
    checkpoint = f"{root}/streams/rcm_monthly/{tag}/_checkpoint"
    store = ManagedTable.named(spark, f"streams/rcm_monthly/{tag}/monthly", area="state")

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish(batch, note=f"batch={batch_id}")

    query = (
        monthly_stream(file_stream(spark, source_folder, pattern, schema, max_files))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def rcm_stream_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cash collected and charges maintained from the remittance stream."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return run_monthly(spark, folder, "rcm_waterfall*.parquet", tag=tag).read()
