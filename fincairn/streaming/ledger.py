"""Streaming jobs that keep ledger state tables current as files arrive.

Sources are Structured Streaming file sources over a landing folder; each
micro-batch is appended as a delta of a managed table (versioned, committed
atomically) inside ``foreachBatch``, so a batch costs its own size, and the
table reads as the newest version per key over base and deltas.  Exactly-once results under restarts come from two
pieces: the stream checkpoint records which files each batch read, and every
commit of a state table records the batch id that produced it, so a batch
replayed after a crash between the table commit and the checkpoint commit is
recognised and skipped.

Merging keeps the newest version per natural key (exact repeats collapse),
which is associative and commutative, so the final state does not depend on
how rows are split into files and batches or on their arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE, money
from fincairn.operators.current import NATURAL_KEYS, latest_by_key
from fincairn.session import storage_root
from fincairn.sources.managed import ManagedTable


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its checkpoint and its state tables."""

    checkpoint: str
    state_name: str

    @classmethod
    def under(cls, spark: SparkSession, job: str, tag: str) -> "StreamPaths":
        root = storage_root(spark)
        return cls(f"{root}/streams/{job}/{tag}/_checkpoint", f"streams/{job}/{tag}/state")


def file_stream(spark: SparkSession, folder: str, pattern: str, schema, max_files: int = 100) -> DataFrame:
    """Stream of the Parquet files, or folders of part files, in ``folder`` whose names match ``pattern``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(f"{folder.rstrip('/')}/{pattern}")
    )


def _applied_batch(store: ManagedTable) -> int:
    """Id of the last micro-batch recorded in the table's newest commit (-1 if none)."""
    record = store.current()
    note = (record or {}).get("note") or ""
    if not note.startswith("batch="):
        return -1
    return int(note.split(";")[0].split("=")[1])


def append_batch(store: ManagedTable, batch: DataFrame, keys, batch_id: int, compact_after: int = 8) -> bool:
    """Append a micro-batch (newest row per key) as a delta; False when it was already applied.

    The write costs the size of the batch.  After ``compact_after`` deltas
    the table is folded into a new base, which keeps reads bounded.
    """
    if _applied_batch(store) >= batch_id:
        return False
    store.append(latest_by_key(batch, keys), note=f"batch={batch_id}", one_row_per=keys)
    if store.delta_count() >= compact_after:
        store.compact(keys, "lastmodifieddate", note=f"batch={batch_id};compacted")
    return True


def run_posting_upsert(spark: SparkSession, source_folder: str, pattern: str = "gl_posting*.parquet",
                       tag: str = "default", max_files: int = 100) -> ManagedTable:
    """Process every available posting file once; returns the current-state table.

    Read it with ``read_current`` (newest row per key over base and deltas).
    """
    schema = spark.read.option("mergeSchema", "true").parquet(f"{source_folder.rstrip('/')}/{pattern}").schema
    paths = StreamPaths.under(spark, "posting_upsert", tag)
    store = ManagedTable.named(spark, paths.state_name, area="state")
    keys = NATURAL_KEYS["gl_posting"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_batch(store, batch, keys, batch_id)

    query = (
        file_stream(spark, source_folder, pattern, schema, max_files)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def _tag(folder: str) -> str:
    import hashlib

    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


KEYS = NATURAL_KEYS["gl_posting"]


def gl_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of posting lines kept up to date from the arriving posting files."""
    store = run_posting_upsert(spark, folder, "gl_posting*.parquet", tag=_tag(folder))
    return store.read_current(KEYS, "lastmodifieddate", few_per_key=True)


def posted_totals_from(state: DataFrame) -> DataFrame:
    """Posted amount and line count per account over current posting lines."""
    posted = state.where(F.col("posting") == "T")
    return posted.groupBy("account").agg(
        F.coalesce(F.sum(money("amount")), F.lit(0)).cast(TOTAL_TYPE).alias("posted_amount"),
        F.count(F.lit(1)).alias("posted_lines"),
    )


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    posted = rows.where(F.col("posting") == "T")
    return posted.select(
        "account",
        (F.coalesce(money("amount"), F.lit(0)) * F.lit(sign)).cast(TOTAL_TYPE).alias("amount"),
        F.lit(sign).cast("bigint").alias("lines"),
    )


def totals_delta(state: ManagedTable, batch: DataFrame) -> DataFrame:
    """Change of the per-account totals caused by a batch of posting versions.

    For the keys the batch touches: the current version before the batch
    (looked up in the state with a semi join on those keys only) leaves its
    account; the current version after the batch enters its account.  A
    version older than the stored one, or an exact repeat, changes nothing.
    """
    new = latest_by_key(batch, KEYS)
    if state.exists():
        touched = new.select(*KEYS)
        prev = latest_by_key(state.read().join(touched, list(KEYS), "left_semi"), KEYS)
        after = latest_by_key(prev.unionByName(new), KEYS)
        moves = _contributions(prev, -1).unionByName(_contributions(after, 1))
    else:
        moves = _contributions(new, 1)
    return moves.groupBy("account").agg(F.sum("amount").alias("amount"), F.sum("lines").alias("lines"))


def apply_totals_batch(state: ManagedTable, totals: ManagedTable, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch to the totals, then to the posting state; each step at most once."""
    if _applied_batch(totals) < batch_id:
        delta = totals_delta(state, batch)
        merged = delta if not totals.exists() else totals.read().select(
            "account", F.col("posted_amount").alias("amount"), F.col("posted_lines").alias("lines")
        ).unionByName(delta)
        new_totals = merged.groupBy("account").agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_TYPE).alias("posted_amount"),
            F.sum("lines").cast("bigint").alias("posted_lines"),
        ).where(F.col("posted_lines") > 0)
        totals.publish(new_totals, note=f"batch={batch_id}")
    append_batch(state, batch, KEYS, batch_id)


def run_posted_totals(spark: SparkSession, source_folder: str, pattern: str = "gl_posting*.parquet",
                      tag: str = "default", max_files: int = 100) -> ManagedTable:
    """Keep per-account posted totals current from the stream of posting changes.

    Per batch: compute the totals' change from the touched keys only, publish
    the (account-sized) totals with the batch id, then append the batch to the
    posting state.  A version that moves a line to another account or unposts
    it leaves the old account's total.  Replayed batches are recognised by
    the batch id on each table and skipped, so a crash between the two writes
    neither loses nor doubles a batch.
    """
    schema = spark.read.option("mergeSchema", "true").parquet(f"{source_folder.rstrip('/')}/{pattern}").schema
    paths = StreamPaths.under(spark, "posted_totals", tag)
    state = ManagedTable.named(spark, paths.state_name, area="state")
    totals = ManagedTable.named(spark, paths.state_name + "_totals", area="state")

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_totals_batch(state, totals, batch, batch_id)

    query = (
        file_stream(spark, source_folder, pattern, schema, max_files)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return totals


def ledger_stream_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Posted totals per account maintained from the posting change stream."""
    return run_posted_totals(spark, folder, "gl_posting*.parquet", tag=_tag(folder)).read()


# Reference SQL (DuckDB) for the final state of both streams over a whole table.
CURRENT_POSTING_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY "transaction", transactionline, accountingbook ORDER BY lastmodifieddate DESC) AS rn
  FROM gl_posting) WHERE rn = 1
"""

POSTED_TOTALS_SQL = r"""
WITH cur AS (""" + CURRENT_POSTING_SQL + r""")
SELECT account,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(replace(trim(amount), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?')
                     THEN TRY_CAST(replace(trim(amount), ',', '') AS DECIMAL(18,2)) END), 0) AS DECIMAL(38,2)) AS posted_amount,
       count(*) AS posted_lines
FROM cur WHERE posting = 'T' GROUP BY account
"""
