"""Sync jobs: pulls, current-state merges, full replaces, watermarks and freshness.

State lives below the session's shared storage folder: one managed table per
synced table (versioned, published atomically) and an append-only watermark
log.  Every step is re-runnable: a merge keeps the newest version per key,
so re-reading rows at or after a watermark changes nothing, and a run that
stops before its watermark row is written simply reads the same rows again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fincairn.functions import iso_date, money, text_date, ts_literal
from fincairn.functions.names import unprefixed_name
from fincairn.operators.current import MODIFIED_COLUMN, NATURAL_KEYS, by_versions, latest_of_parts
from fincairn.session import storage_root
from fincairn.sources.managed import ManagedTable, append_log
from fincairn.sources.tables import LEDGER_TABLES, Tables

WATERMARK_SCHEMA = (
    "source string, profile string, table_name string, synced_at timestamp_ntz, row_count bigint, "
    "mode string, ok boolean, error string, seconds double"
)
# The stored log of this library's own syncs adds the lower bound the next run reads from.
OWN_LOG_SCHEMA = WATERMARK_SCHEMA + ", next_watermark timestamp_ntz"


def _dedup_log(log: DataFrame) -> DataFrame:
    return log.dropDuplicates()


def sync_run_summary_from(log: DataFrame) -> DataFrame:
    """Runs, failures, rows moved, last success and last error per synced table."""
    rows = _dedup_log(log)
    return rows.groupBy("source", "profile", "table_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("row_count"))), F.lit(0)).cast("bigint").alias("rows_synced"),
        F.sum("seconds").alias("total_seconds"),
        F.max(F.when(F.col("ok"), F.col("synced_at"))).alias("last_success"),
        F.max(F.when(~F.col("ok"), F.struct("synced_at", "error"))).getField("error").alias("last_error"),
    )


def sync_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the sync history per (source, profile, table)."""
    return sync_run_summary_from(Tables(spark, folder).sync_watermark_log)


def latest_watermark_from(log: DataFrame) -> DataFrame:
    """Time and row count of the latest successful sync of every table."""
    ok = log.where(F.col("ok"))
    latest = ok.groupBy("source", "profile", "table_name").agg(F.max(F.struct("synced_at", "row_count")).alias("w"))
    return latest.select("source", "profile", "table_name", F.col("w.synced_at").alias("last_sync"), F.col("w.row_count").alias("row_count"))


def latest_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Current watermark of every synced table."""
    return latest_watermark_from(Tables(spark, folder).sync_watermark_log)


def freshness_from(
    spark: SparkSession,
    log: DataFrame,
    wanted: Sequence[str],
    as_of: dt.datetime,
    threshold: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Fresh, stale or missing for the tables a report needs.

    A wanted name finds its watermark by exact table name, else (for a
    managed name ``prefix__rest``) by the source name ``rest`` with ``__`` as
    ``.``.  Status is missing if any name has no watermark, else fresh when
    the oldest watermark is within ``threshold`` of ``as_of``.
    """
    marks = log.where(F.col("ok")).groupBy("table_name").agg(F.max("synced_at").alias("synced_at"))
    names = spark.createDataFrame([(w, unprefixed_name(w)) for w in wanted], "wanted string, alt string")
    exact = marks.select(F.col("table_name").alias("wanted"), F.col("synced_at").alias("exact_at"))
    alt = marks.select(F.col("table_name").alias("alt"), F.col("synced_at").alias("alt_at"))
    found = names.join(exact, "wanted", "left").join(alt, "alt", "left").select(
        "wanted", F.coalesce("exact_at", "alt_at").alias("synced_at")
    )
    summary = found.agg(
        F.count(F.when(F.col("synced_at").isNull(), F.lit(1))).alias("missing_tables"),
        F.min("synced_at").alias("oldest_sync"),
        F.max("synced_at").alias("newest_sync"),
    )
    limit = ts_literal(as_of - threshold)
    status = (
        F.when(F.col("missing_tables") > 0, F.lit("missing"))
        .when(F.col("oldest_sync") >= limit, F.lit("fresh"))
        .otherwise(F.lit("stale"))
    )
    return summary.select(status.alias("status"), "missing_tables", "oldest_sync", "newest_sync")


def freshness(
    spark: SparkSession,
    folder: str,
    wanted: Sequence[str] = ("Transaction", "dbo.WaterFallT2", "nosuch"),
    as_of: dt.datetime = dt.datetime(2026, 1, 1),
    threshold: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Freshness of the tables a report needs, from their latest successful syncs."""
    return freshness_from(spark, Tables(spark, folder).sync_watermark_log, wanted, as_of, threshold)


def incremental_rows(df: DataFrame, watermark: dt.datetime | None, column: str = "lastmodifieddate") -> DataFrame:
    """Rows modified at or after the watermark (all rows without one)."""
    return df if watermark is None else df.where(F.col(column) >= ts_literal(watermark))


def state_area(spark: SparkSession, folder: str, area: str) -> str:
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{area}/{tag}"


class WatermarkLog:
    """Append-only watermark log of one consumer of this installation's tables.

    Each consumer (the current-state sync, a plain incremental reader) keeps
    its own log, because a watermark only means something together with the
    state its consumer stored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, consumer: str = "sync", source: str = "installation", profile: str = "default"
    ):
        self.spark = spark
        self.path = f"{storage_root(spark)}/{state_area(spark, folder, consumer)}/_watermarks"
        self.source = source
        self.profile = profile

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(OWN_LOG_SCHEMA).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], OWN_LOG_SCHEMA)

    def latest(self, table: str) -> dt.datetime | None:
        """The stored watermark of ``table``: the lower bound left by its newest successful run."""
        rows = (
            self.read()
            .where((F.col("table_name") == table) & F.col("ok") & (F.col("source") == self.source))
            .agg(F.max_by("next_watermark", "synced_at").alias("w"))
            .collect()
        )
        return rows[0]["w"] if rows else None

    def row(
        self,
        table: str,
        mark: dt.datetime | None,
        rows: int,
        mode: str,
        ok: bool,
        error: str | None,
        seconds: float,
        run_time: dt.datetime | None = None,
    ) -> tuple:
        """One log row: run time, rows read, mode, outcome, and the next lower bound ``mark``."""
        run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return (self.source, self.profile, table, run_time, rows, mode, ok, error, seconds, mark)

    def append_rows(self, rows: list[tuple]) -> None:
        """Append the rows of one run in a single small file."""
        if rows:
            append_log(self.spark, self.path, self.spark.createDataFrame(rows, OWN_LOG_SCHEMA))

    def append(self, table: str, mark: dt.datetime | None, rows: int, mode: str, ok: bool, error: str | None,
               seconds: float, run_time: dt.datetime | None = None) -> None:
        self.append_rows([self.row(table, mark, rows, mode, ok, error, seconds, run_time)])


def incremental_scan(spark: SparkSession, folder: str, watermark: dt.datetime | None = None) -> DataFrame:
    """Posting rows modified at or after ``watermark``; stores the next watermark.

    The next watermark is the greatest modification time returned (the old
    one when nothing is returned).  Rows equal to the watermark are read again
    by the next run; merges keyed on the natural key absorb them.
    """
    rows = incremental_rows(Tables(spark, folder).gl_posting, watermark)
    nxt = rows.agg(F.max("lastmodifieddate").alias("w"), F.count(F.lit(1)).alias("n")).collect()[0]
    log = WatermarkLog(spark, folder, consumer="scan")
    log.append("gl_posting", nxt["w"] or watermark, int(nxt["n"]), "incremental", True, None, 0.0)
    return rows


@dataclass
class TableStatus:
    table_name: str
    mode: str
    rows_read: int
    ok: bool
    error: str | None
    seconds: float
    version: int | None


STATUS_SCHEMA = "table_name string, mode string, rows_read bigint, ok boolean, error string, seconds double, version bigint"


def _current_table(spark: SparkSession, folder: str, table: str) -> ManagedTable:
    """The stored copy of a synced table.

    Full syncs publish the raw extract as a new base; incremental syncs append
    deltas; the current state is the newest row per key over both.  One table
    and one watermark log serve both modes, so they can be mixed freely.
    """
    return ManagedTable.named(spark, f"{state_area(spark, folder, 'sync')}/{table}")


def measured(rows: DataFrame, modified: str = MODIFIED_COLUMN) -> tuple[DataFrame, Observation]:
    """The rows, and their number and newest modification time, which the job that reads them fills in."""
    stats = Observation()
    return rows.observe(stats, F.max(modified).alias("newest"), F.count(F.lit(1)).alias("n")), stats


def sync_incremental(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str] = LEDGER_TABLES,
    watermarks: dict[str, dt.datetime | None] | None = None,
    compact_after: int = 8,
    run_time: dt.datetime | None = None,
) -> list[TableStatus]:
    """Merge rows changed since each table's watermark into its current-state table.

    Watermarks come from ``watermarks`` or else from the stored log (none =
    read everything).  Per table: read the changed rows, keep the newest per
    natural key among them, append them as a delta of the current-state table
    (a cost proportional to the change, not the table), then append the
    watermark row.  The state reads as the newest row per key over base and
    deltas; after ``compact_after`` deltas the newest ones are folded together.  A failing table is reported and the others still run.
    """
    log = WatermarkLog(spark, folder)
    src = Tables(spark, folder)
    out = []
    marks = []
    for table in tables:
        start = dt.datetime.now()
        keys = NATURAL_KEYS[table]
        try:
            w = watermarks[table] if watermarks is not None and table in watermarks else log.latest(table)
            landed = src.get(table)
            incoming = by_versions(landed, keys, src.size(table)) if w is None else [incremental_rows(landed, w)]
            parts, stats = zip(*map(measured, incoming))
            store = _current_table(spark, folder, table)
            version = store.append(latest_of_parts(parts, keys), note=f"incremental from {w}", one_row_per=keys)
            seen = [x.get for x in stats]
            newest, n = max((x["newest"] for x in seen if x.get("newest")), default=None), sum(x.get("n", 0) for x in seen)
            if store.delta_count() >= compact_after:
                version = store.compact()
            secs = (dt.datetime.now() - start).total_seconds()
            marks.append(log.row(table, newest or w, n, "incremental", True, None, secs, run_time))
            out.append(TableStatus(table, "incremental", n, True, None, secs, version))
        except Exception as exc:  # a failed table must not stop the others
            secs = (dt.datetime.now() - start).total_seconds()
            error = f"{type(exc).__name__}: {exc}"
            marks.append(log.row(table, None, 0, "incremental", False, error, secs, run_time))
            out.append(TableStatus(table, "incremental", 0, False, error, secs, None))
    # Watermark rows are written once the tables are stored; a run stopped
    # before this point reads the same rows again next time, which the
    # newest-row-per-key merge absorbs.
    log.append_rows(marks)
    return out


def raise_failures(statuses: Sequence[TableStatus]) -> None:
    """An error naming every table that failed, so that old rows never pass for new ones."""
    failed = [f"{s.table_name}: {s.error}" for s in statuses if not s.ok]
    if failed:
        raise RuntimeError("sync failed for " + "; ".join(failed))


def current_state(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The stored current state of a synced table (newest row per natural key)."""
    return _current_table(spark, folder, table).read_current(NATURAL_KEYS[table], "lastmodifieddate")


def gl_incremental_sync(
    spark: SparkSession,
    folder: str,
    watermarks: dict[str, dt.datetime | None] | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Incremental sync of the three GL tables; returns the stored posting-line state.

    Raises when a table failed, after the others are stored.
    """
    raise_failures(sync_incremental(spark, folder, LEDGER_TABLES, watermarks, run_time=run_time))
    return current_state(spark, folder, "gl_posting")


def sync_full(spark: SparkSession, folder: str, tables: Sequence[str] = LEDGER_TABLES) -> list[TableStatus]:
    """Replace each stored table with a full extract, published as a new version.

    Readers keep seeing the previous version until the commit; a failing
    table keeps its old version.
    """
    log = WatermarkLog(spark, folder)
    src = Tables(spark, folder)
    out = []
    marks = []
    for table in tables:
        start = dt.datetime.now()
        try:
            rows, stats = measured(src.get(table))
            store = _current_table(spark, folder, table)
            version = store.publish(rows, note="full")
            secs = (dt.datetime.now() - start).total_seconds()
            newest, n = stats.get.get("newest"), stats.get.get("n", 0)
            marks.append(log.row(table, newest, n, "full", True, None, secs))
            out.append(TableStatus(table, "full", n, True, None, secs, version))
        except Exception as exc:  # a failed table keeps its old version
            secs = (dt.datetime.now() - start).total_seconds()
            error = f"{type(exc).__name__}: {exc}"
            marks.append(log.row(table, None, 0, "full", False, error, secs))
            out.append(TableStatus(table, "full", 0, False, error, secs, None))
    log.append_rows(marks)
    return out


def gl_full_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Full replace of the stored GL tables; returns the stored posting lines.

    Raises when a table failed, after the others are stored.
    """
    raise_failures(sync_full(spark, folder))
    return _current_table(spark, folder, "gl_posting").read()


def status_frame(spark: SparkSession, statuses: list[TableStatus]) -> DataFrame:
    return spark.createDataFrame(
        [(s.table_name, s.mode, s.rows_read, s.ok, s.error, s.seconds, s.version) for s in statuses], STATUS_SCHEMA
    )


def staged_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current state of each GL table as a new version and report the switch.

    The new version (newest row per key over the source) is written to its own
    folder first; readers switch to it when its commit row is appended, so
    they see the old version or the new one, never a mix.  Returns one row per
    table with the version now current, the version it replaced and its rows.
    """
    rows = []
    src = Tables(spark, folder)
    for table in LEDGER_TABLES:
        store = _current_table(spark, folder, table)
        before = store.current()
        keys = NATURAL_KEYS[table]
        rows_now = latest_of_parts(by_versions(src.get(table), keys, src.size(table)), keys)
        version = store.publish(rows_now, note="staged publish", one_row_per=keys)
        now = store.current()
        rows.append((table, version, before["version"] if before else None, now["rows"], now["committed_at"]))
    return spark.createDataFrame(
        rows, "table_name string, version bigint, replaced_version bigint, rows bigint, committed_at timestamp"
    )


# Conversions of the typing step: (table, column, target type, kind).
TYPED_COLUMNS = (
    ("gl_posting", "amount", "decimal(18,2)", "money"),
    ("gl_posting", "debit", "decimal(18,2)", "money"),
    ("gl_posting", "credit", "decimal(18,2)", "money"),
    ("gl_transaction", "trandate", "date", "text_date"),
    ("gl_transaction", "exchangerate", "double", "double"),
    ("gl_txn_line", "quantity", "int", "int"),
    ("rcm_waterfall", "payments", "decimal(18,2)", "money"),
    ("rcm_waterfall", "charges", "decimal(18,2)", "money"),
    ("rcm_waterfall", "adjustments", "decimal(18,2)", "money"),
    ("rcm_waterfall", "paymentmonth", "date", "iso_date"),
    ("rcm_waterfall", "firstdos", "date", "iso_date"),
)


def converted(column: str, kind: str):
    c = F.col(column)
    if kind == "money":
        return money(c)
    if kind == "text_date":
        return text_date(c)
    if kind == "iso_date":
        return iso_date(c)
    if kind == "double":
        return F.trim(c).try_cast("double")
    if kind == "int":
        return F.trim(c).try_cast("int")
    raise ValueError(kind)


class TypedTable:
    """A landed table with the conversions of its text columns, given as (column, type name, kind)."""

    def __init__(self, name: str, landed: DataFrame, columns: Sequence[tuple[str, str, str]]):
        self.name, self.landed, self.columns = name, landed, columns
        self.empty = {c: F.col(c).isNull() | (F.trim(c) == "") for c, _, _ in columns}
        self.converts = {c: ~self.empty[c] & converted(c, k).isNotNull() for c, _, k in columns}

    def typed(self, landed: DataFrame | None = None) -> DataFrame:
        return (self.landed if landed is None else landed).withColumns({c: converted(c, k) for c, _, k in self.columns})

    def totals(self) -> list[Column]:
        """Aggregates over the landed rows from which ``counts`` are made."""
        found = [F.count(F.lit(1)).alias("_rows")]
        for c, _, _ in self.columns:
            found += [F.count(F.when(self.converts[c], 1)).alias(f"ok_{c}"), F.count(F.when(self.empty[c], 1)).alias(f"em_{c}")]
        return found

    def counts(self, totals: DataFrame) -> DataFrame:
        """One row per converted column from the one row of ``totals``."""
        return totals.select(F.inline(F.array(*(
            F.struct(
                F.lit(self.name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(t).alias("target_type"),
                F.col("_rows").alias("rows"), F.col(f"ok_{c}").alias("converted"), F.col(f"em_{c}").alias("empty"),
                (F.col("_rows") - F.col(f"ok_{c}") - F.col(f"em_{c}")).alias("rejected"),
            )
            for c, t, _ in self.columns
        ))))

    def rejected(self) -> DataFrame:
        """table_name, column_name and raw text of every value that is neither empty nor converts."""
        bad = {c: ~self.empty[c] & ~self.converts[c] for c, _, _ in self.columns}
        checks = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw"), x.alias("bad")) for c, x in bad.items()))
        rows = self.landed.where(reduce(Column.__or__, bad.values())).select(F.inline(F.filter(checks, lambda x: x["bad"])))
        return rows.select(F.lit(self.name).alias("table_name"), "column_name", "raw")


def typed_tables(tables: dict[str, DataFrame], spec=TYPED_COLUMNS) -> list[TypedTable]:
    """The landed tables for which ``spec`` names columns to convert."""
    columns = {n: [(c, t, k) for table, c, t, k in spec if table == n] for n in tables}
    return [TypedTable(n, tables[n], x) for n, x in columns.items() if x]


def typed_landing_from(tables: dict[str, DataFrame], spec=TYPED_COLUMNS) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Conversion counts per column, typed copy per table, and rejected values of the landed tables."""
    landed = typed_tables(tables, spec)
    counts = reduce(DataFrame.unionByName, (x.counts(x.landed.agg(*x.totals())) for x in landed))
    return counts, {x.name: x.typed() for x in landed}, reduce(DataFrame.unionByName, (x.rejected() for x in landed))


def typed_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Type the landed GL and revenue-cycle tables once; publish typed copies and quarantine.

    The counts are taken while the typed copy is written, and only tables with
    rejected values are read again for the quarantine.  Returns the conversion
    counts per converted column.
    """
    src = Tables(spark, folder)
    area = state_area(spark, folder, "typed")
    counts, rejected = [], []
    for table in typed_tables({n: src.get(n) for n in ("gl_posting", "gl_transaction", "gl_txn_line", "rcm_waterfall")}):
        seen = Observation()
        ManagedTable.named(spark, f"{area}/{table.name}").publish(table.typed(table.landed.observe(seen, *table.totals())), note="typed landing")
        names = ["_rows", *(f"{x}_{c}" for c, _, _ in table.columns for x in ("ok", "em"))]
        found = [seen.get.get(x, 0) for x in names]
        counts.append(table.counts(spark.createDataFrame([found], ", ".join(f"{x} bigint" for x in names))))
        if any(found[0] > ok + empty for ok, empty in zip(found[1::2], found[2::2])):
            rejected.append(table.rejected())
    nothing = spark.createDataFrame([], "table_name string, column_name string, raw string")
    ManagedTable.named(spark, f"{area}/_quarantine").publish(reduce(DataFrame.unionByName, rejected, nothing), note="rejected values")
    return reduce(DataFrame.unionByName, counts)


@dataclass(frozen=True)
class QuerySource:
    """A query's tables and where its user prefers to read them."""

    query: str
    tables: tuple[str, ...]
    preference: str = "auto"
    sources: int = 1
    live_available: bool = True


DEFAULT_CHOICES = (
    QuerySource("gl_overview", ("Transaction", "TransactionAccountingLine")),
    QuerySource("rcm_trend", ("dbo.WaterFallT2",), preference="prefer_local"),
    QuerySource("site_pl", ("Transaction", "dbo.IFSLocations"), sources=2),
    QuerySource("live_check", ("TransactionLine",), preference="prefer_remote"),
    QuerySource("offline", ("Account",), live_available=False),
)


def source_choice(
    spark: SparkSession,
    folder: str,
    specs: Sequence[QuerySource] = DEFAULT_CHOICES,
    as_of: dt.datetime = dt.datetime(2025, 12, 31),
    threshold: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Stored copy or live read per query, decided before any plan is built.

    Rules in order: several sources → stored; prefer_local → stored;
    prefer_remote → live; stale or missing stored copy → live; live source
    unavailable → stored; otherwise stored.  Freshness of each query's tables
    comes from the sync log on Spark; the per-query decision is a CASE chain.
    """
    log = Tables(spark, folder).sync_watermark_log
    marks = log.where(F.col("ok")).groupBy("table_name").agg(F.max("synced_at").alias("synced_at"))
    rows = [(s.query, t, s.preference, s.sources, s.live_available) for s in specs for t in s.tables]
    wanted = spark.createDataFrame(rows, "query string, table_name string, preference string, sources int, live_available boolean")
    joined = wanted.join(marks, "table_name", "left")
    per_query = joined.groupBy("query", "preference", "sources", "live_available").agg(
        F.min("synced_at").alias("oldest_sync"),
        F.count(F.when(F.col("synced_at").isNull(), 1)).alias("missing"),
    )
    limit = ts_literal(as_of - threshold)
    fresh = (F.col("missing") == 0) & (F.col("oldest_sync") >= limit)

    def pick(c: str, r: str):
        return F.struct(F.lit(c).alias("c"), F.lit(r).alias("r"))

    choice = (
        F.when(F.col("sources") > 1, pick("stored", "several sources"))
        .when(F.col("preference") == "prefer_local", pick("stored", "prefers stored copy"))
        .when(F.col("preference") == "prefer_remote", pick("live", "prefers live source"))
        .when(~fresh & F.col("live_available"), pick("live", "stored copy stale or missing"))
        .when(~F.col("live_available"), pick("stored", "live source failed"))
        .otherwise(pick("stored", "stored copy fresh"))
    )
    return per_query.select(
        "query", "preference", "oldest_sync",
        F.when(F.col("missing") > 0, "missing").when(fresh, "fresh").otherwise("stale").alias("freshness"),
        choice.getField("c").alias("choice"), choice.getField("r").alias("reason"),
    )


# Reference SQL (DuckDB) for the sync-log reports.
SYNC_RUN_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM sync_watermark_log)
SELECT source, profile, table_name, count(*) AS runs, count(*) FILTER (WHERE NOT ok) AS failed,
       CAST(coalesce(sum(row_count) FILTER (WHERE ok), 0) AS BIGINT) AS rows_synced, sum(seconds) AS total_seconds,
       max(synced_at) FILTER (WHERE ok) AS last_success, arg_max(error, synced_at) FILTER (WHERE NOT ok) AS last_error
FROM d GROUP BY source, profile, table_name
"""

LATEST_WATERMARK_SQL = """
SELECT source, profile, table_name, max(synced_at) AS last_sync, arg_max(row_count, synced_at) AS row_count
FROM sync_watermark_log WHERE ok GROUP BY source, profile, table_name
"""


INCREMENTAL_SCAN_SQL = "SELECT * FROM gl_posting"

CURRENT_POSTING_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY "transaction", transactionline, accountingbook ORDER BY lastmodifieddate DESC) AS rn
  FROM gl_posting) WHERE rn = 1
"""

FULL_SYNC_SQL = "SELECT * FROM gl_posting"


TYPED_LANDING_SQL = r"""
WITH c AS (
SELECT 'gl_posting' AS table_name, 'amount' AS column_name, 'decimal(18,2)' AS target_type, count(*) AS rows,
  count(*) FILTER (WHERE NOT (amount IS NULL OR trim(amount) = '') AND (CASE WHEN regexp_full_match(replace(trim(amount), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(replace(trim(amount), ',', '') AS DECIMAL(18,2)) END) IS NOT NULL) AS converted,
  count(*) FILTER (WHERE amount IS NULL OR trim(amount) = '') AS empty FROM gl_posting
UNION ALL SELECT 'gl_posting' AS table_name, 'debit' AS column_name, 'decimal(18,2)' AS target_type, count(*) AS rows,
  count(*) FILTER (WHERE NOT (debit IS NULL OR trim(debit) = '') AND (CASE WHEN regexp_full_match(replace(trim(debit), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(replace(trim(debit), ',', '') AS DECIMAL(18,2)) END) IS NOT NULL) AS converted,
  count(*) FILTER (WHERE debit IS NULL OR trim(debit) = '') AS empty FROM gl_posting
UNION ALL SELECT 'gl_posting' AS table_name, 'credit' AS column_name, 'decimal(18,2)' AS target_type, count(*) AS rows,
  count(*) FILTER (WHERE NOT (credit IS NULL OR trim(credit) = '') AND (CASE WHEN regexp_full_match(replace(trim(credit), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(replace(trim(credit), ',', '') AS DECIMAL(18,2)) END) IS NOT NULL) AS converted,
  count(*) FILTER (WHERE credit IS NULL OR trim(credit) = '') AS empty FROM gl_posting
UNION ALL SELECT 'rcm_waterfall' AS table_name, 'payments' AS column_name, 'decimal(18,2)' AS target_type, count(*) AS rows,
  count(*) FILTER (WHERE NOT (payments IS NULL OR trim(payments) = '') AND (CASE WHEN regexp_full_match(replace(trim(payments), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(replace(trim(payments), ',', '') AS DECIMAL(18,2)) END) IS NOT NULL) AS converted,
  count(*) FILTER (WHERE payments IS NULL OR trim(payments) = '') AS empty FROM rcm_waterfall
UNION ALL SELECT 'rcm_waterfall' AS table_name, 'charges' AS column_name, 'decimal(18,2)' AS target_type, count(*) AS rows,
  count(*) FILTER (WHERE NOT (charges IS NULL OR trim(charges) = '') AND (CASE WHEN regexp_full_match(replace(trim(charges), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(replace(trim(charges), ',', '') AS DECIMAL(18,2)) END) IS NOT NULL) AS converted,
  count(*) FILTER (WHERE charges IS NULL OR trim(charges) = '') AS empty FROM rcm_waterfall
UNION ALL SELECT 'rcm_waterfall' AS table_name, 'adjustments' AS column_name, 'decimal(18,2)' AS target_type, count(*) AS rows,
  count(*) FILTER (WHERE NOT (adjustments IS NULL OR trim(adjustments) = '') AND (CASE WHEN regexp_full_match(replace(trim(adjustments), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(replace(trim(adjustments), ',', '') AS DECIMAL(18,2)) END) IS NOT NULL) AS converted,
  count(*) FILTER (WHERE adjustments IS NULL OR trim(adjustments) = '') AS empty FROM rcm_waterfall
UNION ALL SELECT 'gl_transaction', 'trandate', 'date', count(*),
  count(*) FILTER (WHERE NOT (trandate IS NULL OR trim(trandate) = '') AND (CASE WHEN regexp_full_match(trandate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trandate, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(trandate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trandate, '%m/%d/%Y') AS DATE) END) IS NOT NULL),
  count(*) FILTER (WHERE trandate IS NULL OR trim(trandate) = '') FROM gl_transaction
UNION ALL SELECT 'gl_transaction', 'exchangerate', 'double', count(*),
  count(*) FILTER (WHERE NOT (exchangerate IS NULL OR trim(exchangerate) = '') AND TRY_CAST(trim(exchangerate) AS DOUBLE) IS NOT NULL),
  count(*) FILTER (WHERE exchangerate IS NULL OR trim(exchangerate) = '') FROM gl_transaction
UNION ALL SELECT 'gl_txn_line', 'quantity', 'int', count(*),
  count(*) FILTER (WHERE NOT (quantity IS NULL OR trim(quantity) = '') AND TRY_CAST(trim(quantity) AS INTEGER) IS NOT NULL),
  count(*) FILTER (WHERE quantity IS NULL OR trim(quantity) = '') FROM gl_txn_line
UNION ALL SELECT 'rcm_waterfall', 'paymentmonth', 'date', count(*),
  count(*) FILTER (WHERE NOT (paymentmonth IS NULL OR trim(paymentmonth) = '') AND regexp_full_match(paymentmonth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(paymentmonth, '%Y-%m-%d') IS NOT NULL),
  count(*) FILTER (WHERE paymentmonth IS NULL OR trim(paymentmonth) = '') FROM rcm_waterfall
UNION ALL SELECT 'rcm_waterfall', 'firstdos', 'date', count(*),
  count(*) FILTER (WHERE NOT (firstdos IS NULL OR trim(firstdos) = '') AND regexp_full_match(firstdos, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(firstdos, '%Y-%m-%d') IS NOT NULL),
  count(*) FILTER (WHERE firstdos IS NULL OR trim(firstdos) = '') FROM rcm_waterfall)
SELECT table_name, column_name, target_type, rows, converted, empty, rows - converted - empty AS rejected FROM c
"""

FRESHNESS_SQL = """
WITH marks AS (SELECT table_name, max(synced_at) AS synced_at FROM sync_watermark_log WHERE ok GROUP BY 1),
wanted(name) AS (VALUES ('Transaction'), ('dbo.WaterFallT2'), ('nosuch')),
found AS (SELECT w.name, m.synced_at FROM wanted w LEFT JOIN marks m ON m.table_name = w.name),
s AS (SELECT count(*) FILTER (WHERE synced_at IS NULL) AS missing_tables, min(synced_at) AS oldest_sync,
             max(synced_at) AS newest_sync FROM found)
SELECT CASE WHEN missing_tables > 0 THEN 'missing'
            WHEN oldest_sync >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 1 HOUR THEN 'fresh' ELSE 'stale' END AS status,
       missing_tables, oldest_sync, newest_sync
FROM s
"""
