"""Understanding an installation: catalogue, profiles, flags, dimensions and links.

These jobs feed the mapping screens and the guided hub set-up.  Each reads
whole tables and runs as aggregations and joins on Spark; only schema facts
(column names and types) are read on the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fincairn.functions import TRANSFORMS, apply_transform
from fincairn.operators.catalog import (
    catalog_rows,
    namespaced_names_from,
    pending_classes_from,
    schema_diff_from,
)
from fincairn.operators.current import current_rows
from fincairn.operators.links import Link, join_link, matched_flag, one_row_per_key
from fincairn.operators.profile import (
    column_profile_approx_from,
    column_profile_from,
    detect_dimensions_from,
    detect_flags_from,
    detect_rollups_from,
    table_classes_from,
    unpivot_text,
)
from fincairn.operators.sketches import column_sketches, shared
from fincairn.plans.stored_tables import move_to_managed_names
from fincairn.plans.sync import state_area
from fincairn.sources.managed import ManagedTable
from fincairn.sources.tables import INSTALLATION_TABLES, Tables


def _tables(spark: SparkSession, folder: str, names: Sequence[str]) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {n: t.get(n) for n in names}


def catalogue(spark: SparkSession, folder: str, source: str = "installation") -> ManagedTable:
    """The stored catalogue of a source of this installation."""
    return ManagedTable.named(spark, f"{state_area(spark, folder, 'catalog')}/{source}")


def catalog_columns(spark: SparkSession, folder: str, source: str = "installation") -> DataFrame:
    """Crawl the registered tables into catalogue rows and replace the stored catalogue.

    The crawl is published as a new version of the managed catalogue table
    for ``source``; the returned rows are the published version.
    """
    store = catalogue(spark, folder, source)
    store.publish(catalog_rows(spark, _tables(spark, folder, INSTALLATION_TABLES)), note="full crawl")
    return store.read()


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Changes between consecutive schema crawls of each source."""
    return schema_diff_from(Tables(spark, folder).catalog_column_snapshot)


def pending_classes(spark: SparkSession, folder: str) -> DataFrame:
    """New tables and columns still awaiting a business classification."""
    return pending_classes_from(Tables(spark, folder).catalog_column_snapshot)


def namespaced_names(spark: SparkSession, folder: str) -> DataFrame:
    """Managed names (connection prefix + raw name) of the latest crawl's tables.

    Tables of this installation that are still stored under their raw names
    move to the managed ones.
    """
    names = namespaced_names_from(Tables(spark, folder).catalog_column_snapshot)
    move_to_managed_names(spark, state_area(spark, folder, "tables"), names)
    return names


def column_profile(spark: SparkSession, folder: str, table: str = "ref_site") -> DataFrame:
    """Type, distinct and null counts and sample values of every column of ``table``."""
    return column_profile_from(Tables(spark, folder).get(table))


def column_profile_approx(spark: SparkSession, folder: str, table: str = "gl_posting") -> DataFrame:
    """Profile with HyperLogLog distinct estimates, for very large tables."""
    return column_profile_approx_from(Tables(spark, folder).get(table))


def table_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Reference or fact class of every registered table by row count."""
    return table_classes_from(_tables(spark, folder, INSTALLATION_TABLES))


DIMENSION_CANDIDATES = (
    "ledger_account",
    "org_subsidiary",
    "org_location",
    "ref_site",
    "coa_map",
    "gl_posting",
    "gl_transaction",
    "gl_txn_line",
    "rcm_waterfall",
    "plan_budget",
)


def detect_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension tables: small, with an id and a label column; hierarchical with a parent."""
    return detect_dimensions_from(_tables(spark, folder, DIMENSION_CANDIDATES))


FLAG_TABLES = ("ref_site", "ledger_account", "org_subsidiary", "org_location")


def detect_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Binary flag columns of the reference tables, classified."""
    return detect_flags_from(_tables(spark, folder, FLAG_TABLES))


def detect_rollups(
    spark: SparkSession, folder: str, table: str = "ref_site", id_column: str = "locationid", label_column: str = "locationname"
) -> DataFrame:
    """Grouping columns of a reference table (2 to 50 distinct values)."""
    return detect_rollups_from(Tables(spark, folder).get(table), id_column, label_column)


# Declared links of the installation: fact column -> reference key, with key transform.
DECLARED_LINKS = (
    Link("account", "gl_posting", "account", "ledger_account", "id"),
    Link("location", "gl_txn_line", "location", "org_location", "id"),
    Link("subsidiary", "gl_txn_line", "subsidiary", "org_subsidiary", "id"),
    Link("site", "gl_txn_line", "location", "ref_site", "locationid", "add_L"),
    Link("rcm_site", "rcm_waterfall", "division", "ref_site", "locationid", "add_prefix:L"),
)

HUB_LINK = Link("rcm_site", "rcm_waterfall", "division", "ref_site", "locationid", "add_prefix:L", "left")


def hub_join(spark: SparkSession, folder: str) -> DataFrame:
    """Site-hub attributes on every revenue-cycle row through the declared link."""
    t = Tables(spark, folder)
    hub = one_row_per_key(t.ref_site, "locationid", prefer=["grouprollup", "locationname"])
    facts = t.rcm_waterfall.select("waterfall_id", "division")
    joined = join_link(facts, hub, HUB_LINK, ["locationid", "locationname", "grouprollup", "state"])
    return joined.select("waterfall_id", "locationid", "locationname", "grouprollup", "state")


# Link declared between lines and locations; it can be looked up from either table.
LOCATION_LINK = Link("location", "gl_txn_line", "location", "org_location", "id", "raw", "left")


def link_join(spark: SparkSession, folder: str, from_table: str = "gl_txn_line") -> DataFrame:
    """Current transaction lines with their location through the declared link.

    Looked up from the line side the link keeps every line; a location that
    is null or unknown leaves the location columns null.
    """
    t = Tables(spark, folder)
    link = LOCATION_LINK.seen_from(from_table)
    lines = current_rows(t.gl_txn_line, "gl_txn_line").select("transaction", "id", "location")
    locs = one_row_per_key(t.org_location, "id").select(
        "id", F.col("name").alias("location_name"), F.col("subsidiary").alias("location_subsidiary")
    )
    if link.fact_table == "gl_txn_line":
        joined = join_link(lines, locs, link, ["location_name", "location_subsidiary"])
    else:
        joined = join_link(locs, lines, link, ["transaction", "id", "location"])
    return joined.select("transaction", "id", "location", "location_name", "location_subsidiary")


def link_coverage(spark: SparkSession, folder: str, links: Sequence[Link] = DECLARED_LINKS) -> DataFrame:
    """Per declared link: fact rows, rows whose key finds a reference row, and the percentage."""
    t = Tables(spark, folder)
    frames = []
    for link in links:
        fact = t.get(link.fact_table).select(link.fact_column)
        flagged = matched_flag(fact, t.get(link.ref_table), link)
        frames.append(
            flagged.agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count(F.when(F.col("_matched"), F.lit(1))).alias("matched_rows"),
            ).select(F.lit(link.name).alias("link"), "total_rows", "matched_rows")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    pct = F.when(
        F.col("total_rows") > 0,
        F.round(F.col("matched_rows").cast("decimal(38,6)") * 100 / F.col("total_rows"), 1).cast("double"),
    ).otherwise(F.lit(0.0))
    return out.select("link", "total_rows", "matched_rows", pct.alias("percent"))


OVERLAP_TABLES = (
    "rcm_waterfall",
    "gl_posting",
    "gl_transaction",
    "gl_txn_line",
    "ledger_account",
    "org_subsidiary",
    "org_location",
    "ref_site",
    "coa_map",
    "plan_budget",
)


def value_overlap_from(
    source_values: DataFrame,
    targets: dict[str, DataFrame],
    min_rate: float = 0.1,
    top: int | None = 20,
) -> DataFrame:
    """Rank target columns by containment of the transformed source values.

    ``source_values`` has one column ``value`` (text).  Every transform of the
    distinct source values is joined to the distinct values of each target
    column, so a value that fills a column meets the join once.  ``top`` None
    keeps every column.
    """
    src = source_values.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    variants = src.select(
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("t_ord"), F.lit(name).alias("transform"), apply_transform(F.col("value"), name).alias("tval"))
                      for i, name in enumerate(TRANSFORMS)])
        )
    ).where(F.col("tval").isNotNull())
    variants = variants.distinct()
    sizes = variants.groupBy("t_ord", "transform").agg(F.count(F.lit(1)).alias("n_values"))

    target_rows = None
    for name, df in targets.items():
        u = unpivot_text(df, label=name)
        target_rows = u if target_rows is None else target_rows.unionByName(u)
    target_rows = target_rows.where(F.col("value").isNotNull() & (F.col("value") != ""))
    target_rows = target_rows.select("table_name", "column_name", "value").distinct()
    hits = target_rows.join(variants, target_rows["value"] == variants["tval"], "inner")
    counts = hits.groupBy("table_name", "column_name", "t_ord", "transform").agg(F.count(F.lit(1)).alias("hits"))
    rated = counts.join(sizes, ["t_ord", "transform"], "inner").withColumn("rate", F.col("hits") / F.col("n_values"))
    best_w = Window.partitionBy("table_name", "column_name").orderBy(F.col("rate").desc(), "t_ord")
    best = rated.withColumn("rk", F.row_number().over(best_w)).where((F.col("rk") == 1) & (F.col("rate") >= min_rate))
    ranked = best.orderBy(F.col("rate").desc(), "table_name", "column_name")
    if top is not None:
        ranked = ranked.limit(top)
    pct = F.round((F.col("hits").cast("decimal(38,10)") * 100) / F.col("n_values"), 1).cast("double")
    return ranked.select(
        F.col("table_name").alias("target_table"),
        F.col("column_name").alias("target_column"),
        "transform",
        pct.alias("match_rate"),
    )


def value_overlap_links(
    spark: SparkSession, folder: str, source_table: str = "rcm_waterfall", source_column: str = "division"
) -> DataFrame:
    """Columns of other tables that hold the chosen column's values, best transform first."""
    t = Tables(spark, folder)
    src = t.get(source_table).select(F.col(source_column).cast("string").alias("value"))
    targets = {n: t.get(n) for n in OVERLAP_TABLES if n != source_table}
    return value_overlap_from(src, targets)


SKETCHED_TABLES = ("rcm_waterfall", "gl_posting", "gl_transaction", "gl_txn_line", "ledger_account", "org_location", "ref_site")


def value_overlap_sketched_from(source_values: DataFrame, targets: dict[str, DataFrame], min_rate: float = 0.1, top: int = 20) -> DataFrame:
    """Estimated containment of the transformed source values in every target column, best transform first.

    Each table is read once and leaves one sketch of fixed size for each
    column; values are neither shuffled nor joined.
    """
    value = F.col("value")
    variants = column_sketches(source_values, {name: apply_transform(value, name) for name in TRANSFORMS})
    order = F.array_position(F.array(*map(F.lit, TRANSFORMS)), F.col("transform"))
    variants = variants.select(F.col("column_name").alias("transform"), F.col("sketch").alias("wanted"), F.theta_sketch_estimate("sketch").alias("n")).where("n > 0")
    sketches = reduce(DataFrame.unionByName, (
        column_sketches(df, {c: F.col(f"`{c}`") for c in df.columns}).select(F.lit(name).alias("table_name"), "column_name", "sketch") for name, df in targets.items()
    ))
    # One row a column, with the few transforms as a list in it.
    asked = variants.agg(F.collect_list(F.struct(order.alias("t_ord"), "transform", "wanted", "n")).alias("asked"))
    rated = sketches.withColumn("one", F.lit(1)).join(asked.withColumn("one", F.lit(1)), "one").select("table_name", "column_name", "sketch", F.inline("asked"))
    rated = rated.withColumn("rate", F.least(F.lit(1.0), shared("sketch", "wanted") / F.col("n")))
    best = rated.groupBy("table_name", "column_name").agg(F.max(F.struct("rate", -F.col("t_ord"), "transform")).alias("best"))
    ranked = best.where(F.col("best.rate") >= min_rate).orderBy(F.desc("best.rate"), "table_name", "column_name").limit(top)
    return ranked.select(
        F.col("table_name").alias("target_table"), F.col("column_name").alias("target_column"), "best.transform", F.round(F.col("best.rate") * 100, 1).alias("match_rate")
    )


def value_overlap_links_sampled(spark: SparkSession, folder: str, source_table: str = "rcm_waterfall", source_column: str = "division") -> DataFrame:
    """Link discovery on very large columns, from sketches of their values."""
    t = Tables(spark, folder)
    src = t.get(source_table).select(F.col(source_column).cast("string").alias("value"))
    return value_overlap_sketched_from(src, {n: t.get(n) for n in SKETCHED_TABLES if n != source_table})


def _name_frame(spark: SparkSession, columns: Sequence[str], alias: str) -> DataFrame:
    return spark.createDataFrame([(c,) for c in columns], f"{alias} string")


def suggest_links_from(spark: SparkSession, source_cols: Sequence[str], target_cols: Sequence[str]) -> DataFrame:
    """Name-based link suggestions without pairing every column with every other.

    'high' pairs are an equi-join on the lower-cased names.  'medium' pairs
    (one name contains the other) are equi-joins of each name with every
    substring of the other side's names, so only containing pairs are ever
    produced.
    """
    src = _name_frame(spark, source_cols, "source_column").withColumn("s", F.lower("source_column"))
    tgt = _name_frame(spark, target_cols, "target_column").withColumn("t", F.lower("target_column"))

    def substrings(df, col, name):
        n = F.length(col)
        starts = F.sequence(F.lit(1), n)
        subs = F.flatten(F.transform(starts, lambda i: F.transform(F.sequence(F.lit(1), n - i + 1), lambda ln: F.substring(col, i, ln))))
        return df.select("*", F.explode(F.array_distinct(subs)).alias(name))

    high = src.join(tgt, src["s"] == tgt["t"], "inner").select("source_column", "target_column", F.lit("high").alias("confidence"))
    long_src = src.where(F.length("source_column") > 2)
    s_contains_t = substrings(long_src, F.col("s"), "piece").join(tgt, F.col("piece") == F.col("t"), "inner")
    t_contains_s = substrings(tgt, F.col("t"), "piece").join(long_src, F.col("piece") == F.col("s"), "inner")
    medium = s_contains_t.select("source_column", "target_column").unionByName(
        t_contains_s.select("source_column", "target_column")
    ).distinct().join(high.select("source_column", "target_column"), ["source_column", "target_column"], "left_anti")
    return high.unionByName(medium.withColumn("confidence", F.lit("medium")))


def suggest_links_by_name(
    spark: SparkSession, folder: str, source_table: str = "gl_txn_line", target_table: str = "org_location"
) -> DataFrame:
    """Join proposals between two tables whose column names match or contain one another."""
    t = Tables(spark, folder)
    return suggest_links_from(spark, t.get(source_table).columns, t.get(target_table).columns)


def hub_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Guided hub set-up: table classes, rollup and flag columns of the hub, proposed links.

    Returns one row per finding: ``step`` (table_class, rollup, flag, link),
    the table and column concerned, and a detail text.
    """
    t = Tables(spark, folder)
    names = ("ref_site", "gl_txn_line", "rcm_waterfall", "org_location")
    classes = table_classes_from({n: t.get(n) for n in names}).select(
        F.lit("table_class").alias("step"), "table_name", F.lit(None).cast("string").alias("column_name"),
        F.concat_ws(" ", "class", F.col("row_count").cast("string"), F.lit("rows")).alias("detail"),
    )
    rollups = detect_rollups_from(t.ref_site, "locationid", "locationname").select(
        F.lit("rollup").alias("step"), F.lit("ref_site").alias("table_name"), "column_name",
        F.concat(F.col("distinct_count").cast("string"), F.lit(" values")).alias("detail"),
    )
    flags = detect_flags_from({"ref_site": t.ref_site}).select(
        F.lit("flag").alias("step"), "table_name", "column_name", F.col("flag_type").alias("detail"),
    )
    src = t.ref_site.select(F.col("locationid").cast("string").alias("value"))
    links = value_overlap_from(src, {n: t.get(n) for n in names if n != "ref_site"}, top=None).select(
        F.lit("link").alias("step"), F.col("target_table").alias("table_name"), F.col("target_column").alias("column_name"),
        F.concat(F.col("transform"), F.lit(" "), F.col("match_rate").cast("string"), F.lit("%")).alias("detail"),
    )
    return classes.unionByName(rollups).unionByName(flags).unionByName(links)


# Reference SQL (DuckDB) for link joins, coverage and catalogue facts.
HUB_JOIN_SQL = """
WITH hub AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY locationid
      ORDER BY grouprollup ASC NULLS LAST, locationname ASC NULLS LAST, state) AS hn
    FROM ref_site) WHERE hn = 1)
SELECT r.waterfall_id, h.locationid, h.locationname, h.grouprollup, h.state
FROM rcm_waterfall r LEFT JOIN hub h ON h.locationid = 'L' || r.division
"""

LINK_JOIN_SQL = """
WITH line_cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "transaction", id ORDER BY lastmodifieddate DESC) AS rn
    FROM gl_txn_line) WHERE rn = 1)
SELECT l."transaction", l.id, l.location, o.name AS location_name, o.subsidiary AS location_subsidiary
FROM line_cur l LEFT JOIN org_location o ON CAST(o.id AS VARCHAR) = CAST(l.location AS VARCHAR)
"""

LINK_COVERAGE_SQL = """
WITH c AS (
  SELECT 'account' AS link, count(*) AS total_rows,
         count(*) FILTER (WHERE CAST(account AS VARCHAR) IN (SELECT CAST(id AS VARCHAR) FROM ledger_account)) AS matched_rows
  FROM gl_posting
  UNION ALL SELECT 'location', count(*),
         count(*) FILTER (WHERE CAST(location AS VARCHAR) IN (SELECT CAST(id AS VARCHAR) FROM org_location)) FROM gl_txn_line
  UNION ALL SELECT 'subsidiary', count(*),
         count(*) FILTER (WHERE CAST(subsidiary AS VARCHAR) IN (SELECT CAST(id AS VARCHAR) FROM org_subsidiary)) FROM gl_txn_line
  UNION ALL SELECT 'site', count(*),
         count(*) FILTER (WHERE 'L' || CAST(location AS VARCHAR) IN (SELECT locationid FROM ref_site WHERE locationid IS NOT NULL)) FROM gl_txn_line
  UNION ALL SELECT 'rcm_site', count(*),
         count(*) FILTER (WHERE 'L' || division IN (SELECT locationid FROM ref_site WHERE locationid IS NOT NULL)) FROM rcm_waterfall)
SELECT link, total_rows, matched_rows,
       CASE WHEN total_rows > 0 THEN round(CAST(matched_rows AS DECIMAL(38,6)) * 100 / total_rows, 1)::DOUBLE ELSE 0.0 END AS percent
FROM c
"""

SCHEMA_DIFF_SQL = """
WITH crawls AS (SELECT DISTINCT source, profile, snapshot_id, crawled_at FROM catalog_column_snapshot),
pairs AS (
  SELECT * FROM (SELECT snapshot_id, lag(snapshot_id) OVER (PARTITION BY source, profile ORDER BY crawled_at, snapshot_id) AS prev_id
                 FROM crawls) WHERE prev_id IS NOT NULL),
n AS (SELECT p.snapshot_id, c.table_name, c.column_name, c.data_type FROM pairs p JOIN catalog_column_snapshot c ON c.snapshot_id = p.snapshot_id),
o AS (SELECT p.snapshot_id, c.table_name, c.column_name, c.data_type FROM pairs p JOIN catalog_column_snapshot c ON c.snapshot_id = p.prev_id),
nt AS (SELECT DISTINCT snapshot_id, table_name FROM n),
ot AS (SELECT DISTINCT snapshot_id, table_name FROM o),
both_t AS (SELECT * FROM nt INTERSECT SELECT * FROM ot)
SELECT snapshot_id, 'table_added' AS change_type, table_name, NULL AS column_name, NULL AS old_type, NULL AS new_type
FROM (SELECT * FROM nt EXCEPT SELECT * FROM ot)
UNION ALL
SELECT snapshot_id, 'table_removed', table_name, NULL, NULL, NULL FROM (SELECT * FROM ot EXCEPT SELECT * FROM nt)
UNION ALL
SELECT coalesce(n.snapshot_id, o.snapshot_id),
       CASE WHEN o.data_type IS NULL THEN 'column_added' WHEN n.data_type IS NULL THEN 'column_removed' ELSE 'type_changed' END,
       coalesce(n.table_name, o.table_name), coalesce(n.column_name, o.column_name), o.data_type, n.data_type
FROM (SELECT n.* FROM n JOIN both_t USING (snapshot_id, table_name)) n
FULL JOIN (SELECT o.* FROM o JOIN both_t USING (snapshot_id, table_name)) o
  ON n.snapshot_id = o.snapshot_id AND n.table_name = o.table_name AND n.column_name = o.column_name
WHERE o.data_type IS NULL OR n.data_type IS NULL OR o.data_type <> n.data_type
"""

NAMESPACED_NAMES_SQL = """
WITH latest AS (SELECT source, max(snapshot_id) AS sid FROM catalog_column_snapshot GROUP BY source)
SELECT DISTINCT c.source, c.table_name,
       CASE c.source WHEN 'netsuite' THEN 'ns' WHEN 'sqlserver' THEN 'ss' END || '__' || replace(c.table_name, '.', '__') AS managed_name
FROM catalog_column_snapshot c JOIN latest l ON c.source = l.source AND c.snapshot_id = l.sid
"""

DETECT_ROLLUPS_SQL = """
SELECT * FROM (
  SELECT 'grouprollup' AS column_name, count(DISTINCT grouprollup) AS distinct_count FROM ref_site
  UNION ALL SELECT 'state', count(DISTINCT state) FROM ref_site
  UNION ALL SELECT 'closedflag', count(DISTINCT closedflag) FROM ref_site)
WHERE distinct_count BETWEEN 2 AND 50
"""

TABLE_CLASSES_SQL = """
WITH c AS (
  SELECT 'gl_posting' AS table_name, count(*) AS row_count FROM gl_posting
  UNION ALL SELECT 'gl_transaction', count(*) FROM gl_transaction
  UNION ALL SELECT 'gl_txn_line', count(*) FROM gl_txn_line
  UNION ALL SELECT 'rcm_waterfall', count(*) FROM rcm_waterfall
  UNION ALL SELECT 'ledger_account', count(*) FROM ledger_account
  UNION ALL SELECT 'org_subsidiary', count(*) FROM org_subsidiary
  UNION ALL SELECT 'org_location', count(*) FROM org_location
  UNION ALL SELECT 'ref_site', count(*) FROM ref_site
  UNION ALL SELECT 'coa_map', count(*) FROM coa_map
  UNION ALL SELECT 'plan_budget', count(*) FROM plan_budget
  UNION ALL SELECT 'sync_watermark_log', count(*) FROM sync_watermark_log
  UNION ALL SELECT 'catalog_column_snapshot', count(*) FROM catalog_column_snapshot)
SELECT table_name, row_count, CASE WHEN row_count <= 5000 THEN 'reference' ELSE 'fact' END AS class,
       CAST(row_number() OVER (ORDER BY row_count DESC, table_name) AS INTEGER) AS size_rank
FROM c
"""


PENDING_CLASSES_SQL = """
WITH diff AS (""" + SCHEMA_DIFF_SQL + """),
src AS (SELECT DISTINCT snapshot_id, source, profile FROM catalog_column_snapshot),
firsts AS (SELECT source, profile, arg_min(snapshot_id, crawled_at) AS sid FROM
             (SELECT DISTINCT source, profile, snapshot_id, crawled_at FROM catalog_column_snapshot) GROUP BY 1, 2),
first_rows AS (SELECT c.* FROM catalog_column_snapshot c JOIN firsts f ON c.source = f.source AND c.profile = f.profile AND c.snapshot_id = f.sid),
items AS (
  SELECT s.source, s.profile, d.table_name,
         CASE WHEN d.change_type = 'table_added' THEN 'table' ELSE 'column' END AS kind,
         CASE WHEN d.change_type = 'table_added' THEN NULL ELSE d.column_name END AS column_name, d.snapshot_id
  FROM diff d JOIN src s ON d.snapshot_id = s.snapshot_id
  WHERE d.change_type IN ('table_added', 'column_added')),
fresh AS (
  SELECT * FROM items i WHERE NOT (
    (i.kind = 'table' AND EXISTS (SELECT 1 FROM first_rows f WHERE f.source = i.source AND f.profile = i.profile AND f.table_name = i.table_name))
    OR (i.kind = 'column' AND EXISTS (SELECT 1 FROM first_rows f WHERE f.source = i.source AND f.profile = i.profile
                                      AND f.table_name = i.table_name AND f.column_name = i.column_name))))
SELECT source, table_name, kind, column_name, min(snapshot_id) AS first_snapshot FROM fresh GROUP BY ALL
"""

DETECT_DIMENSIONS_SQL = """
WITH c AS (
  SELECT 'ledger_account' AS table_name, count(*) AS row_count FROM ledger_account
  UNION ALL SELECT 'org_subsidiary' AS table_name, count(*) AS row_count FROM org_subsidiary
  UNION ALL SELECT 'org_location' AS table_name, count(*) AS row_count FROM org_location
  UNION ALL SELECT 'ref_site' AS table_name, count(*) AS row_count FROM ref_site
  UNION ALL SELECT 'coa_map' AS table_name, count(*) AS row_count FROM coa_map
  UNION ALL SELECT 'gl_posting' AS table_name, count(*) AS row_count FROM gl_posting
  UNION ALL SELECT 'gl_transaction' AS table_name, count(*) AS row_count FROM gl_transaction
  UNION ALL SELECT 'gl_txn_line' AS table_name, count(*) AS row_count FROM gl_txn_line
  UNION ALL SELECT 'rcm_waterfall' AS table_name, count(*) AS row_count FROM rcm_waterfall
  UNION ALL SELECT 'plan_budget' AS table_name, count(*) AS row_count FROM plan_budget),
cols AS (SELECT table_name, column_name, ordinal_position FROM information_schema.columns
         WHERE table_name IN (SELECT table_name FROM c)),
ids AS (SELECT table_name, arg_max(column_name, ordinal_position) AS id_column FROM cols
        WHERE lower(column_name) IN ('id', lower(table_name) || 'id', lower(table_name) || '_id') GROUP BY 1),
labels AS (SELECT table_name, arg_max(column_name, ordinal_position) AS label_column FROM cols
           WHERE lower(column_name) IN ('name', 'description', 'title', 'label',
                                        lower(table_name) || 'name', lower(table_name) || '_name') GROUP BY 1),
par AS (SELECT DISTINCT table_name FROM cols WHERE lower(column_name) IN ('parentid', 'parent_id', 'parent'))
SELECT c.table_name, ids.id_column, labels.label_column, c.table_name IN (SELECT table_name FROM par) AS hierarchical,
       c.row_count
FROM c JOIN ids ON c.table_name = ids.table_name JOIN labels ON c.table_name = labels.table_name
WHERE c.row_count <= 10000
"""


VALUE_OVERLAP_LINKS_SQL = r"""
WITH s AS (SELECT DISTINCT CAST(division AS VARCHAR) AS v FROM rcm_waterfall WHERE division IS NOT NULL AND division <> ''),
t AS (
  SELECT 0 AS t_ord, 'raw' AS transform, v AS tval FROM s
  UNION ALL SELECT 1, 'strip_L', substr(v, 2) FROM s WHERE regexp_full_match(v, 'L[0-9]+')
  UNION ALL SELECT 2, 'strip_D', substr(v, 2) FROM s WHERE regexp_full_match(v, 'D[0-9]+')
  UNION ALL SELECT 3, 'strip_E', substr(v, 2) FROM s WHERE regexp_full_match(v, 'E[0-9]+')
  UNION ALL SELECT 4, 'add_L', 'L' || v FROM s WHERE regexp_full_match(v, '[0-9]+')
  UNION ALL SELECT 5, 'add_D', 'D' || v FROM s WHERE regexp_full_match(v, '[0-9]+')
  UNION ALL SELECT 6, 'add_E', 'E' || v FROM s WHERE regexp_full_match(v, '[0-9]+')),
tv AS (SELECT DISTINCT * FROM t),
sizes AS (SELECT t_ord, transform, count(*) AS n FROM tv GROUP BY ALL),
vals AS (
  SELECT DISTINCT * FROM (
  SELECT 'gl_posting' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM gl_posting) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'gl_transaction' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM gl_transaction) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'gl_txn_line' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM gl_txn_line) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'ledger_account' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ledger_account) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'org_subsidiary' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM org_subsidiary) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'org_location' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM org_location) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'ref_site' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ref_site) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'coa_map' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM coa_map) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'plan_budget' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM plan_budget) ON COLUMNS(*) INTO NAME column_name VALUE value)) WHERE value IS NOT NULL AND value <> ''),
hits AS (SELECT v.table_name, v.column_name, tv.t_ord, tv.transform, count(*) AS hits
         FROM vals v JOIN tv ON v.value = tv.tval GROUP BY ALL),
rated AS (SELECT h.*, s.n, CAST(h.hits AS DOUBLE) / s.n AS rate FROM hits h JOIN sizes s USING (t_ord, transform)),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY rate DESC, t_ord) AS rk FROM rated)
         WHERE rk = 1 AND rate >= 0.1)
SELECT table_name AS target_table, column_name AS target_column, transform,
       round(CAST(hits AS DECIMAL(38,10)) * 100 / n, 1)::DOUBLE AS match_rate
FROM best ORDER BY rate DESC, table_name, column_name LIMIT 20
"""


DETECT_FLAGS_SQL = r"""
WITH v AS (
  SELECT 'ref_site' AS table_name, column_name, trim(value) AS value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ref_site) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'ledger_account' AS table_name, column_name, trim(value) AS value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ledger_account) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'org_subsidiary' AS table_name, column_name, trim(value) AS value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM org_subsidiary) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'org_location' AS table_name, column_name, trim(value) AS value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM org_location) ON COLUMNS(*) INTO NAME column_name VALUE value)),
g AS (
  SELECT table_name, column_name, count(*) AS n,
         bool_and(value IN ('0','1')) AS s0, bool_and(value IN ('Y','N')) AS s1, bool_and(value IN ('True','False')) AS s2,
         bool_and(value IN ('Yes','No')) AS s3, bool_and(value IN ('T','F')) AS s4, list_sort(list(DISTINCT value)) AS vals
  FROM v GROUP BY ALL)
SELECT table_name, column_name,
       CASE WHEN regexp_matches(lower(column_name), 'active|terminated|inactive|unused|enabled|disabled|closed') THEN 'status'
            WHEN regexp_matches(lower(column_name), 'fy|fiscal|core') THEN 'period' ELSE 'custom' END AS flag_type,
       upper(substr(replace(column_name, '_', ' '), 1, 1)) || substr(replace(column_name, '_', ' '), 2) AS display_name,
       vals AS "values"
FROM g WHERE n > 0 AND (s0 OR s1 OR s2 OR s3 OR s4)
"""

CATALOG_COLUMNS_SQL = """
WITH c AS (
  SELECT 'gl_posting' AS table_name, count(*) AS row_count FROM gl_posting
  UNION ALL SELECT 'gl_transaction' AS table_name, count(*) AS row_count FROM gl_transaction
  UNION ALL SELECT 'gl_txn_line' AS table_name, count(*) AS row_count FROM gl_txn_line
  UNION ALL SELECT 'rcm_waterfall' AS table_name, count(*) AS row_count FROM rcm_waterfall
  UNION ALL SELECT 'ledger_account' AS table_name, count(*) AS row_count FROM ledger_account
  UNION ALL SELECT 'org_subsidiary' AS table_name, count(*) AS row_count FROM org_subsidiary
  UNION ALL SELECT 'org_location' AS table_name, count(*) AS row_count FROM org_location
  UNION ALL SELECT 'ref_site' AS table_name, count(*) AS row_count FROM ref_site
  UNION ALL SELECT 'coa_map' AS table_name, count(*) AS row_count FROM coa_map
  UNION ALL SELECT 'plan_budget' AS table_name, count(*) AS row_count FROM plan_budget
  UNION ALL SELECT 'sync_watermark_log' AS table_name, count(*) AS row_count FROM sync_watermark_log
  UNION ALL SELECT 'catalog_column_snapshot' AS table_name, count(*) AS row_count FROM catalog_column_snapshot),
cols AS (
  SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name IN (SELECT table_name FROM c))
SELECT cols.table_name, column_name, ordinal, data_type, row_count FROM cols JOIN c ON cols.table_name = c.table_name
"""
