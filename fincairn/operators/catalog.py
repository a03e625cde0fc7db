"""Schema catalogue: crawl, diff between crawls, and the classification queue."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fincairn.functions.names import managed_name_col
from fincairn.operators.profile import data_type_name, row_counts


def catalog_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): 1-based ordinal, simple type name and the table's row count.

    Column facts come from the schemas; row counts are Spark counts of every
    table, joined on the table name.
    """
    columns = [
        (name, field.name, i, data_type_name(field.dataType))
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields, start=1)
    ]
    cols = spark.createDataFrame(columns, "table_name string, column_name string, ordinal int, data_type string")
    return cols.join(row_counts(tables), "table_name", "inner").select(
        "table_name", "column_name", "ordinal", "data_type", "row_count"
    )


CATALOG_SCHEMA = "table_name string, column_name string, ordinal int, data_type string, row_count bigint"


def column_rows(spark: SparkSession, table_name: str, schema: StructType, names: Sequence[str], row_count: int) -> DataFrame:
    """Catalogue rows of some columns of a table whose size is known."""
    rows = [(table_name, x.name, i, data_type_name(x.dataType), row_count) for i, x in enumerate(schema, start=1) if x.name in names]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def snapshot_pairs(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, prev_id, source, profile): each crawl with the latest earlier crawl of its source."""
    crawls = snapshots.groupBy("source", "profile", "snapshot_id").agg(F.min("crawled_at").alias("crawled_at"))
    w = Window.partitionBy("source", "profile").orderBy("crawled_at", "snapshot_id")
    return crawls.select(
        "source", "profile", "snapshot_id", F.lag("snapshot_id").over(w).alias("prev_id")
    ).where(F.col("prev_id").isNotNull())


def schema_diff_from(snapshots: DataFrame) -> DataFrame:
    """Tables and columns added or removed, and type changes, between consecutive crawls."""
    pairs = snapshot_pairs(snapshots).select("snapshot_id", "prev_id")
    cols = snapshots.select("snapshot_id", "table_name", "column_name", "data_type")
    new = cols.join(pairs.select("snapshot_id"), "snapshot_id", "left_semi")
    old = cols.withColumnRenamed("snapshot_id", "prev_id").join(pairs, "prev_id", "inner").drop("prev_id")

    new_t = new.select("snapshot_id", "table_name").distinct().withColumn("in_new", F.lit(True))
    old_t = old.select("snapshot_id", "table_name").distinct().withColumn("in_old", F.lit(True))
    tables = new_t.join(old_t, ["snapshot_id", "table_name"], "full")
    table_changes = tables.where(F.col("in_new").isNull() | F.col("in_old").isNull()).select(
        "snapshot_id",
        F.when(F.col("in_new").isNull(), F.lit("table_removed")).otherwise(F.lit("table_added")).alias("change_type"),
        "table_name",
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("old_type"),
        F.lit(None).cast("string").alias("new_type"),
    )
    both = tables.where(F.col("in_new") & F.col("in_old")).select("snapshot_id", "table_name")
    n = new.join(both, ["snapshot_id", "table_name"], "left_semi").withColumnRenamed("data_type", "new_type")
    o = old.join(both, ["snapshot_id", "table_name"], "left_semi").withColumnRenamed("data_type", "old_type")
    col_pairs = n.join(o, ["snapshot_id", "table_name", "column_name"], "full")
    change = (
        F.when(F.col("old_type").isNull() & F.col("new_type").isNotNull(), F.lit("column_added"))
        .when(F.col("new_type").isNull() & F.col("old_type").isNotNull(), F.lit("column_removed"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("type_changed"))
    )
    column_changes = col_pairs.select(
        "snapshot_id", change.alias("change_type"), "table_name", "column_name", "old_type", "new_type"
    ).where(F.col("change_type").isNotNull())
    return table_changes.unionByName(column_changes)


def pending_classes_from(snapshots: DataFrame) -> DataFrame:
    """New tables and columns awaiting a classification, each once, with the crawl that added it.

    Everything in the first crawl of a source counts as classified.
    """
    diff = schema_diff_from(snapshots).where(F.col("change_type").isin("table_added", "column_added"))
    src = snapshots.select("snapshot_id", "source", "profile").distinct()
    items = diff.join(src, "snapshot_id", "inner").select(
        "source",
        "profile",
        "table_name",
        F.when(F.col("change_type") == "table_added", F.lit("table")).otherwise(F.lit("column")).alias("kind"),
        F.when(F.col("change_type") == "table_added", F.lit(None).cast("string"))
        .otherwise(F.col("column_name"))
        .alias("column_name"),
        "snapshot_id",
    )
    firsts = (
        snapshots.groupBy("source", "profile")
        .agg(F.min(F.struct("crawled_at", "snapshot_id")).alias("f"))
        .select("source", "profile", F.col("f.snapshot_id").alias("snapshot_id"))
    )
    first_rows = snapshots.join(firsts, ["source", "profile", "snapshot_id"], "left_semi")
    known_tables = first_rows.select("source", "profile", "table_name").distinct().withColumn("kind", F.lit("table"))
    known_cols = (
        first_rows.select("source", "profile", "table_name", "column_name").distinct().withColumn("kind", F.lit("column"))
    )
    fresh_tables = items.where(F.col("kind") == "table").join(
        known_tables, ["source", "profile", "table_name", "kind"], "left_anti"
    )
    fresh_cols = items.where(F.col("kind") == "column").join(
        known_cols, ["source", "profile", "table_name", "column_name", "kind"], "left_anti"
    )
    fresh = fresh_tables.unionByName(fresh_cols)
    return fresh.groupBy("source", "table_name", "kind", "column_name").agg(
        F.min("snapshot_id").alias("first_snapshot")
    )


# Connection prefixes of the managed names, per source system.
SOURCE_PREFIXES = {"netsuite": "ns", "sqlserver": "ss"}


def namespaced_names_from(snapshots: DataFrame, prefixes: Mapping[str, str] = SOURCE_PREFIXES) -> DataFrame:
    """Managed name of every table in the latest crawl of each source."""
    latest = snapshots.groupBy("source").agg(F.max("snapshot_id").alias("snapshot_id"))
    tables = snapshots.join(latest, ["source", "snapshot_id"], "left_semi").select("source", "table_name").distinct()
    prefix = None
    for src, p in prefixes.items():
        prefix = (F.when if prefix is None else prefix.when)(F.col("source") == src, F.lit(p))
    return tables.select("source", "table_name", managed_name_col(prefix, F.col("table_name")).alias("managed_name"))
