"""Stored tables whose source gains and loses columns between pulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fincairn.operators.catalog import column_rows
from fincairn.operators.current import MODIFIED_COLUMN, latest_by_key
from fincairn.plans.discovery import catalogue
from fincairn.plans.sync import WatermarkLog, measured, state_area
from fincairn.sources.managed import ManagedTable

AREA = "pulls"


def pulled_table(spark: SparkSession, folder: str, table: str) -> ManagedTable:
    """The stored copy of a table that is kept by pulls."""
    return ManagedTable.named(spark, f"{state_area(spark, folder, AREA)}/{table}")


def append_with_new_columns(spark: SparkSession, folder: str, store: ManagedTable, table: str, batch: DataFrame) -> list[str]:
    """Append a batch matched by column name; its new columns come last and enter the catalogue.

    Returns the new columns.  Older rows are null in them, and the batch is null in columns that it lacks.
    """
    known = set(store.read().columns) if store.exists() else set()
    store.append(batch)
    added = [x for x in store.read().columns if x not in known]
    if added:
        catalogue(spark, folder, AREA).append(column_rows(spark, table, store.read().schema, added, store.current()["rows"]))
    return added


def merge_pull(spark: SparkSession, folder: str, table: str, pull: DataFrame, keys: Sequence[str], modified: str = MODIFIED_COLUMN) -> list[str]:
    """Merge a pull into the stored table, whatever columns it has; returns the columns that are new.

    Each key keeps its newest row as that row's pull had it: null in columns
    which the source no longer or not yet delivered, also where an older row
    had a value.  A column that comes back with another type is refused.
    Merging a pull again changes nothing.  The pull's watermark is recorded
    once its rows are stored.
    """
    pull, stats = measured(pull, modified)
    store = pulled_table(spark, folder, table)
    added = append_with_new_columns(spark, folder, store, table, latest_by_key(pull, keys, modified))
    if store.delta_count() >= 8:
        store.compact(keys, modified)
    WatermarkLog(spark, folder, consumer=AREA).append(table, stats.get.get("newest"), stats.get.get("n", 0), "incremental", True, None, 0.0)
    return added


def merged_rows(spark: SparkSession, folder: str, table: str, keys: Sequence[str], modified: str = MODIFIED_COLUMN) -> DataFrame:
    """The newest row of each key over all pulls, with every column that any pull had."""
    return pulled_table(spark, folder, table).read_current(keys, modified)
