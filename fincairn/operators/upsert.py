"""Applying batches to stored tables: replace-by-key upsert and schema evolution.

Both return the new table contents as a DataFrame; storing it is a publish of
a new managed-table version, so the stored table a job reads is never the
one it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str | None = None) -> DataFrame:
    """Stored rows whose key (as text) is absent from the batch, plus every batch row.

    The key defaults to the first column.  Null keys never match, so stored
    rows with a null key stay and batch rows with a null key are appended.
    Duplicates inside the batch are all kept.  The batch keys are reduced to
    distinct values before the anti join; Spark broadcasts them when small.
    """
    key = key or target.columns[0]
    batch_keys = batch.select(F.col(key).cast("string").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    kept = target.join(batch_keys, target[key].cast("string") == batch_keys["_k"], "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def evolve_append(stored: DataFrame, batch: DataFrame) -> tuple[DataFrame, list[str]]:
    """Append a batch matched by column name, adding its new columns at the end.

    Stored rows get null in the new columns; a column missing from the batch
    is null for its rows.  Returns the combined rows and the added column names.
    """
    added = [c for c in batch.columns if c not in stored.columns]
    for c in stored.columns:
        if c in batch.columns and stored.schema[c].dataType != batch.schema[c].dataType:
            raise TypeError(f"column {c} changes type: {stored.schema[c].dataType} -> {batch.schema[c].dataType}")
    return stored.unionByName(batch, allowMissingColumns=True), added
