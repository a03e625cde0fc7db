"""Names of stored tables: from raw source names to managed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.sources.managed import ManagedTable


def move_to_managed_names(spark: SparkSession, area: str, names: DataFrame) -> DataFrame:
    """Rename tables in ``area`` that are still stored under raw source names.

    ``names`` has ``source``, ``table_name`` and ``managed_name``; a raw table
    is stored under its ``table_name`` with schema dots as ``__``.  Returns for
    each of its rows ``old_name``, ``new_name``, the ``outcome`` and the
    ``row_count`` now stored under the new name:

    * ``kept``: the managed name was taken already; both tables stay as they are;
    * ``renamed``: the folder was moved, with all rows, columns and versions;
    * ``absent``: there was no table under either name.

    A second run renames nothing, and a run that stops midway is finished by
    the next one.  Table names are few, so they are gone through one by one; no
    row of a table is read or written.
    """
    rows = names.select("source", "table_name", F.replace("table_name", F.lit("."), F.lit("__")).alias("old_name"), F.col("managed_name").alias("new_name")).collect()
    stored = {x: ManagedTable.named(spark, x, area).exists() for row in rows for x in (row.old_name, row.new_name)}
    out = []
    for row in rows:
        outcome = "kept" if stored[row.new_name] else "renamed" if stored[row.old_name] else "absent"
        old = ManagedTable.named(spark, row.old_name, area)
        if outcome == "renamed" and old.exists() and not old.rename(row.new_name, area):
            outcome = "kept"  # another run was faster
        record = ManagedTable.named(spark, row.new_name, area).current()
        out.append((*row, outcome, record["rows"] if record else None))
    return spark.createDataFrame(out, "source string, table_name string, old_name string, new_name string, outcome string, row_count bigint")
