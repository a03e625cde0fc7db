"""Stored tables compared with their source, and repaired."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fincairn.operators.current import in_key_slices
from fincairn.sources.managed import ManagedTable


def differences(stored: DataFrame, source: DataFrame, keys: Sequence[str], stored_bytes: int = 0) -> DataFrame:
    """The keys at which two tables with the same columns and one row per key differ.

    ``problem`` is ``missing`` (only the source has the key), ``deleted`` (only
    the stored table has it) or ``outdated``; ``changed_columns`` names the
    columns that differ then.  Null equals null.  Rows are united under their
    keys with a tag for their side and meet in one grouped pass.  ``stored_bytes``
    is the size of the files that hold both tables, if they are large.
    """
    others = [x for x in source.columns if x not in keys]
    row = F.struct(*others)
    sides = [df.select(*keys, row.alias(mine), F.lit(None).cast(df.select(row.alias("r")).schema["r"].dataType).alias(other)) for df, mine, other in ((stored, "old", "new"), (source, "new", "old"))]
    united = in_key_slices(sides[0].unionByName(sides[1]), keys, stored_bytes, few_per_key=True)
    both = united.groupBy(*keys).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    changed = F.array_compact(F.array(*(F.when(~F.col(f"old.{x}").eqNullSafe(F.col(f"new.{x}")), F.lit(x)) for x in others)))
    problem = F.when(F.col("old").isNull(), F.lit("missing")).when(F.col("new").isNull(), F.lit("deleted")).when(F.size("changed") > 0, F.lit("outdated"))
    found = both.withColumn("changed", changed).withColumn("problem", problem).where(F.col("problem").isNotNull())
    return found.select(*keys, "problem", F.when(F.col("problem") == "outdated", F.col("changed")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def repair(store: ManagedTable, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make the stored table hold exactly the source's rows; returns how it differed before.

    The repaired rows are published as a new version, and the comparison reads
    them and the version before, so ``source`` is computed once and the
    comparison stays valid after the repair.
    """
    before = store.version()
    stored = store.read(before)
    version = store.publish(source, note="repair", one_row_per=keys)
    return differences(stored, store.written(version), keys, store.size(before) + store.size(version))
