"""Current state of a change log.

Extracted tables arrive as change logs: an edited row appears again with a
later modification time, re-sent batches repeat rows exactly, and versions
arrive out of order.  The current state keeps, per natural key, the row with
the greatest modification time.

Plan shape: one hash aggregation on the natural key whose buffer is
``max(struct(ts, other columns))``.  The partial (map-side) aggregation
collapses exact repeats and older versions before the shuffle, so a key or a
group of copies holding a large share of the rows never lands whole on one
task; the result is deterministic because ties on the time are exact copies,
and the remaining columns break any other tie.

The partial step sorts the rows of a task.  Parquet packs ledger rows ten to
twenty times denser than memory does, so a full input split would be sorted on
disk; ``in_key_slices`` lets each task take only some of the keys of a split.
Where most keys have one row and none has many, the partial step would sort rows
and merge hardly any, so they are read and shuffled first and sorted once.

Most rows of a large change log are the only ones of their key.  ``by_versions``
finds them from the keys alone, so that whole rows are shuffled only where
there is a choice between several.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Natural keys of the extracted ledger tables and their modification column.
NATURAL_KEYS = {
    "gl_posting": ("transaction", "transactionline", "accountingbook"),
    "gl_transaction": ("id",),
    "gl_txn_line": ("transaction", "id"),
}
MODIFIED_COLUMN = "lastmodifieddate"

# Stored bytes whose rows one task can sort in memory, and those of a full input split.
SLICE_BYTES = 16 << 20
SPLIT_BYTES = 128 << 20

# Rows per key up to which merging them before the shuffle is not worth reading them in slices.
FEW_ROWS = 1.25

# Keys with several rows are marked in bitmaps of 4 KB each: one per so many stored bytes, up to 16 MB in all.
BITMAP_BITS = 8 * 4096
BYTES_PER_BITMAP = 512 << 10
MOST_BITMAPS = 4096


def in_key_slices(stored: DataFrame, keys: Sequence[str], stored_bytes: int, few_per_key: bool | None = None) -> DataFrame:
    """The same rows, arranged for an aggregation by key that follows and should sort them in memory.

    Rows are read once and dealt out by key, which the aggregation needs anyway,
    if no key has more than a few rows.  ``few_per_key`` says whether that is so;
    without it, one pass over the keys finds out.  Otherwise they are read in up
    to eight slices by key hash, and all rows of a key that lie in one split stay
    in one task, so that copies are merged before they are shuffled.

    ``stored`` should be a plain read of files, which hold ``stored_bytes``.
    """
    count = -(-min(stored_bytes, SPLIT_BYTES) // SLICE_BYTES)
    if count < 2:
        return stored
    if few_per_key or few_per_key is None and most_rows_per_key(stored, keys) <= FEW_ROWS:
        return stored.repartition(*keys)
    part = F.pmod(F.xxhash64(*keys), F.lit(count))
    return reduce(DataFrame.unionAll, (stored.where(part == i) for i in range(count)))


def most_rows_per_key(stored: DataFrame, keys: Sequence[str]) -> float:
    """Rows per key, estimated, in the shuffle partition that has most of them; a single key with many rows shows too."""
    partition = F.pmod(F.hash(*keys), F.lit(int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    counted = stored.groupBy(partition).agg((F.count(F.lit(1)) / F.approx_count_distinct(F.xxhash64(*keys))).alias("rows_per_key"))
    return counted.agg(F.max("rows_per_key")).first()[0] or 0


def by_versions(stored: DataFrame, keys: Sequence[str], stored_bytes: int) -> list[DataFrame]:
    """The same rows in two parts: those whose key may have several rows, and those alone in their key.

    A first pass counts the rows per key and marks the hash of every key with
    more than one.  Keys that share a marked hash are in the first part too, so
    the second never holds a key twice, however full the bitmaps are.
    ``stored`` should be a plain read of files, which hold ``stored_bytes``; a
    small table is all first part.
    """
    if stored_bytes <= SLICE_BYTES:
        return [stored]
    bitmaps = min(-(-stored_bytes // BYTES_PER_BITMAP), MOST_BITMAPS)
    place = F.pmod(F.xxhash64(*keys), F.lit(bitmaps * BITMAP_BITS))
    bitmap, bit = F.floor(place / BITMAP_BITS), place % BITMAP_BITS
    per_key = in_key_slices(stored.select(*keys), keys, stored_bytes, few_per_key=False).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    several = per_key.where(F.col("_rows") > 1).select(bitmap.alias("_bitmap"), bit.alias("_bit"))
    marks = F.broadcast(several.groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_marks")))
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = (F.col("_bitmap") == bitmap) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return [stored.join(marks, marked, "left_semi"), stored.join(marks, marked, "left_anti")]


def latest_of_parts(parts: Sequence[DataFrame], keys: Sequence[str], order_col: str = MODIFIED_COLUMN) -> DataFrame:
    """One row per key, as ``latest_by_key``, of rows parted by ``by_versions``."""
    return reduce(DataFrame.unionAll, parts[1:], latest_by_key(parts[0], keys, order_col))


def latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str = MODIFIED_COLUMN) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Output columns and their order equal the input's.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ordered = [order_col] + [c for c in others if c != order_col]
    packed = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in df.columns])


def current_rows(df: DataFrame, table: str, keys: Sequence[str] = ()) -> DataFrame:
    """Current state of one of the extracted ledger tables.

    ``keys`` are the natural key and columns that depend on it, in the order to
    sort by; rows already dealt out by some of them are not shuffled again.
    """
    return latest_by_key(df, keys or NATURAL_KEYS[table])
