"""Links between fact columns and reference keys.

A link names a fact column, a reference table and key, a key transform and a
join type.  Keys are compared as exact text after the transform.  Reference
tables are first reduced to one row per key, so a repeated reference key can
never multiply fact rows; the reduced side is reference-sized and Spark
broadcasts it when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fincairn.functions import apply_transform, key_text


@dataclass(frozen=True)
class Link:
    """Declared link ``fact_table.fact_column -> ref_table.ref_column``."""

    name: str
    fact_table: str
    fact_column: str
    ref_table: str
    ref_column: str
    transform: str = "raw"
    join_type: str = "left"
    ref_transform: str = "raw"

    def seen_from(self, table: str) -> "Link":
        """The link as used when ``table`` is already in the query."""
        if table == self.fact_table:
            return self
        if table == self.ref_table:
            return self.reversed()
        raise ValueError(f"link {self.name} does not touch {table}")

    def reversed(self) -> "Link":
        """The same link seen from the reference side: left and right swap, each key keeps its transform."""
        flip = {"left": "right", "right": "left"}.get(self.join_type, self.join_type)
        return Link(
            self.name, self.ref_table, self.ref_column, self.fact_table, self.fact_column, self.ref_transform, flip, self.transform
        )


def one_row_per_key(ref: DataFrame, key: str, prefer: Sequence[Column | str] = ()) -> DataFrame:
    """Reduce a reference table to one row per key.

    Among rows sharing a key, the smallest ``prefer`` tuple wins (nulls last),
    then the remaining columns in order, so the choice is deterministic.
    """
    others = [c for c in ref.columns if c != key]
    order_cols = []
    for p in prefer:
        c = F.col(p) if isinstance(p, str) else p
        order_cols += [c.isNull(), c]
    order_cols += [F.col(c) for c in others]
    packed = F.struct(*[x.alias(f"_o{i}") for i, x in enumerate(order_cols)], F.struct(*others).alias("_row"))
    best = ref.groupBy(key).agg(F.min(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best._row.{c}").alias(c) for c in others])


def link_key(df: DataFrame, column: str, transform: str = "raw") -> Column:
    return apply_transform(df[column], transform)


def join_link(fact: DataFrame, ref: DataFrame, link: Link, ref_columns: Sequence[str] | None = None) -> DataFrame:
    """Join ``fact`` to the reference rows of ``link``; keys compared as text.

    Every ``ref`` row with the key joins; reduce it with ``one_row_per_key``
    where a repeated key must not multiply rows.
    """
    keep = list(ref_columns) if ref_columns is not None else [c for c in ref.columns]
    right = ref.select(apply_transform(link.ref_column, link.ref_transform).alias("_ref_key"), *[F.col(c).alias(c) for c in keep])
    left = fact.withColumn("_fact_key", apply_transform(link.fact_column, link.transform))
    joined = left.join(right, left["_fact_key"] == right["_ref_key"], link.join_type)
    return joined.drop("_fact_key", "_ref_key")


def matched_flag(fact: DataFrame, ref: DataFrame, link: Link) -> DataFrame:
    """Each fact row with ``_matched`` telling whether its key finds a reference row.

    The reference keys are reduced to distinct values first, so duplicates in
    the reference never multiply or double-count fact rows.
    """
    keys = ref.select(key_text(link.ref_column).alias("_ref_key")).where(F.col("_ref_key").isNotNull()).distinct()
    keys = keys.withColumn("_hit", F.lit(True))
    left = fact.withColumn("_fact_key", apply_transform(link.fact_column, link.transform))
    joined = left.join(keys, left["_fact_key"] == keys["_ref_key"], "left")
    return joined.withColumn("_matched", F.coalesce("_hit", F.lit(False))).drop("_fact_key", "_ref_key", "_hit")


def apply_links(tables: dict[str, DataFrame], base: str, links: Sequence[Link], keep: dict[str, Sequence[str]]) -> DataFrame:
    """Join ``base`` to the other side of every declared link that touches it.

    Links fold in declaration order.  A reference side is first reduced to one
    row per key; a fact side, met when ``base`` is the reference table, keeps
    all its rows.  Only the columns listed in ``keep[link.name]`` are brought
    in, prefixed with the link name.
    """
    out = tables[base]
    for link in links:
        if base not in (link.fact_table, link.ref_table):
            continue
        seen = link.seen_from(base)
        ref = tables[seen.ref_table]
        if base == link.fact_table:
            ref = one_row_per_key(ref, seen.ref_column)
        cols = list(keep.get(link.name, []))
        ref = ref.select(seen.ref_column, *[F.col(c).alias(f"{link.name}_{c}") for c in cols])
        out = join_link(out, ref, seen, [f"{link.name}_{c}" for c in cols])
    return out
