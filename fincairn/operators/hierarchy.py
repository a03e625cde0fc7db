"""Parent-child hierarchies: closure (root, depth, path) and roll-up of measures.

The closure is a recursive query that Spark evaluates level by level from the
roots; each level is one join of the edge table with the previous level, so
the work grows with the number of nodes times the depth.  Nodes that the
recursion never reaches lie on a cycle or below one (or deeper than the level
limit) and are reported with ``cycle = true``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LEVELS = 100


def hierarchy_closure_from(
    nodes: DataFrame, id_col: str = "id", parent_col: str = "parent", max_levels: int = MAX_LEVELS
) -> DataFrame:
    """One row per id: root, depth, path from the root, and the cycle flag.

    A node whose parent is null or not an id of the table is a root.
    """
    spark = nodes.sparkSession
    edges = nodes.select(F.col(id_col).cast("bigint").alias("id"), F.col(parent_col).cast("bigint").alias("parent")).where(
        F.col("id").isNotNull()
    ).distinct()
    view = f"hier_edges_{uuid.uuid4().hex}"
    edges.createOrReplaceTempView(view)
    try:
        closure = spark.sql(
            f"""
            WITH RECURSIVE walk (id, root, depth, path) AS (
              SELECT e.id, e.id, 0, array(e.id)
              FROM {view} e LEFT ANTI JOIN {view} p ON e.parent = p.id
              UNION ALL
              SELECT c.id, w.root, w.depth + 1, concat(w.path, array(c.id))
              FROM walk w JOIN {view} c ON c.parent = w.id
              WHERE w.depth < {max_levels - 1} AND NOT array_contains(w.path, c.id)
            )
            SELECT id, root, depth, path FROM walk
            """
        )
    finally:
        spark.catalog.dropTempView(view)
    ids = edges.select("id").distinct()
    return ids.join(closure, "id", "left").select(
        "id",
        "root",
        F.col("depth").cast("int").alias("depth"),
        F.col("path").cast("array<bigint>").alias("path"),
        F.col("root").isNull().alias("cycle"),
    )


def rollup_over_tree(closure: DataFrame, own: DataFrame, value_col: str) -> DataFrame:
    """Sum ``value_col`` of every node over the node and all its descendants.

    ``own`` holds (id, value_col) per node.  Each node's value is credited to
    every node on its path from the root, i.e. to all of its ancestors and
    itself; the fan-out per node is its depth, not the size of the tree.
    """
    tree = closure.where(~F.col("cycle"))
    credited = tree.join(own, "id", "left").select(
        F.explode("path").alias("ancestor"), F.coalesce(F.col(value_col), F.lit(0)).alias("v")
    )
    totals = credited.groupBy("ancestor").agg(F.sum("v").alias("rolled"))
    return tree.join(totals, tree["id"] == totals["ancestor"], "left").drop("ancestor")
