"""Intermediate tables in the shared folder, and connected components of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fincairn.session import storage_root


def stored(table: DataFrame) -> DataFrame:
    """The table written as Parquet below ``spark.checkpoint.dir`` and read again.

    Cuts the lineage: a lost executor costs later stages only their own tasks.
    """
    spark = table.sparkSession
    path = f"{storage_root(spark)}/llm/{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): one row (node, component) per linked node.

    ``component`` is the smallest node reachable.  Every round hangs the
    neighbours of a node on the smallest of them, first the larger ones and
    then the smaller ones, until nothing changes; the number of rounds grows
    with the logarithm of the longest chain.  Links stay distributed; only
    their count and checksum reach the driver.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        seen = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = stored(larger.where("a <> b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select("b", "least").union(least)
        links = stored(smaller.toDF("a", "b").where("a <> b").distinct())
