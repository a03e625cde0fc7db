"""The map of links between all tables, drafted from columns that hold the same keys."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fincairn.operators.sketches import column_sketches, shared
from fincairn.plans.sync import state_area
from fincairn.sources.managed import ManagedTable
from fincairn.sources.tables import Tables

LINKED_TABLES = (
    "rcm_waterfall", "gl_posting", "gl_transaction", "gl_txn_line", "ledger_account",
    "org_subsidiary", "org_location", "ref_site", "coa_map", "plan_budget",
)
KEY_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.StringType)
LEAST_VALUES = 3  # columns with fewer different values are flags, not keys


def key_form(column: Column) -> Column:
    """A value as text without the location, division or entity letter in front of a number."""
    return F.regexp_replace(column.cast("string"), "^[LDE](?=[0-9]+$)", "")


class LinkMap:
    """Stored sketches of key columns and the likeness of every pair of columns of different tables."""

    def __init__(self, spark: SparkSession, area: str):
        self.spark = spark
        self.sketches = ManagedTable.named(spark, "sketches", area)
        self.links = ManagedTable.named(spark, "links", area)

    def add(self, tables: Mapping[str, DataFrame], least: float = 0.1) -> None:
        """Compare the columns of new tables with each other's and with those of all tables added before.

        Only the new tables are read; each is read once.
        """
        known = {x.table_name for x in self.sketches.read().select("table_name").distinct().collect()} if self.sketches.exists() else set()
        if again := known & tables.keys():
            raise ValueError(f"tables on the map already: {sorted(again)}")
        new = []
        for name, df in tables.items():
            columns = {x.name: key_form(F.col(f"`{x.name}`")) for x in df.schema if isinstance(x.dataType, KEY_TYPES)}
            if columns:
                new.append(column_sketches(df, columns).select(F.lit(name).alias("table_name"), "column_name", "sketch"))
        if new:
            # A task that sketches one table holds one sketch a column, whatever the table's size.
            sketches = reduce(DataFrame.unionByName, new).withColumn("n", F.theta_sketch_estimate("sketch"))
            self.sketches.append(sketches.where(F.col("n") >= LEAST_VALUES))
            self.links.append(self._compared(set(tables), least))

    def _compared(self, new: set[str], least: float) -> DataFrame:
        stored = self.sketches.read()
        # The names of all columns are few; pairs of names fetch their sketches by joins.
        names = sorted(map(tuple, stored.select("table_name", "column_name").collect()))
        pairs = [(*a, *b) for a in names for b in names if a[0] < b[0] and (a[0] in new or b[0] in new)]
        pairs = self.spark.createDataFrame(pairs, "table_a string, column_a string, table_b string, column_b string")
        left, right = (stored.toDF(f"table_{x}", f"column_{x}", f"sketch_{x}", f"n_{x}") for x in "ab")
        both = pairs.join(left, ["table_a", "column_a"]).join(right, ["table_b", "column_b"])
        # Sets of very different sizes can't be alike, so their sketches need no comparison.
        both = both.where(F.least("n_a", "n_b") >= 0.9 * least * F.greatest("n_a", "n_b")).withColumn("both", shared("sketch_a", "sketch_b"))
        likeness = F.col("both") / (F.col("n_a") + F.col("n_b") - F.col("both"))
        return both.select("table_a", "column_a", "table_b", "column_b", likeness.alias("likeness")).where(F.col("likeness") >= least)

    def read(self) -> DataFrame:
        return self.links.read()


def link_map(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of columns of different tables that share at least a tenth of their values."""
    tables = Tables(spark, folder)
    drafted = LinkMap(spark, f"{state_area(spark, folder, 'links')}/{uuid.uuid4().hex}")
    drafted.add({x: tables.get(x) for x in LINKED_TABLES})
    return drafted.read()


# Reference SQL (DuckDB) for the exact likeness of all pairs; {columns} lists (table, column) selects.
COLUMN_VALUES_SQL = """SELECT '{table}' AS t, '{column}' AS c, regexp_replace(CAST("{column}" AS VARCHAR), '^[LDE]([0-9]+)$', '\\1') AS v FROM {table}"""
LINK_MAP_SQL = """
WITH v AS (SELECT DISTINCT * FROM ({columns}) WHERE v <> ''), n AS (SELECT t, c, count(*) AS n FROM v GROUP BY ALL HAVING n >= 3)
SELECT a.t AS table_a, a.c AS column_a, b.t AS table_b, b.c AS column_b, count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS likeness
FROM v a JOIN v b ON a.v = b.v AND a.t < b.t JOIN n x ON a.t = x.t AND a.c = x.c JOIN n y ON b.t = y.t AND b.c = y.c GROUP BY ALL
"""
