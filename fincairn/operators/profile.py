"""Column profiling, type inference and flag detection.

Every profile is one aggregation over all rows with one set of conditional
aggregates per column, never one job per column.  Buffers stay bounded:
distinct counts are exact counts or HyperLogLog sketches, and sample values
come from a per-column top-5 by value hash, which Spark limits on each map
partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def data_type_name(dtype: T.DataType) -> str:
    """The engine's simple type name (bigint, string, decimal(18,2), timestamp_ntz…)."""
    return dtype.simpleString()


def _as_text(df: DataFrame, column: str) -> F.Column:
    return F.col(column).cast("string")


def unpivot_text(df: DataFrame, columns: Sequence[str] | None = None, label: str | None = None) -> DataFrame:
    """Rows of (column_name, value as text) for the chosen columns, nulls kept."""
    cols = list(columns) if columns is not None else df.columns
    pairs = [F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in cols]
    out = df.select(F.inline(F.array(*pairs)))
    if label is not None:
        out = out.select(F.lit(label).alias("table_name"), "*")
    return out


def distinct_values(df: DataFrame) -> DataFrame:
    """Distinct (column_name, value as text) pairs over all columns, nulls left out.

    One shuffle on the pair; repeated values collapse in the map-side partial
    aggregation, so a value held by a large share of rows costs no skew.
    """
    return unpivot_text(df).where(F.col("value").isNotNull()).distinct()


def sample_values(pairs: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` of the distinct values per column (those with the smallest hash).

    The ranked window's limit is applied partially on each partition before
    the shuffle, so no column's values are gathered whole in one task.
    """
    w = Window.partitionBy("column_name").orderBy(F.xxhash64("value"), "value")
    ranked = pairs.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= k)
    return ranked.groupBy("column_name").agg(F.sort_array(F.collect_list("value")).alias("samples"))


def column_profile_from(df: DataFrame, k: int = 5) -> DataFrame:
    """Type, exact distinct and null counts and up to ``k`` samples per column.

    Distinct counts and samples both come from one distinct (column, value)
    frame; null counts from one global aggregation.  Distinctness is judged
    on the text form, which is exact for strings, integers, dates and times.
    """
    nulls = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in df.columns])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(data_type_name(df.schema[c].dataType)).alias("data_type"),
            F.col(c).alias("null_count"),
        )
        for c in df.columns
    ]
    stats = nulls.select(F.inline(F.array(*rows)))
    pairs = distinct_values(df)
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    out = stats.join(counts, "column_name", "left").join(sample_values(pairs, k), "column_name", "left")
    return out.select(
        "column_name",
        "data_type",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        "null_count",
        F.coalesce("samples", F.array().cast("array<string>")).alias("samples"),
    )


def column_profile_approx_from(df: DataFrame, rsd: float = 0.03) -> DataFrame:
    """Exact row and null counts with HyperLogLog distinct estimates, one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs += [
            F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_{c}"),
            F.approx_count_distinct(F.col(c), rsd).alias(f"d_{c}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("row_count"),
            F.col(f"n_{c}").alias("null_count"),
            F.col(f"d_{c}").alias("distinct_estimate"),
        )
        for c in df.columns
    ]
    return wide.select(F.inline(F.array(*rows)))


# Name rules for logical types, checked in this order after the id and date rules.
MONEY_WORDS = ("amount", "balance", "rate", "price", "cost", "total", "debit", "credit")
COUNT_WORDS = ("count", "quantity", "number", "num")
REFERENCE_NAMES = (
    "account",
    "subsidiary",
    "department",
    "location",
    "class",
    "customer",
    "vendor",
    "employee",
    "item",
    "currency",
    "parent",
    "transaction",
    "transactionline",
)
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def _name_rule(name: str) -> str | None:
    n = name.lower()
    if n == "id" or n.endswith("id"):
        return "integer"
    if "date" in n:
        return "date"
    return None


def _late_name_rule(name: str) -> str | None:
    n = name.lower()
    if any(w in n for w in MONEY_WORDS):
        return "decimal"
    if any(w in n for w in COUNT_WORDS):
        return "integer"
    if n in REFERENCE_NAMES:
        return "reference"
    return None


def infer_types_from(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Logical type of every column of all-text tables, from its name and all values.

    Value tests (all T/F, all numbers, any decimal point) are conditional
    aggregates of one pass per table; the name rules are applied around them.
    """
    frames = []
    for table_name, df in tables.items():
        aggs = []
        for c in df.columns:
            v = F.trim(F.col(c).cast("string"))
            aggs += [
                F.count(v).alias(f"n_{c}"),
                F.coalesce(F.bool_and(F.when(v.isNotNull(), v.isin("T", "F"))), F.lit(False)).alias(f"tf_{c}"),
                F.coalesce(F.bool_and(F.when(v.isNotNull(), v.rlike(NUMBER_PATTERN))), F.lit(False)).alias(f"num_{c}"),
                F.coalesce(F.bool_or(F.when(v.isNotNull(), v.contains("."))), F.lit(False)).alias(f"dot_{c}"),
            ]
        wide = df.agg(*aggs)
        rows = []
        for c in df.columns:
            early, late = _name_rule(c), _late_name_rule(c)
            has = F.col(f"n_{c}") > 0
            if early:
                logical = F.lit(early)
            else:
                tail = F.lit(late) if late else (
                    F.when(has & F.col(f"num_{c}") & F.col(f"dot_{c}"), F.lit("decimal"))
                    .when(has & F.col(f"num_{c}"), F.lit("integer"))
                    .otherwise(F.lit("string"))
                )
                logical = F.when(has & F.col(f"tf_{c}"), F.lit("boolean")).otherwise(tail)
            rows.append(
                F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), logical.alias("logical_type"))
            )
        frames.append(wide.select(F.inline(F.array(*rows))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Value sets a binary flag column may use (text forms compare after trimming).
FLAG_TEXT_SETS = (("0", "1"), ("Y", "N"), ("True", "False"), ("Yes", "No"), ("T", "F"))
STATUS_WORDS = ("active", "terminated", "inactive", "unused", "enabled", "disabled", "closed")
PERIOD_WORDS = ("fy", "fiscal", "core")


def flag_type(name: str) -> str:
    n = name.lower()
    if any(w in n for w in STATUS_WORDS):
        return "status"
    if any(w in n for w in PERIOD_WORDS):
        return "period"
    return "custom"


def display_name(name: str) -> str:
    text = name.replace("_", " ")
    return text[:1].upper() + text[1:]


def _flag_value(df: DataFrame, c: str) -> tuple[F.Column, bool]:
    """Value of column ``c`` as flag text, and whether the column is numeric/boolean."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, T.BooleanType):
        return F.when(F.col(c), F.lit("1")).when(~F.col(c), F.lit("0")), True
    if isinstance(dtype, T.NumericType):
        col = F.col(c)
        return F.when(col == 0, F.lit("0")).when(col == 1, F.lit("1")).when(col.isNotNull(), F.lit("other")), True
    if isinstance(dtype, T.StringType):
        return F.trim(F.col(c)), False
    return F.when(F.col(c).isNotNull(), F.lit("other")), True


def detect_flags_from(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Binary flag columns of the given tables with their type and values.

    One aggregation per table: for each column the count of non-null values,
    whether all lie in each allowed set, and the set of allowed values seen
    (at most a handful, so the collected set stays bounded).
    """
    allowed = sorted({v for s in FLAG_TEXT_SETS for v in s})
    frames = []
    for table_name, df in tables.items():
        aggs = []
        plans = []
        for c in df.columns:
            v, numeric = _flag_value(df, c)
            sets = [("0", "1")] if numeric else list(FLAG_TEXT_SETS)
            aggs.append(F.count(v).alias(f"n_{c}"))
            for i, s in enumerate(sets):
                aggs.append(
                    F.coalesce(F.bool_and(F.when(v.isNotNull(), v.isin(*s))), F.lit(False)).alias(f"s{i}_{c}")
                )
            aggs.append(F.sort_array(F.collect_set(F.when(v.isin(*allowed), v))).alias(f"v_{c}"))
            plans.append((c, len(sets)))
        wide = df.agg(*aggs)
        rows = []
        for c, nsets in plans:
            is_flag = (F.col(f"n_{c}") > 0) & F.greatest(*[F.col(f"s{i}_{c}") for i in range(nsets)]) if nsets > 1 else (
                (F.col(f"n_{c}") > 0) & F.col(f"s0_{c}")
            )
            rows.append(
                F.struct(
                    is_flag.alias("is_flag"),
                    F.lit(table_name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.lit(flag_type(c)).alias("flag_type"),
                    F.lit(display_name(c)).alias("display_name"),
                    F.col(f"v_{c}").alias("values"),
                )
            )
        frames.append(wide.select(F.inline(F.array(*rows))).where("is_flag").drop("is_flag"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def detect_rollups_from(df: DataFrame, id_column: str, label_column: str, lo: int = 2, hi: int = 50) -> DataFrame:
    """String columns (other than id and label) with ``lo``..``hi`` distinct non-null values."""
    cols = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in (id_column, label_column)
    ]
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_count bigint")
    wide = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("distinct_count")) for c in cols]
    out = wide.select(F.inline(F.array(*rows)))
    return out.where(F.col("distinct_count").between(lo, hi))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for every table, all rows counted."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_classes_from(tables: Mapping[str, DataFrame], reference_max_rows: int = 5000) -> DataFrame:
    """Reference or fact class by row count, with a size rank (largest first)."""
    counts = row_counts(tables)
    w = Window.orderBy(F.col("row_count").desc(), F.col("table_name").asc())
    return counts.select(
        "table_name",
        "row_count",
        F.when(F.col("row_count") <= reference_max_rows, F.lit("reference")).otherwise(F.lit("fact")).alias("class"),
        F.row_number().over(w).cast("int").alias("size_rank"),
    )


LABEL_NAMES = ("name", "description", "title", "label")
PARENT_NAMES = ("parentid", "parent_id", "parent")


def dimension_columns(table_name: str, columns: Sequence[str]) -> tuple[str | None, str | None, bool]:
    """(id column, label column, hierarchical) from a table's column names."""
    t = table_name.lower()
    id_names = {"id", f"{t}id", f"{t}_id"}
    label_names = set(LABEL_NAMES) | {f"{t}name", f"{t}_name"}
    id_col = label_col = None
    for c in columns:
        if c.lower() in id_names:
            id_col = c
        if c.lower() in label_names:
            label_col = c
    hierarchical = any(c.lower() in PARENT_NAMES for c in columns)
    return id_col, label_col, hierarchical


def detect_dimensions_from(tables: Mapping[str, DataFrame], max_rows: int = 10000) -> DataFrame:
    """Small tables with an id and a label column, and whether they carry a parent.

    The column tests run on the schemas; the row counts run on Spark.
    """
    counts = row_counts(tables).where(F.col("row_count") <= max_rows)
    id_expr = label_expr = hier_expr = None
    for name, df in tables.items():
        id_col, label_col, hier = dimension_columns(name, df.columns)
        if not (id_col and label_col):
            continue
        is_t = F.col("table_name") == name
        id_expr = (F.when if id_expr is None else id_expr.when)(is_t, F.lit(id_col))
        label_expr = (F.when if label_expr is None else label_expr.when)(is_t, F.lit(label_col))
        hier_expr = (F.when if hier_expr is None else hier_expr.when)(is_t, F.lit(hier))
    if id_expr is None:
        id_expr = label_expr = F.lit(None).cast("string")
        hier_expr = F.lit(None).cast("boolean")
    out = counts.select(
        "table_name",
        id_expr.alias("id_column"),
        label_expr.alias("label_column"),
        hier_expr.alias("hierarchical"),
        "row_count",
    )
    return out.where(F.col("id_column").isNotNull())
