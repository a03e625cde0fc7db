"""Delimited text import and export, and row previews.

Imports keep every column as text (the typing step turns text into types
once, see ``plans.sync.typed_landing``).  Spark's CSV reader does the
parsing in parallel: short lines are padded with nulls, long lines cut to the
header width, an empty field is null, and a UTF-8 byte-order mark is not
part of the first name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fincairn.functions.names import clean_column_name, unique_names
from fincairn.sources.managed import ManagedTable


def read_delimited(
    spark: SparkSession, path: str, delimiter: str = ",", has_header: bool = True, multi_line: bool = False
) -> DataFrame:
    """All-text DataFrame of a delimited file; headers cleaned, or ``col_0..`` without header.

    ``multi_line`` allows quoted fields with line breaks (each file is then
    read by one task, so keep it off for large single files without them).
    """
    reader = (
        spark.read.option("header", has_header)
        .option("sep", delimiter)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    df = reader.csv(path)
    df = df.select(*[F.col(f"`{c}`").cast("string") for c in df.columns])
    if has_header:
        names = unique_names([clean_column_name(c) for c in df.columns])
    else:
        names = [f"col_{i}" for i in range(len(df.columns))]
    return df.toDF(*names)


def import_csv(
    spark: SparkSession, path: str, table_name: str, delimiter: str = ",", has_header: bool = True, multi_line: bool = False
) -> tuple[DataFrame, int]:
    """Import a delimited file into a managed table; returns the stored rows and their count."""
    df = read_delimited(spark, path, delimiter, has_header, multi_line)
    store = ManagedTable.named(spark, table_name)
    store.publish(df, note=f"import {path}")
    stored = store.read()
    return stored, stored.count()


def as_text_columns(df: DataFrame) -> DataFrame:
    """Every column as its Spark text form (numbers as plain digits)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DecimalType):
            c = c.cast("string")
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            # Plain digits where they hold the whole value, else the exact short form.
            plain = c.try_cast("decimal(38,10)")
            c = F.when(plain.cast("double") == c.cast("double"), plain.cast("string")).otherwise(c.cast("string"))
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write a query result as delimited text with a header line in every part file.

    Values are written in their text form, leading and trailing blanks kept;
    null is an empty field, and fields with the delimiter, quotes or line
    breaks are quoted with doubled quotes.
    """
    (
        as_text_columns(df)
        .write.mode("errorifexists")
        .option("header", True)
        .option("sep", delimiter)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .csv(path)
    )


PREVIEW_MAX_ROWS = 50
PREVIEW_TEXT_CHARS = 100


def preview(df: DataFrame, n: int = 10, max_chars: int = PREVIEW_TEXT_CHARS) -> DataFrame:
    """At most ``min(n, 50)`` rows with strings cut to their first ``max_chars`` characters."""
    n = max(0, min(int(n), PREVIEW_MAX_ROWS))
    cols = [
        F.substring(F.col(f.name), 1, max_chars).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.limit(n).select(*cols)


def preview_rows(spark: SparkSession, folder: str, table: str = "gl_transaction", n: int = 10) -> DataFrame:
    """A few rows of a landed table with long text shortened, for browsing."""
    from fincairn.sources.tables import read_table

    return preview(read_table(spark, folder, table), n)


def csv_export(spark: SparkSession, folder: str, table: str = "ledger_account") -> DataFrame:
    """Export a table as delimited text below the storage folder and read the file back."""
    import uuid

    from fincairn.session import storage_root
    from fincairn.sources.tables import read_table

    path = f"{storage_root(spark)}/exports/{table}-{uuid.uuid4().hex[:8]}"
    export_csv(read_table(spark, folder, table), path)
    return read_delimited(spark, path, multi_line=True)
