"""Read the landed tables of one installation from a folder of Parquet files.

Every table lives at ``{folder}/{name}.parquet`` (a file or a folder of part
files).  Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan of whatever a job finally selects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fincairn.sources.shared_files import SharedFiles

# Tables of one installation, by role.
LEDGER_TABLES = ("gl_posting", "gl_transaction", "gl_txn_line")
REFERENCE_TABLES = (
    "ledger_account",
    "org_subsidiary",
    "org_location",
    "ref_site",
    "coa_map",
    "plan_budget",
    "sync_watermark_log",
    "catalog_column_snapshot",
)
INSTALLATION_TABLES = (
    "gl_posting",
    "gl_transaction",
    "gl_txn_line",
    "rcm_waterfall",
    "ledger_account",
    "org_subsidiary",
    "org_location",
    "ref_site",
    "coa_map",
    "plan_budget",
    "sync_watermark_log",
    "catalog_column_snapshot",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Merged schemas of tables read before, with the stamp of the files they were found in.
_SCHEMAS: dict[str, tuple[tuple, StructType]] = {}


def table_schema(spark: SparkSession, path: str) -> StructType:
    """Every column that any part file of a Parquet table has.

    Finding them opens the footers of all files, so the answer is kept until
    files are added or replaced.
    """
    stamp = SharedFiles(spark, path).stamp(path)
    known = _SCHEMAS.get(path)
    if known is None or known[0] != stamp:
        known = _SCHEMAS[path] = (stamp, spark.read.option("mergeSchema", "true").parquet(path).schema)
    return known[1]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy DataFrame over one landed table, with every column that any of its part files has.

    A column that a source has added is null in the rows of older files.
    """
    path = table_path(folder, name)
    return spark.read.schema(table_schema(spark, path)).parquet(path)


@dataclass(frozen=True)
class Tables:
    """Named access to the tables of one folder: ``Tables(spark, folder).gl_posting``."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def size(self, name: str) -> int:
        """Bytes of the table's files."""
        path = table_path(self.folder, name)
        return SharedFiles(self.spark, path).size(path)
