"""Source readers by kind: one registry from a source name to a DataFrame reader.

Connectors plug in by registering a function ``(spark, **options) -> DataFrame``.
Built-in kinds cover Parquet folders, delimited files and JDBC tables; the
JDBC reader takes the options of ``extract.jdbc_options`` and optional slice
predicates, each of which becomes one parallel partition of the read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

Reader = Callable[..., DataFrame]
_READERS: dict[str, Reader] = {}


def register(kind: str, reader: Reader) -> None:
    _READERS[kind] = reader


def read_source(spark: SparkSession, kind: str, **options) -> DataFrame:
    if kind not in _READERS:
        raise KeyError(f"no reader registered for {kind!r}; known: {sorted(_READERS)}")
    return _READERS[kind](spark, **options)


def _parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _delimited(spark: SparkSession, path: str, delimiter: str = ",", has_header: bool = True) -> DataFrame:
    from fincairn.sources.files import read_delimited

    return read_delimited(spark, path, delimiter, has_header)


def _jdbc(spark: SparkSession, options: dict[str, str], predicates: Sequence[str] | None = None) -> DataFrame:
    if predicates:
        props = {k: v for k, v in options.items() if k not in ("url", "dbtable")}
        return spark.read.jdbc(options["url"], options["dbtable"], predicates=list(predicates), properties=props)
    return spark.read.format("jdbc").options(**options).load()


register("parquet", _parquet)
register("csv", _delimited)
register("jdbc", _jdbc)


def register_namespaced(spark: SparkSession, prefix: str, tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """Register each source table as a view named ``prefix__raw`` (schema dots as ``__``).

    A view still registered under its old unprefixed name is moved to the
    managed name, unless the managed name already exists (then the old name
    is left alone).  Returns the (old, new) pairs that were moved.
    """
    from fincairn.functions.names import managed_name

    moved = []
    for raw, df in tables.items():
        new = managed_name(prefix, raw)
        old = raw.replace(".", "__")
        if spark.catalog.tableExists(new):
            continue
        if old != new and spark.catalog.tableExists(old):
            spark.table(old).createOrReplaceTempView(new)
            spark.catalog.dropTempView(old)
            moved.append((old, new))
        else:
            df.createOrReplaceTempView(new)
    return moved
