"""Semantic layer: entities, measures, calculated fields and relationships.

A semantic model names entities (a DataFrame each), their measures
(aggregate SQL expressions) and calculated fields (row expressions), and the
relationships between entities.  A query lists measures, group-by fields,
filters, order and limit over qualified names ``entity.field``; it compiles to
DataFrame calls: calculated fields are projected on their own entity before
any join, entities are joined along the first relationship touching the set
already joined, then one ``groupBy().agg()``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions import TOTAL_TYPE, money
from fincairn.operators.current import current_rows
from fincairn.sources.shared_files import SharedFiles
from fincairn.sources.tables import Tables


@dataclass(frozen=True)
class Entity:
    name: str
    load: Callable[[], DataFrame]
    measures: Mapping[str, str] = field(default_factory=dict)
    calculated: Mapping[str, str] = field(default_factory=dict)
    table: str | None = None  # where ``load`` finds its rows; needed to save a model


@dataclass(frozen=True)
class Relationship:
    from_entity: str
    to_entity: str
    from_columns: tuple[str, ...]
    to_columns: tuple[str, ...]
    join_type: str = "left"


@dataclass
class SemanticModel:
    entities: dict[str, Entity]
    relationships: list[Relationship]

    def join_path(self, names: Sequence[str]) -> list[tuple[Relationship, str]]:
        """Relationships that join ``names`` starting from the first one.

        Each further entity is reached by the shortest chain of relationships
        from the entities already joined (breadth-first, relationships in
        declaration order), adding any entity in between.  Raises when an
        entity cannot be reached.
        """
        joined = [names[0]]
        steps: list[tuple[Relationship, str]] = []
        for target in names[1:]:
            if target in joined:
                continue
            frontier = list(joined)
            parent: dict[str, tuple[Relationship, str]] = {}
            seen = set(joined)
            while frontier and target not in seen:
                nxt = []
                for node in frontier:
                    for rel in self.relationships:
                        if rel.from_entity == node:
                            other = rel.to_entity
                        elif rel.to_entity == node:
                            other = rel.from_entity
                        else:
                            continue
                        if other not in seen:
                            seen.add(other)
                            parent[other] = (rel, node)
                            nxt.append(other)
                frontier = nxt
            if target not in seen:
                raise ValueError(f"no relationship reaches {target!r} from {joined}")
            chain = []
            node = target
            while node not in joined:
                rel, prev = parent[node]
                chain.append((rel, node))
                node = prev
            for rel, node in reversed(chain):
                steps.append((rel, node))
                joined.append(node)
        return steps


def save_model(spark: SparkSession, model: SemanticModel, path: str) -> None:
    """Write a model to a new JSON file in a shared folder; a file that exists is left alone."""
    if unnamed := [x.name for x in model.entities.values() if not x.table]:
        raise ValueError(f"entities without a table name: {unnamed}")
    entities = [{"name": x.name, "table": x.table, "measures": dict(x.measures), "calculated": dict(x.calculated)} for x in model.entities.values()]
    relationships = [
        {"from": x.from_entity, "to": x.to_entity, "columns": [*map(list, zip(x.from_columns, x.to_columns))], "join": x.join_type} for x in model.relationships
    ]
    if not SharedFiles(spark, path).create(path, json.dumps({"entities": entities, "relationships": relationships}, indent=2, ensure_ascii=False)):
        raise FileExistsError(path)


def load_model(spark: SparkSession, path: str, table: Callable[[str], DataFrame]) -> SemanticModel:
    """The model in a JSON file; ``table`` gives the rows of a table by its name.

    Entities have a ``name``, a ``table`` and, if any, ``measures`` and
    ``calculated`` fields as SQL expressions.  Relationships have ``from`` and
    ``to`` entities and pairs of ``columns``; without ``join`` they keep every
    row of the ``from`` side.
    """
    content = json.loads(SharedFiles(spark, path).read(path))
    entities = {
        x["name"]: Entity(x["name"], partial(table, x["table"]), x.get("measures", {}), x.get("calculated", {}), x["table"]) for x in content["entities"]
    }
    relationships = []
    for x in content.get("relationships", []):
        if unknown := {x["from"], x["to"]} - entities.keys():
            raise ValueError(f"relationship with unknown entities {sorted(unknown)}")
        left, right = zip(*x["columns"])
        relationships.append(Relationship(x["from"], x["to"], left, right, x.get("join") or "left"))
    return SemanticModel(entities, relationships)


def _qualified(entity: str, column: str) -> str:
    return f"{entity}__{column}"


def _entity_frame(entity: Entity) -> DataFrame:
    df = entity.load()
    for name, expr in entity.calculated.items():
        df = df.withColumn(name, F.expr(expr))
    return df.select(*[F.col(c).alias(_qualified(entity.name, c)) for c in df.columns])


def _ref(name: str) -> str:
    entity, column = name.split(".", 1)
    return _qualified(entity, column)


def _literal_filter(col: Column, value: Any) -> Column:
    if value is None:
        return col.isNull()
    if isinstance(value, (list, tuple, set)):
        return col.isin(*value)
    return col == F.lit(value)


def semantic_query(
    model: SemanticModel,
    measures: Sequence[str],
    group_by: Sequence[str] = (),
    filters: Mapping[str, Any] | None = None,
    order_by: Sequence[str] = (),
    limit: int | None = None,
    entities: Sequence[str] = (),
) -> DataFrame:
    """Compile and run a semantic query; names are ``entity.field``.

    ``entities`` are joined in their order before those that other names
    mention.  Without measures and groups the result has all columns of the
    joined entities, under their own names where only one entity has them and
    as ``entity__field`` elsewhere.
    """
    touched = list(dict.fromkeys(entities))
    for n in [*measures, *group_by, *(filters or {}), *order_by]:
        e = n.split(".", 1)[0]
        if e not in touched:
            touched.append(e)
    base = touched[0]
    df = _entity_frame(model.entities[base])
    for rel, name in model.join_path(touched):
        other = _entity_frame(model.entities[name])
        if rel.to_entity == name:
            cond = [df[_qualified(rel.from_entity, a)] == other[_qualified(rel.to_entity, b)]
                    for a, b in zip(rel.from_columns, rel.to_columns)]
            how = rel.join_type
        else:
            cond = [df[_qualified(rel.to_entity, b)] == other[_qualified(rel.from_entity, a)]
                    for a, b in zip(rel.from_columns, rel.to_columns)]
            how = {"left": "right", "right": "left"}.get(rel.join_type, rel.join_type)
        df = df.join(other, cond, how)
    for key, value in (filters or {}).items():
        df = df.where(_literal_filter(F.col(_ref(key)), value))
    aggs = []
    for m in measures:
        entity, name = m.split(".", 1)
        aggs.append(F.expr(_qualify(model.entities[entity].measures[name], entity, df.columns)).alias(name))
    groups = [F.col(_ref(g)).alias(g.split(".", 1)[1]) for g in group_by]
    if aggs:
        out = df.groupBy(*groups).agg(*aggs)
    elif groups:
        out = df.select(*groups)
    else:
        plain = [c.split("__", 1)[1] for c in df.columns]
        out = df.toDF(*(p if plain.count(p) == 1 else c for p, c in zip(plain, df.columns)))
    if order_by:
        out = out.orderBy(*[_ref(o) if _ref(o) in out.columns else o.split(".", 1)[1] for o in order_by])
    if limit is not None:
        out = out.limit(limit)
    return out


# Text literals, or names that are neither part of a longer one nor a function's.
_LITERAL_OR_NAME = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|(?<![\w.])(?:`(\w+)`|([A-Za-z_]\w*))(?!\w|\s*\()""")


def _qualify(expr: str, entity: str, columns: Sequence[str]) -> str:
    """The expression with the entity's columns under their qualified names; literals stay as they are."""

    def name(match: re.Match) -> str:
        qualified = _qualified(entity, match[1] or match[2] or "")
        return f"`{qualified}`" if qualified in columns else match[0]

    return _LITERAL_OR_NAME.sub(name, expr)


def ledger_model(spark: SparkSession, folder: str) -> SemanticModel:
    """Semantic model over the ledger: posting lines, transaction lines, accounts, subsidiaries."""
    t = Tables(spark, folder)

    def postings() -> DataFrame:
        cur = current_rows(t.gl_posting, "gl_posting")
        return cur.select("transaction", "transactionline", "accountingbook", "account", "posting", money("amount").alias("amount"))

    def lines() -> DataFrame:
        return current_rows(t.gl_txn_line, "gl_txn_line").select("transaction", "id", "subsidiary", "department", "location")

    entities = {
        "posting": Entity("posting", postings, {"total_amount": f"CAST(SUM(amount) AS {TOTAL_TYPE})", "line_count": "COUNT(*)"}),
        "account": Entity("account", lambda: t.ledger_account.select("id", "accttype", "fullname"), {}, {"type_group": "trim(accttype)"}),
        "line": Entity("line", lines),
        "subsidiary": Entity("subsidiary", lambda: t.org_subsidiary.select("id", "name", "parent")),
    }
    relationships = [
        Relationship("posting", "account", ("account",), ("id",), "left"),
        Relationship("posting", "line", ("transaction", "transactionline"), ("transaction", "id"), "left"),
        Relationship("line", "subsidiary", ("subsidiary",), ("id",), "left"),
    ]
    return SemanticModel(entities, relationships)


def semantic_query_report(spark: SparkSession, folder: str) -> DataFrame:
    """Total amount and line count of posted lines per account type group."""
    model = ledger_model(spark, folder)
    return semantic_query(
        model,
        measures=["posting.total_amount", "posting.line_count"],
        group_by=["account.type_group"],
        filters={"posting.posting": "T"},
    ).select("type_group", "total_amount", "line_count")


def semantic_join(spark: SparkSession, folder: str) -> DataFrame:
    """Posted amount and line count per subsidiary name across three entities."""
    model = ledger_model(spark, folder)
    return semantic_query(
        model,
        measures=["posting.total_amount", "posting.line_count"],
        group_by=["subsidiary.name"],
        filters={"posting.posting": "T"},
    ).select("name", "total_amount", "line_count")


# Reference SQL (DuckDB) for the two semantic questions.
SEMANTIC_QUERY_SQL = r"""
WITH p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "transaction", transactionline, accountingbook ORDER BY lastmodifieddate DESC) AS rn
    FROM gl_posting) WHERE rn = 1)
SELECT trim(a.accttype) AS type_group,
       CAST(sum(CASE WHEN regexp_full_match(replace(trim(p.amount), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?')
                THEN TRY_CAST(replace(trim(p.amount), ',', '') AS DECIMAL(18,2)) END) AS DECIMAL(38,2)) AS total_amount,
       count(*) AS line_count
FROM p LEFT JOIN ledger_account a ON p.account = a.id
WHERE p.posting = 'T'
GROUP BY 1
"""

SEMANTIC_JOIN_SQL = r"""
WITH p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "transaction", transactionline, accountingbook ORDER BY lastmodifieddate DESC) AS rn
    FROM gl_posting) WHERE rn = 1),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "transaction", id ORDER BY lastmodifieddate DESC) AS rn
    FROM gl_txn_line) WHERE rn = 1)
SELECT s.name,
       CAST(sum(CASE WHEN regexp_full_match(replace(trim(p.amount), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?')
                THEN TRY_CAST(replace(trim(p.amount), ',', '') AS DECIMAL(18,2)) END) AS DECIMAL(38,2)) AS total_amount,
       count(*) AS line_count
FROM p LEFT JOIN l ON p."transaction" = l."transaction" AND p.transactionline = l.id
       LEFT JOIN org_subsidiary s ON l.subsidiary = s.id
WHERE p.posting = 'T'
GROUP BY 1
"""
