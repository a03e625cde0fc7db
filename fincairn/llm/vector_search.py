"""The rows with the highest inner products for many queries, found exactly with a table of pivot distances.

Giving every row one more component lifts all rows to the same length, and the
order by inner product becomes the order by distance.  Each row knows its
distances to a few pivots.  By the triangle inequality they bound its distance
to a query from below, so a search takes the rows in the order of their bounds
and stops where no bound can beat the matches found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fincairn.llm.tables import stored
from fincairn.llm.vectors import integer_vectors, matrix

PIVOTS = 32
# Pivots are chosen among this many rows; the sample only steers the search, its result is exact.
SAMPLE_ROWS = 1024
# Queries and rows meet in cells of this many of each, whatever the size of the tables.
CELL_ROWS = 1 << 14
STEP = 512  # rows compared at first, in the order of their bounds; twice as many each further time


def exact(*tables: np.ndarray) -> list[np.ndarray]:
    """Integer rows as floating-point ones if all sums of their products stay below 2**53, else as they are."""
    largest = max(1, *(int(np.abs(x).max(initial=0)) for x in tables))
    return [x.astype(float) if x.shape[1] * largest**2 < 1 << 53 else x for x in tables]


def spread(rows: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the rows, each as far as possible from those taken before."""
    taken = [0]
    away = ((rows - rows[0]) ** 2).sum(1)
    while len(taken) < n and away.max() > 0:
        taken.append(int(away.argmax()))
        away = np.minimum(away, ((rows - rows[taken[-1]]) ** 2).sum(1))
    return rows[taken]


def lifted(rows: np.ndarray, radius: float) -> np.ndarray:
    """The rows with a component that gives each of them the length ``radius``."""
    rows = rows.astype(float)
    return np.column_stack((rows, np.sqrt(np.maximum(0, radius**2 - (rows**2).sum(1)))))


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(0, squares))


def best_of(query: np.ndarray, own: int, k: int, least: float, reach: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows for a query, save those below ``least``.

    ``reach`` holds for each row the highest score that its bound allows.
    """
    able = np.flatnonzero((reach >= least) & (ids != own))
    able = able[np.argsort(-reach[able], kind="stable")]
    found, scores = ids[:0], np.zeros(0, np.int64)
    at, step = 0, STEP
    while at < len(able) and (len(found) < k or reach[able[at]] >= scores[-1]):
        part = able[at : at + step]
        new = (rows[part] @ query).astype(np.int64)
        if len(found) == k:
            part, new = part[new >= scores[-1]], new[new >= scores[-1]]
        found, scores = np.concatenate((found, ids[part])), np.concatenate((scores, new))
        order = np.lexsort((found, -scores))[:k]
        found, scores = found[order], scores[order]
        at, step = at + step, 2 * step
    return found, scores


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query its ``k`` rows with the highest inner products: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``vector``, integer vectors of one length.
    Ties go to the smaller vec_id, and a query never meets a row with its own
    vec_id.  Rows that share a vec_id count as one, the smallest vector of them;
    rows without a vec_id or a vector take no part.  A query with fewer than
    ``k`` other rows gets them all.
    """
    def one_each(table: DataFrame) -> DataFrame:
        return stored(table.where("vec_id is not null and vector is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("vector").alias("vector")))

    rows, queries = one_each(vectors), one_each(queries)
    length = F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * x)")
    n, square = rows.agg(F.count("*"), F.max(length)).first()
    schema = "query_id long, vec_id long, score long"
    if not n:
        return rows.sparkSession.createDataFrame([], schema).selectExpr("query_id", "1 as rank", "vec_id", "score")
    radius = math.sqrt(square) + 1
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    sample_ids, sample = sample["vec_id"].to_numpy(), matrix(sample["vector"])
    pivots = spread(lifted(sample, radius), PIVOTS)

    def with_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = distances(lifted(matrix(batch["vector"]), radius), pivots)
                starts = np.arange(0, away.size + 1, len(pivots), dtype=np.int32)
                yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(starts, away.ravel())], ["vec_id", "vector", "away"])

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 3]
        if len(asked) and len(held):
            ids, found = held["vec_id"].to_numpy(), matrix(held["vector"])
            away = np.ascontiguousarray(matrix(held["away"]).T)
            wanted = matrix(asked["vector"])
            squares = (wanted.astype(float) ** 2).sum(1)
            from_query = distances(np.column_stack((wanted.astype(float), np.zeros(len(wanted)))), pivots)
            wanted, found, chosen = exact(wanted, found, sample)
            known = (wanted @ chosen.T).astype(float)
            for i, own in enumerate(asked["vec_id"].to_numpy()):
                others = known[i][sample_ids != own]
                least = np.partition(others, -k)[-k] if len(others) >= k else -np.inf
                bound = np.abs(away - from_query[i][:, None]).max(0)
                # Rounding errors stay far below the added part.
                reach = (squares[i] + radius**2 - bound**2) / 2 + 1e-9 * (squares[i] + radius**2) + 1e-3
                ids_found, scores = best_of(wanted[i], own, k, least, reach, ids, found)
                out.append((np.full(len(scores), own), ids_found, scores))
        return pa.table([np.concatenate(x) for x in zip(*out)], ["query_id", "vec_id", "score"])

    row_cells = math.ceil(n / CELL_ROWS)
    query_cells = max(1, math.ceil(queries.count() / CELL_ROWS))

    def cell(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count))

    def every(count: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    held = stored(rows.mapInArrow(with_distances, "vec_id long, vector array<long>, away array<double>"))
    held = held.select("*", cell(row_cells).alias("row_cell"), every(query_cells).alias("query_cell"))
    asked = queries.select("*", cell(query_cells).alias("query_cell"), every(row_cells).alias("row_cell"))
    cells = asked.groupBy("row_cell", "query_cell").cogroup(held.groupBy("row_cell", "query_cell"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = cells.applyInArrow(search, schema).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding (by vec_id) among all others, components in 256ths."""
    vectors = integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"), 256)
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))
