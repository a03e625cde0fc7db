"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is exact on integers.  Matrix products run in floating point on
limbs of the integers, so short that no sum reaches 2**53, and are put together
again as 64-bit integers.  Codes and codebooks are therefore the same on every
machine and for every partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.llm.tables import stored
from fincairn.llm.vectors import integer_vectors, matrix


@dataclass(frozen=True)
class CodeShape:
    parts: int = 8
    entries: int = 16
    rounds: int = 6


def limbs(values: np.ndarray, terms: int) -> list[tuple[int, np.ndarray]]:
    """The integers as sums of floating-point arrays, each with its power of two.

    A sum of ``terms`` products of such arrays stays below 2**53.
    """
    width = (52 - terms.bit_length()) // 2
    out, shift = [], 0
    while True:
        top = np.abs(values).max(initial=0) < 1 << width
        low = values if top else values & ((1 << width) - 1)
        out.append((shift, low.astype(float)))
        if top:
            return out
        values, shift = values >> width, shift + width


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product of two integer matrices as 64-bit integers."""
    total = np.zeros((left.shape[0], right.shape[1]), np.int64)
    second = limbs(right, left.shape[1])
    for a, x in limbs(left, left.shape[1]):
        for b, y in second:
            total += (x @ y).astype(np.int64) << (a + b)
    return total


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the first of its nearest entries and the squared distance to it."""
    squares = (parts**2).sum(1)[:, None] + (entries**2).sum(1) - 2 * exact_product(parts, entries.T)
    codes = squares.argmin(1)
    return codes, squares[np.arange(len(codes)), codes]


def trained_codebooks(vectors: DataFrame, shape: CodeShape = CodeShape()) -> np.ndarray:
    """Codebooks (part, entry, position) after ``shape.rounds`` rounds over all vectors.

    They start as the parts of the vectors with the smallest vec_ids (ties:
    smaller vector; rows without a vec_id give none).  In each round an entry
    becomes the mean of the parts nearest to it, rounded down; unused entries
    stay.  Only sums for each entry, of fixed size, reach Spark's driver.
    """
    first = vectors.where("vec_id is not null").select("vec_id", "vector").orderBy("vec_id", "vector").limit(shape.entries).toArrow()
    books = np.zeros((shape.parts, 0, 0), np.int64)
    if len(first):
        books = np.ascontiguousarray(matrix(first["vector"]).reshape(len(first), shape.parts, -1).transpose(1, 0, 2))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(books.shape, np.int64)
        count = np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            if not len(batch):
                continue
            for i, parts in enumerate(matrix(batch["vector"]).reshape(len(batch), shape.parts, -1).transpose(1, 0, 2)):
                chosen = nearest(parts, books[i])[0][None] == np.arange(books.shape[1])[:, None]
                total[i] += exact_product(chosen.astype(np.int64), parts)
                count[i] += chosen.sum(1)
        for i, j in np.argwhere(count):
            places = np.arange(books.shape[2])
            yield pa.record_batch([np.full(len(places), i), np.full(len(places), j), places, total[i, j], np.full(len(places), count[i, j])], ["part", "entry", "place", "total", "n"])

    for _ in range(shape.rounds if len(first) else 0):
        partial = vectors.select("vector").mapInArrow(sums, "part long, entry long, place long, total long, n long")
        books = books.copy()
        for x in partial.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            books[x.part, x.entry, x.place] = x.total // x.n
    return books


def coded_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``codes``, the entry number of each part, and ``error``, the squared distance to the entries."""

    @F.arrow_udf("struct<codes: array<int>, error: long>")
    def coded(vector: pa.Array) -> pa.Array:
        codes, error = np.zeros((len(vector), len(books)), np.int32), np.zeros(len(vector), np.int64)
        if len(vector):
            for i, parts in enumerate(matrix(vector).reshape(len(vector), len(books), -1).transpose(1, 0, 2)):
                codes[:, i], away = nearest(parts, books[i])
                error += away
        starts = np.arange(0, codes.size + 1, len(books), dtype=np.int32)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(starts, codes.ravel()), pa.array(error)], ["codes", "error"])

    return vectors.withColumn("coded", coded("vector")).select("*", "coded.codes", "coded.error").drop("coded")


def vector_codes(vectors: DataFrame, shape: CodeShape = CodeShape()) -> DataFrame:
    """Per row of ``vectors`` (vec_id, label, vector): vec_id, code, error, label_error, codebooks_sha256.

    ``vector`` holds integers below 2**29 in size, as many in each row, and a
    multiple of ``shape.parts``.  ``code`` has two hexadecimal digits for each
    part.  ``label_error`` sums the errors of all rows with the same label;
    those without one count together.  Repeated rows count each and give a row
    each.  An empty table gives an empty one.
    """
    vectors = stored(vectors.select("vec_id", "label", "vector"))
    books = trained_codebooks(vectors, shape)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.expr("array_join(transform(codes, x -> lpad(lower(hex(x)), 2, '0')), '')")
    coded = stored(coded_vectors(vectors, books).select("vec_id", "label", code.alias("code"), "error"))
    sums = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all embeddings, components in 4096ths."""
    return vector_codes(integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding"), 4096))
