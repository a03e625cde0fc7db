"""Vector search and vector codes against plain Python versions, on small made-up vectors with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from fincairn.llm import vector_codes, vector_search
from fincairn.llm.vectors import integer_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, score string, code string"


def made_up_vectors(seed: int, n: int = 400) -> list[tuple]:
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 0.3) for _ in range(16)] for _ in range(5)]
    rows = [(i, [x + draw.gauss(0, 0.1) for x in draw.choice(centres)], draw.choice([0, 1, 2, None])) for i in range(n)]
    rows += [(n + i, rows[7][1], 1) for i in range(30)]  # equal vectors, so equal scores
    rows += [(1000, None, 1), (1001, [None] * 16, 1), (1002, [math.nan] * 16, None), (1003, [math.inf] + [0.0] * 15, 2), (1050, [0.0] * 16, 2)]
    return [(*x, "own", "own", "own") for x in rows]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_up_vectors(3), SCHEMA).repartition(5)


def kept(scale: int) -> dict[int, tuple[list[int], int | None]]:
    rows = {}
    for i, vector, label, *_ in made_up_vectors(3):
        if vector and all(x is not None and math.isfinite(x) for x in vector):
            rows[i] = [math.floor(scale * float(np.float32(x))) for x in vector], label
    return rows


@pytest.mark.parametrize("cell_rows", [1 << 14, 50])
def test_top_matches_equal_a_full_search(vectors, monkeypatch, cell_rows):
    monkeypatch.setattr(vector_search, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vector_search, "STEP", 7)
    rows = kept(256)
    expected = []
    for i in rows:
        if i % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(rows[i][0], x)), j) for j, (x, _) in rows.items() if j != i)
            expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:5], 1)]
    whole = integer_vectors(vectors, 256)
    result = vector_search.top_matches(whole, whole.where("vec_id % 10 = 0"))
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_top_matches_of_few_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (2, [3, -4]), (None, [9, 9]), (3, None)], "vec_id long, vector array<long>")
    assert sorted(map(tuple, vector_search.top_matches(rows, rows).collect())) == [(1, 1, 2, -5), (2, 1, 1, -5)]
    assert vector_search.top_matches(rows.limit(0), rows).count() == 0
    assert vector_search.top_matches(rows, rows.limit(0)).count() == 0


def test_products_of_large_integers_are_exact():
    draw = np.random.default_rng(1)
    left, right = draw.integers(-(1 << 29), 1 << 29, (20, 8)), draw.integers(-(1 << 29), 1 << 29, (8, 6))
    assert (vector_codes.exact_product(left, right) == left @ right).all()
    small, large = vector_search.exact(left >> 6, right.T >> 6), vector_search.exact(left, right.T)
    assert small[0].dtype == float and large[0].dtype == np.int64
    assert (small[0] @ small[1].T == (left >> 6) @ (right >> 6)).all()


def test_vector_codes_equal_plain_rounds(vectors):
    rows = kept(4096)
    parts = {i: [tuple(x[j : j + 2]) for j in range(0, 16, 2)] for i, (x, _) in rows.items()}
    books = [[parts[i][p] for i in sorted(parts)[:16]] for p in range(8)]

    def choose(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for x in parts.values():
                groups[choose(x[p], book)[1]].append(x[p])
            books[p] = [tuple(sum(y) // len(groups[j]) for y in zip(*groups[j])) if groups[j] else entry for j, entry in enumerate(book)]
    chosen = {i: [choose(x[p], books[p]) for p in range(8)] for i, x in parts.items()}
    errors = {i: sum(x[0] for x in y) for i, y in chosen.items()}
    sums = defaultdict(int)
    for i, error in errors.items():
        sums[rows[i][1]] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    expected = [(i, "".join(f"{x[1]:02x}" for x in chosen[i]), errors[i], sums[rows[i][1]], digest) for i in sorted(parts)]
    result = vector_codes.vector_codes(integer_vectors(vectors, 4096))
    assert sorted(map(tuple, result.select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect())) == expected


def test_vector_codes_of_few_rows(spark):
    rows = spark.createDataFrame([(1, None, [0] * 8), (1, None, [0] * 8), (None, 4, [5] * 8)], "vec_id long, label int, vector array<long>")
    result = vector_codes.vector_codes(rows).collect()
    assert sorted((x.vec_id or 0, x.error, x.label_error) for x in result) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert vector_codes.vector_codes(rows.limit(0)).count() == 0
