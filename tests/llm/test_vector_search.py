"""Vector codes and highest inner products against plain NumPy on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwell.llm import top_scores, vector_codes

ODD = [None, [], [float("nan")] * 16, [1.0, None], [float("inf")] * 16]


def made_up_vectors(seed, rows, width=16):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((9, width))
    x = centres[rng.integers(9, size=rows)] + 0.3 * rng.standard_normal((rows, width))
    x[: rows // 3] = x[0]
    return x.tolist()


def table(spark, vectors):
    rows = [(i, v, i % 4 or None, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, Grid string")


def padded(vectors, scale, width):
    whole = {i: v for i, v in enumerate(vectors) if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    return {i: np.floor(scale * np.array(v + [0.0] * (width - len(v)))).astype(np.int64) for i, v in whole.items()}


@pytest.mark.parametrize("parts, block", [(1, 4096), (2, 4096), (4, 7)])
def test_top_products_equal_brute_force(spark, parts, block):
    vectors = made_up_vectors(2, 300) + ODD + [[0.0] * 16, [-3.0] * 16]
    got = top_scores.top_inner_products(table(spark, vectors), F.col("vec_id") % 5 == 0, parts=parts, block_queries=block)
    grid = padded(vectors, 256, 16)
    want = set()
    for q in (i for i in grid if i % 5 == 0):
        order = sorted((-int(grid[q] @ v), i) for i, v in grid.items() if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(order)}
    assert {tuple(r) for r in got.collect()} == want


def test_top_products_of_few_repeated_and_no_rows(spark):
    few = table(spark, [[1.0, 0.0], [0.5], None])
    got = top_scores.top_inner_products(few.union(few), F.col("vec_id") >= 0)
    assert {tuple(r) for r in got.collect()} == {(0, 1, 1, 256 * 128), (1, 1, 0, 256 * 128)}
    assert top_scores.top_inner_products(few.where("vec_id > 9"), F.col("vec_id") >= 0).count() == 0


def test_equal_average_search_finds_the_nearest_entry():
    rng = np.random.default_rng(3)
    for spread in (2, 40, 5000):
        points, book = rng.integers(-spread, spread, (800, 4)), rng.integers(-spread, spread, (16, 4))
        apart = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        entry, distance = vector_codes.nearest_entries(points, book)
        assert (entry == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def brute_force_codes(grid, parts, entries, rounds):
    x = np.stack([grid[i] for i in sorted(grid)]).reshape(len(grid), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        apart = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        for p in range(parts):
            for e in range(len(books[p])):
                if not last and (codes[:, p] == e).any():
                    books[p, e] = x[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return {i: (c.astype(np.uint8).tobytes().hex(), int(d)) for i, c, d in
            zip(sorted(grid), codes, apart.min(axis=2).sum(axis=1))}, books


@pytest.mark.parametrize("rows", [250, 5])
def test_codes_equal_brute_force(spark, rows):
    vectors = made_up_vectors(4, rows) + ODD + [[0.5] * 3]
    codes, books = vector_codes.compressed_vectors(table(spark, vectors))
    want, trained = brute_force_codes(padded(vectors, 4096, 16), 8, 16, 6)
    got = codes.collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(want)
    assert (books == trained).all()
    assert all(r.label == (r.vec_id % 4 or None) for r in got)


def test_codes_of_an_empty_table(spark):
    codes, books = vector_codes.compressed_vectors(table(spark, [None]))
    assert codes.count() == 0 and books.size == 0
