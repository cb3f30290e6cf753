"""Exact search and hard negatives on small vectors made up here, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import exact_search, hard_negatives, integer_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module", params=["one block", "many blocks"])
def blocks(request):
    """Also with blocks so small that every query meets several of them."""
    before = integer_vectors.ROW_BLOCK, integer_vectors.QUERY_BLOCK
    if request.param == "many blocks":
        integer_vectors.ROW_BLOCK, integer_vectors.QUERY_BLOCK = 16 * 60, 16 * 7
    yield request.param
    integer_vectors.ROW_BLOCK, integer_vectors.QUERY_BLOCK = before


@pytest.fixture(scope="module")
def vectors():
    """Invented vectors: random ones, tight groups, many equal ones, a zero vector, and rows that cannot take part."""
    draw = np.random.default_rng(5)
    near = draw.standard_normal((8, 16)).repeat(15, axis=0) + 0.2 * draw.standard_normal((120, 16))
    same = np.tile(draw.standard_normal(16), (60, 1))
    values = np.concatenate([draw.standard_normal((200, 16)), near, same, np.zeros((1, 16))]).astype(np.float32)
    odd = [None, [], [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16]
    rows = [(i, list(map(float, v)), i % 4 if i % 33 else None, "clash") for i, v in enumerate(values)]
    return rows + [(1000 + i, v, 1, None) for i, v in enumerate(odd)] + [(None, rows[0][1], 1, None)]


def whole_scores(vectors):
    rows = [(i, v, label) for i, v, label, _ in vectors if i is not None and i < 1000]
    values = np.floor(256 * np.array([v for _, v, _ in rows])).astype(np.int64)
    return rows, values @ values.T


def test_search_equals_brute_force(spark, vectors, blocks):
    got = exact_search.best_matches(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 10 == 0, k=7)
    rows, scores = whole_scores(vectors)
    want = set()
    for q in range(0, len(rows), 10):
        others = [i for i in np.lexsort((np.arange(len(rows)), -scores[q])) if i != q]
        want |= {(q, rank + 1, int(i), int(scores[q, i])) for rank, i in enumerate(others[:7])}
    assert {tuple(r) for r in got.collect()} == want


def test_search_with_few_rows(spark, vectors):
    few = spark.createDataFrame(vectors[:3], SCHEMA)
    assert exact_search.best_matches(few, F.col("vec_id") == 0, k=7).count() == 2
    assert exact_search.best_matches(few.limit(0), F.col("vec_id") == 0).count() == 0
    # Vectors of other lengths are not compared.
    longer = spark.createDataFrame([(7, [1.0] * 20, 1, None)], SCHEMA)
    assert exact_search.best_matches(few.union(longer), F.col("vec_id") % 7 == 0, k=7).count() == 2


def test_negatives_equal_brute_force(spark, vectors, blocks):
    got = hard_negatives.hard_negatives(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 10 == 0)
    rows, scores = whole_scores(vectors)
    label = [y for _, _, y in rows]
    want = set()
    for q in range(0, len(rows), 10):
        if label[q] is None:
            continue
        order = [i for i in np.lexsort((np.arange(len(rows)), -scores[q])) if i != q and label[i] is not None]
        for p in [i for i in order if label[i] == label[q]][:5]:
            best = int(scores[q, p])
            able = [i for i in order if label[i] != label[q] and 50 * best <= 100 * int(scores[q, i]) <= 95 * best]
            want |= {(q, int(p), rank + 1, int(i), best, int(scores[q, i])) for rank, i in enumerate(able[:3])}
    assert {tuple(r) for r in got.collect()} == want
    assert len(want) > 100


def test_negatives_without_rows(spark, vectors):
    table = spark.createDataFrame(vectors, SCHEMA)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table.where("label = 1"), F.lit(True)).count() == 0
