"""Vector operators on small vectors made up here, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import near_vectors, neighbours


@pytest.fixture(scope="module")
def vectors():
    """Invented vectors: random ones, tight groups, and rows that cannot take part."""
    draw = np.random.default_rng(1)
    near = draw.standard_normal((6, 16)).repeat(20, axis=0) + 0.05 * draw.standard_normal((120, 16))
    values = [list(map(float, v)) for v in np.concatenate([draw.standard_normal((300, 16)), near]).astype(np.float32)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16, [1.0, 2.0]]
    return [(i, v, i % 2 if i % 50 else None) for i, v in enumerate(values + odd)]


def test_links_equal_brute_force(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.linked_vectors(df, block=64).collect()}
    m = np.array([v if i < 420 else [0.0] * 16 for i, v, _ in vectors])
    length = np.maximum(np.linalg.norm(m, axis=1), 1e-300)
    cosine = (m @ m.T) / np.outer(length, length)
    label = np.array([-1 if y is None else y for _, _, y in vectors])
    link = (cosine >= 0.98) & (label[:, None] == label) & (label >= 0)[:, None]
    np.fill_diagonal(link, False)
    component = np.arange(len(m))
    for _ in range(len(m)):
        component = np.minimum(component, np.where(link, component, len(m)).min(axis=1))
    assert got == {i: (int(link[i].sum()), int(component[i])) for i in range(len(m))}
    assert link.any()
    assert near_vectors.linked_vectors(df.limit(0)).count() == 0


def test_neighbours_recall(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    got = neighbours.nearest_vectors(df, F.col("vec_id") % 10 == 0).toPandas()
    m = np.array([v for _, v, _ in vectors[:420]])
    hits = 0
    for query in range(0, 420, 10):
        distance = np.sqrt(((m - m[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        own = got[got["query_id"] == query].sort_values("rank")
        assert np.allclose(own["score"], distance[own["vec_id"]]) and own["score"].is_monotonic_increasing
        hits += len(set(own["vec_id"]) & set(np.argsort(distance)[:10]))
    assert hits >= 0.9 * 420
    assert neighbours.nearest_vectors(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
