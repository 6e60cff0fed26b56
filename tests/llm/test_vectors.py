"""Vector searches against brute force, with odd vectors."""

import numpy as np
import pytest

from cuadre.llm import exact_search
from cuadre.llm.approximate_search import approximate_nearest, nearest_embeddings
from cuadre.llm.exact_search import nearest_quantised


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    rng = np.random.default_rng(2)
    rows = [(i, (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(rng.normal(size=(400, 24)))]
    rows += [(i, rows[7][1]) for i in range(400, 460)]  # copies tie
    odd = [(460, None), (480, [0.1, None]), (500, [float("nan")] * 24), (520, []), (None, rows[0][1])]
    root = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    return root, np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)


@pytest.mark.parametrize("rows, queries", [(8192, 4096), (50, 3)])
def test_exact_search(spark, vectors, monkeypatch, rows, queries):
    """Also with many blocks."""
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", rows)
    monkeypatch.setattr(exact_search, "BLOCK_QUERIES", queries)
    root, ids, x = vectors
    x = np.floor(x * 256)
    want = []
    for i in np.flatnonzero(ids % 50 == 0):
        score = x @ x[i]
        score[i] = -np.inf
        want += [(ids[i], r + 1, ids[j], score[j]) for r, j in enumerate(np.lexsort((ids, -score))[:5])]
    assert sorted(map(tuple, nearest_quantised(spark, root).collect())) == sorted(want)


def test_exact_search_of_wide_numbers_and_of_nothing(spark):
    rows = spark.createDataFrame([(0, [1 << 20, 3]), (1, [5, -(1 << 40)]), (2, [7, 2]), (3, [1])], "id long, vector array<long>")
    got = exact_search.top_inner_products(rows, "id % 2 = 0", 1).collect()
    assert sorted((r.query_id, r.vec_id, r.score) for r in got) == [(0, 2, (7 << 20) + 6), (2, 0, (7 << 20) + 6)]
    assert exact_search.top_inner_products(rows.limit(0), "id % 2 = 0", 1).count() == 0


def test_approximate_search(spark, vectors):
    root, ids, x = vectors
    got = {}
    for r in nearest_embeddings(spark, root).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    found = []
    for i in np.flatnonzero(ids % 20 == 0):
        score = x @ x[i]
        own = sorted(got[ids[i]])
        assert all(s == pytest.approx(score[v], abs=1e-12) and v != ids[i] for _, v, s in own)
        score[i] = -np.inf
        found.append(len({v for _, v, _ in own} & set(ids[np.lexsort((ids, -score))[:20]])) / 20)
    assert np.mean(found) >= 0.9


def _found_share(spark, x, k):
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    got = {}
    for r in approximate_nearest(rows, "id % 10 = 1", k).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    shares = []
    for i in range(1, len(x), 10):
        score = x @ x[i]
        score[i] = -np.inf
        want = set(np.argsort(-score)[:min(k, len(x) - 1)].tolist())
        shares.append(len(want & got.get(i, set())) / len(want))
    return np.mean(shares)


def test_one_long_vector_does_not_hide_the_others(spark):
    x = np.random.default_rng(4).normal(size=(1500, 100))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[0] *= 100
    assert _found_share(spark, x, 20) >= 0.8


def test_a_small_table_is_found_whole(spark):
    assert _found_share(spark, np.random.default_rng(5).normal(size=(10, 100)), 20) == 1
