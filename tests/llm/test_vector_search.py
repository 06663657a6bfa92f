"""Nearest neighbours and hard negatives against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardspend.llm import hard_negatives, near_vectors, neighbour_graph

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"
ODD = [(9001, None, 1, "x"), (9002, [], 1, "x"), (9003, [0.0] * 8, 1, "x"), (9004, [1.0, None] * 4, 2, "x"),
       (9005, [float("nan")] * 8, 2, "x"), (9006, [float("inf")] * 8, 2, "x"), (9007, [1.0, 2.0], 1, "x"), (9008, [1.0] * 8, None, "x")]


@pytest.fixture(scope="module")
def vectors():
    """Clusters, copies and near copies, as made-up rows (id, vector, label)."""
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 8))
    x = centres[draw.integers(12, size=1500)] + 0.3 * draw.normal(size=(1500, 8))
    x[1000:1100] = x[0]
    x[1100:1120] = x[1] + 0.001 * draw.normal(size=(20, 8))
    return [(i, v.astype(np.float32).tolist(), int(draw.integers(4)), "x") for i, v in enumerate(x)]


@pytest.mark.parametrize("shard_rows", [4096, 200])
def test_nearest_neighbours_are_found(spark, vectors, monkeypatch, shard_rows):
    monkeypatch.setattr(neighbour_graph, "SHARD_ROWS", (shard_rows, 262_144))
    found = neighbour_graph.search(spark.createDataFrame(vectors + ODD, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    x = np.array([v for _, v, _, _ in vectors] + [[1.0] * 8], dtype=np.float64)
    ids = np.array([*range(len(vectors)), 9008])
    by_query = {}
    for r in found:
        by_query.setdefault(r.query_id, []).append((r.rank, r.score, r.vec_id))
    assert set(by_query) == set(range(0, 1500, 50)) | {9000} - {9000}
    hits = 0
    for query, rows in by_query.items():
        far = np.sqrt(((x - x[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, far)) if ids[i] != query][:10]
        rows.sort()
        assert [rank for rank, _, _ in rows] == list(range(1, 11))
        assert [(s, v) for _, s, v in rows] == sorted((s, v) for _, s, v in rows)
        for _, score, v in rows:
            assert score == pytest.approx(far[np.flatnonzero(ids == v)[0]], rel=1e-12)
        hits += len({v for _, _, v in rows} & {ids[i] for i in order})
    assert hits >= 0.98 * 10 * len(by_query)
    copies = sorted(by_query[0])
    assert [v for _, _, v in copies] == list(range(1000, 1010))


def test_few_vectors_and_lengths_of_their_own(spark):
    rows = [(1, [1.0, 0.0], 0, ""), (2, [0.0, 1.0], 0, ""), (3, [1.0], 0, ""), (4, [3.0], 0, ""), (5, [2.0, 2.0, 2.0], 0, "")]
    found = neighbour_graph.search(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()
    assert {(r.query_id, r.vec_id, round(r.score, 6)) for r in found} == {(1, 2, 1.414214), (2, 1, 1.414214), (3, 4, 2.0), (4, 3, 2.0)}
    assert neighbour_graph.search(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 18), (70, 64, 91), (40, 65, 130)])
def test_products_are_exact(shape):
    rows, inner, columns = shape
    draw = np.random.default_rng(rows)
    a, b = (draw.integers(-2 ** 40, 2 ** 40, size=s) for s in ((rows, inner), (inner, columns)))
    with np.errstate(over="ignore"):
        assert (hard_negatives.multiply(a, b) == a @ b).all()


def test_hard_negatives_equal_a_plain_version(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 7)
    found = hard_negatives.mine(spark.createDataFrame(vectors + ODD[:7], SCHEMA), F.col("vec_id") % 50 == 0).collect()
    # the vector of two components counts as if zeros followed
    rows = vectors + [(9002, [0.0] * 8, 1, ""), (9003, [0.0] * 8, 1, ""), (9007, [1.0, 2.0] + [0.0] * 6, 1, "")]
    x = np.floor(256 * np.array([v for _, v, _, _ in rows])).astype(np.int64)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    expected = set()
    for a in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            expected |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:3], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_no_rows_give_no_negatives(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_near_vectors_of_every_length_link(spark):
    rows = [(i, [float(i), 1.0] + [0.0] * 6, 0, "") for i in range(0, 60, 20)] + [(i, [1.0, 2.0, 3.0], 0, "") for i in (100, 101)] + \
        [(102, [-1.0, 2.0, 3.0], 0, ""), (103, [5.0], 0, ""), (104, [1.0, 2.0], 0, "")]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: (0, 0, True), 20: (1, 20, True), 40: (1, 20, False), 100: (1, 100, True), 101: (1, 100, False),
                     102: (0, 102, True), 103: (0, 103, True), 104: (0, 104, True)}
