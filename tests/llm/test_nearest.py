import numpy as np
import pytest

from fundledger.llm.nearest import KMeansTree, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, leaf int"


def plain_search(vectors, query_ids, k):
    """Compare every query with every other vector."""
    ids = np.array([i for i, _ in vectors])
    all_rows = np.array([v for _, v in vectors], np.float32).astype(float)
    out = {}
    for q in query_ids:
        scores = (all_rows * all_rows[ids == q][0]).sum(1)
        ranked = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != q)
        out[q] = [(i, -s) for s, i in ranked[:k]]
    return out


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    rows = centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    rows[1000:1900] = rows[0]  # one vector that nearly a third of the rows repeat
    return [(i, v.tolist()) for i, v in enumerate(rows.astype(np.float32))]


def test_recall_and_exact_scores(spark, clustered):
    table = spark.createDataFrame([(*r, "x", 1) for r in clustered], SCHEMA)
    got = by_query(nearest_neighbours(table, table.filter("vec_id % 20 = 0")).collect())
    want = plain_search(clustered, range(0, 3000, 20), 20)
    assert got.keys() == want.keys()
    found = np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want])
    assert found >= 0.9
    score = {q: dict(plain_search(clustered, [q], 3000)[q]) for q in list(want)[:20]}
    assert all(len(rows) == 20 and rows == sorted(rows, key=lambda r: (-r[1], r[0])) for rows in got.values())
    assert all(abs(s - score[q][i]) < 1e-12 for q in score for i, s in got[q])
    # Every copy of the repeated vector finds the copies with the smallest ids.
    assert [i for i, _ in got[1500]] == [i for i, _ in want[1500]] and want[1500][0][0] < 1100


def test_few_vectors_are_all_found(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (20, [2.0, 1.0]), (3, [1.0, 1.0]), (3, [1.0, 1.0]), (4, [1.0, 1.0]), (5, None),
            (6, [0.0, 0.0]), (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]), (None, [1.0, 1.0]), (11, [1.0]),
            (40, []), (60, [-0.0, 0.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = by_query(nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=5).collect())
    assert got == {0: [(20, 4.0), (3, 3.0), (4, 3.0)], 20: [(0, 4.0), (3, 3.0), (4, 3.0)]}
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table, table.limit(0)).count() == 0


def test_walk_visits_every_leaf_once():
    rows = np.random.default_rng(2).normal(size=(500, 8))
    tree = KMeansTree(rows, 20)
    order = tree.best_leaves(rows[3])
    assert sorted(order) == list(range(tree.n_leaves)) and tree.n_leaves > 20
    assert tree.best_leaves(rows[3], 4) == order[:4]
    assert set(tree.leaf_of(rows)) == set(range(tree.n_leaves))
