import math
import random
import re
from collections import Counter

import numpy as np

from fundledger.llm import ranked_search
from fundledger.llm.ranked_search import BallTree, Queries, best_documents


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(docs, items, k=10):
    """Score every document for every item."""
    words = {i: Counter(terms(t)) for i, t in docs}
    n = sum(map(bool, words.values()))
    total = sum(map(Counter.total, words.values()))
    df = Counter(t for c in words.values() for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for i, c in words.items():
            m = 100 - 75 + (75 * c.total() * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def queries_from(texts, seed=2):
    rng = random.Random(seed)
    long = [t.split() for t in texts if t and len(t.split()) > 20]
    parts = [" ".join(rng.choice(long)[:rng.randint(1, 30)]) for _ in range(25)]
    return list(enumerate(parts + [parts[0] + ", " + parts[0].upper(), "unknownword", "", None, "été emoji"]))


def test_ranking_equals_scoring_every_document(spark, make_docs, corpus, monkeypatch):
    texts, docs = corpus
    items = queries_from(texts)
    table = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score int")
    want = plain_ranking(list(enumerate(texts)), items)
    assert len(want) > 200
    assert sorted(map(tuple, best_documents(docs, table).collect())) == want
    assert sorted(map(tuple, best_documents(docs, table, block_words=900).collect())) == want


def test_tree_prunes_and_stays_exact():
    """Near copies of a few texts lie in balls of their own, most of which a query skips."""
    rng = np.random.default_rng(3)
    queries = Queries.of([(0, b" ".join(b"t%d" % i for i in range(60)))]
                         + [(i, b" ".join(b"t%d" % t for t in rng.choice(60, 6))) for i in range(1, 20)])
    rows, found, weights = [], [], []
    groups = [rng.choice(60, 12, replace=False) for _ in range(40)]
    for i in range(2000):
        own = np.sort(groups[i % 40])
        rows += [i] * len(own)
        found += own.tolist()
        weights += (1_000_000 + rng.integers(0, 500, len(own))).tolist()
    rows, found, weights = map(np.array, (rows, found, weights))
    tree = BallTree(rows, found, weights, queries)
    n_leaves = sum(leaf is not None for leaf in tree.leaves)
    visits = []
    for q in range(20):
        counts = np.zeros(60, np.int64)
        counts[queries.terms[q]] = queries.counts[q]
        scores = np.bincount(rows, counts[found] * weights).astype(int)
        want = sorted((-s, False, i) for i, s in enumerate(scores.tolist()) if s)[:10]
        best, visited = tree.search(q, [], 10, list(range(2000)))
        assert best == want
        visits.append(visited)
    assert np.mean(visits) < 0.5 * n_leaves


def test_ties_repeated_rows_and_missing_values(spark, make_docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "TREE", 8)
    docs = make_docs(["same words here"] * 30 + ["other", None], [*range(28, 0, -1), 5, None, 40, 41])
    items = spark.createDataFrame([(7, "words"), (7, "words"), (None, "OTHER")], "item_id long, text string")
    rows = [tuple(r)[:3] for r in best_documents(docs, items).collect()]
    assert sorted(r for r in rows if r[0]) == [(7, i + 1, d) for i, d in enumerate([1, 2, 3, 4, 5, 5, 6, 7, 8, 9])]
    assert [r for r in rows if not r[0]] == [(None, 1, 40)]
    assert best_documents(docs, items.limit(0)).count() == 0
    assert best_documents(make_docs([]), items).count() == 0
