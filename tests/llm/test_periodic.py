import hashlib
import random

import numpy as np
import pytest

from fundledger.llm.periodic import collapse_periodic_runs, find_runs, periodic_run_report


def plain_runs(words, min_words=6, repeats=4):
    """Every run, by comparing the words at each distance from left to right."""
    found = {}
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(min_words, repeats * p):
                found.setdefault((i, j + p - i), p)  # the smallest period comes first
            i = j + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng):
    """Words that repeat phrases, also within phrases that repeat."""
    words = rng.choices("abc", k=rng.randint(0, 12))
    for _ in range(rng.randint(1, 5)):
        phrase = rng.choices("abcd", k=rng.randint(1, 9))
        if rng.random() < 0.5:
            phrase = phrase * rng.randint(1, 4) + rng.choices("xy", k=rng.randint(0, 2))
        words += (phrase * rng.randint(1, 7))[:rng.randint(1, 90)] + rng.choices("abz", k=rng.randint(0, 3))
    return words


@pytest.mark.parametrize("limits", [(6, 4), (1, 3), (20, 5)])
def test_runs_equal_plain_search(limits):
    rng, n = random.Random(4), 0
    for _ in range(1500):
        words = repetitive(rng)
        want = plain_runs(words, *limits)
        assert find_runs(np.array([ord(w) for w in words], np.int64), *limits) == want
        n += len(want)
    assert n > 500  # enough runs to mean something


def test_documents_equal_plain_search(spark, make_docs, corpus):
    rng = random.Random(5)
    texts = corpus[0] + [" ".join(repetitive(rng)) for _ in range(60)]
    rows = {r.doc_id: r for r in periodic_run_report(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").encode().split()]
        runs = plain_runs(words)
        drop = {k for a, n, p in runs for k in range(a + p, a + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in drop)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        lines = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
        assert tuple(rows[i]) == (
            i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_long_texts_missing_ids_and_empty_tables(spark, make_docs):
    long = " ".join(["w%d" % i for i in range(300_000)] + ["on", "and"] * 200_000)
    rows = collapse_periodic_runs(make_docs([long, "no " * 9, "no " * 9, None], [1, None, None, 2])).collect()
    got = sorted((str(r.doc_id), [tuple(x) for x in r.runs], len(r.collapsed.split())) for r in rows)
    assert got == [("1", [(300_000, 400_000, 2)], 300_002), ("2", [], 0),
                   ("None", [(0, 9, 1)], 1), ("None", [(0, 9, 1)], 1)]
    assert collapse_periodic_runs(make_docs([])).count() == 0
