import random
import re
from collections import Counter

import numpy as np

from fundledger.llm.quality import (FEATURES, MONOTONE, judge_documents, statistics, train_quality_model,
                                    train_trees)


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1
                for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_ones(corpus, make_docs):
    texts = corpus[0] + ["a b c d e f a b c d e x", "x x x x x x x", "q\nq\n q\n\n"]
    rows = judge_documents(make_docs(texts), train_trees(np.zeros((0, len(FEATURES))), np.zeros(0)))
    for r in rows.collect():
        want = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        failed = want[0] < 10 or 100 * want[4] > 20 * want[0]
        assert r.base_failed == failed and r.kept == (not failed)


def test_trees_separate_junk_from_prose(spark, make_docs):
    """The labels and the junk are made up for the test."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(2, 8)))
    texts, labels = [], []
    for i in range(600):
        words = [word() for _ in range(rng.randint(20, 120))]
        good = i % 3 > 0
        texts.append(" ".join(words) if good else " ".join(w + rng.choice(["###", " |", "$$$"]) for w in words))
        labels.append((i, int(good)))
    frame = spark.createDataFrame(labels[:400] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = train_quality_model(make_docs(texts), frame)
    kept = {r.doc_id: r.kept for r in judge_documents(make_docs(texts), model).collect()}
    assert np.mean([kept[i] == bool(good) for i, good in labels[400:]]) > 0.97


def test_scores_never_rise_with_a_monotone_feature():
    rng = np.random.default_rng(2)
    x = rng.random((2000, len(FEATURES)))
    y = (x[:, 2] + 0.5 * np.sin(9 * x[:, 0]) + rng.normal(0, 0.3, 2000) < 0.6).astype(float)
    model = train_trees(x, y)
    assert ((model.score(x) > 0) == y).mean() > 0.75
    for feature, direction in enumerate(MONOTONE):
        if direction:
            moved = np.repeat(x[:50], 40, 0)
            moved[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
            steps = np.diff(model.score(moved).reshape(50, 40), axis=1)
            assert (steps * direction >= -1e-12).all()


def test_no_rows_and_no_text(make_docs, spark):
    model = train_quality_model(make_docs([]), spark.createDataFrame([], "doc_id long, quality int"))
    assert judge_documents(make_docs([]), model).count() == 0
    assert [r.kept for r in judge_documents(make_docs([None]), model).collect()] == [False]
    assert statistics("x")[0] == (1, 1, 0, 0, 0)
