import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fundledger.llm import markov
from fundledger.llm.markov import WordModel, score_documents


def seventh():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % 7 == 2


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [""]


def check_scores(texts, docs):
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(t for text, h in zip(texts, held_out) if not h for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in score_documents(docs, seventh()).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in found)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[i], len(found), sum(counts[t] > 0 for t in found), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0
    return rows


def test_counts_and_base_scores(corpus):
    check_scores(*corpus)


def test_same_counts_when_few_words_are_common(corpus, monkeypatch):
    """Most words are then joined instead of looked up in the tasks."""
    monkeypatch.setattr(markov, "COMMON_WORDS", 20)
    check_scores(*corpus)


def test_model_beats_single_words_on_held_out_topics(make_docs):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"{'abcd'[i % 4]}{k}" for k in rng.integers(0, 40, 50)) for i in range(400)]
    rows = [r for r in check_scores(texts, make_docs(texts)).values() if r.held_out]
    assert sum(r.score for r in rows) > 0.9 * sum(r.base_score for r in rows)


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    norm = lambda a, axis: a / a.sum(axis, keepdims=True)
    model = WordModel(norm(rng.random(3), 0), norm(rng.random((3, 3)), 1), norm(rng.random((5, 3)), 0))
    sequences = [np.array(s) for s in ([0], [1, 2, 3, 4], [4, 4, 0], [2, 1])]
    for sequence, got in zip(sequences, model.log10_likelihoods(sequences)):
        total = 0
        for path in itertools.product(range(3), repeat=len(sequence)):
            p = model.start[path[0]] * model.emit[sequence[0], path[0]]
            for a, b, word in zip(path, path[1:], sequence[1:]):
                p *= model.move[a, b] * model.emit[word, b]
            total += p
        assert math.isclose(got, math.log10(total))
    counts = model.expected_counts(sequences)
    assert np.isclose(counts[0].sum(), 4) and np.isclose(counts[1:4].sum(), 6)
    assert np.allclose(counts[4:].sum(1), np.bincount(np.concatenate(sequences)))


def test_training_raises_the_likelihood():
    rng = np.random.default_rng(2)
    sequences = [rng.integers(0, 5, 30) + 5 * (i % 2) for i in range(60)]
    overall = np.bincount(np.concatenate(sequences)).astype(float)
    model, before = WordModel.begin(overall, 2), -np.inf
    for _ in range(8):
        now = model.log10_likelihoods(sequences).sum()
        assert now > before - 0.5
        before, model = now, WordModel.from_counts(model.expected_counts(sequences), overall)


def test_odd_rows(make_docs):
    rows = score_documents(make_docs(["a b", "a b", None], [1, 1, None]), F.lit(False)).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in rows) == [("1", 3), ("1", 3), ("None", 1)]
    assert score_documents(make_docs([]), F.lit(False)).count() == 0
    unseen = score_documents(make_docs(["a b"]), F.lit(True)).first()
    assert (unseen.n_known, unseen.train_tokens, unseen.base_score) == (0, 0, 0.0)
