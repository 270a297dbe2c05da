import random

import numpy as np

from fundledger.llm.passages import align, chain, shared_passages, without_words


def prose(rng, n):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def test_finds_planted_passages_and_nothing_else(make_docs):
    rng = random.Random(6)
    texts, planted = [prose(rng, rng.randint(60, 400)) for _ in range(120)], {}
    shared = [prose(rng, rng.randint(55, 120)) for _ in range(4)]
    for k, passage in enumerate(shared):
        for i in range(k, 80, 4 + k):
            if i in planted:
                continue
            part = list(passage)
            if i % 3 == 0:  # one word differs
                part[rng.randrange(22, len(part) - 22)] = "changed"
            at = rng.randint(0, len(texts[i]))
            texts[i][at:at] = part
            planted[i] = (k, at, len(part))
    rows = shared_passages(make_docs([" \n".join(t) for t in texts])).collect()
    first = {k: min(i for i, p in planted.items() if p[0] == k) for k in range(4)}
    assert {r.doc_id for r in rows} == {i for i in planted if i != first[planted[i][0]]}
    for r in rows:
        k, at, size = planted[r.doc_id]
        assert r.source_id < r.doc_id and planted[r.source_id][0] == k
        assert abs(r.first_word - at) <= 2 and abs(r.n_words - size) <= 4
        assert r.equal_share > 0.97


def test_passages_around_different_text_are_found_apart(make_docs):
    rng = random.Random(12)
    texts, gaps = [], [5, 30, 50, 100, 200, 400]
    for gap in gaps:
        head, foot = prose(rng, 60), prose(rng, 60)
        texts += [head + prose(rng, gap) + foot for _ in range(2)]
    rows = shared_passages(make_docs([" ".join(t) for t in texts])).collect()
    spans = {(r.doc_id, r.first_word, r.n_words) for r in rows}
    assert spans == {(1, 0, 125)} | {(2 * i + 1, at, 60) for i, gap in enumerate(gaps) if i
                                     for at in (0, 60 + gap)}


def test_passages_with_many_changed_words(make_docs):
    rng = random.Random(14)
    texts, kinds = [], ["tenth"] * 60 + ["fifth"] * 60
    for kind in kinds:
        passage = prose(rng, 60 if kind == "tenth" else 100)
        copy = list(passage)
        for i in range(9, 60, 10) if kind == "tenth" else rng.sample(range(100), 20):
            copy[i] = "changed"
        texts += [prose(rng, 50) + part + prose(rng, 50) for part in (passage, copy)]
    rows = shared_passages(make_docs([" ".join(t) for t in texts])).collect()
    assert all(r.source_id == r.doc_id - 1 and r.equal_share >= 0.8 for r in rows)
    found = [kinds[i] for i in {r.doc_id // 2 for r in rows}]
    assert found.count("tenth") >= 54 and found.count("fifth") >= 50


def test_passages_whose_parts_occur_earlier_elsewhere(make_docs):
    """Two documents hold a half each; the first full copy is new, the later two are not."""
    rng = random.Random(15)
    texts = [[] for _ in range(5 * 40)]
    for i in range(40):
        halves = prose(rng, 40), prose(rng, 40)
        for k, part in enumerate([halves[0], halves[1], *[halves[0] + halves[1]] * 3]):
            texts[40 * k + i] = prose(rng, 30) + part + prose(rng, 30)
    rows = shared_passages(make_docs([" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.first_word, r.n_words) for r in rows} == {(i, 30, 80) for i in range(120, 200)}
    assert all(80 <= r.source_id < r.doc_id and r.source_id % 40 == r.doc_id % 40 for r in rows)


def test_passages_that_only_a_document_in_between_has_whole(make_docs):
    """The first and the last documents before a copy have only parts of the passage."""
    rng = random.Random(16)
    texts = [[] for _ in range(6 * 20)]
    for i in range(20):
        passage = prose(rng, 70)
        for k, part in enumerate([passage[:42], passage[28:], passage, passage[:42], passage[28:], passage]):
            texts[20 * k + i] = prose(rng, 30) + part + prose(rng, 30)
    rows = shared_passages(make_docs([" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.first_word, r.n_words, r.source_id) for r in rows} == {
        (i, 30, 70, i - 60) for i in range(100, 120)}


def test_short_pieces_count_together():
    rng = random.Random(13)
    a, b = prose(rng, 40), prose(rng, 40)
    words, source = (np.array([hash(w) % 2**32 for w in a + prose(rng, 10) + b], np.uint32) for _ in range(2))
    assert align(words, source, [(10, 10), (60, 60)]) == [(0, 90, 0, 80 / 90)]


def test_copies_and_odd_rows(make_docs):
    text = " ".join(prose(random.Random(1), 70))
    rows = shared_passages(make_docs([text, text.upper(), text, None, "", "x", text],
                                     [3, 5, 3, 6, 7, 8, None])).collect()
    assert {(r.doc_id, r.source_id, r.first_word, r.n_words) for r in rows} == {(5, 3, 0, 70)}
    assert shared_passages(make_docs([])).count() == 0


def test_chains_equal_exhaustive_best():
    rng = random.Random(9)
    for _ in range(200):
        matches = list({x: (x, rng.randrange(60)) for x in rng.sample(range(60), 9)}.values())
        best = {}
        for x, y in sorted(matches):
            best[x, y] = 5 + max([0, *(s - 0.04 * (x - a + y - b) for (a, b), s in best.items()
                                       if a < x and b < y)])
        links = chain(matches)[0]
        score = 5 * len(links) - 0.04 * (sum(links[-1]) - sum(links[0]))
        assert abs(score - max(best.values())) < 1e-9
        assert sorted(m for c in chain(matches) for m in c) == sorted(matches)


def test_cutting_words():
    assert without_words("a b  c\nd e", [(1, 2)]) == "a d e"
    assert without_words(" a b c ", [(0, 2), (1, 2)]) == " "
    assert without_words("a b c", [(0, 1), (2, 1)]) == "b "
