import hashlib
import random
import re

from fundledger.llm.decontaminate import benchmark_matches, contamination


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(texts, items, window=10):
    out = {}
    for i, text in enumerate(texts):
        doc, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(window, len(item))
            for s in range(len(item) - size + 1 if size else 0):
                for at in range(len(doc) - size + 1):
                    if doc[at:at + size] == item[s:s + size]:
                        hit.update(range(at, at + size))
                        found.add(item_id)
        ids = ",".join(sorted(map(str, found)))
        out[i] = (len(doc), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))
    return out


def make_case(seed=3):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", "été", "ñu"] * 4 + ["w%d" % i for i in range(60)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.randint(11, 30))) for i in range(12)]
    items += [(90, "single"), (91, "of the And"), (92, ""), (93, None), (94, " ".join(["of"] * 14)),
              (5, text(15)), (95, items[0][1])]
    texts = [text(rng.randint(0, 90)) for _ in range(60)] + [None, "", "Single! of-THE,and"]
    for _ in range(40):
        part = (rng.choice(items)[1] or "").split()
        a = rng.randint(0, 8)
        texts.append(f"{text(rng.randint(0, 30))}, {' '.join(part[a:a + rng.randint(8, 25)]).upper()}. {text(5)}")
    return texts + ["of " * 40, "w1 " * 30], items


def test_hits_equal_plain_search(spark, make_docs):
    texts, items = make_case()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination(make_docs(texts), benchmark).collect()
    want = plain_search(texts, items)
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == want
    assert sum(w[4] for w in want.values()) > 15


def test_shuffled_joins_find_the_same(spark, make_docs, monkeypatch):
    monkeypatch.setattr("fundledger.llm.decontaminate.BROADCAST_ROWS", 0)
    test_hits_equal_plain_search(spark, make_docs)


def test_near_matches(spark, make_docs):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    near = item.replace("delta", "x").replace("kappa", "y")
    matches = benchmark_matches(make_docs([near]), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert matches.filter("near").count() and not matches.filter("exact").count()


def test_an_exact_copy_does_not_hide_a_near_one(spark, make_docs):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    near = item.replace("delta", "x").replace("kappa", "y")
    rows = contamination(make_docs([item, near]), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r.doc_id, r.contaminated, r.n_near_items) for r in rows.collect()} == {(0, True, 1), (1, False, 1)}


def test_missing_ids_and_empty_tables(spark, make_docs):
    benchmark = spark.createDataFrame([(None, "a b c")], "item_id long, text string")
    docs = make_docs(["x a b c", "x a b c", None], [4, 4, None])
    got = sorted((str(r.doc_id), r.n_hit, r.n_items) for r in contamination(docs, benchmark).collect())
    assert got == [("4", 3, 0), ("4", 3, 0), ("None", 0, 0)]
    assert contamination(docs, benchmark.limit(0)).filter("contaminated").count() == 0
    assert contamination(make_docs([]), benchmark).count() == 0


def test_a_very_long_document(spark, make_docs):
    """One text of 300,000 words with the item's words all over it."""
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    rng = random.Random(8)
    filler = rng.choices(item.split(), k=300_000)
    text = " ".join(filler[:200_000]) + " | " + item + " | " + " ".join(filler[200_000:])
    rows = contamination(make_docs([text, "short"]), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r.doc_id, r.n_words, r.n_hit, r.n_items) for r in rows.collect()} == {(0, 300_012, 12, 1), (1, 1, 0, 0)}
