import random
import re

import xxhash

from fundledger.llm.simhash import linked_fingerprints, near_duplicate_groups


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits=4):
    """Smallest reachable index by comparing all pairs."""
    label = list(range(len(prints)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for i, a in enumerate(prints):
        for j in range(i):
            if bin(a ^ prints[j]).count("1") <= max_bits:
                a_root, b_root = sorted((root(i), root(j)))
                label[b_root] = a_root
    return [root(i) for i in range(len(prints))]


def test_groups_equal_all_pairs_comparison(corpus):
    texts, docs = corpus
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    want = components(prints)
    assert got == {i: (f"{p:016x}", want[i]) for i, p in enumerate(prints)}
    assert len(set(want)) < len(texts) - 10


def test_crowds_are_linked_like_all_pairs(spark):
    rng = random.Random(4)
    center = rng.getrandbits(64)
    prints = {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))
              for _ in range(300)} | {rng.getrandbits(64) for _ in range(50)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    want = components([p % (1 << 64) for p in signed])
    for crowd in (8, 10_000):
        place = {p: i for i, p in enumerate(signed)}
        label = list(range(len(signed)))
        for a, b in linked_fingerprints(frame, crowd=crowd).collect():
            assert bin((a ^ b) % (1 << 64)).count("1") <= 4
            old, new = label[place[a]], label[place[b]]
            label = [min(old, new) if x in (old, new) else x for x in label]
        assert label == want


def test_odd_rows(make_docs):
    docs = make_docs(["a b c d e"] * 3 + [None, "", " "], [5, 5, None, None, 9, 8])
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(5, 5), (5, 5), (None, 5), (None, 8), (9, 8), (8, 8)], key=str)
    assert near_duplicate_groups(make_docs([])).count() == 0
