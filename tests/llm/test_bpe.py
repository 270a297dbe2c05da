import hashlib
import random

import numpy as np
from tokenizers import Tokenizer

from fundledger.llm.bpe import ForcedBoundaryBpe, encoding_digests, encode_documents, read_vocabulary


def test_same_ids_and_text_as_the_plain_encoder():
    vocabulary = read_vocabulary()
    plain, bpe = Tokenizer.from_str(vocabulary), ForcedBoundaryBpe(vocabulary)
    rng = random.Random(2)
    letters = " \n\t a bé1'.à\xa0　\x1c\r\x0b,s<>|é😀 "
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(5000)]
    texts += ["<|endoftext|>a <|endoftext|>", " " * 3000 + "x", "é à la", "ab" * 4000]
    for text, ids in zip(texts, bpe.encode_batch(texts)):
        want = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, repr(text)
        assert bpe.encode_whole(text) == ids
        assert bpe.decode(ids) == plain.decode(want, skip_special_tokens=False)
        assert "".join(bpe.fragments(text)) == text


def test_very_long_runs():
    """Runs far beyond the length that the word pattern can take."""
    vocabulary = read_vocabulary()
    plain, bpe = Tokenizer.from_str(vocabulary), ForcedBoundaryBpe(vocabulary)
    rng = random.Random(3)
    n = 2_000_001
    runs = [c * n for c in (" ", "\t", "\n")] + ["".join(rng.choices(" \n\n\n\t\r", k=n))]
    texts = [f"a{run}b {run[:5001]}\xa0é {run[:3000]}" for run in runs] + ["\xa0" * 1_200_000]
    for text, ids in zip(texts, bpe.encode_batch(texts)):
        want = np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert ids == want and bpe.encode_whole(text) == want, repr(text[:5])
        assert bpe.decode(ids) == text


def test_documents_round_trip(corpus):
    texts, docs = corpus
    vocabulary = read_vocabulary()
    rows = encode_documents(docs, vocabulary, with_text=True).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    digests = {r.doc_id: r for r in encoding_digests(docs, vocabulary).collect()}
    for r in rows:
        d = digests[r.doc_id]
        assert d.n_tokens == len(r.ids) // 4
        assert d.ids_sha256 == hashlib.sha256(r.ids).hexdigest()
        assert d.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()


def test_repeated_and_missing_rows(make_docs):
    got = encode_documents(make_docs(["x", "x", None], [1, 1, None]), read_vocabulary()).collect()
    assert sorted((r.doc_id or 0, len(r.ids)) for r in got) == [(0, 0), (1, 4), (1, 4)]
    assert encode_documents(make_docs([]), read_vocabulary()).count() == 0
