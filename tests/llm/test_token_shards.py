import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from fundledger.llm.bpe import read_vocabulary
from fundledger.llm.token_shards import (MinimalPerfectHash, TokenShard, read_token_shards,
                                         write_token_shards)


def test_perfect_hash_gives_every_key_its_own_place():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    places = MinimalPerfectHash.build(keys).places(keys)
    assert sorted(places.tolist()) == list(range(len(keys)))


def test_files_hold_every_document(corpus, tmp_path):
    texts, docs = corpus
    encode = Tokenizer.from_str(read_vocabulary()).encode
    manifest = write_token_shards(docs, read_vocabulary(), str(tmp_path))
    want, start = {}, 0
    for i, text in enumerate(texts):
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    got = {r.doc_id: tuple(r)[1:] for r in read_token_shards(manifest).collect()}
    assert got == want
    shards = [TokenShard(r.uri) for r in manifest.orderBy("shard").collect()]
    for i in random.Random(3).sample(range(len(texts)), 20):
        found = [s.get(i) for s in shards if s.get(i) is not None]
        assert len(found) == 1 and zlib.crc32(found[0].tobytes()) == want[i][2]
    assert all(s.get(1_000_000 + i) is None for s in shards for i in range(200))


def test_repeated_and_missing_ids(make_docs, tmp_path):
    docs = make_docs(["a", "b", None, "c"], [7, 7, None, None])
    got = read_token_shards(write_token_shards(docs, read_vocabulary(), str(tmp_path / "x"))).collect()
    assert sorted(str(r.doc_id) for r in got) == ["7", "7", "None", "None"]
    assert len({r.start for r in got}) == 4
    empty = write_token_shards(make_docs([]), read_vocabulary(), str(tmp_path / "y"))
    assert read_token_shards(empty).count() == 0
