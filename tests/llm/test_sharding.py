import zlib
from collections import defaultdict

import numpy as np

from fundledger.llm.sharding import SLOTS, SlotMap, place_slots, shard_documents


def test_sizes_near_equal_and_rows_gapless(corpus, spark, tmp_path):
    texts, docs = corpus
    rows = shard_documents(docs, 7, SlotMap(spark, str(tmp_path))).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(sizes) == 7
    small = sorted(r.size for r in rows)[len(rows) // 2]
    assert max(sizes.values()) - min(sizes.values()) <= small
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_edited_map_moves_few_slots(spark, tmp_path):
    sizes = np.random.default_rng(1).integers(1, 1000, SLOTS).astype(float)
    first = place_slots(sizes, 10)
    grown = place_slots(sizes, 11, first)
    assert 0.08 < sizes[first != grown].sum() / sizes.sum() < 0.1
    load = np.bincount(grown, sizes)
    assert load.max() - load.min() <= 0.001 * load.mean() + 1
    totals = spark.createDataFrame([(s, int(b)) for s, b in enumerate(sizes)],
                                   "virtual_slot int, bytes long")
    slot_map = SlotMap(spark, str(tmp_path))
    old = {r.virtual_slot: r.shard for r in slot_map.rebalance(totals, 10, 1).collect()}
    new = {r.virtual_slot: r.shard for r in slot_map.rebalance(totals, 11, 2).collect()}
    assert old == dict(enumerate(first.tolist())) and new == dict(enumerate(grown.tolist()))
    assert {r.virtual_slot: r.shard for r in slot_map.read(1).collect()} == old


def test_odd_rows(make_docs, spark, tmp_path):
    rows = shard_documents(make_docs(["a", "a", None], [1, 1, None]), 2, SlotMap(spark, str(tmp_path / "a")))
    assert sorted((str(r.doc_id), r.size) for r in rows.collect()) == [("1", 17), ("1", 17), ("None", 16)]
    assert shard_documents(make_docs([]), 2, SlotMap(spark, str(tmp_path / "b"))).count() == 0
