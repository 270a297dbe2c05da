"""Deal documents out to shards through a fixed number of virtual slots.

A document's slot is a hash of its id and never changes. A small table maps
slots to shards; rebalancing edits that table, so only the documents of the
moved slots change shards. The map is chosen from the bytes per slot, which
keeps the shards' sizes near equal. Every edit is stored as a new version.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.operators.materialize import materialize
from fundledger.operators.ordering import positions
from fundledger.session import new_work_dir
from fundledger.sources.tables import read_table

SLOTS = 8192
#: Bytes counted for each document besides its text.
ROW_BYTES = 16


def place_slots(slot_bytes: np.ndarray, shards: int, current: np.ndarray | None = None,
                tolerance: float = 0.001) -> np.ndarray:
    """The shard of each slot.

    Slots without a place in ``current`` (-1, or a shard that no longer
    exists) go to the emptiest shard, largest first. Then slots move from
    the fullest to the emptiest shard while that narrows their gap, until it
    is within ``tolerance`` of the mean. Slots that need not move stay.
    """
    placed = np.full(len(slot_bytes), -1) if current is None else np.array(current)
    placed[placed >= shards] = -1
    load = np.bincount(placed[placed >= 0], slot_bytes[placed >= 0], minlength=shards)
    queue = [(size, shard) for shard, size in enumerate(load.tolist())]
    heapq.heapify(queue)
    free = np.flatnonzero(placed < 0)
    for slot in free[np.argsort(-slot_bytes[free], kind="stable")].tolist():
        size, shard = heapq.heappop(queue)
        placed[slot] = shard
        heapq.heappush(queue, (size + float(slot_bytes[slot]), shard))
    load = np.bincount(placed, slot_bytes, minlength=shards)
    while True:
        full, empty = int(load.argmax()), int(load.argmin())
        gap = load[full] - load[empty]
        mine = np.flatnonzero((placed == full) & (slot_bytes > 0) & (slot_bytes < gap))
        if gap <= tolerance * load.mean() or not len(mine):
            return placed
        slot = mine[np.abs(slot_bytes[mine] - gap / 2).argmin()]
        placed[slot] = empty
        load[full] -= slot_bytes[slot]
        load[empty] += slot_bytes[slot]


class SlotMap:
    """The versions of a slot-to-shard map, one folder each; none is ever
    overwritten, so readers of an older version are not disturbed."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def path(self, version: int) -> str:
        return f"{self._folder}/version-{version:06}"

    def read(self, version: int) -> DataFrame:
        """``(virtual_slot, shard, bytes)`` of one version."""
        return self._spark.read.parquet(self.path(version))

    def rebalance(self, slot_totals: DataFrame, shards: int, version: int) -> DataFrame:
        """Store ``version``, the previous one edited for the current
        ``slot_totals`` (``virtual_slot``, ``bytes``; at most ``SLOTS`` rows)."""
        sizes, current = np.zeros(SLOTS), None
        for row in slot_totals.collect():
            sizes[row["virtual_slot"]] = row["bytes"]
        if version > 1:
            current = np.full(SLOTS, -1)
            for row in self.read(version - 1).collect():
                current[row["virtual_slot"]] = row["shard"]
        placed = place_slots(sizes, shards, current)
        rows = [(slot, int(placed[slot]), int(sizes[slot])) for slot in range(SLOTS)]
        (self._spark.createDataFrame(rows, "virtual_slot int, shard int, bytes long")
         .coalesce(1).write.parquet(self.path(version)))
        return self.read(version)


def slotted(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes and a fixed part), ``text_crc32`` and
    ``virtual_slot`` of every document. A null text has no bytes, and so the
    checksum 0; null ids share one slot; other columns are ignored."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(SLOTS)).cast("int")
        .alias("virtual_slot"))


def shard_documents(docs: DataFrame, shards: int, slot_map: SlotMap, version: int = 1) -> DataFrame:
    """Each document's shard and its row ``slot`` there, gapless from 0 in id
    order. Repeated rows count separately; an empty table gives no rows."""
    rows = materialize(slotted(docs), "slotted")
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    places = slot_map.rebalance(totals, shards, version).select("virtual_slot", "shard")
    # The map always has SLOTS rows, so it can be broadcast at any input size.
    placed = rows.join(F.broadcast(places), "virtual_slot")
    return (positions(placed, ["doc_id"], "position", groups=["shard"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("position") - 1).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents out to 40 shards of near-equal size."""
    slot_map = SlotMap(spark, new_work_dir(spark, "slot_map"))
    return shard_documents(read_table(spark, tables_dir, "documents"), 40, slot_map)
