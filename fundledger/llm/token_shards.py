"""Token ids of a corpus in binary shard files with keyed access.

Documents are dealt out in ascending order of their id, and each task writes
its range as one shard:

    magic | ids of all documents, little-endian | index | footer

Ids take two bytes each if the vocabulary allows it, otherwise four.

The index is an array archive with the document keys in file order, where
each document's ids begin, and a minimal perfect hash over the keys: ``n``
keys get the places 0 to n-1 with about three bits per key and no stored
keys. At its place each key has a 32-bit fingerprint, which turns away keys
that the shard does not hold, and its number in file order. A lookup is a
few array reads and one read of the ids, however large the shard is.

A task that is run again writes a new file; the manifest names the files of
the tasks that succeeded, so others are never read.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.llm.bpe import encoder, read_vocabulary, slices
from fundledger.llm.files import create, open_seekable
from fundledger.session import new_work_dir
from fundledger.sources.tables import read_table

MAGIC = b"TOKIDS01"
FOOTER = struct.Struct("<QQQ8s")
#: The key that stands for a missing document id.
NO_ID = np.iinfo(np.int64).min
#: Bits per key and level of the hash; two keep most keys in the first levels.
SPREAD = 2


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit mix of each key that maps different keys to different values."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 1) % (1 << 64))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class MinimalPerfectHash:
    """Places 0 to n-1 for n different keys. Keys that are alone in their
    cell of a level take it; the others go on to the next level."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = [np.cumsum(bits, dtype=np.int64) for bits in levels]
        starts = np.cumsum([0, *(c[-1] for c in counts)])
        self._ranks = [c - 1 + s for c, s in zip(counts, starts)]

    @classmethod
    def build(cls, keys: np.ndarray) -> "MinimalPerfectHash":
        levels = []
        while len(keys):
            if len(levels) > 99:
                raise ValueError("keys repeat")
            cells = _mixed(keys, len(levels)) % np.uint64(max(1, SPREAD * len(keys)))
            taken = np.bincount(cells.astype(np.int64), minlength=SPREAD * len(keys))
            levels.append(taken == 1)
            keys = keys[taken[cells.astype(np.int64)] != 1]
        return cls(levels)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place. A key that was not built in may get -1 or the
        place of another one."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self._ranks)):
            cells = (_mixed(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            found = bits[cells]
            out[left[found]] = ranks[cells[found]]
            left = left[~found]
        return out


def _hash_keys(doc_ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """One key per document: its id, and for repeated ids which copy it is."""
    return _mixed(doc_ids.view(np.uint64), 1000) ^ (
        _mixed(copies.astype(np.uint64), 2000) * (copies > 0))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 3000) >> np.uint64(32)).astype(np.uint32)


def _copy_numbers(doc_ids: np.ndarray) -> np.ndarray:
    """0 for the first document of an id, 1 for the next; equal ids adjoin."""
    at = np.arange(len(doc_ids))
    first = np.r_[True, doc_ids[1:] != doc_ids[:-1]] if len(doc_ids) else np.zeros(0, bool)
    return at - np.maximum.accumulate(np.where(first, at, 0))


def write_shard(uri: str, documents, width: int = 4) -> tuple[int, int]:
    """Write ``(doc_id, ids)`` pairs, ascending by id and with ids packed as 32-bit
    integers, to one file that takes ``width`` bytes for each; returns the
    numbers of documents and ids."""
    doc_ids, sizes = [], []
    with create(uri) as out:
        out.write(MAGIC)
        for doc_id, ids in documents:
            out.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
            doc_ids.append(NO_ID if doc_id is None else doc_id)
            sizes.append(len(ids) // 4)
        keys = np.array(doc_ids, np.int64)
        hashed = _hash_keys(keys, _copy_numbers(keys))
        perfect = MinimalPerfectHash.build(hashed)
        places = perfect.places(hashed)
        prints, order = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.uint32)
        prints[places], order[places] = _fingerprints(hashed), np.arange(len(keys))
        index = io.BytesIO()
        np.savez(index, keys=keys, starts=np.cumsum([0, *sizes], dtype=np.int64),
                 prints=prints, order=order,
                 **{f"level{i:02}": np.packbits(bits) for i, bits in enumerate(perfect.levels)},
                 widths=np.array([len(bits) for bits in perfect.levels], np.int64))
        out.write(index.getvalue())
        out.write(FOOTER.pack(len(MAGIC) + width * sum(sizes), index.tell(), width, MAGIC))
    return len(sizes), sum(sizes)


class TokenShard:
    """Keyed reads of one shard file."""

    def __init__(self, uri: str):
        self._file = open_seekable(uri)
        size = self._file.size()
        footer = self._file.read_at(FOOTER.size, size - FOOTER.size)
        at, length, self._width, magic = FOOTER.unpack(footer)
        if magic != MAGIC:
            raise ValueError(f"not a token shard: {uri}")
        index = np.load(io.BytesIO(self._file.read_at(length, at)))
        self.keys, self.starts = index["keys"], index["starts"]
        self._prints, self._order = index["prints"], index["order"]
        self._hash = MinimalPerfectHash(
            [np.unpackbits(index[f"level{i:02}"], count=n).astype(bool)
             for i, n in enumerate(index["widths"].tolist())])

    def find(self, doc_ids: np.ndarray, copies: np.ndarray | None = None) -> np.ndarray:
        """Each document's number in the file, or -1 where it isn't held."""
        doc_ids = np.asarray(doc_ids, np.int64)
        hashed = _hash_keys(doc_ids, np.zeros(len(doc_ids), np.int64) if copies is None else copies)
        places = self._hash.places(hashed)
        if not len(self._prints):
            return places
        held = (places >= 0) & (self._prints[places] == _fingerprints(hashed))
        return np.where(held, self._order[places].astype(np.int64), -1)

    def read(self, number: int) -> bytes:
        """The ids of the document with this number in the file, packed as
        little-endian unsigned 32-bit integers."""
        a, b = (self._width * int(at) for at in self.starts[number:number + 2])
        stored = self._file.read_at(b - a, len(MAGIC) + a)
        return np.frombuffer(stored, f"<u{self._width}").astype("<u4").tobytes()

    def get(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document, or None."""
        number = int(self.find(np.array([doc_id]))[0])
        return None if number < 0 else np.frombuffer(self.read(number), "<u4")

    def close(self) -> None:
        self._file.close()


def write_token_shards(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 2) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``), append ``end_id``
    to each document, and write the ids to shards under ``folder``.

    Returns the manifest, one row per shard in id order: ``shard``, ``uri``,
    ``n_docs``, ``n_ids``, and ``start``, the number of ids in earlier shards.
    A null text counts as empty. A null id sorts first. Documents that share
    an id adjoin in an unspecified order and stay separate. An empty table
    gives an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        bpe = encoder(shared.value)
        width = 2 if max(bpe.size, end_id) < 1 << 16 else 4

        def documents():
            for batch in batches:
                for rows in slices(batch, 1):
                    for doc_id, text in zip(*(c.to_pylist() for c in rows.columns)):
                        yield doc_id, (bpe.encode_whole(text) if text else b"") + end

        rest = documents()
        first = next(rest, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        uri = f"{folder}/ids/{part:06}-{uuid.uuid4().hex[:12]}.tok"
        n_docs, n_ids = write_shard(uri, (d for some in ([first], rest) for d in some), width)
        yield pa.RecordBatch.from_pydict(
            {"shard": [part], "uri": [uri], "n_docs": [n_docs], "n_ids": [n_ids]})

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "shard long, uri string, n_docs long, n_ids long")
     .write.parquet(f"{folder}/manifest"))
    # One row per shard file: small, however large the corpus is.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/manifest").withColumn(
        "start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """Look every document up by its key and return ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    def run(batches):
        for batch in batches:
            for uri, start in zip(batch["uri"].to_pylist(), batch["start"].to_pylist()):
                shard = TokenShard(uri)
                numbers = shard.find(shard.keys, _copy_numbers(shard.keys))
                crcs = [zlib.crc32(shard.read(i)) for i in numbers.tolist()]
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard.keys, mask=shard.keys == NO_ID),
                    pa.array(shard.starts[numbers] + start),
                    pa.array(shard.starts[numbers + 1] - shard.starts[numbers]),
                    pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
                shard.close()

    shards = max(1, manifest.count())
    return (manifest.select("shard", "uri", "start").repartitionByRange(shards, "shard")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_shard_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to shard files and read them back by key."""
    manifest = write_token_shards(read_table(spark, tables_dir, "documents"), read_vocabulary(),
                                  new_work_dir(spark, "token_shards"))
    return read_token_shards(manifest)
