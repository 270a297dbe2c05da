"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set; documents whose fingerprints differ in a few
bits are near copies. Pairs are found without comparing all of them: the
fingerprint is cut into so few segments that one segment of any linked pair
differs in at most one bit. Every segment is indexed once per bit with that
bit left out, so such a pair meets in an equality join, and is then checked.

Two measures keep crowds (thousands of near copies) from being paired among
themselves. Equal fingerprints are collapsed first. Where more than
``CROWD`` fingerprints meet under one key, they are linked through shared
midpoints instead: two fingerprints differ in at most 4 bits exactly when
some value is within 2 bits of both, so each one is joined to the smallest
fingerprint around every value near it. This links the same fingerprints as
all pairs would, with a fixed number of rows for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm.batches import in_small_batches
from fundledger.operators.components import component_stars
from fundledger.operators.materialize import materialize
from fundledger.session import shuffle_partitions
from fundledger.sources.tables import read_table

BITS = 64
#: Most fingerprints under one key that are compared pair by pair.
CROWD = 64
#: Shingles whose bits are counted at once (bounds memory for long texts).
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text. Case of A-Z is ignored,
    words end at ASCII white space, and a text with fewer words than a
    shingle is one shingle. A text without words (or None) has 0."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[shingle_words - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), BLOCK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + BLOCK], ends[at:at + BLOCK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs``."""
    def run(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             ["doc_id", "fp"])

    return (in_small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, fp long"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, length) of the fewest segments of which one differs in at
    most one bit when the whole differs in ``max_bits``."""
    n = max_bits // 2 + 1
    edges = [round(BITS * i / n) for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment(value: Column, first: int, length: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << length) - 1).cast("long"))


def _variants(fps: DataFrame, segments) -> DataFrame:
    """``(key, fp)``: each segment once for every bit left out of it."""
    keys = [_segment(F.col("fp"), first, length)
            .bitwiseAND(F.lit(((1 << length) - 1) & ~(1 << i)).cast("long"))
            .bitwiseOR(F.lit((first + i) << 40).cast("long"))
            for first, length in segments for i in range(length)]
    return fps.select(F.explode(F.array(*keys)).alias("key"), "fp")


def _meeting_bit(differing: Column, segments) -> Column:
    """The left-out bit of the one key under which a pair counts, of all keys
    that it shares."""
    found = None
    for first, length in segments:
        part = _segment(differing, first, length)
        bit = F.when(part == 0, F.lit(first)).otherwise(F.lit(first) + F.bit_count(part - 1))
        found = F.when(F.bit_count(part) <= 1, bit) if found is None else \
            found.when(F.bit_count(part) <= 1, bit)
    return found


def linked_fingerprints(fps: DataFrame, max_bits: int = 4, crowd: int = CROWD) -> DataFrame:
    """Edges ``(src, dst)`` that connect the distinct fingerprints ``fps``
    (column ``fp``) as all pairs differing in at most ``max_bits`` would."""
    segments = _segments(max_bits)
    # Each fingerprint becomes one row per bit, so the few files that hold them
    # are dealt over all tasks first.
    dealt = fps.repartition(shuffle_partitions(fps.sparkSession), "fp")
    variants = _variants(dealt, segments)
    crowded = materialize(variants.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
                          .filter(F.col("n") > crowd).select("key"), "simhash_crowds")

    def link(a: Column, b: Column) -> Column:
        differing = a.bitwiseXOR(b)
        return ((F.bit_count(differing) <= max_bits)
                & (_meeting_bit(differing, segments) == F.shiftright("key", 40)))

    def later_partners(a: Column, i: Column) -> Column:
        return F.transform(F.filter(F.slice("fps", i + 2, F.lit(crowd)), lambda b: link(a, b)),
                           lambda b: F.struct(a.alias("src"), b.alias("dst")))

    # Pairs are checked inside each key's list, so only links become rows.
    pairs = (variants.join(crowded, "key", "left_anti").repartition("key")
             .groupBy("key").agg(F.collect_list("fp").alias("fps"))
             .select(F.explode(F.when(F.size("fps") > 1, F.flatten(F.transform("fps", later_partners))))
                     .alias("link")).select("link.src", "link.dst"))
    return pairs.unionByName(_midpoint_links(
        variants.join(crowded, "key", "left_semi").select("fp").distinct(), max_bits))


def _midpoint_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Edges from each fingerprint to the smallest one that shares a value
    within half of ``max_bits`` (an even number)."""
    names = [f"b{i}" for i in range(max_bits // 2)]
    masks = " | ".join(f"shiftleft(1L, {n})" for n in names)
    for i in reversed(range(len(names))):
        # Every later bit starts at the one before it, so each set of bits comes once.
        masks = f"transform(sequence({names[i - 1] if i else 0}, 63), {names[i]} -> {masks})"
        if i < len(names) - 1:
            masks = f"flatten({masks})"
    near = fps.select("fp", F.explode(F.expr(
        f"transform(concat(array(0L), {masks}), m -> fp ^ m)")).alias("mid"))
    hubs = near.groupBy("mid").agg(F.min("fp").alias("hub"), F.count(F.lit(1)).alias("n"))
    # Spark plans by the size before ``explode``, and would broadcast the result.
    return (near.join(hubs.filter("n > 1").hint("merge"), "mid").filter("fp != hub")
            .select(F.col("fp").alias("src"), F.col("hub").alias("dst")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``:
    the fingerprint as 16 hex digits and the smallest document id reachable
    over links of at most ``max_bits`` (an even number) differing bits.

    Null and wordless texts have fingerprint 0 and are linked like others.
    A null id never names a component unless all its members' ids are null.
    Repeated rows give repeated result rows; an empty table gives an empty
    one. Other columns of ``docs`` are ignored.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "simhash")
    firsts = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")),
                         "simhash_distinct")
    stars = component_stars(linked_fingerprints(firsts.select("fp"), max_bits))
    placed = (firsts.join(stars.withColumnRenamed("vertex", "fp"), "fp", "left")
              .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("fp", "component_id")
    return (prints.join(named, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    "component_id"))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose fingerprints are linked by 4 or fewer bits."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
