"""Find benchmark passages in training documents with a positional index.

Built from DataFrame functions only. Every word of a document that is also a
benchmark word is stored as a posting: word, document, position, and hashes of
the words after it. Each window of a benchmark item is cut into parts, and each
part is looked up by the three consecutive words that hold its rarest one.
Their postings, shifted by the words' place in the item, are the only places where
the window can stand. For each place the item's words around it are laid out by
position and intersected with the document's postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.operators.materialize import materialize
from fundledger.sources.tables import read_table

WINDOW = 10
#: Share of a window's words that must stand at their places in a near match.
NEAR = 0.8
#: Consecutive words by which the places of a window's part are looked up.
PHRASE = 3
#: Rows (of under 50 bytes) up to which a table is sent whole to every task.
BROADCAST_ROWS = 500_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: runs of ASCII letters and digits and of all
    characters beyond ASCII, with A-Z in lower case. A null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lower, _BETWEEN), "")


def _small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it is small enough; else joins
    with it shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _document_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """``item``, ``item_id``, ``size`` (words in the item), ``at``, ``word``.
    ``item`` tells repeated ids with different texts apart."""
    return (benchmark.select(F.xxhash64("item_id", "text").alias("item"),
                             F.col("item_id").cast("string").alias("item_id"),
                             words_of(F.col("text")).alias("words")).distinct()
            .select("item", "item_id", F.size("words").alias("size"),
                    F.posexplode("words").alias("at", "word")))


def positional_index(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Store the postings of all ``words`` in ``docs``: ``word_id``,
    ``document``, ``at``, and hashes of the two words after it (``next1``,
    ``next2``). One hash for each word, as few words make up most of a text and
    repeated values take little space in the files."""
    tokens = (docs.select(_document_key().alias("document"), words_of(F.col("text")).alias("words"))
              .select("document", "words", F.posexplode("words").alias("at", "token"))
              .select("document", "at", "token", F.get("words", F.col("at") + 1).alias("w1"),
                      F.get("words", F.col("at") + 2).alias("w2")))
    return materialize(tokens.join(words, F.col("token") == F.col("word"))
                       .select("word_id", "document", "at", F.hash("w1").alias("next1"),
                               F.hash("w2").alias("next2")), "postings")


def _anchors(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """Cut each window of each item into one part more than words may differ in
    a near match, so one part is whole in any match. For each part, the run of
    ``PHRASE`` words (all of them in a shorter part) that holds the rarest word:
    ``item``, ``item_at``, ``n_words`` of the run, its first ``word_id`` and
    hashes of the others (0 for a word that the run lacks)."""
    line = Window.partitionBy("item").orderBy("at")
    w1, w2 = F.lead("word", 1).over(line), F.lead("word", 2).over(line)
    n1, n2 = F.lead("n", 1).over(line), F.lead("n", 2).over(line)
    runs = (items.join(counts, "word_id", "left").fillna(0, ["n"])
            .select("item", "size", "at", "word_id", F.array(
                F.struct(F.col("n").alias("rarest"), F.lit(0).alias("next1"), F.lit(0).alias("next2")),
                F.struct(F.least("n", n1).alias("rarest"), F.hash(w1).alias("next1"),
                         F.lit(0).alias("next2")),
                F.struct(F.least("n", n1, n2).alias("rarest"), F.hash(w1).alias("next1"),
                         F.hash(w2).alias("next2"))).alias("runs")))
    last = F.greatest(F.col("size") - window, F.lit(0))
    size = F.least(F.col("size"), F.lit(window))
    parts = size - F.ceil(size * NEAR) + 1
    length = F.floor(size / parts)
    offset = F.col("at") - F.col("start")
    part = F.least(F.floor(offset / length), parts - 1)
    end = F.when(F.col("part") == parts - 1, size).otherwise((F.col("part") + 1) * length)
    n_words = F.least(end - F.col("part") * length, F.lit(PHRASE)).cast("int")
    run = F.get("runs", F.col("n_words") - 1)
    best = (runs.withColumn("start", F.explode(F.sequence(
                F.greatest(F.col("at") - (window - 1), F.lit(0)), F.least("at", last))))
            .withColumn("part", part).withColumn("n_words", n_words)
            .filter(offset + F.col("n_words") <= end)
            .groupBy("item", "start", "part").agg(F.min(F.struct(
                run["rarest"].alias("rarest"), F.col("at").alias("item_at"), "n_words", "word_id",
                run["next1"].alias("next1"), run["next2"].alias("next2"))).alias("best")))
    return best.select("item", "best.item_at", "best.n_words", "best.word_id", "best.next1",
                       "best.next2").distinct()


def _places(postings: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """``document``, ``item``, ``shift``, ``item_at``: for every posting that
    starts an anchor, the positions of the item that a window holding it covers."""
    found = []
    for n_words, same in ((1, ["word_id"]), (2, ["word_id", "next1"]),
                          (PHRASE, ["word_id", "next1", "next2"])):
        these = anchors.filter(F.col("n_words") == n_words).select("item", "item_at", "n_words", *same)
        found.append(postings.join(_small(these), same)
                     .select("document", "item", (F.col("at") - F.col("item_at")).alias("shift"),
                             "item_at", "n_words"))
    return (found[0].unionByName(found[1]).unionByName(found[2])
            .select("document", "item", "shift", F.explode(F.sequence(
                F.col("item_at") + F.col("n_words") - window, F.col("item_at") + window - 1))
                    .alias("item_at"))
            .filter("item_at >= 0").distinct())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of documents that stand where a benchmark item has them:
    ``document``, ``at``, ``item``, ``item_id``, and whether the word lies in
    an occurrence of a whole window (``exact``) or starts a stretch of window
    length with at least 80 % of its words in place (``near``)."""
    items = materialize(benchmark_words(benchmark).withColumn("word_id", F.xxhash64("word")),
                        "benchmark_words")
    terms = materialize(items.select("word", "word_id").distinct(), "benchmark_terms")
    postings = positional_index(docs, _small(terms))
    counts = postings.groupBy("word_id").agg(F.count(F.lit(1)).alias("n"))
    each = items.select("item", "size", "at", "word", "word_id").distinct()
    anchors = materialize(_anchors(each, counts, window), "benchmark_anchors")

    there = _small(items.select("item", "item_id", "size", F.col("at").alias("item_at"), "word_id"))
    expected = (_places(postings, anchors, window).join(there, ["item", "item_at"])
                .withColumn("at", F.col("item_at") + F.col("shift")))
    # Repeated rows of one document have the same postings.
    found = (postings.select("document", "at", "word_id")
             .join(expected, ["document", "at", "word_id"]).distinct())

    line = Window.partitionBy("document", "item", "item_id", "shift")
    size = F.least(F.col("size"), F.lit(window))
    run = F.col("item_at") - F.row_number().over(line.orderBy("item_at"))
    ahead = F.count(F.lit(1)).over(line.orderBy("item_at").rangeBetween(0, window - 1))
    return (found.withColumn("run", run).withColumn("ahead", ahead)
            .withColumn("length", F.count(F.lit(1)).over(
                Window.partitionBy("document", "item", "item_id", "shift", "run")))
            .select("document", "at", "item", "item_id", (F.col("length") >= size).alias("exact"),
                    (F.col("ahead") >= F.ceil(size * NEAR)).alias("near")))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any occurrence of a
    window of ``window`` consecutive item words), ``n_items`` (items with
    occurring windows), a digest of their ids, ``contaminated`` and
    ``n_near_items`` (items found exactly or nearly).

    An item with fewer words than a window is one window; one without words
    is never found. A null text has no words. Items without an id are found
    but not listed. Repeated documents are reported alike; empty tables
    give no rows or no hits; other columns are ignored.
    """
    matches = benchmark_matches(docs, benchmark, window)
    hits = matches.groupBy("document").agg(
        F.size(F.collect_set(F.when(F.col("exact"), F.col("at")))).alias("hit"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.size(F.collect_set(F.when(F.col("near"), F.col("item_id")))).alias("near"))
    hits = materialize(hits, "benchmark_hits")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _document_key().alias("document"),
                       F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    ids = F.coalesce(F.concat_ws(",", "items"), F.lit(""))
    return (rows.join(hits, "document", "left")
            .select("doc_id", "n_words", F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(ids, 256).alias("items_sha256"),
                    (F.coalesce("hit", F.lit(0)) > 0).alias("contaminated"),
                    F.coalesce("near", F.lit(0)).cast("long").alias("n_near_items")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all documents for the benchmark's passages."""
    return contamination(read_table(spark, tables_dir, "documents"),
                         read_table(spark, tables_dir, "benchmark"))
