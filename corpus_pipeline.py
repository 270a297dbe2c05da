"""Prepare the documents table for training a language model.

Each stage takes the rows that the one before it kept and returns the columns
of ``documents``; the last returns the encoded documents. Stages are written
as Parquet in between, so each is computed once and a lost executor reads
files again instead of starting over.

Every stage tells rows apart by a number of their own: ``doc_id`` where it occurs once,
else a number from the row's place in its file. Rows without an id, or that share one,
are thus compared, kept and removed one by one like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm import bpe, decontaminate, passages, quality, simhash
from fundledger.operators.materialize import materialize
from fundledger.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs``, read from files, with ``doc_id`` unique in every row and the given one as
    ``_given``. Of rows that share an id one keeps it; the others, and those without
    an id, get numbers above 2^62."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    shared = materialize(docs.select("doc_id", place.alias("_place")).groupBy(F.col("doc_id").alias("_shared"))
                         .agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_keeps"))
                         .filter("_n > 1 OR _shared IS NULL"), "shared_ids")
    docs = docs.withColumn("_given", F.col("doc_id"))
    if shared.isEmpty():
        return docs
    number = (F.when(F.col("_n").isNull() | (F.col("doc_id").isNotNull() & (F.col("_place") == F.col("_keeps"))),
                     F.col("doc_id"))
              .otherwise(F.expr("(_place & (shiftleft(1L, 62) - 1)) + shiftleft(1L, 62)")))
    return (docs.withColumn("_place", place)
            .join(shared, F.col("doc_id").eqNullSafe(F.col("_shared")), "left").withColumn("doc_id", number))


def _as_given(numbered: DataFrame) -> DataFrame:
    return numbered.withColumn("doc_id", F.col("_given")).select(*COLUMNS)


def _without(numbered: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The rows whose number is not in ``doc_ids``, as they were given."""
    return _as_given(numbered.join(doc_ids.select(F.col("doc_id").alias("_gone")),
                                   F.col("doc_id") == F.col("_gone"), "left_anti"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Every row is judged by its own
    text; null and nearly empty texts go."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.good_documents(docs, model).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    rows = _numbered(docs)
    groups = simhash.near_duplicate_groups(rows)
    return _without(rows, groups.filter("doc_id != component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has. ``n_chars`` is
    counted anew for changed texts; a document of which nothing is left goes."""
    rows = _numbered(docs)
    spans = (passages.shared_passages(rows).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_set(F.struct("first_word", "n_words")).alias("_spans")))
    cut = F.udf(passages.without_words, "string", useArrow=True)
    kept = F.col("_spans").isNull()
    return _as_given(rows.join(spans, F.col("doc_id") == F.col("_id"), "left")
                     .withColumn("text", cut("text", "_spans"))
                     .withColumn("n_chars", F.when(kept, F.col("n_chars")).otherwise(F.length("text")))
                     .filter(kept | F.col("text").rlike(r"[^\s]")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    rows = _numbered(docs)
    found = decontaminate.contamination(rows, read_table(spark, sf_dir, "benchmark"))
    return _without(rows, found.filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and the token ids of each text, as packed little-endian
    unsigned 32-bit integers."""
    return bpe.encode_documents(docs, bpe.read_vocabulary())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
