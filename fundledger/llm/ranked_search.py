"""Ranked lexical search: the best documents for each query, exactly.

A document is a sparse vector with a weight for each query term that it has,
and its score for a query is the inner product with the query's term counts.
Each task puts its documents into ball trees: every node knows the
centroid of its documents and a radius that reaches all of them, so no document
below it can score more than the centroid's score plus the radius times the
query's length. Nodes are visited from the highest bound down until no bound
reaches the worst score still needed. Bounds are computed in floating point and rounded up
by more than their error; documents at the leaves are scored in whole numbers.
The tasks' best documents are then merged.

Queries are searched in blocks of bounded size, each sent whole to all tasks.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.llm.batches import in_small_batches
from fundledger.operators.materialize import materialize
from fundledger.sources.tables import read_table

#: Words of the queries that are searched together.
BLOCK_WORDS = 200_000
#: Documents in one tree, and in one leaf.
TREE, LEAF = 4096, 32
#: Share by which sums of squares are rounded up; far above their error.
SLACK = 1e-9

#: A-Z in lower case, and a space for each ASCII character outside terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and digits and of all
    characters beyond ASCII, with A-Z in lower case."""
    return text.translate(TERM_BYTES).split() if text else []


@dataclass
class Queries:
    """A block of queries: ``ids``; per query its distinct terms and how often it has each."""
    ids: list
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple]) -> Queries:
        vocabulary: dict[bytes, int] = {}
        numbered = [np.array([vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text)], np.int64)
                    for _, text in rows]
        pairs = [np.unique(x, return_counts=True) for x in numbered]
        return cls([r[0] for r in rows], vocabulary, [p[0] for p in pairs], [p[1] for p in pairs])


class BallTree:
    """Documents given by the parallel arrays ``rows`` (rising from 0), ``terms``
    and ``weights`` (whole numbers), to be searched by ``queries``."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, queries: Queries):
        self.queries = queries
        self.children: list[tuple[int, int] | None] = []
        self.leaves: list[tuple | None] = []
        self._bounds: list[np.ndarray] = []
        self._of = np.repeat(np.arange(len(queries.ids)), [len(t) for t in queries.terms])
        self._terms = np.concatenate(queries.terms)
        self._counts = np.concatenate(queries.counts).astype(float)
        self._length = np.sqrt(np.bincount(self._of, self._counts ** 2, len(queries.ids)))
        if len(rows):
            self._add(np.arange(rows[-1] + 1), rows, terms, weights)
        #: ``bounds[node, query]``: no document below the node scores more.
        self.bounds = np.array(self._bounds).reshape(len(self.children), len(queries.ids))

    def _add(self, documents: np.ndarray, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> int:
        node, n, values = len(self.children), len(documents), weights.astype(float)
        self.children.append(None)
        self.leaves.append(None)
        centre = np.bincount(terms, values, len(self.queries.vocabulary)) / n
        squares, middle = np.bincount(rows, values ** 2, n), centre @ centre
        distances = squares - 2 * np.bincount(rows, values * centre[terms], n) + middle
        radius = math.sqrt(max(0.0, distances.max()) + SLACK * (squares.max() + middle))
        at_centre = np.bincount(self._of, self._counts * centre[self._terms], len(self._length))
        self._bounds.append((at_centre + self._length * radius) * (1 + SLACK))
        if n <= LEAF:
            starts = np.searchsorted(rows, np.arange(n))
            self.leaves[node] = documents, starts, terms, weights
            return node
        # Two parts along the line from the centre to the document farthest from it:
        # at the middle of its span, or at the median if a part would be very small.
        far = rows == distances.argmax()
        line = -centre
        line[terms[far]] += values[far]
        along = np.bincount(rows, values * line[terms], n)
        upper = along > (along.min() + along.max()) / 2
        if not n // 16 < upper.sum() < n - n // 16:
            upper[:] = False
            upper[np.argpartition(along, n // 2)[n // 2:]] = True
        place, halves = np.where(upper, np.cumsum(upper), np.cumsum(~upper)) - 1, []
        for half in (upper, ~upper):
            inside = half[rows]
            halves.append(self._add(documents[half], place[rows[inside]], terms[inside], weights[inside]))
        self.children[node] = halves[0], halves[1]
        return node

    def search(self, query: int, best: list[tuple], k: int, ids: list) -> tuple[list[tuple], int]:
        """``best`` (rising tuples of ``-score``, whether the id is missing, and id)
        with this tree's documents merged in, and the number of leaves visited."""
        bound, visited = self.bounds[:, query], 0
        counts = np.zeros(len(self.queries.vocabulary), np.int64)
        counts[self.queries.terms[query]] = self.queries.counts[query]
        queue = [(-bound[0], 0)] if len(bound) else []
        while queue:
            least = -best[-1][0] if len(best) == k else 1
            top, node = heapq.heappop(queue)
            if -top < least:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bound[child], child))
                continue
            documents, starts, terms, weights = self.leaves[node]
            scores = np.add.reduceat(counts[terms] * weights, starts)
            visited += 1
            found = np.flatnonzero(scores >= least)
            if len(found):
                rows = [(-int(scores[i]), ids[documents[i]] is None, ids[documents[i]] or 0) for i in found]
                best = heapq.nsmallest(k, best + rows)
        return best, visited


def document_vectors(docs: DataFrame, queries: Queries, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n`` (its terms, repeats included), and
    the numbers and counts of those that the queries have."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def run(batches):
        number = shared.value.get
        for batch in batches:
            n, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                known = np.array([i for i in map(number, words) if i is not None], np.int32)
                distinct, times = np.unique(known, return_counts=True)
                n.append(len(words))
                terms.append(distinct)
                counts.append(times)
            ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x or [[]]), kind))
                     for x, kind in ((terms, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists],
                                             ["doc_id", "n", "terms", "counts"])

    return (in_small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"),
                                          F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>"))


def _tables(batches, n: int):
    """The rows of the batches in tables of ``n`` rows; the last may have fewer."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest else table
        while rest.num_rows >= n:
            yield rest.slice(0, n)
            rest = rest.slice(n)
    if rest:
        yield rest


def _search_block(docs: DataFrame, rows: list[tuple], k: int, id_col: str, text_col: str) -> DataFrame:
    """``item`` (place in ``rows``), ``doc_id`` and ``score`` of each task's best documents."""
    queries = Queries.of(rows)
    vectors = materialize(document_vectors(docs, queries, id_col, text_col), "search_vectors")
    n_docs, n_terms = vectors.filter("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    weight = np.zeros(len(queries.vocabulary), np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((queries, weight))

    def run(batches):
        queries, weight = shared.value
        best: list[list[tuple]] = [[] for _ in queries.ids]

        def add(ids, n, lengths, terms, counts):
            m = 25 + 75 * n * n_docs // n_terms
            weights = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(m, lengths)))
            tree = BallTree(np.repeat(np.arange(len(ids)), lengths), terms, weights, queries)
            for i in range(len(best)):
                best[i] = tree.search(i, best[i], k, ids)[0]

        for table in _tables(batches, TREE):
            ids, n, terms, counts = (table.column(c).combine_chunks() for c in table.column_names)
            add(ids.to_pylist(), n.to_numpy(), terms.value_lengths().to_numpy(), terms.flatten().to_numpy(),
                counts.flatten().to_numpy())
        found = [(i, None if missing else doc_id, -score)
                 for i, rows in enumerate(best) for score, missing, doc_id in rows]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(list(zip(*found)) or [[]] * 3, (pa.int32(), pa.int64(), pa.int64()))],
            ["item", "doc_id", "score"])

    # Documents without a query term score 0.
    return vectors.filter(F.size("terms") > 0).mapInArrow(run, "item int, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", query_id_col: str = "item_id", query_col: str = "text",
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each query the ``k`` documents with the
    highest scores above 0, equal ones by rising id (missing ids last).

    Rare terms weigh more, further occurrences in a document add less and less,
    and so do those in longer documents. Null and empty texts
    have no terms: such documents count for nothing, such queries find nothing. A text
    of any length is read whole. Repeated rows of ``docs`` are documents of their own.
    Repeated rows of ``queries`` count once; rows that share an id but not the text are
    ranked apart under that id. Empty tables give no rows; other columns are
    ignored.
    """
    asked = queries.select(F.col(query_id_col).alias("item_id"),
                           F.col(query_col).cast("binary").alias("text")).distinct()
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    # No text has more than one word in two bytes.
    blocks = max(1, math.ceil(size / 2 / block_words))
    asked = materialize(asked.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), "search_queries")
    results = None
    for block in range(blocks):
        rows = [(r.item_id, bytes(r.text)) for r in asked.filter(F.col("block") == block).collect()
                if terms_of(r.text and bytes(r.text))]
        if not rows:
            continue
        names = docs.sparkSession.createDataFrame(
            [(i, r[0]) for i, r in enumerate(rows)], f"item int, item_id {dict(asked.dtypes)['item_id']}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = (_search_block(docs, rows, k, id_col, text_col)
                 .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                 .join(names, "item").select("item_id", "rank", "doc_id", "score"))
        found = materialize(found, "search_results") if blocks > 1 else found
        results = found if results is None else results.unionByName(found)
    if results is None:
        return asked.limit(0).selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    return results


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"),
                          read_table(spark, tables_dir, "benchmark"))
