"""Nearest neighbours by inner product, through a tree of k-means centres.

The tree is fitted on a bounded sample: every node splits its vectors among the
centres of a k-means run, down to small leaves. All vectors are then placed in
the leaf that they fall into. A query walks the tree best bin first: a priority
queue holds the nodes next to those already opened, and the one whose centre has
the largest inner product with the query is opened next. How many leaves it
visits is calibrated: sample queries are compared with every vector, and the
visits are widened until the leaves hold the wanted share of their true
neighbours. The first of these leaves give each query its ``k`` best so far; from the
others only candidates that are no worse are passed on. All are scored exactly.

Equal scores go to the smaller id, so of equal vectors only the ``k + 1`` with the
smallest ids can be among anyone's ``k`` nearest, and the leaves hold no more of
them. A vector that a large part of the table repeats is thus searched
like any other, and the result is the same as with all its copies.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.llm.batches import in_small_batches
from fundledger.llm.sampling import about
from fundledger.operators.materialize import materialize
from fundledger.sources.tables import read_table

#: Vectors of the sample that the tree is fitted on, and sample queries.
FIT_ROWS, SAMPLE_QUERIES = 50_000, 300
#: Children of a node. About how many leaves share the vectors: with more of them a
#: query skips more vectors where these form clusters, but is copied to more leaves.
BRANCHES, LEAVES = 8, 64
#: Share of the sample queries' true neighbours that the visited leaves must hold.
RECALL = 0.95
#: Most vectors in one row of the index, and most queries compared with them at once.
PACK, QUERY_PACK = 1000, 250


class KMeansTree:
    """Leaves are numbered from 0 in the order in which they were made."""

    def __init__(self, sample: np.ndarray, leaf_rows: float, seed: int = 1):
        #: Per node its children's centres, or the number of a leaf.
        self.centres: list[np.ndarray | int] = []
        self.children: list[list[int]] = []
        self.n_leaves = 0
        self._rng = np.random.default_rng(seed)
        self._grow(np.asarray(sample, float), max(leaf_rows, 1))

    def _grow(self, rows: np.ndarray, leaf_rows: float) -> int:
        node = len(self.centres)
        self.centres.append(self.n_leaves)
        self.children.append([])
        if len(rows) > leaf_rows:
            centres, nearest = self._k_means(rows, min(BRANCHES, math.ceil(len(rows) / leaf_rows)))
            if len(centres) > 1:
                self.centres[node] = centres
                self.children[node] = [self._grow(rows[nearest == i], leaf_rows) for i in range(len(centres))]
                return node
        self.n_leaves += 1
        return node

    def _k_means(self, rows: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
        centres = rows[self._rng.choice(len(rows), k, replace=False)]
        for _ in range(rounds):
            nearest = _nearest(rows, centres)
            used, nearest = np.unique(nearest, return_inverse=True)
            sums = np.zeros((len(used), rows.shape[1]))
            np.add.at(sums, nearest, rows)
            centres = sums / np.bincount(nearest)[:, None]
        used, nearest = np.unique(_nearest(rows, centres), return_inverse=True)
        return centres[used], nearest

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row falls into."""
        leaves = np.zeros(len(rows), np.int32)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, these = waiting.pop()
            if self.children[node]:
                nearest = _nearest(rows[these], self.centres[node])
                waiting += [(child, these[nearest == i]) for i, child in enumerate(self.children[node])]
            else:
                leaves[these] = self.centres[node]
        return leaves

    def best_leaves(self, query: np.ndarray, most: int | None = None) -> list[int]:
        """Up to ``most`` leaves, in the order of a best-bin-first walk."""
        found, queue = [], [(0.0, 0)]
        while queue and (most is None or len(found) < most):
            node = heapq.heappop(queue)[1]
            if self.children[node]:
                for score, child in zip((self.centres[node] @ query).tolist(), self.children[node]):
                    heapq.heappush(queue, (-score, child))
            else:
                found.append(self.centres[node])
        return found


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * (rows @ centres.T)).argmin(1)


def _pairs(query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray,
           vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of queries and vectors with their inner products: for each query at least its
    ``k`` largest, and all that tie with the last, unless below ``least``. Its own id is
    left out."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    n = scores.shape[1]
    if n > k:
        least = np.maximum(least, np.partition(scores, n - k, axis=1)[:, n - k])
    # A matrix product may round equal vectors differently, so near ties stay in.
    scale = np.abs(scores, out=np.zeros_like(scores), where=np.isfinite(scores)).max(1, initial=0)
    q, v = np.nonzero((scores >= (least - 1e-9 * scale)[:, None]) & (scores > -np.inf))
    return q, v, (queries[q] * vectors[v]).sum(1)


class BestSoFar:
    """The ``k`` best vectors of each query, over any number of comparisons."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        self.query_ids, self.queries, self.least, self.k = query_ids, queries, least.copy(), k
        self.q, self.ids, self.leaves = (np.zeros(0, np.int64) for _ in range(3))
        self.scores = np.zeros(0)

    def compare(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 0) -> None:
        q, v, scores = _pairs(self.query_ids, self.queries, self.least, ids, vectors, self.k)
        q, scores = np.append(self.q, q), np.append(self.scores, scores)
        ids, leaves = np.append(self.ids, ids[v]), np.append(self.leaves, np.full(len(v), leaf))
        order = np.lexsort((ids, -scores, q))
        place = np.arange(len(q)) - np.searchsorted(q[order], q[order])
        order = order[place < self.k]
        self.q, self.ids, self.leaves, self.scores = q[order], ids[order], leaves[order], scores[order]
        last = place[place < self.k] == self.k - 1
        self.least[self.q[last]] = np.maximum(self.least[self.q[last]], self.scores[last])


def _packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one row's list of ``(id, vector)``."""
    ids, vectors = column.field(0).to_numpy(zero_copy_only=False), column.field(1)
    return ids, vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(ids), -1)


def _in_packs(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows ``(leaf, id, vector, ...)`` in lists of about ``size``, so that a leaf with very
    many is dealt over several rows and tasks."""
    counts = rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / size).alias("_packs"))
    columns = [c for c in rows.columns if c != "leaf"]
    return (rows.join(counts, "leaf").withColumn("pack", F.pmod(F.xxhash64("id"), "_packs"))
            .groupBy("leaf", "pack").agg(F.collect_list(F.struct(*columns)).alias(name)))


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows that have an id and a vector to compare."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
            .filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL,
                       id_col: str = "vec_id", vector_col: str = "embedding",
                       leaves: int = LEAVES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries`` the ``k`` rows of
    ``vectors`` with the largest inner products among those found, its own id left
    out, equal scores by rising id. Both tables have the columns ``id_col`` and ``vector_col``.

    Rows take no part if id or vector is missing, if the vector is all zeros, holds a
    missing or non-finite component, or has another length than most. Rows that repeat
    id and vector count once. With fewer than ``k`` vectors all are returned; empty
    tables give no rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    in_small_batches(vectors)
    copies = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    usable = _usable(vectors, id_col, vector_col)
    usual = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    same_length = F.size("vector") == (usual.n if usual else 0)
    rows = materialize(usable.filter(same_length).withColumn("copy", copies)
                       .filter(F.col("copy") <= k + 1).select("id", "vector")
                       .dropDuplicates(["vector", "id"]), "neighbour_vectors")
    asked = materialize(_usable(queries, id_col, vector_col).filter(same_length).distinct(), "neighbour_queries")

    sample = np.array([r.vector for r in about(rows, FIT_ROWS, "id").select("vector").collect()], float)
    tree = KMeansTree(sample.reshape(len(sample), usual.n if usual else 1), len(sample) / leaves)
    shared = spark.sparkContext.broadcast(tree)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                found = shared.value.leaf_of(_packed(batch.to_struct_array())[1])
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *batch.columns],
                                                 ["leaf", "id", "vector"])

    kind = dict(rows.dtypes)["vector"]
    placed = materialize(rows.mapInArrow(place, f"leaf int, id long, vector {kind}"), "neighbour_leaves")
    index = materialize(_in_packs(placed, PACK, "stored").drop("pack"), "neighbour_index")
    visits = _calibrated_visits(index, about(asked, SAMPLE_QUERIES, "id"), tree, k, recall)

    first = max(1, visits // 8)
    near = materialize(_search(index, asked.withColumn("least", F.lit(float("-inf"))), shared, 0, first, k),
                       "neighbours_nearby")
    least = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("least"))
    again = (asked.join(least.withColumnRenamed("query_id", "id"), "id", "left")
             .select("id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least")))
    return _ranked(near.unionByName(_search(index, again, shared, first, visits, k)), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score")
            .filter(F.col("rank") <= k))


def _search(index: DataFrame, asked: DataFrame, tree, first: int, last: int, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best vectors for each query ``(id, vector,
    least)``, none below ``least``, in the leaves that its walk through the broadcast ``tree``
    visits from place ``first`` to ``last``."""
    def walk(batches):
        for batch in batches:
            found = [tree.value.best_leaves(q, last)[first:]
                     for q in (_packed(batch.to_struct_array())[1] if batch.num_rows else ())]
            copies = pa.array(np.repeat(np.arange(len(found)), list(map(len, found))).astype(np.int64))
            leaves = pa.array(np.array([x for leaves in found for x in leaves], np.int32))
            for at in range(0, len(copies), 10_000):
                part = batch.take(copies.slice(at, 10_000))
                yield pa.RecordBatch.from_arrays([leaves.slice(at, 10_000), *part.columns],
                                                 ["leaf", "id", "vector", "least"])

    def compare(batches):
        key, best = None, None

        def result():
            return pa.RecordBatch.from_arrays(
                [pa.array(best.query_ids[best.q]), pa.array(best.ids), pa.array(best.scores)],
                ["query_id", "vec_id", "score"])

        for batch in batches:
            for *now, asking, stored in zip(*(c if i > 1 else c.to_pylist() for i, c in enumerate(batch.columns))):
                if now != key:
                    if best:
                        yield result()
                    least = asking.values.field(2).to_numpy(zero_copy_only=False)
                    key, best = now, BestSoFar(*_packed(asking.values), least, k)
                best.compare(*_packed(stored.values))
        if best:
            yield result()

    kind = dict(asked.dtypes)["vector"]
    visiting = materialize(asked.mapInArrow(walk, f"leaf int, id long, vector {kind}, least double"),
                           "neighbour_visits")
    # Rows of one pack of queries follow each other, so they share one result.
    found = (_in_packs(visiting, QUERY_PACK, "asking").join(index, "leaf")
             .select("leaf", "pack", "asking", "stored")
             .mapInArrow(compare, "query_id long, vec_id long, score double"))
    return _ranked(found, k)


def _calibrated_visits(index: DataFrame, sample: DataFrame, tree: KMeansTree, k: int, recall: float) -> int:
    """The fewest leaves to visit so that they hold ``recall`` of the sample
    queries' true neighbours, which a comparison with every vector finds."""
    asked = sample.collect()
    if not asked:
        return 1
    query_ids, queries = np.array([r.id for r in asked]), np.array([r.vector for r in asked], float)
    shared = index.sparkSession.sparkContext.broadcast((query_ids, queries))

    def compare(batches):
        best = BestSoFar(*shared.value, np.full(len(shared.value[0]), -np.inf), k)
        for batch in batches:
            for leaf, stored in zip(batch.column(0).to_pylist(), batch.column(1)):
                best.compare(*_packed(stored.values), leaf)
        yield pa.RecordBatch.from_arrays([pa.array(best.q.astype(np.int32)), pa.array(best.scores),
                                          pa.array(best.leaves.astype(np.int32))], ["q", "score", "leaf"])

    order = Window.partitionBy("q").orderBy(F.desc("score"))
    true = (index.select("leaf", "stored").mapInArrow(compare, "q int, score double, leaf int")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).collect())
    place = [{leaf: i for i, leaf in enumerate(tree.best_leaves(q), 1)} for q in queries]
    needed = np.sort([place[r.q][r.leaf] for r in true])
    return int(needed[math.ceil(recall * len(needed)) - 1]) if len(needed) else 1


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    table = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(table, table.filter("vec_id % 20 = 0"))
