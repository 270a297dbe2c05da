"""Quality rules for documents: fixed limits, and gradient-boosted trees over
statistics of the text.

The trees are trained on labelled documents. On features where "more is
worse" is certain (symbols, repeated words and lines), the score may only fall
as the feature rises. The fitted trees are flattened into numpy arrays of
nodes, and a whole batch of documents walks down each tree at once.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm.batches import in_small_batches
from fundledger.llm.sampling import about
from fundledger.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("log_words", "word_length", "symbol_share", "dup_lines", "repeat_share",
            "upper_share", "digit_share", "mark_share", "distinct_share", "long_word_share")
#: -1: the score never rises with the feature; 0: free.
MONOTONE = (0, 0, -1, -1, -1, 0, 0, 0, 0, 0)
#: Most labelled documents that the trees are trained on.
TRAINING_ROWS = 20_000

_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b"!?;:@=+_~^/\\{}[]()"


def _share(text: bytes, drop: bytes) -> int:
    return len(text) - len(text.translate(None, drop))


def statistics(text: str | None) -> tuple[tuple, tuple]:
    """The ``COUNTS`` and ``FEATURES`` of one text (None: no words)."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    repeated = 0
    if n > WINDOW:
        windows = list(zip(*(words[i:] for i in range(WINDOW))))
        if len(set(windows)) < len(windows):
            seen = Counter(windows)
            covered = np.zeros(n + 1, np.int64)
            starts = np.flatnonzero([seen[w] > 1 for w in windows])
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + WINDOW, -1)
            repeated = int((np.cumsum(covered) > 0).sum())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    symbols, dup_lines = _share(raw, SYMBOLS), len(lines) - len(set(lines))
    chars = len(text or "") - _share(raw, b" \t\n\r\x0b\x0c")
    size = max(1, chars)
    counts = (n, chars, symbols, dup_lines, repeated)
    features = (np.log1p(n), chars / max(1, n), symbols / size, dup_lines / max(1, len(lines)),
                repeated / max(1, n), _share(raw, _UPPER) / size, _share(raw, _DIGITS) / size,
                _share(raw, _MARKS) / size, len(set(words)) / max(1, n),
                sum(len(w) > 16 for w in words) / max(1, n))
    return counts, features


class BoostedTrees:
    """Trees of equal depth as arrays: for each tree and inner node the
    feature and threshold, and for each tree and leaf the value. Node ``i``
    has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray,
                 base: float):
        self.features, self.thresholds, self.leaves, self.base = features, thresholds, leaves, base

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of good quality of each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def train_trees(x: np.ndarray, y: np.ndarray, monotone=MONOTONE, trees: int = 60, depth: int = 3,
                rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> BoostedTrees:
    """Boost trees for the logistic loss.

    A split on a monotone feature is taken only if its sides' values are in
    order, and the midpoint between them bounds the values of everything
    below either side, so the whole tree keeps the order.
    """
    rate_of_good = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(rate_of_good / (1 - rate_of_good)))
    inner = 2 ** depth - 1
    features = np.zeros((trees, inner), np.int64)
    thresholds = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    if not len(y) or y.min() == y.max():
        return BoostedTrees(features[:0], thresholds[:0], leaves[:0], base)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = [np.searchsorted(c, column) for c, column in zip(cuts, x.T)]
    total = np.full(len(y), base)

    def value(g, h, low, high):
        return np.clip(-g / (h + ridge), low, high)

    def best_split(rows, g, h, low, high):
        best = (1e-6, None)
        parent = g[rows].sum() ** 2 / (h[rows].sum() + ridge)
        for f, cut in enumerate(cuts):
            at = binned[f][rows]
            left_g = np.cumsum(np.bincount(at, g[rows], len(cut) + 1))
            left_h = np.cumsum(np.bincount(at, h[rows], len(cut) + 1))
            right_g, right_h = left_g[-1] - left_g, left_h[-1] - left_h
            gain = left_g ** 2 / (left_h + ridge) + right_g ** 2 / (right_h + ridge) - parent
            ordered = monotone[f] * (value(right_g, right_h, low, high)
                                     - value(left_g, left_h, low, high)) >= 0
            gain = np.where(ordered & (np.arange(len(gain)) < len(cut)), gain, 0)
            if gain.max() > best[0]:
                best = (gain.max(), (f, int(gain.argmax())))
        return best[1]

    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        g, h = p - y, p * (1 - p)
        nodes = {0: (np.arange(len(y)), -np.inf, np.inf)}
        for node in range(inner):
            rows, low, high = nodes[node]
            split = best_split(rows, g, h, low, high) if len(rows) > 1 else None
            if split is None:  # everything goes left, where the node's own value is kept
                nodes[2 * node + 1] = rows, low, high
                nodes[2 * node + 2] = rows[:0], low, high
                continue
            f, cut = split
            features[t, node], thresholds[t, node] = f, cuts[f][cut]
            left, right = rows[binned[f][rows] <= cut], rows[binned[f][rows] > cut]
            bounds = [(low, high), (low, high)]
            if monotone[f]:
                middle = sum(value(g[r].sum(), h[r].sum(), low, high) for r in (left, right)) / 2
                bounds = [(middle, high), (low, middle)][::-monotone[f]]
            nodes[2 * node + 1], nodes[2 * node + 2] = (left, *bounds[0]), (right, *bounds[1])
        for leaf in range(inner + 1):
            rows, low, high = nodes[inner + leaf]
            leaves[t, leaf] = rate * value(g[rows].sum(), h[rows].sum(), low, high)
            total[rows] += leaves[t, leaf]
    return BoostedTrees(features, thresholds, leaves, base)


def _all_statistics(texts) -> tuple[np.ndarray, np.ndarray]:
    """A row of ``COUNTS`` and one of ``FEATURES`` for each text."""
    pairs = [statistics(t.as_py()) for t in texts]
    return (np.array([c for c, _ in pairs], np.int64).reshape(-1, len(COUNTS)),
            np.array([f for _, f in pairs]).reshape(-1, len(FEATURES)))


def _verdicts(model: BoostedTrees, counts, features, threshold: float):
    """Whether each text fails the fixed limits, whether it is kept, and its
    probability of good quality."""
    n_words, repeated = counts[:, 0], counts[:, 4]
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
    score = 1 / (1 + np.exp(-model.score(features)))
    return failed, ~failed & (score >= threshold), score


def _text_statistics(docs: DataFrame, names, schema: str, judge) -> DataFrame:
    """Run ``judge(ids, counts, features)`` over each batch of documents."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                judge(batch.column(0), *_all_statistics(batch.column(1))), names)

    return in_small_batches(docs).mapInArrow(run, schema)


def train_quality_model(docs: DataFrame, labels: DataFrame,
                        max_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs``.

    Uses all labelled documents up to ``max_rows``, beyond that a sample of
    about that many. Rows without a label, text or id don't
    count. Without any labels the model finds every document good.
    """
    chosen = (about(labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL"), max_rows, "doc_id")
              .groupBy(F.col("doc_id").cast("long").alias("label_id")).agg(F.min("quality").alias("y")))
    # About max_rows pairs of numbers, so their size is bounded.
    rows = (docs.filter("text IS NOT NULL")
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id"))
            .select("y", "text"))
    names = ["y", *FEATURES]
    table = _text_statistics(
        rows, names, "y int, " + ", ".join(f"{f} double" for f in FEATURES),
        lambda y, _, x: [y.cast(pa.int32()), *(pa.array(c) for c in x.T)]).toPandas()
    table = table.sort_values(names)  # the same trees however the rows arrive
    return train_trees(table[list(FEATURES)].to_numpy(float), table["y"].to_numpy(float))


def judge_documents(docs: DataFrame, model: BoostedTrees, threshold: float = 0.5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed`` marks fewer than 10 words, or more than a fifth of the
    words in repeated windows of five. Others are ``kept`` if the trees give
    good quality at least the probability ``threshold``. A null text has no
    words and fails; repeated rows are judged alike; an empty table gives no
    rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(ids, counts, features):
        verdicts = _verdicts(shared.value, counts, features, threshold)
        return [ids, *map(pa.array, counts.T), *map(pa.array, verdicts)]

    names = ["doc_id", *COUNTS, "base_failed", "kept", "quality_score"]
    return _text_statistics(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")),
        names, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
        + ", base_failed boolean, kept boolean, quality_score double", judge)


def good_documents(docs: DataFrame, model: BoostedTrees, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` would keep, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            counts, features = _all_statistics(batch["text"])
            if batch.num_rows:
                yield batch.filter(pa.array(_verdicts(shared.value, counts, features, threshold)[1]))

    return in_small_batches(docs).mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents with trees trained on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return judge_documents(docs, train_quality_model(docs, read_table(spark, tables_dir, "labels")))
