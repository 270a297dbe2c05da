"""A hidden Markov language model over words.

Latent states follow each other with learned probabilities and each emits
words with its own. Words are emitted in two parts, so that the states stay
small at any vocabulary: a state emits a word class, and the class its word. The
commonest words have classes of their own; the others are classed by their
ending and drawn within the class by their counts in the training texts.

The states are trained by Baum-Welch: each task runs the scaled forward and
backward recursions over its documents and emits expected counts, which are
summed across the cluster. A few passes over a small sample give the starting
point; every later pass covers all training documents. The scaled forward
recursion then gives a text's exact probability.

Counts of all words are needed for every document. Common words are looked up
in a table of bounded size inside the task; only the rest is joined.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm.sampling import about
from fundledger.operators.materialize import materialize
from fundledger.sources.tables import read_table

STATES = 8
#: Commonest words with a class of their own; the end of a text is class 0.
OWN_CLASSES = 4096
ENDINGS = 1024
#: Commonest words whose counts every task holds.
COMMON_WORDS = 200_000
#: Documents for the starting point, and passes over them and over everything.
SAMPLE_DOCS, SAMPLE_PASSES, PASSES = 2000, 15, 3
#: What of each sampled document is used for the starting point, two bytes a word.
SAMPLE_BYTES = 8192
#: The end of a text, counted as a word (no word is empty).
END = b""
#: Words of a sequence that Baum-Welch handles in one piece, and of a batch.
PIECE, TOGETHER = 1 << 16, 1 << 20


def _ending(word: bytes) -> int:
    return 1 + OWN_CLASSES + zlib.crc32(word[-3:]) % ENDINGS


class WordModel:
    """Start, transition (from, to) and class (class, state) probabilities."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def begin(cls, class_counts: np.ndarray, states: int = STATES, seed: int = 3) -> "WordModel":
        """States that tend to stay, with randomly tilted class frequencies."""
        rng = np.random.default_rng(seed)
        emit = (class_counts[:, None] + 0.1) * np.exp(rng.standard_normal((len(class_counts), states)))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(0))

    @classmethod
    def from_counts(cls, counts: np.ndarray, class_counts: np.ndarray) -> "WordModel":
        """Maximize from the expected counts of ``expected_counts``; a little
        of the overall frequencies keeps every class possible."""
        k = counts.shape[1]
        start, move, emit = counts[0] + 0.1, counts[1:k + 1] + 0.1, counts[k + 1:]
        emit = emit + 5 * ((class_counts + 0.1) / (class_counts + 0.1).sum())[:, None]
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    @staticmethod
    def _side_by_side(sequences: list[np.ndarray]):
        """Lay sequences out by position, longest first, so that each step is
        one stretch of the array: (values, stretch bounds, order)."""
        sizes = np.array([len(s) for s in sequences])
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        width = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        bounds = np.r_[0, np.cumsum(width)]
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        values = np.empty(sizes.sum(), np.int64)
        values[bounds[place] + np.repeat(np.arange(len(sizes)), sizes)] = np.concatenate(
            [sequences[i] for i in order])
        return values, bounds, order

    def _forward(self, values, bounds):
        """Scaled state probabilities after each word, and the scales."""
        emitted = self.emit[values]
        alpha, scale = emitted, np.empty(len(values))
        for t, (a, b) in enumerate(zip(bounds, bounds[1:])):
            before = self.start if t == 0 else alpha[bounds[t - 1]:bounds[t - 1] + b - a] @ self.move
            now = before * emitted[a:b]
            scale[a:b] = now.sum(1)
            alpha[a:b] = now / scale[a:b, None]
        return alpha, scale

    def log10_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        """The exact log10 probability of each (non-empty) class sequence."""
        values, bounds, order = self._side_by_side(sequences)
        logs = np.log10(self._forward(values, bounds)[1])
        total = np.zeros(len(sequences))
        for a, b in zip(bounds, bounds[1:]):
            total[:b - a] += logs[a:b]
        out = np.empty(len(sequences))
        out[order] = total
        return out

    def expected_counts(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Expected starts (row 0), moves (a row per state) and emissions (a
        row per class) of each state, given the sequences."""
        values, bounds, _ = self._side_by_side(sequences)
        alpha, scale = self._forward(values, bounds)
        k = len(self.start)
        counts = np.zeros((1 + k + len(self.emit), k))
        later = np.ones((bounds[-1] - bounds[-2], k))
        for t in range(len(bounds) - 2, -1, -1):
            a, b = bounds[t], bounds[t + 1]
            if len(later) < b - a:  # sequences that end here
                later = np.concatenate([later, np.ones((b - a - len(later), k))])
            coming = later * self.emit[values[a:b]] / scale[a:b, None]
            if t:
                before = alpha[bounds[t - 1]:bounds[t - 1] + b - a]
                counts[1:k + 1] += self.move * (before.T @ coming)
            alpha[a:b] *= later
            later = coming @ self.move.T
        counts[0] = alpha[:bounds[1]].sum(0)
        for state in range(k):
            counts[k + 1:, state] = np.bincount(values, alpha[:, state], len(self.emit))
        return counts


def _groups(sequences, most: int = TOGETHER):
    """Lists of sequences with about ``most`` words together."""
    group, size = [], 0
    for s in sequences:
        group.append(s)
        size += len(s)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def _pieces(batch):
    for packed in batch.column(0):
        classes = np.frombuffer(packed.as_buffer(), "<u2")
        for at in range(0, len(classes), PIECE):
            yield classes[at:at + PIECE]


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts of ``docs``, the end of each text included
    as an empty word. Tasks add up words before they are shuffled."""
    def run(batches):
        def flushed(counts):
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or b"").lower().split())
                counts[END] += 1
                if len(counts) > 500_000:
                    yield flushed(counts)
                    counts.clear()
        if counts:
            yield flushed(counts)

    return (docs.select(F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))


def _common_words(counts: DataFrame) -> list:
    """The rows of the commonest words, commonest first: as many steps of
    frequency (16 to each doubling) as give at most ``COMMON_WORDS`` words."""
    step = F.floor(F.log2(F.col("n").cast("double")) * 16)
    room, lowest = COMMON_WORDS, None
    for at, words in sorted(counts.groupBy(step).count().collect(), reverse=True):
        room -= words
        if room < 0:
            break
        lowest = at
    if lowest is None:
        return []
    return sorted(counts.filter(step >= lowest).collect(), key=lambda r: (-r["n"], r["word"]))


def _class_sequences(docs: DataFrame, common: dict, unseen: np.ndarray) -> DataFrame:
    """Per document its class sequence (packed unsigned 16-bit), and from the
    words that tasks can look up: ``n_tokens``, ``n_known``, the sum of
    ``log10(n + 1)`` and, over words classed by ending, the log10 of their
    share in the class without the part that is in ``rare`` still."""
    shared = docs.sparkSession.sparkContext.broadcast((common, unseen))
    schema = ("doc_id long, held_out boolean, classes binary, n_tokens long, n_known long, "
              "log_counts double, log_shares double, rare array<binary>")

    def run(batches):
        common, unseen = shared.value
        get = common.get
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                out = []
                for text in rows.column(2):
                    words = (text.as_py() or b"").lower().split()
                    words.append(END)
                    found = [get(w) for w in words]
                    rare = [w for w, f in zip(words, found) if f is None]
                    found = np.array([f or (_ending(w), 0.0) for w, f in zip(words, found)])
                    classes = found[:, 0].astype("<u2")
                    by_ending = classes > OWN_CLASSES
                    shares = found[by_ending, 1].sum() + unseen[classes[by_ending]].sum()
                    out.append((classes.tobytes(), len(words), int((found[:, 1] > 0).sum()),
                                found[:, 1].sum(), shares, rare))
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(columns[0], pa.binary()),
                     *(pa.array(c) for c in columns[1:5]),
                     pa.array(columns[5], pa.list_(pa.binary()))],
                    [f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", "held_out", F.col("text").cast("binary")).mapInArrow(run, schema)


def _train(sequences: DataFrame, class_counts: np.ndarray) -> WordModel:
    spark = sequences.sparkSession
    training = sequences.filter("NOT held_out")
    # A bounded sample, only to find where the passes over everything start.
    sample = [np.frombuffer(r[0], "<u2") for r in about(training, SAMPLE_DOCS, "row")
              .select(F.substring("classes", 1, SAMPLE_BYTES)).collect()]
    model = WordModel.begin(class_counts)
    if not sample:
        return model
    for _ in range(SAMPLE_PASSES):
        counts = sum(model.expected_counts(group) for group in _groups(sample))
        model = WordModel.from_counts(counts, class_counts)
    for _ in range(PASSES):
        shared = spark.sparkContext.broadcast(model)

        def run(batches):
            total = 0
            for batch in batches:
                for group in _groups(_pieces(batch)):
                    total = total + shared.value.expected_counts(group)
            if np.ndim(total):
                cells = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "n"])

        summed = (training.select("classes").mapInArrow(run, "cell long, n double")
                  .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
        counts = np.zeros((1 + STATES + len(class_counts), STATES))
        counts.ravel()[summed["cell"]] = summed["n"]
        model = WordModel.from_counts(counts, class_counts)
        shared.unpersist()
    return model


def score_documents(docs: DataFrame, held_out) -> DataFrame:
    """Train on the rows of ``docs`` where the column ``held_out`` is false and
    score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    the training texts have), ``train_tokens``, ``base_score`` (log10
    probability by single word counts plus one) and ``score`` (by this
    model). A null or wordless text is just its end. Repeated rows count and
    are scored separately; an empty table gives no rows, and without training
    rows every word is unseen. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    counts = materialize(count_words(rows.filter("NOT held_out")), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = _common_words(counts)

    own = [bytes(r["word"]) for r in top if r["word"]][:OWN_CLASSES]
    classes = {END: 0} | {w: i + 1 for i, w in enumerate(own)}
    ending = (F.crc32(F.substring("word", -3, 3)) % ENDINGS + 1 + OWN_CLASSES).alias("class")
    class_counts, members = np.zeros((2, 1 + OWN_CLASSES + ENDINGS))
    for r in counts.groupBy(ending).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("m")).collect():
        class_counts[r["class"]], members[r["class"]] = r["n"], r["m"]
    for r in top:
        word = bytes(r["word"])
        if word in classes:
            class_counts[classes[word]] += r["n"]
            class_counts[_ending(word)] -= r["n"]
            members[_ending(word)] -= 1
    common = {w: (classes.get(w) or (0 if w == END else _ending(w)), float(np.log10(n + 1)))
              for w, n in ((bytes(r["word"]), r["n"]) for r in top)}
    common.setdefault(END, (0, 0.0))
    # Within a class by ending: (n + 1) / (all + members + 1), the last for unseen words.
    unseen = -np.log10(class_counts + members + 1)

    sequences = materialize(
        _class_sequences(rows, common, unseen)
        .withColumn("row", F.monotonically_increasing_id()), "class_sequences")
    model = _train(sequences, class_counts)

    rare = (sequences.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more_known"),
                                F.sum(F.log10(F.col("n") + 1)).alias("more")))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "log_counts", "log_shares"]

    def run(batches):
        for batch in batches:
            packed = [np.frombuffer(c.as_buffer(), "<u2") for c in batch["classes"]]
            logs = [shared.value.log10_likelihoods(group) for group in _groups(packed)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(np.concatenate([np.zeros(0), *logs]))],
                [*names, "log_classes"])

    scored = (sequences.select(*names, "classes").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
             "log_counts double, log_shares double, log_classes double")
        .join(rare, "row", "left").fillna(0, ["more_known", "more"]))
    smoothed = float(np.log10(total + distinct + 1))
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.col("more") - F.col("n_tokens") * smoothed).alias("base_score"),
        (F.col("log_classes") + F.col("log_shares") + F.col("more")).alias("score"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, a seventh of which is held out of training."""
    number = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return score_documents(read_table(spark, tables_dir, "documents"),
                           F.coalesce(number, F.lit(0)) % 7 == 2)
