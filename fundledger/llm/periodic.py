"""Periodic runs in texts: one word or phrase repeated over and over.

A run is a stretch of consecutive words that repeats with a period of ``p``
words at least ``repeats`` times. Such a stretch equals itself shifted by
``p`` words over at least ``(repeats - 1) * p`` of its words. Periods are
taken in classes from ``c`` to ``2c - 1``, and the k-grams of each class have
the length that any of its runs is sure to repeat. Each class indexes the
k-grams of a document and takes every occurrence with the next one in the
same document as a seed. In a run these lie one period apart, as a k-gram is
longer than the period. Seeds are extended word by word in both
directions, and a table of how far each lag is already covered skips the
seeds that lie in a stretch found before.

K-grams are named by pairs of names of shorter ones, so equal names mean equal
words, and only k-grams that occur twice are carried on to the next class.
Work grows with the length of the text, whatever it repeats.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.llm.batches import in_small_batches

MIN_WORDS = 6
REPEATS = 4
RUN = "struct<start:long,length:long,period:long>"


def _repeated(at: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of k-grams at rising places ``at``, those whose name occurs twice, and
    each occurrence's place with the distance to the next one of its name."""
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    first = at[order[:-1][same]]
    return at[twice], names[twice], first, at[order[1:][same]] - first


def _longer(at: np.ndarray, names: np.ndarray, by: int) -> tuple[np.ndarray, np.ndarray]:
    """K-grams made longer by ``by`` words (at most their length): those
    with a known one ``by`` words further on, named by the pair."""
    if not len(at):
        return at, names
    other = np.minimum(np.searchsorted(at, at + by), len(at) - 1)
    known = at[other] == at + by
    names = np.unique(names, return_inverse=True)[1]
    return at[known], names[known] * len(at) + names[other[known]]


def _equal_words(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, going forward
    (``step`` 1) or back (-1); ``a`` is the smaller place."""
    most = len(words) - b if step > 0 else a + 1
    done, size = 0, 16
    while done < most:
        n = min(size, most - done)
        if step > 0:
            equal = words[a + done:a + done + n] == words[b + done:b + done + n]
        else:
            equal = (words[a - done - n + 1:a - done + 1] == words[b - done - n + 1:b - done + 1])[::-1]
        if not equal.all():
            return done + int(equal.argmin())
        done, size = done + n, size * 2
    return done


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, repeats: int = REPEATS) -> list[tuple]:
    """``(start, length, period)`` of every run in an array of word numbers:
    its period is the smallest one, it has at least ``min_words`` words and
    ``repeats`` periods (three or more), and no word beside it belongs to it."""
    if repeats < 3:
        raise ValueError("repeats must be 3 or more")
    at, names = np.arange(len(words)), np.asarray(words, np.int64)
    runs, low, size = [], 1, 1
    while len(at) and low * repeats <= len(words):
        # Any run of this class, or of a later one, repeats so many words.
        overlap = min(max(min_words - p, (repeats - 1) * p)
                      for p in range(low, max(low, -(-min_words // repeats)) + 1))
        while size < overlap and len(at):
            by = min(size, overlap - size)
            at, names = _longer(at, names, by)
            at, names, first, lag = _repeated(at, names)
            size += by
        if not len(at):
            break
        seed = (lag >= low) & (lag < 2 * low)
        covered: dict[int, int] = {}
        for a, p in sorted(zip(first[seed].tolist(), lag[seed].tolist())):
            if a < covered.get(p, 0):
                continue
            end = a + _equal_words(words, a, a + p, 1)
            start = a - (_equal_words(words, a - 1, a - 1 + p, -1) if a else 0)
            covered[p] = end
            if end + p - start >= max(min_words, repeats * p):
                runs.append((start, end + p - start, p))
        low *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def number_words(texts: list[bytes | None]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of each text (split at ASCII white space), one array of word
    numbers for all texts, and where each text starts in it. Texts share no
    numbers, so nothing in one is found equal to another."""
    words = [t.split() if t else [] for t in texts]
    numbers, n = [], 0
    for text in words:
        known: dict[bytes, int] = {}
        numbers.append(np.fromiter((known.setdefault(w, n + len(known)) for w in text), np.int64, len(text)))
        n += len(known)
    starts = np.cumsum([0, *map(len, words)])
    return words, np.concatenate(numbers or [np.zeros(0, np.int64)]), starts


def collapse_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = REPEATS,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``runs`` (start, length and period of each in
    words, by start and period) and ``collapsed``, the text with each run cut down to its
    first period: words joined by one space, without those that some run has
    after its first period.

    Null and wordless texts have no runs and collapse to an empty text. A text
    of any length is searched whole, in one task. Rows with equal or
    missing ids are independent; an empty table gives an empty one; other columns
    are ignored.
    """
    def run(batches):
        for batch in batches:
            words, numbers, starts = number_words(batch.column(1).to_pylist())
            found = find_runs(numbers, min_words, repeats)
            drop = np.zeros(len(numbers), bool)
            runs: list[list[dict]] = [[] for _ in words]
            for (start, length, period), i in zip(found, np.searchsorted(
                    starts, [r[0] for r in found], "right") - 1):
                drop[start + period:start + length] = True
                runs[i].append({"start": start - int(starts[i]), "length": length, "period": period})
            kept = [compress(text, ~drop[a:a + len(text)]) if found else text
                    for text, a, found in zip(words, starts, runs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, pa.list_(pa.struct(
                    [(c, pa.int64()) for c in ("start", "length", "period")]))),
                 pa.array(map(b" ".join, kept), pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return (in_small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"),
                                          F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, f"doc_id long, runs array<{RUN}>, collapsed string"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document: ``n_runs``, the run that repeats most often (``start``, ``length``,
    ``period`` and its thousandfold number of periods, rounded down; nulls without a run;
    the first of equal ones), and digests of all runs and of the collapsed text."""
    best = F.expr("""aggregate(runs, runs[0], (best, r) ->
                     if(r.length * best.period > best.length * r.period, r, best))""")
    lines = F.expr("array_join(transform(runs, r -> concat(concat_ws(',', r.start, r.length, r.period), '\\n')), '')")
    return (collapse_periodic_runs(docs)
            .withColumn("best", F.when(F.size("runs") > 0, best))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length",
                    "best.period", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
