"""Passages that a document shares with an earlier one, word for word or nearly.

1. Seeds: of every 16 neighbouring five-word sequences of a text, the one
   with the smallest hash. Two texts that share 20 words in a row choose the
   same seed there, although only about an eighth of all positions is kept.
2. Each seed is joined to the first document (by id) that has it, not to all
   others, so a passage in thousands of documents costs one match in each.
3. Collinear chaining: matches that are in the same order in both documents are
   chained, paying for gaps. A Fenwick tree over the source positions holds
   the best chain so far, so a match finds its predecessor in log time.
4. Alignment: the words between and beyond the chain's matches are compared,
   which splits the chain where they mostly differ, and gives each passage's
   ends and the share of equal words.
5. The first document with a seed may hold only a part of a passage that others share
   whole. So seeds outside the passages found are matched once more, with the
   last document before this one that has them, and go through steps 3 and 4 again.
6. A passage may still be whole only in documents between these two. Where a text
   has nothing but such seeds over the length of a passage, each of its stretches of
   that length is looked up as a whole, in all documents that have these seeds. The
   first document with it is then an exact answer, whatever the number of others.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm.batches import in_small_batches
from fundledger.operators.materialize import materialize
from fundledger.session import shuffle_partitions
from fundledger.sources.tables import read_table

SEED_WORDS, SEED_WINDOW = 5, 16
#: Score that a chain loses per word that a gap spans, in both texts together.
GAP_COST = 0.04
#: Source words shipped on either side of a chain, to find a passage's ends.
MARGIN = 256
#: How far an alignment's score may fall beyond its last match before it ends.
PATIENCE = 6
#: Longer stretches between two matches are not compared but for their ends.
LONGEST_GAP = 4096
#: Rows over which the chains of one source are spread.
SOURCE_ROWS = 64
MIN_WORDS, MIN_EQUAL = 50, 0.8
#: Matches that a chain needs in the second round; 50 equal words have as many.
SECOND_ROUND_MATCHES = 2

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_codes(text: bytes | None) -> np.ndarray:
    """A 32-bit code per word; A-Z count as lower case."""
    return np.fromiter(map(zlib.crc32, (text or b"").lower().split()), np.uint32)


def seeds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the chosen five-word sequences."""
    n = len(codes) - SEED_WORDS + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    with np.errstate(over="ignore"):
        h = np.zeros(n, np.uint64)
        for i in range(SEED_WORDS):
            h = (h ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        h = h * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
    width = min(SEED_WINDOW, n)
    nearby = np.lib.stride_tricks.sliding_window_view(h, width)
    at = np.unique(np.arange(len(nearby)) + nearby.argmin(1))
    return h[at].view(np.int64), at.astype(np.int32)


def chain(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Split ``(position, source position)`` matches into chains that rise in
    both, best first. A chain scores five for each match, less the gaps."""
    matches = sorted(matches)
    rank = {y: i + 1 for i, y in enumerate(sorted({y for _, y in matches}))}
    best = [(0.0, -1)] * (len(rank) + 1)  # Fenwick tree of prefix maxima
    score, before = [], []
    waiting: list[int] = []
    for i, (x, y) in enumerate(matches):
        if waiting and matches[waiting[0]][0] < x:  # equal positions can't follow each other
            for j in waiting:
                entry = score[j] + GAP_COST * sum(matches[j]), j
                at = rank[matches[j][1]]
                while at < len(best):
                    best[at] = max(best[at], entry)
                    at += at & -at
            waiting = []
        at, found = rank[y] - 1, (0.0, -1)
        while at:
            found = max(found, best[at])
            at -= at & -at
        gain = found[0] - GAP_COST * (x + y)
        follows = found[1] >= 0 and gain > 0
        score.append(SEED_WORDS + (gain if follows else 0))
        before.append(found[1] if follows else -1)
        waiting.append(i)
    chains, used = [], set()
    for i in sorted(range(len(matches)), key=lambda i: -score[i]):
        links = []
        while i >= 0 and i not in used:
            used.add(i)
            links.append(matches[i])
            i = before[i]
        if links:
            chains.append(links[::-1])
    return chains


def _extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How many words from the start of ``a`` and ``b`` still belong together,
    and how many of them are equal. Stops where misses outweigh matches."""
    n = min(len(a), len(b))
    misses = (a[:n] != b[:n]).nonzero()[0].tolist()
    best = length = 0
    for missed, at in enumerate(misses):
        score = at - 2 * missed
        if score > best:
            best, length = score, at
        if best - score >= PATIENCE:
            break
    else:
        if n - 2 * len(misses) > best:
            best, length = n - 2 * len(misses), n
    return length, (length + best) // 2


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Words that two stretches have in common in the same order. The bits of
    one integer hold a whole row of the comparison."""
    places: dict[int, int] = {}
    for i, word in enumerate(b.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    whole = left = (1 << len(b)) - 1
    for word in a.tolist():
        hit = left & places.get(word, 0)
        if hit:
            left = (left + hit | left - hit) & whole
    return len(b) - left.bit_count()


def _pieces(words: np.ndarray, source: np.ndarray, links: list[tuple[int, int]]):
    """Split a chain where the words between two matches mostly differ. Rows of
    first word, end, first source word, and number of equal words."""
    x, y = links[0]
    left, equal = _extend(words[:x][::-1], source[:y][::-1])
    first, source_first, pieces = x - left, y - left, []
    for x1, y1 in links[1:]:
        a, b = words[x:x1], source[y:y1]
        same = int((a == b).sum()) if len(a) == len(b) else 0
        if same < len(a) - 1 or not same:
            right, right_equal = _extend(a, b)
            left, left_equal = _extend(a[right:][::-1], b[right:][::-1])
            a, b = a[right:len(a) - left], b[right:len(b) - left]
            same = _common(a, b) if max(len(a), len(b)) <= LONGEST_GAP else 0
            if 2 * same < len(a):
                pieces.append((first, x + right, source_first, equal + right_equal))
                first, source_first, equal, same = x1 - left, y1 - left, 0, 0
                right_equal = 0
            same += right_equal + left_equal
        equal += same
        x, y = x1, y1
    right, right_equal = _extend(words[x:], source[y:])
    return pieces + [(first, x + right, source_first, equal + right_equal)]


def align(words: np.ndarray, source: np.ndarray, links: list[tuple[int, int]],
          min_words: int = MIN_WORDS, min_equal: float = MIN_EQUAL) -> list[tuple[int, int, int, float]]:
    """The passages along a chain: first word, end, first source word, and the
    share of words that are equal in the source.

    Neighbouring pieces of the chain are one passage if that scores higher than
    each alone, or if they are too short alone. They stay apart if more words
    differ between them than two pieces that are too short could make up for.
    """
    pieces = _pieces(words, source, links)
    if pieces[-1][1] - pieces[0][0] < min_words:
        return []
    if len(pieces) == 1:
        first, end, source_first, equal = pieces[0]
        share = equal / (end - first)
        return [(first, end, source_first, share)] if equal >= min_equal * (end - first) else []
    first, end, source_first, equal = np.array(pieces).T
    apart = 2 * min_words * (1 - min_equal) / min_equal
    edges = [0, *(np.flatnonzero(first[1:] - end[:-1] > apart) + 1).tolist(), len(pieces)]
    total, found = np.r_[0, np.cumsum(equal)], []
    waiting = list(zip(edges, edges[1:]))
    while waiting:
        low, high = waiting.pop()
        best = (-np.inf, 0, 0)
        for i in range(low, high):
            size, same = end[i:high] - first[i], total[i + 1:high + 1] - total[i]
            score = np.where((size >= min_words) & (same >= min_equal * size), 2 * same - size, -np.inf)
            j = int(score.argmax())
            best = max(best, (score[j], i, i + j + 1))
        score, i, j = best
        if score > -np.inf:
            size = int(end[j - 1] - first[i])
            found.append((int(first[i]), int(end[j - 1]), int(source_first[i]),
                          float(total[j] - total[i]) / size))
            waiting += [(a, b) for a, b in ((low, i), (j, high)) if a < b]
    return sorted(found)


def _all_seeds(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            found = [seeds(word_codes(t.as_py())) for t in batch.column(1)]
            if not found:
                continue
            seed, at = map(np.concatenate, zip(*found))
            doc_ids = np.repeat(batch.column(0).to_numpy(), [len(h) for h, _ in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (seed, doc_ids, at)], ["seed", "doc_id", "at"])

    return docs.mapInArrow(run, "seed long, doc_id long, at int")


def _last_holders(shared: DataFrame) -> DataFrame:
    """For each row of ``shared`` (``seed``, ``doc_id``, ``at``; without the seed's first
    holder) the last other document before it that has the seed. Rows are dealt in
    ranges, so a frequent seed spans many tasks; only the first row of a range may miss
    its holder."""
    columns = ["seed", "doc_id", "at"]

    def run(batches):
        context = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack([context, np.array([c.to_numpy() for c in batch.columns], np.int64)])
            seed, doc, at = rows
            if not len(seed):
                continue
            starts = np.flatnonzero(np.r_[True, (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1])])
            before = np.repeat(starts - 1, np.diff(np.r_[starts, len(seed)]))
            known = (before >= 0) & (seed[before] == seed)
            known[:context.shape[1]] = False
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[known]) for x in (doc, at, doc[before], at[before])],
                ["doc_id", "at", "source_id", "source_at"])
            # The last row and the holder before it are all that later rows can need.
            context = rows[:, [*([starts[-1] - 1] if starts[-1] else []), len(seed) - 1]]

    return (shared.select(*columns).repartitionByRange(shuffle_partitions(shared.sparkSession), *columns)
            .sortWithinPartitions(*columns)
            .mapInArrow(run, "doc_id long, at long, source_id long, source_at long"))


def _outside(rows: DataFrame, found: DataFrame, n_words: int = 1) -> DataFrame:
    """The ``rows`` whose ``n_words`` words from ``at`` on are not all in one found passage."""
    spans = (found.groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_set(F.struct("first_word", "n_words")).alias("_spans")))
    inside = F.exists("_spans", lambda s: (F.col("at") >= s.first_word)
                      & (F.col("at") + n_words <= s.first_word + s.n_words))
    return (rows.join(spans, F.col("doc_id") == F.col("_id"), "left")
            .filter(F.col("_spans").isNull() | ~inside).drop("_id", "_spans"))


def _stretches(held: DataFrame, min_words: int) -> DataFrame:
    """Where the seeds ``held`` (``seed``, ``doc_id``, ``at``) follow each other closely enough for
    ``min_words`` equal words: first word, end, and seeds. Equal words have their seeds in
    common but for those within a window's reach of either end."""
    reach = SEED_WINDOW - 1

    def run(batches):
        for batch in batches:
            out = []
            for doc_id, found in zip(batch["doc_id"].to_pylist(), batch["found"]):
                at, seed = (c.to_numpy() for c in found.values.flatten())
                order = at.argsort()
                at, seed = at[order], seed[order]
                for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > SEED_WINDOW) + 1):
                    first, end = max(0, int(at[part[0]]) - reach), int(at[part[-1]]) + reach + SEED_WORDS
                    if end - first >= min_words:
                        out.append((doc_id, first, end, seed[part]))
            if out:
                yield _batch(out, ["doc_id", "first", "end", "seeds"])

    return (held.groupBy("doc_id").agg(F.collect_list(F.struct(F.col("at").cast("long"), "seed")).alias("found"))
            .mapInArrow(run, "doc_id long, first long, end long, seeds array<long>"))


def _whole_matches(left_over: DataFrame, shared: DataFrame, texts: DataFrame,
                   min_words: int) -> tuple[DataFrame, DataFrame]:
    """Match every ``min_words`` words that may be equal with the first document that has
    them all. ``left_over`` are the seeds still without a passage, ``shared`` all that several
    documents have, with their first holder. Returns the matches and the texts they are in."""
    wanted = materialize(_stretches(left_over, min_words).select(F.explode("seeds").alias("seed")).distinct(),
                         "passage_left_over")
    held = shared.join(wanted, "seed", "left_semi")
    holders = held.select("seed", "doc_id", "at").unionByName(
        held.select("seed", F.col("source_id").alias("doc_id"), F.col("source_at").alias("at")).distinct())
    places = materialize(_stretches(holders, min_words).groupBy("doc_id")
                         .agg(F.collect_list(F.struct("first", "end")).alias("places")), "passage_stretches")

    def run(batches):
        for batch in batches:
            for doc_id, found, text in zip(*batch.columns):
                codes = word_codes(text.as_py()).astype(np.uint64)
                for first, end in zip(*(c.to_pylist() for c in found.values.flatten())):
                    part = codes[first:end]
                    n = len(part) - min_words + 1
                    if n < 1:
                        continue
                    h = np.zeros(n, np.uint64)
                    for i in range(min_words):
                        h = (h ^ part[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
                        h ^= h >> np.uint64(29)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(h.view(np.int64)), pa.array(np.full(n, doc_id.as_py())),
                         pa.array(np.arange(first, first + n))], ["words", "doc_id", "at"])

    # Written, so that later joins move these texts only.
    near = materialize(places.join(texts, "doc_id").select("doc_id", "places", "text"), "passage_texts")
    whole = materialize(near.mapInArrow(run, "words long, doc_id long, at long"), "passage_words")
    first = (whole.groupBy("words").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last"))
             .filter("last > first.doc_id")
             .select("words", F.col("first.doc_id").alias("source_id"), F.col("first.at").alias("source_at")))
    matches = whole.join(first, "words").filter("doc_id > source_id").drop("words")
    return matches, near.select("doc_id", "text")


def _chains(matches: DataFrame, fewest: int) -> DataFrame:
    """Chain the matches of each document, source by source. Chains have at least
    ``fewest`` matches; ``links`` are pairs of packed 32-bit positions. A document has one match per seed at most, so
    its list is no longer than its text."""
    def run(batches):
        for batch in batches:
            out = []
            for doc_id, found in zip(batch["doc_id"].to_pylist(), batch["found"]):
                by_source = defaultdict(list)
                for source, *match in zip(*(c.to_pylist() for c in found.values.flatten())):
                    by_source[source].append(tuple(match))
                out += [(doc_id, source, np.array(links, "<i4").tobytes())
                        for source, pairs in by_source.items() if len(pairs) >= fewest
                        for links in chain(pairs) if len(links) >= fewest]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)],
                                                 ["doc_id", "source_id", "links"])

    return (matches.groupBy("doc_id")
            .agg(F.collect_list(F.struct("source_id", "at", "source_at")).alias("found"))
            .mapInArrow(run, "doc_id long, source_id long, links binary"))


def _with_source_words(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the source's word codes around each chain, and where they start.
    Chains of one source are gathered first, or its text would be copied for
    each; a source of very many chains has them in several rows."""
    names = ["doc_id", "source_id", "links", "source_from", "source"]

    def run(batches):
        out = []
        for batch in batches:
            for source_id, found, text in zip(*batch.columns):
                codes = word_codes(text.as_py())
                for doc_id, links in zip(*found.values.flatten()):
                    places = np.frombuffer(links.as_buffer(), "<i4")
                    start = max(0, int(places[1]) - MARGIN)
                    out.append((doc_id.as_py(), source_id.as_py(), links.as_py(), start,
                                codes[start:places[-1] + MARGIN].tobytes()))
                    if len(out) == 1000:
                        yield _batch(out, names)
                        out = []
        if out:
            yield _batch(out, names)

    gathered = (chains.groupBy("source_id", F.pmod("doc_id", F.lit(SOURCE_ROWS)).alias("part"))
                .agg(F.collect_list(F.struct("doc_id", "links")).alias("found")))
    return (gathered.join(texts.withColumnRenamed("doc_id", "source_id"), "source_id")
            .select("source_id", "found", "text")
            .mapInArrow(run, "doc_id long, source_id long, links binary, source_from int, source binary"))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = {"source_from": pa.int32()}
    return pa.RecordBatch.from_arrays(
        [pa.array(c, types.get(n)) for n, c in zip(names, zip(*rows))], names)


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS,
                    min_equal: float = MIN_EQUAL) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) of at least ``min_words``
    words that an earlier document, one with a smaller id, has as well with at
    least ``min_equal`` of the words equal.

    Returns ``doc_id``, ``first_word``, ``n_words``, ``source_id``,
    ``source_first_word`` and ``equal_share``. Passages of one document may
    overlap. A passage is surely matched if 20 of its words in a row are
    equal, and may be with five. Rows without an id or text have no passages;
    rows that share an id count as one document and are not compared; an empty
    table gives no rows; other columns are ignored.
    """
    texts = (in_small_batches(docs).filter("doc_id IS NOT NULL AND text IS NOT NULL")
             .select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")))
    placed = materialize(_all_seeds(texts), "passage_seeds")
    first = (placed.groupBy("seed")
             .agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last"),
                  (F.count(F.lit(1)) > 2).alias("more"))
             .filter("last > first.doc_id")
             .select("seed", "more", F.col("first.doc_id").alias("source_id"),
                     F.col("first.at").alias("source_at")))
    shared = materialize(placed.join(first, "seed").filter("doc_id > source_id"), "passage_matches")
    found = materialize(_passages(shared.drop("seed", "more"), texts, min_words, min_equal), "passages")
    several = shared.filter("more")
    left_over = _outside(_last_holders(several), found)
    found = found.unionByName(materialize(
        _passages(left_over, texts, min_words, min_equal, SECOND_ROUND_MATCHES), "more_passages"))
    whole, near = _whole_matches(_outside(several, found).select("seed", "doc_id", "at"), several, texts, min_words)
    return found.unionByName(_passages(_outside(whole, found, min_words), near, min_words, min_equal))


def _passages(matches: DataFrame, texts: DataFrame, min_words: int, min_equal: float, fewest: int = 1) -> DataFrame:
    """The passages along ``matches`` (``doc_id``, ``at``, ``source_id``, ``source_at``)."""
    ready = _with_source_words(materialize(_chains(matches, fewest), "passage_chains"), texts)
    schema = ("doc_id long, first_word long, n_words long, source_id long, "
              "source_first_word long, equal_share double")

    def run(batches):
        names = [f.split()[0] for f in schema.split(", ")]
        for batch in batches:
            out = []
            for doc_id, found, text in zip(*batch.columns):
                words = word_codes(text.as_py())
                for source_id, links, start, source in zip(*found.values.flatten()):
                    start = start.as_py()
                    pairs = np.frombuffer(links.as_buffer(), "<i4").reshape(-1, 2) - (0, start)
                    out += [(doc_id.as_py(), first, end - first, source_id.as_py(), at + start, share)
                            for first, end, at, share in align(
                                words, np.frombuffer(source.as_buffer(), np.uint32), pairs.tolist(),
                                min_words, min_equal)]
            if out:
                yield _batch(out, names)

    gathered = ready.groupBy("doc_id").agg(
        F.collect_list(F.struct("source_id", "links", "source_from", "source")).alias("found"))
    return (gathered.join(texts, "doc_id").select("doc_id", "found", "text")
            .mapInArrow(run, schema).distinct())


def without_words(text: str | None, spans: list[tuple[int, int]] | None) -> str | None:
    """``text`` without the given ``(first word, number of words)`` spans and
    the white space after them; unchanged if there are none."""
    if not spans or text is None:
        return text
    words = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    out, at = [], 0
    for first, count in sorted(spans):
        out.append(text[at:max(at, words[first])])
        at = max(at, words[min(first + count, len(words) - 1)])
    return "".join(out) + text[at:]


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the passages of all documents that earlier documents have."""
    return shared_passages(read_table(spark, tables_dir, "documents"))
