"""Byte-level BPE encoding and decoding with forced boundaries.

Merges only ever build tokens of the vocabulary, so two neighbouring bytes
that are adjacent in no token are never merged: the text can be cut between
them before encoding. Of these cuts, the ones used are those before ASCII
white space that follows another character, because there the vocabulary's
word pattern starts afresh as well, and those inside very long runs of white
space. The fragments are encoded independently, repeated fragments once, and their
ids are concatenated.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm.batches import in_small_batches
from fundledger.sources.tables import read_table

#: The word pattern of byte-level vocabularies of this family.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
ASCII_SPACE = " \t\n\r\x0b\x0c"
#: White space beyond ASCII; no cut follows it.
WIDE_SPACE = r"\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White-space characters in a row up to which no cut is made between them.
LONG_SPACE = 1000
#: Fragments remembered per Python worker before the memory starts afresh.
REMEMBERED = 300_000


_LONG_RUN = re.compile(f"[{ASCII_SPACE}]{{{2 * LONG_SPACE},}}")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file:
    visible Latin-1 characters stand for themselves, the rest follow from 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ForcedBoundaryBpe:
    """Encoder and decoder for the text of one vocabulary file (JSON)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letter = _byte_letters()
        ranks = {bytes(letter[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token in special:
            ranks.pop(token.encode(), None)
        self._engine = tiktoken.Encoding("fragments", pat_str=PATTERN, mergeable_ranks=ranks,
                                         special_tokens=special)
        self._token = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self._token[i] = token
        self._known: dict[str, bytes] = {}
        self._vocabulary = vocabulary
        self._units = self._space_units(ranks)
        self._fragments = re.compile(self._boundaries(ranks)).findall

    @property
    def size(self) -> int:
        """One more than the largest id."""
        return len(self._token)

    @staticmethod
    def _boundaries(tokens) -> str:
        """A pattern that matches the fragments between certain cuts: white
        space with the characters up to the next white space, and on from
        there while the last character may belong with the space after it."""
        adjacent = {pair for token in tokens for pair in zip(token, token[1:])}
        cuts = "".join(c for c in ASCII_SPACE if not any(
            (a, ord(c)) in adjacent for a in range(128) if chr(a) not in ASCII_SPACE))
        if not cuts:
            return r"(?s).+"
        # Characters whose last UTF-8 byte some token joins to such a space.
        joined = {a & 63 for a in range(128, 256) if any((a, ord(c)) in adjacent for c in cuts)}
        unsure = "".join(chr(c) for c in range(128, 0xD800) if c & 63 in joined)
        unsure += "".join(set(ASCII_SPACE) - set(cuts)) + WIDE_SPACE + "\ue000-\U0010ffff"
        return f"[{cuts}]*[^{cuts}]+(?:(?<=[{unsure}])[{cuts}]+[^{cuts}]*)*|[{cuts}]+"

    @staticmethod
    def _space_units(tokens) -> re.Pattern | None:
        """A pattern for a stretch of ASCII white space that may be cut at its end. Where
        the only such tokens are doubled characters, they form from the left, so a
        cut is certain after any number of whole pairs."""
        several = [t.decode() for t in tokens if len(t) > 1 and not t.strip(ASCII_SPACE.encode())]
        if any(len(t) != 2 or t[0] != t[1] for t in several):
            return None
        return re.compile(f"(?>{'|'.join([*several, f'[{ASCII_SPACE}]'])}){{{LONG_SPACE}}}")

    def _in_parts(self, text: str) -> list[str]:
        """``text`` cut inside its very long runs of white space, each of which keeps
        at least its last character with what follows."""
        parts, done = [], 0
        for run in _LONG_RUN.finditer(text) if self._units else ():
            for unit in self._units.finditer(text, run.start(), run.end() - 1):
                parts.append(text[done:unit.end()])
                done = unit.end()
        return [*parts, text[done:]] if done < len(text) else parts

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._engine.encode_to_numpy(text, allowed_special="all").astype("<u4")
        except ValueError:  # the word pattern gives up on some very long texts without a cut
            return np.array(self._plain.encode(text, add_special_tokens=False).ids, "<u4")

    @functools.cached_property
    def _plain(self) -> tokenizers.Tokenizer:
        plain = tokenizers.Tokenizer.from_str(self._vocabulary)
        plain.no_truncation()
        plain.no_padding()
        return plain

    def fragments(self, text: str) -> list[str]:
        """``text`` cut at its certain boundaries."""
        if not _LONG_RUN.search(text):
            return self._fragments(text)
        return [piece for part in self._in_parts(text) for piece in self._fragments(part)]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known, out = self._known, []
        for text in texts:
            pieces = self.fragments(text)
            for piece in set(pieces).difference(known):
                known[piece] = self._ids(piece).tobytes()
            out.append(b"".join(map(known.__getitem__, pieces)))
        return out

    def encode_whole(self, text: str) -> bytes:
        """The same ids, from one pass over the text with few cuts."""
        return b"".join(self._ids(part).tobytes() for part in self._in_parts(text))

    def decode(self, ids: bytes) -> str:
        """The text of ids given as little-endian unsigned 32-bit integers."""
        tokens = map(self._token.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(tokens).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str) -> ForcedBoundaryBpe:
    """One encoder per Python worker and vocabulary."""
    return ForcedBoundaryBpe(vocabulary)


def read_vocabulary(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file's text, read where the job starts and sent to the
    tasks with their code. The folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name),
              encoding="utf-8") as f:
        return f.read()


def slices(batch: pa.RecordBatch, text_column: int, most_bytes: int = 4 << 20):
    """Cut a batch into runs of rows with about ``most_bytes`` of text (one
    row at least), so that results in the making stay small."""
    start, size = 0, 0
    for i, text in enumerate(batch.column(text_column)):
        n = len(text.as_buffer()) if text.is_valid else 0
        if size and size + n > most_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     text_col: str = "text", with_text: bool = False) -> DataFrame:
    """``(doc_id, ids)`` per row, ids as packed little-endian unsigned 32-bit
    integers, and with ``with_text`` the text decoded from them. A null text
    counts as empty and has no ids; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "doc_id long, ids binary" + ", decoded string" * with_text

    def run(batches):
        bpe = encoder(shared.value)
        for batch in batches:
            for rows in slices(batch, 1):
                ids = bpe.encode_batch([t or "" for t in rows.column(1).to_pylist()])
                columns = [rows.column(0), pa.array(ids, pa.binary())]
                if with_text:
                    columns.append(pa.array([bpe.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][:len(columns)])

    return (in_small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text")).mapInArrow(run, schema))


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per row of ``docs`` the number of ids and SHA-256 digests of the packed ids
    and of the text decoded from them.

    A null text counts as empty: no ids, and the digests of nothing. A text of any
    length is encoded whole, in one task. Repeated rows and ids give repeated result rows,
    a missing id stays missing; an empty table gives an empty one; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        bpe = encoder(shared.value)
        sha = hashlib.sha256
        for batch in batches:
            for rows in slices(batch, 1):
                ids = bpe.encode_batch([t or "" for t in rows.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array([sha(x).hexdigest() for x in ids]),
                     pa.array([sha(bpe.decode(x).encode()).hexdigest() for x in ids])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (in_small_batches(docs).select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, for checks against other encoders."""
    return encoding_digests(read_table(spark, tables_dir, "documents"), read_vocabulary())
