"""Language identification with a bidirectional gated recurrent network.

The network reads a text's UTF-8 bytes in windows, once from the left and once
from the right, and gives every byte position a probability for each language;
a document's probabilities are the mean over all positions of its whole text.
It is trained here by backpropagation through time, all in numpy: many windows
take each step together, so the loops run over positions, not documents.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm.sampling import about
from fundledger.sources.tables import read_table

WIDTH = 48
HIDDEN = 8
UNKNOWN = "und"
#: Documents and windows of each that the network is trained on.
TRAINING_DOCS, TRAINING_WINDOWS = 4000, 6
#: Windows that are scored at once.
TOGETHER = 4096


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """The network. Both directions run side by side as the first axis of
    every array; byte 0 fills windows up."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        # Input weights by byte; update, reset and candidate gates side by side.
        self.weights = {"input": draw(2, 256, 3 * hidden), "gates": draw(2, hidden, 2 * hidden),
                        "candidate": draw(2, hidden, hidden),
                        "label": draw(2 * hidden, len(languages)),
                        "bias": np.zeros(len(languages), np.float32)}

    def _states(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte, (width, 2, windows, hidden), the second
        direction in its own reading order."""
        w, h2 = self.weights, 2 * self.hidden
        steps = np.stack([windows.T, windows.T[::-1]], 1)
        state = np.zeros((2, len(windows), self.hidden), np.float32)
        out = np.empty((len(steps), *state.shape), np.float32)
        for t, bytes_ in enumerate(steps):
            x = np.stack([w["input"][0][bytes_[0]], w["input"][1][bytes_[1]]])
            gates = _sigmoid(x[..., :h2] + state @ w["gates"])
            update, reset = gates[..., :self.hidden], gates[..., self.hidden:]
            candidate = np.tanh(x[..., h2:] + (reset * state) @ w["candidate"])
            if keep is not None:
                keep.append((bytes_, state, update, reset, candidate))
            state = state + update * (candidate - state)
            out[t] = state
        return out

    def _labels(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both directions' states per position, and label probabilities."""
        both = np.concatenate([states[:, 0], states[::-1, 1]], -1)
        logits = both @ self.weights["label"] + self.weights["bias"]
        p = np.exp(logits - logits.max(-1, keepdims=True))
        return both, p / p.sum(-1, keepdims=True)

    def position_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """(width, windows, languages) for ``windows`` of bytes."""
        return self._labels(self._states(windows))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """The mean loss over all positions that hold a byte, and its
        derivatives by backpropagation through time."""
        w, h2 = self.weights, 2 * self.hidden
        kept: list = []
        both, p = self._labels(self._states(windows, kept))
        real = (windows.T != 0).astype(np.float32)[..., None]
        n = max(1.0, real.sum())
        truth = np.eye(len(self.languages), dtype=np.float32)[labels]
        loss = float(-(np.log((p * truth).sum(-1, keepdims=True) + 1e-9) * real).sum() / n)
        error = (p - truth) * real / n
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["label"] = np.einsum("tbi,tbj->ij", both, error)
        grad["bias"] = error.sum((0, 1))
        back = error @ w["label"].T
        from_labels = np.stack([back[..., :self.hidden], back[::-1, :, self.hidden:]], 1)
        carried = np.zeros_like(kept[0][1])
        for (bytes_, state, update, reset, candidate), label_part in zip(
                reversed(kept), from_labels[::-1]):
            total = carried + label_part
            d_candidate = total * update * (1 - candidate ** 2)
            d_update = total * (candidate - state) * update * (1 - update)
            d_mixed = d_candidate @ w["candidate"].transpose(0, 2, 1)
            d_reset = d_mixed * state * reset * (1 - reset)
            d_gates = np.concatenate([d_update, d_reset], -1)
            grad["candidate"] += (reset * state).transpose(0, 2, 1) @ d_candidate
            grad["gates"] += state.transpose(0, 2, 1) @ d_gates
            d_input = np.concatenate([d_gates, d_candidate], -1)
            for side in (0, 1):
                np.add.at(grad["input"][side], bytes_[side], d_input[side])
            carried = (total * (1 - update) + d_mixed * reset
                       + d_gates @ w["gates"].transpose(0, 2, 1))
        return loss, grad

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 128,
            rate: float = 0.01, seed: int = 11) -> "ByteTagger":
        """Train with Adam on ``windows`` and their languages' numbers."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, steps = 0, epochs * -(-len(windows) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                step += 1
                _, grad = self.gradients(windows[rows], labels[rows])
                now = rate * (1 - 0.9 * step / steps)
                for k, g in grad.items():
                    mean[k] += 0.1 * (g - mean[k])
                    spread[k] += 0.01 * (g * g - spread[k])
                    self.weights[k] -= (now * (mean[k] / (1 - 0.9 ** step))
                                        / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
                                        ).astype(np.float32)
        return self

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean language probabilities over all positions of each text; a
        text's bytes are cut into windows that together cover it whole."""
        sizes = np.array([len(t) for t in texts], np.int64)
        counts = -(-sizes // WIDTH)
        owner = np.repeat(np.arange(len(texts)), counts)
        cells = np.frombuffer(b"".join(
            t.ljust(int(n) * WIDTH, b"\0") for t, n in zip(texts, counts)), np.uint8)
        cells = cells.reshape(-1, WIDTH)
        sums = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(cells), TOGETHER):
            part = cells[at:at + TOGETHER]
            p = self.position_probabilities(part)
            per_window = np.einsum("tbk,bt->bk", p, (part != 0).astype(np.float32))
            np.add.at(sums, owner[at:at + TOGETHER], per_window)
        return sums / np.maximum(sums.sum(1, keepdims=True), 1e-9)


def train_language_model(docs: DataFrame, max_docs: int = TRAINING_DOCS) -> ByteTagger | None:
    """Train on documents with a text and a ``lang``: a sample of about
    ``max_docs``, of each up to 6 windows spread over the text. None without
    such documents."""
    raw = F.lower("text").cast("binary")
    cut = f"transform(sequence(0, {TRAINING_WINDOWS - 1}), i -> " \
          f"substring(raw, CAST(i * octet_length(raw) DIV {TRAINING_WINDOWS} AS INT) + 1, {WIDTH}))"
    rows = (about(docs.filter("text != '' AND lang IS NOT NULL"), max_docs, "doc_id")
            .select("lang", raw.alias("raw")).select("lang", F.expr(cut).alias("windows"))
            .collect())  # rows of under 300 bytes
    rows.sort()  # the same network however the rows arrive
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    pieces = [(bytes(w), languages.index(r["lang"])) for r in rows for w in dict.fromkeys(r["windows"])]
    windows = np.frombuffer(b"".join(w.ljust(WIDTH, b"\0") for w, _ in pieces), np.uint8)
    return ByteTagger(languages).fit(windows.reshape(-1, WIDTH), np.array([k for _, k in pieces]))


def predict_languages(docs: DataFrame, model: ByteTagger | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    A null text or one without letters, and every text if there is no model,
    gives ``und`` with score 0. Repeated rows are labelled alike; an empty
    table gives no rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        tagger = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = rows.column(1).to_pylist()
                known = [i for i, t in enumerate(texts) if tagger and t and any(map(str.isalpha, t))]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if known:
                    p = tagger.predict([texts[i].lower().encode() for i in known])
                    for i, best, score in zip(known, p.argmax(1).tolist(), p.max(1).tolist()):
                        names[i], scores[i] = tagger.languages[best], min(1.0, score)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(names), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, holding a fifth out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % 5 == 0
    model = train_language_model(docs.filter(~held_out))
    return (predict_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
