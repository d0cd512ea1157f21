"""Language identification with a small bidirectional recurrent network over bytes.

A gated recurrent unit reads windows of bytes forwards, another one reads them
backwards; every position gets a probability for each language, and a
document's probabilities are the means over all of its positions. The network
is trained on the driver with numpy, by backpropagation through time, on a
bounded sample of labelled text; prediction covers every byte of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.llm.text import text_blocks
from clickstack.tables import load

#: Positions that are read together, and units of each direction.
WINDOW, UNITS = 64, 8
#: Windows read at a time when predicting.
BATCH = 2048
#: Language of texts without letters.
UNKNOWN = "und"


@dataclass
class Network:
    """Weights: ``bytes`` (2, 3 units, 256), ``state`` (2, 3 units, units) and ``out`` (languages, 2 units + 1).

    Index 0 reads forwards, 1 backwards; the three parts of the gates' weights
    are update, reset and candidate. Windows lie along the last axis of every
    array, which keeps numpy's inner loops long.
    """

    languages: list[str]
    bytes: np.ndarray
    state: np.ndarray
    out: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> Network:
        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(languages, draw(2, 3 * UNITS, 256, scale=0.5), draw(2, 3 * UNITS, UNITS, scale=0.3), draw(len(languages), 2 * UNITS + 1, scale=0.3))

    def read(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States of both directions (positions, 2 units, windows) for ``windows`` (positions, windows) of bytes.

        Gates and candidates are straight lines cut off at their bounds, which
        are as good here as the usual curves and much faster.
        """
        length, count = windows.shape
        gate_weights, new_weights = self.state[:, : 2 * UNITS].copy(), self.state[:, 2 * UNITS :].copy()
        h = np.zeros((2, UNITS, count), np.float32)
        states = np.empty((length, 2 * UNITS, count), np.float32)
        for t in range(length):
            x = np.empty((2, 3 * UNITS, count), np.float32)
            for way, at in enumerate((t, length - 1 - t)):
                self.bytes[way].take(windows[at], axis=1, out=x[way], mode="clip")
            gates, new = x[:, : 2 * UNITS], x[:, 2 * UNITS :]
            gates += gate_weights @ h
            gates *= 0.25
            gates += 0.5
            np.clip(gates, 0, 1, out=gates)
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            new += new_weights @ (reset * h)
            np.clip(new, -1, 1, out=new)
            if keep is not None:
                keep.append((h, update, reset, new))
            step = new - h
            step *= update
            h = step + h
            states[t, :UNITS], states[length - 1 - t, UNITS:] = h[0], h[1]
        return states

    def label(self, states: np.ndarray) -> np.ndarray:
        """Probabilities of each language at every position (positions, languages, windows)."""
        scores = self.out[:, :-1] @ states
        scores += self.out[:, -1:]
        np.clip(scores, -30, 30, out=scores)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the mean cross entropy over all positions that hold a byte, by backpropagation through time."""
        kept: list = []
        states = self.read(windows, kept)
        error = self.label(states)
        error[:, labels, np.arange(len(labels))] -= 1
        error *= ((windows > 0) / max(1, np.count_nonzero(windows))).astype(np.float32)[:, None]
        d_out = np.concatenate(((error @ states.transpose(0, 2, 1)).sum(0), error.sum((0, 2))[:, None]), axis=1)
        from_out = (self.out[:, :-1].T @ error).reshape(len(windows), 2, UNITS, -1)
        d_x = np.empty((len(windows), 2, 3 * UNITS, windows.shape[1]), np.float32)
        d_state = np.zeros_like(self.state)
        d_h = np.zeros_like(kept[0][0])
        back_gates, back_new = self.state[:, : 2 * UNITS].transpose(0, 2, 1), self.state[:, 2 * UNITS :].transpose(0, 2, 1)
        for t in reversed(range(len(windows))):
            h, update, reset, new = kept[t]
            d_h = d_h + np.stack((from_out[t, 0], from_out[-1 - t, 1]))
            d_new = d_h * update * (np.abs(new) < 1)
            through = back_new @ d_new
            d_x[t, :, :UNITS] = d_h * (new - h) * 0.25 * ((update > 0) & (update < 1))
            d_x[t, :, UNITS : 2 * UNITS] = through * h * 0.25 * ((reset > 0) & (reset < 1))
            d_x[t, :, 2 * UNITS :] = d_new
            d_gates = d_x[t, :, : 2 * UNITS]
            d_state[:, : 2 * UNITS] += d_gates @ h.transpose(0, 2, 1)
            d_state[:, 2 * UNITS :] += d_new @ (reset * h).transpose(0, 2, 1)
            d_h = d_h * (1 - update) + through * reset + back_gates @ d_gates
        d_bytes = np.empty_like(self.bytes)
        for way, read in enumerate((windows, windows[::-1])):
            for k in range(3 * UNITS):
                d_bytes[way, k] = np.bincount(read.ravel(), weights=d_x[:, way, k].ravel(), minlength=256)
        return d_bytes, d_state, d_out


def train(texts: list[bytes], labels: list[str], steps: int = 250, batch: int = 192, rate: float = 0.02, seed: int = 5) -> Network:
    """Fit a network to pieces of text of known language, with Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    network = Network.fresh(languages, rng)
    windows = np.stack([np.frombuffer(t[:WINDOW].ljust(WINDOW, b"\0"), np.uint8) for t in texts], axis=1)
    targets = np.array([languages.index(x) for x in labels])
    members = [np.flatnonzero(targets == k) for k in range(len(languages))]
    weights = (network.bytes, network.state, network.out)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        drawn = np.concatenate([rng.choice(m, -(-batch // len(members))) for m in members])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, m, v, g in zip(weights, first, second, network.gradients(windows[:, drawn], targets[drawn]), strict=True):
            g = np.clip(g, -1, 1)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return network


def fit(docs: DataFrame, sample: int = 4000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> Network | None:
    """Train on a sample of labelled documents: about ``sample`` in all, as many of each language where there are enough.

    Of each document, two pieces of text from anywhere in it are used. Rows
    without text or label are passed over; with no others there is no network.
    """
    labelled = docs.where(F.col(label_column).isNotNull() & (F.length(text_column) > 0))
    counts = {row[0]: row[1] for row in labelled.groupBy(label_column).count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, sample / len(counts) / n))])
    drawn = F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) < share[F.col(label_column)] * (1 << 30)
    place = f"1 + CAST(pmod(xxhash64(`{id_column}`, k), greatest(length(`{text_column}`) - {WINDOW}, 1)) AS INT)"
    pieces = F.expr(f"transform(array(1, 2), k -> substring(`{text_column}`, {place}, {WINDOW}))")
    rows = labelled.where(drawn).select(pieces.alias("pieces"), label_column).collect()
    return train([piece.encode() for row in rows for piece in row[0]], [row[1] for row in rows for _ in row[0]])


def document_probabilities(network: Network, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Mean probabilities over all positions of each text; texts without bytes get zeros."""
    sizes = np.diff(offsets)
    many = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), many)
    begin = np.repeat(offsets[:-1], many) + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many))
    until = offsets[1:][owner]
    total = np.zeros((len(sizes), len(network.languages)))
    for k in range(0, len(owner), BATCH):
        at = begin[k : k + BATCH] + np.arange(WINDOW)[:, None]
        held = at < until[k : k + BATCH]
        windows = np.where(held, data[np.minimum(at, len(data) - 1)], 0)
        labels = network.label(network.read(windows))
        np.add.at(total, owner[k : k + BATCH], np.einsum("tlw,tw->wl", labels, held.astype(np.float32)))
    return total / np.maximum(sizes, 1)[:, None]


def identify(docs: DataFrame, network: Network | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns the id, ``lang_pred`` and ``score`` (mean probability of that
    language, 0 to 1), one row per input row. A text that is null or has no
    letter is ``und`` with score 0, and so is every text when there is no network.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1)):
                found = document_probabilities(network, offsets, data)
                names = pa.array(network.languages).take(pa.array(found.argmax(axis=1)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(found)), batch.column(2).slice(row, len(found)), names, pa.array(found.max(axis=1))], ["id", "worded", "lang", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"), F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("worded"))
    if network is None:
        return rows.select(F.col("id").alias(id_column), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = rows.select("id", "worded", F.lit("").alias("lang"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(run, schema).select(
        F.col("id").alias(id_column), F.when(F.col("worded"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("worded"), F.least("score", F.lit(1.0))).otherwise(0.0).alias("score")
    )


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of all documents, learned from four fifths of the labelled ones; the others can test it."""
    docs = load(spark, tables, "documents")
    found = identify(docs, fit(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Keep rows whose language can be told, unchanged.

    Rows without letters go, and so do those in which no language reaches
    ``least_score``: with a half, each of these is less likely to be in its best
    language than in some other one. If no row has a language to learn from, all
    rows with letters stay.
    """
    network = fit(docs)
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    if network is None:
        return lettered

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column("text").cast(pa.binary())):
                score = document_probabilities(network, offsets, data).max(axis=1)
                yield batch.slice(row, len(score)).filter(pa.array(score >= least_score))

    return lettered.mapInArrow(run, docs.schema)
