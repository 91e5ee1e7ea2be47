"""Score texts for quality by pooled word vectors and a small network.

Word vectors come from random indexing: every word has a fixed sparse random vector, and a word's own vector is the sum
of the random vectors that surround it anywhere in the corpus. Words are runs of letters and digits, or of other visible
characters, so that stray symbols are words too. They are hashed into a fixed number of rows, which bounds the table
whatever the vocabulary.

A document is the mean of its word vectors, with the likeness of neighbouring words and its length. A two-layer network
learns from labelled documents. A temperature fitted on documents that it did not learn from turns its output into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.blocks import NOT_WHITE, SpanHashes, text_blocks, utf8_bytes, with_result

WORDS = 1 << 14
WIDTH = 64
INPUTS = WIDTH + 2
REACH = 2
PARTS = 64
TRAINING_ROWS = 20_000
STEP = 1 << 15

LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_RANDOM = np.random.default_rng(7)
# Each word's random vector has two entries of 1 or -1.
PLACES = _RANDOM.integers(0, WIDTH, (2, WORDS))
SIGNS = _RANDOM.choice([-1.0, 1.0], (2, WORDS))


def word_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table row of every word of a block, and the index of the text that holds it."""
    data, offsets = utf8_bytes(column)
    kind = NOT_WHITE[data].astype(np.int8) + LETTERS[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    word = kind[starts] > 0
    starts, ends = starts[word], ends[word]
    rows = SpanHashes(data)(starts, ends) % np.uint64(WORDS)
    return rows.astype(np.int64), np.searchsorted(offsets, starts, "right") - 1


def surroundings(rows: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Sum of the random vectors around every word of a block, itself included, by table row."""
    total = np.zeros(WORDS * WIDTH)
    for distance in range(-REACH, REACH + 1):
        here = slice(max(0, -distance), len(rows) - max(0, distance))
        there = slice(max(0, distance), len(rows) - max(0, -distance))
        if abs(distance) >= len(rows):
            continue
        same = text[here] == text[there]
        word, near = rows[here][same], rows[there][same]
        for places, signs in zip(PLACES, SIGNS, strict=True):
            total += np.bincount(word * WIDTH + places[near], signs[near], WORDS * WIDTH)
    return total.reshape(WORDS, WIDTH)


def word_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all table rows, from the words of every document.

    A task sends one sum for each slice of the table. Sums are added as they arrive, so no task holds more than the
    table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WORDS, WIDTH))
        for block in text_blocks(batches, 0):
            total += surroundings(*word_rows(block.column(0)))
        slices = total.astype(np.int64).reshape(PARTS, -1)
        filled = np.flatnonzero(slices.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int32()), pa.array([slices[i].tobytes() for i in filled], pa.binary())],
            names=["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(sums, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([sums.tobytes() for sums in total.values()], pa.binary())],
            names=["part", "sums"])

    schema = "part int, sums binary"
    sums = documents.select(text).mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    table = np.zeros((PARTS, WORDS * WIDTH // PARTS))
    for row in sums.collect():
        table[row["part"]] = np.frombuffer(row["sums"], np.int64)
    table = table.reshape(WORDS, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of every text, mean likeness of neighbouring words, and the logarithm of the word count.

    The likeness tells repeated words, which leave the mean vector ordinary. A text without words has zeros.
    """
    rows, text = word_rows(column)
    total = np.zeros((len(column), INPUTS))
    for at in range(0, len(rows), STEP):
        owner = text[at:at + STEP + 1]
        seen = vectors[rows[at:at + STEP + 1]]
        like = np.zeros(len(seen), np.float32)
        like[1:] = np.einsum("ij,ij->i", seen[1:], seen[:-1]) * (owner[1:] == owner[:-1])
        # The last word is read again as the next step's first.
        new = slice(0 if at == 0 else 1, None)
        first = np.flatnonzero(np.diff(owner[new], prepend=-1))
        if len(first):
            total[owner[new][first], :WIDTH] += np.add.reduceat(seen[new], first)
            total[owner[new][first], WIDTH] += np.add.reduceat(like[new], first)
    count = np.bincount(text, minlength=len(column))
    total /= np.maximum(count, 1)[:, None]
    total[:, -1] = np.log1p(count)
    return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


@dataclass
class QualityModel:
    """Word vectors, the network's layers and the temperature. ``layers`` is None when there was nothing to learn."""

    vectors: np.ndarray
    layers: list[np.ndarray] | None
    temperature: float = 1.0
    share: float = 0.5

    def outputs(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(x @ w1 + b1) @ w2 + b2[0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        if self.layers is None:
            return np.full(len(x), self.share)
        return _sigmoid(self.outputs(x) / self.temperature)


def _fit(x: np.ndarray, y: np.ndarray, hidden: int, epochs: int, rate: float = 3e-3) -> list[np.ndarray]:
    """Layers that minimize the log loss, by Adam over seeded batches."""
    random = np.random.default_rng(11)
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = (x - middle) / spread
    layers = [random.normal(0, WIDTH**-0.5, (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        order = random.permutation(len(z))
        for at in range(0, len(z), 128):
            xs, ys = z[order[at:at + 128]], y[order[at:at + 128]]
            inner = np.tanh(xs @ layers[0] + layers[1])
            error = (_sigmoid(inner @ layers[2] + layers[3][0]) - ys) / len(ys)
            back = np.outer(error, layers[2]) * (1 - inner**2)
            slopes = [xs.T @ back + 1e-4 * layers[0], back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                layers[i] -= rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    inputs = layers[0] / spread[:, None]
    return [inputs, layers[1] - middle @ inputs, layers[2], layers[3]]


def fit_quality(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40) -> QualityModel:
    """Fit the network on four fifths of the rows and its temperature on the rest."""
    if len(np.unique(y)) < 2:
        return QualityModel(vectors, None, share=float(y.mean()) if len(y) else 0.5)
    held = np.arange(len(y)) % 5 == 4
    model = QualityModel(vectors, _fit(x[~held], y[~held], hidden, epochs))
    if held.any():
        outputs, sign = model.outputs(x[held]), 2 * y[held] - 1
        choices = np.geomspace(0.25, 8, 61)
        model.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -sign * outputs / t).mean()))
    return model


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                  text: str = "text", training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn to tell label 1 from label 0.

    Word vectors use all ``documents``. The network learns from about ``training_rows`` labelled documents at most,
    chosen by a hash of their key. Labels other than 0 and 1, and labels without a document, are left out. Documents
    and labels that repeat a key each count. Without labels of both kinds, every score is the share of label 1, or 0.5
    if there are none.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    share = 1 + usable.count() // training_rows
    chosen = usable.where(F.pmod(F.xxhash64("key"), F.lit(share)) == 0)
    vectors = word_vectors(documents, text)
    table = documents.sparkSession.sparkContext.broadcast(vectors)
    rows = (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "key"))
    found = with_result(rows, lambda column: pa.array(list(pooled(column, table.value)), pa.list_(pa.float64())),
                        "pooled", T.ArrayType(T.DoubleType()))
    learned = found.select(F.xxhash64("key").alias("order"), "label", "pooled").toArrow()
    learned = learned.sort_by([("order", "ascending"), ("label", "ascending")])
    x = np.array(learned["pooled"].to_pylist(), float).reshape(-1, INPUTS)
    return fit_quality(vectors, x, learned["label"].to_numpy())


def score_quality(documents: DataFrame, model: QualityModel, into: str = "score", text: str = "text") -> DataFrame:
    """Add the probability that a document has label 1; null and empty texts get one too.

    Other columns stay as they are. A column named ``into`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.probabilities(pooled(column, shared.value.vectors)), pa.float64())

    return with_result(documents, score, into, T.DoubleType(), text)
