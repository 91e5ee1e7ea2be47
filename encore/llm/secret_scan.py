"""Secret scans: fixed patterns, and a small character network for strings that no pattern names.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal strings. Every other string of key
characters with a digit is a candidate. A convolutional network reads a candidate's characters and those around it. It
learns from all labelled findings, by default the patterns' own: in every pass, tasks train copies of the network on
their share of the findings, and the copies are averaged. Half of the training copies have their surroundings blanked,
so the string itself must tell as well. Scores are calibrated on all held-out findings, and the threshold is the highest
that keeps the required share of the held-out secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.blocks import text_blocks, with_result

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
DIGIT = re.compile(r"[0-9]")
KINDS = ["assign", "access", "hex", "learned"]

CONTEXT = 16
WINDOW = 96
STEP = WINDOW - 2 * CONTEXT
CODES = 98
EPOCHS = 12
LOGIT_STEPS = 256
WEIGHTS = ["embed", "filters", "bias", "out"]

FINDINGS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the fixed patterns as (start, kind, end), in that order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Runs of 12 or more key characters with a digit among them."""
    if not DIGIT.search(text):
        return []
    return [m.span() for m in CANDIDATE.finditer(text) if DIGIT.search(m[0])]


def char_windows(text: str, start: int, end: int) -> np.ndarray:
    """Character codes around a span, one row of WINDOW for every STEP characters of it.

    ASCII characters have a code each, all others share one, and 0 is outside the text. Characters of the span itself
    are shifted by CODES.
    """
    rows = max(1, -(-(end - start) // STEP))
    left = start - CONTEXT
    stop = min(len(text), left + (rows - 1) * STEP + WINDOW)
    piece = text[max(0, left):stop].encode("ascii", "replace")
    codes = np.zeros((rows - 1) * STEP + WINDOW, np.int16)
    codes[max(0, -left):max(0, -left) + len(piece)] = np.clip(np.frombuffer(piece, np.uint8).astype(np.int16) - 30, 1,
                                                             CODES - 1)
    codes[CONTEXT:CONTEXT + end - start] += CODES
    return np.stack([codes[i * STEP:i * STEP + WINDOW] for i in range(rows)])


@dataclass
class CharNetwork:
    """Embedding, one convolution with its maximum over all places, and a logistic output."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0
    width: int = 5
    findings: int = 0
    """How many findings it learned from, the held-out ones included."""

    @classmethod
    def fresh(cls, seed: int, size: int = 8, filters: int = 24) -> CharNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)
        return cls(rng.normal(0, 0.5, (2 * CODES, size)).astype(np.float32), draw(5 * size, filters),
                   np.zeros(filters, np.float32), draw(filters + 1, 1)[:, 0])

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        seen = self.embed[codes]
        spans = np.lib.stride_tricks.sliding_window_view(seen, self.width, axis=1).swapaxes(2, 3)
        spans = spans.reshape(len(codes), -1, self.filters.shape[0])
        active = np.maximum(spans @ self.filters + self.bias, 0)
        best = active.argmax(1)
        pooled = np.take_along_axis(active, best[:, None], 1)[:, 0]
        return spans, best, pooled, pooled @ self.out[:-1] + self.out[-1]

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._forward(codes[i:i + 256])[-1] for i in range(0, len(codes), 256)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(codes) + self.shift, -30, 30)))

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        spans, best, pooled, logit = self._forward(codes)
        slope = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / len(labels)
        out = np.append(pooled.T @ slope, slope.sum())
        back = slope[:, None] * self.out[:-1] * (pooled > 0)
        rows = np.arange(len(codes))[:, None]
        chosen = spans[rows, best]
        filters = np.einsum("nfk,nf->kf", chosen, back)
        into = (back[:, :, None] * self.filters.T).reshape(len(codes), len(self.bias), self.width, -1)
        embed = np.zeros_like(self.embed)
        where = codes[rows[:, :, None], best[:, :, None] + np.arange(self.width)]
        np.add.at(embed, where, into)
        return [embed, filters, back.sum(0), out]


@dataclass
class Progress:
    """A network in training: its weights with their first and second moments, and the steps taken."""

    arrays: list[np.ndarray]
    steps: float = 0.0

    @classmethod
    def fresh(cls, seed: int) -> Progress:
        model = CharNetwork.fresh(seed)
        weights = [getattr(model, name) for name in WEIGHTS]
        return cls([*weights, *(np.zeros_like(w) for w in weights * 2)])

    def network(self) -> CharNetwork:
        return CharNetwork(*self.arrays[:len(WEIGHTS)])


def train_pass(progress: Progress, codes: np.ndarray, labels: np.ndarray, seed: list[int]) -> Progress:
    """One pass of Adam over the findings and their copies without surroundings, in seeded batches."""
    blank = codes.copy()
    blank[blank < CODES] = 0
    x, y = np.concatenate([codes, blank]), np.tile(labels, 2).astype(np.float32)
    model, step = progress.network(), progress.steps
    first, second = (progress.arrays[i * len(WEIGHTS):][:len(WEIGHTS)] for i in (1, 2))
    shuffled = np.random.default_rng(seed).permutation(len(x))
    for at in range(0, len(x), 64):
        rows = shuffled[at:at + 64]
        step += 1
        for i, slope in enumerate(model.gradients(x[rows], y[rows])):
            first[i] = first[i] + 0.1 * (slope - first[i])
            second[i] = second[i] + 0.001 * (slope * slope - second[i])
            move = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
            setattr(model, WEIGHTS[i], getattr(model, WEIGHTS[i]) - np.float32(0.003) * move.astype(np.float32))
    arrays = [*(getattr(model, name) for name in WEIGHTS), *first, *second]
    return Progress([a.astype(np.float32) for a in arrays], step)


def calibrate(model: CharNetwork, logit: np.ndarray, truth: np.ndarray, count: np.ndarray, recall: float = 0.98,
              least: float = 0.9) -> CharNetwork:
    """Set scale, shift and threshold by held-out findings, given as how often each logit and label occurs.

    The threshold keeps at least ``recall`` of the held-out secrets, but is never below the probability ``least``.
    """
    secrets = count[truth == 1].sum()
    # Logistic calibration with smoothed targets, by gradient steps on its two numbers.
    target = np.where(truth == 1, (secrets + 1) / (secrets + 2), 1 / (count.sum() - secrets + 2))
    share = count / max(1, count.sum())
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(model.scale * logit + model.shift, -30, 30))) - target
        model.scale -= 0.05 * float((error * logit * share).sum())
        model.shift -= 0.05 * float((error * share).sum())
    model.threshold = 1.1
    if secrets:
        order = np.argsort(model.scale * logit[truth == 1])
        lowest = np.searchsorted(np.cumsum(count[truth == 1][order]), int((1 - recall) * secrets), "right")
        kept = model.scale * logit[truth == 1][order[lowest]] + model.shift
        model.threshold = max(least, float(1 / (1 + np.exp(-np.clip(kept, -30, 30)))))
    return model


def train(codes: np.ndarray, labels: np.ndarray, seed: int = 7, epochs: int = EPOCHS) -> CharNetwork:
    """Fit the network to findings in memory and calibrate it on the fifth of them held out."""
    order = np.random.default_rng(seed).permutation(len(codes))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    progress = Progress.fresh(seed)
    for epoch in range(epochs):
        progress = train_pass(progress, codes[used], labels[used], [seed, epoch])
    model = progress.network()
    model.findings = len(codes)
    return calibrate(model, model.logits(codes[held]), labels[held], np.ones(len(held)))


def labelled_findings(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every window of every candidate, labelled by the fixed patterns: its ``codes`` and ``secret`` 0 or 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            codes, labels = [], []
            for value in block.column(0).to_pylist():
                candidates = candidate_spans(value or "")
                spans = pattern_spans(value) if candidates else []
                for start, end in candidates:
                    known = [(a, b) for a, _, b in spans if a < end and start < b]
                    for at, window in zip(range(start, end, STEP), char_windows(value, start, end), strict=True):
                        codes.append(window.astype("<i2").tobytes())
                        labels.append(int(any(a < at + STEP and at < b for a, b in known)))
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary()), pa.array(labels, pa.int32())],
                                             names=["codes", "secret"])

    return documents.select(F.col(text).alias("text")).mapInArrow(run, "codes binary, secret int")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number, codes and labels of each part among a task's findings, which are sorted by part."""
    table = [batch for batch in batches if batch.num_rows]
    if table:
        table = pa.Table.from_batches(table)
        part, labels = table["part"].to_numpy(), table["secret"].to_numpy()
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), "<i2").reshape(-1, WINDOW)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for at, stop in zip(cuts, cuts[1:]):
            yield int(part[at]), codes[at:stop], labels[at:stop]


def _average_pass(rows: DataFrame, progress: Progress, seed: list[int]) -> tuple[Progress, int]:
    """Train a copy of the network on each part; return their mean, weighted by findings, and the findings used."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, codes, labels in _parts(batches):
            after = train_pass(progress, codes, labels, seed)
            state = np.concatenate([a.ravel() for a in after.arrays]).astype("<f4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([len(codes)], pa.int64()), pa.array([after.steps], pa.float64()),
                 pa.array([state], pa.binary())], names=["part", "findings", "steps", "state"])

    used, steps, total = 0, 0.0, 0.0
    for row in sorted(rows.mapInArrow(run, "part long, findings long, steps double, state binary").collect()):
        used += row["findings"]
        steps += row["findings"] * row["steps"]
        total = total + row["findings"] * np.frombuffer(row["state"], "<f4").astype(float)
    cuts = np.cumsum([a.size for a in progress.arrays])[:-1]
    mean = [m.reshape(a.shape).astype(np.float32) for m, a in zip(np.split(total / used, cuts), progress.arrays)]
    return Progress(mean, steps / used), used


def _held_out_logits(rows: DataFrame, model: CharNetwork) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logits of all held-out findings, rounded down to 1 / LOGIT_STEPS, with their labels and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, labels in _parts(batches):
            place = np.floor(model.logits(codes) * LOGIT_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(labels, pa.int32())], names=["place", "secret"])

    found = rows.mapInArrow(run, "place long, secret int").groupBy("place", "secret").count().toPandas()
    found = found.sort_values(["place", "secret"])
    return found["place"].to_numpy() / LOGIT_STEPS, found["secret"].to_numpy(), found["count"].to_numpy(float)


def train_on_findings(findings: DataFrame, part_rows: int = 6000, seed: int = 7) -> CharNetwork | None:
    """Train on all labelled findings, in parts of about ``part_rows``; copies of a finding count once.

    A fifth of the findings, chosen by their hash, is held out for calibration. Returns None when there are fewer than 20
    findings of either label: then no threshold can be trusted.
    """
    different = findings.distinct().persist()
    counts = {row["secret"]: row["count"] for row in different.groupBy("secret").count().collect()}
    if min(counts.get(0, 0), counts.get(1, 0)) < 20:
        different.unpersist()
        return None
    parts = 1 + sum(counts.values()) // part_rows
    place = F.xxhash64("codes", F.lit(seed))
    rows = (different.select(F.pmod(F.shiftright(place, 8), F.lit(parts)).cast("long").alias("part"),
                             (F.pmod(place, F.lit(5)) == 0).alias("held"), "codes", "secret")
            .repartition(parts, "part").sortWithinPartitions("part", "codes", "secret").persist())
    used, held = rows.where(~F.col("held")), rows.where("held")
    progress = Progress.fresh(seed)
    for epoch in range(EPOCHS):
        progress, learned = _average_pass(used, progress, [seed, epoch])
    model = progress.network()
    logit, truth, count = _held_out_logits(held, model)
    model.findings = learned + int(count.sum())
    rows.unpersist()
    different.unpersist()
    return calibrate(model, logit, truth, count)


def _scan(column: pa.Array, model: CharNetwork | None) -> pa.Array:
    spans, windows, origin = [], [], []
    for row, text in enumerate(column.to_pylist()):
        text = text or ""
        known = pattern_spans(text)
        spans.append([(start, kind, end, 1.0) for start, kind, end in known])
        for start, end in candidate_spans(text) if model else []:
            if not any(a < end and start < b for a, _, b in known):
                found = char_windows(text, start, end)
                windows.append(found)
                origin += [(row, start, end)] * len(found)
    if windows:
        score: dict[tuple[int, int, int], float] = {}
        for key, value in zip(origin, model.probability(np.concatenate(windows)), strict=True):
            score[key] = max(score.get(key, 0.0), float(value))
        for (row, start, end), value in score.items():
            if value >= model.threshold:
                spans[row].append((start, 3, end, value))
    return pa.array([[{"kind": KINDS[kind], "start": start, "end": end, "score": value}
                      for start, kind, end, value in sorted(found)] for found in spans],
                    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                        ("score", pa.float64())])))


def scan_secrets(documents: DataFrame, model: CharNetwork | None, text: str = "text",
                 into: str = "secrets") -> DataFrame:
    """Add each document's findings: kind, start and end in code points (end exclusive), and score.

    Findings are ordered by start, then kind. Pattern findings always stay. The network adds candidates that overlap
    none of them; without a model it adds nothing. A null or empty text has no findings. Rows are scanned alone, so
    repeated rows get equal results. A column named ``into`` is replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return with_result(documents, lambda column: _scan(column, sent.value), into, FINDINGS, text)
