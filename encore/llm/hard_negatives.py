"""Mine hard negatives: vectors of another label that score almost as high as an anchor's own kind.

Scores are exact integer inner products. A block of candidates is packed before it is multiplied: components are
shifted to be at least 0, and those of several candidates are placed in separate fields of one wide integer. One
multiplication per anchor component then serves all of them, and the fields of the sum are the single products. Integers
of up to 53 bits are held in floating-point numbers, which are exact in that range and multiply as matrices. Larger
components use integers of any width.

Anchors are broadcast in blocks of bounded size. Each block reads the vectors twice: once for every anchor's positives,
once for the negatives in the score range that those set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import new_workspace

SCALE = 256
ANCHOR_BYTES = 16 << 20
CELLS = 1 << 19
EXACT_BITS = 53
WIDE_FIELDS = 8
LIMIT = 2**56

FOUND = "slot int, id long, score long"


def components(vectors: pa.Array, width: int) -> np.ndarray:
    """Rounded-down scaled components, one row for each vector, cut or filled with zeros to ``width``."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(SCALE * vectors.flatten().to_numpy().astype(float))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    result = np.zeros((len(sizes), width))
    inside = place < width
    result[row[inside], place[inside]] = values[inside]
    return result


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all anchors and candidates, whose components are whole numbers.

    Products beyond ``LIMIT`` either way count as ``LIMIT``.
    """
    low = candidates.min(initial=0)
    size = np.abs(anchors).sum(axis=1).max(initial=0) * (candidates.max(initial=0) - low)
    bits = int(size).bit_length() + 1
    whole = np.frompyfunc(int, 1, 1)
    if bits > EXACT_BITS:
        anchors, candidates, low = whole(anchors), whole(candidates), int(low)
    fields = max(EXACT_BITS // bits, 1) if bits <= EXACT_BITS else WIDE_FIELDS
    columns = -(-len(candidates) // fields)
    shifted = np.zeros((fields * columns, candidates.shape[1]), candidates.dtype)
    shifted[:len(candidates)] = candidates - low
    wide = sum(shifted[f * columns:(f + 1) * columns] * 2**(bits * f) for f in range(fields))
    product = anchors @ wide.T
    if bits <= EXACT_BITS:
        product = product.astype(np.int64)
    # Half a field more in every field makes all of them positive.
    half = 2**(bits - 1)
    product = product + sum(half << (bits * f) for f in range(fields))
    parts = [((product >> (bits * f)) & (2 * half - 1)) - half for f in range(fields)]
    scores = np.concatenate(parts, axis=1)[:, :len(candidates)] + (low * anchors.sum(axis=1))[:, None]
    return np.clip(scores, -LIMIT, LIMIT).astype(np.int64)


class Best:
    """The ``k`` highest scores of every slot so far, equal scores by ascending id."""

    def __init__(self, slots: int, k: int):
        self.k, self.least = k, np.full(slots, -LIMIT)
        self.slot, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        slot, ids, score = np.append(self.slot, slot), np.append(self.id, ids), np.append(self.score, score)
        order = np.lexsort((ids, -score, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = order[rank < self.k]
        last = rank == self.k - 1
        self.least[slot[last]] = score[order[last]]
        self.slot, self.id, self.score = slot[rank < self.k], ids[kept], score[kept]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.slot, pa.int32()), pa.array(self.id, pa.int64()), pa.array(self.score, pa.int64())],
            names=["slot", "id", "score"])


def _best(rows: DataFrame, anchors: dict, k: int, slots: int,
          choose: Callable[[dict, Best, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]]) -> DataFrame:
    """The ``k`` best rows of every slot. ``choose`` yields for a block of scores which cells count for which slots."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        count, width = anchors["values"].shape
        best = Best(slots, k)
        step = max(1, CELLS // max(count, width))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                scores = packed_scores(anchors["values"], components(part.column(2), width))
                for slot, cells in choose(anchors, best, scores, ids, labels):
                    row, column = np.nonzero(cells)
                    best.add(slot[row], ids[column], scores[row, column])
        yield best.batch()

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _same_label(anchors: dict, best: Best, scores: np.ndarray, ids: np.ndarray,
                labels: np.ndarray) -> Iterator[tuple]:
    allowed = (anchors["label"][:, None] == labels) & (anchors["id"][:, None] != ids)
    yield np.arange(len(scores)), allowed & (scores >= best.least[:, None])


def _other_label(anchors: dict, best: Best, scores: np.ndarray, ids: np.ndarray,
                 labels: np.ndarray) -> Iterator[tuple]:
    other = anchors["label"][:, None] != labels
    for place in range(anchors["low"].shape[1]):
        slot = np.arange(len(scores)) * anchors["low"].shape[1] + place
        low = np.maximum(anchors["low"][:, place], best.least[slot])
        yield slot, other & (scores >= low[:, None]) & (scores <= anchors["high"][:, place, None])


def _mine(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """Hard negatives for one block of anchors (``id``, ``label``, ``vector``)."""
    vectors = anchors["vector"].combine_chunks()
    width = int(np.diff(vectors.offsets.to_numpy()).max(initial=1))
    block = {"id": anchors["id"].to_numpy(), "label": anchors["label"].to_numpy(), "values": components(vectors, width)}
    count = len(block["id"])
    near = _best(rows, block, positives, count, _same_label).toArrow()
    slot, place, score = (near[name].to_numpy() for name in ("slot", "rank", "score"))
    positive = np.zeros((count, positives), np.int64)
    positive_score = np.zeros((count, positives), np.int64)
    # A place without a positive has an empty score range.
    block["low"] = np.full((count, positives), 1, np.int64)
    block["high"] = np.zeros((count, positives), np.int64)
    positive[slot, place - 1], positive_score[slot, place - 1] = near["id"].to_numpy(), score
    block["low"][slot, place - 1] = -(-low * score // 100)
    block["high"][slot, place - 1] = high * score // 100
    found = _best(rows, block, negatives, count * positives, _other_label)
    pairs = rows.sparkSession.createDataFrame(pa.table({
        "slot": pa.array(np.arange(count * positives), pa.int32()), "anchor_id": np.repeat(block["id"], positives),
        "positive_id": positive.ravel(), "positive_score": positive_score.ravel()}))
    return found.join(F.broadcast(pairs), "slot").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label",
                        vector: str = "embedding", positives: int = 5, negatives: int = 10, low: int = 30,
                        high: int = 90, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """For each anchor and each of its positives, the best negatives with ``low`` to ``high`` percent of its score.

    Components count as whole numbers: 256 times their value, rounded down. An anchor's ``positives`` are the highest
    scoring other keys of its label, its negatives rows of any other label. Equal scores go by ascending key, which
    must be an integer. The result has ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows take no part when key, label, vector or a component is null or a component is not finite. A shorter vector
    counts as filled up with zeros. Rows that repeat a key each count as a candidate; as an anchor, the smallest of them
    does. Pairs without a negative in range have no row, and an empty table gives an empty result. Other columns are not
    read.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    columns = [F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"), F.col(vector).alias("vector")]
    anchors = (rows.where(is_anchor).select(*columns)
               .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.label", "v.vector"))
    rows = rows.select(*columns)
    size = anchors.agg(F.sum(F.size("vector")) * 8).first()[0] or 0
    blocks = 1 + size // anchor_bytes
    work = new_workspace(spark, "hard-negatives")
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        found = _mine(rows, block, positives, negatives, low, high)
        if blocks == 1:
            return found
        found.write.parquet(f"{work}/block={number}")
    return spark.read.parquet(work).drop("block")
