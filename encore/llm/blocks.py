"""Vectorized text work inside Arrow batches, and packed exchanges between tasks.

Texts reach a task as Arrow batches. The helpers here view them as one byte array per block, find words by byte
class and hash any span in constant time from one running sum. No Python loop runs over words.

An exchange of many small numbers is packed: a task sends one binary row per target partition instead of a row per
number. ``exchange`` groups those rows by partition.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 4096

U64 = np.uint64
_RANDOM = np.random.default_rng(20210101)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.int64).astype(U64)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
NOT_WHITE = ~WHITE


def lower_table() -> np.ndarray:
    """Byte map that lower-cases A-Z and leaves every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 32
    return table


LOWER = lower_table()


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


_LIBC = ctypes.CDLL(None)


def free_memory() -> None:
    """Return freed memory to the system. A worker lives on after its task and would keep it."""
    pa.default_memory_pool().release_unused()
    if hasattr(_LIBC, "malloc_trim"):
        _LIBC.malloc_trim(0)


def text_blocks(batches: Iterable[pa.RecordBatch], text: str | int = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece stay near BLOCK_BYTES; a longer text is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = int(np.searchsorted(ends, before + BLOCK_BYTES, "right"))
            stop = min(max(stop, at + 1), at + BLOCK_TEXTS, batch.num_rows)
            yield batch.slice(at, stop - at)
            at = stop
    free_memory()


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; a run never crosses an offset."""
    first, last = inside.copy(), inside.copy()
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


_POWERS: list[np.ndarray] = [np.ones(1, U64), np.ones(1, U64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(n, base, U64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


class SpanHashes:
    """Hashes of arbitrary spans of a byte array, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, U64)
        np.cumsum(BYTE_CODES[data] * power[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray,
                lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block: starts, ends, hashes, and the index of each text's first word (one more at the end)."""
    data = LOWER[data] if lower else data
    starts, ends = runs(word_bytes[data], offsets)
    return starts, ends, SpanHashes(data)(starts, ends), np.searchsorted(starts, offsets)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive values; shorter by ``length - 1`` than the input."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, U64)
    total = np.full(n, length, U64)
    for i in range(length):
        total = total * U64(BASE) + hashes[i:i + n]
    return mix(total)


def exchange(packed: DataFrame, reduce: Callable[[pa.Table], Iterator[pa.RecordBatch] | pa.Table],
             schema: str, part: str = "part") -> DataFrame:
    """Give each partition's packed rows to ``reduce`` together."""

    def run(table: pa.Table) -> pa.Table:
        free_memory()
        return reduce(table)

    return packed.groupBy(part).applyInArrow(run, schema)


def joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The numbers of all binary values of a column, one after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def split_by(parts: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Stable order by part, and where each part begins in it (one more at the end)."""
    order = np.argsort(parts.astype(np.uint16) if count < 2**16 else parts, kind="stable")
    return order, np.searchsorted(parts[order], np.arange(count + 1))


def with_result(df: DataFrame, compute: Callable[[pa.Array], pa.Array], into: str, kind: T.DataType,
                text: str = "text") -> DataFrame:
    """``df`` plus the column ``into``, which ``compute`` derives from the texts of a block.

    A column that already has this name is replaced. Every other column passes through unchanged.
    """
    kept = df.drop(into)
    names = [*kept.columns, into]
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, at):
            yield pa.RecordBatch.from_arrays([*block.columns, compute(block.column(at))], names=names)

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(into, kind)]))


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive bounds."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
