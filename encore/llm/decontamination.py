"""Find benchmark passages in documents, with suffix arrays over blocks of documents.

Each block of documents gets a suffix array of its words. Every benchmark suffix is looked up in it by binary
search, one word deeper at a time, which gives all places that match it for a whole window. Each match is then
extended to its full length. Suffixes of documents whose first words begin no benchmark suffix cannot match, so they
are left out of the array.

The benchmark is indexed in blocks of bounded size. One block is broadcast at a time. A benchmark that needs several
blocks is applied in several passes, with the matches so far kept in the shared checkpoint folder.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.blocks import U64, covered, mix, powers, sequence_hashes, utf8_bytes, with_result, word_hashes
from encore.session import checkpoint_root

WINDOW = 10
INDEX_BYTES = 16 << 20

LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

INTS = T.ArrayType(T.IntegerType())
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("starts", INTS),
    T.StructField("ends", INTS),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("longest", T.LongType()),
])


class SequenceHashes:
    """Hashes of arbitrary spans of words, equal for equal words wherever they stand."""

    def __init__(self, words: np.ndarray):
        power, self.inverse = powers(len(words) + 1)
        self.sums = np.append(U64(0), np.cumsum(words * power[:-1]))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts]
                   + np.asarray(lengths).astype(U64))


class BenchmarkSuffixes:
    """The words of a block of benchmark items, and the suffixes to look up.

    ``size`` says how many words of a suffix must match: the window, or the whole of a shorter item.
    """

    def __init__(self, ids: list[str], texts: pa.Array, window: int):
        data, offsets = utf8_bytes(texts)
        _, _, self.words, bounds = word_hashes(data, offsets, LETTERS_DIGITS, lower=True)
        self.ids = np.array(ids, object)
        # Rows that repeat an id count as one item.
        _, first, same = np.unique(np.array(ids, object), return_index=True, return_inverse=True)
        self.same = first[same]
        lengths = np.diff(bounds)
        item = np.repeat(np.arange(len(ids)), lengths)
        start = np.arange(len(self.words))
        self.stop = bounds[1:][item]
        size = np.minimum(window, lengths)[item]
        whole = start + size <= self.stop
        self.start, self.size, item = start[whole], size[whole], item[whole]
        # Suffixes in the order of their windows, and the items that hold each window.
        self.hashes = SequenceHashes(self.words)
        _, self.first, group = np.unique(self.hashes(self.start, self.size), return_index=True, return_inverse=True)
        self.by_window = np.argsort(group, kind="stable")
        self.bounds = np.searchsorted(group[self.by_window], np.arange(len(self.first) + 1))
        held = np.unique(group * (len(ids) + 1) + self.same[item])
        self.items = held % (len(ids) + 1)
        self.item_bounds = np.searchsorted(held // (len(ids) + 1), np.arange(len(self.first) + 1))
        self.key = int(min(self.size.min(initial=window), 3))
        self.heads = np.unique(sequence_hashes(self.words, self.key)[self.start]) if len(self.start) else None


def _narrow(column: np.ndarray, low: np.ndarray, high: np.ndarray,
            value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Within each [low, high), where ``column`` is sorted, the part equal to ``value``."""

    def bound(right: bool) -> np.ndarray:
        a, b = low.copy(), high.copy()
        while (open_ := a < b).any():
            middle = (a + b) >> 1
            seen = column[np.minimum(middle, len(column) - 1)]
            before = (seen <= value if right else seen < value) & open_
            a = np.where(before, middle + 1, a)
            b = np.where(open_ & ~before, middle, b)
        return a

    return bound(False), bound(True)


def spread(bounds: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions from ``bounds[g]`` to ``bounds[g + 1]`` of each group, and which of ``groups`` each belongs to."""
    count = bounds[groups + 1] - bounds[groups]
    each = np.repeat(np.arange(len(groups)), count)
    return np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count) + bounds[groups][each], each


def _longest(hashes: SequenceHashes, place: np.ndarray, room: np.ndarray, window: np.ndarray,
             bench: BenchmarkSuffixes) -> np.ndarray:
    """Length of the longest match from each place, which matches ``window`` and has ``room`` words left in its text.

    A place that matches an item for some length also does for every smaller one, so lengths are found by bisection.
    """
    suffix = bench.by_window[spread(bench.bounds, np.unique(window))[0]]
    start, left = bench.start[suffix], bench.stop[bench.start[suffix]] - bench.start[suffix]
    low = bench.size[bench.first[window]]
    high = np.minimum(room, left.max(initial=0))
    while len(live := np.flatnonzero(low < high)):
        middle = (low[live] + high[live] + 1) >> 1
        found = hashes(place[live], middle)
        same = np.zeros(len(live), bool)
        order = np.argsort(middle, kind="stable")
        lengths, cuts = np.unique(middle[order], return_index=True)
        for length, own in zip(lengths.tolist(), np.split(order, cuts[1:]), strict=True):
            same[own] = np.isin(found[own], bench.hashes(start[left >= length], length))
        low[live[same]] = middle[same]
        high[live[~same]] = middle[~same] - 1
    return low


def matches(words: np.ndarray, bounds: np.ndarray,
            bench: BenchmarkSuffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places of a block where a benchmark window matches: first word, length of the longest match, window."""
    none = np.zeros(0, np.int64)
    if bench.heads is None or len(words) < bench.key:
        return none, none, none
    heads = sequence_hashes(words, bench.key)
    near = np.searchsorted(bench.heads, heads)
    places = np.flatnonzero(bench.heads[np.minimum(near, len(bench.heads) - 1)] == heads)
    if not len(places):
        return none, none, none
    stop = bounds[np.searchsorted(bounds, places, "right")]
    depth = int(bench.size.max())
    columns = []
    for i in range(depth):
        at = places + i
        columns.append(np.where(at < stop, words[np.minimum(at, len(words) - 1)], U64(0)))
    order = np.lexsort(columns[::-1])
    suffixes, stop = places[order], stop[order]
    columns = [column[order] for column in columns]
    window = np.arange(len(bench.first))
    low, high = np.zeros(len(window), np.int64), np.full(len(window), len(suffixes))
    done = []
    for i in range(depth):
        low, high = _narrow(columns[i], low, high, bench.words[bench.start[bench.first[window]] + i])
        some = low < high
        window, low, high = window[some], low[some], high[some]
        full = bench.size[bench.first[window]] == i + 1
        done.append((window[full], low[full], high[full]))
        window, low, high = window[~full], low[~full], high[~full]
    window, low, high = (np.concatenate(part) for part in zip(*done, strict=True))
    each = np.repeat(np.arange(len(window)), high - low)
    rank = np.arange(len(each)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[each]
    place = suffixes[rank]
    return place, _longest(SequenceHashes(words), place, stop[rank] - place, window[each], bench), window[each]


def _lists(values: np.ndarray, owner: np.ndarray, count: int, kind: pa.DataType) -> pa.Array:
    """One list for each of ``count`` rows; ``owner`` is sorted."""
    offsets = np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _scan(column: pa.Array, bench: BenchmarkSuffixes) -> pa.Array:
    data, offsets = utf8_bytes(column)
    _, _, words, bounds = word_hashes(data, offsets, LETTERS_DIGITS, lower=True)
    place, length, window = matches(words, bounds, bench)
    hit = covered(place, place + length, len(words))
    edge = np.zeros(len(hit) + 1, bool)
    edge[bounds] = True
    first = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])))
    last = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]])))
    count = len(column)
    run_text = np.searchsorted(bounds, first, "right") - 1
    text = np.searchsorted(bounds, place, "right") - 1
    seen = np.unique(text * (len(bench.first) + 1) + window) if len(text) else text
    item, each = spread(bench.item_bounds, seen % (len(bench.first) + 1))
    found = np.unique(seen[each] // (len(bench.first) + 1) * (len(bench.ids) + 1) + bench.items[item])
    owner, item = found // (len(bench.ids) + 1), found % (len(bench.ids) + 1)
    longest = np.zeros(count, np.int64)
    np.maximum.at(longest, text, length)
    return pa.StructArray.from_arrays([
        pa.array(np.diff(bounds), pa.int64()),
        _lists((first - bounds[run_text]).astype(np.int32), run_text, count, pa.int32()),
        _lists((last + 1 - bounds[run_text]).astype(np.int32), run_text, count, pa.int32()),
        _lists(bench.ids[item], owner, count, pa.string()),
        pa.array(longest, pa.int64()),
    ], FOUND.fieldNames())


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text", into: str = "contamination",
                            index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Add each document's benchmark matches as one struct column.

    Words are runs of letters and digits, compared without regard to the case of A-Z. A match is ``window``
    consecutive words of an item, or all words of a shorter item. The struct holds ``n_words``, the matched runs as
    word positions (``starts``, ``ends``; runs of different benchmark blocks may overlap), the distinct ``items``
    and the ``longest`` match in words. Null and empty texts have no words and match nothing, on either side. An item without an id
    counts as the item "". Repeated rows and repeated items are looked up like any other. With an empty benchmark
    nothing matches. A column named ``into`` is replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                             F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // index_bytes
    context = documents.sparkSession.sparkContext
    result = documents
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        bench = context.broadcast(BenchmarkSuffixes(rows["id"].to_pylist(),
                                                    pa.array(rows["text"].to_pylist(), pa.string()), window))
        name = into if not block else "_next_block"
        result = with_result(result, lambda column, b=bench: _scan(column, b.value), name, FOUND, text)
        if block:
            old, new = F.col(into), F.col(name)
            result = result.withColumn(into, F.struct(
                old["n_words"].alias("n_words"), F.concat(old["starts"], new["starts"]).alias("starts"),
                F.concat(old["ends"], new["ends"]).alias("ends"),
                F.array_union(old["items"], new["items"]).alias("items"),
                F.greatest(old["longest"], new["longest"]).alias("longest"))).drop(name)
        if blocks > 1:
            checkpoint_root(documents.sparkSession)
            result = result.checkpoint()
    return result


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents without any benchmark match, with their columns unchanged."""
    column = "contamination"
    while column in documents.columns:
        column += "_"
    found = find_benchmark_passages(documents, benchmark, text=text, into=column, **options)
    return found.where(F.size(F.col(column)["items"]) == 0).drop(column)
