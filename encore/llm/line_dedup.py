"""Duplicate lines across documents, exact and near, by a segment-partition edit join.

Two lines within ``distance`` edits share a segment if one of them is cut into ``distance + 1``. Every line is indexed
by its segments. It looks for the segments of lines that are as long or a little shorter, at the few places where such
a segment can stand. Lines that meet at a segment are compared with a bit-parallel edit distance that computes only
the band of cells within the limit, for many pairs at once.

A line needs only one earlier neighbour. It is therefore offered the earliest few lines at each of its segments first.
Lines without a neighbour among those are offered further ones, eight times as many each time, until none is left. Lines
that meet are compared only if few of their bytes can differ: each edit changes the parity of at most two counts of bytes
and of four counts of neighbouring bytes. Lines are UTF-8 bytes, and so are edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.blocks import (NOT_WHITE, U64, SpanHashes, exchange, joined, mix, runs, shuffle_partitions, split_by,
                               text_blocks, utf8_bytes)
from encore.session import checkpoint_root

DISTANCE = 2
LEAST_BYTES = 20
# How many earlier lines at a segment a line is offered at first, and by what factor that grows.
OFFERED = 16
GROWTH = 8

ENTRY = "key long, probe boolean, line long, parity long, doc long, number int"


def _lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, SpanHashes]:
    """Bytes and offsets of a block, starts and ends of its lines with a word, and their hashes."""
    data, offsets = utf8_bytes(column)
    start, end = runs(data != 0x0A, offsets)
    seen = np.concatenate([[0], np.cumsum(NOT_WHITE[data])])
    filled = seen[end] > seen[start]
    return data, offsets, start[filled], end[filled], SpanHashes(data)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with a word: document, number among these lines, hash."""
    for block in text_blocks(batches):
        _, offsets, start, end, spans = _lines(block.column("text"))
        text = np.searchsorted(offsets, start, "right") - 1
        first = np.searchsorted(start, offsets[:-1])
        yield pa.RecordBatch.from_arrays([
            block.column("doc_id").take(pa.array(text)), pa.array((np.arange(len(start)) - first[text]).astype(np.int32)),
            pa.array(spans(start, end).view(np.int64))], names=["doc_id", "number", "line"])


def segment_keys(spans: SpanHashes, start: np.ndarray, end: np.ndarray,
                 distance: int) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Index and probe keys as (is a probe, which lines, keys)."""
    length = end - start
    pieces = distance + 1
    for shorter in range(pieces):
        target = length - shorter
        for i in range(pieces):
            at, stop = i * target // pieces, (i + 1) * target // pieces
            salt = mix((target * 64 + i).astype(U64))
            if not shorter:
                yield False, np.arange(len(start)), mix(spans(start + at, start + stop) + salt)
            # An edit script within the limit moves a segment by no more than the edits on either side of it.
            for move in range(max(-i, shorter - (distance - i)), min(i, shorter + distance - i) + 1):
                fits = np.flatnonzero((at + move >= 0) & (stop + move <= length))
                a = start[fits] + move
                yield True, fits, mix(spans(a + at[fits], a + stop[fits]) + salt[fits])


def byte_parities(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each span with a byte, which classes of bytes and of neighbouring bytes occur an odd number of times.

    The lower 32 bits stand for classes of bytes; an edit changes at most two of them. The upper 32 stand for classes of
    two neighbouring bytes; an edit changes at most four.
    """
    single = (data & 31).astype(U64)
    double = np.full(len(data), 32, U64)
    wide = data.astype(np.uint32)
    double[1:] += (wide[:-1] * np.uint32(0x9E3779B1) + wide[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(27)
    sums = np.zeros((2, len(data) + 1), U64)
    for i, classes in enumerate((single, double)):
        np.bitwise_xor.accumulate(U64(1) << classes, out=sums[i, 1:])
    return (sums[0, end] ^ sums[0, start]) | (sums[1, end] ^ sums[1, start + 1])


def _send_keys(batches: Iterator[pa.RecordBatch], distance: int, least: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Every line's segment keys with its hash, byte parities and first place in the block, packed by part."""
    for block in text_blocks(batches):
        data, offsets, start, end, spans = _lines(block.column("text"))
        text = np.searchsorted(offsets, start, "right") - 1
        number = np.arange(len(start)) - np.searchsorted(start, offsets[:-1])[text]
        doc = block.column("doc").to_numpy(zero_copy_only=False)[text]
        long = np.flatnonzero(end - start >= least)
        long = long[np.lexsort((number[long], doc[long]))]
        lines, first = np.unique(spans(start[long], end[long]), return_index=True)
        start, end, doc, number = (x[long][first] for x in (start, end, doc, number))
        keys, owner, probes = [np.zeros(0, U64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for probe, which, key in segment_keys(spans, start, end, distance):
            keys.append(key)
            owner.append(which)
            probes.append(np.full(len(key), probe))
        key, owner, probe = np.concatenate(keys), np.concatenate(owner), np.concatenate(probes)
        order, bounds = split_by((key % U64(parts)).astype(np.int64), parts)
        # The lowest bit of a key says whether it is a probe.
        rest = ((key >> U64(32)).astype(np.uint32) & np.uint32(0xFFFFFFFE)) | probe
        sent = (lines, byte_parities(data, start, end), doc.astype(np.int64), number.astype(np.int32))
        rows = [(part, rest[i].tobytes(), *(x[owner[i]].tobytes() for x in sent))
                for part in range(parts) if len(i := order[bounds[part]:bounds[part + 1]])]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], pa.binary() if i else pa.int32()) for i in range(6)],
            names=["part", "keys", "lines", "parities", "docs", "numbers"])


def _offer(entries: dict[str, np.ndarray], distance: int, skip: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (line, earlier line), and which entries belong to a key where some line has more to be offered.

    An entry is offered those of the other kind with its key that first stand earlier: ``count`` of them after the
    earliest ``skip``. Only entries marked ``open`` are offered any.
    """
    size = len(entries["key"])
    order = np.lexsort((entries["number"], entries["doc"]))
    doc, number = entries["doc"][order], entries["number"][order]
    rank = np.zeros(size, np.int64)
    rank[order[1:]] = np.cumsum((doc[1:] != doc[:-1]) | (number[1:] != number[:-1]))
    _, group = np.unique(entries["key"], return_inverse=True)
    # Sorting these numbers sorts by key, then by first place.
    at = group * (size + 1) + rank
    more = np.zeros(size, bool)
    found = [np.zeros((0, 2), np.int64)]
    for kind in (False, True):
        others = np.flatnonzero(entries["probe"] != kind)
        others = others[np.argsort(at[others])]
        asking = np.flatnonzero((entries["probe"] == kind) & entries["open"])
        low = np.searchsorted(at[others], group[asking] * (size + 1)) + skip
        high = np.searchsorted(at[others], at[asking])
        more[asking] = high > low + count
        some = np.clip(high - low, 0, count)
        total = np.cumsum(some)
        begin = 0
        while begin < len(asking):
            stop = max(begin + 1, int(np.searchsorted(total, total[begin] + 1_000_000)))
            n = some[begin:stop]
            i = np.repeat(asking[begin:stop], n)
            j = others[np.repeat(low[begin:stop] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))]
            differ = (entries["parity"][i] ^ entries["parity"][j]).view(U64)
            alike = ((np.bitwise_count(differ & U64(0xFFFFFFFF)) <= 2 * distance)
                     & (np.bitwise_count(differ >> U64(32)) <= 4 * distance))
            found.append(np.unique(np.stack([entries["line"][i[alike]], entries["line"][j[alike]]], 1), axis=0))
            begin = stop
    return np.unique(np.concatenate(found), axis=0), np.bincount(group[more], minlength=size)[group] > 0


def _offered(pairs: np.ndarray, entries: dict[str, np.ndarray], left: np.ndarray) -> pa.Table:
    """Pairs as rows with ``a`` and ``b``, then the entries still needed as rows with the other columns."""
    columns = {name: pa.array(np.ascontiguousarray(pairs[:, i])) for i, name in enumerate("ab")}
    rest = {name: pa.array(entries[name][left]) for name in ("key", "probe", "line", "parity", "doc", "number")}
    return pa.concat_tables([pa.table(columns), pa.table(rest)], promote_options="default")


def _meet(table: pa.Table, distance: int) -> pa.Table:
    """Unpack one part's keys and offer every line its first few earlier lines."""
    keys = joined(table["keys"], np.uint32)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group = keys >> 1
    # Only keys that hold both kinds of entries can make a pair.
    low, high = np.searchsorted(group, group), np.searchsorted(group, group, "right")
    mixed = (high - low > 1) & (keys[low] != keys[np.maximum(high, 1) - 1]) if len(keys) else np.zeros(0, bool)
    keys, order = keys[mixed], order[mixed]
    lines, parities, docs, numbers = (joined(table[name], kind)[order] for name, kind in (
        ("lines", np.int64), ("parities", np.int64), ("docs", np.int64), ("numbers", np.int32)))
    # Of a line that several blocks sent, the first place counts.
    order = np.lexsort((numbers, docs, lines, keys))
    keys, lines = keys[order], lines[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1])])[:len(keys)]
    order, keys = order[new], keys[new]
    part = table["part"][0].as_py()
    entries = {"key": (keys >> 1).astype(np.int64) | part << 32, "probe": (keys & 1).astype(bool), "line": lines[new],
               "parity": parities[order], "doc": docs[order], "number": numbers[order],
               "open": np.ones(len(keys), bool)}
    pairs, left = _offer(entries, distance, 0, OFFERED)
    return _offered(pairs, entries, left)


def _meet_again(table: pa.Table, distance: int, skip: int, count: int) -> pa.Table:
    entries = {name: table[name].to_numpy() for name in (
        "key", "probe", "line", "parity", "doc", "number", "open")}
    pairs, left = _offer(entries, distance, skip, count)
    return _offered(pairs, entries, left)


def within_distance(left: list[bytes], right: list[bytes], most: int) -> np.ndarray:
    """Which pairs are at most ``most`` edits apart, by bit vectors of the band around the diagonal."""
    pairs = [(a, b) if len(a) >= len(b) else (b, a) for a, b in zip(left, right, strict=True)]
    order = sorted(range(len(pairs)), key=lambda i: -len(pairs[i][1]))
    result = np.zeros(len(pairs), bool)
    for at in range(0, len(order), 512):
        rows = np.array(order[at:at + 512])
        a, b = [pairs[i][0] for i in rows], [pairs[i][1] for i in rows]
        n, m = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        pad = most + 1
        long = np.full((len(rows), n.max() + 2 * pad + 1), 256, np.int16)
        short = np.full((len(rows), m.max() + 1), 257, np.int16)
        for i, (x, y) in enumerate(zip(a, b, strict=True)):
            long[i, pad:pad + len(x)] = np.frombuffer(x, np.uint8)
            short[i, :len(y)] = np.frombuffer(y, np.uint8)
        # Bit 63 stands for the cell ``most`` places right of the diagonal, lower bits for the cells before it.
        up = np.full(len(rows), ((1 << (most + 1)) - 1) << (63 - most), U64)
        down = np.zeros(len(rows), U64)
        score = np.full(len(rows), most)
        live = n - m <= most
        for j in range(int(m.max())):
            if not live.any():
                break
            match = np.zeros(len(rows), U64)
            for i in range(2 * most + 2):
                match |= (long[:, j + pad + most - i] == short[:, j]).astype(U64) << U64(63 - i)
            zero = (((match & up) + up) ^ up) | match | down
            right_up, right_down = down | ~(zero | up), zero & up
            side = np.maximum(j - (n - most), 0)
            bit = U64(62) - np.minimum(side, 62).astype(U64)
            step = np.where(j < n - most, 1 - (zero >> U64(63)).astype(np.int64),
                            ((right_up >> bit) & U64(1)).astype(np.int64) - ((right_down >> bit) & U64(1)).astype(np.int64))
            score += np.where(j < m, step, 0)
            # A score falls by at most one in each of the last columns.
            live &= score <= 2 * most + np.maximum(m - n + most, 0)
            zero >>= U64(1)
            up, down = right_down | ~(zero | right_up), zero & right_up
        result[rows] = live & (score <= most)
    return result


def _verify(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column("left").to_pylist(), batch.column("right").to_pylist()
        keep = pa.array(within_distance(left, right, distance), pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column("a")], names=["line"]).filter(keep)


def _texts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        data, _, start, end, spans = _lines(block.column("text"))
        long = end - start >= least
        lines, first = np.unique(spans(start[long], end[long]), return_index=True)
        raw = data.tobytes()
        yield pa.RecordBatch.from_arrays([pa.array(lines.view(np.int64)), pa.array(
            [raw[a:b] for a, b in zip(start[long][first], end[long][first], strict=True)], pa.binary())],
            names=["line", "bytes"])


def _order_numbers(rows: DataFrame) -> DataFrame:
    """``doc`` and ``text``: numbers that sort as ``doc_id`` does, a null first."""
    if isinstance(rows.schema["doc_id"].dataType, T.IntegralType):
        return rows.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"), "text")
    ids = (rows.select(F.col("doc_id").alias("_id")).distinct().orderBy("_id")
           .select("_id", F.monotonically_increasing_id().alias("doc")).checkpoint())
    return rows.join(ids, rows["doc_id"].eqNullSafe(ids["_id"])).select("doc", "text")


def lines_with_earlier_neighbour(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                                 distance: int = DISTANCE, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Hashes, as ``line``, of the lines for which another line within ``distance`` edits first stands earlier.

    Lines shorter than ``least_bytes`` are not compared: a few edits make a different line of them.
    """
    spark = documents.sparkSession
    parts = shuffle_partitions(spark)
    if least_bytes < 2 * distance + 1:
        raise ValueError("least_bytes must be over twice the distance")
    checkpoint_root(spark)
    rows = _order_numbers(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    keys = rows.mapInArrow(lambda batches: _send_keys(batches, distance, least_bytes, parts),
                           "part int, keys binary, lines binary, parities binary, docs binary, numbers binary")
    offered = exchange(keys, lambda table: _meet(table, distance), f"a long, b long, {ENTRY}").checkpoint()
    asked = offered.select(F.explode(F.array("a", "b", "line")).alias("line")).where("line is not null").distinct()
    texts = (rows.mapInArrow(lambda batches: _texts(batches, least_bytes), "line long, bytes binary")
             .join(asked, "line", "left_semi").groupBy("line").agg(F.first("bytes").alias("bytes")).checkpoint())
    near, skip, count = None, 0, OFFERED
    while True:
        pairs = offered.where("a is not null").select("a", "b").distinct()
        found = (pairs.join(texts.select(F.col("line").alias("a"), F.col("bytes").alias("left")), "a")
                 .join(texts.select(F.col("line").alias("b"), F.col("bytes").alias("right")), "b")
                 .mapInArrow(lambda batches: _verify(batches, distance), "line long").distinct().checkpoint())
        near = found if near is None else near.union(found)
        entries = offered.where("key is not null").drop("a", "b")
        if entries.isEmpty():
            return near.distinct()
        skip, count = skip + count, count * GROWTH
        # Lines that have their neighbour ask no more, but others may still be compared with them.
        entries = entries.join(near.distinct().withColumn("_near", F.lit(True)), "line", "left").select(
            (F.shiftright("key", 32)).alias("part"), *entries.columns, F.col("_near").isNull().alias("open"))
        offered = exchange(entries, lambda table, skip=skip, count=count: _meet_again(table, distance, skip, count),
                           f"a long, b long, {ENTRY}").checkpoint()


def repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", distance: int = DISTANCE,
                   least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``doc_id``, ``n_lines`` and ``repeated`` for every document: the lines that came before.

    Lines are numbered from 0 among those with a word. A line is repeated if it stands earlier in the corpus (by id,
    then number), or if a line within ``distance`` edits first stands earlier than it does. Null and empty texts have
    no lines. A null id comes first. Rows with equal ids share their places: a line is no repeat of one with the same
    id and number, and each of the rows lists the numbers repeated in any of them. Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    lines = rows.mapInArrow(_occurrences, f"doc_id {kind}, number int, line long").checkpoint()
    first = lines.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"),
                                      F.count(F.lit(1)).alias("count"))
    near = lines_with_earlier_neighbour(rows, distance=distance, least_bytes=least_bytes).withColumn("near", F.lit(True))
    judged = (first.join(near, "line", "left").withColumn("near", F.col("near").isNotNull())
              .where("count > 1 or near").select("line", "first", "near"))
    here = F.struct("doc_id", "number")
    gone = (lines.join(judged, "line").where(F.col("near") | (here > F.col("first"))).groupBy("doc_id")
            .agg(F.array_sort(F.collect_set("number")).alias("repeated")))
    counted = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.length(F.btrim(
        x, F.lit(" \t\r\x0b\x0c"))) > 0)).alias("n_lines")
    documents = rows.select("doc_id", counted)
    gone = gone.withColumnRenamed("doc_id", "_id")
    return (documents.join(gone, documents["doc_id"].eqNullSafe(gone["_id"]), "left")
            .select("doc_id", "n_lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def without_lines(text: str, repeated: list[int]) -> str:
    """A text without its repeated lines; lines without a word stay."""
    gone, number, kept = set(repeated), -1, []
    for line in text.split("\n"):
        number += bool(line.strip(" \t\r\x0b\x0c"))
        if not line.strip(" \t\r\x0b\x0c") or number not in gone:
            kept.append(line)
    return "\n".join(kept)
