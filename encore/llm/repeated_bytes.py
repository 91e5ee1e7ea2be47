"""Remove long byte strings that occur earlier in the corpus, by prefix-free parsing.

Texts are parsed at places that a rolling hash picks from the bytes around them, so equal text is cut alike wherever
it stands. A phrase holds all string starts that share one such place, and the bytes up to the end of the last string.
The parse then decides most of the corpus without its text:

- a phrase that occurs earlier is repeated as a whole;
- a phrase whose trigger occurs in no other phrase repeats nothing.

Only phrases that share a trigger but differ, at the edges of repeated passages, are left. The distinct ones form the
dictionary. Its suffixes are ranked by their first ``length`` bytes and compared in corpus order.

Exchanges carry packed numbers by trigger. Documents are dealt out once, by the hash of their id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.blocks import (U64, SpanHashes, exchange, joined, runs, shuffle_partitions, split_by, text_blocks,
                               utf8_bytes)

LENGTH = 100
GRAM = 8
REACH = 64

# Where a run of string starts stands: document, its place among the bucket's documents, first start.
PLACE = np.dtype([("doc", "<i8"), ("row", "<u4"), ("start", "<u4")])
RUN = np.dtype([("row", "<u4"), ("start", "<u4"), ("count", "<u4"), ("part", "<i4")])


def phrases(spans: SpanHashes, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with the same trigger: first start, end of the run, and the trigger's place.

    The trigger of a string is the last least 8-byte hash among its first REACH places.
    """
    size = offsets[-1]
    if size < length:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(size - GRAM + 1)
    least = (spans(at, at + GRAM) & U64(0xFFFFFFFF00000000)) | (U64(0xFFFFFFFF) - at.astype(U64))
    step = 1
    while step < REACH:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    inside = np.zeros(size + 1, np.int64)
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:size]))
    trigger = (U64(0xFFFFFFFF) - (least[starts] & U64(0xFFFFFFFF))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (np.diff(starts) > 1)])[:len(starts)])
    ends = starts[np.append(first[1:], len(starts))[:len(first)] - 1] + 1
    return starts[first], ends, trigger[first]


def _bucket(table: pa.Table) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The bucket's documents in corpus order, in blocks with the number of the first."""
    order = pc.sort_indices(table, [("id", "ascending"), ("text", "ascending")], null_placement="at_start")
    row = 0
    for block in text_blocks(table.take(order).combine_chunks().to_batches()):
        yield row, block
        row += block.num_rows


def _doc_keys(block: pa.RecordBatch) -> np.ndarray:
    return block.column("id").cast(pa.int64()).fill_null(-(2**63)).to_numpy(zero_copy_only=False)


def _packed(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = [pa.int32() if name in ("part", "bucket") else pa.binary() for name in names]
    return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)


def _parse(table: pa.Table, parts: int, length: int) -> pa.Table:
    """Trigger and phrase hashes of a bucket's documents, by trigger."""
    rows = []
    bucket = table["bucket"][0].as_py() if len(table) else 0
    for row, block in _bucket(table):
        data, offsets = utf8_bytes(block.column("text"))
        spans = SpanHashes(data)
        start, end, trigger = phrases(spans, offsets, length)
        text = np.searchsorted(offsets, start, "right") - 1
        grams = spans(trigger, trigger + length - REACH + 1)
        whole = spans(start, end + length - 1)
        place = np.empty(len(start), PLACE)
        place["doc"], place["row"], place["start"] = _doc_keys(block)[text], text + row, start - offsets[text]
        order, bounds = split_by((grams % U64(parts)).astype(np.int64), parts)
        rest, count = (grams >> U64(32)).astype(np.uint32), (end - start).astype(np.uint8)
        for part in range(parts):
            i = order[bounds[part]:bounds[part + 1]]
            if len(i):
                rows.append((part, bucket, rest[i].tobytes(), whole[i].tobytes(), place["doc"][i].tobytes(),
                             place["row"][i].tobytes(), place["start"][i].tobytes(), count[i].tobytes()))
    return _packed(rows, ["part", "bucket", "triggers", "phrases", "docs", "rows", "starts", "counts"])


def _buckets(table: pa.Table, column: str, width: int) -> np.ndarray:
    """The bucket of each number of a packed column."""
    sizes = pc.binary_length(table[column]).to_numpy() // width
    return np.repeat(table["bucket"].to_numpy(), sizes)


def _to_buckets(bucket: np.ndarray, found: np.ndarray, open_: np.ndarray) -> pa.Table:
    order = np.lexsort((found["start"], found["row"], bucket))
    bucket, found, open_ = bucket[order], found[order], open_[order]
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])[:len(bucket)])
    ends = np.append(first[1:], len(bucket))[:len(first)]
    return _packed([(int(bucket[a]), found[a:b][~open_[a:b]].tobytes(), found[a:b][open_[a:b]].tobytes())
                    for a, b in zip(first, ends, strict=True)], ["bucket", "repeated", "open"])


def _judge_phrases(table: pa.Table) -> pa.Table:
    """Phrases that occur earlier as a whole, and first phrases that share their trigger with different ones."""
    part = table["part"][0].as_py() if len(table) else 0
    bucket = _buckets(table, "triggers", 4)
    trigger, phrase = joined(table["triggers"], np.uint32), joined(table["phrases"], U64)
    order = np.argsort(trigger, kind="stable")
    same = trigger[order][1:] == trigger[order][:-1]
    order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    place = np.empty(len(order), PLACE)
    for name, column in (("doc", "docs"), ("row", "rows"), ("start", "starts")):
        place[name] = joined(table[column], PLACE[name])[order]
    trigger, phrase, bucket = trigger[order], phrase[order], bucket[order]
    count = joined(table["counts"], np.uint8)[order]
    order = np.lexsort((place["start"], place["row"], place["doc"], phrase, trigger))
    trigger, phrase, bucket, place, count = (x[order] for x in (trigger, phrase, bucket, place, count))
    new = np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (phrase[1:] != phrase[:-1])])[:len(order)]
    _, group = np.unique(trigger, return_inverse=True)
    variants = np.bincount(group, weights=new)[group] if len(order) else np.zeros(0)
    send = ~new | (variants > 1)
    found = np.empty(int(send.sum()), RUN)
    found["row"], found["start"], found["count"] = place["row"][send], place["start"][send], count[send]
    found["part"] = part
    return _to_buckets(bucket[send], found, new[send])


def _flat(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every run."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


def _send_suffixes(docs: pa.Table, flags: pa.Table, length: int) -> pa.Table:
    """Hashes of the strings that begin in open phrases, by trigger partition."""
    rows = []
    names = ["part", "bucket", "strings", "docs", "rows", "starts", "counts"]
    found = np.sort(joined(flags["open"], RUN), order=["row", "start"]) if len(flags) else np.zeros(0, RUN)
    if not len(found) or not len(docs):
        return _packed(rows, names)
    bucket = docs["bucket"][0].as_py()
    for row, block in _bucket(docs):
        a, b = np.searchsorted(found["row"], [row, row + block.num_rows])
        if a == b:
            continue
        mine = found[a:b][np.argsort(found["part"][a:b], kind="stable")]
        data, offsets = utf8_bytes(block.column("text"))
        start = _flat(offsets[mine["row"] - row] + mine["start"], mine["count"].astype(np.int64))
        strings = SpanHashes(data)(start, start + length)
        keys = _doc_keys(block)[mine["row"] - row]
        first = np.flatnonzero(np.concatenate([[True], mine["part"][1:] != mine["part"][:-1]]))
        at = np.concatenate([[0], np.cumsum(mine["count"], dtype=np.int64)])
        for i, j in zip(first, np.append(first[1:], len(mine)), strict=True):
            rows.append((int(mine["part"][i]), bucket, strings[at[i]:at[j]].tobytes(), keys[i:j].tobytes(),
                         *[mine[name][i:j].tobytes() for name in ("row", "start", "count")]))
    return _packed(rows, names)


def _judge_suffixes(table: pa.Table) -> pa.Table:
    """Runs of strings that occur earlier among the dictionary's suffixes."""
    count = joined(table["counts"], np.uint32).astype(np.int64)
    run = np.repeat(np.arange(len(count)), count)
    start = _flat(joined(table["starts"], np.uint32).astype(np.int64), count)
    row, doc = joined(table["rows"], np.uint32)[run], joined(table["docs"], np.int64)[run]
    strings = joined(table["strings"], U64)
    order = np.lexsort((start, row, doc, strings))
    ranked = strings[order]
    repeated = np.zeros(len(strings), bool)
    repeated[order[1:][ranked[1:] == ranked[:-1]]] = True
    first, last = runs(repeated, np.cumsum(count) - count if len(count) else np.zeros(1, np.int64))
    found = np.zeros(len(first), RUN)
    found["row"], found["start"], found["count"] = row[first], start[first], last - first
    return _to_buckets(_buckets(table, "counts", 4)[run[first]], found, np.zeros(len(first), bool))


def _cut(docs: pa.Table, flags: pa.Table, length: int, schema: pa.Schema) -> pa.Table:
    """Every document of a bucket without its repeated bytes."""
    found = np.sort(joined(flags["repeated"], RUN), order=["row", "start"]) if len(flags) else np.zeros(0, RUN)
    out: list[list] = [[] for _ in schema]
    for row, block in _bucket(docs) if len(docs) else ():
        data, offsets = utf8_bytes(block.column("text"))
        a, b = np.searchsorted(found["row"], [row, row + block.num_rows])
        start = offsets[found["row"][a:b] - row] + found["start"][a:b]
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + found["count"][a:b] + length - 1, -1)
        removed = np.cumsum(change[:-1]) > 0
        first, _ = runs(removed, offsets)
        spans = np.diff(np.searchsorted(first, offsets))
        for i in range(block.num_rows):
            text, cut = data[offsets[i]:offsets[i + 1]], removed[offsets[i]:offsets[i + 1]]
            kept = text[~cut] if spans[i] else text
            values = [len(text), len(text) - len(kept), int(spans[i]), hashlib.sha256(kept).hexdigest(), kept.tobytes()]
            for column, value in zip(out[1:], values, strict=False):
                column.append(value)
        out[0] += block.column("id").to_pylist()
    return pa.table([pa.array(column, field.type) for column, field in zip(out, schema, strict=True)], schema=schema)


def remove_repeated_bytes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                          keep_bytes: bool = True) -> DataFrame:
    """Remove each byte inside a string of ``length`` bytes that also starts earlier in the corpus.

    Documents are UTF-8 bytes in the order of their integer ids, nulls first; matches stay inside a document. Strings are
    judged on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and,
    with ``keep_bytes``, the remaining bytes as ``kept``. A cut can fall inside a character, so these are binary. Null
    and empty texts have no bytes. Repeated rows are ordered by text; all but the first are removed. Other columns
    are ignored.
    """
    parts = shuffle_partitions(documents.sparkSession)
    if length < REACH + GRAM:
        raise ValueError(f"strings must have at least {REACH + GRAM} bytes")
    docs = documents.select(F.pmod(F.xxhash64(F.col(doc_id)), F.lit(parts)).cast("int").alias("bucket"),
                            F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    binary = lambda *names: ", ".join(f"{name} binary" for name in names)
    flags = f"bucket int, {binary('repeated', 'open')}"
    parsed = exchange(docs, lambda table: _parse(table, parts, length), "part int, bucket int, " + binary(
        "triggers", "phrases", "docs", "rows", "starts", "counts"), "bucket")
    judged = exchange(parsed, _judge_phrases, flags)
    suffixes = docs.groupBy("bucket").cogroup(judged.groupBy("bucket")).applyInArrow(
        lambda left, right: _send_suffixes(left, right, length),
        "part int, bucket int, " + binary("strings", "docs", "rows", "starts", "counts"))
    late = exchange(suffixes, _judge_suffixes, flags)
    fields = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
              ("kept_sha256", pa.string()), ("kept", pa.binary())]
    schema = pa.schema(fields if keep_bytes else fields[:-1])
    kinds = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return docs.groupBy("bucket").cogroup(judged.union(late).groupBy("bucket")).applyInArrow(
        lambda left, right: _cut(left, right, length, schema), kinds + (", kept binary" if keep_bytes else ""))
