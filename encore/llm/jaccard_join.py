"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two sets of Jaccard similarity t share a shingle among the first ``n - ceil(t n) + 1`` of each, whatever order all
shingles are put in. Orders that put rare shingles first leave few candidates. The join asks for a shared prefix
shingle under several such orders and verifies only pairs that pass under all of them.

The steps:

1. Documents with equal sets form one class. All later steps work on classes.
2. Shingles are counted in packed exchanges. Shingles of one class alone can link nothing. A class whose prefix holds
   only such shingles has no partner and leaves the join.
3. Classes with an equal least shingle under one of several hash orders are compared with one of their group. This
   joins large groups of near copies without forming their pairs.
4. The prefix filters look for links between classes that are not yet connected. Similar classes stand in blocks, and
   whole blocks are compared, so a large group of texts that are alike but not linked costs few rows.

Steps 3 and 4 find the components of the full link graph: step 4 misses no link between different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.blocks import (NOT_WHITE, U64, exchange, joined, mix, sequence_hashes, shuffle_partitions, split_by,
                               text_blocks, utf8_bytes, with_result, word_hashes)
from encore.llm.graph import connected_components
from encore.session import checkpoint_root

SHINGLE = 5
PERCENT = 75
ORDERS = 3
QUICK_ORDERS = 8
BLOCK = 48

SET_KIND = T.StructType([T.StructField("n", T.LongType()), T.StructField("class", T.LongType())])


def shingle_sets(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 52-bit hashes, and where each text's begin (one more at the end)."""
    data, offsets = utf8_bytes(column)
    _, _, words, bounds = word_hashes(data, offsets, NOT_WHITE, lower=True)
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    whole = np.arange(len(words)) + shingle <= bounds[1:][text]
    owners = [text[whole]]
    hashes = [sequence_hashes(words, shingle)[np.flatnonzero(whole)]]
    for length in range(1, shingle):
        short = np.flatnonzero(lengths == length)
        owners.append(short)
        hashes.append(sequence_hashes(words, length)[bounds[short]] if len(short) else np.zeros(0, U64))
    keys = np.unique((np.concatenate(owners).astype(U64) << U64(52)) | (np.concatenate(hashes) >> U64(12)))
    # The end is not searched for: the number of texts itself may not fit into the upper 12 bits.
    starts = np.append(np.searchsorted(keys, np.arange(len(lengths)).astype(U64) << U64(52)), len(keys))
    return keys & U64((1 << 52) - 1), starts


def set_classes(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(shingles + U64(1)), dtype=U64)])
    return mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(U64)).view(np.int64)


def _describe(column: pa.Array, shingle: int) -> pa.Array:
    shingles, starts = shingle_sets(column, shingle)
    return pa.StructArray.from_arrays([pa.array(np.diff(starts)), pa.array(set_classes(shingles, starts))],
                                      SET_KIND.fieldNames())


def _row(part: int, *arrays: np.ndarray) -> list:
    return [part, *[array.tobytes() for array in arrays]]


def _batch(rows: list[list], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()),
                                       *[pa.array(c, pa.binary()) for c in columns[1:]]], names=names)


def _send_shingles(batches: Iterator[pa.RecordBatch], shingle: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Shingles by partition. The class and size of a set are sent once for its shingles of a partition."""
    for block in text_blocks(batches):
        shingles, starts = shingle_sets(block.column("text"), shingle)
        size = np.diff(starts)
        owner = np.repeat(np.arange(len(size)), size)
        order, bounds = split_by((shingles % U64(parts)).astype(np.int64), parts)
        rest, owner = (shingles // U64(parts)).astype(np.uint32)[order], owner[order]
        classes = set_classes(shingles, starts)
        rows = []
        for part in range(parts):
            a, b = bounds[part], bounds[part + 1]
            if a < b:
                first = np.flatnonzero(np.concatenate([[True], owner[a + 1:b] != owner[a:b - 1]]))
                mine = owner[a:b][first]
                rows.append(_row(part, rest[a:b], np.diff(np.append(first, b - a)).astype(np.uint32), classes[mine],
                                 size[mine].astype(np.uint32)))
        yield _batch(rows, ["part", "shingles", "runs", "classes", "sizes"])


def _count_shingles(table: pa.Table, parts: int) -> pa.Table:
    """Shingles that several classes share, with their number of classes, sent on by class."""
    part = table["part"][0].as_py() if len(table) else 0
    rest = joined(table["shingles"], np.uint32)
    runs = joined(table["runs"], np.uint32)
    order = np.argsort(rest, kind="stable")
    ranked = rest[order]
    again = ranked[1:] == ranked[:-1]
    order = order[np.concatenate([again, [False]]) | np.concatenate([[False], again])]
    run = np.repeat(np.arange(len(runs)), runs)[order]
    rest, classes = rest[order], joined(table["classes"], np.int64)[run]
    sizes = joined(table["sizes"], np.uint32)[run]
    order = np.lexsort((classes, rest))
    rest, classes, sizes = rest[order], classes[order], sizes[order]
    new = np.concatenate([[True], (rest[1:] != rest[:-1]) | (classes[1:] != classes[:-1])])[:len(rest)]
    rest, classes, sizes = rest[new], classes[new], sizes[new]
    _, group, count = np.unique(rest, return_inverse=True, return_counts=True)
    count = count[group]
    shared = count > 1
    rest, classes, sizes, count = rest[shared], classes[shared], sizes[shared], count[shared]
    shingles = rest.astype(np.int64) * parts + part
    order = np.argsort(classes, kind="stable")
    target = (classes[order] % parts).astype(np.int64)
    inner, bounds = split_by(target, parts)
    order = order[inner]
    rows = [_row(p, classes[i], sizes[i], shingles[i], count[i].astype(np.uint32))
            for p in range(parts) if len(i := order[bounds[p]:bounds[p + 1]])]
    return pa.Table.from_batches([_batch(rows, ["part", "classes", "sizes", "shingles", "counts"])])


def _prefixes(table: pa.Table, percent: int, orders: int) -> pa.Table:
    """Classes that may have a partner: size, shared shingles, and the shared part of each order's prefix."""
    classes = joined(table["classes"], np.int64)
    shingles = joined(table["shingles"], np.int64)
    counts = joined(table["counts"], np.uint32)
    sizes = joined(table["sizes"], np.uint32)
    ids, first, owner, shared = np.unique(classes, return_index=True, return_inverse=True, return_counts=True)
    size = sizes[first].astype(np.int64)
    # Shingles of no other class come first in every order and use up the prefix.
    left = size - (percent * size + 99) // 100 + 1 - (size - shared)
    stays = left > 0
    mine = stays[owner]
    owner, shingles, counts = owner[mine], shingles[mine], counts[mine]
    columns = [pa.array(ids[stays]), pa.array(size[stays])]

    def lists(order: np.ndarray, most: np.ndarray | None) -> pa.Array:
        sorted_owner = owner[order]
        starts = np.searchsorted(sorted_owner, np.arange(len(ids) + 1))
        if most is not None:
            inside = np.arange(len(order)) - starts[sorted_owner] < most[sorted_owner]
            order, sorted_owner = order[inside], sorted_owner[inside]
            starts = np.searchsorted(sorted_owner, np.arange(len(ids) + 1))
        values = shingles[order]
        return pa.array([values[starts[i]:starts[i + 1]].tobytes() for i in np.flatnonzero(stays)], pa.binary())

    columns.append(lists(np.lexsort((shingles, owner)), None))
    for seed in range(orders):
        columns.append(lists(np.lexsort((mix(shingles.astype(U64) + U64(seed << 50)), counts, owner)), left))
    return pa.Table.from_arrays(columns, ["class", "size", "shingles", *[f"prefix_{i}" for i in range(orders)]])


def _least_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every class, its least shared shingle under each quick order."""
    for batch in batches:
        sets = [np.frombuffer(x, np.int64).astype(U64) for x in batch.column("shingles").to_pylist()]
        values = np.array([[mix(s + U64((i + 1) << 52)).min() for i in range(QUICK_ORDERS)] for s in sets], U64)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(batch.column("class").to_numpy(), QUICK_ORDERS)),
            pa.array(np.tile(np.arange(QUICK_ORDERS, dtype=np.int32), len(sets))),
            pa.array(values.reshape(-1).view(np.int64))], names=["class", "order", "least"])


def _send_prefixes(batches: Iterator[pa.RecordBatch], orders: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Prefix shingles of every order by partition, with block, size and component."""
    for batch in batches:
        rows = []
        facts = np.stack([batch.column(name).to_numpy() for name in ("block", "size", "component")], 1)
        for seed in range(orders):
            values = [np.frombuffer(x, np.int64) for x in batch.column(f"prefix_{seed}").to_pylist()]
            owner = np.repeat(np.arange(len(values)), [len(v) for v in values])
            shingles = np.concatenate(values)
            order, bounds = split_by((mix(shingles.astype(U64)) % U64(parts)).astype(np.int64), parts)
            rows += [_row(part, shingles[i] * orders + seed, facts[owner[i]]) for part in range(parts)
                     if len(i := order[bounds[part]:bounds[part + 1]])]
        yield _batch(rows, ["part", "keys", "facts"])


def _open_blocks(table: pa.Table, percent: int, orders: int) -> pa.Table:
    """Pairs of blocks whose members share a prefix shingle and may be linked anew, by order.

    A pair is left out if its members' sizes are too far apart, or if all of them are in one component already.
    """
    keys = joined(table["keys"], np.int64)
    blocks, sizes, components = joined(table["facts"], np.int64).reshape(-1, 3).T
    order = np.lexsort((blocks, keys))
    keys, blocks, sizes, components = keys[order], blocks[order], sizes[order], components[order]
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (blocks[1:] != blocks[:-1])])[:len(keys)])
    least, most = np.minimum.reduceat(sizes, new), np.maximum.reduceat(sizes, new)
    low, high = np.minimum.reduceat(components, new), np.maximum.reduceat(components, new)
    keys, blocks = keys[new], blocks[new]
    # Every block is paired with itself and the later ones of its shingle, a bounded number of pairs at a time.
    count = np.searchsorted(keys, keys, "right") - np.arange(len(keys))
    total = np.cumsum(count)
    found = [np.zeros((0, 3), np.int64)]
    at = 0
    while at < len(keys):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + 1_000_000)))
        i = np.repeat(np.arange(at, stop), count[at:stop])
        j = i + np.arange(len(i)) - np.repeat(np.cumsum(count[at:stop]) - count[at:stop], count[at:stop])
        near = (100 * most[i] >= percent * least[j]) & (100 * most[j] >= percent * least[i])
        known = np.maximum(high[i], high[j]) == np.minimum(low[i], low[j])
        i, j = i[near & ~known], j[near & ~known]
        pairs = np.stack([blocks[i], blocks[j], keys[i] % orders], 1)
        _, first = np.unique(mix(pairs[:, 0].astype(U64) + mix(pairs[:, 1].astype(U64) + pairs[:, 2].astype(U64))),
                             return_index=True)
        found.append(pairs[first])
        at = stop
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.table({name: np.ascontiguousarray(pairs[:, i]) for i, name in enumerate(("a", "b", "order"))})


def _similar(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets reach the threshold, from products of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(values), 1 << 14):
        a, b = np.searchsorted(column, [start, start + (1 << 14)])
        table = np.zeros((len(sets), 1 << 14), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        common += table @ table.T
    both = common.astype(np.int64)
    # Sets hold only shared shingles, so a set need not look similar to itself.
    return (100 * both >= percent * (sizes[:, None] + sizes - both)) | np.eye(len(sets), dtype=bool)


def _join_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar members of two blocks: each to the first of its component there."""
    for batch in batches:
        found = []
        for left, right, a, b in zip(*[batch.column(name).to_pylist() for name in ("left", "right", "a", "b")],
                                     strict=True):
            members = left if a == b else left + right
            similar = _similar([np.frombuffer(m["shingles"], np.int64) for m in members],
                               np.array([m["size"] for m in members]), percent)
            label = np.arange(len(members))
            while True:
                least = np.where(similar, label, len(label)).min(1)
                if (least == label).all():
                    break
                label = least
            found += [(members[i]["class"], members[label[i]]["class"]) for i in np.flatnonzero(
                label != np.arange(len(label)))]
        yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)],
                                         names=["a", "b"])


def _verify(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose similarity reaches the threshold."""
    for batch in batches:
        keep = []
        columns = [batch.column(name).to_pylist() for name in ("left", "right", "left_size", "right_size")]
        for left, right, n, m in zip(*columns, strict=True):
            both = np.sort(np.concatenate([np.frombuffer(left, np.int64), np.frombuffer(right, np.int64)]))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= percent * (n + m - common))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(
            pa.array(keep, pa.bool_()))


def verified_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of classes that are similar enough."""
    left = sets.select(F.col("class").alias("a"), F.col("size").alias("left_size"), F.col("shingles").alias("left"))
    right = sets.select(F.col("class").alias("b"), F.col("size").alias("right_size"),
                        F.col("shingles").alias("right"))
    return (pairs.join(left, "a").join(right, "b")
            .mapInArrow(lambda batches: _verify(batches, percent), "a long, b long"))


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    percent: int = PERCENT, orders: int = ORDERS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``class`` and ``component`` of every document.

    Words are separated by ASCII white space and compared without regard to the case of A-Z. A document's set holds its
    distinct sequences of ``shingle`` words, or its whole word sequence if that is shorter. Documents are linked when
    the common shingles are at least ``percent`` percent of all shingles of both. ``component_id`` is the smallest
    id that links reach, the document's own included. Null and empty texts, and texts without words, are linked with
    nothing. Repeated rows each get a row. A document without an id keeps a null id and passes on the smallest other id
    of its component. ``class`` is a hash of the set. ``component`` is a hash that tells components apart where ids are
    missing or repeated; it is null for texts without words. Other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    parts = shuffle_partitions(spark)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    described = (with_result(rows, lambda column: _describe(column, shingle), "set", SET_KIND)
                 .select("doc_id", F.col("set.n").alias("n_shingles"), F.col("set.class").alias("class")).checkpoint())
    packed = "part int, " + ", ".join(f"{name} binary" for name in ("shingles", "runs", "classes", "sizes"))
    sent = rows.select("text").mapInArrow(lambda batches: _send_shingles(batches, shingle, parts), packed)
    shared = exchange(sent, lambda table: _count_shingles(table, parts),
                      "part int, classes binary, sizes binary, shingles binary, counts binary")
    prefixes = ", ".join(f"prefix_{i} binary" for i in range(orders))
    sets = exchange(shared, lambda table: _prefixes(table, percent, orders),
                    f"class long, size long, shingles binary, {prefixes}").checkpoint()

    least = sets.select("class", "shingles").mapInArrow(_least_shingles, "class long, order int, least long")
    groups = least.groupBy("order", "least").agg(F.min("class").alias("b"))
    quick = (least.join(groups, ["order", "least"]).where("class != b")
             .select(F.col("class").alias("a"), "b").distinct())
    links = verified_links(quick, sets, percent).checkpoint()
    known = connected_components(links)

    # Blocks of about BLOCK classes: members of one component, or unlinked classes of one group of the step before.
    pivots = least.join(groups, ["order", "least"]).groupBy("class").agg(F.min("b").alias("pivot"))
    placed = (sets.join(known.withColumnRenamed("node", "class"), "class", "left").join(pivots, "class")
              .withColumn("family", F.struct(F.coalesce("component", "pivot"), F.col("component").isNull())))
    families = placed.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    placed = (placed.join(families, "family")
              .withColumn("block", F.xxhash64("family", F.pmod(F.xxhash64("class"), F.col("blocks"))))
              .withColumn("component", F.coalesce("component", "class")).drop("family", "blocks").checkpoint())
    keys = placed.drop("shingles").mapInArrow(lambda batches: _send_prefixes(batches, orders, parts),
                                              "part int, keys binary, facts binary")
    pairs = (exchange(keys, lambda table: _open_blocks(table, percent, orders), "a long, b long, order long")
             .groupBy("a", "b").agg(F.bit_or(F.expr("shiftleft(1L, int(order))")).alias("seen"))
             .where(F.col("seen") == (1 << orders) - 1).select("a", "b"))
    members = placed.groupBy("block").agg(F.collect_list(F.struct("class", "size", "shingles")).alias("members"))
    late = (pairs.join(members.select(F.col("block").alias("a"), F.col("members").alias("left")), "a")
            .join(members.select(F.col("block").alias("b"), F.col("members").alias("right")), "b")
            .mapInArrow(lambda batches: _join_blocks(batches, percent), "a long, b long"))
    components = connected_components(links.union(late))

    classes = (described.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first"))
               .join(components.withColumnRenamed("node", "class"), "class", "left")
               .withColumn("component", F.coalesce("component", "class")))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "component").select("class", "component_id", "component")
    linked = described.where("n_shingles > 0").join(named, "class").select("doc_id", "n_shingles", "component_id",
                                                                                   "class", "component")
    alone = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"),
                                                     "class", F.lit(None).cast("long").alias("component"))
    return linked.union(alone)


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         **options: int) -> DataFrame:
    """One document of each near-duplicate component, the one with the smallest id, with its columns unchanged.

    Of repeated rows one stays. Documents without words are linked with nothing and stay, one for each id. Components
    whose documents have no id, or the id of another component, each keep a document too.
    """
    found = near_duplicates(documents, doc_id, text, **options)
    first = (found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component", "component_id")
             .agg(F.min("class").alias("_class")).select(F.col("component_id").alias("_id"), "_class"))
    shingle = options.get("shingle", SHINGLE)
    column = "shingle_set"
    while column in documents.columns:
        column += "_"
    rows = with_result(documents, lambda texts: _describe(texts, shingle), column, SET_KIND, text)
    rows = rows.withColumn(column, F.col(column)["class"])
    same = rows[doc_id].eqNullSafe(first["_id"]) & (rows[column] == first["_class"])
    return rows.join(first, same, "left_semi").dropDuplicates([doc_id, column]).drop(column)
