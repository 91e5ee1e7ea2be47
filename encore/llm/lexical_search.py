"""Rank all documents for a set of queries by their words, exactly, while skipping most of the scoring.

The work has three steps:

1. Documents are indexed in shards: for every word of a query, the documents that hold it and how often. Shards are
   written to the shared checkpoint folder.
2. Corpus counts are summed over the shards. They fix the weight of every word and the length norm of every document.
3. Each shard is searched. Before the first query, it intersects the lists of paired query words and stores the largest
   joint impact for every span of documents. That maximum is often far below the sum of both words' maxima, since the
   best documents of one word rarely hold the other at its best. A query adds up its pairs from the largest maximum
   down. Once the remaining maxima cannot lift a new document into the best ``k``, it looks the remaining words up only
   for documents that can still get there.

Scores are 64-bit integers. A document with ``n`` words has the length norm ``m = 75 + (25 * n * N) div L``, where ``N``
documents have ``L`` words in total. A word that occurs ``tf`` times in it and in ``df`` documents adds
``w * ((10**9 * tf) div (1000 * tf + 12 * m))`` with ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, as often as the
query repeats it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.blocks import text_blocks, utf8_bytes, word_hashes
from encore.session import new_workspace

TOP = 20
QUERY_BYTES = 4 << 20
SHARD_POSTINGS = 1 << 21
SPAN = 1024

LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SHARD = ("documents long, words long, terms array<int>, holders array<int>, "
         "ids binary, lengths binary, term binary, document binary, times binary")


def _counts(column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of every text of a block; then text, term and number of occurrences of the ``known`` terms."""
    data, offsets = utf8_bytes(column)
    _, _, hashes, bounds = word_hashes(data, offsets, LETTERS_DIGITS, lower=True)
    term = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    hit = np.flatnonzero(known[term] == hashes) if len(known) else np.zeros(0, np.int64)
    text = np.searchsorted(bounds, hit, "right") - 1
    found, times = np.unique(text * max(len(known), 1) + term[hit], return_counts=True)
    return np.diff(bounds), found // max(len(known), 1), found % max(len(known), 1), times


def _shard(ids: list, lengths: list, text: list, term: list, times: list) -> pa.RecordBatch:
    """One index row. Its postings are ordered by term, then document; documents by id."""
    ids, lengths = np.concatenate(ids), np.concatenate(lengths)
    text, term, times = np.concatenate(text), np.concatenate(term), np.concatenate(times)
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    text = place[text]
    by = np.lexsort((text, term))
    terms, holders = np.unique(term, return_counts=True)
    packed = [ids[order].astype("<i8"), lengths[order].astype("<i8"), term[by].astype("<i4"), text[by].astype("<i4"),
              times[by].astype("<i4")]
    return pa.RecordBatch.from_arrays(
        [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]),
         pa.array([terms.astype(np.int32)], pa.list_(pa.int32())),
         pa.array([holders.astype(np.int32)], pa.list_(pa.int32())),
         *[pa.array([values.tobytes()], pa.binary()) for values in packed]],
        names=["documents", "words", "terms", "holders", "ids", "lengths", "term", "document", "times"])


def index_documents(documents: DataFrame, known: np.ndarray, shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """Index shards of ``documents`` (``id``, ``text``) for the sorted term hashes ``known``."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[], [], [], [], []]
        rows = postings = 0
        for block in text_blocks(batches, 1):
            lengths, text, term, times = _counts(block.column(1), shared.value)
            # A document without an id counts as a holder of its words, but scores nothing.
            times = times * block.column(0).is_valid().to_numpy(zero_copy_only=False)[text]
            ids = block.column(0).fill_null(0).to_numpy()
            for column, values in zip(held, (ids, lengths, text + rows, term, times), strict=True):
                column.append(values)
            rows += len(ids)
            postings += len(text) + len(ids)
            if postings >= shard_postings:
                yield _shard(*held)
                held, rows, postings = [[], [], [], [], []], 0, 0
        if rows:
            yield _shard(*held)

    return documents.select("id", "text").mapInArrow(run, SHARD)


@dataclass
class QueryBlock:
    """Queries as weighted terms, paired. ``units`` are distinct (term, repeats); ``pairs`` distinct pairs of units.

    The last unit is empty: it fills the pair of an odd query.
    """

    ids: list
    terms: np.ndarray
    units: np.ndarray
    pairs: np.ndarray
    queries: list[np.ndarray]

    @classmethod
    def build(cls, ids: list, texts: list[str]) -> QueryBlock:
        data, offsets = utf8_bytes(pa.array(texts, pa.string()))
        _, _, hashes, bounds = word_hashes(data, offsets, LETTERS_DIGITS, lower=True)
        terms, term = np.unique(hashes, return_inverse=True)
        number: dict[tuple[int, int], int] = {}
        pair_number: dict[tuple[int, int], int] = {}
        queries = []
        common = np.bincount(term, minlength=len(terms))
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            own, repeats = np.unique(term[start:end], return_counts=True)
            order = np.lexsort((own, -common[own]))
            units = [number.setdefault((int(own[i]), int(repeats[i])), len(number)) for i in order]
            units += [-1] * (len(units) % 2)
            queries.append(np.array([pair_number.setdefault(pair, len(pair_number))
                                     for pair in zip(units[::2], units[1::2], strict=True)], np.int64))
        return cls(ids, terms, np.array(list(number), np.int64).reshape(-1, 2),
                   np.array(list(pair_number), np.int64).reshape(-1, 2), queries)


class ShardSearch:
    """One shard with the impacts of its words and the joint maxima of its pairs, ready for queries."""

    def __init__(self, shard: dict, block: QueryBlock, weights: np.ndarray, documents: int, words: int):
        read = lambda name, kind: np.frombuffer(shard[name], kind).astype(np.int64)
        self.ids = read("ids", "<i8")
        norm = 75 + 25 * read("lengths", "<i8") * documents // max(words, 1)
        term, self.document, times = read("term", "<i4"), read("document", "<i4"), read("times", "<i4")
        self.impact = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[self.document]))
        self.bounds = np.searchsorted(term, np.arange(len(block.terms) + 1))
        self.block = block
        spans = 1 + len(self.ids) // SPAN
        joint = np.zeros(spans * SPAN, np.int64)
        self.best = np.zeros((len(block.pairs), spans), np.int64)
        for pair, best in enumerate(self.best):
            for holders, impact in self.postings(pair):
                joint[holders] += impact
            best[:] = joint.reshape(spans, SPAN).max(axis=1)
            for holders, _ in self.postings(pair):
                joint[holders] = 0

    def postings(self, pair: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Documents and impacts of each word of a pair."""
        for unit in self.block.pairs[pair]:
            if unit >= 0:
                term, repeats = self.block.units[unit]
                own = slice(self.bounds[term], self.bounds[term + 1])
                yield self.document[own], repeats * self.impact[own]

    def top(self, query: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of at least ``least``: the best ``k``, equal scores by id."""
        query = query[np.argsort(-self.best[query].max(axis=1), kind="stable")]
        rest = np.zeros((len(query) + 1, self.best.shape[1]), np.int64)
        rest[:-1] = np.cumsum(self.best[query][::-1], axis=0)[::-1]
        score = np.zeros(len(self.ids), np.int64)
        at = 0
        while at < len(query) and rest[at].max() >= least:
            for holders, impact in self.postings(query[at]):
                score[holders] += impact
            at += 1
            if len(score) >= k:
                # What k documents have already is a lower bound of the k-th best score.
                least = max(least, int(np.partition(score, len(score) - k)[len(score) - k]))
        alive = np.arange(len(score))
        while True:
            alive = alive[score[alive] + rest[at][alive // SPAN] >= least]
            if at == len(query) or not len(alive):
                break
            for holders, impact in self.postings(query[at]):
                if len(holders):
                    place = np.minimum(np.searchsorted(holders, alive), len(holders) - 1)
                    score[alive] += np.where(holders[place] == alive, impact[place], 0)
            at += 1
        order = alive[np.lexsort((alive, -score[alive]))][:k]
        return self.ids[order], score[order]


def _search(index: DataFrame, block: QueryBlock, weights: np.ndarray, documents: int, words: int,
            k: int) -> DataFrame:
    """The best ``k`` documents of every query in each task's shards."""
    shared = index.sparkSession.sparkContext.broadcast((block, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, weights = shared.value
        count = len(block.queries)
        ids, scores = [np.zeros(0, np.int64)] * count, [np.zeros(0, np.int64)] * count
        for batch in batches:
            for row in range(batch.num_rows):
                shard = ShardSearch(batch.slice(row, 1).to_pylist()[0], block, weights, documents, words)
                for i, query in enumerate(block.queries):
                    least = int(scores[i][k - 1]) if len(scores[i]) >= k else 1
                    found, score = shard.top(query, least, k)
                    found, score = np.append(ids[i], found), np.append(scores[i], score)
                    order = np.lexsort((found, -score))[:k]
                    ids[i], scores[i] = found[order], score[order]
        if count:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(count), [len(found) for found in ids]), pa.int32()),
                 pa.array(np.concatenate(ids), pa.int64()), pa.array(np.concatenate(scores), pa.int64())],
                names=["query", "id", "score"])

    return (index.select("ids", "lengths", "term", "document", "times")
            .mapInArrow(run, "query int, id long, score long"))


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = TOP, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text",
                   query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best documents of every query, as ``query_key``, ``rank`` (from 1), ``key`` and ``score``.

    Words are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased. Equal scores rank by
    ascending key, which must be an integer. Only scores above 0 count, so a query may have fewer rows or none. Null and
    empty texts have no words. Documents without a key count in the corpus but are not returned. Repeated documents
    rank next to each other. Query rows that repeat a key form one query of their distinct texts. Other columns are
    not read.

    Queries are broadcast in blocks of about ``query_bytes`` of text. Each block indexes and searches all documents.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    asked = (queries.select(F.col(query_key).alias("id"), F.col(query_text).alias("text"))
             .groupBy("id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text")))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // query_bytes
    names = asked.select("id")
    work = new_workspace(spark, "lexical-search")
    results = []
    for number in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        block = QueryBlock.build(own["id"].to_pylist(), own["text"].to_pylist())
        index_documents(texts, block.terms).write.parquet(f"{work}/index-{number}")
        index = spark.read.parquet(f"{work}/index-{number}")
        total = index.agg(F.sum("documents"), F.sum("words")).first()
        holders = (index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
                   .groupBy("t.terms").agg(F.sum("t.holders").alias("n")).toArrow())
        found = np.zeros(len(block.terms), np.int64)
        found[holders["terms"].to_numpy()] = holders["n"].to_numpy()
        count, words = total[0] or 0, total[1] or 0
        weights = np.floor(1000 * np.log((2 * count + 2) / (2 * found + 1))).astype(np.int64)
        best = _search(index, block, weights, count, words, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        keys = spark.createDataFrame(
            pa.table({"query": pa.array(range(len(block.ids)), pa.int32()), "key": own["id"]}))
        best = best.join(F.broadcast(keys), "query").select(
            F.col("key").cast(names.schema[0].dataType).alias(query_key), "rank", F.col("id").alias(key), "score")
        results.append(best)
    while len(results) > 1:
        results = [a.union(b) for a, b in zip(results[::2], results[1::2])] + results[len(results) & ~1:]
    return results[0]
