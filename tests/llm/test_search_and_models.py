"""Hard negatives and lexical search against brute force, the quality classifier on held-out rows; all rows are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm.hard_negatives import LIMIT, mine_hard_negatives, packed_scores
from encore.llm.lexical_search import index_documents, rank_documents
from encore.llm.quality_classifier import score_quality, train_quality

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("size", [1, 150, 2**20, 2**40, 1e60])
def test_packed_scores_are_exact(size):
    rng = np.random.default_rng(3)
    a, c = (np.floor(rng.uniform(-size, size, (rows, 64))) for rows in (7, 11))
    want = [[max(-LIMIT, min(LIMIT, sum(int(x) * int(y) for x, y in zip(p, q, strict=True)))) for q in c] for p in a]
    assert packed_scores(a, c).tolist() == want


def brute_force_negatives(rows, every):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
              if i is not None and label is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, v in {r[0]: r for r in sorted(usable, reverse=True)}.values():
        if anchor % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, other) for i, other, w in usable)
        for p, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            near = [r for r in ranked if r[2] != label and 30 * -p <= 100 * -r[0] <= 90 * -p][:10]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def vector_rows():
    rng = random.Random(5)
    base = [[rng.choice([-0.5, -0.25, 0.1, 0.3, 0.5]) for _ in range(6)] for _ in range(25)]
    rows = [(i, rng.randrange(3), rng.choice(base), "x") for i in range(300)]
    odd = [(300, None, base[0], "x"), (310, 1, None, "x"), (320, 1, [0.1, None], "x"), (330, 1, [math.nan] * 6, "x"),
           (340, 1, [math.inf] * 6, None), (350, 2, base[1][:3], None), (360, 2, [], None), (None, 1, base[2], "x")]
    return [*rows, *odd, rows[10], rows[11], rows[11]]


@pytest.mark.parametrize("anchor_bytes", [1 << 20, 400])
def test_hard_negatives(spark, vector_rows, anchor_bytes):
    schema = "vec_id long, label int, embedding array<float>, rank string"
    vectors = spark.createDataFrame(vector_rows, schema).repartition(4)
    rows = spark.createDataFrame(vector_rows, schema).collect()
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, anchor_bytes=anchor_bytes)
    assert sorted(tuple(r) for r in got.collect()) == brute_force_negatives(rows, 10)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force_ranking(documents, queries, k):
    bags = [(key, words(text)) for key, text, *_ in documents]
    count, total = sum(1 for _, w in bags if w), sum(len(w) for _, w in bags)
    holders = Counter(t for _, w in bags for t in set(w))
    texts = {}
    for key, text, *_ in queries:
        texts.setdefault(key, set()).add(text or "")
    found = set()
    for key, own in texts.items():
        asked = Counter(t for text in own for t in words(text))
        ranked = []
        for doc, bag in bags:
            times, norm = Counter(bag), 75 + 25 * len(bag) * count // max(total, 1)
            score = sum(n * math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1)))
                        * (10**9 * times[t] // (1000 * times[t] + 12 * norm)) for t, n in asked.items() if times[t])
            if score and doc is not None:
                ranked.append((-score, doc))
        found |= {(key, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(ranked)[:k], 1)}
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 300}"
    rows = [(i, " ".join(rng.choice([word(), word().upper(), "Éa,b"]) for _ in range(rng.randrange(1, 90))), "x")
            for i in range(400)]
    return [*rows, (900, None, "x"), (901, "", None), (902, " .,\n", "x"), (None, rows[3][1], "x"), rows[5], rows[5],
            (903, "w1 " * 30_000 + "w2", "x")]


@pytest.mark.parametrize("query_bytes", [1 << 20, 900])
def test_ranked_documents(spark, texts, query_bytes):
    rng = random.Random(7)
    queries = [(f"q{i}", " ".join(rng.choice(texts[:400])[1].split()[:25]) if i % 2 else f"w{i} w1, W1 w2 b", "x")
               for i in range(12)]
    queries += [("none", None, "x"), ("odd", "zzz", "x"), (None, "w3 w4 w5", "x"), queries[1], ("q2", "w9 w8", "x")]
    documents = spark.createDataFrame(texts, "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id string, text string, rank string")
    got = rank_documents(documents, asked, k=7, query_bytes=query_bytes).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_force_ranking(texts, queries, 7)
    assert rank_documents(documents.limit(0), asked).count() == 0
    assert rank_documents(documents, asked.limit(0)).count() == 0


def test_small_shards_hold_every_posting(spark, texts):
    from encore.llm.lexical_search import QueryBlock

    terms = QueryBlock.build(["q"], ["w1 w2 w3"]).terms
    documents = spark.createDataFrame(texts, "id long, text string, x string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        shards = index_documents(documents, terms, shard_postings=100).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(shards) > 2
    want = sum(len(set(words(text)) & {"w1", "w2", "w3"}) for _, text, _ in texts)
    assert sum(len(s["term"]) // 4 for s in shards) == want


def test_quality_on_held_out_rows(spark):
    """Good texts are made-up prose; poor ones hold stray symbols or repeat a few words."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("aeinorstlu") for _ in range(rng.randrange(2, 8))) for _ in range(400)]

    def text(good, kind):
        found = [rng.choice(vocabulary) for _ in range(rng.randrange(20, 120))]
        if good:
            return " ".join(found)
        return " | ".join(found) if kind else " ".join(w for w in found[:8] for _ in range(9))

    rows = [(i, text(i % 4 > 0, i % 8), "x") for i in range(1600)]
    odd = [(5000, None, None), (5001, "", None), (5002, " \n", None), rows[0], (5003, "ab " * 200_000, None)]
    documents = spark.createDataFrame([*rows, *odd], "doc_id long, text string, label string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), "x") for i in range(1600)] + [(1, None, "x"), (9999, 1, "x")],
                                   "doc_id long, quality int, text string")
    model = train_quality(documents, labels.where("doc_id % 5 != 0"))
    found = {r["doc_id"]: r["score"] for r in score_quality(documents, model).collect()}
    assert len(found) == 1604 and all(0 <= score <= 1 for score in found.values())
    held = [i for i in range(0, 1600, 5)]
    right = np.mean([(found[i] >= 0.5) == (i % 4 > 0) for i in held])
    assert right > 0.95
    loss = -np.mean([math.log(max(found[i] if i % 4 else 1 - found[i], 1e-9)) for i in held])
    assert loss < 0.2
    assert score_quality(documents.limit(0), model).count() == 0


@pytest.mark.parametrize("label, score", [(1, 1.0), (0, 0.0), (None, 0.5)])
def test_quality_without_both_labels(spark, label, score):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, label)], "doc_id long, quality int")
    model = train_quality(documents, labels)
    assert [r["score"] for r in score_quality(documents, model).collect()] == [score, score]
