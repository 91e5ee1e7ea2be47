"""Repetition, decontamination, near duplicates and repeated strings against brute force on made-up documents."""

import hashlib
import random
import re

import pytest

from encore.llm.decontamination import drop_contaminated, find_benchmark_passages
from encore.llm.jaccard_join import drop_near_duplicates, near_duplicates
from encore.llm.repeated_bytes import remove_repeated_bytes
from encore.llm.repetition import drop_repetitive, measure_repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, part string, n_words string"


def words(rng, count, size=400):
    return [f"w{rng.randrange(size)}é" for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, edited copies, shared passages, repeats, and odd rows."""
    rng = random.Random(4)
    base = [words(rng, rng.randrange(60, 200)) for _ in range(12)]
    passage = words(rng, 70)
    texts = []
    for _ in range(90):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 6, 12])):
            text[rng.randrange(len(text))] = rng.choice(["New", "wOrd", "x" * 30])
        if rng.random() < 0.2:
            text[5:5] = passage
        if rng.random() < 0.1:
            text += text[:40] * 3
        texts.append(" ".join(text[:30]) + "\n" + " ".join(text[30:]))
    texts += [None, "", " \n\t ", "one", "One", "a b c", "A b  c", "same " * 4000, "é" * 500]
    made = [(i, text, "x", None) for i, text in enumerate(texts)]
    return [*made, made[3], made[3], (None, texts[5], None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_near_duplicates(documents, rows):
    sets = []
    for doc_id, text, *_ in rows:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((doc_id, {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((sets[i][0] for i in range(len(sets)) if group[i] == g and sets[i][0] is not None), default=None)
             for g in group}
    want = sorted(((d, len(s), first[g]) for (d, s), g in zip(sets, group, strict=True)), key=str)
    got = [(r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicates(documents).collect()]
    assert sorted(got, key=str) == want
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(first.values()))


def test_unlike_documents_with_missing_and_equal_ids_stay(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, 80)) for _ in range(8)]
    rows = [(None, text) for text in texts[:4]] + [(7, text) for text in texts[4:7]] + [(9, texts[7])]
    copies = [(None, texts[0]), (8, texts[4] + " more"), (None, texts[7]), (7, texts[5])]
    kept = drop_near_duplicates(spark.createDataFrame(rows + copies, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows, key=str)


def test_near_duplicates_in_a_partition_of_many_short_texts(spark):
    rows = [(i, f"short text {i % 4500}") for i in range(5000)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == [
        (i, 1, i % 4500) for i in range(5000)]


def test_repeated_bytes(documents, rows):
    seen, want = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        data = (text or "").encode()
        cut = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                cut[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        kept = bytes(x for x, gone in zip(data, cut, strict=True) if not gone)
        spans = sum(gone and not (i and cut[i - 1]) for i, gone in enumerate(cut))
        want.append((doc_id, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
    got = [(*r[:5], bytes(r[5])) for r in remove_repeated_bytes(documents).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_repetition(documents, rows):
    got = {r["doc_id"]: r["repetition"] for r in measure_repetition(documents).collect()}
    for doc_id, text, *_ in rows:
        found, value = WORD.findall(text or ""), got[doc_id]
        for length, name in ((3, "n_repeat_words"), (10, "n_long_repeat_words")):
            places = {}
            for i in range(len(found) - length + 1):
                places.setdefault(tuple(found[i:i + length]), []).append(i)
            hit = {p + k for at in places.values() if len(at) > 1 for p in at for k in range(length)}
            assert value[name] == len(hit)
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (value["n_words"], value["word_chars"]) == (len(found), sum(map(len, found)))
        assert value["n_dup_lines"] == len(lines) - len(set(lines))
        assert value["base_failed"] == (len(found) < 50 or 2 * value["n_repeat_words"] > len(found))
    assert drop_repetitive(documents).columns == documents.columns


@pytest.mark.parametrize("index_bytes", [16 << 20, 900])
def test_benchmark_passages(spark, documents, rows, index_bytes):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda text: split.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = [(1, rows[0][1][20:300]), (2, "nothing of this is in any of the documents at all"), (3, rows[7][1][:200]),
             (3, rows[7][1][:200]), (4, "a B, c!"), (5, None), (6, "one"), (None, " ?! ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(documents, benchmark, index_bytes=index_bytes).collect()
    for row in found:
        text, hit, names = lower(row["text"]), set(), set()
        for item, content in items:
            content = lower(content)
            size = min(10, len(content))
            windows = {tuple(content[i:i + size]) for i in range(len(content) - size + 1)} if size else set()
            for i in range(len(text) - size + 1):
                if tuple(text[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names.add(str(item))
        value = row["contamination"]
        places = {i for a, b in zip(value["starts"], value["ends"], strict=True) for i in range(a, b)}
        assert (value["n_words"], places, sorted(value["items"])) == (len(text), hit, sorted(names))
        longest = value["longest"]
        held = lambda n: any(shared in " ".join(["", *lower(content), ""]) for _, content in items
                             for i in range(len(text) - n + 1) for shared in [" ".join(["", *text[i:i + n], ""])])
        assert longest == 0 if not hit else held(longest) and not held(longest + 1)
    clean = drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert clean.count() == sum(not row["contamination"]["items"] for row in found)


def test_passages_of_repetitive_texts(spark):
    documents = spark.createDataFrame([(1, "w " * 100_000), (2, "a b " * 5000 + "c"), (3, "w " * 9)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("one", "w " * 1000), ("two", "b a " * 500), ("same", "x " + "w " * 40)],
                                      "item_id string, text string")
    found = {r["doc_id"]: r["contamination"] for r in find_benchmark_passages(documents, benchmark).collect()}
    assert [(v["starts"], v["ends"], sorted(v["items"]), v["longest"]) for _, v in sorted(found.items())] == [
        ([0], [100_000], ["one", "same"], 1000), ([0], [10_000], ["two"], 1000), ([], [], [], 0)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(empty), drop_near_duplicates(empty), remove_repeated_bytes(empty),
                   drop_repetitive(empty), drop_contaminated(empty, benchmark)):
        assert result.count() == 0
