"""Line deduplication against plain edit distances."""

import random

from encore.llm.line_dedup import repeated_lines, within_distance, without_lines


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, line, count):
    line = list(line)
    for _ in range(count):
        at = rng.randrange(len(line) + 1)
        kind = rng.choice("idr")
        if kind == "i":
            line.insert(at, rng.choice("abc"))
        elif line:
            line[at % len(line):at % len(line) + 1] = [] if kind == "d" else [rng.choice("abc")]
    return "".join(line)


def test_banded_distance():
    rng = random.Random(3)
    for most in (1, 2, 3):
        left = ["".join(rng.choice("abc") for _ in range(rng.randrange(most + 1, 60))) for _ in range(1500)]
        right = [changed(rng, x, rng.randrange(6)) for x in left]
        got = within_distance([x.encode() for x in left], [x.encode() for x in right], most)
        for a, b, near in zip(left, right, got, strict=True):
            assert near == (edits(a, b) <= most), (a, b, most)


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(9)
    base = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(5, 70))) + "x" for _ in range(12)]
    rows = [(i, "\n".join(changed(rng, rng.choice(base), rng.choice([0, 0, 1, 2, 3])) for _ in range(4)), "x")
            for i in range(60)]
    rows += [(60, None, None), (61, "", None), (62, "\n \n", None), (63, "long " * 3000, None)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, line string")
    got = {row["doc_id"]: (row["n_lines"], row["repeated"]) for row in repeated_lines(documents).collect()}
    first = {}
    lines = {i: [x.encode() for x in (text or "").split("\n") if x.strip()] for i, text, _ in rows}
    for i, texts in sorted(lines.items()):
        for n, line in enumerate(texts):
            first.setdefault(line, (i, n))
    for i, texts in lines.items():
        repeated = []
        for n, line in enumerate(texts):
            near = any(place < first[line] and min(len(line), len(other)) >= 20 and edits(line, other) <= 2
                       for other, place in first.items() if abs(len(other) - len(line)) < 3)
            if first[line] < (i, n) or near:
                repeated.append(n)
        assert got[i] == (len(texts), repeated)


def test_empty_table_and_cutting(spark):
    assert repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert without_lines("a\n\nb\nc", [1]) == "a\n\nc"


def test_large_groups_null_ids_and_repeated_rows(spark):
    # Made-up lines: near copies of one line, lines that share only their first words, and rows with equal or no ids.
    rng = random.Random(4)
    base = "the committee agreed on the following points for the next year"
    rows = [(f"a{i:03}", changed(rng, base, rng.choice([1, 2, 4]))) for i in range(150)]
    rows += [(f"b{i:03}", base[:40] + "".join(rng.sample("abcdefghijklmnopqrstuvwx", 22))) for i in range(150)]
    rows += [(None, base), (None, base + "\n" + "x" * 30), ("a007", base + "es"), ("z", "x" * 30), ("z", "x" * 30)]
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id string, text string")
    places, first = [], {}
    for key, text in rows:
        for number, line in enumerate(text.split("\n")):
            place = (key is not None, key or "", number)
            places.append((place, line))
            first[line] = min(first.get(line, place), place)
    near = {line for line in first if any(
        place < first[line] and abs(len(line) - len(other)) < 3 and edits(line, other) <= 2
        for other, place in first.items())}
    expected = {key: set() for key, _ in rows}
    for place, line in places:
        if line in near or first[line] < place:
            expected[place[1] if place[0] else None].add(place[2])
    got = repeated_lines(documents).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["repeated"] == sorted(expected[row["doc_id"]]), row
