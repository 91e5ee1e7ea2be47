"""Quality rules on repetition inside a text, from a suffix array of its words.

Adjacent suffixes of a suffix array share the longest repeated word sequences. Their common prefixes are the text's
maximal repeats. The union of the repeats' spans says how much of a text is repetition, the longest one whether a
whole passage comes twice.

The suffix array is built for a block of texts at once by prefix doubling. The text's number is the leading key, so
a suffix never matches another text. Only suffixes that still tie are sorted again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.blocks import (NOT_WHITE, SpanHashes, U64, covered, per_text, runs, utf8_bytes,
                               with_result, word_hashes)

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the quality rules. Lengths are in words.

    A text fails with fewer than ``min_words`` words, with more than ``max_short_percent`` percent of its words in
    repeated sequences of ``short_repeat`` words, with more than ``max_long_percent`` percent in repeats of
    ``long_repeat`` words or more, or with one repeat longer than ``max_longest_percent`` percent of the text.
    """

    min_words: int = 50
    short_repeat: int = 3
    max_short_percent: int = 50
    long_repeat: int = 10
    max_long_percent: int = 30
    max_longest_percent: int = 25


MEASURES = T.StructType([T.StructField(name, T.LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_long_repeat_words",
    "longest_repeat")])


def suffix_repeats(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the longest sequence from it on that also begins elsewhere in the same text.

    ``words`` are hashes; ``bounds`` gives the first word of each text, and one more at the end.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    stop = bounds[1:][text]
    _, first = np.unique((text.astype(U64) << U64(52)) | (words >> U64(12)), return_inverse=True)
    sizes = np.bincount(first)
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    rank = begins[first]
    levels = [rank]
    active = np.flatnonzero(sizes[first] > 1)
    length = 1
    while len(active):
        follow = active + length
        inside = follow < stop[active]
        key = rank[active] * (n + 1) + np.where(inside, rank[np.minimum(follow, n - 1)] + 1, 0)
        order = np.argsort(key)
        active, key = active[order], key[order]
        at = np.arange(len(key))
        new = np.concatenate([[True], key[1:] != key[:-1]])
        old_rank = key // (n + 1)
        old = np.concatenate([[True], old_rank[1:] != old_rank[:-1]])
        new_start = np.maximum.accumulate(np.where(new, at, 0))
        old_start = np.maximum.accumulate(np.where(old, at, 0))
        rank = rank.copy()
        rank[active] = old_rank + new_start - old_start
        levels.append(rank)
        alone = new & np.concatenate([new[1:], [True]])
        active = active[~alone]
        length *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    pairs = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right = left[pairs], right[pairs]
    common = np.zeros(len(pairs), np.int64)
    for step in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        fits = (a < stop[left]) & (b < stop[right])
        same = fits & (levels[step][np.minimum(a, n - 1)] == levels[step][np.minimum(b, n - 1)])
        common += same * (1 << step)
    longest = np.zeros(n, np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def _measures(column: pa.Array, rules: RepetitionRules) -> pa.Array:
    data, offsets = utf8_bytes(column)
    _, _, words, bounds = word_hashes(data, offsets, NOT_WHITE, lower=False)
    reach = suffix_repeats(words, bounds)
    at = np.arange(len(words))

    def repeated(least: int) -> np.ndarray:
        long = reach >= least
        return per_text(covered(at[long], (at + reach)[long], len(words)), bounds)

    longest = np.zeros(len(column), np.int64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        longest[filled] = np.maximum.reduceat(reach, bounds[filled])
    visible = NOT_WHITE[data]
    line_starts, line_ends = runs(data != 0x0A, offsets)
    seen = np.concatenate([[0], np.cumsum(visible)])
    with_word = seen[line_ends] > seen[line_starts]
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    lines = SpanHashes(data)(line_starts, line_ends)
    text = np.searchsorted(offsets, line_starts, "right") - 1
    keys = np.unique((text.astype(U64) << U64(52)) | (lines >> U64(12)))
    count = len(column)
    distinct_lines = np.bincount((keys >> U64(52)).astype(np.int64), minlength=count)
    values = [
        np.diff(bounds),
        per_text(visible & ((data & 0xC0) != 0x80), offsets),
        per_text(SYMBOLS[data], offsets),
        np.bincount(text, minlength=count) - distinct_lines,
        repeated(rules.short_repeat),
        repeated(rules.long_repeat),
        longest,
    ]
    return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], MEASURES.fieldNames())


def measure_repetition(documents: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text",
                       into: str = "repetition") -> DataFrame:
    """Add the measures and verdicts of the repetition rules as one struct column.

    The struct holds the MEASURES, ``base_failed`` (too short, or too many repeated short sequences) and ``kept``.
    A null or empty text has no words and fails. Each row is judged alone, so repeated rows get equal results. A
    column named ``into`` is replaced.
    """
    measured = with_result(documents, lambda column: _measures(column, rules), into, MEASURES, text)
    value = F.col(into)
    percent = lambda name, of: 100 * value[name] > of * value["n_words"]
    failed = (value["n_words"] < rules.min_words) | percent("n_repeat_words", rules.max_short_percent)
    wordy = percent("n_long_repeat_words", rules.max_long_percent)
    twice = percent("longest_repeat", rules.max_longest_percent)
    return measured.withColumn(into, value.withField("base_failed", failed)
                               .withField("kept", ~(failed | wordy | twice)))


def drop_repetitive(documents: DataFrame, rules: RepetitionRules = RepetitionRules(),
                    text: str = "text") -> DataFrame:
    """The documents that pass the repetition rules, with their columns unchanged."""
    column = "repetition"
    while column in documents.columns:
        column += "_"
    return measure_repetition(documents, rules, text, column).where(F.col(column)["kept"]).drop(column)
