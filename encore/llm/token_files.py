"""Token ids of a corpus in Simple-8b coded files.

A corpus becomes one stream of token ids in ascending document order. The files are Parquet rows, each a *segment* of
the stream: the documents it holds, their lengths, and the ids in 64-bit words. A word's top four bits select how many
ids it packs and how wide they are. Ids are coded in blocks of BLOCK ids. The segment lists where each block's words
begin, so any block is decoded alone, and all of them at once without a loop over words. Values too wide for a word
are escaped: a zero stands in the word, the value in a side list.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from encore.llm.blocks import U64, SpanHashes, free_memory, shuffle_partitions, text_blocks, utf8_bytes

BLOCK = 256
# Ids in a word by selector; each is 60 // count bits wide.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
WIDEST = (1 << 60) - 1

KNOWN_PIECES = 1 << 19
GAPS = np.zeros(256, bool)
GAPS[[0x20, 0x09, 0x0A, 0x0D]] = True
# White space that regular expression engines disagree on, and the start of a special token.
UNSURE = re.compile(r"[^\S\t\n\r ]|\u180e|<\|")
# The tokenizer always cuts between a letter and one of these marks.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
MARKS = np.zeros(256, bool)
MARKS[list(b"!#$%&*,.:;?|")] = True

# Byte-level models write printable bytes as themselves and the others as the characters from 256 on, in order.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - PRINTABLE))}


def direct_ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their ids.

    Those places are the start of a run of white space, a mark after a letter, and what follows a single line break.
    """
    gap = GAPS[data]
    first = np.zeros(len(data), bool)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    opened = first | np.append(True, ~gap[:-1]) if len(data) else first
    after_break = (data[:-1] == 0x0A) & opened[:-1] & ~gap[1:]
    cut = first | gap & opened
    cut[1:] |= MARKS[data[1:]] & LETTERS[data[:-1]] | after_break
    return np.flatnonzero(cut)


def joined_spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of all spans, one span after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class PieceEncoder:
    """A tokenizer that encodes every distinct piece of a block once.

    Pieces are told apart by their hashes. Their ids stay in one array until ``KNOWN_PIECES`` are known; then the encoder starts
    over with those of the present block. Texts with a piece whose ids may depend on what stands around it are encoded
    whole.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, U64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some pieces, and how many each has; -1 for a piece that must not be encoded alone."""
        texts = [piece.decode() for piece in pieces]
        letters = np.array([text.removeprefix(" ").isalpha() for text in texts], bool)
        found: list[list[int]] = [[]] * len(pieces)
        # Letters are one unit of the tokenizer, so its model can take them directly, written in its byte symbols.
        plain = np.flatnonzero(letters).tolist()
        symbols = b"\n".join([pieces[at] for at in plain]).decode("latin-1").translate(BYTE_SYMBOLS)
        tokenize = self.tokenizer.model.tokenize
        for at, word in zip(plain, symbols.split(chr(BYTE_SYMBOLS[0x0A]))):
            found[at] = [token.id for token in tokenize(word)]
        others = np.flatnonzero(~letters).tolist()
        unsure = [at for at in others if UNSURE.search(texts[at])]
        others = sorted({*others} - {*unsure})
        for at, coded in zip(others, self.tokenizer.encode_batch([texts[at] for at in others],
                                                                 add_special_tokens=False), strict=True):
            found[at] = coded.ids
        counts = np.fromiter(map(len, found), np.int64, len(found))
        counts[unsure] = -1
        return np.fromiter(chain.from_iterable(found), np.uint32), counts

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key stands, or would stand, among the known ones, and whether it is known."""
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        return place, known

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, equal to those of the tokenizer on whole texts, and how many each text has."""
        data, offsets = utf8_bytes(column)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys, sample, which = np.unique(SpanHashes(data)(starts, ends), return_index=True, return_inverse=True)
        place, known = self._places(keys)
        if not known.all():
            if len(self.keys) + (~known).sum() > KNOWN_PIECES:
                self.forget()
                place, known = self._places(keys)
            new = np.flatnonzero(~known)
            raw = data.tobytes()
            ids, counts = self._encode_pieces(
                [raw[a:b] for a, b in zip(starts[sample[new]], ends[sample[new]], strict=True)])
            begins = len(self.ids) + np.cumsum(np.maximum(counts, 0)) - np.maximum(counts, 0)
            self.keys = np.insert(self.keys, place[new], keys[new])
            self.starts = np.insert(self.starts, place[new], begins)
            self.counts = np.insert(self.counts, place[new], counts)
            self.ids = np.append(self.ids, ids)
            place, _ = self._places(keys)
        counts = self.counts[place][which]
        text = np.searchsorted(offsets, starts, "right") - 1
        whole = np.unique(text[counts < 0])
        counts[np.isin(text, whole)] = 0
        ids = self.ids[joined_spans(self.starts[place][which], counts)]
        lengths = np.bincount(text, counts, len(column)).astype(np.int64)
        if len(whole):
            found = {at: direct_ids(self.tokenizer, column[at].as_py()) for at in whole.tolist()}
            parts = np.split(ids, np.cumsum(lengths)[:-1])
            ids = np.concatenate([found.get(at, part) for at, part in enumerate(parts)])
            lengths[whole] = [len(found[at]) for at in whole.tolist()]
        return ids, lengths


@lru_cache(maxsize=1)
def worker_encoder(model: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps its pieces from one task to the next."""
    encoder = PieceEncoder(model)
    free_memory()
    return encoder


def encode_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Simple-8b words of unsigned integers, the first word of each block, and the positions of escaped values."""
    values = values.astype(U64)
    escaped = np.flatnonzero(values > U64(WIDEST))
    values[escaped] = 0
    n = len(values)
    blocks = -(-n // BLOCK)
    padded = np.zeros(blocks * BLOCK + int(COUNTS[0]), U64)
    padded[:n] = values
    # Exact up to 53 bits; above, a value may count as one bit wider, which still fits.
    bits = np.minimum(np.frexp(padded.astype(np.float64))[1], 60).astype(np.int8)
    # The first selector whose ids from here on all fit. Windows of width w hold the widest id of w positions.
    best = np.full(blocks * BLOCK, len(COUNTS) - 1, np.int8)
    widest, width = bits, 1
    for selector in range(len(COUNTS) - 2, -1, -1):
        while width < COUNTS[selector]:
            step = min(width, int(COUNTS[selector]) - width)
            widest = np.maximum(widest[:-step], widest[step:])
            width += step
        best[widest[:len(best)] <= WIDTHS[selector]] = selector
    at = np.arange(blocks) * BLOCK
    ends = np.minimum(at + BLOCK, n)
    live = np.arange(blocks)
    owners, places, selectors = [], [], []
    while len(live):
        here = at[live]
        chosen = best[here]
        owners.append(live)
        places.append(here)
        selectors.append(chosen)
        at[live] = here + COUNTS[chosen]
        live = live[at[live] < ends[live]]
    if not owners:
        return np.zeros(0, U64), np.zeros(0, np.uint32), escaped
    places, selectors = np.concatenate(places), np.concatenate(selectors)
    order = np.argsort(places, kind="stable")
    places, selectors = places[order], selectors[order]
    words = selectors.astype(U64) << U64(60)
    stop = np.minimum((places // BLOCK + 1) * BLOCK, n)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        start, end = places[mine], stop[mine]
        for i in range(COUNTS[selector]):
            inside = start + i < end
            words[mine] |= np.where(inside, padded[start + i], U64(0)) << U64(i * WIDTHS[selector])
    return words, np.searchsorted(places, np.arange(blocks) * BLOCK).astype(np.uint32), escaped


def decode_words(words: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` values of a segment's words; escaped ones are zero."""
    selectors = (words >> U64(60)).astype(np.int64)
    sizes = COUNTS[selectors]
    each = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(each)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    widths = WIDTHS[selectors][each]
    values = (words[each] >> (place * widths).astype(U64)) & ((U64(1) << widths.astype(U64)) - U64(1))
    # A block's last word may have room for more ids than the block has left.
    first = np.concatenate([[0], np.cumsum(sizes)])[offsets]
    block = np.searchsorted(offsets, each, "right") - 1
    return values[np.arange(len(each)) - first[block] < BLOCK][:count]


def _segments(batches: Iterator[pa.RecordBatch], model: str, end_id: int,
              schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(model)
    shard, before = TaskContext.get().partitionId(), 0
    for block in text_blocks(batches):
        ids, lengths = encoder.encode(block.column("text"))
        ids = np.insert(ids, np.cumsum(lengths), end_id)
        lengths += 1
        words, offsets, escaped = encode_words(ids)
        row = [shard, before, block.column("id"), lengths, words.astype("<u8").tobytes(),
               offsets.astype("<u4").tobytes(), escaped.tolist(), ids[escaped].tolist()]
        before += len(ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array([value.to_pylist() if isinstance(value, pa.Array) else value], field.type)
             for value, field in zip(row, schema, strict=True)], schema=schema)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", partitions: int | None = None) -> None:
    """Encode every document, end it with ``end_id`` and write the ids to new files under ``path``.

    Documents stand in ascending ``doc_id`` order, nulls first; rows with equal ids are ordered by their texts' hash
    and are all written. A null or empty text has only the end id. Other columns are ignored. An empty table writes
    files without segments. The tokenizer's file is read here and sent to the tasks.
    """
    spark = documents.sparkSession
    from pyspark.sql.pandas.types import to_arrow_schema

    model = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    whole = T.ArrayType(T.LongType())
    schema = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("first_token", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(rows.schema["id"].dataType)), T.StructField("lengths", whole),
        T.StructField("words", T.BinaryType()), T.StructField("block_offsets", T.BinaryType()),
        T.StructField("escaped_at", whole), T.StructField("escaped", whole)])
    arrow = to_arrow_schema(schema)
    order = ["id", F.xxhash64("text")]
    (rows.repartitionByRange(partitions or shuffle_partitions(spark), *order).sortWithinPartitions(*order)
     .mapInArrow(lambda batches: _segments(batches, model.value, end_id, arrow), schema)
     .write.parquet(path))


def segment_ids(words: bytes, block_offsets: bytes, count: int, escaped_at: list[int],
                escaped: list[int]) -> np.ndarray:
    """All ids of one segment."""
    ids = decode_words(np.frombuffer(words, "<u8"), np.frombuffer(block_offsets, "<u4"), count)
    ids[escaped_at] = escaped
    return ids


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the stream. The checksum is over the document's ids as
    little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    id_type = segments.schema["doc_ids"].dataType.elementType
    schema = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("doc_id", id_type),
                           *(T.StructField(name, T.LongType()) for name in ("first", "n_tokens", "ids_crc32"))])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names if name != "doc_ids"}
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = segment_ids(row["words"], row["block_offsets"], int(ends[-1]), row["escaped_at"],
                                  row["escaped"]).astype("<u4")
                sums = [zlib.crc32(ids[b - n:b]) for b, n in zip(ends, lengths, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), row["shard"], np.int32)), batch.column("doc_ids")[at].values,
                    pa.array(row["first_token"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64()),
                ], names=["shard", "doc_id", "first", "n_tokens", "ids_crc32"])

    totals = (segments.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
              .groupBy("shard").agg(F.sum("n").alias("n")).collect())
    starts, before = [], 0
    for row in sorted(totals):
        starts.append((row["shard"], before))
        before += row["n"]
    # One row for each file, so this side stays small however many documents there are.
    shards = spark.createDataFrame(starts, "shard int, before long")
    return (segments.mapInArrow(digest, schema).join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"))
