"""Token files: exact round trips, equality with the plain tokenizer, and places in the stream."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from encore.llm import token_files as tf

ODD_TEXTS = ["", " ", "\n", "  x", "x  ", "x \n", "a  b\n\n c\t\td \r\n", "a   b", "a\n\n\nb", "a \n b", "\n\nab",
             "it's  don't 'll\n's", "a\x1cb !\x1c! c  d e", "<|endoftext|> x <|endoftext|>", "１２ ³ ½ a1b2_c__ --  　",
             "x́\ń é", "word " * 3000, "tab\tend\t", "a\xa0b", "᠎ a", "end. end.. end!!! <|end. it's, x'. 5, é, ́, .,; a.b, I'll. |", "ab.\n ab, ab|", "<|endoftext|>."]


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_words_round_trip():
    rng = np.random.default_rng(5)
    for count in [0, 1, 5, 255, 256, 257, 1000]:
        for bits in [1, 7, 16, 33, 59, 62]:
            values = rng.integers(0, 2**bits, count).astype(np.uint64)
            values[rng.random(count) < 0.05] = 2**63 + 5
            words, offsets, escaped = tf.encode_words(values)
            back = tf.decode_words(words, offsets, count)
            back[escaped] = values[escaped]
            assert (back == values).all()


@pytest.mark.parametrize("known", [1 << 18, 40])
def test_pieces_give_the_ids_of_whole_texts(tokenizer_file, monkeypatch, known):
    monkeypatch.setattr(tf, "KNOWN_PIECES", known)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = tf.PieceEncoder(file.read())
    rng = np.random.default_rng(8)
    parts = [" ", "  ", "\n", "\t", "\r\n", "a", "word", "Été", "ß", "it's", "'ll", "12", "３", ".", "!?", "<", "|", "\u3000", "😀"]
    random = ["".join(rng.choice(parts, rng.integers(0, 40))) for _ in range(3000)]
    for texts in (ODD_TEXTS, [None, *ODD_TEXTS, ""], random[:50], random, [""], []):
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        ends = np.cumsum(lengths)
        assert len(ids) == lengths.sum()
        for text, start, end in zip(texts, ends - lengths, ends, strict=True):
            assert ids[start:end].tolist() == tf.direct_ids(encoder.tokenizer, text or "").tolist(), (text or "")[:40]


def test_stream_of_documents(spark, workdir, tokenizer_file):
    rows = [(i * 7 % 40, text, "extra") for i, text in enumerate(ODD_TEXTS)]
    rows += [(3, None, None), (None, "no id", None), (5, "twice", None), (5, "twice", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, words string")
    path = f"{workdir}/files"
    tf.write_token_files(documents, path, tokenizer_file, end_id=2, partitions=5)
    got = sorted(tuple(row) for row in tf.read_token_digests(spark, path).select(
        "start", "n_tokens", "ids_crc32", "doc_id").collect())
    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), doc_id))
    assert sorted(want, key=str) == sorted((row[1:] for row in got), key=str)
    at = 0
    for start, length, _, _ in got:
        assert start == at
        at += length
    order = [-1 if row[3] is None else row[3] for row in got]
    assert order == sorted(order)


def test_empty_table(spark, workdir, tokenizer_file):
    documents = spark.createDataFrame([], "doc_id long, text string")
    tf.write_token_files(documents, f"{workdir}/files", tokenizer_file, end_id=2)
    assert tf.read_token_digests(spark, f"{workdir}/files").count() == 0
