"""The pipeline's operators applied to the tables of a data folder, with production settings.

Every function takes (spark, data folder) and returns one row per document or page of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontamination import find_benchmark_passages
from encore.llm.html_text import extract_main_text
from encore.llm.jaccard_join import near_duplicates
from encore.llm.lexical_search import rank_documents
from encore.llm.line_dedup import repeated_lines
from encore.llm.mixture import mix_sources
from encore.llm.quality_classifier import score_quality, train_quality
from encore.llm.repeated_bytes import remove_repeated_bytes
from encore.llm.repetition import measure_repetition
from encore.llm.secret_scan import labelled_findings, scan_secrets, train_on_findings
from encore.llm.token_files import read_token_digests, write_token_files
from encore.session import new_workspace, ship_package
from encore.sources.tables import table_path

# Weights by domain, language and source. None stands for all groups without a weight of their own.
MIXTURE_WEIGHTS = [{"crawled": 0.6, "curated": 0.4}, {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, None: 0.05}, {}]
END_ID = 2


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))


def mix_documents(documents: DataFrame) -> DataFrame:
    """Documents in the target mixture of domains, languages and sources.

    The tables name no domain. Sources numbered below ten are taken as crawled pages, all others as curated text. A token
    is taken to have four bytes.
    """
    number = F.regexp_extract("source", r"(\d+)$", 1).try_cast("int")
    levels = [F.when(number < 10, "crawled").otherwise("curated"), F.col("lang"), F.col("source")]
    return mix_sources(documents, levels, MIXTURE_WEIGHTS, F.ceil(F.octet_length("text") / 4))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = extract_main_text(read(spark, folder, "pages").select("page_id", "url", "html"), into="text")
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def _joined_spans(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of findings by kind and all spans of every document."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = scan_secrets(documents, train_on_findings(labelled_findings(documents)), into="found")
    base = F.filter("found", lambda f: f["kind"] != "learned")
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_joined_spans(base), 256).alias("base_sha256"),
                        _joined_spans(F.col("found")).alias("spans"))


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in freshly written token files."""
    path = new_workspace(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), path, tokenizer_file(), END_ID)
    return read_token_digests(spark, path)


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    value = F.col("repetition")
    return measure_repetition(documents).select(
        "doc_id", *[value[name].alias(name) for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "n_long_repeat_words", "longest_repeat")])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document, and how many of its words they cover."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, read(spark, folder, "benchmark"))
    value = F.col("contamination")
    places = F.transform(F.arrays_zip(value["starts"].alias("s"), value["ends"].alias("e")),
                         lambda run: F.sequence(run["s"], run["e"] - 1))
    return found.select(
        "doc_id", value["n_words"].alias("n_words"),
        F.size(F.array_distinct(F.flatten(places))).cast("long").alias("n_hit"),
        F.size(value["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(value["items"]), ","), 256).alias("items_sha256"),
        (F.size(value["items"]) > 0).alias("contaminated"), value["longest"].alias("longest_match"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the target mixture with their group, size and number of epochs."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    value = F.col("mixture")
    return (mix_documents(documents)
            .select("doc_id", value["level_0"].alias("domain"), value["level_1"].alias("lang"),
                    value["level_2"].alias("source"), value["tokens"].alias("tokens"),
                    value["copies"].alias("copies")))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because they occur earlier in the corpus."""
    return remove_repeated_bytes(read(spark, folder, "documents"), keep_bytes=False)


def lines_seen_before(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines of every document, and those that repeat an earlier line exactly or nearly."""
    found = repeated_lines(read(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", F.size("repeated").alias("n_repeated"), "repeated")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for the words of every benchmark item."""
    return rank_documents(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document.

    A fifth of the documents, chosen by the checksum of their id, is held out: its labels are not learned from. Documents
    below 0.3 are predicted to be poor. The low limit keeps documents that the model is unsure about.
    """
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_quality(documents, read(spark, folder, "labels").where(~held_out))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
