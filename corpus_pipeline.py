"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes (spark, documents, data folder) and returns a DataFrame. Its result is written as Parquet and read
again as the next stage's documents, so a lost executor never reaches back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm.decontamination import drop_contaminated
from encore.llm.jaccard_join import drop_near_duplicates
from encore.llm.mixture import repeat_copies
from encore.llm.queries import END_ID, mix_documents, read, tokenizer_file
from encore.llm.repetition import drop_repetitive
from encore.llm.token_files import read_token_digests, write_token_files
from encore.session import new_workspace, ship_package


def keep_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough and do not mostly repeat themselves."""
    ship_package(spark)
    return drop_repetitive(documents)


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    ship_package(spark)
    return drop_near_duplicates(documents)


def keep_uncontaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(documents, read(spark, folder, "benchmark"))


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents in the target mixture, once for every epoch that holds them."""
    return repeat_copies(mix_documents(documents))


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token files of the mixture, described by one row for each document in them."""
    ship_package(spark)
    path = new_workspace(spark, "token-files")
    write_token_files(documents, path, tokenizer_file(), END_ID)
    return read_token_digests(spark, path)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixture", mix),
    ("token files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    documents = read(spark, folder, "documents")
    work = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
