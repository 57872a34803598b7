"""Corpus jobs over a folder of tables: each reads whole tables and returns one result.

They apply the operators of this package with the settings used in production.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.decontamination import contaminated_documents
from paysight.llm.exact_dedup import exact_duplicates
from paysight.llm.mixing import mix_plan
from paysight.llm.pseudonyms import pseudonymized
from paysight.llm.quality import quality_scores
from paysight.llm.repeated_passages import remove_repeated_passages
from paysight.llm.similar_documents import similar_documents
from paysight.llm.token_counts import token_counts
from paysight.llm.token_files import read_token_files, write_token_files
from paysight.llm.toxicity import toxicity_scores
from paysight.session import run_dir
from paysight.sources.tables import table_path

#: The id that ends every document in token files.
END_OF_DOCUMENT = 2


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold_is(parts: int, part: int) -> str:
    """A condition that holds out one fold of the documents, chosen by a checksum of the id."""
    return f"crc32(cast(cast(doc_id as string) as binary)) % {parts} = {part}"


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    return exact_duplicates(read_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half corpora takes of every document."""
    return mix_plan(read_documents(spark, tables_dir), weights=(3, 1, 2), share=1.5, most=2.0)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and list its documents from them."""
    path = run_dir(spark, "token-files")
    write_token_files(read_documents(spark, tables_dir), path, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return read_token_files(spark, path)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality."""
    return quality_scores(read_documents(spark, tables_dir), read_labels(spark, tables_dir), held_out=fold_is(4, 2))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens for a context of 4,096."""
    return token_counts(read_documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"), limit=4096)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    return toxicity_scores(read_documents(spark, tables_dir), read_labels(spark, tables_dir), held_out=fold_is(5, 0))


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that recur."""
    return remove_repeated_passages(read_documents(spark, tables_dir), window=35).drop("kept")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_documents(read_documents(spark, tables_dir), words=5, percent=80)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return contaminated_documents(read_documents(spark, tables_dir), benchmark)


def private_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for its mail addresses, numbers of persons and machines, dates and secrets.

    The secret key comes from ``PSEUDONYM_KEY``.  Without it each run draws a key that it keeps to
    itself, so its pseudonyms cannot be reversed, nor linked with those of other runs.
    """
    return pseudonymized(read_documents(spark, tables_dir), os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))
