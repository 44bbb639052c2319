"""One entry point per job on the text tables of a folder.

Every function takes ``(spark, data_dir)`` and reads whole tables, such as
``documents.parquet``, from that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crmpulse.llm import corpus_order, languages, leaks, licences, near_copies, neighbours, repeats, secrets, tokens, urls


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_file(folder: str | None = None) -> str:
    """The word-based vocabulary in a folder of tokenizer files, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.scan_licences(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model of two thirds of the labelled ones."""
    return languages.document_languages(read(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_copies.near_copy_groups(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere."""
    return repeats.remove_repeats(read(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return tokens.encode_documents(read(spark, data_dir, "documents"), vocabulary_file())


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl every page, by rules and a classifier."""
    return urls.filter_urls(read(spark, data_dir, "pages"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.secret_report(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return leaks.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def text_without_earlier_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes or more that earlier documents hold."""
    return corpus_order.remove_earlier_text(read(spark, data_dir, "documents"))
