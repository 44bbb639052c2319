"""Turns a table of documents into tokens for training, stage by stage.

Every stage takes ``(spark, docs, data_dir)``, works on all documents its
predecessor kept and returns a DataFrame; ``run`` writes each result as Parquet
to the shared folder and reads it back for the next stage, so a lost executor
never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpulse.llm import languages, leaks, near_copies, secrets, tokens
from crmpulse.llm.queries import read, vocabulary_file
from crmpulse.session import WorkTables, use_text_batches


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language: those without text or letters.

    Without any labelled document there is no language to tell apart, and
    every document with a letter stays.
    """
    use_text_batches(spark)
    model = languages.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The document travels in one column, where its columns' names can't clash.
    judged = languages.identify_languages(docs.select("text", F.struct(*docs.columns).alias("document")), model)
    return judged.where("lang_pred != 'und'").select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group that shares four fifths of its runs of five words."""
    return near_copies.without_near_copies(docs, shingle_words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    use_text_batches(spark)
    return leaks.without_leaks(docs, read(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mask; every document stays."""
    return secrets.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded text."""
    use_text_batches(spark)
    return tokens.encode_documents(docs, vocabulary_file(), with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the tokens."""
    work = WorkTables(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = work.write(stage(spark, docs, data_dir))
    return docs
