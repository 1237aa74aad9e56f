"""Prepares the documents table for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, and is written out as Parquet
before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickprep.llm import near_copies, packing, perplexity, private, repeats
from clickprep.session import new_run_dir


def _without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents that are not marked as ``kept = false``."""
    return docs.join(judged.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the number of characters of the changed text."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents unlike those labelled good."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1 and toxic = 0")
    return _without(docs, perplexity.judge_by_perplexity(docs, good)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of copies and near copies."""
    return _without(docs, near_copies.group_near_copies(docs)).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that an earlier document has."""
    return _like(docs, repeats.remove_repeated_passages(docs))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _like(docs, private.find_private_data(docs, masked=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all texts in training sequences, by the vocabulary in the folder ``TOKENIZER_DIR``."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", drop_poor_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("private data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir`` and returns the packed sequences."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
