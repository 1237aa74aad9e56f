"""The corpus jobs over a folder of tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickprep.llm import alignment, bpe, languages, main_text, near_copies, packing, perplexity, private, repeats, rules, vectors


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = main_text.extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def judge_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of all documents labelled good and not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return perplexity.judge_by_perplexity(_documents(spark, data_dir), labels.where("quality = 1 and toxic = 0"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that stand in a 13-word passage of an earlier document, and a digest of what is left."""
    cut = repeats.remove_repeated_passages(_documents(spark, data_dir).select("doc_id", "text"))
    words = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, all spans, and a digest of the pattern-based ones."""
    found = private.find_private_data(_documents(spark, data_dir).select("doc_id", "text")).drop("text")
    base = ["email", "ip", "card", "phone"]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in base],
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document by the 50k byte-level vocabulary, and what they decode to, as digests."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(_documents(spark, data_dir).select("doc_id", "text"), rank_file).drop("text")
    return bpe.token_digests(bpe.decode_ids(encoded, rank_file))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Which training sequence each piece of each document goes to, and where, with its tokens."""
    return packing.pack_documents(_documents(spark, data_dir), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    judged = rules.judge_quality(_documents(spark, data_dir).select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of the same label: links, components and which vectors to keep."""
    return vectors.link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to, and which one stays."""
    return near_copies.group_near_copies(_documents(spark, data_dir))


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary cover each document, and how usual their pairs are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    linked = alignment.align_tokens(_documents(spark, data_dir).select("doc_id", "text"),
                                    os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counted = alignment.count_links(linked.select("doc_id", *alignment.COUNT_COLUMNS, digest, "links_a", "links_b"))
    return counted.select("doc_id", *alignment.COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = _documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    model = languages.train(docs.where(~held_out))
    return languages.identify_languages(docs.select("doc_id", "text", held_out), model).select("doc_id", "held_out", "lang_pred", "score")
