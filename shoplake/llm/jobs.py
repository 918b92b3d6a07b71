"""The corpus operators as jobs over a folder of tables: job(spark, root) -> DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (decontaminate, jaccard, language_model, pieces, pii, quality, ranked_search, token_files,
                          toxicity, warc)
from shoplake.llm import quality_rules as rules
from shoplake.session import new_run_dir


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics, the base verdict and the weakly supervised one for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    q = rules.score_quality(docs).select("doc_id", "quality_rules.*")
    return q.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "posterior")


def ngram_jaccard_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return jaccard.link_documents(docs).select(
        F.col("row").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def _held_out(ids: str, parts: int, part: int) -> Column:
    """True for the ids of one of ``parts`` equal parts, which no model learns from."""
    return F.coalesce(F.crc32(F.col(ids).cast("string")) % parts == part, F.lit(False))


def _classified(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels, ~_held_out("doc_id", 4, 2))
    return _classified(scored, _held_out("id", 4, 2))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic, disguised words included."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, labels, ~_held_out("doc_id", 3, 1))
    return _classified(scored, _held_out("id", 3, 1))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each passage of a document that copies a benchmark item."""
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return decontaminate.find_leaks(docs, items).withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages, read the archive back and describe its records."""
    path = new_run_dir(spark, "web-archive")
    warc.write_archive(spark.read.parquet(f"{root}/pages.parquet"), path, "2026-01-01T00:00:00Z")
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compact files, read them back and digest them.

    ``tokenizers`` is the folder of tokenizer files, TOKENIZER_DIR if None.
    """
    definition = Path(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    path = new_run_dir(spark, "token-files")
    token_files.write_tokens(spark.read.parquet(f"{root}/documents.parquet"), path, definition, end_id=2)
    return token_files.read_tokens(spark, path, digest=True).withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    found = pii.mark_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of each document, by single words and by the n-gram model."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = language_model.score_texts(docs, ~_held_out("doc_id", 7, 2))
    return scored.select(F.col("id").alias("doc_id"), _held_out("id", 7, 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def sentence_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The piece ids of each document, and whether decoding them restores it.

    ``tokenizers`` is the folder of tokenizer files, TOKENIZER_DIR if None.
    """
    model = str(Path(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_texts(spark.read.parquet(f"{root}/documents.parquet"), model).withColumnRenamed("id", "doc_id")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return ranked_search.rank_documents(docs, items)
