"""The corpus pipeline: from raw documents to token ids of clean, distinct ones.

Each stage is a function of (spark, docs, folder of tables).  Its result is
written as Parquet and read again as the next stage's documents, so a lost
executor never undoes more than one stage.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import decontaminate, jaccard, pieces, pii, quality_rules
from shoplake.session import new_run_dir, shared_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    scored = quality_rules.score_quality(docs)
    return scored.filter("quality_rules.kept").select(*docs.columns)


def _with_keys(docs: DataFrame) -> DataFrame:
    """Add a key to each row: its doc_id, or a hash of id and text where the id is missing or repeated.

    Only rows that are equal in both share a key, and ``_odd`` marks the rows with a hash.
    """
    shared_work_dir(docs.sparkSession)
    odd = (docs.groupBy("doc_id").count().filter("doc_id is null or count > 1")
           .select(F.col("doc_id").alias("_id"), F.lit(True).alias("_odd")).checkpoint())
    if odd.isEmpty():
        return docs.withColumns({"_key": F.col("doc_id"), "_odd": F.lit(False)})
    marked = docs.join(odd, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id").withColumn("_odd", F.coalesce("_odd", F.lit(False)))
    return marked.withColumn("_key", F.when(F.col("_odd"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id")))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest key, and those without words.

    Rows with the same id or none are documents of their own; of rows equal in id and text, one stays.
    """
    keyed = _with_keys(docs)
    groups = jaccard.link_documents(keyed, ids="_key")
    kept = groups.filter(F.col("row") == F.col("component")).select(F.col("row").alias("_key")).distinct()
    chosen = keyed.join(kept, "_key", "left_semi")
    repeated = chosen.filter("_odd").dropDuplicates(["_key"])
    return chosen.filter("not _odd").unionByName(repeated).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    keyed = _with_keys(docs)
    leaks = decontaminate.find_leaks(keyed, spark.read.parquet(f"{tables}/benchmark.parquet"), ids="_key")
    return keyed.join(leaks.select(F.col("id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The piece ids of each document; TOKENIZER_DIR names the folder of model files."""
    model = str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_texts(docs, model).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_private),
    ("pieces", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, tables)
        if i + 1 == len(STAGES):
            return result
        result.write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
