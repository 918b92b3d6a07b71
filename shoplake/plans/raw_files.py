"""Merge landed one-event files into few large files of JSON Lines, so that later jobs read fast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import bronze
from shoplake.session import apply_session_settings
from shoplake.sources.editions import current_edition, name_current, next_edition

GROUP = ["stream", "file_date"]
FILE_BYTES = 100_000_000


def event_lines(parsed: DataFrame) -> DataFrame:
    """Each event of parsed files as one line of JSON: stream, file_date, object_key and value.

    Keys and values stay as they are.  A line break can't stand inside a JSON string, so those of a
    pretty-printed file are blank space.
    """
    files = parsed.filter("not _corrupt and element = 0")
    texts = F.when(F.ltrim("_text").startswith("["), F.from_json("_text", "array<string>")).otherwise(F.array("_text"))
    return (files.select(*GROUP, "object_key", F.explode(texts).alias("value"))
            .withColumn("value", F.trim(F.regexp_replace("value", r"[\r\n]+", " "))))


def merge_landed_files(spark: SparkSession, landed: DataFrame, target: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the events of landed files to a new edition under ``target``, by stream and date.

    A group of up to ``file_bytes`` of text becomes one file, a larger one several of about that size.  The
    text of unreadable files is set aside.  Of a key that landed repeatedly, the latest file counts.
    """
    apply_session_settings(spark)
    folder = next_edition(spark, target)
    parsed = bronze.parse_landed(landed)
    lines = event_lines(parsed)
    # Sizes come from the files as landed, so no file is parsed twice.
    key = F.col("object_key")
    sizes = (landed.select(bronze.decode_key("object_key").alias("object_key"), F.octet_length("body").alias("bytes"))
             .groupBy("object_key").agg(F.max("bytes").alias("bytes"))
             .groupBy(bronze.key_stream(key).alias("_stream"), bronze.key_date(key).alias("_date"))
             .agg(F.ceil(F.sum("bytes") / file_bytes).alias("parts")))
    dealt = (lines.join(sizes, F.col("stream").eqNullSafe(F.col("_stream")) & F.col("file_date").eqNullSafe(F.col("_date")))
             .withColumn("part", F.pmod(F.xxhash64("object_key", "value"), F.greatest("parts", F.lit(1)))))
    (dealt.repartition(*GROUP, "part").select("value", *GROUP)
     .write.mode("overwrite").partitionBy(*GROUP).text(f"{folder}/events"))
    (parsed.filter("_corrupt").select(*GROUP, "object_key", "raw").repartition(*GROUP)
     .write.mode("overwrite").partitionBy(*GROUP).json(f"{folder}/unreadable"))
    name_current(spark, target, folder)


def merged_files(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """The merged events (value, a line of JSON) and the unreadable files (object_key, raw), by stream and file_date."""
    folder = current_edition(spark, target)
    lines = spark.read.schema("value STRING, stream STRING, file_date DATE").text(f"{folder}/events")
    return lines, spark.read.schema("object_key STRING, raw STRING, stream STRING, file_date DATE").json(f"{folder}/unreadable")


def merge_report(landed: DataFrame, lines: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Per stream and date: files landed, events written, unreadable files, and merged files."""
    key = bronze.decode_key("object_key")
    none = F.lit(0).cast("long")
    files = (landed.select(key.alias("object_key")).distinct()
             .select(bronze.key_stream(F.col("object_key")).alias("stream"), bronze.key_date(F.col("object_key")).alias("file_date"),
                     F.lit(1).alias("files"), none.alias("events"), none.alias("corrupt_files"), F.lit(None).cast("string").alias("file")))
    written = lines.select(*GROUP, none.alias("files"), F.lit(1).alias("events"), none.alias("corrupt_files"),
                           F.col("_metadata.file_path").alias("file"))
    aside = unreadable.select(*GROUP, none.alias("files"), none.alias("events"), F.lit(1).alias("corrupt_files"),
                              F.lit(None).cast("string").alias("file"))
    # One row per merged file first, so that counting files needs no row per event.
    counts = [F.sum(c).alias(c) for c in ("files", "events", "corrupt_files")]
    return (files.unionByName(written).unionByName(aside).groupBy(*GROUP, "file").agg(*counts)
            .groupBy(*GROUP).agg(*counts, F.count("file").alias("output_files")))
