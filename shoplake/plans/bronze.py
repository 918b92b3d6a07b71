"""Raw to bronze: parse landed event files, stamp them, file them by stream and date.

A landed file is one notification: an object key ``raw/<stream>/date=<day>/<name>.json``
and the file's text.  Keys arrive URL-encoded; a key may be notified more
than once (the latest body wins).  A body holds one JSON object or a
top-level array of objects; anything else (empty, truncated, an array
holding a non-object) is kept whole and marked ``CORRUPT`` rather than
stopping the ingest.

Bodies are parsed once into Spark's VARIANT type, which keeps every key,
tells a JSON null from an absent key and reports each value's JSON type,
all as built-in expressions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.rows import keep_first
from shoplake.schemas import BRONZE_TABLES, CORRUPT, PROCESSED, bronze_schema, stream_field_names, stream_schema
from shoplake.sources.lake import scan_json_documents, scan_json_recursive, sink_json_by_date

BOM = "﻿"

# Times in JSON files keep their microseconds, by which later notifications are told from earlier ones.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

BRONZE_EVENT_COLUMNS = [
    "object_key", "element", "stream", "file_date", "event_id", "event_type", "event_time", "raw",
    "processing_status", "bronze_processed_time",
]

BRONZE_EVENT_SCHEMA = (
    "object_key STRING, element INT, event_id STRING, event_type STRING, event_time STRING, raw STRING, "
    "processing_status STRING, bronze_processed_time TIMESTAMP, stream STRING, file_date DATE"
)


def decode_key(c: str | Column) -> Column:
    """URL-decode an object key (%XX escapes, '+' as space); malformed keys stay as sent."""
    key = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.try_url_decode(key), key)


def key_stream(key: Column) -> Column:
    """The folder after ``raw/``, or null."""
    return F.nullif(F.regexp_extract(key, r"^raw/([^/]+)/", 1), F.lit(""))


def key_date(key: Column) -> Column:
    """The value after ``date=`` as a date, or null when it is not a date."""
    text = F.regexp_extract(key, r"date=([^/]+)", 1)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))))


def key_file_name(key: Column) -> Column:
    return F.regexp_extract(key, r"[^/]*$", 0)


def latest_notifications(landed: DataFrame) -> DataFrame:
    """One row per decoded key: the body of its latest notification."""
    keyed = landed.withColumn("object_key", decode_key("object_key"))
    order = [F.col("landed_time").desc_nulls_last(), F.col("body").desc_nulls_last()]
    return keep_first(keyed, ["object_key"], order)


def _string_field(name: str) -> Column:
    """A top-level field of the event ``_el`` when it is a JSON string, else null."""
    value = F.expr(f"variant_get(_el, '$.{name}')")
    return F.when(F.schema_of_variant(value) == "STRING", F.expr(f"variant_get(_el, '$.{name}', 'string')"))


def parse_landed(landed: DataFrame) -> DataFrame:
    """The latest version of every landed file, parsed."""
    return parse_files(latest_notifications(landed))


def parse_files(files: DataFrame) -> DataFrame:
    """Files under their decoded keys, exploded to one row per event element.

    Adds ``_el`` (the event as VARIANT, null when corrupt), ``_corrupt``,
    ``element``, ``stream``, ``file_date`` and ``raw``.
    """
    text = F.regexp_replace(F.col("body"), f"^{BOM}", "")
    # Parsing stops at the end of the first document.  As the first of two elements, the second being its
    # own length, a body with anything after its document shows: the second is then missing or another value.
    held = F.expr("try_variant_get(_held, '$', 'array<variant>')")
    whole = (F.size(held) == 2) & (F.expr("try_variant_get(_held, '$[1]', 'bigint')") == F.length("_text"))
    doc = F.when(whole, F.get(held, F.lit(0)))
    kind = F.schema_of_variant(F.col("_doc"))
    is_object = kind.startswith("OBJECT")
    is_array = kind.startswith("ARRAY")
    elements = F.expr("try_variant_get(_doc, '$', 'array<variant>')")
    all_objects = F.forall(F.col("_elements"), lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    parsed = (files.withColumn("_text", text)
              .withColumn("_held", F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(","), F.length("_text"), F.lit("]"))))
              .withColumn("_doc", doc)
              .withColumn("_is_object", F.coalesce(is_object, F.lit(False)))
              .withColumn("_elements", F.when(is_array, elements))
              .withColumn("_corrupt", ~(F.col("_is_object")
                                        | (F.col("_elements").isNotNull() & F.coalesce(all_objects, F.lit(False))))))
    items = (F.when(F.col("_corrupt"), F.array(F.lit(None).cast("variant")))
             .when(F.col("_is_object"), F.array(F.col("_doc")))
             .otherwise(F.col("_elements")))
    exploded = parsed.select("*", F.posexplode(items).alias("element", "_el"))
    raw = (F.when(F.col("_corrupt") | F.col("_is_object"), F.col("_text"))
           .otherwise(F.to_json(F.col("_el"))))
    return exploded.select(
        "object_key", "landed_time", F.col("element").cast("int").alias("element"),
        key_stream(F.col("object_key")).alias("stream"), key_date(F.col("object_key")).alias("file_date"),
        "_el", "_corrupt", raw.alias("raw"), "_text")


def bronze_events(landed: DataFrame, now: datetime) -> DataFrame:
    """The bronze rows of landed files, one per event, with the ingest stamps."""
    return stamp_events(parse_landed(landed), now)


def stamp_events(parsed: DataFrame, now: datetime) -> DataFrame:
    """Parsed events as bronze rows."""
    return parsed.select(
        "object_key", "element", "stream", "file_date",
        _string_field("event_id").alias("event_id"),
        _string_field("event_type").alias("event_type"),
        _string_field("event_time").alias("event_time"),
        "raw",
        F.when(F.col("_corrupt"), F.lit(CORRUPT)).otherwise(F.lit(PROCESSED)).alias("processing_status"),
        F.lit(now).cast("timestamp").alias("bronze_processed_time"),
        "landed_time")


def write_bronze(events: DataFrame, path: str) -> None:
    """Add bronze events as JSON Lines under ``stream=<s>/file_date=<d>/``.

    Earlier events of a folder stay; ``read_bronze_events`` resolves keys
    that were ingested more than once.
    """
    # Rebalancing on the folder columns lets adaptive execution write about
    # one file per folder and split a folder (a sale day) that is too large.
    (events.hint("rebalance", "stream", "file_date").write.mode("append")
     .partitionBy("stream", "file_date").options(**JSON_TIMES)
     .json(path))


def read_bronze_events(spark: SparkSession, path: str) -> DataFrame:
    """Bronze events of each key's latest notification, with their stream and date folders as columns."""
    rows = spark.read.schema(f"{BRONZE_EVENT_SCHEMA}, landed_time TIMESTAMP").options(**JSON_TIMES).json(path)
    latest = Window.partitionBy("object_key").orderBy(
        F.col("landed_time").desc_nulls_last(), F.col("bronze_processed_time").desc_nulls_last())
    return (rows.withColumn("_rank", F.dense_rank().over(latest)).filter("_rank = 1")
            .dropDuplicates(["object_key", "element"]).select(*BRONZE_EVENT_COLUMNS))


def typed_events(events: DataFrame, stream: str, keep: list[str] | None = None) -> DataFrame:
    """A stream's bronze events with their declared columns, as the silver jobs read them, and those in ``keep``.

    Corrupt rows are left out; a field that is absent or of another type is null.
    """
    keep = keep or []
    rows = events.filter((F.col("stream") == stream) & (F.col("processing_status") == PROCESSED))
    return rows.select(F.from_json("raw", stream_schema(stream)).alias("_event"), "processing_status",
                       F.date_format("bronze_processed_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("bronze_processed_time"),
                       *keep).select("_event.*", "processing_status", "bronze_processed_time", *keep)


def _text_or_placeholder(name: str, placeholder: str) -> Column:
    value = F.expr(f"variant_get(_el, '$.{name}')")
    return (F.when(value.isNull(), F.lit(placeholder))
            .when(F.expr(f"is_variant_null(variant_get(_el, '$.{name}'))"), F.lit(None).cast("string"))
            .otherwise(F.expr(f"variant_get(_el, '$.{name}', 'string')")))


def bronze_ingest_log(landed: DataFrame) -> DataFrame:
    """One record per parsed event: source key, id, type and bronze destination.

    Absent ids and types are logged as ``NO_EVENT_ID`` and ``UNKNOWN``; a key
    present with a JSON null logs null.  Corrupt files are left out.
    """
    parsed = parse_landed(landed).filter(~F.col("_corrupt"))
    destination = F.concat(F.lit("bronze/"), F.col("stream"), F.lit("/date="),
                           F.date_format("file_date", "yyyy-MM-dd"), F.lit("/"), key_file_name(F.col("object_key")))
    return parsed.select("object_key", "element",
                         _text_or_placeholder("event_id", "NO_EVENT_ID").alias("event_id"),
                         _text_or_placeholder("event_type", "UNKNOWN").alias("event_type"),
                         destination.alias("destination"))


def _event_fields(landed: DataFrame) -> DataFrame:
    """One row per (processed event, top-level key) with the value as VARIANT."""
    parsed = parse_landed(landed).filter(~F.col("_corrupt")).withColumn("_written", _as_written())
    as_map = F.expr("try_variant_get(_el, '$', 'map<string, variant>')")
    return parsed.select("object_key", "element", "stream", "_written", F.explode(as_map).alias("field", "value"))


def _as_written() -> Column:
    """An event's top-level keys and values as text."""
    of_object = F.from_json("_text", "map<string, string>")
    of_array = F.get(F.from_json("_text", "array<map<string, string>>"), F.col("element"))
    return F.map_entries(F.when(F.ltrim("_text").startswith("["), of_array).otherwise(of_object))


def _json_kind(value: Column) -> Column:
    """null, int, frac, bool, str or other, from a value's VARIANT type."""
    t = F.schema_of_variant(value)
    return (F.when(t == "VOID", F.lit("null"))
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("int"))
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("frac"))
            .when(t == "BOOLEAN", F.lit("bool"))
            .when(t == "STRING", F.lit("str"))
            .otherwise(F.lit("other")))


def discover_schema(landed: DataFrame) -> DataFrame:
    """Infer each raw stream's columns and types from its event objects."""
    kinds = _event_fields(landed).withColumn("_kind", _json_kind(F.col("value")))
    # A VARIANT drops the fraction of 250.0, so whole numbers are looked up as they are written.
    own = F.filter("_written", lambda entry: entry.key == F.col("field"))
    fraction = F.get(own, F.size(own) - 1).value.rlike("[.eE]")  # of a repeated key, the last value counts
    kinds = kinds.withColumn("_kind", F.when((F.col("_kind") == "int") & fraction, "frac").otherwise(F.col("_kind")))
    per_field = kinds.groupBy("stream", "field").agg(
        *[F.max((F.col("_kind") == k).cast("int")).alias(f"_{k}") for k in ("int", "frac", "bool", "str", "other")])
    numeric_only = (F.col("_str") + F.col("_bool") + F.col("_other") == 0)
    inferred = (F.when(numeric_only & (F.col("_frac") == 1), "double")
                .when(numeric_only & (F.col("_int") == 1), "bigint")
                .when((F.col("_bool") == 1) & (F.col("_int") + F.col("_frac") + F.col("_str") + F.col("_other") == 0),
                      "boolean")
                .otherwise("string"))
    w = Window.partitionBy("stream").orderBy("field")  # one row per distinct key of a stream: schema width
    return per_field.select("stream", F.row_number().over(w).cast("int").alias("position"),
                            F.col("field").alias("column_name"), inferred.alias("type"))


def declared_fields(spark: SparkSession) -> DataFrame:
    """(stream, field) for every declared event field of the seven streams."""
    rows = [(s, f) for s in BRONZE_TABLES for f in stream_field_names(s)]
    return spark.createDataFrame(rows, "stream string, field string")


def schema_drift_report(landed: DataFrame) -> DataFrame:
    """Keys outside each stream's declared schema, and declared fields missing."""
    spark = landed.sparkSession
    declared = F.broadcast(declared_fields(spark))  # static: seven streams' field lists
    fields = _event_fields(landed).select("object_key", "element", "stream", "field")
    known = fields.join(declared.select("stream").distinct(), "stream")
    extra = (known.join(declared, ["stream", "field"], "left_anti")
             .groupBy("stream", "field").agg(F.count(F.lit(1)).alias("objects"))
             .withColumn("kind", F.lit("extra")))
    objects = (parse_landed(landed).filter(~F.col("_corrupt"))
               .groupBy("stream").agg(F.count(F.lit(1)).alias("_objects")))
    holding = (known.join(declared, ["stream", "field"])
               .groupBy("stream", "field").agg(F.count(F.lit(1)).alias("_holding")))
    missing = (declared.join(objects, "stream").join(holding, ["stream", "field"], "left")
               .select("stream", "field", (F.col("_objects") - F.coalesce("_holding", F.lit(0))).alias("objects"))
               .withColumn("kind", F.lit("missing")))
    return (extra.select("stream", "field", "kind", "objects")
            .unionByName(missing.select("stream", "field", "kind", "objects"))
            .filter(F.col("objects") > 0))


def export_raw_json(spark: SparkSession, bronze: dict[str, DataFrame], raw_root: str) -> DataFrame:
    """Land every bronze row as JSON Lines under ``raw/<stream>/date=<event date>/``.

    Each row is written once with all its columns, nulls written as JSON
    null; the folder date is the parsed event date (the null folder when
    the time does not parse).  Appending adds files only under the dates
    present.  Returns the rows read back per stream and date.
    """
    from shoplake.functions.times import parse_event_time

    counts = []
    for stream, df in bronze.items():
        target = f"{raw_root.rstrip('/')}/{stream}"
        dated = df.withColumn("date", F.to_date(parse_event_time("event_time")))
        sink_json_by_date(dated.hint("rebalance", "date"), target)
        back = spark.read.schema("value string, date date").option("basePath", target).text(target)
        counts.append(back.groupBy(F.col("date").cast("date").alias("event_date"))
                      .agg(F.count(F.lit(1)).alias("events"))
                      .select(F.lit(stream).alias("stream"), "event_date", "events"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def replay_raw_json(spark: SparkSession, raw_root: str, stream: str, documents: bool = False) -> DataFrame:
    """A stream's bronze rows from raw JSON files at any depth, as exported, for replay and backfill.

    Files hold one event per line, or with ``documents`` an event or an array of events each.
    """
    path, schema = f"{raw_root.rstrip('/')}/{stream}", bronze_schema(stream)
    return scan_json_documents(spark, path, schema) if documents else scan_json_recursive(spark, path, schema)
