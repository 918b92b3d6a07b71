"""Landed files to gold, load by load: each run takes in only files that are new since the last one.

A lake keeps all layers under one folder.  Loads are numbered, and every load
only adds folders of its own number:

    raw/load=3/stream=orders/       landed files as they came, JSON Lines
    bronze/load=3/stream=orders/    their events, stamped, JSON Lines
    events/orders/load=3/           the same events with declared columns, those that pass the silver checks
    silver/silver_orders/load=3/day=2026-03-01/   the days that the load changed, one row per event
    days/orders/load=3/             the list of these days; of each day, the latest version counts
    gold/dim_customer/load=3/       gold tables, where their source changed
    replaced/load=3/                versions of files that this load replaced by a later one
    ledger/load=3/                  the keys taken in; written last, it makes the load count

A load that fails before its ledger is written leaves no trace: the next run
takes the same number and overwrites its folders.  A file that lands again
with another body replaces its earlier version in every layer: the events
that either version holds are decided anew from all stored copies.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.operators.rows import keep_first
from shoplake.plans import bronze
from shoplake.plans.pipeline import GOLD_TABLES
from shoplake.plans.silver import clean_events, silver_schema, valid_events
from shoplake.schemas import SILVER_SPECS, STREAMS, bronze_schema
from shoplake.session import apply_session_settings, path_exists, run_clock, run_together, shared_work_dir

LEDGER = "object_key STRING, landed_time TIMESTAMP, load BIGINT"
RAW = "object_key STRING, landed_time TIMESTAMP, body STRING, load BIGINT, stream STRING"
REPLACED = "object_key STRING, stream STRING, load BIGINT, replaced_load BIGINT"


def _stored(spark: SparkSession, path: str, schema, upto: int, fmt: str = "parquet") -> DataFrame:
    """What loads up to number ``upto`` have stored in a folder."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    options = bronze.JSON_TIMES if fmt == "json" else {}
    return spark.read.schema(schema).format(fmt).options(**options).load(path).filter(F.col("load") <= upto)


def last_load(spark: SparkSession, lake: str) -> int:
    """The number of the last complete load, 0 before the first."""
    if not path_exists(spark, f"{lake}/ledger"):
        return 0
    return spark.read.schema(LEDGER).parquet(f"{lake}/ledger").agg(F.coalesce(F.max("load"), F.lit(0))).first()[0]


def new_files(spark: SparkSession, landed: DataFrame, lake: str, last: int) -> DataFrame:
    """The latest version of each landed file that the lake lacks or has in an earlier version, with that version's load.

    Bodies are read only for the files chosen by key and time.
    """
    taken = (_stored(spark, f"{lake}/ledger", LEDGER, last).groupBy("object_key")
             .agg(F.max(F.struct("landed_time", "load")).alias("taken")))
    notices = landed.select(bronze.decode_key("object_key").alias("object_key"), "landed_time")
    fresh = (notices.groupBy("object_key").agg(F.max("landed_time").alias("latest")).join(taken, "object_key", "left")
             .filter(F.col("taken").isNull() | (F.col("latest") > F.col("taken.landed_time")))
             .select("object_key", F.col("latest").alias("landed_time"), F.col("taken.load").alias("replaced_load")))
    bodies = landed.select(bronze.decode_key("object_key").alias("object_key"), "landed_time", "body")
    found = bodies.join(fresh, ["object_key", "landed_time"])
    stream = bronze.key_stream(F.col("object_key"))
    return (keep_first(found, ["object_key"], [F.col("body").desc_nulls_last()])
            .withColumn("stream", stream).filter(stream.isin(*STREAMS)))


def _without_replaced(versions: DataFrame, replaced: DataFrame) -> DataFrame:
    """Leave out rows of file versions that a later load replaced."""
    gone = replaced.select("object_key", F.col("replaced_load").alias("load"))
    return versions.join(gone, ["object_key", "load"], "left_anti")


def load_landed_files(spark: SparkSession, landed: DataFrame, lake: str, now: datetime | None = None) -> int:
    """Take new files from ``landed`` through all layers; return how many there were.

    ``landed`` has object_key, body and landed_time; it may hold files of earlier loads, which are skipped.
    Without new files the lake stays as it is.
    """
    apply_session_settings(spark)
    shared_work_dir(spark)
    clock, lake = run_clock(now), lake.rstrip("/")
    last = last_load(spark, lake)
    load = last + 1
    new_files(spark, landed, lake, last).write.mode("overwrite").partitionBy("stream").options(**bronze.JSON_TIMES).json(
        f"{lake}/raw/load={load}")
    files = spark.read.schema(f"{RAW}, replaced_load BIGINT").options(**bronze.JSON_TIMES).json(f"{lake}/raw/load={load}")
    streams = {r["stream"]: r["count"] for r in files.groupBy("stream").count().collect()}
    if not streams:
        return 0
    (files.filter("replaced_load is not null").select("object_key", "stream", "replaced_load")
     .write.mode("overwrite").parquet(f"{lake}/replaced/load={load}"))
    (bronze.stamp_events(bronze.parse_files(files), clock).hint("rebalance", "stream")
     .write.mode("overwrite").partitionBy("stream").options(**bronze.JSON_TIMES).json(f"{lake}/bronze/load={load}"))
    run_together([partial(_refresh_silver, spark, lake, stream, load, clock) for stream in streams])
    changed = {f"silver_{stream}": read_silver(spark, lake, stream, load)[0] for stream in streams}
    run_together([partial(build(changed[source], clock).write.mode("overwrite").parquet, f"{lake}/gold/{name}/load={load}")
                  for name, source, build in GOLD_TABLES if source in changed])
    files.select("object_key", "landed_time").write.mode("overwrite").parquet(f"{lake}/ledger/load={load}")
    return sum(streams.values())


def _refresh_silver(spark: SparkSession, lake: str, stream: str, load: int, now: datetime) -> None:
    """Store a load's events of a stream, and decide the events that it touches anew, day by day.

    An event's copies may lie in earlier loads.  Only loads that hold a touched event are read whole; of
    the others, and of silver, only ids are read.
    """
    spec = SILVER_SPECS[stream]
    events = spark.read.schema(bronze.BRONZE_EVENT_SCHEMA).options(**bronze.JSON_TIMES).json(f"{lake}/bronze/load={load}")
    typed = bronze.typed_events(events, stream, keep=["object_key"])
    valid_events(typed, spec).write.mode("overwrite").parquet(f"{lake}/events/{stream}/load={load}")

    schema = bronze_schema(stream).add("object_key", "string").add("load", "long")
    versions = _stored(spark, f"{lake}/events/{stream}", schema, load)
    replaced = _stored(spark, f"{lake}/replaced", REPLACED, load).filter(F.col("stream") == stream)
    undone = replaced.filter(F.col("load") == load).select("object_key", F.col("replaced_load").alias("load"))
    touched = (versions.filter(F.col("load") == load).select("event_id")
               .unionByName(versions.join(undone, ["object_key", "load"], "left_semi").select("event_id"))
               .distinct().withColumnRenamed("event_id", "_id").checkpoint())
    same = F.col("event_id").eqNullSafe(F.col("_id"))
    loads = [r[0] for r in versions.select("event_id", "load").join(touched, same, "left_semi").select("load").distinct().collect()]
    copies = versions.filter(F.col("load").isin(loads)).join(touched, same, "left_semi")
    decided = clean_events(_without_replaced(copies, replaced), spec, now).checkpoint()

    silver = read_silver(spark, lake, stream, load - 1)[0].withColumn("day", _day())
    decided = decided.withColumn("day", _day())
    days = silver.join(touched, same, "left_semi").select("day").unionByName(decided.select("day")).distinct().checkpoint()
    kept = silver.join(days, "day", "left_semi").join(touched, same, "left_anti")
    (kept.unionByName(decided).hint("rebalance", "day").write.mode("overwrite").partitionBy("day")
     .parquet(f"{lake}/silver/silver_{stream}/load={load}"))
    days.write.mode("overwrite").parquet(f"{lake}/days/{stream}/load={load}")


def _day() -> Column:
    """The folder of a silver row: its day, or none."""
    return F.coalesce(F.to_date("event_time").cast("string"), F.lit("none"))


def read_silver(spark: SparkSession, lake: str, stream: str, load: int) -> tuple[DataFrame, int]:
    """A silver table as of a load, and the load that changed it last (0: none).

    Each day's latest version counts; the scan is told the folders of these versions.
    """
    columns = silver_schema(SILVER_SPECS[stream])
    changed = _stored(spark, f"{lake}/days/{stream}", "day STRING, load BIGINT", load)
    latest: dict[int, list[str]] = {}
    for day, last in changed.groupBy("day").agg(F.max("load")).collect():  # one row per calendar day
        latest.setdefault(last, []).append(day)
    schema = StructType([*columns.fields]).add("day", "string").add("load", "long")
    stored = _stored(spark, f"{lake}/silver/silver_{stream}", schema, load)
    current = [(F.col("load") == last) & F.col("day").isin(days) for last, days in latest.items()]
    return stored.filter(reduce(Column.__or__, current, F.lit(False))).select(*columns.names), max(latest, default=0)


def open_lake(spark: SparkSession, lake: str) -> dict[tuple[str, str], DataFrame]:
    """Make the tables of a lake available to SQL, and return them by (layer, table).

    Raw and bronze tables are named after their layer and stream (raw_orders, bronze_orders), silver and
    gold tables as they are (silver_orders, dim_customer).  They show the last complete load.
    """
    apply_session_settings(spark)
    lake = lake.rstrip("/")
    last = last_load(spark, lake)
    replaced = _stored(spark, f"{lake}/replaced", REPLACED, last)
    raw = _without_replaced(_stored(spark, f"{lake}/raw", RAW, last, "json"), replaced)
    events = _without_replaced(_stored(spark, f"{lake}/bronze", f"{bronze.BRONZE_EVENT_SCHEMA}, load BIGINT", last, "json"), replaced)
    silver = dict(zip(STREAMS, run_together([partial(read_silver, spark, lake, stream, last) for stream in STREAMS])))
    tables = {}
    for stream in STREAMS:
        tables["raw", stream] = raw.filter(F.col("stream") == stream).drop("load")
        tables["bronze", stream] = events.filter(F.col("stream") == stream).select(*bronze.BRONZE_EVENT_COLUMNS)
        tables["silver", f"silver_{stream}"] = silver[stream][0]
    for name, source, build in GOLD_TABLES:
        stream = source.removeprefix("silver_")
        schema = build(silver[stream][0], run_clock()).schema.add("load", "long")
        stored = _stored(spark, f"{lake}/gold/{name}", schema, last)
        tables["gold", name] = stored.filter(F.col("load") == silver[stream][1]).drop("load")
    for (layer, name), df in tables.items():
        df.createOrReplaceTempView(f"{layer}_{name}" if layer in ("raw", "bronze") else name)
    return tables


def table_counts(spark: SparkSession, tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per table: layer, table_name and rows."""
    counts = run_together([df.count for df in tables.values()])
    return spark.createDataFrame([(*name, rows) for name, rows in zip(tables, counts)], "layer string, table_name string, rows bigint")


def landed_folder(spark: SparkSession, path: str) -> DataFrame:
    """Event files under a folder, at any depth, as landed files: object_key, body and landed_time.

    The key is a file's path below the folder, with raw/ before it, encoded as landed keys are.
    """
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = path.rstrip("/").split(":")[-1]
    below = F.substring(name, F.locate(f"{folder}/", name) + len(folder) + 1, 1 << 30)
    key = F.replace(F.replace(below, F.lit("%"), F.lit("%25")), F.lit("+"), F.lit("%2B"))
    return (spark.read.text(path, wholetext=True, recursiveFileLookup=True)
            .select(F.concat(F.lit("raw/"), key).alias("object_key"), F.col("value").alias("body"),
                    F.col("_metadata.file_modification_time").alias("landed_time")))
