"""Structured Streaming jobs over arriving event files.

Each job reads a folder that event files keep arriving in (Parquet rows of
one table), keeps its progress in a checkpoint, and applies each
micro-batch with ``foreachBatch`` as an idempotent write: a batch that is
replayed after a failure rewrites the same partitions instead of adding
copies.  Where the result for old keys can change when late events arrive
(a later winner for an event id, a late row in an hour already reported,
a session that merges), the batch merges into a stored table and
recomputes only the partitions it touched.  What a job must remember
between batches is a stored table too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.text import norm_upper
from shoplake.functions.times import parse_event_time
from shoplake.operators.rows import keep_first
from shoplake.operators.sessions import gap_sessions
from shoplake.plans import bronze, incremental
from shoplake.plans.silver import checks_pass, not_corrupt
from shoplake.schemas import SILVER_SPECS, bronze_schema
from shoplake.session import apply_session_settings, path_exists, run_clock
from shoplake.sources.lake import scan_parquet_recursive

LANDED_SCHEMA = "object_key STRING, body STRING, landed_time TIMESTAMP"


def file_stream(spark: SparkSession, source_dir: str, schema, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving in ``source_dir``.

    A batch takes all files that have arrived, or at most ``max_files``.
    """
    apply_session_settings(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def run_batches(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None],
                available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start a foreachBatch query; ``available_now`` drains what has arrived and stops."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


# --- bronze ingest ---------------------------------------------------------------------

def bronze_ingest_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Ingest landed files continuously into bronze JSON under stream and date folders.

    Each batch is stamped with its own clock and written under
    ``stream=/file_date=/batch_id=``; a replayed batch overwrites its own
    folders.  Later notifications of a key win when bronze is read
    (``current_bronze``).
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        events = bronze.bronze_events(batch, run_clock()).withColumn("batch_id", F.lit(batch_id))
        (events.hint("rebalance", "stream", "file_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("stream", "file_date", "batch_id").json(sink_dir))

    return run_batches(file_stream(spark, source_dir, LANDED_SCHEMA), checkpoint, process, available_now)


def current_bronze(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Bronze events as of now: for each key, the rows of its latest notification."""
    schema = bronze.BRONZE_EVENT_SCHEMA.replace(", stream STRING", ", landed_time TIMESTAMP, stream STRING") \
        + ", batch_id BIGINT"
    rows = spark.read.schema(schema).json(sink_dir)
    w = Window.partitionBy("object_key").orderBy(F.col("landed_time").desc_nulls_last(), F.col("batch_id").asc())
    return (rows.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") == 1)
            .select(*bronze.BRONZE_EVENT_COLUMNS))


# --- silver orders and hourly revenue ---------------------------------------------------------

def silver_stream(spark: SparkSession, stream_name: str, source_dir: str, table_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep an event table current from arriving bronze events (read it with ``current_events``).

    A late event enters and replaces the stored row of its id whenever it
    wins the silver choice.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_events(spark, table_path, batch, stream_name, batch_id, run_clock())

    source = file_stream(spark, source_dir, bronze_schema(stream_name))
    return run_batches(source, checkpoint, process, available_now)


def derived_stream(spark: SparkSession, stream_name: str, source_dir: str, table_path: str, out_path: str,
                   checkpoint: str, build: Callable[[DataFrame], DataFrame], column: str,
                   by: str = incremental.DAY, available_now: bool = True) -> StreamingQuery:
    """Keep a table that ``build`` derives from silver rows current (read it with ``read_slices``).

    Each batch recomputes only the days, or the values of the column ``by``,
    that its events change.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_and_refresh(spark, table_path, out_path, batch, stream_name, batch_id, run_clock(), build,
                                      column, by)

    source = file_stream(spark, source_dir, bronze_schema(stream_name))
    return run_batches(source, checkpoint, process, available_now)


def hourly_revenue(silver_orders: DataFrame) -> DataFrame:
    """Orders, distinct orders and revenue per UTC clock hour."""
    rows = silver_orders.filter(F.col("event_time").isNotNull())
    return (rows.groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("orders"), F.countDistinct("order_id").alias("distinct_orders"),
                 F.sum("total_amount").alias("revenue"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "orders", "distinct_orders", "revenue"))


def streaming_revenue_windows(spark: SparkSession, source_dir: str, work_dir: str,
                              available_now: bool = True) -> StreamingQuery:
    """Hourly order counts and revenue, updating hours when late events arrive."""
    return derived_stream(spark, "orders", source_dir, f"{work_dir}/silver_orders", f"{work_dir}/hourly_revenue",
                          f"{work_dir}/checkpoint", hourly_revenue, "window_start", available_now=available_now)


HOURLY_REVENUE_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, orders BIGINT, distinct_orders BIGINT, "
                         "revenue DECIMAL(28,2)")
FAILED_ALERT_SCHEMA = ("payment_gateway STRING, window_start TIMESTAMP, failures BIGINT, attempts BIGINT, "
                       "failed_amount DECIMAL(28,2)")


# --- failed payment alerts -------------------------------------------------------------------

def failed_payment_windows(silver_payments: DataFrame, threshold: int = 3) -> DataFrame:
    """Gateway-hours with at least ``threshold`` failed payments."""
    rows = silver_payments.filter(F.col("event_time").isNotNull() & F.col("payment_gateway").isNotNull())
    failed = norm_upper("payment_status") == "FAILED"
    return (rows.groupBy("payment_gateway", F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.when(failed, 1)).alias("failures"), F.count(F.lit(1)).alias("attempts"),
                 F.sum(F.when(failed, F.col("payment_amount"))).alias("failed_amount"))
            .filter(F.col("failures") >= threshold)
            .select("payment_gateway", F.col("w.start").alias("window_start"), "failures", "attempts",
                    "failed_amount"))


def streaming_failed_payment_alerts(spark: SparkSession, source_dir: str, work_dir: str,
                                    available_now: bool = True) -> StreamingQuery:
    """Alerts for gateway-hours reaching three failures, updated as late payments arrive."""
    return derived_stream(spark, "payments", source_dir, f"{work_dir}/silver_payments", f"{work_dir}/alerts",
                          f"{work_dir}/checkpoint", failed_payment_windows, "window_start",
                          available_now=available_now)


# --- stock alerts ------------------------------------------------------------------------------

STOCK_ALERT_SCHEMA = ("event_id string, warehouse_id string, product_id string, event_time timestamp, "
                      "current_stock bigint, reorder_level bigint")


def merge_stock_levels(spark: SparkSession, batch: DataFrame, batch_id: int, state: str, alerts: str) -> None:
    """Raise an alert for each item whose stock falls to its reorder level within a batch of inventory events.

    ``state`` keeps which items are low, and the ids of all events taken so far, so that a copy that arrives
    later counts no more.  Both are tables, so their size is that of a disk, not of a task's memory.  A
    batch that is replayed overwrites what it wrote.
    """
    def stored(name: str, schema: str) -> DataFrame:
        if not path_exists(spark, f"{state}/{name}"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{state}/{name}").filter(F.col("batch_id") < batch_id)

    item = ["warehouse_id", "product_id"]
    valid = batch.filter(not_corrupt() & checks_pass(SILVER_SPECS["inventory"]) & F.col("warehouse_id").isNotNull()
                         & F.col("reorder_level").isNotNull())
    first = keep_first(valid, ["event_id"], ["bronze_processed_time", *[c for c in batch.columns if c != "bronze_processed_time"]])
    taken = stored("events", "taken STRING, batch_id BIGINT")
    fresh = first.join(taken, F.col("event_id").eqNullSafe(F.col("taken")), "left_anti").withColumn(
        "low", F.col("current_stock") <= F.col("reorder_level"))
    before = (stored("items", "warehouse_id STRING, product_id STRING, low BOOLEAN, batch_id BIGINT")
              .join(fresh.select(*item).distinct(), item, "left_semi").groupBy(*item).agg(F.max_by("low", "batch_id").alias("was_low")))
    arrival = Window.partitionBy(*item).orderBy("bronze_processed_time", "event_id")
    known = fresh.join(before, item, "left").withColumn("before", F.coalesce(F.lag("low").over(arrival), "was_low", F.lit(False)))
    (known.filter("low and not before")
     .select("event_id", *item, parse_event_time("event_time").alias("event_time"), "current_stock", "reorder_level")
     .write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}"))
    (fresh.groupBy(*item).agg(F.max_by("low", F.struct("bronze_processed_time", "event_id")).alias("low"))
     .write.mode("overwrite").parquet(f"{state}/items/batch_id={batch_id}"))
    fresh.select(F.col("event_id").alias("taken")).write.mode("overwrite").parquet(f"{state}/events/batch_id={batch_id}")


def streaming_stock_alerts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append stock alerts to Parquet as inventory events arrive; what is known of each item stays with the checkpoint."""
    def process(batch: DataFrame, batch_id: int) -> None:
        merge_stock_levels(spark, batch, batch_id, f"{checkpoint}/stock", sink_dir)

    return run_batches(file_stream(spark, source_dir, bronze_schema("inventory")), checkpoint, process, available_now)


def read_stock_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All stock alerts raised so far."""
    return scan_parquet_recursive(spark, sink_dir, STOCK_ALERT_SCHEMA)


# --- session windows ------------------------------------------------------------------------------

SESSION_SCHEMA = ("customer_id STRING, session_number INT, start_time TIMESTAMP, end_time TIMESTAMP, events BIGINT, "
                  "supplied_sessions BIGINT")


def customer_sessions(activity: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    rows = (activity.filter(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
            .select("customer_id", "event_time", "session_id"))
    numbered = gap_sessions(rows, "customer_id", "event_time", gap_seconds=gap_seconds)
    return (numbered.groupBy("customer_id", "session_number")
            .agg(F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
                 F.count(F.lit(1)).alias("events"), F.countDistinct("session_id").alias("supplied_sessions")))


def streaming_session_windows(spark: SparkSession, source_dir: str, work_dir: str,
                              available_now: bool = True) -> StreamingQuery:
    """Sessions per customer kept current as activity arrives, late events included.

    Each batch recomputes the sessions of the customers it touches.
    """
    return derived_stream(spark, "customer_activity", source_dir, f"{work_dir}/silver_activity",
                          f"{work_dir}/sessions", f"{work_dir}/checkpoint", customer_sessions, "customer_id",
                          by="customer_id", available_now=available_now)
