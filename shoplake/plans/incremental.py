"""Incremental maintenance: append each batch of events, refresh only what it changed.

Plain Parquet has no MERGE, so an event table keeps versions.  Each batch
adds one folder, and readers choose among the versions of an ``event_id``
as the batch job does, over the same columns.  Nothing stored is rewritten:
a batch that is replayed after a failure replaces its own folder only, and
merges with the batches before it.

Events belong to slices: the day they happened, or a column such as the
customer.  A batch writes each event that no stored version outranks to every
slice that any of them has been in.  So one slice alone tells
which events it holds, also after an event has moved to another slice, and
a table derived from the events is refreshed from the changed slices.
Rows are marked that join other versions of their event, so that readers
need to choose among versions for these events only.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.times import parse_event_time
from shoplake.operators.rows import keep_first
from shoplake.plans import customers, gold, operations, sales
from shoplake.plans.silver import EVENT_TS, silver_columns, survivor_order, valid_events
from shoplake.schemas import SILVER_SPECS, bronze_schema
from shoplake.session import path_exists

DAY = "day"
MOST_IDS_SENT = 200_000
MOST_KEYS_SENT = 2_000_000  # numbers, some 100 MB in each executor
FRESH, KNOWN, CONTESTED = "fresh", "known", "contested"  # comes once; stored already; has versions to choose from
SALES_SUMMARY_SCHEMA = ("order_date DATE, category STRING, state STRING, payment_method STRING, order_status STRING, "
                        "total_orders BIGINT, total_quantity_sold BIGINT, total_revenue DECIMAL(28,2), "
                        "average_order_value DOUBLE, gold_processed_time TIMESTAMP")

ORDER_STATUS_SCHEMA = "order_id STRING, order_status STRING, status_time TIMESTAMP, first_event_time TIMESTAMP, events BIGINT"
DELIVERY_STATUS_SCHEMA = ("delivery_id STRING, delivery_status STRING, status_time TIMESTAMP, order_id STRING, "
                          "delivery_partner STRING, statuses BIGINT")
CUSTOMER_RUNS_SCHEMA = ("customer_id STRING, day DATE, run BIGINT, "
                        "start STRUCT<event_time: TIMESTAMP, bronze_processed_time: TIMESTAMP, event_id: STRING>, "
                        "attributes STRUCT<customer_name: STRING, email: STRING, city: STRING, state: STRING, country: STRING, "
                        "is_prime_customer: BOOLEAN>, events BIGINT")


def _slice(column: Column, by: str) -> Column:
    value = column.cast("date").cast("string") if by == DAY else column.cast("string")
    return F.coalesce(value, F.lit("none"))


def _home(by: str) -> Column:
    """The slice that an event belongs to."""
    return _slice(F.col(EVENT_TS if by == DAY else by), by)


def _winners(versions: DataFrame, stream: str, keys: list[str]) -> DataFrame:
    """The winning version per key; of equal ones, that merged first."""
    order = survivor_order(bronze_schema(stream).names)
    timed = versions.withColumn(EVENT_TS, parse_event_time("event_time"))
    return keep_first(timed, keys, [*order, F.col("merged_time").asc()])


def _versions(spark: SparkSession, table: str, stream: str) -> DataFrame:
    schema = (bronze_schema(stream).add("merged_time", "timestamp").add("replaces", "boolean").add("slice", "string")
              .add("batch_id", "long"))
    return spark.read.schema(schema).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], schema)


def _id_key() -> Column:
    """A key per event that is never null: rows without an id are one event."""
    return F.coalesce(F.concat(F.lit("="), "event_id"), F.lit(""))


def _rank_and_digest(stream: str, by: str) -> tuple[Column, Column]:
    """What tells versions of an event apart without their full rows.

    The greater rank wins, as in ``survivor_order``.  It goes as far as the column that tells the slice, so versions
    of equal rank share their slice, where readers compare them in full.  Equal digests mean equal versions.
    """
    compared = [c for c in bronze_schema(stream).names if c not in ("event_id", "bronze_processed_time")]
    leading = [] if by == DAY else compared[:compared.index(by) + 1]
    rank = F.struct(parse_event_time("event_time").alias(EVENT_TS), "bronze_processed_time", *leading)
    return rank, F.unhex(F.sha2(F.to_json(F.struct("bronze_processed_time", *compared)), 256))


def _event_kinds(new: DataFrame, stored: DataFrame | None, columns: list[str]) -> DataFrame:
    """What a batch brings of each event, by ``key``: FRESH, KNOWN or CONTESTED.

    This moves a few numbers per row instead of its columns.  Ids that share a key are contested, and fingerprints
    are compared within a key only, so that equal ones mean equal rows.
    """
    def told(rows: DataFrame, arrives: int) -> DataFrame:
        return rows.select("key", F.xxhash64(F.to_json(F.struct(*columns))).alias("fingerprint"), F.lit(arrives).alias("arrives"))

    rows = told(new, 1) if stored is None else told(new, 1).unionByName(told(stored, 0))
    arrived, merged = F.sum("arrives"), F.count(F.lit(1)) - F.sum("arrives")
    kind = (F.when((arrived == 1) & (merged == 0), FRESH)
            .when((merged > 0) & (F.min("fingerprint") == F.max("fingerprint")), KNOWN).otherwise(CONTESTED))
    return rows.groupBy("key").agg(arrived.alias("arrived"), kind.alias("kind")).filter("arrived > 0").select("key", "kind")


def _of_kind(rows: DataFrame, kinds: DataFrame, sizes: dict[str, int], kind: str) -> DataFrame:
    """The new rows whose event is of a kind, by sending the fewer keys, of this kind or of the others, to every task."""
    these, others = sizes.get(kind, 0), sum(sizes.values()) - sizes.get(kind, 0)
    if not these:
        return rows.limit(0)
    if min(these, others) > MOST_KEYS_SENT:
        # Builds its table from the keys, so the rows are not sorted.
        return rows.join(kinds.filter(F.col("kind") == kind).select("key").hint("shuffle_hash"), "key", "left_semi")
    if these <= others:
        return rows.join(F.broadcast(kinds.filter(F.col("kind") == kind).select("key")), "key", "left_semi")
    return rows.join(F.broadcast(kinds.filter(F.col("kind") != kind).select("key")), "key", "left_anti")


def _contested_versions(rows: DataFrame, stored: DataFrame | None, stream: str, by: str) -> DataFrame:
    """Of new versions the winner per event, unless a stored one outranks or equals it, for each slice that it concerns."""
    rank, digest = _rank_and_digest(stream, by)
    rows = (_winners(rows.withColumn("id_key", _id_key()), stream, ["id_key"])
            .withColumn("places", F.array(_home(by))).withColumn("replaces", F.lit(False)))
    if stored is not None:
        # Of the stored events only what decides is shuffled, once, by the key that the new ones are distributed by.
        versions = (stored.select(_id_key().alias("id_key"), F.struct(rank.alias("rank"), digest.alias("digest"), "slice").alias("version"))
                    .repartition("id_key").groupBy("id_key").agg(F.collect_list("version").alias("stored")))
        rows = (rows.join(versions, "id_key", "left")
                .filter(~F.coalesce(F.exists("stored", lambda v: (v["rank"] > rank) | (v["digest"] == digest)), F.lit(False)))
                .withColumn("replaces", F.col("stored").isNotNull())
                .withColumn("places", F.array_union("places", F.coalesce("stored.slice", F.array().cast("array<string>")))))
    return rows.withColumn("slice", F.explode("places"))


def new_versions(kinds: DataFrame, new: DataFrame, stored: DataFrame | None, stream: str, by: str = DAY) -> DataFrame:
    """The rows that a batch adds to an event table.

    Most events come once: their rows are taken as they are, without a shuffle.  Only contested events are
    distributed to choose among their versions.
    """
    sizes = {r["kind"]: r["count"] for r in kinds.groupBy("kind").count().collect()}
    columns = [*bronze_schema(stream).names, "merged_time", "replaces", "slice"]
    fresh = (_of_kind(new, kinds, sizes, FRESH).withColumn(EVENT_TS, parse_event_time("event_time"))
             .withColumn("replaces", F.lit(False)).withColumn("slice", _home(by)))
    contested = sizes.get(CONTESTED, 0)
    if not contested:
        return fresh.select(*columns)
    if stored is not None and contested <= MOST_KEYS_SENT:
        stored = stored.join(F.broadcast(kinds.filter(F.col("kind") == CONTESTED).select("key")), "key", "left_semi")
    chosen = _contested_versions(_of_kind(new, kinds, sizes, CONTESTED), stored, stream, by)
    return fresh.select(*columns).unionByName(chosen.select(*columns))


def merge_events(spark: SparkSession, table: str, bronze: DataFrame, stream: str, batch_id: int, now: datetime,
                 by: str = DAY) -> DataFrame:
    """Add a batch of bronze events to an event table; return the slices it changed.

    Events that are stored already, or in a later version, are not written, so a batch merged before adds nothing.
    Batch ids must grow.  An id merged again replaces what it wrote before.
    """
    key = F.xxhash64("event_id")
    new = (valid_events(bronze, SILVER_SPECS[stream]).withColumn("merged_time", F.lit(now).cast("timestamp"))
           .withColumn("key", key))
    stored = None
    if path_exists(spark, table):
        stored = _versions(spark, table, stream).filter(F.col("batch_id") < batch_id).withColumn("key", key)
    kinds = _event_kinds(new, stored, bronze_schema(stream).names).persist()
    try:
        rows = new_versions(kinds, new, stored, stream, by)
        if by == DAY:
            rows.hint("rebalance", "slice").write.mode("overwrite").partitionBy("slice").parquet(f"{table}/batch_id={batch_id}")
        else:
            rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    finally:
        kinds.unpersist()
    return _versions(spark, table, stream).filter(F.col("batch_id") == batch_id).select("slice").distinct()


def current_events(spark: SparkSession, table: str, stream: str, by: str = DAY,
                   slices: DataFrame | None = None) -> DataFrame:
    """The silver rows of an event table, or of some of its slices.

    Only events with several versions are shuffled to choose among these, unless there are too many of them
    to send their ids to every task.
    """
    versions = _versions(spark, table, stream).withColumn("id_key", _id_key())
    replaced = versions.filter(F.col("replaces").isNull() | F.col("replaces")).select("id_key")

    def wanted(rows: DataFrame) -> DataFrame:
        return rows if slices is None else rows.join(slices, "slice", "left_semi")

    if replaced.limit(MOST_IDS_SENT + 1).count() <= MOST_IDS_SENT:
        ids = F.broadcast(replaced)
        single = wanted(versions.join(ids, "id_key", "left_anti")).withColumn(EVENT_TS, parse_event_time("event_time"))
        several = wanted(versions.join(ids, "id_key", "left_semi"))
        rows = single.unionByName(_winners(several, stream, ["slice", "event_id"]))
    else:
        versions = wanted(versions)
        if by == DAY:
            # An event has few versions, so sorting before the shuffle would drop next to nothing.
            versions = versions.repartition("slice", "event_id")
        rows = _winners(versions, stream, ["slice", "event_id"])
    return rows.filter(F.col("slice") == _home(by)).select(
        *silver_columns(SILVER_SPECS[stream]), F.col("merged_time").alias("silver_processed_time"))


def refresh_slices(path: str, batch_id: int, slices: DataFrame, result: DataFrame, column: str, by: str = DAY) -> None:
    """Replace the rows that a derived table has for ``slices`` by ``result``.

    ``column`` tells the slice of a result row.  The list of slices is
    written last and makes the rows count; slices without rows become empty.
    """
    rows = result.withColumn("slice", _slice(F.col(column), by))
    rows.write.mode("overwrite").parquet(f"{path}/rows/batch_id={batch_id}")
    slices.write.mode("overwrite").parquet(f"{path}/slices/batch_id={batch_id}")


def read_slices(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A derived table: for each slice, the rows of its latest refresh."""
    if not path_exists(spark, f"{path}/slices"):
        return spark.createDataFrame([], schema)
    refreshed = spark.read.schema("slice STRING, batch_id BIGINT").parquet(f"{path}/slices")
    latest = refreshed.groupBy("slice").agg(F.max("batch_id").alias("batch_id"))
    rows = spark.read.schema(f"{schema}, slice STRING, batch_id BIGINT").parquet(f"{path}/rows")
    return rows.join(latest, ["slice", "batch_id"], "left_semi").drop("slice", "batch_id")


def merge_and_refresh(spark: SparkSession, table: str, path: str, bronze: DataFrame, stream: str, batch_id: int,
                      now: datetime, build: Callable[[DataFrame], DataFrame], column: str, by: str = DAY) -> None:
    """Merge a batch into an event table and refresh the table that ``build`` derives from it.

    ``build`` must give each slice's rows from that slice's events alone.
    """
    slices = merge_events(spark, table, bronze, stream, batch_id, now, by)
    events = current_events(spark, table, stream, by, slices)
    if slices.isEmpty():
        events = events.limit(0)  # spares reading the table
    refresh_slices(path, batch_id, slices, build(events), column, by)


def merge_sales(spark: SparkSession, table: str, mart: str, bronze: DataFrame, batch_id: int, now: datetime) -> None:
    """Merge order events and recompute the sales summary of the dates they change."""
    merge_and_refresh(spark, table, mart, bronze, "orders", batch_id, now,
                      lambda orders: gold.sales_summary(orders, now), "order_date")


def merge_order_status(spark: SparkSession, table: str, path: str, bronze: DataFrame, batch_id: int, now: datetime) -> None:
    """Merge order events and upsert the current status of the orders they concern."""
    merge_and_refresh(spark, table, path, bronze, "orders", batch_id, now, sales.order_status_latest, "order_id", by="order_id")


def merge_delivery_status(spark: SparkSession, table: str, path: str, bronze: DataFrame, batch_id: int, now: datetime) -> None:
    """Merge delivery events and upsert the current status of the shipments they concern."""
    merge_and_refresh(spark, table, path, bronze, "delivery", batch_id, now, operations.delivery_status_latest, "delivery_id",
                      by="delivery_id")


def merge_customer_history(spark: SparkSession, table: str, path: str, bronze: DataFrame, batch_id: int, now: datetime) -> None:
    """Merge order events into the stored customer history.

    The history is stored as each day's runs of equal attributes, so only the days that the events fall on
    are written, also if they come late or split a version that was closed long ago.
    """
    merge_and_refresh(spark, table, path, bronze, "orders", batch_id, now, customers.customer_runs, "day")


def read_customer_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored customer history as versions with validity periods."""
    return customers.history_of_runs(read_slices(spark, path, CUSTOMER_RUNS_SCHEMA))
