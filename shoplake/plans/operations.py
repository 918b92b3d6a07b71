"""Inventory and delivery operations over silver inventory and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.derive import derive_estimated_delivery, equal_or_null, stock_status
from shoplake.functions.text import norm_upper
from shoplake.functions.times import event_date, seconds_between
from shoplake.operators.rows import keep_first, latest_order, mean


def inventory_stock_status(inventory: DataFrame) -> DataFrame:
    """Derive each event's stock status and flag recorded statuses that disagree."""
    derived = stock_status()
    return inventory.select("event_id", "current_stock", "reorder_level", "stock_status",
                            derived.alias("derived_status"),
                            equal_or_null(F.col("stock_status"), derived).alias("status_matches"))


def inventory_stock_on_hand(inventory: DataFrame) -> DataFrame:
    """Current stock per (warehouse, product) from its latest event."""
    latest = keep_first(inventory, ["warehouse_id", "product_id"], latest_order())
    cur, lvl = F.col("current_stock"), F.col("reorder_level")
    return latest.select("warehouse_id", "product_id", "current_stock", "reorder_level",
                         F.col("event_time").alias("as_of"),
                         F.when(cur.isNotNull() & lvl.isNotNull(), cur <= lvl).alias("is_low"))


def stock_continuity_breaks(inventory: DataFrame) -> DataFrame:
    """Events whose stock does not equal the previous stock plus the recorded change."""
    rows = inventory.filter(F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull()
                            & F.col("event_time").isNotNull())
    w = Window.partitionBy("warehouse_id", "product_id").orderBy("event_time", "bronze_processed_time", "event_id")
    with_prev = rows.withColumn("previous_stock", F.lag("current_stock").over(w)) \
        .withColumn("_n", F.row_number().over(w))
    expected = F.col("previous_stock") + F.col("quantity_changed")
    return (with_prev.filter(F.col("_n") > 1)
            .withColumn("expected_stock", expected)
            .filter(F.col("expected_stock").isNotNull() & F.col("current_stock").isNotNull()
                    & (F.col("expected_stock") != F.col("current_stock")))
            .select("event_id", "warehouse_id", "product_id", "event_time", "previous_stock", "quantity_changed",
                    "expected_stock", "current_stock"))


def inventory_movement_daily(inventory: DataFrame) -> DataFrame:
    q = F.col("quantity_changed")
    return (inventory.filter(F.col("event_time").isNotNull())
            .groupBy(event_date("event_time").alias("movement_date"), "warehouse_id", "change_reason")
            .agg(F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("units_in"),
                 F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("long").alias("units_out"),
                 F.count(F.lit(1)).alias("events")))


def delivery_lead_times(delivery: DataFrame) -> DataFrame:
    """Promised lead time in days from the event date to the estimated delivery date."""
    return delivery.select("event_id", "delivery_id", "event_time", "estimated_delivery_date",
                           F.date_diff(F.to_date("estimated_delivery_date"), F.to_date("event_time"))
                           .cast("int").alias("lead_days"))


def _first_delivered(delivery: DataFrame) -> DataFrame:
    """Each shipment's earliest DELIVERED event with a time."""
    delivered = delivery.filter(F.col("delivery_id").isNotNull() & F.col("event_time").isNotNull()
                                & (norm_upper("delivery_status") == "DELIVERED"))
    order = [F.col("event_time").asc(), F.col("bronze_processed_time").asc_nulls_last(), F.col("event_id").asc()]
    return keep_first(delivered, ["delivery_id"], order)


def delivery_performance(delivery: DataFrame) -> DataFrame:
    """Delivered shipments per partner: on time, late, without a promise, mean delay."""
    first = _first_delivered(delivery).select(
        "delivery_partner", F.to_date("event_time").alias("_delivered"),
        F.to_date("estimated_delivery_date").alias("_promise"))
    delay = F.date_diff("_delivered", "_promise")
    return (first.groupBy("delivery_partner")
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.count(F.when(delay <= 0, 1)).alias("on_time"),
                 F.count(F.when(delay > 0, 1)).alias("late"),
                 F.count(F.when(F.col("_promise").isNull(), 1)).alias("no_promise"),
                 mean(F.when(delay > 0, delay)).alias("avg_delay_days")))


def order_fulfillment_times(orders: DataFrame, delivery: DataFrame) -> DataFrame:
    """Hours from an order's first event to its first delivered shipment event."""
    placed = (orders.filter(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.min("event_time").alias("placed_time")))
    delivered = (delivery.filter(F.col("order_id").isNotNull() & (norm_upper("delivery_status") == "DELIVERED"))
                 .groupBy("order_id").agg(F.min("event_time").alias("delivered_time")))
    joined = placed.join(delivered, "order_id").filter(
        F.col("placed_time").isNotNull() & F.col("delivered_time").isNotNull())
    return joined.select("order_id", "placed_time", "delivered_time",
                         (seconds_between("delivered_time", "placed_time") / 3600.0).alias("hours"))


def delivery_status_latest(delivery: DataFrame) -> DataFrame:
    """Each shipment's current status, whatever order its events arrived in."""
    key = F.struct("event_time", "bronze_processed_time", "event_id")
    latest = F.max_by(F.struct("delivery_status", "event_time", "order_id", "delivery_partner"), key)
    return (delivery.filter(F.col("delivery_id").isNotNull()).groupBy("delivery_id")
            .agg(latest.alias("_l"), F.countDistinct(norm_upper("delivery_status")).alias("statuses"))
            .select("delivery_id", F.col("_l.delivery_status").alias("delivery_status"),
                    F.col("_l.event_time").alias("status_time"), F.col("_l.order_id").alias("order_id"),
                    F.col("_l.delivery_partner").alias("delivery_partner"), "statuses"))


def inventory_snapshot_daily(inventory: DataFrame) -> DataFrame:
    """End-of-day stock per warehouse and product, days without movements included.

    Each item's movements of a day are summed up first, so an item with a tenth of all rows needs no task of
    its own; the days are joined afterwards.  ``closing_stock`` follows the movements from the item's first
    known level, ``recorded_stock`` is the level last reported.
    """
    item = ["warehouse_id", "product_id"]
    at = ["event_time", "bronze_processed_time", "event_id"]
    rows = inventory.filter("warehouse_id is not null and product_id is not null and event_time is not null")
    change = F.coalesce("quantity_changed", F.lit(0))
    days = (rows.groupBy(*item, event_date("event_time").alias("day"))
            .agg(F.min(F.struct(*at, "current_stock", change.alias("change"))).alias("first"),
                 F.max(F.struct(*at, "current_stock")).alias("last"),
                 F.sum(change).alias("change"), F.count("*").alias("movements")))
    end = rows.agg(F.max(event_date("event_time"))).first()[0]
    in_order = Window.partitionBy(*item).orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.first("first").over(so_far)
    upto = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.lit(end).cast("date"))
    levels = days.select(*item, "day", upto.alias("upto"), "movements", F.col("last.current_stock").alias("recorded_stock"),
                         (start["current_stock"] - start["change"] + F.sum("change").over(so_far)).alias("closing_stock"))
    # A level holds until the day before the item's next movement.
    held = levels.withColumn("snapshot_date", F.explode(F.sequence("day", "upto")))
    moved = F.when(F.col("snapshot_date") == F.col("day"), F.col("movements")).otherwise(0)
    return held.select("snapshot_date", *item, "closing_stock", "recorded_stock", moved.cast("long").alias("movements"))


def delivery_estimates(delivery: DataFrame) -> DataFrame:
    """When each shipment under way should arrive, and how many days it is overdue.

    The lead time is the number of days within which half of the delivered shipments of the same partner and
    state arrived, or half of all where there are none.
    """
    status = norm_upper("delivery_status")
    rows = delivery.filter("event_time is not null and delivery_id is not null")
    shipments = (rows.groupBy("delivery_id")
                 .agg(F.min(F.struct("event_time", "event_id", "order_id", "delivery_partner", "state")).alias("first"),
                      F.min(F.when(status == "DELIVERED", F.col("event_time"))).alias("delivered"),
                      F.count_if(status == "RETURNED").alias("returned"))
                 .select("delivery_id", "first.order_id", "first.delivery_partner", "first.state",
                         F.col("first.event_time").alias("start_time"), "delivered", "returned")
                 .withColumn("transit", F.date_diff(F.to_date("delivered"), F.to_date("start_time"))))
    half = F.expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY transit))")
    arrived = shipments.filter("delivered is not null")
    usual = arrived.groupBy(F.col("delivery_partner").alias("_partner"), F.col("state").alias("_state")).agg(half.alias("usual"))
    of_all, end = arrived.agg(half).first()[0], rows.agg(F.max("event_time")).first()[0]
    open_ = (shipments.filter("delivered is null and returned = 0")
             .join(usual, F.col("delivery_partner").eqNullSafe(F.col("_partner")) & F.col("state").eqNullSafe(F.col("_state")), "left")
             .withColumn("lead_days", F.coalesce("usual", F.lit(of_all).cast("int"))))
    expected = derive_estimated_delivery(open_, "lead_days", "start_time", "estimated_delivery")
    return expected.select("delivery_id", "order_id", "delivery_partner", "state", "start_time", "lead_days", "estimated_delivery",
                           F.date_diff(F.lit(end).cast("date"), F.to_date("estimated_delivery")).alias("days_overdue"))
