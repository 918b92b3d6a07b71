"""Silver to gold: dimensions, facts and summary marts.

Dimensions take the attributes of each key's latest event; facts are column
subsets at event grain; marts are grouped aggregates.  Every table ends with
``gold_processed_time``, one value per run.  Aggregates run as partial plus
final hash aggregation, so hot keys (a best-selling product, a reseller
account) are combined map-side before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.times import calendar_names, calendar_parts, event_date, stamp_processed_time
from shoplake.operators.rows import keep_first, latest_order, mean

GOLD_STAMP = "gold_processed_time"


def _stamp(df: DataFrame, now: datetime) -> DataFrame:
    return stamp_processed_time(df, GOLD_STAMP, now)


def latest_attributes(df: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """One row per non-null key with the attributes of its latest event."""
    keyed = df.filter(F.col(key).isNotNull())
    return keep_first(keyed, [key], latest_order()).select(key, *attrs)


def dim_customer(orders: DataFrame, now: datetime) -> DataFrame:
    attrs = ["customer_name", "email", "city", "state", "country", "is_prime_customer"]
    return _stamp(latest_attributes(orders, "customer_id", attrs), now)


def dim_product(orders: DataFrame, now: datetime) -> DataFrame:
    return _stamp(latest_attributes(orders, "product_id", ["product_name", "category", "price"]), now)


def dim_location(orders: DataFrame, now: datetime) -> DataFrame:
    locations = orders.filter(F.col("state").isNotNull()).select("city", "state", "country").distinct()
    return _stamp(locations, now)


def dim_payment(payments: DataFrame, now: datetime) -> DataFrame:
    combos = (payments.filter(F.col("payment_method").isNotNull())
              .select("payment_method", "payment_gateway", "bank_name", "currency").distinct())
    return _stamp(combos, now)


def dim_date(orders: DataFrame, now: datetime) -> DataFrame:
    dates = orders.filter(F.col("event_time").isNotNull()).select(event_date("event_time").alias("order_date")).distinct()
    out = calendar_names(calendar_parts(dates, "order_date"), "order_date")
    return _stamp(out, now)


FACT_ORDER_COLUMNS = [
    "event_id", "event_time", "order_id", "customer_id", "product_id", "payment_method", "order_status",
    "quantity", "price", "total_amount", "city", "state", "country", "device_type", "browser",
    "is_prime_customer",
]

FACT_PAYMENT_COLUMNS = [
    "event_id", "event_time", "payment_id", "order_id", "customer_id", "payment_method", "payment_status",
    "payment_amount", "currency", "bank_name", "transaction_reference", "failure_reason", "payment_gateway",
    "device_type", "ip_address",
]


def fact_orders(orders: DataFrame, now: datetime) -> DataFrame:
    return _stamp(orders.filter(F.col("order_id").isNotNull()).select(*FACT_ORDER_COLUMNS), now)


def fact_payments(payments: DataFrame, now: datetime) -> DataFrame:
    return _stamp(payments.filter(F.col("payment_id").isNotNull()).select(*FACT_PAYMENT_COLUMNS), now)


def sales_summary(orders: DataFrame, now: datetime) -> DataFrame:
    """Daily sales by date, category, state, payment method and status.

    Counts non-null order ids (an order with several events counts each),
    and includes cancelled and returned orders in revenue.
    """
    keys = ["order_date", "category", "state", "payment_method", "order_status"]
    mart = (orders.withColumn("order_date", event_date("event_time"))
            .groupBy(*keys)
            .agg(F.count("order_id").alias("total_orders"),
                 F.sum("quantity").alias("total_quantity_sold"),
                 F.sum("total_amount").alias("total_revenue"),
                 mean("total_amount").alias("average_order_value")))
    return _stamp(mart, now)


def top_products_analytics(orders: DataFrame, now: datetime) -> DataFrame:
    mart = (orders.groupBy("product_id", "product_name", "category")
            .agg(F.count("order_id").alias("total_orders"),
                 F.sum("quantity").alias("total_quantity_sold"),
                 F.sum("total_amount").alias("total_revenue"),
                 mean("price").alias("average_product_price")))
    return _stamp(mart, now)


def inventory_summary(inventory: DataFrame, now: datetime) -> DataFrame:
    """Stock snapshots summed per group: a sum of levels, not stock on hand."""
    mart = (inventory.groupBy("product_id", "product_name", "warehouse_id", "warehouse_name", "stock_status")
            .agg(F.count("inventory_id").alias("total_inventory_events"),
                 F.sum("current_stock").alias("total_current_stock"),
                 mean("current_stock").alias("average_current_stock"),
                 F.sum("quantity_changed").alias("total_quantity_changed")))
    return _stamp(mart, now)


def customer_behavior_analytics(activity: DataFrame, now: datetime) -> DataFrame:
    """Activity counts per day, customer, type, device, browser, city, state.

    ``total_sessions`` counts non-null session ids, not distinct sessions.
    """
    keys = ["activity_date", "customer_id", "activity_type", "device_type", "browser", "city", "state"]
    mart = (activity.withColumn("activity_date", event_date("event_time"))
            .groupBy(*keys)
            .agg(F.count("activity_id").alias("total_activities"),
                 F.count("session_id").alias("total_sessions")))
    return _stamp(mart, now)


def delivery_summary(delivery: DataFrame, now: datetime) -> DataFrame:
    """Delivery events and mean charges per status, partner and state."""
    mart = (delivery.groupBy("delivery_status", "delivery_partner", "state")
            .agg(F.count("delivery_id").alias("total_delivery_events"),
                 mean("delivery_charges").alias("average_delivery_charges")))
    return _stamp(mart, now)
