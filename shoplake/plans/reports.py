"""Reports over the gold marts, one function per report.

Each report is a small aggregate of a mart with an explicit order: nulls
last and ties broken on the grouping keys, so row order is deterministic.
Some formulas are deliberately non-standard and documented where they are
(the KPI average is a mean of group means; the behaviour report counts mart
rows); pass ``weighted=True`` / ``additive=True`` for the corrected forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.rows import mean, ratio, top_k


def _asc(*cols: str):
    return [F.col(c).asc_nulls_last() for c in cols]


def kpi_summary(sales_summary: DataFrame, weighted: bool = False) -> DataFrame:
    """One row of headline KPIs, even for an empty mart.

    ``avg_order_value`` is the plain mean of the mart's per-group means, so
    it depends on the mart's grain; ``weighted=True`` gives revenue / orders.
    """
    avg = (ratio(F.sum("total_revenue"), F.sum("total_orders")) if weighted
           else mean("average_order_value"))
    return sales_summary.agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_quantity_sold").alias("total_quantity_sold"),
        avg.alias("avg_order_value"),
    )


def revenue_trend(sales_summary: DataFrame) -> DataFrame:
    """Daily revenue and orders, oldest day first, the null date last."""
    return (sales_summary.groupBy("order_date")
            .agg(F.sum("total_revenue").alias("daily_revenue"), F.sum("total_orders").alias("daily_orders"))
            .orderBy(*_asc("order_date")))


def realtime_sales_analysis(sales_summary: DataFrame) -> DataFrame:
    """Revenue, orders and units per state and category over all history."""
    return (sales_summary.groupBy("state", "category")
            .agg(F.sum("total_revenue").alias("total_sales"),
                 F.sum("total_orders").alias("total_orders"),
                 F.sum("total_quantity_sold").alias("total_quantity_sold"))
            .orderBy(F.col("total_sales").desc_nulls_last(), *_asc("state", "category")))


def top_products(top_products_analytics: DataFrame, k: int = 10) -> DataFrame:
    """The k mart rows with most revenue; not regrouped, so names can repeat."""
    order = [F.col("total_revenue").desc_nulls_last(), *_asc("product_id", "product_name", "category")]
    return top_k(top_products_analytics, order, k).select(
        "product_name", "category", "total_orders", "total_quantity_sold", "total_revenue")


def failed_payment_analysis(fact_payments: DataFrame) -> DataFrame:
    """Failed payments (status exactly 'FAILED') by method, gateway and reason."""
    keys = ["payment_method", "payment_gateway", "failure_reason"]
    return (fact_payments.filter(F.col("payment_status") == "FAILED")
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_failed_payments"),
                 F.sum("payment_amount").alias("failed_amount"))
            .orderBy(F.col("total_failed_payments").desc_nulls_last(), *_asc(*keys)))


def inventory_analysis(inventory_summary: DataFrame) -> DataFrame:
    """Every inventory mart row, lowest summed stock first."""
    return (inventory_summary
            .select("warehouse_name", "product_name", "stock_status", "total_current_stock", "average_current_stock")
            .orderBy(*_asc("total_current_stock", "warehouse_name", "product_name", "stock_status")))


def customer_behavior_analysis(customer_behavior_analytics: DataFrame, additive: bool = False) -> DataFrame:
    """Activity per type, device, browser and state, most active first.

    The measures count mart rows (so the two are equal); ``additive=True``
    sums the mart's counts instead.
    """
    keys = ["activity_type", "device_type", "browser", "state"]
    agg = F.sum if additive else F.count
    return (customer_behavior_analytics.groupBy(*keys)
            .agg(agg("total_activities").alias("total_activities"),
                 agg("total_sessions").alias("total_sessions"))
            .orderBy(F.col("total_activities").desc_nulls_last(), *_asc(*keys)))


def delivery_analysis(delivery_summary: DataFrame) -> DataFrame:
    """Delivery events and mean charges per status, partner and state."""
    keys = ["delivery_status", "delivery_partner", "state"]
    return (delivery_summary.groupBy(*keys)
            .agg(F.sum("total_delivery_events").alias("total_delivery_events"),
                 mean("average_delivery_charges").alias("avg_delivery_charges"))
            .orderBy(F.col("total_delivery_events").desc_nulls_last(), *_asc(*keys)))
