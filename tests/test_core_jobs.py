"""Silver, gold and report jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from shoplake import jobs
from shoplake.plans import reference_sql as R

from .compare import assert_same, duck

CLOCKED = [
    ("silver_orders", R.SILVER_ORDERS, "silver_processed_time"),
    ("silver_payments", R.SILVER_PAYMENTS, "silver_processed_time"),
    ("silver_inventory", R.SILVER_INVENTORY, "silver_processed_time"),
    ("silver_delivery", R.SILVER_DELIVERY, "silver_processed_time"),
    ("silver_cart", R.SILVER_CART, "silver_processed_time"),
    ("silver_customer_activity", R.SILVER_CUSTOMER_ACTIVITY, "silver_processed_time"),
    ("silver_product_views", R.SILVER_PRODUCT_VIEWS, "silver_processed_time"),
    ("dim_customer", R.DIM_CUSTOMER, "gold_processed_time"),
    ("dim_product", R.DIM_PRODUCT, "gold_processed_time"),
    ("dim_location", R.DIM_LOCATION, "gold_processed_time"),
    ("dim_payment", R.DIM_PAYMENT, "gold_processed_time"),
    ("dim_date", R.DIM_DATE, "gold_processed_time"),
    ("fact_orders", R.FACT_ORDERS, "gold_processed_time"),
    ("fact_payments", R.FACT_PAYMENTS, "gold_processed_time"),
    ("sales_summary", R.SALES_SUMMARY, "gold_processed_time"),
    ("top_products_analytics", R.TOP_PRODUCTS_ANALYTICS, "gold_processed_time"),
    ("inventory_summary", R.INVENTORY_SUMMARY, "gold_processed_time"),
    ("customer_behavior_analytics", R.CUSTOMER_BEHAVIOR_ANALYTICS, "gold_processed_time"),
    ("delivery_summary", R.DELIVERY_SUMMARY, "gold_processed_time"),
]

ORDERED_REPORTS = [
    ("kpi_summary", R.KPI_SUMMARY),
    ("revenue_trend", R.REVENUE_TREND),
    ("realtime_sales_analysis", R.REALTIME_SALES_ANALYSIS),
    ("top_products", R.TOP_PRODUCTS),
    ("failed_payment_analysis", R.FAILED_PAYMENT_ANALYSIS),
    ("inventory_analysis", R.INVENTORY_ANALYSIS),
    ("customer_behavior_analysis", R.CUSTOMER_BEHAVIOR_ANALYSIS),
    ("delivery_analysis", R.DELIVERY_ANALYSIS),
]


@pytest.mark.parametrize("name,sql,clock", CLOCKED, ids=[c[0] for c in CLOCKED])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_clocked_tables_match_reference(spark, request, which, name, sql, clock):
    tables = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, tables)
    assert df.select(clock).distinct().count() == 1
    assert_same(df, duck(tables), sql, drop=(clock,))


@pytest.mark.parametrize("name,sql", ORDERED_REPORTS, ids=[c[0] for c in ORDERED_REPORTS])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_reports_match_reference_in_order(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, tables)
    assert_same(df, duck(tables), sql, ordered=True)


def test_silver_jobs_report_rows_read_and_written(spark, sf001, caplog):
    with caplog.at_level("INFO", "shoplake"):
        written = jobs.silver_cart(spark, sf001).count()
    read = spark.read.parquet(f"{sf001}/cart_events.parquet").count()
    assert f"silver_cart: reads {read} rows" in caplog.text and f"silver_cart: wrote {written} rows" in caplog.text
