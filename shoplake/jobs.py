"""Runnable jobs: each takes a session and the bronze root, returns a DataFrame.

These are the units a scheduler runs.  A job
reads the bronze tables under ``root`` with their declared schemas, builds
its result with the plan modules, and, where the job owns a table, writes
it under a fresh run folder in the shared work folder before returning the
table as written.  Reports and analytics build the silver tables they need
inside the same plan, so the bronze scan happens once per job.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans import (attribution, bronze, clickstream, customers, gold, models, operations, pipeline, privacy,
                            publishing, quality, raw_files, reports, sales)
from shoplake.plans.silver import silver_for
from shoplake.session import apply_session_settings, new_run_dir, run_clock
from shoplake.schemas import BRONZE_TABLES, PIPELINE_SILVER_STREAMS, STREAMS
from shoplake.sources.lake import read_bronze, read_table, write_observed

log = logging.getLogger("shoplake")


def silver_frame(spark: SparkSession, root: str, stream: str, now: datetime | None = None) -> DataFrame:
    """The silver table of a stream as a lazy plan over its bronze table."""
    apply_session_settings(spark)
    return silver_for(stream, read_bronze(spark, root, stream), run_clock(now))


def _materialize(spark: SparkSession, df: DataFrame, job: str, layer: str) -> DataFrame:
    path = f"{new_run_dir(spark, job)}/{layer}/{job}"
    rows = write_observed(df, path)
    log.info("%s: wrote %d rows to %s", job, rows, path)
    return spark.read.parquet(path)


def _silver_job(spark: SparkSession, root: str, stream: str, job: str) -> DataFrame:
    log.info("%s: reads %d rows", job, read_bronze(spark, root, stream).count())  # answered from file footers
    return _materialize(spark, silver_frame(spark, root, stream), job, "silver")


# --- silver -----------------------------------------------------------------

def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean order events: ids and a positive total required, personal contact fields dropped."""
    return _silver_job(spark, root, "orders", "silver_orders")


def silver_payments(spark: SparkSession, root: str) -> DataFrame:
    """Clean payment events: payment, order and customer ids and a positive amount required."""
    return _silver_job(spark, root, "payments", "silver_payments")


def silver_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Clean inventory events: ids and stock required; zero and negative stock kept."""
    return _silver_job(spark, root, "inventory", "silver_inventory")


def silver_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Clean delivery events; the estimated delivery date is parsed too."""
    return _silver_job(spark, root, "delivery", "silver_delivery")


def silver_cart(spark: SparkSession, root: str) -> DataFrame:
    """Clean cart events: cart, customer and product ids required; no amount check."""
    return _silver_job(spark, root, "cart", "silver_cart")


def silver_customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Clean click-stream activity: activity id, customer and type required."""
    return _silver_job(spark, root, "customer_activity", "silver_customer_activity")


def silver_product_views(spark: SparkSession, root: str) -> DataFrame:
    """Clean product views into a silver table: view and product ids required."""
    return _silver_job(spark, root, "product_views", "silver_product_views")


# --- gold -------------------------------------------------------------------

def _gold_job(spark: SparkSession, root: str, stream: str, build, job: str) -> DataFrame:
    now = run_clock()
    return _materialize(spark, build(silver_frame(spark, root, stream, now), now), job, "gold")


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _gold_job(spark, root, "orders", gold.dim_customer, "dim_customer")


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _gold_job(spark, root, "orders", gold.dim_product, "dim_product")


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return _gold_job(spark, root, "orders", gold.dim_location, "dim_location")


def dim_payment(spark: SparkSession, root: str) -> DataFrame:
    return _gold_job(spark, root, "payments", gold.dim_payment, "dim_payment")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _gold_job(spark, root, "orders", gold.dim_date, "dim_date")


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return _gold_job(spark, root, "orders", gold.fact_orders, "fact_orders")


def fact_payments(spark: SparkSession, root: str) -> DataFrame:
    return _gold_job(spark, root, "payments", gold.fact_payments, "fact_payments")


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return _gold_job(spark, root, "orders", gold.sales_summary, "sales_summary")


def top_products_analytics(spark: SparkSession, root: str) -> DataFrame:
    return _gold_job(spark, root, "orders", gold.top_products_analytics, "top_products_analytics")


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    return _gold_job(spark, root, "inventory", gold.inventory_summary, "inventory_summary")


def customer_behavior_analytics(spark: SparkSession, root: str) -> DataFrame:
    return _gold_job(spark, root, "customer_activity", gold.customer_behavior_analytics,
                     "customer_behavior_analytics")


def delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    return _gold_job(spark, root, "delivery", gold.delivery_summary, "delivery_summary")


# --- reports ------------------------------------------------------------------

def _mart(spark: SparkSession, root: str, stream: str, build) -> DataFrame:
    now = run_clock()
    return build(silver_frame(spark, root, stream, now), now)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_summary(_mart(spark, root, "orders", gold.sales_summary))


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_trend(_mart(spark, root, "orders", gold.sales_summary))


def realtime_sales_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.realtime_sales_analysis(_mart(spark, root, "orders", gold.sales_summary))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products(_mart(spark, root, "orders", gold.top_products_analytics))


def failed_payment_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.failed_payment_analysis(_mart(spark, root, "payments", gold.fact_payments))


def inventory_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.inventory_analysis(_mart(spark, root, "inventory", gold.inventory_summary))


def customer_behavior_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_behavior_analysis(
        _mart(spark, root, "customer_activity", gold.customer_behavior_analytics))


def delivery_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_analysis(_mart(spark, root, "delivery", gold.delivery_summary))


# --- analytics -----------------------------------------------------------------

def _silvers(spark: SparkSession, root: str, *streams: str) -> list[DataFrame]:
    now = run_clock()
    return [silver_frame(spark, root, s, now) for s in streams]


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_lifetime_value(*_silvers(spark, root, "orders"))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_segments(*_silvers(spark, root, "orders"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_cohort_retention(*_silvers(spark, root, "orders"))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_purchase_rate(*_silvers(spark, root, "orders"))


def top_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return customers.top_customers_by_state(*_silvers(spark, root, "orders"))


def customer_identity_links(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_identity_links(*_silvers(spark, root, "orders", "payments", "delivery"))


def dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    return customers.dim_customer_history(*_silvers(spark, root, "orders"))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One profile per customer from all event streams."""
    return customers.customer_360(
        *_silvers(spark, root, "orders", "payments", "delivery", "cart", "customer_activity", "product_views"))


def shared_ip_accounts(spark: SparkSession, root: str) -> DataFrame:
    return sales.shared_ip_accounts(*_silvers(spark, root, "payments"))


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_category_month(*_silvers(spark, root, "orders"))


def running_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.running_daily_revenue(*_silvers(spark, root, "orders"))


def revenue_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_anomaly_days(*_silvers(spark, root, "orders"))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products_per_category(*_silvers(spark, root, "orders"))


def order_status_latest(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_status_latest(*_silvers(spark, root, "orders"))


def order_line_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_line_totals(*_silvers(spark, root, "orders"))


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_payment_reconciliation(*_silvers(spark, root, "orders", "payments"))


def payment_success_rates(spark: SparkSession, root: str) -> DataFrame:
    return sales.payment_success_rates(*_silvers(spark, root, "payments"))


def failed_payment_recovery(spark: SparkSession, root: str) -> DataFrame:
    return sales.failed_payment_recovery(*_silvers(spark, root, "payments"))


def refund_return_rates(spark: SparkSession, root: str) -> DataFrame:
    return sales.refund_return_rates(*_silvers(spark, root, "orders", "payments"))


def dim_product_price_history(spark: SparkSession, root: str) -> DataFrame:
    return sales.dim_product_price_history(*_silvers(spark, root, "orders"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sales.approx_order_value_quantiles(*_silvers(spark, root, "orders"))


def inventory_stock_status(spark: SparkSession, root: str) -> DataFrame:
    return operations.inventory_stock_status(*_silvers(spark, root, "inventory"))


def inventory_stock_on_hand(spark: SparkSession, root: str) -> DataFrame:
    return operations.inventory_stock_on_hand(*_silvers(spark, root, "inventory"))


def stock_continuity_breaks(spark: SparkSession, root: str) -> DataFrame:
    return operations.stock_continuity_breaks(*_silvers(spark, root, "inventory"))


def inventory_movement_daily(spark: SparkSession, root: str) -> DataFrame:
    return operations.inventory_movement_daily(*_silvers(spark, root, "inventory"))


def inventory_snapshot_daily(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily stock snapshots, one folder per day."""
    path = f"{new_run_dir(spark, 'inventory_snapshot_daily')}/gold/inventory_snapshot_daily"
    snapshots = operations.inventory_snapshot_daily(*_silvers(spark, root, "inventory"))
    snapshots.hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date").parquet(path)
    return spark.read.schema(snapshots.schema).parquet(path).select(*snapshots.columns)


def delivery_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return operations.delivery_lead_times(*_silvers(spark, root, "delivery"))


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    return operations.delivery_performance(*_silvers(spark, root, "delivery"))


def delivery_estimates(spark: SparkSession, root: str) -> DataFrame:
    """When shipments under way should arrive, judged by earlier ones."""
    return operations.delivery_estimates(*_silvers(spark, root, "delivery"))


def order_fulfillment_times(spark: SparkSession, root: str) -> DataFrame:
    return operations.order_fulfillment_times(*_silvers(spark, root, "orders", "delivery"))


def delivery_status_latest(spark: SparkSession, root: str) -> DataFrame:
    return operations.delivery_status_latest(*_silvers(spark, root, "delivery"))


def search_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.search_keyword_counts(*_silvers(spark, root, "customer_activity"))


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.cart_abandonment(*_silvers(spark, root, "cart"))


def cart_recovery_list(spark: SparkSession, root: str) -> DataFrame:
    """What abandoned carts still hold, and whom to remind."""
    return clickstream.cart_recovery_list(*_silvers(spark, root, "cart"))


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.conversion_funnel(*_silvers(spark, root, "product_views", "cart", "orders"))


def product_view_stats(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.product_view_stats(*_silvers(spark, root, "product_views"))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.session_summary(*_silvers(spark, root, "customer_activity", "product_views", "cart"))


def sessionize_activity(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.sessionize_activity(*_silvers(spark, root, "customer_activity"))


def hourly_activity_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.hourly_activity_heatmap(*_silvers(spark, root, "customer_activity"))


def view_to_order_conversion(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.view_to_order_conversion(*_silvers(spark, root, "product_views", "orders"))


def referrer_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per outside site that sent the customers."""
    return attribution.referrer_attribution(*_silvers(spark, root, "orders", "customer_activity"))


def product_copurchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.product_copurchase_pairs(*_silvers(spark, root, "cart"))


def distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.distinct_customers_daily(
        *_silvers(spark, root, "orders", "product_views", "cart", "customer_activity"))


def approx_distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.approx_distinct_customers_daily(
        *_silvers(spark, root, "orders", "product_views", "cart", "customer_activity"))


def approx_top_viewed_products(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.approx_top_viewed_products(*_silvers(spark, root, "product_views"))


# --- raw and bronze -------------------------------------------------------------

def _landed(spark: SparkSession, root: str) -> DataFrame:
    apply_session_settings(spark)
    return read_table(spark, root, "landed_files")


def bronze_ingest_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse landed files into bronze events and write them by stream and date."""
    now = run_clock()
    events = bronze.bronze_events(_landed(spark, root), now)
    target = f"{new_run_dir(spark, 'bronze_ingest_files')}/bronze"
    bronze.write_bronze(events, target)
    return bronze.read_bronze_events(spark, target)


def silver_from_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Ingest landed files and build all seven silver tables from them; bronze events in and rows out per table."""
    now = run_clock()
    target = new_run_dir(spark, "silver_from_landed_files")
    bronze.write_bronze(bronze.bronze_events(_landed(spark, root), now), f"{target}/bronze")
    events = bronze.read_bronze_events(spark, f"{target}/bronze").checkpoint()
    read = {r["stream"]: r["count"] for r in events.groupBy("stream").count().collect()}
    counts = []
    for stream in STREAMS:
        table = f"silver_{stream}"
        rows = write_observed(silver_for(stream, bronze.typed_events(events, stream), now), f"{target}/silver/{table}")
        counts.append(pipeline.StepCount(table, read.get(stream, 0), rows))
    return pipeline.step_counts_frame(spark, counts)


def compact_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed files into few large ones by stream and date; what was merged, per stream and date."""
    landed, target = _landed(spark, root), new_run_dir(spark, "compact_raw_files")
    raw_files.merge_landed_files(spark, landed, target)
    return raw_files.merge_report(landed, *raw_files.merged_files(spark, target))


def bronze_ingest_log(spark: SparkSession, root: str) -> DataFrame:
    return bronze.bronze_ingest_log(_landed(spark, root))


def discover_schema(spark: SparkSession, root: str) -> DataFrame:
    return bronze.discover_schema(_landed(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return bronze.schema_drift_report(_landed(spark, root))


def export_raw_json(spark: SparkSession, root: str) -> DataFrame:
    """Land all seven bronze tables as JSON Lines under raw/<stream>/date=<day>/."""
    apply_session_settings(spark)
    tables = {stream: read_bronze(spark, root, stream) for stream in STREAMS}
    return bronze.export_raw_json(spark, tables, f"{new_run_dir(spark, 'export_raw_json')}/raw")


# --- data quality -------------------------------------------------------------------

def _bronze_tables(spark: SparkSession, root: str, streams) -> dict[str, DataFrame]:
    apply_session_settings(spark)
    return {s: read_bronze(spark, root, s) for s in streams}


def rejected_events(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of every bronze row the six silver jobs drop, with the reason."""
    rejected = quality.rejected_events(_bronze_tables(spark, root, PIPELINE_SILVER_STREAMS))
    return _materialize(spark, rejected, "rejected_events", "quarantine")


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_report(_bronze_tables(spark, root, STREAMS))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_report(_bronze_tables(spark, root, STREAMS))


def erase_inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite all tables about customers without the personal data of those inactive for 90 days."""
    tables = {BRONZE_TABLES[s]: df for s, df in _bronze_tables(spark, root, STREAMS).items() if s != "inventory"}
    return privacy.erase_inactive_customers(spark, tables, new_run_dir(spark, "erase_inactive_customers"))


def enum_value_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.enum_value_audit(_bronze_tables(spark, root, PIPELINE_SILVER_STREAMS))


# --- whole-lake refresh ---------------------------------------------------------------

def refresh_lake(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every silver and gold table in one run; rows in and out per table."""
    counts = pipeline.refresh_lake(spark, root, new_run_dir(spark, "refresh_lake"))
    return pipeline.step_counts_frame(spark, counts)


def reports_from_gold(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the lake, then publish all reports from its stored gold tables; rows and control total of each."""
    lake = new_run_dir(spark, "reports_from_gold")
    pipeline.refresh_lake(spark, root, lake)
    return publishing.publish_reports(spark, f"{lake}/gold", f"{lake}/reports")


# --- learned models ---------------------------------------------------------------------

def payment_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability of June payment attempts from a model trained on earlier ones."""
    model_path = f"{new_run_dir(spark, 'payment_failure_model')}/model"
    return models.payment_failure_model(*_silvers(spark, root, "payments"), model_path=model_path)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_segments(*_silvers(spark, root, "orders", "customer_activity", "product_views"))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return models.product_recommendations(*_silvers(spark, root, "product_views", "cart", "orders"))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.demand_forecast(*_silvers(spark, root, "orders"))
