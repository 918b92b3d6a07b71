"""Publish the reports from stored gold tables.

Each report reads one gold table and becomes a table of its own.  A log row per
report holds its row count and a control total, by which reports over the same
mart can be checked against each other and against earlier runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import reports
from shoplake.session import apply_session_settings, run_together


class Report(NamedTuple):
    build: Callable[[DataFrame], DataFrame]
    mart: str
    #: the column that the control total adds up
    measure: str


REPORTS = {
    "kpi_summary": Report(reports.kpi_summary, "sales_summary", "total_revenue"),
    "revenue_trend": Report(reports.revenue_trend, "sales_summary", "daily_revenue"),
    "realtime_sales_analysis": Report(reports.realtime_sales_analysis, "sales_summary", "total_sales"),
    "top_products": Report(reports.top_products, "top_products_analytics", "total_revenue"),
    "failed_payment_analysis": Report(reports.failed_payment_analysis, "fact_payments", "failed_amount"),
    "inventory_analysis": Report(reports.inventory_analysis, "inventory_summary", "total_current_stock"),
    "customer_behavior_analysis": Report(reports.customer_behavior_analysis, "customer_behavior_analytics", "total_activities"),
    "delivery_analysis": Report(reports.delivery_analysis, "delivery_summary", "total_delivery_events"),
}


def publish_reports(spark: SparkSession, gold: str, target: str) -> DataFrame:
    """Write every report of the gold tables under ``gold`` to ``target``, replacing earlier ones.

    Returns one row per report: report, mart, rows and control_total (null without a value to add).
    """
    apply_session_settings(spark)

    def publish(name: str, report: Report) -> tuple:
        report.build(spark.read.parquet(f"{gold}/{report.mart}")).write.mode("overwrite").parquet(f"{target}/{name}")
        total = F.sum(report.measure).cast("decimal(38,2)")
        return name, report.mart, *spark.read.parquet(f"{target}/{name}").agg(F.count("*"), total).first()

    log = run_together([partial(publish, *entry) for entry in REPORTS.items()])
    return spark.createDataFrame(log, "report string, mart string, rows bigint, control_total decimal(38,2)")
