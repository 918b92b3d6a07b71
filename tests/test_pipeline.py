"""The whole-lake refresh: counts, registered tables, idempotent re-runs."""

from __future__ import annotations

import uuid

from shoplake import jobs
from shoplake.plans import pipeline
from shoplake.session import shared_work_dir


def test_refresh_counts_and_rerun(spark, sf01):
    lake = f"{shared_work_dir(spark)}/lake-{uuid.uuid4().hex[:8]}"
    first = pipeline.refresh_lake(spark, sf01, lake)
    names = [c.table_name for c in first]
    assert names[:6] == ["silver_orders", "silver_payments", "silver_inventory", "silver_delivery",
                         "silver_cart", "silver_customer_activity"]
    assert len(names) == 18
    by_name = {c.table_name: c for c in first}
    assert by_name["silver_orders"].rows_out == jobs.silver_orders(spark, sf01).count()
    assert by_name["sales_summary"].rows_in == by_name["silver_orders"].rows_out
    assert by_name["sales_summary"].rows_out == spark.table("sales_summary").count()
    stamps = spark.sql("SELECT DISTINCT silver_processed_time FROM silver_orders").count()
    assert stamps == 1
    second = pipeline.refresh_lake(spark, sf01, lake)
    assert [(c.table_name, c.rows_in, c.rows_out) for c in second] == \
        [(c.table_name, c.rows_in, c.rows_out) for c in first]
    assert spark.table("fact_orders").count() == by_name["fact_orders"].rows_out
