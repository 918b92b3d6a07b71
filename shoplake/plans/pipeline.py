"""One refresh of the whole lake: silver from bronze, then gold from the new silver.

Everything runs in one Spark application with one processing time.  Each
table is overwritten, so a second run on the same input gives the same
tables (only the stamps may change).  Row counts in and out of each step
come from Parquet footers (bronze and silver inputs are Parquet tables), so
no table is scanned twice just to count it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans import gold
from shoplake.plans.silver import silver_for
from shoplake.schemas import PIPELINE_SILVER_STREAMS, SILVER_SPECS
from shoplake.session import apply_session_settings, run_clock, run_together
from shoplake.sources.lake import read_bronze, register_layer, sink_parquet_overwrite

# Gold tables in build order: (name, silver table read, builder).
GOLD_TABLES = [
    ("dim_customer", "silver_orders", gold.dim_customer),
    ("dim_product", "silver_orders", gold.dim_product),
    ("dim_location", "silver_orders", gold.dim_location),
    ("dim_payment", "silver_payments", gold.dim_payment),
    ("dim_date", "silver_orders", gold.dim_date),
    ("fact_orders", "silver_orders", gold.fact_orders),
    ("fact_payments", "silver_payments", gold.fact_payments),
    ("sales_summary", "silver_orders", gold.sales_summary),
    ("top_products_analytics", "silver_orders", gold.top_products_analytics),
    ("inventory_summary", "silver_inventory", gold.inventory_summary),
    ("customer_behavior_analytics", "silver_customer_activity", gold.customer_behavior_analytics),
    ("delivery_summary", "silver_delivery", gold.delivery_summary),
]


@dataclass
class StepCount:
    table_name: str
    rows_in: int
    rows_out: int


def _write_counted(source: DataFrame, result_of, path: str) -> tuple[int, int]:
    """Write ``result_of(source)`` to ``path``; return rows read and written.

    Both counts come from Parquet: a bare count of a Parquet table is
    answered from file footers, so neither side is scanned again.
    """
    sink_parquet_overwrite(result_of(source), path)
    spark = source.sparkSession
    return source.count(), spark.read.parquet(path).count()


def refresh_lake(spark: SparkSession, bronze_root: str, lake_root: str,
                 now: datetime | None = None) -> list[StepCount]:
    """Rebuild silver then gold under ``lake_root`` and register every table.

    Silver tables go to ``<lake_root>/silver/<name>``, gold tables to
    ``<lake_root>/gold/<name>``; each is then a temp view of that name.
    """
    apply_session_settings(spark)
    clock = run_clock(now)
    lake = lake_root.rstrip("/")

    def build_silver(stream: str) -> StepCount:
        name = SILVER_SPECS[stream].job
        return StepCount(name, *_write_counted(read_bronze(spark, bronze_root, stream), lambda df: silver_for(stream, df, clock),
                                               f"{lake}/silver/{name}"))

    def build_gold(name: str, source: str, build) -> StepCount:
        silver = spark.read.parquet(f"{lake}/silver/{source}")
        return StepCount(name, *_write_counted(silver, lambda df: build(df, clock), f"{lake}/gold/{name}"))

    # Tables of a layer don't depend on each other.
    silver = run_together([partial(build_silver, stream) for stream in PIPELINE_SILVER_STREAMS])
    gold_tables = run_together([partial(build_gold, *table) for table in GOLD_TABLES])
    for layer, counts in (("silver", silver), ("gold", gold_tables)):
        register_layer(spark, f"{lake}/{layer}", [c.table_name for c in counts])
    return [*silver, *gold_tables]


def step_counts_frame(spark: SparkSession, counts: list[StepCount]) -> DataFrame:
    """The refresh's row counts as a DataFrame (one row per table built)."""
    return spark.createDataFrame([(c.table_name, c.rows_in, c.rows_out) for c in counts],
                                 "table_name string, rows_in bigint, rows_out bigint")
