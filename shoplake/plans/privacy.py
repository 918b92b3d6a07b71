"""Erase the personal data of customers who have been inactive for long, keeping their events for reporting."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.times import parse_event_time
from shoplake.session import apply_session_settings, run_together
from shoplake.sources.editions import name_current, next_edition

PERSONAL = ["customer_name", "email", "phone_number", "shipping_address", "pincode", "ip_address"]


def inactive_customers(tables: dict[str, DataFrame], days: int = 90) -> DataFrame:
    """Customers whose latest event lies more than ``days`` before the latest of all events.

    Customers without a readable event time count as active.
    """
    latest = reduce(DataFrame.unionByName, [
        df.groupBy("customer_id").agg(F.max(parse_event_time("event_time")).alias("latest")) for df in tables.values()])
    latest = latest.groupBy("customer_id").agg(F.max("latest").alias("latest"))
    end = latest.agg(F.max("latest")).first()[0]
    limit = F.lit(end).cast("timestamp") - F.make_dt_interval(F.lit(days))
    return latest.filter(F.col("customer_id").isNotNull() & (F.col("latest") < limit)).select("customer_id")


def _marked(df: DataFrame, inactive: DataFrame) -> DataFrame:
    """Add whether a row's customer is inactive; guests, who have no id, are dealt out by event instead of meeting in one task."""
    key = F.coalesce("customer_id", F.concat(F.lit("\0"), F.xxhash64("event_id", "event_time").cast("string")))
    gone = inactive.select(F.col("customer_id").alias("_gone"))
    return df.join(gone, key == F.col("_gone"), "left").withColumn("_gone", F.col("_gone").isNotNull())


def _holds_personal(df: DataFrame) -> Column:
    return reduce(Column.__or__, [F.col(c).isNotNull() for c in PERSONAL if c in df.columns], F.lit(False))


def erase_inactive_customers(spark: SparkSession, tables: dict[str, DataFrame], target: str, days: int = 90) -> DataFrame:
    """Write all tables anew without the personal data of inactive customers, and switch to them together.

    Returns one row per table: table_name, rows, erased_rows, erased_customers, and personal_rows, the rows
    that still hold personal data.  ``target`` keeps editions of the tables.
    """
    apply_session_settings(spark)
    folder = next_edition(spark, target)
    inactive_customers(tables, days).write.mode("overwrite").parquet(f"{folder}/inactive_customers")
    inactive = spark.read.schema("customer_id STRING").parquet(f"{folder}/inactive_customers")

    def erase(name: str, df: DataFrame) -> tuple:
        columns = [F.when(~F.col("_gone"), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in df.columns]
        _marked(df, inactive).select(*columns).write.mode("overwrite").parquet(f"{folder}/{name}")
        written = _marked(spark.read.schema(df.schema).parquet(f"{folder}/{name}"), inactive)
        return name, *written.agg(F.count("*"), F.count_if("_gone"), F.count_distinct(F.when(F.col("_gone"), F.col("customer_id"))),
                                  F.count_if(_holds_personal(df))).first()

    report = run_together([partial(erase, *table) for table in tables.items()])
    name_current(spark, target, folder)
    return spark.createDataFrame(report, "table_name string, rows bigint, erased_rows bigint, erased_customers bigint, personal_rows bigint")
