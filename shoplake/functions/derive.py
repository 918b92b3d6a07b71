"""Business rules the producers apply when creating events, as columns.

They derive a value from an event's other fields, so recorded values can be
checked against the rule (discounts, stale statuses, drifted keywords).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_total(quantity: str = "quantity", price: str = "price") -> Column:
    """quantity x price, exact to two decimals (decimal(38,2)); null if either is null."""
    return (F.col(quantity).cast("decimal(20,0)") * F.col(price)).cast("decimal(38,2)")


def derive_line_total(df: DataFrame, name: str = "line_total") -> DataFrame:
    return df.withColumn(name, line_total())


def stock_status(current: str = "current_stock", reorder: str = "reorder_level") -> Column:
    """LOW_STOCK when stock is at or below the reorder level, AVAILABLE above it."""
    cur, lvl = F.col(current), F.col(reorder)
    return F.when(cur <= lvl, F.lit("LOW_STOCK")).when(cur > lvl, F.lit("AVAILABLE"))


def derive_stock_status(df: DataFrame, name: str = "derived_status") -> DataFrame:
    return df.withColumn(name, stock_status())


def derive_estimated_delivery(df: DataFrame, lead_days: str, time_col: str = "event_time",
                              name: str = "estimated_delivery_date") -> DataFrame:
    """Event time plus a lead time in days taken from a column."""
    return df.withColumn(name, F.col(time_col) + F.make_dt_interval(F.col(lead_days)))


def derive_search_keyword(df: DataFrame, name: str = "search_keyword") -> DataFrame:
    """Keep the keyword only on SEARCH actions; other actions carry none."""
    return df.withColumn(name, F.when(F.col("activity_type") == "SEARCH", F.col("search_keyword")))


def equal_or_null(a: Column, b: Column) -> Column:
    """True when equal, false when different, null when either is null."""
    return F.when(a.isNotNull() & b.isNotNull(), a == b)
