"""Which outside sites send customers that order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.times import seconds_between
from shoplake.operators.asof import join_latest

SHOP_HOST = "www.shop.example"


def url_host(url: str) -> Column:
    """The host that a URL names, in lower case, or null."""
    return F.nullif(F.lower(F.regexp_extract(url, r"//([^/?#:]*)", 1)), F.lit(""))


def referrer_attribution(orders: DataFrame, activity: DataFrame, own_host: str = SHOP_HOST) -> DataFrame:
    """Orders and revenue per outside site that last sent the customer before the order.

    An order counts once, at the time of its first event, with the amount of its latest one.  Orders of
    customers that no site sent before are under the null host.
    """
    latest = F.struct("event_time", "bronze_processed_time", "event_id")
    bought = (orders.filter("event_time is not null").groupBy("customer_id", "order_id")
              .agg(F.min("event_time").alias("order_time"), F.max_by("total_amount", latest).alias("amount")))
    referrals = (activity.select("customer_id", "event_id", "event_time", url_host("referrer_url").alias("host"))
                 .filter(F.col("host") != own_host))
    credited = join_latest(bought, referrals, "customer_id", "order_time", "event_time", tie=["event_id"], match="referral")
    hours = seconds_between("order_time", "referral.event_time") / 3600
    return (credited.groupBy(F.col("referral.host").alias("referrer_host"))
            .agg(F.count("*").alias("orders"), F.count_distinct("customer_id").alias("customers"),
                 F.sum("amount").cast("decimal(28,2)").alias("revenue"), F.avg(hours).alias("avg_hours")))
