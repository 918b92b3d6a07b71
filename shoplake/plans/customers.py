"""Customer analytics over silver orders (and payments and deliveries).

Lifetime value, RFM scores, cohorts, repeat rates, per-state leaders,
identity resolution and attribute history.  Revenue counts every order
event, as the sales mart does, so figures reconcile with the marts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.text import norm_upper, normalise_email, normalise_phone
from shoplake.functions.times import month_start
from shoplake.operators.graph import connected_components
from shoplake.operators.ranking import global_rank
from shoplake.operators.rows import ratio, top_k_per_group
from shoplake.operators.versions import change_runs, versions_of_runs
from shoplake.session import shared_work_dir


def _priced_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("event_time").isNotNull() & F.col("total_amount").isNotNull())


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Orders, events, revenue, first and last order time per customer."""
    return (_priced_orders(orders).groupBy("customer_id")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("events"),
                 F.sum("total_amount").alias("revenue"),
                 F.min("event_time").alias("first_order_time"),
                 F.max("event_time").alias("last_order_time"))
            .withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders")))
            .select("customer_id", "orders", "events", "revenue", "first_order_time", "last_order_time",
                    "avg_order_value"))


def rfm_segments(orders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer.

    Each score ranks all n customers (ties by customer id) and maps rank r
    to ``floor(5 (r - 1) / n) + 1``.  Ranks come from a distributed range
    sort, never a single-partition window.
    """
    priced = _priced_orders(orders)
    spark = orders.sparkSession
    shared_work_dir(spark)
    # The reference time is one scalar; fetching it keeps the plan free of a cross join.
    reference = priced.agg(F.max("event_time")).first()[0]
    per_customer = (priced.groupBy("customer_id")
                    .agg(F.max("event_time").alias("_last"),
                         F.countDistinct("order_id").alias("frequency"),
                         F.sum("total_amount").alias("monetary")))
    recency_us = F.unix_micros(F.lit(reference).cast("timestamp")) - F.unix_micros("_last")
    base = (per_customer
            .withColumn("recency_days", F.floor(recency_us / F.lit(86_400_000_000)).cast("int"))
            .drop("_last")
            .checkpoint(eager=True))
    n = base.count()
    cid = F.col("customer_id").asc_nulls_first()
    scored = base
    for score, order in (("r_score", [F.col("recency_days").desc_nulls_last(), cid]),
                         ("f_score", [F.col("frequency").asc_nulls_first(), cid]),
                         ("m_score", [F.col("monetary").asc_nulls_first(), cid])):
        ranked = global_rank(scored, order, rank_col="_r")
        scored = ranked.withColumn(score, (F.floor(F.lit(5) * (F.col("_r") - 1) / F.lit(n)) + 1).cast("int")).drop("_r")
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int").alias("rfm"))


def _customer_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with the customer's first month."""
    pairs = (orders.filter(F.col("event_time").isNotNull())
             .select("customer_id", month_start("event_time").alias("month")).distinct())
    return pairs.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again k months later."""
    pairs = _customer_months(orders).withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int"))
    counts = pairs.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.filter(F.col("month_offset") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "customers", "cohort_size",
                    ratio(F.col("customers"), F.col("cohort_size")).alias("retention")))


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Share of each month's ordering customers who ordered in an earlier month."""
    pairs = _customer_months(orders)
    return (pairs.groupBy("month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("month") > F.col("cohort_month"), 1)).alias("returning"))
            .withColumn("repeat_rate", ratio(F.col("returning"), F.col("customers"))))


def top_customers_by_state(orders: DataFrame, k: int = 5) -> DataFrame:
    per = (orders.filter(F.col("state").isNotNull() & F.col("total_amount").isNotNull())
           .groupBy("state", "customer_id")
           .agg(F.sum("total_amount").alias("revenue"), F.countDistinct("order_id").alias("orders")))
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_first()]
    return (top_k_per_group(per, ["state"], order, k, rank_col="rank")
            .select("state", F.col("rank").cast("int"), "customer_id", "revenue", "orders"))


def customer_identity_links(orders: DataFrame, payments: DataFrame, delivery: DataFrame) -> DataFrame:
    """Group customer ids sharing a normalised email or phone, transitively."""
    emails = [df.select("customer_id", F.concat(F.lit("e:"), normalise_email("email")).alias("token"))
              for df in (orders, payments)]
    phones = [delivery.select("customer_id", F.concat(F.lit("p:"), normalise_phone("phone_number")).alias("token"))]
    tagged = emails[0].unionByName(emails[1]).unionByName(phones[0]).filter(F.col("customer_id").isNotNull())
    nodes = tagged.select(F.col("customer_id").alias("node")).distinct()
    edges = tagged.filter(F.col("token").isNotNull()).select(F.col("customer_id").alias("node"), "token").distinct()
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (components.join(sizes, "component")
            .select(F.col("node").alias("customer_id"), F.col("component").alias("identity_id"), "group_size"))


CUSTOMER_ATTRIBUTES = ["customer_name", "email", "city", "state", "country", "is_prime_customer"]


def customer_runs(orders: DataFrame) -> DataFrame:
    """Runs of equal attributes per customer and day, from which the history is put together."""
    rows = orders.filter(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    return change_runs(rows, "customer_id", ["event_time", "bronze_processed_time", "event_id"], CUSTOMER_ATTRIBUTES)


def dim_customer_history(orders: DataFrame) -> DataFrame:
    """Type 2 history of customer attributes with validity periods."""
    return history_of_runs(customer_runs(orders))


def history_of_runs(runs: DataFrame) -> DataFrame:
    """The customer history from its runs, be they stored or just built."""
    versions = versions_of_runs(runs, "customer_id")
    return versions.select("customer_id", "version", *CUSTOMER_ATTRIBUTES, "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def customer_360(orders: DataFrame, payments: DataFrame, delivery: DataFrame, cart: DataFrame, activity: DataFrame,
                 views: DataFrame) -> DataFrame:
    """One profile per customer from all event streams.

    Every stream is summed up per customer first; the sums, not the events, are then put together.
    """
    def known(rows: DataFrame) -> DataFrame:
        return rows.filter("customer_id is not null")

    def counted(rows: DataFrame, name: str, which: Column) -> DataFrame:
        return known(rows).groupBy("customer_id").agg(F.count_if(which).alias(name), F.min("event_time").alias("first_seen"),
                                                      F.max("event_time").alias("last_seen"))

    latest = F.struct("event_time", "bronze_processed_time", "event_id")
    bought = (known(orders).groupBy("customer_id", "order_id")
              .agg(F.max_by("total_amount", latest).alias("amount"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))
              .groupBy("customer_id").agg(F.count("order_id").alias("orders"), F.sum("amount").alias("revenue"),
                                          F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
    returned = known(delivery).groupBy("customer_id", "delivery_id").agg(
        F.max(norm_upper("delivery_status") == "RETURNED").alias("returned"), F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    returned = returned.groupBy("customer_id").agg(
        F.count_if(F.col("returned") & F.col("delivery_id").isNotNull()).alias("returned_shipments"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    sessions = reduce(DataFrame.unionByName, [known(df).select("customer_id", "session_id").distinct() for df in (cart, activity, views)])
    sessions = sessions.distinct().groupBy("customer_id").agg(F.count("session_id").alias("sessions"))
    viewed = known(views).filter("category is not null").groupBy("customer_id", "category").count()
    # Of equally frequent categories the smallest text counts, so the order is by falling count.
    favourite = viewed.groupBy("customer_id").agg(F.min(F.struct(-F.col("count"), F.col("category").alias("name"))).alias("top"))
    parts = [bought, returned, sessions, favourite.select("customer_id", F.col("top.name").alias("top_category")),
             counted(payments, "failed_payments", norm_upper("payment_status") == "FAILED"),
             counted(cart, "cart_adds", norm_upper("cart_action") == "ADD_TO_CART"),
             counted(activity, "searches", norm_upper("activity_type") == "SEARCH"),
             counted(views, "views", F.lit(True))]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("customer_id")
    total = lambda name, kind="long": F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    return together.agg(
        total("orders"), total("revenue", "decimal(28,2)"), total("failed_payments"), total("returned_shipments"), total("cart_adds"),
        total("searches"), total("views"), total("sessions"), F.max("top_category").alias("top_category"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
