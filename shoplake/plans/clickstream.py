"""Browsing, cart and conversion analytics over activity, views, carts and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.derive import line_total
from shoplake.functions.text import norm_upper, normalise_keyword
from shoplake.functions.times import event_date, whole_seconds_between
from shoplake.operators.rows import mean, ratio, top_k
from shoplake.operators.sessions import gap_sessions


def search_keyword_counts(activity: DataFrame) -> DataFrame:
    """Searches per normalised keyword, from SEARCH actions only."""
    searches = (activity.filter(F.col("activity_type") == "SEARCH")
                .withColumn("keyword", normalise_keyword("search_keyword"))
                .filter(F.col("keyword").isNotNull()))
    return (searches.groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.countDistinct("session_id").alias("sessions")))


def cart_abandonment(cart: DataFrame) -> DataFrame:
    """Carts per day and device that reached checkout, were abandoned, or stayed open."""
    action = norm_upper("cart_action")
    carts = (cart.filter(F.col("event_time").isNotNull()).groupBy("cart_id")
             .agg(F.min("event_time").alias("_first"),
                  F.min_by("device_type", F.struct("event_time", "event_id")).alias("device_type"),
                  F.coalesce(F.max((action == "CHECKOUT_INITIATED").cast("int")), F.lit(0)).alias("_checkout"),
                  F.coalesce(F.max((action == "CART_ABANDONED").cast("int")), F.lit(0)).alias("_abandon")))
    checked = F.col("_checkout") == 1
    abandoned = (F.col("_abandon") == 1) & ~checked
    return (carts.groupBy(F.to_date("_first").alias("cart_date"), "device_type")
            .agg(F.count(F.lit(1)).alias("carts"),
                 F.count(F.when(checked, 1)).alias("checked_out"),
                 F.count(F.when(abandoned, 1)).alias("abandoned"),
                 F.count(F.when(~checked & ~abandoned, 1)).alias("open"))
            .withColumn("abandonment_rate", ratio(F.col("abandoned"), F.col("carts"))))


def conversion_funnel(views: DataFrame, cart: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct customers per day who viewed, added to cart, started checkout and ordered."""
    def steps(df: DataFrame, step) -> DataFrame:
        return (df.filter(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
                .select(event_date("event_time").alias("day"), "customer_id", step.alias("step")))
    action = norm_upper("cart_action")
    cart_step = (F.when(action == "ADD_TO_CART", "carted")
                 .when(action == "CHECKOUT_INITIATED", "checkout").otherwise("other"))
    union = (steps(views, F.lit("viewed")).unionByName(steps(cart, cart_step))
             .unionByName(steps(orders, F.lit("ordered"))).distinct())
    def customers_at(step: str):
        return F.count(F.when(F.col("step") == step, 1))
    return (union.groupBy("day")
            .agg(customers_at("viewed").alias("viewers"), customers_at("carted").alias("carted"),
                 customers_at("checkout").alias("checkout"), customers_at("ordered").alias("ordered")))


def product_view_stats(views: DataFrame) -> DataFrame:
    duration = F.col("view_duration_seconds")
    return (views.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.countDistinct("session_id").alias("sessions"),
                 F.countDistinct("customer_id").alias("customers"),
                 mean(F.when(duration >= 0, duration)).alias("avg_duration_seconds")))


def session_summary(activity: DataFrame, views: DataFrame, cart: DataFrame) -> DataFrame:
    """One row per supplied session id across activity, view and cart events."""
    def tagged(df: DataFrame, source: str, product, checkout) -> DataFrame:
        return (df.filter(F.col("session_id").isNotNull() & F.col("event_time").isNotNull())
                .select("session_id", "customer_id", "event_time", F.lit(source).alias("_src"),
                        product.alias("_product"), checkout.alias("_checkout")))
    none = F.lit(None).cast("string")
    rows = (tagged(activity, "activity", none, F.lit(False))
            .unionByName(tagged(views, "view", F.col("product_id"), F.lit(False)))
            .unionByName(tagged(cart, "cart", none, norm_upper("cart_action") == "CHECKOUT_INITIATED")))
    src = F.col("_src")
    return (rows.groupBy("session_id")
            .agg(F.min("customer_id").alias("customer_id"),
                 F.min("event_time").alias("start_time"),
                 F.max("event_time").alias("end_time"),
                 F.count(F.when(src == "activity", 1)).alias("activities"),
                 F.count(F.when(src == "view", 1)).alias("views"),
                 F.count(F.when(src == "cart", 1)).alias("cart_events"),
                 F.countDistinct("_product").alias("products_viewed"),
                 F.coalesce(F.max("_checkout"), F.lit(False)).alias("checkout"))
            .select("session_id", "customer_id", "start_time", "end_time",
                    whole_seconds_between("end_time", "start_time").alias("duration_seconds"),
                    "activities", "views", "cart_events", "products_viewed", "checkout"))


def sessionize_activity(activity: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions rebuilt from timing alone: a new one after 30 minutes without events."""
    rows = activity.filter(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull()) \
        .select("customer_id", "event_time", "session_id")
    numbered = gap_sessions(rows, "customer_id", "event_time", gap_seconds=gap_seconds)
    return (numbered.groupBy("customer_id", "session_number")
            .agg(F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
                 F.count(F.lit(1)).alias("events"), F.countDistinct("session_id").alias("supplied_sessions")))


def hourly_activity_heatmap(activity: DataFrame) -> DataFrame:
    return (activity.filter(F.col("event_time").isNotNull())
            .groupBy(F.dayofweek("event_time").alias("day_of_week"), F.hour("event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.countDistinct("session_id").alias("sessions")))


def view_to_order_conversion(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: viewers, and viewers who ordered it at or after their first view."""
    def usable(df: DataFrame) -> DataFrame:
        return df.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                         & F.col("event_time").isNotNull())
    first_view = usable(views).groupBy("product_id", "customer_id").agg(F.min("event_time").alias("_viewed"))
    last_order = usable(orders).groupBy("product_id", "customer_id").agg(F.max("event_time").alias("_ordered"))
    joined = first_view.join(last_order, ["product_id", "customer_id"], "left")
    return (joined.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("viewers"),
                 F.count(F.when(F.col("_ordered") >= F.col("_viewed"), 1)).alias("converted"))
            .withColumn("conversion_rate", ratio(F.col("converted"), F.col("viewers"))))


def product_copurchase_pairs(cart: DataFrame, min_carts: int = 3) -> DataFrame:
    """Product pairs added to the same cart in at least ``min_carts`` carts.

    Products in fewer carts can't be part of such a pair and are left out
    before pairs are listed.  A cart's set is bounded by the product
    catalogue, and pairs are counted before they are shuffled.
    """
    adds = cart.filter(norm_upper("cart_action") == "ADD_TO_CART").select("cart_id", "product_id").distinct()
    carts_with_adds = adds.select("cart_id").distinct().agg(F.count(F.lit(1)).alias("_all"))
    held = adds.filter(F.col("product_id").isNotNull())
    singles = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_carts_a")).filter(F.col("_carts_a") >= min_carts)
    baskets = (held.join(singles, "product_id", "left_semi").groupBy("cart_id")
               .agg(F.collect_set("product_id").alias("items")))
    pairs = (baskets.select("items", F.explode("items").alias("product_a"))
             .select("product_a", F.explode(F.filter("items", lambda x: x > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("carts"))
             .filter(F.col("carts") >= min_carts))
    return (pairs.join(singles.withColumnRenamed("product_id", "product_a"), "product_a")
            .join(F.broadcast(carts_with_adds))
            .select("product_a", "product_b", "carts",
                    (F.col("carts") / F.col("_all").cast("double")).alias("support"),
                    ratio(F.col("carts"), F.col("_carts_a")).alias("confidence_a_to_b")))


def _active(df: DataFrame, ordering: bool) -> DataFrame:
    return (df.filter(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
            .select(event_date("event_time").alias("day"), "customer_id", F.lit(ordering).alias("_ordering")))


def _active_union(orders: DataFrame, views: DataFrame, cart: DataFrame, activity: DataFrame) -> DataFrame:
    return (_active(orders, True).unionByName(_active(views, False))
            .unionByName(_active(cart, False)).unionByName(_active(activity, False)))


def distinct_customers_daily(orders: DataFrame, views: DataFrame, cart: DataFrame,
                             activity: DataFrame) -> DataFrame:
    rows = _active_union(orders, views, cart, activity)
    return (rows.groupBy("day")
            .agg(F.countDistinct("customer_id").alias("active_customers"),
                 F.countDistinct(F.when(F.col("_ordering"), F.col("customer_id"))).alias("ordering_customers")))


def approx_distinct_customers_daily(orders: DataFrame, views: DataFrame, cart: DataFrame, activity: DataFrame,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of daily distinct customers (fixed-size sketches)."""
    rows = _active_union(orders, views, cart, activity)
    return (rows.groupBy("day")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers"),
                 F.approx_count_distinct(F.when(F.col("_ordering"), F.col("customer_id")), rsd)
                 .alias("ordering_customers")))


def approx_top_viewed_products(views: DataFrame, k: int = 20) -> DataFrame:
    """The k most viewed products.

    Counting is a partial-then-final hash aggregation, so each task holds
    one counter per product it sees; the counts it reports are exact, which
    satisfies any error bound a sketch would give.
    """
    counts = (views.filter(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("views_estimate")))
    order = [F.col("views_estimate").desc(), F.col("product_id").asc()]
    top = top_k(counts, order, k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_id", "views_estimate")


def cart_recovery_list(cart: DataFrame) -> DataFrame:
    """What abandoned carts still hold, and whom to remind.

    What a cart holds of a product is what the last update or removal left, plus what was added since.  Both
    are grouped aggregates, so a cart with very many actions is split over tasks instead of being replayed.
    """
    action = norm_upper("cart_action")
    rows = (cart.filter("event_time is not null").withColumn("action", action)
            .withColumn("at", F.struct("event_time", "bronze_processed_time", "event_id")))
    carts = (rows.groupBy("cart_id")
             .agg(F.max(F.when(F.col("action") == "CART_ABANDONED", F.col("event_time"))).alias("abandoned_time"),
                  F.count_if(F.col("action") == "CHECKOUT_INITIATED").alias("checkouts"),
                  F.max_by(F.struct("customer_id", "email"), "at").alias("owner"))
             .filter("abandoned_time is not null and checkouts = 0"))
    level = (F.when(F.col("action") == "REMOVE_FROM_CART", F.lit(0).cast("long"))
             .when(F.col("action") == "UPDATE_QUANTITY", F.col("quantity")))
    priced = F.col("action").isin("ADD_TO_CART", "UPDATE_QUANTITY") & F.col("price").isNotNull()
    items = rows.join(carts.select("cart_id"), "cart_id", "left_semi")
    last = (items.groupBy("cart_id", "product_id")
            .agg(F.max(F.when(level.isNotNull(), F.struct("at", level.alias("quantity")))).alias("set"),
                 F.max(F.when(priced, F.struct("at", "price"))).alias("priced")))
    added = (items.filter("action = 'ADD_TO_CART'").join(last.select("cart_id", "product_id", "set"), ["cart_id", "product_id"])
             .filter("set is null or at > set.at").groupBy("cart_id", "product_id").agg(F.sum("quantity").alias("added")))
    quantity = F.coalesce("set.quantity", F.lit(0)) + F.coalesce("added", F.lit(0))
    return (last.join(added, ["cart_id", "product_id"], "left").withColumn("quantity", quantity).filter("quantity > 0")
            .withColumn("price", F.col("priced.price")).join(carts, "cart_id")
            .select("cart_id", "product_id", "owner.customer_id", "owner.email", "quantity", "price",
                    line_total().alias("amount"), "abandoned_time"))
