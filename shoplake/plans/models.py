"""Learned models with Spark ML: payment failure risk, segments, recommendations, demand.

All training and scoring run as Spark ML pipelines over whole tables; the
fitted models are saved to a given folder so new data can be scored later.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import norm_upper
from shoplake.operators.ranking import global_rank
from shoplake.session import shared_work_dir

CUTOFF = "2026-06-01"
PAYMENT_CATEGORICALS = ["payment_gateway", "bank_name", "payment_method", "currency", "device_type"]


def payment_features(payments: DataFrame) -> DataFrame:
    """Labelled attempts (1 = FAILED) with features from the row itself only."""
    status = norm_upper("payment_status")
    rows = payments.filter(F.col("event_time").isNotNull() & status.isin("SUCCESS", "FAILED"))
    amount = F.coalesce(F.col("payment_amount").cast("double"), F.lit(0.0))
    return rows.select(
        "event_id", "event_time",
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in PAYMENT_CATEGORICALS],
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        F.hour("event_time").cast("double").alias("hour"),
        F.dayofweek("event_time").cast("double").alias("weekday"),
        (status == "FAILED").cast("double").alias("label"))


def payment_failure_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in PAYMENT_CATEGORICALS]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in PAYMENT_CATEGORICALS],
                            outputCols=[f"{c}_oh" for c in PAYMENT_CATEGORICALS], handleInvalid="keep")
    hour_ix = StringIndexer(inputCol="hour_text", outputCol="hour_ix", handleInvalid="keep")
    hour_oh = OneHotEncoder(inputCols=["hour_ix"], outputCols=["hour_oh"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in PAYMENT_CATEGORICALS] + ["hour_oh", "log_amount",
                                                                                           "weekday"],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, hour_ix, hour_oh, assembler, model])


def payment_failure_model(payments: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on attempts before the cut-off, score those on or after it."""
    data = payment_features(payments).withColumn("hour_text", F.col("hour").cast("string"))
    cutoff = F.to_timestamp(F.lit(CUTOFF))
    train = data.filter(F.col("event_time") < cutoff)
    test = data.filter(F.col("event_time") >= cutoff)
    fitted = payment_failure_pipeline().fit(train)
    if model_path:
        fitted.write().overwrite().save(model_path)
    scored = fitted.transform(test)
    return scored.select("event_id", vector_to_array("probability")[1].alias("failure_probability"))


def load_payment_failure_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def customer_features(orders: DataFrame, activity: DataFrame, views: DataFrame) -> DataFrame:
    """Recency, frequency, spend, browsing and device mix per customer.

    The sums per customer are checkpointed, so however often a model reads them, the events are read once.
    """
    shared_work_dir(orders.sparkSession)
    valid = orders.filter(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    buying = valid.groupBy("customer_id").agg(
        F.max("event_time").alias("_last"), F.countDistinct("order_id").alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("spend"))
    browsing = (activity.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("activities"),
                     F.avg((F.upper(F.col("device_type")) == "MOBILE").cast("double")).alias("mobile_share")))
    viewing = views.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("views"))
    customers = buying.join(browsing, "customer_id", "left").join(viewing, "customer_id", "left").checkpoint()
    reference = customers.agg(F.max("_last")).first()[0]
    days = (F.unix_micros(F.lit(reference).cast("timestamp")) - F.unix_micros("_last")) / F.lit(86_400_000_000)
    return (customers
            .select("customer_id", days.cast("double").alias("recency_days"),
                    F.col("frequency").cast("double").alias("frequency"), "spend",
                    F.coalesce("activities", F.lit(0)).cast("double").alias("activities"),
                    F.coalesce("views", F.lit(0)).cast("double").alias("views"),
                    F.coalesce("mobile_share", F.lit(0.0)).alias("mobile_share")))


SEGMENT_FEATURES = ["recency_days", "frequency", "spend", "activities", "views", "mobile_share"]


def customer_segments(orders: DataFrame, activity: DataFrame, views: DataFrame, k: int = 5,
                      seed: int = 7) -> DataFrame:
    """k-means segments over standardised behaviour features, one row per ordering customer."""
    features = customer_features(orders, activity, views)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select("customer_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


def product_recommendations(views: DataFrame, cart: DataFrame, orders: DataFrame, k: int = 10,
                            seed: int = 7) -> DataFrame:
    """Top-k products per customer by implicit-feedback ALS (views 1, cart adds 3, orders 5)."""
    def signals(df: DataFrame, weight: float, cond=None) -> DataFrame:
        rows = df.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        if cond is not None:
            rows = rows.filter(cond)
        return rows.select("customer_id", "product_id", F.lit(weight).alias("w"))
    feedback = (signals(views, 1.0).unionByName(signals(cart, 3.0, norm_upper("cart_action") == "ADD_TO_CART"))
                .unionByName(signals(orders, 5.0))
                .groupBy("customer_id", "product_id").agg(F.sum("w").alias("strength")))
    users = global_rank(feedback.select("customer_id").distinct(), [F.col("customer_id")], "user")
    items = StringIndexer(inputCol="product_id", outputCol="item").fit(feedback)  # bounded by the catalogue
    indexed = (items.transform(feedback.join(users, "customer_id")).withColumn("user", F.col("user").cast("int"))
               .checkpoint())
    als = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=16, maxIter=10,
              regParam=0.1, alpha=10.0, seed=seed, coldStartStrategy="drop")
    model = als.fit(indexed)
    recs = model.recommendForAllUsers(k).select("user", F.posexplode("recommendations").alias("pos", "r"))
    user_ids = indexed.select("user", "customer_id").distinct()
    item_ids = indexed.select("item", "product_id").distinct()
    return (recs.select("user", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.item").alias("item"),
                        F.col("r.rating").alias("score"))
            .join(user_ids, "user").join(item_ids, "item")
            .select("customer_id", "rank", "product_id", "score"))


def demand_forecast(orders: DataFrame, horizon_days: int = 14, half_life_days: float = 28.0) -> DataFrame:
    """Daily units per category for the next ``horizon_days`` days.

    Each forecast day gets the mean units of the same weekday over the whole
    history, from the category's first order on.  A day counts half as much
    for every ``half_life_days`` that it lies back; days without orders count 0.
    """
    valid = orders.filter(F.col("event_time").isNotNull() & F.col("category").isNotNull())
    daily = valid.groupBy("category", F.to_date("event_time").alias("day")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    last_day: date = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        return orders.sparkSession.createDataFrame([], "category string, forecast_date date, units_forecast double")
    last = F.lit(last_day)
    categories = daily.groupBy("category").agg(F.min("day").alias("_first"))
    calendar = categories.select("category", F.explode(F.sequence("_first", last)).alias("day"))
    weight = F.pow(F.lit(0.5), F.datediff(last, "day") / F.lit(half_life_days))
    seasonal = (calendar.join(daily, ["category", "day"], "left").fillna(0, ["units"])
                .groupBy("category", F.dayofweek("day").alias("_dow"))
                .agg((F.sum(F.col("units") * weight) / F.sum(weight)).alias("_mean")))
    future = categories.select("category", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days)))
                               .alias("forecast_date"))
    return (future.withColumn("_dow", F.dayofweek("forecast_date")).join(seasonal, ["category", "_dow"], "left")
            .select("category", "forecast_date", F.coalesce("_mean", F.lit(0.0)).alias("units_forecast")))
