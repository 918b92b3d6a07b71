"""Learned models: held-out quality for payment failures, shape checks for the rest."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.plans import models

from .conftest import data_dir


def test_payment_failure_model_auc(spark):
    tables = str(data_dir() / "sf0.1")
    scored = jobs.payment_failure_model(spark, tables)
    labels = models.payment_features(jobs.silver_frame(spark, tables, "payments")) \
        .filter(F.col("event_time") >= F.to_timestamp(F.lit(models.CUTOFF))).select("event_id", "label")
    joined = scored.join(labels, "event_id")
    n = joined.count()
    assert n == scored.count() == labels.count()
    probs = scored.agg(F.min("failure_probability"), F.max("failure_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    auc = BinaryClassificationEvaluator(rawPredictionCol="failure_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(joined)
    if n >= 2000:
        assert auc >= 0.58


@pytest.mark.parametrize("which", ["sf01"])
def test_other_models_shapes(spark, request, which):
    tables = request.getfixturevalue(which)
    seg = jobs.customer_segments(spark, tables)
    assert seg.select("customer_id").distinct().count() == seg.count() > 0
    recs = jobs.product_recommendations(spark, tables)
    assert recs.groupBy("customer_id").count().agg(F.max("count")).first()[0] <= 10
    fc = jobs.demand_forecast(spark, tables)
    per_cat = fc.groupBy("category").count().collect()
    assert per_cat and all(r["count"] == 14 for r in per_cat)
    assert fc.filter(F.col("units_forecast") < 0).count() == 0


def test_customer_features_are_read_without_the_events(spark, sf001):
    streams = [jobs.silver_frame(spark, sf001, s) for s in ("orders", "customer_activity", "product_views")]
    assert all(df.inputFiles() for df in streams)
    features = models.customer_features(*streams)
    assert features.count() > 0 and features.inputFiles() == []
