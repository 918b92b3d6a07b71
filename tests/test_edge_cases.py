"""Small hand-worked cases: chains of links, thresholds, null actions and parsing; all rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shoplake.operators.graph import connected_components
from shoplake.plans import bronze, clickstream, models


def test_long_chain_of_linked_nodes(spark):
    edges = [(f"n{i:04}", f"t{i + k}") for i in range(1000) for k in (0, 1)]
    nodes = spark.createDataFrame([(f"n{i:04}",) for i in range(1001)], "node string")
    found = connected_components(nodes, spark.createDataFrame([*edges, ("n1000", None)], "node string, token string"))
    assert {r.node: r.component for r in found.collect()} == {f"n{i:04}": "n0000" if i < 1000 else "n1000" for i in range(1001)}


def test_pairs_in_exactly_three_of_many_carts(spark):
    rows = [(f"c{i}", p, "ADD_TO_CART") for i in range(187) for p in (["a", "b"] if i < 3 else [f"p{i}"])]
    found = clickstream.product_copurchase_pairs(spark.createDataFrame(rows, "cart_id string, product_id string, cart_action string")).collect()
    assert [(r.product_a, r.product_b, r.carts, r.confidence_a_to_b) for r in found] == [("a", "b", 3, 1.0)]
    assert abs(found[0].support - 3 / 187) < 1e-12


def test_cart_with_null_actions_is_open(spark):
    cart = spark.createDataFrame([("c", datetime(2026, 1, 1), "e", "phone", None)],
                                 "cart_id string, event_time timestamp, event_id string, device_type string, cart_action string")
    row = clickstream.cart_abandonment(cart).first()
    assert (row.carts, row.checked_out, row.abandoned, row.open) == (1, 0, 0, 1)


def test_landed_bodies(spark):
    stamp = datetime(2026, 1, 2)
    bodies = {"one": '{"event_id": "a", "price": 250.0, "quantity": 2}', "tail": '{"event_id": "b"} trailing', "two": '{"event_id": "c"}{"event_id": "d"}',
              "list": '[{"event_id": "e"}, {"event_id": "f"}]', "empty": "", "space": ' {"event_id": "g"} \n'}
    landed = spark.createDataFrame([(f"raw/orders/date=2026-01-01/{k}.json", b, stamp) for k, b in bodies.items()],
                                   "object_key string, body string, landed_time timestamp")
    rows = bronze.bronze_events(landed, stamp).collect()
    assert sorted(r.event_id for r in rows if r.processing_status == "PROCESSED") == ["a", "e", "f", "g"]
    assert sorted(r.object_key.split("/")[-1] for r in rows if r.processing_status == "CORRUPT") == ["empty.json", "tail.json", "two.json"]
    types = {r.column_name: r.type for r in bronze.discover_schema(landed).collect()}
    assert types == {"event_id": "string", "price": "double", "quantity": "bigint"}


def test_forecast_beats_plain_weekday_mean(spark):
    """Demand that doubled half way: recent weeks must count more."""
    start = datetime(2026, 1, 5)
    rows = [("toys", start + timedelta(days=d), (10 + d % 7) * (2 if d >= 84 else 1)) for d in range(168)]
    orders = spark.createDataFrame(rows, "category string, event_time timestamp, quantity long")
    held = {(start + timedelta(days=d)).date(): q for d, (_, _, q) in enumerate(rows) if d >= 154}
    known = orders.filter(F.col("event_time") < start + timedelta(days=154))
    forecast = {r.forecast_date: r.units_forecast for r in models.demand_forecast(known).collect()}
    plain = {r.dow: r.m for r in known.groupBy(F.dayofweek("event_time").alias("dow")).agg(F.avg("quantity").alias("m")).collect()}
    assert forecast.keys() == held.keys()
    assert sum(abs(forecast[d] - q) for d, q in held.items()) < 0.6 * sum(abs(plain[d.isoweekday() % 7 + 1] - q) for d, q in held.items())
