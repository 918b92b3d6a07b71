"""Landed files through bronze to silver, and payment recovery, on small hand-worked rows."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

from shoplake.plans import bronze
from shoplake.plans.silver import silver_for

NOW = datetime(2026, 7, 1, tzinfo=timezone.utc)
LANDED = "object_key string, body string, landed_time timestamp"


def order(event_id: str, amount: float, **more) -> str:
    """An order event, made up for the test."""
    return json.dumps({"event_id": event_id, "event_time": "2026-03-01T10:00:00", "order_id": "O1", "customer_id": "C1",
                       "quantity": 2, "total_amount": amount} | more)


def test_later_files_of_a_day_join_the_earlier_ones_and_reach_silver(spark, tmp_path):
    path = f"{tmp_path}/bronze"
    key = "raw/orders/date=2026-03-01/{}.json"
    day = datetime(2026, 3, 1)
    first = [(key.format("a"), order("a", 250.0), day), (key.format("b"), order("b", 10.5), day),
             (key.format("c"), order("c", 1.0) + " trailing", day)]
    second = [(key.format("b"), order("b", 20.25), datetime(2026, 3, 2)), (key.format("d"), order("d", -5.0), day)]
    for load in (first, second, second):
        bronze.write_bronze(bronze.bronze_events(spark.createDataFrame(load, LANDED), NOW), path)
    events = bronze.read_bronze_events(spark, path)
    assert sorted((r.event_id or "", r.processing_status) for r in events.collect()) == [
        ("", "CORRUPT"), ("a", "PROCESSED"), ("b", "PROCESSED"), ("d", "PROCESSED")]
    silver = silver_for("orders", bronze.typed_events(events, "orders"), NOW)
    assert {r.event_id: (r.total_amount, r.quantity, r.event_time) for r in silver.collect()} == {
        "a": (Decimal("250.00"), 2, datetime(2026, 3, 1, 10)), "b": (Decimal("20.25"), 2, datetime(2026, 3, 1, 10))}
