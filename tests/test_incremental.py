"""Event tables kept batch by batch equal one run over all events (rows made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shoplake.plans import customers, gold, incremental
from shoplake.plans.silver import silver_for
from shoplake.schemas import bronze_schema
from shoplake.session import new_run_dir
from shoplake.streaming.jobs import FAILED_ALERT_SCHEMA, failed_payment_windows

NOW = datetime(2026, 5, 1, tzinfo=timezone.utc)


def events(spark, stream, *rows):
    names = bronze_schema(stream).names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], bronze_schema(stream))


def order(event_id, time, total="10.00", **more):
    from decimal import Decimal
    return {"event_id": event_id, "event_time": time, "order_id": f"o-{event_id}", "customer_id": "c", "product_id": "p",
            "total_amount": total and Decimal(total), "quantity": 1, "bronze_processed_time": "2026-04-01T00:00:00",
            **more}


BATCHES = [
    [order("bad", "2026-03-01T10:00:00", total=None)],
    [order("moves", "2026-03-01T10:00:00"), order(None, "2026-03-05T10:00:00", total="7.00"),
     order("tie", "2026-03-02T10:00:00", phone_number="2", city="first")],
    [order("moves", "2026-03-04T10:00:00", total="20.00"), order(None, "2026-03-06T10:00:00"),
     order("tie", "2026-03-02T10:00:00", phone_number="1", city="second"), order("untimed", "soon")],
    [order("moves", "2026-03-03T10:00:00", total="5.00"), order("tie", "2026-03-02T10:00:00", phone_number="1")],
]


def rows(df):
    return sorted(map(str, df.drop("silver_processed_time", "gold_processed_time").collect()))


@pytest.mark.parametrize("replayed", [None, 1, 3])
def test_batches_equal_one_run(spark, replayed):
    run = new_run_dir(spark, "incremental-test")
    everything = []
    for i, batch in enumerate(BATCHES):
        everything += batch
        for _ in range(2 if i == replayed else 1):
            incremental.merge_sales(spark, f"{run}/events", f"{run}/mart", events(spark, "orders", *batch), i, NOW)
        silver = silver_for("orders", events(spark, "orders", *everything), NOW)
        assert rows(incremental.current_events(spark, f"{run}/events", "orders")) == rows(silver)
        mart = incremental.read_slices(spark, f"{run}/mart", incremental.SALES_SUMMARY_SCHEMA)
        assert rows(mart) == rows(gold.sales_summary(silver, NOW))


@pytest.mark.parametrize("sequence", [(0, 1, 2, 3), (3, 2, 1, 0), (2, 0, 3, 3, 1)])
def test_customer_history_is_the_same_in_any_sequence(spark, tmp_path, sequence):
    cities = ["Pune", "Pune", "Delhi", None, "Pune", "Delhi"]
    batches = [[order(f"{i}-{n}", f"2026-03-0{1 + (2 * n + i) % 7}T1{i}:00:00", city=cities[(n * n + i) % 6], customer_id=f"c{n % 2}")
                for n in range(8)] for i in range(4)]
    stored = {}
    for number, i in enumerate(sequence):
        incremental.merge_customer_history(spark, f"{tmp_path}/events", f"{tmp_path}/history", events(spark, "orders", *batches[i]), number, NOW)
        files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
        assert stored.items() <= files.items()
        stored = files
    silver = silver_for("orders", events(spark, "orders", *sum(batches, [])), NOW)
    want = customers.dim_customer_history(silver)
    assert want.count() > 8
    assert rows(incremental.read_customer_history(spark, f"{tmp_path}/history")) == rows(want)


def test_an_interrupted_refresh_is_made_good_by_a_replay(spark):
    run = new_run_dir(spark, "incremental-test")
    for i, batch in enumerate(BATCHES[:3]):
        bronze = events(spark, "orders", *batch)
        incremental.merge_events(spark, f"{run}/events", bronze, "orders", i, NOW)
        incremental.merge_sales(spark, f"{run}/events", f"{run}/mart", bronze, i, NOW)
    silver = silver_for("orders", events(spark, "orders", *sum(BATCHES[:3], [])), NOW)
    mart = incremental.read_slices(spark, f"{run}/mart", incremental.SALES_SUMMARY_SCHEMA)
    assert rows(mart) == rows(gold.sales_summary(silver, NOW))


def test_an_alert_lapses_when_a_payment_turns_out_to_have_succeeded(spark):
    from decimal import Decimal

    def payment(i, status, stamp):
        return {"event_id": f"e{i}", "payment_id": f"p{i}", "order_id": "o", "customer_id": "c", "payment_gateway": "g",
                "payment_amount": Decimal("5.00"), "payment_status": status, "event_time": "2026-03-01T10:00:00",
                "bronze_processed_time": stamp}

    run = new_run_dir(spark, "incremental-test")
    batches = [[payment(i, "FAILED", "2026-03-01T11:00:00") for i in range(3)],
               [payment(0, "SUCCESS", "2026-03-01T12:00:00")]]
    counts = []
    for i, batch in enumerate(batches):
        incremental.merge_and_refresh(spark, f"{run}/events", f"{run}/alerts", events(spark, "payments", *batch),
                                      "payments", i, NOW, failed_payment_windows, "window_start")
        counts.append(incremental.read_slices(spark, f"{run}/alerts", FAILED_ALERT_SCHEMA).count())
    assert counts == [1, 0]


def test_stock_alerts_take_the_first_arrival_of_each_event(spark, tmp_path):
    from shoplake.streaming.jobs import merge_stock_levels

    def moved(event_id, stock, stamp, product="p"):
        return {"event_id": event_id, "inventory_id": "i", "product_id": product, "warehouse_id": "w", "current_stock": stock,
                "reorder_level": 5, "event_time": "2026-03-01T10:00:00", "bronze_processed_time": f"2026-03-01T{stamp}:00:00"}

    batches = [[moved("a", 9, "11"), moved("a", 1, "12"), moved("b", 5, "13"), moved("c", 4, "14"), moved("d", 3, "11", "q")],
               [moved("b", 9, "15"), moved("e", 2, "16"), moved("f", 8, "17"), moved("g", 0, "18"), moved("h", 1, "15", "q")],
               [moved("g", 9, "19"), moved("i", 1, "20"), moved(None, 9, "21"), moved(None, 1, "22"), moved("j", 2, "23")]]
    for i, batch in enumerate(batches):
        for _ in range(2):  # replayed after a failure
            merge_stock_levels(spark, events(spark, "inventory", *batch).repartition(3), i, f"{tmp_path}/state", f"{tmp_path}/alerts")
    assert sorted(r["event_id"] for r in spark.read.parquet(f"{tmp_path}/alerts").collect()) == ["b", "d", "g", "j"]


def test_a_batch_merged_before_writes_no_events(spark, tmp_path):
    table, batch = f"{tmp_path}/events", events(spark, "orders", *BATCHES[1], *BATCHES[2])
    assert incremental.merge_events(spark, table, batch, "orders", 0, NOW).count() > 0
    stored = spark.read.parquet(table).count()
    assert incremental.merge_events(spark, table, batch, "orders", 1, NOW).count() == 0
    assert spark.read.parquet(table).count() == stored


@pytest.mark.parametrize("merge", [incremental.merge_customer_history, incremental.merge_sales, incremental.merge_order_status])
def test_a_batch_merged_before_leaves_derived_tables_alone(spark, tmp_path, merge):
    batch, stored = events(spark, "orders", *BATCHES[1], *BATCHES[2]), []
    for i in range(2):
        merge(spark, f"{tmp_path}/events", f"{tmp_path}/derived", batch, i, NOW)
        stored.append(spark.read.parquet(f"{tmp_path}/derived/rows").count())
    assert stored[0] == stored[1] > 0


def shuffled(df):
    """Whether running ``df`` distributed stored events by their id."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan().toString()
    return "FileScan" in plan.partition("hashpartitioning(slice")[2]


def test_changed_days_are_read_without_a_shuffle(spark, tmp_path):
    table = f"{tmp_path}/events"
    incremental.merge_events(spark, table, events(spark, "orders", *BATCHES[1]), "orders", 0, NOW)
    days = F.broadcast(spark.createDataFrame([("2026-03-01",), ("2026-03-02",)], "slice string"))
    assert not shuffled(incremental.current_events(spark, table, "orders", slices=days))


def test_changed_orders_are_read_without_a_shuffle(spark, tmp_path):
    table = f"{tmp_path}/events"
    incremental.merge_events(spark, table, events(spark, "orders", *BATCHES[1]), "orders", 0, NOW, by="order_id")
    assert not shuffled(incremental.current_events(spark, table, "orders", by="order_id"))


def test_an_event_that_arrives_again_later_keeps_the_later_stamp(spark, tmp_path):
    for i, day in enumerate(["01", "03", "02"]):
        again = order("again", "2026-03-01T10:00:00", bronze_processed_time=f"2026-04-{day}T00:00:00")
        incremental.merge_events(spark, f"{tmp_path}/events", events(spark, "orders", again), "orders", i, NOW)
    assert [r["bronze_processed_time"].day for r in incremental.current_events(spark, f"{tmp_path}/events", "orders").collect()] == [3]


def test_only_events_with_versions_are_distributed(spark, tmp_path, monkeypatch):
    distributed, winners = [], incremental._winners
    monkeypatch.setattr(incremental, "_winners", lambda rows, *more: distributed.append(rows.count()) or winners(rows, *more))
    time = "2026-03-01T10:00:00"
    batch = events(spark, "orders", *[order(f"alone-{i}", time) for i in range(5)], order("twice", time), order("twice", time, city="a"))
    for i in range(2):
        incremental.merge_events(spark, f"{tmp_path}/events", batch, "orders", i, NOW, by="order_id")
    assert distributed == [2, 2]
    assert spark.read.parquet(f"{tmp_path}/events").count() == 6


@pytest.mark.parametrize("most", [0, 1])
def test_batches_with_too_many_keys_to_send_equal_one_run(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(incremental, "MOST_KEYS_SENT", most, raising=False)
    batches = [BATCHES[1], [*BATCHES[1], *BATCHES[2], order("new", "2026-03-02T10:00:00")]]
    for i, batch in enumerate(batches):
        incremental.merge_events(spark, f"{tmp_path}/events", events(spark, "orders", *batch), "orders", i, NOW)
    silver = silver_for("orders", events(spark, "orders", *sum(batches, [])), NOW)
    assert rows(incremental.current_events(spark, f"{tmp_path}/events", "orders")) == rows(silver)
