"""Landed files taken in load by load end as if all had come at once, and old files are never read again."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from shoplake.plans import landing
from tests.compare import normalise

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
LANDED = "object_key string, body string, landed_time timestamp"


def order(rng: random.Random, event: str) -> str:
    """An order event, made up for the test."""
    return json.dumps({"event_id": event, "event_time": f"2026-03-{rng.randint(1, 4):02}T10:00:00" if rng.random() < .9 else "junk",
                       "order_id": "O1", "customer_id": rng.choice(["C1", "C2", None]), "product_id": "P1", "price": 5.5,
                       "quantity": rng.randint(1, 9), "total_amount": rng.choice([10.5, 20.25, -1])})


def arrivals(seed: int, files: int) -> list[tuple]:
    """Files that hold some of the same events, land repeatedly with other bodies, or are broken."""
    rng, rows = random.Random(seed), []
    for n in range(files):
        events = [order(rng, f"e{rng.randrange(files // 2)}") for _ in range(rng.randint(1, 3))]
        body = rng.choice([events[0], f"[{', '.join(events)}]", "[]", '{"event_id": "cut'] if rng.random() < .3 else [events[0]])
        stream = rng.choice(["orders", "orders", "orders", "cart", "unknown"])
        rows.append((f"raw/{stream}/date%3D2026-03-01/{rng.randrange(files)}%252B.json", body, dt.datetime(2026, 3, 1) + dt.timedelta(microseconds=n)))
    return rows


def contents(tables) -> dict:
    return {name: normalise(tuple(r) for r in df.collect()) for name, df in tables.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_loads_in_any_split_equal_one_load(spark, tmp_path, seed):
    rows = arrivals(seed, 60)
    landed = lambda some: spark.createDataFrame(some, LANDED)
    assert landing.load_landed_files(spark, landed(rows), f"{tmp_path}/once", NOW) > 0
    want = contents(landing.open_lake(spark, f"{tmp_path}/once"))
    lake = f"{tmp_path}/lake"
    for upto in (25, 26, 60):
        landing.load_landed_files(spark, landed(rows[:upto]), lake, NOW)
    got = contents(landing.open_lake(spark, lake))
    for name in want:
        assert got[name] == want[name], name
    stored = sorted(p.relative_to(tmp_path) for p in (tmp_path / "lake").rglob("*.parquet"))
    assert landing.load_landed_files(spark, landed(rows), lake, NOW) == 0
    assert landing.load_landed_files(spark, landed(rows[:9]), lake, NOW) == 0  # earlier versions, late
    assert sorted(p.relative_to(tmp_path) for p in (tmp_path / "lake").rglob("*.parquet")) == stored
    assert contents(landing.open_lake(spark, lake)) == want
    assert spark.sql("SELECT count(*) FROM raw_orders").first()[0] == len(want["raw", "orders"])
    assert spark.sql("SELECT count(*) FROM bronze_orders JOIN dim_customer ON true").first()[0] > 0


def test_a_load_that_broke_off_is_repeated(spark, tmp_path, monkeypatch):
    rows, lake = arrivals(3, 40), f"{tmp_path}/lake"
    landed = lambda some: spark.createDataFrame(some, LANDED)
    landing.load_landed_files(spark, landed(rows), f"{tmp_path}/once", NOW)
    landing.load_landed_files(spark, landed(rows[:20]), lake, NOW)
    before = contents(landing.open_lake(spark, lake))
    with monkeypatch.context() as patch:
        tables = landing.GOLD_TABLES
        patch.setattr(landing, "GOLD_TABLES", [*tables[:2], ("dim_location", "silver_orders", lambda *_: 1 / 0)])
        with pytest.raises(ZeroDivisionError):
            landing.load_landed_files(spark, landed(rows), lake, NOW)
    assert contents(landing.open_lake(spark, lake)) == before
    landing.load_landed_files(spark, landed(rows), lake, NOW)
    assert contents(landing.open_lake(spark, lake)) == contents(landing.open_lake(spark, f"{tmp_path}/once"))


def test_files_of_a_folder_can_be_loaded(spark, tmp_path):
    folder = tmp_path / "landing area" / "orders" / "date=2026-03-01"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text('{"event_id": "a",\n "event_time": "2026-03-01T10:00:00", "order_id": "O1", "customer_id": "C1", "total_amount": 5}\n')
    (folder / "b+%20.json").write_text("[]")
    assert landing.load_landed_files(spark, landing.landed_folder(spark, f"{tmp_path}/landing area"), f"{tmp_path}/lake", NOW) == 2
    tables = landing.open_lake(spark, f"{tmp_path}/lake")
    assert {r["object_key"] for r in tables["raw", "orders"].collect()} == {f"raw/orders/date=2026-03-01/{n}.json" for n in ("a", "b+%20")}
    assert [r["total_amount"] for r in tables["silver", "silver_orders"].collect()] == [5]
