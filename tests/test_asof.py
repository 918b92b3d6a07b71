"""The as-of join against a plain search, with one busy key, equal times and nulls."""

from __future__ import annotations

import datetime as dt
import random

from shoplake.operators.asof import join_latest


def test_latest_row_before_each_row(spark):
    rng = random.Random(1)
    time = lambda: None if rng.random() < .03 else dt.datetime(2026, 1, 1) + dt.timedelta(minutes=30 * rng.randrange(200))
    key = lambda: rng.choice(["busy", "busy", "b", "c", None])
    orders = [(key(), time(), n) for n in range(300)] + [("alone", dt.datetime(2026, 1, 1), 300)]
    visits = [(key(), time(), rng.randrange(50), n) for n in range(400)]
    left = spark.createDataFrame(orders, "who string, at timestamp, n int").repartition(4)
    right = spark.createDataFrame(visits, "who string, at timestamp, rank int, n int").repartition(4)
    want = {}
    for who, at, n in orders:
        earlier = [v[1:] for v in visits if at and who and v[0] == who and v[1] and v[1] <= at]
        want[n] = max(earlier)[2] if earlier else None
    found = join_latest(left, right, "who", "at", "at", tie=["rank"]).select("who", "at", "n", "match.n").collect()
    assert {r[2]: r[3] for r in found} == want
    assert sorted(map(str, (tuple(r)[:3] for r in found))) == sorted(map(str, orders))
