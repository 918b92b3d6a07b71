"""What abandoned carts hold, against replaying every cart step by step."""

from __future__ import annotations

from collections import defaultdict

import pytest

from shoplake import jobs
from shoplake.plans import clickstream
from tests.compare import normalise


def replayed(rows):
    carts = defaultdict(list)
    for r in rows:
        if r["event_time"]:
            carts[r["cart_id"]].append(r)
    for cart, own in carts.items():
        own.sort(key=lambda r: (r["event_time"], r["bronze_processed_time"] is not None, r["bronze_processed_time"] or "",
                                r["event_id"] is not None, r["event_id"] or ""))
        actions = [(r["cart_action"] or "").strip().upper() for r in own]
        if "CART_ABANDONED" not in actions or "CHECKOUT_INITIATED" in actions:
            continue
        held, price = defaultdict(int), {}
        for action, r in zip(actions, own):
            product, quantity = r["product_id"], r["quantity"]
            if action == "REMOVE_FROM_CART":
                held[product] = 0
            if action in ("ADD_TO_CART", "UPDATE_QUANTITY"):
                if quantity is not None:
                    held[product] = quantity + (held[product] if action == "ADD_TO_CART" else 0)
                price[product] = r["price"] if r["price"] is not None else price.get(product)
        abandoned = max(r["event_time"] for action, r in zip(actions, own) if action == "CART_ABANDONED")
        for product, quantity in held.items():
            if quantity > 0:
                cost = price.get(product)
                yield (cart, product, own[-1]["customer_id"], own[-1]["email"], quantity, cost,
                       None if cost is None else quantity * cost, abandoned)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_list_equals_a_replay(spark, request, which):
    silver = jobs.silver_frame(spark, request.getfixturevalue(which), "cart")
    found = clickstream.cart_recovery_list(silver).collect()
    assert found
    assert normalise(found) == normalise(replayed(silver.collect()))


def test_one_long_cart(spark):
    """A made-up cart of thousands of steps over few products."""
    import datetime as dt
    import random

    rng, start = random.Random(4), dt.datetime(2026, 1, 1)
    steps = [("c", f"p{rng.randrange(5)}", "u", "u@example.com", rng.choice(["ADD_TO_CART"] * 5 + ["update_quantity ", "REMOVE_FROM_CART", "?"]),
              rng.choice([None, 1, 2, 3]), None, start + dt.timedelta(seconds=rng.randrange(2000)), None, f"e{n}") for n in range(4000)]
    steps.append(("c", "p0", "u", "u@example.com", "CART_ABANDONED", None, None, start + dt.timedelta(days=1), None, "last"))
    cart = spark.createDataFrame(steps, "cart_id string, product_id string, customer_id string, email string, cart_action string, quantity long, "
                                        "price decimal(18,2), event_time timestamp, bronze_processed_time timestamp, event_id string")
    assert normalise(clickstream.cart_recovery_list(cart.repartition(5)).collect()) == normalise(replayed(cart.collect()))
