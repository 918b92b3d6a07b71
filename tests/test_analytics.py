"""Analytic jobs against independent DuckDB statements, and sketch bounds."""

from __future__ import annotations

import math

import pytest

from shoplake import jobs
from shoplake.plans import reference_sql as R

from .compare import assert_same, duck

EXACT = [
    ("customer_lifetime_value", R.CUSTOMER_LIFETIME_VALUE),
    ("rfm_segments", R.RFM_SEGMENTS),
    ("customer_cohort_retention", R.CUSTOMER_COHORT_RETENTION),
    ("repeat_purchase_rate", R.REPEAT_PURCHASE_RATE),
    ("top_customers_by_state", R.TOP_CUSTOMERS_BY_STATE),
    ("shared_ip_accounts", R.SHARED_IP_ACCOUNTS),
    ("revenue_by_category_month", R.REVENUE_BY_CATEGORY_MONTH),
    ("running_daily_revenue", R.RUNNING_DAILY_REVENUE),
    ("revenue_anomaly_days", R.REVENUE_ANOMALY_DAYS),
    ("top_products_per_category", R.TOP_PRODUCTS_PER_CATEGORY),
    ("order_status_latest", R.ORDER_STATUS_LATEST),
    ("order_line_totals", R.ORDER_LINE_TOTALS),
    ("order_payment_reconciliation", R.ORDER_PAYMENT_RECONCILIATION),
    ("payment_success_rates", R.PAYMENT_SUCCESS_RATES),
    ("refund_return_rates", R.REFUND_RETURN_RATES),
    ("inventory_stock_status", R.INVENTORY_STOCK_STATUS),
    ("inventory_stock_on_hand", R.INVENTORY_STOCK_ON_HAND),
    ("stock_continuity_breaks", R.STOCK_CONTINUITY_BREAKS),
    ("inventory_movement_daily", R.INVENTORY_MOVEMENT_DAILY),
    ("delivery_lead_times", R.DELIVERY_LEAD_TIMES),
    ("delivery_performance", R.DELIVERY_PERFORMANCE),
    ("order_fulfillment_times", R.ORDER_FULFILLMENT_TIMES),
    ("delivery_status_latest", R.DELIVERY_STATUS_LATEST),
    ("search_keyword_counts", R.SEARCH_KEYWORD_COUNTS),
    ("cart_abandonment", R.CART_ABANDONMENT),
    ("conversion_funnel", R.CONVERSION_FUNNEL),
    ("product_view_stats", R.PRODUCT_VIEW_STATS),
    ("session_summary", R.SESSION_SUMMARY),
    ("sessionize_activity", R.SESSIONIZE_ACTIVITY),
    ("hourly_activity_heatmap", R.HOURLY_ACTIVITY_HEATMAP),
    ("view_to_order_conversion", R.VIEW_TO_ORDER_CONVERSION),
    ("product_copurchase_pairs", R.PRODUCT_COPURCHASE_PAIRS),
    ("distinct_customers_daily", R.DISTINCT_CUSTOMERS_DAILY),
    ("dim_product_price_history", R.DIM_PRODUCT_PRICE_HISTORY),
    ("dim_customer_history", R.DIM_CUSTOMER_HISTORY),
    ("inventory_snapshot_daily", R.INVENTORY_SNAPSHOT_DAILY),
    ("delivery_estimates", R.DELIVERY_ESTIMATES),
    ("customer_360", R.CUSTOMER_360),
    ("referrer_attribution", R.REFERRER_ATTRIBUTION),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_analytics_match_reference(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_distinct_within_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = {r["day"]: r for r in jobs.distinct_customers_daily(spark, tables).collect()}
    approx = {r["day"]: r for r in jobs.approx_distinct_customers_daily(spark, tables).collect()}
    assert set(exact) == set(approx)
    misses = 0
    for day, e in exact.items():
        for col in ("active_customers", "ordering_customers"):
            want, got = e[col], approx[day][col]
            err = abs(got - want) / want if want else abs(got)
            assert err <= 0.10
            misses += err > 0.05
    assert misses <= 0.01 * 2 * len(exact)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_quantiles_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck(tables)
    values = {}
    for cat, v in con.execute(f"WITH s AS ({R.SILVER_ORDERS}) SELECT category, CAST(total_amount AS DOUBLE) "
                              "FROM s WHERE total_amount IS NOT NULL").fetchall():
        values.setdefault(cat, []).append(v)
    rows = jobs.approx_order_value_quantiles(spark, tables).collect()
    assert len(rows) == len(values)
    for r in rows:
        vals = sorted(values[r["category"]])
        n = len(vals)
        assert r["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = sum(1 for v in vals if v < r[col]) + 1
            hi = sum(1 for v in vals if v <= r[col])
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_top_viewed_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck(tables)
    exact = dict(con.execute(R.PRODUCT_VIEW_COUNTS).fetchall())
    total = sum(exact.values())
    rows = jobs.approx_top_viewed_products(spark, tables).orderBy("rank").collect()
    assert len(rows) == min(20, len(exact))
    for r in rows:
        assert exact[r["product_id"]] <= r["views_estimate"] <= exact[r["product_id"]] + 0.001 * total
    kth = sorted(exact.values(), reverse=True)[len(rows) - 1]
    listed = {r["product_id"] for r in rows}
    for pid, c in exact.items():
        if c > kth + 0.001 * total:
            assert pid in listed
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
