"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is an independent statement of one job's result over the
bronze tables registered as views under their table names.  Tests run them
in DuckDB and compare with the Spark jobs.  Run-clock columns
(``*_processed_time`` stamps of the building run) are left out of the
statements for tables that carry them; tests compare the other columns.
"""

from __future__ import annotations

from shoplake.schemas import SILVER_SPECS, bronze_schema

_TIME_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
_DATE_RE = r"\d{4}-\d{2}-\d{2}"
_DT_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"


def _ts(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_TIME_RE}') THEN TRY_CAST({col} AS TIMESTAMP) END"


def _date_or_time(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_DATE_RE}') OR regexp_full_match({col}, '{_DT_RE}') "
            f"THEN TRY_CAST({col} AS TIMESTAMP) END")


def silver_select(stream: str) -> str:
    """A SELECT giving the silver rows of a stream, without the run stamp."""
    spec = SILVER_SPECS[stream]
    cols = [f.name for f in bronze_schema(stream).fields]
    checks = [f"{c} IS NOT NULL" for c in spec.required]
    if spec.amount:
        checks.append(f"{spec.amount} > 0")
    checks.append("processing_status IS DISTINCT FROM 'CORRUPT'")
    others = [c for c in cols if c not in ("event_id", "bronze_processed_time")]
    order = ", ".join(["_ts DESC NULLS LAST", "bronze_processed_time DESC NULLS LAST"]
                      + [f"{c} DESC NULLS LAST" for c in others])
    out = []
    for c in cols:
        if c in spec.dropped:
            continue
        if c == "event_time":
            out.append("_ts AS event_time")
        elif c == "bronze_processed_time":
            out.append(f"{_ts(c)} AS bronze_processed_time")
        elif c in spec.date_or_time:
            out.append(f"{_date_or_time(c)} AS {c}")
        else:
            out.append(c)
    return (
        f"SELECT {', '.join(out)} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {order}) AS _rn FROM ("
        f"SELECT *, {_ts('event_time')} AS _ts FROM {spec.bronze_table} WHERE {' AND '.join(checks)}"
        f") v) r WHERE _rn = 1"
    )


def with_silver(body: str, *streams: str) -> str:
    """Prefix a statement with CTEs named silver_<stream>."""
    ctes = ", ".join(f"silver_{s} AS ({silver_select(s)})" for s in streams)
    return f"WITH {ctes} {body}"


_LATEST = "event_time DESC NULLS LAST, bronze_processed_time DESC NULLS LAST, event_id DESC NULLS LAST"

SILVER_ORDERS = silver_select("orders")
SILVER_PAYMENTS = silver_select("payments")
SILVER_INVENTORY = silver_select("inventory")
SILVER_DELIVERY = silver_select("delivery")
SILVER_CART = silver_select("cart")
SILVER_CUSTOMER_ACTIVITY = silver_select("customer_activity")
SILVER_PRODUCT_VIEWS = silver_select("product_views")

DIM_CUSTOMER = with_silver(
    "SELECT customer_id, customer_name, email, city, state, country, is_prime_customer FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_LATEST}) AS rn "
    "FROM silver_orders WHERE customer_id IS NOT NULL) WHERE rn = 1", "orders")

DIM_PRODUCT = with_silver(
    "SELECT product_id, product_name, category, price FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {_LATEST}) AS rn "
    "FROM silver_orders WHERE product_id IS NOT NULL) WHERE rn = 1", "orders")

DIM_LOCATION = with_silver(
    "SELECT DISTINCT city, state, country FROM silver_orders WHERE state IS NOT NULL", "orders")

DIM_PAYMENT = with_silver(
    "SELECT DISTINCT payment_method, payment_gateway, bank_name, currency FROM silver_payments "
    "WHERE payment_method IS NOT NULL", "payments")

DIM_DATE = with_silver(
    "SELECT d AS order_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, "
    "CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, "
    "CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(quarter(d) AS INTEGER) AS quarter, "
    "monthname(d) AS month_name, dayname(d) AS day_name FROM ("
    "SELECT DISTINCT CAST(event_time AS DATE) AS d FROM silver_orders WHERE event_time IS NOT NULL)", "orders")

FACT_ORDERS = with_silver(
    "SELECT event_id, event_time, order_id, customer_id, product_id, payment_method, order_status, quantity, "
    "price, total_amount, city, state, country, device_type, browser, is_prime_customer "
    "FROM silver_orders WHERE order_id IS NOT NULL", "orders")

FACT_PAYMENTS = with_silver(
    "SELECT event_id, event_time, payment_id, order_id, customer_id, payment_method, payment_status, "
    "payment_amount, currency, bank_name, transaction_reference, failure_reason, payment_gateway, device_type, "
    "ip_address FROM silver_payments WHERE payment_id IS NOT NULL", "payments")

_SALES_SUMMARY_BODY = (
    "SELECT CAST(event_time AS DATE) AS order_date, category, state, payment_method, order_status, "
    "COUNT(order_id) AS total_orders, CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold, "
    "CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_revenue, "
    "CAST(SUM(total_amount) AS DOUBLE) / COUNT(total_amount) AS average_order_value "
    "FROM silver_orders GROUP BY ALL"
)
SALES_SUMMARY = with_silver(_SALES_SUMMARY_BODY, "orders")

_TOP_PRODUCTS_ANALYTICS_BODY = (
    "SELECT product_id, product_name, category, COUNT(order_id) AS total_orders, "
    "CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold, "
    "CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_revenue, "
    "CAST(SUM(price) AS DOUBLE) / COUNT(price) AS average_product_price FROM silver_orders GROUP BY ALL"
)
TOP_PRODUCTS_ANALYTICS = with_silver(_TOP_PRODUCTS_ANALYTICS_BODY, "orders")

_INVENTORY_SUMMARY_BODY = (
    "SELECT product_id, product_name, warehouse_id, warehouse_name, stock_status, "
    "COUNT(inventory_id) AS total_inventory_events, CAST(SUM(current_stock) AS BIGINT) AS total_current_stock, "
    "CAST(SUM(current_stock) AS DOUBLE) / COUNT(current_stock) AS average_current_stock, "
    "CAST(SUM(quantity_changed) AS BIGINT) AS total_quantity_changed FROM silver_inventory GROUP BY ALL"
)
INVENTORY_SUMMARY = with_silver(_INVENTORY_SUMMARY_BODY, "inventory")

_CUSTOMER_BEHAVIOR_ANALYTICS_BODY = (
    "SELECT CAST(event_time AS DATE) AS activity_date, customer_id, activity_type, device_type, browser, city, "
    "state, COUNT(activity_id) AS total_activities, COUNT(session_id) AS total_sessions "
    "FROM silver_customer_activity GROUP BY ALL"
)
CUSTOMER_BEHAVIOR_ANALYTICS = with_silver(_CUSTOMER_BEHAVIOR_ANALYTICS_BODY, "customer_activity")

_DELIVERY_SUMMARY_BODY = (
    "SELECT delivery_status, delivery_partner, state, COUNT(delivery_id) AS total_delivery_events, "
    "CAST(SUM(delivery_charges) AS DOUBLE) / COUNT(delivery_charges) AS average_delivery_charges "
    "FROM silver_delivery GROUP BY ALL"
)
DELIVERY_SUMMARY = with_silver(_DELIVERY_SUMMARY_BODY, "delivery")


def _over_mart(mart_name: str, mart_body: str, stream: str, body: str) -> str:
    return f"WITH silver_{stream} AS ({silver_select(stream)}), {mart_name} AS ({mart_body}) {body}"


KPI_SUMMARY = _over_mart(
    "sales_summary", _SALES_SUMMARY_BODY, "orders",
    "SELECT CAST(SUM(total_revenue) AS DECIMAL(38,2)) AS total_revenue, "
    "CAST(SUM(total_orders) AS BIGINT) AS total_orders, "
    "CAST(SUM(total_quantity_sold) AS BIGINT) AS total_quantity_sold, "
    "SUM(average_order_value) / COUNT(average_order_value) AS avg_order_value FROM sales_summary")

REVENUE_TREND = _over_mart(
    "sales_summary", _SALES_SUMMARY_BODY, "orders",
    "SELECT order_date, CAST(SUM(total_revenue) AS DECIMAL(38,2)) AS daily_revenue, "
    "CAST(SUM(total_orders) AS BIGINT) AS daily_orders FROM sales_summary GROUP BY order_date "
    "ORDER BY order_date ASC NULLS LAST")

REALTIME_SALES_ANALYSIS = _over_mart(
    "sales_summary", _SALES_SUMMARY_BODY, "orders",
    "SELECT state, category, CAST(SUM(total_revenue) AS DECIMAL(38,2)) AS total_sales, "
    "CAST(SUM(total_orders) AS BIGINT) AS total_orders, "
    "CAST(SUM(total_quantity_sold) AS BIGINT) AS total_quantity_sold FROM sales_summary GROUP BY state, category "
    "ORDER BY total_sales DESC NULLS LAST, state ASC NULLS LAST, category ASC NULLS LAST")

TOP_PRODUCTS = _over_mart(
    "top_products_analytics", _TOP_PRODUCTS_ANALYTICS_BODY, "orders",
    "SELECT product_name, category, total_orders, total_quantity_sold, total_revenue FROM top_products_analytics "
    "ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST, "
    "category ASC NULLS LAST LIMIT 10")

FAILED_PAYMENT_ANALYSIS = with_silver(
    "SELECT payment_method, payment_gateway, failure_reason, COUNT(*) AS total_failed_payments, "
    "CAST(SUM(payment_amount) AS DECIMAL(28,2)) AS failed_amount FROM silver_payments "
    "WHERE payment_id IS NOT NULL AND payment_status = 'FAILED' GROUP BY ALL "
    "ORDER BY total_failed_payments DESC, payment_method ASC NULLS LAST, payment_gateway ASC NULLS LAST, "
    "failure_reason ASC NULLS LAST", "payments")

INVENTORY_ANALYSIS = _over_mart(
    "inventory_summary", _INVENTORY_SUMMARY_BODY, "inventory",
    "SELECT warehouse_name, product_name, stock_status, total_current_stock, average_current_stock "
    "FROM inventory_summary ORDER BY total_current_stock ASC NULLS LAST, warehouse_name ASC NULLS LAST, "
    "product_name ASC NULLS LAST, stock_status ASC NULLS LAST")

CUSTOMER_BEHAVIOR_ANALYSIS = _over_mart(
    "customer_behavior_analytics", _CUSTOMER_BEHAVIOR_ANALYTICS_BODY, "customer_activity",
    "SELECT activity_type, device_type, browser, state, COUNT(total_activities) AS total_activities, "
    "COUNT(total_sessions) AS total_sessions FROM customer_behavior_analytics GROUP BY ALL "
    "ORDER BY total_activities DESC, activity_type ASC NULLS LAST, device_type ASC NULLS LAST, "
    "browser ASC NULLS LAST, state ASC NULLS LAST")

DELIVERY_ANALYSIS = _over_mart(
    "delivery_summary", _DELIVERY_SUMMARY_BODY, "delivery",
    "SELECT delivery_status, delivery_partner, state, CAST(SUM(total_delivery_events) AS BIGINT) "
    "AS total_delivery_events, SUM(average_delivery_charges) / COUNT(average_delivery_charges) "
    "AS avg_delivery_charges FROM delivery_summary GROUP BY ALL "
    "ORDER BY total_delivery_events DESC, delivery_status ASC NULLS LAST, delivery_partner ASC NULLS LAST, "
    "state ASC NULLS LAST")

# --- analytics -------------------------------------------------------------------

_PRICED = "event_time IS NOT NULL AND total_amount IS NOT NULL"

CUSTOMER_LIFETIME_VALUE = with_silver(
    "SELECT customer_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS events, "
    "CAST(SUM(total_amount) AS DECIMAL(28,2)) AS revenue, MIN(event_time) AS first_order_time, "
    "MAX(event_time) AS last_order_time, "
    "CASE WHEN COUNT(DISTINCT order_id) > 0 THEN CAST(SUM(total_amount) AS DOUBLE) / COUNT(DISTINCT order_id) END "
    f"AS avg_order_value FROM silver_orders WHERE {_PRICED} GROUP BY customer_id", "orders")

RFM_SEGMENTS = with_silver(
    f"SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, "
    "r_score * 100 + f_score * 10 + m_score AS rfm FROM ("
    "SELECT *, CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) + 1 AS INTEGER) "
    "AS r_score, CAST(floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) + 1 AS INTEGER) "
    "AS f_score, CAST(floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n) + 1 AS INTEGER) "
    "AS m_score FROM ("
    "SELECT customer_id, CAST(floor((epoch_us(ref) - epoch_us(MAX(event_time))) / 86400000000) AS INTEGER) "
    "AS recency_days, COUNT(DISTINCT order_id) AS frequency, CAST(SUM(total_amount) AS DECIMAL(28,2)) AS monetary, "
    "COUNT(*) OVER () AS n "
    f"FROM silver_orders, (SELECT MAX(event_time) AS ref FROM silver_orders WHERE {_PRICED}) r "
    f"WHERE {_PRICED} GROUP BY customer_id, ref))", "orders")

_CUSTOMER_MONTHS = (
    "cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', event_time) AS DATE) AS month "
    "FROM silver_orders WHERE event_time IS NOT NULL), "
    "cf AS (SELECT customer_id, month, MIN(month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm)"
)

CUSTOMER_COHORT_RETENTION = with_silver(
    f", {_CUSTOMER_MONTHS}, c AS (SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) "
    "AS month_offset, COUNT(*) AS customers FROM cf GROUP BY ALL) "
    "SELECT c.cohort_month, c.month_offset, c.customers, s.customers AS cohort_size, "
    "CAST(c.customers AS DOUBLE) / s.customers AS retention FROM c JOIN c s "
    "ON s.cohort_month = c.cohort_month AND s.month_offset = 0", "orders").replace("WITH silver_orders", "WITH silver_orders", 1)

REPEAT_PURCHASE_RATE = with_silver(
    f", {_CUSTOMER_MONTHS} SELECT month, COUNT(*) AS customers, "
    "COUNT(*) FILTER (WHERE month > cohort_month) AS returning, "
    "CAST(COUNT(*) FILTER (WHERE month > cohort_month) AS DOUBLE) / COUNT(*) AS repeat_rate FROM cf GROUP BY month",
    "orders")

TOP_CUSTOMERS_BY_STATE = with_silver(
    "SELECT state, CAST(rank AS INTEGER) AS rank, customer_id, revenue, orders FROM ("
    "SELECT *, row_number() OVER (PARTITION BY state ORDER BY revenue DESC, customer_id ASC NULLS FIRST) AS rank "
    "FROM (SELECT state, customer_id, CAST(SUM(total_amount) AS DECIMAL(28,2)) AS revenue, "
    "COUNT(DISTINCT order_id) AS orders FROM silver_orders WHERE state IS NOT NULL AND total_amount IS NOT NULL "
    "GROUP BY state, customer_id)) WHERE rank <= 5", "orders")

SHARED_IP_ACCOUNTS = with_silver(
    "SELECT ip_address, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS payments, "
    "COUNT(*) FILTER (WHERE upper(trim(payment_status)) = 'FAILED') AS failed, "
    "CAST(SUM(payment_amount) AS DECIMAL(28,2)) AS amount FROM silver_payments WHERE ip_address IS NOT NULL "
    "GROUP BY ip_address HAVING COUNT(DISTINCT customer_id) >= 5", "payments")

REVENUE_BY_CATEGORY_MONTH = with_silver(
    ", m AS (SELECT category, CAST(date_trunc('month', event_time) AS DATE) AS month, "
    f"CAST(SUM(total_amount) AS DECIMAL(28,2)) AS revenue FROM silver_orders WHERE {_PRICED} GROUP BY ALL) "
    "SELECT m.category, m.month, m.revenue, p.revenue AS prev_revenue, "
    "CASE WHEN p.revenue <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth "
    "FROM m LEFT JOIN m p ON p.category IS NOT DISTINCT FROM m.category "
    "AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)", "orders")

_DAILY = (
    f", d AS (SELECT CAST(event_time AS DATE) AS day, SUM(total_amount) AS revenue FROM silver_orders "
    f"WHERE {_PRICED} GROUP BY 1), "
    "cal AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d), "
    "daily AS (SELECT cal.day, CAST(COALESCE(d.revenue, 0) AS DECIMAL(28,2)) AS revenue FROM cal "
    "LEFT JOIN d USING (day))"
)

RUNNING_DAILY_REVENUE = with_silver(
    f"{_DAILY} SELECT day, revenue, CAST(SUM(revenue) OVER (ORDER BY day) AS DECIMAL(38,2)) AS cumulative_revenue, "
    "AVG(CAST(revenue AS DOUBLE)) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) "
    "AS avg_7d FROM daily", "orders")

REVENUE_ANOMALY_DAYS = with_silver(
    f"{_DAILY}, s AS (SELECT day, revenue, "
    "COUNT(*) OVER w AS n, AVG(CAST(revenue AS DOUBLE)) OVER w AS baseline_mean, "
    "STDDEV_SAMP(CAST(revenue AS DOUBLE)) OVER w AS baseline_stddev FROM daily "
    "WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)) "
    "SELECT day, revenue, baseline_mean, baseline_stddev, z FROM (SELECT *, CASE WHEN baseline_stddev <> 0 THEN "
    "(CAST(revenue AS DOUBLE) - baseline_mean) / baseline_stddev END AS z FROM s WHERE n = 28) WHERE abs(z) > 3",
    "orders")

TOP_PRODUCTS_PER_CATEGORY = with_silver(
    "SELECT category, CAST(rank AS INTEGER) AS rank, product_id, revenue, units FROM ("
    "SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rank FROM ("
    "SELECT category, product_id, CAST(SUM(total_amount) AS DECIMAL(28,2)) AS revenue, "
    "CAST(SUM(quantity) AS BIGINT) AS units FROM silver_orders WHERE category IS NOT NULL "
    "AND product_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL)) WHERE rank <= 3", "orders")

ORDER_STATUS_LATEST = with_silver(
    "SELECT order_id, order_status, event_time AS status_time, first_event_time, events FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_LATEST}) AS rn, "
    "MIN(event_time) OVER (PARTITION BY order_id) AS first_event_time, "
    "COUNT(*) OVER (PARTITION BY order_id) AS events FROM silver_orders WHERE order_id IS NOT NULL) WHERE rn = 1",
    "orders")

ORDER_LINE_TOTALS = with_silver(
    "SELECT event_id, order_id, quantity, price, total_amount, "
    "CAST(quantity * price AS DECIMAL(38,2)) AS line_total, "
    "CASE WHEN total_amount IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL "
    "THEN total_amount = quantity * price END AS total_matches FROM silver_orders", "orders")

ORDER_PAYMENT_RECONCILIATION = with_silver(
    ", o AS (SELECT order_id, total_amount AS order_total FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_LATEST}) AS rn FROM silver_orders "
    "WHERE order_id IS NOT NULL) WHERE rn = 1), "
    "p AS (SELECT order_id, SUM(payment_amount) FILTER (WHERE upper(trim(payment_status)) = 'SUCCESS') AS paid, "
    "COUNT(*) AS attempts, COUNT(*) FILTER (WHERE upper(trim(payment_status)) = 'FAILED') AS failed "
    "FROM silver_payments WHERE order_id IS NOT NULL GROUP BY order_id) "
    "SELECT COALESCE(o.order_id, p.order_id) AS order_id, o.order_total, "
    "CAST(COALESCE(p.paid, 0) AS DECIMAL(28,2)) AS paid_amount, COALESCE(p.attempts, 0) AS attempts, "
    "COALESCE(p.failed, 0) AS failed, CASE WHEN o.order_id IS NULL THEN 'NO_ORDER' "
    "WHEN COALESCE(p.paid, 0) = 0 THEN 'UNPAID' WHEN p.paid = o.order_total THEN 'PAID' "
    "WHEN p.paid < o.order_total THEN 'UNDERPAID' WHEN p.paid > o.order_total THEN 'OVERPAID' END AS status "
    "FROM o FULL OUTER JOIN p ON o.order_id = p.order_id", "orders", "payments")

PAYMENT_SUCCESS_RATES = with_silver(
    "SELECT CAST(event_time AS DATE) AS payment_date, payment_gateway, COUNT(*) AS attempts, "
    "COUNT(*) FILTER (WHERE upper(trim(payment_status)) = 'SUCCESS') AS successes, "
    "COUNT(*) FILTER (WHERE upper(trim(payment_status)) = 'FAILED') AS failures, "
    "CAST(COUNT(*) FILTER (WHERE upper(trim(payment_status)) = 'SUCCESS') AS DOUBLE) / COUNT(*) AS success_rate "
    "FROM silver_payments WHERE event_time IS NOT NULL GROUP BY ALL", "payments")

REFUND_RETURN_RATES = with_silver(
    ", po AS (SELECT category, order_id, bool_or(upper(trim(order_status)) = 'RETURNED') AS ret, "
    "bool_or(upper(trim(order_status)) = 'CANCELLED') AS can FROM silver_orders WHERE category IS NOT NULL "
    "GROUP BY ALL), rf AS (SELECT DISTINCT order_id FROM silver_payments "
    "WHERE upper(trim(payment_status)) = 'REFUNDED') "
    "SELECT category, COUNT(po.order_id) AS orders, COUNT(*) FILTER (WHERE ret AND po.order_id IS NOT NULL) "
    "AS returned, COUNT(*) FILTER (WHERE can AND po.order_id IS NOT NULL) AS cancelled, "
    "COUNT(rf.order_id) AS refunded, "
    "CASE WHEN COUNT(po.order_id) > 0 THEN CAST(COUNT(*) FILTER (WHERE ret AND po.order_id IS NOT NULL) AS DOUBLE) "
    "/ COUNT(po.order_id) END AS return_rate FROM po LEFT JOIN rf ON rf.order_id = po.order_id GROUP BY category",
    "orders", "payments")

APPROX_ORDER_VALUE_QUANTILES_EXACT = with_silver(
    "SELECT category, COUNT(*) AS rows FROM silver_orders WHERE total_amount IS NOT NULL GROUP BY category",
    "orders")

INVENTORY_STOCK_STATUS = with_silver(
    "SELECT event_id, current_stock, reorder_level, stock_status, "
    "CASE WHEN current_stock <= reorder_level THEN 'LOW_STOCK' WHEN current_stock > reorder_level "
    "THEN 'AVAILABLE' END AS derived_status, CASE WHEN stock_status IS NOT NULL AND current_stock IS NOT NULL "
    "AND reorder_level IS NOT NULL THEN stock_status = CASE WHEN current_stock <= reorder_level THEN 'LOW_STOCK' "
    "ELSE 'AVAILABLE' END END AS status_matches FROM silver_inventory", "inventory")

INVENTORY_STOCK_ON_HAND = with_silver(
    "SELECT warehouse_id, product_id, current_stock, reorder_level, event_time AS as_of, "
    "CASE WHEN current_stock IS NOT NULL AND reorder_level IS NOT NULL THEN current_stock <= reorder_level END "
    f"AS is_low FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY {_LATEST}) AS rn "
    "FROM silver_inventory) WHERE rn = 1", "inventory")

STOCK_CONTINUITY_BREAKS = with_silver(
    "SELECT event_id, warehouse_id, product_id, event_time, previous_stock, quantity_changed, expected_stock, "
    "current_stock FROM (SELECT *, previous_stock + quantity_changed AS expected_stock FROM ("
    "SELECT *, lag(current_stock) OVER w AS previous_stock, row_number() OVER w AS n FROM silver_inventory "
    "WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL "
    "WINDOW w AS (PARTITION BY warehouse_id, product_id ORDER BY event_time, bronze_processed_time, event_id)) "
    "WHERE n > 1) WHERE expected_stock IS NOT NULL AND current_stock IS NOT NULL AND expected_stock <> current_stock",
    "inventory")

INVENTORY_MOVEMENT_DAILY = with_silver(
    "SELECT CAST(event_time AS DATE) AS movement_date, warehouse_id, change_reason, "
    "CAST(COALESCE(SUM(quantity_changed) FILTER (WHERE quantity_changed > 0), 0) AS BIGINT) AS units_in, "
    "CAST(COALESCE(SUM(-quantity_changed) FILTER (WHERE quantity_changed < 0), 0) AS BIGINT) AS units_out, "
    "COUNT(*) AS events FROM silver_inventory WHERE event_time IS NOT NULL GROUP BY ALL", "inventory")

DELIVERY_LEAD_TIMES = with_silver(
    "SELECT event_id, delivery_id, event_time, estimated_delivery_date, "
    "CAST(datediff('day', CAST(event_time AS DATE), CAST(estimated_delivery_date AS DATE)) AS INTEGER) AS lead_days "
    "FROM silver_delivery", "delivery")

DELIVERY_PERFORMANCE = with_silver(
    ", f AS (SELECT delivery_partner, CAST(event_time AS DATE) AS delivered, "
    "CAST(estimated_delivery_date AS DATE) AS promise FROM ("
    "SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY event_time, bronze_processed_time NULLS LAST, "
    "event_id) AS rn FROM silver_delivery WHERE delivery_id IS NOT NULL AND event_time IS NOT NULL "
    "AND upper(trim(delivery_status)) = 'DELIVERED') WHERE rn = 1) "
    "SELECT delivery_partner, COUNT(*) AS delivered, COUNT(*) FILTER (WHERE delivered <= promise) AS on_time, "
    "COUNT(*) FILTER (WHERE delivered > promise) AS late, COUNT(*) FILTER (WHERE promise IS NULL) AS no_promise, "
    "CAST(SUM(datediff('day', promise, delivered)) FILTER (WHERE delivered > promise) AS DOUBLE) "
    "/ NULLIF(COUNT(*) FILTER (WHERE delivered > promise), 0) AS avg_delay_days FROM f GROUP BY delivery_partner",
    "delivery")

ORDER_FULFILLMENT_TIMES = with_silver(
    ", p AS (SELECT order_id, MIN(event_time) AS placed_time FROM silver_orders WHERE order_id IS NOT NULL "
    "GROUP BY 1), d AS (SELECT order_id, MIN(event_time) AS delivered_time FROM silver_delivery "
    "WHERE order_id IS NOT NULL AND upper(trim(delivery_status)) = 'DELIVERED' GROUP BY 1) "
    "SELECT order_id, placed_time, delivered_time, "
    "(epoch_us(delivered_time) - epoch_us(placed_time)) / 1000000.0 / 3600.0 AS hours FROM p JOIN d USING (order_id) "
    "WHERE placed_time IS NOT NULL AND delivered_time IS NOT NULL", "orders", "delivery")

DELIVERY_STATUS_LATEST = with_silver(
    "SELECT delivery_id, delivery_status, event_time AS status_time, order_id, delivery_partner, statuses FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY {_LATEST}) AS rn FROM silver_delivery "
    "WHERE delivery_id IS NOT NULL) l JOIN (SELECT delivery_id AS did, "
    "COUNT(DISTINCT upper(trim(delivery_status))) AS statuses FROM silver_delivery WHERE delivery_id IS NOT NULL "
    "GROUP BY 1) s ON s.did = l.delivery_id WHERE rn = 1", "delivery")

SEARCH_KEYWORD_COUNTS = with_silver(
    "SELECT keyword, COUNT(*) AS searches, COUNT(DISTINCT customer_id) AS customers, "
    "COUNT(DISTINCT session_id) AS sessions FROM (SELECT *, "
    "NULLIF(lower(trim(regexp_replace(search_keyword, '\\s+', ' ', 'g'))), '') AS keyword "
    "FROM silver_customer_activity WHERE activity_type = 'SEARCH') WHERE keyword IS NOT NULL GROUP BY keyword",
    "customer_activity")

CART_ABANDONMENT = with_silver(
    ", c AS (SELECT cart_id, MIN(event_time) AS first_time, "
    "MIN(CASE WHEN rn = 1 THEN COALESCE(device_type, chr(1)) END) AS device_type, "
    "bool_or(upper(trim(cart_action)) = 'CHECKOUT_INITIATED') AS co, "
    "bool_or(upper(trim(cart_action)) = 'CART_ABANDONED') AS ab FROM (SELECT *, row_number() OVER ("
    "PARTITION BY cart_id ORDER BY event_time, event_id NULLS FIRST) AS rn FROM silver_cart "
    "WHERE event_time IS NOT NULL) GROUP BY cart_id) SELECT CAST(first_time AS DATE) AS cart_date, device_type, COUNT(*) AS carts, "
    "COUNT(*) FILTER (WHERE co) AS checked_out, COUNT(*) FILTER (WHERE ab AND NOT co) AS abandoned, "
    "COUNT(*) FILTER (WHERE NOT co AND NOT ab) AS open, "
    "CAST(COUNT(*) FILTER (WHERE ab AND NOT co) AS DOUBLE) / COUNT(*) AS abandonment_rate "
    "FROM (SELECT * REPLACE (NULLIF(device_type, chr(1)) AS device_type) FROM c) GROUP BY ALL",
    "cart")

CONVERSION_FUNNEL = with_silver(
    ", u AS (SELECT DISTINCT CAST(event_time AS DATE) AS day, customer_id, 'viewed' AS step FROM silver_product_views "
    "WHERE customer_id IS NOT NULL AND event_time IS NOT NULL UNION ALL "
    "SELECT DISTINCT CAST(event_time AS DATE), customer_id, CASE upper(trim(cart_action)) WHEN 'ADD_TO_CART' "
    "THEN 'carted' WHEN 'CHECKOUT_INITIATED' THEN 'checkout' ELSE 'other' END FROM silver_cart "
    "WHERE customer_id IS NOT NULL AND event_time IS NOT NULL UNION ALL "
    "SELECT DISTINCT CAST(event_time AS DATE), customer_id, 'ordered' FROM silver_orders "
    "WHERE customer_id IS NOT NULL AND event_time IS NOT NULL) "
    "SELECT day, COUNT(DISTINCT customer_id) FILTER (WHERE step = 'viewed') AS viewers, "
    "COUNT(DISTINCT customer_id) FILTER (WHERE step = 'carted') AS carted, "
    "COUNT(DISTINCT customer_id) FILTER (WHERE step = 'checkout') AS checkout, "
    "COUNT(DISTINCT customer_id) FILTER (WHERE step = 'ordered') AS ordered FROM u GROUP BY day",
    "product_views", "cart", "orders")

PRODUCT_VIEW_STATS = with_silver(
    "SELECT product_id, COUNT(*) AS views, COUNT(DISTINCT session_id) AS sessions, "
    "COUNT(DISTINCT customer_id) AS customers, CAST(SUM(view_duration_seconds) FILTER "
    "(WHERE view_duration_seconds >= 0) AS DOUBLE) / NULLIF(COUNT(view_duration_seconds) FILTER "
    "(WHERE view_duration_seconds >= 0), 0) AS avg_duration_seconds FROM silver_product_views GROUP BY product_id",
    "product_views")

SESSION_SUMMARY = with_silver(
    ", u AS (SELECT session_id, customer_id, event_time, 'a' AS src, NULL AS product_id, false AS co "
    "FROM silver_customer_activity UNION ALL SELECT session_id, customer_id, event_time, 'v', product_id, false "
    "FROM silver_product_views UNION ALL SELECT session_id, customer_id, event_time, 'c', NULL, "
    "upper(trim(cart_action)) = 'CHECKOUT_INITIATED' FROM silver_cart) "
    "SELECT session_id, MIN(customer_id) AS customer_id, MIN(event_time) AS start_time, MAX(event_time) AS end_time, "
    "CAST(trunc((epoch_us(MAX(event_time)) - epoch_us(MIN(event_time))) / 1000000) AS BIGINT) AS duration_seconds, "
    "COUNT(*) FILTER (WHERE src = 'a') AS activities, COUNT(*) FILTER (WHERE src = 'v') AS views, "
    "COUNT(*) FILTER (WHERE src = 'c') AS cart_events, COUNT(DISTINCT product_id) AS products_viewed, "
    "bool_or(co) AS checkout FROM u WHERE session_id IS NOT NULL AND event_time IS NOT NULL GROUP BY session_id",
    "customer_activity", "product_views", "cart")

SESSIONIZE_ACTIVITY = with_silver(
    ", g AS (SELECT customer_id, event_time, session_id, CASE WHEN lag(event_time) OVER w IS NULL OR "
    "epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s "
    "FROM silver_customer_activity WHERE customer_id IS NOT NULL AND event_time IS NOT NULL "
    "WINDOW w AS (PARTITION BY customer_id ORDER BY event_time)), "
    "n AS (SELECT *, SUM(s) OVER (PARTITION BY customer_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sn FROM g) "
    "SELECT customer_id, CAST(sn AS INTEGER) AS session_number, MIN(event_time) AS start_time, "
    "MAX(event_time) AS end_time, COUNT(*) AS events, COUNT(DISTINCT session_id) AS supplied_sessions "
    "FROM n GROUP BY customer_id, sn", "customer_activity")

HOURLY_ACTIVITY_HEATMAP = with_silver(
    "SELECT CAST(dayofweek(event_time) + 1 AS INTEGER) AS day_of_week, CAST(hour(event_time) AS INTEGER) AS hour, "
    "COUNT(*) AS events, COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT session_id) AS sessions "
    "FROM silver_customer_activity WHERE event_time IS NOT NULL GROUP BY ALL", "customer_activity")

VIEW_TO_ORDER_CONVERSION = with_silver(
    ", v AS (SELECT product_id, customer_id, MIN(event_time) AS viewed FROM silver_product_views "
    "WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL), "
    "o AS (SELECT product_id, customer_id, MAX(event_time) AS ordered FROM silver_orders "
    "WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL) "
    "SELECT product_id, COUNT(*) AS viewers, COUNT(*) FILTER (WHERE ordered >= viewed) AS converted, "
    "CAST(COUNT(*) FILTER (WHERE ordered >= viewed) AS DOUBLE) / COUNT(*) AS conversion_rate "
    "FROM v LEFT JOIN o USING (product_id, customer_id) GROUP BY product_id", "product_views", "orders")

PRODUCT_COPURCHASE_PAIRS = with_silver(
    ", a AS (SELECT DISTINCT cart_id, product_id FROM silver_cart WHERE upper(trim(cart_action)) = 'ADD_TO_CART'), "
    "n AS (SELECT COUNT(DISTINCT cart_id) AS carts FROM a), "
    "s AS (SELECT product_id, COUNT(*) AS carts FROM a WHERE product_id IS NOT NULL GROUP BY 1), "
    "p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS carts FROM a x JOIN a y "
    "ON x.cart_id IS NOT DISTINCT FROM y.cart_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING COUNT(*) >= 3) "
    "SELECT product_a, product_b, p.carts, CAST(p.carts AS DOUBLE) / n.carts AS support, "
    "CAST(p.carts AS DOUBLE) / s.carts AS confidence_a_to_b FROM p, n, s WHERE s.product_id = p.product_a",
    "cart")

_ACTIVE = (
    ", u AS (SELECT CAST(event_time AS DATE) AS day, customer_id, true AS o FROM silver_orders "
    "WHERE customer_id IS NOT NULL AND event_time IS NOT NULL UNION ALL "
    "SELECT CAST(event_time AS DATE), customer_id, false FROM silver_product_views "
    "WHERE customer_id IS NOT NULL AND event_time IS NOT NULL UNION ALL "
    "SELECT CAST(event_time AS DATE), customer_id, false FROM silver_cart "
    "WHERE customer_id IS NOT NULL AND event_time IS NOT NULL UNION ALL "
    "SELECT CAST(event_time AS DATE), customer_id, false FROM silver_customer_activity "
    "WHERE customer_id IS NOT NULL AND event_time IS NOT NULL)"
)

DISTINCT_CUSTOMERS_DAILY = with_silver(
    f"{_ACTIVE} SELECT day, COUNT(DISTINCT customer_id) AS active_customers, "
    "COUNT(DISTINCT customer_id) FILTER (WHERE o) AS ordering_customers FROM u GROUP BY day",
    "orders", "product_views", "cart", "customer_activity")

PRODUCT_VIEW_COUNTS = with_silver(
    "SELECT product_id, COUNT(*) AS views FROM silver_product_views WHERE product_id IS NOT NULL GROUP BY 1",
    "product_views")

DIM_PRODUCT_PRICE_HISTORY = with_silver(
    ", r AS (SELECT product_id, price, event_time, bronze_processed_time, event_id, CASE WHEN lag(price) OVER w IS DISTINCT FROM price "
    "OR row_number() OVER w = 1 THEN 1 ELSE 0 END AS s FROM silver_orders WHERE product_id IS NOT NULL "
    "AND price IS NOT NULL AND event_time IS NOT NULL "
    "WINDOW w AS (PARTITION BY product_id ORDER BY event_time, bronze_processed_time, event_id)), "
    "v AS (SELECT *, SUM(s) OVER (PARTITION BY product_id ORDER BY event_time, bronze_processed_time, event_id "
    "ROWS UNBOUNDED PRECEDING) "
    "AS version FROM r), g AS (SELECT product_id, version, any_value(price) AS price, MIN(event_time) AS valid_from, "
    "COUNT(*) AS events FROM v GROUP BY ALL) "
    "SELECT product_id, CAST(version AS INTEGER) AS version, price, valid_from, "
    "lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) AS valid_to, events FROM g", "orders")

# --- data quality ----------------------------------------------------------------


def _rejected(stream: str) -> str:
    spec = SILVER_SPECS[stream]
    cols = [f.name for f in bronze_schema(stream).fields]
    reason = "CASE WHEN processing_status = 'CORRUPT' THEN 'corrupt' "
    reason += " ".join(f"WHEN {c} IS NULL THEN 'missing_{c}'" for c in spec.required)
    if spec.amount:
        reason += f" WHEN NOT COALESCE({spec.amount} > 0, false) THEN 'bad_{spec.amount}'"
    reason += " END"
    others = [c for c in cols if c not in ("event_id", "bronze_processed_time")]
    order = ", ".join(["_ts DESC NULLS LAST", "bronze_processed_time DESC NULLS LAST"]
                      + [f"{c} DESC NULLS LAST" for c in others])
    return (
        f"SELECT '{spec.job}' AS source, event_id, bronze_processed_time, "
        f"COALESCE(reason, CASE WHEN row_number() OVER (PARTITION BY reason IS NULL, event_id ORDER BY {order}) > 1 "
        f"THEN 'duplicate' END) AS reason FROM (SELECT *, {reason} AS reason, {_ts('event_time')} AS _ts "
        f"FROM {spec.bronze_table})"
    )


REJECTED_EVENTS = (
    "SELECT * FROM (" + " UNION ALL ".join(
        _rejected(s) for s in ("orders", "payments", "inventory", "delivery", "cart", "customer_activity"))
    + ") WHERE reason IS NOT NULL"
)


def _profile(stream: str) -> str:
    spec = SILVER_SPECS[stream]
    checks = [f"{c} IS NOT NULL" for c in spec.required]
    if spec.amount:
        checks.append(f"COALESCE({spec.amount} > 0, false)")
    return (
        f"SELECT '{spec.bronze_table}' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE event_id IS NULL) "
        "AS null_event_id, COUNT(DISTINCT event_id) AS distinct_event_id, "
        f"COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {spec.bronze_table})) AS exact_repeats, "
        f"COUNT(*) FILTER (WHERE event_time IS NOT NULL AND ({_ts('event_time')}) IS NULL) AS bad_event_time, "
        f"COUNT(*) FILTER (WHERE NOT ({' AND '.join(checks)})) AS failed_checks FROM {spec.bronze_table}"
    )


DATA_QUALITY_REPORT = " UNION ALL ".join(_profile(s) for s in SILVER_SPECS)


def _lateness(stream: str) -> str:
    table = SILVER_SPECS[stream].bronze_table
    late = f"(epoch_us({_ts('bronze_processed_time')}) - epoch_us({_ts('event_time')}))"
    return (
        f"SELECT '{table}' AS table_name, bucket, COUNT(*) AS rows, MAX(secs) AS max_lateness_seconds FROM ("
        f"SELECT CASE WHEN {late} IS NULL THEN 'unknown' WHEN {late} < 0 THEN 'negative' "
        f"WHEN {late} < 60000000 THEN '<1m' WHEN {late} < 3600000000 THEN '1m-1h' "
        f"WHEN {late} < 86400000000 THEN '1h-1d' WHEN {late} < 604800000000 THEN '1d-7d' ELSE '>=7d' END AS bucket, "
        f"CAST(trunc({late} / 1000000) AS BIGINT) AS secs FROM {table}) GROUP BY bucket"
    )


LATE_ARRIVAL_REPORT = " UNION ALL ".join(_lateness(s) for s in SILVER_SPECS)


def _enum_audit() -> str:
    from shoplake.schemas import BRONZE_TABLES, ENUM_COLUMNS, ENUM_DOMAINS

    parts = []
    for stream, columns in ENUM_COLUMNS.items():
        for c in columns:
            domain = ", ".join(f"'{v}'" for v in ENUM_DOMAINS[c])
            parts.append(f"SELECT '{BRONZE_TABLES[stream]}' AS table_name, '{c}' AS column_name, {c} AS value, "
                         f"COUNT(*) AS rows FROM {BRONZE_TABLES[stream]} WHERE {c} IS NOT NULL "
                         f"AND {c} NOT IN ({domain}) GROUP BY {c}")
    return " UNION ALL ".join(parts)


ENUM_VALUE_AUDIT = _enum_audit()

REFERRER_ATTRIBUTION = with_silver(
    ", o AS (SELECT customer_id, order_id, MIN(event_time) AS order_time, FIRST(total_amount ORDER BY " + _LATEST + ") AS amount "
    "FROM silver_orders WHERE event_time IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT customer_id, event_id, event_time, lower(regexp_extract(referrer_url, '//([^/?#:]*)', 1)) AS host "
    "FROM silver_customer_activity WHERE event_time IS NOT NULL), "
    "m AS (SELECT o.*, r.host, r.event_time, row_number() OVER (PARTITION BY o.customer_id, o.order_id "
    "ORDER BY r.event_time DESC NULLS LAST, r.event_id DESC NULLS LAST) AS n FROM o LEFT JOIN r "
    "ON r.customer_id = o.customer_id AND r.event_time <= o.order_time AND r.host NOT IN ('', 'www.shop.example')) "
    "SELECT host AS referrer_host, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers, "
    "CAST(SUM(amount) AS DECIMAL(28,2)) AS revenue, AVG(date_diff('microsecond', event_time, order_time) / 3.6e9) AS avg_hours "
    "FROM m WHERE n = 1 GROUP BY host", "orders", "customer_activity")

DIM_CUSTOMER_HISTORY = with_silver(
    ", r AS (SELECT *, struct_pack(a := customer_name, b := email, c := city, d := state, e := country, f := is_prime_customer) AS attrs "
    "FROM silver_orders WHERE customer_id IS NOT NULL AND event_time IS NOT NULL), "
    "s AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(attrs) OVER w IS DISTINCT FROM attrs THEN 1 ELSE 0 END AS starts FROM r "
    "WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, bronze_processed_time NULLS FIRST, event_id NULLS FIRST)), "
    "v AS (SELECT *, row_number() OVER w AS version, lead(event_time) OVER w AS valid_to FROM s WHERE starts = 1 "
    "WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, bronze_processed_time NULLS FIRST, event_id NULLS FIRST)) "
    "SELECT customer_id, CAST(version AS INTEGER) AS version, customer_name, email, city, state, country, is_prime_customer, "
    "event_time AS valid_from, valid_to, valid_to IS NULL AS is_current FROM v", "orders")

INVENTORY_SNAPSHOT_DAILY = with_silver(
    ", r AS (SELECT *, CAST(event_time AS DATE) AS day, row_number() OVER (PARTITION BY warehouse_id, product_id "
    "ORDER BY event_time, bronze_processed_time NULLS FIRST, event_id NULLS FIRST) AS n FROM silver_inventory "
    "WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL), "
    "s AS (SELECT *, SUM(CASE WHEN n = 1 THEN current_stock ELSE coalesce(quantity_changed, 0) END) "
    "OVER (PARTITION BY warehouse_id, product_id ORDER BY n) AS level FROM r), "
    "g AS (SELECT warehouse_id, product_id, MIN(day) AS first_day FROM r GROUP BY ALL), "
    "d AS (SELECT warehouse_id, product_id, "
    "unnest(generate_series(first_day, (SELECT MAX(day) FROM r), INTERVAL 1 DAY))::DATE AS snapshot_date FROM g) "
    "SELECT snapshot_date, warehouse_id, product_id, CAST(arg_max(level, n) AS BIGINT) AS closing_stock, "
    "arg_max(current_stock, n) AS recorded_stock, COUNT(*) FILTER (WHERE day = snapshot_date) AS movements "
    "FROM d JOIN s USING (warehouse_id, product_id) WHERE day <= snapshot_date GROUP BY ALL", "inventory")

DELIVERY_ESTIMATES = with_silver(
    ", r AS (SELECT *, upper(trim(delivery_status)) AS status FROM silver_delivery WHERE event_time IS NOT NULL AND delivery_id IS NOT NULL), "
    "f AS (SELECT delivery_id, order_id, delivery_partner, state, event_time AS start_time, row_number() OVER "
    "(PARTITION BY delivery_id ORDER BY event_time, event_id NULLS FIRST) AS n FROM r), "
    "e AS (SELECT delivery_id, MIN(event_time) FILTER (WHERE status = 'DELIVERED') AS delivered, "
    "coalesce(bool_or(status = 'RETURNED'), false) AS returned FROM r GROUP BY 1), "
    "s AS (SELECT *, date_diff('day', start_time::DATE, delivered::DATE) AS transit FROM f JOIN e USING (delivery_id) WHERE n = 1), "
    "u AS (SELECT delivery_partner AS p, state AS t, quantile_disc(transit, 0.5) AS usual FROM s WHERE delivered IS NOT NULL GROUP BY ALL), "
    "o AS (SELECT s.*, CAST(coalesce(usual, (SELECT quantile_disc(transit, 0.5) FROM s)) AS INTEGER) AS lead_days FROM s LEFT JOIN u "
    "ON delivery_partner IS NOT DISTINCT FROM p AND state IS NOT DISTINCT FROM t WHERE delivered IS NULL AND NOT returned) "
    "SELECT delivery_id, order_id, delivery_partner, state, start_time, lead_days, start_time + to_days(lead_days) AS estimated_delivery, "
    "CAST(date_diff('day', (start_time + to_days(lead_days))::DATE, (SELECT MAX(event_time)::DATE FROM r)) AS INTEGER) AS days_overdue FROM o",
    "delivery")

CUSTOMER_360 = with_silver(
    ", o AS (SELECT customer_id, COUNT(*) AS orders, SUM(amount) AS revenue FROM (SELECT customer_id, order_id, "
    "FIRST(total_amount ORDER BY " + _LATEST + ") AS amount FROM silver_orders GROUP BY ALL) GROUP BY 1), "
    "p AS (SELECT customer_id, COUNT(*) AS failed_payments FROM silver_payments WHERE upper(trim(payment_status)) = 'FAILED' GROUP BY 1), "
    "d AS (SELECT customer_id, COUNT(DISTINCT delivery_id) AS returned_shipments FROM silver_delivery "
    "WHERE upper(trim(delivery_status)) = 'RETURNED' GROUP BY 1), "
    "c AS (SELECT customer_id, COUNT(*) AS cart_adds FROM silver_cart WHERE upper(trim(cart_action)) = 'ADD_TO_CART' GROUP BY 1), "
    "s AS (SELECT customer_id, COUNT(*) AS searches FROM silver_customer_activity WHERE upper(trim(activity_type)) = 'SEARCH' GROUP BY 1), "
    "v AS (SELECT customer_id, COUNT(*) AS views FROM silver_product_views GROUP BY 1), "
    "t AS (SELECT customer_id, FIRST(category ORDER BY n DESC, category) AS top_category FROM (SELECT customer_id, category, COUNT(*) AS n "
    "FROM silver_product_views WHERE category IS NOT NULL GROUP BY ALL) GROUP BY 1), "
    "x AS (SELECT customer_id, COUNT(DISTINCT session_id) AS sessions FROM (SELECT customer_id, session_id FROM silver_cart UNION ALL "
    "SELECT customer_id, session_id FROM silver_customer_activity UNION ALL SELECT customer_id, session_id FROM silver_product_views) GROUP BY 1), "
    "a AS (SELECT customer_id, MIN(event_time) AS first_seen, MAX(event_time) AS last_seen FROM ("
    + " UNION ALL ".join(f"SELECT customer_id, event_time FROM silver_{s}" for s in
                         ("orders", "payments", "delivery", "cart", "customer_activity", "product_views"))
    + ") WHERE customer_id IS NOT NULL GROUP BY 1) "
    "SELECT a.customer_id, coalesce(orders, 0) AS orders, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue, "
    + ", ".join(f"coalesce({c}, 0) AS {c}" for c in ("failed_payments", "returned_shipments", "cart_adds", "searches", "views", "sessions"))
    + ", top_category, first_seen, last_seen FROM a " + " ".join(f"LEFT JOIN {t} USING (customer_id)" for t in "opdcsvtx"),
    "orders", "payments", "delivery", "cart", "customer_activity", "product_views")
