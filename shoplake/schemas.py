"""Declared schemas of the seven event streams and the silver cleaning rules.

Every event is a flat JSON object.  Bronze adds two stamps to each stream's
fields: ``processing_status`` and ``bronze_processed_time`` (text).  Money is
``DECIMAL(18,2)``, counts are ``BIGINT``; times stay text in bronze and are
parsed in silver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Stream name -> the stream's event fields, in source order (Spark DDL).
STREAM_FIELDS: dict[str, str] = {
    "orders": (
        "event_id STRING, event_type STRING, event_time STRING, order_id STRING, customer_id STRING, "
        "customer_name STRING, email STRING, phone_number STRING, city STRING, state STRING, "
        "country STRING, pincode STRING, product_id STRING, product_name STRING, category STRING, "
        "quantity BIGINT, price DECIMAL(18,2), total_amount DECIMAL(18,2), payment_method STRING, "
        "order_status STRING, shipping_address STRING, device_type STRING, browser STRING, "
        "is_prime_customer BOOLEAN"
    ),
    "payments": (
        "event_id STRING, event_type STRING, event_time STRING, payment_id STRING, order_id STRING, "
        "customer_id STRING, customer_name STRING, email STRING, payment_method STRING, "
        "payment_status STRING, payment_amount DECIMAL(18,2), currency STRING, bank_name STRING, "
        "transaction_reference STRING, failure_reason STRING, payment_gateway STRING, "
        "device_type STRING, ip_address STRING"
    ),
    "inventory": (
        "event_id STRING, event_type STRING, event_time STRING, inventory_id STRING, product_id STRING, "
        "product_name STRING, warehouse_id STRING, warehouse_name STRING, current_stock BIGINT, "
        "reorder_level BIGINT, stock_status STRING, quantity_changed BIGINT, change_reason STRING"
    ),
    "delivery": (
        "event_id STRING, event_type STRING, event_time STRING, delivery_id STRING, order_id STRING, "
        "customer_id STRING, customer_name STRING, phone_number STRING, delivery_status STRING, "
        "delivery_partner STRING, tracking_number STRING, shipping_address STRING, city STRING, "
        "state STRING, country STRING, pincode STRING, estimated_delivery_date STRING, "
        "delivery_charges DECIMAL(18,2), is_express_delivery BOOLEAN"
    ),
    "cart": (
        "event_id STRING, event_type STRING, event_time STRING, cart_id STRING, customer_id STRING, "
        "customer_name STRING, email STRING, product_id STRING, product_name STRING, cart_action STRING, "
        "quantity BIGINT, price DECIMAL(18,2), total_amount DECIMAL(18,2), device_type STRING, "
        "browser STRING, session_id STRING, is_logged_in BOOLEAN"
    ),
    "customer_activity": (
        "event_id STRING, event_type STRING, event_time STRING, activity_id STRING, customer_id STRING, "
        "customer_name STRING, email STRING, activity_type STRING, session_id STRING, "
        "search_keyword STRING, page_url STRING, referrer_url STRING, device_type STRING, "
        "browser STRING, ip_address STRING, city STRING, state STRING, country STRING"
    ),
    "product_views": (
        "event_id STRING, event_type STRING, event_time STRING, view_id STRING, customer_id STRING, "
        "customer_name STRING, email STRING, product_id STRING, product_name STRING, category STRING, "
        "product_price DECIMAL(18,2), view_duration_seconds BIGINT, device_type STRING, browser STRING, "
        "ip_address STRING, city STRING, state STRING, country STRING, session_id STRING, "
        "is_logged_in BOOLEAN"
    ),
}

# Stream name -> bronze table name.
BRONZE_TABLES: dict[str, str] = {
    "orders": "order_events",
    "payments": "payment_events",
    "inventory": "inventory_events",
    "delivery": "delivery_events",
    "cart": "cart_events",
    "customer_activity": "activity_events",
    "product_views": "view_events",
}

STREAMS: tuple[str, ...] = tuple(STREAM_FIELDS)

BRONZE_STAMPS = "processing_status STRING, bronze_processed_time STRING"

PROCESSED = "PROCESSED"
CORRUPT = "CORRUPT"


_SIMPLE_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "BOOLEAN": T.BooleanType(),
    "DECIMAL(18,2)": T.DecimalType(18, 2),
}


def _struct(ddl: str) -> T.StructType:
    # The declared fields use four flat types only; the one comma inside
    # DECIMAL(18,2) is protected by splitting on ", " (comma and space).
    fields = []
    for item in ddl.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name.strip()], True))
    return T.StructType(fields)


def stream_schema(stream: str) -> T.StructType:
    """The event fields of one stream, as sent by its producer."""
    return _struct(STREAM_FIELDS[stream])


def bronze_schema(stream: str) -> T.StructType:
    """The bronze table schema: the event fields plus the ingest stamps."""
    return _struct(f"{STREAM_FIELDS[stream]}, {BRONZE_STAMPS}")


def stream_field_names(stream: str) -> list[str]:
    return [f.name for f in stream_schema(stream).fields]


@dataclass(frozen=True)
class SilverSpec:
    """How one stream is cleaned into its silver table.

    ``required`` columns must be non-null (empty text passes), in the order
    rejection reasons are reported; ``amount`` must be above zero when set;
    ``dropped`` columns are personal fields left out of silver;
    ``date_or_time`` columns are text holding a date or a date-time, parsed
    to a timestamp.
    """

    job: str
    stream: str
    required: tuple[str, ...]
    amount: str | None = None
    dropped: tuple[str, ...] = ()
    date_or_time: tuple[str, ...] = field(default_factory=tuple)

    @property
    def bronze_table(self) -> str:
        return BRONZE_TABLES[self.stream]


SILVER_SPECS: dict[str, SilverSpec] = {
    "orders": SilverSpec(
        "silver_orders", "orders", ("order_id", "customer_id"), amount="total_amount",
        dropped=("phone_number", "pincode", "shipping_address"),
    ),
    "payments": SilverSpec(
        "silver_payments", "payments", ("payment_id", "order_id", "customer_id"), amount="payment_amount",
    ),
    "inventory": SilverSpec("silver_inventory", "inventory", ("inventory_id", "product_id", "current_stock")),
    "delivery": SilverSpec(
        "silver_delivery", "delivery", ("delivery_id", "order_id", "customer_id"),
        date_or_time=("estimated_delivery_date",),
    ),
    "cart": SilverSpec("silver_cart", "cart", ("cart_id", "customer_id", "product_id")),
    "customer_activity": SilverSpec(
        "silver_customer_activity", "customer_activity", ("activity_id", "customer_id", "activity_type"),
    ),
    "product_views": SilverSpec("silver_product_views", "product_views", ("view_id", "product_id")),
}

# The six silver jobs the pipeline rebuilds on each refresh, in build order.
PIPELINE_SILVER_STREAMS: tuple[str, ...] = (
    "orders", "payments", "inventory", "delivery", "cart", "customer_activity",
)

# Known value domains of the enum-like text fields (exact text), as the
# producers emit them.  Values outside these are drift worth auditing.
ENUM_DOMAINS: dict[str, tuple[str, ...]] = {
    "payment_method": ("UPI", "CREDIT_CARD", "DEBIT_CARD", "NET_BANKING", "COD", "WALLET"),
    "order_status": ("PLACED", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED"),
    "payment_status": ("SUCCESS", "FAILED", "PENDING", "REFUNDED"),
    "change_reason": ("ORDER_PLACED", "ORDER_CANCELLED", "STOCK_REPLENISHED", "RETURN_RECEIVED", "DAMAGED_STOCK"),
    "stock_status": ("LOW_STOCK", "AVAILABLE"),
    "delivery_status": (
        "ORDER_PLACED", "PACKED", "SHIPPED", "OUT_FOR_DELIVERY", "DELIVERED", "DELAYED", "RETURNED",
    ),
    "cart_action": ("ADD_TO_CART", "REMOVE_FROM_CART", "UPDATE_QUANTITY", "CHECKOUT_INITIATED", "CART_ABANDONED"),
    "activity_type": (
        "LOGIN", "LOGOUT", "SEARCH", "PRODUCT_CLICK", "ADD_TO_WISHLIST", "REMOVE_FROM_WISHLIST",
        "FILTER_APPLIED", "SORT_APPLIED", "PAGE_VIEW", "PROFILE_UPDATED",
    ),
}

# Which enum columns each bronze table carries (audited streams only).
ENUM_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders": ("payment_method", "order_status"),
    "payments": ("payment_method", "payment_status"),
    "inventory": ("stock_status", "change_reason"),
    "delivery": ("delivery_status",),
    "cart": ("cart_action",),
    "customer_activity": ("activity_type",),
}
