"""Schemas and primary keys of the shop's stored tables and request logs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
TEXT = StringType()
TIME = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(38, 2)
WEI = DecimalType(30, 0)
WEI_SUM = DecimalType(38, 0)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STORED_TABLES = {
    "products": _build_schema(product_id=LONG, name=TEXT, price=MONEY),
    "categories": _build_schema(category_id=LONG, name=TEXT),
    "product_categories": _build_schema(
        link_id=LONG, product_id=LONG, category_id=LONG
    ),
    "shop_orders": _build_schema(
        order_id=LONG, created_at=TIME, total=MONEY, status=TEXT, email=TEXT
    ),
    "order_items": _build_schema(
        order_id=LONG, product_id=LONG, unit_price=MONEY, quantity=LONG
    ),
    "escrows": _build_schema(
        order_id=LONG,
        state=TEXT,
        customer_address=TEXT,
        courier_address=TEXT,
        amount_wei=WEI,
    ),
    "accounts": _build_schema(
        user_id=LONG, email=TEXT, forename=TEXT, surname=TEXT, role_id=LONG
    ),
}

# Output schemas. A valid order's total can overflow the declared type, and its wei amount can overflow any decimal
# type, so totals always use maximum precision and wei amounts are always stored as digit strings.
PUBLISHED_TABLES = {
    **STORED_TABLES,
    "shop_orders": _build_schema(
        order_id=LONG, created_at=TIME, total=MONEY_SUM, status=TEXT, email=TEXT
    ),
    "escrows": _build_schema(
        order_id=LONG,
        state=TEXT,
        customer_address=TEXT,
        courier_address=TEXT,
        amount_wei=TEXT,
    ),
}

# The first column of each log is the arrival sequence number. Rows with the same value are exact duplicates.
REQUEST_LOGS = {
    "catalog_uploads": _build_schema(
        upload_id=LONG, ts=TIME, logged_at=TIME, content=TEXT
    ),
    "order_requests": _build_schema(
        seq=LONG, ts=TIME, logged_at=TIME, email=TEXT, body=TEXT
    ),
    "order_commands": _build_schema(
        seq=LONG,
        ts=TIME,
        logged_at=TIME,
        action=TEXT,
        caller_roles=ArrayType(TEXT),
        body=TEXT,
        actor_address=TEXT,
        balance_wei=WEI,
        fee_wei=WEI,
    ),
    "account_requests": _build_schema(
        seq=LONG,
        ts=TIME,
        logged_at=TIME,
        action=TEXT,
        email=TEXT,
        forename=TEXT,
        surname=TEXT,
        password=TEXT,
    ),
    "search_requests": _build_schema(
        seq=LONG,
        ts=TIME,
        logged_at=TIME,
        email=TEXT,
        name_term=TEXT,
        category_term=TEXT,
    ),
}

# One row per line of an uploaded price list. Rows with the same (upload_id, line_no) are exact duplicates.
PRICE_CHANGES = _build_schema(
    upload_id=LONG, line_no=LONG, ts=TIME, logged_at=TIME, product_id=LONG, price=MONEY
)

SCHEMAS = {**STORED_TABLES, **REQUEST_LOGS, "price_changes": PRICE_CHANGES}

PRIMARY_KEYS = {
    name: schema.names[: 2 if name in ("order_items", "price_changes") else 1]
    for name, schema in SCHEMAS.items()
}
