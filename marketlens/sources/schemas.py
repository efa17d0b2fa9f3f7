"""Schema definitions for the marketplace tables."""

from __future__ import annotations

from collections.abc import Iterable

SCHEMAS: dict[str, dict[str, str]] = {
    "market_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "double",
        "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "order_reviews": {
        "order_id": "string",
        "review_score": "int",
        "review_comment": "string",
        "review_written_at": "timestamp_ntz",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
        "product_photo_count": "int",
        "product_warranty_months": "int",
    },
    "category_translations": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
    },
    # Order timestamps arrive as strings in the change feed and are validated when an update is applied.
    "order_updates": {
        "update_id": "bigint",
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "string",
        "order_approved_at": "string",
        "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string",
        "updated_at": "timestamp_ntz",
    },
}

SOURCE_TABLES = tuple(
    table_name for table_name in SCHEMAS if table_name != "order_updates"
)

# These columns have declared types when present, but no workload requires them.
OPTIONAL_COLUMNS = frozenset(
    {
        "review_comment",
        "review_written_at",
        "product_photo_count",
        "product_warranty_months",
    }
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert column types to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


def require_columns(
    source: str, columns: Iterable[str], required: Iterable[str]
) -> None:
    """Raise `MissingColumnsError` listing any required columns that are missing from `source`."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the required columns: {', '.join(missing)}"
        )


def required_columns(table_name: str) -> list[str]:
    """Return the table's required columns."""
    return [name for name in SCHEMAS[table_name] if name not in OPTIONAL_COLUMNS]
