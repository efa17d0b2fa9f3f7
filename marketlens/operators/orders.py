"""Order-level facts: customer, item totals, payments, reviews and delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct

from marketlens.functions.numbers import to_indicator, total
from marketlens.functions.times import whole_days

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
DELIVERED_AT = "order_delivered_customer_date"
PROMISED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_TIMES = (PURCHASED_AT, APPROVED_AT, DELIVERED_AT, PROMISED_DELIVERY_AT)

UNKNOWN_PAYMENT = "unknown"


def is_delivered() -> Column:
    """Check that the status is exactly 'delivered', without normalising case or whitespace."""
    return col("order_status") == "delivered"


def late_flag() -> Column:
    """Return 1 if delivery was strictly after the promised time, else 0 (including when either timestamp is null)."""
    return to_indicator(col(DELIVERED_AT) > col(PROMISED_DELIVERY_AT))


def delivered_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(is_delivered())


def delivered_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter `items` to rows that belong to a delivered order."""
    return items.join(
        delivered_orders(orders).select("order_id"), "order_id", "left_semi"
    )


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each order to its customer's unique ID and address, dropping orders with no matching customer."""
    address_cols = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    return orders.join(
        customers.select("customer_id", "customer_unique_id", *address_cols),
        "customer_id",
    )


def order_item_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        total("price").alias("order_total_price"),
        total("freight_value").alias("order_total_freight"),
        count("*").alias("order_item_count"),
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Compute each order's total payment, mean number of instalments and primary payment type.

    The primary type comes from the largest single payment, so a card payment of 40 ranks above two
    vouchers of 30. Ties are broken by ascending payment type; null amounts and types rank last.
    """
    amount = col("payment_value")
    payment_type = col("payment_type")
    largest_payment = F.min(
        struct(amount.isNull(), -amount, payment_type.isNull(), payment_type)
    )
    return payments.groupBy("order_id").agg(
        total(amount).alias("order_payment"),
        avg("payment_installments").alias("order_installments"),
        largest_payment["payment_type"].alias("payment_type"),
    )


def order_review_scores(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("order_id").agg(avg("review_score").alias("review_score"))


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return one row per delivered order with a matching customer, even if it has no items, payments or reviews.

    Each detail table is aggregated to one row per order before the join to avoid fan-out.
    """
    return (
        orders_with_customers(delivered_orders(orders), customers)
        .join(order_item_totals(items), "order_id", "left")
        .join(order_payment_totals(payments), "order_id", "left")
        .join(order_review_scores(reviews), "order_id", "left")
        .select(
            "order_id",
            "customer_unique_id",
            "customer_state",
            PURCHASED_AT,
            "order_total_price",
            "order_total_freight",
            "order_item_count",
            "order_payment",
            "order_installments",
            coalesce("payment_type", lit(UNKNOWN_PAYMENT)).alias("payment_type"),
            "review_score",
            whole_days(col(PURCHASED_AT), col(DELIVERED_AT)).alias("delivery_days"),
            late_flag().alias("is_late"),
        )
    )
