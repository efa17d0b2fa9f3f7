"""Delivery durations, geographic features and late-delivery risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from marketlens.functions.numbers import rounded_sort_key, to_indicator, clamp_min
from marketlens.functions.places import haversine_km, pad_postal_prefix
from marketlens.functions.times import elapsed_days
from marketlens.operators.orders import (
    APPROVED_AT,
    DELIVERED_AT,
    PROMISED_DELIVERY_AT,
    PURCHASED_AT,
    delivered_orders,
    late_flag,
    orders_with_customers,
)
from marketlens.operators.ranking import top_n_rows

OPEN_STATUSES = ("processing", "shipped")

# Delivery outcomes: actual versus promised delivery time.
OUTCOME_COLUMNS = ("delivery_days", "promised_delivery_days", "delay_days", "is_late")

# The remaining delivery table columns, all of which are known before delivery.
ORDER_FEATURE_COLUMNS = (
    "approval_days",
    "carrier_sla_days",
    "order_item_count",
    "product_count",
    "seller_count",
    "multiple_sellers",
    "order_total_price",
    "order_total_freight",
    "avg_item_price",
    "total_weight_g",
    "total_volume_cm3",
    "order_density_g_cm3",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
    "seller_zip_code_prefix",
    "seller_city",
    "seller_state",
    "primary_category",
    "customer_lat",
    "customer_lng",
    "seller_lat",
    "seller_lng",
    "distance_km",
    "seller_customer_same_state",
)


def completed_deliveries(orders: DataFrame) -> DataFrame:
    """Return delivered orders with durations, excluding those with a null timestamp or delivery before purchase."""
    valid_df = _with_promised_and_approval_days(delivered_orders(orders)).filter(
        col(DELIVERED_AT) >= col(PURCHASED_AT)
    )
    actual_days = _days_from_purchase(DELIVERED_AT)
    return valid_df.withColumns(
        {
            "delivery_days": actual_days,
            "delay_days": actual_days - col("promised_delivery_days"),
            "is_late": late_flag(),
        }
    )


def open_orders(orders: DataFrame) -> DataFrame:
    """Return in-progress orders that have an approval timestamp and a promised delivery date."""
    return _with_promised_and_approval_days(
        orders.filter(col("order_status").isin(*OPEN_STATUSES))
    )


def compute_postal_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute the mean coordinates of each padded postal prefix, including duplicate points and outliers."""
    prefix = pad_postal_prefix(col("geolocation_zip_code_prefix")).alias(
        "zip_code_prefix"
    )
    return geolocation.groupBy(prefix).agg(
        count("*").alias("points"),
        avg("geolocation_lat").alias("latitude"),
        avg("geolocation_lng").alias("longitude"),
    )


def build_order_routes(
    orders: DataFrame,
    customers: DataFrame,
    item_summary: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Add customer and seller coordinates, and the distance between them, to each order.

    `item_summary` has one row per order, with its primary seller's address. Orders with no matching
    customer or no items are dropped. `orders` may be a streaming DataFrame.
    """
    routes = (
        orders_with_customers(orders, customers)
        .withColumn(
            "customer_zip_code_prefix",
            pad_postal_prefix(col("customer_zip_code_prefix")),
        )
        .join(item_summary, "order_id")
    )
    for party in ("customer", "seller"):
        coordinates = centroids.select("zip_code_prefix", "latitude", "longitude")
        join_key = f"{party}_zip_code_prefix"
        routes = routes.join(
            coordinates.toDF(join_key, f"{party}_lat", f"{party}_lng"), join_key, "left"
        )
    return routes.withColumns(
        {
            "distance_km": haversine_km(
                *map(col, ("seller_lat", "seller_lng", "customer_lat", "customer_lng"))
            ),
            "seller_customer_same_state": to_indicator(
                col("seller_state") == col("customer_state")
            ),
        }
    )


def with_order_features(
    orders: DataFrame,
    customers: DataFrame,
    item_summary: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Enrich completed deliveries or open orders with all `ORDER_FEATURE_COLUMNS`.

    `carrier_sla_days` is the time the sellers had to hand the last unit to the carrier.
    """
    carrier_sla_days = clamp_min(_days_from_purchase("last_shipping_limit_date"), 0.0)
    return build_order_routes(orders, customers, item_summary, centroids).withColumn(
        "carrier_sla_days", carrier_sla_days
    )


def with_delay_risk(predictions: DataFrame, threshold_days: float = 0.0) -> DataFrame:
    """Flag orders whose `predicted_delivery_days` exceeds `promised_delivery_days` by more than `threshold_days`."""
    margin = col("predicted_delivery_days") - col("promised_delivery_days")
    return predictions.withColumns(
        {
            "delay_risk_margin": margin,
            "delay_risk": to_indicator(margin > threshold_days),
        }
    )


def riskiest_orders(risk_df: DataFrame, n: int = 30) -> DataFrame:
    """Return the top `n` flagged orders, ranked by descending delay risk margin."""
    sort_order = [rounded_sort_key(col("delay_risk_margin"), 6).desc(), "order_id"]
    return top_n_rows(risk_df.filter(col("delay_risk") == 1), sort_order, n)


def _with_promised_and_approval_days(orders: DataFrame) -> DataFrame:
    valid_df = orders.filter(
        col(APPROVED_AT).isNotNull() & col(PROMISED_DELIVERY_AT).isNotNull()
    )
    return valid_df.withColumns(
        {
            "promised_delivery_days": _days_from_purchase(PROMISED_DELIVERY_AT),
            "approval_days": _days_from_purchase(APPROVED_AT),
        }
    )


def _days_from_purchase(timestamp_col: str) -> Column:
    return elapsed_days(col(PURCHASED_AT), col(timestamp_col))
