"""Product-level metrics and customer purchase history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, try_divide

from marketlens.functions.numbers import total
from marketlens.operators.orders import (
    delivered_items,
    delivered_orders,
    orders_with_customers,
)
from marketlens.runtime import broadcast_if_small


def translate_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Replace `product_category_name` with `category`: the English name, falling back to the local name or null."""
    local_col = "product_category_name"
    english_col = "product_category_name_english"
    return (
        products.join(translations.select(local_col, english_col), local_col, "left")
        .withColumn("category", coalesce(english_col, local_col))
        .drop(local_col, english_col)
    )


def product_volume() -> Column:
    """Compute product volume in cubic centimetres, or null if any dimension is null."""
    return (
        col("product_length_cm").cast("double")
        * col("product_height_cm")
        * col("product_width_cm")
    )


def product_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate delivered sales by product: mean price and freight, revenue, distinct orders and priced units."""
    return (
        delivered_items(_aggregate_order_lines(items), orders)
        .groupBy("product_id")
        .agg(*_sales_aggregates())
    )


def product_reviews(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the mean score and score count for each reviewed product.

    Reviews are weighted by unit count: an order with two units and two reviews contributes four scores.
    """
    order_lines = _aggregate_order_lines(items).join(
        _delivered_with_reviews(orders, reviews, "inner"), "order_id"
    )
    return order_lines.groupBy("product_id").agg(*_review_aggregates())


def build_product_summary(
    products: DataFrame,
    translations: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build the uncleaned product table: attributes, sales and reviews for known products with delivered sales."""
    order_lines = _aggregate_order_lines(items).join(
        _delivered_with_reviews(orders, reviews, "left"), "order_id"
    )
    metrics = order_lines.groupBy("product_id").agg(
        *_sales_aggregates(), *_review_aggregates()
    )
    return translate_categories(products.join(metrics, "product_id"), translations)


def purchased_units(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each unit delivered to a known customer with its price, without deduplication or imputation."""
    order_customers = orders_with_customers(delivered_orders(orders), customers).select(
        "order_id", "customer_unique_id"
    )
    return items.join(order_customers, "order_id").select(
        "customer_unique_id", "product_id", "price"
    )


def purchase_history(units: DataFrame, translated_products: DataFrame) -> DataFrame:
    """Add `category` to the output of `purchased_units`. It is null for unknown or uncategorised products."""
    categorised_df = units.join(
        translated_products.select("product_id", "category"), "product_id", "left"
    )
    return categorised_df.select(
        "customer_unique_id", "product_id", "category", "price"
    )


def _aggregate_order_lines(items: DataFrame) -> DataFrame:
    """Aggregate items by order and product, so a product's row count equals its distinct order count."""
    return items.groupBy("order_id", "product_id").agg(
        count("*").alias("units"),
        F.sum("price").alias("price"),
        count("price").alias("prices"),
        F.sum("freight_value").alias("freight"),
        count("freight_value").alias("freights"),
    )


def _delivered_with_reviews(
    orders: DataFrame, reviews: DataFrame, how: str
) -> DataFrame:
    """Join each delivered order to the sum and count of its review scores."""
    score = col("review_score")
    review_totals = reviews.groupBy("order_id").agg(
        F.sum(score).alias("points"), count(score).alias("scores")
    )
    return broadcast_if_small(
        delivered_orders(orders).select("order_id").join(review_totals, "order_id", how)
    )


def _sales_aggregates() -> list[Column]:
    return [
        try_divide(F.sum("price"), F.sum("prices")).alias("avg_price"),
        total("price").alias("total_revenue"),
        try_divide(F.sum("freight"), F.sum("freights")).alias("avg_freight"),
        count("*").alias("total_orders"),
        total("prices").alias("total_items_sold"),
    ]


def _review_aggregates() -> list[Column]:
    """Weight review totals by unit count, which equals aggregating all unit-review pairs but avoids join fan-out."""
    score_count = F.sum(col("units") * col("scores"))
    score_sum = F.sum(col("units").cast("double") * col("points"))
    return [
        try_divide(score_sum, score_count).alias("avg_review_score"),
        score_count.alias("review_count"),
    ]
