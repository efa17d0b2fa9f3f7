"""Order-level basket aggregates: totals, weight, volume, and the dominant seller and category.

Items are shuffled once, by order, then pre-aggregated by (order, product), (order, seller) and
(order, category). Distinct counts and dominant values are plain aggregates over those subtotals,
so no window function or `collect_list` is needed, regardless of order size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, try_divide, when

from marketlens.functions.numbers import rounded_sort_key, to_indicator, total
from marketlens.functions.places import pad_postal_prefix
from marketlens.operators.products import product_volume

SPEND_DECIMALS = 6


def enrich_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add each item's weight and volume, plus its `category` if `products` has been translated."""
    category_columns = ["category"] if "category" in products.columns else []
    attributes = products.select(
        "product_id",
        *category_columns,
        "product_weight_g",
        product_volume().alias("volume_cm3"),
    )
    return items.join(attributes, "product_id", "left")


def order_baskets(enriched_items: DataFrame) -> DataFrame:
    """Aggregate each order's item, product and seller counts, price, freight, weight, volume and last shipping limit."""
    return (
        _aggregate_by_facets(enriched_items, "product_id", "seller_id")
        .groupBy("order_id")
        .agg(*_basket_aggregates())
    )


def order_primary_attributes(
    enriched_items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return each order's dominant seller, that seller's address, and the dominant category."""
    primary_df = (
        _aggregate_by_facets(enriched_items, "seller_id", "category")
        .groupBy("order_id")
        .agg(*_dominant_value_aggregates())
    )
    return _with_seller_address(primary_df, sellers).select(
        "order_id",
        "primary_seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        "primary_category",
    )


def order_contents(enriched_items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute the columns of `order_baskets` and `order_primary_attributes` in a single scan of the items."""
    subtotals = _aggregate_by_facets(
        enriched_items, "product_id", "seller_id", "category"
    )
    return _with_seller_address(
        subtotals.groupBy("order_id").agg(
            *_basket_aggregates(), *_dominant_value_aggregates()
        ),
        sellers,
    )


def dominant_value(column: str) -> Column:
    """Return an aggregate expression for the non-null value of `column` with the most units.

    Expects rows with `units` and `spend` per value. Ties are broken by highest spend, then smallest value.
    """
    sort_key = struct(
        -col("units"), -rounded_sort_key(col("spend"), SPEND_DECIMALS), column
    )
    return F.min(when(col(column).isNotNull(), sort_key))[column]


def _aggregate_by_facets(items: DataFrame, *facets: str) -> DataFrame:
    """Aggregate to one row per order and value of each facet column, with the other facet columns set to null."""
    # Grouping sets would shuffle one copy of the items per facet, then shuffle the subtotals again.
    exploded_df = items.repartition("order_id").withColumn(
        "facet", explode(lit(list(range(len(facets)))))
    )
    facet_columns = (
        when(col("facet") == index, col(facet)).alias(facet)
        for index, facet in enumerate(facets)
    )
    return exploded_df.groupBy("order_id", "facet", *facet_columns).agg(
        (col("facet") == facets.index("seller_id")).alias("per_seller"),
        count("*").alias("units"),
        total("price").alias("spend"),
        count("price").alias("prices"),
        F.sum("freight_value").alias("freight"),
        F.sum("product_weight_g").alias("weight"),
        F.sum("volume_cm3").alias("volume"),
        F.max("shipping_limit_date").alias("shipping_limit"),
    )


def _basket_aggregates() -> list[Column]:
    def order_total(column: str) -> Column:
        # Each facet covers every item once, so sum only the seller facet to avoid double counting.
        return total(when(col("per_seller"), col(column)))

    return [
        order_total("units").alias("order_item_count"),
        count("product_id").alias("product_count"),
        count("seller_id").alias("seller_count"),
        to_indicator(count("seller_id") > 1).alias("multiple_sellers"),
        order_total("spend").alias("order_total_price"),
        order_total("freight").alias("order_total_freight"),
        try_divide(order_total("spend"), order_total("prices")).alias("avg_item_price"),
        order_total("weight").alias("total_weight_g"),
        order_total("volume").alias("total_volume_cm3"),
        try_divide(order_total("weight"), order_total("volume")).alias(
            "order_density_g_cm3"
        ),
        F.max("shipping_limit").alias("last_shipping_limit_date"),
    ]


def _dominant_value_aggregates() -> list[Column]:
    return [
        dominant_value(column).alias(f"primary_{column}")
        for column in ("seller_id", "category")
    ]


def _with_seller_address(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    addresses = sellers.select(
        col("seller_id").alias("primary_seller_id"),
        pad_postal_prefix(col("seller_zip_code_prefix")).alias(
            "seller_zip_code_prefix"
        ),
        "seller_city",
        "seller_state",
    )
    return orders.join(addresses, "primary_seller_id", "left")
