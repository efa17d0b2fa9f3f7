"""Build the product table, its features and the purchase history from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.ml.encoding import FeatureEncoder
from marketlens.ml.experiment import EncodedTable
from marketlens.operators import preferences, products
from marketlens.operators.cleaning import CleanedTable, impute_missing
from marketlens.operators.reshape import numeric_columns
from marketlens.runtime import stage_wide_table
from marketlens.sources.marketplace import Tables, read_tables

PRODUCT_TABLES = (
    "products",
    "category_translations",
    "order_items",
    "market_orders",
    "order_reviews",
)
HISTORY_TABLES = (
    "market_orders",
    "customers",
    "order_items",
    "products",
    "category_translations",
)
TABLES = (*PRODUCT_TABLES, "customers")

# Products are clustered by price, reviews and demand, not by their physical attributes.
CLUSTERING_FEATURES = (
    "avg_price",
    "avg_review_score",
    "review_count",
    "total_orders",
    "total_revenue",
    "total_items_sold",
    "avg_freight",
)


def build_product_table(tables: Tables) -> CleanedTable:
    """Return one cleaned row per known product that has been sold and delivered."""
    product_summary = products.build_product_summary(
        *(tables[name] for name in PRODUCT_TABLES)
    )
    return impute_missing(stage_wide_table(product_summary), "product_id")


def build_purchased_units(tables: Tables) -> DataFrame:
    """Return one row per unit delivered to a known customer."""
    return products.purchased_units(
        tables["market_orders"], tables["customers"], tables["order_items"]
    )


def build_enriched_history(tables: Tables, catalogue: DataFrame) -> DataFrame:
    """Enrich each delivered unit with product attributes from the catalogue."""
    return preferences.enrich_history(
        build_purchased_units(tables), catalogue, _build_translated_products(tables)
    )


def encode_products(table: CleanedTable) -> EncodedTable:
    """Scale the `CLUSTERING_FEATURES` and one-hot encode the category, keeping all levels."""
    encoder = FeatureEncoder(
        CLUSTERING_FEATURES, ["category"], drop_first=False, missing_level="unknown"
    )
    return EncodedTable(table, "product_id", encoder.fit(table.rows))


def load_encoded_products(spark: SparkSession, data_dir: str) -> EncodedTable:
    return encode_products(
        build_product_table(read_tables(spark, data_dir, PRODUCT_TABLES))
    )


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered sales per product: price, revenue, freight, orders and units."""
    tables = read_tables(spark, data_dir, ["order_items", "market_orders"])
    return products.product_sales(tables["order_items"], tables["market_orders"])


def product_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews per product, attributing each delivered order's reviews to the products in it."""
    tables = read_tables(
        spark, data_dir, ["order_items", "market_orders", "order_reviews"]
    )
    return products.product_reviews(
        tables["order_items"], tables["market_orders"], tables["order_reviews"]
    )


def product_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned catalogue of sold products, with sales, reviews, attributes and English category."""
    return build_product_table(read_tables(spark, data_dir, PRODUCT_TABLES)).rows


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered unit with its customer, category and price."""
    tables = read_tables(spark, data_dir, HISTORY_TABLES)
    return products.purchase_history(
        build_purchased_units(tables), _build_translated_products(tables)
    )


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering features, one row per product and feature."""
    encoded = load_encoded_products(spark, data_dir)
    return encoded.encoder.explode(encoded.table.rows, "product_id")


def scaled_product_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of all numeric product columns, including physical attributes, one row per product and column."""
    catalogue = product_dataset(spark, data_dir)
    return (
        FeatureEncoder(numeric_columns(catalogue, exclude=["product_id"]))
        .fit(catalogue)
        .explode(catalogue, "product_id")
    )


def category_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank each customer's affinity for the categories they bought from."""
    tables = read_tables(spark, data_dir, TABLES)
    return preferences.category_preferences(
        build_enriched_history(tables, build_product_table(tables).rows)
    )


def _build_translated_products(tables: Tables) -> DataFrame:
    return products.translate_categories(
        tables["products"], tables["category_translations"]
    )
