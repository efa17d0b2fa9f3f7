"""Build the delivery table, its features and its train/test split from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.ml.encoding import FeatureEncoder
from marketlens.ml.experiment import EncodedTable, Split
from marketlens.operators import baskets, deliveries
from marketlens.operators.cleaning import CleanedTable, impute_missing
from marketlens.operators.deliveries import ORDER_FEATURE_COLUMNS, OUTCOME_COLUMNS
from marketlens.operators.products import translate_categories
from marketlens.operators.profiling import describe_approximately
from marketlens.runtime import broadcast_if_small, materialize, stage_wide_table
from marketlens.sources.marketplace import Tables, read_table, read_tables
from marketlens.sources.results import ResultStore

CONTENT_TABLES = ("order_items", "products", "category_translations", "sellers")
TABLES = ("market_orders", "customers", *CONTENT_TABLES, "geolocation")

# The key, outcomes known only after delivery, and location columns with too many distinct values to one-hot encode.
NON_FEATURE_COLUMNS = (
    "order_id",
    "delivery_days",
    "delay_days",
    "is_late",
    "customer_zip_code_prefix",
    "customer_city",
    "seller_zip_code_prefix",
    "seller_city",
)


def build_order_contents(tables: Tables) -> DataFrame:
    """Return each order's basket aggregates, primary seller and primary category from the `CONTENT_TABLES`."""
    return baskets.order_contents(_build_enriched_items(tables), tables["sellers"])


def build_postal_centroids(tables: Tables) -> DataFrame:
    """Return the centroid of each postal prefix, broadcast if small for the customer and seller joins."""
    return broadcast_if_small(
        deliveries.compute_postal_centroids(tables["geolocation"])
    )


def build_raw_deliveries(tables: Tables) -> DataFrame:
    """Return one row per completed delivery with a known customer and at least one item, before cleaning."""
    completed = deliveries.completed_deliveries(tables["market_orders"])
    enriched = deliveries.with_order_features(
        completed,
        tables["customers"],
        build_order_contents(tables),
        build_postal_centroids(tables),
    )
    return enriched.select("order_id", *OUTCOME_COLUMNS, *ORDER_FEATURE_COLUMNS)


def build_delivery_table(tables: Tables) -> CleanedTable:
    """Clean each column of `build_raw_deliveries` independently: a missing distance is imputed, not recomputed."""
    return impute_missing(stage_wide_table(build_raw_deliveries(tables)), "order_id")


def build_delivery_outcomes(tables: Tables) -> DataFrame:
    """Return the order IDs and `OUTCOME_COLUMNS` of `build_delivery_table`, skipping its feature joins and cleaning."""
    return (
        deliveries.completed_deliveries(tables["market_orders"])
        .join(tables["customers"], "customer_id", "left_semi")
        .join(
            tables["order_items"].select("order_id").distinct(), "order_id", "left_semi"
        )
        .select("order_id", *OUTCOME_COLUMNS)
    )


def encode_deliveries(
    table: CleanedTable, label_column: str = "delivery_days"
) -> EncodedTable:
    """Encode the columns known before delivery as features."""
    encoder = FeatureEncoder.of_columns(
        table.rows, exclude=[*NON_FEATURE_COLUMNS, label_column]
    )
    return EncodedTable(table, "order_id", encoder.fit(table.rows), label_column)


def load_encoded_deliveries(spark: SparkSession, data_dir: str) -> EncodedTable:
    return encode_deliveries(build_delivery_table(read_tables(spark, data_dir, TABLES)))


def delivery_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual, promised and approval durations in days for each delivery with valid timestamps."""
    completed = deliveries.completed_deliveries(
        read_table(spark, data_dir, "market_orders")
    )
    return completed.select(
        "order_id",
        "delivery_days",
        "promised_delivery_days",
        "approval_days",
        "delay_days",
        "is_late",
    )


def postal_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean coordinates of each postal prefix."""
    return deliveries.compute_postal_centroids(
        read_table(spark, data_dir, "geolocation")
    )


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's unit and seller counts, monetary amounts, weight, volume and latest shipping deadline."""
    tables = read_tables(spark, data_dir, ["order_items", "products"])
    return baskets.order_baskets(
        baskets.enrich_items(tables["order_items"], tables["products"])
    )


def order_primary_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's primary seller, with their address, and its primary category."""
    tables = read_tables(spark, data_dir, CONTENT_TABLES)
    return baskets.order_primary_attributes(
        _build_enriched_items(tables), tables["sellers"]
    )


def order_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and primary seller coordinates, and the distance between them, for orders of any status."""
    tables = read_tables(spark, data_dir, TABLES)
    primary_sellers = baskets.order_primary_attributes(
        _build_enriched_items(tables), tables["sellers"]
    )
    return deliveries.build_order_routes(
        tables["market_orders"],
        tables["customers"],
        primary_sellers,
        build_postal_centroids(tables),
    ).select(
        "order_id",
        "customer_lat",
        "customer_lng",
        "seller_lat",
        "seller_lng",
        "distance_km",
        "seller_customer_same_state",
    )


def delivery_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned delivery table with time, basket, location and distance columns."""
    return build_delivery_table(read_tables(spark, data_dir, TABLES)).rows


def delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled numeric and one-hot encoded features, one row per delivery and feature."""
    encoded = load_encoded_deliveries(spark, data_dir)
    return encoded.encoder.explode(encoded.table.rows, "order_id")


def delivery_split(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Return each delivery's train/test subset and cross-validation fold."""
    outcomes = build_delivery_outcomes(
        read_tables(spark, data_dir, ["market_orders", "customers", "order_items"])
    )
    return split.apply(
        materialize(outcomes.select("order_id", "delivery_days")), "order_id"
    )


def approximate_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min, max and approximate quartiles of the uncleaned numeric delivery columns in one pass."""
    return describe_approximately(
        build_raw_deliveries(read_tables(spark, data_dir, TABLES)).drop("order_id")
    )


def export_deliveries(table: CleanedTable, store: ResultStore) -> DataFrame:
    """Write a delivery table to `delivery_data` as CSV, overwriting any previous export, and read it back.

    Sparse columns are omitted from the files and returned as nulls.
    """
    store.write("delivery_data", table.usable)
    return table.rows.limit(0).unionByName(
        store.read("delivery_data"), allowMissingColumns=True
    )


def delivery_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the delivery table and export it as CSV for downstream tools."""
    return export_deliveries(
        build_delivery_table(read_tables(spark, data_dir, TABLES)),
        ResultStore(spark, output_dir),
    )


def _build_enriched_items(tables: Tables) -> DataFrame:
    products = translate_categories(tables["products"], tables["category_translations"])
    return baskets.enrich_items(tables["order_items"], products)
