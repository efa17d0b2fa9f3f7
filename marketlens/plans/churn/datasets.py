"""Build the customer table, features and train/test split from the raw tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from marketlens.defaults import CHURN_DAYS
from marketlens.ml.encoding import FeatureEncoder
from marketlens.ml.experiment import EncodedTable, Split
from marketlens.operators import customers, orders
from marketlens.operators.cleaning import CleanedTable, impute_missing
from marketlens.operators.customers import CUSTOMER
from marketlens.runtime import materialize
from marketlens.sources.marketplace import Tables, read_table, read_tables
from marketlens.sources.results import ResultStore

FACT_TABLES = (
    "market_orders",
    "customers",
    "order_items",
    "order_payments",
    "order_reviews",
)
TABLES = (*FACT_TABLES, "products")

# Schema of the cleaned customer table.
CUSTOMER_COLUMNS = {
    CUSTOMER: "string",
    "recency_days": "bigint",
    "frequency": "bigint",
    "monetary_total": "double",
    "monetary_avg": "double",
    "avg_freight": "double",
    "avg_review_score": "double",
    "review_count": "bigint",
    "avg_installments": "double",
    "avg_delivery_days": "double",
    "late_deliveries": "bigint",
    "total_items": "bigint",
    "customer_state": "string",
    "unique_products": "double",
    "unique_categories": "double",
    "most_common_payment": "string",
    "churn": "int",
    "late_delivery_ratio": "double",
}


def build_order_facts(tables: Tables) -> DataFrame:
    """Build one row per delivered order from the `FACT_TABLES`."""
    return orders.order_facts(*(tables[name] for name in FACT_TABLES))


def build_customer_table(tables: Tables, churn_days: int = CHURN_DAYS) -> CleanedTable:
    """Build one cleaned, labelled row per unique customer with a delivered order."""
    labelled_df = customers.labelled_customers(
        build_order_facts(tables), tables["order_items"], tables["products"], churn_days
    )
    return impute_missing(labelled_df, CUSTOMER)


def build_churn_labels(tables: Tables, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return the same customers and labels as `build_customer_table`, using only the order and customer tables."""
    return customers.with_churn(
        customers.get_last_purchases(tables["market_orders"], tables["customers"]),
        churn_days,
    )


def encode_customers(
    table: CleanedTable, exclude: Collection[str] = ()
) -> EncodedTable:
    """Encode all columns as features except the key, the label and those in `exclude`.

    The label is a threshold on `recency_days`, so including that column causes target leakage: a model
    only has to learn the threshold, and its scores do not reflect forecasting performance.
    """
    encoder = FeatureEncoder.of_columns(
        table.rows, exclude=[CUSTOMER, "churn", *exclude]
    )
    return EncodedTable(
        table, CUSTOMER, encoder.fit(table.rows), target="churn", target_is_class=True
    )


def load_encoded_customers(
    spark: SparkSession, data_dir: str, exclude: Collection[str] = ()
) -> EncodedTable:
    return encode_customers(
        build_customer_table(read_tables(spark, data_dir, TABLES)), exclude
    )


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's total payment, mean instalments and primary payment type."""
    return orders.order_payment_totals(read_table(spark, data_dir, "order_payments"))


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivered order, with its customer, item totals, payment, review score and late flag."""
    return build_order_facts(read_tables(spark, data_dir, FACT_TABLES))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency, monetary, review and delivery metrics, without imputation."""
    return customers.customer_rfm(order_facts(spark, data_dir))


def customer_buying_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's distinct product and category counts and most common payment type."""
    tables = read_tables(spark, data_dir, TABLES)
    return customers.compute_buying_habits(
        build_order_facts(tables), tables["order_items"], tables["products"]
    )


def churn_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Return the cleaned customer table with churn labels, and write it without sparse columns as `churn_data`."""
    table = build_customer_table(read_tables(spark, data_dir, TABLES), churn_days)
    ResultStore(spark, output_dir).write("churn_data", table.usable)
    return table.rows


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaled numeric features and indicators in long format, with one row per customer and feature."""
    encoded = load_encoded_customers(spark, data_dir)
    return encoded.encoder.explode(encoded.table.rows, CUSTOMER)


def churn_split(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Assign each customer a train/test subset and fold, both stratified by churn label."""
    labels = build_churn_labels(
        read_tables(spark, data_dir, ["market_orders", "customers"])
    )
    return split.apply(
        materialize(labels.select(CUSTOMER, "churn")), CUSTOMER, stratify="churn"
    )
