"""Profile and preview the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from marketlens.ml.explain import label_correlations
from marketlens.operators.customers import CUSTOMER
from marketlens.operators.distributions import histogram
from marketlens.operators.profiling import describe, preview
from marketlens.operators.reshape import numeric_columns, unpivot
from marketlens.plans.churn.datasets import (
    CUSTOMER_COLUMNS,
    TABLES,
    churn_split,
    build_customer_table,
    load_encoded_customers,
)
from marketlens.sources.marketplace import read_tables
from marketlens.sources.results import ResultStore


def churn_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, including exact quartiles, for each numeric column of the customer table."""
    return describe(build_customer_table(read_tables(spark, data_dir, TABLES)).rows)


def churn_class_histograms(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Return histograms of each numeric feature, separately for churned and retained customers."""
    customers = build_customer_table(read_tables(spark, data_dir, TABLES)).rows
    feature_values = unpivot(
        customers,
        numeric_columns(customers, exclude=[CUSTOMER, "churn"]),
        "double",
        "feature",
        keep=["churn"],
    )
    bin_counts = histogram(feature_values, "value", bins, by=["feature", "churn"])
    return bin_counts.withColumnRenamed("row_count", "customers").drop("value_count")


def churn_correlations(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the `n` features most strongly correlated with churn."""
    encoded = load_encoded_customers(spark, data_dir)
    return label_correlations(encoded.examples(), encoded.feature_names, n)


def churn_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and churn rate of the test set and each training fold, to check that the split is balanced."""
    split_groups = churn_split(spark, data_dir).groupBy("subset", "fold")
    return split_groups.agg(
        count("*").alias("customers"), avg("churn").alias("churn_rate")
    )


def result_preview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = 20,
    customer: str | None = None,
) -> DataFrame:
    """Return the first `n` customers, or one `customer`, from the stored `churn_data`, building it only if missing.

    Sparse columns omitted from the stored table are returned as nulls.
    """
    store = ResultStore(spark, output_dir)
    if not store.has("churn_data"):
        store.write(
            "churn_data",
            build_customer_table(read_tables(spark, data_dir, TABLES)).rows,
            "parquet",
        )
    churn_data = store.read("churn_data")
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in CUSTOMER_COLUMNS.items()
        if name not in churn_data.columns
    }
    return preview(
        churn_data.withColumns(missing_columns).select(*CUSTOMER_COLUMNS),
        CUSTOMER,
        n,
        lookup=customer,
    )
