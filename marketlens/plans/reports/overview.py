"""KPIs, frequency counts and distributions for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, when

from marketlens.functions.times import month_end
from marketlens.operators.cleaning import compute_missing_stats
from marketlens.operators.customers import CUSTOMER
from marketlens.operators.distributions import histogram
from marketlens.operators.orders import PURCHASED_AT
from marketlens.operators.preferences import category_preferences, top_preferences
from marketlens.operators.profiling import (
    fill_empty_months,
    table_shape,
    top_values,
    value_shares,
)
from marketlens.operators.reshape import concat_columns, union_with_label, unpivot
from marketlens.plans.churn.datasets import build_churn_labels
from marketlens.plans.delivery.datasets import build_delivery_outcomes
from marketlens.plans.recommendation import datasets as recommendation
from marketlens.plans.recommendation.datasets import (
    build_enriched_history,
    build_product_table,
    build_purchased_units,
)
from marketlens.runtime import map_concurrently, create_local_df
from marketlens.sources.marketplace import read_table, read_tables

ATTRIBUTE_TABLES = (
    "customers",
    "products",
    "order_items",
    "order_payments",
    "geolocation",
)
HISTOGRAM_BINS = {"delivery_days": 50, "delay_days": 40, "avg_review_score": 20}


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each source table."""
    return union_with_label(
        {name: table_shape(df) for name, df in read_tables(spark, data_dir).items()},
        "table_name",
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw attribute's null rate, whether cleaning would drop it, and its imputation value."""
    tables = read_tables(spark, data_dir, ATTRIBUTE_TABLES)

    def profile_table(table_name: str) -> list[tuple]:
        id_columns = [
            name for name in tables[table_name].columns if name.endswith("_id")
        ]
        rows = []
        for column, stats in compute_missing_stats(
            tables[table_name], exclude=id_columns
        ).items():
            fill_value = None if stats.is_sparse() else stats.typical
            fill_number, fill_text = (
                (None, fill_value)
                if isinstance(fill_value, str)
                else (fill_value, None)
            )
            rows.append(
                (
                    table_name,
                    column,
                    stats.null_share,
                    stats.is_sparse(),
                    fill_number,
                    fill_text,
                )
            )
        return rows

    return create_local_df(
        spark,
        [
            row
            for rows in map_concurrently(spark, profile_table, tables).values()
            for row in rows
        ],
        "table_name string, column_name string, null_share double, "
        "dropped boolean, fill_number double, fill_text string",
    )


def monthly_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders of any status per calendar month, filling empty months with zero."""
    by_month = read_table(spark, data_dir, "market_orders").groupBy(
        month_end(col(PURCHASED_AT)).alias("month_end")
    )
    return fill_empty_months(
        by_month.agg(count("*").alias("order_count")), ["order_count"]
    )


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and proportions of order statuses, review scores, churn labels and late deliveries."""
    tables = read_tables(
        spark, data_dir, ["market_orders", "customers", "order_items", "order_reviews"]
    )
    source_by_column = {
        "order_status": tables["market_orders"],
        "review_score": tables["order_reviews"],
        "churn": build_churn_labels(tables),
        "is_late": build_delivery_outcomes(tables),
    }
    distributions = map_concurrently(
        spark,
        lambda column: value_shares(source_by_column[column], column),
        source_by_column,
    )
    return union_with_label(distributions, "subject")


def top_states_and_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 states by customer records and top 12 categories by product count and by first preference."""
    tables = read_tables(spark, data_dir, recommendation.TABLES)
    catalogue = build_product_table(tables).rows
    preferred_categories = top_preferences(
        category_preferences(build_enriched_history(tables, catalogue)), 1
    )
    rankings = {
        "customer_state": top_values(tables["customers"], "customer_state", 10),
        "product_category": top_values(catalogue, "category", 12),
        "preferred_category": top_values(preferred_categories, "category", 12),
    }
    return union_with_label(rankings, "subject")


def dataset_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of delivery times, late-order delays and product ratings."""
    tables = read_tables(spark, data_dir, recommendation.TABLES)
    durations = build_delivery_outcomes(tables).withColumn(
        "delay_days", when(col("delay_days") > 0, col("delay_days"))
    )
    values = unpivot(
        durations, ["delivery_days", "delay_days"], "double", "measure"
    ).unionByName(
        unpivot(
            build_product_table(tables).rows, ["avg_review_score"], "double", "measure"
        )
    )
    bins = coalesce(
        *(
            when(col("measure") == measure, num_bins)
            for measure, num_bins in HISTOGRAM_BINS.items()
        )
    )
    return histogram(values, "value", bins, by=["measure"]).drop("value_count")


def workload_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer, product, purchase and delivery KPIs in a single row."""
    tables = read_tables(spark, data_dir, recommendation.TABLES)
    row_count = count("*")
    return concat_columns(
        build_churn_labels(tables).agg(
            row_count.alias("customers"), avg("churn").alias("churn_rate")
        ),
        build_product_table(tables).rows.agg(
            row_count.alias("products"), count_distinct("category").alias("categories")
        ),
        build_purchased_units(tables).agg(
            row_count.alias("purchased_units"),
            count_distinct(CUSTOMER).alias("customers_analysed"),
        ),
        build_delivery_outcomes(tables).agg(
            row_count.alias("deliveries"),
            avg("delivery_days").alias("avg_delivery_days"),
            avg("is_late").alias("late_rate"),
        ),
    )
