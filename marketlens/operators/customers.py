"""Customer-level metrics. A customer is a person (`customer_unique_id`), who may have many per-order customer IDs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_distinct,
    mode,
    struct,
    when,
)

from marketlens.defaults import CHURN_DAYS
from marketlens.functions.numbers import (
    to_indicator,
    null_to_zero,
    ratio_or_zero,
    total,
)
from marketlens.functions.times import timestamp_ntz_literal, whole_days
from marketlens.operators.orders import (
    PURCHASED_AT,
    delivered_orders,
    orders_with_customers,
)
from marketlens.runtime import stage_as_parquet, stage_wide_table

CUSTOMER = "customer_unique_id"


def aggregate_customer_activity(
    facts: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate each customer's last purchase, order count, spend, review and delivery metrics.

    Each row depends only on that customer's orders, so it can be refreshed independently.
    `customer_state` is the earliest non-null state. `extra_aggregates` are computed in the same pass.
    """
    state = col("customer_state")
    first_state = F.min(
        when(state.isNotNull(), struct(PURCHASED_AT, "order_id", state))
    )
    return facts.groupBy(CUSTOMER).agg(
        F.max(PURCHASED_AT).alias("last_purchase"),
        count("*").alias("frequency"),
        total("order_total_price").alias("monetary_total"),
        avg("order_total_price").alias("monetary_avg"),
        avg("order_total_freight").alias("avg_freight"),
        avg("review_score").alias("avg_review_score"),
        count("review_score").alias("review_count"),
        avg("order_installments").alias("avg_installments"),
        avg("delivery_days").alias("avg_delivery_days"),
        total("is_late").alias("late_deliveries"),
        total("order_item_count").alias("total_items"),
        first_state["customer_state"].alias("customer_state"),
        *extra_aggregates,
    )


def latest(df: DataFrame, column: str) -> Column:
    """Return the latest timestamp in `column` across the whole table, as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def recency_days(as_of: Column) -> Column:
    """Return whole days from `last_purchase` to `as_of`. The result is non-nullable, so imputation keeps it an integer."""
    return null_to_zero(whole_days(col("last_purchase"), as_of))


def churn_label(churn_days: int = CHURN_DAYS) -> Column:
    """Return a 0/1 flag for customers whose last purchase was more than `churn_days` whole days ago."""
    return to_indicator(col("recency_days") > churn_days)


def get_last_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's delivered order count and `last_purchase`. `orders` may be a streaming DataFrame."""
    return (
        orders_with_customers(delivered_orders(orders), customers)
        .groupBy(CUSTOMER)
        .agg(count("*").alias("frequency"), F.max(PURCHASED_AT).alias("last_purchase"))
    )


def with_churn(activity: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Add `recency_days` and `churn`, relative to the latest `last_purchase` in the table."""
    recency_df = activity.withColumn(
        "recency_days", recency_days(latest(activity, "last_purchase"))
    )
    return recency_df.withColumn("churn", churn_label(churn_days))


def with_recency(activity: DataFrame, as_of: Column) -> DataFrame:
    """Replace `last_purchase` with `recency_days`, preserving column order."""
    recency = recency_days(as_of).alias("recency_days")
    return activity.select(
        *(recency if name == "last_purchase" else name for name in activity.columns)
    )


def customer_rfm(facts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return `aggregate_customer_activity` with recency relative to `as_of` (default: the latest purchase overall)."""
    if as_of:
        return with_recency(
            aggregate_customer_activity(facts), timestamp_ntz_literal(as_of)
        )
    activity = stage_wide_table(aggregate_customer_activity(facts))
    return with_recency(activity, latest(activity, "last_purchase"))


def most_frequent_payment_type() -> Column:
    """Return an aggregate expression for the mode of the orders' primary payment types.

    Ties are broken by smallest value. The aggregation buffer holds one count per type.
    """
    return mode("payment_type", deterministic=True).alias("most_common_payment")


def customer_diversity(
    facts: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Count distinct products and untranslated categories for each customer with at least one item."""
    customer_products = (
        items.join(facts.select("order_id", CUSTOMER), "order_id")
        .select(CUSTOMER, "product_id")
        .distinct()
    )
    return (
        customer_products.join(
            products.select("product_id", "product_category_name"), "product_id", "left"
        )
        .groupBy(CUSTOMER)
        .agg(
            count("*").alias("unique_products"),
            count_distinct("product_category_name").alias("unique_categories"),
        )
    )


def compute_buying_habits(
    facts: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each customer's distinct product and category counts (null if no items) and most common payment type."""
    facts = stage_as_parquet(facts.select("order_id", CUSTOMER, "payment_type"))
    return (
        facts.groupBy(CUSTOMER)
        .agg(most_frequent_payment_type())
        .join(customer_diversity(facts, items, products), CUSTOMER, "left")
        .select(CUSTOMER, "unique_products", "unique_categories", "most_common_payment")
    )


def labelled_customers(
    facts: DataFrame,
    items: DataFrame,
    products: DataFrame,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Build the staged customer table before cleaning: metrics, buying habits, churn label and late delivery ratio."""
    # Metrics and buying habits both read the facts, so stage them to avoid running the upstream joins twice.
    facts = stage_wide_table(facts.drop("order_payment"))
    activity = aggregate_customer_activity(facts, most_frequent_payment_type())
    metrics_df = stage_wide_table(
        activity.join(customer_diversity(facts, items, products), CUSTOMER, "left")
    )
    (as_of,) = metrics_df.agg(F.max("last_purchase")).first()
    recency_df = with_recency(metrics_df, timestamp_ntz_literal(as_of))
    return recency_df.select(
        *(name for name in recency_df.columns if name != "most_common_payment"),
        "most_common_payment",
        churn_label(churn_days).alias("churn"),
        ratio_or_zero(col("late_deliveries"), col("frequency")).alias(
            "late_delivery_ratio"
        ),
    )


def profile_segments(customers: DataFrame) -> DataFrame:
    """Return the customer count, churn rate and mean metrics for each `segment`, rounded to three decimals."""
    mean_columns = {
        "churn_rate": "churn",
        "avg_recency": "recency_days",
        "avg_frequency": "frequency",
        "avg_monetary": "monetary_total",
        "avg_review": "avg_review_score",
    }
    return customers.groupBy("segment").agg(
        count("*").alias("total_customers"),
        *(bround(avg(source), 3).alias(name) for name, source in mean_columns.items()),
    )
