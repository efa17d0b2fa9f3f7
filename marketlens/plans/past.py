"""Split the marketplace tables at a cutoff time for point-in-time training and backtesting."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from marketlens.defaults import CHURN_DAYS
from marketlens.functions.times import timestamp_ntz_literal
from marketlens.operators.orders import (
    DELIVERED_AT,
    PURCHASED_AT,
    delivered_orders,
    orders_with_customers,
)
from marketlens.sources.marketplace import Tables


@dataclass(frozen=True)
class TemporalSplit:
    """Tables split at a cutoff: `past` excludes data known only after it; `later` has only orders placed after it."""

    past: Tables
    later: Tables

    @classmethod
    def before_latest_purchase(
        cls, tables: Tables, days: int = CHURN_DAYS + 1
    ) -> TemporalSplit:
        """Split at `days` 24-hour days before the latest delivered purchase by a known customer."""
        orders = tables["market_orders"]
        reviews = tables["order_reviews"]
        purchases = orders_with_customers(delivered_orders(orders), tables["customers"])
        (latest_purchase_at,) = purchases.agg(F.max(PURCHASED_AT)).first()

        def is_after_cutoff(timestamp_column: str) -> Column:
            return coalesce(
                col(timestamp_column)
                > timestamp_ntz_literal(latest_purchase_at) - lit(timedelta(days)),
                lit(False),
            )

        snapshot_tables = {
            "market_orders": orders.filter(
                ~is_after_cutoff(PURCHASED_AT) & ~is_after_cutoff(DELIVERED_AT)
            ),
            "order_reviews": reviews.filter(~is_after_cutoff("review_written_at")),
        }
        return cls(
            {**tables, **snapshot_tables},
            {**tables, "market_orders": orders.filter(is_after_cutoff(PURCHASED_AT))},
        )
