"""Backtest recommendations on a six-month holdout of purchases, with bestsellers as the baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    lit,
    sequence,
    size,
    when,
)

from marketlens.defaults import SEED
from marketlens.functions.numbers import to_indicator
from marketlens.operators.candidates import MAX_GATHERED_PURCHASES
from marketlens.operators.customers import CUSTOMER
from marketlens.operators.ranking import with_row_numbers
from marketlens.operators.recommend import recommend
from marketlens.plans.past import TemporalSplit
from marketlens.plans.recommendation.datasets import TABLES, build_purchased_units
from marketlens.plans.recommendation.jobs import clusters_and_history
from marketlens.runtime import broadcast_if_small, materialize, repartition_by_keys
from marketlens.sources.marketplace import read_tables
from marketlens.sources.results import ResultStore

_CUSTOMER_PRODUCT_KEY = [CUSTOMER, "product_id"]


def recommendation_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Generate top-`n` recommendations from the data as of six months earlier and count hits per returning customer.

    Writes `backtest_product_clusters`, `backtest_offers` and `backtest_hit_rates` (the fraction of
    those customers with at least one hit). Current recommendation results are not modified.
    """
    split = TemporalSplit.before_latest_purchase(read_tables(spark, data_dir, TABLES))
    clusters, history = clusters_and_history(split.past, seed)
    recommendations = materialize(recommend(history, clusters.catalogue, n=n))
    hits = materialize(
        count_recommendation_hits(
            recommendations,
            history,
            build_purchased_units(split.later),
            clusters.catalogue,
            n,
        )
    )
    hit_rates = hits.agg(
        count("*").alias("customers"),
        avg(to_indicator(col("hits") > 0)).alias("offer_hit_rate"),
        avg(to_indicator(col("bestseller_hits") > 0)).alias("bestseller_hit_rate"),
    )
    results = {
        "backtest_product_clusters": clusters.usable,
        "backtest_offers": recommendations,
        "backtest_hit_rates": hit_rates,
    }
    ResultStore(spark, output_dir).write_all(results)
    return hits


def count_recommendation_hits(
    recommendations: DataFrame,
    history: DataFrame,
    holdout: DataFrame,
    catalogue: DataFrame,
    n: int,
) -> DataFrame:
    """Return hit counts for each customer in `history` who bought a product for the first time in `holdout`.

    `hits` counts their recommendations among those products, and `bestseller_hits` does the same for
    the `n` most ordered catalogue products they had not already bought. Purchases and recommendations
    are partitioned by customer in a single shuffle, unless a skewed customer key requires pre-aggregation.
    """
    max_purchases = (
        history.groupBy(F.hash(CUSTOMER)).count().agg(F.max("count")).first()[0] or 0
    )
    interactions = (
        history.select(*_CUSTOMER_PRODUCT_KEY, lit(False).alias("is_later"))
        .unionByName(
            holdout.select(*_CUSTOMER_PRODUCT_KEY, lit(True).alias("is_later"))
        )
        .unionByName(
            recommendations.select(*_CUSTOMER_PRODUCT_KEY, "rank"),
            allowMissingColumns=True,
        )
        .filter(col(CUSTOMER).isNotNull())
    )
    if max_purchases <= MAX_GATHERED_PURCHASES:
        interactions = repartition_by_keys(interactions, CUSTOMER)
    customer_products = interactions.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
        (count_if(~col("is_later")) > 0).alias("is_owned"),
        (count_if("is_later") > 0).alias("is_bought_later"),
        count("rank").alias("offers"),
        F.min("rank").alias("rank"),
    )
    is_owned = col("is_owned")
    is_new = col("is_bought_later") & (~is_owned | col("product_id").isNull())

    def collect_positions(condition: Column) -> Column:
        return flatten(collect_list(when(condition, col("positions"))))

    # Each customer's baseline is the top `n` bestsellers, excluding products they already own.
    candidate_positions = sequence(
        lit(0).cast("bigint"), size(collect_positions(is_owned)).cast("bigint") + n
    )
    baseline_positions = F.slice(
        array_except(candidate_positions, collect_positions(is_owned)), 1, n
    )
    by_customer = customer_products.join(
        _rank_bestsellers(catalogue, n + max_purchases), "product_id", "left"
    ).groupBy(CUSTOMER)
    hit_counts = by_customer.agg(
        count_if(is_new).alias("new_products"),
        F.sum("offers").cast("int").alias("offers"),
        F.sum(col("offers") * to_indicator(is_new)).cast("int").alias("hits"),
        F.min(when(is_new, col("rank"))).alias("first_hit_rank"),
        size(array_intersect(baseline_positions, collect_positions(is_new))).alias(
            "bestseller_hits"
        ),
        F.max(is_owned).alias("has_history"),
    )
    return hit_counts.filter(col("has_history") & (col("new_products") > 0)).drop(
        "has_history"
    )


def _rank_bestsellers(catalogue: DataFrame, limit: int) -> DataFrame:
    """Return the most ordered products with their zero-based ranks in `positions`, one per catalogue row."""
    order_counts = catalogue.select("product_id", "total_orders", lit(0).alias("chart"))
    top_products = with_row_numbers(
        order_counts, ["chart"], [desc("total_orders"), "product_id"]
    ).filter(col("position") < limit)
    return broadcast_if_small(
        top_products.groupBy("product_id").agg(
            collect_list("position").alias("positions")
        )
    )
