"""Tests that Spark queries return the same rows as their reference SQL definitions."""

import pytest

from marketlens.plans.churn import datasets as churn
from marketlens.plans.churn import profile
from marketlens.plans.delivery import datasets as delivery
from marketlens.plans.recommendation import datasets as recommendation
from marketlens.plans.reports import overview
from marketlens.plans.upkeep import updates
from tests.support import assert_same_rows, run_reference_query

DATASET_QUERIES = [
    churn.churn_dataset,
    recommendation.product_dataset,
    delivery.delivery_dataset,
]
CLEANED_COLUMN_QUERIES = [
    churn.churn_features,
    profile.churn_summary_statistics,
    profile.churn_class_histograms,
    recommendation.product_features,
    recommendation.category_preferences,
    delivery.delivery_features,
    overview.dataset_histograms,
    overview.missing_value_profile,
]
OTHER_QUERIES = [
    churn.order_payment_summary,
    churn.order_facts,
    churn.customer_rfm,
    churn.customer_buying_habits,
    profile.churn_correlations,
    profile.result_preview,
    recommendation.product_sales,
    recommendation.product_review_scores,
    recommendation.purchase_history,
    recommendation.scaled_product_measures,
    delivery.delivery_durations,
    delivery.postal_centroids,
    delivery.order_baskets,
    delivery.order_primary_choices,
    delivery.order_distances,
    overview.table_shapes,
    overview.monthly_order_volume,
    overview.value_distributions,
    overview.top_states_and_categories,
    overview.workload_kpis,
    updates.order_update_validation,
    updates.order_update_merge,
]


@pytest.mark.parametrize("query", [*DATASET_QUERIES, updates.order_update_validation])
def test_matches_reference_sql_on_sample_tables(spark, medium_dir, query):
    assert_same_rows(
        query(spark, medium_dir), run_reference_query(query.__name__, medium_dir)
    )
