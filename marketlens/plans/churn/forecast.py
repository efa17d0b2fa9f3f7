"""Customer churn forecasting.

The churn label is backward-looking: it marks customers who have been inactive for six months. To
predict future churn, the model is trained on a customer snapshot from six months earlier, labelled
by whether each customer purchased again. Recency can then be used as a feature without target leakage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens.defaults import CHURN_DAYS
from marketlens.ml.linear import PenalisedLogistic
from marketlens.ml.validation import predict
from marketlens.operators.customers import CUSTOMER, labelled_customers
from marketlens.plans.churn.datasets import (
    TABLES,
    build_customer_table,
    encode_customers,
    build_order_facts,
)
from marketlens.plans.churn.jobs import WORKLOAD
from marketlens.plans.past import TemporalSplit
from marketlens.runtime import run_concurrently, materialize
from marketlens.sources.marketplace import read_tables
from marketlens.sources.results import ResultStore

FORECAST_MODEL = "forecast"


def churn_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the next `churn_days` days.

    Saves the model and its preprocessing as `forecast` for reuse by `score_customers`, and
    writes the scores as `churn_forecast`.
    """
    tables = read_tables(spark, data_dir, TABLES)
    current_df, historical_table = run_concurrently(
        spark,
        lambda: labelled_customers(
            build_order_facts(tables),
            tables["order_items"],
            tables["products"],
            churn_days,
        ),
        lambda: build_customer_table(
            TemporalSplit.before_latest_purchase(tables, churn_days + 1).past
        ),
    )
    train_df = materialize(
        historical_table.rows.drop("churn").join(
            current_df.select(CUSTOMER, "churn"), CUSTOMER
        )
    )
    if train_df.select("churn").distinct().count() < 2:
        raise ValueError(
            "A forecast needs earlier customers who came back and earlier customers who did not."
        )
    encoded = encode_customers(replace(historical_table, rows=train_df))
    pipeline = encoded.deployable(PenalisedLogistic().fit(encoded.stored_examples()))

    predictions = predict(pipeline, current_df)
    scores = materialize(
        predictions.select(
            CUSTOMER, "recency_days", "churn", "score", col("prediction").cast("int")
        )
    )
    store = ResultStore(spark, output_dir)
    store.save_models(WORKLOAD, {FORECAST_MODEL: pipeline})
    store.write("churn_forecast", scores)
    return scores
