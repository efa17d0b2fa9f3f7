import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from marketlens.operators.ranking import with_row_numbers, running_totals
from marketlens.operators.sampling import assign_folds, train_test_split, uniform_sample
from marketlens.plans.churn.datasets import churn_split
from marketlens.plans.churn.profile import churn_split_balance
from marketlens.plans.delivery.datasets import delivery_split
from tests.support import (
    assert_same_rows,
    run_reference_query,
    to_indexed_pandas,
    collect_sorted_rows,
    settings,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "9",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_labelled_df(spark, size, partitions=3):
    return spark.range(size, numPartitions=partitions).withColumn(
        "label", (col("id") % 10 < 3).cast("int")
    )


def count_range(counts):
    return max(counts) - min(counts)


def test_running_totals_span_partitions_of_skewed_group(spark):
    rng = np.random.default_rng(2)
    pandas_df = pd.DataFrame(
        {
            "id": range(900),
            "shop": rng.choice(list("aaaabcd"), 900),
            "amount": rng.integers(-5, 9, 900),
        }
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        totals = to_indexed_pandas(
            running_totals(
                spark.createDataFrame(pandas_df),
                ["shop"],
                ["id"],
                {"sum": col("amount")},
            ),
            "id",
        )
    by_shop = pandas_df.groupby("shop")["amount"]
    assert list(totals["running_sum"]) == list(by_shop.cumsum())
    assert list(totals["total_sum"]) == list(by_shop.transform("sum"))


def test_row_numbers_are_global_without_group_keys(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        numbered_rows = collect_sorted_rows(
            with_row_numbers(spark.range(50), [], [desc("id")])
        )
    assert numbered_rows == [(row_id, 49 - row_id, 50) for row_id in range(50)]


@pytest.mark.parametrize("size", [1, 7, 15, 1_003])
def test_split_sizes_are_exact_and_stratified(spark, size):
    rows = collect_sorted_rows(
        train_test_split(create_labelled_df(spark, size), "id", "label"),
        "label",
        "subset",
        "fold",
    )
    test_labels = [
        label for label, subset, fold in rows if subset == "test" and fold is None
    ]
    assert len(test_labels) == math.ceil(size / 5)
    assert (
        abs(
            sum(test_labels)
            - len(test_labels) * sum(label for label, _, _ in rows) / size
        )
        <= 1
    )
    for labels in ([0], [1], [0, 1]):
        fold_sizes = Counter(
            fold
            for label, subset, fold in rows
            if subset == "train" and label in labels
        )
        assert set(fold_sizes) <= set(range(5))
        assert count_range([fold_sizes[fold] for fold in range(5)]) <= 1


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark):
    baseline = collect_sorted_rows(
        train_test_split(create_labelled_df(spark, 300), "id", "label")
    )
    assert (
        collect_sorted_rows(
            train_test_split(
                create_labelled_df(spark, 300, 7).orderBy(desc("id")), "id", "label"
            )
        )
        == baseline
    )
    assert (
        collect_sorted_rows(
            train_test_split(create_labelled_df(spark, 300), "id", "label", seed=1)
        )
        != baseline
    )


def test_folds_are_balanced_without_test_set(spark):
    fold_sizes = dict(
        collect_sorted_rows(
            assign_folds(spark.range(100), "id", folds=3).groupBy("fold").count()
        )
    )
    assert fold_sizes == {0: 34, 1: 33, 2: 33}


@pytest.mark.parametrize(
    "arguments", [{"folds": 1}, {"test_share": 0}, {"test_share": 1}]
)
def test_split_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        train_test_split(spark.range(10), "id", **arguments)


def test_sample_is_deterministic_and_uniform(spark):
    sampled_rows = collect_sorted_rows(uniform_sample(spark.range(10_000), "id", 500))
    assert sampled_rows == collect_sorted_rows(
        uniform_sample(spark.range(10_000).repartition(7), "id", 500)
    )
    assert len(set(sampled_rows)) == 500
    assert np.mean(sampled_rows) == pytest.approx(5_000, abs=500)


@pytest.mark.parametrize(
    ("query", "dataset"),
    [(churn_split, "churn_dataset"), (delivery_split, "delivery_dataset")],
)
def test_splits_preserve_all_dataset_rows(spark, odd_dir, query, dataset):
    split_df = query(spark, odd_dir).drop("subset", "fold")
    assert_same_rows(
        split_df, run_reference_query(dataset, odd_dir).select(split_df.columns)
    )


def test_churn_split_is_stratified_by_churn_label(spark, medium_dir):
    rates = [
        rate
        for (rate,) in collect_sorted_rows(
            churn_split_balance(spark, medium_dir), "churn_rate"
        )
    ]
    assert len(rates) == 6
    assert count_range(rates) < 0.005


def test_fold_and_partition_assignments_are_deterministic(spark):
    def collect_assignments(df):
        return collect_sorted_rows(
            assign_folds(df, "id", "label", partitions=3),
            "id",
            "fold",
            spark_partition_id(),
        )

    expected = collect_assignments(create_labelled_df(spark, 900))
    assert [row[:2] for row in expected] == collect_sorted_rows(
        assign_folds(create_labelled_df(spark, 900), "id", "label"), "id", "fold"
    )
    partition_sizes = Counter(partition for *_, partition in expected)
    assert len(partition_sizes) == 3 and count_range(partition_sizes.values()) < 150
    with settings(spark, MANY_PARTITIONS_CONF):
        assert (
            collect_assignments(create_labelled_df(spark, 900, partitions=5))
            == expected
        )
