"""Test the query plan properties required to handle large and skewed tables."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import avg, col

from marketlens.ml.batches import as_matrix, repeated_sums, vector_to_struct
from marketlens.ml.experiment import Split
from marketlens.ml.neighbour_search import NeighbourIndex
from marketlens.operators.customers import customer_rfm
from marketlens.plans.churn import datasets as churn
from marketlens.plans.delivery import datasets as delivery
from marketlens.plans.recommendation import datasets as recommendation
from marketlens.plans.reports import overview
from marketlens.runtime import broadcast_if_small, materialize
from marketlens.sources.marketplace import read_tables
from tests.marketplace import generate_marketplace, write_tables
from tests.support import create_examples_df, collect_sorted_rows, settings

# Make Spark treat a few thousand rows as a large input, without relying on the library's session settings.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def executed_plan(df, capsys):
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def skew_join_keys(plan):
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan))


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write multi-file tables in which one order has a third of all items, and return their directory."""
    tables = generate_marketplace(orders=4_000)
    hot_order_id = next(
        row[0] for row in tables["market_orders"] if row[2] == "delivered"
    )
    tables["order_items"] += [
        (hot_order_id, 100 + i, f"bulk {i}", "s001", None, 1.0, 1.0)
        for i in range(4_500)
    ]
    data_dir = tmp_path_factory.mktemp("skewed")
    for name, df in read_tables(
        spark, write_tables(data_dir / "single", tables)
    ).items():
        df.repartition(4).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "hot_keys"),
    [
        (churn.customer_buying_habits, {"order_id", "product_id"}),
        (recommendation.product_review_scores, {"order_id"}),
        (recommendation.purchase_history, {"order_id", "product_id"}),
        (
            delivery.order_distances,
            {"product_id", "primary_seller_id", "seller_zip_code_prefix"},
        ),
    ],
)
def test_hot_keys_trigger_skew_joins(
    spark, skewed_dir, capsys, monkeypatch, query, hot_keys
):
    monkeypatch.setattr("marketlens.runtime.MAX_BROADCAST_ROWS", 0)
    with settings(spark, LARGE_INPUT_CONF):
        plan = executed_plan(query(spark, skewed_dir), capsys)
    assert skew_join_keys(plan) >= hot_keys


def rfm_as_of_a_date(spark, data_dir):
    return customer_rfm(churn.order_facts(spark, data_dir), datetime(2025, 1, 1))


@pytest.mark.parametrize(
    "query",
    [
        churn.customer_rfm,
        rfm_as_of_a_date,
        delivery.order_baskets,
        delivery.order_primary_choices,
        overview.monthly_order_volume,
    ],
)
def test_aggregations_avoid_windows_python_udfs_and_cross_joins(
    spark, odd_dir, capsys, query
):
    assert not re.search(
        "Window|Python|InArrow|Cartesian|NestedLoop",
        executed_plan(query(spark, odd_dir), capsys),
    )


def test_order_item_aggregations_share_one_shuffle(spark, odd_dir, capsys):
    plan = executed_plan(
        delivery.build_order_contents(read_tables(spark, odd_dir)), capsys
    ).partition("Initial Plan")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) == 1


def test_neighbours_are_not_shuffled_once_per_fold(spark, capsys):
    examples_df = create_examples_df(spark, [[0], [1], [3], [7]]).withColumn(
        "fold", (col("id") % 2).cast("int")
    )
    plan = executed_plan(
        NeighbourIndex(1).fit(examples_df).search_without_each_fold(examples_df, 2),
        capsys,
    )
    assert not re.search(r"Exchange hashpartitioning\([^)]*left_out", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, capsys):
    churn.order_facts(spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(order_status,delivered)" in plan
    assert not re.search("ReadSchema.*(review_comment|seller_id|customer_city)", plan)


def test_cleaned_table_scans_use_column_pruning(spark, odd_dir, capsys):
    delivery.delivery_dataset(spark, odd_dir).agg(avg("distance_km")).explain(
        "formatted"
    )
    assert re.findall("ReadSchema: (.*)", capsys.readouterr().out) == [
        "struct<distance_km:double>"
    ]


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_only_tables_within_row_limit_are_broadcast(
    spark, capsys, monkeypatch, size, is_broadcast
):
    monkeypatch.setattr("marketlens.runtime.MAX_BROADCAST_ROWS", 10)
    with settings(spark, LARGE_INPUT_CONF):
        plan = executed_plan(
            spark.range(50).join(broadcast_if_small(spark.range(size)), "id"), capsys
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def evict_cached_blocks(spark):
    """Unpersist all cached RDDs to simulate executor loss."""
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_materialized_df_survives_source_deletion_and_cache_eviction(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "source"))
    materialized_df = materialize(spark.read.parquet(str(tmp_path / "source")))
    for part_file in (tmp_path / "source").glob("*.parquet"):
        part_file.unlink()
    evict_cached_blocks(spark)
    assert materialized_df.groupBy().sum().first()[0] == 4_950


def test_repeated_sums_survives_cache_eviction(spark):
    with repeated_sums(create_examples_df(spark, [[1, 2], [3, 4]])) as sum_batches:
        for _ in range(2):
            assert list(sum_batches(lambda features: features.sum(axis=0))) == [4, 6]
            evict_cached_blocks(spark)


def test_repeated_sums_reads_batches_without_per_row_conversion(spark):
    with repeated_sums(
        create_examples_df(spark, [[1, 0, 0, 0], [1, 2, 3, 4]] * 50, range(100)),
        "label",
    ) as sum_batches:
        assert sum_batches.rows.count() == 3
        assert list(sum_batches(lambda features, labels: labels @ features)) == [
            4_950,
            5_000,
            7_500,
            10_000,
        ]


def test_arrow_conversion_avoids_null_arrays_and_preserves_sparsity(spark):
    points = [[1, 2, 3, 4], [0, 0, 5, 0], [0, 0, 0, 0], [6, 7, 0, 8]]
    column = (
        create_examples_df(spark, points)
        .orderBy("id")
        .select(vector_to_struct())
        .toArrow()["features"]
    )
    assert [vector["indices"] for vector in column.to_pylist()] == [[], [2], [], []]
    assert as_matrix(column).tolist() == points


def test_examples_are_split_and_partitioned_in_one_shuffle(
    spark, odd_dir, capsys, monkeypatch
):
    monkeypatch.setattr("marketlens.ml.experiment.materialize", lambda df: df)
    encoded = delivery.load_encoded_deliveries(spark, odd_dir)
    examples_df = encoded.experiment(Split()).examples
    plan = executed_plan(examples_df, capsys).partition("BroadcastHashJoin")[0]
    assert plan.count("Exchange") == 1
    split_df = Split().apply(encoded.table.rows, "order_id")
    assert collect_sorted_rows(
        examples_df, "id", "subset", "fold"
    ) == collect_sorted_rows(split_df, "order_id", "subset", "fold")
