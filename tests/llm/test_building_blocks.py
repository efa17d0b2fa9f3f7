import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from marketlens.llm import parcels, sharded, skew
from marketlens.llm.arrays import stable_argsort
from marketlens.llm.components import connected_components
from marketlens.llm.scratch import ScratchStorage, keep
from marketlens.llm.words import split_words
from marketlens.runtime import get_checkpoint_dir
from tests import support
from tests.llm.made_up import reference_components, words_of


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé\0 \t\n\x0b\x1c\xa0", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    actual = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words_of(text)]
    assert np.diff(actual.offsets).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


def test_column_serialization_round_trip():
    columns = [
        np.array([0, 0]),
        np.array([-1, 2**62, 5]),
        np.zeros(0, np.int64),
        np.array([0.1, -np.inf]),
    ]
    for before, after in zip(
        columns,
        parcels.deserialize_columns(parcels.serialize_columns(columns)),
        strict=True,
    ):
        assert after.dtype == before.dtype and after.tolist() == before.tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)))
def test_stable_argsort_matches_builtin_sort(keys):
    assert stable_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_shuffle_blocks_stay_large_with_many_destinations():
    destinations = np.random.default_rng(0).integers(0, 10**7, 200_000)
    blocks = parcels.MessageBatch.of(0, destinations, [destinations]).parcels(
        parcels.ShuffleRoute.to(10**7), origin=5
    )
    assert min(blocks["entries"].to_pylist()[:-1]) > 500 and sum(
        blocks["entries"].to_pylist()
    ) == len(destinations)


@pytest.mark.parametrize(("shards", "fan_out"), [(2, 1024), (7, 2)])
def test_small_sharded_table_serves_lookups_from_many_parts(
    spark, monkeypatch, shards, fan_out
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(sharded, "SHARD_ENTRIES", 20)
    rng = np.random.default_rng(0)
    # Three key columns of nearly 40 bits each cannot be packed into a single integer.
    keys = [
        [rng.integers(0, 4, size) << 37 for _ in range(3)]
        for size in (30, 200, 0, 150, 5, 40)
    ]
    batches = [
        sharded.serialize_part(part_id, len(key_cols[0]), key_cols)
        for part_id, key_cols in enumerate(keys)
    ]
    parts_df = keep(spark.createDataFrame(pa.Table.from_batches(batches)))
    aggregator = sharded.ShardedAggregator(shards, [np.add])
    messages_df = sharded.map_parts(
        parts_df.filter("part = 0"),
        lambda key_cols: aggregator.send(key_cols, [np.ones_like(key_cols[0])]),
    )
    table = sharded.ShardedTable(
        keep(aggregator.gather(messages_df)), shards, [np.int64]
    )
    result_df = sharded.look_up(
        parts_df,
        [(table, list)],
        lambda part_id, _, values: sharded.serialize_part(part_id, 0, *values),
    )

    counts = Counter(zip(*keys[0]))
    actual = {
        row.part: parcels.deserialize_columns(row.data)[0].tolist()
        for row in result_df.collect()
    }
    assert actual == {
        part_id: [counts[key] for key in zip(*key_cols)]
        for part_id, key_cols in enumerate(keys)
    }


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    shuffled = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((n, n + 1) for n in range(300, 400)),
        *((999, n) for n in range(500, 600)),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (7000, 7000), (None, 3)], "one bigint, other bigint"
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), ScratchStorage() as scratch:
        actual = support.collect_sorted_rows(connected_components(edges_df, scratch))
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    skewed_df = spark.range(900).withColumn(
        "key", when(col("id") < 600, 0).otherwise(col("id"))
    )
    groups_df = keep(skewed_df.groupBy("key").count())
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with support.settings(spark, shuffle_join_conf):
        joined_df = skew.salted_join_groups(
            skewed_df, groups_df, ["key"], "count", "id"
        ).withColumn("task", spark_partition_id())
        actual = joined_df.collect()
    assert sorted((row.id, row["count"]) for row in actual) == [
        (n, 600 if n < 600 else 1) for n in range(900)
    ]
    assert max(Counter(row.task for row in actual).values()) < 450


@pytest.mark.parametrize("first_known", [0, 1])
def test_lookup_join_spreads_hot_key_across_partitions_even_if_unmatched(
    spark, monkeypatch, first_known
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    monkeypatch.setattr("marketlens.runtime.MAX_BROADCAST_ROWS", 0)
    skewed_df = spark.range(900).withColumn(
        "key", when(col("id") < 600, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(first_known, 900).selectExpr("id AS key", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with support.settings(spark, shuffle_join_conf):
        actual = (
            skew.join_lookup(skewed_df, lookup_df, "key", "id")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    hot_key_value = None if first_known else 0
    assert sorted((row.id, row.value) for row in actual) == [
        (n, hot_key_value if n < 600 else -n) for n in range(900)
    ]
    assert max(Counter(row.task for row in actual).values()) < 450


def test_scratch_tables_are_deleted_on_context_exit(spark):
    before = set(os.listdir(get_checkpoint_dir(spark)))
    with ScratchStorage() as scratch:
        assert (
            scratch.keep_only(scratch.keep(spark.range(5)).filter("id > 0")).count()
            == 4
        )
        assert len(set(os.listdir(get_checkpoint_dir(spark))) - before) == 1
    assert set(os.listdir(get_checkpoint_dir(spark))) == before
