import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from marketlens.operators.updates import MalformedUpdateError
from marketlens.plans.upkeep.updates import (
    OrderStore,
    customer_rfm_refresh,
    order_update_validation,
)
from marketlens.sources.keyed_table import KeyedTable
from marketlens.sources.marketplace import read_table
from marketlens.sources.results import ResultStore
from tests.marketplace import generate_marketplace, write_tables
from tests.support import assert_same_rows, run_reference_query


def test_batch_order_and_replays_do_not_change_the_merged_orders(
    spark, odd_dir, tmp_path
):
    updates = read_table(spark, odd_dir, "order_updates")
    update_ids = [row.update_id for row in updates.collect()]
    random.Random(1).shuffle(update_ids)
    store = OrderStore(ResultStore(spark, tmp_path))
    store.load_once(read_table(spark, odd_dir, "market_orders"))
    for batch in (update_ids[:40], update_ids[30:], update_ids[:10]):
        store.apply(updates.filter(col("update_id").isin(batch)))
    assert_same_rows(
        store.orders.read().drop("last_updated_at"),
        run_reference_query("order_update_merge", odd_dir),
    )

    validation_results = run_reference_query(
        "order_update_validation", odd_dir
    ).to_pylist()
    invalid_ids = [
        result["update_id"] for result in validation_results if not result["is_valid"]
    ]
    assert invalid_ids
    raw_invalid_updates = updates.filter(col("update_id").isin(invalid_ids)).distinct()
    assert_same_rows(store.quarantine.read().drop("bad_column"), raw_invalid_updates)


def test_strict_validation_fails_on_malformed_text(spark, odd_dir):
    with pytest.raises(MalformedUpdateError, match="has a malformed order_"):
        order_update_validation(spark, odd_dir, strict=True)


def test_customer_refresh_matches_full_rebuild_after_interruption_and_replay(
    spark, odd_dir, tmp_path, monkeypatch
):
    merged_dir = write_tables(tmp_path / "merged", generate_marketplace())
    pq.write_table(
        run_reference_query("order_update_merge", odd_dir),
        f"{merged_dir}/market_orders.parquet",
    )
    initial = run_reference_query("customer_rfm", odd_dir)
    rebuilt = run_reference_query("labelled_customers", merged_dir)
    initial_ids, rebuilt_ids = (
        set(table["customer_unique_id"].to_pylist()) for table in (initial, rebuilt)
    )
    assert initial_ids - rebuilt_ids and rebuilt_ids - initial_ids

    original_upsert = KeyedTable.upsert

    def fail_on_orders_upsert(table, *args, **kwargs):
        if table.key == "order_id":
            raise InterruptedError
        original_upsert(table, *args, **kwargs)

    output_dir = str(tmp_path / "output")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(KeyedTable, "upsert", fail_on_orders_upsert)
        customer_rfm_refresh(spark, odd_dir, output_dir)
    for _ in range(2):
        refreshed = customer_rfm_refresh(spark, odd_dir, output_dir)
        assert_same_rows(refreshed, rebuilt.select(refreshed.columns))
