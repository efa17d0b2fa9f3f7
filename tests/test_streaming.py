"""Test that streaming results match batch results despite out-of-order input and job restarts."""

import random
import re

import pyarrow.parquet as pq
import pytest
from marketlens.streaming import churn, orders, sales
from marketlens.streaming.feed import FileStreamSource
from tests.marketplace import generate_marketplace, write_rows, write_tables
from tests.support import assert_same_rows, run_reference_query, settings


@pytest.fixture
def stream(spark, tmp_path):
    """Provide a function that streams a table through a job as three files and returns the output directory."""

    def run_stream(table, start_query, *args):
        rows = generate_marketplace()[table]
        random.Random(2).shuffle(rows)
        input_dir = tmp_path / "arrivals"
        output_dir = tmp_path / "output"
        input_dir.mkdir()
        source = FileStreamSource(str(input_dir), files_per_batch=1)
        for i in (0, 1):
            write_rows(input_dir / f"{i}.parquet", table, rows[i::3])
        start_query(spark, source, str(output_dir), *args).awaitTermination()

        # Simulate a crash after the second micro-batch is written but before it is committed to the checkpoint.
        for commit_file in output_dir.glob("*_progress/commits/*1*"):
            commit_file.unlink()
        write_rows(input_dir / "2.parquet", table, rows[2::3])
        resumed_query = start_query(spark, source, str(output_dir), *args)
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]
        return str(output_dir)

    return run_stream


def test_order_state(spark, odd_dir, stream):
    output_dir = stream("order_updates", orders.follow_order_state)
    assert_same_rows(
        orders.current_order_state(spark, output_dir),
        run_reference_query("order_state", odd_dir),
    )


def test_monthly_volume(spark, odd_dir, stream):
    output_dir = stream("market_orders", orders.follow_monthly_volume)
    assert_same_rows(
        orders.current_monthly_volume(spark, output_dir),
        run_reference_query("monthly_order_counts", odd_dir),
    )


def test_product_sales(spark, odd_dir, stream):
    output_dir = stream("order_items", sales.follow_product_sales, odd_dir)
    assert_same_rows(
        sales.current_product_sales(spark, output_dir),
        run_reference_query("product_sales", odd_dir),
    )


def test_customer_churn(spark, odd_dir, stream):
    output_dir = stream("market_orders", churn.follow_customer_churn, odd_dir)
    assert_same_rows(
        churn.current_customer_churn(spark, output_dir),
        run_reference_query("customer_churn", odd_dir),
    )


@pytest.mark.parametrize(
    ("table", "follow", "read", "definition"),
    [
        (
            "order_items",
            sales.follow_product_sales,
            sales.current_product_sales,
            "product_sales",
        ),
        (
            "market_orders",
            churn.follow_customer_churn,
            churn.current_customer_churn,
            "customer_churn",
        ),
    ],
)
def test_large_static_table_is_joined_once_and_never_shuffled(
    spark, odd_dir, tmp_path, monkeypatch, capsys, table, follow, read, definition
):
    monkeypatch.setattr("marketlens.runtime.MAX_BROADCAST_ROWS", 0)
    input_dir = write_tables(
        tmp_path / "arrivals", {table: generate_marketplace()[table]}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query = follow(spark, FileStreamSource(input_dir), str(tmp_path), odd_dir)
        query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == plan.count("Bucketed: true") == 1
    static_branch = [
        line
        for line in plan.partition("Join")[2].splitlines()[1:]
        if not line.lstrip().startswith(":")
    ]
    assert "Bucketed: true" in "".join(static_branch) and not re.search(
        "Exchange|Sort", "".join(static_branch)
    )
    assert_same_rows(
        read(spark, str(tmp_path)), run_reference_query(definition, odd_dir)
    )
    assert all(
        "rocksdbPutCount" in state.customMetrics
        for state in query.lastProgress.stateOperators
    )
