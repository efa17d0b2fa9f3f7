from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from marketlens.plans.churn.datasets import churn_dataset
from marketlens.plans.churn.profile import result_preview
from marketlens.plans.delivery.datasets import delivery_export_job
from marketlens.plans.upkeep.ingest import ingest_job
from marketlens.runtime import materialize, get_checkpoint_dir, create_local_df
from marketlens.sources.csv_files import read_csv, write_csv
from marketlens.sources.keyed_table import KeyedTable
from marketlens.sources.marketplace import read_table, read_tables
from marketlens.sources.results import ResultStore
from marketlens.sources.schemas import MissingColumnsError
from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
    settings,
)

TYPES = {"code": "string", "units": "int", "price": "double", "at": "timestamp_ntz"}


def write_csv_file(directory, text, name="table.csv"):
    (directory / name).write_bytes(text.encode())
    return str(directory / name)


def with_failing_column(df):
    return df.withColumn(df.columns[-1], raise_error("stopped").cast(df.dtypes[-1][1]))


@pytest.fixture(params=["30", "128m"])
def any_split_size(spark, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def test_csv_with_bom_matches_columns_by_name(spark, tmp_path, any_split_size):
    text = (
        chr(0xFEFF)
        + "at,extra,price,units,code\r\n2024-03-10 02:30:00,x,NaN,3.0,007\r\n2024-01-02,,1e3,,\r\n"
    )
    df = read_csv(spark, write_csv_file(tmp_path, text), TYPES)
    assert df.columns == [*TYPES, "extra"]
    assert collect_sorted_rows(df) == [
        (None, None, 1000, datetime(2024, 1, 2), None),
        ("007", 3, None, datetime(2024, 3, 10, 2, 30), "x"),
    ]


def test_undeclared_columns_in_renamed_file_are_inferred_as_numeric_or_string(
    spark, tmp_path
):
    text = "rating,seller_id,seller_zip_code_prefix,seller_city,seller_state,since\n4.5,1,01,,,2020-01-01\n"
    write_csv_file(tmp_path, text, "shops.csv")
    df = read_table(spark, str(tmp_path), "sellers", file_name="shops.csv")
    assert collect_sorted_rows(df) == [("1", "01", None, None, 4.5, "2020-01-01")]


@pytest.mark.parametrize(
    ("column", "text"),
    [("at", "2024-03"), ("at", "2024-02-30"), ("units", "1.5"), ("price", "x")],
)
def test_malformed_value_raises_with_column_name(spark, tmp_path, column, text):
    with pytest.raises(SparkRuntimeException, match=f"column {column} .*: {text}"):
        read_csv(
            spark, write_csv_file(tmp_path, f"{column}\n{text}\n"), TYPES
        ).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_strings_are_preserved_across_input_splits(
    spark, tmp_path, any_split_size, line_end
):
    quoted_values = [
        "x\r\ny",
        "\n",
        "end\r",
        ' a "quoted", word ',
        '"\n"',
        "\n".join(["0,looks like a row"] * 6),
        'a,"\n,"',
    ]
    fields = [
        *('"{}"'.format(text.replace('"', '""')) for text in quoted_values),
        '5" disk',
        "#hash",
    ]
    lines = [
        "units,code",
        "   ",
        *(f"{i},{field}" for i, field in enumerate(fields)),
        "",
    ]
    df = read_csv(spark, write_csv_file(tmp_path, line_end.join(lines)), TYPES)
    assert collect_sorted_rows(df, "units", "code") == list(
        enumerate([*quoted_values, '5" disk', "#hash"])
    )


def test_single_multiline_csv_is_read_in_parallel(spark, tmp_path):
    path = write_csv_file(tmp_path, "code\n" + '"two\nlines"\n' * 500)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_csv(spark, path, TYPES)
    partition_counts = df.groupBy("code", spark_partition_id()).count().collect()
    assert {row.code for row in partition_counts} == {"two\nlines"}
    assert (
        sum(row["count"] for row in partition_counts) == 500
        and max(row["count"] for row in partition_counts) < 100
    )


@pytest.mark.parametrize(
    ("texts", "complaint"),
    [
        (['code\n"open\n'], "inside a quoted field"),
        (["code\na\n", "units\n1\n"], "same header"),
        (["code\na,b\n"], "MALFORMED"),
    ],
)
def test_malformed_csv_files_are_rejected(spark, tmp_path, texts, complaint):
    for i, text in enumerate(texts):
        write_csv_file(tmp_path, text, f"{i}.csv")
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), TYPES).collect()


def test_missing_required_column_raises_with_column_name(spark, tmp_path):
    write_csv_file(
        tmp_path, "seller_id,seller_city,seller_zip_code_prefix\n", "sellers.csv"
    )
    with pytest.raises(MissingColumnsError, match="sellers .* seller_state"):
        read_table(spark, str(tmp_path), "sellers")


def test_ingested_tables_match_source_tables(spark, odd_dir, tmp_path):
    source_tables = read_tables(spark, odd_dir)
    for name, df in source_tables.items():
        write_csv(df.select(df.columns[::-1]), str(tmp_path / "csv" / f"{name}.csv"))
    source_tables["sellers"].limit(1).write.parquet(
        str(tmp_path / "csv" / "sellers.parquet")
    )
    report_df = ingest_job(spark, str(tmp_path / "csv"), str(tmp_path / "typed"))
    assert report_df.count() == sum(len(df.columns) for df in source_tables.values())
    for name, df in read_tables(spark, str(tmp_path / "typed")).items():
        assert df.dtypes == source_tables[name].dtypes
        assert collect_sorted_rows(df) == collect_sorted_rows(
            source_tables[name].replace("", None)
        )


def test_export_omits_sparse_columns_and_restores_them_on_read(
    spark, sparse_dir, tmp_path
):
    restored_df = delivery_export_job(spark, sparse_dir, str(tmp_path))
    assert_same_rows(restored_df, run_reference_query("delivery_dataset", sparse_dir))
    assert (
        "distance_km" not in ResultStore(spark, tmp_path).read("delivery_data").columns
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_result_store_round_trip_preserves_types_and_values(
    spark, tmp_path, file_format
):
    rows = [
        (" a\r\nb\\", 0.1 + 0.2, True, 2**62),
        ('#"', 5e-324, None, None),
        (None, None, None, None),
    ]
    df = create_local_df(spark, rows, "a string, b double, c boolean, d bigint")
    store = ResultStore(spark, tmp_path)
    store.write_all({"full": df, "empty": df.limit(0)}, file_format)
    assert collect_sorted_rows(store.read("full")) == collect_sorted_rows(df)
    assert store.read("empty").isEmpty()
    assert store.read("empty").dtypes == df.dtypes


def test_overwrite_deletes_only_versions_written_by_same_store(spark, tmp_path):
    ResultStore(spark, tmp_path).write("numbers", spark.range(1))
    store = ResultStore(spark, tmp_path)
    store.write("numbers", spark.range(2))
    store.write("numbers", spark.range(3))
    assert store.read("numbers").count() == 3
    assert sorted(path.name for path in (tmp_path / "numbers").glob("v*")) == [
        "v000001",
        "v000003",
    ]
    assert Path(store.path("numbers")).name == "v000003"


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    store = ResultStore(spark, tmp_path)
    store.write("old", spark.range(2))
    for name in ("old", "new"):
        with pytest.raises(Exception, match="stopped"):
            store.write(name, with_failing_column(spark.range(5)))
    assert list(store.read_all(["old"], optional=["new"])) == ["old"]
    assert store.read("old").count() == 2
    with pytest.raises(FileNotFoundError):
        store.read_all(["new"])


def test_keyed_table_stays_consistent_after_compaction_and_failed_upsert(
    spark, tmp_path
):
    def to_df(entries):
        return create_local_df(spark, entries.items(), "id int, note string")

    table, expected = KeyedTable(spark, str(tmp_path), "id", max_change_batches=2), {}
    change_batches = [
        ({1: "a", 2: "b"}, []),
        ({2: None, 3: "c"}, [1]),
        ({1: "d"}, [9]),
        ({}, [3]),
        ({3: "e"}, []),
        ({4: "f"}, [2]),
    ]
    for upserts, deleted_keys in change_batches:
        table.upsert(to_df(upserts), delete=to_df(dict.fromkeys(deleted_keys)))
        expected = {
            key: note
            for key, note in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    with pytest.raises(Exception, match="stopped"):
        table.upsert(with_failing_column(materialize(to_df({1: "lost"}))))
    assert collect_sorted_rows(KeyedTable(spark, str(tmp_path), "id").read()) == sorted(
        expected.items()
    )


def test_small_upserts_do_not_rewrite_large_base_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", max_change_batches=3)
    table.replace(spark.range(1_000).withColumn("step", lit(0)))
    for step in range(1, 9):
        table.upsert(
            spark.range(step, step + 2).withColumn("step", lit(step)),
            spark.range(500 + step, 501 + step),
        )
    assert [
        version.name
        for version in tmp_path.glob("v*")
        if pq.read_table(version).num_rows > 100
    ] == ["v000001"]
    expected = {
        key: min(key, 8) if key < 10 else 0
        for key in range(1_000)
        if not 500 < key < 509
    }
    assert collect_sorted_rows(KeyedTable(spark, str(tmp_path), "id").read()) == sorted(
        expected.items()
    )


def test_current_pointer_gives_external_readers_latest_export_without_duplicates(
    spark, odd_dir, tmp_path
):
    order_count = [
        delivery_export_job(spark, odd_dir, str(tmp_path)).count() for _ in range(2)
    ][-1]
    version_dir = (
        tmp_path
        / "delivery_data"
        / (tmp_path / "delivery_data" / "_CURRENT").read_text()
    )
    counts = duckdb.sql(
        f"SELECT count(*), count(DISTINCT order_id) FROM '{version_dir}/*.csv'"
    ).fetchall()
    assert version_dir.name == "v000002" and counts == [(order_count, order_count)]


def test_preview_restores_sparse_columns(spark, sparse_dir, tmp_path):
    full_df = churn_dataset(spark, sparse_dir, str(tmp_path))
    preview_df = result_preview(spark, "unused", str(tmp_path))
    assert preview_df.dtypes == [*full_df.dtypes, ("position", "int")]
    assert_same_rows(preview_df, run_reference_query("result_preview", sparse_dir))


def test_checkpoints_use_configured_directory(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_directory():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
