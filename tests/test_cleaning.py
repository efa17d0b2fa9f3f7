import numpy as np
import pyarrow as pa
import pytest

from marketlens.operators.cleaning import CleaningModel, impute_missing
from marketlens.operators.quantiles import exact_quantiles
from marketlens.runtime import create_local_df
from tests.support import collect_sorted_rows

QUANTILES = [0, 0.25, 0.5, 0.75, 1]


@pytest.mark.parametrize("buckets", [2, 4096])
def test_exact_quantiles_match_numpy(spark, buckets):
    rng, row_count = np.random.default_rng(1), 30_000
    columns = {
        "smooth": rng.normal(size=row_count),
        "heavy_tailed": rng.lognormal(0, 12, row_count),
        "two_values": np.repeat([1.0, 1e9], row_count // 2),
        "hot_value": np.where(
            rng.random(row_count) < 1 / 3, 0.5, rng.random(row_count)
        ),
        "constant": np.full(row_count, 7.0),
        "whole": rng.integers(0, 50, row_count),
    }
    actual = exact_quantiles(
        spark.createDataFrame(pa.table(columns)), list(columns), QUANTILES, buckets
    )
    for name, values in columns.items():
        assert actual[name].values == pytest.approx(
            np.quantile(values, QUANTILES), rel=1e-14
        )


def test_quantiles_of_nulls_single_values_and_infinities(spark):
    rows = [
        (None, 4.0, -np.inf),
        (None, None, 1.0),
        (None, None, 3.0),
        (None, None, np.inf),
    ]
    actual = exact_quantiles(
        create_local_df(spark, rows, "a double, b double, c double"),
        ["a", "b", "c"],
        [0.5],
    )
    assert [(stats.null_count, stats.values) for stats in actual.values()] == [
        (4, [None]),
        (3, [4]),
        (0, [2]),
    ]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [
        (1, 1, 1.0, "b", "x"),
        (2, 2, 2.0, "b", "x"),
        (3, 3, 3.0, "B", "x"),
        (4, 10, None, "B", None),
        (5, None, None, "", None),
        (6, None, None, None, None),
    ]
    return impute_missing(
        create_local_df(
            spark, rows, "id int, units int, half double, kind string, note string"
        ),
        "id",
    )


def test_imputes_nulls_with_interpolated_median_and_smallest_mode(cleaned):
    assert collect_sorted_rows(cleaned.rows, "id", "units", "kind")[3:] == [
        (4, 10, "B"),
        (5, 2.5, ""),
        (6, 2.5, "B"),
    ]


def test_exactly_half_null_column_is_nullified_and_excluded(cleaned):
    assert set(collect_sorted_rows(cleaned.rows, "half", "note")) == {(None, None)}
    assert cleaned.usable.columns == ["id", "units", "kind"]


def test_loaded_cleaning_model_imputes_new_rows_without_refitting(
    spark, cleaned, tmp_path
):
    cleaned.cleaning.save(str(tmp_path / "cleaning"))
    new_df = create_local_df(spark, [(None, 9.0), (500, 9.0)], "units int, half double")
    assert collect_sorted_rows(
        CleaningModel.load(str(tmp_path / "cleaning")).transform(new_df)
    ) == [(2.5, None), (500, None)]


def test_impute_missing_handles_empty_table(spark):
    assert impute_missing(
        create_local_df(spark, [], "id int, a double, b string"), "id"
    ).rows.isEmpty()
