import numpy as np
import pytest
from marketlens.operators.distributions import histogram, kernel_density
from marketlens.plans.delivery.datasets import approximate_delivery_profile
from marketlens.runtime import create_local_df
from tests.support import to_indexed_pandas, collect_sorted_rows


def values(spark, numbers):
    return create_local_df(spark, [(number,) for number in numbers], "x double")


def test_histogram_bins_are_left_inclusive_and_last_bin_is_closed(spark):
    histogram_df = histogram(values(spark, [0.0, 0.3, 0.3, 0.4, None]), "x", 4)
    assert collect_sorted_rows(histogram_df, "bin", "row_count", "value_count") == [
        (0, 1, 4),
        (1, 0, 4),
        (2, 0, 4),
        (3, 3, 4),
    ]


def test_histogram_pads_constant_column_range_by_half_a_unit(spark):
    assert collect_sorted_rows(histogram(values(spark, [7.0, 7.0]), "x", 2)) == [
        (0, 6.5, 7, 0, 2),
        (1, 7, 7.5, 2, 2),
    ]


def test_histogram_of_all_null_column_is_empty(spark):
    assert histogram(values(spark, [None]), "x", 3).isEmpty()


def test_kernel_density_matches_exact_gaussian_kde(spark):
    numbers = np.append(np.random.default_rng(4).normal(size=2_000), [0, 0, 90])
    actual = to_indexed_pandas(
        kernel_density(values(spark, [*numbers, None]), "x"), "point"
    )
    bandwidth = numbers.std(ddof=1) * len(numbers) ** -0.2
    grid = np.linspace(numbers.min(), numbers.max(), 200)
    density = (
        np.exp(-0.5 * ((grid[:, None] - numbers) / bandwidth) ** 2).mean(axis=1)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(actual["x"], grid, atol=1e-12)
    np.testing.assert_allclose(
        actual["density"], np.where(density < 1e-9, 0, density), rtol=1e-9
    )


@pytest.mark.parametrize("numbers", [[], [None], [2.0, 2.0]])
def test_kernel_density_is_empty_with_fewer_than_two_distinct_values(spark, numbers):
    assert kernel_density(values(spark, numbers), "x").isEmpty()


@pytest.fixture
def catalogue(spark):
    rows = [
        (0, "toys", 0.125, None, 1, 1.0),
        (0, "home", 0.0, None, 2, 2.0),
        (1, "toys", 30.0, None, 9, 3.0),
        (2, None, 60.0, None, 3, 4.0),
    ]
    metrics_ddl = "avg_price double, avg_review_score double, total_orders bigint, total_revenue double"
    return create_local_df(spark, rows, f"cluster int, category string, {metrics_ddl}")
