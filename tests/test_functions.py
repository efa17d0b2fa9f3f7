from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from marketlens.functions.numbers import min_max_scale, clamp_min, ratio_or_zero
from marketlens.functions.places import haversine_km, pad_postal_prefix
from marketlens.functions.times import (
    elapsed_days,
    parse_timestamp,
    timestamp_ntz_literal,
    whole_days,
)
from marketlens.functions.vectors import dot, sigmoid
from tests.support import create_examples_df, collect_sorted_rows


@pytest.fixture
def value_of(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


@pytest.mark.parametrize(
    ("end", "days"),
    [
        (datetime(2024, 5, 1, 10), -1),
        (datetime(2024, 5, 2, 11), 0),
        (datetime(2024, 5, 2, 12), 1),
        (None, None),
    ],
)
def test_whole_days_are_floored(value_of, end, days):
    assert (
        value_of(
            whole_days(
                timestamp_ntz_literal(datetime(2024, 5, 1, 12)),
                timestamp_ntz_literal(end),
            )
        )
        == days
    )


def test_elapsed_days_ignores_dst_transitions(value_of):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert (
        value_of(
            elapsed_days(
                timestamp_ntz_literal(datetime(2024, 3, 9, 2, 30)),
                timestamp_ntz_literal(dst_gap_time),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("text", "time"),
    [
        ("2024-02-29", datetime(2024, 2, 29)),
        ("2024-03-10 02:30:59", datetime(2024, 3, 10, 2, 30, 59)),
        ("2023-02-29", None),
        ("0000-01-01", None),
        ("2024-03", None),
        ("2024-03-10 24:00:00", None),
        ("2024-03-10 10:00:60", None),
        ("2024-03-10T10:00:00", None),
        ("2024-03-10 10:00:00.5", None),
        (" 2024-03-10", None),
        ("2024-03-10\n", None),
        ("٢٠٢٤-03-10", None),
    ],
)
def test_parse_timestamp_accepts_only_the_two_supported_formats(value_of, text, time):
    assert value_of(parse_timestamp(lit(text))) == time


@pytest.mark.parametrize(
    ("prefix", "padded"),
    [(1234, "01234"), ("123456", "123456"), ("", "00000"), (None, None)],
)
def test_postal_prefixes_are_padded_but_never_truncated(value_of, prefix, padded):
    assert value_of(pad_postal_prefix(lit(prefix))) == padded


@pytest.mark.parametrize(
    ("points", "km"),
    [
        ((0, 0, 0, 1), 111.194927),
        ((0, 0, 0, 180), 20015.086796),
        ((8, 10, -8, -170), 20015.086796),
        ((5, 5, 5, 5), 0),
    ],
)
def test_great_circle_distance(value_of, points, km):
    assert value_of(haversine_km(*map(lit, points))) == pytest.approx(km)


def test_nulls_propagate(value_of):
    null_column = lit(None).cast("double")
    assert value_of(haversine_km(lit(1), null_column, lit(2), lit(3))) is None
    assert value_of(clamp_min(null_column, 0.0)) is None


def test_zero_denominator_returns_zero(value_of):
    assert value_of(ratio_or_zero(lit(3), lit(0))) == 0


@pytest.mark.parametrize(
    ("value", "lowest", "highest", "scaled"),
    [
        (2, 0, 4, 0.5),
        (3, 3, 3, 1),
        (0, 0, 0, 0),
        (-1, -1, -1, 0),
        (0.3, 0.3, 0.1 + 0.2, 1),
    ],
)
def test_min_max_scale(value_of, value, lowest, highest, scaled):
    assert value_of(min_max_scale(lit(value), lit(lowest), lit(highest))) == scaled


def test_sigmoid_is_numerically_stable(value_of):
    assert [value_of(sigmoid(lit(log_odds))) for log_odds in (-1e12, 0.0, 1e12)] == [
        0,
        0.5,
        1,
    ]


def test_dot_product_of_dense_sparse_and_zero_vectors(spark):
    examples_df = create_examples_df(
        spark, [[1, 2, 3, 4, 5, 6], [0, 0, 0, 0, 2, 0], [0] * 6]
    )
    assert collect_sorted_rows(
        examples_df, "id", dot("features", np.arange(6.0)).alias("dot")
    ) == [(0, 70), (1, 8), (2, 0)]
