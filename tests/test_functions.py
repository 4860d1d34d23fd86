"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sundown.functions import bins, dates, numeric, text
from sundown.functions.constants import map_lookup, sql_number, sql_text
from sundown.operators.columns import column_names
from sundown.operators.predictions import voting_weights

CASES = [
    (
        text.speed_kbps,
        "string",
        {
            "10 Mbps": 10_000,
            "64 Kbps": 64,
            ".5 GBPS": 500_000,
            "2.01": 2010,
            "10/100": 10_000,
            "None": 0,
            None: 0,
        },
    ),
    (
        text.speed_kbps,
        "string",
        {
            "9223372036854775807 kbps": 2**63 - 1,
            "9223372036854775808 kbps": 0,
            "\0 3": 3000,
        },
    ),
    (
        text.unitless_speed_kbps,
        "string",
        {"64 Kbps": 64_000, "1.5 Gbps": 1500, "1.2.3": 0, "NA": 0, None: 0},
    ),
    (
        text.vendor_count,
        "string",
        {"QWT A, LLC,CTL B,Foo": 2, "A,,A": 1, "A, ,a": 3, "": 0, None: 0},
    ),
    (
        text.base_type,
        "string",
        {"2x4xL1": "L1", "Flex": "", "2XL1": "2XL1", None: None},
    ),
    (
        text.to_number,
        "string",
        {
            "-1.5e2": -150.0,
            ".5": 0.5,
            "1e999": None,
            "NaN": None,
            "1d": None,
            "1\n": None,
        },
    ),
    (
        text.to_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
    ),
    (
        bins.speed_tier,
        "bigint",
        {0: None, 1: "Low", 10_000: "Low", 10_001: "Medium", 1_000_001: "Ultra"},
    ),
    (
        bins.duration_bucket,
        "double",
        {
            0.0: "<7 days",
            7.0: "<7 days",
            7.1: "7-14 days",
            365.0: "180-365 days",
            -0.1: None,
            math.nan: None,
        },
    ),
    (
        numeric.finite,
        "double",
        {1.0: 1.0, math.nan: None, math.inf: None, -math.inf: None, None: None},
    ),
    (numeric.log_of_positive_part, "double", {-5.0: 0.0, 0.0: 0.0, None: None}),
]


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(("function", "data_type", "expected"), CASES)
def test_unary_function(spark, function, data_type, expected):
    assert evaluate(
        spark, *(function(F.lit(value).cast(data_type)) for value in expected)
    ) == list(expected.values())


def test_clip_preserves_null_and_nan(spark):
    clipped = [
        numeric.clip(F.lit(value), 0, 365) for value in (-2.8, 400.0, None, math.nan)
    ]
    low, high, null_result, nan_result = evaluate(spark, *clipped)
    assert (low, high, null_result) == (0, 365, None) and math.isnan(nan_result)


def test_row_statistics_skip_nulls(spark):
    one = F.lit(1.0)
    three = F.lit(3.0)
    null = F.lit(None).cast("double")
    assert evaluate(
        spark,
        numeric.row_mean([one, null, three]),
        numeric.row_mean([null]),
        numeric.row_coefficient_of_variation([one, null, three]),
        numeric.row_coefficient_of_variation([one, null]),
        numeric.row_weighted_mean(
            [one, null, three], [F.lit(0.3), F.lit(0.6), F.lit(0.1)]
        ),
    ) == pytest.approx([2, None, math.sqrt(2) / 2, None, 1.5])


def test_great_circle_distance(spark):
    endpoints = [
        (0, 0, 0, 1),
        (12.3, 45.6, 12.3, 45.6),
        (10, 0, -10, 180),
        (None, 0, 0, 0),
    ]
    actual = evaluate(
        spark,
        *(
            numeric.haversine_km(*(F.lit(v).cast("double") for v in coords))
            for coords in endpoints
        ),
    )
    assert actual == pytest.approx([111.194927, 0, math.pi * 6371, None])


def test_add_fractional_days_ignores_dst_transition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    assert evaluate(
        session, dates.add_fractional_days(F.lit(date(2025, 3, 29)), F.lit(1.1))
    ) == [datetime(2025, 3, 30, 2, 24)]


def test_sql_literals_round_trip_special_values(spark):
    texts = ["it's", "\\", "${spark.app.name}", "\0é", ""]
    numbers = [-1e-300, 0.1, math.inf]
    columns = [
        F.expr(sql) for sql in (*map(sql_text, texts), *map(sql_number, numbers))
    ]
    assert evaluate(spark, *columns) == texts + numbers


@pytest.mark.parametrize("size", [0, 3, 800])
@pytest.mark.parametrize(
    "key_type, key_of", [("string", 'é"{}'.format), ("bigint", lambda i: (i - 2) << 40)]
)
def test_map_lookup_returns_correct_values_for_any_map_size(
    spark, size, key_type, key_of
):
    mapping = {key_of(i): [i / 2] if i else None for i in range(size)}
    keys_df = spark.createDataFrame(
        [(None,), *((key_of(i),) for i in range(size + 9))], f"key {key_type}"
    )
    actual = dict(
        keys_df.select(
            "key", map_lookup(F.col("key"), mapping, key_type, "array<double>")
        ).collect()
    )
    assert len(actual) == size + 10 and actual == dict.fromkeys(actual) | mapping


def test_column_names_are_unique_ignoring_case():
    assert column_names(["A_x", "A_X", "A x", "A_x_2"]) == [
        "A_x",
        "A_X_2",
        "A_x_3",
        "A_x_2_2",
    ]


def test_voting_weights():
    assert voting_weights({"a": 0.6, "b": 0.2, "c": -0.1}) == pytest.approx(
        {"a": 0.75, "b": 0.25, "c": 0}
    )
    assert voting_weights({"a": None, "b": -1}) == {"a": 0.5, "b": 0.5}
