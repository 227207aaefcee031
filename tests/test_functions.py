import json
import math
import random
from datetime import date, datetime, timezone
from statistics import NormalDist

import pytest
from pyspark.sql.functions import lit

from pollscope.functions import distributions, times
from pollscope.functions.lists import parse_id_array, json_length
from pollscope.functions.numbers import percentage, linear_regression_aggs
from pollscope.functions.regions import province
from pollscope.functions.vectors import is_valid_vector
from pollscope.session import create_local_dataframe

# Synthetic test data: valid and deliberately malformed JSON list strings.
LIST_TEXTS = [
    *(
        None,
        "",
        "null",
        "5",
        '"abc"',
        "[]",
        "{}",
        "[",
        "[1,2",
        "[1,]",
        "[01]",
        "[1 2]",
        "[-0]",
        "[-]",
    ),
    *(
        "[1, 2, 2]",
        " [1,2]\n",
        "[1,2] #old",
        "[1,2] [3]",
        "[1,2]]",
        "[1],[2]",
        "[1]\x0c",
        "\xa0[1]",
        "[[1],[2]]",
    ),
    *(
        '{"a":1,"a":2,"b":[1]}',
        '{"a":1} x',
        '{"a":1} {"b":2}',
        ' {"a":{"b":1}} ',
        "{'a':1}",
        "['a','b']",
    ),
    *(
        '["it\'s","]"]',
        '["a\\"]"]',
        '["a\tb"]',
        "[1,null]",
        "[1.0]",
        "[1e2]",
        '["1"]',
        "[true]",
        "__import__('os')",
    ),
    *("[9223372036854775807,-9223372036854775808]", "[9223372036854775808]"),
    json.dumps(list(range(50_000))),
    json.dumps(["2023-05-01"] * 20_000) + " ",
]


def apply(spark, expression, values, dtype="string"):
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(values), f"x {dtype}")
        .select(expression)
        .collect()
    ]


def try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def list_texts():
    rng = random.Random(1)
    tokens = [
        "[",
        "]",
        "[",
        "]",
        "{",
        "}",
        ",",
        " ",
        "1",
        "23",
        '"k":',
        '"v"',
        "'",
        '"',
        "null",
        "\\",
    ]
    return LIST_TEXTS + [
        "".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(20_000)
    ]


def test_json_length_matches_strict_json_parser(spark, list_texts):
    expected = [
        len(value) if isinstance(value := try_parse_json(text), list | dict) else 0
        for text in list_texts
    ]
    assert apply(spark, json_length("x"), list_texts) == expected


def test_parse_id_array_accepts_only_arrays_of_64_bit_integers(spark, list_texts):
    def as_id_array(value):
        is_id_array = isinstance(value, list) and all(
            type(x) is int and -(2**63) <= x < 2**63 for x in value
        )
        return value if is_id_array else None

    assert apply(spark, parse_id_array("x"), list_texts) == [
        as_id_array(try_parse_json(text)) for text in list_texts
    ]


def test_province_matches_by_lookup_order_not_position_in_address(spark):
    addresses = [
        "경기도 광주시",
        "충북 청주시",
        "경상남도 창원시 서울로",
        "제주",
        "해외",
        "",
        None,
    ]
    assert (
        apply(spark, province("x"), addresses)
        == ["광주광역시", "충청북도", "서울특별시", "제주특별자치도"] + [None] * 3
    )


def test_run_day_uses_seoul_time_zone():
    assert times.get_run_day(
        datetime(2024, 4, 29, 14, 59, tzinfo=timezone.utc)
    ) == date(2024, 4, 29)
    assert times.get_run_day(datetime(2024, 4, 29, 15, 0, tzinfo=timezone.utc)) == date(
        2024, 4, 30
    )
    with pytest.raises(ValueError, match="time zone"):
        times.get_run_day(datetime(2024, 4, 29))


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    timestamps = (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 2, 30, 0, 7))
    df = create_local_dataframe(spark, [timestamps], "a timestamp_ntz, b timestamp_ntz")
    actual = df.select(
        times.micros_between("a", "b"),
        times.micros_between("b", "a"),
        times.hour_start("b"),
    ).first()
    assert tuple(actual) == (3_600_000_007, -3_600_000_007, datetime(2024, 3, 10, 2))


def test_parse_timestamp_accepts_only_three_formats(spark):
    texts = [
        "2023-05-01",
        "2023-05-01 07:08:09",
        "2023-05-01T07:08:09",
        "2023-02-30",
        "2023-5-1",
        "2023",
        "미정",
        None,
    ]
    timestamp = datetime(2023, 5, 1, 7, 8, 9)
    assert (
        apply(spark, times.parse_timestamp("x"), texts)
        == [datetime(2023, 5, 1), timestamp, timestamp] + [None] * 5
    )


def test_percentage_rounds_half_to_even(spark):
    df = create_local_dataframe(
        spark,
        [(1, 800), (3, 800), (29, 20_000), (107, 4_000), (1, 0), (1, -5)],
        "a bigint, b bigint",
    )
    assert [row[0] for row in df.select(percentage("a", "b", 2)).collect()] == [
        0.12,
        0.38,
        0.14,
        2.68,
        None,
        None,
    ]


def test_linear_regression_returns_null_for_undefined_statistics(spark):
    groups = {
        "line": [(1, 3), (2, 5), (4, 9), (7, None)],
        "flat x": [(0.1, y) for y in range(49)],
        "one": [(1, 1)],
    }
    groups["flat y"] = [(x, 2) for x in range(5)]
    rows = [(group, *point) for group, points in groups.items() for point in points]
    df = create_local_dataframe(spark, rows, "g string, x double, y double")
    fits = {
        row.g: tuple(row)[1:]
        for row in df.repartition(5)
        .groupBy("g")
        .agg(*linear_regression_aggs("x", "y"))
        .collect()
    }
    assert fits["line"] == pytest.approx((3, 1, 2, 1))
    assert fits["flat y"] == pytest.approx((5, None, 0, 2))
    assert fits["flat x"] == (49, None, None, None)
    assert fits["one"] == (1, None, None, None)


def test_is_valid_vector_requires_expected_dimension_and_finite_values(spark):
    vectors = [
        [1.0, 0.0],
        [0.0, 0.0],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [],
        None,
    ]
    assert (
        apply(spark, is_valid_vector("x", 2), vectors, "array<float>")
        == [True, True] + [False] * 6
    )


def test_distribution_functions_match_closed_forms(spark):
    result_df = spark.range(1).select(
        distributions.chi_squared_sf(lit(3.0), lit(2)),
        distributions.f_sf(lit(4.0), lit(2), lit(10)),
        distributions.normal_sf(lit(1.5)),
        distributions.normal_quantile(lit(0.975)),
        distributions.normal_sf(lit(None)),
    )
    expected = (
        math.exp(-1.5),
        (1 + 2 * 4 / 10) ** -5,
        1 - NormalDist().cdf(1.5),
        NormalDist().inv_cdf(0.975),
        None,
    )
    assert tuple(result_df.first()) == pytest.approx(expected)
