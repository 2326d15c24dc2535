"""Unit tests for column expressions, using hand-computed expected values."""

from datetime import date
from decimal import Decimal
from unicodedata import normalize

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from forecourt.functions import money, parsing, text
from forecourt.operators.validation import with_prices
from forecourt.quality.distortions import find_misparsed_prices

MILLION = 10**6
BIGINTS = st.integers(-(2**63), 2**63 - 1)


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Evaluate an expression over the ``value`` column and return a mapping of input to result."""
    df = spark.range(1).select(
        explode(lit(list(inputs)).cast(f"array<{data_type}>")).alias("value")
    )
    return dict(df.select("value", expression).collect())


def test_parses_prices_and_flags_overflow(spark):
    expected_millions = {
        "199 Tr.": 199,
        "500 triệu": 500,
        "1 Tỷ 250 Triệu": 1250,
        "250 Triệu 1 Tỷ": 1250,
        "2ty": 2000,
        "2 TỶ": 2000,
        "1 Tỷ 250": 1000,
        "1.5 Tỷ": 5000,
        "1,250 Triệu": 250,
        "1.000 Triệu": 1000,
        "Tr 450": 450,
        "Liên hệ": 0,
        "0" * 400 + "7 tr": 7,
        "9223372036 Tỷ 854 Tr": 9_223_372_036_854,
    }
    unparseable = ["500000000", "0 Tỷ", "2\u00a0Tỷ", "", "   ", None]
    overflowing = ["9223372036 Tỷ 855 Tr", "9" * 400 + " tr", "tr 9.223.372.036.855"]
    raw_df = spark.createDataFrame(
        [(price,) for price in [*expected_millions, *unparseable, *overflowing]],
        "price_raw string",
    )
    assert {
        price: (value, overflow)
        for price, value, overflow in with_prices(raw_df).collect()
    } == (
        {price: (value * MILLION, False) for price, value in expected_millions.items()}
        | dict.fromkeys(unparseable, (None, False))
        | dict.fromkeys(overflowing, (None, True))
    )


def test_reports_misparsed_prices(spark):
    misparsed = {
        "1.5 Tỷ": ("decimal_billions", 5000 * MILLION, 1500 * MILLION),
        "450,5 tr.": ("decimal_millions", 5 * MILLION, 450_500_000),
        "1,250 Triệu": ("grouped_millions", 250 * MILLION, 1250 * MILLION),
        "1 Tỷ 250": ("implied_millions", 1000 * MILLION, 1250 * MILLION),
        " 1ty2 ": ("implied_millions", 1000 * MILLION, 1200 * MILLION),
        "500000000": ("no_unit", None, 500 * MILLION),
        "999.999.999.999": ("no_unit", None, 999_999_999_999),
        "1.5 Tỷ VND": ("decimal_billions", 5000 * MILLION, 1500 * MILLION),
        "Giá 1,5 tỷ": ("decimal_billions", 5000 * MILLION, 1500 * MILLION),
        "Trả trước 90 triệu, giá 937 Triệu": (
            "down_payment",
            90 * MILLION,
            937 * MILLION,
        ),
        "Trả trước 90 triệu, giá 1 Tỷ": (
            "down_payment",
            1090 * MILLION,
            1000 * MILLION,
        ),
        "４５０ Triệu": ("unusual_characters", 0, 450 * MILLION),
        "1\xa0Tỷ\xa032\xa0Triệu": ("unusual_characters", 132 * MILLION, 1032 * MILLION),
        "1 Tỷ 87": ("unused_digits", 1000 * MILLION, None),
        **dict.fromkeys(
            ["450", "9" * 30, "1,000,000 USD"], ("unused_digits", None, None)
        ),
    }
    unflagged = [
        "1.000 Triệu",
        "1 Tỷ 250 Triệu",
        "Liên hệ",
        "Tr 450",
        "0 Triệu",
        "",
        None,
    ]
    raw_df = spark.createDataFrame(
        [(price,) for price in [*misparsed, *misparsed, *unflagged]], "price_raw string"
    )
    actual = find_misparsed_prices(raw_df).collect()
    assert {
        row.price_raw: (row.spelling, row.loaded_price, row.meant_price)
        for row in actual
    } == misparsed
    assert {row.sightings for row in actual} == {2}


# The phone numbers are synthetic.
PARSING_CASES = {
    parsing.joined_digits: {
        "50,000 Km": 50000,
        "1.5 Km": 15,
        "-5": 5,
        "0 Km": 0,
        "abc": None,
        "٤": None,
        "": None,
    },
    parsing.positive_count: {
        "5 chỗ": 5,
        "5+2": 52,
        "0 cửa": None,
        "cửa": None,
        "2147483648": None,
        None: None,
    },
    parsing.plain_year: {
        "2020": 2020,
        " 0 ": 0,
        "< 1990": None,
        "+2020": None,
        "2020\n": None,
        "2147483648": None,
    },
    parsing.day_month_year: {
        "5/3/2024": date(2024, 3, 5),
        " 29/02/2024 ": date(2024, 2, 29),
        "1/1/0001": date(1, 1, 1),
        **dict.fromkeys(
            [
                "29/02/2023",
                "0/1/2024",
                "1/1/0000",
                "5/3/24",
                "2024-03-05",
                "5/3/2024\n",
                "",
                None,
            ]
        ),
    },
    text.blank: {
        "N/A": "",
        "null": "",
        None: "",
        "n/A": "n/A",
        " N/A": " N/A",
        " ": " ",
    },
    text.fold: {
        **dict.fromkeys(["Hà Nội", "HA NOI  ", normalize("NFD", "HÀ NỘI")], "ha noi"),
        "Đà Lạt": "đa lat",
        " Huế\t": " hue\t",
        None: None,
    },
    text.business_key: {
        "Hà Nội": "06138fe51b32e70959ca4a729cf1ba5c",
        "ha noi": "64cc051a35332a99bceff2c0d13c8004",
        **dict.fromkeys(["", None], "d41d8cd98f00b204e9800998ecf8427e"),
    },
    text.phone_numbers: {
        "ĐT: 0001 234 567 / 0002-000.111 / 0001234567": ["0001234567", "0002000111"],
        "0001234567 - 0002000111": ["0001234567", "0002000111"],
        **dict.fromkeys(
            [
                "0001234567 0002000111",
                "số 5 0001234567",
                "1001234567",
                "0001  234567",
                None,
            ],
            [],
        ),
    },
}


@pytest.mark.parametrize("function", PARSING_CASES)
def test_text_expression(spark, function):
    assert (
        evaluate_expression(spark, function("value"), PARSING_CASES[function])
        == PARSING_CASES[function]
    )


def test_resolves_relative_urls(spark):
    expected = {
        "a": "https://s.example/a",
        "/a": "https://s.example/a",
        "http://t.example": "http://t.example",
        "": "",
    }
    assert (
        evaluate_expression(
            spark, text.resolve_url("value", "https://s.example"), expected
        )
        == expected
    )


def test_format_type_year_has_no_dangling_hyphen(spark):
    with_year = {"Xe cũ": "Xe cũ - 2020", "": "2020"}
    without_year = {"Xe cũ": "Xe cũ", "": ""}
    assert (
        evaluate_expression(spark, text.format_type_year("value", "'2020'"), with_year)
        == with_year
    )
    assert (
        evaluate_expression(spark, text.format_type_year("value", "''"), without_year)
        == without_year
    )


def test_price_on_shared_boundary_falls_in_lower_band(spark):
    expected = {
        -1: "<200M",
        199_999_999: "<200M",
        200_000_000: "200-500M",
        500_000_000: "200-500M",
        500_000_001: "500M-1T",
        1_000_000_000: "500M-1T",
        1_000_000_001: ">1T",
        None: "Unknown",
    }
    assert (
        evaluate_expression(spark, money.price_band("value"), expected, "bigint")
        == expected
    )


def test_supports_custom_price_bands(spark):
    bands = [money.PriceBand("cheap", 0, 9), money.PriceBand("dear", 10, None)]
    labeled_df = spark.range(9, 11).withColumn("label", money.price_band("id", bands))
    bounds_df = labeled_df.withColumns(money.band_bounds("label", bands))
    assert bounds_df.collect() == [(9, "cheap", 0, 9), (10, "dear", 10, None)]


def test_exact_mean_rounds_to_four_decimals_then_two(spark):
    expected = {
        49_499: "0.00",
        49_500: "0.01",
        -49_500: "-0.01",
        10_049_499: "1.00",
        0: "0.00",
    }
    actual = evaluate_expression(
        spark, money.exact_mean("value", "10000000"), expected, "bigint"
    )
    assert actual == {total: Decimal(mean) for total, mean in expected.items()}


def test_exact_mean_is_null_on_zero_count_or_overflow(spark):
    expected = {0: None, 1: None, 2: Decimal(10**16 // 2)}
    assert (
        evaluate_expression(
            spark, money.exact_mean(str(10**16), "value"), expected, "bigint"
        )
        == expected
    )


@settings(max_examples=8)
@given(
    st.lists(st.none() | BIGINTS | st.sampled_from([2**63 - 1, -(2**63)]), max_size=30)
)
def test_wide_sum_is_exact(spark, amounts):
    df = spark.range(1).select(
        explode(lit(amounts).cast("array<bigint>")).alias("amount")
    )
    assert df.select(money.wide_sum("amount")).first()[0] == sum(filter(None, amounts))
