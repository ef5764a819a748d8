"""Test scalar functions against hand-computed results. The malformed input strings are synthetic."""

import math

import pytest

from offerloom.functions import arithmetic, cleaning, display
from offerloom.functions.sql import array_expr, literal


@pytest.fixture
def apply(spark):
    def evaluate(build_expr, values, data_type="string") -> list:
        df = spark.createDataFrame(list(enumerate(values)), f"place int, x {data_type}")
        return [
            row.y
            for row in df.selectExpr("place", f"{build_expr('x')} AS y")
            .orderBy("place")
            .collect()
        ]

    return evaluate


def test_is_truthy_ignores_case_but_not_whitespace(apply):
    flags = ["y", "TRUE", "1", "yEs", " Y", "1.0", "N", None]
    assert apply(lambda x: arithmetic.indicator(cleaning.is_truthy(x)), flags) == [
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        0,
    ]


def test_decimal_number_parses_valid_values_and_nulls_invalid_ones(apply):
    valid = {"1.5": 1.5, " +3\t": 3.0, "-.75": -0.75, "5.": 5.0, "2.5E3": 2500.0}
    invalid = [
        "1,250.00",
        "inf",
        "NaN",
        "1e999",
        "2d",
        "0x10",
        ".",
        "1 2",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "",
        None,
    ]
    assert apply(cleaning.decimal_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_is_month_requires_exact_format(apply):
    months = [
        "2026-06",
        "2026-12",
        "2026-6",
        "2026-13",
        "2026-00",
        "2026-06\n",
        " 2026-06",
    ]
    assert apply(cleaning.is_month, months) == [
        True,
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_product_spellings_normalize_to_codes(apply):
    spellings = ["pl", " credit card\t", "Credit  Card", "AL", None]
    assert apply(cleaning.product_code_of, spellings) == ["PL", "CC", None, None, None]


def test_category_labels_are_trimmed_and_default_to_unknown(apply):
    labels = [" Mass\t", "nan", "NaN", " ", None, "\N{NO-BREAK SPACE}x"]
    assert apply(cleaning.category_label, labels) == [
        "Mass",
        "UNKNOWN",
        "NaN",
        "UNKNOWN",
        "UNKNOWN",
        labels[-1],
    ]


def test_display_formats_round_half_to_even(apply):
    fractions = [0.1225, 0.1235, 0.0005, 0.12250000000001, 1.0, 0.0, None]
    assert apply(display.percentage, fractions, "double") == [
        "12.2%",
        "12.4%",
        "0.0%",
        "12.2%",
        "100.0%",
        "0.0%",
        "NA",
    ]
    numbers = [1234.5, 1235.5, -2.5, -0.2, 1e30, None]
    assert apply(display.whole_number, numbers, "double") == [
        "1,234",
        "1,236",
        "-2",
        "0",
        f"{10**30:,}",
        "NA",
    ]


def test_magnitude_buckets_preserve_order(apply):
    numbers = [-1e308, -7.0, -1e-320, 0.0, 5e-324, 0.999, 1.0, 1.002, 1e308]
    buckets = apply(arithmetic.magnitude_bucket, numbers, "double")
    assert buckets == sorted(set(buckets))


def test_multiply_by_fraction_is_exact_for_integer_results(apply):
    assert apply(
        lambda x: f"ceil({arithmetic.multiply_by_fraction(0.07, x)})", [100, 101], "int"
    ) == [7, 8]


def test_sql_literals_round_trip(spark):
    strings = [
        "plain",
        "it's",
        "back\\slash",
        "${spark.master}",
        "line\nbreak",
        "-- /* */",
        "🙂",
        "",
    ]
    numbers = [0.1, -1e-300, math.inf, -math.inf]
    actual = (
        spark.range(1)
        .selectExpr(
            *(array_expr(map(literal, values)) for values in (strings, numbers))
        )
        .first()
    )
    assert list(actual) == [strings, numbers]
