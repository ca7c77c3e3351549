"""Test column expressions against hand-computed values and Python's decimal and csv modules."""

import csv
import datetime
import io
import math
from decimal import ROUND_HALF_UP, Decimal, localcontext

import hypothesis
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType

from tractlens.functions import (
    codes,
    csv_text,
    dates,
    draws,
    exact,
    formatting,
    significance,
)
from tractlens.sources.workspace import create_literal_table

fast_hypothesis_settings = hypothesis.settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def evaluate(spark, schema, rows, expression) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in create_literal_table(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def assert_evaluates_to(spark, schema, expression, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate(spark, schema, expected, expression))) == expected
    )


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**13)), min_size=30
    )
)
def test_rounded_ratio_matches_exact_arithmetic(spark, fractions):
    rows = [(Decimal(total).scaleb(-3), count) for total, count in fractions]
    with localcontext(prec=60):
        expected = [
            float((t / n).quantize(Decimal("0.01"), ROUND_HALF_UP)) for t, n in rows
        ]
    rounded = exact.ratio(F.col("t"), F.col("n"), 2)
    assert evaluate(spark, "t decimal(24, 3), n bigint", rows, rounded) == expected


def test_ratio_rounds_ties_away_from_zero_without_double_rounding(spark):
    just_below_tie = (Decimal("10049999999999.999"), 10**13)
    expected = {
        (Decimal("2.010"), 2): 1.01,
        (Decimal("-2.010"), 2): -1.01,
        just_below_tie: 1.0,
    }
    rounded = exact.ratio(F.col("t"), F.col("n"), 2)
    assert_evaluates_to(
        spark, "t decimal(24, 3), n bigint", rounded, expected | {(None, 0): None}
    )


def test_equivalent_fractions_produce_identical_doubles(spark):
    rows = [(Decimal("0.1") * count, count) for count in (1, 3, 7, 49)]
    ratio = exact.ratio(F.col("t"), F.col("n"))
    ratios = evaluate(spark, "t decimal(24, 3), n bigint", rows, ratio)
    assert set(ratios) == {0.1}


def test_merged_mean_does_not_overflow_with_trillions_of_loans(spark):
    totals = [(Decimal("34125000000000.000"), 5 * 10**12, 10**11)] * 2
    schema = "rate_sum decimal(24, 3), rate_count bigint, months bigint"
    assert evaluate(spark, schema, totals, exact.merged_mean("rate", 2, "months")) == [
        6.83
    ]


@fast_hypothesis_settings
@given(st.lists(st.lists(st.text('ab,"é \\'), min_size=2, max_size=6), min_size=30))
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate(spark, "line string", lines, F.expr(csv_text.split_fields("line")))
        == records
    )


def test_split_fields_returns_null_for_unclosed_quote(spark):
    expected = {'1,"2': None, '"a""': None, '"a"""': ['a"'], ",": ["", ""]}
    assert_evaluates_to(
        spark, "line string", F.expr(csv_text.split_fields("line")), expected
    )


def test_parses_integers(spark):
    expected = {"36": 36, "36.00": 36, "+007": 7, "-0": 0, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(["36.5", "2147483648", "1e2", "36\n", "٣", "3 6", "."])
    assert_evaluates_to(
        spark, "t string", F.expr(csv_text.parse("t", IntegerType())), expected
    )


def test_parses_decimals(spark):
    expected = {"80.005": Decimal("80.01"), "-80.005": Decimal("-80.01")}
    expected["9999.994"] = Decimal("9999.99")
    expected["0" * 50 + "1.004" + "9" * 50] = Decimal("1.00")
    expected |= dict.fromkeys(["9999.995", "1e2", "6.5%", "1.2.3", "1,000", "9" * 60])
    assert_evaluates_to(
        spark, "t string", F.expr(csv_text.parse("t", DecimalType(6, 2))), expected
    )


def test_parses_county_fips_codes(spark):
    expected = {
        "'17031'": 17031,
        " '01001' ": 1001,
        "17031.0": 17031,
        "'104001'": 104001,
    }
    expected |= dict.fromkeys(["'17031*'", "17031.5", "-----", "''", "9" * 30, None])
    assert_evaluates_to(spark, "code string", codes.parse_fips("code"), expected)


def test_parses_dates(spark):
    april = datetime.date(2020, 4, 1)
    expected = dict.fromkeys(["2020-04-01", "2020-4", "2020-04-01 00:00:00"], april)
    expected |= dict.fromkeys(
        ["2020-13-01", "2021-02-29", "2020", "2020-04-01 or so", None]
    )
    assert_evaluates_to(
        spark, "t string", F.expr(csv_text.parse("t", DateType())), expected
    )


def test_utc_date_ignores_session_time_zone(spark):
    midnight = datetime.datetime(2025, 3, 9, tzinfo=datetime.UTC)
    timestamps = [midnight, midnight - datetime.timedelta(microseconds=1)]
    assert_evaluates_to(
        spark, "t timestamp", dates.utc_date("t"), {t: t.date() for t in timestamps}
    )


def test_formats_numbers_for_reports(spark):
    x = F.col("x")
    assert_evaluates_to(
        spark, "x double", formatting.fixed(x, 3), {-0.0004: "-0.000", 0.0625: "0.063"}
    )
    expected_scientific = {0.0: "0.00e+00", 1.234e-204: "1.23e-204"}
    assert_evaluates_to(
        spark, "x double", formatting.format_scientific(x), expected_scientific
    )
    assert_evaluates_to(
        spark,
        "x double",
        formatting.format_dollars(x),
        {1234566.5: "$1,234,567", None: None},
    )


@pytest.mark.parametrize(
    ("degrees", "closed_form"),
    [
        (1, lambda t: 1 - 2 * math.atan(abs(t)) / math.pi),
        (2, lambda t: 1 - abs(t) / math.sqrt(2 + t * t)),
        (5 * 10**12, lambda t: math.erfc(abs(t) / math.sqrt(2))),
    ],
)
def test_p_values_match_closed_forms(spark, degrees, closed_form):
    t_stats = [0.0, 1e-4, -0.5, 1.0, 1.96, -6.0, 30.0]
    p_values = evaluate(
        spark, "t double", t_stats, significance.two_sided_p(F.col("t"), F.lit(degrees))
    )
    assert p_values == pytest.approx([closed_form(t) for t in t_stats], rel=1e-6, abs=0)


def test_p_value_underflows_to_zero_and_propagates_null(spark):
    p_value = significance.two_sided_p(F.col("t"), F.lit(100_000))
    assert_evaluates_to(spark, "t double", p_value, {38.0: 0.0, 1e6: 0.0, None: None})


def test_significance_thresholds_are_exclusive(spark):
    expected = {
        0.0009: "Yes ***",
        0.001: "Yes **",
        0.01: "Yes *",
        0.05: "No",
        None: "No",
    }
    assert_evaluates_to(
        spark, "p double", significance.significance_label(F.col("p")), expected
    )


def test_poisson_draws_have_unit_mean_and_variance(spark):
    uniform_df = spark.range(200_000).withColumn("u", draws.uniform(1, "id"))
    moments_df = uniform_df.select(draws.uniform_to_poisson("u").alias("k")).agg(
        F.avg("k"), F.var_pop("k")
    )
    assert tuple(moments_df.first()) == pytest.approx((1, 1), abs=0.015)


def test_parses_numeric_strings_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "17031.5": 17031.5,
        "-3": -3,
        "1e3": 1000,
        " '01001' ": 1001,
        ".5": 0.5,
        "+2.": 2,
    }
    cases = valid_cases | dict.fromkeys(
        ["-----", "", "NaN", "1d", "0x1p3", "1,000", "17031*", None]
    )
    assert evaluate(spark, "text string", cases, codes.to_number_or_null("text")) == [
        *cases.values()
    ]
