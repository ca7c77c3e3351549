"""Unit tests for the generic operators, using small tables with known results."""

from decimal import Decimal
from functools import partial

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tractlens.errors import FitError, SourceError
from tractlens.operators import (
    distributions,
    hypothesis_tests,
    keys,
    least_squares,
    newton,
)
from tractlens.operators.coercion import coerce_to_schema, enforce_schema
from tractlens.operators.reshape import pivot_mean
from tractlens.schemas import MAX_LENGTHS, build_schema
from tractlens.sources.workspace import create_literal_table

FIVE_POINTS = [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)]


def approx_five_digits(values: tuple) -> tuple:
    return tuple(value and pytest.approx(value, rel=1e-5) for value in values)


def test_surrogate_keys_are_unique_despite_hash_collisions(spark):
    df = spark.range(2000).selectExpr(
        "nullif(id % 50, 0) AS a", "nullif(id div 50, 0) AS b"
    )
    keyed_rows = collect_sorted_rows(
        keys.add_surrogate_keys(df, ["a", "b"], "id", after=10, slots=16)
    )
    assert len({row[0] for row in keyed_rows}) == 2000
    assert keyed_rows[0][0] > 10
    reordered_df = df.repartition(5).sortWithinPartitions(F.desc("b"))
    assert (
        collect_sorted_rows(
            keys.add_surrogate_keys(reordered_df, ["a", "b"], "id", after=10, slots=16)
        )
        == keyed_rows
    )


def test_surrogate_keys_are_stable_when_rows_are_added(spark):
    initial, extended = (
        collect_sorted_rows(keys.add_surrogate_keys(spark.range(n), ["id"], "key"))
        for n in (100, 1000)
    )
    assert set(initial) <= set(extended)


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).selectExpr("id * 7919 % 1000 AS value")
    assert collect_sorted_rows(keys.add_row_numbers(df, ["value"], "no")) == [
        (v, v + 1) for v in range(1000)
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1, 2, 3, 4], 2), ([5, None, 1, 3], 3), ([0] * 9 + [7], 0), ([], None)],
)
def test_lower_median(spark, values, expected):
    df = create_literal_table(spark, enumerate(values), "id int, value int")
    assert distributions.lower_median(df, "value", "id") == expected


def test_exact_quantiles_match_numpy(spark):
    values = np.random.default_rng(0).integers(0, 9, 202)
    df = create_literal_table(
        spark, [(int(value),) for value in values] + [(None,)], "value int"
    )
    probabilities = {f"q{step}": step / 17 for step in range(18)}
    actual = (
        distributions.exact_quantiles(df, [], "value", probabilities)
        .select(*probabilities)
        .first()
    )
    assert list(actual) == pytest.approx(
        np.quantile(values, list(probabilities.values()))
    )


def test_most_frequent_breaks_ties_with_nulls_last(spark):
    counts = [
        (1, None, 1, 2),
        (1, 5, None, 2),
        (1, 5, 9, 2),
        (1, 0, 0, 1),
        (2, None, None, 1),
    ]
    df = create_literal_table(spark, counts, "k int, a int, b int, n bigint")
    result_df = distributions.most_frequent(df, ["k"], ["a", "b"], "n")
    assert collect_sorted_rows(result_df) == [(1, 5, 9, 4), (2, None, None, 1)]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            ["0.1", "0.2", "0.3", "0.4"],
            [(1, 0.1, 0.2, 1), (2, 0.2, 0.3, 1), (3, 0.3, 0.4, 2)],
        ),
        (["0.1", "0.4"], [(1, 0.1, 0.2, 1), (2, 0.2, 0.3, 0), (3, 0.3, 0.4, 1)]),
        (["0.7", "0.7"], [(1, 0.7, 0.7, 2)]),
        ([], []),
    ],
)
def test_histogram_edges(spark, values, expected):
    rows = [("a", Decimal(value)) for value in values] + [
        ("a", None),
        ("other", Decimal(9)),
    ]
    df = create_literal_table(spark, rows, "g string, v decimal(6, 3)")
    assert (
        collect_sorted_rows(
            distributions.histogram(df, "v", "g", ["a"], bins=3).drop("g")
        )
        == expected
    )


def test_pivot_drops_all_null_rows_and_columns(spark):
    rows = [("a", 2020, 1.0), ("a", 2020, 2.0), ("b", 2022, 4.0), ("c", 2021, None)]
    pivoted_df = pivot_mean(
        create_literal_table(spark, rows, "k string, y int, v double"), ["k"], "y", "v"
    )
    assert pivoted_df.columns == ["k", "2020", "2022"]
    assert collect_sorted_rows(pivoted_df) == [("a", 1.5, None), ("b", None, 4.0)]


def test_coerce_rounds_decimals_and_reports_invalid_columns(spark):
    rows = [
        (1, 80.005, "36.0", "NA"),
        (2, 10000.0, "x", "n" * 101),
        (3, np.nan, " NA ", None),
    ]
    df = create_literal_table(
        spark, rows, "id int, ltv double, dti_cat string, county_name string"
    )
    typed_df = coerce_to_schema(
        df, build_schema("ltv", "dti_cat", "county_name"), ["id"], MAX_LENGTHS
    )
    assert collect_sorted_rows(typed_df) == [
        (1, Decimal("80.01"), 36, "NA", None),
        (2, None, None, None, "county_name,dti_cat,ltv"),
        (3, None, None, None, None),
    ]


def test_coerce_does_not_truncate_fractions_to_integers(spark):
    df = create_literal_table(spark, [(36.0,), (36.5,), (np.inf,)], "dti_cat double")
    assert collect_sorted_rows(coerce_to_schema(df, build_schema("dti_cat"))) == [
        (36, None),
        *[(None, "dti_cat")] * 2,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_enforce_schema_rejects_missing_columns_and_invalid_values(
    spark, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    df = create_literal_table(
        spark, [("high", "2020-13-01")], "ltv string, year_month string"
    )
    with pytest.raises(PySparkException, match="year_month is not a date: 2020-13-01"):
        enforce_schema(df, build_schema("year_month"), "loans").collect()
    with pytest.raises(SourceError, match="loans lacks the columns dti_cat"):
        enforce_schema(df, build_schema("ltv", "dti_cat"), "loans")
    with pytest.raises(PySparkException, match=r"ltv is not a decimal\(6,2\): high"):
        enforce_schema(df, build_schema("ltv"), "loans").collect()


@pytest.mark.parametrize(
    ("ones", "zeros", "expected"),
    [
        (["1", "2", "3", None], ["2", "4", "6"], (-2, -1.549193, 0.196261)),
        (["0.1", "0.2"], ["0.15"] * 3, (0, 0, 1)),
        (["0.1"] * 3, ["0.3"] * 7, (-0.2, None, None)),
        (["1"], ["2"], (-1, None, None)),
        ([], ["2", "3"], (None, None, None)),
    ],
)
def test_pooled_ttest(spark, ones, zeros, expected):
    samples = {1: ones, 0: zeros, 9: ["99"], None: ["99"]}
    rows = [
        (flag, v and Decimal(v)) for flag, values in samples.items() for v in values
    ]
    df = create_literal_table(spark, rows, "flag int, v decimal(6, 3)")
    result_df = hypothesis_tests.pooled_ttest(
        hypothesis_tests.compute_sample_moments(df, "flag", ["v"])
    )
    (actual,) = collect_sorted_rows(result_df, "difference", "t_stat", "p_value")
    assert actual == approx_five_digits(expected)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([*FIVE_POINTS, (None, 1.0)], (5, 0.774597, 0.124027)),
        ([(0.1, 0.9), (0.2, 0.6), (0.3, 0.3)], (3, -1, 0)),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], (3, None, None)),
        (FIVE_POINTS[:2], (2, None, None)),
    ],
)
def test_pearson_test(spark, points, expected):
    df = create_literal_table(spark, points, "x double, y double")
    result_df = hypothesis_tests.pearson_test(df, "x", "y")
    assert tuple(result_df.first()) == approx_five_digits(expected)


def test_least_squares_matches_hand_computed_values(spark):
    df = create_literal_table(spark, FIVE_POINTS, "x double, y double")
    fit = least_squares.compute_moments(df, ["x", "y"]).fit(["x"], "y")
    assert fit.coefficients == pytest.approx([2.2, 0.6])
    assert fit.std_errors == pytest.approx([0.938083, 0.282843], rel=1e-5)
    assert (fit.r2, fit.adjusted_r2(3), fit.adjusted_r2(2)) == pytest.approx(
        (0.6, 7 / 15, 0.2)
    )


@pytest.mark.parametrize("n_cases", [12, 300_000])
@pytest.mark.parametrize(
    ("third", "involved"), [("0.1D", "c"), ("0D", "c"), ("a * 0.3 + 0.7", "a, c")]
)
def test_least_squares_reports_collinear_features(spark, n_cases, third, involved):
    df = spark.range(n_cases, numPartitions=1).selectExpr(
        "id % 3 + 80.1D AS a", "sin(id) AS b", f"{third} AS c", "cos(id * 3) AS y"
    )
    with pytest.raises(FitError, match=f"linearly dependent: {involved}.$"):
        least_squares.compute_moments(df, df.columns).fit(["a", "b", "c"], "y")


def test_large_decimal_sums_do_not_accumulate_rounding_error(spark):
    df = spark.range(3_000_000, numPartitions=1).selectExpr("6.1BD AS rate")
    cases_df = df.select(least_squares.as_variable(df, "rate", "y"))
    sums = cases_df.agg(least_squares.product_sums(cases_df, ["y"])).first()[0]
    assert sums == [3_000_000, 18_300_000, 111_630_000]


def test_newton_converges_on_small_groups_separated_by_outlier():
    rng = np.random.default_rng(0)
    objective = newton.RegularisedObjective(
        newton.log_loss, ["income", "ltv"], "label", penalty=1.0
    )
    for size in rng.integers(2, 6, 300):
        design = np.column_stack([np.ones(size), rng.integers(20, 200, (size, 2))])
        design[0, 1], label = 9999.999, np.arange(size) == 0
        evaluate = partial(objective.evaluate, design, label)
        optimum = objective.solve(evaluate).coefficients
        assert evaluate(optimum)[1] == pytest.approx([0, *-optimum[1:]], abs=1e-12)


def test_warm_start_reaches_same_optimum_in_fewer_passes(spark, monkeypatch):
    cases_df = spark.range(60_000).selectExpr(
        "id / 10000 AS x",
        "int(rand(1) < 1 / (1 + exp(9 - 2 * x))) AS label",
        "1 + id % 3 AS n",
    )
    objective = newton.RegularisedObjective(
        newton.log_loss, ["x"], "label", penalty=1.0, weight="n"
    )
    pass_counts = []
    original_aggregate = newton.RegularisedObjective.aggregate

    def aggregate_spy(*args):
        pass_counts[-1] += 1
        return original_aggregate(*args)

    def minimise_from(start):
        pass_counts.append(0)
        return newton.minimise(cases_df, objective, start)

    monkeypatch.setattr(newton.RegularisedObjective, "aggregate", aggregate_spy)
    initial_fit = newton.fit_initial_coefficients(
        cases_df, objective, 60_000, sample_rows=6000
    )
    cold_fit = minimise_from(None)
    warm_fit = minimise_from(initial_fit)
    assert warm_fit == pytest.approx(
        cold_fit, rel=1e-9
    ) and initial_fit != pytest.approx(cold_fit, rel=1e-4)
    assert pass_counts[1] <= pass_counts[0] / 2

    full_fit = newton.fit_initial_coefficients(
        cases_df, objective, 60_000, sample_rows=60_000
    )
    assert full_fit == pytest.approx(cold_fit, rel=1e-9)


@pytest.mark.parametrize("sample_rows", [0, 20])
def test_initial_coefficients_are_zero_when_sample_misses_rare_class(
    spark, sample_rows
):
    cases_df = spark.range(10_000, numPartitions=2).selectExpr(
        "id / 100 AS x", "int(id = 7) AS label"
    )
    objective = newton.RegularisedObjective(
        newton.log_loss, ["x"], "label", penalty=1.0
    )
    assert list(
        newton.fit_initial_coefficients(cases_df, objective, 10_000, sample_rows)
    ) == [0, 0]


def test_least_squares_handles_constant_target_and_perfect_fit(spark):
    df = spark.range(1000).selectExpr(
        "id / 7 AS x", "6.1D AS flat", "0.3 * x + 6.1 AS line"
    )
    moments = least_squares.compute_moments(df, df.columns)
    constant_fit = moments.fit(["x"], "flat")
    linear_fit = moments.fit(["x"], "line")
    assert (constant_fit.r2, constant_fit.residual_variance, linear_fit.r2) == (
        None,
        0,
        1,
    )
    assert constant_fit.coefficients == pytest.approx([6.1, 0])
