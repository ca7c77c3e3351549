"""Compare iterative, random and approximate jobs with brute-force references and MLlib."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_same_rows,
    make_loan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tractlens.errors import FitError
from tractlens.models import high_rate, rate_regression
from tractlens.models.terms import FEATURES, select_complete_cases, select_metro_cases
from tractlens.plans import disparities, geography, models, shared_sql
from tractlens.sources.releases import current_release
from tractlens.sources.tables import Tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_design_matrix(
    data_dir: str, condition: str = "true"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix, with a leading intercept column, and the rate vector."""
    columns = ", ".join(
        f"({name})::DOUBLE" for name in ("1", *shared_sql.FEATURES, "rate_orig")
    )
    table = run_sql(
        f"SELECT {columns} FROM {shared_sql.COMPLETE_CASES} WHERE {condition}", data_dir
    )
    values = np.column_stack([column.to_numpy() for column in table.columns])
    return values[:, :-1], values[:, -1]


def predict_probabilities(design: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(design @ coefficients / 2)) / 2


def fit_reference_logistic(design: np.ndarray, label: np.ndarray) -> np.ndarray:
    ridge = np.diag([0.0] + [1.0] * 7)
    coefficients = np.zeros(8)
    for _ in range(300):
        p = predict_probabilities(design, coefficients)
        hessian = (design.T * (p * (1 - p))) @ design + ridge
        coefficients -= (
            np.linalg.solve(hessian, (p - label) @ design + ridge @ coefficients) / 4
        )
    return coefficients


def collect_coefficients(terms_df) -> np.ndarray:
    return np.array([row.coefficient for row in terms_df.collect()])


def test_logistic_fit_matches_reference_solver(spark, data_dir):
    design, rate = load_design_matrix(data_dir)
    expected = fit_reference_logistic(design, rate > np.median(rate))
    terms_df = models.logistic_fit(spark, data_dir)
    assert collect_coefficients(terms_df) == pytest.approx(expected, rel=1e-8)
    ranks = np.argsort(np.argsort(-np.abs(expected[1:]))) + 1
    assert [row.importance_rank for row in terms_df.collect()] == [None, *ranks]


def test_feature_importance_matches_mllib(spark, sample_dir):
    cases_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(models.design_matrix(spark, sample_dir))
    estimator = LogisticRegression(
        labelCol="high_rate",
        regParam=1 / cases_df.count(),
        standardization=False,
        tol=1e-12,
    )
    expected = sorted(estimator.fit(cases_df).coefficients, key=abs, reverse=True)
    actual = collect_coefficients(models.feature_importance(spark, sample_dir))
    assert actual == pytest.approx(expected, rel=1e-4)


def test_scoring_uses_saved_model(spark, awkward_dir, sample_dir, output_dir):
    design, rate = load_design_matrix(awkward_dir)
    model = fit_reference_logistic(design, rate > np.median(rate))
    train_scores = models.high_rate_scores(spark, awkward_dir, output_dir).toPandas()
    assert sorted(train_scores.probability) == pytest.approx(
        sorted(predict_probabilities(design, model))
    )
    assert train_scores.high_rate.sum() == (rate > np.median(rate)).sum()
    assert (train_scores.predicted == (train_scores.probability > 0.5)).all()

    new_design, new_rate = load_design_matrix(sample_dir)
    new_scores = models.high_rate_scores(
        spark, sample_dir, model_dir=output_dir
    ).toPandas()
    assert np.allclose(
        np.sort(new_scores.probability),
        np.sort(predict_probabilities(new_design, model)),
    )
    assert new_scores.high_rate.sum() == (new_rate > np.median(rate)).sum()


def test_holdout_accuracy_is_close_to_full_model_accuracy(spark, data_dir, output_dir):
    design, rate = load_design_matrix(data_dir)
    label = rate > np.median(rate)
    full_accuracy = np.mean(
        (predict_probabilities(design, fit_reference_logistic(design, label)) > 0.5)
        == label
    )
    actual = models.logistic_accuracy(spark, data_dir, output_dir).first()
    assert (actual.n_cases, actual.median_rate) == (len(rate), np.median(rate))
    assert actual.n_train + actual.n_test == actual.n_cases
    assert actual.n_test / actual.n_cases == pytest.approx(
        0.2, abs=2 / math.sqrt(actual.n_cases)
    )
    assert actual.accuracy == pytest.approx(
        full_accuracy, abs=0.005 + 2 / math.sqrt(actual.n_test)
    )
    assert current_release(spark, output_dir).read("classifier_terms").count() == 8


def test_duplicate_loans_do_not_skew_validation_split(spark, tmp_path):
    loans = awkward.tables()["loan_records"] + [make_loan()] * 3000
    input_dir = write_tables(tmp_path, loan_records=loans)
    cases_df = select_complete_cases(Tables(spark, input_dir)["loan_records"])
    partitionings = (cases_df, cases_df.repartition(5))
    first, second = (
        high_rate.train_and_evaluate(df, 42)[1].first() for df in partitionings
    )
    assert first == second
    assert first.n_test / first.n_cases == pytest.approx(
        0.2, abs=2 / math.sqrt(first.n_cases)
    )


def test_validation_split_is_independent_of_loan_numbers(spark, sample_dir):
    cases_df = select_complete_cases(Tables(spark, sample_dir)["loan_records"])
    single_loan_df = cases_df.withColumn("record_num_sf_ctf", F.lit(1))
    assert (
        high_rate.train_and_evaluate(cases_df, 42)[1].first()
        == high_rate.train_and_evaluate(single_loan_df, 42)[1].first()
    )


def test_weighted_fit_matches_fit_on_duplicate_rows(spark, awkward_dir):
    cases_df = select_complete_cases(Tables(spark, awkward_dir)["loan_records"])
    weighted_df = cases_df.groupBy("rate", *FEATURES).count()
    expected = high_rate.train(cases_df, 6.5).coefficients
    assert high_rate.train(weighted_df, 6.5, "count").coefficients == pytest.approx(
        expected
    )


def test_split_groups_by_loan_and_is_balanced_across_subgroups(spark, sample_dir):
    cases_df = select_complete_cases(
        Tables(spark, sample_dir)["loan_records"]
    ).repartition(7)
    split_df = high_rate.split_by_loan(cases_df, seed=42)
    published_df = models.train_test_split(spark, sample_dir)
    assert_same_rows(split_df.select(published_df.columns), published_df)
    assert collect_sorted_rows(
        models.train_test_split(spark, sample_dir, seed=1)
    ) != collect_sorted_rows(published_df)

    loans = split_df.toPandas().groupby(
        ["enterprise", "record_num_sf_ctf"], as_index=False
    )
    assert loans.split_name.nunique().split_name.max() == 1
    loans = loans.first()
    upper_half = loans.record_num_sf_ctf > loans.record_num_sf_ctf.median()
    for grouping in (loans.enterprise, loans.area_concentrated_poverty, upper_half):
        for _, splits in loans.split_name.groupby(grouping):
            assert (splits == "test").mean() == pytest.approx(
                0.2, abs=2 / math.sqrt(len(splits))
            )


@pytest.mark.parametrize("small_group_cases", [100, 50_000])
def test_metro_classifiers_match_independent_fits(spark, data_dir, small_group_cases):
    cases_df = select_metro_cases(Tables(spark, data_dir)["loan_records"])
    actual = high_rate.fit_metro_odds_ratios(cases_df, small_group_cases).collect()
    assert sum(row.n_cases for row in actual) == len(
        load_design_matrix(data_dir, "cbsa_metro_code <> 99999")[1]
    )
    for metro_code, *metrics in actual:
        design, rate = load_design_matrix(data_dir, f"cbsa_metro_code = {metro_code}")
        label = rate > np.median(rate)
        model = fit_reference_logistic(design, label)
        loss = np.logaddexp(0, np.where(label, -1, 1) * (design @ model)).mean()
        assert metrics == pytest.approx(
            [len(rate), np.median(rate), math.exp(model[4]), loss]
        )


def test_metro_fits_reach_same_optimum_with_tiny_or_empty_warm_start_samples(
    spark, awkward_dir
):
    cases_df = select_metro_cases(Tables(spark, awkward_dir)["loan_records"])
    expected = [
        pytest.approx(row)
        for row in collect_sorted_rows(high_rate.fit_metro_odds_ratios(cases_df))
    ]
    for small_group_cases in (0, 4):
        assert (
            collect_sorted_rows(
                high_rate.fit_metro_odds_ratios(cases_df, small_group_cases)
            )
            == expected
        )


def test_metro_fits_handle_single_class_constant_flag_and_separable_data(
    spark, tmp_path
):
    loans = [make_loan(cbsa_metro_code=1)] * 3 + [
        make_loan(
            cbsa_metro_code=2,
            area_concentrated_poverty=1,
            rate_orig=rate,
            income_annual=income,
        )
        for rate, income in ((6, 50000), (7, 9999999))
    ]
    input_dir = write_tables(tmp_path, loan_records=loans)
    single_class, separable = collect_sorted_rows(
        models.logistic_by_metro(spark, input_dir)
    )
    assert single_class == (1, 3, 6.5, None, None)
    assert separable[:4] == pytest.approx((2, 2, 6.5, 1))
    # By symmetry both cases have the margin m = b * d / 2, and b = d / (1 + e^m) at the optimum.
    margin = -math.log(math.expm1(separable[4]))
    assert margin == pytest.approx((9999.999 - 50) ** 2 / 2 / (1 + math.exp(margin)))


@pytest.mark.parametrize("threshold", [0.5, 0.02])
def test_huber_gradient_is_zero_at_robust_fit(spark, data_dir, threshold):
    design, rate = load_design_matrix(data_dir)
    coefficients = collect_coefficients(
        models.robust_rate_regression(spark, data_dir, threshold)
    )
    clipped_residuals = np.clip(rate - design @ coefficients, -threshold, threshold)
    assert (
        np.abs(
            clipped_residuals @ design / (np.abs(clipped_residuals) @ np.abs(design))
        ).max()
        < 1e-10
    )


def test_clustered_standard_errors_match_sandwich_estimator(spark, data_dir):
    filter_and_order = f"{shared_sql.HAS_TRACT} ORDER BY {shared_sql.TRACT_KEY}"
    design, rate = load_design_matrix(data_dir, filter_and_order)
    tracts_sql = f"SELECT {shared_sql.TRACT_KEY} FROM {shared_sql.COMPLETE_CASES} WHERE {filter_and_order}"
    _, cluster_starts = np.unique(
        run_sql(tracts_sql, data_dir).to_pandas(), axis=0, return_index=True
    )
    design_pinv = np.linalg.pinv(design)
    influence = np.add.reduceat(
        design_pinv * (rate - design @ (design_pinv @ rate)), cluster_starts, axis=1
    )
    correction = (
        len(cluster_starts)
        / (len(cluster_starts) - 1)
        * (len(rate) - 1)
        / (len(rate) - 8)
    )

    actual = models.clustered_rate_inference(spark, data_dir).toPandas()
    assert list(actual.coefficient) == pytest.approx(design_pinv @ rate)
    assert list(actual.std_error) == pytest.approx(
        np.sqrt(correction * (influence**2).sum(axis=1))
    )


def test_within_county_slopes_are_invariant_to_county_rate_shift(spark, awkward_dir):
    loans_df = Tables(spark, awkward_dir)["loan_records"]
    shifted_rate = F.expr("rate_orig + if(state_fips = 17 AND county_fips = 43, 50, 0)")
    assert_same_rows(
        rate_regression.fit_within_county_slopes(
            loans_df.withColumn("rate_orig", shifted_rate)
        ),
        rate_regression.fit_within_county_slopes(loans_df),
    )


@pytest.mark.parametrize(
    ("job", "changes", "count", "complaint"),
    [
        (models.ols_inference, {"enterprise": 1}, None, "dependent: enterprise"),
        (models.ols_fit_stats, {}, 9, "needs 10 cases"),
        (models.robust_rate_regression, {"ltv": 80}, None, "dependent: ltv"),
        (models.within_county_rate_effect, {"dti_cat": 36}, None, "dependent: dti_cat"),
        (models.logistic_fit, {"rate_orig": 6}, None, "both labels"),
        (models.logistic_accuracy, {}, 0, "both labels"),
    ],
)
def test_degenerate_inputs_raise_descriptive_fit_error(
    spark, tmp_path, job, changes, count, complaint
):
    loans = [row | changes for row in awkward.tables()["loan_records"][:count]]
    with pytest.raises(FitError, match=complaint):
        job(spark, write_tables(tmp_path, loan_records=loans))


def test_bootstrap_matches_cluster_robust_standard_error(spark, sample_dir):
    loans = run_sql(
        f"""SELECT {shared_sql.TRACT_KEY}, area_concentrated_poverty AS flag,
                   rate_orig::DOUBLE AS rate
            FROM loan_records
            WHERE {shared_sql.HAS_TRACT} AND flag IN (0, 1) AND rate IS NOT NULL""",
        sample_dir,
    ).to_pandas()
    rates = loans.groupby("flag").rate
    deviation = loans.rate - rates.transform("mean")
    influence = deviation / rates.transform("size") * (2 * loans.flag - 1)
    tract_totals = influence.groupby(
        [loans.state_fips, loans.county_fips, loans.tract_2020]
    ).sum()
    gap = rates.mean()[1] - rates.mean()[0]
    std_error = math.sqrt((tract_totals**2).sum())

    actual = disparities.bootstrap_rate_gap(spark, sample_dir).first()
    assert (actual.n_tracts, actual.rate_gap) == pytest.approx((len(tract_totals), gap))
    assert actual.std_error == pytest.approx(std_error, rel=0.2)
    expected_ci = (gap - 1.96 * std_error, gap + 1.96 * std_error)
    assert (actual.ci_low, actual.ci_high) == pytest.approx(
        expected_ci, abs=0.75 * std_error
    )
    assert tuple(
        disparities.bootstrap_rate_gap(spark, sample_dir).first()
    ) == pytest.approx(actual)


@pytest.mark.parametrize("n_tracts", [0, 3])
def test_bootstrap_returns_nulls_when_cohort_is_missing(spark, tmp_path, n_tracts):
    input_dir = write_tables(
        tmp_path, loan_records=[make_loan(tract_2020=i) for i in range(n_tracts)]
    )
    assert collect_sorted_rows(disparities.bootstrap_rate_gap(spark, input_dir)) == [
        (n_tracts, *[None] * 4)
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = run_sql(
        f"""SELECT state_fips, {shared_sql.COHORT} AS cohort, metric, list(v::DOUBLE ORDER BY v)
            FROM loan_records UNPIVOT (v FOR metric IN (rate_orig, ltv, income_annual, upb_orig))
            WHERE cohort IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    expected = {
        tuple(key): values for *key, values in map(dict.values, groups.to_pylist())
    }
    for row in disparities.approx_term_quantiles(spark, data_dir).collect():
        values = expected.pop(row[:3])
        assert row.n_values == len(values)
        for probability, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = np.flatnonzero(np.equal(values, estimate)) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.001 * len(values) + 1
            )
    assert not expected


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    tract_count_prefix = (
        f"count(DISTINCT ({shared_sql.TRACT_KEY})) FILTER ({shared_sql.HAS_TRACT}"
    )
    expected = run_sql(
        f"""SELECT cbsa_metro_code, count(*), count(DISTINCT (enterprise, record_num_sf_ctf)),
                   {tract_count_prefix}), {tract_count_prefix} AND area_concentrated_poverty = 1)
            FROM loan_records GROUP BY ALL""",
        data_dir,
    )
    actual = collect_sorted_rows(geography.approx_overview_by_metro(spark, data_dir))
    for estimate, exact in zip(actual, collect_sorted_rows(expected), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03)
