"""Analysis of one study area: cohort tests, regression, classifier and county correlation."""

from pyspark.sql import DataFrame

from tractlens.analysis import cohorts, overview
from tractlens.analysis.counties import (
    OUTCOME,
    compute_county_metrics,
    profiles,
    build_scatter_points,
    compute_underserved_correlation,
)
from tractlens.concurrency import run_concurrently
from tractlens.models import high_rate, rate_regression
from tractlens.models.terms import (
    UNDERSERVED_TERM_INDEX,
    select_complete_cases,
    get_input_columns,
)
from tractlens.operators.hypothesis_tests import correlation
from tractlens.schemas import COUNTY_KEY, LOAN_KEY
from tractlens.sources.releases import Release
from tractlens.sources.workspace import create_literal_table, materialize

_FINDINGS_SCHEMA = (
    "total_loans bigint, underserved_loans bigint, underserved_pct double, rate_gap double,"
    " n_cases bigint, underserved_coef double, r2 double, county_r double"
)


def run_study(
    release: Release,
    loans: DataFrame,
    counties: DataFrame,
    delinquency: DataFrame,
    seed: int,
) -> None:
    """Run the four independent analyses and write their tables and a ``findings`` summary.

    The area's loans are materialized once, so the analyses do not rescan the national table.
    """
    loans = materialize(
        loans.select(*dict.fromkeys([*LOAN_KEY, *COUNTY_KEY, *get_input_columns()]))
    )
    counts, rate_gap, regression_stats, county_r, _ = run_concurrently(
        release.spark,
        overview.count_underserved_loans(loans).first,
        lambda: _compare_cohorts(release, loans),
        lambda: _regress_rates(release, loans),
        lambda: _correlate_counties(release, loans, counties, delinquency),
        lambda: _classify_rates(release, loans, seed),
    )
    findings = (*counts, rate_gap, *regression_stats, county_r)
    release.write(
        "findings", create_literal_table(release.spark, [findings], _FINDINGS_SCHEMA)
    )


def _compare_cohorts(release: Release, loans: DataFrame) -> float | None:
    t_tests = release.write(
        "cohort_tests", cohorts.run_term_t_tests(cohorts.compute_term_moments(loans))
    )
    return t_tests.filter("metric = 'rate_orig'").first().difference


def _regress_rates(
    release: Release, loans: DataFrame
) -> tuple[int, float, float | None]:
    fit = rate_regression.fit_rate_model(loans)
    release.write_all(
        {
            "regression_terms": rate_regression.build_inference_table(
                release.spark, fit
            ),
            "regression_table": rate_regression.format_report(
                release.spark, fit, intercept=True
            ),
            "regression_fit": rate_regression.summarise_fit(release.spark, fit),
        }
    )
    return fit.n_cases, float(fit.coefficients[UNDERSERVED_TERM_INDEX]), fit.r2


def _correlate_counties(
    release: Release, loans: DataFrame, counties: DataFrame, delinquency: DataFrame
) -> float | None:
    county_metrics = compute_county_metrics(loans, counties, delinquency)
    county_profiles = release.write("county_profile", profiles(county_metrics))
    release.write_all(
        {
            "county_scatter": build_scatter_points(county_profiles),
            "county_correlation": compute_underserved_correlation(county_profiles),
        }
    )
    # The correlation is defined for just two counties, although its significance cannot be tested.
    return county_profiles.agg(correlation("pct_underserved", OUTCOME)).first()[0]


def _classify_rates(release: Release, loans: DataFrame, seed: int) -> None:
    model, accuracy = high_rate.train_and_evaluate(select_complete_cases(loans), seed)
    empty_terms = create_literal_table(release.spark, [], high_rate.TERM_SCHEMA)
    terms = model.ranked_terms(release.spark) if model else empty_terms
    release.write_all({"classifier_terms": terms, "classifier_accuracy": accuracy})
