"""Build the eleven dashboard datasets and write them to a single release."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tractlens.analysis import cohorts, delinquency, overview
from tractlens.analysis.delinquency import Counties
from tractlens.concurrency import run_concurrently
from tractlens.models import rate_regression
from tractlens.sources.releases import Release
from tractlens.sources.workspace import materialize, collect_or_materialize


def write_datasets(
    release: Release,
    loans: DataFrame,
    county_list: DataFrame,
    rates: DataFrame,
    county_dim: DataFrame,
    chart_counties: Counties,
) -> dict[str, int]:
    """Write each dataset once its aggregates are ready; return the read-back row counts by name.

    ``chart_counties`` filters the monthly series, while the heat map covers all counties. Loans are
    aggregated three times: by tract, by enterprise and cohort, and by rate. Labels are added after
    aggregation to avoid storing a labelled copy of either large table.
    """
    spark, row_counts = release.spark, {}

    def write(**builders: Callable[[], DataFrame]) -> None:
        def write_dataset(name: str) -> None:
            row_counts[name] = release.write(name, builders[name]()).count()

        run_concurrently(spark, *(partial(write_dataset, name) for name in builders))

    def write_overview() -> None:
        tract_counts = materialize(overview.count_loans_by_location(loans))
        write(
            overview_kpis=lambda: overview.compute_headline_metrics(
                tract_counts, county_list
            ),
            loan_volume_by_county=lambda: overview.compute_county_volumes(
                tract_counts, county_list
            ),
        )

    def write_loan_terms() -> None:
        cohort_stats = collect_or_materialize(
            cohorts.aggregate_cohorts(*rate_regression.with_regression_sums(loans))
        )
        moments = cohorts.merge_term_moments(cohort_stats)
        write(
            underserved_share=lambda: cohorts.compute_cohort_shares(cohort_stats),
            cohort_means=lambda: cohorts.compute_term_means(moments),
            ttest_report=lambda: cohorts.format_term_test_report(moments),
            regression_report=lambda: rate_regression.format_report(
                spark, rate_regression.fit_from_sums(cohort_stats)
            ),
            enterprise_comparison=lambda: cohorts.compute_enterprise_means(
                cohort_stats
            ),
        )

    def write_rate_distribution() -> None:
        write(
            rate_distribution=lambda: cohorts.compute_term_histogram(loans, "rate_orig")
        )

    def write_yearly_rates() -> None:
        yearly_totals = materialize(delinquency.compute_yearly_totals(rates))
        all_counties = delinquency.select_counties(county_dim)
        write(
            county_options=lambda: delinquency.build_picker_options(
                yearly_totals, county_dim
            ),
            delinquency_heatmap=lambda: delinquency.compute_yearly_means(
                yearly_totals, all_counties
            ),
        )

    def write_monthly_rates() -> None:
        selected_counties = delinquency.select_counties(county_dim, chart_counties)
        series = collect_or_materialize(
            delinquency.build_monthly_series(rates, selected_counties)
        )
        write(delinquency_series=lambda: delinquency.sort_by_month(series))

    run_concurrently(
        spark,
        write_loan_terms,
        write_overview,
        write_rate_distribution,
        write_yearly_rates,
        write_monthly_rates,
    )
    return dict(sorted(row_counts.items()))
