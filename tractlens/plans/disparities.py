"""Jobs that measure disparities between cohorts, demographic groups and counties."""

from pyspark.sql import DataFrame, SparkSession

from tractlens.analysis import (
    cohorts,
    counties,
    distributions,
    fair_lending,
    lead_lag,
    study,
)
from tractlens.domain import DEFAULT_METRO, DEFAULT_SEED, DEFAULT_STATE
from tractlens.etl.loans import filter_by_metro
from tractlens.models.gap_decomposition import decompose_rate_gaps
from tractlens.operators.hypothesis_tests import apply_benjamini_hochberg
from tractlens.schemas import COUNTY_KEY
from tractlens.sources.releases import publishing
from tractlens.sources.tables import DataDir, Tables


def disparity_study(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    state: int = DEFAULT_STATE,
    metro: int = DEFAULT_METRO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the full statistical study for one metro area and return a one-row summary."""
    tables = Tables(spark, data_dir)
    loans_df = filter_by_metro(tables["loan_records"], state, metro)
    with publishing(spark, output_dir) as release:
        study.run_study(
            release, loans_df, tables["wh_counties"], tables["wh_delinquency"], seed
        )
    return release.read("findings")


def two_sample_ttest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Test whether rate, LTV, DTI and income differ between underserved and other tracts."""
    return cohorts.run_term_t_tests(
        cohorts.compute_term_moments(Tables(spark, data_dir)["loan_records"])
    )


def ttest_by_county(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Test whether rates differ between underserved and other tracts within each county."""
    return cohorts.run_county_rate_t_tests(Tables(spark, data_dir)["loan_records"])


def significant_county_gaps(
    spark: SparkSession, data_dir: DataDir, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Return the county rate gaps that remain significant after Benjamini-Hochberg correction."""
    return apply_benjamini_hochberg(
        ttest_by_county(spark, data_dir), COUNTY_KEY, false_discovery_rate
    )


def not_available_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how much sentinel values, such as an LTV of 999, bias the cohort comparison."""
    return cohorts.compute_sentinel_value_effects(
        Tables(spark, data_dir)["loan_records"]
    )


def bootstrap_rate_gap(
    spark: SparkSession,
    data_dir: DataDir,
    resamples: int = cohorts.BOOTSTRAP_RESAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap a confidence interval for the rate gap, accounting for within-tract correlation."""
    return cohorts.bootstrap_rate_gap_interval(
        Tables(spark, data_dir)["loan_records"], resamples, seed
    )


def rate_by_minority_band(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise interest rates for each ten-point band of tract minority percentage."""
    return distributions.summarise_rates_by_minority_band(
        Tables(spark, data_dir)["loan_records"]
    )


def terms_by_demographic(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise LTV and DTI by borrower race, ethnicity, sex, age and first-time buyer status."""
    return distributions.summarise_terms_by_trait(
        Tables(spark, data_dir)["loan_records"]
    )


def approx_term_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate medians and tail quantiles of rate, LTV, income and amount per state and cohort."""
    return distributions.estimate_term_percentiles(
        Tables(spark, data_dir)["loan_records"]
    )


def matched_loan_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each underserved loan's rate with its nearest-neighbour matches in its county."""
    return fair_lending.match_nearest_neighbour_rates(
        Tables(spark, data_dir)["loan_records"]
    )


def lifetime_interest_gap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the extra lifetime interest, in dollars, paid by underserved borrowers per county."""
    return fair_lending.compute_lifetime_interest_gaps(
        Tables(spark, data_dir)["loan_records"]
    )


def borrower_segregation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute segregation indices by borrower race across the tracts of each metro area."""
    return fair_lending.compute_segregation_indices(
        Tables(spark, data_dir)["loan_records"]
    )


def rate_gap_decomposition(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Decompose each borrower group's rate gap into a part explained by finances and a residual."""
    return decompose_rate_gaps(Tables(spark, data_dir)["loan_records"])


def delinquency_lead_lag(
    spark: SparkSession, data_dir: DataDir, max_lag: int = lead_lag.MAX_LAG_MONTHS
) -> DataFrame:
    """Estimate the lag in months between early and serious delinquency for each county."""
    rates_df = lead_lag.compute_monthly_rates(
        Tables(spark, data_dir).wide_delinquency()
    )
    return lead_lag.compute_lagged_correlations(rates_df, max_lag)


def county_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile each county by underserved lending, loan terms and serious delinquency."""
    return counties.profiles(
        counties.compute_county_metrics(*_load_county_inputs(spark, data_dir))
    )


def county_scatter(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build county-level scatter plot data for underserved lending against serious delinquency."""
    return counties.build_scatter_points(county_profile(spark, data_dir))


def pearson_test(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Test the county-level correlation between underserved lending and serious delinquency."""
    return counties.compute_underserved_correlation(county_profile(spark, data_dir))


def delinquency_predictors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank county-level loan characteristics by how strongly they predict serious delinquency."""
    return counties.rank_predictors(county_profile(spark, data_dir))


def priority_counties(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Select counties for intervention: those high in both underserved lending and delinquency."""
    return counties.find_priority_counties(
        counties.compute_county_metrics(*_load_county_inputs(spark, data_dir))
    )


def delinquency_by_underserved(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare monthly delinquency between counties with high and low underserved lending."""
    return counties.compute_delinquency_by_lending_group(
        *_load_county_inputs(spark, data_dir)
    )


def _load_county_inputs(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, ...]:
    tables = Tables(spark, data_dir)
    return tables["loan_records"], tables["wh_counties"], tables["wh_delinquency"]
