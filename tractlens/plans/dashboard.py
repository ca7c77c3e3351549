"""Jobs that build the datasets for the five dashboard tabs, individually or as a full refresh."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tractlens.analysis import cohorts, delinquency, overview
from tractlens.analysis.dashboard import write_datasets
from tractlens.analysis.delinquency import Counties
from tractlens.domain import DEFAULT_COUNTIES
from tractlens.models import rate_regression
from tractlens.operators.reshape import union_by_name
from tractlens.schemas import COUNTY_KEY
from tractlens.sources.releases import publishing
from tractlens.sources.tables import DataDir, Tables
from tractlens.sources.workspace import create_literal_table


def dashboard_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    counties: Counties = DEFAULT_COUNTIES,
) -> DataFrame:
    """Publish all eleven datasets in one release and return their row counts.

    ``counties`` filters only the monthly series. The heatmap covers all counties.
    """
    tables = Tables(spark, data_dir)
    table_names = ("loan_records", "county_list", "wh_delinquency", "wh_counties")
    with publishing(spark, output_dir) as release:
        row_counts = write_datasets(release, *tables.open_all(table_names), counties)
    return create_literal_table(
        spark, row_counts.items(), "dataset string, row_count bigint"
    )


def overview_kpis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the overview KPIs: loan, tract and county counts, and the underserved share."""
    tables = Tables(spark, data_dir)
    tract_counts_df = overview.count_loans_by_location(tables["loan_records"])
    return overview.compute_headline_metrics(tract_counts_df, tables["county_list"])


def loan_volume_by_county(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the loans in each county with a non-null name."""
    tables = Tables(spark, data_dir)
    county_counts_df = overview.count_loans_by_location(
        tables["loan_records"], COUNTY_KEY
    )
    return overview.compute_county_volumes(county_counts_df, tables["county_list"])


def underserved_share(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the share of loans in underserved and non-underserved tracts."""
    return cohorts.compute_cohort_shares(
        cohorts.aggregate_cohorts(Tables(spark, data_dir)["loan_records"])
    )


def cohort_means(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the mean rate, LTV, DTI and income for each cohort, with chart labels."""
    return cohorts.compute_term_means(
        cohorts.compute_term_moments(Tables(spark, data_dir)["loan_records"])
    )


def rate_distribution(
    spark: SparkSession, data_dir: DataDir, bins: int = cohorts.HISTOGRAM_BINS
) -> DataFrame:
    """Compute the interest rate histogram for each cohort, using shared bins."""
    return cohorts.compute_term_histogram(
        Tables(spark, data_dir)["loan_records"], "rate_orig", bins
    )


def ttest_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the formatted report of t-tests between the cohorts."""
    return cohorts.format_term_test_report(
        cohorts.compute_term_moments(Tables(spark, data_dir)["loan_records"])
    )


def county_options(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the sorted county names for the delinquency tab's picker."""
    tables = Tables(spark, data_dir)
    yearly_totals_df = delinquency.compute_yearly_totals(tables["wh_delinquency"])
    return delinquency.build_picker_options(yearly_totals_df, tables["wh_counties"])


def delinquency_series(
    spark: SparkSession, data_dir: DataDir, counties: Counties = DEFAULT_COUNTIES
) -> DataFrame:
    """Return both monthly delinquency series for the selected counties."""
    tables = Tables(spark, data_dir)
    counties_df = delinquency.select_counties(tables["wh_counties"], counties)
    return delinquency.sort_by_month(
        delinquency.build_monthly_series(tables["wh_delinquency"], counties_df)
    )


def delinquency_heatmap(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    counties: Counties | None = None,
) -> DataFrame:
    """Publish the county-by-year heatmap in long and wide formats and return the long format."""
    tables = Tables(spark, data_dir)
    counties_df = delinquency.select_counties(tables["wh_counties"], counties)
    rates_df = tables["wh_delinquency"]
    if counties is not None:
        rates_df = rates_df.join(counties_df, "county_id", "left_semi")
    yearly_df = delinquency.compute_yearly_means(
        delinquency.compute_yearly_totals(rates_df), counties_df
    )
    with publishing(spark, output_dir) as release:
        heatmap_df = release.write("heatmap_cells", yearly_df)
        release.write("heatmap_grid", delinquency.pivot_by_year(heatmap_df))
    return heatmap_df


def delinquency_tab_by_names(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Return the data for all three delinquency charts, given names from ``county_options``.

    Each name selects every county with that name. ``names`` defaults to the preselected counties'
    names plus any name shared by multiple counties. Publishes ``chosen_series`` and the wide-format
    ``chosen_grid``.
    """
    tables = Tables(spark, data_dir)
    if names is None:
        names_df = delinquency.get_preselected_names(
            tables["wh_counties"], DEFAULT_COUNTIES
        )
    else:
        names_df = create_literal_table(spark, zip(names), "county_name string")
    counties_df = delinquency.filter_counties_by_name(tables["wh_counties"], names_df)
    with publishing(spark, output_dir) as release:
        monthly_df = delinquency.build_monthly_series(
            tables["wh_delinquency"], counties_df
        )
        series_df = release.write(
            "chosen_series", monthly_df, partition_by="delinquency_type"
        )
        heatmap_df = delinquency.compute_yearly_means_by_name(series_df)
        release.write("chosen_grid", delinquency.pivot_by_year(heatmap_df))
    lines_df = series_df.selectExpr(
        "*", "delinquency_type AS chart", "double(delinquency_rate) AS rate"
    )
    charts_df = union_by_name(
        [lines_df, heatmap_df.selectExpr("*", "'heatmap' AS chart", "avg_rate AS rate")]
    )
    return charts_df.select(
        "chart", "county_name", "delinquency_id", "year_month", "calendar_year", "rate"
    )


def regression_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit the interest rate regression and return its formatted coefficient table."""
    fit = rate_regression.fit_rate_model(Tables(spark, data_dir)["loan_records"])
    return rate_regression.format_report(spark, fit)


def enterprise_comparison(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Average loan terms by enterprise and cohort to compare disparities across enterprises."""
    return cohorts.compute_enterprise_means(
        cohorts.aggregate_cohorts(Tables(spark, data_dir)["loan_records"])
    )
