"""Summary queries for exploratory analysis: table sizes, counts, means and rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.analysis import cohorts, counties, delinquency, distributions, overview
from tractlens.analysis.questions import BusinessQuestions
from tractlens.etl.loans import is_underserved
from tractlens.functions import formatting, significance
from tractlens.functions.exact import mean, widen_to_decimal
from tractlens.operators.distributions import exact_quantiles
from tractlens.operators.reshape import union_with_labels
from tractlens.plans.views import monthly_region_rates
from tractlens.schemas import COUNTY_KEY, INPUT_SCHEMAS
from tractlens.sources.tables import DataDir, Tables

# Sizes and counts


def table_shapes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the row count and columns of each input table that has a declared schema."""
    tables = Tables(spark, data_dir)

    def compute_shape(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.lit("|".join(df.columns)).alias("column_names"),
        )

    shapes = {name: compute_shape(tables.as_stored(name)) for name in INPUT_SCHEMAS}
    return union_with_labels(shapes, "table_name")


def loans_per_metro(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count loans by metro code."""
    return (
        _load_loans(spark, data_dir)
        .groupBy("cbsa_metro_code")
        .agg(F.count("*").alias("loans"))
    )


def rated_loans_per_state(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count loans with a non-null interest rate by state."""
    by_state = _load_loans(spark, data_dir).groupBy("state_fips")
    return by_state.agg(F.count("rate_orig").alias("rated_loans"))


def tract_numbers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the distinct tract numbers in the loan records, including null."""
    return _load_loans(spark, data_dir).select("tract_2020").distinct()


def tracts_per_state(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the exact count of distinct tracts with loans in each state."""
    tract_count = F.count_distinct("county_fips", "tract_2020")
    return (
        _load_loans(spark, data_dir)
        .groupBy("state_fips")
        .agg(tract_count.alias("tracts"))
    )


def underserved_tracts_per_state(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each state's exact count of tracts flagged as underserved by at least one loan."""
    tract_count = F.count_distinct(
        "county_fips", F.when(is_underserved(), F.col("tract_2020"))
    )
    return (
        _load_loans(spark, data_dir)
        .groupBy("state_fips")
        .agg(tract_count.alias("underserved_tracts"))
    )


def underserved_headline(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the count of underserved loans and their percentage of all loans."""
    return overview.count_underserved_loans(_load_loans(spark, data_dir))


def purpose_shares(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the loan count and share of all loans for each purpose code."""
    shares_df = distributions.compute_code_frequencies(
        _load_loans(spark, data_dir), ["purpose_ctf"]
    )
    return shares_df.selectExpr("int(code) AS purpose_ctf", "loans", "share")


# Loan terms


def mean_rate_per_state(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the mean interest rate by state and enterprise."""
    loans_df = _load_loans(spark, data_dir)
    return loans_df.groupBy("state_fips", "enterprise").agg(
        mean(loans_df, "rate_orig").alias("avg_rate")
    )


def rounded_state_means(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each state's loan count and mean rate, LTV and income, rounded for reporting."""
    loans_df = _load_loans(spark, data_dir)
    return loans_df.groupBy("state_fips").agg(
        F.count("*").alias("loans"),
        mean(loans_df, "rate_orig", 3).alias("avg_rate"),
        mean(loans_df, "ltv", 2).alias("avg_ltv"),
        mean(loans_df, "income_annual", 0).alias("avg_income"),
    )


def state_cards(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Format each state's loan count, mean rate and mean income for display."""
    return rounded_state_means(spark, data_dir).select(
        "state_fips",
        formatting.format_thousands(F.col("loans")).alias("loans"),
        formatting.fixed(F.col("avg_rate"), 3).alias("avg_rate"),
        formatting.format_dollars(F.col("avg_income")).alias("avg_income"),
    )


def median_rate_per_state(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the exact, interpolated median interest rate for each state with a non-null rate."""
    loans_df = _load_loans(spark, data_dir)
    quantiles = {"median_rate": 0.5}
    return exact_quantiles(loans_df, ["state_fips"], "rate_orig", quantiles).select(
        "state_fips", *quantiles
    )


def ltv_distribution(
    spark: SparkSession, data_dir: DataDir, bins: int = cohorts.HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of loan-to-value ratios for each cohort, using shared bins."""
    return cohorts.compute_term_histogram(_load_loans(spark, data_dir), "ltv", bins)


# Counties


def county_lending(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate loan counts, underserved share and mean terms by state and county FIPS code."""
    return counties.summarise_lending(_load_loans(spark, data_dir))


def county_delinquency(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the mean serious delinquency rate (``avg_90_delinq``) by county id."""
    return counties.summarise_delinquency(Tables(spark, data_dir)["wh_delinquency"])


def county_lending_and_delinquency(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return underserved share and serious delinquency rate for warehouse counties with both."""
    tables = Tables(spark, data_dir)
    metrics_df = counties.compute_county_metrics(
        tables["loan_records"], tables["wh_counties"], tables["wh_delinquency"]
    )
    return metrics_df.select("county_id", "pct_underserved", counties.OUTCOME)


def county_fact_pairs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count warehouse loans, serious delinquency rows and their join fan-out for each county."""
    counts_df = BusinessQuestions(Tables(spark, data_dir)).county_pairs()
    pair_count = widen_to_decimal(F.col("loans")) * F.col("months")
    return counts_df.select("county_id", "loans", "months", pair_count.alias("pairs"))


def poorest_counties_first(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sort counties by mean income ascending, with nulls last."""
    incomes_df = county_lending(spark, data_dir).select(*COUNTY_KEY, "avg_income")
    return incomes_df.orderBy(F.asc_nulls_last("avg_income"), *COUNTY_KEY)


def dearest_counties_first(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sort counties by mean interest rate descending, with nulls first."""
    rates_df = county_lending(spark, data_dir).select(*COUNTY_KEY, "avg_rate")
    return rates_df.orderBy(F.desc_nulls_first("avg_rate"), *COUNTY_KEY)


def widest_rate_gaps_first(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sort counties by absolute underserved rate gap, descending."""
    gaps_df = cohorts.run_county_rate_t_tests(_load_loans(spark, data_dir)).select(
        *COUNTY_KEY, "rate_gap"
    )
    return gaps_df.orderBy(F.abs("rate_gap").desc(), *COUNTY_KEY)


def county_gap_verdicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Label the significance of each county's rate gap in every format used by the reports."""
    p_value = F.col("p_value")
    return cohorts.run_county_rate_t_tests(_load_loans(spark, data_dir)).select(
        *COUNTY_KEY,
        significance.stars(p_value, otherwise="ns").alias("stars_or_ns"),
        significance.stars(p_value, otherwise="").alias("stars"),
        significance.significance_label(p_value).alias("significant"),
        significance.significance_label(p_value, significance.STRICTEST_LEVEL).alias(
            "highly_significant"
        ),
    )


# Delinquency over time


def release_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the regions reporting a rate for each month column of each delinquency release."""
    by_month = monthly_region_rates(spark, data_dir).groupBy(
        "delinquency_type", "year_month"
    )
    return by_month.agg(F.count("delinquency_rate").alias("regions_reported"))


def stored_rows_per_year(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count warehouse delinquency rows by calendar year, grouping undated rows under null."""
    df = Tables(spark, data_dir)["wh_delinquency"]
    year = F.year("year_month")
    return df.groupBy(year.alias("calendar_year")).agg(F.count("*").alias("row_count"))


def delinquency_grid(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Pivot mean serious delinquency to one row per named county and one column per year."""
    tables = Tables(spark, data_dir)
    totals_df = delinquency.compute_yearly_totals(tables["wh_delinquency"])
    means_df = delinquency.compute_yearly_means(
        totals_df, delinquency.select_counties(tables["wh_counties"])
    )
    return delinquency.pivot_by_year(means_df)


def _load_loans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return Tables(spark, data_dir)["loan_records"]
