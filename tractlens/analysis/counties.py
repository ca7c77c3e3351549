"""Compare underserved lending with delinquency at the county level.

Loans and monthly rates are each aggregated to one row per county before the join. Counties are
identified by id, never by name.
"""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.concurrency import run_concurrently
from tractlens.domain import DELINQUENCY_TYPES, TERM_MEANS
from tractlens.errors import FitError
from tractlens.etl.delinquency import serious
from tractlens.etl.loans import has_cohort, is_underserved
from tractlens.functions.exact import mean, merged_mean, partial_means
from tractlens.models.terms import rank_by_magnitude
from tractlens.operators.distributions import lower_median
from tractlens.operators.filters import all_present
from tractlens.operators.hypothesis_tests import correlation, pearson_test
from tractlens.operators.least_squares import Moments, product_sums
from tractlens.schemas import COUNTY_KEY
from tractlens.sources.workspace import create_literal_table, materialize

PREDICTORS = ("pct_underserved", *TERM_MEANS.values())
OUTCOME = "avg_90_delinq"

# Number of loans per unit of marker size in the scatter chart.
_LOANS_PER_MARKER_UNIT = 50


def summarise_lending(loans: DataFrame) -> DataFrame:
    """Compute mean terms and the underserved share of loans with a known cohort, per county key.

    ``total_loans`` counts loans with a non-null rate; ``flagged_loans`` counts loans with a cohort.
    """
    underserved_count = F.count_if(is_underserved())
    flagged_count = F.count_if(has_cohort())
    return loans.groupBy(*COUNTY_KEY).agg(
        underserved_count.alias("underserved_loans"),
        flagged_count.alias("flagged_loans"),
        F.try_divide(underserved_count, flagged_count).alias("pct_underserved"),
        *(mean(loans, term).alias(name) for term, name in TERM_MEANS.items()),
        F.count("rate_orig").alias("total_loans"),
    )


def summarise_delinquency(delinquency: DataFrame) -> DataFrame:
    """Compute the mean serious delinquency rate per county id."""
    rates = serious(delinquency)
    return rates.groupBy("county_id").agg(
        mean(rates, "delinquency_rate").alias(OUTCOME)
    )


def compute_county_metrics(
    loans: DataFrame, counties: DataFrame, delinquency: DataFrame
) -> DataFrame:
    """Join the lending and delinquency summaries for each county.

    Counties without an underserved share or a delinquency rate are dropped.
    """
    return (
        counties.join(summarise_lending(loans), list(COUNTY_KEY))
        .join(summarise_delinquency(delinquency), "county_id")
        .filter(all_present("pct_underserved", OUTCOME))
    )


def profiles(county_metrics: DataFrame) -> DataFrame:
    """Add chart columns to :func:`compute_county_metrics` rows with a name and all predictors."""
    return county_metrics.filter(all_present("county_name", *PREDICTORS)).select(
        "county_id",
        "county_name",
        *PREDICTORS,
        "total_loans",
        OUTCOME,
        (F.col("pct_underserved") * 100).alias("scatter_x"),
        (F.col("total_loans") / _LOANS_PER_MARKER_UNIT).alias("scatter_size"),
    )


def build_scatter_points(county_profiles: DataFrame) -> DataFrame:
    """Return each county's underserved percentage, mean serious delinquency and marker size."""
    return county_profiles.selectExpr(
        "county_id",
        "county_name",
        "scatter_x",
        f"{OUTCOME} AS scatter_y",
        "scatter_size",
    )


def compute_underserved_correlation(county_profiles: DataFrame) -> DataFrame:
    """Compute the unweighted correlation between underserved share and serious delinquency."""
    result = pearson_test(county_profiles, "pct_underserved", OUTCOME)
    return result.withColumnRenamed("n", "n_counties")


def rank_predictors(county_profiles: DataFrame) -> DataFrame:
    """Rank predictors of serious delinquency by standardised multiple regression coefficient.

    Each predictor's correlation with the outcome is included. Coefficients and ranks are null if
    the regression cannot be fitted to the county data.
    """
    variables = [*PREDICTORS, OUTCOME]
    sums, *correlations = county_profiles.agg(
        product_sums(county_profiles, variables),
        *(correlation(name, OUTCOME) for name in PREDICTORS),
    ).first()
    coefficients = _compute_standardised_slopes(Moments.from_sums(variables, sums))
    nulls = [None] * len(PREDICTORS)
    ranks = rank_by_magnitude(coefficients) if coefficients else nulls
    return create_literal_table(
        county_profiles.sparkSession,
        zip(PREDICTORS, correlations, coefficients or nulls, ranks),
        "predictor string, r double, std_coefficient double, importance_rank int",
    )


def find_priority_counties(county_metrics: DataFrame) -> DataFrame:
    """Find counties strictly above the median in both underserved share and serious delinquency."""
    candidates = materialize(
        county_metrics.select(
            "county_id", "county_name", "pct_underserved", OUTCOME, "underserved_loans"
        )
    )
    median_share, median_rate = run_concurrently(
        county_metrics.sparkSession,
        lambda: lower_median(candidates, "pct_underserved", "county_id"),
        lambda: lower_median(candidates, OUTCOME, "county_id"),
    )
    return candidates.filter(
        (F.col("pct_underserved") > median_share) & (F.col(OUTCOME) > median_rate)
    )


def compute_delinquency_by_lending_group(
    loans: DataFrame, counties: DataFrame, delinquency: DataFrame
) -> DataFrame:
    """Compute monthly mean delinquency for counties grouped by underserved share.

    A county is ``high`` if its share exceeds the overall share, and ``low`` otherwise.
    """
    lending = summarise_lending(loans.filter(has_cohort()))
    lending = materialize(
        lending.select(*COUNTY_KEY, "underserved_loans", "flagged_loans")
    )
    totals = lending.agg(F.sum("underserved_loans"), F.sum("flagged_loans")).first()
    total_underserved, total_flagged = (total or 0 for total in totals)
    # Cross-multiply to compare the two shares without rounding error.
    is_high = F.col("underserved_loans") * Decimal(total_flagged) > F.col(
        "flagged_loans"
    ) * Decimal(total_underserved)
    groups = counties.join(lending, list(COUNTY_KEY)).select(
        "county_id", F.when(is_high, "high").otherwise("low").alias("county_group")
    )
    rates = delinquency.filter(
        F.col("delinquency_type").isin(*DELINQUENCY_TYPES)
        & all_present("year_month", "delinquency_rate")
    )
    return (
        rates.groupBy("county_id", "delinquency_type", "year_month")
        .agg(*partial_means(rates, "delinquency_rate"))
        .join(groups, "county_id")
        .groupBy("county_group", "delinquency_type", "year_month")
        .agg(
            F.count("*").alias("counties"),
            merged_mean("delinquency_rate").alias("avg_delinquency"),
        )
    )


def _compute_standardised_slopes(moments: Moments) -> list[float] | None:
    try:
        fit = moments.fit(PREDICTORS, OUTCOME, min_degrees=0)
    except FitError:
        return None
    if fit.r2 is None:
        return None
    return [
        float(slope) * math.sqrt(moments.scatter[index, index] / fit.total_squares)
        for index, slope in enumerate(fit.coefficients[1:])
    ]
