"""Model-free fair lending metrics: matched loan rates, interest gaps and segregation indices."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlens.domain import NO_METRO, POVERTY_FLAG, TERMS
from tractlens.etl.loans import has_cohort, is_underserved
from tractlens.functions.exact import (
    merged_mean,
    partial_means,
    ratio,
    widen_to_decimal,
)
from tractlens.operators.filters import all_present
from tractlens.operators.joins import lookup_join
from tractlens.operators.neighbours import nearest_neighbours
from tractlens.operators.sizing import prepare_lookup_table
from tractlens.schemas import COUNTY_KEY, LOAN_KEY, TRACT_KEY
from tractlens.sources.workspace import materialize

# Matching features (income in thousands, LTV, DTI code) are scaled to integer multiples of _UNIT.
_UNIT = Decimal("0.00001")
_AXES = {"x": "income_annual * 100", "y": "ltv * 100000", "z": "dti_cat * 100000L"}


def match_nearest_neighbour_rates(loans: DataFrame) -> DataFrame:
    """Return each underserved loan with the mean rate of its nearest-neighbour control loans.

    Controls are loans in non-underserved tracts with the same county and enterprise. All ties at
    the minimum distance are included. Loans with identical features share a single search.
    """
    group_cols = [*COUNTY_KEY, "enterprise"]
    point_key = [*group_cols, *_AXES]
    eligible_loans = loans.filter(
        has_cohort() & all_present(*COUNTY_KEY, *TERMS)
    ).withColumns({axis: F.expr(f"bigint({expr})") for axis, expr in _AXES.items()})
    points = materialize(
        eligible_loans.groupBy(POVERTY_FLAG, *point_key).agg(
            *partial_means(loans, "rate_orig")
        )
    )
    underserved = points.filter(is_underserved())
    controls = points.filter(~is_underserved())
    matches = (
        nearest_neighbours(underserved, controls, group_cols, list(_AXES))
        .groupBy(*point_key, "distance")
        .agg(
            F.sum("rate_orig_count").alias("n"),
            merged_mean("rate_orig").alias("matched_rate"),
        )
    )
    return lookup_join(
        eligible_loans.filter(is_underserved()),
        prepare_lookup_table(matches),
        point_key,
    ).select(
        *LOAN_KEY,
        *COUNTY_KEY,
        "rate_orig",
        F.zeroifnull("n").alias("n_matches"),
        (F.col("distance") * _UNIT).cast("decimal(20, 5)").alias("match_distance"),
        "matched_rate",
    )


def compute_lifetime_interest_gaps(loans: DataFrame) -> DataFrame:
    """Compare the lifetime interest on underserved loans with a benchmark, per county.

    The benchmark uses the mean rate of non-underserved loans with the same county and term.
    Interest is proportional to principal, so loans are pre-aggregated by term and rate.
    """
    has_valid_terms = F.expr("upb_orig > 0 AND rate_orig > 0 AND term_orig > 0")
    loan_totals = (
        loans.filter(has_cohort() & all_present(*COUNTY_KEY) & has_valid_terms)
        .groupBy(*COUNTY_KEY, "term_orig", POVERTY_FLAG, "rate_orig")
        .agg(
            F.count("*").alias("loans"),
            F.sum("upb_orig").cast("double").alias("amount"),
        )
    )
    # Window size is bounded by the number of distinct three-decimal rates, not the loan count.
    county_term_window = Window.partitionBy(*COUNTY_KEY, "term_orig")
    control_count = F.when(~is_underserved(), F.col("loans"))
    control_rate_sum = F.sum(widen_to_decimal(control_count) * F.col("rate_orig"))
    benchmark_rate = ratio(
        control_rate_sum.over(county_term_window),
        F.sum(control_count).over(county_term_window),
    )
    has_benchmark = F.col("benchmark").isNotNull()
    actual_interest = F.when(
        has_benchmark, _lifetime_interest(F.col("rate_orig").cast("double"))
    )
    benchmark_interest = _lifetime_interest(F.col("benchmark"))
    return (
        loan_totals.withColumn("benchmark", benchmark_rate)
        .filter(is_underserved())
        .groupBy(*COUNTY_KEY)
        .agg(
            F.sum("loans").alias("underserved_loans"),
            F.sum(F.when(has_benchmark, F.col("loans")).otherwise(0)).alias(
                "compared_loans"
            ),
            F.sum(actual_interest).alias("interest_total"),
            F.sum(benchmark_interest).alias("benchmark_total"),
            F.sum(actual_interest - benchmark_interest).alias("extra_interest"),
        )
    )


def compute_segregation_indices(loans: DataFrame) -> DataFrame:
    """Compute dissimilarity and isolation indices across tracts, per metro area and race.

    The tract shares of a group and of all other borrowers each sum to 1, so half the sum of their
    absolute differences equals the sum of the positive differences. Only tracts that contain
    members of the group can have a positive difference.
    """
    metro_key = ["cbsa_metro_code"]
    group_key = ["cbsa_metro_code", "race1_borr"]
    metro_loans = loans.filter(
        all_present(*TRACT_KEY, *group_key) & (F.col("cbsa_metro_code") != NO_METRO)
    )
    tract_window = Window.partitionBy(*metro_key, *TRACT_KEY)
    tract_counts = materialize(
        metro_loans.groupBy(*group_key, *TRACT_KEY)
        .count()
        .select(
            *group_key,
            F.col("count").alias("own"),
            F.sum("count").over(tract_window).alias("in_tract"),
            (F.min("race1_borr").over(tract_window) == F.col("race1_borr")).alias(
                "counts_tract"
            ),
        )
    )
    metro_window = Window.partitionBy(metro_key)
    group_totals = tract_counts.groupBy(*group_key).agg(
        F.sum("own").alias("loans"),
        (F.sum(F.sum("own")).over(metro_window) - F.sum("own")).alias("other_loans"),
        F.sum(F.count_if("counts_tract")).over(metro_window).alias("tracts"),
    )
    share_diff = "own / loans - try_divide(in_tract - own, other_loans)"
    return (
        lookup_join(
            tract_counts, prepare_lookup_table(group_totals), group_key, "inner"
        )
        .groupBy(*group_totals.columns)
        .agg(
            F.expr(f"sum(if({share_diff} < 0, 0, {share_diff})) AS dissimilarity"),
            F.expr("least(sum(own / loans * own / in_tract), 1) AS isolation"),
        )
        .withColumn("dissimilarity", F.expr("if(dissimilarity > 1, 1, dissimilarity)"))
    )


def _lifetime_interest(annual_rate_pct: Column) -> Column:
    """Return the total interest on ``amount``, amortized in ``term_orig`` equal monthly payments."""
    monthly_rate = annual_rate_pct / 1200
    months = F.col("term_orig")
    return F.col("amount") * (
        months * monthly_rate / -F.expm1(-months * F.log1p(monthly_rate)) - 1
    )
