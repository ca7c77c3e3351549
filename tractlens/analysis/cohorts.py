"""Compare loan terms between underserved and other tracts.

Each loan is assigned to a cohort by its row-level poverty flag. Loans with a null or unknown flag
belong to neither. Nulls are ignored per term, and not-available sentinels are treated as numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.domain import (
    COHORT_NAMES,
    NOT_AVAILABLE_CODES,
    POVERTY_FLAG,
    TERM_MEANS,
    TERM_TITLES,
    TERMS,
)
from tractlens.etl.loans import has_cohort, has_enterprise, label_loans
from tractlens.functions.codes import decode
from tractlens.functions.exact import partial_means, ratio
from tractlens.functions.formatting import format_dollars, fixed, format_scientific
from tractlens.functions.significance import STRICTEST_LEVEL, stars, significance_label
from tractlens.operators.distributions import histogram
from tractlens.operators.filters import all_present
from tractlens.operators.hypothesis_tests import (
    mean_difference,
    merge_moments,
    pooled_ttest,
    sample_mean,
    compute_sample_moments,
)
from tractlens.operators.resampling import bootstrap_mean_difference
from tractlens.operators.reshape import explode_entries
from tractlens.schemas import COUNTY_KEY, TRACT_KEY

HISTOGRAM_BINS = 50
BOOTSTRAP_RESAMPLES = 200


def aggregate_cohorts(loans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate loan counts, term statistics and ``extra_aggs`` by enterprise and poverty flag."""
    return loans.groupBy("enterprise", POVERTY_FLAG).agg(
        F.count("*").alias("loans"),
        *partial_means(loans, *TERMS),
        *(F.var_pop(term).alias(f"{term}_variance") for term in TERMS),
        *extra_aggs,
    )


def compute_cohort_shares(cohort_stats: DataFrame) -> DataFrame:
    """Compute each cohort's loan count and share of both cohorts from :func:`aggregate_cohorts`."""
    shares = {}
    for flag, name in COHORT_NAMES.items():
        loan_count = F.sum(F.when(F.col(POVERTY_FLAG) == flag, F.col("loans")))
        shares[name] = {"loans": loan_count, "share": loan_count / F.sum("loans")}
    return (
        cohort_stats.filter(has_cohort())
        .select(explode_entries("underserved", shares))
        .filter("loans > 0")
    )


def compute_term_moments(loans: DataFrame) -> DataFrame:
    """Compute both cohorts' moments, one row per term, as input to the means and t-tests below."""
    return compute_sample_moments(loans, POVERTY_FLAG, TERMS)


def merge_term_moments(cohort_stats: DataFrame) -> DataFrame:
    """Merge :func:`aggregate_cohorts` output into term moments without rescanning the loans."""
    return merge_moments(cohort_stats, POVERTY_FLAG, TERMS)


def compute_term_means(moments: DataFrame) -> DataFrame:
    """Return the mean of each term per cohort, as a number and as a formatted chart label."""

    def build_mean_columns(flag: int) -> dict[str, Column]:
        dollar_text = format_dollars(sample_mean(flag, 0))
        decimal_text = fixed(sample_mean(flag, 2), 2)
        text = F.when(F.col("metric") == "income_annual", dollar_text).otherwise(
            decimal_text
        )
        return {
            "metric": F.col("metric"),
            "mean_value": sample_mean(flag),
            "mean_text": text,
        }

    cohorts = {name: build_mean_columns(flag) for flag, name in COHORT_NAMES.items()}
    return moments.select(explode_entries("underserved", cohorts))


def run_term_t_tests(moments: DataFrame) -> DataFrame:
    """Run a pooled two-sided t-test of underserved versus other tracts for each term."""
    return pooled_ttest(moments).select(
        "metric",
        F.col("n_1").alias("n_underserved"),
        F.col("n_0").alias("n_other"),
        sample_mean(1).alias("mean_underserved"),
        sample_mean(0).alias("mean_other"),
        "difference",
        "t_stat",
        "p_value",
        stars(F.col("p_value"), otherwise="ns").alias("stars"),
    )


def format_term_test_report(moments: DataFrame) -> DataFrame:
    """Format the t-test of each term as text. Only p < 0.001 is reported as significant."""
    return pooled_ttest(moments).select(
        decode("metric", TERM_TITLES).alias("metric"),
        fixed(sample_mean(0, 2), 2).alias("mean_other"),
        fixed(sample_mean(1, 2), 2).alias("mean_underserved"),
        fixed(mean_difference(3), 3).alias("difference"),
        fixed(F.col("t_stat"), 3).alias("t_stat"),
        format_scientific(F.col("p_value")).alias("p_value"),
        significance_label(F.col("p_value"), STRICTEST_LEVEL).alias("significant"),
    )


def compute_sentinel_value_effects(loans: DataFrame) -> DataFrame:
    """Run the cohort t-test with and without the not-available sentinel for terms that have one."""
    cleaned_cols = {
        f"{term}_real": F.nullif(term, F.lit(code))
        for term, code in NOT_AVAILABLE_CODES.items()
    }
    moments = compute_sample_moments(
        loans.withColumns(cleaned_cols),
        POVERTY_FLAG,
        [*NOT_AVAILABLE_CODES, *cleaned_cols],
    )
    return run_term_t_tests(moments).selectExpr(
        "replace(metric, '_real') AS metric",
        "if(endswith(metric, '_real'), 'excluded', 'counted') AS codes",
        "* EXCEPT (metric)",
    )


def run_county_rate_t_tests(loans: DataFrame) -> DataFrame:
    """Run a t-test on interest rates within each county that has both cohorts."""
    valid_loans = loans.filter(all_present(*COUNTY_KEY, "rate_orig"))
    moments = compute_sample_moments(
        valid_loans, POVERTY_FLAG, ["rate_orig"], COUNTY_KEY
    )
    return pooled_ttest(moments.filter("n_1 > 0 AND n_0 > 0")).selectExpr(
        *COUNTY_KEY,
        "n_1 AS n_underserved",
        "n_0 AS n_other",
        "difference AS rate_gap",
        "t_stat",
        "p_value",
    )


def bootstrap_rate_gap_interval(
    loans: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """Estimate the mean rate gap with a standard error and 95% CI, cluster-bootstrapped by tract."""
    interval = bootstrap_mean_difference(
        loans, TRACT_KEY, POVERTY_FLAG, "rate_orig", resamples, seed
    )
    return interval.withColumnsRenamed({"n_clusters": "n_tracts", "gap": "rate_gap"})


def compute_term_histogram(
    loans: DataFrame, term: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count loans per cohort in equal-width bins spanning the term's range across both cohorts."""
    counts = histogram(
        label_loans(loans), term, "underserved", list(COHORT_NAMES.values()), bins
    )
    return counts.withColumnRenamed("frequency", "loans")


def compute_enterprise_means(cohort_stats: DataFrame) -> DataFrame:
    """Compute mean terms and the non-null rate count for each known enterprise and cohort.

    ``cohort_stats`` is the output of :func:`aggregate_cohorts`.
    """
    return label_loans(cohort_stats.filter(has_enterprise() & has_cohort())).select(
        "enterprise_name",
        "underserved",
        *(
            ratio(F.col(f"{t}_sum"), F.col(f"{t}_count")).alias(n)
            for t, n in TERM_MEANS.items()
        ),
        F.col("rate_orig_count").alias("rated_loans"),
    )
