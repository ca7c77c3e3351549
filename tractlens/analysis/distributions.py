"""Distributions of loan terms and categorical codes within groups of loans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.domain import COHORT_NAMES, POVERTY_FLAG
from tractlens.etl.loans import has_cohort
from tractlens.functions.codes import decode
from tractlens.operators.distributions import exact_quantiles
from tractlens.operators.reshape import explode_entries
from tractlens.schemas import BORROWER_CODES

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
TAILS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Loan columns that hold categorical codes rather than amounts.
CODED_COLUMNS = (
    "enterprise",
    "state_fips",
    "cbsa_metro_code",
    "dti_cat",
    "term_orig",
    "purpose_ctf",
    "area_concentrated_poverty",
    "area_high_opp",
    *BORROWER_CODES,
)

_BAND_WIDTH = 10
_APPROX_METRICS = ("rate_orig", "ltv", "income_annual", "upb_orig")

# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def summarise_rates_by_minority_band(loans: DataFrame) -> DataFrame:
    """Compute rate count, mean and quartiles per ten-point band of minority share (0 to 100)."""
    share = F.col("tract_minority_pct")
    band = F.least(
        F.floor(share.cast("int") / _BAND_WIDTH) * _BAND_WIDTH, F.lit(100 - _BAND_WIDTH)
    )
    banded_loans = loans.filter(share.between(0, 100)).withColumn(
        "band_low", band.cast("int")
    )
    return exact_quantiles(
        banded_loans, ["band_low"], "rate_orig", QUARTILES
    ).selectExpr("band_low", "n_values AS loans", "mean_value AS avg_rate", *QUARTILES)


def summarise_terms_by_trait(loans: DataFrame) -> DataFrame:
    """Compute the count, mean and quartiles of LTV and DTI for each borrower trait and code."""
    metrics = ["ltv", "dti_cat"]
    keys = ["trait", "code", "metric"]
    by_trait = loans.unpivot(metrics, list(BORROWER_CODES), "trait", "code")
    values = by_trait.unpivot(["trait", "code"], metrics, "metric", "value")
    summary = exact_quantiles(values, keys, "value", QUARTILES)
    return summary.selectExpr(*keys, "n_values AS loans", "mean_value", *QUARTILES)


def estimate_term_percentiles(loans: DataFrame) -> DataFrame:
    """Count values and estimate the 10th, 50th and 90th percentiles per state, cohort and metric.

    Incomes and amounts have too high a cardinality for exact value counts, so the percentiles come
    from mergeable sketches. Each estimate is a value observed in its group.
    """
    quantiles = list(TAILS.values())
    sketches = (
        loans.filter(has_cohort())
        .groupBy("state_fips", POVERTY_FLAG)
        .agg(
            *(F.count(metric).alias(f"{metric}_count") for metric in _APPROX_METRICS),
            *(
                F.percentile_approx(
                    F.col(metric).cast("double"), quantiles, _RANK_ACCURACY
                ).alias(metric)
                for metric in _APPROX_METRICS
            ),
        )
    )
    columns_by_metric = {
        metric: {"n_values": F.col(f"{metric}_count")}
        | {name: F.expr(f"{metric}[{index}]") for index, name in enumerate(TAILS)}
        for metric in _APPROX_METRICS
    }
    cohort = decode(POVERTY_FLAG, COHORT_NAMES).alias("underserved")
    percentiles = sketches.select(
        "state_fips", cohort, explode_entries("metric", columns_by_metric)
    )
    return percentiles.filter("n_values > 0")


def compute_code_frequencies(
    loans: DataFrame, columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Compute the count and share of all loans for each code in each column, including null."""
    codes = loans.selectExpr(*(f"bigint({name}) AS {name}" for name in columns))
    return (
        codes.unpivot([], list(columns), "column_name", "code")
        .groupBy("column_name", "code")
        .agg(F.count("*").alias("loans"))
        .withColumn("share", F.try_divide(F.col("loans"), F.lit(loans.count())))
    )
