"""Feature definitions and complete-case selection for the rate models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.domain import NO_METRO, POVERTY_FLAG
from tractlens.operators.filters import all_present
from tractlens.operators.least_squares import as_variable

# Features in model order, with their report titles. Categorical codes are treated as numeric.
FEATURE_TITLES = {
    "income_k": "Income ($K)",
    "ltv": "LTV",
    "dti_cat": "DTI",
    "area_concentrated_poverty": "Underserved Tract",
    "tract_minority_pct": "Minority %",
    "tract_income_ratio": "Income Ratio",
    "enterprise": "Enterprise",
}
FEATURES = tuple(FEATURE_TITLES)
INTERCEPT = "Intercept"
MODEL_TERMS = (INTERCEPT, *FEATURE_TITLES.values())

# Non-geographic features, which describe the borrower and the loan purchaser.
CREDIT_FEATURES = ("income_k", "ltv", "dti_cat", "enterprise")

# The interest rate as a double.
TARGET = "rate"

# Index of the underserved flag's coefficient. The intercept is at index 0.
UNDERSERVED_TERM_INDEX = 1 + FEATURES.index(POVERTY_FLAG)


def get_input_columns(features: Sequence[str] = FEATURES) -> list[str]:
    """Return the source column names for the rate and the features."""
    return [
        "rate_orig",
        *("income_annual" if name == "income_k" else name for name in features),
    ]


def select_complete_cases(
    loans: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select loans with a non-null rate and features, cast to double with income in thousands.

    ``rate_orig`` and ``enterprise``, which is also part of the loan key, keep their original types.
    """
    cast_cols = [name for name in features if name not in ("income_k", "enterprise")]
    return loans.filter(all_present(*get_input_columns(features))).select(
        *(name for name in loans.columns if name not in cast_cols),
        *(as_variable(loans, name, name) for name in cast_cols),
        as_variable(loans, "income_annual", "income_k", shift=3),
        as_variable(loans, "rate_orig", TARGET),
    )


def select_metro_cases(loans: DataFrame) -> DataFrame:
    """Select the complete cases located in a metro area."""
    return select_complete_cases(loans.filter(F.col("cbsa_metro_code") != NO_METRO))


def rank_by_magnitude(coefficients: Sequence[float]) -> list[int]:
    """Rank coefficients by descending absolute value, starting at 1. Ties keep their order."""
    order = sorted(
        range(len(coefficients)), key=lambda index: -abs(coefficients[index])
    )
    return [order.index(index) + 1 for index in range(len(coefficients))]
