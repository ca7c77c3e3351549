"""Decomposition of rate gaps between borrower groups, following Blinder (1973) and Oaxaca (1973).

The largest group of each trait is its base group. The rate is regressed on the credit features
within that group, and each coefficient is multiplied by a group's mean difference from the base.
One pass computes the sums for all traits, and only the base groups are collected to the driver.
"""

from math import comb

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tractlens.domain import POVERTY_FLAG
from tractlens.errors import FitError
from tractlens.models.rate_regression import MIN_CASES
from tractlens.models.terms import CREDIT_FEATURES, TARGET, select_complete_cases
from tractlens.operators.least_squares import Moments, product_sums
from tractlens.schemas import BORROWER_CODES
from tractlens.sources.workspace import create_literal_table, materialize

TRAITS = (*BORROWER_CODES, POVERTY_FLAG)

# Output columns for the part of the gap explained by each credit feature.
_COMPONENT_COLUMNS = ("by_income", "by_ltv", "by_dti", "by_enterprise")
_VARIABLES = (*CREDIT_FEATURES, TARGET)


def decompose_rate_gaps(loans: DataFrame) -> DataFrame:
    """Split the ``rate_gap`` per ``trait`` and ``code`` into explained and ``unexplained`` parts.

    Ties for the base group are broken by the lowest code. If the regression cannot be fitted on a
    base group, the explained and unexplained components for that trait are null.
    """
    cases = select_complete_cases(loans, CREDIT_FEATURES)
    totals = (F.sum(F.col("sums")[i]) for i in range(comb(len(_VARIABLES) + 2, 2)))
    group_sums = materialize(
        cases.groupBy(*TRAITS)
        .agg(product_sums(cases, _VARIABLES).alias("sums"))
        .unpivot("sums", list(TRAITS), "trait", "code")
        .filter("code IS NOT NULL")
        .groupBy("trait", "code")
        .agg(F.array(*totals).alias("sums"))
    )
    base_groups = group_sums.groupBy("trait").agg(
        F.expr("min(struct(-sums[0], code, sums)) AS base")
    )
    base_fits = create_literal_table(
        loans.sparkSession,
        [(trait, *_fit_base_group(base)) for trait, base in base_groups.collect()],
        "trait string, base_code int, means array<double>, slopes array<double>",
    )

    indices = range(len(_VARIABLES))
    *differences, gap = (f"(sums[{i + 1}] / sums[0] - means[{i}])" for i in indices)
    components = (
        f"slopes[{i}] * {differences[i]} AS {name}"
        for i, name in enumerate(_COMPONENT_COLUMNS)
    )
    return group_sums.join(base_fits, "trait").selectExpr(
        "trait",
        "code",
        "base_code",
        "bigint(sums[0]) AS n_cases",
        f"{gap} AS rate_gap",
        *components,
        f"rate_gap - {' - '.join(_COMPONENT_COLUMNS)} AS unexplained",
    )


def _fit_base_group(base: Row) -> tuple[int, list[float], list[float] | None]:
    moments = Moments.from_sums(_VARIABLES, base.sums)
    try:
        fit = moments.fit(CREDIT_FEATURES, TARGET, MIN_CASES - len(_VARIABLES))
    except FitError:
        return base.code, moments.means.tolist(), None
    return base.code, moments.means.tolist(), fit.coefficients[1:].tolist()
