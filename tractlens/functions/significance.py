"""Student's t p-values and significance labels for reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Significance stars for a p-value below each level, strictest first.
STAR_LEVELS = {0.001: "***", 0.01: "**", 0.05: "*"}
STRICTEST_LEVEL = {0.001: "***"}

# P-values below these thresholds are reported as zero.
TEST_P_FLOOR = 1e-300
REGRESSION_P_FLOOR = 1e-10

_MAX_WORKING_DEGREES = 1_000_000


def two_sided_p(t_stat: Column, dof: Column, floor: float = TEST_P_FLOOR) -> Column:
    """Return the two-sided p-value of a Student's t statistic, or null for null input.

    Uses the regularised incomplete beta function from Commons Math, which ships with Spark. Its
    argument loses precision close to 1. To avoid this, the complement is used for small ``t``, and
    very large degrees of freedom are capped while preserving the normal deviate (Hill, 1970).
    """
    half = F.lit(0.5)
    capped_dof = F.least(dof, F.lit(_MAX_WORKING_DEGREES))
    log_x = -F.log1p(F.try_divide(t_stat * t_stat, dof)) * (
        (dof - half) / (capped_dof - half)
    )
    central_prob = _incomplete_beta(-F.expm1(log_x), half, capped_dof * half)
    tail_prob = _incomplete_beta(F.exp(log_x), capped_dof * half, half)
    return (
        F.when(F.abs(t_stat) < 1, 1 - central_prob)
        .when(tail_prob < floor, 0.0)
        .otherwise(tail_prob)
    )


def stars(
    p_value: Column, otherwise: str | None, levels: Mapping = STAR_LEVELS
) -> Column:
    """Return significance stars, ``otherwise`` if not significant, or null for a null p-value."""
    cases = [F.when(p_value < level, marker) for level, marker in levels.items()]
    return F.coalesce(*cases, F.when(p_value.isNotNull(), F.lit(otherwise)))


def significance_label(p_value: Column, levels: Mapping = STAR_LEVELS) -> Column:
    """Return ``Yes`` with significance stars, or ``No`` if not significant or undefined."""
    return F.coalesce(
        F.concat(F.lit("Yes "), stars(p_value, None, levels)), F.lit("No")
    )


def _incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    beta_class = F.lit("org.apache.commons.math3.special.Beta")
    value = F.reflect(beta_class, F.lit("regularizedBeta"), x, a, b)
    return F.when(x.isNotNull(), value.cast("double"))
