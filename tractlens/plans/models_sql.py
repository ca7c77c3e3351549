"""DuckDB SQL for the model inputs and least-squares results. Iterative fits are not covered."""

from tractlens.plans.shared_sql import (
    COMPLETE_CASES,
    FEATURES,
    HAS_TRACT,
    TERM_LABEL,
    TRACT_KEY,
    least_squares_sql,
    stars,
    two_sided_p_value_sql,
)

_CREDIT_FEATURES = ("income_annual / 1000", "ltv", "dti_cat", "enterprise")
_FIT = least_squares_sql(COMPLETE_CASES, FEATURES, "rate_orig")
_HIGH_RATE = "(rate_orig::DOUBLE > median(rate_orig::DOUBLE) OVER ())::INT"


def _prediction(fit_sql: str, features: tuple[str, ...]) -> str:
    feature_values = ", ".join(f"({name})::DOUBLE" for name in features)
    return f"list_dot_product([1, {feature_values}], (SELECT list(coefficient ORDER BY i) FROM {fit_sql}))"


DESIGN_MATRIX = f"""
SELECT enterprise, record_num_sf_ctf, income_annual::DOUBLE / 1000 AS income_k,
       {", ".join(f"c.{name}::DOUBLE AS {name}" for name in (*FEATURES[1:-1], "rate_orig"))},
       {_HIGH_RATE} AS high_rate
FROM {COMPLETE_CASES} c
"""

ABOVE_MEDIAN_LABEL = f"""
SELECT enterprise, record_num_sf_ctf, rate_orig, {_HIGH_RATE} AS high_rate FROM {COMPLETE_CASES}
"""

OLS_COEFFICIENTS = f"SELECT {TERM_LABEL} AS term, coefficient FROM {_FIT}"

OLS_INFERENCE = f"""
WITH terms AS (
    SELECT {TERM_LABEL} AS term, coefficient, sqrt(variance_factor * sse / (n - 8)) AS std_error,
           coefficient / std_error AS t_stat, n - 8 AS df
    FROM {_FIT}
)
SELECT *, {stars("''")} AS stars
FROM (SELECT * EXCLUDE (df), {two_sided_p_value_sql("t_stat", "df", 1e-10)} AS p_value FROM terms)
"""

OLS_RESIDUALS = f"""
SELECT *, rate_orig - fitted_rate AS residual FROM (
    SELECT enterprise, record_num_sf_ctf, rate_orig, {_prediction(_FIT, FEATURES)} AS fitted_rate
    FROM {COMPLETE_CASES})
"""

OLS_FIT_STATS = f"""
SELECT n AS n_cases, sse / (n - 8) AS residual_variance, 1 - sse / nullif(sst, 0) AS r2,
       1 - (1 - r2) * (n - 1) / (n - 8) AS adj_r2,
       1 - (1 - r2) * (n - 1) / (n - 9) AS adj_r2_reference
FROM {_FIT} WHERE i = 0
"""

GEOGRAPHIC_VARIANCE_EXPLAINED = f"""
SELECT *, r2_full - r2_credit AS r2_gain,
       (r2_gain / 3) / nullif((1 - r2_full) / (n_cases - 8), 0) AS f_stat
FROM (
    SELECT n AS n_cases,
        (SELECT 1 - sse / nullif(sst, 0)
         FROM {least_squares_sql(COMPLETE_CASES, _CREDIT_FEATURES, "rate_orig")} WHERE i = 0) AS r2_credit,
        1 - sse / nullif(sst, 0) AS r2_full
    FROM {_FIT} WHERE i = 0)
"""

OLS_BY_METRO = f"""
SELECT grp AS cbsa_metro_code, n AS n_cases,
       CASE WHEN n >= 10 AND sst > 0 THEN coefficient END AS underserved_coef,
       CASE WHEN underserved_coef IS NOT NULL THEN sqrt(variance_factor * sse / (n - 8)) END
           AS std_error,
       CASE WHEN underserved_coef IS NOT NULL THEN 1 - sse / sst END AS r2
FROM {least_squares_sql(COMPLETE_CASES, FEATURES, "rate_orig", "cbsa_metro_code")}
WHERE i = 4 AND grp <> 99999
"""

_VARIABLES = (*FEATURES, "rate_orig")
_DEVIATIONS = [f"d{index}" for index in range(len(_VARIABLES))]
_DEMEANED = ", ".join(
    f"{name} - avg({name}) OVER (PARTITION BY state_fips, county_fips) AS {deviation}"
    for name, deviation in zip(_VARIABLES, _DEVIATIONS)
)

WITHIN_COUNTY_RATE_EFFECT = f"""
WITH demeaned AS (
    SELECT state_fips, county_fips, {_DEMEANED}
    FROM {COMPLETE_CASES} WHERE state_fips IS NOT NULL AND county_fips IS NOT NULL
)
SELECT {TERM_LABEL} AS term, coefficient,
       sqrt(variance_factor * sse
            / (n - 7 - (SELECT count(DISTINCT (state_fips, county_fips)) FROM demeaned)))
           AS std_error
FROM {least_squares_sql("demeaned", _DEVIATIONS[:-1], _DEVIATIONS[-1])} WHERE i > 0
"""

OVERPRICED_TRACTS = f"""
WITH cases AS (
    FROM loan_records
    WHERE rate_orig IS NOT NULL AND income_annual IS NOT NULL AND ltv IS NOT NULL
      AND dti_cat IS NOT NULL
), scored AS (
    SELECT *, {_prediction(least_squares_sql("cases", _CREDIT_FEATURES, "rate_orig"), _CREDIT_FEATURES)}
        AS fitted
    FROM cases
)
SELECT {TRACT_KEY}, count(*) AS n_cases, avg(rate_orig - fitted) AS excess_rate,
       row_number() OVER (ORDER BY excess_rate DESC, {TRACT_KEY})::INT AS excess_rank
FROM scored WHERE {HAS_TRACT} GROUP BY {TRACT_KEY} HAVING n_cases >= 20 QUALIFY excess_rank <= 100
"""
