"""DuckDB SQL for the disparity metrics. The bootstrap and the sketches have no SQL equivalent."""

from tractlens.plans.shared_sql import (
    BORROWER_CODES,
    COMPLETE_CASES,
    FEATURES,
    IN_AREA,
    RELEASE_CELLS,
    county_metrics_sql,
    county_profiles_sql,
    least_squares_sql,
    stars,
    loan_term_ttests_sql,
    ttest_sql,
    two_sided_p_value_sql,
)

_PROFILES = county_profiles_sql("loan_records")
_PREDICTORS = ("pct_underserved", "avg_rate", "avg_ltv", "avg_dti", "avg_income")
_COUNTY_CORRELATION = "nullif(corr(pct_underserved, avg_90_delinq), 'NaN')"


def _quartiles_sql(column: str) -> str:
    return ", ".join(
        f"quantile_cont({column}::DOUBLE, 0.{q}) AS p{q}" for q in (25, 50, 75)
    )


DISPARITY_STUDY = f"""
WITH area AS (FROM loan_records WHERE {IN_AREA}),
fit AS (FROM {least_squares_sql(f"{COMPLETE_CASES} WHERE {IN_AREA}", FEATURES, "rate_orig")} WHERE i = 4)
SELECT count(*) AS total_loans,
       count(*) FILTER (area_concentrated_poverty = 1) AS underserved_loans,
       100 * underserved_loans / total_loans AS underserved_pct,
       avg(rate_orig) FILTER (area_concentrated_poverty = 1)
           - avg(rate_orig) FILTER (area_concentrated_poverty = 0) AS rate_gap,
       (SELECT n FROM fit) AS n_cases, (SELECT coefficient FROM fit) AS underserved_coef,
       (SELECT 1 - sse / nullif(sst, 0) FROM fit) AS r2,
       (SELECT {_COUNTY_CORRELATION} FROM {county_profiles_sql("area")}) AS county_r
FROM area
"""

_TEST_COLUMNS = f"""n1 AS n_underserved, n0 AS n_other, sum1 / (10000 * n1) AS mean_underserved,
    sum0 / (10000 * n0) AS mean_other, difference, t_stat, p_value, {stars("'ns'")} AS stars"""

TWO_SAMPLE_TTEST = (
    f"SELECT metric, {_TEST_COLUMNS} FROM {loan_term_ttests_sql('loan_records')}"
)

NOT_AVAILABLE_IMPACT = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, '{handling}' AS codes, {_TEST_COLUMNS} FROM {ttest_sql(source, metric)}"
    for metric, sentinel in (("ltv", 999), ("dti_cat", 99), ("income_annual", 9999999))
    for handling, source in (
        ("counted", "loan_records"),
        ("excluded", f"(FROM loan_records WHERE {metric} <> {sentinel})"),
    )
)

TTEST_BY_COUNTY = f"""
SELECT state_fips, county_fips, n1 AS n_underserved, n0 AS n_other, difference AS rate_gap,
       t_stat, p_value
FROM {ttest_sql("loan_records", "rate_orig", "state_fips, county_fips,")}
WHERE state_fips IS NOT NULL AND county_fips IS NOT NULL AND n1 > 0 AND n0 > 0
"""

SIGNIFICANT_COUNTY_GAPS = f"""
SELECT * EXCLUDE (tests) FROM (
    SELECT *, row_number() OVER (ORDER BY p_value, state_fips, county_fips) AS p_rank,
           count(*) OVER () AS tests
    FROM ({TTEST_BY_COUNTY}) WHERE p_value IS NOT NULL
)
QUALIFY min(p_value * tests / p_rank) OVER (ORDER BY p_rank DESC) <= 0.05
"""

RATE_BY_MINORITY_BAND = f"""
SELECT least(floor(tract_minority_pct)::INT // 10 * 10, 90) AS band_low, count(*) AS loans,
       avg(rate_orig) AS avg_rate, {_quartiles_sql("rate_orig")}
FROM loan_records WHERE rate_orig IS NOT NULL AND tract_minority_pct BETWEEN 0 AND 100 GROUP BY ALL
"""

TERMS_BY_DEMOGRAPHIC = " UNION ALL ".join(
    f"""SELECT '{trait}' AS trait, {trait} AS code, '{metric}' AS metric, count(*) AS loans,
               avg({metric}) AS mean_value, {_quartiles_sql(metric)}
        FROM loan_records WHERE {metric} IS NOT NULL GROUP BY {trait}"""
    for trait in BORROWER_CODES.split(", ")
    for metric in ("ltv", "dti_cat")
)

COUNTY_PROFILE = f"""
SELECT county_id, county_name, {", ".join(_PREDICTORS)}, total_loans, avg_90_delinq,
       pct_underserved * 100 AS scatter_x, total_loans / 50 AS scatter_size
FROM {_PROFILES}
"""

COUNTY_SCATTER = f"""
SELECT county_id, county_name, scatter_x, avg_90_delinq AS scatter_y, scatter_size
FROM ({COUNTY_PROFILE})
"""

PEARSON_TEST = f"""
WITH points AS (
    SELECT count(*) AS n_counties, if(n_counties >= 3, {_COUNTY_CORRELATION}, NULL) AS r FROM {_PROFILES}
), tested AS (
    SELECT *, CASE WHEN abs(r) < 1 THEN r * sqrt((n_counties - 2) / (1 - r * r)) END AS t
    FROM points
)
SELECT n_counties, r, if(abs(r) >= 1, 0, {two_sided_p_value_sql("t", "n_counties - 2", 1e-300)}) AS p_value
FROM tested
"""

_SINGLE_PREDICTORS = " UNION ALL ".join(
    f"""SELECT {i} AS i, '{name}' AS predictor, nullif(corr({name}, avg_90_delinq), 'NaN') AS r,
               stddev_pop({name}) / nullif(stddev_pop(avg_90_delinq), 0) AS spread FROM profiles"""
    for i, name in enumerate(_PREDICTORS, 1)
)

DELINQUENCY_PREDICTORS = f"""
WITH profiles AS (FROM {_PROFILES})
SELECT predictor, r, coefficient * spread AS std_coefficient,
       CASE WHEN std_coefficient IS NOT NULL
            THEN row_number() OVER (ORDER BY abs(std_coefficient) DESC, i)::INT
       END AS importance_rank
FROM ({_SINGLE_PREDICTORS})
LEFT JOIN {least_squares_sql("profiles", _PREDICTORS, "avg_90_delinq")} USING (i)
"""

PRIORITY_COUNTIES = f"""
SELECT county_id, county_name, pct_underserved, avg_90_delinq, underserved_loans
FROM {county_metrics_sql("loan_records")}
QUALIFY pct_underserved > median(pct_underserved) OVER ()
    AND avg_90_delinq > median(avg_90_delinq) OVER ()
"""

DELINQUENCY_BY_UNDERSERVED = """
WITH shares AS (
    SELECT state_fips, county_fips, sum(area_concentrated_poverty) AS poor, count(*) AS flagged,
           if(poor * sum(flagged) OVER () > flagged * sum(poor) OVER (), 'high', 'low')
               AS county_group
    FROM loan_records WHERE area_concentrated_poverty IN (0, 1) GROUP BY state_fips, county_fips
)
SELECT county_group, delinquency_type, year_month, count(DISTINCT county_id) AS counties,
       avg(delinquency_rate) AS avg_delinquency
FROM shares JOIN wh_counties USING (state_fips, county_fips) JOIN wh_delinquency USING (county_id)
WHERE delinquency_type IN ('30_89', '90_plus')
  AND year_month IS NOT NULL AND delinquency_rate IS NOT NULL
GROUP BY ALL
"""

MATCHED_LOAN_RATES = """
WITH cases AS MATERIALIZED (
    SELECT *, row_number() OVER () AS case_no FROM loan_records
    WHERE state_fips + county_fips IS NOT NULL
      AND rate_orig + income_annual + ltv + dti_cat IS NOT NULL
), nearest AS (
    SELECT a.case_no, b.rate_orig AS rate,
           abs(a.income_annual::DECIMAL(20, 2) - b.income_annual) * 0.001
               + abs(a.ltv - b.ltv) + abs(a.dti_cat::BIGINT - b.dti_cat) AS distance
    FROM cases a JOIN cases b USING (state_fips, county_fips, enterprise)
    WHERE a.area_concentrated_poverty = 1 AND b.area_concentrated_poverty = 0
    QUALIFY distance = min(distance) OVER (PARTITION BY a.case_no)
)
SELECT enterprise, record_num_sf_ctf, state_fips, county_fips, rate_orig, count(rate) AS n_matches,
       min(distance)::DECIMAL(20, 5) AS match_distance, avg(rate) AS matched_rate
FROM cases LEFT JOIN nearest USING (case_no) WHERE area_concentrated_poverty = 1
GROUP BY case_no, enterprise, record_num_sf_ctf, state_fips, county_fips, rate_orig
"""

_INTEREST = (
    "term_orig * upb_orig::DOUBLE * {0} / (1 - (1 + {0}) ** (-term_orig)) - upb_orig"
)

LIFETIME_INTEREST_GAP = f"""
WITH cases AS (
    SELECT *, avg(rate_orig) FILTER (area_concentrated_poverty = 0)
                  OVER (PARTITION BY state_fips, county_fips, term_orig) AS benchmark
    FROM loan_records
    WHERE state_fips + county_fips IS NOT NULL AND upb_orig > 0 AND rate_orig > 0 AND term_orig > 0
)
SELECT state_fips, county_fips, count(*) AS underserved_loans, count(benchmark) AS compared_loans,
       sum({_INTEREST.format("rate_orig / 1200")}) FILTER (benchmark > 0) AS interest_total,
       sum({_INTEREST.format("benchmark / 1200")}) AS benchmark_total,
       if(abs(interest_total - benchmark_total) < 1e-6, 0, interest_total - benchmark_total)
           AS extra_interest
FROM cases WHERE area_concentrated_poverty = 1 GROUP BY state_fips, county_fips
"""

BORROWER_SEGREGATION = """
WITH placed AS (
    SELECT cbsa_metro_code, race1_borr, [state_fips, county_fips, tract_2020] AS tract
    FROM loan_records
    WHERE cbsa_metro_code <> 99999
      AND state_fips + county_fips + tract_2020 + race1_borr IS NOT NULL
), cells AS (
    SELECT cbsa_metro_code, race, count(*) FILTER (race1_borr = race) AS g, count(*) - g AS o,
           (sum(g) OVER area)::BIGINT AS loans, (sum(o) OVER area)::BIGINT AS other_loans
    FROM placed
    JOIN (SELECT DISTINCT cbsa_metro_code, race1_borr AS race FROM placed) USING (cbsa_metro_code)
    GROUP BY cbsa_metro_code, race, tract WINDOW area AS (PARTITION BY cbsa_metro_code, race)
)
SELECT cbsa_metro_code, race AS race1_borr, loans, other_loans, count(*) AS tracts,
       sum(abs(g / loans - o / nullif(other_loans, 0))) / 2 AS dissimilarity,
       sum(g / loans * g / (g + o)) AS isolation
FROM cells GROUP BY ALL
"""

_FINANCES = ("income_annual", "ltv", "dti_cat", "enterprise")
_BASE_CASES = "(FROM cases SEMI JOIN bases USING (trait, code))"

RATE_GAP_DECOMPOSITION = f"""
WITH cases AS MATERIALIZED (
    FROM loan_records UNPIVOT (code FOR trait IN ({BORROWER_CODES}, area_concentrated_poverty))
    WHERE rate_orig + {" + ".join(_FINANCES)} IS NOT NULL
), means AS (
    SELECT trait, code, count(*) AS n, avg(rate_orig) AS rate, avg(income_annual) AS income,
           avg(ltv) AS ltv, avg(dti_cat) AS dti, avg(enterprise) AS enterprise
    FROM cases GROUP BY trait, code
), bases AS (
    FROM means QUALIFY row_number() OVER (PARTITION BY trait ORDER BY n DESC, code) = 1
), fits AS (
    SELECT grp AS trait, list(coefficient ORDER BY i) AS slopes
    FROM {least_squares_sql(_BASE_CASES, _FINANCES, "rate_orig", "trait")}
    WHERE i > 0 AND n >= 10 GROUP BY grp
)
SELECT trait, own.code, base.code AS base_code, own.n AS n_cases, own.rate - base.rate AS rate_gap,
       slopes[1] * (own.income - base.income) AS by_income,
       slopes[2] * (own.ltv - base.ltv) AS by_ltv, slopes[3] * (own.dti - base.dti) AS by_dti,
       slopes[4] * (own.enterprise - base.enterprise) AS by_enterprise,
       rate_gap - by_income - by_ltv - by_dti - by_enterprise AS unexplained
FROM means own JOIN bases base USING (trait) LEFT JOIN fits USING (trait)
"""

DELINQUENCY_LEAD_LAG = f"""
WITH months AS MATERIALIZED (
    SELECT state_fips, county_fips, delinquency_type, year_month, max(cell) AS rate
    FROM {RELEASE_CELLS} WHERE isfinite(cell) AND state_fips IS NOT NULL GROUP BY ALL
), lags AS (
    SELECT state_fips, county_fips, unnest(range(25))::INT AS lag_months
    FROM months GROUP BY state_fips, county_fips HAVING count(DISTINCT delinquency_type) = 2
), pairs AS (
    SELECT state_fips, county_fips, early.rate AS x, late.rate AS y,
           date_diff('month', early.year_month, late.year_month)::INT AS lag_months
    FROM months early JOIN months late USING (state_fips, county_fips)
    WHERE early.delinquency_type = '30_89' AND late.delinquency_type = '90_plus'
)
SELECT *, r IS NOT NULL AND row_number() OVER (
           PARTITION BY state_fips, county_fips
           ORDER BY r DESC NULLS LAST, lag_months) = 1 AS is_best
FROM (SELECT state_fips, county_fips, lag_months, count(x) AS n_pairs,
             if(n_pairs >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1,
                round(corr(x, y), 12), NULL) AS r
      FROM lags LEFT JOIN pairs USING (state_fips, county_fips, lag_months)
      GROUP BY state_fips, county_fips, lag_months)
"""
