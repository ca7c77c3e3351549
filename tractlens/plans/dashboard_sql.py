"""DuckDB reference queries for the dashboard datasets."""

from tractlens.plans.models_sql import OLS_INFERENCE
from tractlens.plans.shared_sql import (
    COHORT,
    ENTERPRISE_NAME,
    cohort_histogram_sql,
    round_fraction_sql,
    rounded_mean_sql,
    loan_term_ttests_sql,
)

_NAMED_RATES = (
    "wh_delinquency JOIN wh_counties USING (county_id) WHERE county_name IS NOT NULL"
)

OVERVIEW_KPIS = """
SELECT count(*) AS total_loans, count(DISTINCT tract_2020) AS census_tracts,
       count(DISTINCT (state_fips, county_fips)) FILTER (county_name IS NOT NULL) AS counties,
       count(*) FILTER (area_concentrated_poverty = 1) AS underserved_loans,
       count(DISTINCT tract_2020) FILTER (area_concentrated_poverty = 1) AS underserved_tracts,
       100 * underserved_loans / nullif(total_loans, 0) AS underserved_pct
FROM loan_records LEFT JOIN county_list USING (state_fips, county_fips)
"""

LOAN_VOLUME_BY_COUNTY = """
SELECT state_fips, county_fips, county_name, count(*) AS loans
FROM loan_records JOIN county_list USING (state_fips, county_fips)
WHERE county_name IS NOT NULL GROUP BY ALL
"""

UNDERSERVED_SHARE = f"""
SELECT {COHORT} AS underserved, count(*) AS loans, loans / sum(loans) OVER () AS share
FROM loan_records WHERE area_concentrated_poverty IN (0, 1) GROUP BY underserved
"""

_MEAN_TEXTS = {
    term: f"printf('%.2f', {rounded_mean_sql(term, 2)})"
    for term in ("rate_orig", "ltv", "dti_cat")
} | {"income_annual": f"printf('$%,d', {rounded_mean_sql('income_annual', 0)}::BIGINT)"}

COHORT_MEANS = " UNION ALL ".join(
    f"""SELECT '{cohort}' AS underserved, '{term}' AS metric, avg({term}) AS mean_value,
               {label_sql} AS mean_text
        FROM loan_records WHERE {COHORT} = '{cohort}'"""
    for cohort in ("Underserved", "Non-Underserved")
    for term, label_sql in _MEAN_TEXTS.items()
)

RATE_DISTRIBUTION = cohort_histogram_sql("rate_orig")

TTEST_REPORT = f"""
SELECT CASE metric WHEN 'rate_orig' THEN 'Interest Rate (%)' WHEN 'ltv' THEN 'LTV Ratio (%)'
           WHEN 'dti_cat' THEN 'DTI Category' ELSE 'Borrower Income ($)' END AS metric,
       printf('%.2f', {round_fraction_sql("sum0", "10000 * n0", 2)}) AS mean_other,
       printf('%.2f', {round_fraction_sql("sum1", "10000 * n1", 2)}) AS mean_underserved,
       printf('%.3f', {round_fraction_sql("sum1 * n0 - sum0 * n1", "10000::HUGEINT * n1 * n0", 3)})
           AS difference,
       printf('%.3f', t_stat) AS t_stat, printf('%.2e', p_value) AS p_value,
       CASE WHEN tests.p_value < 0.001 THEN 'Yes ***' ELSE 'No' END AS significant
FROM {loan_term_ttests_sql("loan_records")} tests
"""

COUNTY_OPTIONS = f"""
SELECT county_name, row_number() OVER (ORDER BY county_name) AS sort_position
FROM {_NAMED_RATES} AND delinquency_type = '90_plus' GROUP BY county_name
"""

DELINQUENCY_SERIES = f"""
SELECT delinquency_id, county_name, delinquency_type, year_month, delinquency_rate
FROM {_NAMED_RATES} AND delinquency_type IN ('30_89', '90_plus')
    AND state_fips = 17 AND county_fips IN (31, 43, 197)
"""

DELINQUENCY_HEATMAP = f"""
SELECT county_id, county_name, year(year_month)::INT AS calendar_year,
       avg(delinquency_rate) AS avg_rate
FROM {_NAMED_RATES} AND delinquency_type = '90_plus'
    AND year_month IS NOT NULL AND delinquency_rate IS NOT NULL
GROUP BY ALL
"""

DELINQUENCY_TAB_BY_NAMES = f"""
WITH chosen AS (
    FROM {_NAMED_RATES} AND delinquency_type IN ('30_89', '90_plus') AND county_name IN (
        SELECT county_name FROM wh_counties
        QUALIFY state_fips = 17 AND county_fips IN (31, 43, 197)
             OR count(*) OVER (PARTITION BY county_name) > 1)
)
SELECT delinquency_type AS chart, county_name, delinquency_id, year_month,
       NULL::INT AS calendar_year, delinquency_rate::DOUBLE AS rate
FROM chosen
UNION ALL
SELECT 'heatmap', county_name, NULL, NULL, year(year_month)::INT, avg(delinquency_rate)
FROM chosen
WHERE delinquency_type = '90_plus' AND year_month IS NOT NULL AND delinquency_rate IS NOT NULL
GROUP BY county_name, year(year_month)
"""

REGRESSION_REPORT = f"""
SELECT term, round(coefficient, 5) AS coefficient, round(std_error, 5) AS std_error,
       round(t_stat, 3) AS t_stat, printf('%.2e', p_value) AS p_value,
       CASE WHEN stars <> '' THEN 'Yes ' || stars ELSE 'No' END AS significant
FROM ({OLS_INFERENCE}) WHERE term <> 'Intercept'
"""

ENTERPRISE_COMPARISON = f"""
SELECT {ENTERPRISE_NAME} AS enterprise_name, {COHORT} AS underserved, avg(rate_orig) AS avg_rate,
       avg(ltv) AS avg_ltv, avg(dti_cat) AS avg_dti, avg(income_annual) AS avg_income,
       count(rate_orig) AS rated_loans
FROM loan_records WHERE enterprise IN (1, 2) AND area_concentrated_poverty IN (0, 1) GROUP BY ALL
"""

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset, count(*) AS row_count FROM ({query})"
    for dataset, query in {
        "overview_kpis": OVERVIEW_KPIS,
        "loan_volume_by_county": LOAN_VOLUME_BY_COUNTY,
        "underserved_share": UNDERSERVED_SHARE,
        "cohort_means": COHORT_MEANS,
        "rate_distribution": RATE_DISTRIBUTION,
        "ttest_report": TTEST_REPORT,
        "county_options": COUNTY_OPTIONS,
        "delinquency_series": DELINQUENCY_SERIES,
        "delinquency_heatmap": DELINQUENCY_HEATMAP,
        "regression_report": REGRESSION_REPORT,
        "enterprise_comparison": ENTERPRISE_COMPARISON,
    }.items()
)
