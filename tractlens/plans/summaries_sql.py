"""DuckDB SQL equivalents of the summary queries."""

from tractlens.plans.dashboard_sql import DELINQUENCY_HEATMAP
from tractlens.plans.disparities_sql import TTEST_BY_COUNTY
from tractlens.plans.shared_sql import (
    RELEASE_CELLS,
    cohort_histogram_sql,
    county_metrics_sql,
    rounded_mean_sql,
    stars,
)
from tractlens.schemas import INPUT_SCHEMAS

_TRACT = "county_fips || '|' || tract_2020"

TABLE_SHAPES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
               count(*)::INT AS column_count, string_agg(column_name, '|') AS column_names
        FROM (DESCRIBE {table})""" for table in INPUT_SCHEMAS
)

LOANS_PER_METRO = (
    "SELECT cbsa_metro_code, count(*) AS loans FROM loan_records GROUP BY ALL"
)

RATED_LOANS_PER_STATE = """
SELECT state_fips, count(rate_orig) AS rated_loans FROM loan_records GROUP BY ALL
"""

TRACT_NUMBERS = "SELECT DISTINCT tract_2020 FROM loan_records"

TRACTS_PER_STATE = f"""
SELECT state_fips, count(DISTINCT {_TRACT}) AS tracts FROM loan_records GROUP BY ALL
"""

UNDERSERVED_TRACTS_PER_STATE = f"""
SELECT state_fips,
       count(DISTINCT {_TRACT}) FILTER (area_concentrated_poverty = 1) AS underserved_tracts
FROM loan_records GROUP BY ALL
"""

UNDERSERVED_HEADLINE = """
SELECT count(*) AS total_loans,
       count(*) FILTER (area_concentrated_poverty = 1) AS underserved_loans,
       100 * underserved_loans / nullif(total_loans, 0) AS underserved_pct
FROM loan_records
"""

PURPOSE_SHARES = """
SELECT purpose_ctf, count(*) AS loans, loans / sum(loans) OVER () AS share
FROM loan_records GROUP BY purpose_ctf
"""

MEAN_RATE_PER_STATE = """
SELECT state_fips, enterprise, avg(rate_orig) AS avg_rate FROM loan_records GROUP BY ALL
"""

ROUNDED_STATE_MEANS = f"""
SELECT state_fips, count(*) AS loans, {rounded_mean_sql("rate_orig", 3)} AS avg_rate,
       {rounded_mean_sql("ltv", 2)} AS avg_ltv, {rounded_mean_sql("income_annual", 0)} AS avg_income
FROM loan_records GROUP BY ALL
"""

STATE_CARDS = f"""
SELECT state_fips, printf('%,d', loans) AS loans, printf('%.3f', avg_rate) AS avg_rate,
       printf('$%,d', avg_income::BIGINT) AS avg_income
FROM ({ROUNDED_STATE_MEANS})
"""

MEDIAN_RATE_PER_STATE = """
SELECT state_fips, median(rate_orig::DOUBLE) AS median_rate
FROM loan_records WHERE rate_orig IS NOT NULL GROUP BY ALL
"""

LTV_DISTRIBUTION = cohort_histogram_sql("ltv")

COUNTY_LENDING = """
SELECT state_fips, county_fips,
       count(*) FILTER (area_concentrated_poverty = 1) AS underserved_loans,
       count(*) FILTER (area_concentrated_poverty IN (0, 1)) AS flagged_loans,
       underserved_loans / nullif(flagged_loans, 0) AS pct_underserved, avg(rate_orig) AS avg_rate,
       avg(ltv) AS avg_ltv, avg(dti_cat) AS avg_dti, avg(income_annual) AS avg_income,
       count(rate_orig) AS total_loans
FROM loan_records GROUP BY state_fips, county_fips
"""

COUNTY_DELINQUENCY = """
SELECT county_id, avg(delinquency_rate) AS avg_90_delinq
FROM wh_delinquency WHERE delinquency_type = '90_plus' GROUP BY ALL
"""

COUNTY_LENDING_AND_DELINQUENCY = f"""
SELECT county_id, pct_underserved, avg_90_delinq FROM {county_metrics_sql("loan_records")}
"""

COUNTY_FACT_PAIRS = """
SELECT county_id, count(DISTINCT loan_id) AS loans, count(DISTINCT delinquency_id) AS months,
       count(*)::DECIMAL(38, 0) AS pairs
FROM wh_loans JOIN wh_tracts USING (tract_id) JOIN wh_counties USING (county_id)
JOIN wh_delinquency USING (county_id) WHERE delinquency_type = '90_plus' GROUP BY ALL
"""

POOREST_COUNTIES_FIRST = (
    f"SELECT state_fips, county_fips, avg_income FROM ({COUNTY_LENDING})"
)

DEAREST_COUNTIES_FIRST = (
    f"SELECT state_fips, county_fips, avg_rate FROM ({COUNTY_LENDING})"
)

WIDEST_RATE_GAPS_FIRST = (
    f"SELECT state_fips, county_fips, rate_gap FROM ({TTEST_BY_COUNTY})"
)

COUNTY_GAP_VERDICTS = f"""
SELECT state_fips, county_fips, {stars("'ns'")} AS stars_or_ns, {stars("''")} AS stars,
       CASE WHEN p_value < 0.05 THEN 'Yes ' || stars ELSE 'No' END AS significant,
       CASE WHEN p_value < 0.001 THEN 'Yes ***' ELSE 'No' END AS highly_significant
FROM ({TTEST_BY_COUNTY})
"""

RELEASE_COVERAGE = f"""
SELECT delinquency_type, year_month, count(cell) AS regions_reported
FROM {RELEASE_CELLS} GROUP BY ALL
"""

STORED_ROWS_PER_YEAR = """
SELECT year(year_month)::INT AS calendar_year, count(*) AS row_count
FROM wh_delinquency GROUP BY ALL
"""

DELINQUENCY_GRID = (
    f"PIVOT ({DELINQUENCY_HEATMAP}) ON calendar_year USING first(avg_rate)"
)
