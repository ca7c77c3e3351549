"""DuckDB SQL for staged dimension, fact and analysis tables, excluding generated surrogate keys."""

from tractlens.plans.shared_sql import (
    BORROWER_CODES,
    COHORT,
    ENTERPRISE_NAME,
    LOAN_EXTRACT,
    MEASURES,
    RELEASE_CELLS,
    RESOLVED_LOANS,
    TRACT_ATTRIBUTES,
    TRACT_KEY,
)

SEED_DIMENSIONS = """
SELECT 'dim_state' AS table_name, state_fips AS code,
       coalesce(min(state_name) FILTER (length(state_name) <= 50), 'State ' || state_fips) AS name
FROM county_list GROUP BY state_fips
UNION ALL
SELECT 'dim_cbsa', cbsa_metro_code,
       coalesce(min(cbsa_metro_name) FILTER (length(cbsa_metro_name) <= 200),
                'Metro area ' || cbsa_metro_code)
FROM wh_metros GROUP BY cbsa_metro_code
UNION ALL SELECT 'dim_enterprise', unnest([1, 2]), NULL
"""

BUILD_DIM_COUNTY = """
SELECT DISTINCT state_fips, county_fips,
       CASE WHEN length(county_name) <= 100 THEN county_name END AS county_name
FROM loan_records LEFT JOIN county_list USING (state_fips, county_fips)
WHERE state_fips IS NOT NULL AND county_fips IS NOT NULL
"""

BUILD_DIM_BORROWER = f"SELECT DISTINCT {BORROWER_CODES} FROM loan_records"

BUILD_DIM_TRACT = f"""
SELECT min(county_id) AS county_id, {TRACT_KEY}, {TRACT_ATTRIBUTES}
FROM loan_records LEFT JOIN wh_counties USING (state_fips, county_fips) GROUP BY ALL
"""

BUILD_FACT_LOANS = f"""
SELECT record_num_sf_ctf, borrower_id, tract_id, cbsa_id, enterprise_id, {MEASURES}
FROM {RESOLVED_LOANS}
"""

BUILD_FACT_DELINQUENCY = f"""
SELECT county_id, year_month, delinquency_rate, delinquency_type
FROM {RELEASE_CELLS} JOIN wh_counties USING (state_fips, county_fips)
"""

ENRICH_LOANS = f"""
SELECT {LOAN_EXTRACT}, {TRACT_ATTRIBUTES}, county_name, {ENTERPRISE_NAME} AS enterprise_name,
       {COHORT} AS underserved
FROM loan_records LEFT JOIN county_list USING (state_fips, county_fips)
"""

LABEL_DELINQUENCY = """
SELECT wh_delinquency.*, county_name FROM wh_delinquency LEFT JOIN wh_counties USING (county_id)
"""
