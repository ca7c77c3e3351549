"""DuckDB SQL equivalents of the row-level views, excluding generated surrogate keys."""

from tractlens.plans.shared_sql import (
    BORROWER_CODES,
    COHORT,
    ENTERPRISE_NAME,
    HAS_TRACT,
    IN_AREA,
    LOAN_EXTRACT,
    MEASURES,
    REGIONS,
    RELEASE_CELLS,
    RESOLVED_LOANS,
    TRACT_ATTRIBUTES,
    TRACT_KEY,
)

_LOAN_KEY = "enterprise, record_num_sf_ctf"

LOAN_TERMS = f"SELECT {LOAN_EXTRACT} FROM loan_records"

METRO_LOANS = f"SELECT * FROM loan_records WHERE {IN_AREA}"

UNDERSERVED_LOANS = "SELECT * FROM loan_records WHERE area_concentrated_poverty = 1"

FULLY_REPORTED_LOANS = "SELECT * FROM loan_records WHERE COLUMNS(*) IS NOT NULL"

DELINQUENCY_OF_TYPES = (
    "SELECT * FROM wh_delinquency WHERE delinquency_type IN ('30_89', '90_plus')"
)

CHARTABLE_DELINQUENCY = """
SELECT * FROM wh_delinquency WHERE year_month IS NOT NULL AND delinquency_rate IS NOT NULL
"""

FIRST_LOANS = "SELECT * FROM wh_loans ORDER BY loan_id LIMIT 5"

LOANS_OF_BOTH_YEARS = f"""
SELECT 'present' AS load_year, record_num_sf_ctf, {MEASURES} FROM loan_records
UNION ALL BY NAME SELECT 'earlier' AS load_year, loan_id, {MEASURES} FROM wh_loans
"""

BORROWER_CODES_OF_BOTH_YEARS = f"""
SELECT {BORROWER_CODES} FROM loan_records UNION SELECT {BORROWER_CODES} FROM wh_borrowers
"""

LOANS_WITH_TRACTS = """
SELECT loan_id, rate_orig, ltv, county_id, tract_2020, area_concentrated_poverty
FROM wh_loans JOIN wh_tracts USING (tract_id)
"""

LOANS_WITH_DIMENSIONS = f"""
SELECT loan_id, {TRACT_KEY}, county_name, cbsa_metro_code, {BORROWER_CODES}, {MEASURES}
FROM wh_loans JOIN wh_borrowers USING (borrower_id) JOIN wh_metros USING (cbsa_id)
JOIN wh_tracts USING (tract_id) JOIN wh_counties USING (county_id)
"""

TRACTS_WITH_COUNTIES = f"""
SELECT tract_id, {TRACT_KEY}, county_name, {TRACT_ATTRIBUTES}
FROM wh_tracts LEFT JOIN wh_counties USING (county_id)
"""

LOANS_WITH_ENTERPRISE_IDS = f"SELECT {_LOAN_KEY}, enterprise_id FROM {RESOLVED_LOANS}"

LOANS_WITH_STORED_TRACT_ATTRIBUTES = f"""
SELECT {_LOAN_KEY}, {TRACT_KEY}, {TRACT_ATTRIBUTES}
FROM ({LOAN_TERMS}) LEFT JOIN ({TRACTS_WITH_COUNTIES}) USING ({TRACT_KEY})
"""

LOANS_WITH_BORROWER_IDS = f"SELECT {_LOAN_KEY}, borrower_id FROM {RESOLVED_LOANS}"

TRACT_KEYS = f"SELECT DISTINCT {TRACT_KEY} FROM loan_records WHERE {HAS_TRACT}"

LABELLED_LOANS = f"""
SELECT {_LOAN_KEY}, {ENTERPRISE_NAME} AS enterprise_name, {COHORT} AS underserved FROM loan_records
"""

AMOUNTS_IN_THOUSANDS = f"""
SELECT {_LOAN_KEY}, income_annual / 1000 AS income_k, upb_orig / 1000 AS upb_k FROM loan_records
"""

NATIONAL_COUNTY_CODES = """
SELECT state_fips, county_fips, state_fips * 1000 + county_fips AS fips FROM county_list
"""

RELEASE_REGIONS = f"""
SELECT delinquency_type, region_type, state_abbr, region_name, fips_code FROM {REGIONS}
"""

BARE_REGION_CODES = f"""
SELECT delinquency_type, fips_code, replace(fips_code, chr(39), '') AS bare_code FROM {REGIONS}
"""

REGION_NUMBERS = f"""
SELECT delinquency_type, fips_code,
       nullif(TRY_CAST(replace(fips_code, chr(39), '') AS DOUBLE), 'NaN') AS fips
FROM {REGIONS}
"""

REGION_COUNTIES = (
    f"SELECT delinquency_type, fips_code, state_fips, county_fips FROM {REGIONS}"
)

REGIONS_WITH_LOANS = (
    f"{REGION_COUNTIES} SEMI JOIN loan_records USING (state_fips, county_fips)"
)

MONTHLY_REGION_RATES = f"""
SELECT fips_code, region_name, year_month, cell AS delinquency_rate, delinquency_type
FROM {RELEASE_CELLS}
"""

TYPED_REGION_RATES = f"""
SELECT fips_code, CASE WHEN length(region_name) <= 100 THEN region_name END AS county_name,
       year_month, delinquency_rate, delinquency_type,
       nullif(concat_ws(',',
           CASE WHEN length(region_name) > 100 THEN 'county_name' END,
           CASE WHEN cell IS NOT NULL AND delinquency_rate IS NULL THEN 'delinquency_rate' END
       ), '') AS bad_columns
FROM {RELEASE_CELLS}
"""
