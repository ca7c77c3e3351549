"""DuckDB SQL for the expected contents of the published warehouses."""

from tractlens.plans.intake_sql import COPIED_FILES, LOAN_FILES_INGEST
from tractlens.plans.shared_sql import (
    BORROWER_CODES,
    FEATURES,
    HAS_TRACT,
    IN_AREA,
    RELEASE_CELLS,
    RESOLVED_LOANS,
    TRACT_ATTRIBUTES,
    TRACT_KEY,
    least_squares_sql,
)

METRO_WAREHOUSE_BUILD = f"""
WITH loaded AS (FROM loan_records WHERE {IN_AREA} AND {HAS_TRACT} AND enterprise IN (1, 2))
SELECT 'fact_loans' AS table_name, count(*) AS row_count,
       sum(upb_orig)::DECIMAL(26, 2) AS upb_total FROM loaded
UNION ALL SELECT 'dim_state', 1, NULL
UNION ALL SELECT 'dim_cbsa', 1, NULL
UNION ALL SELECT 'dim_enterprise', 2, NULL
UNION ALL SELECT 'dim_county', count(DISTINCT county_fips), NULL FROM loaded
UNION ALL SELECT 'dim_tract', count(DISTINCT (county_fips, tract_2020)), NULL FROM loaded
UNION ALL SELECT 'dim_borrower', count(DISTINCT ({BORROWER_CODES})), NULL FROM loaded
UNION ALL SELECT 'fact_delinquency', count(*), NULL
          FROM {RELEASE_CELLS} SEMI JOIN loaded USING (state_fips, county_fips)
"""

METRO_END_TO_END = f"""
WITH loaded AS (
    FROM loan_records WHERE {IN_AREA} AND {HAS_TRACT} AND enterprise IN (1, 2)
), tracts AS (
    FROM (SELECT {TRACT_KEY}, {TRACT_ATTRIBUTES}, count(*) AS n FROM loaded GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY {TRACT_KEY} ORDER BY n DESC, {TRACT_ATTRIBUTES}) = 1
), flat AS MATERIALIZED (
    SELECT *, rate_orig + {" + ".join(FEATURES)} IS NOT NULL AS is_case,
           [1, {", ".join(f"coalesce({name}, 0)::DOUBLE" for name in FEATURES)}] AS terms
    FROM (SELECT * EXCLUDE ({TRACT_ATTRIBUTES}) FROM loaded) JOIN tracts USING ({TRACT_KEY})
), fit AS (
    SELECT list(coefficient ORDER BY i) AS coefficients
    FROM {least_squares_sql("(FROM flat WHERE is_case)", FEATURES, "rate_orig")}
), late AS (
    SELECT state_fips, county_fips, avg(delinquency_rate) AS late_rate
    FROM {RELEASE_CELLS} WHERE delinquency_type = '90_plus' GROUP BY ALL
)
SELECT county_fips, count(*) AS loans, count(DISTINCT tract_2020) AS tracts,
       avg(area_concentrated_poverty) FILTER (area_concentrated_poverty IN (0, 1))
           AS pct_underserved,
       avg(rate_orig) AS avg_rate, max(late_rate) AS avg_90_delinq,
       avg(list_dot_product(terms, coefficients)) FILTER (is_case) AS expected_rate
FROM flat LEFT JOIN late USING (state_fips, county_fips), fit GROUP BY county_fips
"""

NATIONAL_WAREHOUSE_BUILD = f"""
WITH loaded AS (
    FROM loan_records
    WHERE {HAS_TRACT} AND enterprise IN (1, 2)
      AND state_fips IN (SELECT state_fips FROM county_list)
      AND cbsa_metro_code IN (SELECT cbsa_metro_code FROM wh_metros)
), months AS (
    SELECT state_fips, count(*) AS cells
    FROM {RELEASE_CELLS} SEMI JOIN loaded USING (state_fips, county_fips) GROUP BY ALL
)
SELECT state_fips, count(DISTINCT county_fips) AS counties,
       count(DISTINCT (county_fips, tract_2020)) AS tracts,
       count(DISTINCT ({BORROWER_CODES})) AS borrowers, count(*) AS loans,
       sum(upb_orig)::DECIMAL(26, 2) AS upb_total, coalesce(max(cells), 0) AS delinquency_rows
FROM loaded LEFT JOIN months USING (state_fips) GROUP BY state_fips
"""

WAREHOUSE_FROM_DELIVERY = f"""
WITH loaded AS MATERIALIZED (
    FROM ({LOAN_FILES_INGEST})
    WHERE {HAS_TRACT} AND enterprise IN (1, 2)
      AND state_fips IN (SELECT state_fips FROM county_list)
      AND file_name IN (SELECT original_file FROM ({COPIED_FILES}))
), months AS (
    SELECT cbsa_metro_code, count(*) AS cells
    FROM (SELECT DISTINCT cbsa_metro_code, state_fips, county_fips FROM loaded)
    JOIN {RELEASE_CELLS} USING (state_fips, county_fips) GROUP BY ALL
)
SELECT cbsa_metro_code, count(line_no) AS loans,
       count(DISTINCT (state_fips, county_fips)) FILTER (line_no > 0) AS counties,
       count(DISTINCT ({TRACT_KEY})) FILTER (line_no > 0) AS tracts,
       count(DISTINCT ({BORROWER_CODES})) FILTER (line_no > 0) AS borrowers,
       sum(upb_orig)::DECIMAL(26, 2) AS upb_total, coalesce(max(cells), 0) AS delinquency_rows
FROM (SELECT DISTINCT cbsa_metro_code FROM wh_metros)
LEFT JOIN loaded USING (cbsa_metro_code) LEFT JOIN months USING (cbsa_metro_code)
GROUP BY cbsa_metro_code
"""

WAREHOUSE_ANNUAL_LOAD = f"""
WITH added AS (
    SELECT state_fips, county_fips, count(*) AS loans, sum(upb_orig) AS upb,
           count(DISTINCT tract_2020) FILTER (tract_id IS NULL) AS tracts,
           count(*) FILTER (borrower_id IS NULL) AS with_new_borrower
    FROM {RESOLVED_LOANS} WHERE {HAS_TRACT} AND cbsa_id + enterprise_id IS NOT NULL GROUP BY ALL
), stored AS (
    SELECT state_fips, county_fips, county_id, county_name, count(DISTINCT tract_id) AS tracts,
           count(loan_id) AS loans, sum(upb_orig) AS upb
    FROM wh_counties LEFT JOIN wh_tracts USING (county_id) LEFT JOIN wh_loans USING (tract_id)
    GROUP BY ALL
)
SELECT state_fips, county_fips, county_id AS stored_county_id,
       CASE WHEN county_id IS NOT NULL THEN stored.county_name
            WHEN length(listed.county_name) <= 100 THEN listed.county_name END AS county_name,
       coalesce(stored.tracts, 0) AS tracts_before, coalesce(added.tracts, 0) AS tracts_added,
       coalesce(stored.loans, 0) AS loans_before, coalesce(added.loans, 0) AS loans_added,
       coalesce(with_new_borrower, 0) AS new_borrower_loans,
       coalesce(stored.upb + added.upb, stored.upb, added.upb)::DECIMAL(26, 2) AS upb_total
FROM stored FULL JOIN added USING (state_fips, county_fips)
LEFT JOIN county_list listed USING (state_fips, county_fips)
"""

WAREHOUSE_PUBLISH = """
WITH metros AS (FROM wh_metros WHERE length(cbsa_metro_name) <= 200),
counties AS (FROM wh_counties WHERE county_name IS NULL OR length(county_name) <= 100),
borrowers AS (FROM wh_borrowers),
tracts AS (FROM wh_tracts SEMI JOIN counties USING (county_id)),
loans AS (
    FROM wh_loans SEMI JOIN borrowers USING (borrower_id) SEMI JOIN tracts USING (tract_id)
    SEMI JOIN metros USING (cbsa_id) WHERE enterprise_id IN (1, 2)
), delinquency AS (
    FROM wh_delinquency SEMI JOIN counties USING (county_id)
    WHERE year_month IS NOT NULL AND (delinquency_type IS NULL OR length(delinquency_type) <= 20)
)
""" + " UNION ALL ".join(
    f"""SELECT *, rows_in - rows_published AS rows_quarantined FROM (
        SELECT 'wh_{name}' AS table_name, (SELECT count(*) FROM wh_{name}) AS rows_in,
               (SELECT count(*) FROM {name}) AS rows_published)"""
    for name in ("metros", "counties", "borrowers", "tracts", "loans", "delinquency")
)
