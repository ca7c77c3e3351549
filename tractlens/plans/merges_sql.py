"""DuckDB SQL for the expected results of an initial merge, excluding generated surrogate keys."""

from tractlens.plans.shared_sql import (
    BORROWER_CODES,
    BORROWER_JOIN_CONDITION,
    TRACT_ATTRIBUTES,
    LATEST_CORRECTIONS,
)
from tractlens.plans.staging_sql import BUILD_FACT_DELINQUENCY

DIM_TRACT_UPSERT = f"""
WITH incoming AS (
    SELECT county_id, tract_2020, struct_pack({TRACT_ATTRIBUTES}) AS fresh
    FROM loan_records JOIN wh_counties USING (state_fips, county_fips)
    WHERE tract_2020 IS NOT NULL GROUP BY county_id, tract_2020, {TRACT_ATTRIBUTES}
    QUALIFY row_number() OVER (
        PARTITION BY county_id, tract_2020 ORDER BY count(*) DESC, {TRACT_ATTRIBUTES}) = 1
), held AS (
    SELECT county_id, tract_2020, tract_id, struct_pack({TRACT_ATTRIBUTES}) AS known FROM wh_tracts
)
SELECT county_id, tract_2020, tract_id AS stored_tract_id, unnest(coalesce(fresh, known)),
       CASE WHEN tract_id IS NULL THEN 'inserted' WHEN fresh IS NULL THEN 'kept'
            WHEN fresh IS NOT DISTINCT FROM known THEN 'unchanged' ELSE 'updated' END AS outcome
FROM held FULL JOIN incoming USING (county_id, tract_2020)
"""

DIM_BORROWER_UPSERT = f"""
SELECT borrower_id AS stored_borrower_id, {BORROWER_CODES}, 'kept' AS outcome FROM wh_borrowers
UNION ALL
SELECT DISTINCT NULL, {BORROWER_CODES}, 'inserted'
FROM loan_records l ANTI JOIN wh_borrowers b ON {BORROWER_JOIN_CONDITION}
"""

DELINQUENCY_RELEASE_MERGE = f"""
WITH incoming AS (
    SELECT county_id, year_month, delinquency_type, max(delinquency_rate) AS fresh
    FROM ({BUILD_FACT_DELINQUENCY}) WHERE delinquency_rate IS NOT NULL GROUP BY ALL
), held AS (
    FROM wh_delinquency
    WHERE county_id IS NOT NULL AND year_month IS NOT NULL AND delinquency_type IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY county_id, year_month, delinquency_type ORDER BY delinquency_id DESC) = 1
)
SELECT county_id, year_month, delinquency_type,
       coalesce(fresh, held.delinquency_rate) AS delinquency_rate,
       CASE WHEN delinquency_id IS NULL THEN 'inserted' WHEN fresh IS NULL THEN 'kept'
            WHEN fresh = held.delinquency_rate THEN 'unchanged' ELSE 'updated' END AS outcome
FROM held FULL JOIN incoming USING (county_id, year_month, delinquency_type)
"""

LOAN_CORRECTIONS_MERGE = f"""
SELECT *, NULL::BIGINT AS correction_id
FROM loan_records ANTI JOIN {LATEST_CORRECTIONS} USING (enterprise, record_num_sf_ctf)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, received_at, change_kind)
FROM {LATEST_CORRECTIONS} WHERE change_kind = 'upsert'
"""
