"""DuckDB SQL for the data quality checks."""

from tractlens.plans.shared_sql import (
    BORROWER_CODES,
    HAS_TRACT,
    RESOLVED_LOANS,
    TRACT_ATTRIBUTES,
    TRACT_KEY,
)

NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, row_count, row_count - filled AS null_count
        FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {table})
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))"""
    for table in ("loan_records", "wh_loans", "wh_delinquency")
)

UNRESOLVED_KEYS = f"""
SELECT enterprise, count(*) AS loans, loans - count(borrower_id) AS no_borrower,
       loans - count(tract_id) AS no_tract, loans - count(cbsa_id) AS no_cbsa,
       loans - count(enterprise_id) AS no_enterprise,
       count(*) FILTER (borrower_id IS NULL OR tract_id IS NULL OR cbsa_id IS NULL
                        OR enterprise_id IS NULL) AS any_unresolved
FROM {RESOLVED_LOANS} GROUP BY enterprise
"""

CHECK_UNIQUE = f"""
SELECT check_name, key_text, count(*) AS occurrences
FROM (
    SELECT 'loan_record' AS check_name, enterprise || '|' || record_num_sf_ctf AS key_text
    FROM loan_records
    UNION ALL
    SELECT 'tract', concat_ws('|', {TRACT_KEY})
    FROM (SELECT DISTINCT {TRACT_KEY}, {TRACT_ATTRIBUTES} FROM loan_records WHERE {HAS_TRACT})
    UNION ALL
    SELECT 'borrower',
           array_to_string([coalesce(code::VARCHAR, 'null') FOR code IN [{BORROWER_CODES}]], '|')
    FROM wh_borrowers
    UNION ALL
    SELECT 'delinquency', county_id || '|' || year_month || '|' || delinquency_type
    FROM wh_delinquency
)
WHERE key_text IS NOT NULL GROUP BY ALL HAVING occurrences > 1
"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{name}' AS constraint_name, {column}::BIGINT AS missing_value,
               count(*) AS orphan_rows
        FROM {child} ANTI JOIN {parent} USING ({column})
        WHERE {column} IS NOT NULL GROUP BY {column}"""
    for name, child, column, parent in (
        ("fk_county_state", "wh_counties", "state_fips", "county_list"),
        ("fk_tract_county", "wh_tracts", "county_id", "wh_counties"),
        ("fk_delinquency_county", "wh_delinquency", "county_id", "wh_counties"),
        ("fk_fact_borrower", "wh_loans", "borrower_id", "wh_borrowers"),
        ("fk_fact_tract", "wh_loans", "tract_id", "wh_tracts"),
        ("fk_fact_cbsa", "wh_loans", "cbsa_id", "wh_metros"),
        (
            "fk_fact_enterprise",
            "wh_loans",
            "enterprise_id",
            "range(1, 3) AS e(enterprise_id)",
        ),
    )
)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {id_column} AS row_id, '{column}' AS column_name
        FROM {table} WHERE {column} IS NULL"""
    for table, id_column, required_columns in (
        (
            "wh_loans",
            "loan_id",
            ("borrower_id", "tract_id", "cbsa_id", "enterprise_id"),
        ),
        ("wh_delinquency", "delinquency_id", ("county_id", "year_month")),
    )
    for column in required_columns
)

CODE_FREQUENCIES = f"""
SELECT column_name, code, count(*) AS loans, count(*) / (SELECT count(*) FROM loan_records) AS share
FROM loan_records UNPIVOT INCLUDE NULLS (code FOR column_name IN (
    enterprise, state_fips, cbsa_metro_code, dti_cat, term_orig, purpose_ctf,
    area_concentrated_poverty, area_high_opp, {BORROWER_CODES}))
GROUP BY column_name, code
"""

DELINQUENCY_GAPS = """
SELECT county_id, delinquency_type, (reported + INTERVAL 1 MONTH)::DATE AS gap_start,
       (next_reported - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', reported, next_reported) - 1)::INT AS gap_months
FROM (
    SELECT county_id, delinquency_type, date_trunc('month', year_month) AS reported,
           lead(reported) OVER (PARTITION BY county_id, delinquency_type ORDER BY year_month)
               AS next_reported
    FROM wh_delinquency WHERE COLUMNS(*) IS NOT NULL
)
WHERE gap_months > 0
"""
