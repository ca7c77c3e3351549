"""DuckDB SQL for the extract and export jobs."""

from tractlens.plans.shared_sql import (
    BORROWER_CODES,
    IN_AREA,
    LOAN_EXTRACT,
    MEASURES,
    REGIONS,
    TRACT_ATTRIBUTES,
    TRACT_KEY,
)
from tractlens.plans.staging_sql import (
    BUILD_DIM_TRACT,
    BUILD_FACT_DELINQUENCY,
    BUILD_FACT_LOANS,
)

EXTRACT_LOANS = f"SELECT {LOAN_EXTRACT} FROM loan_records WHERE {IN_AREA}"

EXTRACT_TRACTS = f"""
SELECT DISTINCT {TRACT_KEY}, {TRACT_ATTRIBUTES} FROM loan_records WHERE {IN_AREA}
"""

EXTRACT_BORROWERS = (
    f"SELECT record_num_sf_ctf, {BORROWER_CODES} FROM loan_records WHERE {IN_AREA}"
)

SCOPE_DELINQUENCY = f"""
SELECT delinquency_type, region_type, state_abbr, region_name, fips,
       len([cell FOR cell IN cells IF NOT isnan(cell)])::INT AS months_filled
FROM {REGIONS} SEMI JOIN (FROM loan_records WHERE {IN_AREA}) USING (state_fips, county_fips)
"""

EXPORT_CSV = "SELECT * FROM wh_delinquency"

_LOANS = (
    BUILD_FACT_LOANS,
    f"borrower_id, tract_id, cbsa_id, enterprise_id, {MEASURES}",
)
_RATES = (
    BUILD_FACT_DELINQUENCY,
    "county_id, year_month, delinquency_rate, delinquency_type",
)
_LOAD_FILES = {
    "tracts": (BUILD_DIM_TRACT, f"county_id, tract_2020, {TRACT_ATTRIBUTES}", "true"),
    "loans_fnma": (*_LOANS, "enterprise_id = 1"),
    "loans_fhlmc": (*_LOANS, "enterprise_id = 2"),
    "loans_other": (*_LOANS, "enterprise_id IS NULL"),
    "delinquency_30_89": (*_RATES, "delinquency_type = '30_89'"),
    "delinquency_90_plus": (*_RATES, "delinquency_type = '90_plus'"),
}
_NUMERIC_EXPRESSIONS = {
    "year_month": "year_month - DATE '1970-01-01'",
    "delinquency_type": "NULL::INT",
}


def _control_totals_sql(
    load_file: str, source_sql: str, columns: str, condition: str
) -> str:
    column_totals = (
        f"""struct_pack(column_name := '{name}', column_no := {position}, row_count := count(*),
            null_count := count(*) - count({name}),
            control_total := sum({_NUMERIC_EXPRESSIONS.get(name, name)})::DECIMAL(38, 4))"""
        for position, name in enumerate(columns.replace(",", " ").split(), 1)
    )
    return f"""SELECT '{load_file}' AS load_file, unnest([{", ".join(column_totals)}], recursive := true)
               FROM ({source_sql}) WHERE {condition}"""


EXPORT_LOAD_FILES = " UNION ALL ".join(
    _control_totals_sql(name, *definition) for name, definition in _LOAD_FILES.items()
)
