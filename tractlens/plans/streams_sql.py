"""DuckDB SQL for the expected streaming outputs after all input has been processed."""

from tractlens.plans.shared_sql import (
    COHORT,
    HAS_TRACT,
    TRACT_ATTRIBUTES,
    TRACT_KEY,
    LATEST_CORRECTIONS,
)
from tractlens.plans.staging_sql import BUILD_FACT_LOANS

STREAM_FACT_LOANS = (
    f"SELECT * FROM ({BUILD_FACT_LOANS}) WHERE COLUMNS('_id$') IS NOT NULL"
)

STREAM_COHORT_MEANS = f"""
SELECT cbsa_metro_code, {COHORT} AS underserved, count(*) AS loans, avg(rate_orig) AS avg_rate,
       avg(ltv) AS avg_ltv, var_samp(rate_orig) AS rate_variance
FROM loan_records WHERE area_concentrated_poverty IN (0, 1) GROUP BY ALL
"""

STREAM_TRACT_VERSIONS = f"""
SELECT *, count(*) OVER (PARTITION BY {TRACT_KEY}) AS versions
FROM (SELECT DISTINCT {TRACT_KEY}, {TRACT_ATTRIBUTES} FROM loan_records WHERE {HAS_TRACT})
"""

STREAM_LATEST_CORRECTIONS = f"""
SELECT enterprise, record_num_sf_ctf, correction_id, change_kind, rate_orig, ltv, income_annual
FROM {LATEST_CORRECTIONS}
"""

STREAM_DAILY_CORRECTIONS = """
SELECT make_timestamp(epoch_us(issued_at))::DATE AS issue_date, enterprise, count(*) AS corrections,
       count(*) FILTER (change_kind = 'delete') AS deletes,
       count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 86400000000)
           AS late_corrections
FROM (SELECT DISTINCT ON (correction_id) * FROM loan_corrections) GROUP BY ALL
"""
