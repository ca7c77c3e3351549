"""DuckDB SQL for the business questions."""

from tractlens.plans.shared_sql import rounded_mean_sql

_LOANS = "wh_loans JOIN wh_tracts USING (tract_id)"
_RATES = "wh_delinquency JOIN wh_counties USING (county_id)"

COUNTY_LOAN_SUMMARY = f"""
SELECT county_name, count(*) AS total_loans, avg(rate_orig) AS avg_interest_rate,
       avg(ltv) AS avg_ltv, avg(income_annual) AS avg_income
FROM {_LOANS} JOIN wh_counties USING (county_id) GROUP BY ALL
"""

DELINQUENCY_TREND = f"""
SELECT county_name, year_month, avg(delinquency_rate) AS avg_delinquency
FROM {_RATES} WHERE delinquency_type = '90_plus' GROUP BY ALL
"""

RATE_BY_MINORITY_PCT = f"""
SELECT tract_minority_pct, avg(rate_orig) AS avg_rate FROM {_LOANS} GROUP BY ALL
"""

LTV_BY_UNDERSERVED = f"""
SELECT area_concentrated_poverty, count(*) AS total_loans, {rounded_mean_sql("ltv", 2)} AS avg_ltv
FROM {_LOANS} GROUP BY ALL
"""

INCOME_BY_TRACT = f"""
SELECT tract_2020, {rounded_mean_sql("income_annual", 2)} AS avg_income, count(*) AS total_loans
FROM {_LOANS} GROUP BY ALL
"""

RACE_BY_TRACT = f"""
SELECT tract_2020, race1_borr, count(*) AS total_loans
FROM {_LOANS} JOIN wh_borrowers USING (borrower_id) GROUP BY ALL
"""

DTI_BY_UNDERSERVED = f"""
SELECT area_concentrated_poverty, {rounded_mean_sql("dti_cat", 2)} AS avg_dti_category
FROM {_LOANS} GROUP BY ALL
"""

DELINQUENCY_BY_COUNTY_TYPE = f"""
SELECT county_name, delinquency_type, {rounded_mean_sql("delinquency_rate", 2)} AS avg_delinquency
FROM {_RATES} GROUP BY ALL
"""

RATE_BY_UNDERSERVED = f"""
SELECT area_concentrated_poverty, {rounded_mean_sql("rate_orig", 3)} AS avg_interest_rate
FROM {_LOANS} GROUP BY ALL
"""

SERIOUS_DELINQUENCY_RANKING = f"""
SELECT county_name, {rounded_mean_sql("delinquency_rate", 2)} AS avg_90_plus_rate
FROM {_RATES} WHERE delinquency_type = '90_plus' GROUP BY ALL
"""

ENTERPRISE_TERMS = f"""
SELECT enterprise_id, area_concentrated_poverty, {rounded_mean_sql("rate_orig", 3)} AS avg_rate,
       {rounded_mean_sql("ltv", 2)} AS avg_ltv
FROM {_LOANS} GROUP BY ALL
"""

# Join each loan to every monthly rate in its county. The job's weighted averages must match this.
COUNTY_TERMS_VS_DELINQUENCY = f"""
SELECT county_name, {rounded_mean_sql("ltv", 2)} AS avg_ltv, {rounded_mean_sql("dti_cat", 2)} AS avg_dti,
       {rounded_mean_sql("rate_orig", 3)} AS avg_rate,
       {rounded_mean_sql("delinquency_rate", 2)} AS avg_90_plus_rate
FROM {_LOANS} JOIN ({_RATES}) USING (county_id) WHERE delinquency_type = '90_plus' GROUP BY ALL
"""

BUSINESS_QUESTIONS_REPORT = " UNION ALL ".join(
    f"SELECT '{question}' AS question, count(*) AS row_count FROM ({query})"
    for question, query in {
        "county_loan_summary": COUNTY_LOAN_SUMMARY,
        "delinquency_trend": DELINQUENCY_TREND,
        "rate_by_minority_pct": RATE_BY_MINORITY_PCT,
        "ltv_by_underserved": LTV_BY_UNDERSERVED,
        "income_by_tract": INCOME_BY_TRACT,
        "race_by_tract": RACE_BY_TRACT,
        "dti_by_underserved": DTI_BY_UNDERSERVED,
        "delinquency_by_county_type": DELINQUENCY_BY_COUNTY_TYPE,
        "rate_by_underserved": RATE_BY_UNDERSERVED,
        "serious_delinquency_ranking": SERIOUS_DELINQUENCY_RANKING,
        "enterprise_terms": ENTERPRISE_TERMS,
        "county_terms_vs_delinquency": COUNTY_TERMS_VS_DELINQUENCY,
    }.items()
)
