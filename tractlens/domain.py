"""Codes, labels and defaults for the lending data."""

# The default study area: the Illinois part of the Chicago metro area.
DEFAULT_STATE = 17
DEFAULT_METRO = 16980

# The counties preselected in the delinquency charts, as (state, county): Cook, DuPage and Will.
DEFAULT_COUNTIES = ((17, 31), (17, 43), (17, 197))

# Sentinel metro code for locations outside any metro area.
NO_METRO = 99999

# The enterprises that buy loans, keyed by code.
ENTERPRISE_NAMES = {1: "FNMA", 2: "FHLMC"}

# A tract is underserved if it is in an area of concentrated poverty. Cohorts are keyed by this flag.
POVERTY_FLAG = "area_concentrated_poverty"
COHORT_NAMES = {0: "Non-Underserved", 1: "Underserved"}

# Delinquency types: 30 to 89 days past due, and 90 or more days past due.
EARLY_DELINQUENCY = "30_89"
SERIOUS_DELINQUENCY = "90_plus"
DELINQUENCY_TYPES = (EARLY_DELINQUENCY, SERIOUS_DELINQUENCY)

# Loan terms used to compare cohorts, mapped to their report titles.
TERM_TITLES = {
    "rate_orig": "Interest Rate (%)",
    "ltv": "LTV Ratio (%)",
    "dti_cat": "DTI Category",
    "income_annual": "Borrower Income ($)",
}
TERMS = tuple(TERM_TITLES)

# Sentinel values that mean "not available" in the loan term columns.
NOT_AVAILABLE_CODES = {"ltv": 999, "dti_cat": 99, "income_annual": 9999999}

# Output column name for the mean of each loan term.
TERM_MEANS = {
    "rate_orig": "avg_rate",
    "ltv": "avg_ltv",
    "dti_cat": "avg_dti",
    "income_annual": "avg_income",
}

# Default seed for all random splits and resampling.
DEFAULT_SEED = 42
