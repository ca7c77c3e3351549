"""Column types and table schemas. A column name has the same type in every table."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COLUMN_TYPES = {
    # Loan key and geography.
    "record_num_sf_ctf": LongType(),
    "enterprise": IntegerType(),
    "state_fips": LongType(),
    "county_fips": LongType(),
    "cbsa_metro_code": LongType(),
    "tract_2020": LongType(),
    # Loan measures.
    "income_annual": DecimalType(14, 2),
    "ltv": DecimalType(6, 2),
    "dti_cat": IntegerType(),
    "rate_orig": DecimalType(6, 3),
    "upb_orig": DecimalType(16, 2),
    "property_value": DecimalType(16, 2),
    "term_orig": IntegerType(),
    "purpose_ctf": IntegerType(),
    # Tract attributes.
    "tract_minority_pct": DecimalType(6, 2),
    "tract_income_med": DecimalType(14, 2),
    "tract_income_ratio": DecimalType(8, 4),
    "area_concentrated_poverty": IntegerType(),
    "area_high_opp": IntegerType(),
    # Borrower codes.
    "race1_borr": IntegerType(),
    "ethnicity_borr": IntegerType(),
    "sex_borr": IntegerType(),
    "age_borr_cat": IntegerType(),
    "fthb": IntegerType(),
    # Delinquency.
    "region_type": StringType(),
    "state_abbr": StringType(),
    "region_name": StringType(),
    "fips_code": StringType(),
    "year_month": DateType(),
    "delinquency_rate": DecimalType(6, 3),
    "delinquency_type": StringType(),
    # Warehouse ids and names.
    "state_id": LongType(),
    "cbsa_id": LongType(),
    "enterprise_id": IntegerType(),
    "enterprise_code": IntegerType(),
    "county_id": LongType(),
    "tract_id": LongType(),
    "borrower_id": LongType(),
    "loan_id": LongType(),
    "delinquency_id": LongType(),
    "state_name": StringType(),
    "cbsa_metro_name": StringType(),
    "county_name": StringType(),
    # Raw source files.
    "file_name": StringType(),
    "line_no": LongType(),
    "line_text": StringType(),
    # Corrections.
    "correction_id": LongType(),
    "issued_at": TimestampType(),
    "received_at": TimestampType(),
    "change_kind": StringType(),
    # Tract boundaries.
    "shape_id": LongType(),
    "rings": ArrayType(
        ArrayType(StructType().add("lon", "double").add("lat", "double"))
    ),
}

# Maximum length, in characters, of string columns in the warehouse.
MAX_LENGTHS = {
    "state_name": 50,
    "cbsa_metro_name": 200,
    "county_name": 100,
    "delinquency_type": 20,
}

LOAN_KEY = ("enterprise", "record_num_sf_ctf")
COUNTY_KEY = ("state_fips", "county_fips")
TRACT_KEY = (*COUNTY_KEY, "tract_2020")
DELINQUENCY_KEY = ("county_id", "year_month", "delinquency_type")

MEASURES = (
    "income_annual",
    "ltv",
    "dti_cat",
    "rate_orig",
    "upb_orig",
    "property_value",
    "term_orig",
    "purpose_ctf",
)
TRACT_ATTRIBUTES = (
    "tract_minority_pct",
    "tract_income_med",
    "tract_income_ratio",
    "area_concentrated_poverty",
    "area_high_opp",
)
BORROWER_CODES = ("race1_borr", "ethnicity_borr", "sex_borr", "age_borr_cat", "fthb")
DIMENSION_IDS = ("borrower_id", "tract_id", "cbsa_id", "enterprise_id")
REGION_LABELS = ("region_type", "state_abbr", "region_name")

LOAN_EXTRACT_COLUMNS = (
    "record_num_sf_ctf",
    "enterprise",
    *COUNTY_KEY,
    "cbsa_metro_code",
    "tract_2020",
    *MEASURES,
)
LOAN_COLUMNS = (*LOAN_EXTRACT_COLUMNS, *TRACT_ATTRIBUTES, *BORROWER_CODES)
DELINQUENCY_COLUMNS = (
    "county_id",
    "year_month",
    "delinquency_rate",
    "delinquency_type",
)


def build_schema(*columns: str) -> StructType:
    """Build a schema for the given columns using their declared types."""
    return StructType([StructField(name, COLUMN_TYPES[name]) for name in columns])


# The wide delinquency releases are not listed: their columns depend on the months they cover.
INPUT_SCHEMAS = {
    "loan_records": build_schema(*LOAN_COLUMNS),
    "loan_file_lines": build_schema("file_name", "line_no", "line_text"),
    "loan_corrections": build_schema(
        "correction_id", "issued_at", "received_at", "change_kind", *LOAN_COLUMNS
    ),
    "county_list": build_schema(*COUNTY_KEY, "state_name", "county_name"),
    "tract_boundaries": build_schema("shape_id", *TRACT_KEY, "rings"),
    "wh_metros": build_schema("cbsa_id", "cbsa_metro_code", "cbsa_metro_name"),
    "wh_borrowers": build_schema("borrower_id", *BORROWER_CODES),
    "wh_counties": build_schema("county_id", *COUNTY_KEY, "county_name"),
    "wh_tracts": build_schema("tract_id", "county_id", "tract_2020", *TRACT_ATTRIBUTES),
    "wh_loans": build_schema("loan_id", *DIMENSION_IDS, *MEASURES),
    "wh_delinquency": build_schema("delinquency_id", *DELINQUENCY_COLUMNS),
}

# Maps each ``wh_`` input to the warehouse table it was exported from. Jobs accept either.
WAREHOUSE_NAMES = {
    "wh_metros": "dim_cbsa",
    "wh_borrowers": "dim_borrower",
    "wh_counties": "dim_county",
    "wh_tracts": "dim_tract",
    "wh_loans": "fact_loans",
    "wh_delinquency": "fact_delinquency",
}
