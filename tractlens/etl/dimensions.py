"""Build dimension tables from raw loans and reference lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.domain import ENTERPRISE_NAMES
from tractlens.operators.distributions import most_frequent
from tractlens.operators.filters import all_present
from tractlens.operators.keys import add_surrogate_keys
from tractlens.operators.profiling import key_text
from tractlens.operators.sizing import prepare_lookup_table
from tractlens.schemas import (
    BORROWER_CODES,
    COUNTY_KEY,
    MAX_LENGTHS,
    TRACT_ATTRIBUTES,
    TRACT_KEY,
)
from tractlens.sources.workspace import create_literal_table, materialize

TRACT_NATURAL_KEY = ("county_id", "tract_2020")


def build_id_lookup(
    dimension: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return the lowest id per natural key, so that lookup joins cannot fan out."""
    return dimension.groupBy(*key_columns).agg(F.min(id_column).alias(id_column))


def build_county_lookup(counties: DataFrame) -> DataFrame:
    """Build a lookup table from state and county codes to ``county_id``."""
    return prepare_lookup_table(build_id_lookup(counties, COUNTY_KEY, "county_id"))


def build_enterprise_dimension(spark: SparkSession) -> DataFrame:
    """Build the enterprise dimension, using each enterprise's code as its id."""
    rows = [(code, code) for code in ENTERPRISE_NAMES]
    return create_literal_table(spark, rows, "enterprise_id int, enterprise_code int")


def build_state_dimension(
    county_list: DataFrame, state_code: int | None = None
) -> DataFrame:
    """Build the state dimension from the county list, or for just ``state_code``, listed or not."""
    states = _build_code_dimension(
        county_list, "state_fips", "state_name", "State", state_code
    )
    return add_surrogate_keys(states, ["state_fips"], "state_id")


def build_metro_dimension(
    metros: DataFrame, metro_code: int | None = None
) -> DataFrame:
    """Build the metro dimension from the metro list, or for just ``metro_code``, listed or not."""
    areas = _build_code_dimension(
        metros, "cbsa_metro_code", "cbsa_metro_name", "Metro area", metro_code
    )
    return add_surrogate_keys(areas, ["cbsa_metro_code"], "cbsa_id")


def get_distinct_counties(df: DataFrame) -> DataFrame:
    """Return the distinct county keys that have both a state and a county code."""
    return df.filter(all_present(*COUNTY_KEY)).select(*COUNTY_KEY).distinct()


def build_county_dimension(named_counties: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``county_id`` and ``state_id`` to distinct counties. Over-length names become null."""
    counties = named_counties.join(
        states.select("state_fips", "state_id"), "state_fips"
    ).select(
        "state_id", *COUNTY_KEY, null_if_too_long("county_name").alias("county_name")
    )
    return add_surrogate_keys(counties, COUNTY_KEY, "county_id")


def build_borrower_dimension(loans: DataFrame) -> DataFrame:
    """Assign a surrogate key to each distinct combination of borrower codes, including nulls."""
    return add_surrogate_keys(
        loans.select(*BORROWER_CODES).distinct(), BORROWER_CODES, "borrower_id"
    )


def tract_versions(loans: DataFrame) -> DataFrame:
    """Count ``loans`` per tract version (a distinct set of attribute values for a tract)."""
    return loans.groupBy(*TRACT_KEY, *TRACT_ATTRIBUTES).agg(F.count("*").alias("loans"))


def resolve_tract_versions(loans: DataFrame, county_ids: DataFrame) -> DataFrame:
    """Return the distinct tract versions with their ``county_id``, null if unmatched."""
    version_columns = [*TRACT_KEY, *TRACT_ATTRIBUTES]
    joined = (
        loans.select(version_columns)
        .distinct()
        .join(county_ids, list(COUNTY_KEY), "left")
    )
    return joined.select("county_id", *version_columns)


def extract_tract_versions_and_borrowers(
    loans: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`tract_versions` and the distinct borrower codes in one pass over the loans."""
    version_columns = [*TRACT_KEY, *TRACT_ATTRIBUTES]
    grouped = materialize(
        loans.groupingSets(
            [version_columns, BORROWER_CODES], *version_columns, *BORROWER_CODES
        ).agg(
            F.count("*").alias("loans"),
            (F.grouping("tract_2020") == 0).alias("is_version"),
        )
    )
    versions = grouped.filter("is_version").select(*version_columns, "loans")
    return versions, grouped.filter("NOT is_version").select(*BORROWER_CODES)


def select_most_frequent_versions(versions: DataFrame) -> DataFrame:
    """Select the version with the most loans for each tract, along with its ``versions`` count."""
    return most_frequent(versions, TRACT_KEY, TRACT_ATTRIBUTES, frequency="loans")


def find_conflicting_tracts(versions: DataFrame) -> DataFrame:
    """Return the tracts that have multiple versions, with their version count."""
    non_null = versions.filter(all_present(*TRACT_KEY))
    return (
        non_null.groupBy(*TRACT_KEY)
        .agg(F.count("*").alias("versions"))
        .filter("versions > 1")
    )


def build_tract_dimension(tracts: DataFrame, counties: DataFrame) -> DataFrame:
    """Build the tract dimension from :func:`select_most_frequent_versions` and the county ids."""
    joined = tracts.join(counties.select(*COUNTY_KEY, "county_id"), list(COUNTY_KEY))
    dimension = joined.select(*TRACT_NATURAL_KEY, *TRACT_ATTRIBUTES)
    return add_surrogate_keys(dimension, TRACT_NATURAL_KEY, "tract_id")


def over_long_names(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``column_name``, ``key_text`` and ``name`` for names too long for the warehouse."""
    too_long = df.filter(F.length(column) > MAX_LENGTHS[column])
    return too_long.select(
        F.lit(column).alias("column_name"),
        key_text(keys).alias("key_text"),
        F.col(column).alias("name"),
    ).distinct()


def null_if_too_long(column: str) -> Column:
    """Replace values that exceed the column's warehouse length limit with null."""
    return F.when(F.length(column) <= MAX_LENGTHS[column], F.col(column))


def _build_code_dimension(
    df: DataFrame, code_col: str, name_col: str, prefix: str, code: int | None
) -> DataFrame:
    """Return one row per code. Names are required, so unusable ones default to prefix plus code."""
    min_valid_name = F.min(null_if_too_long(name_col)).alias(name_col)
    if code is None:
        codes = df.groupBy(code_col).agg(min_valid_name)
    else:
        filtered = df.filter(F.col(code_col) == code)
        codes = filtered.agg(F.lit(code).cast("bigint").alias(code_col), min_valid_name)
    return codes.withColumn(
        name_col, F.coalesce(name_col, F.format_string(f"{prefix} %d", code_col))
    )
