"""Row-level views for ad-hoc analysis: subsets, lookups, sorting and column cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.domain import (
    DEFAULT_METRO,
    DEFAULT_STATE,
    DELINQUENCY_TYPES,
    POVERTY_FLAG,
)
from tractlens.etl import delinquency, dimensions, loans
from tractlens.functions import codes
from tractlens.operators.coercion import coerce_to_schema
from tractlens.operators.filters import all_present
from tractlens.operators.joins import lookup_join
from tractlens.operators.keys import add_surrogate_keys
from tractlens.operators.reshape import union_by_name, union_with_labels
from tractlens.operators.sizing import prepare_lookup_table
from tractlens.schemas import (
    BORROWER_CODES,
    COUNTY_KEY,
    LOAN_COLUMNS,
    LOAN_EXTRACT_COLUMNS,
    LOAN_KEY,
    MAX_LENGTHS,
    MEASURES,
    TRACT_ATTRIBUTES,
    TRACT_KEY,
    build_schema,
)
from tractlens.sources.tables import DataDir, Tables

# Filters, projections and unions


def loan_terms(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Select each loan's key, geography and measures, omitting tract and borrower attributes."""
    return Tables(spark, data_dir)["loan_records"].select(*LOAN_EXTRACT_COLUMNS)


def metro_loans(
    spark: SparkSession,
    data_dir: DataDir,
    state: int = DEFAULT_STATE,
    metro: int = DEFAULT_METRO,
) -> DataFrame:
    """Return loans that match both the given state and metro area."""
    return loans.filter_by_metro(Tables(spark, data_dir)["loan_records"], state, metro)


def underserved_loans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return loans in underserved tracts."""
    return Tables(spark, data_dir)["loan_records"].filter(loans.is_underserved())


def fully_reported_loans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return loans with no nulls in any column."""
    return Tables(spark, data_dir)["loan_records"].filter(all_present(*LOAN_COLUMNS))


def delinquency_of_types(
    spark: SparkSession, data_dir: DataDir, types: Sequence[str] = DELINQUENCY_TYPES
) -> DataFrame:
    """Filter warehouse delinquency rows by type. An empty ``types`` returns no rows."""
    delinquency_df = Tables(spark, data_dir)["wh_delinquency"]
    return delinquency_df.filter(F.col("delinquency_type").isin(list(types)))


def chartable_delinquency(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return warehouse delinquency rows with a non-null month and rate."""
    delinquency_df = Tables(spark, data_dir)["wh_delinquency"]
    return delinquency_df.filter(all_present("year_month", "delinquency_rate"))


def first_loans(spark: SparkSession, data_dir: DataDir, length: int = 5) -> DataFrame:
    """Preview the first ``length`` warehouse loans, ordered by id."""
    return Tables(spark, data_dir)["wh_loans"].orderBy("loan_id").limit(length)


def loans_of_both_years(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Union current and warehouse loans. Each source's id column is null in the other's rows."""
    tables = Tables(spark, data_dir)
    loans_by_year = {
        "present": tables["loan_records"].select("record_num_sf_ctf", *MEASURES),
        "earlier": tables["wh_loans"].select("loan_id", *MEASURES),
    }
    return union_with_labels(loans_by_year, "load_year")


def borrower_codes_of_both_years(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return distinct borrower code combinations from current loans and the borrower dimension."""
    tables = Tables(spark, data_dir)
    combined_df = union_by_name(
        tables[name].select(*BORROWER_CODES)
        for name in ("loan_records", "wh_borrowers")
    )
    return combined_df.distinct()


# Lookups


def loans_with_tracts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Inner join warehouse loans to tracts, adding the county id, tract number and poverty flag."""
    tables = Tables(spark, data_dir)
    joined_df = lookup_join(
        tables["wh_loans"], tables["wh_tracts"], ["tract_id"], "inner"
    )
    return joined_df.select(
        "loan_id", "rate_orig", "ltv", "county_id", "tract_2020", POVERTY_FLAG
    )


def loans_with_dimensions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Denormalise warehouse loans into a wide table, dropping rows with unmatched foreign keys."""
    tables = Tables(spark, data_dir)
    geography_df = prepare_lookup_table(
        tables["wh_tracts"].join(tables["wh_counties"], "county_id")
    )
    return (
        lookup_join(tables["wh_loans"], geography_df, ["tract_id"], "inner")
        .join(tables["wh_borrowers"], "borrower_id")
        .join(tables["wh_metros"], "cbsa_id")
        .select(
            "loan_id",
            *TRACT_KEY,
            "county_name",
            "cbsa_metro_code",
            *BORROWER_CODES,
            *MEASURES
        )
    )


def tracts_with_counties(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each warehouse tract with its county codes and name, null if unmatched."""
    tables = Tables(spark, data_dir)
    joined_df = tables["wh_tracts"].join(tables["wh_counties"], "county_id", "left")
    return joined_df.select("tract_id", *TRACT_KEY, "county_name", *TRACT_ATTRIBUTES)


def loans_with_enterprise_ids(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each raw loan's key with its enterprise id, null for an unknown code."""
    loans_df = Tables(spark, data_dir)["loan_records"]
    enterprises_df = dimensions.build_enterprise_dimension(spark)
    joined_df = loans_df.join(
        enterprises_df, loans_df.enterprise == enterprises_df.enterprise_code, "left"
    )
    return joined_df.select(*LOAN_KEY, "enterprise_id")


def loans_with_stored_tract_attributes(
    spark: SparkSession, data_dir: DataDir
) -> DataFrame:
    """Return each raw loan with its tract attributes from the warehouse, null if unmatched."""
    tracts_df = prepare_lookup_table(
        tracts_with_counties(spark, data_dir).select(*TRACT_KEY, *TRACT_ATTRIBUTES)
    )
    joined_df = lookup_join(loan_terms(spark, data_dir), tracts_df, TRACT_KEY)
    return joined_df.select(*LOAN_KEY, *TRACT_KEY, *TRACT_ATTRIBUTES)


def loans_with_borrower_ids(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each raw loan's key with the warehouse id of its borrower codes, null if unmatched."""
    tables = Tables(spark, data_dir)
    joined_df = loans.with_borrower_id(tables["loan_records"], tables["wh_borrowers"])
    return joined_df.select(*LOAN_KEY, "borrower_id")


def tract_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Assign a unique, deterministic surrogate key to each complete tract key in the raw loans."""
    loans_df = Tables(spark, data_dir)["loan_records"].filter(all_present(*TRACT_KEY))
    return add_surrogate_keys(
        loans_df.select(*TRACT_KEY).distinct(), TRACT_KEY, "tract_id"
    )


def labelled_loans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each raw loan's key with its enterprise name and cohort label."""
    labelled_df = loans.label_loans(Tables(spark, data_dir)["loan_records"])
    return labelled_df.select(*LOAN_KEY, "enterprise_name", "underserved")


def amounts_in_thousands(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Convert each raw loan's income and original balance to thousands of dollars."""
    return Tables(spark, data_dir)["loan_records"].selectExpr(
        *LOAN_KEY,
        "double(income_annual) / 1000 AS income_k",
        "double(upb_orig) / 1000 AS upb_k"
    )


def national_county_codes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each listed county with the combined FIPS code used by the delinquency releases."""
    counties_df = Tables(spark, data_dir)["county_list"]
    return counties_df.select(
        *COUNTY_KEY, codes.compose_fips(*COUNTY_KEY).alias("fips")
    )


# Intermediate steps in transforming the wide delinquency releases


def release_regions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the regions from both releases, each tagged with its delinquency type."""
    return delinquency.build_region_series(
        Tables(spark, data_dir).wide_delinquency()
    ).drop("rates")


def bare_region_codes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Strip apostrophes from each region's FIPS code."""
    stripped_code = codes.strip_apostrophes("fips_code").alias("bare_code")
    return release_regions(spark, data_dir).select(
        "delinquency_type", "fips_code", stripped_code
    )


def region_numbers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse each region's FIPS code as a number, returning null for non-numeric codes."""
    numeric_code = codes.to_number_or_null("fips_code").alias("fips")
    return release_regions(spark, data_dir).select(
        "delinquency_type", "fips_code", numeric_code
    )


def region_counties(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Split each region's FIPS code into state and county codes, null if it is non-numeric."""
    regions_df = delinquency.with_county_codes(release_regions(spark, data_dir))
    return regions_df.select("delinquency_type", "fips_code", *COUNTY_KEY)


def regions_with_loans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return regions that match a county with at least one raw loan."""
    loan_counties_df = prepare_lookup_table(
        dimensions.get_distinct_counties(Tables(spark, data_dir)["loan_records"])
    )
    regions_df = region_counties(spark, data_dir)
    return regions_df.join(loan_counties_df, list(COUNTY_KEY), "left_semi").select(
        regions_df.columns
    )


def monthly_region_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Unpivot each release to a row per region and month, keeping null rates and national rows."""
    wide_tables = Tables(spark, data_dir).wide_delinquency()
    series_df = delinquency.build_region_series(wide_tables)
    rates_df = delinquency.explode_monthly_rates(
        series_df, wide_tables, keep=["fips_code", "region_name"]
    )
    return rates_df.drop("month_no")


def typed_region_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Coerce monthly rates to the warehouse schema; ``bad_columns`` lists columns that fail."""
    rates_df = monthly_region_rates(spark, data_dir).withColumnRenamed(
        "region_name", "county_name"
    )
    target_schema = build_schema(
        "county_name", "year_month", "delinquency_rate", "delinquency_type"
    )
    return coerce_to_schema(
        rates_df, target_schema, keep=["fips_code"], max_lengths=MAX_LENGTHS
    )
