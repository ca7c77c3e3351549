"""Staging jobs that build individual dimension, fact and analysis tables."""

from pyspark.sql import DataFrame, SparkSession

from tractlens.etl import delinquency, dimensions, loans
from tractlens.operators.keys import add_surrogate_keys
from tractlens.operators.profiling import count_nulls
from tractlens.operators.reshape import union_with_labels
from tractlens.schemas import (
    COUNTY_KEY,
    DELINQUENCY_COLUMNS,
    TRACT_ATTRIBUTES,
    TRACT_KEY,
)
from tractlens.sources.releases import publishing
from tractlens.sources.tables import DataDir, Tables
from tractlens.sources.workspace import cached


def seed_dimensions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the state, metro area and enterprise seed rows for a national warehouse."""
    tables = Tables(spark, data_dir)
    seeds = {
        "dim_state": dimensions.build_state_dimension(tables["county_list"]).toDF(
            "id", "code", "name"
        ),
        "dim_cbsa": dimensions.build_metro_dimension(tables["wh_metros"]).toDF(
            "id", "code", "name"
        ),
        "dim_enterprise": dimensions.build_enterprise_dimension(spark).toDF(
            "id", "code"
        ),
    }
    return union_with_labels(seeds, "table_name")


def build_dim_county(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Build the county dimension from the loans' distinct counties; report ``over_long_names``."""
    tables = Tables(spark, data_dir)
    counties = dimensions.get_distinct_counties(tables["loan_records"])
    named_counties = loans.add_county_names(counties, tables["county_list"])
    states = add_surrogate_keys(
        named_counties.select("state_fips").distinct(), ["state_fips"], "state_id"
    )
    with cached(named_counties), publishing(spark, output_dir) as release:
        release.write_all(
            {
                "dim_county": dimensions.build_county_dimension(named_counties, states),
                "over_long_names": dimensions.over_long_names(
                    named_counties, COUNTY_KEY, "county_name"
                ),
            }
        )
    return release.read("dim_county")


def build_dim_borrower(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Build the borrower dimension with a surrogate key per distinct combination of five codes."""
    borrowers = dimensions.build_borrower_dimension(
        Tables(spark, data_dir)["loan_records"]
    )
    with publishing(spark, output_dir) as release:
        return release.write("dim_borrower", borrowers)


def build_dim_tract(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Build the tract load file, with one row per tract version and its warehouse county ID.

    Rows that a load would reject are reported in ``tract_conflicts`` and ``unplaced_tracts``.
    """
    tables = Tables(spark, data_dir)
    county_lookup = dimensions.build_county_lookup(tables["wh_counties"])
    resolved_tracts = dimensions.resolve_tract_versions(
        tables["loan_records"], county_lookup
    )
    tracts_with_ids = add_surrogate_keys(
        resolved_tracts, [*TRACT_KEY, *TRACT_ATTRIBUTES], "tract_id"
    )
    with publishing(spark, output_dir) as release:
        tracts = release.write("tract_load", tracts_with_ids)
        release.write_all(
            {
                "tract_conflicts": dimensions.find_conflicting_tracts(tracts),
                "unplaced_tracts": tracts.filter(
                    "county_id IS NULL OR tract_2020 IS NULL"
                ),
            }
        )
    return tracts


def build_fact_loans(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Build one fact row per raw loan, resolving foreign keys against the warehouse dimensions.

    The output is partitioned by enterprise. Data quality counts are written to ``unresolved_ids``
    and ``loan_nulls``.
    """
    tables = Tables(spark, data_dir)
    resolved_loans = loans.IdResolver(*tables.loan_dimensions()).resolve(
        tables["loan_records"]
    )
    with publishing(spark, output_dir) as release:
        facts = release.write(
            "loan_load",
            resolved_loans.select(*loans.FACT_ROW_COLUMNS),
            partition_by="enterprise_id",
        )
        release.write_all(
            {
                "unresolved_ids": loans.count_unresolved_ids(facts, by="enterprise_id"),
                "loan_nulls": count_nulls(facts),
            }
        )
    return facts


def build_fact_delinquency(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Unpivot both wide releases into one row per warehouse county, month and delinquency type.

    The output is partitioned by type. Skipped input and null values are reported in
    ``dropped_regions``, ``ignored_columns`` and ``delinquency_nulls``.
    """
    tables = Tables(spark, data_dir)
    wide_tables = tables.wide_delinquency()
    county_lookup = dimensions.build_county_lookup(tables["wh_counties"])
    monthly_rates = delinquency.build_delinquency_facts(
        wide_tables, county_lookup
    ).select(*DELINQUENCY_COLUMNS)
    with publishing(spark, output_dir) as release:
        facts = release.write(
            "delinquency_load", monthly_rates, partition_by="delinquency_type"
        )
        release.write_all(
            {
                "dropped_regions": delinquency.dropped_regions(
                    wide_tables, county_lookup
                ),
                "ignored_columns": delinquency.ignored_columns(wide_tables),
                "delinquency_nulls": count_nulls(facts),
            }
        )
    return facts


def enrich_loans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the analysis table by adding county, enterprise and cohort labels to each loan."""
    tables = Tables(spark, data_dir)
    return loans.enrich(tables["loan_records"], tables["county_list"])


def label_delinquency(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Add the county name to each monthly delinquency row."""
    tables = Tables(spark, data_dir)
    return delinquency.with_county_names(
        tables["wh_delinquency"], tables["wh_counties"]
    )
