"""Data profiling and quality checks for raw loans and the warehouse. Checks return violations."""

from pyspark.sql import DataFrame, SparkSession

from tractlens.analysis.delinquency import find_missing_months
from tractlens.analysis.distributions import compute_code_frequencies
from tractlens.etl.dimensions import build_enterprise_dimension, tract_versions
from tractlens.etl.loans import IdResolver
from tractlens.operators import profiling
from tractlens.operators.filters import all_present
from tractlens.operators.reshape import union_by_name, union_with_labels
from tractlens.schemas import (
    BORROWER_CODES,
    DELINQUENCY_KEY,
    LOAN_KEY,
    TRACT_KEY,
    WAREHOUSE_NAMES,
)
from tractlens.sources.tables import DataDir, Tables
from tractlens.warehouse.model import TABLES

_FACT_EXPORTS = ("wh_loans", "wh_delinquency")


def null_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count rows and nulls per column in the raw loans and both fact tables."""
    tables = Tables(spark, data_dir)
    table_names = ("loan_records", *_FACT_EXPORTS)
    profiles = {name: profiling.count_nulls(tables[name]) for name in table_names}
    return union_with_labels(profiles, "table_name")


def unresolved_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the raw loans with no match in each dimension, grouped by enterprise."""
    tables = Tables(spark, data_dir)
    return IdResolver(*tables.loan_dimensions()).unresolved_by_enterprise(
        tables["loan_records"]
    )


def check_unique(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find duplicate natural keys and tracts with conflicting attributes.

    As with a SQL UNIQUE constraint, keys containing a null never count as duplicates. Borrower
    codes are the exception, since null is a valid code value.
    """
    tables = Tables(spark, data_dir)
    loans = tables["loan_records"]

    def find_non_null_duplicates(df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
        return profiling.find_duplicate_keys(
            df.filter(all_present(*key_cols)), key_cols
        )

    checks = {
        "loan_record": find_non_null_duplicates(loans, LOAN_KEY),
        "tract": find_non_null_duplicates(tract_versions(loans), TRACT_KEY),
        "borrower": profiling.find_duplicate_keys(
            tables["wh_borrowers"], BORROWER_CODES
        ),
        "delinquency": find_non_null_duplicates(
            tables["wh_delinquency"], DELINQUENCY_KEY
        ),
    }
    return union_with_labels(checks, "check_name")


def check_foreign_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find orphaned values in each of the seven foreign keys."""
    tables = Tables(spark, data_dir)
    warehouse_tables = {
        table: tables[export] for export, table in WAREHOUSE_NAMES.items()
    }
    parent_keys = {
        name: df.select(TABLES[name].primary_key)
        for name, df in warehouse_tables.items()
    }
    parent_keys["dim_enterprise"] = build_enterprise_dimension(spark).select(
        "enterprise_id"
    )
    # Exported counties reference their state by FIPS code, so validate against the county list.
    parent_keys["dim_state"] = tables["county_list"].select("state_fips").distinct()
    return union_by_name(
        profiling.find_orphan_keys(
            df, {key.name: parent_keys[key.parent] for key in foreign_keys}
        )
        for name, df in warehouse_tables.items()
        if (foreign_keys := TABLES[name].foreign_keys)
    )


def check_not_null(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per null value in a required fact table column."""
    tables = Tables(spark, data_dir)

    def find_null_violations(export: str) -> DataFrame:
        table = TABLES[WAREHOUSE_NAMES[export]]
        return profiling.find_null_cells(
            tables[export], table.primary_key, table.required
        )

    return union_with_labels(
        {export: find_null_violations(export) for export in _FACT_EXPORTS}, "table_name"
    )


def code_frequencies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count value frequencies per coded loan column to reveal unknown and not-available codes."""
    return compute_code_frequencies(Tables(spark, data_dir)["loan_records"])


def delinquency_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find ranges of missing months within each county's delinquency time series."""
    return find_missing_months(Tables(spark, data_dir)["wh_delinquency"])
