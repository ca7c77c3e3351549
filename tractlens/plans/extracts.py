"""Jobs that filter the national data by state and metro area and stage the result as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.concurrency import run_concurrently
from tractlens.domain import DEFAULT_METRO, DEFAULT_STATE, ENTERPRISE_NAMES
from tractlens.errors import SourceError
from tractlens.etl import delinquency, dimensions, load_files
from tractlens.etl.loans import IdResolver, compute_control_totals, filter_by_metro
from tractlens.operators.joins import lookup_join
from tractlens.operators.reshape import union_by_name
from tractlens.operators.sizing import prepare_lookup_table
from tractlens.schemas import (
    BORROWER_CODES,
    INPUT_SCHEMAS,
    LOAN_EXTRACT_COLUMNS,
    REGION_LABELS,
    TRACT_ATTRIBUTES,
    TRACT_KEY,
    build_schema,
)
from tractlens.sources.releases import publishing
from tractlens.sources.tables import DataDir, Tables
from tractlens.sources.workspace import materialize

# The name of each enterprise's extract, by enterprise code.
LOAN_EXTRACTS = {
    code: f"loans_{name.lower()}" for code, name in ENTERPRISE_NAMES.items()
}
_OTHER_EXTRACT = "loans_enterprise_"
MAX_EXTRACTS = 100


def extract_loans(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    state: int = DEFAULT_STATE,
    metro: int = DEFAULT_METRO,
) -> DataFrame:
    """Stage the area's loans as one extract per enterprise, and return their union.

    Known enterprises always get an extract; any other code gets one only if it has loans.
    ``rows_kept`` holds the loan count per enterprise code.
    """
    loans = _load_area_loans(spark, data_dir, state, metro).select(
        *LOAN_EXTRACT_COLUMNS
    )
    with publishing(spark, output_dir) as release:
        release.withdraw(
            name for name in release.tables if name.startswith(_OTHER_EXTRACT)
        )
        counts = loans.groupBy("enterprise").agg(F.count("*").alias("loans"))
        count_rows = release.write("rows_kept", counts).take(MAX_EXTRACTS + 1)
        if len(count_rows) > MAX_EXTRACTS:
            raise SourceError(
                f"The loans name over {MAX_EXTRACTS} different enterprises."
            )
        names_by_code = {
            code: f"{_OTHER_EXTRACT}{code}".lower() for code, _ in count_rows
        } | LOAN_EXTRACTS
        split_cases = (
            F.when(loans.enterprise.eqNullSafe(code), i)
            for i, code in enumerate(names_by_code)
        )
        extracts = dict.fromkeys(names_by_code.values(), LOAN_EXTRACT_COLUMNS)
        release.write_split(loans, F.coalesce(*split_cases), extracts, "csv")
    return union_by_name(map(release.read, extracts))


def extract_tracts(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    state: int = DEFAULT_STATE,
    metro: int = DEFAULT_METRO,
) -> DataFrame:
    """Stage one row per distinct tract version found in the area's loans.

    ``tract_loan_counts`` has the same rows plus the loan count for each version.
    """
    versions = dimensions.tract_versions(
        _load_area_loans(spark, data_dir, state, metro)
    )
    with publishing(spark, output_dir) as release:
        tract_loan_counts = release.write("tract_loan_counts", versions, "csv")
        return release.write("tracts", tract_loan_counts.drop("loans"), "csv")


def extract_borrowers(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    state: int = DEFAULT_STATE,
    metro: int = DEFAULT_METRO,
) -> DataFrame:
    """Stage the record number and borrower codes of every loan in the area."""
    loans = _load_area_loans(spark, data_dir, state, metro)
    with publishing(spark, output_dir) as release:
        return release.write(
            "borrowers", loans.select("record_num_sf_ctf", *BORROWER_CODES), "csv"
        )


def scope_delinquency(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    state: int = DEFAULT_STATE,
    metro: int = DEFAULT_METRO,
) -> DataFrame:
    """Stage the wide-format delinquency rows for the counties that have loans in the area.

    Returns each staged row's region labels, normalised FIPS code and count of non-null months.
    """
    counties = materialize(
        dimensions.get_distinct_counties(
            _load_area_loans(spark, data_dir, state, metro)
        )
    )
    filtered_by_type = {
        rate_type: delinquency.filter_by_counties(wide_df, counties)
        for rate_type, wide_df in Tables(spark, data_dir).wide_delinquency().items()
    }
    with publishing(spark, output_dir) as release:
        release.write_all(
            {
                f"delinquency_{rate_type}": wide_df
                for rate_type, wide_df in filtered_by_type.items()
            },
            "csv",
        )
    return delinquency.build_region_series(filtered_by_type).selectExpr(
        "delinquency_type",
        *REGION_LABELS,
        "fips_code AS fips",
        "array_size(array_compact(rates)) AS months_filled",
    )


def reload_loan_extracts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read both enterprises' extracts from the first folder that contains both.

    Folders are never mixed, so a stale file cannot be paired with a fresh one. Every row is tagged
    with its ``source_folder``.
    """
    folder = Tables(spark, data_dir).first_with_all(list(LOAN_EXTRACTS.values()))
    staged = Tables(spark, folder)
    schema = build_schema(*LOAN_EXTRACT_COLUMNS)
    loans = union_by_name(staged.read(name, schema) for name in LOAN_EXTRACTS.values())
    return loans.withColumn("source_folder", F.lit(folder.rsplit("/", 1)[-1]))


def reconcile_loan_extracts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the extracts' control totals per enterprise, to reconcile them with the source."""
    return compute_control_totals(
        reload_loan_extracts(spark, data_dir), "enterprise", "source_folder"
    )


def reassemble_extracts(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``loan_records`` by joining the staged loan and tract extracts.

    This lets the dashboard and the study run when only the extracts are available. Each loan in
    every enterprise's extract appears exactly once. A tract staged in several versions uses the one
    with the most loans and is listed in ``tract_conflicts``. The extracts have no borrower codes.
    """
    tables = Tables(spark, data_dir)
    staged = Tables(spark, tables.first_with_all(list(LOAN_EXTRACTS.values())))
    other_extracts = sorted(
        name for name in staged.names() if name.startswith(_OTHER_EXTRACT)
    )
    names = [*LOAN_EXTRACTS.values(), *other_extracts]
    schema = build_schema(*LOAN_EXTRACT_COLUMNS)
    tract_counts_schema = build_schema(*TRACT_KEY, *TRACT_ATTRIBUTES).add(
        "loans", "long"
    )
    versions = tables.read("tract_loan_counts", tract_counts_schema)
    attributes = prepare_lookup_table(
        dimensions.select_most_frequent_versions(versions)
    )
    loans = lookup_join(
        union_by_name(staged.read(name, schema) for name in names),
        attributes,
        TRACT_KEY,
    )
    with publishing(spark, output_dir) as release:
        release.write_all(
            {
                "loan_records": loans.to(INPUT_SCHEMAS["loan_records"]),
                "tract_conflicts": dimensions.find_conflicting_tracts(versions),
            }
        )
    return release.read("loan_records")


def export_csv(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    table: str = "wh_delinquency",
) -> DataFrame:
    """Export any input or published table as CSV with a header, and return it as read back."""
    tables = Tables(spark, data_dir)
    df = tables[table] if table in INPUT_SCHEMAS else tables.as_stored(table)
    with publishing(spark, output_dir) as release:
        return release.write(table, df, "csv")


def export_load_files(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Export tracts, loans and delinquency as six CSV files for a database; return control totals.

    IDs are resolved against the stored dimensions. Totals are computed by re-reading the files.
    """
    tables = Tables(spark, data_dir)
    loans = tables["loan_records"]
    county_ids = dimensions.build_county_lookup(tables["wh_counties"])
    tracts = dimensions.resolve_tract_versions(loans, county_ids)
    facts = IdResolver(*tables.loan_dimensions()).resolve(loans)
    rates = delinquency.build_delinquency_facts(tables.wide_delinquency(), county_ids)
    with publishing(spark, output_dir) as release:
        run_concurrently(
            spark,
            lambda: load_files.write_tracts(release, tracts),
            lambda: load_files.write_loans(release, facts),
            lambda: load_files.write_delinquency(release, rates),
        )
    return load_files.compute_column_totals(release)


def _load_area_loans(
    spark: SparkSession, data_dir: DataDir, state: int, metro: int
) -> DataFrame:
    return filter_by_metro(Tables(spark, data_dir)["loan_records"], state, metro)
