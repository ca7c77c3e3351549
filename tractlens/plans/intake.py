"""Jobs that ingest and profile delivered loan files.

Input is read recursively from all files under ``csv_folder`` if given, otherwise from the
``loan_file_lines`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.errors import SourceError
from tractlens.etl import deliveries, loan_files
from tractlens.etl.loan_files import LINE_KEY
from tractlens.sources.releases import publishing
from tractlens.sources.tables import DataDir, Tables


def loan_files_ingest(
    spark: SparkSession,
    data_dir: DataDir = (),
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Parse a delivery into one typed table of loans, and return that table.

    Publishes ``loan_records``, the rejected lines as ``loan_records_quarantine``, and a per-file
    summary as ``file_report``. An invalid file or line does not prevent the rest from loading.
    """
    lines = _load_delivery_lines(spark, data_dir, csv_folder)
    with publishing(spark, output_dir) as release:
        loans = loan_files.write_parsed(release, lines)
        rejected = release.read("loan_records_quarantine")
        release.write("file_report", deliveries.build_load_report(lines, rejected))
    return loans


def loan_files_rejects(
    spark: SparkSession, data_dir: DataDir = (), csv_folder: str | None = None
) -> DataFrame:
    """List the rejected lines and their rejection reasons, for reporting to the sender."""
    lines = _load_delivery_lines(spark, data_dir, csv_folder)
    return loan_files.get_rejected_lines(loan_files.parse_loan_lines(lines))


def source_preview(
    spark: SparkSession,
    data_dir: DataDir = (),
    csv_folder: str | None = None,
    length: int = 5,
) -> DataFrame:
    """Preview the first data lines of every file, and flag empty or unreadable files."""
    return deliveries.preview_files(
        _load_delivery_lines(spark, data_dir, csv_folder), length
    )


def source_file_shapes(
    spark: SparkSession, data_dir: DataDir = (), csv_folder: str | None = None
) -> DataFrame:
    """Report each file's size and columns, and how its header differs from the expected one."""
    return deliveries.profile_file_structure(
        _load_delivery_lines(spark, data_dir, csv_folder)
    )


def header_names(
    spark: SparkSession, data_dir: DataDir = (), csv_folder: str | None = None
) -> DataFrame:
    """List each file's parsed column names, with quotes and padding stripped."""
    headers = loan_files.parse_headers(
        _load_delivery_lines(spark, data_dir, csv_folder)
    )
    names = headers.selectExpr("file_name", "posexplode(names) AS (pos, column_name)")
    return names.selectExpr("file_name", "pos + 1 AS column_no", "column_name")


def infer_file_schemas(
    spark: SparkSession, data_dir: DataDir = (), csv_folder: str | None = None
) -> DataFrame:
    """Infer the type of every column in every file from all of its values."""
    return deliveries.infer_schemas(_load_delivery_lines(spark, data_dir, csv_folder))


def copied_files(
    spark: SparkSession, data_dir: DataDir = (), csv_folder: str | None = None
) -> DataFrame:
    """Detect duplicate files delivered under different names."""
    return deliveries.copies(_load_delivery_lines(spark, data_dir, csv_folder))


def load_files_without_schema(
    spark: SparkSession,
    data_dir: DataDir = (),
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load arbitrary CSV files using inferred schemas; return one row per field.

    Publishes ``file_columns`` and ``file_records``. Skipped records go to
    ``file_records_quarantine``, and files without a usable header to ``unloaded_files``. Use
    ``loaded_file`` to read a single file as a table.
    """
    lines = _load_delivery_lines(spark, data_dir, csv_folder)
    with publishing(spark, output_dir) as release:
        columns = release.write("file_columns", deliveries.infer_schemas(lines))
        release.write_screened(
            "file_records",
            deliveries.parse_typed_records(lines, columns),
            fault="reason",
            accepted_columns=[*LINE_KEY, "cells"],
            quarantined_columns=[*LINE_KEY, "line_text", "reason"],
        )
        files = lines.selectExpr(
            "file_name", "coalesce(problem, 'no header') AS problem"
        )
        release.write(
            "unloaded_files", files.distinct().join(columns, "file_name", "left_anti")
        )
    return release.read("file_records").selectExpr(*LINE_KEY, "inline(cells)")


def loaded_file(spark: SparkSession, data_dir: DataDir, file_name: str) -> DataFrame:
    """Read one file published by ``load_files_without_schema``, using its inferred schema."""
    tables = Tables(spark, data_dir)
    file_filter = F.col("file_name") == file_name
    columns = sorted(tables.as_stored("file_columns").filter(file_filter).collect())
    if not columns:
        raise SourceError(f"No file {file_name} was loaded.")
    values = (
        F.col("cells")[i][f"{column.inferred_type or 'string'}_value"].alias(
            column.column_name
        )
        for i, column in enumerate(columns)
    )
    return tables.as_stored("file_records").filter(file_filter).select(*values)


def _load_delivery_lines(
    spark: SparkSession, data_dir: DataDir, csv_folder: str | None
) -> DataFrame:
    return Tables(spark, data_dir).delivered_lines(csv_folder)
