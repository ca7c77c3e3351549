"""Profile and validate delivered files before and after loading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractlens.etl.loan_files import (
    LINE_KEY,
    parse_headers,
    is_data_line,
    parse_loan_headers,
    split_lines,
)
from tractlens.functions import csv_text
from tractlens.operators.joins import join_null_safe, lookup_join
from tractlens.operators.sizing import prepare_lookup_table
from tractlens.schemas import LOAN_COLUMNS

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

# Number of integer chunks taken from a SHA-256 digest, and hex digits per chunk.
_DIGEST_PARTS, _PART_DIGITS = 4, 15


def get_file_statuses(lines: DataFrame) -> DataFrame:
    """Return each file's ``status``, ``data_lines`` count and, if unreadable, its ``problem``.

    The status is ``ok``, ``empty`` or ``unreadable``.
    """
    status = (
        F.when(F.col("names").isNull(), "unreadable")
        .when(F.col("data_lines") == 0, "empty")
        .otherwise("ok")
    )
    files = _count_data_lines(lines).join(
        parse_loan_headers(lines), "file_name", "left"
    )
    problem = F.coalesce("problem", F.when(F.col("names").isNull(), "no loan header"))
    return files.select(
        "file_name", status.alias("status"), "data_lines", problem.alias("problem")
    )


def build_load_report(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Extend :func:`get_file_statuses` with rejected and accepted line counts per file."""
    rejected_counts = rejected.groupBy("file_name").agg(
        F.count("*").alias("rejected_lines")
    )
    return (
        get_file_statuses(lines)
        .join(rejected_counts, "file_name", "left")
        .fillna(0, "rejected_lines")
        .withColumn("accepted_lines", F.col("data_lines") - F.col("rejected_lines"))
    )


def preview_files(lines: DataFrame, max_lines: int) -> DataFrame:
    """Return the first data lines of each ``ok`` file, and one status row for each other file."""
    # Spark applies the row_number limit in each task before the shuffle, so only a few lines per
    # task are shuffled, even for a large file.
    row_number = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    first_lines = (
        lines.filter(is_data_line())
        .withColumn("position", row_number)
        .filter(F.col("position") <= max_lines)
        .selectExpr("file_name AS previewed_file", "line_no", "line_text")
    )
    return (
        get_file_statuses(lines)
        .join(
            first_lines, F.expr("file_name = previewed_file AND status = 'ok'"), "left"
        )
        .select("file_name", "status", "line_no", "line_text")
    )


def profile_file_structure(lines: DataFrame) -> DataFrame:
    """Report each file's data line count, columns, and number of missing and extra columns."""
    expected = f"array{LOAN_COLUMNS}"
    files = _count_data_lines(lines).join(parse_headers(lines), "file_name", "left")
    return files.selectExpr(
        "file_name",
        "data_lines",
        "array_size(names) AS column_count",
        "array_join(names, '|') AS column_names",
        f"array_size(array_except({expected}, names)) AS missing_columns",
        f"array_size(filter(names, name -> NOT array_contains({expected}, name))) AS extra_columns",
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the non-null values for each column of each file.

    Fields are aggregated by their line's field count before the join to the headers. This excludes
    lines with the wrong number of fields without joining the individual lines.
    """
    type_index = f"""CASE
        WHEN value IS NULL THEN NULL
        WHEN {csv_text.matches("value", csv_text.INTEGER)}
            AND try_cast(value AS bigint) IS NOT NULL THEN 0
        WHEN {csv_text.matches("value", csv_text.SCIENTIFIC_DECIMAL)} THEN 1
        ELSE 2
    END"""
    key_columns = ["file_name", "width", "pos"]
    field_stats = (
        split_lines(lines.filter(is_data_line()))
        .selectExpr("file_name", "array_size(fields) AS width", "posexplode(fields)")
        .selectExpr(*key_columns, f"{csv_text.present('col')} AS value")
        .groupBy(key_columns)
        .agg(
            F.count("value").alias("n_values"),
            F.max(F.expr(type_index)).alias("type_no"),
        )
    )
    header_columns = parse_headers(lines).selectExpr(
        "file_name",
        "array_size(names) AS width",
        "posexplode(names) AS (pos, column_name)",
    )
    return header_columns.join(field_stats, key_columns, "left").selectExpr(
        "file_name",
        "pos + 1 AS column_no",
        "column_name",
        "coalesce(n_values, 0) AS n_values",
        f"get(array{INFERRED_TYPES}, type_no) AS inferred_type",
    )


def parse_typed_records(lines: DataFrame, columns: DataFrame) -> DataFrame:
    """Parse each data line using its file's ``columns`` from :func:`infer_schemas`.

    Valid lines get ``cells``: one struct per column, with the value in the field for its type.
    Rejected lines get a ``reason``: ``header`` if the file has no header, otherwise ``shape``.
    """
    column = F.struct("column_no", "column_name", "inferred_type")
    schemas = columns.groupBy("file_name").agg(
        F.sort_array(F.collect_list(column)).alias("layout")
    )
    value_fields = ", ".join(
        f"if(head.inferred_type = '{data_type}', {data_type}({csv_text.present('field')}), NULL)"
        f" AS {data_type}_value"
        for data_type in INFERRED_TYPES
    )
    cell = f"struct(head.column_no AS column_no, head.column_name AS column_name, {value_fields})"
    reason = """CASE
        WHEN layout IS NULL THEN 'header'
        WHEN NOT array_size(layout) <=> array_size(fields) THEN 'shape'
    END"""
    return (
        lookup_join(
            lines.filter(is_data_line()), prepare_lookup_table(schemas), ["file_name"]
        )
        .withColumn("fields", F.expr(csv_text.split_fields("line_text")))
        .withColumn("reason", F.expr(reason))
        .selectExpr(
            *LINE_KEY,
            "line_text",
            "reason",
            f"if(reason IS NULL, zip_with(layout, fields, (head, field) -> {cell}), NULL) AS cells",
        )
    )


def copies(lines: DataFrame) -> DataFrame:
    """Detect duplicate files. ``original_file`` is the shortest name among identical files.

    Files are compared by a 240-bit fingerprint: the XOR of the SHA-256 digests of their numbered
    lines. XOR is order-independent, so only one small row per file and task is shuffled. A file
    that could not be read is never marked as a duplicate.
    """
    digest_parts = {
        f"part_{i}": f"bigint(conv(substr(digest, {i * _PART_DIGITS + 1}, {_PART_DIGITS}), 16, 10))"
        for i in range(_DIGEST_PARTS)
    }
    fingerprints = (
        lines.withColumn(
            "content", F.expr("nvl2(problem, '!' || file_name, ':' || line_text)")
        )
        .selectExpr("file_name", "sha2(line_no || content, 256) AS digest")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.expr(f"bit_xor({expr}) AS {name}")
                for name, expr in digest_parts.items()
            ),
        )
    )
    fingerprint_columns = ["line_count", *digest_parts]
    shortest_name = F.min(F.struct(F.length("file_name"), "file_name"))["file_name"]
    originals = fingerprints.groupBy(fingerprint_columns).agg(
        shortest_name.alias("original_file")
    )
    return join_null_safe(fingerprints, originals, fingerprint_columns).selectExpr(
        "file_name",
        "original_file",
        "file_name != original_file AS is_copy",
        "line_count",
    )


def _count_data_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        F.count_if(is_data_line()).alias("data_lines"),
        F.max("problem").alias("problem"),
    )
