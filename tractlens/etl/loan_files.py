"""Parse delivered loan files with differing headers.

A delivery is a table of lines (``file_name``, ``line_no``, ``line_text``) in which line 1 of each
file is its header. Lines are parsed in their existing partitions; no step shuffles a whole file
into one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.functions import csv_text
from tractlens.operators.coercion import coerce_to_schema
from tractlens.operators.joins import lookup_join
from tractlens.operators.sizing import prepare_lookup_table
from tractlens.schemas import LOAN_COLUMNS, build_schema
from tractlens.sources.releases import Release

LINE_KEY = ("file_name", "line_no")

# A file is treated as a loan file only if its header contains this column.
SIGNATURE_COLUMN = "record_num_sf_ctf"


def is_data_line() -> Column:
    """Return a predicate for non-blank lines after the header."""
    return F.expr("line_no > 1 AND trim(line_text) != ''")


def split_lines(lines: DataFrame) -> DataFrame:
    """Return each line's ``file_name`` and ``fields``, dropping lines with an unclosed quote."""
    # The generator blocks predicate pushdown, which would repeat the split for every later filter.
    fields = f"explode(array({csv_text.split_fields('line_text')})) AS fields"
    return lines.selectExpr("file_name", fields).filter("fields IS NOT NULL")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return each header's ``file_name`` and trimmed column ``names``.

    Headers that are blank or have an unclosed quote are skipped.
    """
    header_lines = split_lines(lines.filter("line_no = 1 AND trim(line_text) != ''"))
    return header_lines.selectExpr(
        "file_name", "transform(fields, name -> trim(name)) AS names"
    )


def parse_loan_headers(lines: DataFrame) -> DataFrame:
    """Return the output of :func:`parse_headers` for loan files only."""
    return parse_headers(lines).filter(F.array_contains("names", SIGNATURE_COLUMN))


def parse_loan_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed loan columns, with a ``reason`` if it is rejected.

    Columns are resolved by name from each file's header; extra columns are ignored and missing ones
    are null. The reason is the first failed check: ``header`` (not a loan file), ``shape`` (an
    unclosed quote or the wrong number of fields), then ``value``, for which ``bad_columns`` lists
    the columns that failed type conversion.
    """
    positions = (
        f"transform(array{LOAN_COLUMNS}, name -> int(array_position(names, name)) - 1)"
    )
    layouts = parse_loan_headers(lines).selectExpr(
        "file_name", "array_size(names) AS width", f"{positions} AS positions"
    )
    line_columns = (*LINE_KEY, "line_text")
    raw_df = (
        lookup_join(
            lines.filter(is_data_line()), prepare_lookup_table(layouts), ["file_name"]
        )
        .withColumn("fields", F.expr(csv_text.split_fields("line_text")))
        .selectExpr(
            *line_columns,
            """CASE
                WHEN width IS NULL THEN 'header'
                WHEN NOT width <=> array_size(fields) THEN 'shape'
            END AS fault""",
            *(
                f"get(fields, positions[{i}]) AS {name}"
                for i, name in enumerate(LOAN_COLUMNS)
            ),
        )
    )
    return coerce_to_schema(
        raw_df, build_schema(*LOAN_COLUMNS), keep=(*line_columns, "fault")
    ).selectExpr(
        *line_columns,
        *LOAN_COLUMNS,
        "coalesce(fault, if(bad_columns IS NOT NULL, 'value', NULL)) AS reason",
        "if(fault IS NULL, bad_columns, NULL) AS bad_columns",
    )


def write_parsed(release: Release, lines: DataFrame) -> DataFrame:
    """Write ``loan_records``, quarantine the rejected lines, and return the accepted loans."""
    release.write_screened(
        "loan_records",
        parse_loan_lines(lines),
        fault="reason",
        accepted_columns=[*LINE_KEY, *LOAN_COLUMNS],
        quarantined_columns=[*LINE_KEY, "line_text", "reason", "bad_columns"],
    )
    return release.read("loan_records")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the file name, line number, ``reason`` and ``bad_columns`` of each rejected line."""
    # Use a generator because a filter would be pushed down below the parsing step and repeat all of
    # the parsing for every column.
    rejection = F.array(F.struct(*LINE_KEY, "reason", "bad_columns"))
    return parsed.select(F.inline(F.when(F.col("reason").isNotNull(), rejection)))
