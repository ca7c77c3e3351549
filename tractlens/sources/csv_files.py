"""Read and write CSV files that share a header layout. Use ``etl.loan_files`` for mixed layouts."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tractlens.functions.csv_text import quoted

# Use a header row, escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with all columns as strings."""
    # Without enforceSchema=False a file with a different column order would be read by position.
    return trim_headers(
        spark.read.csv(path, **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    )


def write_lossless_csv(
    df: DataFrame, path: str, partition_by: str | None = None
) -> bool:
    """Write CSV with nulls as empty fields and empty strings as ``""``.

    Return whether any string value contains a line break.
    """
    string_columns = _get_string_columns(df.schema)
    observation = Observation()
    if string_columns:
        concatenated = F.concat_ws("", *map(quoted, string_columns))
        df = df.observe(
            observation, F.count_if(concatenated.rlike(r"[\r\n]")).alias("breaks")
        )
    df.write.options(**CSV_OPTIONS).save(path, "csv", partitionBy=partition_by)
    return bool(string_columns) and any(observation.get.values())


def read_lossless_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType, multiline: bool
) -> DataFrame:
    """Read files written by :func:`write_lossless_csv`.

    Set ``multiline`` if strings may contain line breaks; this makes the files non-splittable.
    """
    # Spark would read empty strings as null, so map them to a unique sentinel and then strip it.
    sentinel = uuid.uuid4().hex
    options = {"emptyValue": sentinel, "multiLine": multiline}
    df = spark.read.csv(list(paths), schema, **CSV_OPTIONS, **options)
    restored_columns = {
        name: F.replace(quoted(name), F.lit(sentinel))
        for name in _get_string_columns(schema)
    }
    return df.withColumns(restored_columns)


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every column name."""
    return df.toDF(*(name.strip() for name in df.columns))


def _get_string_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]
