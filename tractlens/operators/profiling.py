"""Data profiling: row counts, nulls, duplicate keys and orphaned foreign keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.functions.csv_text import quoted
from tractlens.operators.reshape import explode_entries, union_with_labels


def count_rows(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return each table's ``row_count``, with the table name in ``label_col``."""
    row_count = F.count("*").alias("row_count")
    return union_with_labels(
        {name: df.agg(row_count) for name, df in tables.items()}, label_col
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``null_count`` for every column in one pass."""
    non_null_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts_df = df.selectExpr(
        "count(*) AS row_count", f"array({non_null_sql}) AS filled"
    )
    counts_by_column = F.map_from_arrays(F.lit(df.columns), "filled")
    return counts_df.select("row_count", F.explode(counts_by_column)).selectExpr(
        "key AS column_name", "row_count", "row_count - value AS null_count"
    )


def find_null_cells(
    df: DataFrame, id_col: str, required_cols: Sequence[str]
) -> DataFrame:
    """Return the ``row_id`` and ``column_name`` of every null in the required columns."""
    invalid_df = df.filter(
        " OR ".join(f"{quoted(name)} IS NULL" for name in required_cols)
    )
    names = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in required_cols))
    )
    return invalid_df.select(
        F.col(id_col).alias("row_id"), F.explode(names).alias("column_name")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``key_text`` and ``occurrences`` for each duplicate key. Nulls compare as equal."""
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("occurrences"))
    return counts_df.filter("occurrences > 1").select(
        key_text(keys).alias("key_text"), "occurrences"
    )


def key_text(keys: Sequence[str]) -> Column:
    """Concatenate the key columns with ``|``, rendering nulls as the string ``null``."""
    parts = ", ".join(f"coalesce(string({quoted(name)}), 'null')" for name in keys)
    return F.expr(f"concat_ws('|', {parts})")


def find_orphan_keys(
    child_df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``constraint_name``, ``missing_value`` and ``orphan_rows`` per orphaned foreign key.

    ``parents`` maps each constraint to a single-column DataFrame of valid keys, whose column name
    matches the child's. The child is scanned once for all constraints and aggregated to distinct
    values before the join.
    """
    foreign_keys = {
        name: {"missing_value": F.col(parent_df.columns[0]).cast("bigint")}
        for name, parent_df in parents.items()
    }
    join_keys = ["constraint_name", "missing_value"]
    counts_df = (
        child_df.select(explode_entries("constraint_name", foreign_keys))
        .filter("missing_value IS NOT NULL")
        .groupBy(join_keys)
        .agg(F.count("*").alias("orphan_rows"))
    )
    parent_keys = {name: df.toDF("missing_value") for name, df in parents.items()}
    return counts_df.join(
        union_with_labels(parent_keys, "constraint_name"), join_keys, "left_anti"
    )
