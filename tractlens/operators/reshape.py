"""Union DataFrames and reshape them between long and wide formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply :func:`union_by_name`, with each DataFrame's name in a leading ``label_col`` column."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_entries(
    label_col: str, entries: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Generate one row per entry, with its key in ``label_col`` followed by its columns."""
    structs = [
        F.struct(
            F.lit(key).alias(label_col),
            *(col.alias(name) for name, col in columns.items())
        )
        for key, columns in entries.items()
    ]
    return F.inline(F.array(*structs))


def pivot_mean(
    df: DataFrame, keys: Sequence[str], pivot_col: str, value_col: str
) -> DataFrame:
    """Group by ``keys``, pivot on ``pivot_col`` and average ``value_col``.

    Rows and columns with only null values are omitted. Spark limits the number of columns to
    ``spark.sql.pivotMaxValues``.
    """
    valid_df = df.dropna(subset=[pivot_col, value_col])
    return (
        valid_df.groupBy(*keys)
        .pivot(pivot_col)
        .agg(F.avg(F.col(value_col).cast("double")))
    )
