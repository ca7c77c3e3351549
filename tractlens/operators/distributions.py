"""Exact quantiles, modes and histograms, computed from counts per distinct value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.functions.exact import ratio, widen_to_decimal
from tractlens.operators.filters import all_present
from tractlens.operators.keys import add_row_numbers
from tractlens.sources.workspace import create_literal_table, materialize


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``frequency`` of each non-null value within each group."""
    non_null_df = df.filter(all_present(value_col))
    return non_null_df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))


def summarise_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Aggregate value counts into ``n_values``, ``mean_value``, ``max_value`` and named quantiles.

    Quantiles are exact and linearly interpolated. Each group's task processes only its distinct
    values, so this suits codes and low-precision decimals, whose type bounds the cardinality
    regardless of group size. For continuous values use :func:`lower_median`.
    """
    value = F.col(value_col)
    frequency = F.col("frequency")
    summary_df = counts_df.groupBy(*keys).agg(
        F.sum(frequency).alias("n_values"),
        ratio(F.sum(value * widen_to_decimal(frequency)), F.sum(frequency)).alias(
            "mean_value"
        ),
        F.max(value).cast("double").alias("max_value"),
        F.percentile(value, list(probabilities.values()), frequency).alias(
            "_quantiles"
        ),
    )
    quantiles = {
        name: F.col("_quantiles")[index] for index, name in enumerate(probabilities)
    }
    return summary_df.withColumns(quantiles).drop("_quantiles")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute value counts from raw rows and apply :func:`summarise_counts`."""
    return summarise_counts(
        value_counts(df, keys, value_col), keys, value_col, probabilities
    )


def lower_median(df: DataFrame, value_col: str, id_col: str) -> float | None:
    """Return the exact lower median of a column of any cardinality.

    A value in the column exceeds the interpolated median if and only if it exceeds the lower
    median. ``id_col`` breaks ties, which spreads equal values across the sort's partitions.
    """
    values_df = df.filter(all_present(value_col)).select(value_col, id_col)
    median_rank = (values_df.count() + 1) // 2
    if not median_rank:
        return None
    ranked_df = add_row_numbers(values_df, [value_col, id_col], "_rank")
    return (
        ranked_df.filter(F.col("_rank") == median_rank).agg(F.max(value_col)).first()[0]
    )


def most_frequent(
    counts_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], frequency: str
) -> DataFrame:
    """Return the most frequent combination of ``value_cols`` in each group.

    Ties resolve to the smallest combination, compared column by column with nulls last. The
    ``versions`` column holds the number of combinations in the group.
    """
    tiebreak_sql = ", ".join(f"`{name}` IS NULL, `{name}`" for name in value_cols)
    modes_df = counts_df.groupBy(*keys).agg(
        F.expr(f"min(struct(-`{frequency}`, {tiebreak_sql}))").alias("_best"),
        F.count("*").alias("versions"),
    )
    return modes_df.select(*keys, *(f"_best.{name}" for name in value_cols), "versions")


def histogram(
    df: DataFrame, value_col: str, group_col: str, groups: Sequence[str], bins: int
) -> DataFrame:
    """Return each group's ``frequency`` in ``bins`` equal-width bins shared by all groups.

    ``value_col`` must be a decimal or integer column, so binning is exact: a value on an edge falls
    in the upper bin, and the maximum in the last bin. Empty bins are included. Constant input
    produces one bin, and input without values produces none.
    """
    counts_df = materialize(
        value_counts(
            df.filter(F.col(group_col).isin(list(groups))), [group_col], value_col
        )
    )
    low, high = counts_df.agg(F.min(value_col), F.max(value_col)).first()
    if low is None or low == high:
        edges = [] if low is None else [float(low)] * 2
        bin_no = F.lit(1)
    else:
        edges = [float(low + (high - low) * step / bins) for step in range(bins + 1)]
        bin_index = F.call_function(
            "div",
            (F.col(value_col) - low) * widen_to_decimal(F.lit(bins)),
            F.lit(high - low),
        )
        bin_no = F.least(bin_index + 1, F.lit(bins)).cast("int")
    bin_counts_df = counts_df.groupBy(group_col, bin_no.alias("bin_no")).agg(
        F.sum("frequency").alias("frequency")
    )
    all_bins_df = create_literal_table(
        df.sparkSession,
        [
            (group, i, edges[i - 1], edges[i])
            for group in groups
            for i in range(1, len(edges))
        ],
        f"`{group_col}` string, bin_no int, bin_low double, bin_high double",
    )
    return all_bins_df.join(bin_counts_df, [group_col, "bin_no"], "left").fillna(
        0, "frequency"
    )
