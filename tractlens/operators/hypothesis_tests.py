"""The two-sample t-test and the Pearson correlation test, each computed in a single aggregation."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.functions.exact import exact_sum, ratio, widen_to_decimal
from tractlens.functions.significance import two_sided_p
from tractlens.operators.filters import all_present
from tractlens.operators.keys import add_row_numbers
from tractlens.sources.workspace import materialize

# A correlation this close to 1 or -1 differs from it only by rounding error.
_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-14

# Wide enough for any sum of a measure, and narrow enough to be multiplied by a count exactly.
_SUM_TYPE = "decimal(28, 4)"


def compute_sample_moments(
    df: DataFrame, flag_col: str, metrics: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the moments of the flag 1 and flag 0 samples per group and ``metric``.

    Each sample has a count (``n_1``, ``n_0``), an exact sum (``sum_1``, ``sum_0``) and a population
    variance (``variance_1``, ``variance_0``). Nulls are ignored. Without keys, the result always
    has one row per metric.
    """
    sample_exprs = {
        f"_{index}_{flag}": f"if(`{flag_col}` = {flag}, `{metric}`, NULL)"
        for index, metric in enumerate(metrics)
        for flag in (1, 0)
    }
    samples_df = df.filter(F.col(flag_col).isin(0, 1)).selectExpr(
        *keys, *(f"{expr} AS {name}" for name, expr in sample_exprs.items())
    )
    moments_df = samples_df.groupBy(*keys).agg(
        *(F.count(name).alias(f"n{name}") for name in sample_exprs),
        *(exact_sum(samples_df, name).alias(f"sum{name}") for name in sample_exprs),
        *(F.var_pop(name).alias(f"variance{name}") for name in sample_exprs),
    )
    return _unpivot_metrics(moments_df, metrics, keys)


def merge_moments(
    partials_df: DataFrame, flag_col: str, metrics: Sequence[str]
) -> DataFrame:
    """Merge each flag's partial aggregates into the format of :func:`compute_sample_moments`.

    Each input row has ``<metric>_count``, ``<metric>_sum`` and a population ``<metric>_variance``.
    """
    means = {
        f"{m}_mean": ratio(F.col(f"{m}_sum"), F.col(f"{m}_count")) for m in metrics
    }
    agg_exprs = []
    for (index, metric), flag in product(enumerate(metrics), (1, 0)):
        count, total, mean, variance = (
            f"if(`{flag_col}` = {flag}, `{metric}_{stat}`, NULL)"
            for stat in ("count", "sum", "mean", "variance")
        )
        within_variance, grand_mean, mean_square = (
            f"try_divide(sum({count} * {value}), sum({count}))"
            for value in (variance, mean, f"{mean} * {mean}")
        )
        # Use exactly zero when all means are equal, as the formula would leave rounding error.
        variance_of_means = f"greatest({mean_square} - {grand_mean} * {grand_mean}, 0D)"
        between_variance = f"if(min({mean}) < max({mean}), {variance_of_means}, 0D)"
        agg_exprs += [
            f"zeroifnull(sum({count})) AS n_{index}_{flag}",
            f"cast(sum({total}) AS {_SUM_TYPE}) AS sum_{index}_{flag}",
            f"{within_variance} + {between_variance} AS variance_{index}_{flag}",
        ]
    return _unpivot_metrics(
        partials_df.withColumns(means).selectExpr(*agg_exprs), metrics
    )


def sample_mean(flag: int, decimal_places: int | None = None) -> Column:
    """Return the mean of one sample from :func:`compute_sample_moments`."""
    return ratio(F.col(f"sum_{flag}"), F.col(f"n_{flag}"), decimal_places)


def mean_difference(decimal_places: int | None = None) -> Column:
    """Return the flag 1 mean minus the flag 0 mean, using one division so equal means give 0."""
    n_1 = widen_to_decimal(F.col("n_1"))
    n_0 = widen_to_decimal(F.col("n_0"))
    return ratio(F.col("sum_1") * n_0 - F.col("sum_0") * n_1, n_1 * n_0, decimal_places)


def pooled_ttest(moments_df: DataFrame) -> DataFrame:
    """Add the ``difference``, ``t_stat`` and two-sided ``p_value`` of a pooled t-test.

    Expects the output of :func:`compute_sample_moments`. The result is null if a sample is empty,
    there are no degrees of freedom, or the pooled variance is zero.
    """
    squared_deviations = "variance_1 * n_1 + variance_0 * n_0"
    std_error = F.expr(
        f"sqrt(try_divide({squared_deviations}, n_1 + n_0 - 2)"
        " * (try_divide(1, n_1) + try_divide(1, n_0)))"
    )
    return (
        moments_df.withColumn("difference", mean_difference())
        .withColumn("t_stat", F.try_divide(F.col("difference"), std_error))
        .withColumn("p_value", two_sided_p(F.col("t_stat"), F.expr("n_1 + n_0 - 2")))
    )


def apply_benjamini_hochberg(
    tests_df: DataFrame, keys: Sequence[str], false_discovery_rate: float
) -> DataFrame:
    """Return the tests that remain significant after the Benjamini-Hochberg (1995) correction.

    Adds ``p_rank``, the rank by ascending ``p_value``. Tests with a null p-value are excluded.
    """
    valid_df = materialize(tests_df.filter(all_present("p_value")))
    ranked_df = add_row_numbers(valid_df, ["p_value", *keys], "p_rank")
    meets_threshold = (
        F.col("p_value") * valid_df.count() <= F.col("p_rank") * false_discovery_rate
    )
    cutoff_rank = ranked_df.filter(meets_threshold).agg(F.max("p_rank")).first()[0]
    return ranked_df.filter(F.col("p_rank") <= cutoff_rank)


def correlation(x: str, y: str) -> Column:
    """Return Pearson's r of two non-null columns, or null for a constant, where ``corr`` fails."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(F.abs(r) > _PERFECT_CORRELATION_THRESHOLD, F.signum(r)).otherwise(r)


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the sample size ``n``, correlation ``r`` and two-sided ``p_value``.

    ``r`` and ``p_value`` are null with fewer than three points or if either column is constant.
    """
    count = F.count("*")
    r = F.col("r")
    dof = F.col("n") - 2
    stats_df = df.filter(all_present(x, y)).agg(
        count.alias("n"), F.when(count >= 3, correlation(x, y)).alias("r")
    )
    t_stat = r * F.sqrt(F.try_divide(dof, 1 - r * r))
    p_value = F.when(F.abs(r) == 1, 0.0).otherwise(two_sided_p(t_stat, dof))
    return stats_df.withColumn("p_value", p_value)


def _unpivot_metrics(
    moments_df: DataFrame, metrics: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    sample_stats = [
        (stat, flag) for stat in ("n", "sum", "variance") for flag in (1, 0)
    ]
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            *(
                F.expr(f"{stat}_{index}_{flag} AS {stat}_{flag}")
                for stat, flag in sample_stats
            ),
        )
        for index, metric in enumerate(metrics)
    ]
    return moments_df.select(*keys, F.inline(F.array(*metric_structs)))
