"""Deterministic train/test splits and the cluster bootstrap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.functions.draws import uniform, uniform_to_poisson
from tractlens.functions.exact import exact_sum
from tractlens.operators.filters import all_present


def is_test_row(keys: Sequence[str], test_fraction: float, seed: int) -> Column:
    """Flag rows in the test set. Rows with the same key are assigned to the same split."""
    return uniform(seed, *keys) < test_fraction


def split_duplicate_counts(df: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Deduplicate rows and split each row's count into ``n_train`` and ``n_test``.

    ``n_test`` is the count times ``test_fraction``, stochastically rounded. Each row is therefore
    held out with that probability, and heavily duplicated rows cannot skew the split.
    """
    n_test = F.floor(F.count("*") * test_fraction + uniform(seed, *df.columns))
    counts = ((F.count("*") - n_test).alias("n_train"), n_test.alias("n_test"))
    return df.groupBy(*df.columns).agg(*counts)


def bootstrap_mean_difference(
    df: DataFrame,
    cluster_keys: Sequence[str],
    flag_col: str,
    value_col: str,
    resamples: int,
    seed: int,
) -> DataFrame:
    """Estimate the difference in means (flag 1 minus flag 0) with a cluster bootstrap interval.

    Returns one row with ``n_clusters``, the observed ``gap``, the standard deviation of the
    resampled gaps (``std_error``), and their 2.5th and 97.5th percentiles (``ci_low`` and
    ``ci_high``). Resamples missing either flag value are skipped.

    Each cluster gets a Poisson(1) weight in each resample, which allows sampling with replacement
    independently per cluster (Hanley and MacGibbon, 2006). Rows are pre-aggregated by cluster, and
    each task emits one row per resample.
    """
    valid_df = df.filter(
        all_present(*cluster_keys, value_col) & F.col(flag_col).isin(0, 1)
    ).selectExpr(
        *cluster_keys,
        *(
            f"if(`{flag_col}` = {flag}, `{value_col}`, NULL) AS value_{flag}"
            for flag in (0, 1)
        ),
    )
    clusters_df = valid_df.groupBy(*cluster_keys).agg(
        *(F.count(f"value_{flag}").alias(f"n_{flag}") for flag in (0, 1)),
        *(
            exact_sum(valid_df, f"value_{flag}").cast("double").alias(f"sum_{flag}")
            for flag in (0, 1)
        ),
    )

    # Resample 0 is the original, unweighted data.
    is_observed = F.col("resample") == 0
    weighted_df = (
        clusters_df.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(resamples)))
        )
        .withColumn("draw", uniform(seed, *cluster_keys, "resample"))
        .withColumn(
            "times", F.when(is_observed, 1).otherwise(uniform_to_poisson("draw"))
        )
    )
    mean_1, mean_0 = (
        F.expr(f"try_divide(sum(times * sum_{flag}), sum(times * n_{flag}))")
        for flag in (1, 0)
    )
    gaps_df = weighted_df.groupBy("resample").agg(
        F.count("*").alias("clusters"), (mean_1 - mean_0).alias("gap")
    )
    resampled_gap = F.when(~is_observed, F.col("gap"))
    return gaps_df.agg(
        F.coalesce(F.max("clusters"), F.lit(0)).alias("n_clusters"),
        F.max(F.when(is_observed, F.col("gap"))).alias("gap"),
        F.stddev_samp(resampled_gap).alias("std_error"),
        F.percentile(resampled_gap, 0.025).alias("ci_low"),
        F.percentile(resampled_gap, 0.975).alias("ci_high"),
    )
