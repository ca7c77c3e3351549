"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.operators.sizing import fits_broadcast, get_fixed_width_bytes

# Maximum number of hot keys to salt. Any other key accounts for less than 1% of the rows.
_MAX_SALTED_KEYS = 100

# Fraction of rows sampled to detect hot keys. Sampling error affects performance, not correctness.
_SAMPLE_FRACTION = 0.01


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key.

    Broadcasts the lookup table if it is under the broadcast threshold, and otherwise falls back to
    :func:`salted_join`. ``how`` must be inner or one of the left join types.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how, counts)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting the most frequent keys of ``df``.

    Hot keys are salted by input partition, and matching lookup rows are replicated for each salt.
    Adaptive query execution (AQE) alone is not enough: it detects skew by compressed partition
    size, and identical rows compress to almost nothing.

    ``counts`` holds the join keys and their row ``count``. If omitted, the keys of ``df`` are
    scanned an extra time, so ``df`` should then be cheap to compute.
    """
    key_hash = F.xxhash64(*join_keys)
    if counts is None:
        counts = sample_key_counts(df, join_keys)
    hot_key_hashes = (
        counts.orderBy(F.desc("count")).select(key_hash).take(_MAX_SALTED_KEYS)
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.when(
        key_hash.isin([value for (value,) in hot_key_hashes]), n_partitions
    ).otherwise(1)

    # Unlike a random salt, the partition id is stable across task retries.
    salted_df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    if not get_fixed_width_bytes(lookup_df.schema):
        # Force a sort-merge join, or Spark would broadcast strings based on compressed file size.
        replicated_df = replicated_df.hint("merge")
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def sample_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``count`` per key in a sample of the rows, for hot key detection."""
    return df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns of ``left_df``.

    Spark partitions a null-safe join by derived expressions, so it never shares a shuffle with an
    upstream or downstream aggregation on the same keys. This lets AQE split skewed partitions,
    which it does not do for a shared shuffle.
    """
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())
