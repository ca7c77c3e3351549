"""Surrogate keys and row numbers for tables too large to number in a single task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlens.operators.joins import lookup_join
from tractlens.sources.workspace import materialize

_HASH_SLOTS = 2**40


def add_surrogate_keys(
    rows: DataFrame,
    natural_key: Sequence[str],
    id_col: str,
    after: int = 0,
    slots: int = _HASH_SLOTS,
) -> DataFrame:
    """Prepend a column of unique ids greater than ``after``. The natural key must be unique.

    Each id is derived from the natural key's hash slot. Collisions are resolved by ranking the keys
    in a slot and offsetting each by a further multiple of ``slots``. This needs one shuffle and no
    global sort, is independent of row order, and keeps nearly all ids stable when other rows are
    inserted or deleted.
    """
    # Cast to string because xxhash64 skips nulls, so (1, null) and (null, 1) would collide.
    key_string = F.struct(*natural_key).cast("string")
    rank = F.row_number().over(Window.partitionBy("_slot").orderBy(*natural_key))
    surrogate_key = (rank.cast("bigint") - 1) * slots + F.col("_slot") + (after + 1)
    hashed_df = rows.withColumn("_slot", F.pmod(F.xxhash64(key_string), F.lit(slots)))
    return hashed_df.select(surrogate_key.alias(id_col), *rows.columns)


def fill_missing_keys(
    rows: DataFrame, natural_key: Sequence[str], id_col: str, after: int
) -> DataFrame:
    """Replace null ids with new surrogate keys greater than ``after``. Scans ``rows`` twice."""
    missing_id_df = rows.filter(F.col(id_col).isNull()).drop(id_col)
    return rows.filter(F.col(id_col).isNotNull()).unionByName(
        add_surrogate_keys(missing_id_df, natural_key, id_col, after)
    )


def get_max_key(rows: DataFrame, id_col: str) -> int:
    """Return the highest id in use, or 0 for an empty table."""
    return rows.agg(F.max(id_col)).first()[0] or 0


def add_row_numbers(
    rows: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number following the total ordering given by ``order``.

    The rows are globally sorted and materialized so that their partitioning cannot change. Each
    partition's row numbers are then offset by the row count of the preceding partitions.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.count("*"), F.max("_position")).collect()
    )
    offsets, cumulative_count = [], 0
    for partition_id, row_count, max_position in sorted(partition_stats):
        cumulative_count += row_count
        offsets += [0] * (partition_id - len(offsets)) + [
            cumulative_count - max_position
        ]
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
        F.col("_partition")
    ]
    return sorted_df.select(
        *rows.columns, (F.col("_position") + offset).alias(output_col)
    )


def positions_within(
    rows: DataFrame, group: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, plus ``group_size`` and ``group_id``.

    Unlike a window function, this distributes a large group across many tasks. Null keys form their
    own group. Group ids ascend in key order, nulls first. Scans ``rows`` twice.
    """
    numbered_df = add_row_numbers(rows, [*group, *order], "_no").withColumn(
        "_group", F.struct(*group)
    )
    group_stats_df = numbered_df.groupBy("_group").agg(
        F.count("*").alias("group_size"), F.min("_no").alias("group_id")
    )
    position = (F.col("_no") - F.col("group_id")).alias("position")
    joined_df = lookup_join(
        numbered_df, materialize(group_stats_df), ["_group"], "inner"
    )
    return joined_df.select(*rows.columns, position, "group_size", "group_id")
