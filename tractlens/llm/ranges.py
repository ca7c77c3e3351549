"""Deterministic range partitioning.

Spark's built-in range partitioner samples randomly, so boundaries differ between runs on the same
data. This module samples by row hash instead, so the same rows always produce the same ranges.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Past this limit, ranges grow in size rather than in number, which bounds the sample size.
MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class RangeBounds:
    """The sort key columns and the JSON-encoded key values at which each new range starts."""

    order: tuple[str, ...]
    cuts: tuple[str, ...]

    def sort(self, df: DataFrame, *then_by: str | Column) -> DataFrame:
        """Add ``range_no``, repartition to one partition per range, and sort within partitions."""
        with_range_no = df.withColumn("range_no", self._range_no(df))
        partitioned = with_range_no.repartitionById(
            len(self.cuts) + 1, F.col("range_no")
        )
        return partitioned.sortWithinPartitions(*self.order, *then_by)

    def _range_no(self, df: DataFrame) -> Column:
        """Count the boundaries at or below each row's key using binary search."""
        if not self.cuts:
            return F.lit(0)
        key_type = df.select(*self.order).schema.toNullable()
        boundaries = F.from_json(F.lit(f"[{','.join(self.cuts)}]"), ArrayType(key_type))
        strides = F.lit(
            [2**bit for bit in reversed(range(len(self.cuts).bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            can_advance = F.try_element_at(boundaries, index + stride) <= F.struct(
                *self.order
            )
            return F.when(can_advance, index + stride).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)


def compute_range_bounds(
    df: DataFrame, order_by: Sequence[str], row_size: Column, range_bytes: int
) -> RangeBounds:
    """Compute sort key ranges of about ``range_bytes`` each. Scans the input twice."""
    key_sizes = df.select(*order_by, row_size.cast("bigint").alias("size"))
    total_bytes = key_sizes.agg(F.sum("size")).first()[0] or 0
    range_bytes = max(range_bytes, math.ceil(total_bytes / MAX_RANGES))
    if total_bytes <= range_bytes:
        return RangeBounds(tuple(order_by), ())

    # Rows are sampled in proportion to size, and each sample represents at least this many bytes.
    bytes_per_sample = F.lit(math.ceil(range_bytes / _SAMPLES_PER_RANGE))
    sample = (
        key_sizes.filter(
            F.pmod(F.xxhash64(*order_by), bytes_per_sample) < F.col("size")
        )
        .groupBy(*order_by)
        .agg(F.sum(F.greatest("size", bytes_per_sample)).alias("weight"))
        .orderBy(*order_by)
        .select(F.to_json(F.struct(*order_by)), "weight")
    )
    boundaries, current_bytes = [], 0
    for key, weight in sample.collect():
        if current_bytes >= range_bytes:
            boundaries.append(key)
            current_bytes = 0
        current_bytes += weight
    return RangeBounds(tuple(order_by), tuple(boundaries))
