"""Broadcast and repartitioning decisions based on measured table size.

County, tract and file header tables grow with the data, so none is broadcast without a size check.
"""

import re
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tractlens.sources.filesystem import Folder
from tractlens.sources.workspace import materialize

# Inputs below this size per core may have too few partitions to use every core.
_SMALL_BYTES_PER_CORE = 16 * 1024**2

# Fixed size of each field in a Spark row, excluding variable-length string or collection data.
_SLOT_BYTES = 8


def prepare_lookup_table(table: DataFrame) -> DataFrame:
    """Prepare a derived table for use as the lookup side of a join with a large table.

    The table is materialized unless it is already known to be small. This gives Spark its actual
    size; estimates after a join or filter are so high that the large side is needlessly shuffled.
    """
    return (
        table
        if _is_input_within_size(table, get_broadcast_threshold(table.sparkSession))
        else materialize(table)
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the table is within the broadcast threshold, both on disk and decoded.

    File size alone is not enough, since repetitive strings can compress 1000x. Small files only
    make the rows cheap to measure. Fixed-width rows can be sized from Parquet footer row counts
    without a Spark job, so the table must not have more rows than its input files. A table with
    one row per key satisfies this.
    """
    threshold = get_broadcast_threshold(table.sparkSession)
    if not _is_input_within_size(table, threshold):
        return False
    files = table.inputFiles()
    row_bytes = get_fixed_width_bytes(table.schema)
    if row_bytes and all(uri.endswith(".parquet") for uri in files):
        row_count = sum(
            Folder(table.sparkSession, unquote(uri)).parquet_rows() for uri in files
        )
        if row_count * row_bytes <= threshold:
            return True
    return estimate_decoded_bytes(table) <= threshold


def estimate_decoded_bytes(table: DataFrame) -> int:
    """Estimate the table's in-memory size in bytes."""
    struct_df = table.select(F.struct("*").alias("row"))
    return (
        struct_df.agg(F.sum(_estimate_value_bytes(F.col("row"), table.schema))).first()[
            0
        ]
        or 0
    )


def get_fixed_width_bytes(kind: DataType) -> int | None:
    """Return the size in bytes of a fixed-width type, or None for a variable-width type."""
    if isinstance(kind, StructType):
        widths = [get_fixed_width_bytes(field.dataType) for field in kind]
        return None if None in widths else _SLOT_BYTES + sum(widths)
    return (
        None
        if isinstance(kind, StringType | BinaryType | ArrayType | MapType)
        else _SLOT_BYTES
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large inputs already have enough partitions and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if _is_input_within_size(df, cores * _SMALL_BYTES_PER_CORE)
        else df
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(prefix)


def _is_input_within_size(df: DataFrame, max_bytes: int) -> bool:
    """Check that input files total at most ``max_bytes``. False if there are none to measure."""
    files = df.inputFiles()
    sizes = (Folder(df.sparkSession, unquote(uri)).size() for uri in files)
    return bool(files) and all(total <= max_bytes for total in accumulate(sizes))


def _estimate_value_bytes(col: Column, kind: DataType) -> Column:
    if width := get_fixed_width_bytes(kind):
        return F.lit(width)
    if isinstance(kind, StructType):
        data_bytes = sum(
            _estimate_value_bytes(col[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, MapType):
        key_bytes = _estimate_value_bytes(F.map_keys(col), ArrayType(kind.keyType))
        data_bytes = key_bytes + _estimate_value_bytes(
            F.map_values(col), ArrayType(kind.valueType)
        )
    elif isinstance(kind, ArrayType):
        sizes = F.transform(
            col, lambda element: _estimate_value_bytes(element, kind.elementType)
        )
        data_bytes = F.aggregate(
            sizes, F.lit(0).cast("bigint"), lambda total, size: total + size
        )
    else:
        data_bytes = F.octet_length(col)
    return F.zeroifnull(data_bytes.cast("bigint")) + _SLOT_BYTES
