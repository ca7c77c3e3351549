"""Helpers for running NumPy and Arrow UDFs and materializing intermediate DataFrames."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tractlens
from tractlens.llm.ragged import iter_bounded_slices
from tractlens.session import default_settings
from tractlens.sources.filesystem import Folder
from tractlens.sources.workspace import distil, materialize, new_temp_path

# UDF output: a mapping from column names to equal-length arrays or lists.
ColumnBatch = Mapping[str, object]

WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}

_contexts_with_package = weakref.WeakSet()


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder and clean up its shuffle files."""
    with default_settings(rows.sparkSession, WRITE_SETTINGS):
        return materialize(rows)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Like :func:`store`, but also delete the intermediate tables created by ``compute``."""
    with default_settings(spark, WRITE_SETTINGS):
        return distil(spark, compute)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Turn the Arrow batches of each partition into batches of other columns."""
    arrow_schema = _prepare_arrow_udf(rows.sparkSession, schema)

    def arrow_udf(batches):
        for columns in function(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(arrow_udf, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.Table], ColumnBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply a function to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_udf(rows.sparkSession, schema)

    def arrow_udf(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(function(group), arrow_schema)

    return rows.groupBy(key).applyInArrow(arrow_udf, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], ColumnBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply a function to two DataFrames cogrouped by key. Group sizes must be bounded in both."""
    arrow_schema = _prepare_arrow_udf(left.sparkSession, schema)

    def arrow_udf(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(function(left_group, right_group), arrow_schema)

    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(arrow_udf, schema)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in a text column, or a single row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        for row_slice in iter_bounded_slices(sizes, max_bytes):
            yield batch[row_slice]


def _prepare_arrow_udf(spark: SparkSession, schema: StructType | str) -> pa.Schema:
    _ship_package(spark)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to executors, unless it runs from an archive submitted with the job."""
    package_dir = Path(tractlens.__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = Folder(spark, new_temp_path(spark, "code"))
    name = f"tractlens-{uuid.uuid4().hex}.zip"
    folder.create_file(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/{name}")
    _contexts_with_package.add(spark.sparkContext)
