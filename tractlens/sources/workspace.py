"""Manage intermediate data: the cluster's shared folder, caching and small literal tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractlens.errors import TractlensError
from tractlens.session import default_settings
from tractlens.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, a small cached aggregate keeps all shuffle partitions and runs a task for each.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# The temporary folder for intermediate tables created during the current distil() call.
_scoped_temp_folder: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise TractlensError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tractlens-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_temp_table_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for an intermediate table, cleaned up by any enclosing :func:`distil`."""
    temp_dir = _scoped_temp_folder.get()
    return (
        f"{temp_dir}/{prefix}-{uuid.uuid4().hex}"
        if temp_dir
        else new_temp_path(spark, prefix)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back.

    The result has truncated lineage, survives executor loss, and has a known size for join planning.
    """
    path = new_temp_table_path(rows.sparkSession, "scratch")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def distil(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it created."""
    temp_dir = new_temp_path(spark, "passing")
    token = _scoped_temp_folder.set(temp_dir)
    try:
        df = compute()
    finally:
        _scoped_temp_folder.reset(token)
    result = materialize(df)
    Folder(spark, temp_dir).remove()
    return result


def collect_or_materialize(rows: DataFrame, most_rows: int = 2000) -> DataFrame:
    """Collect a small, narrow DataFrame into a literal table, or materialize it above ``most_rows``."""
    collected = rows.limit(most_rows + 1).toArrow()
    if len(collected) > most_rows:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(collected, rows.schema).coalesce(1)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache the DataFrames until the block exits. Lost partitions are recomputed from lineage."""
    for df in frames:
        with default_settings(df.sparkSession, _CACHE_SETTINGS):
            df.persist()
    try:
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame whose size the optimizer knows and that needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
