"""Streaming helpers that apply each micro-batch to its output tables exactly once.

Append-only tables are written by Spark's file sink. Tables with updated rows are republished on
each micro-batch.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tractlens.errors import ConflictError, PublishError
from tractlens.session import default_settings
from tractlens.sources.filesystem import Folder
from tractlens.sources.releases import Release, current_release
from tractlens.sources.workspace import new_temp_path

# Writes a micro-batch to a release initialized with the tables from the previous batch.
BatchWriter = Callable[[DataFrame, Release], None]

_CHECKPOINT_FOLDER = "_progress"
_NO_BATCH = -1

# Maximum write attempts per batch before conflicts with concurrent writers fail the stream.
_MAX_ATTEMPTS = 5

# State grows with key cardinality, so store it off-heap unless the session configures a provider.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def append_batches(
    name: str,
    stream: DataFrame,
    location: str | None,
    follow_seconds: int | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append the stream to ``<location>/<name>.parquet`` and return that table.

    Trigger behavior matches :func:`publish_batches`. Spark readers see only committed batches,
    provided they read from the table root rather than a partition directory.
    """
    spark = stream.sparkSession
    location = str(location or new_temp_path(spark, "output")).rstrip("/")
    table_path = f"{location}/{name}.parquet"
    if Folder(spark, table_path).names():
        _require_checkpoint(spark, location, name)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .partitionBy(*partition_by)
    )
    _run(spark, writer, f"{location}/{_CHECKPOINT_FOLDER}/{name}", follow_seconds)
    return spark.read.schema(stream.schema).parquet(table_path)


def publish_batches(
    name: str,
    stream: DataFrame,
    write_batch: BatchWriter,
    location: str | None,
    follow_seconds: int | None = None,
) -> Release:
    """Publish one release per micro-batch and return the latest release.

    The stream processes all available files and stops. If ``follow_seconds`` is set, it polls at
    that interval until stopped. The checkpoint is stored in ``location`` under ``name``. Each
    release records its batch ID, so batches replayed after a restart are skipped.

    Other jobs may publish to the same location concurrently: each batch builds on the latest
    release and is retried on a commit conflict. If there is no input yet, empty tables are published.
    """
    spark = stream.sparkSession
    latest_release = current_release(spark, location or new_temp_path(spark, "output"))
    if name in latest_release.last_batches:
        _require_checkpoint(spark, latest_release.location, name)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal latest_release
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            latest_release = latest_release.refreshed()
            if batch_id <= latest_release.last_batches.get(name, _NO_BATCH - 1):
                # A replayed batch must still be evaluated to restore the streaming state.
                batch_df.write.format("noop").mode("append").save()
                return
            release = latest_release.successor()
            write_batch(batch_df, release)
            release.last_batches[name] = batch_id
            try:
                release.commit()
                return
            except ConflictError:
                if not attempts_left:
                    raise

    writer = stream.writeStream.outputMode("update").foreachBatch(publish_batch)
    _run(
        spark,
        writer,
        f"{latest_release.location}/{_CHECKPOINT_FOLDER}/{name}",
        follow_seconds,
    )
    if name not in latest_release.refreshed().last_batches:
        publish_batch(spark.range(0).select().to(stream.schema.toNullable()), _NO_BATCH)
    return latest_release.refreshed()


def deduplicate_keys(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines duplicates map-side. There is no watermark, so arbitrarily late duplicates are removed.
    """
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across replays.
    timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
    keys_df = timestamped_df.groupBy(*key_columns).agg(
        F.expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return keys_df.filter("is_new").drop("is_new")


def deduplicate_rows(stream: DataFrame) -> DataFrame:
    """Deduplicate on all columns for the file sink, which does not accept aggregations.

    Spark's deduplication has no partial aggregation, so Arrow removes duplicates before the shuffle.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates()


def _require_checkpoint(spark: SparkSession, location: str, name: str) -> None:
    checkpoint_root = f"{location}/{_CHECKPOINT_FOLDER}"
    if not Folder(spark, checkpoint_root).has(name):
        raise PublishError(
            f"{checkpoint_root}/{name} is gone, so the stream would load everything again."
        )


def _run(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    follow_seconds: int | None,
) -> None:
    if follow_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{follow_seconds} seconds")
    with default_settings(spark, _ROCKSDB_STATE_SETTINGS):
        query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
