"""Compute the SHA-256 digest of each group's sorted ids, for groups of any size.

A single digest cannot be computed in parallel, but its input string can. The ids are sorted across
the cluster and serialised in bounded chunks. Only groups with multiple chunks are then streamed
through an incremental hash, which keeps one chunk in memory at a time.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.llm.runtime import ColumnBatch, map_batches, store
from tractlens.operators.keys import positions_within

IDS_PER_CHUNK = 20_000

_DIGESTS_PER_BATCH = 1000


def hash_sorted_ids(
    df: DataFrame, group_key: str, id_column: str, chunk_ids: int = IDS_PER_CHUNK
) -> DataFrame:
    """Return each ``group_key`` with the hex ``sha256`` of its ascending, comma-separated ids."""
    sorted_ids = F.sort_array(F.collect_list(id_column)).cast("array<string>")
    chunks = store(
        positions_within(df.select(group_key, id_column), [group_key], [id_column])
        .groupBy(
            group_key,
            "group_id",
            "group_size",
            F.expr(f"position div {chunk_ids} AS chunk"),
        )
        .agg(F.array_join(sorted_ids, ",").alias("ids"))
    )
    is_small = F.col("group_size") <= chunk_ids
    small_groups = chunks.filter(is_small).select(
        group_key, F.sha2("ids", 256).alias("sha256")
    )

    large_groups = chunks.filter(~is_small)
    sorted_chunks = large_groups.repartition("group_id").sortWithinPartitions(
        "group_id", "chunk"
    )
    schema = "group_id bigint, sha256 string"
    digests = map_batches(sorted_chunks.select("group_id", "ids"), _hash_chunks, schema)
    return small_groups.union(
        large_groups.filter("chunk = 0")
        .join(digests, "group_id")
        .select(group_key, "sha256")
    )


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    def hash_group(chunks: Iterator[dict]) -> str:
        hasher = hashlib.sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            hasher.update(f",{chunk['ids']}".encode())
        return hasher.hexdigest()

    rows = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    digests = (
        (key, hash_group(chunks))
        for key, chunks in groupby(rows, itemgetter("group_id"))
    )
    for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
        yield dict(zip(("group_id", "sha256"), zip(*digest_batch)))
