"""Exact deduplication of incoming documents, using stateful streaming with only built-in operators.

For every digest seen, the RocksDB state store keeps the id and locator (file and row) of the first
document with that digest. There is no watermark, so state never expires. Text is not kept in state:
when digests match, both texts are fetched by locator and compared in full, so a hash collision
never merges different texts. Ingested files must therefore not be moved or deleted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.bloom import bloom_prefilter
from tractlens.llm.runtime import store
from tractlens.llm.texts import sha256_of, text_or_empty
from tractlens.operators.joins import lookup_join, salted_join
from tractlens.session import default_settings
from tractlens.sources.filesystem import Folder
from tractlens.sources.releases import Release
from tractlens.sources.workspace import new_temp_path
from tractlens.streaming.batches import publish_batches

LEDGER_TABLE = "duplicate_ledger"

_LANDING_SCHEMA = "doc_id bigint, text string"

# The size of Spark's bitmaps.
_BITMAP_BITS = 32_768

# Cap the memory shared by an executor's state stores, disable disk preallocation, and upload only
# the changelog on each commit.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def track_duplicates(
    spark: SparkSession,
    landing_path: str,
    location: str | None = None,
    files_per_batch: int | None = None,
    follow_seconds: int | None = None,
    digest: Callable[[Column], Column] = sha256_of,
) -> DataFrame:
    """Stream ``doc_id`` and ``text`` from Parquet files at ``landing_path`` and return the ledger.

    The ledger has one row per ingested document, with the ``first_id`` and ``first_locator`` stored
    in state for its digest. A document is new if that locator is its own. Otherwise it is either a
    verified duplicate or a hash collision, in which case its text is stored as ``colliding_text``.
    Among identical texts in the same batch, the one with the largest id counts as the first.

    The state and ledger are stored in ``location``. A later call with the same location processes
    only new files. A batch rereads all earlier files that contain the original of one of its
    duplicates, so a backlog is best processed as a single batch. A Bloom filter avoids shuffling
    the other texts in those files.

    Null text is treated as empty, and texts are compared without truncation. An empty directory
    returns no rows. Other columns in the files are not read.
    """
    batch_reader = spark.read.schema(_LANDING_SCHEMA)
    stream_reader = spark.readStream.schema(_LANDING_SCHEMA)
    if files_per_batch:
        stream_reader = stream_reader.option("maxFilesPerTrigger", files_per_batch)
    landing = Folder(spark, landing_path)
    parent_dir, _, name = landing.qualified().rpartition("/")
    # Spark can stream a single file only if its path is a glob pattern.
    source_path = f"{parent_dir}/{{{name}}}" if landing.is_file() else landing_path

    # In streaming, the current timestamp is the batch timestamp, which is stable across retries.
    incoming_docs = stream_reader.parquet(source_path).select(
        "doc_id",
        digest(text_or_empty()).alias("digest"),
        _locator(),
        F.now().alias("arrived"),
    )
    descending_id = F.struct(F.isnull("doc_id"), F.bitwise_not("doc_id")).alias("rank")
    state = incoming_docs.groupBy("digest").agg(
        F.min(F.struct("arrived", descending_id, "locator", "doc_id")).alias("first"),
        F.count("*").alias("sightings"),
    )
    duplicate_digests = state.filter("sightings > 1").selectExpr(
        "digest", "first.doc_id AS first_id", "first.locator AS first_locator"
    )
    changes = incoming_docs.drop("arrived").unionByName(
        duplicate_digests, allowMissingColumns=True
    )

    def write_batch(batch: DataFrame, release: Release) -> None:
        release.append(
            LEDGER_TABLE,
            _verify_batch_duplicates(store(batch), batch_reader.parquet(landing_path)),
        )

    with default_settings(spark, _STATE_STORE_CONF):
        release = publish_batches(
            LEDGER_TABLE, changes, write_batch, location, follow_seconds
        )
    return release.read(LEDGER_TABLE)


def resolve_duplicate_groups(ledger: DataFrame) -> DataFrame:
    """Return each ledger document with its duplicate ``group_size``, ``keep_id`` and ``kept`` flag.

    The largest id in each group is kept regardless of arrival order, with null ranking lowest.
    Repeated rows all count towards the group size, and exactly one row per group is kept.
    """
    keyed_ledger = ledger.withColumn(
        "content", F.struct("first_locator", "colliding_text")
    )
    groups = keyed_ledger.groupBy("content").agg(
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
        F.count("*").alias("copies"),
    )
    canonical_doc = F.coalesce("keeper", F.struct("doc_id", "locator"))
    return lookup_join(
        keyed_ledger, store(groups.filter("copies > 1")), ["content"]
    ).select(
        "doc_id",
        canonical_doc["doc_id"].alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (canonical_doc["locator"] == F.col("locator")).alias("kept"),
        "digest",
        "locator",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by text using :func:`resolve_duplicate_groups`, preserving all columns.

    The rows are first staged in the cluster's shared directory to give each one a locator.
    """
    spark = docs.sparkSession
    landing_path = new_temp_path(docs.sparkSession, "landing")
    # Temporarily rename the other columns so they cannot shadow Spark's metadata column.
    aliases = [
        name if name == "text" else f"column_{idx}"
        for idx, name in enumerate(docs.columns)
    ]
    doc_id = F.col(aliases[docs.columns.index("doc_id")]).cast("bigint")
    staged_docs = docs.toDF(*aliases).withColumn("doc_id", doc_id)
    staged_docs.write.parquet(landing_path, compression="zstd")

    duplicates = (
        resolve_duplicate_groups(track_duplicates(spark, landing_path))
        .filter("NOT kept")
        .select("locator")
    )
    keyed_docs = (
        spark.read.schema(staged_docs.schema)
        .parquet(landing_path)
        .select(*aliases, _locator())
    )
    return (
        keyed_docs.join(store(duplicates), "locator", "left_anti")
        .select(*aliases)
        .toDF(*docs.columns)
    )


def _locator() -> Column:
    file = F.col("_metadata.file_path")
    row = F.col("_metadata.row_index")
    return F.struct(file.alias("file"), row.alias("row")).alias("locator")


def _build_file_pruning_filter(candidates: DataFrame) -> Column:
    """Build a predicate that prunes files not referenced by any ``locator`` in ``candidates``.

    Spark skips pruned files without opening them. The predicate uses a 4 kB bitmap of file path
    hashes, so a few false positives are possible.
    """

    def bit_position(path_column: str) -> Column:
        return F.pmod(F.xxhash64(path_column), F.lit(_BITMAP_BITS))

    (bitmap,) = candidates.agg(
        F.bitmap_construct_agg(bit_position("locator.file"))
    ).first()
    bit = bit_position("_metadata.file_path").cast("int")
    byte = F.conv(
        F.hex(F.substring(F.lit(bitmap), F.shiftright(bit, 3) + 1, 1)), 16, 10
    )
    return F.getbit(byte.cast("int"), bit % 8) == 1


def _verify_batch_duplicates(changes: DataFrame, source_docs: DataFrame) -> DataFrame:
    """Build a batch's ledger rows from its incoming documents and their matching state rows."""
    incoming_docs = changes.filter("locator IS NOT NULL").select(
        "doc_id", "digest", "locator"
    )
    duplicate_digests = store(
        changes.filter("locator IS NULL").select("digest", "first_id", "first_locator")
    )
    matched = lookup_join(incoming_docs, duplicate_digests, ["digest"])
    is_first = F.col("first_locator").isNull() | (
        F.col("first_locator") == F.col("locator")
    )
    first_occurrences = matched.filter(is_first).selectExpr(
        *incoming_docs.columns, "doc_id AS first_id", "locator AS first_locator"
    )

    originals = duplicate_digests.withColumn("locator", F.col("first_locator"))
    candidates = store(
        matched.filter(~is_first).unionByName(originals, allowMissingColumns=True)
    )
    texts = source_docs.filter(_build_file_pruning_filter(candidates)).select(
        _locator(), text_or_empty()
    )
    # Force a sort-merge join so texts are never broadcast, however well their files compress.
    texts = bloom_prefilter(texts, candidates, "locator").hint("merge")
    missing_error = F.raise_error(
        F.concat(F.lit("A document is no longer in "), F.col("locator.file"))
    )
    candidate_texts = store(
        candidates.join(texts, "locator", "left").withColumn(
            "text", F.nvl("text", missing_error)
        )
    )

    first_texts = candidate_texts.filter(is_first).select(
        "digest", F.col("text").alias("first_text")
    )
    compared = salted_join(
        candidate_texts.filter(~is_first), first_texts, ["digest"]
    ).select(
        *first_occurrences.columns,
        F.nullif("text", "first_text").alias("colliding_text"),
    )
    return first_occurrences.unionByName(compared, allowMissingColumns=True)
