"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
The four filter stages preserve their input columns; the last stage publishes the token id
sequences and returns their layout.

Every stage treats null text as empty, processes text of any length without truncation, passes extra
columns through regardless of their names, and returns no rows for empty input. A null or duplicate
``doc_id`` only affects which duplicate is kept.
"""

from pyspark.sql import DataFrame, SparkSession

from tractlens.llm import decontamination, exact_duplicates, jobs, near_duplicates
from tractlens.llm.runtime import store
from tractlens.sources.tables import DataDir, Tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: DataDir
) -> DataFrame:
    """Drop documents with no letters or with an ambiguous compression-based language prediction.

    Languages are learned from the ``lang`` labels. With no labels, all documents are dropped.
    """
    predictions_df = jobs.with_language_predictions(
        docs.selectExpr("doc_id", "text", "lang", "struct(*) AS row")
    )
    return predictions_df.filter("NOT rejected").select("row.*")


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: DataDir
) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: DataDir
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: DataDir
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, Tables(spark, data_dir).as_stored("benchmark")
    )


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: DataDir,
    output_dir: str | None = None,
) -> DataFrame:
    """Tokenize the documents and publish them as ``sequences`` of at most 4096 tokens.

    If ``output_dir`` is omitted, write to a new directory under the cluster's shared directory.
    """
    return jobs.publish_sequences(docs, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, storing each result in the cluster's shared directory."""
    docs = Tables(spark, data_dir).as_stored("documents")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir))
    return pack_sequences(spark, docs, data_dir, output_dir)
