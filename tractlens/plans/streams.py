"""Streaming jobs that ingest files from a landing directory.

Each job processes new files and returns its output table. Rerunning with the same ``output_dir``
resumes from the last processed batch. ``files_per_batch`` limits the micro-batch size, and
``follow_seconds`` keeps the job running and polling for new files at that interval.
"""

from pyspark.sql import DataFrame, SparkSession

from tractlens.etl.loans import FACT_ROW_COLUMNS, IdResolver
from tractlens.operators.joins import sample_key_counts
from tractlens.schemas import LOAN_KEY, TRACT_KEY
from tractlens.sources.tables import DataDir, Tables
from tractlens.streaming import corrections, loans
from tractlens.streaming.batches import append_batches, publish_batches


def stream_fact_loans(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Append incoming loans to the fact table, quarantining those with unresolved dimension ids.

    Loaded and quarantined rows are ``outcome`` partitions of ``streamed_loans``, so each batch
    commits both atomically.
    """
    tables = Tables(spark, data_dir)
    loan_stream = tables.stream("loan_records", files_per_batch)
    tract_counts = sample_key_counts(tables.landed("loan_records"), TRACT_KEY)
    resolved_df = loans.resolve_loan_ids(
        loan_stream, IdResolver(*tables.loan_dimensions()), tract_counts
    )
    output_df = append_batches(
        "streamed_loans", resolved_df, output_dir, follow_seconds, ["outcome"]
    )
    return output_df.filter("outcome = 'loaded'").select(*FACT_ROW_COLUMNS)


def stream_cohort_means(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Maintain running loan statistics for underserved and other tracts in each metro area."""
    loan_stream = Tables(spark, data_dir).stream("loan_records", files_per_batch)
    updates_df = loans.compute_running_cohort_stats(loan_stream)
    release = publish_batches(
        "cohort_means",
        updates_df,
        loans.update_cohort_means,
        output_dir,
        follow_seconds,
    )
    return release.read("cohort_means")


def stream_tract_versions(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Append each distinct version of a tract's attributes; ``versions`` > 1 marks a conflict."""
    loan_stream = Tables(spark, data_dir).stream("loan_records", files_per_batch)
    versions_df = loans.deduplicate_tract_versions(loan_stream)
    output_df = append_batches(
        "tract_versions", versions_df, output_dir, follow_seconds
    )
    return loans.with_version_counts(output_df)


def stream_latest_corrections(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest correction for each loan, retaining deletes as tombstones."""
    correction_stream = Tables(spark, data_dir).stream(
        "loan_corrections", files_per_batch
    )
    release = publish_batches(
        "latest_corrections",
        correction_stream,
        corrections.upsert_corrections,
        output_dir,
        follow_seconds,
    )
    return release.read(corrections.LATEST_CORRECTIONS_TABLE).select(
        *LOAN_KEY, "correction_id", "change_kind", "rate_orig", "ltv", "income_annual"
    )


def stream_daily_corrections(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Count corrections, deletes and late arrivals by UTC issue date and enterprise."""
    correction_stream = Tables(spark, data_dir).stream(
        "loan_corrections", files_per_batch
    )
    deduplicated_df = corrections.deduplicate_corrections(correction_stream)
    release = publish_batches(
        "daily_corrections",
        deduplicated_df,
        corrections.add_daily_counts,
        output_dir,
        follow_seconds,
    )
    return release.read("daily_corrections")
