"""Tables updated incrementally from the corrections feed, which has late and duplicate records."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.etl.merges import DELETE, record_corrections
from tractlens.functions.dates import utc_date
from tractlens.sources.releases import Release
from tractlens.streaming.batches import deduplicate_keys

LATENESS_THRESHOLD = timedelta(hours=24)

LATEST_CORRECTIONS_TABLE = "winning_corrections"

_DAILY_KEY = ("issue_date", "enterprise")
_DAILY_COUNTS = ("corrections", "deletes", "late_corrections")


def upsert_corrections(corrections: DataFrame, release: Release) -> None:
    """Upsert a batch into the latest corrections table and quarantine unknown change kinds.

    Each call rewrites the table, so process a backlog in as few batches as possible.
    """
    record_corrections(release, corrections, LATEST_CORRECTIONS_TABLE)


def deduplicate_corrections(corrections: DataFrame) -> DataFrame:
    """Deduplicate corrections, keeping only the columns needed for the daily counts."""
    # Subtracting timestamps would measure wall-clock time in the session time zone.
    delay_micros = F.unix_micros("received_at") - F.unix_micros("issued_at")
    projected_df = corrections.select(
        "correction_id",
        utc_date("issued_at").alias("issue_date"),
        "enterprise",
        (F.col("change_kind") == DELETE).alias("is_delete"),
        (delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)).alias(
            "is_late"
        ),
    )
    return deduplicate_keys(projected_df, projected_df.columns)


def add_daily_counts(deliveries: DataFrame, release: Release) -> None:
    """Add deduplicated corrections to the ``daily_corrections`` counts by issue date and enterprise."""
    counts_df = deliveries.selectExpr(
        *_DAILY_KEY,
        "1L AS corrections",
        "bigint(is_delete) AS deletes",
        "bigint(is_late) AS late_corrections",
    )
    if "daily_corrections" in release.tables:
        counts_df = counts_df.unionByName(release.read("daily_corrections"))
    sum_exprs = [F.sum(name).alias(name) for name in _DAILY_COUNTS]
    release.write("daily_corrections", counts_df.groupBy(*_DAILY_KEY).agg(*sum_exprs))
