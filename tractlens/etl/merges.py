"""Idempotent merges of new deliveries into existing tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.etl.dimensions import TRACT_NATURAL_KEY
from tractlens.operators.filters import all_present
from tractlens.operators.joins import join_null_safe, lookup_join
from tractlens.operators.keys import fill_missing_keys, get_max_key, add_surrogate_keys
from tractlens.operators.reshape import union_by_name
from tractlens.schemas import (
    BORROWER_CODES,
    DELINQUENCY_KEY,
    LOAN_COLUMNS,
    LOAN_KEY,
    TRACT_ATTRIBUTES,
)
from tractlens.sources.releases import Release
from tractlens.sources.workspace import materialize

# Correction kinds: an upsert carries a loan's full new record, and a delete removes the loan.
UPSERT, DELETE = "upsert", "delete"

# When a loan has multiple corrections, the one that sorts highest by the precedence columns applies.
_QUARANTINE_TABLE = "correction_quarantine"
_PRECEDENCE_COLUMNS = ("issued_at", "correction_id")


def merge_tracts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming tracts, overwriting attributes, and return every tract with its ``outcome``.

    New tracts have a null ``stored_tract_id`` and a ``tract_id`` above the existing maximum.
    """
    attributes = F.struct(*TRACT_ATTRIBUTES)
    before = existing.select(*TRACT_NATURAL_KEY, "tract_id", attributes.alias("before"))
    after = incoming.select(*TRACT_NATURAL_KEY, attributes.alias("after"))
    merged = materialize(
        before.join(after, list(TRACT_NATURAL_KEY), "full")
        .withColumn("merged", F.coalesce("after", "before"))
        .select(
            *TRACT_NATURAL_KEY,
            "tract_id",
            F.col("tract_id").alias("stored_tract_id"),
            "merged.*",
            _merge_outcome("tract_id"),
        )
    )
    return fill_missing_keys(
        merged, TRACT_NATURAL_KEY, "tract_id", get_max_key(existing, "tract_id")
    )


def merge_borrowers(existing: DataFrame, loans: DataFrame) -> DataFrame:
    """Keep existing borrowers and insert the loans' new code combinations with new ids."""
    incoming = loans.select(*BORROWER_CODES).distinct()
    unmatched = join_null_safe(incoming, existing, BORROWER_CODES, "left_anti")
    inserted = add_surrogate_keys(
        unmatched, BORROWER_CODES, "borrower_id", get_max_key(existing, "borrower_id")
    )
    retained = existing.selectExpr(
        "*", "borrower_id AS stored_borrower_id", "'kept' AS outcome"
    )
    merged = union_by_name(
        [retained, inserted.withColumn("outcome", F.lit("inserted"))]
    )
    return merged.select(
        "borrower_id", "stored_borrower_id", *BORROWER_CODES, "outcome"
    )


def merge_delinquency(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert delinquency rates, returning one row per county, month and type with its ``outcome``.

    Incoming duplicates resolve to the highest rate. Existing duplicates resolve to the most
    recently loaded row, whose ``delinquency_id`` is preserved. A single aggregation over both
    inputs handles deduplication and matching.
    """
    combined = union_by_name(
        [
            existing.filter(all_present(*DELINQUENCY_KEY)).selectExpr(
                *DELINQUENCY_KEY, "delinquency_id", "delinquency_rate AS before"
            ),
            incoming.filter(all_present("delinquency_rate")).selectExpr(
                *DELINQUENCY_KEY, "delinquency_rate AS after"
            ),
        ]
    )
    merged = combined.groupBy(*DELINQUENCY_KEY).agg(
        F.max("delinquency_id").alias("delinquency_id"),
        F.max_by("before", "delinquency_id").alias("before"),
        F.max("after").alias("after"),
    )
    return merged.select(
        "delinquency_id",
        *DELINQUENCY_KEY,
        F.coalesce("after", "before").alias("delinquency_rate"),
        _merge_outcome("delinquency_id"),
    )


def is_known_correction_kind() -> Column:
    """Return a predicate for corrections that are upserts or deletes."""
    return F.col("change_kind").isin(UPSERT, DELETE)


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the most recently issued correction for each loan, breaking ties by highest id.

    Using ``max`` allows partial aggregation before the shuffle, and results from separate
    deliveries can be combined by applying this function again.
    """
    payload = [
        name
        for name in corrections.columns
        if name not in (*LOAN_KEY, *_PRECEDENCE_COLUMNS)
    ]
    latest = (
        corrections.filter(is_known_correction_kind())
        .groupBy(*LOAN_KEY)
        .agg(F.max(F.struct(*_PRECEDENCE_COLUMNS, *payload)).alias("winner"))
    )
    return latest.select(*LOAN_KEY, "winner.*").select(*corrections.columns)


def record_corrections(release: Release, feed: DataFrame, table: str) -> DataFrame:
    """Upsert a feed into a release's table of latest corrections, and return that table.

    Deletes are retained as tombstones so that an older, late-arriving upsert cannot restore a loan.
    Corrections of unknown kind are deduplicated and written to ``correction_quarantine``.
    """

    def union_existing(table_name: str, df: DataFrame) -> DataFrame:
        return (
            union_by_name([df, release.read(table_name)])
            if table_name in release.tables
            else df
        )

    invalid = union_existing(
        _QUARANTINE_TABLE, feed.filter(~is_known_correction_kind())
    ).distinct()
    release.write_all(
        {
            table: latest_corrections(union_existing(table, feed)),
            _QUARANTINE_TABLE: invalid,
        }
    )
    return release.read(table)


def apply_corrections(loans: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the output of :func:`latest_corrections`. Upserts carry their ``correction_id``."""
    unchanged = lookup_join(loans, corrections.select(*LOAN_KEY), LOAN_KEY, "left_anti")
    upserts = corrections.filter(F.col("change_kind") == UPSERT)
    return union_by_name([unchanged, upserts]).select(*LOAN_COLUMNS, "correction_id")


def _merge_outcome(existing_id_column: str) -> Column:
    return F.expr(f"""CASE
        WHEN {existing_id_column} IS NULL THEN 'inserted'
        WHEN after IS NULL THEN 'kept'
        WHEN before <=> after THEN 'unchanged'
        ELSE 'updated'
    END AS outcome""")
