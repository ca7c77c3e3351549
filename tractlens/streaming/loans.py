"""Tables updated incrementally from a stream of loans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.etl.loans import (
    FACT_ROW_COLUMNS,
    IdResolver,
    has_cohort,
    label_loans,
    missing_ids,
)
from tractlens.functions.exact import mean, sample_variance
from tractlens.operators.filters import all_present
from tractlens.operators.joins import join_null_safe
from tractlens.schemas import LOAN_COLUMNS, TRACT_ATTRIBUTES, TRACT_KEY
from tractlens.sources.releases import Release
from tractlens.streaming.batches import deduplicate_rows

_COHORT_KEY = ("cbsa_metro_code", "underserved")


def resolve_loan_ids(
    loans: DataFrame, resolver: IdResolver, tract_counts: DataFrame
) -> DataFrame:
    """Resolve each loan's IDs and set ``outcome`` to ``loaded``, or ``quarantined`` if any is missing.

    The source codes and ``missing_ids`` are populated only for quarantined loans.
    """
    resolved_df = resolver.resolve(loans, tract_counts).withColumn(
        "missing_ids", missing_ids()
    )
    code_columns = (name for name in LOAN_COLUMNS if name not in FACT_ROW_COLUMNS)
    return resolved_df.selectExpr(
        *FACT_ROW_COLUMNS,
        *(f"nvl2(missing_ids, {name}, NULL) AS {name}" for name in code_columns),
        "missing_ids",
        "nvl2(missing_ids, 'quarantined', 'loaded') AS outcome",
    )


def compute_running_cohort_stats(loans: DataFrame) -> DataFrame:
    """Compute loan count, mean rate, mean LTV and rate variance per metro code and cohort.

    The state stores exact sums, so the results do not depend on micro-batch boundaries.
    """
    return (
        label_loans(loans.filter(has_cohort()))
        .groupBy(*_COHORT_KEY)
        .agg(
            F.count("*").alias("loans"),
            mean(loans, "rate_orig").alias("avg_rate"),
            mean(loans, "ltv").alias("avg_ltv"),
            sample_variance(loans, "rate_orig").alias("rate_variance"),
        )
    )


def update_cohort_means(changed: DataFrame, release: Release) -> None:
    """Upsert the changed groups into the ``cohort_means`` table."""
    if "cohort_means" in release.tables:
        # Loan counts only increase, so the row with the highest count is the latest for its group.
        grouped = changed.unionByName(release.read("cohort_means")).groupBy(
            *_COHORT_KEY
        )
        changed = grouped.agg(F.max_by(F.struct("*"), "loans").alias("newest")).select(
            "newest.*"
        )
    release.write("cohort_means", changed)


def deduplicate_tract_versions(loans: DataFrame) -> DataFrame:
    """Emit each distinct combination of tract key and attributes on its first occurrence."""
    return deduplicate_rows(
        loans.filter(all_present(*TRACT_KEY)).select(*TRACT_KEY, *TRACT_ATTRIBUTES)
    )


def with_version_counts(versions: DataFrame) -> DataFrame:
    """Add a ``versions`` column with the number of versions of each tract."""
    counts_df = versions.groupBy(*TRACT_KEY).agg(F.count("*").alias("versions"))
    return join_null_safe(versions, counts_df, TRACT_KEY)
