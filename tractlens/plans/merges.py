"""Jobs that merge a new delivery into an existing table.

The merge target is the table published in ``output_dir``, which may hold a full warehouse. If the
target does not exist, the job first publishes a copy of the input table; the input is never
modified. The merged table is published atomically, so a failed run exposes no partial merge.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.concurrency import run_concurrently
from tractlens.etl import dimensions, merges
from tractlens.etl.delinquency import build_delinquency_facts
from tractlens.operators.filters import all_present
from tractlens.operators.keys import fill_missing_keys, get_max_key
from tractlens.schemas import COUNTY_KEY, DELINQUENCY_KEY, TRACT_KEY, WAREHOUSE_NAMES
from tractlens.sources.releases import Release, current_release, publishing
from tractlens.sources.tables import DataDir, Tables
from tractlens.sources.workspace import materialize, new_temp_path


def dim_tract_upsert(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert tract attributes from the current loans into ``dim_tract``, preserving existing IDs.

    Returns every tract with its merge outcome. A tract with conflicting attributes uses the version
    with the most loans and is reported in ``tract_conflicts``. ``unknown_counties`` counts the
    loans excluded because they have no matching county.
    """
    tables = Tables(spark, data_dir)
    county_ids = dimensions.build_county_lookup(tables["wh_counties"])
    versions = materialize(dimensions.tract_versions(tables["loan_records"]))
    incoming = dimensions.select_most_frequent_versions(
        versions.filter(all_present(*TRACT_KEY))
    )
    unmatched_by_county = versions.join(
        county_ids, list(COUNTY_KEY), "left_anti"
    ).groupBy(*COUNTY_KEY)
    with _open_merge_target(tables, "wh_tracts", output_dir) as (release, target):
        merged = merges.merge_tracts(
            target, incoming.join(county_ids, list(COUNTY_KEY))
        )
        release.write_all(
            {
                "tract_outcomes": merged,
                "tract_conflicts": dimensions.find_conflicting_tracts(versions),
                "unknown_counties": unmatched_by_county.agg(
                    F.sum("loans").alias("loans")
                ),
            }
        )
        outcomes = release.read("tract_outcomes")
        release.write("dim_tract", outcomes.select(target.columns))
    return outcomes


def dim_borrower_upsert(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Insert new borrower code combinations into ``dim_borrower``; return each row's outcome."""
    tables = Tables(spark, data_dir)
    with _open_merge_target(tables, "wh_borrowers", output_dir) as (release, target):
        merged = merges.merge_borrowers(target, tables["loan_records"])
        outcomes = release.write("borrower_outcomes", merged)
        release.write("dim_borrower", outcomes.select(target.columns))
    return outcomes


def delinquency_release_merge(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert new months and revised rates from a wide-format release into ``fact_delinquency``.

    Returns the merge outcome for every (county, month, type) key. Existing rows with an incomplete
    key are moved to ``keyless_delinquency_quarantine``.
    """
    tables = Tables(spark, data_dir)
    county_ids = dimensions.build_county_lookup(tables["wh_counties"])
    incoming = build_delinquency_facts(tables.wide_delinquency(), county_ids)
    with _open_merge_target(tables, "wh_delinquency", output_dir) as (release, target):
        null_key_rows = target.filter(~all_present(*DELINQUENCY_KEY))
        outcomes, max_id, _ = run_concurrently(
            spark,
            lambda: release.write(
                "rate_outcomes", merges.merge_delinquency(target, incoming)
            ),
            lambda: get_max_key(target, "delinquency_id"),
            lambda: release.append("keyless_delinquency_quarantine", null_key_rows),
        )
        facts_with_ids = fill_missing_keys(
            outcomes, DELINQUENCY_KEY, "delinquency_id", max_id
        )
        release.write("fact_delinquency", facts_with_ids.select(target.columns))
    return outcomes.drop("delinquency_id")


def loan_corrections_merge(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Apply resubmitted and withdrawn loans to ``loan_records``; return the merged table.

    The latest correction per loan is stored in ``applied_corrections`` and compared with later
    feeds, so a late-arriving older correction has no effect. Corrections of an unknown type go to
    ``correction_quarantine``.
    """
    tables = Tables(spark, data_dir)
    feed = tables["loan_corrections"]
    with _open_merge_target(tables, "loan_records", output_dir) as (release, target):
        latest_corrections = merges.record_corrections(
            release, feed, "applied_corrections"
        )
        return release.write(
            "loan_records", merges.apply_corrections(target, latest_corrections)
        )


@contextmanager
def _open_merge_target(
    tables: Tables, name: str, location: str | None
) -> Iterator[tuple[Release, DataFrame]]:
    """Yield the next release and the merge target, seeding it from the input on the first run."""
    spark = tables.spark
    target_name = WAREHOUSE_NAMES.get(name, name)
    location = location or new_temp_path(spark, "output")
    if target_name not in current_release(spark, location).tables:
        with publishing(spark, location) as initial_release:
            initial_release.write(target_name, tables[name])
    with publishing(spark, location) as release:
        yield release, release.read(target_name)
