"""Tests for merge idempotency and incremental merges."""

import pytest

from tests import awkward
from tests.support import (
    assert_same_rows,
    make_correction,
    make_loan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tractlens.plans import merges, merges_sql
from tractlens.sources.releases import Release, current_release, publishing


@pytest.mark.parametrize(
    ("job", "tables", "id_column"),
    [
        (merges.dim_tract_upsert, ["dim_tract"], "tract_id"),
        (merges.dim_borrower_upsert, ["dim_borrower"], "borrower_id"),
        (
            merges.delinquency_release_merge,
            ["fact_delinquency", "keyless_delinquency_quarantine"],
            "delinquency_id",
        ),
        (
            merges.loan_corrections_merge,
            ["loan_records", "correction_quarantine"],
            None,
        ),
    ],
)
def test_merge_is_idempotent_on_rerun_and_after_interruption(
    spark, awkward_dir, output_dir, monkeypatch, job, tables, id_column
):
    original_commit, uncommitted = Release.commit, []

    def commit_first_release_only(release: Release) -> None:
        if release.number == 1:
            original_commit(release)
        else:
            uncommitted.append(release)

    with monkeypatch.context() as patch:
        patch.setattr(Release, "commit", commit_first_release_only)
        job(spark, awkward_dir, output_dir)
    assert list(current_release(spark, output_dir).tables) == tables[:1]

    for _ in range(2):
        result_df = job(spark, awkward_dir, output_dir)
        for name in tables:
            merged_df = current_release(spark, output_dir).read(name)
            assert not merged_df.isEmpty()
            assert_same_rows(merged_df, uncommitted[0].read(name))

    if id_column:
        release = current_release(spark, output_dir)
        ids = collect_sorted_rows(release.read(tables[0]), id_column)
        assert len(set(ids) - {(None,)}) == len(ids)
        outcomes = {row.outcome for row in result_df.collect()}
        assert outcomes <= {"kept", "unchanged"}


def test_tract_upsert_preserves_ids_and_reports_conflicts_and_unknown_counties(
    spark, tmp_path, output_dir
):
    stored_tracts = [
        make_loan(tract_id=i, county_id=7, tract_2020=i * 100) for i in (1, 2, 3)
    ]
    loans = [
        make_loan(tract_2020=100),
        make_loan(tract_2020=200),
        *[make_loan(tract_2020=200, area_high_opp=None)] * 2,
        make_loan(tract_2020=400),
        *[make_loan(county_fips=99)] * 3,
    ]
    data_dir = write_tables(
        tmp_path,
        loan_records=loans,
        wh_tracts=stored_tracts,
        wh_counties=[(7, 17, 31, "Ash")],
    )
    merged_df = merges.dim_tract_upsert(spark, data_dir, output_dir)
    *existing, inserted = collect_sorted_rows(
        merged_df, "tract_2020", "tract_id", "area_high_opp", "outcome"
    )
    assert existing == [
        (100, 1, 0, "unchanged"),
        (200, 2, None, "updated"),
        (300, 3, 0, "kept"),
    ]
    assert inserted[1] > 3 and inserted[3] == "inserted"
    release = current_release(spark, output_dir)
    assert collect_sorted_rows(release.read("tract_conflicts")) == [(17, 31, 200, 2)]
    assert collect_sorted_rows(release.read("unknown_counties")) == [(17, 99, 3)]


def test_existing_delinquency_rows_with_null_keys_are_quarantined(
    spark, awkward_dir, output_dir
):
    merges.delinquency_release_merge(spark, awkward_dir, output_dir)
    has_null_key = "county_id IS NULL OR year_month IS NULL OR delinquency_type IS NULL"
    assert_same_rows(
        current_release(spark, output_dir).read("keyless_delinquency_quarantine"),
        run_sql(f"FROM wh_delinquency WHERE {has_null_key}", awkward_dir),
    )


def test_late_arriving_stale_corrections_are_ignored(spark, tmp_path, output_dir):
    batches = [
        [
            make_correction(1, day=5, kind="delete", record_num_sf_ctf=1),
            make_correction(2, day=5, record_num_sf_ctf=2, rate_orig=5),
            make_correction(3, day=5, record_num_sf_ctf=3, rate_orig=5),
        ],
        [
            make_correction(4, day=1, record_num_sf_ctf=1, rate_orig=9),
            make_correction(5, day=1, record_num_sf_ctf=2, rate_orig=9),
            make_correction(6, day=5, record_num_sf_ctf=3, rate_orig=9),
        ],
    ]
    loans = [make_loan(record_num_sf_ctf=i, rate_orig=6) for i in (1, 2, 2, 4, 4)]
    for batch in batches:
        data_dir = write_tables(tmp_path, loan_records=loans, loan_corrections=batch)
        merged_df = merges.loan_corrections_merge(spark, data_dir, output_dir)
    actual = collect_sorted_rows(
        merged_df, "record_num_sf_ctf", "rate_orig", "correction_id"
    )
    assert actual == [(2, 5, 2), (3, 9, 6), (4, 6, None), (4, 6, None)]


def test_incremental_merges_match_full_merge(spark, tmp_path, output_dir):
    loans, first_batch = (
        awkward.tables()[name] for name in ("loan_records", "loan_corrections")
    )
    second_batch = [make_correction(5000, day=50, record_num_sf_ctf=250, rate_orig=1)]
    for corrections in (first_batch, second_batch):
        data_dir = write_tables(
            tmp_path, loan_records=loans, loan_corrections=corrections
        )
        merged_df = merges.loan_corrections_merge(spark, data_dir, output_dir)

    write_tables(tmp_path, loan_corrections=first_batch + second_batch)
    assert_same_rows(merged_df, run_sql(merges_sql.LOAN_CORRECTIONS_MERGE, data_dir))


def test_previous_corrections_are_reapplied_to_republished_loans(
    spark, awkward_dir, tmp_path, output_dir
):
    expected_df = merges.loan_corrections_merge(spark, awkward_dir, output_dir)
    with publishing(spark, output_dir) as release:
        release.write(
            "loan_records", spark.read.parquet(f"{awkward_dir}/loan_records.parquet")
        )
    empty_batch_dir = write_tables(tmp_path, loan_corrections=[])
    assert_same_rows(
        merges.loan_corrections_merge(spark, empty_batch_dir, output_dir), expected_df
    )
