"""Streams give the batch answer however rows arrive, and wherever they are stopped."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_correction,
    land,
    make_loan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tractlens.errors import PublishError, SourceError
from tractlens.plans import streams, streams_sql
from tractlens.sources.releases import Release, current_release, publishing
from tractlens.sources.tables import Tables

DIMENSION_TABLES = ("wh_borrowers", "wh_tracts", "wh_counties", "wh_metros")

APPEND_STREAMS = [
    (streams.stream_fact_loans, "loan_records"),
    (streams.stream_tract_versions, "loan_records"),
]
PUBLISH_STREAMS = [
    (streams.stream_cohort_means, "loan_records"),
    (streams.stream_latest_corrections, "loan_corrections"),
    (streams.stream_daily_corrections, "loan_corrections"),
]
parametrize_streams = pytest.mark.parametrize(
    ("job", "source"), APPEND_STREAMS + PUBLISH_STREAMS
)


def land_initial_files(tmp_path, source: str) -> tuple[str, list[dict]]:
    """A data folder with three landed files, and the rows that are still to come."""
    tables = awkward.tables()
    folder = write_tables(tmp_path, **{name: tables[name] for name in DIMENSION_TABLES})
    rows = random.Random(1).sample(tables[source], len(tables[source]))
    for part in range(3):
        land(tmp_path, source, rows[part::4])
    return folder, rows[3::4]


@pytest.mark.parametrize(("job", "source"), APPEND_STREAMS)
def test_stops_before_and_after_an_append_lose_and_double_nothing(
    spark, tmp_path, output_dir, settings, job, source
):
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    folder, rest = land_initial_files(tmp_path, source)

    def forget_batch(number: int, *logs: str) -> None:
        """Leaves the output as a stop before these logs were written would."""
        entries = [
            entry
            for log in logs
            for entry in Path(output_dir).glob(f"{log}/*{number}*")
        ]
        assert len(entries) >= len(logs)
        for entry in entries:
            entry.unlink()

    job(spark, folder, output_dir, files_per_batch=1)
    forget_batch(2, "_progress/*/commits", "*/_spark_metadata")
    land(tmp_path, source, rest)
    expected = run_sql(getattr(streams_sql, job.__name__.upper()), folder)
    assert_same_rows(job(spark, folder, output_dir, files_per_batch=1), expected)
    forget_batch(3, "_progress/*/commits")
    for _ in range(2):
        assert_same_rows(job(spark, folder, output_dir, files_per_batch=1), expected)

    Path(output_dir, "_progress").rename(Path(output_dir, "_mislaid"))
    with pytest.raises(PublishError, match="would load everything again"):
        job(spark, folder, output_dir)


@pytest.mark.parametrize(("job", "source"), PUBLISH_STREAMS)
def test_stops_before_and_after_a_commit_lose_and_double_nothing(
    spark, tmp_path, output_dir, monkeypatch, settings, job, source
):
    settings({"spark.sql.shuffle.partitions": "2"})
    folder, rest = land_initial_files(tmp_path, source)
    commit = Release.commit
    stops = [(2, "before"), (3, "after")]

    def commit_or_stop(release: Release) -> None:
        moment = stops.pop(0)[1] if stops and stops[0][0] == release.number else None
        if moment != "before":
            commit(release)
        if moment:
            raise InterruptedError(f"stopped {moment} the commit")

    monkeypatch.setattr(Release, "commit", commit_or_stop)
    for moment in ("before", "after"):
        with pytest.raises(StreamingQueryException, match=f"stopped {moment}"):
            job(spark, folder, output_dir, files_per_batch=1)

    land(tmp_path, source, rest)
    expected = run_sql(getattr(streams_sql, job.__name__.upper()), folder)
    for _ in range(2):
        assert_same_rows(job(spark, folder, output_dir, files_per_batch=1), expected)
        release = current_release(spark, output_dir)
        assert release.number == 4
        assert all(len(release.paths(name)) == 1 for name in release.tables)


@parametrize_streams
def test_an_empty_landing_folder_gives_an_empty_table(
    spark, awkward_dir, tmp_path, output_dir, job, source
):
    (tmp_path / f"{source}.parquet").mkdir()
    assert job(spark, [tmp_path, awkward_dir], output_dir).isEmpty()
    land(tmp_path, source, awkward.tables()[source])
    expected = run_sql(getattr(streams_sql, job.__name__.upper()), awkward_dir)
    assert_same_rows(job(spark, [tmp_path, awkward_dir], output_dir), expected)


def test_an_overtaken_batch_is_written_again(spark, tmp_path, output_dir, monkeypatch):
    commit = Release.commit

    def commit_after_a_rival(release: Release) -> None:
        monkeypatch.setattr(Release, "commit", commit)
        with publishing(spark, output_dir) as rival:
            rival.write("other", spark.range(1))
        commit(release)

    land(tmp_path, "loan_records", [make_loan(), make_loan()])
    monkeypatch.setattr(Release, "commit", commit_after_a_rival)
    assert streams.stream_cohort_means(spark, tmp_path, output_dir).count() == 1
    assert "other" in current_release(spark, output_dir).tables


def test_unresolved_loans_are_quarantined_with_the_ids_they_lack(
    spark, tmp_path, output_dir
):
    folder = write_tables(
        tmp_path,
        wh_borrowers=[make_loan(borrower_id=1)],
        wh_tracts=[make_loan(tract_id=1, county_id=7)],
        wh_counties=[(7, 17, 31, "Ash")],
        wh_metros=[(1, 16980, "Lakeside")],
    )
    land(
        tmp_path,
        "loan_records",
        [make_loan(record_num_sf_ctf=2, enterprise=3, tract_2020=None)],
    )
    land(
        tmp_path,
        "loan_records",
        [make_loan(), make_loan(record_num_sf_ctf=3, fthb=None)],
    )
    assert (
        streams.stream_fact_loans(spark, folder, output_dir, files_per_batch=1).count()
        == 1
    )
    stored = Tables(spark, output_dir).as_stored("streamed_loans")
    quarantine = stored.filter("outcome = 'quarantined'")
    assert collect_sorted_rows(
        quarantine, "record_num_sf_ctf", "enterprise", "missing_ids"
    ) == [
        (2, 3, "tract_id,enterprise_id"),
        (3, 1, "borrower_id"),
    ]


def test_a_late_resubmission_does_not_revive_a_withdrawn_loan(
    spark, tmp_path, output_dir
):
    for feed in (
        [
            make_correction(1, day=9, kind="delete"),
            make_correction(2, day=10, kind="hold"),
        ],
        [make_correction(3, day=2, delay=30)],
    ):
        land(tmp_path, "loan_corrections", feed)
        latest = streams.stream_latest_corrections(spark, tmp_path, output_dir)
    assert collect_sorted_rows(latest, "correction_id", "change_kind") == [
        (1, "delete")
    ]
    quarantine = current_release(spark, output_dir).read("correction_quarantine")
    assert collect_sorted_rows(quarantine, "correction_id") == [(2,)]


def test_files_may_land_in_a_folder_per_enterprise(spark, tmp_path):
    feed = make_arrow_table(
        "loan_corrections", [make_correction(no, day=0, enterprise=no) for no in (1, 2)]
    )
    pq.write_to_dataset(feed, tmp_path / "loan_corrections.parquet", ["enterprise"])
    daily = streams.stream_daily_corrections(spark, tmp_path)
    assert collect_sorted_rows(daily, "enterprise", "corrections") == [(1, 1), (2, 1)]


def test_a_stream_does_not_start_on_files_that_lack_a_column(spark, tmp_path):
    write_tables(
        tmp_path,
        loan_records=make_arrow_table("loan_records", [make_loan()]).drop_columns(
            "ltv"
        ),
    )
    with pytest.raises(SourceError, match="lacks the columns ltv"):
        streams.stream_cohort_means(spark, tmp_path)


def test_a_following_stream_outlives_the_commit_of_another_job(
    spark, tmp_path, output_dir
):
    def wait_for_release(number: int) -> None:
        deadline = time.monotonic() + 120
        while current_release(spark, output_dir).number < number:
            assert not running.done() and time.monotonic() < deadline
            time.sleep(0.2)

    land(tmp_path, "loan_corrections", [make_correction(1, day=1)])
    with ThreadPoolExecutor(1) as pool:
        job = streams.stream_latest_corrections
        running = pool.submit(job, spark, tmp_path, output_dir, follow_seconds=1)
        try:
            wait_for_release(1)
            with publishing(spark, output_dir) as release:
                release.write("other", spark.range(1))
            land(tmp_path, "loan_corrections", [make_correction(2, day=2)])
            wait_for_release(3)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(running.result(), "correction_id") == [(2,)]


def test_a_stream_shares_its_location_without_skipping_a_batch(
    spark, tmp_path, output_dir
):
    for correction_id in (1, 2):
        with publishing(spark, output_dir) as release:
            release.write("other", spark.range(1))
        land(tmp_path, "loan_corrections", [make_correction(correction_id, day=0)])
        daily = streams.stream_daily_corrections(spark, tmp_path, output_dir)
    assert collect_sorted_rows(daily, "corrections") == [(2,)]
    assert "other" in current_release(spark, output_dir).tables


def test_a_stream_refuses_to_start_over_on_top_of_its_own_output(
    spark, awkward_dir, output_dir
):
    with publishing(spark, output_dir) as release:
        release.last_batches["daily_corrections"] = 3
    with pytest.raises(PublishError, match="would load everything again"):
        streams.stream_daily_corrections(spark, awkward_dir, output_dir)
