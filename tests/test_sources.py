"""Tests for input discovery, output publishing and the shared checkpoint directory.

All file contents are synthetic, including the downloads and malformed files.
"""

import bz2
import gzip
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_file_lines,
    make_loan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tractlens.errors import PublishError, SourceError, TractlensError
from tractlens.plans import dashboard, extracts, intake, staging
from tractlens.schemas import build_schema
from tractlens.sources.releases import (
    current_release,
    publishing,
    list_superseded_folders,
)
from tractlens.sources.tables import Tables
from tractlens.sources.text_lines import read_numbered_lines
from tractlens.sources.workspace import (
    distil,
    create_literal_table,
    materialize,
    collect_or_materialize,
    get_shared_folder,
)


def publish_range(spark, location: str, num_rows: int) -> None:
    with publishing(spark, location) as release:
        release.write("numbers", spark.range(num_rows))


def test_rerun_replaces_tables_without_affecting_open_readers(spark, output_dir):
    publish_range(spark, output_dir, 3)
    snapshot_df = current_release(spark, output_dir).read("numbers")
    publish_range(spark, output_dir, 5)
    assert current_release(spark, output_dir).read("numbers").count() == 5
    assert snapshot_df.count() == 3


def test_interrupted_publish_leaves_current_release_unchanged(spark, output_dir):
    publish_range(spark, output_dir, 3)
    with pytest.raises(InterruptedError), publishing(spark, output_dir) as release:
        release.write("numbers", spark.range(5))
        raise InterruptedError
    assert current_release(spark, output_dir).read("numbers").count() == 3
    publish_range(spark, output_dir, 5)
    assert current_release(spark, output_dir).read("numbers").count() == 5


def test_concurrent_publish_rejects_later_commit(spark, output_dir):
    with pytest.raises(PublishError), publishing(spark, output_dir) as slower_release:
        slower_release.write("numbers", spark.range(9))
        publish_range(spark, output_dir, 2)
    assert current_release(spark, output_dir).read("numbers").count() == 2


def test_job_reads_all_inputs_from_same_release(spark, output_dir):
    def publish(num_rows: int) -> None:
        with publishing(spark, output_dir) as release:
            release.write_all(
                {"parents": spark.range(num_rows), "children": spark.range(num_rows)}
            )

    publish(1)
    tables = Tables(spark, output_dir)
    parents_df = tables.as_stored("parents")
    publish(2)
    assert parents_df.count() == tables.as_stored("children").count() == 1


def test_jobs_can_share_location_but_append_rejects_schema_mismatch(spark, output_dir):
    publish_range(spark, output_dir, 3)
    with publishing(spark, output_dir) as release:
        release.write("others", spark.range(1))
    assert current_release(spark, output_dir).tables.keys() == {"numbers", "others"}
    with pytest.raises(PublishError, match="other columns"), publishing(
        spark, output_dir
    ) as invalid_release:
        invalid_release.append("numbers", spark.range(1).toDF("key"))


def test_superseded_folders_exclude_current_and_pending_releases(spark, output_dir):
    publish_range(spark, output_dir, 1)
    old_release = current_release(spark, output_dir)
    publish_range(spark, output_dir, 2)
    with publishing(spark, output_dir) as appended_release:
        appended_release.append("numbers", spark.range(3))
    assert appended_release.read("numbers").count() == 5
    with publishing(spark, output_dir) as pending_release:
        pending_release.write("numbers", spark.range(4))
        (superseded_dir,) = list_superseded_folders(spark, output_dir)
    assert old_release.paths("numbers") == [f"{superseded_dir}/numbers.parquet"]


def test_csv_round_trip_preserves_strings(spark, output_dir):
    names = [
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "back\\slash",
        "#hash",
        "Ñ",
        "",
        None,
    ]
    names_df = create_literal_table(
        spark, zip(names, range(len(names))), "name string, no int"
    )
    with publishing(spark, output_dir) as release:
        assert_same_rows(release.write("names", names_df, "csv"), names_df)


def test_csv_export_without_embedded_newlines_is_splittable(
    spark, sample_dir, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "20000"})
    exported_df = extracts.export_csv(spark, sample_dir)
    assert exported_df.select(F.spark_partition_id()).distinct().count() > len(
        exported_df.inputFiles()
    )


def test_any_published_table_can_be_exported(spark, awkward_dir, output_dir):
    facts_df = staging.build_fact_loans(spark, awkward_dir, output_dir)
    assert_same_rows(
        extracts.export_csv(spark, output_dir, table="loan_load"), facts_df
    )


def test_append_accumulates_rows_and_rejects_extra_columns(spark, output_dir):
    for i in range(3):
        with publishing(spark, output_dir) as release:
            release.append("numbers", spark.range(i, i + 1, numPartitions=1))
    assert collect_sorted_rows(release.read("numbers")) == [(0,), (1,), (2,)]
    with pytest.raises(PublishError, match="other columns"), publishing(
        spark, output_dir
    ) as invalid_release:
        invalid_release.append("numbers", spark.range(1).selectExpr("id", "0 AS more"))


@pytest.mark.parametrize("size", [0, 5, 6])
def test_collect_or_materialize_preserves_rows_and_writes_files_only_above_limit(
    spark, size
):
    result_df = collect_or_materialize(spark.range(size), most_rows=5)
    assert collect_sorted_rows(result_df) == [(i,) for i in range(size)]
    assert bool(result_df.inputFiles()) == (size > 5)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_distil_deletes_only_its_intermediate_tables(spark):
    def list_tables() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("_SUCCESS"))

    existing_df = materialize(spark.range(3))
    tables_before = list_tables()
    result_df = distil(
        spark, lambda: materialize(existing_df.filter("id > 0")).filter("id < 2")
    )
    assert collect_sorted_rows(result_df) == [(1,)] and existing_df.count() == 3
    assert tables_before < list_tables() and len(list_tables() - tables_before) == 1


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TractlensError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "loans.csv"
    path.write_text('extra, dti_cat ,ltv\n"a,b",36.0,80.005\nc,NA,\n')
    typed_df = Tables(spark, tmp_path).read("loans", build_schema("ltv", "dti_cat"))
    assert collect_sorted_rows(typed_df) == [(Decimal("80.01"), 36), (None, None)]
    inferred_df = intake.infer_file_schemas(spark, csv_folder=str(tmp_path))
    column_types = dict(
        collect_sorted_rows(inferred_df, "column_name", "inferred_type")
    )
    assert column_types == {"extra": "string", "dti_cat": "double", "ltv": "double"}


def test_csv_files_with_different_column_orders_are_rejected(spark, tmp_path):
    (tmp_path / "loans.csv").mkdir()
    (tmp_path / "loans.csv" / "a.csv").write_text("ltv,dti_cat\n80,36\n")
    (tmp_path / "loans.csv" / "b.csv").write_text("dti_cat,ltv\n36,80\n")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform"
    ):
        Tables(spark, tmp_path).read("loans", build_schema("ltv", "dti_cat")).collect()


def test_downloaded_delinquency_files_load_without_preprocessing(spark, tmp_path):
    for delinquency_type in ("30_89", "90_plus"):
        (tmp_path / f"delinquency_{delinquency_type}.csv").write_text(
            "RegionType,State,Name,FIPSCode,2008-01,2008-2,2008-13\n"
            "National,,United States,-----,3.5,3.1,9\n"
            "County,IL,Ash County,'17031',2.5,NA,9\n"
        )
    input_dir = write_tables(tmp_path, wh_counties=[(7, 17, 31, "Ash")])
    facts_df = staging.build_fact_delinquency(spark, input_dir).filter(
        "delinquency_type = '90_plus'"
    )
    actual = [
        (county, str(month), rate)
        for county, month, rate, _ in collect_sorted_rows(facts_df)
    ]
    assert actual == [(7, "2008-01-01", Decimal("2.5")), (7, "2008-02-01", None)]


def test_malformed_month_in_staging_file_fails_job(spark, tmp_path):
    input_dir = write_tables(tmp_path, wh_counties=[(7, 17, 31, "Ash")])
    header = "delinquency_id,county_id,year_month,delinquency_rate,delinquency_type\n"
    (tmp_path / "wh_delinquency.csv").write_text(
        header + "1,7,2020-04-01,1.5,90_plus\n"
    )
    labelled = staging.label_delinquency(spark, input_dir).first()
    assert (labelled.year_month.isoformat(), labelled.county_name) == (
        "2020-04-01",
        "Ash",
    )
    (tmp_path / "wh_delinquency.csv").write_text(
        header + "1,7,2020-14-01,1.5,90_plus\n"
    )
    with pytest.raises(PySparkException, match="year_month is not a date: 2020-14-01"):
        staging.label_delinquency(spark, input_dir).collect()


def test_tables_are_read_from_first_matching_directory(spark, tmp_path, awkward_dir):
    tables = Tables(
        spark, [write_tables(tmp_path, loan_records=[make_loan()]), awkward_dir]
    )
    assert (tables["loan_records"].count(), tables["wh_metros"].count()) == (1, 3)
    with pytest.raises(SourceError, match="no table wh_metros"):
        Tables(spark, tmp_path)["wh_metros"]


def test_extracts_reload_from_first_complete_directory(spark, awkward_dir, tmp_path):
    primary_dir = tmp_path / "main"
    fallback_dir = str(tmp_path / "fallback")
    extracts.extract_loans(spark, awkward_dir, fallback_dir)
    primary_dir.mkdir()
    (primary_dir / "loans_fnma.csv").write_text("stale\n")
    expected = run_sql(
        """SELECT enterprise, 'fallback' AS source_folder, count(*) AS loans,
                  count(rate_orig) AS rated_loans, sum(rate_orig)::DECIMAL(16, 3) AS rate_total,
                  sum(upb_orig)::DECIMAL(26, 2) AS upb_total
           FROM loan_records WHERE state_fips = 17 AND cbsa_metro_code = 16980 AND enterprise < 3
           GROUP BY enterprise""",
        awkward_dir,
    )
    assert_same_rows(
        extracts.reconcile_loan_extracts(spark, [primary_dir, fallback_dir]), expected
    )

    with pytest.raises(
        SourceError, match="None of .* has all of loans_fnma, loans_fhlmc"
    ):
        extracts.reload_loan_extracts(spark, [primary_dir, tmp_path / "absent"])
    (primary_dir / "loans_fhlmc.csv").write_text("stale\n")
    with pytest.raises(SourceError, match="lacks the columns"):
        extracts.reload_loan_extracts(spark, [primary_dir, fallback_dir])


def test_reassembled_extracts_feed_analysis_without_duplicating_loans(spark, tmp_path):
    underserved = {"county_fips": 43, "area_concentrated_poverty": 1}
    loans = [
        make_loan(),
        make_loan(area_concentrated_poverty=None),
        make_loan(**underserved),
        make_loan(**underserved, enterprise=2),
    ]
    raw_dir = write_tables(tmp_path, loan_records=loans)
    staging_dir = str(tmp_path / "staging")
    extracts.extract_loans(spark, raw_dir, staging_dir)
    extracts.extract_tracts(spark, raw_dir, staging_dir)
    extracts.reassemble_extracts(spark, staging_dir, staging_dir)
    shares = collect_sorted_rows(dashboard.underserved_share(spark, staging_dir))
    assert shares == [("Non-Underserved", 2, 0.5), ("Underserved", 2, 0.5)]


def test_reassembly_keeps_all_enterprises_and_most_frequent_tract_version(
    spark, tmp_path
):
    loans = [make_loan(area_concentrated_poverty=1)] * 98 + [make_loan()]
    raw_dir = write_tables(
        tmp_path, loan_records=[*loans, loans[0] | {"enterprise": 3}]
    )
    staging_dir = str(tmp_path / "staging")
    extracts.extract_loans(spark, raw_dir, staging_dir)
    extracts.extract_tracts(spark, raw_dir, staging_dir)
    reassembled_df = extracts.reassemble_extracts(spark, staging_dir, staging_dir)
    cohort_counts_df = reassembled_df.groupBy(
        "enterprise", "area_concentrated_poverty"
    ).count()
    assert collect_sorted_rows(cohort_counts_df) == [(1, 1, 99), (3, 1, 1)]
    assert collect_sorted_rows(
        current_release(spark, staging_dir).read("tract_conflicts")
    ) == [(17, 31, 100, 2)]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "large + 100% (1).csv": [f"line {i}" if i % 7 else "" for i in range(1, 1500)],
        "windows.csv": ["a", "b"],
        "packed.csv.gz": ["x", "y", "z"],
        "nothing.csv": [""],
        "notes.txt": [""],
        "long.csv": ["a" * 1499, "b" * 20_000, "c"],
    }
    (tmp_path / "large + 100% (1).csv").write_text(
        "\n".join(lines_by_file["large + 100% (1).csv"])
    )
    (tmp_path / "windows.csv").write_bytes(b"\xef\xbb\xbfa\r\nb\r\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"x\ny\nz\n"))
    (tmp_path / "nothing.csv").touch()
    (tmp_path / "notes.txt").write_text("not delivered data")
    (tmp_path / "long.csv").write_text("\r\n".join(lines_by_file["long.csv"]))
    lines_df = read_numbered_lines(spark, str(tmp_path), split_bytes=1500)
    assert collect_sorted_rows(lines_df.drop("problem")) == sorted(
        make_file_lines(lines_by_file)
    )


def test_line_reader_uses_native_scan_and_ignores_later_split_size_changes(
    spark, tmp_path, settings, capsys
):
    lines = [f"line {i**7}" for i in range(20_000)]
    (tmp_path / "_late").mkdir()
    (tmp_path / "_late" / "[é]{a,b}*.csv").write_text("\n".join(lines))
    (tmp_path / "packed.csv.bz2").write_bytes(
        bz2.compress("\n".join(lines).encode(), 1)
    )
    lines_df = read_numbered_lines(spark, str(tmp_path), split_bytes=50_000)
    settings({"spark.sql.files.maxPartitionBytes": "7777"})
    lines_by_file = dict.fromkeys(["_late/[é]{a,b}*.csv", "packed.csv.bz2"], lines)
    assert collect_sorted_rows(lines_df.drop("problem")) == make_file_lines(
        lines_by_file
    )
    lines_df.explain()
    plan = capsys.readouterr().out
    assert "FileScan text" in plan and "Arrow" not in plan and "Python" not in plan


def test_empty_input_directory_returns_no_lines(spark, tmp_path):
    assert read_numbered_lines(spark, str(tmp_path)).isEmpty()
