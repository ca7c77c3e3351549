"""Tests for CSV ingestion, using a Python reference loader and input directories."""

import bz2
import csv
import gzip
import re
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import DataType, DecimalType, LongType

from tests import awkward
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_tables
from tractlens.errors import SourceError
from tractlens.plans import intake, intake_sql, views
from tractlens.schemas import COLUMN_TYPES, LOAN_COLUMNS
from tractlens.sources.releases import current_release


def parse_csv_fields(line: str) -> list[str]:
    return [field.strip(" ") for field in next(csv.reader([line], strict=True))]


def value_of(text: str, kind: DataType):
    if text in ("", "NA", "N/A", "NaN", "NULL", "null"):
        return None
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        raise ValueError(text)
    number = Decimal(text)
    if isinstance(kind, DecimalType):
        number = number.quantize(Decimal(1).scaleb(-kind.scale), ROUND_HALF_UP)
        fits_type = abs(number) < 10 ** (kind.precision - kind.scale)
    else:
        limit = 2**63 if isinstance(kind, LongType) else 2**31
        fits_type = number == int(number) and -limit <= number < limit
    if not fits_type:
        raise ValueError(text)
    return number


def test_ingest_matches_python_reference_loader(spark, sample_dir):
    lines = collect_sorted_rows(run_sql("FROM loan_file_lines", sample_dir))
    headers = {
        name: parse_csv_fields(text) for name, line_no, text in lines if line_no == 1
    }
    accepted, rejected = [], []
    for name, line_no, text in lines:
        if line_no == 1 or not text.strip(" "):
            continue
        try:
            record = dict(zip(headers[name], parse_csv_fields(text), strict=True))
            fields = [
                record["record_num_sf_ctf"],
                *(record.get(c, "") for c in LOAN_COLUMNS[1:]),
            ]
            values = map(value_of, fields, map(COLUMN_TYPES.get, LOAN_COLUMNS))
            accepted.append((name, line_no, *values))
        except (csv.Error, KeyError, ValueError):
            rejected.append((name, line_no))
    assert collect_sorted_rows(intake.loan_files_ingest(spark, sample_dir)) == accepted
    assert (
        collect_sorted_rows(
            intake.loan_files_rejects(spark, sample_dir), "file_name", "line_no"
        )
        == rejected
    )


def test_directory_ingest_is_idempotent_and_accounts_for_every_line(
    spark, tmp_path, output_dir
):
    lines = [
        line
        for line in awkward.tables()["loan_file_lines"]
        if line[0] != "headless.csv"
    ]
    data_dir = write_tables(tmp_path, loan_file_lines=lines)
    csv_dir = tmp_path / "delivery"
    csv_dir.mkdir()
    for name, _, text in lines:
        with (csv_dir / name).open("a") as file:
            print(text, file=file)

    for _ in range(2):
        loaded_df = intake.loan_files_ingest(
            spark, [], output_dir, csv_folder=str(csv_dir)
        )
    assert_same_rows(loaded_df, run_sql(intake_sql.LOAN_FILES_INGEST, data_dir))
    assert views.loan_terms(spark, output_dir).count() == loaded_df.count()

    release = current_release(spark, output_dir)
    quarantine_df = release.read("loan_records_quarantine")
    assert set(
        collect_sorted_rows(quarantine_df, "file_name", "line_no", "line_text")
    ) <= set(lines)
    mixed_file_df = quarantine_df.filter("file_name = 'mixed.csv'")
    assert collect_sorted_rows(mixed_file_df, "line_no", "reason", "bad_columns") == [
        (5, "value", "dti_cat,ltv"),
        (6, "value", "dti_cat,ltv,record_num_sf_ctf"),
        (7, "shape", None),
        (8, "shape", None),
        (9, "shape", None),
        (11, "value", "dti_cat,ltv"),
    ]
    report = {
        row[0]: row[1:]
        for row in collect_sorted_rows(release.read("file_report").drop("problem"))
    }
    assert report["mixed.csv"] == ("ok", 9, 6, 3)
    assert report["page.csv"] == ("unreadable", 2, 2, 0)
    assert report["header only.csv"] == ("empty", 0, 0, 0)


def test_ingest_reports_binary_and_empty_files_and_loads_valid_files(
    spark, tmp_path, output_dir
):
    csv_dir = tmp_path / "delivery"
    csv_dir.mkdir()
    (csv_dir / "good.csv").write_bytes(b"record_num_sf_ctf,note\r\n1,caf\xe9\r\n")
    # Synthetic bytes simulate a file corrupted in transit.
    (csv_dir / "damaged.csv").write_bytes(bytes(range(256)) * 4)
    (csv_dir / "nothing.csv").touch()
    assert intake.loan_files_ingest(spark, [], output_dir, str(csv_dir)).count() == 1
    report_df = current_release(spark, output_dir).read("file_report")
    assert collect_sorted_rows(report_df, "file_name", "status") == [
        ("damaged.csv", "unreadable"),
        ("good.csv", "ok"),
        ("nothing.csv", "unreadable"),
    ]


def test_reports_status_for_every_input_file(spark, tmp_path, output_dir):
    content = b"record_num_sf_ctf\n" + b"".join(b"%d\n" % i for i in range(5000))
    files = {
        **dict.fromkeys(
            ["B.CSV", "_d.csv", "c.csv", "sub/c.csv", "a.csv.bak"], content
        ),
        "e.csv.GZ": gzip.compress(content),
        "f.csv.bz2": bz2.compress(content),
        # These three files are intentionally corrupt.
        "cut.csv.gz": gzip.compress(content)[:-900],
        "fake.csv.bz2": content,
        "fake.csv.gz": content,
    }
    csv_dir = tmp_path / "delivery"
    (csv_dir / "sub").mkdir(parents=True)
    for name, data in files.items():
        (csv_dir / name).write_bytes(data)

    valid_files = ["B.CSV", "_d.csv", "c.csv", "e.csv.GZ", "f.csv.bz2", "sub/c.csv"]
    loaded_df = intake.loan_files_ingest(spark, [], output_dir, str(csv_dir))
    assert collect_sorted_rows(loaded_df.groupBy("file_name").count()) == [
        (name, 5000) for name in valid_files
    ]
    report_df = current_release(spark, output_dir).read("file_report")
    statuses = [
        (name, "ok" if name in valid_files else "unreadable") for name in sorted(files)
    ]
    assert collect_sorted_rows(report_df, "file_name", "status") == statuses
    problems = dict(collect_sorted_rows(report_df, "file_name", "problem"))
    assert problems["a.csv.bak"] == "not named as a CSV file"
    assert "damaged" in problems["cut.csv.gz"]

    preview_df = intake.source_preview(spark, csv_folder=str(csv_dir), length=1)
    assert collect_sorted_rows(preview_df, "file_name", "status") == statuses
    duplicates_df = intake.copied_files(spark, csv_folder=str(csv_dir)).filter(
        "is_copy"
    )
    assert collect_sorted_rows(duplicates_df, "file_name") == [
        (name,) for name in valid_files[1:]
    ]


def test_preview_does_not_checkpoint_full_input(spark, tmp_path):
    def get_checkpoint_bytes() -> int:
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        return sum(file.stat().st_size for file in checkpoint_dir.rglob("*.parquet"))

    lines = ["record_num_sf_ctf", *(str(i**5) for i in range(100_000))]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    bytes_before = get_checkpoint_bytes()
    assert intake.source_preview(spark, csv_folder=str(tmp_path)).count() == 5
    assert get_checkpoint_bytes() - bytes_before < 10_000


def test_schemaless_load_infers_columns_and_types(spark, tmp_path, output_dir):
    csv_dir = tmp_path / "delivery"
    csv_dir.mkdir()
    (csv_dir / "own.csv").write_text(
        'id, share ,zip.code,none\n1,2,007,NA\n2,1e3,"a,""b""",\n3\n'
    )
    (csv_dir / "blank.csv").write_text(" \n1\n")
    assert (
        intake.load_files_without_schema(spark, [], output_dir, str(csv_dir)).count()
        == 8
    )

    loaded_df = intake.loaded_file(spark, output_dir, "own.csv")
    assert (
        loaded_df.schema.simpleString()
        == "struct<id:bigint,share:double,zip.code:string,none:string>"
    )
    assert sorted(map(tuple, loaded_df.collect())) == [
        (1, 2.0, "007", None),
        (2, 1000.0, 'a,"b"', None),
    ]
    release = current_release(spark, output_dir)
    quarantined = collect_sorted_rows(release.read("file_records_quarantine"))
    assert quarantined == [
        ("blank.csv", 2, "1", "header"),
        ("own.csv", 4, "3", "shape"),
    ]
    assert collect_sorted_rows(release.read("unloaded_files")) == [
        ("blank.csv", "no header")
    ]
    with pytest.raises(SourceError, match="blank.csv"):
        intake.loaded_file(spark, output_dir, "blank.csv")
