"""Tests for the command-line interface."""

import pytest

from tractlens import cli
from tractlens.catalog import get_all_jobs
from tractlens.sources.releases import current_release


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in get_all_jobs())


def test_passes_options_to_job_and_publishes_result(spark, awkward_dir, output_dir):
    options = [
        "--data-dir",
        awkward_dir,
        "--counties",
        "104:1",
        "--result-dir",
        output_dir,
    ]
    assert cli.main(["delinquency_series", *options]) == 0
    series_df = current_release(spark, output_dir).read("delinquency_series")
    assert {row.county_name for row in series_df.collect()} == {"Oak"}


def test_write_job_requires_output_dir(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["extract_loans", "--data-dir", awkward_dir])
    assert "required: --output-dir" in capsys.readouterr().err


def test_missing_table_exits_with_error_message(tmp_path, capsys):
    assert cli.main(["overview_kpis", "--data-dir", str(tmp_path)]) == 1
    assert "There is no table loan_records" in capsys.readouterr().err
