"""Tests for job side outputs (files and reports) and result ordering."""

import csv
from collections import Counter
from pathlib import Path

import pytest

from tests import awkward
from tests.support import (
    assert_same_rows,
    make_loan,
    collect_sorted_rows,
    run_sql,
    make_wide_table,
    write_tables,
)
from tractlens.errors import FitError
from tractlens.operators import newton
from tractlens.plans import (
    dashboard,
    dashboard_sql,
    disparities,
    extracts,
    questions,
    questions_sql,
    staging,
    summaries,
    views,
)
from tractlens.schemas import LOAN_EXTRACT_COLUMNS
from tractlens.sources.releases import current_release


def read_csv_records(release, table_name: str) -> list[dict]:
    (table_dir,) = release.paths(table_name)
    files = sorted(Path(table_dir).glob("*.csv"))
    return [
        record
        for path in files
        for record in csv.DictReader(path.read_text().splitlines())
    ]


def test_loan_extracts_are_plain_csv_per_enterprise(spark, tmp_path, output_dir):
    loans = [make_loan(), make_loan(), make_loan(enterprise=3, ltv=None)]
    loans += [make_loan(enterprise=code, state_fips=18) for code in (2, 4)]
    input_dir = write_tables(tmp_path, loan_records=loans)
    extracts.extract_loans(spark, input_dir, output_dir, state=18)
    extracts.extract_loans(spark, input_dir, output_dir)
    release = current_release(spark, output_dir)
    first, second = read_csv_records(release, "loans_fnma")
    assert first == second and tuple(first) == LOAN_EXTRACT_COLUMNS
    assert read_csv_records(release, "loans_fhlmc") == []
    assert [
        record["ltv"] for record in read_csv_records(release, "loans_enterprise_3")
    ] == [""]
    assert collect_sorted_rows(release.read("rows_kept")) == [(1, 2), (3, 1)]
    assert "loans_enterprise_4" not in release.tables


def test_scope_delinquency_keeps_wide_format_and_normalizes_fips_codes(
    spark, awkward_dir, output_dir
):
    extracts.scope_delinquency(spark, awkward_dir, output_dir)
    records = read_csv_records(current_release(spark, output_dir), "delinquency_30_89")
    assert "m_2020_2" in records[0]
    assert Counter(record["fips_code"] for record in records).most_common(1) == [
        ("17031", 3)
    ]


def test_dim_county_assigns_one_id_per_state_and_reports_long_names(
    spark, awkward_dir, output_dir
):
    counties_df = staging.build_dim_county(spark, awkward_dir, output_dir)
    pairs = set(collect_sorted_rows(counties_df, "state_fips", "state_id"))
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({state_id for _, state_id in pairs} - {None})
    )
    long_names_df = current_release(spark, output_dir).read("over_long_names")
    assert collect_sorted_rows(long_names_df, "key_text") == [("17|7",)]


@pytest.mark.parametrize(
    "job",
    [staging.build_dim_county, staging.build_dim_borrower, staging.build_dim_tract],
)
def test_surrogate_keys_ignore_row_order_and_duplicates(
    spark, awkward_dir, tmp_path, job
):
    reordered_dir = write_tables(
        tmp_path, loan_records=awkward.tables()["loan_records"][::-1] * 2
    )
    assert_same_rows(job(spark, [reordered_dir, awkward_dir]), job(spark, awkward_dir))


def test_dim_tract_reports_conflicts_and_missing_keys(spark, tmp_path, output_dir):
    loans = [
        make_loan(),
        make_loan(area_high_opp=1),
        make_loan(county_fips=99),
        make_loan(tract_2020=None),
    ]
    input_dir = write_tables(
        tmp_path, loan_records=loans, wh_counties=[(7, 17, 31, "Ash")]
    )
    staging.build_dim_tract(spark, input_dir, output_dir)
    release = current_release(spark, output_dir)
    assert collect_sorted_rows(release.read("tract_conflicts")) == [(17, 31, 100, 2)]
    unresolved = collect_sorted_rows(
        release.read("unplaced_tracts"), "county_id", "tract_2020"
    )
    assert unresolved == [(7, None), (None, 100)]


def test_fact_loans_partitions_by_enterprise_and_reports_unresolved_ids(
    spark, awkward_dir, output_dir
):
    facts_df = staging.build_fact_loans(spark, awkward_dir, output_dir)
    release = current_release(spark, output_dir)
    assert (Path(release.paths("loan_load")[0]) / "enterprise_id=2").is_dir()
    null_tract_count = facts_df.filter("tract_id IS NULL").count()
    assert (
        sum(row.no_tract for row in release.read("unresolved_ids").collect())
        == null_tract_count
    )
    assert ("tract_id", facts_df.count(), null_tract_count) in collect_sorted_rows(
        release.read("loan_nulls")
    )


def test_fact_delinquency_reports_ignored_columns_and_dropped_regions(
    spark, awkward_dir, output_dir
):
    staging.build_fact_delinquency(spark, awkward_dir, output_dir)
    release = current_release(spark, output_dir)
    ignored = collect_sorted_rows(release.read("ignored_columns"))
    assert ignored == [("30_89", "m_2020_13"), ("90_plus", "total")]
    reasons = dict(
        collect_sorted_rows(release.read("dropped_regions"), "fips_code", "reason")
    )
    bad_codes = dict.fromkeys(["17031.5", "'17031*'", "-----", "''", None], "bad_code")
    assert reasons == bad_codes | {"99001": "unknown_county"}


def test_fact_delinquency_unpivots_zero_or_many_month_columns(spark, tmp_path):
    month_cols = [
        f"m_{year}_{month}" for year in range(2000, 2050) for month in range(1, 13)
    ]
    input_dir = write_tables(
        tmp_path,
        wh_counties=[(7, 17, 31, "Ash")],
        delinquency_30_89=make_wide_table([], [("17031",)]),
        delinquency_90_plus=make_wide_table(
            month_cols, [("17031", *range(len(month_cols)))]
        ),
    )
    facts = collect_sorted_rows(
        staging.build_fact_delinquency(spark, input_dir),
        "year_month",
        "delinquency_rate",
    )
    assert [f"m_{month.year}_{month.month}" for month, _ in facts] == month_cols
    assert [rate for _, rate in facts] == list(range(len(month_cols)))


@pytest.mark.parametrize(
    ("job", "definitions"),
    [
        (questions.business_questions_report, questions_sql),
        (dashboard.dashboard_refresh, dashboard_sql),
    ],
)
def test_published_report_tables_match_reference_sql(
    spark, awkward_dir, output_dir, job, definitions
):
    table_names = [name for name, _ in job(spark, awkward_dir, output_dir).collect()]
    release = current_release(spark, output_dir)
    for name in table_names:
        sql = getattr(definitions, name.upper())
        assert_same_rows(release.read(name), run_sql(sql, awkward_dir))


def test_dashboard_refresh_publishes_nothing_when_regression_is_underdetermined(
    spark, awkward_dir, tmp_path, output_dir
):
    identical_loans_dir = write_tables(tmp_path, loan_records=[make_loan()] * 20)
    with pytest.raises(FitError):
        dashboard.dashboard_refresh(
            spark, [identical_loans_dir, awkward_dir], output_dir
        )
    assert not current_release(spark, output_dir).tables


def test_delinquency_outputs_filter_by_county_and_type(spark, awkward_dir, output_dir):
    assert dashboard.delinquency_series(spark, awkward_dir, counties=[]).isEmpty()
    assert views.delinquency_of_types(spark, awkward_dir, types=[]).isEmpty()
    unnamed_county, named_county = (17, 197), (104, 1)
    heatmap_df = dashboard.delinquency_heatmap(
        spark, awkward_dir, output_dir, [unnamed_county, named_county]
    )
    (row,) = current_release(spark, output_dir).read("heatmap_grid").collect()
    rates_by_year = {
        str(cell.calendar_year): cell.avg_rate for cell in heatmap_df.collect()
    }
    assert row.asDict() == {"county_id": 11, "county_name": "Oak"} | rates_by_year


def test_disparity_study_publishes_all_tables(spark, awkward_dir, tmp_path, output_dir):
    findings = disparities.disparity_study(spark, awkward_dir, output_dir).first()
    release = current_release(spark, output_dir)
    n_counties = release.read("county_correlation").first().n_counties
    assert {name: release.read(name).count() for name in release.tables} == {
        "findings": 1,
        "cohort_tests": 4,
        "regression_terms": 8,
        "regression_table": 8,
        "regression_fit": 1,
        "classifier_terms": 8,
        "classifier_accuracy": 1,
        "county_profile": n_counties,
        "county_scatter": n_counties,
        "county_correlation": 1,
    }
    assert release.read("classifier_accuracy").first().n_cases == findings.n_cases

    constant_rate_loans = [
        row | {"rate_orig": 6} for row in awkward.tables()["loan_records"]
    ]
    input_dirs = [write_tables(tmp_path, loan_records=constant_rate_loans), awkward_dir]
    findings = disparities.disparity_study(spark, input_dirs, output_dir).first()
    assert (findings.rate_gap, findings.r2) == (0, None)
    new_release = current_release(spark, output_dir)
    assert new_release.read("classifier_terms").isEmpty()
    validation = new_release.read("classifier_accuracy").first()
    assert (validation.n_cases, validation.accuracy) == (findings.n_cases, None)
    assert "both labels" in validation.no_model_reason


def test_disparity_study_fails_when_classifier_does_not_converge(
    spark, awkward_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(newton, "MAX_ITERATIONS", 1)
    with pytest.raises(FitError, match="did not converge"):
        disparities.disparity_study(spark, awkward_dir, output_dir)
    assert not current_release(spark, output_dir).tables


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (questions.county_loan_summary, "total_loans", True),
        (questions.delinquency_trend, "year_month", False),
        (questions.rate_by_minority_pct, "tract_minority_pct", False),
        (questions.ltv_by_underserved, "area_concentrated_poverty", False),
        (questions.income_by_tract, "avg_income", True),
        (questions.race_by_tract, "tract_2020", False),
        (questions.delinquency_by_county_type, "county_name", False),
        (questions.serious_delinquency_ranking, "avg_90_plus_rate", True),
        (questions.enterprise_terms, "enterprise_id", False),
        (questions.county_terms_vs_delinquency, "avg_90_plus_rate", True),
        (dashboard.loan_volume_by_county, "loans", False),
        (dashboard.delinquency_series, "year_month", False),
        (summaries.poorest_counties_first, "avg_income", False),
        (summaries.dearest_counties_first, "avg_rate", True),
    ],
)
def test_results_are_sorted_with_null_as_largest_value(
    spark, awkward_dir, job, column, descending
):
    values = [row[column] for row in job(spark, awkward_dir).collect()]
    assert values == sorted(
        values, key=lambda value: (value is None, value), reverse=descending
    )


def test_rate_gaps_are_sorted_by_absolute_value_and_keep_sign(spark, sample_dir):
    gaps = [
        row.rate_gap
        for row in summaries.widest_rate_gaps_first(spark, sample_dir).collect()
    ]
    assert gaps == sorted(gaps, key=abs, reverse=True) and min(gaps) < 0
