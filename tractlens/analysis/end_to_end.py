"""End-to-end pipeline that writes an area's warehouse and all its reports to a single release."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.analysis import counties, dashboard, study
from tractlens.analysis.delinquency import Counties
from tractlens.analysis.questions import BusinessQuestions
from tractlens.concurrency import run_concurrently
from tractlens.errors import ConstraintError
from tractlens.etl.loans import filter_by_metro
from tractlens.models.rate_regression import fit_rate_model
from tractlens.models.terms import select_complete_cases
from tractlens.operators.joins import lookup_join
from tractlens.operators.least_squares import linear_predictor
from tractlens.operators.sizing import prepare_lookup_table
from tractlens.schemas import COUNTY_KEY, WAREHOUSE_NAMES
from tractlens.sources.releases import Release
from tractlens.sources.workspace import cached, create_literal_table, materialize
from tractlens.warehouse.build import RawSources, build_warehouse

log = logging.getLogger(__name__)

SUMMARY_TABLE = "county_summary"


def run_area(
    release: Release,
    sources: RawSources,
    area: tuple[int, int],
    chart_counties: Counties,
    seed: int,
) -> None:
    """Write the warehouse, answers, dashboard, study and ``county_summary`` for an area.

    Reports start after the new warehouse passes validation and read only from it, so each loan
    takes its tract attributes from the tract dimension. ``stage_report`` records each stage's
    outcome. A stage failure is logged and re-raised, which leaves the release unpublished.
    """
    outcomes = [
        _run_stage("warehouse", partial(_run_warehouse_stage, release, sources, area))
    ]
    tables = {export: release.read(name) for export, name in WAREHOUSE_NAMES.items()}
    loans = materialize(_denormalise_loans(tables))
    rates = tables["wh_delinquency"]
    county_dim = tables["wh_counties"]

    def write_answers() -> str:
        questions = BusinessQuestions(tables)
        with cached(questions.tract_totals, questions.delinquency_totals):
            release.write_all(answers := questions.answers())
        return f"{len(answers)} answers"

    def write_dashboard() -> str:
        row_counts = dashboard.write_datasets(
            release, loans, county_dim, rates, county_dim, chart_counties
        )
        return f"{len(row_counts)} datasets"

    def write_study() -> str:
        study.run_study(release, loans, county_dim, rates, seed)
        return f"{release.read('findings').first().n_cases} cases"

    def write_summary() -> str:
        return f"{release.write(SUMMARY_TABLE, county_summary(loans, rates)).count()} counties"

    stages = {
        "questions": write_answers,
        "dashboard": write_dashboard,
        "study": write_study,
        "summary": write_summary,
    }
    report_tasks = (partial(_run_stage, name, stage) for name, stage in stages.items())
    outcomes += run_concurrently(release.spark, *report_tasks)
    schema = "stage string, outcome string, detail string"
    release.write("stage_report", create_literal_table(release.spark, outcomes, schema))


def county_summary(loans: DataFrame, delinquency: DataFrame) -> DataFrame:
    """Summarise lending, serious delinquency and the mean predicted interest rate per county.

    Predictions come from a single regression fitted across all counties.
    """
    fit = fit_rate_model(loans)
    expected_rate = F.avg(linear_predictor(fit.features, fit.coefficients)).alias(
        "expected_rate"
    )
    return (
        loans.groupBy("county_id", *COUNTY_KEY)
        .agg(F.count("*").alias("loans"), F.count_distinct("tract_id").alias("tracts"))
        .join(counties.summarise_lending(loans), list(COUNTY_KEY))
        .join(counties.summarise_delinquency(delinquency), "county_id", "left")
        .join(
            select_complete_cases(loans).groupBy("county_id").agg(expected_rate),
            "county_id",
            "left",
        )
        .select(
            "county_fips",
            "loans",
            "tracts",
            "pct_underserved",
            "avg_rate",
            counties.OUTCOME,
            "expected_rate",
        )
    )


def _run_stage(name: str, stage: Callable[[], str]) -> tuple[str, str, str]:
    try:
        detail = stage()
    except Exception as error:
        log.error("Stage %s failed: %s", name, error)
        raise
    log.info("Stage %s is done: %s", name, detail)
    return name, "done", detail


def _run_warehouse_stage(
    release: Release, sources: RawSources, area: tuple[int, int]
) -> str:
    build_warehouse(release, sources, area)
    dfs = (
        filter_by_metro(sources.loans, *area),
        *map(release.read, ("fact_loans", "loan_quarantine")),
    )
    in_scope, loaded, quarantined = run_concurrently(
        release.spark, *(df.count for df in dfs)
    )
    load_summary = f"{loaded} loaded and {quarantined} quarantined of {in_scope} loans"
    if loaded + quarantined != in_scope:
        raise ConstraintError(f"Nothing was published, because of {load_summary}.")
    return load_summary


def _denormalise_loans(tables: dict[str, DataFrame]) -> DataFrame:
    """Join loan facts to tracts and counties to restore the raw loan columns.

    ``loan_id`` is used as the record number.
    """
    county_keys = tables["wh_counties"].select("county_id", *COUNTY_KEY)
    tract_lookup = prepare_lookup_table(
        tables["wh_tracts"].join(county_keys, "county_id")
    )
    loans = lookup_join(tables["wh_loans"], tract_lookup, ["tract_id"], "inner")
    return loans.withColumnsRenamed(
        {"loan_id": "record_num_sf_ctf", "enterprise_id": "enterprise"}
    )
