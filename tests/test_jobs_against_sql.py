"""Compare SQL-expressible jobs with their reference SQL on sample, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from tractlens.catalog import get_all_jobs
from tractlens.errors import FitError

JOBS = get_all_jobs()

# These jobs are iterative, random, approximate or read other files, and are tested separately.
JOBS_WITHOUT_SQL = {
    "approx_overview_by_metro",
    "approx_term_quantiles",
    "bootstrap_rate_gap",
    "clustered_rate_inference",
    "county_delinquency_map",
    "feature_importance",
    "high_rate_scores",
    "loaded_file",
    "logistic_accuracy",
    "logistic_by_metro",
    "logistic_fit",
    "reassemble_extracts",
    "reconcile_loan_extracts",
    "reload_loan_extracts",
    "robust_rate_regression",
    "train_test_split",
}

# Surrogate key columns omitted from the reference SQL. Each job's first must be unique and non-null.
GENERATED_IDS = {
    "build_dim_borrower": ["borrower_id"],
    "build_dim_county": ["county_id", "state_id"],
    "build_dim_tract": ["tract_id"],
    "dim_borrower_upsert": ["borrower_id"],
    "dim_tract_upsert": ["tract_id"],
    "seed_dimensions": ["id"],
    "tract_keys": ["tract_id"],
}

JOBS_REQUIRING_OBSERVATIONS = {
    "dashboard_refresh",
    "disparity_study",
    "geographic_variance_explained",
    "ols_coefficients",
    "ols_fit_stats",
    "ols_inference",
    "ols_residuals",
    "overpriced_tracts",
    "regression_report",
    "within_county_rate_effect",
}


def get_reference_sql(job_name: str) -> str:
    return getattr(
        importlib.import_module(f"{JOBS[job_name].__module__}_sql"), job_name.upper()
    )


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Small jobs are latency-bound, so run concurrently."""

    def run_job(job_name: str, dataset: str):
        return JOBS[job_name](spark, folders[dataset]).toArrow()

    items = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
)
def test_job_matches_reference_sql(results, folders, name, data):
    future = results.pop((name, data))
    if data == "empty" and name in JOBS_REQUIRING_OBSERVATIONS:
        with pytest.raises(FitError, match="cases or more but has 0"):
            future.result()
        return

    result = future.result()
    id_columns = GENERATED_IDS.get(name, [])
    if id_columns:
        assert len(result[id_columns[0]].drop_null().unique()) == result.num_rows
    assert_same_rows(
        result.drop_columns(id_columns), run_sql(get_reference_sql(name), folders[data])
    )
