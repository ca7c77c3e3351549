"""Test the business question and dashboard jobs against hand-calculated results."""

from datetime import date
from itertools import product

import pytest

from tests.support import make_loan, collect_sorted_rows, write_tables
from tractlens.catalog import get_all_jobs

JAN = date(2021, 1, 1)
FEB = date(2021, 2, 1)
NEXT_JAN = date(2022, 1, 1)

# Ash has underserved tract 100 and non-underserved tract 200. Birch has non-underserved tract 100.
UNDERSERVED_ASH_TRACT = {
    "tract_id": 1,
    "county_id": 1,
    "area_concentrated_poverty": 1,
    "tract_minority_pct": 80,
}
NON_UNDERSERVED_ASH_TRACT = {"tract_id": 2, "county_id": 1, "tract_2020": 200}
BIRCH_TRACT = {"tract_id": 3, "county_id": 2, "county_fips": 43}

# Tract, enterprise, borrower, rate, LTV, DTI and income in thousands.
LOANS = [
    (UNDERSERVED_ASH_TRACT, 1, 1, 7, 90, 40, 40),
    (UNDERSERVED_ASH_TRACT, 2, 1, 8, 95, 45, 60),
    (NON_UNDERSERVED_ASH_TRACT, 1, 2, 6, 70, 30, 110),
    (BIRCH_TRACT, 1, 2, 5, 60, 20, 100),
    (BIRCH_TRACT, 2, 1, 7, 81, 36, 150),
]
RATES = [
    (1, 1, JAN, 2, "90_plus"),
    (2, 1, FEB, 3, "90_plus"),
    (3, 1, NEXT_JAN, 6, "90_plus"),
    (4, 1, JAN, 4.005, "30_89"),
    (5, 2, JAN, 1, "90_plus"),
    (6, 2, FEB, None, "90_plus"),
]
OTHER = "Non-Underserved"
UNDERSERVED = "Underserved"

EXPECTED_RESULTS = {
    "county_loan_summary": [("Ash", 3, 7, 85, 70_000), ("Birch", 2, 6, 70.5, 125_000)],
    "delinquency_trend": [
        *[("Ash", JAN, 2), ("Ash", FEB, 3), ("Ash", NEXT_JAN, 6)],
        *[("Birch", JAN, 1), ("Birch", FEB, None)],
    ],
    "rate_by_minority_pct": [(25, 6), (80, 7.5)],
    "ltv_by_underserved": [(0, 3, 70.33), (1, 2, 92.5)],
    # Tracts numbered 100 in both counties are grouped together.
    "income_by_tract": [(100, 87_500, 4), (200, 110_000, 1)],
    "race_by_tract": [(100, 3, 3), (100, 5, 1), (200, 5, 1)],
    "dti_by_underserved": [(0, 28.67), (1, 42.5)],
    # 4.005 rounds up, even though the nearest double is slightly smaller.
    "delinquency_by_county_type": [
        ("Ash", "30_89", 4.01),
        ("Ash", "90_plus", 3.67),
        ("Birch", "90_plus", 1),
    ],
    "rate_by_underserved": [(0, 6), (1, 7.5)],
    "serious_delinquency_ranking": [("Ash", 3.67), ("Birch", 1)],
    "enterprise_terms": [(1, 0, 5.5, 65), (1, 1, 7, 90), (2, 0, 7, 81), (2, 1, 8, 95)],
    "county_terms_vs_delinquency": [
        ("Ash", 85, 38.33, 7, 3.67),
        ("Birch", 70.5, 28, 6, 1),
    ],
    "overview_kpis": [(5, 2, 2, 2, 1, 40)],
    "loan_volume_by_county": [(17, 31, "Ash", 3), (17, 43, "Birch", 2)],
    "underserved_share": [(OTHER, 3, 0.6), (UNDERSERVED, 2, 0.4)],
    "cohort_means": [
        (OTHER, "dti_cat", 86 / 3, "28.67"),
        (OTHER, "income_annual", 120_000, "$120,000"),
        (OTHER, "ltv", 211 / 3, "70.33"),
        (OTHER, "rate_orig", 6, "6.00"),
        (UNDERSERVED, "dti_cat", 42.5, "42.50"),
        (UNDERSERVED, "income_annual", 50_000, "$50,000"),
        (UNDERSERVED, "ltv", 92.5, "92.50"),
        (UNDERSERVED, "rate_orig", 7.5, "7.50"),
    ],
    "county_options": [("Ash", 1), ("Birch", 2)],
    "delinquency_heatmap": [
        (1, "Ash", 2021, 2.5),
        (1, "Ash", 2022, 6),
        (2, "Birch", 2021, 1),
    ],
    "enterprise_comparison": [
        ("FHLMC", OTHER, 7, 81, 36, 150_000, 1),
        ("FHLMC", UNDERSERVED, 8, 95, 45, 60_000, 1),
        ("FNMA", OTHER, 5.5, 65, 25, 105_000, 2),
        ("FNMA", UNDERSERVED, 7, 90, 40, 40_000, 1),
    ],
    "county_scatter": [(1, "Ash", 200 / 3, 11 / 3, 0.06), (2, "Birch", 0, 1, 0.04)],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    loans = [
        make_loan(
            rate_orig=rate, ltv=ltv, dti_cat=dti, income_annual=income * 1000, **tract
        )
        | {
            "loan_id": i,
            "enterprise": enterprise,
            "enterprise_id": enterprise,
            "borrower_id": borrower,
        }
        for i, (tract, enterprise, borrower, rate, ltv, dti, income) in enumerate(LOANS)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        loan_records=loans,
        county_list=[(17, 31, "Land", "Ash"), (17, 43, "Land", "Birch")],
        wh_loans=loans,
        wh_tracts=[
            make_loan(**tract)
            for tract in (UNDERSERVED_ASH_TRACT, NON_UNDERSERVED_ASH_TRACT, BIRCH_TRACT)
        ],
        wh_counties=[(1, 17, 31, "Ash"), (2, 17, 43, "Birch"), (3, 17, 99, "Cedar")],
        wh_borrowers=[make_loan(borrower_id=1, race1_borr=3), make_loan(borrower_id=2)],
        wh_delinquency=RATES,
    )
    return lambda name, **options: get_all_jobs()[name](spark, data_dir, **options)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(run, name):
    assert collect_sorted_rows(run(name)) == [
        pytest.approx(row) for row in EXPECTED_RESULTS[name]
    ]


def test_assigns_boundary_rates_to_upper_bin(run):
    assert collect_sorted_rows(run("rate_distribution", bins=3)) == [
        *[(OTHER, 1, 5, 6, 1), (OTHER, 2, 6, 7, 1), (OTHER, 3, 7, 8, 1)],
        *[
            (UNDERSERVED, 1, 5, 6, 0),
            (UNDERSERVED, 2, 6, 7, 0),
            (UNDERSERVED, 3, 7, 8, 2),
        ],
    ]


def test_series_preserves_null_rates(run):
    series = collect_sorted_rows(run("delinquency_series", counties=[(17, 43)]))
    assert series == [
        (5, "Birch", "90_plus", JAN, 1),
        (6, "Birch", "90_plus", FEB, None),
    ]


def test_filters_charts_by_selected_county_names(run):
    _, (birch,) = collect_sorted_rows(run("county_options"), "county_name")
    assert collect_sorted_rows(
        run("delinquency_tab_by_names", names=[birch, birch, "ash"])
    ) == [
        ("90_plus", "Birch", 5, JAN, None, 1),
        ("90_plus", "Birch", 6, FEB, None, None),
        ("heatmap", "Birch", None, None, 2021, 1),
    ]
    assert run("delinquency_tab_by_names", names=[]).isEmpty()


def test_rate_t_test_matches_hand_calculation(run):
    # The pooled variance is (0.5 + 2) / 3, so the difference has standard error 5/6 and t is 1.8.
    # With three degrees of freedom, p = 1 - 2 (a + sin a cos a) / pi for a = atan(t / sqrt 3).
    rates = run("ttest_report").filter("metric = 'Interest Rate (%)'").drop("metric")
    assert collect_sorted_rows(rates) == [
        ("6.00", "7.50", "1.500", "1.800", "1.70e-01", "No")
    ]


def test_regression_recovers_factorial_design_coefficients(spark, tmp_path):
    # Each feature takes two values one unit apart and is orthogonal to the residuals of +/-0.1,
    # so every slope has standard error sqrt(128 * 0.01 / 120 / 32) = 0.018257.
    loans = [
        make_loan(
            income_annual=1000 * a,
            ltv=b,
            dti_cat=c,
            area_concentrated_poverty=d,
            enterprise=1 + g,
        )
        | {"tract_minority_pct": e, "tract_income_ratio": f}
        | {"rate_orig": round(6 - a / 100 + d / 2 + (0.1 if b == c else -0.1), 3)}
        for a, b, c, d, e, f, g in product((0, 1), repeat=7)
    ]
    report = get_all_jobs()["regression_report"](
        spark, write_tables(tmp_path, loan_records=loans)
    )
    terms = {row[0]: row[1:] for row in collect_sorted_rows(report.drop("p_value"))}
    assert terms.pop("Underserved Tract") == (0.5, 0.01826, 27.386, "Yes ***")
    assert terms.pop("Income ($K)") == (-0.01, 0.01826, -0.548, "No")
    assert list(terms.values()) == [(0, 0.01826, 0, "No")] * 5
