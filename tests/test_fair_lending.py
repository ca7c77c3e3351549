"""Tests for zones, loan matching, lifetime interest and segregation on hand-checkable inputs."""

import random
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    make_loan,
    collect_sorted_rows,
    run_sql,
    make_unit_square,
    write_tables,
)
from tractlens.operators import neighbours
from tractlens.operators.components import connected_components
from tractlens.plans import disparities, disparities_sql, geography
from tractlens.sources.releases import current_release
from tractlens.sources.workspace import create_literal_table, materialize


def underserved(**overrides) -> dict:
    return make_loan(area_concentrated_poverty=1, **overrides)


def test_connected_components_on_long_chain_and_star(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, node) for node in range(500, 600)),
        (7, 7),
        (901, 902),
    ]
    components_df = connected_components(
        create_literal_table(spark, edges, "one bigint, other bigint")
    )
    star_labels = dict.fromkeys([*range(501, 600), 900], 500)
    assert dict(collect_sorted_rows(components_df)) == dict.fromkeys(
        range(1, 200), 0
    ) | star_labels | {902: 901}


def test_zones_use_corner_adjacency_across_states_and_share_border_tracts(
    spark, tmp_path, output_dir
):
    # Squares along a diagonal: two underserved, one tied, one underserved, one without loans.
    tract_keys = [(18, 31, 1), (17, 31, 2), (17, 31, 3), (17, 31, 4), (17, 31, 5)]
    boundaries = [
        (i, *tract, [make_unit_square(i, i)]) for i, tract in enumerate(tract_keys)
    ]
    loans = [
        underserved(state_fips=18, tract_2020=1, rate_orig=8),
        *[underserved(tract_2020=2, rate_orig=7)] * 2,
        make_loan(tract_2020=2, rate_orig=6),
        underserved(tract_2020=3, rate_orig=5),
        make_loan(tract_2020=3, rate_orig=None),
        underserved(tract_2020=4, rate_orig=9),
        underserved(tract_2020=99),
    ]
    data_dir = write_tables(tmp_path, loan_records=loans, tract_boundaries=boundaries)
    assert collect_sorted_rows(
        geography.underserved_zones(spark, data_dir, output_dir=output_dir)
    ) == [
        (17, 31, 2, 2, 4, 7.0, 1, 2, 5.0),
        (17, 31, 4, 1, 1, 9.0, 2, 2, 5.0),
    ]
    members_df = current_release(spark, output_dir).read("zone_members")
    assert collect_sorted_rows(members_df, "tract_2020", "zone_tract_2020") == [
        (1, 2),
        (2, 2),
        (4, 4),
    ]


def test_matching_includes_all_ties_at_minimum_distance(spark, tmp_path):
    loans = [
        underserved(),
        *[make_loan(income_annual=91_500, rate_orig=6)] * 2,
        make_loan(ltv=79.5, dti_cat=37, rate_orig=9),
        make_loan(income_annual=88_499.99),
        make_loan(enterprise=2),
        underserved(record_num_sf_ctf=2, county_fips=43),
    ]
    result_df = disparities.matched_loan_rates(
        spark, write_tables(tmp_path, loan_records=loans)
    )
    assert collect_sorted_rows(
        result_df, "record_num_sf_ctf", "n_matches", "match_distance", "matched_rate"
    ) == [
        (1, 3, Decimal("1.5"), 7.0),
        (2, 0, None, None),
    ]


def test_multilevel_neighbour_search_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_points() -> set[tuple]:
        radii = rng.choices([6, 6, 6, 400], k=300)
        return {
            (rng.randint(0, 1), rng.randint(-r, r), rng.randint(-r, r)) for r in radii
        }

    queries = {*generate_points(), (3, 0, 0)}
    candidates = [*generate_points(), (3, 9, 9)]
    expected = []
    for group, x, y in queries:
        group_candidates = [(i, c) for i, c in enumerate(candidates) if c[0] == group]
        distances = {i: abs(c[1] - x) + abs(c[2] - y) for i, c in group_candidates}
        min_distance = min(distances.values())
        expected += [
            (group, x, y, min_distance, i)
            for i in distances
            if distances[i] == min_distance
        ]
    schema = "g int, x bigint, y bigint"
    indexed_candidates = [(*point, i) for i, point in enumerate(candidates)]
    result_df = neighbours.nearest_neighbours(
        materialize(create_literal_table(spark, [*queries, (2, 0, 0)], schema)),
        materialize(
            create_literal_table(spark, indexed_candidates, f"{schema}, no int")
        ),
        ["g"],
        ["x", "y"],
        cell_parts=4,
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_outlier_cell_visits_are_bounded_regardless_of_county_size(
    spark, tmp_path, monkeypatch
):
    visit_counts = {}
    original_enter = neighbours._enter

    def spy_enter(visits_df, *args):
        visit_counts[num_loans] = visit_counts.get(num_loans, 0) + visits_df.count()
        return original_enter(visits_df, *args)

    def generate_loan(index: int) -> dict:
        terms = {
            "ltv": rng.randrange(3000, 9700) / 100,
            "dti_cat": rng.randrange(10, 50),
        }
        if index % 100:
            return make_loan(income_annual=rng.randrange(20_000, 300_000), **terms)
        return underserved(income_annual=9_999_999, **terms)

    monkeypatch.setattr(neighbours, "_enter", spy_enter)
    rng = random.Random(0)
    for num_loans in (10_000, 20_000):
        data_dir = write_tables(
            tmp_path / str(num_loans), loan_records=map(generate_loan, range(num_loans))
        )
        expected = run_sql(disparities_sql.MATCHED_LOAN_RATES, data_dir)
        assert_same_rows(disparities.matched_loan_rates(spark, data_dir), expected)
        assert visit_counts[num_loans] < 20 * (num_loans // 100)


def test_sorts_only_large_groups_and_uses_materialized_keys(spark, monkeypatch):
    sort_calls = []
    original_positions_within = neighbours.positions_within

    def spy_positions_within(df, group, order):
        sort_calls.append((df.count(), set(map(str, order)) <= set(df.columns)))
        return original_positions_within(df, group, order)

    monkeypatch.setattr(neighbours, "positions_within", spy_positions_within)
    points_df = spark.range(3000).selectExpr(
        "least(id div 50, 40) AS g", "10 * id AS x", "id AS no"
    )
    queries_df = points_df.withColumn("x", points_df.x + 3)
    result_df = neighbours.nearest_neighbours(
        materialize(queries_df), materialize(points_df), ["g"], ["x"]
    )
    assert collect_sorted_rows(result_df, "x", "distance", "no") == [
        (10 * i + 3, 3, i) for i in range(3000)
    ]
    assert sort_calls == [(1000, True)]


def test_queries_in_skewed_cell_are_split_across_tasks_and_batches(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(neighbours, "_VISITS_PER_SHARE", 10)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        }
    )
    schema = "g string, x bigint"
    queries_df = create_literal_table(
        spark, [(None, 0), *(("a", x) for x in range(101))], schema
    )
    candidates_df = create_literal_table(
        spark, [(None, 0), ("a", 0), ("a", 100)], schema
    )
    result = neighbours.nearest_neighbours(queries_df, candidates_df, ["g"], ["x"])
    result = result.selectExpr("*", "spark_partition_id() AS task").toArrow()
    expected = sorted((x, min(x, 100 - x)) for x in [*range(101), 50])
    assert collect_sorted_rows(result, "x", "distance") == expected
    assert len(result["task"].unique()) > 3


def test_rate_gap_decomposition_uses_base_group_coefficients(spark, tmp_path):
    rng = random.Random(0)
    covariates = [[rng.randrange(1, 50) for _ in range(4)] for _ in range(12)]

    def make_priced_loan(
        income: int, ltv: int, dti: int, enterprise: int, premium=0.0, **overrides
    ) -> dict:
        rate = round(5 - income / 100 + ltv / 50 + premium, 3)
        financials = {"income_annual": income * 1000, "ltv": ltv, "dti_cat": dti}
        return make_loan(
            rate_orig=rate, enterprise=enterprise, **financials, **overrides
        )

    loans = [
        make_priced_loan(*row, race1_borr=3, fthb=i) for i, row in enumerate(covariates)
    ]
    loans += [
        make_priced_loan(income - 10, ltv + 5, dti, enterprise, 0.25, fthb=None)
        for income, ltv, dti, enterprise in covariates
    ]
    result_df = disparities.rate_gap_decomposition(
        spark, write_tables(tmp_path, loan_records=loans)
    )
    assert collect_sorted_rows(
        result_df.filter("trait = 'race1_borr'").drop("trait")
    ) == [
        (3, 3, 12, 0, 0, 0, 0, 0, 0),
        pytest.approx((5, 3, 12, 0.45, 0.1, 0.1, 0, 0, 0.25)),
    ]
    assert (
        collect_sorted_rows(
            result_df.filter("trait = 'fthb'"), "base_code", "unexplained"
        )
        == [(0, None)] * 12
    )


def test_lifetime_interest(spark, tmp_path):
    # A principal of 210 is repaid by two payments of 121 at 10% a month, or of 112.939 at 5%.
    terms = {"term_orig": 2, "upb_orig": 210}
    loans = [
        underserved(rate_orig=120, **terms),
        *(make_loan(rate_orig=r, **terms) for r in (50, 70)),
    ]
    loans += [underserved(), underserved(county_fips=43), underserved(upb_orig=0)]
    result_df = disparities.lifetime_interest_gap(
        spark, write_tables(tmp_path, loan_records=loans)
    )
    assert collect_sorted_rows(result_df) == [
        pytest.approx((17, 31, 2, 1, 32, 15.878, 16.122), abs=1e-3),
        (17, 43, 1, 0, None, None, None),
    ]


def test_segregation(spark, tmp_path):
    loans = (
        [make_loan(race1_borr=3)] * 3 + [make_loan()] + [make_loan(tract_2020=200)] * 4
    )
    loans += [
        make_loan(cbsa_metro_code=20000),
        make_loan(cbsa_metro_code=99999),
        make_loan(race1_borr=None),
    ]
    result_df = disparities.borrower_segregation(
        spark, write_tables(tmp_path, loan_records=loans)
    )
    assert collect_sorted_rows(result_df) == [
        pytest.approx((16980, 3, 3, 5, 2, 0.8, 0.75)),
        pytest.approx((16980, 5, 5, 3, 2, 0.8, 0.85)),
        (20000, 5, 1, 0, 1, None, 1.0),
    ]
