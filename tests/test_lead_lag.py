"""Tests for lagged correlations on time series with a known lag."""

import random

import pytest

from tests.support import collect_sorted_rows, make_wide_table, write_tables
from tractlens.plans.disparities import delinquency_lead_lag


def test_detects_known_lag_with_missing_months(spark, tmp_path):
    headers = [f"m_{2030 + i // 12}_{i % 12 + 1}" for i in range(30)]
    early_rates = random.Random(0).sample(range(100), 30)
    serious_rates = [None] * 3 + [2 * rate + 1 for rate in early_rates[:-3]]
    # The 90+ day table is missing a month and duplicates the first county with lower values.
    regions = [("17031", serious_rates), ("17031", [0] * 30), ("17043", [1] * 30)]
    data_dir = write_tables(
        tmp_path,
        delinquency_30_89=make_wide_table(
            headers, [(c, *early_rates) for c in ("17031", "17043", "1001")]
        ),
        delinquency_90_plus=make_wide_table(
            headers[:9] + headers[10:],
            [(code, *rates[:9], *rates[10:]) for code, rates in regions],
        ),
    )
    result_df = delinquency_lead_lag(spark, data_dir, max_lag=40)
    assert result_df.count() == 2 * 41
    assert collect_sorted_rows(result_df.filter("is_best")) == [
        (17, 31, 3, 26, pytest.approx(1), True)
    ]
    long_lags_df = result_df.filter("county_fips = 31 AND lag_months IN (28, 40)")
    assert collect_sorted_rows(long_lags_df, "lag_months", "n_pairs", "r") == [
        (28, 2, None),
        (40, 0, None),
    ]
