"""Lead-lag analysis of monthly early and serious delinquency rates by county."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractlens.domain import EARLY_DELINQUENCY, SERIOUS_DELINQUENCY
from tractlens.etl.delinquency import (
    WideTables,
    explode_monthly_rates,
    build_region_series,
    with_county_codes,
)
from tractlens.operators.filters import all_present
from tractlens.operators.hypothesis_tests import correlation
from tractlens.operators.sizing import repartition_small_input
from tractlens.schemas import COUNTY_KEY

MAX_LAG_MONTHS = 24

# Round correlations to this precision so that floating-point noise does not break ties.
_DECIMAL_PLACES = 12


def compute_monthly_rates(wide_tables: WideTables) -> DataFrame:
    """Return the maximum finite ``early`` and ``serious`` rates per county and ``month`` index."""
    series = with_county_codes(
        repartition_small_input(build_region_series(wide_tables))
    ).filter(all_present(*COUNTY_KEY))
    rates = explode_monthly_rates(series, wide_tables, COUNTY_KEY)
    max_rate_aggs = (
        F.expr(
            f"max(if(delinquency_type = '{rate_type}', delinquency_rate, NULL)) AS {name}"
        )
        for name, rate_type in {
            "early": EARLY_DELINQUENCY,
            "serious": SERIOUS_DELINQUENCY,
        }.items()
    )
    return (
        rates.filter("abs(delinquency_rate) < double('inf')")
        .groupBy(
            *COUNTY_KEY, F.expr("year(year_month) * 12 + month(year_month) AS month")
        )
        .agg(*max_rate_aggs)
    )


def compute_lagged_correlations(
    rates: DataFrame, max_lag: int = MAX_LAG_MONTHS
) -> DataFrame:
    """Cross-correlate the two rates from :func:`compute_monthly_rates` for counties with both.

    Missing months are skipped without shifting other pairs. ``r`` is null if there are fewer than
    three pairs or either series is constant. ``is_best`` flags the highest correlation, with ties
    broken by the shortest lag. Each county has one row per month, so window functions can build
    the pairs without a self-join.
    """
    county_window = Window.partitionBy(*COUNTY_KEY)
    lookahead_rates = F.collect_list(F.struct("month", "serious")).over(
        county_window.orderBy("month").rangeBetween(0, max_lag)
    )
    has_both_rates = (F.count("early").over(county_window) > 0) & (
        F.count("serious").over(county_window) > 0
    )
    is_first_month = F.col("month") == F.min("month").over(county_window)
    # Pad the first month with a placeholder for every lag so lags without pairs still get a row.
    lag_padding = f"transform(sequence(0, {max_lag}), no -> (month + no AS month, NULL AS serious))"
    pairs = (
        rates.withColumns(
            {
                "later": lookahead_rates,
                "has_both": has_both_rates,
                "is_first": is_first_month,
            }
        )
        .filter("has_both")
        .selectExpr(
            "*",
            f"explode(concat(later, if(is_first, {lag_padding}, array()))) AS other",
        )
        .selectExpr(
            *COUNTY_KEY,
            "other.month - month AS lag_months",
            "nvl2(other.serious, early, NULL) AS x",
            "nvl2(early, other.serious, NULL) AS y",
        )
    )
    is_defined = F.expr("count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y)")
    r = F.when(is_defined, F.round(correlation("x", "y"), _DECIMAL_PLACES))
    rank = F.row_number().over(
        county_window.orderBy(F.desc_nulls_last("r"), "lag_months")
    )
    correlations = pairs.groupBy(*COUNTY_KEY, "lag_months").agg(
        F.count("x").alias("n_pairs"), r.alias("r")
    )
    return correlations.withColumn("is_best", F.isnotnull("r") & (rank == 1))
