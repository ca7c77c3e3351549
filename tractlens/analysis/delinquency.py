"""Chart datasets and gap detection for monthly delinquency series.

Counties are selected by ``(state, county)`` key or by name. Unnamed counties cannot be charted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractlens.domain import DELINQUENCY_TYPES
from tractlens.etl.delinquency import serious
from tractlens.functions.exact import mean, partial_means, ratio
from tractlens.operators.filters import all_present, is_in
from tractlens.operators.joins import lookup_join
from tractlens.operators.keys import add_row_numbers
from tractlens.operators.reshape import pivot_mean
from tractlens.operators.sizing import prepare_lookup_table
from tractlens.schemas import COUNTY_KEY, DELINQUENCY_COLUMNS

Counties = Sequence[tuple[int, int]]


def select_counties(
    counties: DataFrame, county_keys: Counties | None = None
) -> DataFrame:
    """Return the id and name of each named county in ``county_keys``. ``None`` selects all."""
    named_counties = counties.filter(all_present("county_name"))
    if county_keys is None:
        return named_counties.select("county_id", "county_name")
    return prepare_lookup_table(
        named_counties.filter(is_in(COUNTY_KEY, county_keys)).select(
            "county_id", "county_name"
        )
    )


def filter_counties_by_name(counties: DataFrame, names: DataFrame) -> DataFrame:
    """Return the id and name of each county with an exact ``county_name`` match in ``names``."""
    return prepare_lookup_table(
        counties.join(names, "county_name", "left_semi").select(
            "county_id", "county_name"
        )
    )


def get_preselected_names(counties: DataFrame, preselected: Counties) -> DataFrame:
    """Return the names of the preselected counties, plus any name shared by multiple counties."""
    is_selected = F.bool_or(is_in(COUNTY_KEY, preselected)) | (F.count("*") > 1)
    names = counties.groupBy("county_name").agg(is_selected.alias("is_chosen"))
    return names.filter("is_chosen").select("county_name")


def compute_yearly_totals(delinquency: DataFrame) -> DataFrame:
    """Sum and count serious delinquency rates by county and year. Undated rows get a null year."""
    rates = serious(delinquency)
    by_year = rates.groupBy("county_id", F.year("year_month").alias("calendar_year"))
    return by_year.agg(*partial_means(rates, "delinquency_rate"))


def build_picker_options(yearly_totals: DataFrame, counties: DataFrame) -> DataFrame:
    """Return the distinct names of the counties in ``yearly_totals``, numbered in sort order."""
    county_ids = yearly_totals.select("county_id").distinct()
    names = (
        select_counties(counties)
        .join(county_ids, "county_id")
        .select("county_name")
        .distinct()
    )
    return add_row_numbers(names, ["county_name"], "sort_position")


def build_monthly_series(
    delinquency: DataFrame, selected_counties: DataFrame
) -> DataFrame:
    """Return both delinquency series for the selected counties, without averaging or imputation."""
    known_types = delinquency.filter(F.col("delinquency_type").isin(*DELINQUENCY_TYPES))
    return lookup_join(known_types, selected_counties, ["county_id"], "inner").select(
        "delinquency_id",
        "county_name",
        "delinquency_type",
        "year_month",
        "delinquency_rate",
    )


def sort_by_month(series: DataFrame) -> DataFrame:
    """Sort :func:`build_monthly_series` output by month, with nulls last."""
    return series.orderBy(F.asc_nulls_last("year_month"), "delinquency_id")


def compute_yearly_means(
    yearly_totals: DataFrame, selected_counties: DataFrame
) -> DataFrame:
    """Compute mean rates for the selected counties from :func:`compute_yearly_totals` output.

    Groups with a null year or no rates are dropped.
    """
    rate = ratio(F.col("delinquency_rate_sum"), F.col("delinquency_rate_count"))
    return (
        yearly_totals.filter("calendar_year IS NOT NULL AND delinquency_rate_count > 0")
        .join(selected_counties, "county_id")
        .select("county_id", "county_name", "calendar_year", rate.alias("avg_rate"))
    )


def compute_yearly_means_by_name(series: DataFrame) -> DataFrame:
    """Average monthly serious delinquency rates by year, pooling counties that share a name."""
    rates = serious(series).filter(all_present("year_month", "delinquency_rate"))
    by_year = rates.groupBy("county_name", F.year("year_month").alias("calendar_year"))
    return by_year.agg(mean(rates, "delinquency_rate").alias("avg_rate"))


def pivot_by_year(yearly_means: DataFrame) -> DataFrame:
    """Pivot yearly means to one row per county (or county name) and one column per year."""
    index_cols = [
        name
        for name in yearly_means.columns
        if name not in ("calendar_year", "avg_rate")
    ]
    return pivot_mean(yearly_means, index_cols, "calendar_year", "avg_rate")


def find_missing_months(delinquency: DataFrame) -> DataFrame:
    """Find each gap of consecutive months without a rate between reported months of a series."""
    series_key = ["county_id", "delinquency_type"]
    # After deduplication, each window partition holds at most one row per calendar month.
    reported_months = (
        delinquency.filter(all_present(*DELINQUENCY_COLUMNS))
        .select(*series_key, F.trunc("year_month", "month").alias("month"))
        .distinct()
    )
    previous_month = F.lag("month").over(
        Window.partitionBy(series_key).orderBy("month")
    )
    gaps = reported_months.withColumn("previous", previous_month).selectExpr(
        *series_key,
        "add_months(previous, 1) AS gap_start",
        "add_months(month, -1) AS gap_end",
        "(year(month) - year(previous)) * 12 + month(month) - month(previous) - 1 AS gap_months",
    )
    return gaps.filter("gap_months > 0")
