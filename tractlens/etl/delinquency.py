"""Unpivot wide delinquency releases (one column per month) into monthly rows."""

import datetime
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.domain import SERIOUS_DELINQUENCY
from tractlens.functions.codes import parse_fips, split_fips
from tractlens.operators.coercion import enforce_schema
from tractlens.operators.joins import lookup_join
from tractlens.operators.reshape import union_with_labels
from tractlens.operators.sizing import repartition_small_input
from tractlens.schemas import (
    COLUMN_TYPES,
    COUNTY_KEY,
    DELINQUENCY_COLUMNS,
    REGION_LABELS,
    build_schema,
)
from tractlens.sources.workspace import create_literal_table

# Wide-format tables keyed by delinquency type.
WideTables = Mapping[str, DataFrame]

REGION_COLUMNS = (*REGION_LABELS, "fips_code")

_MONTH_HEADER = re.compile(r"m_([1-9][0-9]{3})_(0?[1-9]|1[0-2])")


def parse_month_columns(wide_df: DataFrame) -> dict[str, datetime.date]:
    """Map columns named like ``m_2008_01`` or ``m_2009_7`` to the first day of their month."""
    matches = filter(None, map(_MONTH_HEADER.fullmatch, wide_df.columns))
    return {
        match[0]: datetime.date(int(match[1]), int(match[2]), 1) for match in matches
    }


def ignored_columns(wide_tables: WideTables) -> DataFrame:
    """List the columns in each release that are neither region nor month columns."""
    ignored = [
        (delinquency_type, name)
        for delinquency_type, wide_df in wide_tables.items()
        for name in sorted(
            set(wide_df.columns) - {*REGION_COLUMNS, *parse_month_columns(wide_df)}
        )
    ]
    spark = next(iter(wide_tables.values())).sparkSession
    return create_literal_table(
        spark, ignored, "delinquency_type string, column_name string"
    )


def with_county_codes(regions: DataFrame) -> DataFrame:
    """Add the parsed ``fips`` and its state and county codes; null if ``fips_code`` is invalid."""
    with_fips = regions.selectExpr("*", "string(fips_code) AS fips")
    return with_fips.withColumn("fips", parse_fips("fips")).withColumns(
        split_fips(F.col("fips"))
    )


def filter_by_counties(wide_df: DataFrame, counties: DataFrame) -> DataFrame:
    """Filter to the given counties and replace ``fips_code`` with its parsed numeric value."""
    filtered = with_county_codes(wide_df).join(counties, list(COUNTY_KEY), "left_semi")
    return filtered.withColumn("fips_code", F.col("fips")).drop("fips", *COUNTY_KEY)


def build_region_series(wide_tables: WideTables) -> DataFrame:
    """Convert each wide row to its delinquency type, region columns and a monthly ``rates`` array.

    NaN and non-numeric values become null.
    """

    def to_series(wide_df: DataFrame) -> DataFrame:
        casts = ", ".join(
            f"try_cast({name} AS double)" for name in parse_month_columns(wide_df)
        )
        rates = f"transform(cast(array({casts}) AS array<double>), rate -> nanvl(rate, NULL))"
        return wide_df.selectExpr(*REGION_COLUMNS, f"{rates} AS rates")

    by_type = {
        delinquency_type: to_series(df) for delinquency_type, df in wide_tables.items()
    }
    return union_with_labels(by_type, "delinquency_type")


def explode_monthly_rates(
    series: DataFrame, wide_tables: WideTables, keep: Sequence[str]
) -> DataFrame:
    """Explode :func:`build_region_series` output into one row per rate, including nulls.

    Returns the ``keep`` columns plus ``month_no``, ``year_month``, ``delinquency_rate`` and
    ``delinquency_type``.
    """
    when_clauses = " ".join(
        f"WHEN '{delinquency_type}' THEN cast(array({_format_date_literals(df)}) AS array<date>)"
        for delinquency_type, df in wide_tables.items()
    )
    exploded = series.selectExpr(
        *keep, "delinquency_type", "posexplode(rates) AS (month_no, delinquency_rate)"
    )
    return exploded.selectExpr(
        *keep,
        "month_no",
        f"get(CASE delinquency_type {when_clauses} END, month_no) AS year_month",
        "delinquency_rate",
        "delinquency_type",
    )


def build_delinquency_facts(
    wide_tables: WideTables, county_ids: DataFrame
) -> DataFrame:
    """Build monthly fact rows, each with a unique ``delinquency_id``, for counties that have an id.

    The county join runs before the explode, so the exploded rows are never shuffled. Rates are
    rounded to their declared scale and become null on overflow.
    """
    numbered = build_region_series(wide_tables).selectExpr(
        "monotonically_increasing_id() AS series_no",
        "delinquency_type",
        "fips_code",
        "rates",
    )
    lookup = county_ids.select(*COUNTY_KEY, "county_id")
    series = with_county_codes(repartition_small_input(numbered)).join(
        lookup, list(COUNTY_KEY)
    )
    max_months = max(
        len(parse_month_columns(wide_df)) for wide_df in wide_tables.values()
    )
    rate = F.col("delinquency_rate").try_cast(COLUMN_TYPES["delinquency_rate"])
    return (
        explode_monthly_rates(series, wide_tables, keep=["series_no", "county_id"])
        .withColumn("delinquency_rate", rate)
        .selectExpr(
            f"series_no * {max_months} + month_no + 1 AS delinquency_id",
            *DELINQUENCY_COLUMNS,
        )
    )


def dropped_regions(wide_tables: WideTables, county_ids: DataFrame) -> DataFrame:
    """Return regions that produce no facts, with ``reason`` ``bad_code`` or ``unknown_county``."""
    regions = with_county_codes(build_region_series(wide_tables).drop("rates"))
    return regions.join(county_ids, list(COUNTY_KEY), "left_anti").selectExpr(
        "delinquency_type",
        *REGION_COLUMNS,
        "if(fips IS NULL, 'bad_code', 'unknown_county') AS reason",
    )


def with_county_names(delinquency: DataFrame, counties: DataFrame) -> DataFrame:
    """Add ``county_name`` to each row, null for an unknown county.

    ``year_month`` may be a date string from a staging file; a malformed value fails the job.
    """
    typed = enforce_schema(
        delinquency, build_schema(*delinquency.columns), source="The delinquency table"
    )
    joined = lookup_join(
        typed, counties.select("county_id", "county_name"), ["county_id"]
    )
    return joined.select(*delinquency.columns, "county_name")


def serious(delinquency: DataFrame) -> DataFrame:
    """Filter to serious delinquency (90 or more days past due)."""
    return delinquency.filter(F.col("delinquency_type") == SERIOUS_DELINQUENCY)


def _format_date_literals(wide_df: DataFrame) -> str:
    return ", ".join(
        f"DATE '{month}'" for month in parse_month_columns(wide_df).values()
    )
