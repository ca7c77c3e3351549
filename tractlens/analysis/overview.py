"""Headline metrics and loan volumes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.etl.loans import is_underserved, add_county_names
from tractlens.functions.exact import percent
from tractlens.operators.filters import all_present
from tractlens.schemas import COUNTY_KEY, LOAN_KEY, TRACT_KEY

# An HLL sketch with 2^14 registers has a 0.8% standard error and is nearly exact for small counts.
_SKETCH_BITS = 14


def count_loans_by_location(
    loans: DataFrame, group_cols: Sequence[str] = TRACT_KEY
) -> DataFrame:
    """Count total and underserved loans per tract or county."""
    return loans.groupBy(*group_cols).agg(
        F.count("*").alias("loans"), F.count_if(is_underserved()).alias("underserved")
    )


def compute_headline_metrics(
    tract_counts: DataFrame, county_list: DataFrame
) -> DataFrame:
    """Compute one row of exact counts from tract-level :func:`count_loans_by_location` output.

    Includes loans, distinct tract numbers, named counties, and the underserved counts and share.
    """
    counts = add_county_names(tract_counts, county_list).selectExpr(
        "coalesce(sum(loans), 0) AS total_loans",
        "count(DISTINCT tract_2020) AS census_tracts",
        "count(DISTINCT state_fips, if(county_name IS NULL, NULL, county_fips)) AS counties",
        "coalesce(sum(underserved), 0) AS underserved_loans",
        "count(DISTINCT if(underserved > 0, tract_2020, NULL)) AS underserved_tracts",
    )
    underserved_pct = percent(F.col("underserved_loans"), F.col("total_loans"))
    return counts.withColumn("underserved_pct", underserved_pct)


def count_underserved_loans(loans: DataFrame) -> DataFrame:
    """Return one row with the total loan count and the underserved count and percentage."""
    total = F.count("*")
    underserved = F.count_if(is_underserved())
    return loans.agg(
        total.alias("total_loans"),
        underserved.alias("underserved_loans"),
        percent(underserved, total).alias("underserved_pct"),
    )


def compute_county_volumes(
    location_counts: DataFrame, county_list: DataFrame
) -> DataFrame:
    """Sum :func:`count_loans_by_location` output per named county, sorted by ascending volume."""
    volumes = location_counts.groupBy(*COUNTY_KEY).agg(F.sum("loans").alias("loans"))
    return (
        add_county_names(volumes, county_list)
        .filter(all_present("county_name"))
        .select(*COUNTY_KEY, "county_name", "loans")
        .orderBy("loans", *COUNTY_KEY)
    )


def estimate_metro_metrics(loans: DataFrame) -> DataFrame:
    """Count rows and estimate distinct loans, tracts and underserved tracts per metro code.

    Each task shuffles one fixed-size HLL sketch per metro area and metric, regardless of input size.
    """

    def approx_distinct_if(key_cols: tuple[str, ...], condition: Column) -> Column:
        key_hash = F.when(condition & all_present(*key_cols), F.xxhash64(*key_cols))
        return F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, _SKETCH_BITS))

    return loans.groupBy("cbsa_metro_code").agg(
        F.count("*").alias("total_loans"),
        approx_distinct_if(LOAN_KEY, F.lit(True)).alias("distinct_loans"),
        approx_distinct_if(TRACT_KEY, F.lit(True)).alias("tracts"),
        approx_distinct_if(TRACT_KEY, is_underserved()).alias("underserved_tracts"),
    )
