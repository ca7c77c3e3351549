"""Summary totals for a published warehouse, computed by joining on its foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.operators.joins import lookup_join
from tractlens.operators.reshape import union_by_name
from tractlens.sources.releases import Release
from tractlens.warehouse.model import TABLES


def compute_table_totals(release: Release) -> DataFrame:
    """Compute ``row_count`` for each of the eight tables, plus ``upb_total`` for the loans table."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        upb_expr = (
            "upb_orig" if "upb_orig" in df.columns else "cast(NULL AS decimal(16, 2))"
        )
        agg_exprs = ("count(*) AS row_count", f"sum({upb_expr}) AS upb_total")
        return df.selectExpr(f"'{name}' AS table_name", *agg_exprs)

    return union_by_name(
        summarize_table(name, df) for name, df in release.read_all(TABLES).items()
    )


def compute_state_totals(release: Release) -> DataFrame:
    """Compute warehouse totals for each state with loans."""
    counties = release.read("dim_county").select("county_id", "state_id")
    tracts = release.read("dim_tract").select("tract_id", "county_id")
    loan_totals = (
        lookup_join(release.read("fact_loans"), tracts, ["tract_id"], "inner")
        .groupBy("county_id", "borrower_id")
        .agg(F.count("*").alias("loans"), F.sum("upb_orig").alias("upb_total"))
    )
    county_metrics = union_by_name(
        [
            loan_totals,
            counties.select("county_id", F.lit(1).alias("counties")),
            tracts.groupBy("county_id").agg(F.count("*").alias("tracts")),
            release.read("fact_delinquency")
            .groupBy("county_id")
            .agg(F.count("*").alias("months")),
        ]
    )
    state_totals = (
        county_metrics.join(counties, "county_id")
        .groupBy("state_id")
        .agg(
            F.sum("counties").alias("counties"),
            F.sum("tracts").alias("tracts"),
            F.count_distinct("borrower_id").alias("borrowers"),
            F.sum("loans").alias("loans"),
            F.sum("upb_total").cast("decimal(26, 2)").alias("upb_total"),
            F.coalesce(F.sum("months"), F.lit(0)).alias("delinquency_rows"),
        )
    )
    states = release.read("dim_state").select("state_id", "state_fips")
    return states.join(state_totals, "state_id").drop("state_id")


def compute_metro_totals(release: Release) -> DataFrame:
    """Compute warehouse totals for each metro area. A county may be counted in multiple metro areas."""
    loans = release.read("fact_loans")
    month_counts = (
        release.read("fact_delinquency")
        .groupBy("county_id")
        .agg(F.count("*").alias("months"))
    )
    metro_county_totals = (
        loans.groupBy("cbsa_id", "tract_id")
        .agg(F.count("*").alias("loans"), F.sum("upb_orig").alias("upb"))
        .join(release.read("dim_tract").select("tract_id", "county_id"), "tract_id")
        .groupBy("cbsa_id", "county_id")
        .agg(
            F.count("*").alias("tracts"),
            F.sum("loans").alias("loans"),
            F.sum("upb").alias("upb"),
        )
        .join(month_counts, "county_id", "left")
    )
    borrowers = loans.select("cbsa_id", "borrower_id").distinct()
    metros = release.read("dim_cbsa").select("cbsa_id", "cbsa_metro_code")
    return (
        union_by_name([metros, metro_county_totals, borrowers])
        .groupBy("cbsa_id")
        .agg(
            F.max("cbsa_metro_code").alias("cbsa_metro_code"),
            F.zeroifnull(F.sum("loans")).alias("loans"),
            F.count("county_id").alias("counties"),
            F.zeroifnull(F.sum("tracts")).alias("tracts"),
            F.count("borrower_id").alias("borrowers"),
            F.sum("upb").cast("decimal(26, 2)").alias("upb_total"),
            F.zeroifnull(F.sum("months")).alias("delinquency_rows"),
        )
        .selectExpr("cbsa_metro_code", "* EXCEPT (cbsa_metro_code)")
    )
