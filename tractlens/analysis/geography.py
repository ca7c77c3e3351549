"""Lending activity by tract, county and state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.etl.loans import is_underserved
from tractlens.functions import polygons
from tractlens.functions.codes import decode
from tractlens.functions.exact import mean, merged_mean, partial_means
from tractlens.operators.filters import all_present
from tractlens.operators.joins import join_null_safe, lookup_join
from tractlens.operators.keys import add_row_numbers
from tractlens.operators.reshape import union_by_name
from tractlens.schemas import COUNTY_KEY, TRACT_KEY
from tractlens.sources.workspace import materialize

# Geographic hierarchy levels, keyed by the number of codes that identify a location.
GEO_LEVELS = {0: "all", 1: "state", 2: "county", 3: "tract"}

# Maps the tract key columns to their fields in the Census Bureau's boundary files.
_BOUNDARY_FIELDS = {
    "state_fips": "STATEFP",
    "county_fips": "COUNTYFP",
    "tract_2020": "TRACTCE",
}


def aggregate_tract_activity(loans: DataFrame) -> DataFrame:
    """Aggregate loan count, underserved loan count, total principal and mean rate by tract key."""
    return loans.groupBy(*TRACT_KEY).agg(
        F.count("*").alias("loans"),
        F.count_if(is_underserved()).alias("underserved_loans"),
        F.sum("upb_orig").alias("upb_total"),
        mean(loans, "rate_orig").alias("avg_rate"),
    )


def roll_up_activity(loans: DataFrame) -> DataFrame:
    """Roll up activity to every geographic level, with each location's share of its parent's loans.

    Null codes form their own group, so every level sums to the total loan count. Loans are scanned
    once; higher levels are rolled up from the tract totals.
    """
    depth = len(TRACT_KEY) - F.bit_count(F.grouping_id())
    rollup_totals = materialize(
        aggregate_tract_activity(loans)
        .rollup(*TRACT_KEY)
        .agg(
            depth.alias("depth"),
            F.sum("loans").alias("loans"),
            F.sum("underserved_loans").alias("underserved_loans"),
            F.sum("upb_total").cast("decimal(26, 2)").alias("upb_total"),
        )
    )
    children = rollup_totals.selectExpr(
        "*",
        "if(depth > 1, state_fips, NULL) AS parent_state",
        "if(depth > 2, county_fips, NULL) AS parent_county",
    )
    parents = rollup_totals.filter(F.col("depth") < len(TRACT_KEY)).selectExpr(
        "depth + 1 AS depth",
        "state_fips AS parent_state",
        "county_fips AS parent_county",
        "loans AS parent_loans",
    )
    return join_null_safe(
        children, parents, ["depth", "parent_state", "parent_county"]
    ).select(
        decode("depth", GEO_LEVELS).alias("geo_level"),
        *TRACT_KEY,
        "loans",
        "underserved_loans",
        "upb_total",
        (F.col("loans") / F.col("parent_loans")).alias("share_of_parent"),
    )


def compare_year_on_year(
    loans: DataFrame, prior_loans: DataFrame, tracts: DataFrame, counties: DataFrame
) -> DataFrame:
    """Compare loan count and mean rate per tract for current (raw) and prior (warehouse) loans."""

    def aggregate_period(
        df: DataFrame, keys: tuple[str, ...], period: str
    ) -> DataFrame:
        rates = df.withColumnRenamed("rate_orig", f"rate_{period}")
        loan_count = F.count("*").alias(f"loans_{period}")
        return rates.groupBy(*keys).agg(
            loan_count, *partial_means(rates, f"rate_{period}")
        )

    current_totals = aggregate_period(
        loans.filter(all_present(*TRACT_KEY)), TRACT_KEY, "now"
    )
    prior_totals = (
        aggregate_period(prior_loans, ("tract_id",), "before")
        .join(tracts.select("tract_id", "county_id", "tract_2020"), "tract_id")
        .join(counties.select("county_id", *COUNTY_KEY), "county_id")
    )
    prior_count, current_count = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("loans_before", "loans_now")
    )
    return (
        union_by_name([prior_totals, current_totals])
        .groupBy(*TRACT_KEY)
        .agg(
            prior_count.alias("loans_before"),
            current_count.alias("loans_now"),
            (current_count - prior_count).alias("loans_change"),
            merged_mean("rate_before").alias("rate_before"),
            merged_mean("rate_now").alias("rate_now"),
        )
    )


def to_boundary_records(shapes: DataFrame) -> DataFrame:
    """Convert Census Bureau shapefile records to the ``tract_boundaries`` schema.

    Records are ordered by layer name, then record number; later records are treated as newer.
    """
    key_exprs = (
        f"try_cast(coalesce(attributes['{field}'], attributes['{field}20']) AS bigint) AS {column}"
        for column, field in _BOUNDARY_FIELDS.items()
    )
    records = materialize(shapes.selectExpr("layer", "record_no", *key_exprs, "rings"))
    return add_row_numbers(records, ["layer", "record_no"], "shape_id")


def is_valid_boundary() -> Column:
    """Check that a boundary record has a complete tract key and only valid rings."""
    return all_present(*TRACT_KEY) & polygons.are_valid_rings("rings")


def get_latest_tract_outlines(records: DataFrame) -> DataFrame:
    """Return the ``shape_id`` and ``rings`` of the latest valid boundary record for each tract."""
    valid_records = records.filter(is_valid_boundary())
    latest_aggs = (
        F.max("shape_id").alias("shape_id"),
        F.max_by("rings", "shape_id").alias("rings"),
    )
    return valid_records.groupBy(*TRACT_KEY).agg(*latest_aggs)


def rejected_boundaries(records: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return records not used as outlines, labelled ``uncoded``, ``unusable`` or ``superseded``."""
    reason = F.when(~all_present(*TRACT_KEY), "uncoded").when(
        ~is_valid_boundary(), "unusable"
    )
    rejected = lookup_join(
        records, outlines.select("shape_id").dropna(), ["shape_id"], "left_anti"
    )
    return rejected.withColumn("reason", reason.otherwise("superseded"))


def build_map_layer(loans: DataFrame, outlines: DataFrame) -> DataFrame:
    """Build a map layer from a full outer join of tract lending activity and tract outlines.

    Tracts without loans get zero counts and tracts without an outline get a null ``geometry``, so
    neither is dropped from the layer.
    """
    return (
        aggregate_tract_activity(loans.filter(all_present(*TRACT_KEY)))
        .join(outlines, list(TRACT_KEY), "full")
        .fillna(0, ["loans", "underserved_loans"])
        .withColumns(
            polygons.measure_rings("rings") | {"geometry": polygons.to_geojson("rings")}
        )
        .drop("rings")
    )


def to_geojson_features(layer: DataFrame) -> DataFrame:
    """Serialize a layer with a ``geometry`` column to newline-delimited GeoJSON for tile builders."""
    property_cols = [
        name for name in layer.columns if name not in ("geometry", *polygons.BOX_SIDES)
    ]
    properties = F.to_json(F.struct(*property_cols), {"ignoreNullFields": "false"})
    feature_template = '{"type":"Feature","properties":%s,"geometry":%s}'
    return layer.select(
        F.format_string(feature_template, properties, "geometry").alias("value")
    )
