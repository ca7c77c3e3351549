"""Jobs that aggregate lending by geography, for maps and drill-downs.

Boundaries are read from the shapefiles under ``shapes_folder`` if given, otherwise from the
``tract_boundaries`` table. Each tract uses its latest record in which all rings are valid.
"""

from pyspark.sql import DataFrame, SparkSession

from tractlens.analysis import geography, hot_spots, overview, zones
from tractlens.analysis.outlines import (
    build_county_outlines,
    compute_serious_delinquency_rates,
)
from tractlens.functions import polygons
from tractlens.operators.filters import all_present
from tractlens.schemas import COUNTY_KEY, TRACT_KEY
from tractlens.sources.releases import publishing
from tractlens.sources.shapefiles import read_polygons
from tractlens.sources.tables import DataDir, Tables
from tractlens.sources.workspace import materialize


def lending_activity_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up lending activity by tract, county and state, with a grand total."""
    return geography.roll_up_activity(Tables(spark, data_dir)["loan_records"])


def tract_lending_change(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each tract's current lending with the prior year's in the warehouse."""
    tables = Tables(spark, data_dir)
    return geography.compare_year_on_year(
        tables["loan_records"],
        tables["wh_loans"],
        tables["wh_tracts"],
        tables["wh_counties"],
    )


def approx_overview_by_metro(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute summary metrics per metro area, using approximate distinct counts for speed."""
    return overview.estimate_metro_metrics(Tables(spark, data_dir)["loan_records"])


def tract_lending_map(
    spark: SparkSession,
    data_dir: DataDir,
    shapes_folder: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Join lending metrics to the tract boundaries to build a heat map layer.

    Publishes the layer, including geometry, as the ``tract_layer`` table and as GeoJSON lines in
    ``tract_features``. Records that cannot be mapped go to ``rejected_boundaries``,
    ``unmapped_tracts`` and, for loans with an incomplete tract key, ``unplaced_loans``.
    """
    tables = Tables(spark, data_dir)
    loans = tables["loan_records"]
    boundaries = _load_boundary_records(tables, shapes_folder)
    with publishing(spark, output_dir) as release:
        layer = geography.build_map_layer(
            loans, geography.get_latest_tract_outlines(boundaries)
        )
        layer = release.write("tract_layer", layer)
        release.write("tract_features", geography.to_geojson_features(layer), "text")
        release.write_all(
            {
                "rejected_boundaries": geography.rejected_boundaries(boundaries, layer),
                "unmapped_tracts": layer.filter("shape_id IS NULL").select(
                    *TRACT_KEY, "loans"
                ),
                "unplaced_loans": loans.filter(~all_present(*TRACT_KEY)),
            }
        )
    return layer.drop("geometry")


def county_delinquency_map(
    spark: SparkSession,
    data_dir: DataDir,
    shapes_folder: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Dissolve tracts into county outlines and join serious delinquency rates for a heat map.

    Publishes the layer, including geometry, as the ``county_layer`` table and as GeoJSON lines in
    ``county_features``. Counties that have rates but no outline go to ``unmapped_counties``.
    """
    tables = Tables(spark, data_dir)
    join_key = list(COUNTY_KEY)
    tracts = materialize(
        geography.get_latest_tract_outlines(
            _load_boundary_records(tables, shapes_folder)
        )
    )
    rates = materialize(
        compute_serious_delinquency_rates(
            tables["wh_counties"], tables["wh_delinquency"]
        )
    )
    layer = build_county_outlines(tracts).join(rates, join_key, "left")
    with publishing(spark, output_dir) as release:
        layer = layer.withColumn("geometry", polygons.to_geojson("rings")).drop("rings")
        layer = release.write("county_layer", layer)
        release.write("county_features", geography.to_geojson_features(layer), "text")
        release.write("unmapped_counties", rates.join(layer, join_key, "left_anti"))
    return layer.drop("geometry")


def rate_hot_spots(
    spark: SparkSession, data_dir: DataDir, shapes_folder: str | None = None
) -> DataFrame:
    """Find clusters of adjacent tracts with high or low interest rates."""
    tables = Tables(spark, data_dir)
    outlines = geography.get_latest_tract_outlines(
        _load_boundary_records(tables, shapes_folder)
    )
    return hot_spots.compute_rate_hot_spots(tables["loan_records"], outlines)


def underserved_zones(
    spark: SparkSession,
    data_dir: DataDir,
    shapes_folder: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Group adjacent underserved tracts into zones, and compare each with its bordering tracts.

    Publishes the result as ``zone_rates``, and every underserved tract's zone as ``zone_members``.
    """
    tables = Tables(spark, data_dir)
    outlines = geography.get_latest_tract_outlines(
        _load_boundary_records(tables, shapes_folder)
    )
    tracts = zones.assign_tracts_to_zones(tables["loan_records"], outlines)
    with publishing(spark, output_dir) as release:
        release.write_all(
            {
                "zone_members": zones.zone_members(tracts),
                "zone_rates": zones.zone_rates(tracts),
            }
        )
    return release.read("zone_rates")


def _load_boundary_records(tables: Tables, shapes_folder: str | None) -> DataFrame:
    if shapes_folder:
        return geography.to_boundary_records(read_polygons(tables.spark, shapes_folder))
    return tables["tract_boundaries"]
