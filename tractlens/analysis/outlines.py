"""Dissolve tract boundaries into county outlines.

An edge shared by two tracts in a county appears in both, in opposite directions. A single
aggregation over all edges cancels these interior edges, regardless of how the tracts are
partitioned. Only the remaining boundary edges are collected into one row per county and assembled
into rings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.analysis.counties import OUTCOME
from tractlens.etl.delinquency import serious
from tractlens.functions import polygons
from tractlens.functions.exact import merged_mean, partial_means
from tractlens.schemas import COUNTY_KEY


def outline_edges(tracts: DataFrame) -> DataFrame:
    """Return each county's directed edges (``tail`` to ``head``) after cancelling opposite pairs."""
    net_edges = (
        tracts.select(*COUNTY_KEY, F.inline(polygons.edges("rings")))
        .groupBy(
            *COUNTY_KEY,
            F.expr("least(tail, head) AS a"),
            F.expr("greatest(tail, head) AS b"),
        )
        .agg(F.expr("sum(if(tail < head, 1, -1)) AS net"))
    )
    edge_expr = "struct(if(net > 0, a, b) AS tail, if(net > 0, b, a) AS head)"
    return net_edges.selectExpr(
        *COUNTY_KEY, f"inline(array_repeat({edge_expr}, int(abs(net))))"
    )


def build_county_outlines(tracts: DataFrame) -> DataFrame:
    """Build county ``rings`` and geometry metrics from a materialized table of tract ``rings``.

    ``outline_pieces`` counts the connected components of rings linked by shared vertices.
    """
    county_totals = tracts.groupBy(*COUNTY_KEY).agg(
        F.count("*").alias("tracts"),
        F.sum(polygons.measure_rings("rings")["area"]).alias("area"),
    )
    outlines = (
        outline_edges(tracts)
        .groupBy(*COUNTY_KEY)
        .agg(
            F.count("*").alias("outline_edges"),
            F.expr("sum(hypot(head.lon - tail.lon, head.lat - tail.lat)) AS perimeter"),
            F.sort_array(F.collect_list(F.struct("tail", "head"))).alias("edges"),
        )
        .withColumn("joined", polygons.assemble_rings("edges"))
    )
    return county_totals.join(outlines, list(COUNTY_KEY), "left").selectExpr(
        *COUNTY_KEY,
        "tracts",
        "zeroifnull(outline_edges) AS outline_edges",
        "zeroifnull(perimeter) AS perimeter",
        "zeroifnull(joined.pieces) AS outline_pieces",
        "area",
        "joined.rings",
    )


def compute_serious_delinquency_rates(
    counties: DataFrame, delinquency: DataFrame
) -> DataFrame:
    """Compute the mean serious delinquency rate for each county key with a non-null rate."""
    rates = serious(delinquency).filter("delinquency_rate IS NOT NULL")
    totals = rates.groupBy("county_id").agg(*partial_means(rates, "delinquency_rate"))
    by_county = totals.join(counties, "county_id").groupBy(*COUNTY_KEY)
    return by_county.agg(merged_mean("delinquency_rate").alias(OUTCOME))
