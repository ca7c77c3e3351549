"""Contiguous zones of underserved tracts and their bordering tracts.

Tracts are adjacent if their outlines share a vertex. To avoid enumerating all adjacent pairs, each
tract is linked only to the underserved tract with the lowest key at each of its vertices,
regardless of how many tracts share that vertex.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.domain import POVERTY_FLAG
from tractlens.etl.loans import is_underserved
from tractlens.functions import polygons
from tractlens.functions.exact import merged_mean, partial_means
from tractlens.operators.components import connected_components
from tractlens.operators.filters import all_present
from tractlens.operators.joins import lookup_join
from tractlens.schemas import TRACT_KEY
from tractlens.sources.workspace import materialize


def assign_tracts_to_zones(loans: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return one row per ``zone`` and member or adjacent ``tract``, with the tract's loan totals.

    A tract is underserved (``is_member``) if more of its loans have poverty flag 1 than 0. A zone
    is identified by its lowest tract key; ``zone`` and ``tract`` are structs of the key columns.
    """
    tract_key = F.struct(*TRACT_KEY).alias("tract")
    is_member = F.count_if(is_underserved()) > F.count_if(F.col(POVERTY_FLAG) == 0)
    tract_totals = materialize(
        loans.filter(all_present(*TRACT_KEY))
        .groupBy(*TRACT_KEY)
        .agg(
            is_member.alias("is_member"),
            F.count("*").alias("loans"),
            *partial_means(loans, "rate_orig"),
        )
        .withColumn("tract", tract_key)
        .drop(*TRACT_KEY)
    )
    vertices = materialize(
        outlines.select(tract_key, F.inline(polygons.distinct_points("rings")))
    )
    member_vertices = vertices.join(
        tract_totals.filter("is_member"), "tract", "left_semi"
    )
    min_tract_by_vertex = materialize(
        member_vertices.groupBy("lon", "lat").agg(F.min("tract").alias("node"))
    )

    edges = (
        lookup_join(vertices, min_tract_by_vertex, ["lon", "lat"], "inner")
        .select("tract", "node")
        .distinct()
    )
    edges = materialize(
        edges.join(tract_totals, "tract", "left").fillna(False, "is_member")
    )
    roots = connected_components(edges.filter("is_member").select("tract", "node"))
    assignments = lookup_join(edges, roots, ["node"]).withColumn(
        "zone", F.coalesce("root", "node")
    )
    return assignments.drop("node", "root").distinct()


def zone_members(tracts: DataFrame) -> DataFrame:
    """Return the tract and zone keys of underserved tracts from :func:`assign_tracts_to_zones`."""
    zone_key_exprs = (f"zone.{name} AS zone_{name}" for name in TRACT_KEY)
    return tracts.filter("is_member").selectExpr("tract.*", *zone_key_exprs)


def zone_rates(tracts: DataFrame) -> DataFrame:
    """Compute tract count, loan count and mean rate for each zone and for its bordering tracts.

    Expects the output of :func:`assign_tracts_to_zones`.
    """
    membership_totals = tracts.groupBy("zone", "is_member").agg(
        F.count("*").alias("tracts"),
        F.sum("loans").alias("loans"),
        merged_mean("rate_orig").alias("rate"),
    )
    agg_exprs = [
        "max(tracts) FILTER (WHERE is_member) AS tracts",
        "max(loans) FILTER (WHERE is_member) AS loans",
        "max(rate) FILTER (WHERE is_member) AS avg_rate",
        "zeroifnull(max(tracts) FILTER (WHERE NOT is_member)) AS border_tracts",
        "zeroifnull(max(loans) FILTER (WHERE NOT is_member)) AS border_loans",
        "max(rate) FILTER (WHERE NOT is_member) AS border_rate",
    ]
    return (
        membership_totals.groupBy("zone")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("zone.*", "* EXCEPT (zone)")
    )
