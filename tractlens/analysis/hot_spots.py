"""Hot spot analysis of interest rates using the Gi* statistic (Ord and Getis, 1995).

A tract's neighbourhood is the tract itself plus all tracts that share a vertex with it. Vertices
shared by a few tracts are expanded into tract pairs. Vertices shared by many are treated as
junctions, deduplicated by their set of tracts. Each tract uses the pre-aggregated total of its
largest junction and enumerates only the neighbours outside it. This avoids a join explosion even
when thousands of tracts share a placeholder outline.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.functions import polygons
from tractlens.functions.exact import mean
from tractlens.operators.filters import all_present
from tractlens.operators.joins import lookup_join
from tractlens.schemas import TRACT_KEY
from tractlens.sources.workspace import materialize

# Two-sided critical value of the standard normal distribution at the 5% significance level.
CRITICAL_Z = 1.96

# A vertex shared by more than this many tracts is treated as a junction.
_MAX_PAIRWISE_TRACTS = 8

_POINT_COLUMNS = ["lon", "lat"]


def compute_rate_hot_spots(loans: DataFrame, outlines: DataFrame) -> DataFrame:
    """Compute the neighbourhood rate and ``z_score`` for each tract with a rate and an outline.

    Tracts are weighted equally regardless of loan count. The score is null if the neighbourhood
    covers all tracts or all rates are equal. ``spot`` is ``hot``, ``cold`` or ``none``.
    """
    loans_by_tract = loans.filter(all_present(*TRACT_KEY, "rate_orig")).groupBy(
        *TRACT_KEY
    )
    # Materializing keeps this surrogate key stable; it replaces the composite key in every shuffle.
    surrogate_key = F.monotonically_increasing_id().alias("tract")
    tracts = materialize(
        loans_by_tract.agg(mean(loans, "rate_orig").alias("avg_rate"))
        .join(outlines, list(TRACT_KEY))
        .select(
            *TRACT_KEY,
            surrogate_key,
            "avg_rate",
            polygons.distinct_points("rings").alias("points"),
        )
    )
    n_tracts, global_mean, global_stddev = tracts.selectExpr(
        "count(*)",
        "avg(avg_rate)",
        "if(min(avg_rate) < max(avg_rate), stddev_pop(avg_rate), NULL)",
    ).first()

    n_local = F.col("local_tracts")
    z_score = F.col("z_score")
    scale = F.sqrt(F.try_divide(n_local * float(n_tracts - 1), n_tracts - n_local))
    spot = (
        F.when(z_score > CRITICAL_Z, "hot")
        .when(z_score < -CRITICAL_Z, "cold")
        .otherwise("none")
    )
    return (
        _aggregate_neighbourhoods(tracts)
        .withColumn(
            "z_score", (F.col("local_rate") - global_mean) / global_stddev * scale
        )
        .select(
            *TRACT_KEY,
            "avg_rate",
            "local_tracts",
            "local_rate",
            "z_score",
            spot.alias("spot"),
        )
    )


def _aggregate_neighbourhoods(tracts: DataFrame) -> DataFrame:
    """Add each tract's neighbourhood size (``local_tracts``) and mean rate (``local_rate``)."""
    vertices = tracts.select("tract", "avg_rate", F.inline("points"))
    junction_members, pairwise_vertices = _split_junction_vertices(vertices)
    junction_totals = junction_members.groupBy("junction").agg(
        F.sum("avg_rate").alias("sum")
    )
    largest_junctions = materialize(
        lookup_join(
            junction_members, materialize(junction_totals), ["junction"], "inner"
        )
        .groupBy("tract")
        .agg(
            F.max("junction").alias("largest"), F.max_by("sum", "junction").alias("sum")
        )
    )
    neighbours = junction_members.selectExpr(
        "junction", "tract AS other", "avg_rate AS other_rate"
    )
    pairs = (
        junction_members.join(largest_junctions, "tract")
        .filter("junction <> largest")
        .join(neighbours, "junction")
        .select("tract", "other", "other_rate")
        .union(_pair_adjacent_tracts(pairwise_vertices))
    )
    already_counted = junction_members.selectExpr(
        "junction AS largest", "tract AS other"
    )
    # Most tracts belong to no junction, so none of their neighbours has been counted yet.
    remaining_totals = (
        pairs.distinct()
        .join(largest_junctions, "tract", "left")
        .join(already_counted, ["largest", "other"], "left_anti")
        .groupBy("tract")
        .agg(F.count("*").alias("more"), F.sum("other_rate").alias("more_sum"))
    )
    rate_sum = F.expr("coalesce(sum, avg_rate) + zeroifnull(more_sum)")
    return (
        tracts.join(largest_junctions, "tract", "left")
        .join(remaining_totals, "tract", "left")
        .withColumn(
            "local_tracts", F.expr("coalesce(largest.size, 1) + zeroifnull(more)")
        )
        .withColumn("local_rate", rate_sum / F.col("local_tracts"))
    )


def _split_junction_vertices(vertices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split vertices into distinct (``tract``, ``junction``) memberships and non-junction vertices.

    A junction is identified by its size and a hash of its tracts.
    """
    vertex_counts = vertices.groupBy(*_POINT_COLUMNS).count()
    junction_points = materialize(
        vertex_counts.filter(F.col("count") > _MAX_PAIRWISE_TRACTS).select(
            *_POINT_COLUMNS
        )
    )
    junction_vertices = materialize(
        lookup_join(vertices, junction_points, _POINT_COLUMNS, "left_semi")
    )
    digests = (
        F.bit_xor(F.xxhash64(F.lit(salt), "tract")).alias(f"digest_{salt}")
        for salt in (1, 2)
    )
    junction_key = F.struct(F.count("*").alias("size"), *digests).alias("junction")
    junctions = materialize(
        junction_vertices.groupBy(*_POINT_COLUMNS).agg(junction_key)
    )
    members = materialize(
        lookup_join(junction_vertices, junctions, _POINT_COLUMNS)
        .drop(*_POINT_COLUMNS)
        .distinct()
    )
    return members, lookup_join(vertices, junction_points, _POINT_COLUMNS, "left_anti")


def _pair_adjacent_tracts(vertices: DataFrame) -> DataFrame:
    """Pair each ``tract`` with every adjacent tract and its rate, once per shared vertex."""
    neighbours = vertices.selectExpr(
        *_POINT_COLUMNS, "tract AS other", "avg_rate AS other_rate"
    )
    # Force a sort-merge join, or Spark would broadcast the vertices based on the tract files' size.
    pairs = vertices.join(neighbours.hint("merge"), _POINT_COLUMNS)
    return pairs.filter("tract <> other").select("tract", "other", "other_rate")
