"""Label bootstrapping on a bipartite graph of patterns and the instances they match.

Each iteration scores patterns by their labelled instances, then uses the high-confidence patterns
to label more instances, as in Snowball (Agichtein and Gravano, 2000). Every step is a join or an
aggregation.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractlens.llm.runtime import store
from tractlens.operators.joins import lookup_join

# Unlabelled instances are only weak evidence against a pattern, since the goal is to discover
# them.
_UNLABELLED_WEIGHT = 0.1


def score_patterns(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ``support`` and ``confidence`` for each ``pattern`` and each ``kind`` it matches.

    Confidence is the summed confidence of the pattern's instances of that kind, divided by one plus
    the weighted count of all its instances.
    """
    votes = (
        lookup_join(edges, labels.drop("pattern"), ["instance"])
        .groupBy("pattern", "kind")
        .agg(F.count("*").alias("support"), F.sum("confidence").alias("in_favour"))
    )
    weight = F.when(F.isnull("kind"), _UNLABELLED_WEIGHT).otherwise(1.0) * F.col(
        "support"
    )
    confidence = F.col("in_favour") / (
        F.sum(weight).over(Window.partitionBy("pattern")) + 1
    )
    scored = votes.select(
        "pattern", "kind", "support", F.round(confidence, 9).alias("confidence")
    )
    return scored.filter("kind IS NOT NULL")


def bootstrap_labels(
    edges: DataFrame, seeds: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Propagate labels from ``seeds`` and return both the seed and the inferred labels.

    ``edges`` must have distinct (``pattern``, ``instance``) rows, and ``seeds`` one ``kind`` per
    ``instance``. The output has ``instance``, ``kind``, ``confidence``, ``generation`` and the
    best-scoring ``pattern`` (null for seeds). An instance inherits that pattern's confidence, which
    is lower than that of the pattern's supporting instances. Confidence therefore decays with
    distance from the seeds, which limits semantic drift.

    Iteration stops at the first generation that adds no labels. Termination is guaranteed because
    every earlier generation labels at least one instance, and no instance is labelled twice.
    """
    labels = seeds.selectExpr("instance", "kind", "1D AS confidence", "0 AS generation")
    labels = store(
        labels.withColumn("pattern", F.lit(None).cast(edges.schema["pattern"].dataType))
    )
    for generation in count(1):
        accepted_patterns = score_patterns(edges, labels).filter(
            (F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)
        )
        new_labels = store(
            lookup_join(edges, store(accepted_patterns), ["pattern"], "inner")
            .groupBy("instance")
            .agg(F.max(F.struct("confidence", "kind", "pattern")).alias("best"))
            .join(labels, "instance", "left_anti")
            .select("instance", "best.*", F.lit(generation).alias("generation"))
        )
        if new_labels.isEmpty():
            break
        labels = labels.unionByName(new_labels)
    return labels
