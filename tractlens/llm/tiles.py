"""Partition the pairwise comparisons within a neighbourhood of texts into bounded-size tiles.

Texts are hash-partitioned into cells. A tile is a pair of cells, at least one of which contains
probes. The tile count grows quadratically with the probe count, so tiles that cannot contain a
match are pruned. If ``r`` is a text's ratio of unique to shared shingle counts, the weighted Jaccard
similarity of two texts is at most ``1 / (1 + r1 + r2)`` under both TF and TF-IDF. Texts are binned
into grades by ``r``, and two cells are compared only if their grades allow a match. Pages that
share a template but have very different content are therefore never compared.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlens.llm.runtime import store
from tractlens.operators.joins import lookup_join

# Two texts can be similar only if their grades add up to less than this.
GRADES = 16

# A stratum contains a neighbourhood's probes or non-probes of one grade, from 0 to ``GRADES``. Its
# cell ids start at the stratum id and increase by this stride.
_STRATA = 2 * (GRADES + 1)


def compute_grades(
    unique_weight: np.ndarray,
    total_weight: np.ndarray,
    threshold: float,
    n_grades: int = GRADES,
) -> np.ndarray:
    """Bin texts into grades by their ratio of unique to shared weight."""
    normalized_ratio = (
        unique_weight / (total_weight - unique_weight) * threshold / (1 - threshold)
    )
    return np.clip(normalized_ratio * n_grades, 0, n_grades).astype(np.int32)


def assign_cells(members: DataFrame, cell_size: int) -> DataFrame:
    """Add each member's ``cell`` and candidate strata (``partners``), dropping those with none.

    ``members`` must have ``hood``, ``text_key``, ``size``, ``grade`` and ``is_probe`` columns. If a
    neighbourhood's probes fit in one cell, there are few tiles, so all its grades are treated as 0.
    """
    is_probe = F.col("is_probe")
    probe_size = F.sum(F.when(is_probe, F.col("size"))).over(Window.partitionBy("hood"))
    grade = F.when(F.col("probe_size") > cell_size, F.col("grade")).otherwise(0)
    stratum_id = (2 * grade + is_probe.cast("int")).cast("bigint")
    layouts = (
        members.groupBy("hood", "is_probe", "grade")
        .agg(F.sum("size").alias("size"))
        .withColumn("probe_size", probe_size)
        .groupBy(
            "hood",
            "probe_size",
            "is_probe",
            grade.alias("grade"),
            stratum_id.alias("first"),
        )
        .agg(F.ceil(F.sum("size") / cell_size).alias("cells"))
        .groupBy("hood", "probe_size")
        .agg(
            F.collect_list(F.struct("is_probe", "grade", "first", "cells")).alias(
                "strata"
            )
        )
    )

    def can_match(other: Column) -> Column:
        return (is_probe | other["is_probe"]) & (grade + other["grade"] < GRADES)

    n_cells = F.filter("strata", lambda stratum: stratum["first"] == stratum_id)[0][
        "cells"
    ]
    assigned = lookup_join(members, store(layouts), ["hood"], "inner").select(
        *members.columns,
        (stratum_id + _STRATA * F.pmod(F.xxhash64("text_key"), n_cells)).alias("cell"),
        F.filter("strata", can_match).alias("partners"),
    )
    return assigned.filter(F.size("partners") > 0)


def explode_tiles() -> Column:
    """Explode each member from :func:`assign_cells` into one row per ``tile`` it belongs to."""
    cell = F.col("cell")

    def get_cell_ids(stratum: Column) -> Column:
        last_cell = stratum["first"] + _STRATA * (stratum["cells"] - 1)
        return F.sequence(stratum["first"], last_cell, F.lit(_STRATA).cast("bigint"))

    def build_tile_key(partner: Column) -> Column:
        return F.concat_ws(
            " ", F.hex("hood"), F.least(cell, partner), F.greatest(cell, partner)
        )

    # Every tile also compares texts within a cell, so self-pair a cell only if it has no other pair.
    partners = F.flatten(F.transform("partners", get_cell_ids))
    paired_cells = F.when(
        F.size(partners) > 1, F.array_remove(partners, cell)
    ).otherwise(partners)
    return F.explode(F.transform(paired_cells, build_tile_key)).alias("tile")
