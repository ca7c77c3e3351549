"""Prefix filtering: prune texts that cannot match another cluster, without pairwise comparison.

Shingles are sorted in a global order, rarest first. Shingles that precede the first one shared by
two texts cannot match, so they bound the pair's similarity just as a text's unique shingles do in
:mod:`tractlens.llm.tiles` (Xiao et al., "Efficient similarity joins for near duplicate detection",
2008). A text therefore has a grade at each of its shingles, and two texts can be similar only if
they share a shingle at which their grades are compatible. Large clusters that share only their most
frequent passages are never compared, no matter how many such clusters there are.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.llm.ragged import lengths_to_offsets, lengths_to_parent_indices
from tractlens.llm.runtime import ColumnBatch, map_batches, store
from tractlens.llm.tiles import GRADES, compute_grades
from tractlens.operators.joins import lookup_join

# Finer-grained than the tile grades, so that clusters just below the threshold are also pruned.
_FINE_GRADES = 64 * GRADES

# Fraction of a neighborhood's texts treated as short. Affects performance, not the links found.
_SHORT_SHARE = 0.01


def group_by_prefix_filter(
    members: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Regroup members (``text_key``, ``size``, ``root``) into neighborhoods of candidate matches.

    Any two similar texts with different roots share a neighborhood (``hood``), in which they have
    compatible ``grade`` values. Texts with no candidate in another cluster are dropped.
    """
    texts = members.select("text_key", "size", "root").distinct().hint("shuffle_hash")
    schema = "text_key binary, size bigint, root binary, shingle array<bigint>, grade array<int>"
    prefixes = map_batches(
        texts.join(profiles, "text_key"),
        partial(_grade_prefix_shingles, threshold),
        schema,
    )
    entries = store(prefixes).selectExpr(
        *texts.columns,
        "xxhash64(root) AS class_no",
        "inline(arrays_zip(shingle, grade))",
    )
    best = F.col("holders")[0]

    def has_other_cluster(grade_group: Column) -> Column:
        return (grade_group["low"] != best["low"]) | (
            grade_group["high"] != best["low"]
        )

    shared_shingles = (
        entries.groupBy("shingle", "grade")
        .agg(F.min("class_no").alias("low"), F.max("class_no").alias("high"))
        .groupBy("shingle")
        .agg(
            F.sort_array(F.collect_list(F.struct("grade", "low", "high"))).alias(
                "holders"
            )
        )
        .select(
            "shingle",
            best["low"].alias("best_class"),
            best["grade"].alias("best_grade"),
            F.get(F.filter("holders", has_other_cluster), 0)["grade"].alias(
                "second_grade"
            ),
        )
        .filter(f"best_grade + second_grade < {_FINE_GRADES}")
    )
    return (
        lookup_join(entries, store(shared_shingles), ["shingle"], "inner")
        .filter(
            f"grade + if(class_no = best_class, second_grade, best_grade) < {_FINE_GRADES}"
        )
        .groupBy(F.unhex(F.hex("best_class")).alias("hood"), *texts.columns)
        .agg(F.expr(f"int(min(grade) div {_FINE_GRADES // GRADES}) AS grade"))
    )


def split_by_length(
    members: DataFrame, profiles: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the neighborhoods without low-overlap texts, and new ones pairing those with short texts.

    Similar texts share at least ``t / (1 + t)`` of their combined totals. A text has low overlap
    (``is_far``) if it can reach that bound only with its neighborhood's short texts. The short
    texts are flagged ``is_probe`` in the new neighborhood, so heavily edited copies of a text need
    not be compared with all of its lightly edited copies.
    """
    metrics = ("count", "weight")
    stats = profiles.select(
        "text_key", *(f"{scope}_{m}" for scope in ("own", "total") for m in metrics)
    )
    with_stats = store(members.join(stats, "text_key"))
    cutoffs = with_stats.groupBy("hood").agg(
        *(
            F.percentile_approx(f"total_{m}", _SHORT_SHARE).alias(f"floor_{m}")
            for m in metrics
        )
    )
    min_overlap = threshold / (1 + threshold)
    has_low_overlap = " AND ".join(
        f"total_{m} - own_{m} < {min_overlap}D * (total_{m} + floor_{m})"
        for m in metrics
    )
    is_short = " OR ".join(f"total_{m} < floor_{m}" for m in metrics)
    flags = (f"{has_low_overlap} AS is_far", f"{is_short} AS is_probe")
    with_cutoffs = lookup_join(with_stats, store(cutoffs), ["hood"], "inner")
    flagged = store(with_cutoffs.selectExpr(*members.columns, *flags))

    split_keys = store(flagged.filter("is_far").select("hood").distinct())
    split_members = lookup_join(
        flagged.filter("is_far OR is_probe"), split_keys, ["hood"], "left_semi"
    )
    new_neighborhoods = split_members.withColumn(
        "hood", F.expr("concat(hood, X'00')")
    ).drop("is_far")
    return flagged.filter("NOT is_far").select(*members.columns), new_neighborhoods


def _grade_prefix_shingles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield each text's shingles and grades, truncated to the prefix that can still match."""
    for batch in batches:
        lengths = batch["counts"].value_lengths().to_numpy()
        row_idx = lengths_to_parent_indices(lengths)
        cumsum = np.concatenate([[0], np.cumsum(batch["counts"].flatten().to_numpy())])
        shifts = (
            batch["own_count"].to_numpy() - cumsum[lengths_to_offsets(lengths)[:-1]]
        )
        preceding_counts = cumsum[:-1] + shifts[row_idx]
        grades = compute_grades(
            preceding_counts,
            batch["total_count"].to_numpy()[row_idx],
            threshold,
            _FINE_GRADES,
        )
        in_prefix = grades < _FINE_GRADES
        shingles = batch["shingles"].flatten().filter(in_prefix)
        offsets = lengths_to_offsets(
            np.bincount(row_idx[in_prefix], minlength=len(batch))
        )
        yield {name: batch[name] for name in ("text_key", "size", "root")} | {
            "shingle": pa.ListArray.from_arrays(offsets, shingles),
            "grade": pa.ListArray.from_arrays(offsets, grades[in_prefix]),
        }
