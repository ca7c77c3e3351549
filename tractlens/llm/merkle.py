"""Merkle manifest of a corpus, with inclusion proofs for individual documents.

Each source has its own tree of documents. Their roots (the subroots) are the leaves of a top-level
tree, whose root identifies the corpus. Only every few levels are persisted, as checkpoints, which
split a tree into aligned subtrees of bounded size. To extract proofs, a task rebuilds a subtree's
internal nodes from its stored descendants, emits the siblings along the requested paths and
discards the rest. The path above a subtree is computed once and shared by all of its leaves.

All digests are lower-case hex SHA-256. A node's digest is the hash of its children's concatenated
digests.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.runtime import store
from tractlens.operators.joins import lookup_join, salted_join
from tractlens.operators.keys import positions_within, add_row_numbers
from tractlens.operators.reshape import union_by_name
from tractlens.sources.releases import Release, current_release, publishing
from tractlens.sources.workspace import create_literal_table

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof has one step per level, holding the siblings to the left and right of the path.
PROOF_TYPE = "array<struct<before: array<string>, after: array<string>>>"

# Id of the top-level tree over the subroots. Per-source trees have positive ids.
_TOP_TREE_ID = 0

_LEAVES = "merkle_leaves"
_CHECKPOINTS = "merkle_checkpoints"
_SUBROOTS = "merkle_subroots"
_HEAD = "merkle_head"
_HEADER_SCHEMA = "root string, arity int, stride int, fields array<string>, source_height int, crown_height int"
_PATH_SCHEMA = f"tree bigint, proof {PROOF_TYPE}"
_NODE_COLUMNS = ("tree", "height", "position", "digest")


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.concat(F.octet_length(val).cast("string"), F.lit(":"), val) for val in values
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat_ws("", step["before"], node, step["after"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def sibling_digests(proof: Column | str) -> Column:
    """Flatten a proof into its sibling digests, ordered bottom-up and left to right."""
    return F.flatten(
        F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    )


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to ``arity`` children per node, and a checkpoint every ``stride`` levels."""

    arity: int = 3
    stride: int = 4

    def __post_init__(self):
        if self.arity < 2 or self.stride < 1:
            raise ValueError(
                "A tree needs an arity of 2 or more and a stride of 1 or more."
            )

    @property
    def span(self) -> int:
        """Number of stored nodes at the bottom of a full subtree between two checkpoints."""
        return self.arity**self.stride

    def height(self, leaf_count: Column) -> Column:
        """Return the number of levels above the leaves in a tree with ``leaf_count`` leaves."""
        capacities = [
            self.arity**level for level in range(63) if self.arity**level < 2**63
        ]
        return F.size(
            F.filter(F.lit(capacities), lambda capacity: capacity < leaf_count)
        )

    def stored_levels(self, height: int) -> range:
        """Return the stored levels below the root, or level 0 for a single-leaf tree."""
        return range(0, max(height, 1), self.stride)


@dataclass(frozen=True)
class MerkleManifest:
    """A published Merkle manifest.

    ``root`` is None for an empty corpus. ``crown_height`` is the height of the top-level tree.
    """

    release: Release
    root: str | None
    shape: TreeShape
    fields: tuple[str, ...]
    source_height: int
    crown_height: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        location: str | None = None,
        shape: TreeShape = TreeShape(),
        fields: Sequence[str] = LEAF_FIELDS,
    ) -> "MerkleManifest":
        """Build and publish a manifest from rows with ``doc_id``, ``source`` and the ``fields``.

        Within a source, leaves are sorted by id, then digest. Subroots are sorted by the UTF-8
        bytes of their source. Nulls sort first in both cases. Every row becomes a leaf, including
        duplicates. A trailing group of fewer than ``arity`` nodes is hashed like any other, but a
        source's only leaf is also its subroot, and a corpus's only subroot is also its root.

        Null and empty texts hash differently. Texts of any length are hashed in full by the task
        that reads them. Other columns are ignored.
        """
        spark = docs.sparkSession
        source = F.col("source").cast("string")
        hashed = store(
            docs.select("doc_id", source, leaf_digest(fields).alias("digest"))
        )
        indexed = positions_within(
            hashed, ["source"], ["doc_id", "digest"]
        ).withColumns(
            {"tree": F.col("group_id"), "height": shape.height(F.col("group_size"))}
        )
        with publishing(spark, location) as release:
            leaves = release.write(
                _LEAVES, indexed.select("doc_id", "source", *_NODE_COLUMNS)
            )
            source_height, checkpoints, roots = _build_trees(leaves, shape)

            subroots = store(
                leaves.filter("position = 0")
                .select("tree", "source")
                .join(roots, "tree")
            )
            ranked = add_row_numbers(subroots, ["tree"], "rank").select(
                "source",
                F.col("tree").alias("source_tree"),
                F.lit(_TOP_TREE_ID).cast("bigint").alias("tree"),
                shape.height(F.lit(subroots.count())).alias("height"),
                (F.col("rank") - 1).alias("position"),
                "digest",
            )
            top_height, top_checkpoints, top_root = _build_trees(
                release.write(_SUBROOTS, ranked), shape
            )

            root = next((row.digest for row in top_root.collect()), None)
            header = (
                root,
                shape.arity,
                shape.stride,
                list(fields),
                source_height,
                top_height,
            )
            release.write(_CHECKPOINTS, checkpoints.union(top_checkpoints))
            release.write(_HEAD, create_literal_table(spark, [header], _HEADER_SCHEMA))
        return cls(release, root, shape, tuple(fields), source_height, top_height)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "MerkleManifest":
        """Load the latest manifest published at ``location``."""
        release = current_release(spark, location)
        root, arity, stride, fields, *heights = release.read(_HEAD).first()
        return cls(release, root, TreeShape(arity, stride), tuple(fields), *heights)

    def subroots(self) -> DataFrame:
        """Return the ``subroot`` of each ``source``, for locating differences between corpora."""
        return self.release.read(_SUBROOTS).selectExpr("source", "digest AS subroot")

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return inclusion proofs for ``doc_ids``, or for all documents by default.

        The output columns are ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``. Only the
        subtrees on the paths of the requested leaves are rebuilt.
        """
        leaves = self._leaves()
        if doc_ids is not None:
            leaves = store(
                lookup_join(
                    leaves, doc_ids.select(_id()).distinct(), ["id"], "left_semi"
                )
            )
        return self._prove(leaves).select(
            "id.doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row against the manifest.

        Returns the columns of :meth:`proofs` plus ``verified`` and ``folded_root``, the root
        recomputed from the row's current contents and the recorded siblings. If several leaves
        share a row's id, the first with a matching digest is used, falling back to the first
        overall. A row whose id has no leaf gets only the ``root`` and fails verification.
        """
        first_location = F.min(F.struct("tree", "position", "leaf"))
        entries = store(
            self._leaves().groupBy("id", "leaf").agg(first_location.alias("place"))
        )
        by_digest = entries.selectExpr("id", "leaf AS presented", "place AS equal")
        first_by_id = entries.groupBy("id").agg(F.min("place").alias("first"))
        hashed = store(docs.select(_id(), leaf_digest(self.fields).alias("presented")))
        matched = salted_join(hashed, by_digest, ["id", "presented"])
        matched = salted_join(
            matched, first_by_id, ["id"], counts=hashed.groupBy("id").count()
        )
        located = matched.withColumn("place", F.coalesce("equal", "first"))

        with_proofs = self._prove(store(located.select("id", "presented", "place.*")))
        computed_root = compute_root_from_proof("presented", "proof").alias(
            "folded_root"
        )
        result = with_proofs.select(
            "id.doc_id", "leaf", "subroot", "root", "proof", computed_root
        )
        return result.withColumn("verified", F.expr("(folded_root = root) IS TRUE"))

    def _leaves(self) -> DataFrame:
        leaf = F.col("digest").alias("leaf")
        return self.release.read(_LEAVES).select(_id(), "tree", "position", leaf)

    def _prove(self, requests: DataFrame) -> DataFrame:
        """Add inclusion proofs to rows that identify a leaf by ``tree`` and ``position``."""
        subroots = self.release.read(_SUBROOTS)
        trees = requests.selectExpr("tree AS source_tree").distinct()
        sources = subroots.join(trees, "source_tree")
        sources = store(
            sources.selectExpr("tree", "position", "source_tree", "digest AS subroot")
        )
        empty_path = create_literal_table(
            trees.sparkSession, [(_TOP_TREE_ID, [])], _PATH_SCHEMA
        )
        subroot_proofs = self._descend(subroots, self.crown_height, sources, empty_path)
        upper_paths = store(
            subroot_proofs.selectExpr("source_tree AS tree", "subroot", "proof")
        )
        proofs = self._descend(
            self.release.read(_LEAVES), self.source_height, requests, upper_paths
        )
        return proofs.withColumn("root", F.lit(self.root).cast("string"))

    def _descend(
        self,
        leaves: DataFrame,
        height: int,
        requests: DataFrame,
        upper_paths: DataFrame,
    ) -> DataFrame:
        """Extend each tree's ``proof`` in ``upper_paths`` down to the requested leaves."""
        shape, paths = self.shape, None
        for level in reversed(shape.stored_levels(height)):
            if level:
                nodes = self.release.read(_CHECKPOINTS).filter(F.col("level") == level)
                ancestor = F.expr(f"position div {shape.arity**level} AS position")
                targets = store(requests.select("tree", ancestor).distinct())
            else:
                nodes, targets = leaves, requests
            targets = targets.withColumn(
                "subtree", F.expr(f"position div {shape.span}")
            )

            # A subtree extends the path of the checkpoint above, unless it ends at the tree's root.
            ending_trees = nodes.filter(
                f"position = 0 AND height <= {level + shape.stride}"
            )
            parents = upper_paths.join(ending_trees, "tree", "left_semi").withColumn(
                "position", F.lit(0)
            )
            parents = parents if paths is None else paths.unionByName(parents)
            parents = parents.withColumnRenamed("position", "subtree").hint("merge")
            subtrees = _rebuild_subtrees(nodes, level, shape).join(
                parents, ["tree", "subtree"]
            )

            # The inner join drops trees too short to reach this level. The left join at level 0
            # keeps requests that have no matching leaf.
            steps = _proof_steps(F.col("position") % shape.span, shape)
            how = "inner" if level else "left"
            paths = salted_join(targets, subtrees, ["tree", "subtree"], how).select(
                *targets.drop("subtree").columns,
                *upper_paths.drop("tree", "proof").columns,
                F.concat(steps, "proof").alias("proof"),
            )
        return paths


def _id() -> Column:
    """Wrap ``doc_id`` in a struct to make it a null-safe join key."""
    return F.struct("doc_id").alias("id")


def _build_trees(
    leaves: DataFrame, shape: TreeShape
) -> tuple[int, DataFrame, DataFrame]:
    """Build the trees and return their maximum height, non-leaf checkpoints and roots."""
    height = leaves.agg(F.max("height")).first()[0] or 0
    nodes = leaves
    level_dfs = []
    for level in shape.stored_levels(height):
        subtree_roots = _rebuild_subtrees(nodes, level, shape).select(
            "tree",
            "height",
            F.col("subtree").alias("position"),
            F.expr("levels[climbed][0] AS digest"),
            (F.col("climbed") + level).alias("level"),
        )
        level_dfs.append(store(subtree_roots))
        nodes = level_dfs[-1].filter("level < height")
    roots = union_by_name(level_dfs).filter("level = height").select("tree", "digest")
    return height, union_by_name(level_dfs).filter("level < height"), roots


def _rebuild_subtrees(nodes: DataFrame, level: int, shape: TreeShape) -> DataFrame:
    """Rebuild each ``subtree`` above a stored level.

    ``levels`` holds the subtree's digests by level, and ``climbed`` is its height.
    """

    def hash_parents(children: str) -> Column:
        starts = F.sequence(F.lit(1), F.size(children), F.lit(shape.arity))
        return F.transform(
            starts,
            lambda pos: F.sha2(
                F.array_join(F.slice(children, pos, shape.arity), ""), 256
            ),
        )

    sorted_nodes = F.sort_array(F.collect_list(F.struct("position", "digest")))
    subtrees = (
        nodes.withColumn("subtree", F.expr(f"position div {shape.span}"))
        .groupBy("tree", "subtree")
        .agg(F.max("height").alias("height"), sorted_nodes["digest"].alias("level_0"))
    )
    for i in range(shape.stride):
        subtrees = subtrees.withColumn(f"level_{i + 1}", hash_parents(f"level_{i}"))
    levels = F.array(*(f"level_{i}" for i in range(shape.stride + 1)))
    subtree_height = F.least(F.col("height") - level, F.lit(shape.stride)).alias(
        "climbed"
    )
    return subtrees.select(
        "tree", "subtree", "height", subtree_height, levels.alias("levels")
    )


def _proof_steps(offset: Column, shape: TreeShape) -> Column:
    """Return the proof steps through a rebuilt subtree for the bottom-level node at ``offset``."""

    def build_step(level: int) -> Column:
        nodes = F.col("levels")[level]
        index = F.floor(offset / shape.arity**level).cast("int")
        left_count = index % shape.arity
        return F.struct(
            F.slice(nodes, index - left_count + 1, left_count).alias("before"),
            F.slice(nodes, index + 2, shape.arity - 1 - left_count).alias("after"),
        )

    return F.slice(F.array(*map(build_step, range(shape.stride))), 1, F.col("climbed"))
