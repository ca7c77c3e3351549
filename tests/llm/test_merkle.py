"""Test Merkle manifests against reference trees built fully in memory in pure Python."""

import hashlib
from itertools import batched

import pytest

from tests.llm.support import uses_python_udf, sample_rows, table, text
from tests.support import collect_sorted_rows
from tractlens.llm import jobs
from tractlens.llm.merkle import (
    LEAF_FIELDS,
    MerkleManifest,
    TreeShape,
    compute_root_from_proof,
    sibling_digests,
)

CORPUS_SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the root and each input node's proof: its left and right siblings at every level."""
    positions = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for i, position in enumerate(positions):
            positions[i], offset = divmod(position, arity)
            proofs[i].append(
                (groups[positions[i]][:offset], groups[positions[i]][offset + 1 :])
            )
        nodes = [sha256_hex(*group) for group in groups]
    return nodes[0], proofs


def build_reference_report(
    rows: list[tuple], rows_to_verify: list[tuple], arity: int = 3
) -> list[tuple]:
    """Return the expected verification report, sorted by doc_id. Assumes unique IDs."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    groups = [sorted(row for row in rows if row[1] == source) for source in sources]
    trees = [build_reference_tree([*map(plain_leaf, group)], arity) for group in groups]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], arity
    )
    current_leaves = {row[0]: plain_leaf(row) for row in rows_to_verify}
    report = []
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for row, proof in zip(group, proofs):
            node_hash, siblings = current_leaves[row[0]], []
            for left, right in proof + subroot_proof:
                node_hash = sha256_hex(*left, node_hash, *right)
                siblings = [*siblings, *left, *right]
            digests = (plain_leaf(row), subroot, root, sha256_hex(*siblings), node_hash)
            report.append((row[0], *digests, node_hash == root))
    return sorted(report)


def make_corpus_rows(sizes: dict) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (i * 7919 % 10_007, source, "en", i, f"é {i}")
        for i, source in enumerate(sources)
    ]


def test_published_manifest_proves_and_verifies_sample_data(
    spark, sample_dir, output_dir
):
    rows = [
        tuple(map(row.get, LEAF_FIELDS)) for row in sample_rows(sample_dir, "documents")
    ]
    proofs = jobs.publish_manifest(spark, sample_dir, output_dir)
    assert proofs.filter(
        compute_root_from_proof("leaf", "proof") == proofs.root
    ).count() == len(rows)
    report = jobs.verify_documents(spark, sample_dir, output_dir)
    assert collect_sorted_rows(report) == build_reference_report(rows, rows)
    assert not uses_python_udf(report)


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(3, 2), TreeShape(2, 3)], ids=str
)
def test_only_tampered_rows_fail_verification_at_any_tree_height(
    spark, settings, shape
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sizes = {None: 2, "": 1, "Z": 3, "￿": 4, "😀": 9} | {
        f"s{n}": n for n in (8, 10, 27, 81, 82)
    }
    rows = make_corpus_rows(sizes | {"hot": 250})
    # Tamper with the text of every row whose doc_id is a multiple of 5.
    rows_to_verify = [(*row[:4], "altered") if row[0] % 5 == 0 else row for row in rows]
    manifest = MerkleManifest.build(table(spark, rows, CORPUS_SCHEMA), shape=shape)
    report = collect_sorted_rows(
        jobs.build_verification_report(
            manifest, table(spark, rows_to_verify, CORPUS_SCHEMA)
        )
    )
    assert report == build_reference_report(rows, rows_to_verify, shape.arity)
    assert all(verified == (doc_id % 5 > 0) for doc_id, *_, verified in report)


def test_builds_single_proof_from_checkpoints_at_every_second_level(spark, output_dir):
    rows = make_corpus_rows({"only": 250})
    MerkleManifest.build(table(spark, rows, CORPUS_SCHEMA), output_dir, TreeShape(3, 2))
    manifest = MerkleManifest.open(spark, output_dir)
    level_counts = manifest.release.read("merkle_checkpoints").groupBy("level").count()
    assert collect_sorted_rows(level_counts) == [(2, 28), (4, 4)]
    assert collect_sorted_rows(manifest.subroots()) == [("only", manifest.root)]

    doc_id, *_, proof_sha256, _, _ = build_reference_report(rows, rows)[-1]
    proofs = manifest.proofs(
        table(spark, [(doc_id,), (doc_id,), (-1,)], "doc_id bigint")
    )
    ((proof,),) = proofs.select(sibling_digests("proof")).collect()
    assert sha256_hex(*proof) == proof_sha256


def test_handles_edge_case_rows(spark):
    rows = [
        *[
            (None, "a", None, None, None),
            (1, "a", "en", 0, ""),
            (2, "a", "en", 0, None),
        ],
        *[(3, "a", "en", 1, "x"), (3, "a", "en", 1, "x"), (3, "a", "en", 1, "y")],
        (4, "a", "en", 9, text(1, 300_000)),
    ]
    sorted_leaves = sorted((row[0] or 0, plain_leaf(row)) for row in rows)
    manifest = MerkleManifest.build(table(spark, rows, CORPUS_SCHEMA))
    assert (
        manifest.root == build_reference_tree([leaf for _, leaf in sorted_leaves], 3)[0]
    )

    unknown_rows = [(3, "a", "en", 1, "z"), (5, "a", "en", 1, "x")]
    results = manifest.verify(
        table(spark, rows + unknown_rows, CORPUS_SCHEMA)
    ).toArrow()
    assert collect_sorted_rows(results, "doc_id", "verified") == [
        (1, True),
        (2, True),
        (3, False),
        *[(3, True)] * 3,
        (4, True),
        (5, False),
        (None, True),
    ]


def test_handles_single_document_and_empty_input(spark):
    (row,) = make_corpus_rows({"only": 1})
    single_df = table(spark, [row], CORPUS_SCHEMA)
    empty_df = table(spark, [], CORPUS_SCHEMA)
    leaf = plain_leaf(row)
    report = jobs.build_verification_report(MerkleManifest.build(single_df), single_df)
    assert collect_sorted_rows(report) == [
        (0, leaf, leaf, leaf, sha256_hex(), leaf, True)
    ]

    empty_manifest = MerkleManifest.build(empty_df)
    assert empty_manifest.root is None and empty_manifest.verify(empty_df).count() == 0
    assert collect_sorted_rows(
        empty_manifest.verify(single_df), "doc_id", "verified"
    ) == [(0, False)]


def test_tree_shape_rejects_invalid_arity():
    with pytest.raises(ValueError, match="arity"):
        TreeShape(arity=1)
