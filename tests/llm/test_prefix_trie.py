"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import table, text
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tractlens.llm import jobs, jobs_sql, prefix_trie
from tractlens.llm.list_digests import hash_sorted_ids
from tractlens.llm.prefix_trie import build_trie
from tractlens.sources.releases import current_release


def make_turns_df(spark, rows):
    return table(spark, rows, "conv_id bigint, turn bigint, role string, text string")


def hash_ids(ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force_trie(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, chat in chats.items():
        for depth in range(len(chat) + 1):
            ids_by_prefix[tuple(chat[:depth])].append(conv_id)
            if depth:
                children[tuple(chat[: depth - 1])].add(tuple(chat[:depth]))
    leaf_counts, saved_tokens, report = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        node_savings = (len(ids) - 1) * len(node[-1][1]) if node else 0
        saved_tokens[node] = node_savings + sum(
            saved_tokens[child] for child in child_nodes
        )
        parent = min(ids_by_prefix[node[:-1]]) if node else None
        terminal_ids_hash = hash_ids(
            conv_id for conv_id in ids if len(chats[conv_id]) == len(node)
        )
        counts = (len(ids), len(child_nodes), leaf_counts[node], saved_tokens[node])
        report.append((min(ids), len(node), parent, *counts, terminal_ids_hash))
    return sorted(report)


def test_sample_trie_matches_sql_and_is_published(spark, sample_dir, output_dir):
    report = jobs.conversation_prefixes(spark, sample_dir, output_dir)
    assert_same_rows(report, run_sql(jobs_sql.CONVERSATION_PREFIXES, sample_dir))
    nodes, ends = map(
        current_release(spark, output_dir).read, ("prefix_nodes", "prefix_ends")
    )
    assert ends.join(nodes, "node").count() == nodes.filter("depth = 0").first().n_convs


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_branches_across_block_boundaries_match_brute_force(
    spark, settings, monkeypatch, block_turns
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(prefix_trie, "_STRETCH_BLOCKS", 2)
    rng, chats = random.Random(block_turns), {500: []}
    messages = [("user", "yes"), ("user", "no😀"), ("assistant", "yes"), ("", "")]
    for conv_id in rng.sample(range(-20, 400), 200):
        base_chat = rng.choice(list(chats.values()))
        prefix_length = rng.choice([len(base_chat), rng.randint(0, len(base_chat))])
        chats[conv_id] = base_chat[:prefix_length] + rng.choices(
            messages, k=rng.choice([0, 1, 2, 8, 17])
        )
    rows = [
        (chat_id, 5 * i, *message)
        for chat_id, chat in chats.items()
        for i, message in enumerate(chat)
    ]
    conv_ids_df = table(spark, zip(chats), "conv_id bigint")
    trie = build_trie(make_turns_df(spark, rows), conv_ids_df, block_turns=block_turns)
    assert collect_sorted_rows(jobs.build_prefix_report(trie)) == brute_force_trie(
        chats
    )


def test_handles_edge_case_rows(spark):
    long_text = text(1, 200_000)
    rows = [
        *[
            (1, 0, "user", "b"),
            (1, None, None, None),
            (1, 0, "user", "a"),
            (1, 0, "system", "z"),
        ],
        *[
            (2, 7, "", ""),
            (2, 8, "system", "z"),
            (2, 8, "system", "z"),
            (None, 0, "user", "lost"),
        ],
        *[
            (3, 0, "user", long_text),
            (4, 0, "user", long_text),
            (5, 0, "user", long_text + "."),
        ],
        *[(6, 0, "a:b", "c"), (7, 0, "a", "b:c")],
    ]
    chats = {
        1: [("", ""), ("system", "z"), ("user", "a"), ("user", "b")],
        2: [("", ""), ("system", "z"), ("system", "z")],
        **{row[0]: [row[2:]] for row in rows[8:]},
    }
    assert collect_sorted_rows(
        jobs.build_prefix_report(build_trie(make_turns_df(spark, rows)))
    ) == brute_force_trie(chats)


def test_handles_empty_input(spark):
    assert jobs.build_prefix_report(build_trie(make_turns_df(spark, []))).count() == 0


def test_supports_custom_token_count_expression(spark):
    turns = make_turns_df(
        spark, [(conv_id, 0, "user", "three short words") for conv_id in range(5)]
    )
    trie = build_trie(turns, tokens=F.size(F.split("text", " ")))
    assert collect_sorted_rows(trie.nodes, "depth", "n_ends", "saved_tokens") == [
        (0, 0, 12),
        (1, 5, 12),
    ]


def test_chunked_id_hashing_matches_reference(spark):
    groups = {"hot": range(-50, 950), "edge": range(65), "full": range(64), "one": [7]}
    ids_df = table(
        spark, [(k, i) for k, ids in groups.items() for i in ids], "k string, no bigint"
    )
    actual = dict(collect_sorted_rows(hash_sorted_ids(ids_df, "k", "no", chunk_ids=64)))
    assert actual == {name: hash_ids(ids) for name, ids in groups.items()}
