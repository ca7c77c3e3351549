"""Trie of shared conversation prefixes, aggregated with ``ROLLUP``.

A turn's id is a 128-bit hash of its position, role and text. Each conversation is split into blocks
of a few turns, with one row per block and one column per position. A rollup over these columns
aggregates all prefixes at once, and ``grouping_id`` gives their depth. Each later block is keyed by
the last node of the previous block. A node's id is the XOR of its turn ids, so this key can be
computed up front and all blocks go through one aggregation, regardless of conversation length.

Subtree totals need a second rollup. Each node is attributed to its member with the lowest id, so a
subtree's total is the sum of what is attributed to its members at its depth or deeper.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlens.llm.bloom import with_bloom_flag
from tractlens.llm.runtime import store
from tractlens.llm.texts import text_key, text_or_empty
from tractlens.operators.joins import lookup_join
from tractlens.operators.keys import positions_within

BLOCK_TURNS = 8

# Maximum number of blocks of a conversation in one window partition.
_STRETCH_BLOCKS = 1024

_HALVES = ("high", "low")
_BLOCK_KEY = ["conv_id", "block"]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    A ``node`` is a distinct prefix of ``depth`` turns, and its members are the conversations that
    start with that prefix. Each node has a ``parent`` and the following columns:

    - ``conv_id`` and ``parent_conv_id``: the lowest member id of the node and of its parent;
    - ``n_convs``, ``n_ends``, ``n_children``: counts of members, members ending here, and children;
    - ``tokens``: the size of its last turn;
    - ``n_leaves``: the number of leaves in its subtree, which includes the node itself;
    - ``saved_tokens``: tokens saved by storing each subtree node once instead of once per member.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(conversations: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``position``, ``role`` and ``text``, numbered as in :func:`build_trie`."""
    numbered = positions_within(
        _select_valid_turns(conversations), ["conv_id"], ["turn", "role", "text"]
    )
    return store(numbered.select("conv_id", "position", "role", "text"))


def build_trie(
    conversations: DataFrame,
    extra_conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    block_turns: int = BLOCK_TURNS,
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``extra_conv_ids`` can supply additional ``conv_id``s, which have no turns and end at the root.
    ``tokens`` computes a turn's size from its ``role`` and ``text``, and defaults to the text
    length in code points.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. Every row
    counts as a turn, including duplicates. A null role or text is treated as empty, and texts are
    compared in full regardless of length. Rows with a null ``conv_id`` are dropped. With no
    conversations the trie has no nodes, not even a root. Other columns are ignored regardless of
    name.
    """
    turns = _assign_turn_ids(
        _select_valid_turns(conversations),
        F.length("text") if tokens is None else tokens,
    )
    blocks = _build_blocks(turns, extra_conv_ids, block_turns)
    nodes = store(_count_members(blocks, block_turns))

    subtrees = _sum_subtrees(
        _with_leaves_and_savings(blocks, nodes, block_turns), block_turns
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    stats = (
        nodes.hint("merge")
        .join(subtrees, "node")
        .join(children.hint("merge"), "node", "left")
    )
    # A parent's lowest conv_id can differ only if it has multiple members, so look up only those.
    shared = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    counts = nodes.selectExpr("node AS parent", "n_convs AS count")
    parent_conv_id = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    trie_nodes = lookup_join(stats, shared, ["parent"], counts=counts).select(
        *nodes.columns,
        parent_conv_id.alias("parent_conv_id"),
        F.zeroifnull("n_children").alias("n_children"),
        "n_leaves",
        "saved_tokens",
    )
    last_node = _node_id_after(F.lit(block_turns), block_turns).alias("node")
    return PrefixTrie(
        store(trie_nodes), blocks.filter("is_last").select("conv_id", last_node)
    )


def _select_valid_turns(conversations: DataFrame) -> DataFrame:
    conv_id = F.col("conv_id").cast("bigint")
    turns = conversations.select(
        conv_id, "turn", text_or_empty("role"), text_or_empty()
    )
    return turns.filter("conv_id IS NOT NULL")


def _assign_turn_ids(turns: DataFrame, tokens: Column) -> DataFrame:
    """Compute each turn's ``position``, ``id`` and ``tokens``, shuffling text only to break ties."""
    keyed = turns.withColumn("slot", F.struct("conv_id", "turn"))
    duplicate_keys = keyed.groupBy("slot").count().filter("count > 1")
    flagged = with_bloom_flag(keyed, duplicate_keys, "slot", "tie")
    hashed = flagged.withColumn(
        "said", F.concat_ws(":", F.length("role"), "role", "text")
    ).select(
        "conv_id",
        "turn",
        F.when(F.col("tie"), F.struct("role", "text")).alias("tiebreak"),
        text_key("said"),
        F.zeroifnull(tokens.cast("bigint")).alias("tokens"),
    )
    halves = (
        F.xxhash64(F.lit(half), "position", "text_key").alias(half) for half in _HALVES
    )
    return positions_within(store(hashed), ["conv_id"], ["turn", "tiebreak"]).select(
        "conv_id", "position", "group_size", F.struct(*halves).alias("id"), "tokens"
    )


def _build_blocks(
    turns: DataFrame, extra_conv_ids: DataFrame | None, width: int
) -> DataFrame:
    """Pivot turns into blocks with turn columns, ``tokens`` and the preceding node (``anchor``)."""
    block_offset = F.col("position") % width

    def value_at(i: int, column: str) -> Column:
        return F.max(F.when(block_offset == i, F.col(column)))

    def turn_id(i: int) -> Column:
        halves = (value_at(i, f"id.{half}").alias(half) for half in _HALVES)
        return F.when(F.count("*") > i, F.struct(*halves))

    blocks = turns.groupBy("conv_id", F.expr(f"position div {width} AS block")).agg(
        *(turn_id(i).alias(name) for i, name in enumerate(_turn_columns(width))),
        F.array(*(F.zeroifnull(value_at(i, "tokens")) for i in range(width))).alias(
            "tokens"
        ),
        (F.max("position") == F.max("group_size") - 1).alias("is_last"),
        (F.max("group_size") > width * _STRETCH_BLOCKS).alias("is_long"),
        *(F.bit_xor(f"id.{half}").alias(half) for half in _HALVES),
    )
    blocks = store(blocks)
    if extra_conv_ids is not None:
        ids = extra_conv_ids.select(F.col("conv_id").cast("bigint")).dropna().distinct()
        empty_convs = ids.join(blocks.filter("block = 0"), "conv_id", "left_anti")
        empty_blocks = empty_convs.selectExpr(
            "*", "0L AS block", "true AS is_last", "false AS is_long"
        )
        blocks = blocks.unionByName(empty_blocks, allowMissingColumns=True)
    with_prefix_xor = _accumulate_preceding_blocks(blocks, F.bit_xor, _HALVES, F.asc)
    return store(
        with_prefix_xor.withColumn("anchor", F.struct(*_HALVES)).drop(*_HALVES)
    )


def _accumulate_preceding_blocks(
    blocks: DataFrame,
    agg_func: Callable[[str], Column],
    names: Sequence[str],
    sort_order: Callable[[str], Column],
) -> DataFrame:
    """Replace each named column with ``agg_func`` over the preceding blocks in ``sort_order``.

    Long conversations are processed in chunks. Each chunk starts with a carry-over row that holds
    the aggregate of all preceding chunks.
    """

    def agg_preceding(order_by: list[Column], *partition_by: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: F.zeroifnull(agg_func(name).over(preceding)) for name in names}

    chunked = blocks.withColumn("stretch", F.expr(f"block div {_STRETCH_BLOCKS}"))
    carry_rows = (
        chunked.filter("is_long")
        .groupBy("conv_id", "stretch")
        .agg(*(agg_func(name).alias(name) for name in names))
        .withColumns(agg_preceding([sort_order("stretch")], "conv_id"))
    )
    return (
        chunked.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            agg_preceding(
                [F.isnotnull("block"), sort_order("block")], "conv_id", "stretch"
            )
        )
        .filter("block IS NOT NULL")
        .drop("stretch")
    )


def _turn_columns(width: int) -> list[str]:
    return [f"turn_{i}" for i in range(1, width + 1)]


def _node_id_after(steps: Column, width: int) -> Column:
    """Return the id of the node reached after the first ``steps`` turns of a block."""

    def xor_turn_ids(half: str) -> Column:
        turn_hashes = (
            F.zeroifnull(F.when(steps > i, F.col(name)[half]))
            for i, name in enumerate(_turn_columns(width))
        )
        return reduce(Column.bitwiseXOR, turn_hashes, F.col("anchor")[half]).alias(half)

    return F.struct(*map(xor_turn_ids, _HALVES))


def _roll_up(blocks: DataFrame, width: int, *measures: str) -> DataFrame:
    """Aggregate the measures per ``node``, with ``steps`` giving its depth within the block."""
    turn_cols = ", ".join(_turn_columns(width))
    prefixes = blocks.sparkSession.sql(
        f"""
        SELECT block, anchor, {turn_cols}, {width} - bit_count(grouping_id()) AS steps,
               {", ".join(measures)}
        FROM {{blocks}}
        GROUP BY block, anchor, ROLLUP({turn_cols})""",
        blocks=blocks,
    )
    # A block's empty prefix duplicates the last node of the previous block, and a null turn is past
    # the end of the conversation, so drop both.
    is_node = (
        f"if(steps = 0, block = 0, get(array({turn_cols}), steps - 1) IS NOT NULL)"
    )
    return prefixes.filter(is_node).withColumn(
        "node", _node_id_after(F.col("steps"), width)
    )


def _count_members(blocks: DataFrame, width: int) -> DataFrame:
    n_turns = F.size(F.array_compact(F.array(*_turn_columns(width))))
    end_counts = ", ".join(
        f"count_if(ends_after = {steps})" for steps in range(width + 1)
    )
    token_counts = ", ".join(f"min(tokens[{i}])" for i in range(width))
    rollup = _roll_up(
        blocks.withColumn("ends_after", F.when(F.col("is_last"), n_turns)),
        width,
        "min(conv_id) AS conv_id",
        "count(*) AS n_convs",
        f"array({end_counts}) AS endings",
        f"array(0L, {token_counts}) AS sizes",
    )
    steps = F.col("steps")
    return rollup.select(
        "node",
        F.when(steps > 0, _node_id_after(steps - 1, width)).alias("parent"),
        (F.col("block") * width + steps).alias("depth"),
        "conv_id",
        "n_convs",
        F.get("endings", steps).alias("n_ends"),
        F.get("sizes", steps).alias("tokens"),
    )


def _with_leaves_and_savings(
    blocks: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    """Add the leaf counts and token savings of the nodes attributed to each block's conversation.

    ``own_leaves`` and ``saved_from`` (the savings from each step onward) cover the block itself.
    ``leaves`` and ``saved`` cover all subsequent blocks.
    """
    block_nodes = nodes.withColumn(
        "block", F.expr(f"greatest(depth - 1, 0) div {width}")
    )
    steps = F.col("depth") - F.col("block") * width
    saved_tokens = (F.col("n_convs") - 1) * F.col("tokens")
    saved_from = (F.sum(F.when(steps >= i, saved_tokens)) for i in range(width + 1))
    block_stats = block_nodes.groupBy(_BLOCK_KEY).agg(
        F.array(*saved_from).alias("saved_from"),
        F.count_if(F.col("n_ends") == F.col("n_convs")).alias("own_leaves"),
    )
    totals = blocks.join(block_stats.hint("merge"), _BLOCK_KEY, "left").selectExpr(
        "*", "own_leaves AS leaves", "saved_from[0] AS saved"
    )
    return _accumulate_preceding_blocks(totals, F.sum, ("leaves", "saved"), F.desc)


def _sum_subtrees(block_totals: DataFrame, width: int) -> DataFrame:
    savings = ", ".join(f"sum(saved_from[{steps}])" for steps in range(width + 1))
    rollup = _roll_up(
        block_totals,
        width,
        "sum(zeroifnull(own_leaves) + leaves) AS n_leaves",
        "sum(saved) AS saved_later",
        f"array({savings}) AS savings",
    )
    return rollup.selectExpr(
        "node", "n_leaves", "zeroifnull(savings[steps]) + saved_later AS saved_tokens"
    )
