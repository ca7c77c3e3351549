"""Build a page's element tree with per-node statistics on static (template) and varying prose."""

from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from tractlens.llm.html_tokens import (
    CONTAINER_ROLES,
    HEADING_ROLES,
    BoilerplateLevel,
    TokenizedPage,
    TokenRole,
)

# Multipliers used to score an element as the article, for template text, text in repeated
# containers, text in a non-repeated ``article`` or ``main``, and text at each boilerplate level.
_FIXED_WEIGHT = 1 / 8
_RECORD_WEIGHT = 1 / 4
_DECLARED_WEIGHT = 8
_BOILERPLATE_WEIGHTS = {
    BoilerplateLevel.HINTED: 1 / 2,
    BoilerplateLevel.HEADER: 1 / 16,
    BoilerplateLevel.NAMED: 1 / 16,
}


@dataclass(slots=True, eq=False)
class Node:
    """An element or text block spanning token positions ``at`` through ``end``.

    Prose is text outside links, headings and descendants named as boilerplate. ``bare`` counts the
    prose characters directly inside a container, and ``recorded`` those in repeated containers.
    ``is_chapter`` is set if the node contains a heading, table, code listing or figure, which
    distinguishes article sections from replies and notices. ``paragraphs`` counts prose blocks,
    and ``links`` counts blocks that are mostly links.
    """

    at: int
    end: int
    token: int
    role: int
    mark: int
    parent: "Node | None" = None
    container: "Node | None" = None
    children: list["Node"] = field(default_factory=list)
    factor: float = 1
    repeats: bool = False
    starts_run: bool = True
    in_heading: bool = False
    is_chapter: bool = False
    varies: bool = False
    weight: float = 0
    own_weight: float = 0
    varying: int = 0
    fixed: int = 0
    paragraphs: int = 0
    links: int = 0
    bare: int = 0
    recorded: int = 0

    @property
    def is_text(self) -> bool:
        """Whether this node is a text block."""
        return self.role < TokenRole.END

    def holds(self, other: "Node") -> bool:
        """Return whether ``other`` is this node or one of its descendants."""
        return self.at <= other.at <= self.end

    def lineage(self, stop_at: "Node | None" = None) -> Iterator["Node"]:
        """Yield this node and its ancestors, innermost first, up to but excluding ``stop_at``."""
        node = self
        while node is not stop_at:
            yield node
            node = node.parent


class Sums(NamedTuple):
    """Statistics for elements sharing a token, aggregated over one page or all pages of a host.

    A run is a sequence of these elements in the same container with no prose between them.
    """

    pages: int
    instances: int
    runs: int
    page_weight: int
    weight: int
    own_weight: int
    varying: int
    fixed: int
    paragraphs: int
    bare: int
    recorded: int

    @classmethod
    def of(cls, nodes: list[Node], root: Node) -> "Sums":
        """Aggregate the statistics of elements that share a token on a single page."""
        totals = (
            round(sum(getattr(node, name) for node in nodes))
            for name in cls._fields[4:]
        )
        runs = sum(node.starts_run for node in nodes)
        return cls(1, len(nodes), runs, round(root.weight), *totals)

    @property
    def prose(self) -> int:
        """Total number of prose characters."""
        return self.varying + self.fixed


def build_outline(page: TokenizedPage, template_tokens: Container[int]) -> list[Node]:
    """Return the page's nodes in document order, root first, skipping declared boilerplate."""
    tokens, roles, levels, sizes, _ = page
    nodes = [Node(0, sizes[0], tokens[0], roles[0], levels[0])]
    parent = nodes[0]
    token_counts = Counter(tokens)
    last_closed = {}
    prose_chars = 0
    pos = 1
    while pos < nodes[0].end:
        if roles[pos] == TokenRole.END:
            last_closed[parent.token] = (parent.container, prose_chars)
            _accumulate_into_parent(parent)
            parent = parent.parent
        elif levels[pos] == BoilerplateLevel.DECLARED:
            pos += sizes[pos]
        else:
            nodes.append(node := _create_child_node(parent, page, pos))
            if node.is_text:
                _measure_text(node, sizes[pos], node.token not in template_tokens)
                prose_chars += node.varying + node.fixed
            else:
                node.starts_run = last_closed.get(node.token) != (
                    node.container,
                    prose_chars,
                )
                _apply_element_weight(node, token_counts)
                parent = node
        pos += 1
    return nodes


def compute_container_sums(nodes: list[Node]) -> dict[int, Sums]:
    """Aggregate statistics for the page's root and containers, keyed by token."""
    nodes_by_token = group_by_token(
        node for node in nodes if node.role in CONTAINER_ROLES or not node.parent
    )
    return {token: Sums.of(group, nodes[0]) for token, group in nodes_by_token.items()}


def group_by_token(nodes: Iterable[Node]) -> dict[int, list[Node]]:
    """Group nodes by token, preserving their order."""
    nodes_by_token = defaultdict(list)
    for node in nodes:
        nodes_by_token[node.token].append(node)
    return nodes_by_token


def _create_child_node(parent: Node, page: TokenizedPage, pos: int) -> Node:
    role = page.roles[pos]
    container = parent if parent.role in CONTAINER_ROLES else parent.container or parent
    end = pos if role < TokenRole.END else pos + page.sizes[pos]
    node = Node(pos, end, page.tokens[pos], role, page.marks[pos], parent, container)
    node.factor, node.in_heading = (
        parent.factor,
        parent.in_heading or role in HEADING_ROLES,
    )
    parent.children.append(node)
    return node


def _apply_element_weight(node: Node, token_counts: Counter) -> None:
    node.is_chapter = node.role in HEADING_ROLES or node.role == TokenRole.EXHIBIT
    is_repeated = token_counts[node.token] > token_counts[node.container.token]
    node.repeats = is_repeated and node.role in CONTAINER_ROLES
    node.factor *= _BOILERPLATE_WEIGHTS.get(node.mark, 1)
    if node.repeats:
        node.factor *= _RECORD_WEIGHT
    elif node.role >= TokenRole.MAIN and token_counts[node.token] == 1:
        node.factor *= _DECLARED_WEIGHT


def _measure_text(node: Node, char_count: int, varies: bool) -> None:
    node.varies, node.links = varies, int(node.role == TokenRole.LINKS)
    if node.role == TokenRole.PROSE:
        node.weight = char_count * node.factor * (1 if varies else _FIXED_WEIGHT)
        if not node.in_heading:
            node.varying, node.fixed = (char_count, 0) if varies else (0, char_count)
            node.paragraphs, node.bare = 1, (
                char_count if node.parent is node.container else 0
            )
            node.container.own_weight += node.weight
    _accumulate_into_parent(node)


def _accumulate_into_parent(node: Node) -> None:
    parent = node.parent
    parent.weight += node.weight
    if node.repeats and not node.is_chapter and node.role != TokenRole.CELL:
        node.recorded = node.varying + node.fixed
    if node.mark < BoilerplateLevel.NAMED:
        parent.is_chapter |= node.is_chapter
        parent.varies |= node.varies
        parent.varying += node.varying
        parent.fixed += node.fixed
        parent.paragraphs += node.paragraphs
        parent.links += node.links
        parent.bare += node.bare
        parent.recorded += node.recorded
