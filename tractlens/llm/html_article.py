"""Extract a page's article using element statistics from its host's template.

1. The core is the innermost container with most of the host's prose, where text that varies across
   pages is weighted highest. Its class and id are not decisive, so the template can override them.
2. The frame is the article boundary: the ``article`` or ``main`` element enclosing the core. If
   there is none, the article spans the core, its headline and any similarly structured siblings.
3. Text within the frame is kept regardless of how often it repeats. The extractor removes elements
   named as boilerplate, static template menus and boxes, and repeated records after the article
   body (reader comments and teasers for other pages).
"""

import re
from bisect import bisect_left
from collections.abc import Container, Mapping
from itertools import accumulate

from tractlens.llm.html_outline import (
    Node,
    Sums,
    group_by_token,
    compute_container_sums,
    build_outline,
)
from tractlens.llm.html_tokens import (
    CONTAINER_ROLES,
    BoilerplateLevel,
    TokenizedPage,
    TokenRole,
)

# Upper bound on the average reply length, as a fraction of the article's prose length.
_REPLY_SHARE = 3 / 4

# Length threshold that separates a byline (author and date) from an article body.
_BYLINE_CHARS = 100

# Patterns for a comment section's heading and the reply link under each comment. A bare "Comments"
# can also be an article section heading, so it only counts when it is part of the template.
_REPLIES_HEADING = re.compile(
    r"(\d+|one|readers?'?|user) (comments?|repl(y|ies)|responses?)( (on|to) \W.*)?:?"
    r"|(comments|replies|responses) ?\(\d+\)|(?P<bare>comments|replies):?",
    re.IGNORECASE,
)
_REPLY_LINK_PATTERN = re.compile(r"\breply\W*$", re.IGNORECASE)


def find_article_blocks(
    page: TokenizedPage, template_tokens: Container[int], host_sums: Mapping[int, Sums]
) -> set[int]:
    """Return the token positions of the text blocks in a page's article.

    ``template_tokens`` contains the tokens of the page's valid equivalence classes. ``host_sums``
    contains container statistics aggregated over all of the host's pages. Falls back to page-level
    statistics where host-level data is missing.
    """
    return {
        block.at
        for block in _ArticleExtractor(
            build_outline(page, template_tokens), page.texts, host_sums
        ).blocks()
    }


class _ArticleExtractor:
    def __init__(
        self, nodes: list[Node], texts: list[str | None], host_sums: Mapping[int, Sums]
    ):
        self._nodes = nodes
        self._root = nodes[0]
        self._wording = texts
        self._host = host_sums
        self._own = compute_container_sums(nodes)
        self._headlines = [node for node in nodes if self._is_headline(node)]
        self._core = self._elect_core()
        if self._may_be_small_print(self._core):
            self._core = self._titled_story() or self._core
        core_lineage = list(self._core.lineage())
        frame_candidate = max(core_lineage, key=lambda node: node.role)
        self._frame = (
            frame_candidate if frame_candidate.role >= TokenRole.MAIN else self._core
        )
        self._around = set(core_lineage)
        preceding_headlines = [
            node for node in self._headlines if node.at < self._frame.at
        ]
        self._headline = next(
            filter(self._frame.holds, self._headlines),
            (preceding_headlines or [None])[-1],
        )

    def blocks(self) -> list[Node]:
        """Return the article's text blocks."""
        if self._frame.role >= TokenRole.MAIN:
            body_blocks = self._story_in(self._frame)
            return [*self._outer_headline(body_blocks), *body_blocks]
        if self._frame is self._root:
            return self._with_opening(self._trimmed(self._story_in(self._root)))
        return self._with_opening(
            [block for part in self._parts() for block in self._story_in(part)]
        )

    def _sums(self, node: Node) -> Sums:
        precomputed = self._host.get(node.token) or self._own.get(node.token)
        return precomputed or Sums.of([node], self._root)

    def _is_headline(self, node: Node) -> bool:
        """Check for a headline. An ``h1`` in a header is the site name unless it is known to vary."""
        if node.role != TokenRole.HEADLINE or not node.children:
            return False
        level = max(ancestor.mark for ancestor in node.lineage())
        return (
            level < BoilerplateLevel.HEADER
            or level == BoilerplateLevel.HEADER
            and bool(self._host)
            and node.varies
        )

    def _elect_core(self) -> Node:
        def is_outside_boilerplate(node: Node, stop_at: Node | None = None) -> bool:
            return all(
                ancestor.mark < BoilerplateLevel.NAMED
                for ancestor in node.lineage(stop_at)
            )

        containers = [node for node in self._nodes if node.role in CONTAINER_ROLES]
        unique_containers = [
            node for node in containers if self._own[node.token].instances == 1
        ]
        semantic_containers = [
            node
            for node in unique_containers
            if node.role >= TokenRole.MAIN and is_outside_boilerplate(node)
        ]
        headline_containers = (
            node
            for node in semantic_containers
            if any(map(node.holds, self._headlines))
        )
        core = max(headline_containers, key=lambda node: node.role, default=self._root)
        for node in containers:
            if node is core or not core.holds(node) or not self._holds_most(node):
                continue
            is_mostly_own_text = (
                2 * self._sums(core).own_weight > self._sums(core).weight
            )
            if core.role == TokenRole.ARTICLE or is_mostly_own_text and core.own_weight:
                break
            in_repeated_section = any(
                ancestor.repeats and ancestor.is_chapter
                for ancestor in node.parent.lineage(core)
            )
            overrides_boilerplate = (
                node.token in self._host and node.varies and not semantic_containers
            )
            if not in_repeated_section and (
                overrides_boilerplate or is_outside_boilerplate(node, core)
            ):
                core = node
        return core

    def _may_be_small_print(self, core: Node) -> bool:
        """Return whether the core is mostly static text that is not mixed with varying paragraphs."""
        is_revision = core is not self._root and core.varies and core.own_weight > 0
        return core.fixed > core.varying and not is_revision

    def _titled_story(self) -> Node | None:
        """Find a container whose headline and prose both vary, regardless of static text length."""
        for node in (
            headline.container for headline in self._headlines if headline.varies
        ):
            sums = self._host.get(node.token)
            if node.holds(self._core) or not sums or sums.instances > sums.pages:
                continue
            if sums.varying > max(
                _BYLINE_CHARS * sums.pages, self._sums(self._root).varying / 2
            ):
                return node
        return None

    def _outer_headline(self, body_blocks: list[Node]) -> list[Node]:
        """Return the headline preceding the frame if the body does not start with a heading."""
        headline = self._headline
        if (
            not (body_blocks and headline)
            or self._frame.holds(headline)
            or body_blocks[0].in_heading
        ):
            return []
        in_main = any(
            node.role == TokenRole.MAIN and node.holds(headline)
            for node in self._around
        )
        if not (headline.varies and (in_main or self._host)):
            return []
        return [node for node in self._nodes if node.is_text and headline.holds(node)]

    def _holds_most(self, node: Node) -> bool:
        if self._own[node.token].instances > 1:
            return (
                node.role == TokenRole.ARTICLE and 2 * node.weight > self._root.weight
            )
        return 2 * self._sums(node).weight > self._sums(node).page_weight

    def _parts(self) -> list[Node]:
        """Return the core and any siblings that continue the article."""
        wrapper, start = self._core, self._headline.at if self._headline else 0
        while (
            wrapper.parent is not self._root
            and wrapper.parent.paragraphs == wrapper.paragraphs
        ):
            wrapper = wrapper.parent

        def is_continuation(node: Node) -> bool:
            sums = self._sums(node)
            is_intro = (
                bool(self._headline) and node.at < wrapper.at and node.paragraphs > 1
            )
            is_page_content = sums.varying > sums.fixed or is_intro
            return (
                node.end > start
                and node.mark < BoilerplateLevel.HEADER
                and is_page_content
                and self._is_alike(sums)
            )

        siblings = (
            node
            for node in wrapper.parent.children
            if node is wrapper or is_continuation(node)
        )
        return [self._core if node is wrapper else node for node in siblings]

    def _is_alike(self, sums: Sums) -> bool:
        """Return whether the prose resembles the core's in markup and paragraph length.

        Prose that consists mostly of repeated records never matches.
        """
        core_sums = self._sums(self._core)
        has_similar_markup = (2 * sums.bare > sums.prose) == (
            2 * core_sums.bare > core_sums.prose
        )
        has_comparable_length = (
            2 * sums.prose * core_sums.paragraphs >= core_sums.prose * sums.paragraphs
        )
        return (
            2 * sums.recorded < sums.prose
            and has_similar_markup
            and has_comparable_length
        )

    def _story_in(self, subtree: Node) -> list[Node]:
        content_nodes, stack = [], [subtree]
        while stack:
            node = stack.pop()
            if node in self._around or not self._is_furniture(node):
                content_nodes.append(node)
                stack += reversed(node.children)
        return self._without_replies(content_nodes)

    def _is_furniture(self, node: Node) -> bool:
        if node.mark == BoilerplateLevel.HEADER:
            return self._frame is self._root or not node.is_chapter
        if node.mark == BoilerplateLevel.HINTED:
            return not self._reads_as_story(node)
        if node.mark == BoilerplateLevel.NAMED or self._is_menu(node):
            return True
        is_plain_box = (
            node.role == TokenRole.BOX
            and node.mark == BoilerplateLevel.NONE
            and not node.is_chapter
        )
        lacks_content = not node.paragraphs and self._frame.role != TokenRole.ARTICLE
        return is_plain_box and (lacks_content or self._is_notice(node))

    def _is_menu(self, node: Node) -> bool:
        """Return whether a link-only element precedes the headline or is static across articles.

        A list inside an ``article`` is treated as content unless it is wrapped in its own box.
        """
        is_list = node.role == TokenRole.LIST and self._frame.role != TokenRole.ARTICLE
        if (
            node.paragraphs
            or node.links < 2
            or not (is_list or node.role == TokenRole.BOX)
        ):
            return False
        if is_list and self._headline and node.end < self._headline.at:
            return True
        return not node.varies and self._frame.varying > self._frame.fixed

    def _reads_as_story(self, node: Node) -> bool:
        """Return whether an element is article content despite a name that suggests boilerplate."""
        if node.role != TokenRole.BOX:
            return node.is_chapter or node.paragraphs > 0
        sums, frame = self._sums(node), self._frame
        is_section = node.is_chapter and 2 * sums.recorded < sums.prose
        return (node.varies or frame.fixed > frame.varying) and (
            is_section or self._is_alike(sums)
        )

    def _is_notice(self, node: Node) -> bool:
        """Return whether a box is static across distinct articles, as opposed to revisions of one."""
        sums = self._sums(node)
        frame_sums = self._sums(self._frame)
        headline = self._headline
        if node.varies or sums.varying and self._frame is not self._root:
            return False
        article_chars = (
            frame_sums.varying / frame_sums.pages
            if sums.pages == frame_sums.pages
            else self._frame.varying
        )
        if headline and self._frame.holds(headline):
            return headline.varies and (
                node.fixed < article_chars
                or node.bare == node.fixed
                and article_chars > 0
            )
        return node.fixed < article_chars

    def _without_replies(self, content_nodes: list[Node]) -> list[Node]:
        """Return the text blocks, dropping trailing replies and teasers along with their headings."""
        blocks = [node for node in content_nodes if node.is_text]
        positions = [block.at for block in blocks]
        cumulative_chars = [
            0,
            *accumulate(block.varying + block.fixed for block in blocks),
        ]
        cumulative_cues = [0, *accumulate(map(self._is_cue, blocks))]
        candidates = (
            node
            for node in content_nodes
            if node.role >= TokenRole.BOX or node.role == TokenRole.ITEM
        )
        cutoff = len(blocks)
        for records in reversed(
            group_by_token(
                candidate for candidate in candidates if candidate not in self._around
            ).values()
        ):
            start = bisect_left(positions, records[0].at)
            end = bisect_left(positions, records[-1].end)
            sums = self._sums(records[0])
            follows_article = start < cutoff and cumulative_chars[start] > 0
            if (
                not follows_article
                or cumulative_chars[cutoff] - cumulative_chars[end]
                >= sums.prose / sums.instances
            ):
                continue
            is_repeated = (
                sums.instances > sums.pages or records[0].role == TokenRole.ITEM
            )
            all_have_cues = is_repeated and cumulative_cues[
                min(end, cutoff)
            ] - cumulative_cues[start] >= len(records)
            if (
                all_have_cues
                or self._heads_replies(blocks[start - 1])
                or self._are_replies(records)
            ):
                cutoff = start
                while blocks[cutoff - 1].in_heading:
                    cutoff -= 1
        return blocks[:cutoff]

    def _are_replies(self, records: list[Node]) -> bool:
        """Return whether the records are structured like replies.

        A list at the end of an article has the same structure, so plain list items are excluded.
        """
        parent = records[0].parent
        if (
            records[0].role == TokenRole.ITEM
            or parent.role == TokenRole.ITEM
            and parent.paragraphs == 1
        ):
            return False
        sums = self._sums(records[0])
        frame_sums = self._sums(self._frame)
        avg_record_chars = sums.prose / sums.instances
        if records[0].role == self._frame.role == TokenRole.ARTICLE:
            return True
        is_mostly_contiguous = sums.instances - sums.runs > 4 * (sums.runs - sums.pages)
        is_content = any(
            node.is_chapter or node.mark == BoilerplateLevel.STORY for node in records
        )
        avg_article_chars = (frame_sums.prose - sums.prose) / frame_sums.pages
        return (
            is_mostly_contiguous
            and not is_content
            and avg_record_chars < _REPLY_SHARE * avg_article_chars
        )

    def _heads_replies(self, block: Node) -> bool:
        heading_match = block.in_heading and _REPLIES_HEADING.fullmatch(
            self._wording[block.at]
        )
        is_template_text = not block.varies and self._frame.varying > self._frame.fixed
        return bool(heading_match) and (is_template_text or not heading_match["bare"])

    def _is_cue(self, block: Node) -> bool:
        """Return whether a block is a comment's reply link or a teaser's linked heading.

        Teasers must be outside the core and have less prose in total than the core.
        """
        if block.role != TokenRole.LINKS:
            return False
        if not block.in_heading:
            return bool(_REPLY_LINK_PATTERN.search(self._wording[block.at]))
        is_outside_core = (
            self._frame.role != TokenRole.ARTICLE and not self._core.holds(block)
        )
        return (
            is_outside_core
            and self._sums(block.container).prose < self._sums(self._core).prose
        )

    def _trimmed(self, blocks: list[Node]) -> list[Node]:
        """Trim leading and trailing template text when no element bounds the article."""
        blocks = [block for block in blocks if block.role == TokenRole.PROSE]
        start = self._headline.at if self._headline else 0
        blocks = [block for block in blocks if block.varies or block.at > start]
        if _is_mostly_template_text(blocks):
            return blocks
        varying_indices = [i for i, block in enumerate(blocks) if block.varies]
        first_index = (
            0 if self._headline and self._headline.varies else varying_indices[0]
        )
        return blocks[first_index : varying_indices[-1] + 1]

    def _with_opening(self, blocks: list[Node]) -> list[Node]:
        """Prepend the preceding headline and any varying prose between it and the blocks.

        A static headline is treated as the site name unless the pages are duplicates of one article.
        """
        if not blocks:
            return blocks
        preceding_blocks = [
            node for node in self._nodes if node.is_text and node.at < blocks[0].at
        ]
        if self._headline:
            preceding_blocks = [
                block for block in preceding_blocks if block.at > self._headline.at
            ]
        else:
            preceding_blocks = [
                block for block in preceding_blocks[-1:] if block.in_heading
            ]
        is_duplicate = _is_mostly_template_text(blocks)

        def is_intro_block(block: Node) -> bool:
            if self._headline and self._headline.holds(block):
                return block.varies or is_duplicate
            levels = (
                ancestor.mark
                for ancestor in block.lineage()
                if ancestor not in self._around
            )
            return (
                block.role == TokenRole.PROSE
                and block.varies
                and max(levels) < BoilerplateLevel.HINTED
            )

        return [*filter(is_intro_block, preceding_blocks), *blocks]


def _is_mostly_template_text(blocks: list[Node]) -> bool:
    return sum(block.fixed - block.varying for block in blocks) >= 0
