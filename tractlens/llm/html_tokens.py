"""Tokenize HTML for template inference, tolerating malformed markup.

A token is a block element's start tag, its end tag, or a text block. Its id is a hash of its path
from the root, so the same tag or text at a different path gets a different id.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest


class TokenRole(IntEnum):
    """Token type: a text block, an end tag, or a category of start tag."""

    PROSE = 0
    LINKS = 1
    END = 2
    BLOCK = 3
    HEADLINE = 4
    HEADING = 5
    EXHIBIT = 6
    LIST = 7
    ITEM = 8
    CELL = 9
    BOX = 10
    MAIN = 11
    ARTICLE = 12


class BoilerplateLevel(IntEnum):
    """How strongly an element's markup indicates boilerplate, up to an explicit declaration."""

    NONE = 0
    STORY = 1
    HINTED = 2
    HEADER = 3
    NAMED = 4
    DECLARED = 5


HEADING_ROLES = frozenset({TokenRole.HEADLINE, TokenRole.HEADING})
CONTAINER_ROLES = frozenset(
    {TokenRole.CELL, TokenRole.BOX, TokenRole.MAIN, TokenRole.ARTICLE}
)


class TokenizedPage(NamedTuple):
    """A page's tokens in document order, enclosed by the root's start and end tokens.

    ``sizes`` holds the non-link character count for a text block, and the offset to the matching
    end tag for a start tag. ``texts`` is null for tags.
    """

    tokens: list[int]
    roles: list[int]
    marks: list[int]
    sizes: list[int]
    texts: list[str | None]


# Tags grouped by how they affect text flow.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_MATHML_TAGS = frozenset(
    "math mfrac mi mn mo mrow msqrt msub msubsup msup mtext".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_START_TAG_ROLES = {
    "h1": TokenRole.HEADLINE,
    **dict.fromkeys(["h2", "h3", "h4", "h5", "h6"], TokenRole.HEADING),
    **dict.fromkeys(["figure", "pre", "table"], TokenRole.EXHIBIT),
    **dict.fromkeys(["ol", "ul"], TokenRole.LIST),
    "li": TokenRole.ITEM,
    "td": TokenRole.CELL,
    **dict.fromkeys(["center", "div", "section"], TokenRole.BOX),
    "main": TokenRole.MAIN,
    "article": TokenRole.ARTICLE,
}

# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and ARIA roles that explicitly mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form head iframe menu nav noscript object select svg "
    "template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog menubar search tablist toolbar tooltip".split()
)

# Keywords matched against class, id and role: boilerplate terms, ambiguous terms that may also be
# an article's topic, generic position or container terms, and terms for article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary "
    "contentinfo disqus footer masthead nav navbar pagination popup promo replies sidebar".split()
)
_TOPICAL_WORDS = frozenset(
    "banner consent cookie cookies dialog menu modal navigation newsletter notice related share "
    "sharing social sponsor sponsored subscribe widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box buttons container form icons inline item left "
    "links list main page post posts reader right section signup site slot stories thread top unit "
    "user wrapper".split()
)
_CONTENT_WORDS = frozenset("block chapter para paragraph stanza step verse".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_CAMEL_CASE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")

# Truncate long numeric character references to stay under Python's integer string conversion limit.
# Eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


def tokenize_html(html: str) -> TokenizedPage:
    """Tokenize an HTML page, skipping comments, scripts, styles and the title."""
    builder = _PageBuilder()
    parts = _MARKUP_PATTERN.split(html)
    for text, slash, name, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            builder.add_text(text)
        if name and slash:
            builder.end(name.lower())
        elif name:
            builder.start(_parse_tag(name, attributes))
    builder.add_text(parts[-1])
    return builder.finish()


class _Tag(NamedTuple):
    name: str
    label: str = ""
    role: TokenRole = TokenRole.BLOCK
    mark: BoilerplateLevel = BoilerplateLevel.NONE
    is_empty: bool = False
    leaves_page: bool = False


@dataclass(slots=True)
class _TextBuffer:
    """Buffered text and open inline element state for the current block."""

    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    in_link: bool = False
    in_code: bool = False


@lru_cache(maxsize=4096)
def _parse_tag(name: str, attributes: str) -> _Tag:
    name = name.lower()
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if name in ("html", "body"):
        attrs = {}
    attrs |= {key: attrs.get(key, "").lower() for key in ("role", "style")}
    identifiers = (
        f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs['role']}".lower()
    )
    # Ignore digits and any additional class names, which tend to vary across pages.
    primary_identifier = re.sub("[0-9]+", "", "".join(identifiers.split()[:1]))
    return _Tag(
        name,
        f"<{name} {primary_identifier}",
        (
            TokenRole.MAIN
            if attrs["role"] == "main"
            else _START_TAG_ROLES.get(name, TokenRole.BLOCK)
        ),
        _classify_boilerplate(name, attrs),
        name in _VOID_TAGS
        or attributes == "/"
        or attributes.endswith((" /", '"/', "'/")),
        not attrs.get("href", "#").startswith("#"),
    )


def _classify_boilerplate(tag: str, attrs: dict[str, str]) -> BoilerplateLevel:
    is_hidden = "hidden" in attrs or "display:none" in attrs["style"].replace(" ", "")
    if is_hidden or tag in _BOILERPLATE_TAGS or attrs["role"] in _BOILERPLATE_ROLES:
        return BoilerplateLevel.DECLARED
    levels = [BoilerplateLevel.HEADER if tag == "header" else BoilerplateLevel.NONE]
    is_section_or_heading = (
        tag == "section" or _START_TAG_ROLES.get(tag) in HEADING_ROLES
    )
    for attribute in ("class", "id", "role"):
        # The id of a section or heading is usually a slug of its title.
        is_title_slug = attribute == "id" and is_section_or_heading
        for name in attrs.get(attribute, "").split():
            words = re.findall("[a-z]+", name.lower())
            word_sets = (
                set(words),
                {word.lower() for word in _CAMEL_CASE_WORD_PATTERN.findall(name)},
            )
            keywords = (
                _BOILERPLATE_WORDS
                if is_title_slug
                else _BOILERPLATE_WORDS | _TOPICAL_WORDS
            )
            is_full_match = any(
                word_set & keywords and word_set - keywords <= _LAYOUT_WORDS
                for word_set in word_sets
            )
            if (
                is_full_match
                or attribute == "class"
                and not _BOILERPLATE_WORDS.isdisjoint(words[:1])
            ):
                levels.append(BoilerplateLevel.NAMED)
            elif "header" in words and not is_title_slug:
                levels.append(BoilerplateLevel.HEADER)
            elif not (_BOILERPLATE_WORDS | _TOPICAL_WORDS).isdisjoint(words):
                levels.append(BoilerplateLevel.HINTED)
            elif not _CONTENT_WORDS.isdisjoint(words):
                levels.append(BoilerplateLevel.STORY)
    return max(levels)


class _PageBuilder:
    """Build a tokenized page from tags and text, inserting any missing end tags."""

    def __init__(self):
        self._page = TokenizedPage(
            [0], [TokenRole.BLOCK], [BoilerplateLevel.NONE], [0], [None]
        )
        self._open: list[tuple[_Tag, int]] = [(_Tag(""), 0)]
        self._depths = Counter()
        self._inline_namesakes = Counter()
        self._run = _TextBuffer()
        self._interrupted: dict[int, _TextBuffer] = {}

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._run.pieces.append(text)
        if self._run.in_link:
            self._run.link_chars += len(text.strip())

    def start(self, tag: _Tag) -> None:
        buffer = self._run
        is_boilerplate = tag.mark >= BoilerplateLevel.NAMED
        is_inline = self._is_inline(tag.name)
        if tag.name == "br":
            buffer.pieces.append(" ")
        elif is_inline and (
            tag.is_empty or not is_boilerplate or buffer.in_code or self._depths["pre"]
        ):
            # Headings often link to themselves, so don't count their anchors as link text.
            is_heading_anchor = (
                not tag.leaves_page and self._open[-1][0].role in HEADING_ROLES
            )
            buffer.in_link |= tag.name == "a" and not is_heading_anchor
            buffer.in_code |= tag.name == "code"
            if self._depths[tag.name] and not tag.is_empty:
                self._inline_namesakes[tag.name] += 1
        elif (is_inline or tag.name == "svg") and not tag.is_empty:
            # Save the buffer so the text block resumes after an icon or hidden inline text.
            self._push(tag)
            self._interrupted[self._open[-1][1]], self._run = buffer, _TextBuffer()
        else:
            self._end_block()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag.name, ())
            while (
                (name := self._open[-1][0].name) in implied_end_tags
                or name == "p"
                and not is_boilerplate
            ):
                self._pop()
            if not tag.is_empty:
                self._push(tag)

    def end(self, name: str) -> None:
        if self._inline_namesakes[name]:
            self._inline_namesakes[name] -= 1
        elif self._depths[name]:
            while self._pop() != name:
                continue
        elif self._is_inline(name):
            self._run.in_link &= name != "a"
            self._run.in_code &= name != "code"
        else:
            self._end_block()

    def finish(self) -> TokenizedPage:
        while self._open:
            self._pop()
        self._unmark_wrappers()
        return self._page

    def _is_inline(self, name: str) -> bool:
        """Return whether a tag is inline.

        Custom elements (hyphenated names) are inline only inside a paragraph or heading.
        """
        if "-" not in name:
            return name in _INLINE_TAGS or name in _MATHML_TAGS
        parent_tag = self._open[-1][0]
        return parent_tag.name == "p" or parent_tag.role in HEADING_ROLES

    def _push(self, tag: _Tag) -> None:
        in_article = self._depths["article"] or self._depths["main"]
        pos = self._add(tag.label, self._open[-1][1], tag.role)
        if not (tag.mark == BoilerplateLevel.HEADER and in_article):
            self._page.marks[pos] = tag.mark
        self._open.append((tag, pos))
        self._depths[tag.name] += 1

    def _pop(self) -> str:
        self._end_block()
        tag, pos = self._open.pop()
        self._depths[tag.name] -= 1
        self._inline_namesakes.pop(tag.name, None)
        self._page.sizes[pos] = self._add("</", pos, TokenRole.END) - pos
        self._run.in_link = self._run.in_code = False
        self._run = self._interrupted.pop(pos, self._run)
        return tag.name

    def _end_block(self) -> None:
        buffer = self._run
        if not buffer.pieces:
            return
        if text := " ".join("".join(buffer.pieces).split()):
            non_link_chars = max(len(text) - buffer.link_chars, 0)
            role = (
                TokenRole.LINKS
                if 4 * non_link_chars < len(text) and not self._depths["h1"]
                else TokenRole.PROSE
            )
            self._add(f">{text}", self._open[-1][1], role, non_link_chars, text)
        buffer.pieces, buffer.link_chars = [], 0

    def _add(
        self,
        label: str,
        parent_pos: int,
        role: TokenRole,
        size: int = 0,
        text: str | None = None,
    ):
        tokens, roles, levels, sizes, texts = self._page
        tokens.append(xxh3_64_intdigest(label.encode(), tokens[parent_pos]) >> 1)
        roles.append(role)
        levels.append(BoilerplateLevel.NONE)
        sizes.append(size)
        texts.append(text)
        return len(tokens) - 1

    def _unmark_wrappers(self) -> None:
        """Clear the boilerplate level of elements that wrap the article, such as a page-wide form."""
        _, roles, levels, sizes, texts = self._page
        cumulative_chars = [0, *accumulate(len(text or "") for text in texts)]
        headline_counts, main_counts, article_counts = (
            [0, *accumulate(role is target_role for role in roles)]
            for target_role in (TokenRole.HEADLINE, TokenRole.MAIN, TokenRole.ARTICLE)
        )
        for start in (pos for pos, level in enumerate(levels) if level):
            end = start + sizes[start]
            contains_most_text = (
                2 * (cumulative_chars[end] - cumulative_chars[start])
                > cumulative_chars[-1]
            )
            contains_article = (
                contains_most_text or article_counts[end] > article_counts[start]
            )
            if (
                main_counts[end] > main_counts[start]
                or contains_article
                and headline_counts[end] > headline_counts[start]
            ):
                levels[start] = BoilerplateLevel.NONE
