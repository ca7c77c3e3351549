"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import pages, sample_rows, text
from tests.support import collect_sorted_rows
from tractlens.llm import jobs
from tractlens.llm.html_article import find_article_blocks
from tractlens.llm.html_templates import (
    infer_templates,
    find_equivalence_classes,
    extract_main_text,
    tokenize_pages,
)
from tractlens.llm.html_tokens import TokenRole, tokenize_html
from tractlens.llm.runtime import store


def make_host_pages(spark, sources: list[str], host: str = "site.example"):
    return pages(
        spark, [(i, f"https://{host}/{i}", source) for i, source in enumerate(sources)]
    )


def collect_main_texts(pages_df) -> list[str]:
    return [
        main_text
        for _, main_text in collect_sorted_rows(
            extract_main_text(pages_df).select("page_id", "text")
        )
    ]


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a<b>b</b>c<br>d\n\t e<p>f", ["abc d e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x20AC; 1 < 2", ["<p> &amp; é€ 1 < 2"]),
        (
            '<title>t</title><script>x="</p><p>"</script><STYLE>p{}</STYLE>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<p title=\"a > b\">c</p><img alt='>'>d", ["c", "d"]),
        (
            "<ul><li>a<li>b</ul></div>c<table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            '<nav>a</nav><div class="top-ad">b</div><p hidden>c</p><p class="lead">d</p>',
            ["d"],
        ),
        (
            "<header>a</header><article><header>b</header><footer>c</footer></article>",
            ["b"],
        ),
        (
            "<form><h1>a</h1><p>the whole page</p><form>b</form></form>",
            ["a", "the whole page"],
        ),
        ("a<script>never closed", ["a"]),
        (
            "<p>a (<x-term>b</x-term>), <math><mi>c</mi><mo>=</mo><mn>2</math>.",
            ["a (b), c=2."],
        ),
        ("<p>a <span class=share><span>b</span><span>c</span></span> d", ["a d"]),
        ("<x-card>a</x-card><x-card>b</x-card>", ["a", "b"]),
        (
            "<p>see the <a href=/>map<svg><text>icon</text></svg></a>, too",
            ["see the map, too"],
        ),
        ("<p>a<span hidden>b</span>c <span class=ad>never closed</p><p>d", ["ac", "d"]),
        (
            "<p><code>a <i class=comment># b</i></code> c <i class=comment>d</i>",
            ["a # b c"],
        ),
        (
            "<p>a<div class=adSlot>b</div><div ID=CommentList>c</div><p role=Alert>d",
            ["a"],
        ),
    ],
)
def test_extracts_text_blocks(source, blocks):
    page = tokenize_html(source)
    assert [
        page.texts[pos] for pos in sorted(find_article_blocks(page, (), {}))
    ] == blocks


MARKUP_FRAGMENTS = "<p> </p> <div> </div> <li> <nav> </b> <a <!-- ='x > t <svg> </svg> <x-y> </x-y>".split()


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_tokens_are_balanced_for_any_markup(fragments):
    page = tokenize_html(" ".join(fragments))
    end_positions = [
        pos + page.sizes[pos]
        for pos, role in enumerate(page.roles)
        if role > TokenRole.END
    ]
    assert sorted(end_positions) == [
        pos for pos, role in enumerate(page.roles) if role == TokenRole.END
    ]


@given(
    st.lists(
        st.sampled_from(
            [tag for tag in MARKUP_FRAGMENTS if tag[1:].endswith(">")] + ["<b hidden>"]
        )
    )
)
def test_tag_nesting_never_drops_or_duplicates_words(tags):
    page = tokenize_html("".join(f"{tag} {i} " for i, tag in enumerate(tags)))
    assert sorted(map(int, " ".join(filter(None, page.texts)).split())) == [
        *range(len(tags))
    ]


def test_extracts_articles_from_sample(spark, sample_dir):
    expected = []
    for row in sample_rows(sample_dir, "pages"):
        article_html = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        article_text = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
        expected.append((row["page_id"], row["url"], article_text, len(article_text)))
    assert collect_sorted_rows(jobs.page_texts(spark, sample_dir)) == sorted(expected)


def make_non_semantic_pages(reply_words: int) -> tuple[list[str], list[str]]:
    sources, expected = [], []
    for i in range(12):
        # On the first page, the replies are much longer than the article body.
        body = [text(100 * i + j, 60 if i else 2) for j in range(2 + i % 3)]
        replies = [text(5000 + 10 * i + j, reply_words) for j in range(4 - i % 4)]
        sources.append(
            f"<div class=q>Welcome to our site, {'all of you ' * 40}</div><h1>Story {i}</h1>"
            f"<div class=r><p>{'<p>'.join(body)}<h4>Thanks for reading</h4></div>"
            f"<div class=s>{text(9000 + i, 10)}</div>"
            f"<div class=t>{''.join(f'<div class=u>{reply}</div>' for reply in replies)}</div>"
        )
        expected.append(" ".join([f"Story {i}", *body, "Thanks for reading"]))
    return sources, expected


@pytest.mark.parametrize("reply_words", [15, 100])
def test_template_locates_article_in_non_semantic_markup(spark, settings, reply_words):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sources, expected = make_non_semantic_pages(reply_words)
    assert collect_main_texts(make_host_pages(spark, sources)) == expected


@pytest.mark.parametrize("distinct_others", [1, 500])
def test_infers_template_for_minority_layout_on_large_host(spark, distinct_others):
    sources, expected = make_non_semantic_pages(15)
    other_texts = [text(20_000 + i % distinct_others, 30) for i in range(500)]
    sources += [f"<section><p>{other_text}</section>" for other_text in other_texts]
    wrapped_sources = [f"<div class=page>{source}</div>" for source in sources]
    assert (
        collect_main_texts(make_host_pages(spark, wrapped_sources))
        == expected + other_texts
    )


def test_template_contains_only_equivalence_classes_from_its_own_pages(spark):
    sources = [f"<div class={text(i, 1)}><p></div>" for i in range(60)]
    templates = infer_templates(
        store(tokenize_pages(make_host_pages(spark, sources * 2)))
    ).collect()
    template_tokens = [
        sorted(t.token for eq_class in row.template for t in eq_class.tokens)
        for row in templates
    ]
    assert sorted(template_tokens) == sorted(
        sorted(tokenize_html(source).tokens) for source in sources
    )


def test_small_duplicate_group_on_large_host_keeps_headline(spark):
    stories = [(i, "p") for i in range(200)] + [(999, "blockquote")] * 6
    source = "<h1>Story {0}</h1><div><{1}>{2}</{1}><h4>Thanks for reading</h4></div>"
    sources = [source.format(i, tag, text(i, 50)) for i, tag in stories]
    expected = [f"Story {i} {text(i, 50)} Thanks for reading" for i, _ in stories]
    assert collect_main_texts(make_host_pages(spark, sources)) == expected


@pytest.mark.parametrize(
    ("digit", "ending", "character"),
    [("9", "", "\ufffd"), ("0", "", "\ufffd"), ("0", "65", "A")],
)
def test_decodes_character_reference_with_thousands_of_digits(digit, ending, character):
    page = tokenize_html(f"<p>a &#{digit * 5000}{ending}; b")
    assert list(filter(None, page.texts)) == [f"a {character} b"]


def test_nests_valid_equivalence_classes_and_excludes_unordered_ones(spark):
    suffixes = ["<h2>x</h2><h3>y</h3>", "<h3>z</h3><h2>w</h2>", "", ""]
    sources = [
        f"<ul>{'<li>' * (i + 1)}</ul>{suffix}" for i, suffix in enumerate(suffixes)
    ]
    templates = infer_templates(
        store(tokenize_pages(make_host_pages(spark, sources)))
    ).collect()
    root, ul, li, li_end, ul_end, root_end = tokenize_html("<ul><li></ul>").tokens
    assert len(templates) == 2
    for row in templates:
        parent_slots = {
            tuple(t.token for t in eq_class.tokens): eq_class.parent_slot
            for eq_class in row.template
        }
        assert parent_slots == {(root, ul, ul_end, root_end): None, (li, li_end): ul}


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    source = "<nav>Home</nav><article><h1>Title</h1><p>{}</article><div>{}</div>"
    sources = [source.format(text(1, 50), i) for i in range(8)]
    assert (
        collect_main_texts(make_host_pages(spark, sources))
        == [f"Title {text(1, 50)}"] * 8
    )


def test_heavily_duplicated_article_with_distinct_markup_keeps_text(spark):
    bodies = [text(i, 50) for i in range(9)] + [
        f"<blockquote>{text(99, 50)}</blockquote>"
    ] * 6
    sources = [f"<div>{body}<p>Thanks for reading</div>" for body in bodies]
    expected = [
        f"{story} Thanks for reading" for story in [*bodies[:9], *[text(99, 50)] * 6]
    ]
    assert collect_main_texts(make_host_pages(spark, sources)) == expected


# Page layouts, with the expected article text in square brackets. {n} expands to n words that
# vary by page, and {=n} to n words that are the same on every page. Markup between two pipes is
# repeated one to four times, and REPLIES expands to that many short replies.
LAYOUTS = {
    "named like furniture": '<article class="post category-social-media">'
    "<h2>[{2}]</h2><p>[{80}]</article>",
    "revisions": "<article><h1>[{=2}]</h1><p>[{=80}]<p>[{=80}]<p>[{30}]</article>",
    "retitled revisions": "<div class=a><h1>[{2}]</h1><p>[{=80}]<p>[{=80}]<p>[{30}]</div>",
    "revised part": "<main><h1>[{=2}]</h1><div class=a><p>[{=20}]</div><p>[{=80}]<p>[{30}]</main>",
    "topical sections": "<article><h1>[{2}]</h1><p>[{40}]"
    "<section id=related-work><p>[{40}]</section><section id=social-impact><p>[{40}]</section>"
    "<section id=cookies><h2>[{=1}]</h2><p>[{9}]</article>",
    "split story": "<main><h1>[{2}]</h1><div class=a><p>[{100}]</div><div class=ad>{20}</div>"
    "<div class=b><p>[{60}]</div></main>",
    "split by a notice": "<main><h1>[{2}]</h1><div class=a><p>[{100}]</div><div class=x>{=9}</div>"
    "<div class=b><p>[{6}]</div><div class=y><a href=/>{2}</a></div></main>",
    "split in plain markup": "<div class=w><h1>[{2}]</h1><div class=a><p>[{50}]<p>[{50}]</div>"
    "<div class=x>{=40}</div><div class=b><p>[{60}]</div><div class=s><p>{10}</div></div>",
    "recipes": "<article><h1>[{2}]</h1><h2>[Ingredients]</h2><ul><li>[salt]<li>[{3}]</ul>"
    "<h2>[Method]</h2><div class=step>[{9}]</div><div class=step>[{9}]</div></article>",
    "recipes in plain markup": "<div class=q>{=90}</div><div class=r><h1>[{2}]</h1>"
    "<h2>[Ingredients]</h2><p>[{20}]<h2>[Method]</h2><p>[{40}]</div><div class=s>{8}</div>",
    "replies": "<article><h1>[{2}]</h1><p>[{40}]</p>REPLIES</article>",
    "replies under a heading": "<main><h1>[{2}]</h1><div class=a><p>[{40}]</div>"
    "<section><h3>{2}</h3>REPLIES<p>{=3}</section></main>",
    "replies as articles": "<article><h1>[{2}]</h1><p>[{40}]"
    "<article><h4>{2}</h4>{90}</article></article>",
    "wrapped paragraphs": "<article><h1>[{2}]</h1><p>[{20}]</p><div class=p>[{90}]</div>"
    "<div class=p>[{9}]</div><div class=p>[{40}]</div>REPLIES</article>",
    "chapters": "<div class=a><h1>[{2}]</h1><p>[{60}]"
    "<section><h2>[{2}]</h2><div>[{20}]</div></section>"
    "<section><h2>[{2}]</h2><div>[{20}]</div></section></div>",
    "furniture within": "<article><h1>[{2}]</h1><div class=share-bar>{4}</div>"
    "<p>[{50}]<aside>{30}</aside>"
    "<div class=sponsored-teaser>{9}</div><p>[{50}]<div id=comments><p>{200}</div></article>",
    "a name overruled": "<div class=sidebar><h2>[{2}]</h2><p>[{60}]<p>[{60}]</div>"
    "<div class=z>{=9}</div>",
    "no names at all": "<div>{=30}</div><div><h1>[{2}]</h1><p>[{50}]</div><div>{=12}</div>",
    "no containers": "<p>{=30}<h1>[{2}]</h1><p>[{50}]<h2>[Method]</h2><p>[{50}]<p>{=12}",
    "headline in a header": "<header><h1>[{3}]</h1><p>{=5}</header><div class=a><p>[{50}]</div>",
    "tie": "<div class=w><div class=a><p>[{40}]</div><div class=b><p>[{40}]</div></div>",
    "box of fixed links": "<article><h1>[{4}]</h1><div class=a><p>[{40}]<p>[{50}]<div class=x>"
    "<h3>{=2}</h3><ul><li><a href=/>{=1}</a><li><a href=/>{=1}</a></ul></div></div></article>",
    "sources": "<main><h1>[{2}]</h1><p>[{60}]<h2>[Sources]</h2>"
    "<ul><li><a href=/>[{4}]</a><li><a href=/>[{4}]</a></ul></main>",
    "trail in main": "<main><ol><li><a href=/>{=1}</a><li><a href=/>{1}</a></ol>"
    "<h1>[{2}]</h1><p>[{60}]</main>",
    "menu in plain markup": "<div class=w><h1>[{2}]</h1><p>[{60}]<p>[{30}]"
    "<ul><li><a href=#>{=1}</a><li><a href=#>{=1}</a></ul></div>",
    "teasers": "<main><h1>[{4}]</h1><div class=a><p>[{60}]<p>[{60}]</div><div class=k><h2>{=2}</h2>"
    "|<div class=c><h3><a href=/>{4}</a></h3><p>{20}</div>|</div></main>",
    "linked chapters": "<main><h1>[{2}]</h1><div class=a><p>[{60}]</div>"
    "|<div class=c><h2><a href=/>[{2}]</a></h2><p>[{80}]</div>|</main>",
    "anchored chapters": "<main><h1>[{2}]</h1><div class=a><p>[{120}]</div>"
    "|<section><h2><a href=#c>[{2}]</a></h2><p>[{20}]</section>|</main>",
    "listed replies": "<article><h1>[{2}]</h1><p>[{60}]<h3>Comments</h3>"
    "<ol>|<li><div class=v>{2}</div><p>{15}|</ol></article>",
    "counted replies": "<article><h1>[{2}]</h1><p>[{20}]<h3>3 Responses to “{2}”</h3>"
    "<ul>|<li>{90}|</ul></article>",
    "replies with headings": "<article><h1>[{2}]</h1><p>[{60}]</p>"
    "|<div class=u><h4>{2}</h4><p>{15}</p><a href=/>Reply</a></div>|</article>",
    "replies within the body": "<article><h1>[{2}]</h1><p>[{20}]</p><div class=a><p>[{90}]</p>"
    "|<div class=u><h4>{2}</h4><p>{15}</p><a href=/>Reply</a></div>|</div></article>",
    "part with a linked heading": "<main><h1>[{2}]</h1><div class=a><p>[{90}]</div>"
    "<div class=b><h2><a href=/>[{2}]</a></h2><p>[{40}]</div></main>",
    "chapter on responses": "<article><h1>[{2}]</h1><p>[{60}]<h2>[5 Responses to treatment]</h2>"
    "<div class=b><p>[{40}]</div></article>",
    "closing list": "<article><h1>[{2}]</h1><p>[{60}]<h2>[Steps]</h2><ol>|<li>[{9}]|</article>",
    "closing list of boxes": "<article><h1>[{2}]</h1><p>[{60}]"
    "<ol>|<li><div>[{9}]</div>|</ol></article>",
    "headline ahead of the article": "<h1>[{3}]</h1><div class=s><p>{20}</div>"
    "<article><p>[{60}]</article>",
    "site name ahead of the article": "<div><h1>{=2}</h1></div><article><p>[{60}]</article>",
    "long small print": "<div class=c><h1>[{3}]</h1><p>[{25}]</div>"
    "<div class=z><p>{=150}<p>{=150}</div>",
    "wrapped small print": "<div class=w><div class=c><h1>[{3}]</h1><p>[{25}]</div>"
    "<div class=y><p>{=130}</div><div class=z><p>{=130}</div></div>",
    "retitled copies": "<div class=c><h1>[{3}]</h1><p>[{4}]</div>"
    "<div class=z><p>[{=150}]<p>[{=150}]</div>",
}


def filled(layout: str, page_index: int) -> tuple[str, str]:
    """Render a layout and return the page HTML and its expected article text."""

    def expand_placeholder(match: re.Match) -> str:
        return text(
            match.start() + (0 if match[1] else 1000 * (page_index + 1)), int(match[2])
        )

    layout = layout.replace("REPLIES", "|<div class=u>{15}</div>|")
    layout = re.sub(r"\|(.*?)\|", lambda match: match[1] * (1 + page_index % 4), layout)
    source = re.sub(
        r"\{(=?)(\d+)}",
        expand_placeholder,
        f"<nav>{{4}}</nav>{layout}<footer>{{6}}</footer>",
    )
    return re.sub(r"[][]", "", source), " ".join(re.findall(r"\[(.*?)]", source))


@pytest.fixture(scope="module")
def texts_by_url(spark):
    rows = [
        (i, f"//{name} {num_pages}/{i}", filled(layout, i)[0])
        for name, layout in LAYOUTS.items()
        for num_pages in (2, 4, 8, 50)
        for i in range(num_pages)
    ]
    return dict(
        collect_sorted_rows(extract_main_text(pages(spark, rows)), "url", "text")
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_full_article_without_boilerplate_for_any_host_size(
    texts_by_url, name
):
    for num_pages in (2, 4, 8, 50):
        actual = [texts_by_url[f"//{name} {num_pages}/{i}"] for i in range(num_pages)]
        assert actual == [filled(LAYOUTS[name], i)[1] for i in range(num_pages)]


def test_keeps_final_section_titled_comments_on_single_page(spark):
    source = "<article><h1>Lesson {0}</h1><p>{1}<h2>{2}</h2><ul><li>{3}<li>{3}</ul></article>"
    topics = ["Comments", "Loops", "Names", "Types"]
    page_fields = [
        (i, text(i, 40), topic, text(50 + i, 8)) for i, topic in enumerate(topics)
    ]
    expected = ["Lesson {0} {1} {2} {3} {3}".format(*fields) for fields in page_fields]
    assert (
        collect_main_texts(
            make_host_pages(spark, [source.format(*fields) for fields in page_fields])
        )
        == expected
    )


def test_article_includes_both_tied_containers():
    page = tokenize_html(
        "<div class=w><div class=a>one</div><div class=b>two</div></div>"
    )
    assert [page.texts[pos] for pos in sorted(find_article_blocks(page, (), {}))] == [
        "one",
        "two",
    ]


def test_equivalence_classes_match_brute_force_occurrence_vectors(spark):
    sources = [filled(layout, i)[0] for layout in LAYOUTS.values() for i in range(5)]
    tokenized_pages = [tokenize_html(source) for source in sources]
    token_counts = [Counter(page.tokens) for page in tokenized_pages]
    tokens_by_vector = defaultdict(list)
    for token in sorted(set().union(*token_counts)):
        tokens_by_vector[tuple(counts[token] for counts in token_counts)].append(token)
    tag_tokens = {
        token
        for page in tokenized_pages
        for token, token_text in zip(page.tokens, page.texts)
        if not token_text
    }
    candidates = [
        (sum(map(bool, vector)), tokens) for vector, tokens in tokens_by_vector.items()
    ]
    expected = [
        (support, tokens)
        for support, tokens in candidates
        if support > 1 and tag_tokens.intersection(tokens)
    ]

    eq_classes = find_equivalence_classes(
        store(tokenize_pages(make_host_pages(spark, sources)))
    ).collect()
    assert sorted((row.support, sorted(row.members)) for row in eq_classes) == sorted(
        expected
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [text(i, 5) for i in range(20_000)]
    rows = [
        (1, "http://a.example/", None),
        (2, "http://a.example/", ""),
        (3, None, "<a href=/>Home</a><p>Alone</p>"),
        (4, "not a URL", "plain text"),
        *[(5, "http://b.example/", "<p>twice")] * 2,
        (6, "http://c.example/", "<div>" * 5000 + "<p>".join(paragraphs)),
        (None, "http://d.example/", "<footer>only this</footer>"),
    ]
    expected = [
        "",
        "",
        "Alone",
        "plain text",
        "twice",
        "twice",
        " ".join(paragraphs),
        "",
    ]
    assert collect_main_texts(pages(spark, rows)) == expected
    assert collect_main_texts(pages(spark, [])) == []
