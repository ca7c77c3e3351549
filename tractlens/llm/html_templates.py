"""Extract the main text of web pages by inferring each host's template from equivalence classes.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003):

1. A token's occurrence vector holds its count on each page of its host. Tokens with equal vectors
   form an equivalence class. Vectors are compared by a hash that supports partial aggregation, so
   a host's pages never have to be shuffled to a single partition.
2. A class is valid if its tokens always occur in the same order and it never overlaps a
   higher-priority class. Valid classes nest to form the template: each occupies a slot between two
   tokens of another class.
3. Each text block is either part of the template or a slot value. For each container, the template
   records how it repeats and how much static and varying prose it contains across the host.
   :mod:`tractlens.llm.html_article` uses these statistics to identify the article's slots.

The number of classes per host is unbounded, so they are never collected into a single row. Every
class contains a tag and occurs on exactly the pages that have that tag. A page's layout (its set of
tags) therefore determines its classes, whose total token count is bounded by that of the page.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.llm.html_article import find_article_blocks
from tractlens.llm.html_outline import Sums, compute_container_sums, build_outline
from tractlens.llm.html_tokens import TokenizedPage, TokenRole, tokenize_html
from tractlens.llm.ragged import to_python
from tractlens.llm.runtime import ColumnBatch, map_batches, split_batches_by_size, store
from tractlens.llm.texts import text_or_empty
from tractlens.operators.joins import lookup_join

_PAGE_SCHEMA = (
    "page_id bigint, url string, host string, tokens array<bigint>, roles array<tinyint>, "
    "marks array<tinyint>, sizes array<int>, texts array<string>, counts array<int>"
)
_OCCURRENCE_SCHEMA = (
    "host string, token bigint, class_id bigint, place int, parent_slot bigint, is_sound boolean, "
    + ", ".join(f"{name} bigint" for name in Sums._fields)
)
_SLOT_SCHEMA = "page_id bigint, url string, slots array<struct<slot: bigint, text: string, is_main: boolean>>"
_LAYOUT_KEY = ("host", "layout")

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"
_SLICE_BYTES = 4 * 1024**2
_PAGES_PER_SLICE = 500


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``slots``.

    Blocks are joined with a single space, with character references decoded and whitespace
    collapsed. Menus, notices, ads and reader comments are removed. Repeated text within the article
    is preserved.

    Null HTML or a page with no main text yields an empty string. Pages are never truncated. A page
    with no host template (it is the host's only page or has no URL) is processed using only its own
    markup. If two containers tie, their common ancestor is used as the article container. Each
    input row produces one output row, even with null or duplicate ids, and empty input produces
    empty output. Other columns are ignored.
    """
    tokenized_df = store(tokenize_pages(pages_df))
    slots_df = extract_slots(tokenized_df, infer_templates(tokenized_df))
    main_texts = F.filter("slots", lambda slot: slot["is_main"])["text"]
    return slots_df.select(
        "page_id", "url", F.array_join(main_texts, " ").alias("text"), "slots"
    )


def tokenize_pages(pages_df: DataFrame) -> DataFrame:
    """Tokenize each page's HTML.

    ``counts`` holds a token's count on the page at its first occurrence, and zero at later ones.
    ``layout`` is a hash of the page's distinct tags.
    """
    url = F.col("url").cast("string")
    host = F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit("")).alias(
        "host"
    )
    input_df = pages_df.select(
        F.col("page_id").cast("bigint"), url, host, text_or_empty("html")
    )
    return map_batches(input_df, _tokenize_batches, _PAGE_SCHEMA).withColumns(
        {
            "page_no": F.monotonically_increasing_id(),
            "layout": F.xxhash64(_distinct_tags()),
        }
    )


def find_equivalence_classes(tokenized_df: DataFrame) -> DataFrame:
    """Find each host's equivalence classes that contain a tag and occur on at least two pages.

    No minimum fraction of the host's pages is required. ``class_id`` is the class's smallest tag.
    """
    token_entries = F.arrays_zip("tokens", "counts", "roles")
    with_host_df = tokenized_df.filter("host IS NOT NULL")
    vectors_df = (
        with_host_df.select("host", "page_no", F.inline(token_entries))
        .filter("counts > 0")
        .groupBy("host", F.col("tokens").alias("token"))
        .agg(
            F.count("*").alias("support"),
            F.bit_xor(F.xxhash64("page_no", "counts")).alias("vector"),
            F.bool_or(_is_text(F.col("roles"))).alias("is_text"),
        )
        .filter("support > 1")
    )
    tag = F.when(~F.col("is_text"), F.col("token"))
    return (
        vectors_df.groupBy("host", "support", "vector")
        .agg(F.min(tag).alias("class_id"), F.collect_list("token").alias("members"))
        .filter("class_id IS NOT NULL")
        .select("host", "class_id", "support", "members")
    )


def infer_templates(tokenized_df: DataFrame) -> DataFrame:
    """Infer a ``template`` per ``host`` and ``layout``: its valid classes and their parent slots.

    A slot is identified by the preceding token. Each class lists its ``tokens`` in order, and
    container start tags carry their host-level :class:`~tractlens.llm.html_outline.Sums`.
    """
    layouts_df = tokenized_df.filter("host IS NOT NULL").select(
        *_LAYOUT_KEY, _distinct_tags().alias("tags")
    )
    layout_tags_df = store(
        layouts_df.distinct().select(*_LAYOUT_KEY, F.explode("tags").alias("tag"))
    )
    candidates_df = _group_classes_by_layout(
        find_equivalence_classes(tokenized_df), layout_tags_df
    )
    outlines_df = tokenized_df.select(*_LAYOUT_KEY, "tokens", "roles", "marks", "sizes")
    occurrences_df = map_batches(
        lookup_join(outlines_df, candidates_df, _LAYOUT_KEY, "inner"),
        _aggregate_class_occurrences,
        _OCCURRENCE_SCHEMA,
    )
    token_stats_df = occurrences_df.groupBy("host", "class_id", "token").agg(
        F.min("place").alias("place"),
        (F.bool_and("is_sound") & (F.min("place") == F.max("place"))).alias("is_valid"),
        F.mode("parent_slot", deterministic=True).alias("parent_slot"),
        *(F.sum(name).alias(name) for name in Sums._fields),
    )
    valid_classes_df = (
        token_stats_df.groupBy("host", "class_id")
        .agg(
            F.bool_and("is_valid").alias("is_valid"),
            F.min_by("parent_slot", "place").alias("parent_slot"),
            F.sort_array(
                F.collect_list(F.struct("place", "token", *Sums._fields))
            ).alias("tokens"),
        )
        .filter("is_valid")
    )
    return _group_classes_by_layout(valid_classes_df.drop("is_valid"), layout_tags_df)


def extract_slots(tokenized_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return each page's article and other varying blocks in order, with ``slot`` and ``is_main``."""
    pages_df = lookup_join(
        tokenized_df.drop("counts", "page_no"), templates_df, _LAYOUT_KEY
    )
    return map_batches(pages_df, _extract_slot_batches, _SLOT_SCHEMA)


def _is_text(role: Column) -> Column:
    return role < int(TokenRole.END)


def _distinct_tags() -> Column:
    """Return a page's distinct tags as a sorted array."""
    tags = F.filter("tokens", lambda _, pos: ~_is_text(F.get("roles", pos)))
    return F.sort_array(F.array_distinct(tags))


def _group_classes_by_layout(
    classes_df: DataFrame, layout_tags_df: DataFrame
) -> DataFrame:
    """Collect the classes that occur in each layout into a ``template`` column."""
    layout_class_ids_df = layout_tags_df.withColumnRenamed("tag", "class_id")
    layout_classes_df = lookup_join(
        layout_class_ids_df, store(classes_df), ["host", "class_id"], "inner"
    )
    template = F.collect_list(F.struct(*classes_df.drop("host").columns)).alias(
        "template"
    )
    return store(layout_classes_df.groupBy(*_LAYOUT_KEY).agg(template))


class _ClassMember(NamedTuple):
    """A token's equivalence class, its position within the class, and the class size."""

    class_id: int
    place: int
    class_size: int


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for chunk in split_batches_by_size(batches, "html", _SLICE_BYTES):
        pages = [tokenize_html(html) for html in chunk["html"].to_pylist()]
        counts = []
        for page in pages:
            remaining_counts = Counter(page.tokens)
            counts.append([remaining_counts.pop(token, 0) for token in page.tokens])
        passthrough_columns = {name: chunk[name] for name in ("page_id", "url", "host")}
        yield passthrough_columns | dict(zip(TokenizedPage._fields, zip(*pages))) | {
            "counts": counts
        }


def _iter_rows_with_templates(
    batch: pa.RecordBatch, parse_template
) -> Iterator[tuple[dict, object]]:
    """Yield each row in the batch with its template, parsed once per host and layout."""
    template_cache = {}
    for offset in range(0, len(batch), _PAGES_PER_SLICE):
        chunk = batch[offset : offset + _PAGES_PER_SLICE]
        column_names = [name for name in chunk.column_names if name != "template"]
        for i, values in enumerate(
            zip(*(to_python(chunk[name]) for name in column_names))
        ):
            row = dict(zip(column_names, values))
            if (key := (row["host"], row["layout"])) not in template_cache:
                template_cache[key] = parse_template(chunk["template"][i].as_py() or [])
            yield row, template_cache[key]


def _assign_slots(
    tokens: list[int], members: dict[int, _ClassMember]
) -> tuple[list[int | None], set[tuple]]:
    """Return each token's enclosing slot and the pairs of overlapping classes."""
    slots = []
    overlaps = set()
    open_classes = [(None, None)]
    for token in tokens:
        slots.append(open_classes[-1][1])
        if (member := members.get(token)) is None:
            continue
        depth = len(open_classes)
        if member.place > 0:
            while open_classes[depth := depth - 1][0] != member.class_id:
                overlaps.add((member.class_id, open_classes[depth][0]))
        is_last = member.place == member.class_size - 1
        open_classes[depth : depth + 1] = [] if is_last else [(member.class_id, token)]
    return slots, overlaps


def _page(row: dict) -> TokenizedPage:
    return TokenizedPage(*map(row.get, TokenizedPage._fields))


def _aggregate_class_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Pre-aggregate occurrence statistics for the candidate classes within each batch."""

    def parse_template(classes: list[dict]) -> tuple[dict, dict]:
        class_by_token = {
            token: eq_class["class_id"]
            for eq_class in classes
            for token in eq_class["members"]
        }
        return class_by_token, {
            c["class_id"]: (c["support"], len(c["members"])) for c in classes
        }

    column_names = [column.split()[0] for column in _OCCURRENCE_SCHEMA.split(",")]
    for batch in batches:
        totals_by_key = defaultdict(lambda: [0] * len(Sums._fields))
        for row, (class_by_token, class_priority) in _iter_rows_with_templates(
            batch, parse_template
        ):
            for key, sums in _iter_class_occurrences(
                row, class_by_token, class_priority
            ):
                totals = totals_by_key[row["host"], *key]
                for i, value in enumerate(sums):
                    totals[i] += value
        yield dict(
            zip(
                column_names,
                zip(*(key + tuple(totals) for key, totals in totals_by_key.items())),
            )
        )


def _iter_class_occurrences(
    row: dict, class_by_token: dict, class_priority: dict
) -> Iterator[tuple[tuple, tuple]]:
    tokens = row["tokens"]
    tokens_by_class = defaultdict(list)
    for token in tokens:
        if token in class_by_token:
            tokens_by_class[class_by_token[token]].append(token)
    members = {}
    for class_id, class_tokens in tokens_by_class.items():
        token_order = list(dict.fromkeys(class_tokens))
        if class_tokens == token_order * (len(class_tokens) // len(token_order)):
            members |= {
                t: _ClassMember(class_id, i, len(token_order))
                for i, t in enumerate(token_order)
            }
    slots, overlaps = _assign_slots(tokens, members)
    rejected_classes = {
        min(pair, key=lambda class_id: (class_priority[class_id], class_id))
        for pair in overlaps
    }

    container_sums = compute_container_sums(build_outline(_page(row), class_by_token))
    last_positions = {
        token: pos for pos, token in enumerate(tokens) if token in class_by_token
    }
    for token, pos in last_positions.items():
        member, class_id = members.get(token), class_by_token[token]
        is_valid = member is not None and class_id not in rejected_classes
        yield (
            token,
            class_id,
            member and member.place,
            slots[pos],
            is_valid,
        ), container_sums.get(token, ())


def _extract_slot_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    def parse_template(classes: list[dict]) -> tuple[dict, dict]:
        members = {
            entry["token"]: _ClassMember(
                eq_class["class_id"], entry["place"], len(eq_class["tokens"])
            )
            for eq_class in classes
            for entry in eq_class["tokens"]
        }
        containers = (
            entry
            for eq_class in classes
            for entry in eq_class["tokens"]
            if entry["pages"]
        )
        return members, {
            container["token"]: Sums(*map(container.get, Sums._fields))
            for container in containers
        }

    for batch in batches:
        slot_values = [
            _extract_slot_values(row, *template)
            for row, template in _iter_rows_with_templates(batch, parse_template)
        ]
        yield {"page_id": batch["page_id"], "url": batch["url"], "slots": slot_values}


def _extract_slot_values(
    row: dict, members: dict, host_sums: dict
) -> list[tuple[int | None, str, bool]]:
    slots, _ = _assign_slots(row["tokens"], members)
    article_positions = find_article_blocks(_page(row), members, host_sums)
    return [
        (slots[pos], text, pos in article_positions)
        for pos, text in enumerate(row["texts"])
        if text and (pos in article_positions or row["tokens"][pos] not in members)
    ]
