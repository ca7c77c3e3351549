"""Positional inverted index with phrase and proximity search.

The index is partitioned by document: each segment covers a few megabytes of text and has one
posting list per term. Posting lists are therefore bounded by the segment size, even for very
frequent terms, and building the index requires no shuffle. A search scans the index once to load
the posting lists of the query terms. Each phrase is joined to the segments that contain its rarest
term, and its posting lists are intersected within each of those segments.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.llm.bloom import bloom_prefilter
from tractlens.llm.ragged import (
    expand_ranges,
    from_binary,
    lengths_to_offsets,
    iter_bounded_slices,
    to_binary,
)
from tractlens.llm.runtime import ColumnBatch, map_batches, split_batches_by_size, store
from tractlens.llm.texts import text_or_empty
from tractlens.llm.words import split_words
from tractlens.operators.joins import lookup_join
from tractlens.sources.workspace import create_literal_table, new_temp_table_path

MATCH_COLUMNS = "segment bigint, doc_no int, item_id string, start bigint, end bigint"

# Maximum number of phrases with the same rarest term to pack into one row.
_BUNDLE_PHRASES = 4096

# Sentinel term for the row that lists a segment's documents. Safe because words are never empty.
_DOCUMENTS = ""

# Number of rarest-term occurrences that a task processes per pass.
_CANDIDATES_PER_PASS = 500_000


@dataclass(frozen=True)
class PhraseIndex:
    """A DataFrame-backed inverted index. Reload it with ``PhraseIndex(spark.read.parquet(path))``.

    Rows with a ``term`` store its delta-encoded positions within the segment in ``gaps``, as
    little-endian 32-bit integers. Each segment also has one row with a null ``term``, which stores
    its ``doc_keys`` and the documents' start and end positions in ``doc_offsets``.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        location: str | None = None,
        key: str = "doc_id",
        segment_bytes: int = 16 * 1024**2,
    ) -> "PhraseIndex":
        """Index all words in ``text``, writing to the cluster's shared directory by default.

        Each row is a separate document, even if its key is null or duplicated. A null text has no
        words. A text longer than ``segment_bytes`` gets its own segment. Empty input gives an empty
        index, and other columns are ignored regardless of name.
        """
        spark = docs.sparkSession
        key_type = docs.schema[key].dataType.simpleString()
        schema = (
            "segment bigint, term string, gaps binary, "
            f"doc_keys array<{key_type}>, doc_offsets array<bigint>"
        )
        texts = docs.select(F.col(key).alias("key"), text_or_empty())
        location = location or new_temp_table_path(spark, "index")
        segments = map_batches(
            texts, partial(_build_inverted_index, segment_bytes), schema
        )
        segments.write.parquet(location, compression="zstd")
        return cls(spark.read.schema(schema).parquet(location))

    def documents(self) -> DataFrame:
        """Return each document's ``segment``, ``doc_no``, ``key`` and ``n_words``."""
        ends = F.slice("doc_offsets", 2, F.size("doc_keys"))
        lengths = F.transform(ends, lambda end, i: end - F.get("doc_offsets", i))
        entries = F.arrays_zip(F.col("doc_keys").alias("key"), lengths.alias("n_words"))
        exploded = self.rows.filter("term IS NULL").select(
            "segment", F.posexplode(entries)
        )
        return exploded.select("segment", F.col("pos").alias("doc_no"), "col.*")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find occurrences of the phrases, each given as an ``item_id`` and an array of ``words``.

        A match contains the phrase's words in order, with at most ``slop`` other words in between,
        and contains no shorter match. Each result row covers a document's words from ``start`` to
        ``end`` (exclusive). Overlapping matches of the same item may be merged.
        """
        phrases = phrases.select(F.col("item_id").cast("string"), "words").filter(
            "size(words) > 0"
        )
        phrases = store(
            phrases.withColumn("phrase_no", F.monotonically_increasing_id())
        )
        terms = phrases.select(
            "phrase_no", F.explode(F.array_distinct("words")).alias("term")
        )
        sentinel = create_literal_table(
            self.rows.sparkSession, [(_DOCUMENTS,)], "term string"
        )
        index_rows = self.rows.drop("doc_keys").fillna(_DOCUMENTS, "term")
        prefiltered = bloom_prefilter(
            index_rows, terms.select("term").union(sentinel), "term"
        )
        postings = store(prefiltered.withColumn("size", F.length("gaps")))

        segment_terms = postings.filter("size > 0").select("segment", "term", "size")
        routed = lookup_join(
            segment_terms,
            store(_group_by_rarest_term(phrases, terms, segment_terms)),
            ["term"],
            "inner",
        )
        # Sort postings first so a task can load one segment and then stream any number of phrases.
        combined = postings.unionByName(
            routed.select("segment", "phrases"), allowMissingColumns=True
        )
        ordered = combined.repartition("segment").sortWithinPartitions(
            "segment", F.isnull("term")
        )
        return map_batches(ordered, partial(_search_segments, slop), MATCH_COLUMNS)


def _group_by_rarest_term(
    phrases: DataFrame, terms: DataFrame, segment_terms: DataFrame
) -> DataFrame:
    """Group ``phrases`` by their rarest ``term``, dropping any with a word not in the index."""
    sizes = store(segment_terms.groupBy("term").agg(F.sum("size").alias("size")))
    rarest = F.min(F.struct(F.zeroifnull("size").alias("size"), "term")).alias("rarest")
    rarest_terms = lookup_join(terms, sizes, ["term"]).groupBy("phrase_no").agg(rarest)
    phrase = F.struct("item_id", F.array_join("words", " ").alias("words"))
    return (
        phrases.hint("merge")
        .join(rarest_terms.filter("rarest.size > 0"), "phrase_no")
        .groupBy(
            F.col("rarest.term").alias("term"),
            F.expr(f"phrase_no div {_BUNDLE_PHRASES}"),
        )
        .agg(F.collect_set(phrase).alias("phrases"))
        .select("term", "phrases")
    )


def _build_inverted_index(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    first_segment = TaskContext.get().partitionId() << 32
    for segment, docs in enumerate(
        split_batches_by_size(batches, "text", segment_bytes), first_segment
    ):
        terms, codes, doc_offsets = split_words(docs["text"])
        yield {
            "segment": [segment],
            "term": [None],
            "gaps": [None],
            "doc_keys": pa.ListArray.from_arrays([0, len(docs)], docs["key"]),
            "doc_offsets": [doc_offsets],
        }
        positions = np.sort(
            codes.astype(np.int64) << 32 | np.arange(len(codes))
        ).astype("<u4")
        offsets = lengths_to_offsets(np.bincount(codes, minlength=len(terms)))
        gaps = np.diff(positions, prepend=np.uint32(0))
        gaps[offsets[:-1]] = positions[offsets[:-1]]
        yield {
            "segment": np.full(len(terms), segment),
            "term": terms,
            "gaps": to_binary(gaps, offsets),
            "doc_keys": pa.nulls(len(terms)),
            "doc_offsets": pa.nulls(len(terms)),
        }


class _Postings:
    """The posting lists of one segment, stored as a sorted array of (term, position) keys."""

    # Key stride between terms, large enough that a proximity check never matches another term.
    _SPACING = 2**34

    def __init__(self, rows: pa.Table):
        postings = rows.filter(rows["gaps"].is_valid())
        self.doc_offsets = pc.list_flatten(rows["doc_offsets"]).to_numpy()
        self._terms = postings["term"].combine_chunks()
        gaps, offsets = from_binary(postings["gaps"], "<u4")
        term_ids = np.arange(len(postings))
        counts = np.diff(offsets)
        cumsum = lengths_to_offsets(gaps)
        keys = cumsum[1:] + np.repeat(
            term_ids * self._SPACING - cumsum[offsets[:-1]], counts
        )
        self._keys = np.concatenate(
            [[-self._SPACING], keys, [len(postings) * self._SPACING]]
        )
        self.counts = np.append(counts, 0)
        self._firsts = offsets + 1

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Map words to term ids. Words not in the segment share one id with no positions."""
        return pc.index_in(words, self._terms).fill_null(len(self._terms)).to_numpy()

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self._keys[expand_ranges(self._firsts[term_ids], self.counts[term_ids])]
            % self._SPACING
        )

    def first_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position >= the given one, or a large positive sentinel."""
        base = term_ids.astype(np.int64) * self._SPACING
        nearest = self._keys[np.searchsorted(self._keys, base + positions)] - base
        return np.minimum(nearest, self._SPACING // 2)

    def last_until(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position <= the given one, or a large negative sentinel."""
        base = term_ids.astype(np.int64) * self._SPACING
        nearest = (
            self._keys[np.searchsorted(self._keys, base + positions, "right") - 1]
            - base
        )
        return np.maximum(nearest, -self._SPACING // 2)


def _search_segments(
    slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for segment, group in groupby(
        _split_batches_by_segment(batches), lambda batch: batch["segment"][0].as_py()
    ):
        posting_batches, postings = [], None
        for batch in group:
            if batch["term"][0].is_valid:
                posting_batches.append(batch)
            else:
                postings = postings or _Postings(pa.Table.from_batches(posting_batches))
                yield _find(segment, postings, batch["phrases"].flatten(), slop)


def _split_batches_by_segment(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds either posting lists or phrases for a single segment."""
    for batch in batches:
        is_posting = batch["term"].is_valid().to_numpy(zero_copy_only=False)
        boundaries = (
            np.flatnonzero(np.diff(batch["segment"].to_numpy()) | np.diff(is_posting))
            + 1
        )
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _find(
    segment: int, postings: _Postings, phrases: pa.StructArray, slop: int
) -> ColumnBatch:
    words = pc.split_pattern(phrases.field("words"), " ")
    doc_offsets = postings.doc_offsets
    term_ids = postings.numbers(words.flatten())
    lengths = words.value_lengths().to_numpy()
    item_ids = phrases.field("item_id").dictionary_encode("encode")

    def get_doc_no(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(doc_offsets, positions, "right") - 1

    matches = [np.zeros((3, 0), np.int64)]
    for length in np.unique(lengths):
        items = item_ids.indices.to_numpy()[lengths == length]
        term_matrix = term_ids[
            lengths_to_offsets(lengths)[:-1][lengths == length, None]
            + np.arange(length)
        ]
        min_counts = postings.counts[term_matrix].min(axis=1)
        candidates = np.flatnonzero(min_counts)
        for chunk in iter_bounded_slices(min_counts[candidates], _CANDIDATES_PER_PASS):
            selected = candidates[chunk]
            phrase_idx, first, last = _intersect_postings(
                postings, term_matrix[selected], slop
            )
            same_doc = get_doc_no(first) == get_doc_no(last)
            matches.append(
                _merge_overlapping_spans(
                    items[selected][phrase_idx[same_doc]],
                    first[same_doc],
                    last[same_doc],
                )
            )
    item_idx, first, last = _merge_overlapping_spans(*np.concatenate(matches, axis=1))
    doc_no = get_doc_no(first)
    return {
        "segment": np.full(len(item_idx), segment),
        "doc_no": doc_no,
        "item_id": item_ids.dictionary.take(item_idx),
        "start": first - doc_offsets[doc_no],
        "end": last + 1 - doc_offsets[doc_no],
    }


def _intersect_postings(
    postings: _Postings, term_matrix: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return each match's row index in ``term_matrix`` and its first and last positions."""
    by_rarity = np.argsort(postings.counts[term_matrix], axis=1, kind="stable")
    rarest = term_matrix[np.arange(len(term_matrix)), by_rarity[:, 0]]
    phrase_idx = np.repeat(np.arange(len(term_matrix)), postings.counts[rarest])
    # Each term's position minus its offset in the phrase must give the same start, within slop.
    start = postings.positions(rarest) - by_rarity[phrase_idx, 0]
    for offsets in by_rarity.T[1:]:
        expected = start + offsets[phrase_idx]
        nearest = postings.first_from(
            term_matrix[phrase_idx, offsets[phrase_idx]], expected - slop
        )
        within_slop = nearest <= expected + slop
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
    if slop == 0:
        return phrase_idx, start, start + term_matrix.shape[1] - 1
    return _match_in_order(postings, term_matrix, phrase_idx, start, slop)


def _match_in_order(
    postings: _Postings,
    term_matrix: np.ndarray,
    phrase_idx: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, ...]:
    """Match terms forward from each candidate start, then backward to find the minimal span."""
    last = (start[:, None] - np.arange(slop + 1)).ravel() - 1
    phrase_idx = np.repeat(phrase_idx, slop + 1)
    for term_ids in term_matrix.T:
        last = postings.first_from(term_ids[phrase_idx], last + 1)
    first = last + 1
    for term_ids in term_matrix.T[::-1]:
        first = postings.last_until(term_ids[phrase_idx], first - 1)
    within_slop = last - first < term_matrix.shape[1] + slop
    return phrase_idx[within_slop], first[within_slop], last[within_slop]


def _merge_overlapping_spans(
    item_idx: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Merge overlapping spans that belong to the same item."""
    if len(item_idx) == 0:
        return np.zeros((3, 0), np.int64)
    order = np.lexsort((first, item_idx))
    item_idx = item_idx[order].astype(np.int64)
    first = first[order]
    last = last[order]
    running_max = np.maximum.accumulate(item_idx << 32 | last)
    group_starts = np.flatnonzero(
        np.append(True, (item_idx << 32 | first)[1:] > running_max[:-1])
    )
    return np.stack(
        [
            item_idx[group_starts],
            first[group_starts],
            np.maximum.reduceat(last, group_starts),
        ]
    )
