"""Detect benchmark contamination in a training corpus using its positional index."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractlens.llm.phrase_index import PhraseIndex
from tractlens.llm.runtime import materialize_and_clean_up
from tractlens.llm.texts import text_key, text_or_empty
from tractlens.llm.words import WORD_PATTERN
from tractlens.operators.joins import lookup_join


def build_benchmark_windows(benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Return the ``item_id`` and ``words`` of every sliding window over each item's ``text``.

    An item shorter than ``window_words`` yields one window. An item with no words or null text
    yields none.
    """
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    items = benchmark.select("item_id", words.alias("words")).filter("size(words) > 0")
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = items.withColumn("first", F.explode(window_starts))
    return windows.select(
        "item_id", F.slice("words", "first", window_words).alias("words")
    )


def find_contamination(
    index: PhraseIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_hit`` and ``items`` for each indexed document.

    ``n_hit`` counts the words covered by any benchmark window match, and ``items`` lists the ids of
    the matching items, sorted as strings. A match may contain up to ``slop`` extra words, which
    also count towards ``n_hit``.

    Items that share an id count as one. An item with a null id contributes to ``n_hit`` but is not
    listed. An empty benchmark matches nothing, and an empty index returns no rows. Null text has
    no words.
    """
    doc_keys = ["segment", "doc_no"]
    matches = index.search(build_benchmark_windows(benchmark, window_words), slop)
    doc_window = Window.partitionBy(doc_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.greatest(F.col("end") - F.greatest("start", prev_max_end), F.lit(0))
    hits = (
        matches.withColumn("new_words", new_words)
        .groupBy(doc_keys)
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
    )
    return (
        index.documents()
        .join(hits, doc_keys, "left")
        .select(
            "key",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array()).alias("items"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        index = PhraseIndex.build(docs.select(text_key(), "text"), key="text_key")
        contamination = find_contamination(index, benchmark, window_words)
        return (
            contamination.filter("n_hit > 0").selectExpr("key AS text_key").distinct()
        )

    contaminated_keys = materialize_and_clean_up(
        docs.sparkSession, find_contaminated_keys
    )
    keyed_docs = docs.select(text_key(), F.struct("*").alias("row"))
    return lookup_join(keyed_docs, contaminated_keys, ["text_key"], "left_anti").select(
        "row.*"
    )
