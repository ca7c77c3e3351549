import random

import pytest

from tests.llm.support import (
    documents,
    get_physical_plan,
    prose,
    capture_stored_plans,
    table,
    text,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tractlens.llm import jobs, jobs_sql, phrase_index
from tractlens.llm.decontamination import drop_contaminated, find_contamination
from tractlens.llm.phrase_index import PhraseIndex


def benchmark(spark, rows):
    return table(spark, rows, "item_id bigint, text string")


def contains_subsequence(words: list[str], subsequence: list[str]) -> bool:
    remaining = iter(words)
    return all(word in remaining for word in subsequence)


def brute_force_contamination(
    words: list[str], items: dict[int, list[str]], ngram_size: int, slop: int
) -> tuple:
    matched_positions, matched_item_ids = set(), set()
    for item_id, item in items.items():
        for ngram in (
            item[i : i + ngram_size] for i in range(max(len(item) - ngram_size + 1, 1))
        ):
            for start in range(len(words)):
                for end in range(
                    start + 1, min(start + len(ngram) + slop, len(words)) + 1
                ):
                    span = words[start:end]
                    has_shorter_match = contains_subsequence(
                        span[1:], ngram
                    ) or contains_subsequence(span[:-1], ngram)
                    if contains_subsequence(span, ngram) and not has_shorter_match:
                        matched_positions.update(range(start, end))
                        matched_item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


def test_sample_matches_sql_reference(spark, sample_dir):
    expected = run_sql(jobs_sql.BENCHMARK_OVERLAP, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_overlap(spark, sample_dir), expected)


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_matches_brute_force_across_segments_and_bundles(
    spark, settings, monkeypatch, slop
):
    monkeypatch.setattr(phrase_index, "_BUNDLE_PHRASES", 3)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rng = random.Random(slop)
    docs = [rng.choices("aaabbcdef", k=rng.randint(0, 30)) for _ in range(150)]
    items = {i: rng.choices("aabcdefg", k=rng.randint(3, 7)) for i in range(5, 17)}
    index = PhraseIndex.build(
        documents(spark, enumerate(map(" ".join, docs))), segment_bytes=400
    )
    benchmark_df = benchmark(spark, [(i, " ".join(item)) for i, item in items.items()])
    actual = sorted(find_contamination(index, benchmark_df, 5, slop).collect())
    assert [row[1:] for row in actual] == [
        brute_force_contamination(words, items, 5, slop) for words in docs
    ]


def test_persisted_index_returns_phrase_positions(spark, output_dir):
    PhraseIndex.build(
        documents(spark, [(1, "The quick, quick Fox_and the École fox")]), output_dir
    )
    rows = [
        ("x", ["quick", "fox"]),
        ("y", ["the", "fox"]),
        ("z", ["école"]),
        ("none", []),
    ]
    phrases_df = table(spark, rows, "item_id string, words array<string>")
    index = PhraseIndex(spark.read.parquet(output_dir))
    assert collect_sorted_rows(index.search(phrases_df), "item_id", "start", "end") == [
        ("x", 2, 4)
    ]
    proximity_matches = collect_sorted_rows(
        index.search(phrases_df, slop=1), "item_id", "start", "end"
    )
    assert proximity_matches == [("x", 2, 4), ("y", 5, 8)]


def test_large_benchmark_scans_index_once(spark, settings, monkeypatch):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )
    benchmark_df = benchmark(spark, [(i, text(i, 40)) for i in range(8000)])
    rows = [(1, None), (2, f"{text(7, 25)} {text(7999, 10)}"), (3, text(8, 9))]
    index = PhraseIndex.build(documents(spark, rows))
    plans = capture_stored_plans(monkeypatch)
    result_df = find_contamination(index, benchmark_df)
    assert sorted(result_df.collect()) == [
        (1, 0, 0, []),
        (2, 35, 35, ["7", "7999"]),
        (3, 9, 0, []),
    ]

    scans = [
        line
        for line in "\n".join([*plans, get_physical_plan(result_df)]).split("\n")
        if "Scan" in line
    ]
    assert sum("/index-" in line and "gaps#" in line for line in scans) == 1


def test_handles_edge_case_rows(spark):
    item = prose(1, 14)
    leaked_text = " ".join(item[2:12]).upper()
    near_miss = " ".join(item[:9])
    clean_rows = [(1, None), (2, ""), (3, near_miss), (3, near_miss), (None, "?")]
    contaminated_rows = [
        (3, leaked_text),
        (None, f"{text(2, 100_000)} {leaked_text}"),
        (4, "la " * 200_000),
        (5, "a b short"),
    ]
    items = [
        (1, " ".join(item)),
        (1, "la " * 30),
        (None, "Short!"),
        (2, None),
        (3, "..."),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == clean_rows


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    docs = documents(spark, [(1, "a"), (2, "")])
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 2
