import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, capture_stored_plans, text
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tractlens.llm import jobs, jobs_sql
from tractlens.llm.exact_duplicates import (
    LEDGER_TABLE,
    resolve_duplicate_groups,
    drop_exact_duplicates,
    track_duplicates,
)
from tractlens.sources.releases import Release, publishing

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "land ing").mkdir()
    return tmp_path / "land ing"


def land(landing_dir, name: str, rows) -> None:
    ids, texts = zip(*rows)
    rows = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    pq.write_table(rows, landing_dir / f"{name}.parquet")


def test_sample_matches_sql_reference(spark, sample_dir):
    expected = run_sql(jobs_sql.EXACT_DUPLICATE_GROUPS, sample_dir)
    assert_same_rows(jobs.exact_duplicate_groups(spark, sample_dir), expected)


def test_groups_match_brute_force_for_published_table_with_null_texts(
    spark, output_dir
):
    rng, groups = random.Random(0), defaultdict(list)
    rows = [(i, rng.choice([None, "", " ", "é", text(i % 150, 3)])) for i in range(400)]
    with publishing(spark, output_dir) as release:
        release.write("documents", documents(spark, rows[:300]))
    with publishing(spark, output_dir) as release:
        release.append("documents", documents(spark, rows[300:]))
    for doc_id, content in rows:
        groups[hashlib.sha256((content or "").encode()).hexdigest()].append(doc_id)
    assert collect_sorted_rows(
        jobs.exact_duplicate_groups(spark, output_dir)
    ) == sorted(
        (i, ids[-1], len(ids), i == ids[-1], digest)
        for digest, ids in groups.items()
        for i in ids
    )


def test_highly_compressible_texts_are_not_broadcast(spark, landing, monkeypatch):
    plans = capture_stored_plans(monkeypatch)
    land(landing, "a", [(i, f"{i // 2} {'la ' * 50_000}") for i in range(200)])
    assert (
        resolve_duplicate_groups(track_duplicates(spark, str(landing)))
        .filter("kept")
        .count()
        == 100
    )
    (fetch_plan,) = (plan for plan in plans if "no longer in" in plan)
    assert (
        "SortMergeJoin [locator" in fetch_plan
        and fetch_plan.count("BroadcastExchange") == 1
    )


def test_files_without_matching_originals_are_not_reread(spark, landing, output_dir):
    land(landing, "a", [(1, "one")])
    land(landing, "b", [(2, "two")])
    track_duplicates(spark, str(landing), output_dir)
    (landing / "b.parquet").write_text("damaged on purpose")
    land(landing, "c", [(3, "one")])
    ledger_df = track_duplicates(spark, str(landing), output_dir)
    assert collect_sorted_rows(ledger_df, "doc_id", "first_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_state_survives_stream_restart_and_failed_batch(
    spark, landing, output_dir, monkeypatch
):
    land(landing, "a", [(1, "one"), (5, "one"), (2, "two")])
    assert track_duplicates(spark, str(landing), output_dir).count() == 3

    land(landing, "b", [(9, "one"), (0, "two"), (3, "three")])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(Release, "commit", lambda release: 1 / 0)
        track_duplicates(spark, str(landing), output_dir)
    ledger_df = track_duplicates(spark, str(landing), output_dir)

    assert collect_sorted_rows(ledger_df, "doc_id", "first_id") == [
        (0, 2),
        (1, 5),
        (2, 2),
        (3, 3),
        (5, 5),
        (9, 5),
    ]
    assert collect_sorted_rows(
        resolve_duplicate_groups(ledger_df).filter("kept"), *DEDUP_COLUMNS[:3]
    ) == [(2, 2, 2), (3, 3, 1), (9, 9, 3)]
    state_df = spark.read.format("state-metadata").load(
        f"{output_dir}/_progress/{LEDGER_TABLE}"
    )
    assert collect_sorted_rows(state_df, "operatorName") == [("stateStoreSave",)]


def test_hash_collisions_do_not_merge_different_texts(spark, landing):
    land(landing, "a", [(1, "aa"), (2, "bb"), (3, "aa"), (4, "c")])
    land(landing, "b", [(5, "bb"), (6, "aa"), (7, "dd"), (8, "c")])
    ledger_df = track_duplicates(
        spark,
        str(landing),
        files_per_batch=1,
        digest=lambda text_col: F.length(text_col).cast("string").cast("binary"),
    )
    keep_id_by_doc_id = dict(
        collect_sorted_rows(resolve_duplicate_groups(ledger_df), "doc_id", "keep_id")
    )
    assert keep_id_by_doc_id == {1: 6, 2: 5, 3: 6, 4: 8, 5: 5, 6: 6, 7: 7, 8: 8}


def test_duplicate_verification_fails_when_original_is_missing(
    spark, landing, output_dir
):
    land(landing, "a", [(1, "one"), (2, "two")])
    track_duplicates(spark, str(landing), output_dir)
    land(landing, "a", [(1, "one")])
    land(landing, "b", [(3, "two")])
    with pytest.raises(Exception, match="no longer in .*a.parquet"):
        track_duplicates(spark, str(landing), output_dir)


def test_handles_edge_case_rows_and_hot_key(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    long_text = text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (3, "A"),
        (None, "a"),
        (None, "a "),
        (4, long_text),
    ]
    docs = documents(
        spark, [*rows, (5, long_text + "."), *((i, "hot") for i in range(100, 3000))]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (2, ""),
        (3, "A"),
        (3, "a"),
        (4, long_text),
        (5, long_text + "."),
        (2999, "hot"),
        (None, "a "),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "locator") == [
        (*row, "theirs") for row in expected
    ]


def test_handles_empty_input(spark, landing):
    assert resolve_duplicate_groups(track_duplicates(spark, str(landing))).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
