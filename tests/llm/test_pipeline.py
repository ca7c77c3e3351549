import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import documents, load_reference_tokenizer, sample_rows, text
from tests.support import collect_sorted_rows, write_tables
from tractlens.llm import jobs
from tractlens.llm.runtime import store
from tractlens.sources.releases import current_release


@pytest.fixture(scope="module")
def planted_dir(sample_dir, tmp_path_factory):
    """Write the sample data plus edge cases and a test case per stage, with IDs from 5000."""
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    benchmark = pq.read_table(f"{sample_dir}/benchmark.parquet")
    english_docs = [
        row["text"].split()
        for row in sample_rows(sample_dir, "documents")
        if row["lang"] == "en"
    ]
    exact_dup_text, near_dup_text, contamination_text, null_id_text = [
        " ".join(words[::-1]) for words in english_docs if len(words) > 300
    ][:4]
    injected_cases = [
        *[(5000, None), (5001, ""), (5002, "1234 5678")],
        *[(5003, exact_dup_text), (5004, exact_dup_text), (5004, exact_dup_text)],
        *[(5005, near_dup_text), (5006, f"{near_dup_text} the end")],
        *[(5007, f"{contamination_text} {benchmark['text'][0]}"), (None, null_id_text)],
        (5008, " ".join(random.Random(0).choices(sum(english_docs, []), k=300_000))),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in injected_cases]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(rows, docs.schema)])
    for name in ("row", "rejected", "text_key", "_metadata"):
        docs = docs.append_column(name, pa.repeat("theirs", len(docs)))
    return write_tables(
        tmp_path_factory.mktemp("planted"), documents=docs, benchmark=benchmark
    )


def test_each_stage_drops_expected_rows(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    schema, remaining_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = store(stage(spark, docs, planted_dir))
        injected_df = docs.filter("doc_id >= 5000 OR doc_id IS NULL")
        injected_df = (
            injected_df.filter("piece = 0") if name == "packing" else injected_df
        )
        remaining_ids[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(injected_df, "doc_id")
        ]
    assert remaining_ids == {
        "language_id": [5003, 5004, 5004, 5005, 5006, 5007, 5008, None],
        "exact_dedup": [5004, 5005, 5006, 5007, 5008, None],
        "near_dedup": [5004, 5005, 5007, 5008, None],
        "decontamination": [5004, 5005, 5008, None],
        "packing": [5004, 5005, 5008, None],
    }


def test_packing_stage_publishes_all_tokens_at_layout_offsets(spark, tmp_path):
    rows = [
        (1, None),
        (None, "a"),
        (2, "a b"),
        (2, "a b"),
        (2, "b a"),
        (3, text(1, 4000)),
    ]
    docs = documents(spark, rows)
    layout = corpus_pipeline.pack_sequences(spark, docs, "unused", str(tmp_path))
    assert collect_sorted_rows(layout) == collect_sorted_rows(
        jobs.build_packing_layout(docs)
    )

    tokenizer, expected = load_reference_tokenizer("word_bpe_49k.json"), []
    for doc_id, content in rows:
        ids = np.array(
            [*tokenizer.encode(content or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, start, ids[start : start + 4096].tobytes())
            for start in range(0, len(ids), 4096)
        ]
    published = current_release(spark, str(tmp_path)).read("sequences").collect()
    sequences = {row.sequence_id: bytes(row.ids) for row in published}
    actual = [
        (
            row.doc_id,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in layout.collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert sum(len(row.ids) for row in published) == sum(
        len(ids) for *_, ids in expected
    )


def test_handles_empty_input(spark, sample_dir, tmp_path):
    tables = {
        n: pq.read_table(f"{sample_dir}/{n}.parquet")[:0]
        for n in ("documents", "benchmark")
    }
    packed = corpus_pipeline.run(spark, write_tables(tmp_path, **tables))
    assert packed.count() == 0 and "sequence_id" in packed.columns
