import struct
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tests.llm.support import documents, load_reference_tokenizer, sample_rows, text
from tests.support import collect_sorted_rows
from tractlens.llm import jobs, tokenization
from tractlens.llm.checksums import crc32c
from tractlens.llm.ranges import compute_range_bounds
from tractlens.llm.token_records import (
    frame_records,
    read_token_records,
    write_token_records,
)
from tractlens.llm.tokenization import Encoder, get_tokenizer_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"a Z é ß Σ я İ × 中 😀 7 . , ' 's 'll | _ q <|endoftext|> ́".split(),
    *[" ", "  ", "\n", "\t", "\r\n", " ", "　", "\x85", "\x1c", "\x00"],
]


@cache
def both_encoders(name: str):
    return load_reference_tokenizer(name), Encoder(get_tokenizer_path(name).read_text())


def reference_token_bytes(content: str | None) -> bytes:
    ids = (
        both_encoders(BYTE_LEVEL_TOKENIZER)[0]
        .encode(content or "", add_special_tokens=False)
        .ids
    )
    return np.array([*ids, 0], "<u4").tobytes()


def bitwise_crc32c(content: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in content:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def assert_same_encoding(reference, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 9)
    expected = [
        [*reference.encode(content, add_special_tokens=False).ids, 9]
        for content in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()))
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    reference, encoder = both_encoders(name)
    assert encoder.works_by_parts
    assert_same_encoding(reference, encoder, texts)


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    reference = load_reference_tokenizer(BYTE_LEVEL_TOKENIZER)
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(reference.to_str())
    assert not encoder.works_by_parts
    assert_same_encoding(reference, encoder, ["it's here, now.", ""])


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_PARTS", 10)
    for seed in (1, 2, 1):
        assert_same_encoding(*both_encoders(BYTE_LEVEL_TOKENIZER), [text(seed, 600)])


@settings(deadline=None)
@given(st.lists(st.binary(min_size=4, max_size=1500), min_size=1, max_size=5))
def test_crc32c_matches_bitwise_reference(records):
    records = [*records, records[0] * 70]
    assert crc32c(records).tolist() == [bitwise_crc32c(record) for record in records]


def test_frame_matches_tfrecord_format():
    def mask_checksum(checksum: int) -> bytes:
        return struct.pack(
            "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 9)
    expected = (
        length
        + mask_checksum(bitwise_crc32c(length))
        + b"123456789"
        + mask_checksum(0xE3069283)
    )
    assert frame_records([b"123456789"]) == [expected]


def test_sample_documents_round_trip(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], reference_token_bytes(row["text"]))
        for row in sample_rows(sample_dir, "documents")
    )
    starts = accumulate((len(ids) // 4 for _, ids in docs), initial=0)
    assert collect_sorted_rows(jobs.export_token_ids(spark, sample_dir)) == [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(docs, starts)
    ]


def test_edge_case_rows_round_trip_across_files_ordered_and_shuffled(spark, output_dir):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, text(0, 80_000)),
    ]
    rows += [(doc_id, text(doc_id, 40)) for doc_id in range(3, 400)]
    docs_df = documents(spark, rows[::-1])
    manifest_df = write_token_records(
        docs_df, output_dir, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 0, 20_000
    )
    assert manifest_df.count() > 3

    encoded_docs = [reference_token_bytes(content) for _, content in rows]
    starts = accumulate((len(ids) // 4 for ids in encoded_docs), initial=0)
    expected = [
        (start, row[0], ids) for start, row, ids in zip(starts, rows, encoded_docs)
    ]
    assert (
        collect_sorted_rows(
            read_token_records(spark, output_dir), "start", "doc_id", "ids"
        )
        == expected
    )

    shuffled, same_seed, other_seed = (
        read_token_records(spark, output_dir, seed).toArrow() for seed in (1, 1, 2)
    )
    assert collect_sorted_rows(shuffled, "start", "doc_id", "ids") == expected
    assert (
        shuffled["start"].to_pylist()
        == same_seed["start"].to_pylist()
        != other_seed["start"].to_pylist()
    )


def test_read_fails_on_flipped_bit(spark, output_dir):
    docs_df = documents(spark, [(1, text(1, 50))])
    entry = write_token_records(
        docs_df, output_dir, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 0
    ).first()
    # Deliberately corrupt the file.
    content = bytearray(Path(output_dir, entry.file).read_bytes())
    content[40] ^= 1
    Path(output_dir, entry.file).write_bytes(content)
    with pytest.raises(Exception, match="does not match its length or checksums"):
        read_token_records(spark, output_dir).count()


def test_empty_input(spark, output_dir):
    write_token_records(
        documents(spark, []), output_dir, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 0
    )
    assert read_token_records(spark, output_dir).count() == 0


def test_range_partitioning_splits_skewed_key(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "id AS tiebreak"
    )
    partitioned_df = compute_range_bounds(
        skewed_df, ["key", "tiebreak"], F.lit(1), 1000
    ).sort(skewed_df)
    sizes = [
        size
        for _, size in collect_sorted_rows(partitioned_df.groupBy("range_no").count())
    ]
    assert len(sizes) > 20 and max(sizes) < 2000
    keys = [(row.key is not None, row.tiebreak) for row in partitioned_df.collect()]
    assert keys == sorted(keys)
