import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.support import pages, sample_rows, text
from tests.support import collect_sorted_rows, write_tables
from tractlens.errors import PublishError, SourceError
from tractlens.llm import jobs, shard_files
from tractlens.llm.warc import read_archives, resolve_revisits, write_archives

ROWS = [(i, f"http://a.example/{i}", f"<p>{text(i % 250, 100)}") for i in range(300)]
SMALL_FILE_OPTIONS = {"shard_bytes": 60_000, "file_bytes": 12_000}


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def contents(directory: str) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in Path(directory).glob("[!.]*")}


def members(content: bytes):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def test_sample_pages_round_trip(spark, sample_dir):
    payloads = {
        row["page_id"]: row["html"].encode() for row in sample_rows(sample_dir, "pages")
    }
    assert collect_sorted_rows(jobs.archive_pages(spark, sample_dir).drop("file")) == [
        (page_id, len(payload), sha1_base32(payload), "response", None)
        for page_id, payload in sorted(payloads.items())
    ]


def test_payload_deduplication_matches_brute_force(spark, tmp_path):
    rows = [*ROWS, (300, None, None), (301, "", "")]
    rows += [(i, *ROWS[0][1:]) for i in range(302, 400)]
    data_dir = write_tables(
        tmp_path, pages=pa.table([*zip(*rows)], ["page_id", "url", "html"])
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    expected = []
    for page_id, payload in payloads.items():
        canonical_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        record_fields = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), sha1_base32(payload), *record_fields))
    assert (
        collect_sorted_rows(jobs.archive_pages(spark, data_dir).drop("file"))
        == expected
    )


def test_files_are_sorted_rolled_by_size_and_well_formed(spark, output_dir):
    manifest = sorted(
        write_archives(pages(spark, ROWS), output_dir, **SMALL_FILE_OPTIONS).collect()
    )
    assert len(manifest) > len({entry.file[:11] for entry in manifest}) > 3

    page_ids = []
    for entry in manifest:
        content = contents(output_dir)[entry.file]
        assert (len(content), hashlib.sha256(content).hexdigest()) == (
            entry.bytes,
            entry.sha256,
        )
        assert entry.bytes <= SMALL_FILE_OPTIONS["file_bytes"]
        for i, record in enumerate(members(content)):
            header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (version, fields["WARC-Type"] == "warcinfo") == ("WARC/1.1", i == 0)
            assert fields["Content-Length"] == str(len(block))
            assert fields["WARC-Block-Digest"] == f"sha1:{sha1_base32(block)}"
            page_ids += [int(fields["Page-ID"])] if i else []
    assert page_ids == list(range(300))


def test_output_is_byte_identical_regardless_of_order_and_partitioning(
    spark, tmp_path, settings
):
    write_archives(pages(spark, ROWS), str(tmp_path / "one"), **SMALL_FILE_OPTIONS)
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    write_archives(
        pages(spark, ROWS[::-1]).repartition(5),
        str(tmp_path / "two"),
        **SMALL_FILE_OPTIONS,
    )
    assert contents(tmp_path / "one") == contents(tmp_path / "two")


def test_revisits_and_edge_case_rows(spark, output_dir):
    long_text = text(1, 200_000)
    text_with_delimiters = "é\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        *[(1, "u", "same"), (3, "v", "same"), (2, None, "same"), (None, "w", "same")],
        *[
            (4, "u", None),
            (5, "u", ""),
            (6, "u", text_with_delimiters),
            (6, "u", text_with_delimiters),
        ],
        (7, "a b\r\nX: y", long_text),
    ]
    write_archives(
        pages(spark, rows), output_dir, revisit_from_bytes=1, file_bytes=2000
    )
    records_df = read_archives(spark, output_dir)
    actual = collect_sorted_rows(
        resolve_revisits(records_df),
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
    )
    assert actual == [
        *[(1, "revisit", 3, 4), (2, "revisit", 3, 4), (3, "response", None, 4)],
        *[(4, "response", None, 0), (5, "response", None, 0)],
        *[
            (6, "response", None, 18),
            (6, "revisit", 6, 18),
            (7, "response", None, len(long_text)),
        ],
        (None, "revisit", 3, 4),
    ]
    stored_df = records_df.filter("page_id > 5 AND payload IS NOT NULL")
    assert collect_sorted_rows(stored_df, "url", "payload") == [
        ("a%20b%0D%0AX:%20y", long_text.encode()),
        ("u", text_with_delimiters.encode()),
    ]


def test_archives_are_published_only_after_manifest_commit(
    spark, output_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(shard_files, "commit_manifest", lambda *args: 1 / 0)
        write_archives(pages(spark, ROWS), output_dir)
    with pytest.raises(SourceError):
        read_archives(spark, output_dir)

    write_archives(pages(spark, ROWS), output_dir)
    assert read_archives(spark, output_dir).count() == len(ROWS)
    assert not list(Path(output_dir).glob("*.open"))
    with pytest.raises(PublishError):
        write_archives(pages(spark, ROWS), output_dir)


def test_read_fails_on_corrupt_record(spark, output_dir):
    file = Path(
        output_dir, write_archives(pages(spark, ROWS[:3]), output_dir).first().file
    )
    # Deliberately corrupt the file.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"<p>", b"<q>"))
    )
    with pytest.raises(Exception, match="damaged record"):
        read_archives(spark, output_dir).count()


def test_empty_input(spark, output_dir):
    assert write_archives(pages(spark, []), output_dir).count() == 0
    assert resolve_revisits(read_archives(spark, output_dir)).count() == 0
