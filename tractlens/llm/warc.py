"""Read and write sharded web archives (WARC 1.1, one gzip member per record).

Output is byte-for-byte deterministic regardless of input order or partitioning: shards are
range-partitioned by page id, record ids are derived from content, and the system clock is not used.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.errors import SourceError
from tractlens.llm import shard_files
from tractlens.llm.ranges import compute_range_bounds
from tractlens.llm.runtime import ColumnBatch, map_batches, split_batches_by_size, store
from tractlens.llm.shard_files import DraftFile, ShardFolder
from tractlens.llm.texts import sha256_of, text_or_empty
from tractlens.operators.joins import lookup_join

MANIFEST_SCHEMA = (
    "file string, bytes bigint, sha256 string, records bigint, "
    "first_page_id bigint, last_page_id bigint"
)
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string, "
    "payload_digest string, payload binary, file string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_HEADER_BYTES = 500
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_SLICE_BYTES = 4 * 1024**2


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    revisit_from_bytes: int = 0,
    shard_bytes: int = 32 * 1024**2,
    file_bytes: int = 10**9,
) -> DataFrame:
    """Write a WARC record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Pages are sorted by id into shards of about ``shard_bytes`` of payload, or larger if needed to
    cap the shard count. A shard rolls over to a new file before its compressed size would exceed
    ``file_bytes``. Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page
    with the largest id is stored as a response and the others as revisit records referring to it.

    Null html becomes an empty payload, and null ids sort first. A duplicate row gets its own
    record, a revisit of the first. A record larger than ``file_bytes`` gets its own file. Empty
    input produces an empty manifest. Fails if the location already has a manifest.
    """
    spark = pages.sparkSession
    writer = _ShardWriter(
        shard_files.prepare_output_folder(spark, location), captured_at, file_bytes
    )
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        sha256_of(payload).alias("content"),
    ).withColumn("tiebreak", F.xxhash64("url", "content"))
    metadata = store(records.withColumn("size", F.length("payload")).drop("payload"))

    originals = (
        metadata.filter(F.col("size") >= revisit_from_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    # Joining the payloads to their originals would shuffle them twice. Instead, add a small marker
    # row for each duplicated payload that sorts immediately before it.
    markers = lookup_join(metadata, store(originals), ["content"], "inner").drop(
        "size", "copies"
    )
    ranges = compute_range_bounds(
        metadata, ["page_id", "tiebreak"], F.col("size") + _HEADER_BYTES, shard_bytes
    )
    shards = ranges.sort(
        records.unionByName(markers, allowMissingColumns=True),
        "url",
        "content",
        F.isnull("original"),
    )
    entries = map_batches(shards, writer, MANIFEST_SCHEMA).collect()
    shard_files.commit_manifest(
        spark, location, (entry.asDict() for entry in sorted(entries))
    )
    return shard_files.read_manifest(spark, location, MANIFEST_SCHEMA)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read the response and revisit records from committed files. Revisits have a null payload.

    All digests are verified, and a corrupt or truncated file fails the read.
    """
    manifest = shard_files.read_manifest(spark, location, MANIFEST_SCHEMA)
    return map_batches(
        manifest, partial(_read_files, ShardFolder(spark, location)), RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record with its full payload size and, for revisits, the referenced page id."""
    metadata = store(
        records.withColumn("size", F.length("payload").cast("bigint")).drop("payload")
    )
    responses = metadata.filter("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "size"
    )
    revisits = metadata.filter("record_type = 'revisit'").drop("size")
    resolved = lookup_join(revisits, targets, ["refers_to_record"])
    combined = responses.unionByName(resolved, allowMissingColumns=True)
    return combined.withColumnRenamed("size", "payload_bytes")


class _CaptureKey(NamedTuple):
    """Unique key of a record. ``repeat`` is the zero-based index among duplicate rows."""

    page_id: int | None
    url: str | None
    content: bytes
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return _record_id(
            f"{self.page_id} {self.content.hex()} {self.repeat} {self.url!a}"
        )

    @property
    def target(self) -> str:
        return (
            _PLACEHOLDER_URL if self.url is None else quote(self.url, _URL_SAFE_CHARS)
        )


@dataclass(frozen=True)
class _ShardWriter:
    """Writes the sorted rows of one shard, and yields a manifest entry for each file."""

    folder: ShardFolder
    captured_at: str
    file_bytes: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        members = self._members(batches)
        pending, file_index = next(members, None), 0
        while pending:
            shard, first_id, _ = pending
            stem = f"pages-{shard:05d}-{file_index:05d}"
            file, count, last_id = self._begin(stem), 0, None
            while pending and (
                count == 0 or file.size + len(pending[2]) <= self.file_bytes
            ):
                _, last_id, member = pending
                file.write(member)
                pending, count = next(members, None), count + 1
            summary = {
                "records": count,
                "first_page_id": first_id,
                "last_page_id": last_id,
            }
            entry = file.finish(stem, ".warc.gz") | summary
            yield {name: [value] for name, value in entry.items()}
            file_index += 1

    def _members(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, int, bytes]]:
        """Yield the shard number, page id and compressed record for each page."""
        slices = split_batches_by_size(batches, "payload", _SLICE_BYTES)
        rows = (row for batch in slices for row in batch.to_pylist())
        for key, group in groupby(
            rows, lambda row: (row["page_id"], row["url"], row["content"])
        ):
            original, repeat = None, 0
            for row in group:
                if row["payload"] is None:
                    original = _CaptureKey(**row["original"], content=row["content"])
                    continue
                record = self._page_record(
                    _CaptureKey(*key, repeat), original, row["payload"]
                )
                yield row["range_no"], row["page_id"], record
                repeat += 1

    def _begin(self, stem: str) -> DraftFile:
        file = self.folder.draft()
        headers = {"Content-Type": "application/warc-fields"}
        warcinfo = b"software: tractlens\r\nformat: WARC File Format 1.1\r\n"
        record_id = _record_id(f"{stem} {self.captured_at}")
        file.write(self._record("warcinfo", record_id, headers, warcinfo))
        return file

    def _page_record(
        self, capture: _CaptureKey, original: _CaptureKey | None, payload: bytes
    ) -> bytes:
        http_header = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n"
        ).encode()
        headers = {
            "WARC-Target-URI": capture.target,
            "WARC-Payload-Digest": _labelled_digest(payload),
            "Page-ID": capture.page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if original in (None, capture):
            return self._record(
                "response", capture.record_id, headers, http_header + payload
            )
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": self.captured_at,
        }
        return self._record("revisit", capture.record_id, headers, http_header)

    def _record(
        self, record_type: str, record_id: str, headers: dict, block: bytes
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self.captured_at,
            **headers,
            "WARC-Block-Digest": _labelled_digest(block),
            "Content-Length": len(block),
        }
        lines = [
            f"{name}: {value}\r\n"
            for name, value in headers.items()
            if value is not None
        ]
        warc_header = f"WARC/1.1\r\n{''.join(lines)}\r\n".encode()
        return zlib.compress(warc_header + block + b"\r\n\r\n", wbits=_GZIP_WBITS)


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _read_files(
    folder: ShardFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        count = 0
        with folder.open(entry["file"]) as raw, gzip.GzipFile(
            fileobj=raw, mode="rb"
        ) as stream:
            for pages in _batch_by_size(_read_pages(stream, entry["file"])):
                count += len(pages)
                yield {name: [page[name] for page in pages] for name in pages[0]}
        if count != entry["records"]:
            raise SourceError(
                f"{entry['file']} holds {count} of its {entry['records']} records."
            )


def _batch_by_size(pages: Iterator[dict]) -> Iterator[list[dict]]:
    batch, size = [], 0
    for page in pages:
        batch.append(page)
        size += len(page["payload"] or b"") + _HEADER_BYTES
        if size >= _SLICE_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _read_pages(stream: BinaryIO, file_name: str) -> Iterator[dict]:
    while version := stream.readline():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers.get("Content-Length", 0)))
        is_well_formed = version.startswith(b"WARC/") and stream.read(4) == b"\r\n\r\n"
        if not is_well_formed or headers["WARC-Block-Digest"] != _labelled_digest(
            block
        ):
            raise SourceError(f"{file_name} holds a damaged record.")
        if headers["WARC-Type"] == "warcinfo":
            continue
        payload = (
            block.partition(b"\r\n\r\n")[2]
            if headers["WARC-Type"] == "response"
            else None
        )
        if payload is not None and headers["WARC-Payload-Digest"] != _labelled_digest(
            payload
        ):
            raise SourceError(
                f"{file_name} holds a payload that does not match its digest."
            )
        yield {
            "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
            "url": (
                None
                if headers["WARC-Target-URI"] == _PLACEHOLDER_URL
                else headers["WARC-Target-URI"]
            ),
            "record_type": headers["WARC-Type"],
            "record_id": headers["WARC-Record-ID"],
            "refers_to_record": headers.get("WARC-Refers-To"),
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload,
            "file": file_name,
        }
