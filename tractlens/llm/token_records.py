"""Token ids stored as length-delimited binary records, with an offset index for random access.

A ``.tfrecord`` file contains one record per document, using standard TFRecord framing::

    length u64 | masked CRC-32C of the length u32 | body | masked CRC-32C of the body u32

The body layout is ``doc_id i64 | has_id u8 | bytes per id u8 | ids``. The ``.index`` sidecar file
has three u64 values per record: its byte offset, its framed size, and the number of preceding
tokens in the file. All numbers are little-endian.
"""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.errors import SourceError
from tractlens.llm import shard_files
from tractlens.llm.checksums import masked_crc32c
from tractlens.llm.ragged import lengths_to_offsets, iter_bounded_slices
from tractlens.llm.ranges import compute_range_bounds
from tractlens.llm.runtime import ColumnBatch, map_batches, split_batches_by_size
from tractlens.llm.shard_files import ShardFolder
from tractlens.llm.texts import text_or_empty
from tractlens.llm.tokenization import (
    SLICE_BYTES,
    TOKEN_ID,
    encoder_for,
    broadcast_tokenizer,
)

_FILE_SCHEMA = "file string, bytes bigint, sha256 string, index_file string, records bigint, tokens bigint"
MANIFEST_SCHEMA = f"{_FILE_SCHEMA}, first_token bigint"
INDEX_SCHEMA = "file string, offset bigint, size bigint, start bigint"
RECORD_SCHEMA = "doc_id bigint, start bigint, ids binary"

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_FRAME_HEADER = struct.Struct("<QI")
_BODY_HEADER = struct.Struct("<q?B")
_OVERHEAD_BYTES = _FRAME_HEADER.size + _BODY_HEADER.size + _CHECKSUM.size
_INDEX_DTYPE = np.dtype("<i8")
_INDEX_READ_BYTES = 3 * _INDEX_DTYPE.itemsize * 50_000


def write_token_records(
    docs: DataFrame,
    location: str,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    shard_bytes: int = 32 * 1024**2,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and write records in ascending ``doc_id`` order.

    Each shard covers about ``shard_bytes`` of text, or more if needed to limit the file count.
    Returns the manifest, which lists the files in order. The same documents always produce
    byte-identical output.

    Null or empty text encodes to just ``end_id``. Null ids sort first. Every row produces a record,
    and ties on ``doc_id`` are broken by text. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = shard_files.prepare_output_folder(spark, location)
    writer = _ShardWriter(folder, broadcast_tokenizer(spark, tokenizer_path), end_id)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    texts = texts.withColumn("tiebreak", F.xxhash64("text"))
    size = F.octet_length("text") + _OVERHEAD_BYTES
    shards = compute_range_bounds(
        texts, ["doc_id", "tiebreak"], size, shard_bytes
    ).sort(texts, "text")

    entries, token_offset = [], 0
    for shard in sorted(map_batches(shards, writer, _FILE_SCHEMA).collect()):
        entries.append(shard.asDict() | {"first_token": token_offset})
        token_offset += shard.tokens
    shard_files.commit_manifest(spark, location, entries)
    return shard_files.read_manifest(spark, location, MANIFEST_SCHEMA)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read each record's file, byte offset, size and global token offset (``start``)."""
    manifest = shard_files.read_manifest(spark, location, MANIFEST_SCHEMA)
    return map_batches(
        manifest,
        partial(_read_index_entries, ShardFolder(spark, location)),
        INDEX_SCHEMA,
    )


def read_token_records(
    spark: SparkSession, location: str, seed: int | None = None
) -> DataFrame:
    """Read each record's ``doc_id``, ``start`` and ``ids`` (packed little-endian 32-bit integers).

    If ``seed`` is set, records are returned in a reproducible random order. Only the index is
    sorted; the records are then fetched by offset. A checksum mismatch fails the read.
    """
    folder = ShardFolder(spark, location)
    if seed is not None:
        shuffled = read_index(spark, location).orderBy(
            F.xxhash64(F.lit(seed), "start"), "start"
        )
        return map_batches(shuffled, partial(_fetch_records, folder), RECORD_SCHEMA)

    def read_sequentially(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return _fetch_records(
            folder, map(pa.record_batch, _read_index_entries(folder, batches))
        )

    manifest = shard_files.read_manifest(spark, location, MANIFEST_SCHEMA)
    return map_batches(manifest, read_sequentially, RECORD_SCHEMA)


def frame_records(bodies: list[bytes]) -> list[bytes]:
    """Wrap each body in a TFRecord frame with its length and checksums."""
    lengths = [_LENGTH.pack(len(body)) for body in bodies]
    fields = zip(lengths, masked_crc32c(lengths), bodies, masked_crc32c(bodies))
    return [
        b"".join((length, _CHECKSUM.pack(length_crc), body, _CHECKSUM.pack(body_crc)))
        for length, length_crc, body, body_crc in fields
    ]


def unframe_records(frames: list[bytes]) -> list[bytes]:
    """Validate each frame's length and checksums and return the record bodies."""
    bodies = [frame[_FRAME_HEADER.size : -_CHECKSUM.size] for frame in frames]
    if min(map(len, bodies)) < _BODY_HEADER.size or frame_records(bodies) != frames:
        raise SourceError("A token record does not match its length or checksums.")
    return bodies


@dataclass(frozen=True)
class _ShardWriter:
    """Writes one shard's data and index files from sorted texts and yields its manifest entry."""

    folder: ShardFolder
    tokenizer: Broadcast
    end_id: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        bounded_batches = split_batches_by_size(batches, "text", SLICE_BYTES)
        if (first_batch := next(bounded_batches, None)) is None:
            return
        encoder = encoder_for(self.tokenizer.value)
        width = 2 if max(encoder.highest_id, self.end_id) < 2**16 else 4
        data_file = self.folder.draft()
        index_file = self.folder.draft()
        n_records = 0
        n_tokens = 0
        for batch in chain([first_batch], bounded_batches):
            ids, offsets = encoder.encode(batch["text"], self.end_id)
            ids = ids.astype(f"<u{width}")
            bodies = [
                _BODY_HEADER.pack(doc_id or 0, doc_id is not None, width)
                + ids[start:end].tobytes()
                for doc_id, (start, end) in zip(
                    batch["doc_id"].to_pylist(), pairwise(offsets)
                )
            ]
            frames = frame_records(bodies)
            sizes = np.array([len(frame) for frame in frames])
            entries = [
                data_file.size + lengths_to_offsets(sizes)[:-1],
                sizes,
                n_tokens + offsets[:-1],
            ]
            index_file.write(np.column_stack(entries).astype(_INDEX_DTYPE).tobytes())
            data_file.write(b"".join(frames))
            n_records = n_records + len(frames)
            n_tokens = n_tokens + len(ids)

        stem = f"tokens-{first_batch['range_no'][0].as_py():05d}"
        summary = {
            "index_file": index_file.finish(stem, ".index")["file"],
            "records": n_records,
        }
        entry = data_file.finish(stem, ".tfrecord") | summary | {"tokens": n_tokens}
        yield {name: [value] for name, value in entry.items()}


def _read_index_entries(
    folder: ShardFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        count = 0
        with folder.open(entry["index_file"]) as index_file:
            while content := index_file.read(_INDEX_READ_BYTES):
                offset, size, token_offset = (
                    np.frombuffer(content, _INDEX_DTYPE).reshape(-1, 3).T
                )
                count += len(offset)
                file, start = (
                    pa.repeat(entry["file"], len(offset)),
                    token_offset + entry["first_token"],
                )
                yield {"file": file, "offset": offset, "size": size, "start": start}
        if count != entry["records"]:
            raise SourceError(
                f"{entry['index_file']} lists {count} of {entry['records']} records."
            )


def _fetch_records(
    folder: ShardFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for row_slice in iter_bounded_slices(batch["size"].to_numpy(), SLICE_BYTES):
            frames = []
            for name, entries in groupby(
                batch[row_slice].to_pylist(), lambda entry: entry["file"]
            ):
                with folder.open(name) as file:
                    frames += _read_frames(
                        file, [(e["offset"], e["size"]) for e in entries]
                    )
            doc_ids, ids = zip(*map(_parse_body, unframe_records(frames)))
            yield {"doc_id": doc_ids, "start": batch["start"][row_slice], "ids": ids}


def _read_frames(file: pa.NativeFile, ranges: list[tuple[int, int]]) -> list[bytes]:
    """Read the (offset, size) byte ranges, using a single request if they are contiguous."""
    if any(
        offset + size != next_offset
        for (offset, size), (next_offset, _) in pairwise(ranges)
    ):
        return [file.read_at(size, offset) for offset, size in ranges]
    base_offset = ranges[0][0]
    content = file.read_at(sum(size for _, size in ranges), base_offset)
    return [
        content[offset - base_offset : offset - base_offset + size]
        for offset, size in ranges
    ]


def _parse_body(body: bytes) -> tuple[int | None, bytes]:
    doc_id, has_id, width = _BODY_HEADER.unpack_from(body)
    ids = np.frombuffer(body, f"<u{width}", offset=_BODY_HEADER.size)
    return doc_id if has_id else None, ids.astype(TOKEN_ID).tobytes()
