"""Pack tokenized documents into fixed-capacity training sequences.

Only the histogram of piece lengths is collected to the driver. :mod:`tractlens.llm.pack_plans`
turns it into a packing plan, and each piece is assigned a slot based on its rank by length.
"""

import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractlens.llm.pack_plans import Pack, plan_packs
from tractlens.llm.ragged import (
    expand_ranges,
    from_binary,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_binary,
)
from tractlens.llm.runtime import ColumnBatch, map_batches, split_batches_by_size, store
from tractlens.llm.texts import text_or_empty
from tractlens.llm.tokenization import (
    SLICE_BYTES,
    TOKEN_ID,
    encoder_for,
    broadcast_tokenizer,
)
from tractlens.operators.keys import add_row_numbers
from tractlens.session import default_settings
from tractlens.sources.filesystem import resolve_task_file_system

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
SEQUENCE_SCHEMA = (
    "sequence_id bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary"
)
_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"

_NARROW_ID_DTYPE = np.dtype("<u2")

# All placements for one file of pieces are collected into a single row, so cap the rows per file.
_FILE_SETTINGS = {"spark.sql.files.maxRecordsPerFile": "200000"}
_PIECES_PER_BATCH = 512


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    capacity: int,
    narrow: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split only documents that exceed ``capacity``.

    ``ids`` holds a piece's token ids as little-endian 32-bit integers, and ``ids_crc32`` is their
    checksum. With ``narrow``, ``ids`` uses 16-bit integers if the vocabulary fits.

    A null or empty text yields one piece containing only ``end_id``. Every row is tokenized, even
    with a null or duplicate ``doc_id``. Empty input gives empty output. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    return map_batches(
        texts,
        partial(_tokenize_and_split, tokenizer, end_id, capacity, narrow),
        PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, max_depth: int = 4, unhashed: Sequence[str] = ()
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequences are numbered from 0, have no gaps and hold at most ``capacity`` tokens. Fitted
    patterns have up to ``max_depth`` pieces, but any number of residual pieces may share a
    sequence. All columns are preserved, except that an existing placement is overwritten. For
    deterministic results, length ties are broken by a hash of the row, excluding the ``unhashed``
    columns. Raises ``ValueError`` if a length is not between 1 and ``capacity``.
    """
    pieces = store(
        pieces.drop("sequence_id", "offset").selectExpr("struct(*) AS piece", "length")
    )
    lengths = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(lengths).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}."
        )

    fitted, residual = plan_packs(histogram, max_depth)
    slots = pieces.sparkSession.sparkContext.broadcast(_Slots.of(fitted + residual))

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            sequence_ids, offsets = slots.value.find(batch["rank"].to_numpy() - 1)
            yield {
                "piece": batch["piece"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }

    # The hash avoids skew by spreading pieces of a very common length across partitions.
    hash_input = F.col("piece").dropFields(*unhashed) if unhashed else F.col("piece")
    ranked = add_row_numbers(pieces, ["length", F.xxhash64(hash_input)], "rank")
    schema = StructType(
        [pieces.schema["piece"], *StructType.fromDDL(_PLACEMENT_SCHEMA)]
    )
    return map_batches(ranked, assign_slots, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate placed pieces into one row per sequence.

    ``lengths`` lists the piece lengths, for building attention masks. ``ids`` always holds
    little-endian 32-bit integers, even if all input pieces use 16-bit ids.
    """
    ordered = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    # A task rarely holds two pieces of the same sequence, so partial aggregation before the
    # shuffle would not help.
    grouped = (
        pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(ordered.alias("all"))
    )
    sequences = grouped.selectExpr(
        "sequence_id", "all.doc_id AS doc_ids", "all.length AS lengths", "all.ids"
    )
    return map_batches(sequences, _concatenate_token_ids, SEQUENCE_SCHEMA)


def pack_and_assemble(pieces: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame]:
    """Return the placed pieces without their ``ids``, and the assembled sequences.

    Token ids are written once and excluded from the sort that assigns placements. Placements are
    then attached to the stored ids file by file, so the ids are shuffled only once, by sequence.
    """
    with default_settings(pieces.sparkSession, _FILE_SETTINGS):
        stored = store(pieces)
    origin = F.struct(
        *map(stored.metadataColumn("_metadata").getField, ("file_path", "row_index"))
    )
    with_origin = stored.withColumn(
        "_origin", origin.cast("struct<file: string, row: bigint>")
    )
    layout = store(pack_pieces(with_origin.drop("ids"), capacity, unhashed=["_origin"]))
    by_file = (
        layout.select("_origin.*", "sequence_id", "offset")
        .repartition(len(stored.inputFiles()), "file")
        .groupBy("file")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("row", "sequence_id", "offset"))
            ).alias("places")
        )
    )
    schema = f"doc_id bigint, length bigint, ids binary, {_PLACEMENT_SCHEMA}"
    return layout.drop("_origin"), assemble_sequences(
        map_batches(by_file, _read_placed_pieces, schema)
    )


@dataclass(frozen=True)
class _Slots:
    """Run-length encoded slots of a plan, sorted by length, with one run per length and pack."""

    first_rank: np.ndarray
    length: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, packs: list[Pack]) -> "_Slots":
        runs, sequence_id = [], 0
        for pack in packs:
            offset = 0
            for length, count in pack.contents:
                runs.append((length, sequence_id, offset, count, count * pack.repeats))
                offset += length * count
            sequence_id += pack.repeats
        *columns, slot_counts = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        return cls(lengths_to_offsets(slot_counts), *columns)

    def find(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the sequence id and offset for each zero-based piece rank."""
        run = np.searchsorted(self.first_rank, ranks, "right") - 1
        repeat, slot = np.divmod(ranks - self.first_rank[run], self.times[run])
        return (
            self.first_sequence[run] + repeat,
            self.first_offset[run] + slot * self.length[run],
        )


def _tokenize_and_split(
    tokenizer: Broadcast,
    end_id: int,
    capacity: int,
    narrow: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    for batch in split_batches_by_size(batches, "text", SLICE_BYTES):
        encoder = encoder_for(tokenizer.value)
        ids, offsets = encoder.encode(batch["text"], end_id)
        is_narrow = (
            narrow and max(encoder.highest_id, end_id) <= np.iinfo(_NARROW_ID_DTYPE).max
        )
        doc_lengths = np.diff(offsets)
        counts = (doc_lengths + capacity - 1) // capacity
        doc_idx = lengths_to_parent_indices(counts)
        piece_idx = expand_ranges(np.zeros_like(counts), counts)
        lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
        bounds = lengths_to_offsets(lengths)
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": piece_idx * capacity,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in pairwise(bounds.tolist())
            ],
            "ids": to_binary(
                ids.astype(_NARROW_ID_DTYPE) if is_narrow else ids, bounds
            ),
        }


def _read_placed_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Read each Parquet file of pieces and attach the placements by row position."""
    for batch in batches:
        for uri, placements in zip(batch["file"].to_pylist(), batch["places"]):
            (fs, path), remaining = (
                resolve_task_file_system(unquote(uri)),
                placements.values,
            )
            with fs.open_input_file(path) as file:
                reader = pq.ParquetFile(file, buffer_size=SLICE_BYTES)
                columns = ["doc_id", "length", "ids"]
                for pieces in reader.iter_batches(_PIECES_PER_BATCH, columns=columns):
                    current, remaining = (
                        remaining[: len(pieces)],
                        remaining[len(pieces) :],
                    )
                    placement = {
                        name: current.field(name) for name in ("sequence_id", "offset")
                    }
                    yield {name: pieces[name] for name in columns} | placement


def _concatenate_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        data, _ = from_binary(batch["ids"].flatten())
        bounds = lengths_to_offsets(batch["lengths"].flatten().to_numpy())
        is_narrow = len(data) < bounds[-1] * TOKEN_ID.itemsize
        ids = data.view(_NARROW_ID_DTYPE if is_narrow else TOKEN_ID).astype(TOKEN_ID)
        first_pieces = lengths_to_offsets(batch["lengths"].value_lengths().to_numpy())
        passthrough = {
            name: batch[name] for name in ("sequence_id", "doc_ids", "lengths")
        }
        yield passthrough | {"ids": to_binary(ids, bounds[first_pieces])}
