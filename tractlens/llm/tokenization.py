"""Cached batch tokenization that produces the same ids as encoding each text in full.

Most words in a corpus are repeats. Texts are therefore split into segments at the tokenizer's own
pre-tokenization boundaries, and each worker passes only cache misses to the ``tokenizers`` library.
"""

import os
import string
from functools import lru_cache
from itertools import batched, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from tractlens.errors import SourceError
from tractlens.llm.ragged import from_binary, to_binary

TOKEN_ID = np.dtype("<u4")

# Bytes of text to encode per batch.
SLICE_BYTES = 4 * 1024**2

_REMEMBERED_PARTS = 600_000

# Uncached segments are encoded in batches of this size, joined by a separator token. The separator
# spans a split boundary, so it can never occur inside a segment.
_PARTS_PER_CALL = 256
_SEPARATOR = "q\n"

# Byte class flags. There is a split boundary between two bytes if the high nibble of the first
# byte's class shares a bit with the low nibble of the second byte's class.
_LETTER, _ENDS_WORD = 0x10, 0x01
_NOT_BLANK, _SPACE = 0x20, 0x02

# Test string that covers every kind of split boundary.
_PROBE = "".join(f"it{mark}s é{mark} {mark}b  " for mark in string.printable)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if character in string.ascii_letters:
        return _LETTER | _NOT_BLANK
    if character in string.digits + string.punctuation:
        # Don't split before "|", which terminates special token names.
        return _NOT_BLANK | (_ENDS_WORD if character != "|" else 0)
    return {" ": _SPACE, "\n": _ENDS_WORD}.get(character, 0)


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))

# Range of UTF-8 lead bytes for two-byte Latin, Greek and Cyrillic letters.
_FIRST_LEAD, _LAST_LEAD = 0xC3, 0xD3


class Encoder:
    """A tokenizer with a bounded cache of encoded segments.

    Special tokens in the input are encoded as plain text, so a document cannot inject a boundary.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self.works_by_parts = self._cuts_alike()
        if self.works_by_parts:
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending ``end_id`` to each text."""
        if self.works_by_parts:
            segments, segment_offsets = _pretokenize(texts)
            dict_array = segments.dictionary_encode()
            segment_tokens = self._recall(
                dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            ids, offsets = from_binary(
                segment_tokens.take(dict_array.indices), TOKEN_ID
            )
            offsets = offsets[segment_offsets]
        else:
            encoded = [self._ids_of(text).tobytes() for text in texts.to_pylist()]
            ids, offsets = from_binary(pa.array(encoded, pa.large_binary()), TOKEN_ID)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _recall(self, parts: list[str]) -> pa.Array:
        separator_id = self._tokenizer.token_to_id(_SEPARATOR)
        for uncached in batched(
            [part for part in parts if part not in self._known], _PARTS_PER_CALL
        ):
            ids = self._ids_of(_SEPARATOR.join(uncached) + _SEPARATOR)
            ends = (np.flatnonzero(ids == separator_id) * ids.itemsize).tolist()
            packed, start = ids.tobytes(), 0
            for part, end in zip(uncached, ends, strict=True):
                self._known[part] = packed[start:end]
                start = end + TOKEN_ID.itemsize
        encoded = list(map(self._known.get, parts))
        if len(self._known) > _REMEMBERED_PARTS:
            # Frequent segments tend to be cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), _REMEMBERED_PARTS // 2))
        return pa.array(encoded, pa.large_binary())

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID)

    def _cuts_alike(self) -> bool:
        """Check whether splitting text into segments preserves the pre-tokenizer's output."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or not all(token.special for token in added_tokens):
            return False

        def split_words(text: str) -> list[str]:
            normalized = (
                normalizer.normalize_str(text) if normalizer is not None else text
            )
            return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        segments, _ = _pretokenize(pa.array([_PROBE]))
        return split_words(_PROBE) == [
            word for segment in segments.to_pylist() for word in split_words(segment)
        ]


def broadcast_tokenizer(spark: SparkSession, path: str | os.PathLike) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Its size is determined by the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, whose cache is reused across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SourceError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder, name)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts and return the flattened segments with each text's offset into them."""
    data, offsets = from_binary(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (classes[:-1] >> 4) & classes[1:]
    is_boundary[2:-1] |= (
        (data[:-2] >= _FIRST_LEAD) & (data[:-2] <= _LAST_LEAD) & (classes[2:] == _SPACE)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
