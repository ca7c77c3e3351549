"""Vectorised tokenisation of text batches that avoids allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tractlens.llm.ragged import from_binary, lengths_to_offsets, to_binary
from tractlens.llm.weighted_minhash import mix64

# Matches one word. Assumes that A-Z have already been lower-cased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Lower-cases A-Z and maps non-alphanumeric ASCII to spaces. Non-ASCII bytes are word characters.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# Words up to this length use vectorised hashing, eight bytes at a time with one of these masks.
_SHORT_WORD_BYTES = 64
_PREFIX_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` has ``terms[codes[offsets[i] : offsets[i + 1]]]``."""

    terms: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lower-casing A-Z."""
    data, offsets = from_binary(texts)
    normalised = np.frombuffer(
        data.tobytes().translate(_WORD_TRANSLATION_TABLE), np.uint8
    )
    tokens = pc.ascii_split_whitespace(to_binary(normalised, offsets).view(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    word_offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)


def blank_separators(text: bytes) -> bytes:
    """Lower-case A-Z and replace separators with spaces in UTF-8 text, like :func:`split_words`."""
    return text.translate(_WORD_TRANSLATION_TABLE)


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return flat 64-bit word hashes and per-text offsets for :func:`blank_separators` output."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" " * 8, np.uint8)
    starts, ends = np.flatnonzero(np.diff(data == ord(" "))).reshape(-1, 2).T + 1
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        uint64_windows[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = uint64_windows[starts[pending] + offset] & _PREFIX_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] + chunk)
        pending = pending[remaining > 8]
    hashes[pending] = [xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending]
    return hashes, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
