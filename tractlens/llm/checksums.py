"""Vectorised CRC-32C (Castagnoli) for batches of records; the standard library has no CRC-32C.

Because a CRC is linear, records can be split into fixed-size lanes that NumPy processes together.
Each lane's state is then advanced past the remaining lanes of its record and the states are XORed.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from tractlens.llm.ragged import lengths_to_offsets

_POLYNOMIAL = 0x82F63B78
_MASK_OFFSET = 0xA282EAD8
_LANE_BYTES = 128
_LANES_PER_PASS = 4096


def crc32c(records: Sequence[bytes]) -> np.ndarray:
    """Compute the checksum of each record. Records must be at least four bytes long."""
    # Inverting the first four bytes is equivalent to an all-ones initial state. The state can then
    # start at zero, so the leading zero padding has no effect.
    padded = [bytes(-len(record) % _LANE_BYTES) + record for record in records]
    data = np.frombuffer(bytearray().join(padded), np.uint8)
    lane_counts = np.array([len(record) // _LANE_BYTES for record in padded])
    lane_offsets = lengths_to_offsets(lane_counts)
    record_starts = lane_offsets[1:] * _LANE_BYTES - [len(record) for record in records]
    data[record_starts[:, None] + np.arange(4)] ^= 0xFF

    lanes = data.view("<u4").reshape(-1, _LANE_BYTES // 4)
    states = np.zeros(len(lanes), np.uint32)
    for start in range(0, len(lanes), _LANES_PER_PASS):
        chunk = slice(start, start + _LANES_PER_PASS)
        for words in lanes[chunk].T:
            states[chunk] = _advance(states[chunk] ^ words, 4)

    remaining_lanes = np.repeat(lane_offsets[1:] - 1, lane_counts) - np.arange(
        len(lanes)
    )
    for bit in range(int(remaining_lanes.max()).bit_length()):
        indices = np.flatnonzero(remaining_lanes >> bit & 1)
        states[indices] = _advance(states[indices], _LANE_BYTES << bit)
    return ~np.bitwise_xor.reduceat(states, lane_offsets[:-1])


def masked_crc32c(records: Sequence[bytes]) -> list[int]:
    """Return masked (rotated and offset) CRCs, which stay reliable on data with embedded CRCs."""
    checksums = crc32c(records)
    return ((checksums >> 15 | checksums << 17) + np.uint32(_MASK_OFFSET)).tolist()


def _advance(states: np.ndarray, zero_bytes: int) -> np.ndarray:
    """Advance CRC states over ``zero_bytes`` zeros. The count must be four times a power of two."""
    low, high = _tables(zero_bytes)
    return low.take(states & 0xFFFF) ^ high.take(states >> 16)


@cache
def _tables(zero_bytes: int) -> np.ndarray:
    half_words = np.arange(1 << 16, dtype=np.uint32)
    states = np.stack([half_words, half_words << 16])
    if zero_bytes > 4:
        return _advance(_advance(states, zero_bytes // 2), zero_bytes // 2)
    for _ in range(32):
        states = states >> 1 ^ (states & 1) * np.uint32(_POLYNOMIAL)
    return states
