"""Compact key lists, for asking all blocks of a corpus at once whether they share keys.

A block sends each bucket of the key space one sorted list of its distinct keys.
The differences between neighbours, laid out byte by byte, leave long runs of zero
bytes that Spark's shuffle compression removes, so a key costs two to three bytes
instead of a row. The bucket answers each block with one value for each key, in
the order of its list, so keys never travel back. A key held by very many rows
counts once per block, which keeps hot keys as cheap as rare ones.
"""

from __future__ import annotations

import math

import numpy as np


def packed(keys: np.ndarray) -> bytes:
    """A sorted list of distinct uint64 keys as bytes."""
    steps = np.diff(keys, prepend=np.uint64(0))
    width = max(1, (int(steps.max(initial=0)).bit_length() + 7) // 8)
    planes = steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + planes.T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """Inverse of ``packed``."""
    width = data[0]
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :width] = planes.T
    return np.cumsum(steps.reshape(-1).view("<u8"), dtype=np.uint64)


def short_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The leading bits of hashes: 32 beyond those that tell the buckets apart.

    The chance that two different keys meet stays the same as data and buckets grow.
    """
    return keys >> np.uint64(max(0, 32 - math.ceil(math.log2(max(buckets, 1)))))


def key_bits(buckets: int) -> int:
    """Bits that ``short_keys`` keeps."""
    return 64 - max(0, 32 - math.ceil(math.log2(max(buckets, 1))))


def bucket_edges(keys: np.ndarray, buckets: int, bits: int = 64) -> np.ndarray:
    """Where each bucket begins in a sorted key list, and its end; buckets are even ranges of the keys."""
    borders = [-(-(b << bits) // buckets) for b in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(borders, np.uint64)), [len(keys)]]).astype(np.int64)
