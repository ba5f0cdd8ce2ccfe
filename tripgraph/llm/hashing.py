"""Vectorised hashing of words in UTF-8 bytes, and access to Arrow texts without copies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_EXACT_BYTE = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15

#: Odd multipliers that tell the places of a sequence apart.
ODD = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_CODE = np.arange(256)
#: Bytes of words cut at ASCII white space, and of words of letters, digits and non-ASCII characters.
NOT_SPACE = ~np.isin(_CODE, [32, *range(9, 14)])
ALPHANUMERIC = np.isin(_CODE, [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]).cumprod(dtype=np.uint64)


_TABLES: list[tuple[np.ndarray, np.ndarray]] = []


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _TABLES or len(_TABLES[0][0]) <= n:
        size = max(1 << 17, 2 * n)
        _TABLES[:] = [(_powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size))]
    return _TABLES[0]


def word_bounds(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end places of the words of ``data``."""
    solid = np.concatenate([[False], word_bytes[data], [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def run_hasher(data: np.ndarray, exact: bool = False):
    """A function that hashes runs of ``data``, given their bounds, with A-Z in lower case unless ``exact``."""
    return sequence_hasher((_EXACT_BYTE if exact else _BYTE)[data])


def sequence_hasher(values: np.ndarray):
    """A function that hashes runs of 64-bit values, given their bounds.

    Sums of values times powers of their place are kept for the whole sequence;
    the inverse power moves a run to place 0.
    """
    power, inverse = _power_table(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], dtype=np.uint64, out=total[1:])
    return lambda start, end: mixed((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text of an Arrow column; null is empty."""
    offsets = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_string(column.type) else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield data[offsets[i] : offsets[i + 1]] if valid[i] else data[:0]
