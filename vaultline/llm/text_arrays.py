"""Texts as numpy arrays: the shared helpers of the operators that read whole texts in Arrow batches.

Every helper works on a block of texts laid end to end, so the cost per byte is a few vector
operations and no Python loop runs over characters or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are turned into arrays at a time. A longer single text forms its own block.
BLOCK_BYTES = 1 << 21

_rng = np.random.default_rng(20240229)
#: A random odd 64-bit number for each byte value, and odd multipliers for hashing sequences.
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MULTIPLIERS = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(MULTIPLIERS[0])
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Block:
    """Rows ``first`` to ``last`` (exclusive) of a batch; text ``i`` is ``data[starts[i]:starts[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The UTF-8 bytes of a text column, in blocks of whole rows. A null counts as an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all of their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * MULTIPLIERS[1]
    values ^= values >> np.uint64(29)
    values *= MULTIPLIERS[2]
    return values ^ (values >> np.uint64(32))


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2**64; kept for the next call."""
    global _powers
    if len(_powers[0]) < count:
        size = max(count, BLOCK_BYTES + 1)
        factors = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
        for factor in factors:
            factor[0] = 1
        _powers = np.multiply.accumulate(factors[0]), np.multiply.accumulate(factors[1])
    return _powers


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` bytes; as many as there are full runs."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    result, done, width, doubled, factor = None, 0, 1, BYTE_CODES[data], _BASE
    while True:
        if size & width:
            if result is None:
                result = doubled
            else:
                # the hash of the first `done` bytes, followed by the next `width` bytes
                step = np.uint64(pow(_BASE, width, 1 << 64))
                count = len(data) - done - width + 1
                result = result[:count] * step + doubled[done : done + count]
            done += width
        if done == size:
            return mixed(result[: len(data) - size + 1])
        doubled = doubled[: len(doubled) - width] * np.uint64(factor) + doubled[width:]
        factor = factor * factor % (1 << 64)
        width *= 2


def token_spans(is_token: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of token bytes; a run never crosses the start of a text."""
    if not len(is_token):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = is_token.copy()
    begins[1:] &= ~is_token[:-1]
    inner = starts[(starts > 0) & (starts < len(is_token))]
    begins[inner] = is_token[inner]
    ends = is_token.copy()
    ends[:-1] &= ~is_token[1:]
    ends[inner - 1] = is_token[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, wherever it lies; ``codes`` gives bytes their values."""
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * power[: len(data)], out=total[1:])
    return mixed((total[ends] - total[begins]) * inverse[begins] + (ends - begins).astype(np.uint64))


def sums_per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one per position) over each text; empty texts give 0."""
    total = np.zeros(len(values) + 1, np.result_type(values.dtype, np.int64))
    np.cumsum(values, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]
