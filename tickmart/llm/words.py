"""Vectorised splitting and hashing of words, shared by the text operators.

Texts are handled in blocks of a few megabytes, so memory stays bounded
whatever the length of a batch.  A single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

#: Bytes that separate words when only white space does.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
#: Bytes that separate words when punctuation does too; all bytes above 127 belong to letters.
NON_WORD = np.array([not (chr(i).isalnum() or i > 127) for i in range(256)])


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and their inverses modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + (1 << 16))
        inverse = pow(_BASE, -1, 1 << 64)
        _powers, _inverses = (
            np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, b, np.uint64), dtype=np.uint64)])
            for b in (_BASE, inverse)
        )
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


@dataclass
class Block:
    """Words of consecutive texts: their byte ranges, and where each text's bytes and words begin."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray
    sums: np.ndarray

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of byte ranges, by default of the words; equal bytes have equal hashes."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        return mix((self.sums[ends] - self.sums[starts]) * _tables(len(self.data))[1][starts])


def blocks(texts: Sequence[str | None], separators: np.ndarray = NON_WORD, lower: bool = True) -> Iterator[tuple[int, int, Block]]:
    """Yield ``(first, stop, Block)`` over runs of texts; a null text counts as empty."""
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        data = (text.lower() if lower else text).encode("utf-8", "replace")
        if held and size + len(data) > BLOCK_BYTES:
            yield first, i, _block(held, separators)
            first, size, held = i, 0, []
        held.append(data)
        size += len(data) + 1
    if held:
        yield first, first + len(held), _block(held, separators)


def _block(held: list[bytes], separators: np.ndarray) -> Block:
    data = np.frombuffer(b" ".join(held) + b" ", np.uint8)
    text_starts = np.concatenate([[0], np.cumsum([len(x) + 1 for x in held])])
    inside = np.concatenate([[False], ~separators[data]])
    inside[text_starts[1:]] = False
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _tables(len(data))[0][: len(data)], out=sums[1:])
    return Block(data, text_starts, starts, ends, np.searchsorted(starts, text_starts), sums)
