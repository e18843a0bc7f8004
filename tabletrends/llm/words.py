"""Words of UTF-8 texts as numpy arrays of 64-bit hashes.

All separators used here are ASCII, so texts are handled as bytes: no character
of another script contains an ASCII byte.  Memory is a small multiple of one
text; long texts are hashed in blocks of words.
"""

from __future__ import annotations

import numpy as np

#: Space and the control characters from tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

BLOCK_WORDS = 1 << 16
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}


def byte_set(members: bytes) -> np.ndarray:
    """A 256-entry table, true at the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Tokenizer:
    """Splits texts at the given ASCII bytes; optionally lower-cases A-Z."""

    def __init__(self, separators: bytes = SPACES, lower: bool = False):
        self.inside = ~byte_set(separators)
        lowered = np.arange(256)
        if lower:
            lowered[65:91] += 32
        self.codes = np.where(self.inside, _CODES[lowered], np.uint64(0))

    def bounds(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each word, and the byte after its last."""
        padded = np.zeros(len(raw) + 2, np.int8)
        padded[1:-1] = self.inside[raw]
        edges = np.flatnonzero(np.diff(padded))
        return edges[::2], edges[1::2]

    def hashes(self, text: bytes | None) -> np.ndarray:
        """One 64-bit hash per word, in order; null has no words."""
        raw = np.frombuffer(text or b"", np.uint8)
        starts, ends = self.bounds(raw)
        out = np.empty(len(starts), np.uint64)
        for lo in range(0, len(starts), BLOCK_WORDS):
            first = starts[lo : lo + BLOCK_WORDS]
            piece = raw[first[0] : ends[min(lo + BLOCK_WORDS, len(ends)) - 1]]
            at = first - first[0]
            sums = np.add.reduceat(self.codes[piece] * _power(_MULTIPLIER, len(piece)), at)
            out[lo : lo + len(first)] = sums * _power(_INVERSE, len(piece))[at]
        return mixed(out)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words; fewer words count as one run."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_MULTIPLIER) + hashes[k : k + count]
        out ^= out >> np.uint64(29)
    return mixed(out)
